"""What protected areas hold: carbon, rivers' catchments, sea, and unbroken blocks of land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.functions.geom import CELL_KM2_RES8
from cellframe.operators.blocks import connected_cells
from cellframe.operators.flow import upstream_totals
from cellframe.operators.polyfill import fill_parts, polygon_parts
from cellframe.operators.spatial import smallest_at_points
from cellframe.plans.areas import STRICT, area_cells
from cellframe.sources.geojson import document_features
from cellframe.sources.geotiff import raster_pixels
from cellframe.sources.packed import parquet_rows
from cellframe.sources.tables import output_path, read_table, written_once

BASIN = "HYBAS_ID bigint, NEXT_DOWN bigint, NAME string, COAST int"
RESERVE = "wdpaid bigint, iso3 string, status string, status_yr int, geom binary"
CARBON_FILE = r"([^/]+)_c_total_(\d+)/([^/]+)\.tif$"


def source_files(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """The files (path, content) of one dataset."""
    return read_table(spark, tables_dir, "source_files").where(F.col("path").startswith(f"{folder}/"))


def share_lost(before: str, after: str) -> Column:
    return F.when(F.col(before) != 0, 100 * (F.col(before) - F.col(after)) / F.col(before))


def geojson_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """River basins from GeoJSON documents of any layout, a row for each feature in each file."""
    return document_features(source_files(spark, tables_dir, "basins"), BASIN).select("path", "properties.*", "geometry")


def basin_upstream_protection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the land that drains into each river basin is protected, in resolution-8 cells."""
    basins = geojson_read(spark, tables_dir).where("HYBAS_ID IS NOT NULL").groupBy(F.col("HYBAS_ID").alias("hybas_id")).agg(
        F.first(F.struct("NEXT_DOWN", "NAME", "geometry")).alias("b"))
    basins = written_once(basins.select("hybas_id", F.col("b.NEXT_DOWN").alias("next_down"), F.col("b.NAME").alias("name"), F.col("b.geometry").alias("geom")), "basins")
    cells = written_once(fill_parts(polygon_parts(basins, ["hybas_id"], "geom"), 8, ["hybas_id"]).select("hybas_id", F.col("cell").alias("h8")).distinct(), "basin_cells")
    # a fill grows with the areas; testing cells against areas would grow with how many overlap there
    protected = area_cells(read_table(spark, tables_dir, "areas"), 8).select("h8", F.lit(1).alias("held")).distinct()
    own = cells.join(protected, "h8", "left").groupBy("hybas_id").agg(F.count(F.lit(1)).alias("cells"), F.count("held").alias("protected_cells"))
    basins = written_once(basins.drop("geom").join(own, "hybas_id", "left").fillna(0, ["cells", "protected_cells"]), "basin_counts")

    sums = basins.select("hybas_id", "next_down", F.lit(1).cast("long").alias("basins"), F.col("cells").alias("total_cells"), F.col("protected_cells").alias("total_protected"))
    totals = upstream_totals(sums, "hybas_id", "next_down", ["basins", "total_cells", "total_protected"])
    return basins.join(totals, "hybas_id").select(
        "hybas_id", "name", "cells", "protected_cells", (F.col("basins") - 1).alias("upstream_basins"), "total_cells", "total_protected",
        F.when(F.col("total_cells") != 0, F.lit(100.0) * F.col("total_protected") / F.col("total_cells")).alias("percent"))


def carbon_loss_by_protection(spark: SparkSession, tables_dir: str, before: int = 2018, after: int = 2024) -> DataFrame:
    """Carbon in two years, by category and by the strictest protection status of the areas that hold each pixel.

    Pixels without a value in one of the years don't count. Rasters that can't be
    decoded are listed with their errors in a table of their own, `unreadable`, and
    none of their pixels count.
    """
    path = lambda table: output_path(spark, "carbon_loss_by_protection", tables_dir, table)
    found = raster_pixels(source_files(spark, tables_dir, "cogs"))
    found.where("value IS NOT NULL OR error IS NOT NULL").write.mode("overwrite").parquet(path("pixels"))
    pixels = spark.read.schema(found.schema).parquet(path("pixels"))
    pixels.where("error IS NOT NULL").groupBy("path").agg(F.first("error").alias("error")).write.mode("overwrite").parquet(path("unreadable"))
    unreadable = spark.read.schema("path string, error string").parquet(path("unreadable"))

    part = lambda k: F.regexp_extract("path", CARBON_FILE, k)
    good = pixels.where("error IS NULL").join(unreadable, "path", "left_anti").select(part(1).alias("category"), part(2).cast("int").alias("year"), part(3).alias("tile"), "column", "row", "x", "y", "value")
    at = lambda year: F.max(F.when(F.col("year") == year, F.col("value")))
    key = ["category", "tile", "column", "row"]
    both = good.groupBy(*key).agg(at(before).alias("before"), at(after).alias("after"), F.first("x").alias("x"), F.first("y").alias("y")) \
        .where("before IS NOT NULL AND after IS NOT NULL")
    both = written_once(both, "carbon_pixels")

    areas = read_table(spark, tables_dir, "areas")
    status = smallest_at_points(both, "x", "y", areas, "gap_sts", geom_col="geom").select("x", "y", F.coalesce("gap_sts", F.lit("unknown")).alias("protection"))
    return both.join(status, ["x", "y"], "left").groupBy("category", F.coalesce("protection", F.lit("none")).alias("protection")).agg(
        F.count(F.lit(1)).alias("pixels"), F.sum("before").alias(f"carbon_{before}"), F.sum("after").alias(f"carbon_{after}"),
    ).withColumn("lost_percent", share_lost(f"carbon_{before}", f"carbon_{after}"))


def marine_protection_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each country and year, the sea that became protected then and in all by then; year 0 stands for unknown."""
    reserves = parquet_rows(source_files(spark, tables_dir, "marine"), RESERVE).where(~F.col("status").eqNullSafe("Proposed"))
    covered = fill_parts(polygon_parts(reserves, ["iso3", "status_yr"], "geom"), 8, ["iso3", "status_yr"])
    first = covered.groupBy("iso3", F.col("cell").alias("h8")).agg(F.min("status_yr").alias("status_yr"))
    new = first.groupBy("iso3", "status_yr").agg(F.count(F.lit(1)).alias("new_cells")).withColumn("new_km2", F.col("new_cells") * F.lit(CELL_KM2_RES8))
    so_far = Window.partitionBy("iso3").orderBy("status_yr").rowsBetween(Window.unboundedPreceding, 0)
    return new.withColumn("total_km2", F.sum("new_km2").over(so_far))


def protected_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken blocks of protected land: neighbouring resolution-8 cells, whichever areas cover them."""
    areas = read_table(spark, tables_dir, "areas")
    covered = written_once(area_cells(areas, 8).select("fid", "h8").distinct(), "area_cells")
    blocks = written_once(connected_cells(covered, "h8", 8), "cell_blocks")
    held = covered.join(areas.select("fid", F.col("gap_sts").isin(STRICT).alias("strict")), "fid").join(blocks, "h8")
    cells = held.groupBy("block", "h8").agg(F.max(F.coalesce("strict", F.lit(False))).alias("strict")).groupBy("block").agg(
        F.count(F.lit(1)).alias("cells"), F.count_if("strict").alias("strict_cells"))
    features = held.select("block", "fid").distinct().groupBy("block").agg(F.count(F.lit(1)).alias("features"))
    return cells.join(features, "block").select("block", "cells", (F.col("cells") * F.lit(CELL_KM2_RES8)).alias("area_km2"), "features", "strict_cells")
