"""Boundary shapefiles and layer containers as feature tables, cells and map tiles."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions import cells as C
from cellframe.functions import geom as G
from cellframe.operators.polyfill import fill_parts, polygon_parts
from cellframe.operators.tiling import tile_features
from cellframe.plans.ranges import RANGE_MAP
from cellframe.sources.containers import layer_features
from cellframe.sources.hexstore import write_partitioned
from cellframe.sources.shapefiles import shapefile_features
from cellframe.sources.tables import output_path, read_table

DISTRICT = "area_id bigint, name string, aland bigint, awater bigint"
BOX = "xmin double, ymin double, xmax double, ymax double"


def bounding_box(wkb: str) -> Column:
    """Extent of a WKB geometry column; all null for a null or empty geometry."""
    @F.pandas_udf(BOX)
    def extent(values: pd.Series) -> pd.DataFrame:
        boxes = [G.bbox_of(G.parse_wkb(value)[1]) or [None] * 4 for value in values]
        return pd.DataFrame(boxes, columns=["xmin", "ymin", "xmax", "ymax"], dtype=float)

    return extent(wkb)


def shapefile_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readable boundary shapefiles merged into one feature table."""
    found = shapefile_features(read_table(spark, tables_dir, "shape_files"), DISTRICT)
    return found.where("error IS NULL").select("layer", "record", *[field.split()[0] for field in DISTRICT.split(", ")], "geometry")


def geopackage_layer_ingest(spark: SparkSession, tables_dir: str, layer: str = "ranges") -> DataFrame:
    """One named layer of all containers as one feature table."""
    return layer_features(read_table(spark, tables_dir, "layer_files"), layer, RANGE_MAP)


def boundary_publish(spark: SparkSession, tables_dir: str, max_zoom: int = 12) -> DataFrame:
    """Publish boundary shapefiles as features, resolution-10 cells and map tiles; what each file holds.

    The tables lie side by side as features, cells, tiles and unreadable, the
    last with the path and error of every damaged file. A rerun replaces them.
    """
    path = lambda table: output_path(spark, "boundary_publish", tables_dir, table)
    merged = shapefile_features(read_table(spark, tables_dir, "shape_files"), DISTRICT)
    merged = merged.withColumns({"feature": F.concat_ws("/", "path", "record"), "bbox": bounding_box("geometry")})
    merged.write.mode("overwrite").parquet(path("merged"))
    merged = spark.read.schema(merged.schema).parquet(path("merged"))
    merged.where("error IS NOT NULL").select("path", "error").write.mode("overwrite").parquet(path("unreadable"))
    merged.where("error IS NULL").drop("error").write.mode("overwrite").parquet(path("features"))
    features = spark.read.schema(merged.drop("error").schema).parquet(path("features"))

    attributes = features.drop("geometry", "bbox", "path", "record")
    parts = polygon_parts(features, ["feature"], "geometry")
    cells = fill_parts(parts, 10, ["feature"]).select("feature", "part", F.col("cell").alias("h10"), *[C.parent("cell", r).alias(f"h{r}") for r in (9, 8, 0)])
    cells = cells.join(attributes, "feature")
    write_partitioned(cells, path("cells"), ["h0"])
    tiles = tile_features(features, "feature", max_zoom, "geometry").join(attributes, "feature")
    tiles.write.mode("overwrite").parquet(path("tiles"))

    count = lambda rows, name: rows.groupBy("layer").agg(F.count(F.lit(1)).alias(name))
    written = spark.read.schema(cells.schema).parquet(path("cells"))
    report = features.groupBy("layer").agg(F.count(F.lit(1)).alias("features"), F.count_if(F.col("geometry").isNull()).alias("no_geometry"))
    for found in (count(parts.join(attributes, "feature"), "parts"),
                  written.groupBy("layer").agg(F.count(F.lit(1)).alias("cells"), F.countDistinct("h10").alias("distinct_cells")),
                  count(spark.read.schema(tiles.schema).parquet(path("tiles")), "tile_rows")):
        report = report.join(found, "layer", "left")
    return report.fillna(0)
