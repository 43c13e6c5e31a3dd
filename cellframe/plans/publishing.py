"""Publishing polygons: geometry repair, GeoJSON files and map tiles."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions import geom as G
from cellframe.functions import rings as R
from cellframe.operators.tiling import cut_further, thin_tiles, tile_features
from cellframe.plans.areas import AREA_ATTRS
from cellframe.plans.sites import site_conflation
from cellframe.sources.geojson import read_feature_lines, write_collections, write_features
from cellframe.sources.tables import output_path, read_table, written_once

SITE_PROPERTIES = "ramsarid int, site_name string, country string, area_ha double, source string"
# First and last zoom at which each level of divisions is drawn.
ZOOM_BANDS = {"country": (0, 2), "region": (3, 4), "county": (5, 7), "locality": (8, 12)}


def mend_geometries(polygons: DataFrame, key: str) -> DataFrame:
    """(key, geom, status): polygons without open, degenerate or self-crossing rings.

    Status is `valid` for a geometry that stays as it was, `repaired` for a
    changed one, `failed` where nothing with an area is left or rings of one part
    still cross each other (the geometry is then the original), and `missing` for
    a null or empty one. Ground covered by the even-odd rule stays the same.
    """
    def mend(wkb):
        gtype, parts = G.parse_wkb(wkb)
        if not parts:
            return wkb, "missing"
        mended = [good for part in parts for good in R.mend_part(part)]
        if not mended or any(R.rings_cross(part) for part in mended):
            return wkb, "failed"
        same = len(mended) == len(parts) and all(
            len(a) == len(b) and all(r.shape == s.shape and (r == s).all() for r, s in zip(a, b)) for a, b in zip(mended, parts))
        return (wkb, "valid") if same else (G.multipolygon_wkb(mended), "repaired")

    def run(batches):
        for batch in batches:
            rows = [(k, *mend(wkb)) for k, wkb in zip(batch[key], batch["geom"])]
            yield pd.DataFrame(rows, columns=[key, "geom", "status"])

    return polygons.select(key, "geom").mapInPandas(run, f"{key} {polygons.schema[key].dataType.simpleString()}, geom binary, status string")


def area_geometry_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protected areas with valid polygons, and whether each was valid, repaired or beyond repair."""
    return mend_geometries(read_table(spark, tables_dir, "areas"), "fid")


def area_antimeridian_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protected areas cut into parts on each side of the 180th meridian where they cross it."""
    def run(batches):
        for batch in batches:
            rows = []
            for fid, wkb in zip(batch["fid"], batch["geom"]):
                parts = G.parse_wkb(wkb)[1]
                split = R.split_antimeridian(parts)
                crosses = any(a is not b for a, b in zip(split, parts))
                rows.append((fid, G.multipolygon_wkb(split) if crosses else wkb, crosses))
            yield pd.DataFrame(rows, columns=["fid", "geom", "crosses"])

    return read_table(spark, tables_dir, "areas").select("fid", "geom").mapInPandas(run, "fid bigint, geom binary, crosses boolean")


def area_geojsonseq_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protected areas as GeoJSON, one feature a line, read back from the files."""
    areas = read_table(spark, tables_dir, "areas")
    path = output_path(spark, "area_geojsonseq_export", tables_dir)
    write_features(areas, path, "geom", AREA_ATTRS)
    properties = ", ".join(f"{c} {areas.schema[c].dataType.simpleString()}" for c in AREA_ATTRS)
    return read_feature_lines(spark, path, properties).select("properties.*", "geometry")


def site_geojson_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wetland sites as FeatureCollections with their bounding boxes, read back from the files."""
    path = output_path(spark, "site_geojson_export", tables_dir)
    properties = [field.split()[0] for field in SITE_PROPERTIES.split(", ")]
    write_collections(site_conflation(spark, tables_dir), path, "geometry", properties, bbox=True)
    return read_feature_lines(spark, path, SITE_PROPERTIES).select("properties.*", "geometry")


def zoom_band_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divisions of all levels in one feature file, each tagged with the zooms at which its level is drawn."""
    divisions = read_table(spark, tables_dir, "divisions")
    bands = F.create_map(*[F.lit(v) for level, band in ZOOM_BANDS.items() for v in (level, f'{{"minzoom":{band[0]},"maxzoom":{band[1]}}}')])
    drawn = divisions.where(F.col("subtype").isin(list(ZOOM_BANDS))).select(
        "id", "subtype", "country", F.col("names.primary").alias("name"), "geometry", bands[F.col("subtype")].alias("band"))
    path = output_path(spark, "zoom_band_merge", tables_dir)
    write_features(drawn, path, "geometry", ["id", "subtype", "country", "name"], tippecanoe=F.col("band"))
    lines = spark.read.schema("properties struct<id:string,subtype:string>, tippecanoe struct<minzoom:int,maxzoom:int>").json(path)
    return lines.select("properties.*", "tippecanoe.*")


def area_tiles(spark: SparkSession, tables_dir: str, max_zoom: int = 12) -> DataFrame:
    """Protected areas clipped to the web-mercator tiles of zooms 0 to `max_zoom`, written as a table."""
    path = output_path(spark, "area_tiles", tables_dir)
    tile_features(read_table(spark, tables_dir, "areas"), "fid", max_zoom).write.mode("overwrite").partitionBy("zoom").parquet(path)
    return spark.read.schema("fid bigint, x int, y int, geom binary, zoom int").parquet(path).select("fid", "zoom", "x", "y", "geom")


def thinned_pyramid(polygons: DataFrame, key: str, budget: int, max_zoom: int, last_zoom: int) -> DataFrame:
    """Tile pieces with at most `budget` a tile; zooms are added beyond `max_zoom` while tiles there still lose some.

    `last_zoom` ends that. Places with many equal features never thin out by zooming in.
    """
    levels = [written_once(tile_features(polygons, key, max_zoom), "tile_pieces")]
    for zoom in range(max_zoom, last_zoom):
        deepest = levels[-1].where(F.col("zoom") == zoom)
        if deepest.groupBy("x", "y").count().where(F.col("count") > budget).isEmpty():
            break
        levels.append(written_once(cut_further(deepest, key, zoom, zoom + 1).where(F.col("zoom") == zoom + 1), "tile_pieces"))
    pieces = levels[0]
    for level in levels[1:]:
        pieces = pieces.unionByName(level)
    return thin_tiles(pieces, key, budget)


def tile_thinning(spark: SparkSession, tables_dir: str, budget: int = 50, max_zoom: int = 8, last_zoom: int = 12) -> DataFrame:
    """Protected areas on map tiles of at most `budget` features, with more zooms where tiles are still too full."""
    return thinned_pyramid(read_table(spark, tables_dir, "areas"), "fid", budget, max_zoom, last_zoom).select("fid", "zoom", "x", "y", "geom")
