"""Jobs over protected-area polygons: cell tables, coverage, attributes and publishing."""

from __future__ import annotations

import hashlib
import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.functions import cells as C
from cellframe.functions import geom as G
from cellframe.operators.polyfill import fill_arrays, fill_parts, geometry_column, polygon_parts
from cellframe.operators.rowids import dense_row_ids
from cellframe.plans.occurrences import LAT, LON, valid_points
from cellframe.plans.ranges import THREATENED, layers_with_cells, most_severe_category
from cellframe.sources import hexstore
from cellframe.sources.geoparquet import write_geoparquet
from cellframe.sources.tables import output_path, read_table, written_once

AREA_ATTRS = ["fid", "unit_nm", "featclass", "gap_sts", "own_type", "mang_name", "pub_access", "state_nm",
              "gis_acres"]
CODED = ["own_type", "mang_name", "pub_access", "gap_sts", "featclass"]
STRICT = ["1", "2"]
# A sketch has 2^17 counters, for a standard error of about 0.3 %.
SKETCH_BITS = 17


def area_parts_table(areas: DataFrame) -> DataFrame:
    """Polygon parts of every area, found through its geometry column."""
    return polygon_parts(areas, ["fid"], geometry_column(areas))


def area_cells(areas: DataFrame, res: int = 8) -> DataFrame:
    """(fid, part, h{res}): one row per feature part and cell whose centre is inside."""
    return fill_parts(area_parts_table(areas), res, ["fid"]).select("fid", "part", F.col("cell").alias(f"h{res}"))


def area_hex_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protected areas as a resolution-8 cell table (per part and cell), written by h0."""
    areas = read_table(spark, tables_dir, "areas")
    cells = fill_arrays(area_parts_table(areas), 8, ["fid"]).join(areas.select(*AREA_ATTRS), "fid")
    out = cells.select(*AREA_ATTRS, F.explode("cells").alias("h8")).withColumn("h0", C.parent("h8", 0))
    path = output_path(spark, "area_hex_index", tables_dir)
    hexstore.write_partitioned(out, path, ["h0"])
    return spark.read.parquet(path).select(*AREA_ATTRS, "h8", F.col("h0").cast("bigint"))


def coverage_sketches(cells: DataFrame) -> DataFrame:
    """(h0, gap_sts, sketch): HyperLogLog sketches of the distinct cells, which can be merged over regions and statuses."""
    return cells.groupBy(F.col("h0").cast("bigint").alias("h0"), "gap_sts").agg(F.hll_sketch_agg("h8", SKETCH_BITS).alias("sketch"))


def existing_area_index(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the area cell table, which is built only where there is none yet."""
    path = output_path(spark, "area_hex_index", tables_dir)
    if hexstore.existing_partitions(spark, path).isEmpty():
        area_hex_index(spark, tables_dir)
    return path


def area_chunk_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area cell table merged from its partition files into one unpartitioned table."""
    src = existing_area_index(spark, tables_dir)
    dst = output_path(spark, "area_chunk_merge", tables_dir)
    table = spark.read.parquet(src).select(*AREA_ATTRS, "h8", F.col("h0").cast("bigint"))
    table.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def migrate_column(spark: SparkSession, src: str, dst: str, old: str, new: str) -> DataFrame:
    """Rename a column across an h0-partitioned table whose partitions may differ.

    Each partition's schema is checked (metadata only): one already using the
    new name is taken as is, one with neither name fails the job. The data is
    then read once with merged schemas and rewritten by h0 to a new folder.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("migration must write to a new folder")
    for (h0,) in hexstore.existing_partitions(spark, src).collect():
        names = spark.read.parquet(f"{src}/h0={h0}").columns
        if old not in names and new not in names:
            raise ValueError(f"partition h0={h0} has neither {old} nor {new}")
    base = spark.read.option("mergeSchema", "true").parquet(src)
    cols = base.columns
    a = F.col(old) if old in cols else F.lit(None).cast("string")
    b = F.col(new) if new in cols else F.lit(None).cast("string")
    out, seen = [], False
    for c in cols:
        if c in (old, new):
            if not seen:
                out.append(F.coalesce(b, a).alias(new))
                seen = True
        else:
            out.append(F.col(c))
    migrated = base.select(*out)
    hexstore.write_partitioned(migrated, dst, ["h0"])
    return hexstore.read_partitioned(spark, dst, migrated.schema)


def area_column_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename unit_nm to unit_name across the area cell table, accepting migrated partitions."""
    src = existing_area_index(spark, tables_dir)
    dst = output_path(spark, "area_column_migration", tables_dir)
    table = migrate_column(spark, src, dst, "unit_nm", "unit_name")
    cols = ["fid", "unit_name", "featclass", "gap_sts", "own_type", "mang_name", "pub_access", "state_nm",
            "gis_acres", "h8"]
    return table.select(*cols, F.col("h0").cast("bigint"))


def area_cell_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per part of every area, the array of resolution-8 cells whose centres it contains."""
    areas = read_table(spark, tables_dir, "areas")
    parts = area_parts_table(areas)
    cells = fill_arrays(parts, 8, ["fid"]).groupBy("fid", "part").agg(F.flatten(F.collect_list("cells")).alias("cells"))
    out = parts.select("fid", "part").join(cells, ["fid", "part"], "left")
    arr = F.coalesce(F.col("cells"), F.array().cast("array<bigint>"))
    return out.select("fid", "part", F.size(arr).alias("n_cells"), arr.alias("cells"))


def area_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per polygon part with its WKB, ring and vertex counts."""
    areas = read_table(spark, tables_dir, "areas")
    parts = area_parts_table(areas)
    return parts.join(areas.select("fid", "unit_nm", "state_nm"), "fid").select(
        "fid", "part", "unit_nm", "state_nm", "n_rings", "n_vertices", F.col("part_wkb").alias("geom"))


def vertex_counts(areas: DataFrame) -> DataFrame:
    """Per feature: vertices (closing points included), parts and rings; 0 for null or empty."""
    parts = area_parts_table(areas)
    per = parts.groupBy("fid").agg(F.sum("n_vertices").cast("bigint").alias("n_vertices"),
                                   F.count(F.lit(1)).cast("int").alias("n_parts"),
                                   F.sum("n_rings").cast("int").alias("n_rings"))
    return areas.select("fid").join(per, "fid", "left").fillna(0, ["n_vertices", "n_parts", "n_rings"])


def area_complexity_report(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k features with the most vertices per state."""
    areas = read_table(spark, tables_dir, "areas")
    v = vertex_counts(areas).join(areas.select("fid", "state_nm", "unit_nm"), "fid")
    w = Window.partitionBy("state_nm").orderBy(F.desc("n_vertices"), F.asc("fid"))
    return v.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "state_nm", "rank", "fid", "unit_nm", "n_vertices", "n_parts", "n_rings")


def area_adaptive_fill(spark: SparkSession, tables_dir: str, max_vertices: int = 10000) -> DataFrame:
    """Fill at resolution 10, or at resolution 8 for features above max_vertices."""
    areas = read_table(spark, tables_dir, "areas")
    counts = vertex_counts(areas).select("fid", F.col("n_vertices").alias("__nv"))
    parts = area_parts_table(areas).join(counts, "fid").withColumn(
        "__r", F.when(F.col("__nv") > max_vertices, 8).otherwise(10))
    cells = fill_parts(parts, 10, ["fid"], res_col="__r")
    fine = F.col("res") == 10
    return cells.select(
        "fid", "res", F.when(fine, F.col("cell")).alias("h10"), F.when(fine, C.parent("cell", 9)).alias("h9"),
        F.when(fine, C.parent("cell", 8)).otherwise(F.col("cell")).alias("h8"), C.parent("cell", 0).alias("h0"))


def _feature_cells(areas: DataFrame) -> DataFrame:
    """Distinct (fid, h8): each feature's cells, once per feature."""
    return area_cells(areas, 8).select("fid", "h8").distinct()


def covered_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, exact distinct cells and km2 covered by GAP 1 or 2 areas."""
    areas = read_table(spark, tables_dir, "areas").where(F.col("gap_sts").isin(STRICT))
    cells = area_cells(areas, 8).select("h8").distinct().agg(F.count(F.lit(1)).alias("cells"))
    feats = areas.agg(F.count(F.lit(1)).alias("features"))
    return feats.crossJoin(cells).withColumn("area_km2", F.col("cells") * F.lit(G.CELL_KM2_RES8))


def covered_area_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cells and km2 per GAP status, from sketches stored beside the area cell table.

    They are made once for each version of that table, which its file names tell.
    """
    table = spark.read.parquet(existing_area_index(spark, tables_dir))
    version = hashlib.sha1("\n".join(sorted(table.inputFiles())).encode()).hexdigest()[:12]
    path = output_path(spark, "area_sketches", tables_dir, version)
    if hexstore.existing_partitions(spark, path).isEmpty():
        coverage_sketches(table).write.mode("overwrite").parquet(path)
    sketches = spark.read.schema("h0 bigint, gap_sts string, sketch binary").parquet(path)
    merged = sketches.groupBy("gap_sts").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cells"))
    return merged.withColumn("area_km2", F.col("cells") * F.lit(G.CELL_KM2_RES8))


def protection_ratio(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Cells where GAP 1-2 acreage exceeds `threshold` of all protected acreage touching them."""
    areas = read_table(spark, tables_dir, "areas")
    fc = _feature_cells(areas).join(areas.select("fid", "gap_sts", "gis_acres"), "fid")
    per = fc.groupBy("h8").agg(
        F.sum(F.when(F.col("gap_sts").isin(STRICT), F.col("gis_acres"))).cast("bigint").alias("protected"),
        F.sum("gis_acres").cast("bigint").alias("total"))
    ratio = F.when(F.col("total") != 0, F.col("protected") / F.col("total"))
    return per.withColumn("ratio", ratio).where((F.col("protected") > 0) & (F.col("ratio") > threshold))


def species_protection_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per species: range cells, those inside GAP 1-2 areas, and the percentage."""
    rc = read_table(spark, tables_dir, "range_cells")
    areas = read_table(spark, tables_dir, "areas").where(F.col("gap_sts").isin(STRICT))
    protected = area_cells(areas, 8).select("h8").distinct().withColumn("__p", F.lit(1))
    rng = rc.select("taxon_id", "h8").distinct().join(protected, "h8", "left")
    per = rng.groupBy("taxon_id").agg(F.count(F.lit(1)).alias("range_cells"),
                                      F.count("__p").alias("protected_cells"))
    cat = rc.groupBy("taxon_id").agg(most_severe_category().alias("category"))
    return per.join(cat, "taxon_id").select(
        "taxon_id", "category", "range_cells", "protected_cells",
        (F.lit(100.0) * F.col("protected_cells") / F.col("range_cells")).alias("percent"))


def wetland_protection_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wetland class: rows, cells, protected cells and their areas in hectares."""
    wet = layers_with_cells(spark, tables_dir).where(
        (F.col("layer") == "wetland_class") & F.col("value").isNotNull())
    wet = wet.select(F.col("value").cast("int").alias("class"), "h8")
    areas = read_table(spark, tables_dir, "areas")
    protected = area_cells(areas, 8).select("h8").distinct().withColumn("__p", F.lit(1))
    rows = wet.groupBy("class").agg(F.count(F.lit(1)).alias("rows"))
    cells = wet.where(F.col("h8").isNotNull()).select("class", "h8").distinct().join(protected, "h8", "left") \
        .groupBy("class").agg(F.count(F.lit(1)).alias("cells"), F.count("__p").alias("protected_cells"))
    ha = 100.0 * G.CELL_KM2_RES8
    return rows.join(cells, "class", "left").fillna(0, ["cells", "protected_cells"]).select(
        "class", "rows", "cells", "protected_cells", (F.col("cells") * F.lit(ha)).alias("area_ha"),
        (F.col("protected_cells") * F.lit(ha)).alias("protected_ha"))


def occurrence_area_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations and species inside each area via resolution-8 cells.

    Points are pre-aggregated per (cell, species) before the join with the
    area cells, so the shuffle carries distinct cells.
    """
    occ = valid_points(read_table(spark, tables_dir, "occurrences").select(LAT, LON, "species"))
    per = occ.withColumn("h8", C.point_cell(LAT, LON, 8)).groupBy("h8", "species").agg(
        F.count(F.lit(1)).alias("n"))
    areas = read_table(spark, tables_dir, "areas")
    j = _feature_cells(areas).join(per, "h8")
    return j.groupBy("fid").agg(F.sum("n").cast("bigint").alias("n"), F.countDistinct("species").alias("species"))


def area_group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and acreage per (state, GAP status), at feature grain."""
    a = read_table(spark, tables_dir, "areas")
    return a.groupBy("state_nm", "gap_sts").agg(
        F.count(F.lit(1)).alias("units"), F.sum("gis_acres").cast("bigint").alias("acres"),
        F.avg("gis_acres").alias("mean_acres"))


def area_code_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels for the five coded attributes from the lookup table (small, broadcast)."""
    a = read_table(spark, tables_dir, "areas")
    codes = read_table(spark, tables_dir, "area_codes").dropDuplicates(["domain", "code"])
    out = a.select("fid", *CODED)
    for c in CODED:
        dim = codes.where(F.col("domain") == c).select(F.col("code").alias(c), F.col("dom").alias(f"{c}_label"))
        out = out.join(F.broadcast(dim), c, "left")
    return out.select("fid", *[x for c in CODED for x in (c, f"{c}_label")])


def area_name_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas named '...Wilderness...' but not '...Study...', Fee or Designation, with a GAP status."""
    a = read_table(spark, tables_dir, "areas")
    cond = (F.col("unit_nm").contains("Wilderness") & ~F.col("unit_nm").contains("Study")
            & F.col("featclass").isin("Fee", "Designation") & F.col("gap_sts").isNotNull())
    return a.where(F.coalesce(cond, F.lit(False))).select("fid", "unit_nm", "featclass", "gap_sts", "state_nm",
                                                           "gis_acres")


def area_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acreage rolled up units -> managers -> states -> total, with a level column."""
    a = read_table(spark, tables_dir, "areas")
    r = a.rollup("state_nm", "mang_name", "unit_nm").agg(
        F.count(F.lit(1)).alias("units"), F.sum("gis_acres").cast("bigint").alias("acres"),
        F.grouping_id().alias("__g"))
    level = F.when(F.col("__g") == 0, 3).when(F.col("__g") == 1, 2).when(F.col("__g") == 3, 1).otherwise(0)
    return r.select(level.alias("level"), "state_nm", "mang_name", "unit_nm", "units", "acres")


def area_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based row ids in (state_nm, fid) order."""
    a = read_table(spark, tables_dir, "areas").select("fid", "state_nm")
    return dense_row_ids(a, [F.asc_nulls_first("state_nm"), F.asc("fid")]).select("fid", "state_nm", "row_id")


def numbered_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All features with their 0-based `position` in fid order, written once for any number of chunks.

    Features that share a fid follow each other in the order of their other attributes.
    """
    a = read_table(spark, tables_dir, "areas").select(*AREA_ATTRS)
    return written_once(dense_row_ids(a, AREA_ATTRS, "position"), "numbered_areas")


def area_chunks(spark: SparkSession, tables_dir: str, index: int = 0, size: int = 100,
                numbered: DataFrame | None = None) -> DataFrame:
    """Chunk `index` of `size` features in fid order (empty past the end).

    Jobs that take many chunks call `numbered_areas` once and pass its result, so
    that each chunk is a range of positions that the scan can skip to.
    """
    rows = numbered_areas(spark, tables_dir) if numbered is None else numbered
    return rows.where((F.col("position") >= index * size) & (F.col("position") < (index + 1) * size)).select(*AREA_ATTRS)


def state_acre_totals_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee against easement acreage per state, a missing side counting as zero."""
    a = read_table(spark, tables_dir, "areas")

    def side(cls, name):
        return a.where(F.col("featclass") == cls).groupBy("state_nm").agg(
            F.count(F.lit(1)).alias(f"{name}_units"), F.sum("gis_acres").cast("bigint").alias(f"{name}_acres"))

    j = side("Fee", "fee").join(side("Easement", "easement"), "state_nm", "full")
    j = j.fillna(0, ["fee_units", "fee_acres", "easement_units", "easement_acres"])
    return j.select("state_nm", "fee_units", "fee_acres", "easement_units", "easement_acres",
                    (F.col("fee_acres") - F.col("easement_acres")).alias("difference"))


def area_code_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and the sorted codes (with their labels) per lookup domain."""
    codes = read_table(spark, tables_dir, "area_codes")
    g = codes.groupBy("domain").agg(F.count(F.lit(1)).alias("rows"),
                                    F.sort_array(F.collect_list(F.struct(F.col("code").cast("binary").alias("k"),
                                                                         "code", "dom"))).alias("__s"))
    return g.select("domain", "rows", F.col("__s.code").alias("codes"), F.col("__s.dom").alias("labels"))


def lookup_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup domain written as its own ZSTD Parquet table; rows written per domain.

    A domain whose write fails is logged and reported with null rows, and the others go on.
    """
    codes = read_table(spark, tables_dir, "area_codes")
    root = output_path(spark, "lookup_extract", tables_dir)
    domains = [r[0] for r in codes.select("domain").distinct().collect()]
    done = []
    for d in domains:
        path = f"{root}/{d}.parquet"
        try:
            codes.where(F.col("domain") == d).select("code", "dom").write.mode("overwrite") \
                .option("compression", "zstd").parquet(path)
            done.append((d, path))
        except Exception:
            logging.exception("could not write the code list %s", d)
            done.append((d, None))
    frames = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(d).alias("domain"), "rows")
              if p else spark.createDataFrame([(d, None)], "domain string, rows bigint") for d, p in done]
    out = spark.createDataFrame([], "domain string, rows bigint")
    for f in frames:
        out = out.unionByName(f)
    return out


def _geoparquet_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    geoms, boxes = [], []
    for g in pdf["geom"]:
        if g is None:
            geoms.append(None)
            boxes.append(None)
            continue
        gtype, parts = G.parse_wkb(g)
        geoms.append(G.multipolygon_wkb(parts) if gtype == G.WKB_POLYGON else bytes(g))
        bb = G.bbox_of(parts)
        boxes.append(None if bb is None else {"xmin": bb[0], "ymin": bb[1], "xmax": bb[2], "ymax": bb[3]})
    out = pdf.drop(columns=["geom"]).copy()
    out["geom"] = geoms
    out["bbox"] = boxes
    return out


def area_geoparquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas as GeoParquet: multipolygon WKB, recomputed bbox, ZSTD level 15, 100,000-row groups."""
    a = read_table(spark, tables_dir, "areas").select(*AREA_ATTRS, "geom")
    bbox_t = T.StructType([T.StructField(n, T.DoubleType()) for n in ("xmin", "ymin", "xmax", "ymax")])
    schema = T.StructType([a.schema[c] for c in AREA_ATTRS] + [T.StructField("geom", T.BinaryType()),
                                                               T.StructField("bbox", bbox_t)])
    feats = a.mapInPandas(lambda it: (_geoparquet_rows(p) for p in it), schema)
    folder = output_path(spark, "area_geoparquet", tables_dir)
    path = write_geoparquet(feats, folder, "geom", ["MultiPolygon"], "bbox")
    return spark.read.schema(schema).parquet(path)


# Reference SQL (DuckDB) for feature counts and acreage per state and GAP status.
AREA_GROUP_TOTALS_SQL = """
SELECT state_nm, gap_sts, count(*) AS units, sum(gis_acres) AS acres, avg(gis_acres) AS mean_acres
FROM areas GROUP BY state_nm, gap_sts
"""

# Reference SQL (DuckDB) for fee against easement acreage per state.
STATE_ACRE_TOTALS_COMPARE_SQL = """
WITH f AS (SELECT state_nm, count(*) AS u, sum(gis_acres) AS a FROM areas WHERE featclass = 'Fee' GROUP BY 1),
     e AS (SELECT state_nm, count(*) AS u, sum(gis_acres) AS a FROM areas WHERE featclass = 'Easement' GROUP BY 1)
SELECT coalesce(f.state_nm, e.state_nm) AS state_nm, coalesce(f.u, 0) AS fee_units, coalesce(f.a, 0) AS fee_acres,
       coalesce(e.u, 0) AS easement_units, coalesce(e.a, 0) AS easement_acres,
       coalesce(f.a, 0) - coalesce(e.a, 0) AS difference
FROM f FULL OUTER JOIN e ON f.state_nm = e.state_nm
"""

# Reference SQL (DuckDB) for the Wilderness name and attribute filter.
AREA_NAME_FILTER_SQL = """
SELECT fid, unit_nm, featclass, gap_sts, state_nm, gis_acres FROM areas
WHERE contains(unit_nm, 'Wilderness') AND NOT contains(unit_nm, 'Study')
  AND featclass IN ('Fee', 'Designation') AND gap_sts IS NOT NULL
"""

# Reference SQL (DuckDB) for the first hundred features in fid order.
AREA_CHUNKS_SQL = """
SELECT fid, unit_nm, featclass, gap_sts, own_type, mang_name, pub_access, state_nm, gis_acres
FROM areas ORDER BY ALL NULLS FIRST LIMIT 100
"""

# Reference SQL (DuckDB) for dense row numbers in state and fid order.
AREA_ROW_IDS_SQL = """
SELECT fid, state_nm, row_number() OVER (ORDER BY state_nm NULLS FIRST, fid NULLS FIRST) - 1 AS row_id FROM areas
"""
