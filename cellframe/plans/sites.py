"""Wetland sites: geometry conflation from polygons, fuzzy name matches and centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.operators.substrings import contained_names
from cellframe.sources.tables import output_path, read_table, refuse_same_path

SITE_COLS = ["ramsarid", "site_name", "country", "area_ha", "designated"]
MIN_SCORE = 0.4


def ramsar_candidates(candidates: DataFrame) -> DataFrame:
    """Protected-area records designated under the Ramsar convention (case-sensitive)."""
    return candidates.where(F.col("desig").contains("Ramsar") | F.col("desig_eng").contains("Ramsar"))


def area_score(a, b):
    """1 below 10% relative difference, 0.5 below 30%, else 0; 0 with a null or two zeros."""
    d = F.abs(a - b) / F.greatest(a, b)
    both_zero = (a == 0) & (b == 0)
    return (F.when(a.isNull() | b.isNull() | both_zero, 0.0)
            .when(d < 0.1, 1.0).when(d < 0.3, 0.5).otherwise(0.0))


def name_pairs(sites: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pairs of a site name and a candidate name (`s`, `c`): equal (score 1.0), or one within the other (0.8)."""
    contained = contained_names(sites.select(F.col("s").alias("part")), candidates.select(F.col("c").alias("whole")))
    containing = contained_names(candidates.select(F.col("c").alias("part")), sites.select(F.col("s").alias("whole")))
    equal = sites.select("s").distinct().join(candidates.select("c").distinct(), F.col("s") == F.col("c"))
    return equal.select("s", "c", F.lit(1.0).alias("name_score")).unionByName(
        contained.select(F.col("part").alias("s"), F.col("whole").alias("c"), F.lit(0.8).alias("name_score"))).unionByName(
        containing.select(F.col("whole").alias("s"), F.col("part").alias("c"), F.lit(0.8).alias("name_score")))


def fuzzy_pairs(sites: DataFrame, candidates: DataFrame, area_factor: float = 1.0) -> DataFrame:
    """Site/candidate pairs whose cleaned names are equal (1.0) or one contains the other (0.8).

    Names are lower-cased and trimmed; empty names never match. Containment is
    literal. Names are paired first, each once, and then joined with their rows.
    """
    s = sites.select("ramsarid", "site_name", "area_ha",
                     F.lower(F.trim(F.col("site_name"))).alias("s")).where(F.col("s") != "")
    c = ramsar_candidates(candidates).select(
        "wdpaid", "name", "rep_area", F.lower(F.trim(F.col("name"))).alias("c")).where(F.col("c") != "")
    ascore = area_score(F.col("area_ha"), F.col("rep_area") * F.lit(area_factor))
    return name_pairs(s, c).join(s, "s").join(c, "c").select(
        "ramsarid", "wdpaid", "site_name", "name", "name_score", ascore.alias("area_score")).withColumn(
        "total_score", (F.col("name_score") + F.col("area_score")) / 2.0)


def fuzzy_site_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored pair of a wetland site and a Ramsar-designated candidate."""
    return fuzzy_pairs(read_table(spark, tables_dir, "sites"), read_table(spark, tables_dir, "candidates"))


def best_matches(pairs: DataFrame) -> DataFrame:
    """Per site, every pair with the site's top score when that score is at least 0.4."""
    w = Window.partitionBy("ramsarid")
    return pairs.withColumn("__max", F.max("total_score").over(w)).where(
        (F.col("total_score") == F.col("__max")) & (F.col("__max") >= MIN_SCORE)).drop("__max")


def best_site_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-scoring Ramsar candidates per site, ties kept."""
    return best_matches(fuzzy_site_match(spark, tables_dir)).select("ramsarid", "wdpaid", "name", "total_score")


def sites_without_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites with no polygon row in site_shapes (null-geometry polygon rows count as present)."""
    sites = read_table(spark, tables_dir, "sites")
    polys = read_table(spark, tables_dir, "site_shapes").where(F.col("kind") == "polygon").select("ramsarid")
    return sites.join(polys, "ramsarid", "left_anti").select(*SITE_COLS)


def conflate(sites: DataFrame, shapes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every site with a geometry: its polygons, else best matches, else centroids, tagged by source."""
    info = sites.select("ramsarid", "site_name", "country", "area_ha")
    polys = shapes.where(F.col("kind") == "polygon")
    original = polys.join(info, "ramsarid", "left").select(
        "ramsarid", "site_name", "country", "area_ha", "geometry", F.lit("original").alias("source"))
    missing = sites.join(polys.select("ramsarid"), "ramsarid", "left_anti")
    best = best_matches(fuzzy_pairs(missing, candidates))
    geoms = ramsar_candidates(candidates).select("wdpaid", F.col("shape").alias("geometry"))
    wdpa = best.select("ramsarid", "wdpaid").join(geoms, "wdpaid").join(info, "ramsarid").select(
        "ramsarid", "site_name", "country", "area_ha", "geometry", F.lit("WDPA").alias("source"))
    rest = missing.join(best.select("ramsarid"), "ramsarid", "left_anti")
    cents = shapes.where(F.col("kind") == "centroid").select("ramsarid", "geometry")
    centroid = rest.select("ramsarid").join(cents, "ramsarid").join(info, "ramsarid").select(
        "ramsarid", "site_name", "country", "area_ha", "geometry", F.lit("centroid").alias("source"))
    return original.unionByName(wdpa).unionByName(centroid)


def site_conflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflated site geometries written as Parquet (never over an input)."""
    out = conflate(read_table(spark, tables_dir, "sites"), read_table(spark, tables_dir, "site_shapes"),
                   read_table(spark, tables_dir, "candidates"))
    path = output_path(spark, "site_conflation", tables_dir)
    base = tables_dir.rstrip("/")
    refuse_same_path(path, *[f"{base}/{t}.parquet" for t in ("sites", "site_shapes", "candidates")])
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def conflation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the conflated table was assembled, as (metric, value) text pairs."""
    conf = site_conflation(spark, tables_dir)
    sites = read_table(spark, tables_dir, "sites")
    s = sites.agg(F.count(F.lit(1)).alias("n_sites"))
    c = conf.agg(
        F.countDistinct(F.when(F.col("source") == "original", F.col("ramsarid"))).alias("orig"),
        F.countDistinct(F.when(F.col("source") == "WDPA", F.col("ramsarid"))).alias("wdpa"),
        F.countDistinct(F.when(F.col("source") == "centroid", F.col("ramsarid"))).alias("cent"),
        F.countDistinct("ramsarid").alias("total"), F.count(F.lit(1)).alias("geoms"))
    j = s.crossJoin(c)
    pct = F.format_number(F.round(F.lit(100.0) * F.col("total") / F.col("n_sites"), 2), 2)
    pct = F.regexp_replace(pct, ",", "")
    metrics = [
        ("Total sites in site-details", F.col("n_sites").cast("string")),
        ("Sites with original polygons", F.col("orig").cast("string")),
        ("Sites matched from WDPA", F.col("wdpa").cast("string")),
        ("Sites with centroids only", F.col("cent").cast("string")),
        ("Total sites in final dataset", F.col("total").cast("string")),
        ("Total geometries in final dataset", F.col("geoms").cast("string")),
        ("Coverage percent", pct),
    ]
    return j.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value"))
                                        for m, v in metrics])).alias("m")).select("m.*")


def sites_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites as UTF-8 CSV with a header and fixed column order; read back with that header."""
    sites = read_table(spark, tables_dir, "sites").select(*SITE_COLS)
    path = output_path(spark, "sites_csv_export", tables_dir)
    form = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    sites.write.mode("overwrite").options(**form).option("emptyValue", '""').option("nullValue", "").csv(path)
    return spark.read.options(**form).option("multiLine", True).schema(
        "ramsarid int, site_name string, country string, area_ha double, designated int").csv(path) \
        .withColumn("site_name", F.coalesce(F.col("site_name"), F.lit("")))


# Reference SQL (DuckDB) for sites without any polygon row.
SITES_WITHOUT_POLYGONS_SQL = """
SELECT ramsarid, site_name, country, area_ha, designated FROM sites
WHERE ramsarid NOT IN (SELECT ramsarid FROM site_shapes WHERE kind = 'polygon')
"""

# Reference SQL (DuckDB) for scored pairs of sites and Ramsar-designated candidates.
FUZZY_SITE_MATCH_SQL = """
WITH s AS (SELECT *, lower(trim(site_name, ' ')) AS s FROM sites),
     c AS (SELECT *, lower(trim(name, ' ')) AS c FROM candidates
           WHERE contains(desig, 'Ramsar') OR contains(desig_eng, 'Ramsar')),
     p AS (SELECT ramsarid, wdpaid, site_name, name, CASE WHEN s = c THEN 1.0 ELSE 0.8 END AS name_score,
                  CASE WHEN area_ha IS NULL OR rep_area IS NULL OR (area_ha = 0 AND rep_area = 0) THEN 0.0
                       WHEN abs(area_ha - rep_area) / greatest(area_ha, rep_area) < 0.1 THEN 1.0
                       WHEN abs(area_ha - rep_area) / greatest(area_ha, rep_area) < 0.3 THEN 0.5 ELSE 0.0 END AS area_score
           FROM s, c WHERE s <> '' AND c <> '' AND (contains(s, c) OR contains(c, s)))
SELECT ramsarid, wdpaid, site_name, name, name_score::DOUBLE, area_score::DOUBLE,
       ((name_score + area_score) / 2)::DOUBLE AS total_score FROM p
"""
