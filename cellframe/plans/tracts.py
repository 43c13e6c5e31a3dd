"""Jobs over census tracts: cell fills, point and species counts, indicator summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.functions import cells as C
from cellframe.functions import geom as G
from cellframe.operators.polyfill import fill_parts, polygon_parts
from cellframe.operators.ranks import with_percentile_ranks
from cellframe.operators.spatial import cells_in_polygons
from cellframe.plans.occurrences import LAT, LON, valid_points
from cellframe.sources.tables import output_path, read_table, written_once

TRACT_ATTRS = ["fid", "geoid", "statefp", "countyfp", "tractce", "name", "aland", "awater"]
INDICATORS = ["poverty", "unemployment", "pm25", "ozone", "diesel_pm", "asthma", "no_vehicle"]
MISSING = -999.0


def tract_fill(tracts: DataFrame, res: int = 10) -> DataFrame:
    """(fid, cell) for the cells at `res` whose centre lies inside each tract."""
    parts = polygon_parts(tracts.select("fid", "geom"), ["fid"], "geom")
    return fill_parts(parts, res, ["fid"]).select("fid", F.col("cell"))


def tract_cell_counts(tracts: DataFrame, res: int = 10) -> DataFrame:
    """Every tract with its cell count at `res` (0 when no centre falls inside) and population."""
    parts = polygon_parts(tracts.select("fid", "geom"), ["fid"], "geom")
    counts = fill_parts(parts, res, ["fid"], count_only=True).groupBy("fid").agg(
        F.sum("cells").cast("bigint").alias("cells"))
    return tracts.select("fid", "geoid", "aland", "population").join(counts, "fid", "left").withColumn(
        "cells", F.coalesce(F.col("cells"), F.lit(0).cast("bigint")))


def tract_hex_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill tracts with resolution-10 cells plus parents 9, 8 and 0, written by h0.

    Fill tasks already hold spatially close cells, so the write needs no
    further shuffle; attributes come from a join on fid.
    """
    tracts = read_table(spark, tables_dir, "tracts")
    cells = tract_fill(tracts, 10).select("fid", F.col("cell").alias("h10"))
    cells = cells.withColumns({f"h{r}": C.parent("h10", r) for r in (9, 8, 0)})
    out = cells.join(tracts.select(*TRACT_ATTRS), "fid").select(*TRACT_ATTRS, "h10", "h9", "h8", "h0")
    path = output_path(spark, "tract_hex_index", tables_dir)
    out.write.mode("overwrite").partitionBy("h0").parquet(path)
    return spark.read.parquet(path).select(*TRACT_ATTRS, "h10", "h9", "h8", F.col("h0").cast("bigint"))


def tract_cells_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write tract cells into statefp/countyfp directories; cells and tracts per county."""
    tracts = read_table(spark, tables_dir, "tracts")
    cells = tract_fill(tracts, 10).select("fid", F.col("cell").alias("h10"))
    out = cells.join(tracts.select("fid", "geoid", "statefp", "countyfp"), "fid").select(
        "geoid", "h10", C.parent("h10", 0).alias("h0"), "statefp", "countyfp")
    path = output_path(spark, "tract_cells_by_state", tables_dir)
    out.write.mode("overwrite").partitionBy("statefp", "countyfp").parquet(path)
    back = spark.read.option("basePath", path).schema(
        "geoid string, h10 bigint, h0 bigint, statefp string, countyfp string").parquet(path)
    return back.groupBy("statefp", "countyfp").agg(
        F.count(F.lit(1)).alias("cells"), F.countDistinct("geoid").alias("tracts"))


def tract_multires_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tract filled separately at resolutions 5 to 9, stacked with a res column."""
    tracts = read_table(spark, tables_dir, "tracts")
    parts = polygon_parts(tracts.select("fid", "geom"), ["fid"], "geom")
    levels = parts.crossJoin(parts.sparkSession.range(5, 10).select(F.col("id").cast("int").alias("__r")))
    cells = fill_parts(levels, 0, ["fid"], res_col="__r")
    return cells.join(tracts.select("fid", "geoid"), "fid").select(
        "fid", "geoid", "res", "cell", C.parent("cell", 0).alias("h0"))


def tract_cell_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tract: resolution-10 cells, the area they imply, and cells per km2 of land."""
    counts = tract_cell_counts(read_table(spark, tables_dir, "tracts"))
    land = F.col("aland") / F.lit(1e6)
    return counts.select(
        "geoid", "cells", (F.col("cells") * F.lit(G.CELL_KM2_RES10)).alias("hex_km2"), land.alias("land_km2"),
        F.when(F.col("aland") != 0, F.col("cells") / land).alias("cells_per_land_km2"))


def _species_in_tracts(occ: DataFrame, tracts: DataFrame) -> DataFrame:
    """(geoid, species, n): valid points by species and by the tract that holds their resolution-10 cell.

    Points are counted per cell and species first. A cell belongs to a tract when
    its centre lies inside the tract, which is what a fill tests.
    """
    pts = valid_points(occ).withColumn("h10", C.point_cell(LAT, LON, 10)).groupBy("h10", "species").agg(F.count(F.lit(1)).alias("n"))
    pts = written_once(pts, "cell_species")
    owner = cells_in_polygons(pts, "h10", tracts.select("geoid", "geom"), ["geoid"], bin_res=6, geom_col="geom")
    return pts.join(owner, "h10").groupBy("geoid", "species").agg(F.sum("n").alias("n"))


def tract_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence points and distinct species per tract via resolution-10 cells."""
    occ = read_table(spark, tables_dir, "occurrences").select(LAT, LON, "species")
    hits = _species_in_tracts(occ, read_table(spark, tables_dir, "tracts"))
    return hits.groupBy("geoid").agg(F.sum("n").alias("n"), F.count("species").alias("n_species"))


def species_per_tract(spark: SparkSession, tables_dir: str, taxon_class: str = "Aves") -> DataFrame:
    """Distinct species (null counting as one) of one class observed per tract."""
    occ = read_table(spark, tables_dir, "occurrences").where(F.col("class") == taxon_class).select(LAT, LON, "species")
    hits = _species_in_tracts(occ, read_table(spark, tables_dir, "tracts"))
    return hits.groupBy("geoid").agg(F.count(F.lit(1)).alias("species"))


def tract_zonal_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published resolution-8 layers overlaid on tracts: mean value and covered area."""
    layers = read_table(spark, tables_dir, "cell_layers").select(
        "layer", "year", "value", C.parse_cell_text("h8").alias("h8"))
    tracts = read_table(spark, tables_dir, "tracts")
    owner = cells_in_polygons(layers, "h8", tracts.select("fid", "geom"), ["fid"], bin_res=5, geom_col="geom")
    joined = layers.join(owner, "h8").join(tracts.select("fid", "geoid"), "fid")
    ha = 100.0 * G.CELL_KM2_RES8
    return joined.groupBy("geoid", "layer", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("value").alias("mean_value"), F.countDistinct("h8").alias("cells"),
    ).withColumns({"area_ha_rows": F.col("rows") * F.lit(ha), "area_ha_cells": F.col("cells") * F.lit(ha)})


def county_conservation_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protected land per county, with the bird richness, stored carbon and poverty found on it.

    Tracts, protected areas and layers meet on resolution-8 cells. Each side is
    brought to one row a cell before the join, so overlaps count once.
    """
    from cellframe.plans.areas import area_cells

    tracts = read_table(spark, tables_dir, "tracts")
    owned = tract_fill(tracts, 8).join(tracts.select("fid", "statefp", "countyfp", _clean("poverty").alias("poverty")), "fid")
    owned = owned.groupBy(F.col("cell").alias("h8"), "statefp", "countyfp").agg(F.avg("poverty").alias("poverty"))
    protected = area_cells(read_table(spark, tables_dir, "areas"), 8).select("h8").distinct().withColumn("protected", F.lit(True))
    of_layer = lambda name: F.avg(F.when(F.col("layer") == name, F.col("value")))
    layers = read_table(spark, tables_dir, "cell_layers").where(F.col("layer").isin("richness_birds", "carbon_total")) \
        .select("layer", "value", C.parse_cell_text("h8").alias("h8")).groupBy("h8") \
        .agg(of_layer("richness_birds").alias("richness"), of_layer("carbon_total").alias("carbon"))
    cells = owned.join(protected, "h8", "left").join(layers, "h8", "left")
    inside = {name: F.avg(F.when(F.col("protected"), F.col(name))).alias(name) for name in ("richness", "carbon", "poverty")}
    return cells.groupBy("statefp", "countyfp").agg(
        F.count(F.lit(1)).alias("cells"), F.count("protected").alias("protected_cells"),
        (F.count("protected") * F.lit(100.0 * G.CELL_KM2_RES8)).alias("protected_ha"), *inside.values())


def _clean(col: str):
    return F.when(F.col(col) != F.lit(MISSING), F.col(col))


def _round_half_away(c, digits: int = 2):
    return F.round(c, digits)


def tract_indicator_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County means of tract indicators (-999 as missing), rounded to 2 decimals."""
    t = read_table(spark, tables_dir, "tracts")
    return t.groupBy("statefp", "countyfp").agg(
        F.count(F.lit(1)).alias("tracts"), F.sum("population").alias("population"),
        *[_round_half_away(F.avg(_clean(c))).alias(c) for c in ("pm25", "poverty", "asthma")])


def tract_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land and water km2 and the water percentage of each tract."""
    t = read_table(spark, tables_dir, "tracts")
    total = F.col("aland") + F.col("awater")
    return t.select("geoid", (F.col("aland") / F.lit(1e6)).alias("land_km2"),
                    (F.col("awater") / F.lit(1e6)).alias("water_km2"),
                    F.when(total != 0, F.lit(100.0) * F.col("awater") / total).alias("water_pct"))


def tract_area_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean land km2 with the largest and smallest tract (ties to the smallest geoid)."""
    t = read_table(spark, tables_dir, "tracts")
    land = F.col("aland") / F.lit(1e6)
    return t.agg(
        F.sum(land).alias("total_km2"), F.avg(land).alias("mean_km2"),
        F.min_by("geoid", F.struct(-F.col("aland"), F.col("geoid"))).alias("largest"),
        F.min_by("geoid", F.struct(F.col("aland"), F.col("geoid"))).alias("smallest"))


def urban_tract_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts and percentage on each side of the 10 km2 land threshold."""
    t = read_table(spark, tables_dir, "tracts")
    urban = (F.col("aland") / F.lit(1e6)) < 10
    agg = t.agg(F.count_if(urban).alias("urban"), F.count_if(~urban).alias("rural"), F.count(F.lit(1)).alias("all"))
    sides = agg.select(F.explode(F.array(
        F.struct(F.lit("urban").alias("side"), F.col("urban").alias("tracts"), F.col("all")),
        F.struct(F.lit("rural").alias("side"), F.col("rural").alias("tracts"), F.col("all")))).alias("s"))
    return sides.select("s.side", "s.tracts", F.when(F.col("s.all") > 0, F.lit(100.0) * F.col("s.tracts") / F.col("s.all")).alias("percent"))


def top_pm25_tracts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k tracts with the highest pm25 (nulls last, geoid breaking ties)."""
    t = read_table(spark, tables_dir, "tracts")
    top = t.select("geoid", "pm25").orderBy(F.desc_nulls_last("pm25"), F.asc("geoid")).limit(k)
    w = Window.orderBy(F.desc_nulls_last("pm25"), F.asc("geoid"))
    return top.select(F.row_number().over(w).alias("rank"), "geoid", "pm25")


def tract_geoid_compose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 11-character key from zero-padded state, county and tract codes, checked against geoid."""
    t = read_table(spark, tables_dir, "tracts")
    g = F.concat(F.lpad("statefp", 2, "0"), F.lpad("countyfp", 3, "0"), F.lpad("tractce", 6, "0"))
    return t.select("fid", g.alias("geoid11"), F.coalesce(g == F.col("geoid"), F.lit(False)).alias("matches"))


def tract_theme_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile ranks of poverty, unemployment and no_vehicle, overall rank and >0.9 flags."""
    t = read_table(spark, tables_dir, "tracts")
    themes = ["poverty", "unemployment", "no_vehicle"]
    df = t.select("geoid", *[_clean(c).alias(c) for c in themes])
    df = with_percentile_ranks(df, {c: f"rank_{c}" for c in themes})
    df = df.withColumn("__sum", F.col("rank_poverty") + F.col("rank_unemployment") + F.col("rank_no_vehicle"))
    df = with_percentile_ranks(df, {"__sum": "overall"})
    flags = {f"flag_{c}": F.col(f"rank_{c}") > 0.9 for c in themes}
    flags["flag_overall"] = F.col("overall") > 0.9
    return df.withColumns(flags).select(
        "geoid", *[f"rank_{c}" for c in themes], "overall", *[f"flag_{c}" for c in themes], "flag_overall")


def tract_burden_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pollution burden x population characteristics, each scaled to 0-10.

    The exposures present (pm25, ozone, diesel_pm) are averaged as percentiles; the
    population indicators (poverty, unemployment, asthma, no_vehicle) likewise.
    Zeros are left out of the percentile and score 0. Each component is divided
    by its maximum and scaled to 10; the score is their product. Tracts with
    more than half the population indicators missing, without any known exposure,
    or with fewer than 50 people get no score.
    """
    t = read_table(spark, tables_dir, "tracts")
    exposures = ["pm25", "ozone", "diesel_pm"]
    population = ["poverty", "unemployment", "asthma", "no_vehicle"]
    df = t.select("geoid", "population", *[_clean(c).alias(c) for c in exposures + population])
    df = df.withColumns({f"__nz_{c}": F.when(F.col(c) != 0, F.col(c)) for c in exposures + population})
    df = with_percentile_ranks(df, {f"__nz_{c}": f"p_{c}" for c in exposures + population})
    df = df.withColumns({f"p_{c}": F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(f"p_{c}")) for c in exposures + population})
    exposures_present = sum(F.col(f"p_{c}").isNotNull().cast("int") for c in exposures)
    burden = sum(F.coalesce(F.col(f"p_{c}"), F.lit(0.0)) for c in exposures) / F.nullif(exposures_present, F.lit(0))
    pop_present = sum(F.col(f"p_{c}").isNotNull().cast("int") for c in population)
    popchar = sum(F.coalesce(F.col(f"p_{c}"), F.lit(0.0)) for c in population) / F.greatest(pop_present, F.lit(1))
    df = written_once(df.select("geoid", "population", burden.alias("burden"), popchar.alias("popchar"),
                                pop_present.alias("__present")), "burden_parts")
    top = df.agg(F.max("burden").alias("burden"), F.max("popchar").alias("popchar")).first()

    def scaled(part):
        return F.lit(10.0) * F.col(part) / F.nullif(F.lit(top[part]).cast("double"), F.lit(0.0))

    df = df.withColumns({"burden_score": scaled("burden"), "popchar_score": scaled("popchar")})
    ok = (F.col("__present") >= 2) & (F.col("population") >= 50)
    return df.select("geoid", F.when(ok, F.col("burden_score")).alias("burden_score"),
                     F.when(ok, F.col("popchar_score")).alias("popchar_score"),
                     F.when(ok, F.col("burden_score") * F.col("popchar_score")).alias("score"))


# Reference SQL (DuckDB) for land/water areas and water share per tract.
TRACT_MEASURES_SQL = """
SELECT geoid, aland / 1e6 AS land_km2, awater / 1e6 AS water_km2,
       CASE WHEN aland + awater <> 0 THEN 100.0 * awater / (aland + awater) END AS water_pct
FROM tracts
"""

# Reference SQL (DuckDB) for the composed 11-character tract key.
TRACT_GEOID_COMPOSE_SQL = """
SELECT fid, lpad(statefp, 2, '0') || lpad(countyfp, 3, '0') || lpad(tractce, 6, '0') AS geoid11,
       coalesce(lpad(statefp, 2, '0') || lpad(countyfp, 3, '0') || lpad(tractce, 6, '0') = geoid, false) AS matches
FROM tracts
"""

# Reference SQL (DuckDB) for tract shares on each side of the 10 km2 threshold.
URBAN_TRACT_SHARES_SQL = """
WITH t AS (SELECT count(*) FILTER (WHERE aland / 1e6 < 10) AS urban,
                  count(*) FILTER (WHERE NOT (aland / 1e6 < 10)) AS rural, count(*) AS n FROM tracts)
SELECT 'urban' AS side, urban AS tracts, CASE WHEN n > 0 THEN 100.0 * urban / n END AS percent FROM t
UNION ALL
SELECT 'rural', rural, CASE WHEN n > 0 THEN 100.0 * rural / n END FROM t
"""

# Reference SQL (DuckDB) for the ten tracts with the highest pm25.
TOP_PM25_TRACTS_SQL = """
SELECT row_number() OVER (ORDER BY pm25 DESC NULLS LAST, geoid) AS rank, geoid, pm25
FROM tracts ORDER BY pm25 DESC NULLS LAST, geoid LIMIT 10
"""

# Reference SQL (DuckDB) for county means of indicators with -999 as missing.
TRACT_INDICATOR_MEANS_SQL = """
SELECT statefp, countyfp, count(*) AS tracts, sum(population) AS population,
       round(avg(nullif(pm25, -999)), 2) AS pm25, round(avg(nullif(poverty, -999)), 2) AS poverty,
       round(avg(nullif(asthma, -999)), 2) AS asthma
FROM tracts GROUP BY statefp, countyfp
"""

# Reference SQL (DuckDB) for percentile ranks of three themes and of their sum.
TRACT_THEME_RANKS_SQL = """
WITH t AS (SELECT geoid, nullif(poverty, -999) AS p, nullif(unemployment, -999) AS u, nullif(no_vehicle, -999) AS v FROM tracts),
     r AS (SELECT geoid, CASE WHEN p IS NOT NULL THEN percent_rank() OVER (PARTITION BY p IS NULL ORDER BY p) END AS p,
                  CASE WHEN u IS NOT NULL THEN percent_rank() OVER (PARTITION BY u IS NULL ORDER BY u) END AS u,
                  CASE WHEN v IS NOT NULL THEN percent_rank() OVER (PARTITION BY v IS NULL ORDER BY v) END AS v FROM t),
     o AS (SELECT *, CASE WHEN p + u + v IS NOT NULL
                          THEN percent_rank() OVER (PARTITION BY p + u + v IS NULL ORDER BY p + u + v) END AS o FROM r)
SELECT geoid, p, u, v, o, p > 0.9, u > 0.9, v > 0.9, o > 0.9 FROM o
"""
