"""Jobs over published cell layers and species range cells (resolution 8)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions import cells as C
from cellframe.functions import geom as G
from cellframe.operators.polyfill import fill_parts, polygon_parts
from cellframe.sources.containers import layer_features
from cellframe.sources.hexstore import write_partitioned
from cellframe.sources.tables import output_path, read_table

THREATENED = ["VU", "EN", "CR"]
# Threat categories from most to least severe.
SEVERITY = ["CR", "EN", "VU", "NT", "LC", "DD", "EX"]
HA_PER_CELL8 = 100.0 * G.CELL_KM2_RES8


def layers_with_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cell_layers with h8 parsed from any text encoding to a bigint (null when invalid)."""
    layers = read_table(spark, tables_dir, "cell_layers")
    return layers.withColumn("h8", C.parse_cell_text("h8"))


def cell_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text cell ids of every encoding as one bigint, lower-case hex, and a re-derived h0."""
    layers = read_table(spark, tables_dir, "cell_layers")
    h8 = C.parse_cell_text("h8")
    return layers.select("layer", "year", "value", h8.alias("h8")).select(
        "layer", "year", "value", "h8", C.cell_to_hex("h8").alias("h8_hex"), C.parent("h8", 0).alias("h0"))


def cell_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range cells with ancestor columns h7..h1 (stored h0 passed through)."""
    rc = read_table(spark, tables_dir, "range_cells")
    return rc.select("taxon_id", "sci_name", "category", "h8",
                     *[C.parent("h8", r).alias(f"h{r}") for r in range(7, 0, -1)], "h0")


def cell_coarsen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each species range at resolution 6: distinct (taxon, h6) with its count of h8 cells."""
    rc = read_table(spark, tables_dir, "range_cells")
    return rc.select("taxon_id", "h8", C.parent("h8", 6).alias("h6")).groupBy("taxon_id", "h6").agg(
        F.countDistinct("h8").alias("n8")).select("taxon_id", "h6", C.parent("h6", 0).alias("h0"), "n8")


def children(cell: str, from_res: int, to_res: int):
    """Array of a cell's descendants: every choice of the digits between the two resolutions that is a valid cell."""
    finer = F.col(cell) + F.lit(to_res - from_res) * F.lit(1 << 52)
    unused = F.lit((1 << 3 * (C.MAX_RES - from_res)) - (1 << 3 * (C.MAX_RES - to_res)))
    choices = [0]
    for res in range(from_res + 1, to_res + 1):
        choices = [c | digit << 3 * (C.MAX_RES - res) for c in choices for digit in range(7)]
    digits = F.array(*[F.lit(c).cast("bigint") for c in choices])
    return F.filter(F.transform(digits, lambda d: (finer - unused).bitwiseOR(d)), C.is_valid_cell)


def cell_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolution-10 children of the distinct cells of critically endangered ranges."""
    rc = read_table(spark, tables_dir, "range_cells")
    cells = rc.where(F.col("category") == "CR").select("h8").distinct()
    return cells.select("h8", F.explode(children("h8", 8, 10)).alias("h10"))


def cell_lookup(spark: SparkSession, tables_dir: str, cell="8429a1dffffffff") -> DataFrame:
    """Range rows whose h8 lies in one given cell (resolution 0-8; id or hex text).

    The cells within a cell form one range of ids, so the scan can skip all row
    groups outside it. An invalid or finer cell holds no rows.
    """
    rc = read_table(spark, tables_dir, "range_cells")
    c = spark.range(1).select(
        (F.lit(cell).cast("bigint") if isinstance(cell, int) else C.parse_cell_text(F.lit(str(cell)))).alias("c"))
    found = c.where(C.is_valid_cell("c") & (C.resolution("c") <= 8)).select("c", C.resolution("c").alias("r")).first()
    if found is None:
        return rc.where(F.lit(False))
    last = found.c & ~(0xF << 52) | 8 << 52  # digits below the cell's own are all 7
    first = last & ~sum(7 << 3 * (15 - digit) for digit in range(found.r + 1, 9))
    return rc.where(F.col("h8").between(first, last))


def layer_value_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest non-null value and count of values per layer and year."""
    lay = read_table(spark, tables_dir, "cell_layers")
    return lay.groupBy("layer", "year").agg(F.max("value").alias("max_value"), F.count("value").alias("n_values"))


def carbon_totals_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carbon layer total per year in billions, with row counts."""
    lay = read_table(spark, tables_dir, "cell_layers").where(F.col("layer") == "carbon_total")
    return lay.groupBy("year").agg((F.sum("value") / F.lit(1e9)).alias("total"), F.count(F.lit(1)).alias("rows"))


def range_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range rows and distinct taxa per cell, most overlapped first."""
    rc = read_table(spark, tables_dir, "range_cells")
    return rc.groupBy("h8").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("taxon_id").alias("taxa")) \
        .orderBy(F.desc("rows"), F.asc("h8"))


def range_overlap_distribution(spark: SparkSession, tables_dir: str, threshold: int = 2) -> DataFrame:
    """Cells with more than / at most `threshold` overlapping range rows."""
    rc = read_table(spark, tables_dir, "range_cells")
    per = rc.groupBy("h8").agg(F.count(F.lit(1)).alias("n"))
    agg = per.agg(F.count_if(F.col("n") > threshold).alias("above"),
                  F.count_if(F.col("n") <= threshold).alias("not_above"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("above").alias("side"), F.col("above").alias("cells")),
        F.struct(F.lit("not_above").alias("side"), F.col("not_above").alias("cells")))).alias("s")).select("s.*")


def conflicting_category_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose range rows carry more than one category (null counting as one)."""
    rc = read_table(spark, tables_dir, "range_cells")
    per = rc.select("h8", "category").distinct().groupBy("h8").agg(F.count(F.lit(1)).alias("categories"))
    return per.where(F.col("categories") > 1)


def range_richness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell: species, threatened species and summed range-size rarity."""
    rc = read_table(spark, tables_dir, "range_cells")
    taxa = rc.groupBy("taxon_id").agg(
        F.countDistinct("h8").alias("__cells"),
        F.max(F.col("category").isin(THREATENED).cast("int")).alias("__threat"))
    pairs = rc.select("taxon_id", "h8").distinct().join(taxa, "taxon_id")
    return pairs.groupBy("h8").agg(
        F.count(F.lit(1)).alias("species"),
        F.count_if(F.col("__threat") == 1).alias("threatened"),
        F.sum(F.lit(1.0) / (F.col("__cells") * F.lit(G.CELL_KM2_RES8))).alias("rarity"))


def species_layer_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layer values inside each species range: rows, matched cells and mean value.

    Layer rows are summed per cell before the join, so a crowded cell meets each range once.
    """
    rc = read_table(spark, tables_dir, "range_cells").select("taxon_id", "h8").distinct()
    per_cell = layers_with_cells(spark, tables_dir).groupBy("h8", "layer", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total"), F.count("value").alias("values"))
    return rc.join(per_cell, "h8").groupBy("taxon_id", "layer", "year").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("cells"), F.try_divide(F.sum("total"), F.sum("values")).alias("mean_value"))


def coverage_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wetland cells with no threatened range and threatened cells with no wetland."""
    wet = layers_with_cells(spark, tables_dir).where(
        (F.col("layer") == "wetland_class") & F.col("value").isNotNull() & F.col("h8").isNotNull())
    thr = read_table(spark, tables_dir, "range_cells").where(F.col("category").isin(THREATENED))
    wet_n = wet.groupBy("h8").agg(F.count(F.lit(1)).alias("rows"))
    thr_n = thr.groupBy("h8").agg(F.count(F.lit(1)).alias("rows"))
    a = wet_n.join(thr_n.select("h8"), "h8", "left_anti").select(F.lit("wetland_only").alias("direction"), "h8", "rows")
    b = thr_n.join(wet_n.select("h8"), "h8", "left_anti").select(F.lit("threatened_only").alias("direction"), "h8", "rows")
    return a.unionByName(b)


RANGE_MAP = "taxon_id bigint, parent_taxon_id bigint, name string, rank string"


def taxon_range_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range-map polygons of all containers as resolution-4 cells with their ancestors, written by h0."""
    maps = layer_features(read_table(spark, tables_dir, "layer_files"), "ranges", RANGE_MAP)
    taxon = ["taxon_id", "parent_taxon_id", "name", "rank"]
    cells = fill_parts(polygon_parts(maps, taxon, "geometry"), 4, taxon)
    path = output_path(spark, "taxon_range_index", tables_dir)
    write_partitioned(cells.select(*taxon, F.col("cell").alias("h4"), *[C.parent("cell", r).alias(f"h{r}") for r in (3, 2, 1, 0)]), path, ["h0"])
    return spark.read.schema(f"{RANGE_MAP}, h4 bigint, h3 bigint, h2 bigint, h1 bigint, h0 bigint").parquet(path)


def most_severe_category(col: str = "category"):
    """Aggregate: the most severe listed category (CR first, EX last), null if none."""
    rank = F.array_position(F.array(*[F.lit(c) for c in SEVERITY]), F.col(col))
    return F.min_by(F.col(col), F.when(rank > 0, rank))


# Reference SQL (DuckDB) for the largest value and value count per layer and year.
LAYER_VALUE_MAX_SQL = """
SELECT layer, year, max(value) AS max_value, count(value) AS n_values FROM cell_layers GROUP BY layer, year
"""

# Reference SQL (DuckDB) for carbon totals per year in billions.
CARBON_TOTALS_BY_YEAR_SQL = """
SELECT year, sum(value) / 1e9 AS total, count(*) AS rows
FROM cell_layers WHERE layer = 'carbon_total' GROUP BY year
"""

# Reference SQL (DuckDB) for range rows and distinct taxa per cell.
RANGE_OVERLAP_COUNTS_SQL = """
SELECT h8, count(*) AS rows, count(DISTINCT taxon_id) AS taxa FROM range_cells GROUP BY h8
"""

# Reference SQL (DuckDB) for cells above / not above two overlapping rows.
RANGE_OVERLAP_DISTRIBUTION_SQL = """
WITH per AS (SELECT h8, count(*) AS n FROM range_cells GROUP BY h8)
SELECT 'above' AS side, count(*) FILTER (WHERE n > 2) AS cells FROM per
UNION ALL SELECT 'not_above', count(*) FILTER (WHERE n <= 2) FROM per
"""

# Reference SQL (DuckDB) for cells with more than one category (null counts).
CONFLICTING_CATEGORY_CELLS_SQL = """
SELECT h8, count(*) AS categories FROM (SELECT DISTINCT h8, category FROM range_cells)
GROUP BY h8 HAVING count(*) > 1
"""

# Reference SQL (DuckDB) for per-cell species, threatened species and rarity.
RANGE_RICHNESS_SQL = """
WITH taxa AS (
  SELECT taxon_id, count(DISTINCT h8) AS cells,
         max(CASE WHEN category IN ('VU', 'EN', 'CR') THEN 1 ELSE 0 END) AS threat
  FROM range_cells GROUP BY taxon_id),
pairs AS (SELECT DISTINCT taxon_id, h8 FROM range_cells)
SELECT h8, count(*) AS species, count(*) FILTER (WHERE threat = 1) AS threatened,
       sum(1.0 / (cells * 0.737327598)) AS rarity
FROM pairs JOIN taxa USING (taxon_id) GROUP BY h8
"""

# Reference SQL (DuckDB) for the resolution-6 coarsening of range cells.
CELL_COARSEN_SQL = """
WITH c AS (
  SELECT taxon_id, h8,
         (h8 & ~(15::BIGINT << 52)) | (6::BIGINT << 52) | ((1::BIGINT << 27) - 1) AS h6
  FROM range_cells)
SELECT taxon_id, h6, (h6 & ~(15::BIGINT << 52)) | ((1::BIGINT << 45) - 1) AS h0,
       count(DISTINCT h8) AS n8
FROM c GROUP BY taxon_id, h6
"""
