"""Jobs over point observations: indexing, compaction, checks and summaries.

Each job takes (spark, tables_dir) where tables_dir holds ``occurrences.parquet``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.functions import cells as C
from cellframe.operators.polyfill import fill_parts, polygon_parts
from cellframe.sources import hexstore
from cellframe.sources.tables import output_path, read_table, written_once

INDEX_RESOLUTIONS = list(range(0, 11))
LAT, LON = "decimallatitude", "decimallongitude"
TAXON_PATH = ["kingdom", "phylum", "class", "order", "family", "genus", "species"]


def valid_points(df: DataFrame, lat: str = LAT, lon: str = LON) -> DataFrame:
    """Rows with non-null, non-NaN latitude in [-90, 90] and longitude in [-180, 180]."""
    return df.where(C.valid_coordinates(lat, lon))


def index_points(df: DataFrame, resolutions=INDEX_RESOLUTIONS, lat: str = LAT, lon: str = LON) -> DataFrame:
    """Valid rows with one cell column per resolution, each from the coordinates."""
    return C.with_point_cells(valid_points(df, lat, lon), lat, lon, resolutions)


def _index_schema(occ: DataFrame) -> T.StructType:
    fields = list(occ.schema.fields) + [T.StructField(f"h{r}", T.LongType()) for r in INDEX_RESOLUTIONS]
    return T.StructType(fields)


def _index_columns(occ: DataFrame):
    return occ.columns + [f"h{r}" for r in INDEX_RESOLUTIONS]


def write_occurrence_index(spark: SparkSession, occ: DataFrame, path: str) -> DataFrame:
    """Index occurrences at resolutions 0-10 and write them partitioned by h0.

    The write replaces the folder, so a rerun adds no rows.
    """
    indexed = index_points(occ)
    hexstore.write_partitioned(indexed, path, ["h0"])
    return hexstore.read_partitioned(spark, path, _index_schema(occ)).select(*_index_columns(occ))


def occurrence_hex_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate occurrence points, index them at resolutions 0-10, write by h0."""
    occ = read_table(spark, tables_dir, "occurrences")
    return write_occurrence_index(spark, occ, output_path(spark, "occurrence_hex_index", tables_dir))


def existing_index(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the occurrence index, which is built only where there is none yet."""
    path = output_path(spark, "occurrence_hex_index", tables_dir)
    if hexstore.existing_partitions(spark, path).isEmpty():
        write_occurrence_index(spark, read_table(spark, tables_dir, "occurrences"), path)
    return path


def occurrence_hex_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the occurrence index sorted by h1..h5 in large ZSTD files; rows per h0."""
    occ = read_table(spark, tables_dir, "occurrences")
    src = existing_index(spark, tables_dir)
    dst = output_path(spark, "occurrence_hex_compaction", tables_dir)
    compacted = hexstore.compact_sorted(spark, src, dst, ["h1", "h2", "h3", "h4", "h5"], _index_schema(occ))
    return compacted.groupBy("h0").agg(F.count(F.lit(1)).alias("rows"))


def integrity_report(source: DataFrame, index: DataFrame, sample_size: int = 100) -> DataFrame:
    """One-row reconciliation of valid source rows against an index.

    The sample is the `sample_size` distinct valid ids with the smallest hash,
    which is deterministic and spread over the id space.
    """
    valid = valid_points(source)
    src = valid.agg(F.count(F.lit(1)).alias("source_rows"))
    out = index.agg(
        F.count(F.lit(1)).alias("output_rows"),
        F.count_if(F.col(LAT).isNull() | F.col(LON).isNull()).alias("null_coordinate_rows"),
    )
    sample = (
        valid.select("gbifid").distinct()
        .orderBy(F.xxhash64("gbifid"), "gbifid").limit(sample_size)
    )
    # the sample has a fixed size, so the index is filtered by it before anything is shuffled
    found = index.select("gbifid").join(F.broadcast(sample), "gbifid", "left_semi").distinct()
    samples = sample.agg(F.count(F.lit(1)).alias("sampled_ids"))
    founds = found.agg(F.count(F.lit(1)).alias("found_ids"))
    rep = src.crossJoin(out).crossJoin(samples).crossJoin(founds)
    diff = F.col("output_rows") - F.col("source_rows")
    status = F.when(diff == 0, "ok").when(diff < 0, "loss").otherwise("duplication")
    return rep.select(
        "source_rows", "output_rows", diff.alias("difference"),
        F.when(F.col("source_rows") != 0, F.lit(100.0) * diff / F.col("source_rows")).alias("percent"),
        status.alias("status"), "null_coordinate_rows", "sampled_ids", "found_ids",
    )


def occurrence_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile valid occurrences with the written index; fails unless status is ok."""
    occ = read_table(spark, tables_dir, "occurrences")
    index = hexstore.read_partitioned(spark, existing_index(spark, tables_dir), _index_schema(occ))
    report = integrity_report(occ, index)
    row = report.first()
    if row.status != "ok":
        raise ValueError(f"the occurrence index failed its integrity check: {row.asDict()}")
    return spark.createDataFrame([row], report.schema)


def resume_index(spark: SparkSession, occ: DataFrame, path: str) -> DataFrame:
    """Write only the h0 partitions missing from `path`; report rows per partition.

    The partitions already present are listed first (at most one per base cell).
    An index with as many rows as there are valid points is complete, and then no
    point is indexed. Otherwise points get their h0, and only those of missing
    partitions all their cells.
    """
    present = [r[0] for r in hexstore.existing_partitions(spark, path).collect()]
    schema = _index_schema(occ)
    if not present or hexstore.read_partitioned(spark, path, schema).count() < valid_points(occ).count():
        placed = C.with_point_cells(valid_points(occ), LAT, LON, [0])
        missing = placed.where(~F.col("h0").isin(present)).select(*occ.columns)
        hexstore.write_partitioned(index_points(missing), path, ["h0"], mode="append")
    table = hexstore.read_partitioned(spark, path, schema)
    return table.groupBy("h0").agg(F.count(F.lit(1)).alias("rows")).withColumn("written_now", ~F.col("h0").isin(present))


def occurrence_resume_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete an occurrence index whose run was stopped, writing only absent h0 partitions."""
    occ = read_table(spark, tables_dir, "occurrences")
    return resume_index(spark, occ, output_path(spark, "occurrence_hex_index", tables_dir))


REFRESH_COLUMNS = ["gbifid", "lastinterpreted", "species", LAT, LON]
REFRESH_SCHEMA = f"gbifid bigint, lastinterpreted timestamp, species string, {LAT} double, {LON} double, h8 bigint, h10 bigint, h0 bigint"


def latest_versions(occ: DataFrame) -> DataFrame:
    """Each record's version with the latest lastinterpreted; copies of it count once."""
    row = F.max_by(F.struct(*REFRESH_COLUMNS), "lastinterpreted").alias("row")
    return occ.groupBy("gbifid").agg(row).select("row.*")


def refresh_index(spark: SparkSession, path: str, arrived: DataFrame) -> None:
    """Apply newly arrived versions of records to the index in `path`.

    A record whose latest version has no valid coordinates leaves the index, and
    one that moved leaves its old h0. Only partitions with changed records are
    rewritten. Their new content is settled in a table of its own first, so a
    run that was interrupted can be repeated; repeating a finished one changes
    nothing. Versions must arrive in order: the index remembers no removed records.
    """
    index = spark.read.schema(REFRESH_SCHEMA).parquet(path)
    latest = C.with_point_cells(latest_versions(arrived), LAT, LON, [8, 10, 0])
    held = index.select("gbifid", F.col("lastinterpreted").alias("held_since"), F.col("h0").alias("old_h0"))
    changes = written_once(
        latest.join(held, "gbifid", "left").where(
            F.when(F.col("held_since").isNull(), F.col("h0").isNotNull()).otherwise(F.col("lastinterpreted") > F.col("held_since"))),
        "occurrence_changes")
    touched = changes.select(F.explode(F.array("old_h0", "h0")).alias("h0")).where("h0 IS NOT NULL").distinct()
    touched = [r.h0 for r in touched.collect()]  # at most one per base cell
    if not touched:
        return
    kept = index.where(F.col("h0").isin(touched)).join(changes.select("gbifid"), "gbifid", "left_anti")
    content = written_once(kept.unionByName(changes.where("h0 IS NOT NULL").select(*index.columns)), "occurrence_refresh_content")
    hexstore.write_partitioned(content, path, ["h0"], only_given_partitions=True)
    filled = {r.h0 for r in content.select("h0").distinct().collect()}
    for h0 in set(touched) - filled:  # every record left: the partition becomes an empty file
        content.drop("h0").limit(0).write.mode("overwrite").parquet(f"{path}/h0={h0}")


def occurrence_refresh(spark: SparkSession, tables_dir: str, since: datetime = datetime(2025, 6, 1, tzinfo=UTC)) -> DataFrame:
    """The occurrence index built from versions before `since`, brought up to date with the later ones."""
    occ = read_table(spark, tables_dir, "occurrences").select(*REFRESH_COLUMNS)
    path = output_path(spark, "occurrence_refresh", tables_dir)
    later = F.col("lastinterpreted") >= F.lit(since)
    hexstore.write_partitioned(index_points(latest_versions(occ.where(~later)), [8, 10, 0]), path, ["h0"])
    refresh_index(spark, path, occ.where(later))
    return spark.read.schema(REFRESH_SCHEMA).parquet(path).select(*REFRESH_COLUMNS, "h0", "h8", "h10")


def region_survey_gaps(spark: SparkSession, tables_dir: str, state: str = "06") -> DataFrame:
    """Species recorded in a state's tracts against those whose range maps reach them.

    Only those partitions of the occurrence index are read that the region lies in.
    """
    tracts = read_table(spark, tables_dir, "tracts").where(F.col("statefp") == state)
    region = written_once(fill_parts(polygon_parts(tracts, ["geoid"], "geom"), 8, ["geoid"]).select(F.col("cell").alias("h8")).distinct(), "region_cells")
    schema = _index_schema(read_table(spark, tables_dir, "occurrences"))
    index = hexstore.read_partitioned(spark, existing_index(spark, tables_dir), schema, hexstore.base_cells(region, "h8"))
    seen = index.where("species IS NOT NULL").join(region, "h8", "left_semi").groupBy("species", "h8", "gbifid").agg(F.max("year").alias("year"))
    seen = seen.groupBy("species").agg(F.count_distinct("gbifid").alias("records"), F.count_distinct("h8").alias("seen_cells"), F.max("year").alias("last_year"))
    ranges = read_table(spark, tables_dir, "range_cells").select(F.col("sci_name").alias("species"), "h8").distinct() \
        .join(region, "h8", "left_semi").groupBy("species").agg(F.count(F.lit(1)).alias("range_cells"))
    finding = F.when(F.col("records").isNull(), "missing").when(F.col("range_cells").isNull(), "unexpected").otherwise("expected")
    return seen.join(ranges, "species", "full").select(
        "species", finding.alias("finding"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "seen_cells", "range_cells")], "last_year")


def occurrence_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, summed id length and target file count per h0 of the valid points."""
    occ = read_table(spark, tables_dir, "occurrences").select("gbifid", LAT, LON)
    idx = C.with_point_cells(valid_points(occ), LAT, LON, [0])
    return idx.groupBy("h0").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.length(F.col("gbifid").cast("string"))).cast("bigint").alias("id_chars"),
    ).withColumn("target_files", F.greatest(F.lit(1).cast("bigint"), F.floor(F.col("rows") / 10_000_000).cast("bigint")))


def occurrence_collection_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extent, time range, counts, class values and columns of the collection."""
    occ = read_table(spark, tables_dir, "occurrences")
    valid = C.valid_coordinates(LAT, LON)
    return occ.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid_rows"),
        F.min(F.when(valid, F.col(LON))).alias("xmin"),
        F.min(F.when(valid, F.col(LAT))).alias("ymin"),
        F.max(F.when(valid, F.col(LON))).alias("xmax"),
        F.max(F.when(valid, F.col(LAT))).alias("ymax"),
        F.min("eventdate").alias("start"),
        F.max("eventdate").alias("end"),
        F.sort_array(F.collect_set("class")).alias("classes"),
    ).withColumn("columns", F.array(*[F.lit(c) for c in occ.columns]))


def occurrence_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (class, basisofrecord), largest first."""
    occ = read_table(spark, tables_dir, "occurrences")
    return (
        occ.groupBy("class", "basisofrecord").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_first("class"), F.asc_nulls_first("basisofrecord"))
    )


def taxon_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per full taxonomic path within each resolution-0 cell."""
    occ = read_table(spark, tables_dir, "occurrences").select(LAT, LON, *TAXON_PATH)
    idx = C.with_point_cells(valid_points(occ), LAT, LON, [0])
    return idx.groupBy("h0", *TAXON_PATH).agg(F.count(F.lit(1)).alias("n"))


# Reference SQL (DuckDB) for the frequency table of class and basis of record.
OCCURRENCE_VALUE_COUNTS_SQL = """
SELECT class, basisofrecord, count(*) AS n
FROM occurrences GROUP BY class, basisofrecord
"""
