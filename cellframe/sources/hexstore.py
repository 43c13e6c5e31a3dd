"""Writing and maintaining cell-indexed Parquet tables partitioned by ``h0``.

A regional dataset can fall into one or two resolution-0 cells, so writing
with ``repartition('h0')`` alone would give one task per directory. Writers
here ask Spark to rebalance by ``h0`` instead: adaptive execution splits a heavy
``h0`` over several tasks (several files in its directory), each task still
touches few directories, and no row is computed twice for sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions import cells as C


def write_partitioned(df: DataFrame, path: str, partition_by, mode: str = "overwrite",
                      compression: str = "snappy", max_records_per_file: int | None = None,
                      only_given_partitions: bool = False) -> None:
    """Write `df` as Parquet partitioned by `partition_by`, large partitions by several tasks.

    With `only_given_partitions`, partitions that `df` has no rows of keep their files.
    """
    partition_by = list(partition_by)
    writer = df.hint("rebalance", *partition_by).write.mode(mode)
    writer = writer.option("compression", compression)
    if only_given_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.partitionBy(*partition_by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema=None, region: list[int] | None = None) -> DataFrame:
    """A cell table, or with `region` only its partitions in these resolution-0 cells; the others' files aren't opened."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    table = reader.parquet(path)
    return table if region is None else table.where(F.col("h0").isin(region))


def base_cells(cells: DataFrame, cell: str) -> list[int]:
    """The resolution-0 cells that a table's cells lie in; there are 122 at most."""
    return sorted(r.h0 for r in cells.where(F.col(cell).isNotNull()).select(C.parent(cell, 0).alias("h0")).distinct().collect())


def existing_partitions(spark: SparkSession, path: str, column: str = "h0", dtype: str = "bigint"):
    """DataFrame of the partition values already written under `path`.

    Empty (with the right schema) when nothing has been written yet. Only
    partition directories are listed; no data file is read.
    """
    try:
        return spark.read.parquet(path).select(F.col(column).cast(dtype).alias(column)).distinct()
    except Exception as err:  # the folder does not exist yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err) \
                and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], f"{column} {dtype}")


def compact_sorted(spark: SparkSession, src: str, dst: str, sort_cols, schema=None,
                   rows_per_group: int = 1_000_000, target_file_bytes: int = 256 * 1024 * 1024,
                   row_bytes_estimate: int = 256) -> DataFrame:
    """Rewrite an h0-partitioned table so each file is sorted by `sort_cols`.

    Range partitioning on (h0, *sort_cols) gives each task a contiguous key
    range; sorting within partitions then orders every output file. Files are
    ZSTD with row groups of at most `rows_per_group` rows and about
    `target_file_bytes` bytes. The input is left in place.
    """
    sort_cols = list(sort_cols)
    df = read_partitioned(spark, src, schema)
    max_rows = max(1, target_file_bytes // row_bytes_estimate)
    (
        df.repartitionByRange(F.col("h0"), *[F.col(c) for c in sort_cols])
        .sortWithinPartitions("h0", *sort_cols)
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("parquet.block.size", str(128 * 1024 * 1024))
        .option("parquet.block.row.count.limit", str(rows_per_group))
        .option("maxRecordsPerFile", min(max_rows, rows_per_group))
        .partitionBy("h0")
        .parquet(dst)
    )
    return read_partitioned(spark, dst, schema)
