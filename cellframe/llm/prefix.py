"""Running totals over a whole table in a global order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cellframe.llm.storage import written


def running_totals(rows: DataFrame, order: list[str], size: str) -> DataFrame:
    """Add ``before`` (total size of all earlier rows) and ``rank`` (their number).

    The rows are range-partitioned by ``order`` and written once, so that the
    partition of each row is settled. Each partition's total then gives the
    offset of the next ones, and only these few totals meet in one task. Rows
    that are equal in ``order`` stay in one partition; the order among them is
    by all other columns, so only identical rows can change places.
    """
    placed = written(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    return totals_in_parts(placed, "_part", order + [c for c in rows.columns if c not in order], size).drop("_part")


def totals_in_parts(placed: DataFrame, part: str, order: list[str], size: str) -> DataFrame:
    """The same for rows that lie in numbered parts already, each part following the one before it."""
    totals = placed.groupBy(part).agg(F.sum(size).alias("_size"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        part,
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_size_offset"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rank_offset"),
    )
    within = Window.partitionBy(part).orderBy(*order)
    return (
        placed.join(F.broadcast(offsets), part)  # one row for each part
        .withColumn("before", F.col("_size_offset") + F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size))
        .withColumn("rank", F.col("_rank_offset") + F.row_number().over(within) - 1)
        .drop("_size_offset", "_rank_offset")
    )
