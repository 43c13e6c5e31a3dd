"""Dense, gap-free row numbers without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellframe.sources.tables import written_once


def dense_row_ids(df: DataFrame, order_cols, name: str = "row_id") -> DataFrame:
    """Add a 0-based position in `order_cols` order (ties must not occur in the order).

    Rows are range-partitioned and written once, so that the counts and the ids
    see the same partitions. Each partition numbers its rows, and per-partition
    offsets come from a running sum over the partition counts (one row per
    partition), broadcast back to the rows.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    s = written_once(df.repartitionByRange(*order).withColumn("__p", F.spark_partition_id()), "row_ids")
    w = Window.partitionBy("__p").orderBy(*order)
    s = s.withColumn("__i", F.row_number().over(w) - F.lit(1))
    counts = s.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__p", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return s.join(F.broadcast(offsets), "__p").withColumn(name, (F.col("__off") + F.col("__i")).cast("bigint")) \
        .drop("__p", "__i", "__off")
