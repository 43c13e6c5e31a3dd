"""Percentile ranks with ties over a whole table, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellframe.sources.tables import written_once


def value_ranks(df: DataFrame, columns) -> DataFrame:
    """The percentile rank of each value of each column: (name, value, rank).

    A rank is the number of smaller values in the column, divided by the number
    of its other values: 0 to 1, the same for equal values, and 0 for a value
    without others. Nulls have no rank and don't count. Values are compared as
    doubles.

    All columns are counted and ranked in one go. Equal values are counted before
    they move, the counts are range-partitioned by column and value, and each
    partition is numbered by itself. Only the partitions' totals are added up
    by column, and only these are broadcast: one row for each column and partition.
    """
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = df.select(F.explode(values).alias("v")).select("v.*").where(F.col("value").isNotNull()) \
        .groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = written_once(counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()), "value_ranks")
    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("name", "part").agg(F.sum("n").alias("n")).select(
        "name", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.sum("n").over(Window.partitionBy("name")).alias("all"))
    within = Window.partitionBy("name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("earlier") + F.coalesce(F.col("inside"), F.lit(0))
    return placed.withColumn("inside", F.sum("n").over(within)).join(F.broadcast(totals), ["name", "part"]).select(
        "name", "value", F.when(F.col("all") > 1, smaller / (F.col("all") - 1)).otherwise(0.0).alias("rank"))


def with_percentile_ranks(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add each column's percentile ranks (see `value_ranks`) under the name given for it."""
    ranks = written_once(value_ranks(df, list(columns)), "percentile_ranks")
    for column, out in columns.items():
        own = ranks.where(F.col("name") == column).select(F.col("value").alias("__value"), F.col("rank").alias(out))
        df = df.join(own, F.col(column).cast("double") == F.col("__value"), "left").drop("__value")
    return df
