"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cellframe.sources.tables import shared_root


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{shared_root(spark)}/cellframe/llm/{name}-{uuid.uuid4().hex}"


def written(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet in the shared folder and read back.

    This fixes values that Spark could compute differently when it runs a plan
    a second time (such as the bounds of a range partitioning), and it lets a
    job go on from here when an executor is lost.
    """
    spark = rows.sparkSession
    path = new_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
