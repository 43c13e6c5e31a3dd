"""Reading the catalog's input tables and choosing where jobs write.

Jobs take the folder of input tables as an argument. Written outputs go under
a shared folder taken from the session: ``spark.checkpoint.dir`` when the
cluster names one, else the SQL warehouse folder. Each job writes to a path
derived from its name and its input folder, so a rerun over the same input
replaces its own output.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and lineage cuts."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, job: str, tables_dir: str, suffix: str = "") -> str:
    """Stable output folder of a job for one input folder."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    path = f"{shared_root(spark)}/cellframe/{job}/{key}"
    return path + (f"/{suffix}" if suffix else "")


def written_once(rows: DataFrame, job: str) -> DataFrame:
    """The same rows, written to a new shared folder and read back.

    This settles what Spark may compute differently when it runs a plan again,
    such as the bounds of a range partitioning.
    """
    path = f"{shared_root(rows.sparkSession)}/cellframe/{job}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def refuse_same_path(out: str, *inputs: str) -> None:
    """Raise when an output path would overwrite one of its inputs."""
    norm = out.rstrip("/")
    for p in inputs:
        if p and p.rstrip("/") == norm:
            raise ValueError(f"output path {out} equals an input path")
