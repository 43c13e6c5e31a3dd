"""Continuous indexing of arriving occurrence records with Structured Streaming.

New files under the source path are picked up as they arrive; each row is
validated and given its resolution 0, 8 and 10 cells from its coordinates and
appended to an h0-partitioned Parquet table. The file sink's commit log and
the checkpoint make a stop and restart neither lose nor repeat rows. There is
no deduplication and no time window, so late rows are kept like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions import cells as C
from cellframe.plans.occurrences import LAT, LON
from cellframe.sources.tables import output_path

STREAM_COLUMNS = ["gbifid", "lastinterpreted", "species", "institutioncode", "h0", "h8", "h10"]


def index_stream(stream: DataFrame) -> DataFrame:
    """The per-row indexing applied to each micro-batch."""
    valid = stream.where(C.valid_coordinates(LAT, LON))
    cells = C.with_point_cells(valid.select("gbifid", "lastinterpreted", "species", "institutioncode", LAT, LON),
                               LAT, LON, [0, 8, 10])
    return cells.select(*STREAM_COLUMNS)


def run_stream_index(spark: SparkSession, source: str, out: str, checkpoint: str,
                     bytes_per_batch: int = 16 << 30) -> None:
    """Index everything available under `source` into `out`, then stop; a batch takes files of up to `bytes_per_batch`."""
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(source)
    query = (
        index_stream(stream).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).partitionBy("h0")
        .trigger(availableNow=True).start(out)
    )
    query.awaitTermination()


def occurrence_stream_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the occurrence table through the indexer; the resulting cell table."""
    # a glob keeps the stream source on this one table inside the folder
    source = f"{tables_dir.rstrip('/')}/occurrences*.parquet"
    out = output_path(spark, "occurrence_stream_index", tables_dir, "table")
    checkpoint = output_path(spark, "occurrence_stream_index", tables_dir, "checkpoint")
    run_stream_index(spark, source, out, checkpoint)
    return spark.read.schema(
        "gbifid bigint, lastinterpreted timestamp, species string, institutioncode string, "
        "h8 bigint, h10 bigint, h0 bigint").parquet(out).select(*STREAM_COLUMNS)
