"""Contiguous shards of near-equal bytes, from global prefix sums of document sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cellframe.llm.prefix import running_totals
from cellframe.sources.tables import read_table

RECORD_OVERHEAD = 8


def balanced_shards(rows: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard, from 0).

    In the global order, the total size is cut at equal targets; a row goes to
    the target that its middle falls into. So each shard is a contiguous run
    and misses the mean size by at most half a row at each end. All columns of
    ``rows`` must be sortable. Nulls in ``order`` come first; an empty table
    gives an empty result.
    """
    summed = running_totals(rows, order, size)
    total = F.lit(max(1, summed.agg(F.sum(size)).first()[0] or 0))
    middle = (F.lit(2) * F.col("before") + F.col(size)).cast("decimal(38,0)")
    cut = summed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / (2 * total)).cast("int")))
    first = cut.groupBy("shard").agg(F.min("rank").alias("_first"))
    return cut.join(F.broadcast(first), "shard").withColumn("slot", F.col("rank") - F.col("_first")).drop("_first", "before", "rank")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Cut all documents, in the order of their ids, into shards of near-equal bytes.

    A document counts its UTF-8 bytes and 8 more for its record; a null text
    has no bytes. Returns doc_id, size, text_crc32 (null text: that of no
    bytes), the law of balance, shard, slot, and grown_shard, which only laws
    that place rows by key fill.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return balanced_shards(sized, ["doc_id", "text_crc32"], "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
