"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cellframe.llm.prefix import running_totals
from cellframe.llm.storage import written
from cellframe.sources.tables import read_table

SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    spaced = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    return F.when(text.isNull(), 0).otherwise(F.size(F.array_remove(F.split(spaced, " "), ""))).cast("long")


def source_targets(sizes: DataFrame, budget: int, most: int) -> DataFrame:
    """Each source's weight and share of the budget, from one row per source (source, source_size).

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn. No
    source gets over ``most`` times its size; what is left over goes to the
    others by weight. That is one level T with targets min(most * size, weight
    * T): taking the sources by the level at which they run out, T is the first
    that the next source still can fill. Levels only fall from there on, so T is
    the highest such level.
    """
    ranked = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    room = F.col("source_size") * most
    earlier = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weights = F.sum("weight").over(Window.partitionBy())
    level = (F.lit(budget) - F.coalesce(F.sum(room).over(earlier), F.lit(0))) / (weights - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
    levels = ranked.withColumn("_level", level)
    filled = F.max(F.when(F.col("_level") <= room / F.col("weight"), F.col("_level"))).over(Window.partitionBy())
    return levels.select("source", "source_size", "weight", F.least(room.cast("double"), F.col("weight") * F.coalesce(filled, F.lit(float("inf")))).alias("target"))


def weighted_fair_mix(docs: DataFrame, size: Column, share: float = 1.0, most: int = 3, seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    The documents of each source are shuffled by a hash of their id and queue
    up to ``most`` times over. A document's virtual finish time is the number
    of words that its source has sent by then, divided by the source's weight.
    All turns are range-sorted by that time, and the mix ends where it has
    ``share`` of all words. A source that runs out leaves its room to the
    others by weight, as the targets do. The same rows always give the same mix.

    A hot source is split into slices of the shuffled order, whose totals give
    each slice its offset. Needs the columns doc_id and source; all columns are
    kept, but those named like an added one are replaced. A null source is a
    source of its own, and a document without words costs nothing when its turn
    comes. An empty table gives an empty result.
    """
    added = ["size", "source_size", "target", "copies"]
    key = F.xxhash64("doc_id", F.lit(seed))
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in added]).alias("row"), "source", size.alias("size"), key.alias("key"))
    rows = rows.withColumn("slice", F.pmod("key", F.lit(SLICES)))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("sum"))
    sizes = slices.groupBy("source").agg(F.sum("sum").alias("source_size"))
    budget = round((sizes.agg(F.sum("source_size")).first()[0] or 0) * share)

    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(F.col("source").alias("s1"), F.col("slice").alias("s2"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("offset"))
    targets = source_targets(sizes, budget, most).withColumnRenamed("source", "s3")
    queue = Window.partitionBy("source", "slice").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (
        rows.withColumn("sent", F.sum("size").over(queue))
        .join(offsets, F.col("source").eqNullSafe(F.col("s1")) & (F.col("slice") == F.col("s2")))
        .join(targets, F.col("source").eqNullSafe(F.col("s3")))
        .withColumn("sent", F.col("sent") + F.col("offset"))
    )
    finish = [(F.col("sent") + F.lit(turn) * F.col("source_size")) / F.col("weight") for turn in range(most)]
    turns = queued.select("key", "size", F.explode(F.array(*finish)).alias("finish"))
    within = running_totals(turns, ["finish", "key"], "size").where(F.col("before") + F.col("size") / 2 <= budget)
    last = within.agg(F.max("finish")).first()[0]
    copies = sum(((time <= F.lit(last)).cast("int") for time in finish), F.lit(0)) if last is not None else F.lit(0)
    return queued.select("row.*", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, share: float = 1.0) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    mix = weighted_fair_mix(docs, word_count(F.col("text")), share)
    return mix.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix as large as the corpus takes, repeats counted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mix = weighted_fair_mix(written(docs, "sizes"), F.col("words"))  # so that the texts are read once
    return mix.select(F.col("doc_id").cast("long").alias("doc_id"), "size", F.col("source_size").cast("long"), "target", (F.col("copies") * F.col("size")).alias("taken"))
