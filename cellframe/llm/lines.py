"""Removing lines that recur across documents, as bitmaps of the lines that stay.

Only hashes of lines are shuffled, and the result holds no text: a document's
bitmap has 64 lines in each word, and words that keep all their lines are left out.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cellframe.sources.tables import read_table

LINE_SPACE = " \t\n\x0b\x0c\r"
#: Two 64-bit hashes, so that different lines practically never meet.
KEY = ["key1", "key2"]
DOCUMENT = ["doc_id", "content"]


def split_lines(text: Column) -> Column:
    """The lines of a text as an array; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def recurring_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """Which lines stay in each document (doc_id, text) that loses some: doc_id, content, n_dropped and ``keep``.

    Lines are the same if they differ only in the case of A-Z and in white space
    at their ends. A line of at least ``least_chars`` characters that at least
    ``least_docs`` documents hold is dropped from all but the one with the largest
    doc_id. There every copy of it stays.

    ``content`` is a hash of the text, and ``keep`` maps the number of a word to its
    64 bits, bit 0 first; ``kept_text`` applies it. Rows with the same doc_id count
    as one document, and so do rows without one, which come before all others.
    Other columns are ignored.

    The hashes are range-partitioned together with the document, so a line that
    is everywhere spans many tasks. Each task streams the first occurrence in
    each document, and these are counted before they are shuffled by line.
    """
    lowered = F.translate(F.col("text"), ascii_uppercase, ascii_lowercase)
    lines = docs.select("doc_id", F.xxhash64("text").alias("content"), F.posexplode(split_lines(lowered)).alias("at", "line"))
    key = F.btrim("line", F.lit(LINE_SPACE))
    long = lines.where(F.length(key) >= least_chars)
    placed = long.select(F.xxhash64(key).alias(KEY[0]), F.xxhash64(F.lit(1), key).alias(KEY[1]), *DOCUMENT, "at").repartitionByRange(*KEY, "doc_id")

    occurrence = F.row_number().over(Window.partitionBy(*KEY, "doc_id").orderBy("at", "content"))
    first = placed.withColumn("occurrence", occurrence).where("occurrence = 1")
    recurring = first.groupBy(*KEY).agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last")).where(F.col("docs") >= least_docs)

    dropped = placed.join(recurring, KEY).where(~F.col("doc_id").eqNullSafe(F.col("last")))
    words = dropped.groupBy(*DOCUMENT, F.expr("at div 64").cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits"))
    return words.groupBy(*DOCUMENT).agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"), F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("bits")))).alias("keep"))


def kept_text(text: Column, keep: Column) -> Column:
    """A text with the lines that its bitmap keeps, joined again; all of them where the bitmap is null."""
    words = F.transform(F.sequence(F.lit(0), F.array_max(F.map_keys(keep))), lambda word: F.coalesce(F.try_element_at(keep, word), F.lit(-1).cast("long")))
    both = F.struct(split_lines(text).alias("lines"), words.alias("words"))
    stays = lambda both: F.filter(both["lines"], lambda _, at: F.call_function(
        "shiftright", F.coalesce(F.get(both["words"], F.floor(at / 64).cast("int")), F.lit(-1).cast("long")), at % 64).bitwiseAND(F.lit(1)) == 1)
    left = F.transform(F.array(both), stays)[0]  # so that the words are laid out once for each text
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(left, "\n"))


def without_recurring_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """All documents as ``row``, with n_lines, n_dropped and ``kept``, the text that is left."""
    found = recurring_lines(docs, least_chars, least_docs).select(F.col("doc_id").alias("_id"), F.col("content").alias("_content"), "n_dropped", "keep")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_content")), "left")
    return joined.select("row", F.size(split_lines(F.col("text"))).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
                         kept_text(F.col("text"), F.col("keep")).alias("kept"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return without_recurring_lines(docs).select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
