"""Finding benchmark passages in documents: rare n-gram seeds, then local alignment.

Words are compared in lower case and without punctuation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cellframe.llm.mixing import word_count
from cellframe.llm.wordscan import PUNCTUATION, Words, find_words, pieces, run_hashes, word_hashes
from cellframe.sources.tables import read_table

SEED_WORDS = 3
COMMON = 20
MIN_SCORE = 0.5
#: So many aligned words are a copied passage, however long the item is.
COPIED_WORDS = 50
ITEM_WORDS_AT_ONCE = 1 << 20
CELLS_AT_ONCE = 1 << 22


@dataclass
class Items:
    """Benchmark items as word hashes: ``first[k]`` to ``first[k + 1]`` are the words of item ``ids[k]``.

    The seeds are in ascending order of hash; each starts at word ``offset`` of
    item ``item``.
    """

    ids: list
    words: np.ndarray
    first: np.ndarray
    seed: np.ndarray
    item: np.ndarray
    offset: np.ndarray

    @staticmethod
    def of(ids: list, texts: list[str | None]) -> Items:
        words, hashes = _hashed(pa.array(texts, pa.string()))
        seed, start = run_hashes(hashes, words.first, SEED_WORDS)
        order = np.argsort(seed, kind="stable")
        item = words.text_of()[start]
        return Items(ids, hashes, words.first, seed[order], item[order], (start - words.first[item])[order])

    def hits(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word position in the texts and the index of a seed that starts there."""
        runs, at = run_hashes(hashes, words.first, SEED_WORDS)
        low, high = np.searchsorted(self.seed, runs, "left"), np.searchsorted(self.seed, runs, "right")
        count = high - low
        index = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), np.repeat(low, count) + index


def _hashed(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = find_words(pc.utf8_lower(texts), PUNCTUATION)
    return words, word_hashes(words)


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """All items (item_id, text), in blocks small enough to send to every task."""
    total = benchmark.agg(F.sum(word_count(F.col("text")))).first()[0] or 0
    blocks = max(1, math.ceil(total / ITEM_WORDS_AT_ONCE))
    for k in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select("item_id", "text").collect()
        yield Items.of([r.item_id for r in rows], [r.text for r in rows])


def rare_seeds(docs: DataFrame, items: Items) -> Items:
    """The items without the seeds that are common in the documents for their item.

    A seed goes if it is over ``COMMON`` times as frequent as the median seed of
    its item. So ordinary phrases go, but an item that was itself copied very
    often keeps its seeds, and every item keeps at least half of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(items.seed), np.int64)
        for batch in batches:
            for _, texts in pieces(batch.column(0)):
                counts += np.bincount(items.hits(*_hashed(texts))[1], minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["seed", "n"])

    counts = np.zeros(len(items.seed), np.int64)
    for r in docs.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).collect():
        counts[r.seed] = r.n
    order = np.lexsort((counts, items.item))
    have = np.bincount(items.item, minlength=len(items.ids))
    middle = np.minimum(np.cumsum(have) - have + have // 2, max(0, len(order) - 1))
    median = counts[order][middle] if len(order) else np.zeros(len(items.ids), np.int64)
    rare = counts <= COMMON * np.maximum(1, median[items.item])
    return replace(items, seed=items.seed[rare], item=items.item[rare], offset=items.offset[rare])


def alignment_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of the rows of two arrays: 2 for an equal word, -1 for another, a gap or a surplus word.

    All rows are filled at once, one diagonal of the table after the other.
    """
    rows, m, w = len(left), left.shape[1], right.shape[1]
    best = np.zeros(rows, np.int32)
    last, before = np.zeros((rows, m + 1), np.int32), np.zeros((rows, m + 1), np.int32)
    for k in range(m + w - 1):
        low, high = max(0, k - w + 1), min(m - 1, k) + 1
        other = right[:, k - high + 1 : k - low + 1][:, ::-1]
        now = np.zeros_like(last)
        cell = before[:, low:high] + np.where(left[:, low:high] == other, 2, -1)
        now[:, low + 1 : high + 1] = np.maximum(np.maximum(cell, 0), np.maximum(last[:, low:high], last[:, low + 1 : high + 1]) - 1)
        np.maximum(best, now.max(axis=1), out=best)
        before, last = last, now
    return best


def passage_scores(items: Items, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, score) for each item seeded in a text: the best share of the item that aligns, from 0 to 1.

    A seed fixes where the item would start. Starts are put into bins as long as
    the item, and each bin is aligned once, with room for words left out or put in.
    """
    at, seed = items.hits(words, hashes)
    item, text = items.item[seed], words.text_of()[at]
    length = np.diff(items.first)
    start = at - items.offset[seed] - words.first[text]
    found = np.unique(np.stack([length[item], item, text, start // length[item]], 1), axis=0)
    scores = np.zeros(len(found))
    k = 0
    while k < len(found):  # found is in order of length, so a block has little padding
        m = int(found[min(len(found), k + 1024) - 1, 0])
        stop = min(k + max(1, min(1024, CELLS_AT_ONCE // (3 * m))), len(found))
        size, of, doc, place = found[k:stop].T
        m, slack = int(size.max()), size // 4 + 2
        column = np.arange(m)
        left = np.where(column < size[:, None], items.words[np.minimum(items.first[of][:, None] + column, len(items.words) - 1)], np.uint64(0))
        low, high = place * size - slack, (place + 2) * size + slack
        column = low[:, None] + np.arange(int((high - low).max()))
        inside = (column >= 0) & (column < np.minimum(high, np.diff(words.first)[doc])[:, None])
        right = np.where(inside, hashes[np.clip(words.first[doc][:, None] + column, 0, len(hashes) - 1)], np.uint64(1))
        scores[k:stop] = alignment_scores(left, right) / (2 * size)
        k = stop
    return found[:, 2], found[:, 1], scores


def leaked_items(text: Column, items: Items, id_type: str, min_score: float = MIN_SCORE) -> Column:
    """The items that a text contains whole or edited, each once: array of (item_id, score).

    An item also counts if ``COPIED_WORDS`` of its words align, even where these
    are a smaller share of it than ``min_score``. A text is searched whole. Null and empty texts contain none, and items of
    fewer than three words are not looked for.
    """

    schema = f"array<struct<item_id: {id_type}, score: double>>"
    kind = to_arrow_type(DataType.fromDDL(schema))
    least = np.minimum(min_score, COPIED_WORDS / np.maximum(1, np.diff(items.first)))

    @F.arrow_udf(schema)
    def search(texts: pa.Array) -> pa.Array:
        out: list[dict] = [{} for _ in range(len(texts))]
        for first, piece in pieces(texts):
            for doc, item, score in zip(*passage_scores(items, *_hashed(piece))):
                if score >= least[item]:
                    found = out[first + doc]
                    found[item] = max(score, found.get(item, 0.0))
        return pa.array([[{"item_id": items.ids[i], "score": float(s)} for i, s in sorted(x.items())] for x in out], kind)

    return search(text)


def with_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents as ``row``, with ``leaks``: the benchmark items found in the text."""
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    found = [leaked_items(F.col("text"), rare_seeds(docs, items), id_type, min_score) for items in item_blocks(benchmark)]
    return docs.select(F.struct(*docs.columns).alias("row"), F.concat(*found).alias("leaks"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    return with_leaks(docs, benchmark, min_score).where(F.size("leaks") == 0).select("row.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it contains: doc_id, item_id and score."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    leaks = with_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return leaks.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.score")
