"""Removing passages that documents repeat, with Aho-Corasick automata.

Documents lie in shards of bounded size. Hashes first confirm which windows of
words recur anywhere in the corpus. Each shard then gets one example of every
recurring passage that it holds, compiles these into an automaton, and streams
all its documents through it to find every occurrence.
"""

from __future__ import annotations

import math
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cellframe.llm.wordscan import find_words, run_hashes, word_hashes
from cellframe.sources.tables import read_table

WINDOW = 20
#: Windows are first compared by the smallest hash among their runs of this many words.
RUN = 8
#: Any window of a passage has one whole block of the passage in it.
BLOCK = WINDOW // 2
SHARD_BYTES = 8 << 20
LAST = (1 << 63) - 1


class Shard:
    """The documents of a shard as one array of word hashes."""

    def __init__(self, table: pa.Table):
        self.doc = table.column("order").to_numpy()
        self.texts = table.column("text").combine_chunks()
        self.found = find_words(self.texts)
        self.hashes = word_hashes(self.found)
        self.first = self.found.first
        self.text_of = self.found.text_of()

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start of every window, the place of its smallest run (the first of equals), and that run's hash."""
        runs, at = run_hashes(self.hashes, self.first, RUN)
        value = np.full(len(self.hashes), np.iinfo(np.uint64).max)
        value[at] = runs
        starts = np.flatnonzero(np.arange(len(self.hashes)) + WINDOW <= self.first[self.text_of + 1])
        best, width, runs_in_window = np.arange(len(value)), 1, WINDOW - RUN + 1
        while width < runs_in_window:  # the smallest of twice as many runs, from two overlapping stretches
            step = min(width, runs_in_window - width)
            left, right = best[: len(best) - step], best[step:]
            best = np.where(value[left] <= value[right], left, right)
            width += step
        place = best[starts]
        return starts, place, value[place].view(np.int64)


def summed(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, where each comes first, and whether it comes once (1) or more often (2)."""
    distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
    return distinct, first, np.minimum(count, 2).astype(np.int32)


def run_keys(docs: pa.Table) -> pa.Table:
    """The smallest runs of all windows in a shard, each once."""
    shard = Shard(docs)
    place, at = np.unique(shard.windows()[1], return_index=True)
    keys, _, n = summed(shard.windows()[2][at])
    return pa.table({"shard": np.full(len(keys), docs.column("shard")[0].as_py(), np.int32), "key": keys, "n": n})


def window_keys(docs: pa.Table, runs: pa.Table) -> pa.Table:
    """The windows of a shard whose smallest run recurs, each once at its first place in the shard."""
    empty = pa.table({"shard": pa.array([], pa.int32()), "key": pa.array([], pa.int64()), "n": pa.array([], pa.int32()), "doc": pa.array([], pa.int64()), "at": pa.array([], pa.int32())})
    if not docs.num_rows or not runs.num_rows:
        return empty
    shard = Shard(docs)
    starts, _, run = shard.windows()
    recurs = np.isin(run, runs.column("key").to_numpy())
    hashes, _ = run_hashes(shard.hashes, shard.first, WINDOW)
    starts, hashes = starts[recurs], hashes[recurs].view(np.int64)
    text = shard.text_of[starts]
    doc, at = shard.doc[text], (starts - shard.first[text]).astype(np.int32)
    order = np.lexsort((at, doc))
    keys, first, n = summed(hashes[order])
    first = order[first]
    return pa.table({"shard": np.full(len(keys), docs.column("shard")[0].as_py(), np.int32), "key": keys, "n": n, "doc": doc[first], "at": at[first]})


def without_repeats(docs: pa.Table, windows: pa.Table) -> pa.Table:
    """The documents of a shard without the words of passages that start earlier elsewhere."""
    if not docs.num_rows:
        return pa.table({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})
    shard = Shard(docs)
    gone = repeated_words(shard, *(windows.column(c).to_numpy() for c in ("key", "first_doc", "first_at")))
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[shard.first])
    stays, texts = (~gone).tolist(), []
    for text, low, high, n in zip(shard.texts.to_pylist(), shard.first.tolist(), shard.first[1:].tolist(), removed.tolist()):
        words = (text or "").encode().split()
        texts.append(b" ".join(compress(words, stays[low:high]) if n else words))
    return pa.table({"doc_id": docs.column("doc_id"), "text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": np.diff(shard.first), "n_removed": removed})


def repeated_words(shard: Shard, key: np.ndarray, first_doc: np.ndarray, first_at: np.ndarray) -> np.ndarray:
    """Whether each word of a shard lies in a window that starts earlier elsewhere.

    Recurring windows come as hashes with their first place in the corpus. One
    example of each in the shard gives the text: examples that follow each other
    are one passage, and its blocks go into the automaton. Around every place
    where the automaton finds a block, windows are compared with the list.
    """
    if not len(key):
        return np.zeros(len(shard.hashes), bool)
    order = np.argsort(key)
    key, first_doc, first_at = key[order], first_doc[order], first_at[order]
    hashes, starts = run_hashes(shard.hashes, shard.first, WINDOW)
    hashes = hashes.view(np.int64)
    distinct, example = np.unique(hashes, return_index=True)
    examples = np.sort(starts[example[np.isin(distinct, key, assume_unique=True)]])
    heads = np.flatnonzero(np.concatenate([[True], (np.diff(examples) > 1) | (np.diff(shard.text_of[examples]) > 0)]))

    # each word as four characters from four alphabets of 32, so that nodes have few branches and matches start at words
    number = np.unique(shard.hashes, return_inverse=True)[1].astype(np.int32)
    stream = np.stack([number >> 5 * k & 31 | 32 * k for k in range(4)], 1).astype(np.uint8).tobytes().decode("ascii")
    automaton = ahocorasick.Automaton()
    for begin, length in zip(examples[heads].tolist(), (np.diff(np.append(heads, len(examples))) + WINDOW - 1).tolist()):
        for at in range(begin, begin + length - BLOCK + 1, BLOCK):
            automaton.add_word(stream[4 * at : 4 * (at + BLOCK)], True)
    automaton.make_automaton()
    last = np.fromiter((end for end, _ in automaton.iter(stream)), np.int64) // 4

    near = covered(np.maximum(last - WINDOW + 1, 0), last - BLOCK + 2, len(shard.hashes))
    hashes, starts = hashes[near[starts]], starts[near[starts]]
    place = np.minimum(np.searchsorted(key, hashes), len(key) - 1)
    text = shard.text_of[starts]
    earlier = (first_doc[place] != shard.doc[text]) | (first_at[place] != starts - shard.first[text])
    starts = starts[(key[place] == hashes) & earlier]
    return covered(starts, starts + WINDOW, len(shard.hashes))


def covered(begin: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the ranges."""
    return np.cumsum(np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0


def recurring(found: DataFrame) -> DataFrame:
    """The rows whose key occurs more than once over all shards. A shard has one row for a key, so no key is hot."""
    return found.withColumn("total", F.sum("n").over(Window.partitionBy("key"))).where("total > 1")


def remove_repeated_passages(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Documents (doc_id, text) without repeated passages: doc_id, text, n_words and n_removed.

    A word goes if a window of ``WINDOW`` words around it also starts earlier:
    in a document with a smaller id, or earlier in the same one. This is judged
    on the texts as given. The other words are joined by single spaces. A null
    id counts as the largest; rows that share an id are one document, so that
    none is earlier than the other. Null texts have no words.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(total / shard_bytes))
    placed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("order"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int").alias("shard"),
    )
    by_shard = placed.groupBy("shard")
    runs = recurring(by_shard.applyInArrow(run_keys, "shard int, key long, n int")).select("shard", "key")
    windows = by_shard.cogroup(runs.groupBy("shard")).applyInArrow(window_keys, "shard int, key long, n int, doc long, at int")
    first = F.min(F.struct("doc", "at")).over(Window.partitionBy("key")).alias("first")
    passages = recurring(windows.select("*", first)).where("n > 1 or first.doc <> doc or first.at <> at")  # else the shard has nothing to lose
    passages = passages.select("shard", "key", F.col("first.doc").alias("first_doc"), F.col("first.at").alias("first_at"))
    return by_shard.cogroup(passages.groupBy("shard")).applyInArrow(without_repeats, "doc_id long, text string, n_words long, n_removed long")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses as repeated passages, and the SHA-256 of those that stay."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
