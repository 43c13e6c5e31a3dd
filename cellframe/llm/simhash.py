"""Near-duplicate documents by SimHash fingerprints, joined through a binary trie."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cellframe.llm.components import components
from cellframe.llm.storage import written
from cellframe.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SUBTRIE = 1 << 13
AT_ONCE = 1 << 18


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, as a signed integer.

    A bit is set if over half of the shingles' hashes have it set. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each whole text."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def close_pairs(left: np.ndarray, right: np.ndarray, depth: int, bits: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices (i, j) of all fingerprints of two sub-tries that differ in at most ``max_bits`` bits.

    The sorted arrays stand for binary tries: a node is the range of values that
    share a prefix. The first two nodes have prefixes of ``depth`` bits, which
    differ in ``bits`` of them. Pairs of nodes go down together, the differing
    bits add up, and a pair over the budget goes no further. Pairs of small
    nodes are compared value by value. The deepest pairs go first, so that few
    wait at any time.
    """
    waiting = [(depth, np.array([[0, len(left), 0, len(right), bits]], np.int64))]
    while waiting:
        depth, pairs = waiting.pop()
        if len(pairs) > AT_ONCE:
            waiting.append((depth, pairs[AT_ONCE:]))
            pairs = pairs[:AT_ONCE]
        a0, a1, b0, b1, bits = pairs.T
        small = ((a1 - a0) * (b1 - b0) <= 8) | (depth == 64)
        width = (b1 - b0)[small]
        count = (a1 - a0)[small] * width
        pair = np.repeat(np.arange(len(count)), count)
        k = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        i, j = a0[small][pair] + k // width[pair], b0[small][pair] + k % width[pair]
        near = np.bitwise_count(left[i] ^ right[j]) <= max_bits
        yield i[near], j[near]

        a0, a1, b0, b1, bits = pairs[~small].T
        if len(a0):
            bit = 1 << (63 - depth)
            upper = lambda values, at: (values[at] | np.uint64(bit)) & ~np.uint64(bit - 1)
            am = np.clip(np.searchsorted(left, upper(left, a0)), a0, a1)
            bm = np.clip(np.searchsorted(right, upper(right, b0)), b0, b1)
            down = ((a0, am, b0, bm, bits), (am, a1, bm, b1, bits), (a0, am, bm, b1, bits + 1), (am, a1, b0, bm, bits + 1))
            down = np.concatenate([np.stack(x, 1) for x in down])
            waiting.append((depth + 1, down[(down[:, 0] < down[:, 1]) & (down[:, 2] < down[:, 3]) & (down[:, 4] <= max_bits)]))


def smallest_linked(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` values, the smallest index that the pairs link it to, directly or through others."""
    root = np.arange(n)
    for i, j in pairs:
        while len(i):
            a, b = root[i], root[j]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := root[root], root):
                root = up
            apart = root[i] != root[j]
            i, j = i[apart], j[apart]
    return root


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (u, v) that join all distinct values of ``fingerprint`` within ``max_bits`` bits.

    The trie is cut at a depth where a sub-trie holds about ``SUBTRIE`` values,
    and each pair of sub-tries whose prefixes are within the budget is one group
    of the shuffle. Of the pairs found in a group, only links that connect the
    same fingerprints are returned, so that a dense cluster gives no more links
    than it has members.
    """
    depth = min(16, max(1, math.ceil(math.log2(max(1, fingerprints.count()) / SUBTRIE))))
    masks = [sum(1 << b for b in chosen) for n in range(max_bits + 1) for chosen in combinations(range(depth), n)]
    prefix = F.shiftrightunsigned("fingerprint", 64 - depth)
    placed = fingerprints.select("fingerprint", prefix.alias("prefix"), F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
    placed = placed.withColumn("low", F.least("prefix", F.col("prefix").bitwiseXOR(F.col("mask"))))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        low, mask = group["low"].iloc[0], int(group["mask"].iloc[0])
        values = np.sort(group["fingerprint"].to_numpy().view(np.uint64))
        in_low = values >> np.uint64(64 - depth) == np.uint64(low)
        left, right = values[in_low], values[~in_low] if mask else values
        both, shift = (np.concatenate([left, right]), len(left)) if mask else (values, 0)
        pairs = close_pairs(left, right, depth, mask.bit_count(), max_bits) if len(left) and len(right) else ()
        root = smallest_linked(len(both), ((i, j + shift) for i, j in pairs))
        linked = root != np.arange(len(both))
        return pd.DataFrame({"u": both[linked].view(np.int64), "v": both[root[linked]].view(np.int64)})

    return placed.select("fingerprint", "low", "mask").groupBy("low", "mask").applyInPandas(join, "u long, v long")


def fingerprint_groups(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each distinct fingerprint of rows (doc_id, fingerprint): its group and the group's smallest doc_id.

    Fingerprints are in one group if a chain of links within ``max_bits`` bits
    joins them. Copies meet in one row before any join.
    """
    distinct = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = components(fingerprint_links(distinct, max_bits))
    named = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("group"))
    return named.join(named.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("fingerprint", "group", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest doc_id stays.

    Null ids come last. Repeated rows are near duplicates like any others.
    Texts without words, null ones too, form one group. All columns are kept.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(*docs.columns).alias("key"), "doc_id", "text")
    rows = written(keyed.select("key", "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    grouped = rows.join(fingerprint_groups(rows, max_bits), "fingerprint")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    stays = grouped.groupBy("group").agg(first).select(F.col("first.key").alias("key"))
    return keyed.select("row", "key").join(stays, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the smallest doc_id of its group of near duplicates."""
    docs = read_table(spark, tables_dir, "documents")
    rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint(F.col("text")).alias("fingerprint")), "simhash")
    return rows.join(fingerprint_groups(rows), "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
