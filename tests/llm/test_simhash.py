"""SimHash groups against all pairs, on random fingerprints and small made-up documents."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cellframe.llm.components import components
from cellframe.llm.simhash import close_pairs, fingerprint_groups, one_of_each_group, text_fingerprint


def groups_of(values, linked):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {v: find(v) for v in values}


def test_text_fingerprint():
    text = "The cat\tSAT on the cat sat on\x0bÉ mat"
    words = "the cat sat on the cat sat on É mat".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert text_fingerprint(text) % 2**64 == want
    assert text_fingerprint("One  two") % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert text_fingerprint(None) == text_fingerprint("") == text_fingerprint(" \n") == 0


def test_close_pairs_equal_brute_force():
    random.seed(3)
    values = [random.getrandbits(64) for _ in range(300)]
    values += [v ^ 1 << random.randrange(64) ^ 1 << random.randrange(64) for v in values[:150]] + [v ^ 0b10101 for v in values[:50]]
    values = np.unique(np.array(values, np.uint64))
    found = {(int(i), int(j)) for a, b in close_pairs(values, values, 0, 0, 2) for i, j in zip(a, b)}
    assert found == {(i, j) for i in range(len(values)) for j in range(len(values)) if (int(values[i]) ^ int(values[j])).bit_count() <= 2}


def test_components(spark):
    random.seed(5)
    links = [(random.randrange(400), random.randrange(400)) for _ in range(260)] + [(1000 + i, 1001 + i) for i in range(60)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    known = set(links) | {(b, a) for a, b in links}
    want = groups_of(sorted({n for link in links if link[0] != link[1] for n in link}), lambda a, b: (a, b) in known)
    assert got == want
    assert components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_groups_equal_brute_force(spark):
    random.seed(4)
    base = [random.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    values = base + [v ^ 1 << random.randrange(64) for v in base for _ in range(4)] + base[:10]
    rows = [(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(values)]
    got = {r.fingerprint % 2**64: r.component_id for r in fingerprint_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()}
    root = groups_of(sorted(set(values)), lambda a, b: (a ^ b).bit_count() <= 2)
    first = {}
    for i, v in enumerate(values):
        first.setdefault(root[v], i)
    assert got == {v: first[root[v]] for v in values}


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(500))
    rows = [(5, long, "a"), (3, long, "b"), (3, long, "b"), (8, long + " end", "c"), (9, "another text here", "a"), (None, "no id at all", None), (None, "again without id", None), (1, None, "x"), (2, " ", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.key) for r in kept.collect() if r.doc_id) == [(1, "x"), (3, "b"), (9, "a")]
    assert kept.where(F.col("doc_id").isNull()).count() == 2
    assert one_of_each_group(docs.limit(0)).count() == 0
