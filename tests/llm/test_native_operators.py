"""Sharding, mixing and host rules against plain Python on small made-up documents."""

import re
import zlib
from collections import Counter

import pytest

from cellframe.llm.hostrules import host_verdicts, judged, rule_counts
from cellframe.llm.mixing import mixed_documents, source_targets, weighted_fair_mix, word_count
from cellframe.llm.sharding import balanced_shards, document_shards
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
# made up for the test: odd spacing, repeats, symbols, nulls and repeated rows
TEXTS = [
    "a b c a b c", "", None, " \t\n ", "one two\nthree\n\none two\n \none two", "x " * 300, "#tag $5 <b>\x0bq|r & 10%",
    "é ü ß z \x1c end", "a b c d a b c d e a b", "word", "u v w u v", "k k k k",
]


def documents(spark, rows=None):
    if rows is None:
        rows = [(i, t, "en", f"s{i % 4}" if i % 5 else None, 0) for i, t in enumerate(TEXTS * 3)]
        rows += rows[:4] + [(None, "null id here", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_shards_are_contiguous_and_even(spark, folder):
    got = document_shards(spark, folder, 5).collect()
    want = sorted((r.doc_id if r.doc_id is not None else -1, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in documents(spark).collect())
    assert sorted((r.doc_id if r.doc_id is not None else -1, r["size"], r.text_crc32) for r in got) == want
    in_order = sorted(got, key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in in_order]
    assert ids == sorted(ids)
    size, n = Counter(), Counter()
    for r in got:
        size[r.shard] += r["size"]
        n[r.shard] += 1
    for shard, count in n.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(count))
        assert abs(size[shard] - sum(size.values()) / 5) <= max(r["size"] for r in got)


def test_shards_of_many_partitions_lose_nothing(spark):
    rows = spark.range(200_000).select(((F.col("id") * 7919) % 50_000).alias("k"), (F.col("id") % 97).alias("size"), F.col("id").alias("extra"))
    got = balanced_shards(rows, ["k"], "size", 7)
    assert got.select("extra").distinct().count() == 200_000
    assert got.groupBy("shard").agg((F.max("slot") - F.count("*") + 1).alias("gap"), F.countDistinct("slot").alias("d"), F.count("*").alias("n")).where("gap <> 0 or d <> n").count() == 0


def test_empty_table_gives_no_shards(spark):
    assert balanced_shards(spark.createDataFrame([], "k long, size long"), ["k"], "size", 3).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 9), "en", "big" if i % 10 else "small" if i % 20 else None, 0) for i in range(4000)]
    mix = weighted_fair_mix(documents(spark, rows), word_count(F.col("text"))).collect()
    total = sum(r["size"] for r in mix)
    by = {}
    for r in mix:
        by.setdefault(r.source, [r.source_size, r.target, 0])[2] += r.copies * r["size"]
        assert 0 <= r.copies <= 3
    # weights: big 1, small 2, null 3; the small sources stop at three times their size
    assert by["small"][1] == 3 * by["small"][0] and by[None][1] == 3 * by[None][0]
    assert by["big"][1] == pytest.approx(total - by["small"][1] - by[None][1])
    for _, target, taken in by.values():
        assert taken == pytest.approx(target, abs=20)


def test_excess_of_a_small_source_goes_to_all_others_by_weight(spark):
    sizes = spark.createDataFrame([("a", 600), ("b", 300), ("c", 10), ("d", 290), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(sizes, 1200, 3).collect()}
    # weights 1, 2, 3, 1, 2: c stops at 30 and null at 0, so a, b and d share 1170 as 1 : 2 : 1
    assert targets == pytest.approx({"a": 292.5, "b": 585, "c": 30, "d": 292.5, None: 0})


def test_mix_is_repeatable_and_keeps_columns(spark):
    docs = documents(spark).withColumn("target", F.lit("mine"))
    runs = [sorted(map(str, mixed_documents(docs.repartition(n), 1.0).collect())) for n in (1, 5)]
    assert runs[0] == runs[1] and mixed_documents(documents(spark)).columns == documents(spark).columns
    assert mixed_documents(documents(spark, [])).count() == 0


def expected_rules(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    hit = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def test_rule_counts(spark):
    docs = documents(spark, [(i, t, None, None, 0) for i, t in enumerate(TEXTS)])
    got = {r.doc_id: tuple(r)[2:7] for r in rule_counts(docs).collect()}
    assert got == {i: expected_rules(t) for i, t in enumerate(TEXTS)}


def test_one_bad_page_does_not_condemn_a_small_host(spark):
    rows = [(i, "t", "en", f"good{i % 20}", int(i % 25 == 0)) for i in range(2000)] + [(i, "t", "en", "bad", 1) for i in range(100)] + [(0, "t", "en", "tiny", 1)]
    verdicts = {r.host: r for r in host_verdicts(documents(spark, rows), {"broken": F.col("n_chars") == 1}).collect()}
    assert not verdicts["bad"].host_kept and verdicts["good3"].host_kept
    assert verdicts["tiny"].host_rate < 0.9
    assert host_verdicts(documents(spark, []), {"broken": F.col("n_chars") == 1}).count() == 0


def test_a_bad_host_loses_documents_that_pass_by_themselves(spark):
    # made up for the test: one host writes prices and tags everywhere, another repeats its lines; each has clean pages too
    prose = lambda i: " ".join(f"w{i}x{k}" for k in range(80))
    rows = [(i, prose(i), "en", f"good{i % 6}", 0) for i in range(300)]
    rows += [(1000 + i, prose(i) + (" $5 #x" * 20 if i % 5 else ""), "en", "shop", 0) for i in range(60)]
    rows += [(2000 + i, prose(i) + ("\nmenu" * 9 if i % 5 else ""), "en", None, 0) for i in range(60)]
    rows += [(3000, prose(1) + " $ # $ # $ # $ # $ # $ #", "en", "good1", 0), (3001, "few words", "en", "good1", 0)]
    got = {r.doc_id: r for r in judged(rule_counts(documents(spark, rows))).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in range(300)) and got[3000].kept and not got[3001].kept
    clean = [got[i] for i in (1000, 1005, 2000, 2005)]
    assert not any(r.base_failed or r.kept for r in clean)
    assert clean[0].rates.symbols > 0.5 > clean[0].rates.duplicate_lines and clean[2].rates.duplicate_lines > 0.5 > clean[2].rates.symbols
    assert judged(rule_counts(documents(spark, []))).count() == 0


def test_queue_equals_a_plain_one(spark):
    """Every document's copies against a queue in plain Python, with the shuffled order taken from Spark's hash."""
    rows = [(i, None, None, ["a", "b", None][i * i % 3 if i % 7 else 2], i % 11) for i in range(600)]
    docs = documents(spark, rows)
    key = {r.doc_id: r.k for r in docs.select("doc_id", F.xxhash64("doc_id", F.lit(7)).alias("k")).collect()}
    weight, turns, total = {"a": 1, "b": 2, None: 3}, [], sum(r[4] for r in rows)
    for source, w in weight.items():
        own = sorted((key[r[0]] % 4096, key[r[0]], r[4], r[0]) for r in rows if r[3] == source)
        size, sent = sum(r[2] for r in own), 0
        for time in range(3):
            for part, k, n, doc in own:
                sent += n
                turns.append((sent / w, part, k, n, doc))
        assert sent == 3 * size
    copies, before = Counter(), 0
    for *_, n, doc in sorted(turns):
        if before + n / 2 <= total:
            copies[doc] += 1
        before += n
    got = {r.doc_id: r.copies for r in weighted_fair_mix(docs, F.col("n_chars").cast("long")).collect()}
    words = {r[0]: r[4] for r in rows}
    assert {i: n for i, n in got.items() if words[i]} == {i: copies[i] for i in got if words[i]}
