"""Benchmark passages in made-up documents: whole, edited, very common and absent."""

import random

import numpy as np

from cellframe.llm.decontamination import alignment_scores, with_leaks, without_leaks


def brute_score(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = max(0, table[i][j] + (2 if x == y else -1), table[i][j + 1] - 1, table[i + 1][j] - 1)
    return max(map(max, table))


def test_alignment_equals_brute_force():
    random.seed(1)
    left = np.array([[random.randrange(5) for _ in range(9)] for _ in range(60)], np.uint64)
    right = np.array([[random.randrange(5) for _ in range(14)] for _ in range(60)], np.uint64)
    assert alignment_scores(left, right).tolist() == [brute_score(a, b) for a, b in zip(left.tolist(), right.tolist())]


def test_leaks(spark):
    random.seed(2)
    word = lambda: "".join(random.choice("abcdefgh") for _ in range(6))
    prose = lambda n: " ".join(random.choice(["of", "the", word()]) for _ in range(n))
    items = [" ".join(word() for _ in range(30)) for _ in range(6)] + [None, "", "two words"]
    edited = items[1].split()
    edited[5] = edited[14] = "changed"
    edited[20:22] = ["put", "in", "more"]
    rows = [(i, prose(60) + " " + items[0] + " " + prose(40)) for i in range(100)]  # a passage in most documents
    rows += [
        (200, prose(400) + "\n" + " ".join(edited).upper() + ". " + prose(9)),
        (201, ", ".join(items[2].split()) + "! " + items[3]),
        (202, items[4]), (202, items[4]),
        (203, prose(5000)), (204, None), (205, ""), (206, " ".join(items[5].split()[:9])), (None, items[5]),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as leaks", "1 as score")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = sorted((r.row.doc_id or 0, x.item_id) for r in with_leaks(docs, benchmark).collect() for x in r.leaks)
    assert got == sorted([(i, 0) for i in range(100)] + [(200, 1), (201, 2), (201, 3), (202, 4), (202, 4), (0, 5)])
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [203, 204, 205, 206]
    assert without_leaks(docs, benchmark.limit(0)).count() == len(rows) and with_leaks(docs.limit(0), benchmark).count() == 0


def test_long_passage_of_a_longer_item(spark):
    random.seed(4)
    prose = lambda n: ["".join(random.choices("abcdefgh", k=6)) for _ in range(n)]
    item = prose(500)
    texts = [prose(300) + item[a:b] + prose(300) for a, b in ((0, 200), (150, 350), (440, 500), (100, 120))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.row.doc_id: [x.item_id for x in r.leaks] for r in with_leaks(docs, benchmark).collect()}
    assert got == {0: [7], 1: [7], 2: [7], 3: []}
    assert [r.doc_id for r in without_leaks(docs, benchmark).collect()] == [3]
