"""Repeated passages against a plain search for earlier windows, on made-up documents."""

import random
import re

from cellframe.llm.passages import WINDOW, remove_repeated_passages


def expected(rows):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    order = [i if i is not None else 1 << 62 for i, _ in rows]
    first = {}
    for doc, w in zip(order, words):
        for at in range(len(w) - WINDOW + 1):
            key = tuple(w[at : at + WINDOW])
            first[key] = min(first.get(key, (doc, at)), (doc, at))
    out = []
    for (doc_id, _), doc, w in zip(rows, order, words):
        gone = {k for at in range(len(w) - WINDOW + 1) if first[tuple(w[at : at + WINDOW])] < (doc, at) for k in range(at, at + WINDOW)}
        out.append((doc_id or -1, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return sorted(out)


def test_equals_plain_search(spark):
    random.seed(1)
    prose = lambda n, kinds=3000: [f"w{random.randrange(kinds)}" for _ in range(n)]
    shared = [prose(n) for n in (19, 20, 21, 35, 60, 200)]
    rows = []
    for i in range(160):
        text = prose(random.randrange(50))
        for _ in range(random.randrange(4)):
            passage = random.choice(shared)
            a = random.randrange(max(1, len(passage) - 15))
            text += passage[a : a + random.choice([18, 20, 25, 300])] + prose(random.randrange(30))
        rows.append((i * 3 % 160 + 1, " \n".join(text)))
    rows += [(500 + i, rows[7][1]) for i in range(40)]  # many copies
    rows += [(600, "x " * 19), (601, "x " * 21), (602, "x " * 300), (603, "a b c " * 40), (604, " ".join(prose(400, 2))), (605, " ".join(prose(400, 2)))]
    rows += [(700, None), (701, ""), (702, "\t\n "), rows[3], rows[3], (None, rows[5][1]), (None, "é\x1cz more " + rows[5][1]), (None, " ".join(shared[4]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as shard", "1 as n")
    for shard_bytes in (1 << 30, 3000):
        got = sorted((r.doc_id or -1, r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs, shard_bytes).collect())
        assert got == expected(rows)



def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
