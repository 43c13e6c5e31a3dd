"""The quality network on made-up clean and broken text."""

import random

import numpy as np
import pyarrow as pa

from cellframe.llm.quality import BLOCK, FILTERS, WIDTH, Network, in_blocks, learn_quality, quality
from pyspark.sql import functions as F


def prose(seed, n, broken):
    pick = random.Random(seed)
    words = ["".join(pick.choices(["an", "the", "or", "in", "re", "st"], k=3)) for _ in range(n)]
    return " ".join(w + pick.choice(["##", "%%", "||"]) for w in words) if broken else " ".join(words)


def test_responses_equal_a_plain_convolution():
    network, texts = Network.untrained(), ["short", "", "x" * 63 + "y" * 900, "é#" * 200]
    high, low = network.pooled(*in_blocks(pa.array(texts)))[:2]
    for k, text in enumerate(texts):
        data = bytes(WIDTH - 1) + text.encode() + bytes(2 * BLOCK)
        response = np.array([sum(network.filters[w][data[t + w]] for w in range(WIDTH)) for t in range(len(text.encode()) + WIDTH)])
        assert np.allclose(high[k], response.max(axis=0), atol=1e-4) and high.shape == (4, FILTERS)
        assert (low[k] <= high[k]).all()


def test_learned_quality(spark):
    docs = spark.createDataFrame([(i, prose(i, 40 + i, i % 3 == 0)) for i in range(240)] + [(999, None)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    network = learn_quality(docs, labels.where("doc_id < 200").union(labels.where("doc_id < 5")))
    late = prose(1, 3000, False) + prose(2, 60, True)  # broken only at its very end
    more = docs.where("doc_id >= 200").union(spark.createDataFrame([(3000, late), (3001, ""), (3003, prose(5, 9000, False))], docs.schema))
    got = {r.doc_id: r.score for r in more.select("doc_id", quality(F.col("text"), network).alias("score")).collect()}
    assert all((got[i] >= 0.5) == (i % 3 != 0) for i in range(200, 240))
    assert got[3000] < got[3003] and 0 <= got[999] <= 1 and abs(got[999] - got[3001]) < 1e-9
    assert docs.limit(0).select(quality(F.col("text"), network)).count() == 0
    assert learn_quality(docs, labels.limit(0)).filters.shape == (WIDTH, 256, FILTERS)


def test_long_labelled_texts_are_learned_in_part(spark):
    docs = spark.createDataFrame([(i, prose(i, 4000, i % 2 == 0)) for i in range(60)], "doc_id long, text string")
    assert docs.where(F.length("text") <= 20_000).count() == 0
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    score = lambda network: {r.doc_id: r.score for r in docs.select("doc_id", quality(F.col("text"), network).alias("score")).collect()}
    learned = score(learn_quality(docs, labels.where("doc_id < 40")))
    assert all((learned[i] >= 0.5) == (i % 2 == 1) for i in range(40, 60))
    assert set(score(learn_quality(docs, labels.limit(0))).values()) == {0.5}
