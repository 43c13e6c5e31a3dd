"""The class model against plain counting on made-up documents."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cellframe.llm import classmodel
from cellframe.llm.classmodel import exchange_classes, learn_classes, text_scores, token_counts, token_streams


def test_classes_find_alternating_groups():
    random.seed(1)
    counts = np.zeros((42, 42))
    for _ in range(20_000):  # even words follow odd ones
        a = random.randrange(40)
        counts[a, random.randrange(20) * 2 + 1 - a % 2] += 1
    of = exchange_classes(counts, 2)
    assert len(set(of[0:40:2])) == 1 and len(set(of[1:40:2])) == 1 and of[0] != of[1]
    assert of[40:].tolist() == [2, 3]


@pytest.mark.parametrize("frequent", [100_000, 30])
def test_scores_equal_plain_counting(spark, monkeypatch, frequent):
    monkeypatch.setattr(classmodel, "FREQUENT", frequent)
    monkeypatch.setattr(classmodel, "CLUSTERED", 20)
    random.seed(2)
    texts = [" ".join(random.choice([f"a{random.randrange(12)}", f"B{random.randrange(400)}"]) for _ in range(random.randrange(60))) for _ in range(200)]
    texts += [None, "", " \n", "never seen before", "a1 A1\ta1"]
    training = spark.createDataFrame([(t,) for t in texts[:150]], "text string")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + texts[:3])], "doc_id long, text string, score string")
    counts = token_counts(training)
    model = learn_classes(training, counts)
    tokens = lambda t: (t or "").lower().split() + ["<end>"]
    c = Counter(w for t in texts[:150] for w in tokens(t))
    total, kinds = sum(c.values()), len(c)
    assert (model.total, model.distinct) == (total, kinds)
    got = text_scores(docs, counts, model).collect()
    assert len(got) == len(texts) + 3
    for r in got:
        words = tokens(r.text)
        assert (r.n_tokens, r.n_known) == (len(words), sum(c[w] > 0 for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((c[w] + 1) / (total + kinds + 1)) for w in words))
        assert r.score < 0
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    # the words that can follow an end share a probability of at most one
    first = np.append(10 ** (model.transition[-1, model.classes] + model.emission), 0)[: len(model.words) - 1]
    assert first.sum() + 10 ** model.transition[-1, -1] <= 1 + 1e-9


@pytest.mark.parametrize("frequent", [100_000, 12])
def test_every_training_word_has_a_class(spark, monkeypatch, frequent):
    monkeypatch.setattr(classmodel, "FREQUENT", frequent)
    monkeypatch.setattr(classmodel, "CLUSTERED", 10)
    random.seed(3)
    kinds = [[f"{side}{k}" for k in range(5)] + [f"{side}rare{k}" for k in range(60)] for side in "ab"]
    pick = lambda side: random.choice(kinds[side][:5] if random.random() < 0.7 else kinds[side][5:])
    texts = [" ".join(pick(k % 2) for k in range(40)) for _ in range(150)]  # words of the two kinds take turns
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = token_counts(training)
    model = learn_classes(training, counts)
    key = {w: int(next(token_streams(pa.array([w])))[1][0]) for side in kinds for w in side}
    of = {r.key: r["class"] for r in model.placed.collect()} | dict(zip(model.words[:-1].tolist(), model.classes.tolist()))
    classes = [{of[key[w]] for w in side} for side in kinds]
    assert max(of.values()) < classmodel.CLASSES and not classes[0] & classes[1]
    c = Counter(of[key[w]] for t in texts for w in t.split())
    assert model.sizes.tolist() == [c[k] for k in range(classmodel.CLASSES)] + [0, len(texts)]
    c = Counter(w for t in texts for w in t.split())
    # a text's score is that of its transitions and of each word's share of its class
    for r in text_scores(training, counts, model).limit(20).collect():
        path = [classmodel.CLASSES + 1, *(of[key[w]] for w in r.text.split()), classmodel.CLASSES + 1]
        shares = sum(math.log10(c[w] / model.sizes[of[key[w]]]) for w in r.text.split())
        assert r.score == pytest.approx(shares + sum(model.transition[a, b] for a, b in zip(path, path[1:])))


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    counts = token_counts(empty)
    model = learn_classes(empty, counts)
    assert text_scores(empty, counts, model).count() == 0
    assert text_scores(spark.createDataFrame([(1, "a b")], empty.schema), counts, model).first().n_known == 0
