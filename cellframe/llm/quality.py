"""Document quality by a small byte-level convolutional network in NumPy.

Learned filters run over every byte of a text. Each filter's strongest response
is kept for every chunk, and chunks overlap, so that nothing is lost at their
borders. A text's strongest and weakest chunk responses give one probability:
the first find marks of poor text anywhere, the second find stretches without
variety.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cellframe.llm.languages import in_fold
from cellframe.llm.wordscan import pieces
from cellframe.sources.tables import read_table

FILTERS = 16
WIDTH = 5
#: A chunk is four blocks of bytes; the next one starts three blocks on.
BLOCK, CHUNK, STEP = 64, 4, 3
SAMPLE_ROWS = 1500
SAMPLE_CHARS = 20_000
EPOCHS = 12
BATCH = 32
RATE = 0.01
GOOD = 0.3


@dataclass
class Network:
    """``filters``: (width, byte, filter) weights; ``strongest``, ``weakest`` and ``bias``: those of the two pooled responses."""

    filters: np.ndarray
    strongest: np.ndarray
    weakest: np.ndarray
    bias: np.ndarray

    @staticmethod
    def untrained(seed: int = 1) -> Network:
        draw = np.random.default_rng(seed)
        weights = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
        return Network(weights(WIDTH, 256, FILTERS), weights(FILTERS), weights(FILTERS), np.zeros(1, np.float32))

    def pooled(self, data: np.ndarray, first_block: np.ndarray) -> tuple[np.ndarray, ...]:
        """Strongest and weakest chunk response of each text and filter.

        Text ``d`` fills the blocks from ``first_block[d]`` to the next. After
        these come what training needs: each chunk's response and text, the
        responses to all bytes, and the block that each chunk's response is from.
        """
        response = self.filters[0][data[: len(data) - WIDTH + 1]]
        for k in range(1, WIDTH):
            response += self.filters[k][data[k : len(data) - WIDTH + 1 + k]]
        response = response.reshape(-1, BLOCK, FILTERS)
        block = response.max(axis=1)

        blocks = np.diff(first_block)
        chunks = np.maximum(1, -(-(blocks - 1) // STEP))
        first_chunk = np.cumsum(chunks) - chunks
        text = np.repeat(np.arange(len(blocks)), chunks)
        begin = first_block[text] + (np.arange(len(text)) - first_chunk[text]) * STEP
        members = np.minimum(begin[:, None] + np.arange(CHUNK), first_block[text + 1][:, None] - 1)
        best = block[members].argmax(axis=1)
        source = np.take_along_axis(members[:, :, None], best[:, None], axis=1)[:, 0]
        chunk = np.take_along_axis(block, source, axis=0)
        high, low = np.maximum.reduceat(chunk, first_chunk), np.minimum.reduceat(chunk, first_chunk)
        return high, low, chunk, text, response, source

    def logits(self, data: np.ndarray, first_block: np.ndarray) -> np.ndarray:
        # in doubles, since sums of floats differ with the number of texts beside a text
        high, low = (response.astype(np.float64) for response in self.pooled(data, first_block)[:2])
        return np.tanh(high) @ self.strongest + np.tanh(low) @ self.weakest + self.bias


def in_blocks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's first block.

    Each text starts a block and has zeros behind it. A response belongs to the
    last byte it covers, so that none covers bytes of two texts.
    """
    raw = [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    blocks = np.array([(len(t) + WIDTH - 1) // BLOCK + 1 for t in raw])
    first = np.concatenate([[0], np.cumsum(blocks)])
    return np.frombuffer(bytes(WIDTH - 1) + b"".join(t.ljust(n * BLOCK, b"\0") for t, n in zip(raw, blocks.tolist())), np.uint8), first


def trained(texts: list[str], good: list[int]) -> Network:
    """A network fitted by Adam to texts and their labels (1: good); without texts, one that takes all for equally good."""
    network, draw = Network.untrained(), np.random.default_rng(2)
    if not texts:
        return replace(network, strongest=np.zeros_like(network.strongest), weakest=np.zeros_like(network.weakest))
    parts = [network.filters, network.strongest, network.weakest, network.bias]
    mean, square, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    label = np.array(good, np.float32)
    for _ in range(EPOCHS):
        order = draw.permutation(len(texts))
        for k in range(0, len(order), BATCH):
            rows = order[k : k + BATCH]
            data, first = in_blocks(pa.array([texts[r] for r in rows], pa.string()))
            high, low, chunk, text, response, source = network.pooled(data, first)
            th, tl = np.tanh(high), np.tanh(low)
            wrong = (1 / (1 + np.exp(-(th @ network.strongest + tl @ network.weakest + network.bias))) - label[rows]) / len(rows)
            slope = np.zeros_like(network.filters)
            for pooled, active, weights in ((high, th, network.strongest), (low, tl, network.weakest)):
                c, f = np.nonzero(chunk == pooled[text])
                at = source[c, f] * BLOCK + response[source[c, f], :, f].argmax(axis=1)
                push = (wrong[:, None] * weights * (1 - active**2))[text[c], f]
                for w in range(WIDTH):
                    np.add.at(slope[w], (data[at + w], f), push)
            step += 1
            for p, g, m, s in zip(parts, (slope, wrong @ th, wrong @ tl, wrong.sum(keepdims=True)), mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return network


def quality(text: Column, network: Network) -> Column:
    """The probability that a whole text is good. A null text counts as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [network.logits(*in_blocks(piece)) for _, piece in pieces(texts, 1 << 20)]
        return pa.array(1 / (1 + np.exp(-np.concatenate([*found, np.zeros(0)]).astype(np.float64))))

    return score(text)


def learn_quality(docs: DataFrame, labels: DataFrame) -> Network:
    """Fit a network to documents (doc_id, text) with labels (doc_id, quality).

    It learns from up to ``SAMPLE_ROWS`` documents of each label, chosen by the
    hash of their id. As many of each are learned however rare one is in the
    table. Of a text over ``SAMPLE_CHARS`` characters it learns a stretch of that
    length, which starts anywhere in the text. Null texts teach nothing, and
    without any labelled text every score is 0.5.
    """
    by_hash = lambda rows, n: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = by_hash(labels.where("quality = 1"), SAMPLE_ROWS).union(by_hash(labels.where("quality = 0"), SAMPLE_ROWS))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    stretch = docs.where(F.col("text").isNotNull()).select("doc_id", F.col("text").substr(start, F.lit(SAMPLE_CHARS)).alias("text"))
    rows = stretch.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id", "text")).limit(2 * SAMPLE_ROWS).collect()
    return trained([r.text for r in rows], [r.quality for r in rows])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", in_fold("doc_id", 5, 0))
    labels = read_table(spark, tables_dir, "labels").where(~in_fold("doc_id", 5, 0)).select("doc_id", "quality")
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", quality(F.col("text"), learn_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
