"""Language identification by cross-parsing entropy.

A text is cut into the fewest phrases that all occur in a sample of a language.
The better the language fits, the longer the phrases and the fewer they are.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cellframe.llm.wordscan import pieces
from cellframe.sources.tables import read_table

UNKNOWN = "und"
EXCERPTS = 40
EXCERPT_CHARS = 200
LANE = 512
#: Characters of evidence that the score is based on.
EVIDENCE = 20
#: A text is in none of the languages if it takes so many times the bits of an ordinary text.
FOREIGN = 2.5
#: Phrases that don't count for this, so that a few letters are no evidence.
FREE_PHRASES = 2


def language_samples(labelled: DataFrame) -> tuple[tuple[str, str], ...]:
    """(language, sample) from rows (text, lang): up to ``EXCERPTS`` excerpts of ``EXCERPT_CHARS`` characters for each language.

    The excerpts start anywhere in texts chosen by hash, so the same rows give
    the same samples. Rows without a text or language are left out.
    """
    order = F.xxhash64("text")
    start = F.pmod(order, F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1).cast("int") + 1
    excerpts = labelled.where("text is not null and lang is not null").select(
        "lang", F.pmod(F.shiftright(order, 8), F.lit(EXCERPTS)).alias("group"), order.alias("order"), F.substr("text", start, F.lit(EXCERPT_CHARS)).alias("excerpt")
    )
    chosen = excerpts.groupBy("lang", "group").agg(F.min(F.struct("order", "excerpt")).alias("first"))
    samples = chosen.groupBy("lang").agg(F.array_join(F.sort_array(F.collect_list("first.excerpt")), "\0").alias("sample"))
    return tuple(sorted((r.lang, r.sample) for r in samples.collect()))


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions of the smallest automaton that reads every substring of ``symbols``: (states, width), -1 for none.

    Symbol 0 stands between excerpts and can't be read.
    """
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        state, at = len(steps), last
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] > length[at] + 1:  # it also ends longer substrings: split it
                split = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = split
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = split
                    at = link[at]
                target = split
            link[state] = target
        last = state
    table = np.full((len(steps), width), -1, np.int32)
    for state, known in enumerate(steps):
        for symbol, to in known.items():
            table[state, symbol] = to
    table[:, 0] = -1
    return table


class CrossParser:
    """Counts the phrases that texts need in each of several languages."""

    RESTART = 1 << 30

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        letters = sorted({c for _, sample in samples for c in sample.lower() if c.isalpha() and ord(c) < 1 << 16})
        width = len(letters) + 3  # 0: between excerpts, 1: anything between words, 2: letters in no sample
        self.symbol = np.ones(1 << 16, np.int32)
        self.symbol[[c for c in range(1 << 16) if chr(c).isalpha()]] = 2
        self.symbol[[ord(c) for c in letters]] = np.arange(3, width)
        self.symbol[0] = 0
        tables, self.start, base = [], [], 0
        for _, sample in samples:
            table = suffix_automaton(self.symbols(sample).tolist(), width)
            table = np.vstack([table, np.full(width, -1, np.int32)])  # the state between phrases: nothing goes on from here
            between = len(table) - 1
            self.start.append((base + between) * width)
            anew = (np.where(table[0] >= 0, table[0], between) + base) * width + self.RESTART  # the next phrase starts with this symbol
            tables.append(np.where(table >= 0, (table + base) * width, anew).ravel())
            base += len(table)
        self.step = np.concatenate([*tables, np.zeros(0)]).astype(np.int32)
        self.bits = np.log2([max(2, len(sample)) for _, sample in samples])

    def symbols(self, text: str) -> np.ndarray:
        return self.symbol[np.minimum(np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32), (1 << 16) - 1)]

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Bits for each character of each text in each language: phrases times the bits to point at one, by length.

        Texts are parsed whole, in lanes of up to ``LANE`` characters that all
        move on together.
        """
        symbols = [self.symbols(t) for t in texts]
        sizes = np.array([len(s) for s in symbols], np.int64)
        lanes = -(-sizes // LANE)
        text = np.repeat(np.arange(len(texts)), lanes)
        place = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        length = np.minimum(LANE, sizes[text] - place * LANE)
        start = (np.cumsum(sizes) - sizes)[text] + place * LANE
        order = np.argsort(-length, kind="stable")
        text, length, start = text[order], length[order], start[order]
        stream = np.concatenate([*symbols, np.zeros(1, np.int32)])
        state = np.repeat(np.array(self.start, np.int32)[:, None], len(text), axis=1)
        phrases = np.zeros(state.shape, np.int32)
        active = np.searchsorted(-length, -np.arange(1, LANE + 1), "right")
        for t in range(int(length[0]) if len(length) else 0):
            n = active[t]
            to = self.step[state[:, :n] + stream[start[:n] + t]]
            phrases[:, :n] += to >> 30
            state[:, :n] = to & (self.RESTART - 1)
        total = np.stack([np.bincount(text, counts, len(texts)) for counts in phrases], 1)
        return total * self.bits / np.maximum(1, sizes)[:, None]


@cache
def cross_parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(samples)


def entropy_limits(samples: tuple[tuple[str, str], ...]) -> list[float]:
    """The most bits for each character that a text of each language can take.

    One half of a sample's excerpts is parsed by the other, and the median of
    their entropies is that of an ordinary text.
    """
    limits = []
    for lang, sample in samples:
        excerpts = [e for e in sample.split("\0") if e]
        halves = excerpts[::2], excerpts[1::2]
        found = [CrossParser(((lang, "\0".join(a)),)).entropies(b) for a, b in (halves, halves[::-1]) if a and b]
        limits.append(FOREIGN * float(np.median(np.concatenate(found))) if found else np.inf)
    return limits


def language(text: Column, samples: tuple[tuple[str, str], ...], limits: list[float] | None = None) -> Column:
    """The language of a whole text and a score from 0 to 1: struct (lang, score).

    ``und`` with score 0 where the text is null or has no letter, or where no
    language was learned, or where the text takes more bits than the ``limits`` of
    its best language allow. The score is near 1 where the best language is clearly
    ahead, and near an even share where all fit alike.
    """

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        parser = cross_parser(samples)
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for first, piece in pieces(texts):
            rows = [(first + k, t) for k, t in enumerate(piece.to_pylist()) if samples and t and any(map(str.isalpha, t))]
            if rows:
                at = np.array([k for k, _ in rows])
                bits = parser.entropies([t for _, t in rows])
                ahead = 2.0 ** (-EVIDENCE * (bits - bits.min(axis=1, keepdims=True)))
                lang[at] = np.array(parser.languages, object)[bits.argmin(axis=1)]
                score[at] = 1 / ahead.sum(axis=1)
                if limits is not None:
                    best = bits.argmin(axis=1)
                    free = FREE_PHRASES * parser.bits[best] / np.array([len(t) for _, t in rows])
                    foreign = at[bits.min(axis=1) - free > np.array(limits)[best]]
                    lang[foreign], score[foreign] = UNKNOWN, 0
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

    return identify(text)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is held out; one without an id doesn't."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def known_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """The documents whose language is one of the learned ones, with all their columns."""
    return docs.where(language(F.col("text"), samples, entropy_limits(samples))["lang"] != UNKNOWN)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", in_fold("doc_id", 4, 2))
    samples = language_samples(docs.where("doc_id is not null and not held_out"))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", language(F.col("text"), samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
