"""Scoring texts with a class-based bigram model.

Exchange clustering puts the most frequent words into classes so that a word's
class tells as much as possible about the next one's. Every other training word
then joins the class that fits best between its neighbours. Words that no
training text has form one more class, and the end of a text another. A text's
probability is the product of its class transitions and of each word's share of
its class.

Words are compared without the case of A to Z and counted over all training
texts; tables have their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cellframe.llm.languages import in_fold
from cellframe.llm.storage import written
from cellframe.llm.wordscan import find_words, pieces, word_hashes
from cellframe.sources.tables import read_table

LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
END = 0
CLUSTERED = 1000
CLASSES = 40
#: Classes with those of unseen words and of ends.
ALL = CLASSES + 2
#: Stands for the class of a word that the task doesn't have.
OPEN = 255
PASSES = 6
#: Words whose counts and classes every task has; the others' are joined.
FREQUENT = 100_000
COUNTS_AT_ONCE = 1 << 21
SMOOTHING = 20.0


def token_streams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Token hashes of runs of whole texts, an end after each text: index of the first text, tokens, and where each text starts."""
    for at, piece in pieces(texts):
        words = find_words(piece)
        words.data = LOWER[words.data]
        first = words.first + np.arange(len(words.first))
        tokens = np.full(first[-1], END, np.int64)
        tokens[np.arange(len(words)) + words.text_of()] = word_hashes(words).view(np.int64)
        yield at, tokens, first


def summed_by_key(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each value occurs, summed up before it leaves the task."""
    kept, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    batch = lambda: pa.RecordBatch.from_arrays([pa.array(kept), pa.array(counts)], ["key", "n"])
    for keys in batches:
        new, n = np.unique(keys, return_counts=True)
        both, place = np.unique(np.concatenate([kept, new]), return_inverse=True)
        kept, counts = both, np.bincount(place, np.concatenate([counts, n]), len(both)).astype(np.int64)
        if len(kept) > COUNTS_AT_ONCE:
            yield batch()
            kept, counts = kept[:0], counts[:0]
    yield batch()


def token_counts(texts: DataFrame) -> DataFrame:
    """(key, n): the number of times that each token occurs in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed_by_key(tokens for batch in batches for _, tokens, _ in token_streams(batch.column(0)))

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def exchange_classes(bigrams: np.ndarray, classes: int) -> np.ndarray:
    """A class for each word from bigram counts (words and two more symbols, squared).

    The last two symbols keep classes of their own. Each word in turn moves to
    the class where the transitions between classes tell most about each other.
    """
    words = len(bigrams) - 2
    total = classes + 2
    of = np.concatenate([np.arange(words) % classes, [classes, classes + 1]])
    member = np.eye(total)[of]
    between = member.T @ bigrams @ member
    size = bigrams.sum(axis=1) + bigrams.sum(axis=0)
    sizes = member.T @ size
    entropy = lambda n: n * np.log(np.maximum(n, 1))
    for _ in range(PASSES):
        moved = 0
        for w in range(words):
            own = bigrams[w, w]
            after, before = np.bincount(of, bigrams[w], total), np.bincount(of, bigrams[:, w], total)
            after[of[w]] -= own
            before[of[w]] -= own
            old = of[w]
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            sizes[old] -= size[w]
            inner, known = np.diagonal(between), entropy(between)
            gain = (entropy(between + after) - known).sum(axis=1) + (entropy(between + before[:, None]) - known).sum(axis=0)
            gain += entropy(inner + after + before + own) + entropy(inner) - entropy(inner + after) - entropy(inner + before)
            gain -= entropy(sizes + size[w]) - entropy(sizes)
            new = int(gain[:classes].argmax())
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            sizes[new] += size[w]
            of[w] = new
            moved += new != old
        if not moved:
            break
    return of


def smoothed(between: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Probabilities of the next class from the transitions between classes; ``share`` is that of each class in all."""
    return (between + SMOOTHING * share) / (between.sum(axis=1, keepdims=True) + SMOOTHING)


def placed_words(texts: DataFrame, clustered: np.ndarray, classes: np.ndarray, between: np.ndarray) -> DataFrame:
    """(key, class) of every word that isn't ``clustered``: where its neighbours' classes are most likely.

    Each neighbour is one byte, its class and its side. Neighbours without a
    class yet count as one class. The most frequent words aren't among the keys,
    so no key has a large part of all neighbours.
    """
    share = (between.sum(axis=0) + 1) / (between.sum() + ALL)
    lift = np.log(smoothed(between, share) / share)
    weights = np.concatenate([lift[:, :CLASSES], lift.T[:, :CLASSES]])
    words = np.append(clustered, np.iinfo(np.int64).max)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, _ in token_streams(batch.column(0)):
                of = token_classes(tokens, words, classes, CLASSES)[1]
                at = np.flatnonzero(of == CLASSES)
                at = at[np.argsort(tokens[at])]
                sides = np.stack([np.where(at, of[at - 1], ALL - 1), of[np.minimum(at + 1, len(of) - 1)] + ALL], 1).astype(np.uint8)
                keys, first = np.unique(tokens[at], return_index=True)
                offsets = (2 * np.append(first, len(at))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(sides)])], ["key", "sides"])

    @F.arrow_udf("int")
    def best(sides: pa.Array) -> pa.Array:
        parts = sides.flatten()
        row = np.repeat(pc.list_parent_indices(sides).to_numpy(), pc.binary_length(parts).to_numpy())
        counts = np.bincount(row * 2 * ALL + joined_bytes(parts), minlength=len(sides) * 2 * ALL)
        return pa.array((counts.reshape(-1, 2 * ALL) @ weights).argmax(axis=1).astype(np.int32))

    found = texts.select("text").mapInArrow(neighbours, "key long, sides binary").groupBy("key").agg(F.collect_list("sides").alias("sides"))
    return found.select("key", best("sides").alias("class"))


def joined_bytes(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8)


def token_classes(tokens: np.ndarray, words: np.ndarray, classes: np.ndarray, missing: int, end: int = ALL - 1) -> tuple[np.ndarray, np.ndarray]:
    """Each token's place in ``words`` (ascending, with one more at the end), and its class or ``missing``."""
    at = np.searchsorted(words[:-1], tokens)
    known = np.append(classes[: len(words) - 1], missing)[at]
    return at, np.where(tokens == END, end, np.where(words[at] == tokens, known, missing))


@dataclass
class Vocabulary:
    """The frequent ``words`` (ascending hashes, and one more at the end) with their ``counts`` and ``classes``.

    ``placed`` has the classes of all words that weren't clustered. The tokens
    in all training texts number ``total``, in ``distinct`` kinds.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    placed: DataFrame
    total: int
    distinct: int


@dataclass
class ClassModel(Vocabulary):
    """``transition`` has log10 probabilities, ``emission`` those of the frequent words in their class, ``sizes`` the tokens of each class."""

    transition: np.ndarray
    emission: np.ndarray
    sizes: np.ndarray


def learn_vocabulary(texts: DataFrame, counts: DataFrame) -> Vocabulary:
    """A class for every word of the training texts, from their token counts.

    Only the ``FREQUENT`` words and the bigrams among the ``CLUSTERED`` most
    frequent ones are gathered; both are sums over all texts.
    """
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.where(F.col("key") != END).orderBy(F.col("n").desc(), "key").limit(FREQUENT).toArrow()
    words, n = (top.column(c).to_numpy() for c in ("key", "n"))
    clustered = np.sort(words[:CLUSTERED])
    symbols = len(clustered) + 2
    listed = np.append(clustered, np.iinfo(np.int64).max)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def codes() -> Iterator[np.ndarray]:
            for batch in batches:
                for _, tokens, _ in token_streams(batch.column(0)):
                    s = token_classes(tokens, listed, np.arange(symbols - 2), symbols - 2, symbols - 1)[1]
                    yield np.concatenate([[symbols - 1], s[:-1]]) * symbols + s if len(s) else s  # each text follows an end

        return summed_by_key(codes())

    bigrams = gathered(texts.select("text").mapInArrow(pairs, "key long, n long"), symbols)
    of = exchange_classes(bigrams, CLASSES)
    member = np.eye(ALL)[of]
    placed = written(placed_words(texts, clustered, of[:-2], member.T @ bigrams @ member), "placed")

    order = np.argsort(words)
    words, n = np.append(words[order], np.iinfo(np.int64).max), np.append(n[order], 0)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(np.isin(batch.column(0).to_numpy(), words)))

    found = placed.mapInArrow(frequent, placed.schema).toArrow()
    classes = np.full(len(words), CLASSES)
    classes[np.searchsorted(words, clustered)] = of[:-2]
    classes[np.searchsorted(words, found.column("key").to_numpy())] = found.column("class").to_numpy()
    return Vocabulary(words, n, classes, placed, total, distinct)


def gathered(found: DataFrame, width: int) -> np.ndarray:
    """The sums of (key, n) as a square table; the key is the row times ``width``, plus the column."""
    table = found.groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(width * width)
    sums[table.column("key").to_numpy()] = table.column("n").to_numpy()
    return sums.reshape(width, width)


def classed_texts(docs: DataFrame, kept: list[Column], counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The columns ``kept`` of documents with a column ``text``, and what the model needs of their tokens.

    n_tokens; n_known, the words that training texts have; plain and log, the
    sums of log10 (n + 1) and log10 n over these; and classes, a byte for each
    token. Rare words leave the tasks as hashes, and their counts and classes
    are joined.
    """
    words, n, classes = vocabulary.words, vocabulary.counts, vocabulary.classes

    @F.arrow_udf("n_tokens long, n_known long, plain double, log double, classes binary, rare array<long>")
    def scan(texts: pa.Array) -> pa.Array:
        parts, codes, rares, sizes = [], [], [], []
        for _, tokens, first in token_streams(texts):
            at, of = token_classes(tokens, words, classes, OPEN)
            rare, times = of == OPEN, np.where(of < CLASSES, n[at], 0)
            sums = lambda values: np.add.reduceat(values, first[:-1])
            parts.append((np.diff(first), sums((times > 0).astype(np.int64)), sums(np.log10(times + 1)), sums(np.log10(np.maximum(times, 1)))))
            data = of.astype(np.uint8).tobytes()
            codes += [data[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            rares.append(tokens[rare])
            sizes.append(sums(rare.astype(np.int64)))
        if not parts:
            return pa.array([], scan.arrow_type)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
        return pa.StructArray.from_arrays([*columns, pa.array(codes, pa.binary()), pa.ListArray.from_arrays(offsets, np.concatenate(rares))], ["n_tokens", "n_known", "plain", "log", "classes", "rare"])

    @F.arrow_udf("binary")
    def filled(texts: pa.Array, found: pa.Array) -> pa.Array:
        data = joined_bytes(texts).copy()
        data[data == OPEN] = found.flatten().to_numpy() & 255
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    scanned = written(docs.select(*kept, F.monotonically_increasing_id().alias("id"), scan(F.col("text")).alias("s")), "scanned")
    rare = scanned.select("id", F.posexplode("s.rare").alias("at", "key")).join(counts, "key", "left").join(vocabulary.placed, "key", "left")
    place = F.shiftleft(F.col("at").cast("long"), 8) + F.coalesce("class", F.lit(CLASSES))  # sorts by place, and has the class in its lowest byte
    more = rare.groupBy("id").agg(F.sort_array(F.collect_list(place)).alias("found"), F.count("n").alias("n_known"), F.sum(F.log10(F.col("n") + 1)).alias("plain"), F.sum(F.log10("n")).alias("log"))
    sums = [(F.col(f"s.{c}") + F.coalesce(more[c], F.lit(0))).alias(c) for c in ("n_known", "plain", "log")]
    names = [c for c in scanned.columns if c not in ("id", "s")]
    return scanned.join(more, "id", "left").select(*names, "s.n_tokens", *sums, filled("s.classes", "found").alias("classes"))


def transitions(texts: pa.Array) -> np.ndarray:
    """The transition to each token of whole texts: the class before it times ``ALL``, plus its own."""
    classes = joined_bytes(texts).astype(np.int64)
    return np.concatenate([[ALL - 1], classes[:-1]])[: len(classes)] * ALL + classes  # each text follows an end


def learn_transitions(classed: DataFrame, vocabulary: Vocabulary) -> ClassModel:
    """The model of training texts whose tokens have their classes; all of them count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(ALL * ALL, np.int64)
        for batch in batches:
            sums += np.bincount(transitions(batch.column(0)), minlength=ALL * ALL)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ALL * ALL)), pa.array(sums)], ["key", "n"])

    between = gathered(classed.select("classes").mapInArrow(count, "key long, n long"), ALL)
    sizes = between.sum(axis=0)
    share = np.where(np.arange(ALL) == CLASSES, 0, sizes + 1)
    unseen = 1 / max(2, vocabulary.total + vocabulary.distinct + 1)  # as by add-one word counts
    transition = (1 - unseen) * smoothed(between, share / share.sum())
    transition[:, CLASSES] = unseen
    emission = np.log10(np.maximum(vocabulary.counts, 1) / np.maximum(sizes[vocabulary.classes], 1))
    return ClassModel(**vars(vocabulary), transition=np.log10(transition), emission=emission, sizes=sizes)


def learn_classes(texts: DataFrame, counts: DataFrame) -> ClassModel:
    """The model of the training texts, from their token counts."""
    vocabulary = learn_vocabulary(texts, counts)
    return learn_transitions(classed_texts(texts, [], counts, vocabulary), vocabulary)


def class_scores(model: ClassModel) -> list[Column]:
    """n_tokens, n_known, base_score and score of texts whose tokens have their classes."""
    ends = int(model.sizes[-1])
    base = float(np.log10(model.total + model.distinct + 1))
    log = model.transition.copy()
    log[:, :CLASSES] -= np.log10(np.maximum(model.sizes[:CLASSES], 1))
    log = log.ravel()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        return pa.array(np.add.reduceat(log[transitions(texts)], np.cumsum(sizes) - sizes))

    plain = F.col("plain") + float(np.log10(ends + 1)) - F.col("n_tokens") * base
    return [F.col("n_tokens"), (F.col("n_known") + int(ends > 0)).alias("n_known"), plain.alias("base_score"), (F.col("log") + score("classes")).alias("score")]


def text_scores(docs: DataFrame, counts: DataFrame, model: ClassModel) -> DataFrame:
    """Add n_tokens, n_known, base_score and score to documents with a column ``text``.

    ``base_score`` is the text's log10 probability by add-one word counts,
    ``score`` that by the class model. A word that no training text has is as
    likely in both. A null text is an empty one; it still has its end. Columns
    with these names are replaced.
    """
    added = ["n_tokens", "n_known", "base_score", "score"]
    row = F.struct(*[c for c in docs.columns if c not in added]).alias("row")
    return classed_texts(docs, [row], counts, model).select("row.*", *class_scores(model))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, by a model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), in_fold("doc_id", 7, 2).alias("held_out"), "text")
    training = docs.where("not held_out")
    counts = written(token_counts(training), "counts")
    vocabulary = learn_vocabulary(training, counts)
    classed = written(classed_texts(docs, [F.col("doc_id"), F.col("held_out")], counts, vocabulary), "classed")
    model = learn_transitions(classed.where("not held_out"), vocabulary)
    n_tokens, n_known, *scores = class_scores(model)
    return classed.select("doc_id", "held_out", n_tokens, n_known, F.lit(model.total).cast("long").alias("train_tokens"), *scores)
