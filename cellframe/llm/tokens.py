"""Token ids of documents in directly addressable codes.

An id is split into chunks of eight bits, lowest first. The first chunks of all
ids make up level 0, and a bitmap says which ids go on; the next chunks of
these make up level 1, and so on. A directory of ranks counts the set bits
before each block of the bitmap, so that any id can be read by itself.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from cellframe.llm.prefix import totals_in_parts
from cellframe.llm.storage import new_path
from cellframe.llm.wordscan import pieces
from cellframe.sources.tables import read_table

END = 2
SEGMENT_TOKENS = 1 << 20
KNOWN_PIECES = 300_000
PIECES_IN_LINE = 100
TEXT_BYTES_AT_ONCE = 2 << 20
#: Bytes of a bitmap for each entry of its directory of ranks.
BLOCK = 64
SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
    ("levels", pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))),
])
SEGMENT_SCHEMA = "part int, segment long, n_tokens long, doc_ids array<long>, ends array<long>, levels array<struct<chunks: binary, more: binary, ranks: binary>>"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of unsigned 32-bit ids."""
    levels, rest = [], ids
    while len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), BLOCK), dtype=np.uint32)
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": (np.cumsum(blocks, dtype=np.uint32) - blocks).tobytes()})
        rest = rest[more] >> 8
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").view(bool)
        chunks[more] |= ids << np.uint32(8)
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], index: int) -> int:
    """One id of a segment, from one byte of each level it has."""
    value = shift = 0
    for level in levels:
        value |= level["chunks"][index] << shift
        byte, bit = divmod(index, 8)
        if not level["more"][byte] >> bit & 1:
            break
        block = byte // BLOCK
        before = int.from_bytes(level["more"][block * BLOCK : byte], "little").bit_count() + (level["more"][byte] & (1 << bit) - 1).bit_count()
        index = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before
        shift += 8
    return value


class PieceEncoder:
    """Encodes whole texts as bytes of little-endian 32-bit ids, but frequent pieces between spaces only once.

    The vocabulary's split pattern always cuts before a single space between two
    other characters, so such a piece has the same ids in any text. Pieces not
    known yet are encoded in short lines, and cut apart where a token opens with
    a space. The names of added tokens stand for these tokens anywhere in a text,
    so texts that have one are encoded in one go.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def has_added(self, text: str) -> bool:
        return any(name in text for name in self.added)

    def lines(self, new: list[str]) -> Iterator[str]:
        """Pieces in lines, but alone where a line would make up the name of an added token."""
        for k in range(0, len(new), PIECES_IN_LINE):
            line = " " + " ".join(new[k : k + PIECES_IN_LINE])
            yield from [" " + piece for piece in new[k : k + PIECES_IN_LINE]] if self.has_added(line) else [line]

    def encode(self, texts: list[str]) -> list[bytes]:
        rests = [[text] if self.has_added(text) else text.split(" ") for text in texts]
        firsts = [p.pop(0) for p in rests]
        new = [p for p in set().union(*rests).difference(self.known) if p and not p[0].isspace() and not p[-1].isspace()]
        if new:
            ids = np.concatenate([self.ids(line) for line in self.lines(new)])
            data, cuts = ids.tobytes(), [*(4 * np.flatnonzero(self.opens[ids])).tolist(), 4 * len(ids)]
            self.known.update(zip(new, (data[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))
        out = []
        for text, first, rest in zip(texts, firsts, rests):
            try:
                if rest and (not first or first[-1].isspace()):
                    raise KeyError(first)
                out.append(self.ids(first).tobytes() + b"".join(map(self.known.__getitem__, rest)))
            except KeyError:  # white space meets a space
                out.append(self.ids(text).tobytes())
        for piece in new[: max(0, len(self.known) - KNOWN_PIECES)]:
            del self.known[piece]
        return out


@cache
def piece_encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def write_tokens(docs: DataFrame, path: str, definition: str, end: int = END) -> None:
    """Write the token ids of all documents (doc_id, text) in ascending order of doc_id.

    ``definition`` is the text of a tokenizer's JSON file. Each text is encoded
    whole, and ``end`` follows it; a null text is an empty one. Null ids come
    first, and rows with the same id are in the order of their texts. The
    folder is one Parquet table with a row for each segment of about
    ``SEGMENT_TOKENS`` ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stop, segment = piece_encoder(definition), array("I", [end]).tobytes(), 0
        ids, ends, texts, size = [], [], [], 0

        def packed() -> pa.RecordBatch:
            row = {"part": part, "segment": segment, "n_tokens": size, "doc_ids": ids, "ends": ends, "levels": pack(np.frombuffer(b"".join(texts), np.uint32))}
            return pa.RecordBatch.from_pylist([row], SEGMENT)

        for batch in batches:
            for first, some in pieces(batch.column("text"), TEXT_BYTES_AT_ONCE):
                doc_ids, parts = (batch.column(c).slice(first, len(some)).to_pylist() for c in ("doc_id", "part"))
                for doc_id, text, part in zip(doc_ids, encoder.encode([t or "" for t in some.to_pylist()]), parts):
                    texts.append(text + stop)
                    size += len(texts[-1]) // 4
                    ids.append(doc_id)
                    ends.append(size)
                    if size >= SEGMENT_TOKENS:
                        yield packed()
                        ids, ends, texts, size, segment = [], [], [], 0, segment + 1
        if ids:
            yield packed()

    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    placed.withColumn("part", F.spark_partition_id()).mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: doc_id, start (ids of all documents before it) and ids (little-endian, 32 bits each)."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    starts = totals_in_parts(segments.select("part", "segment", "n_tokens"), "part", ["segment"], "n_tokens").select("part", "segment", "before")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                data, ends = unpack(row["levels"]).tobytes(), row["ends"]
                begins = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["before"] + b for b in begins], pa.int64()), pa.array([data[4 * b : 4 * e] for b, e in zip(begins, ends)], pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    return segments.join(starts, ["part", "segment"]).select("doc_ids", "ends", "levels", "before").mapInArrow(decode, "doc_id long, start long, ids binary")


def tokenized(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write documents as a token table in the shared folder and return what it holds, by document.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32, all read
    back from the table.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    path = new_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, definition)
    read = read_tokens(docs.sparkSession, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents as token ids of a byte-level vocabulary; its file lies in the folder TOKENIZER_DIR unless given."""
    return tokenized(read_table(spark, tables_dir, "documents"), tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
