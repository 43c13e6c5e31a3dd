"""Words of many texts at once, as NumPy arrays of positions and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
HASHED_AT_ONCE = 1 << 16
BASE = 0x9E3779B97F4A7C15


@dataclass
class Words:
    """All words of a few texts. ``first[d]`` to ``first[d + 1]`` are those of text ``d``."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.begin)

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def pieces(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``most_bytes`` together, with the index of their first; a longer text comes alone."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most_bytes, "right")))
        yield at, texts.slice(at, stop - at)
        at = stop


def find_words(texts: pa.Array, apart: np.ndarray = SPACE) -> Words:
    """The words of each text, split at the bytes marked in ``apart``. A null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    word = ~apart[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    begin = np.flatnonzero(word & ~before)
    return Words(data, begin, np.flatnonzero(word & ~after) + 1, np.searchsorted(begin, offsets))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, and a random odd value for each byte.

    Only the last table is kept: workers live on after a stage, and what they hold adds up.
    """
    n = 1 << bits
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    values = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    return np.multiply.accumulate(up), np.multiply.accumulate(down), values


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread differences over all bits (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process."""
    out = np.empty(len(words), np.uint64)
    at = 0
    while at < len(words):
        low = words.begin[at]
        stop = max(at + 1, int(np.searchsorted(words.end, low + HASHED_AT_ONCE, "right")))
        high = words.end[stop - 1]
        up, down, values = _powers(max(HASHED_AT_ONCE.bit_length(), int(high - low).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[words.data[low:high]] * up[: high - low], out=sums[1:])
        begin, end = words.begin[at:stop] - low, words.end[at:stop] - low
        out[at:stop] = mixed((sums[end] - sums[begin]) * down[begin])
        at = stop
    return out


def run_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one text, and the index of each run's first word."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    total = np.zeros(len(starts), np.uint64)
    for k in range(length):
        total = total * np.uint64(BASE) + hashes[k : k + len(starts)]
    inside = np.ones(len(starts), bool)
    ends = first[1:]
    for k in range(1, length):  # runs that would go over the end of a text
        crossing = ends - k
        inside[crossing[(crossing >= 0) & (crossing < len(starts))]] = False
    return mixed(total[inside]), starts[inside]
