"""Vectorised 64-bit hashes of the words of many texts and of windows of words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All texts of an Arrow column are hashed in one go,
straight from the column's byte buffer; a word's hash depends on nothing but
its bytes, so hashes from different tasks can be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; a single word longer than this is hashed by BLAKE2.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WINDOW_BASE = np.uint64(0xD1342543DE82EF95)
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    steps = np.full(CHUNK_BYTES + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_tables: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    global _tables
    if _tables is None:
        _tables = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
    return _tables


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts, one after another."""

    data: np.ndarray  #: bytes of all texts
    offsets: np.ndarray  #: first byte of each text, and the end
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each text's first word, and the total

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    """Find the words of every text; a null text has none."""
    data, offsets = _buffers(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    joints = offsets[1:-1][inside[offsets[1:-1]] & inside[offsets[1:-1] + 1]]  # words of two texts that touch
    begins[joints] = stops[joints] = True
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(stops), np.searchsorted(starts, offsets))


def hash_words(words: Words) -> np.ndarray:
    """One hash for each word: a polynomial over its bytes, by differences of running sums."""
    up, down = _power_tables()
    out = np.empty(len(words.starts), dtype=np.uint64)
    at = 0
    while at < len(out):
        low = words.starts[at]
        upto = int(np.searchsorted(words.ends, low + CHUNK_BYTES, side="right"))
        if upto <= at:
            word = words.data[low : words.ends[at]].tobytes()
            out[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            at += 1
            continue
        codes = _BYTE_CODES[words.data[low : words.ends[upto - 1]]]
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[: len(codes)], out=sums[1:])
        begin = words.starts[at:upto] - low
        out[at:upto] = (sums[words.ends[at:upto] - low] - sums[begin]) * down[begin]
        at = upto
    return mix(out)


def hash_windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every ``width`` consecutive words of one text.

    Returns the windows' hashes and the index of each one's first word.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = hashes[:n].copy()
    for k in range(1, width):
        rolled *= _WINDOW_BASE
        rolled += hashes[k : n + k]
    whole = np.ones(n, dtype=bool)
    for k in range(1, width):  # windows that reach into the next text
        over = first[1:-1] - k
        whole[over[(over >= 0) & (over < n)]] = False
    index = np.flatnonzero(whole)
    return mix(rolled[index]), index


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece have about ``most_bytes`` bytes, or are a single text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(total, total[at] + most_bytes, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto
