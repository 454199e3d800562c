"""Words and word n-grams of many texts at once, as numpy arrays.

Texts arrive as Arrow string columns.  Words are runs of bytes outside a set
of ASCII separators, so they can be found and hashed on the column's UTF-8
buffer without making a Python string for each.  A word's hash is a
polynomial over its bytes modulo 2^64, passed through a bit mixer; equal
words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 4096
BLOCK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
NEXT_WORD = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; a bijection."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct values in order.  For many integers, sorting is faster than numpy's own hashing."""
    keys = np.sort(keys)
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new]


@lru_cache
def byte_values(separators: bytes = WHITE_SPACE, fold_case: bool = False) -> np.ndarray:
    """A 64-bit value for each byte; 0 for separators.  ``fold_case`` reads A-Z as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[[b for b in separators if not (fold_case and 0x41 <= b <= 0x5A)]] = 0
    return values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i modulo 2^64 for i below ``size``."""
    up = np.full(size, BASE, dtype=np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class Words:
    """The words of a column of texts, in order."""

    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray
    text: np.ndarray  # index of each word's text
    counts: np.ndarray  # words of each text
    hashes: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, values: np.ndarray) -> Words:
    """Find and hash the words of ``texts``; ``values`` comes from ``byte_values``."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (values != 0)[data]
    word, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    inner = offsets[1:-1]
    before[inner[inner < len(data)]] = False
    after[inner[inner > 0] - 1] = False
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    counts = np.bincount(text, minlength=len(offsets) - 1)
    return Words(data, offsets, starts, ends, text, counts, _hash(data, starts, ends, values))


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + BLOCK_BYTES)))
        first, last = starts[i], ends[j - 1]
        size = 1 << max(BLOCK_BYTES.bit_length(), int(last - first).bit_length())
        up, down = _powers(size)
        at = starts[i:j] - first
        # Separators have the value 0, so a word's sum may run up to the next word.
        terms = values[data[first:last]] * up[: last - first]
        out[i:j] = np.add.reduceat(terms, at) * down[at]
        i = j
    return mix(out)


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a text, and the index of each run's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    grams = words.hashes[:n].copy()
    for k in range(1, size):
        grams *= NEXT_WORD
        grams += words.hashes[k : n + k]
    return mix(grams[at]), at


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about a MB of text each (or one longer text), to bound memory."""
    _, offsets = text_bytes(texts)
    i, n = 0, len(texts)
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, side="right")) - 1
        j = min(max(i + 1, j), i + SLICE_TEXTS, n)
        yield i, j
        i = j


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about a MB of text."""
    for batch in batches:
        for i, j in slices(batch.column(column)):
            yield batch.slice(i, j - i)
    # Idle Python workers stay; let them not hold on to memory.
    pa.default_memory_pool().release_unused()
