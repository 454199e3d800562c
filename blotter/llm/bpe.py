"""Encoding texts with a word-level byte-pair vocabulary, and decoding the ids.

A vocabulary file (JSON) holds the tokens' ids and the merges in order of rank.
A text is split into words; each word starts as one part per byte.  Next to the
parts lies an array of ranks, one for each boundary between two parts: the rank
of the merge that would delete it.  The lowest rank is looked up again and
again, its boundary deleted and the ranks on both sides refreshed, until no
boundary has a rank.  Words of similar length do this together, a row of a matrix
for each.

Vocabularies are given, never trained here.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from blotter.llm.words import slices

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
#: Words up to these lengths are merged together; longer ones keep their ranks in a heap.
LENGTHS = (4, 8, 12, 16, 24, 40)
ROWS = 8_000
#: A Python worker remembers the ids of so many strings.
REMEMBERED = 150_000
#: Characters that str.split() takes for white space but the vocabulary doesn't.
NOT_SPACES = "\x1c\x1d\x1e\x1f"
SPACES = regex.compile(r"[\s--[\x1c-\x1f]]+", regex.V1)


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and merges of a byte-pair vocabulary."""

    name: str
    tokens: dict[int, str]
    special: dict[str, int]
    first: np.ndarray  # id of each byte inside a word
    last: np.ndarray  # and at its end
    pairs: np.ndarray  # left id * 2^32 + right id of each merge, ordered
    ranks: np.ndarray  # rank of each of these merges
    merged: np.ndarray  # id that each merge makes, by rank

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of the merges of ``left`` and ``right``; the number of merges where there is none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], len(self.merged))


def _byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files.

    Printable bytes stand for themselves, the others for characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary file of words with an end mark."""
    raw = Path(path).read_bytes()
    content = json.loads(raw)
    ids, merges = content["model"]["vocab"], content["model"]["merges"]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
    keys = np.array([ids[left] << 32 | ids[right] for left, right in pairs])
    order = np.argsort(keys)
    characters = _byte_characters()
    return Vocabulary(
        name=hashlib.sha256(raw).hexdigest(),
        tokens={i: t for t, i in {**ids, **special}.items()},
        special=special,
        first=np.array([ids[c] for c in characters]),
        last=np.array([ids[c + WORD_END] for c in characters]),
        pairs=keys[order],
        ranks=order,
        merged=np.array([ids[left + right] for left, right in pairs]),
    )


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """The ids of each word, as little-endian 32-bit integers.

    Merges go by rank, the leftmost first among equals.
    """
    out = [b""] * len(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    shortest = 0
    for longest in LENGTHS:
        own = np.flatnonzero((lengths > shortest) & (lengths <= longest))
        for some in np.split(own, range(ROWS, len(own), ROWS)):
            ids, sizes = _merge_rows([words[i] for i in some], lengths[some], longest, vocabulary)
            ends = np.cumsum(sizes) * 4
            for i, end, size in zip(some.tolist(), ends.tolist(), (sizes * 4).tolist()):
                out[i] = ids[end - size : end]
        shortest = longest
    for i in np.flatnonzero(lengths > shortest):
        out[i] = _merge_long(words[i], vocabulary)
    return out


def _merge_rows(words: list[bytes], sizes: np.ndarray, width: int, vocabulary: Vocabulary) -> tuple[bytes, np.ndarray]:
    """Merge words of up to ``width`` bytes; returns all their ids and how many each word has."""
    raw = np.frombuffer(b"".join(words), np.uint8)
    column = np.arange(width + 1)
    parts = np.full((len(words), width + 1), -1)
    parts[column < sizes[:, None]] = vocabulary.first[raw]
    row = np.arange(len(words))
    parts[row, sizes - 1] = vocabulary.last[raw[np.cumsum(sizes) - 1]]
    # A boundary beyond the end of a word has no rank, as its right part is -1.
    none = len(vocabulary.merged)
    ranks = np.full((len(words), width), none)
    inner = column[:width] < sizes[:, None] - 1
    ranks[inner] = vocabulary.rank(parts[:, :-1][inner], parts[:, 1:][inner])
    done, done_sizes = parts.copy(), sizes.copy()
    alive = row
    while len(alive):
        row = np.arange(len(alive))
        at = ranks.argmin(axis=1)
        lowest = ranks[row, at]
        going = lowest < none
        if not going.all():
            done[alive[~going]] = parts[~going]
            done_sizes[alive[~going]] = sizes[~going]
            alive, parts, ranks, sizes, at, lowest = (x[going] for x in (alive, parts, ranks, sizes, at, lowest))
            row = row[: len(alive)]
        parts[row, at] = vocabulary.merged[lowest]
        sizes = sizes - 1
        behind = column[:width] > at[:, None]
        parts[:, :-1] = np.where(behind, parts[:, 1:], parts[:, :-1])
        ranks[:, :-1] = np.where(behind[:, 1:] | (column[: width - 1] == at[:, None]), ranks[:, 1:], ranks[:, :-1])
        left = at > 0
        ranks[row[left], at[left] - 1] = vocabulary.rank(parts[row[left], at[left] - 1], parts[row[left], at[left]])
        right = at < sizes - 1
        ranks[row[right], at[right]] = vocabulary.rank(parts[row[right], at[right]], parts[row[right], at[right] + 1])
    return done[column < done_sizes[:, None]].astype("<u4").tobytes(), done_sizes


def _merge_long(word: bytes, vocabulary: Vocabulary) -> bytes:
    raw = np.frombuffer(word, np.uint8)
    parts = vocabulary.first[raw]
    parts[-1] = vocabulary.last[raw[-1]]
    none, n = len(vocabulary.merged), len(parts)
    ranks = vocabulary.rank(parts[:-1], parts[1:])
    waiting = [(r, i) for i, r in enumerate(ranks.tolist()) if r < none]
    heapq.heapify(waiting)
    parts, ranks, merged = parts.tolist(), [*ranks.tolist(), none], vocabulary.merged
    known = dict(zip(vocabulary.pairs.tolist(), vocabulary.ranks.tolist())) if waiting else {}
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    while waiting:
        rank, i = heapq.heappop(waiting)
        if ranks[i] != rank:
            continue  # one of the two parts has changed since
        j = after[i]
        parts[i], parts[j], ranks[j], after[i] = int(merged[rank]), -1, none, after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0:
                ranks[a] = known.get(parts[a] << 32 | parts[b], none) if b < n else none
                if ranks[a] < none:
                    heapq.heappush(waiting, (ranks[a], a))
    return np.array([p for p in parts if p >= 0], "<u4").tobytes()


class Encoder:
    """Encodes texts and remembers the ids of the strings between white space."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.special = {text: i.to_bytes(4, "little") for text, i in vocabulary.special.items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known = dict(self.special)

    def _split(self, text: str | None) -> list[str]:
        if not text:
            return []
        if self.marks and "<|" in text and len(pieces := self.marks.split(text)) > 1:
            return [x for p in pieces for x in ([p] if p in self.special else self._split(p))]
        if any(c in text for c in NOT_SPACES):
            return list(filter(None, SPACES.split(text)))
        return text.split()

    def _learn(self, strings: list[str]) -> None:
        words: dict[str, int] = {}
        single, several = {}, {}
        for string in strings:
            # Letter by letter, as lower() treats a sigma at the end of a word differently.
            lowered = string if string.isascii() else unicodedata.normalize("NFC", string)
            lowered = lowered.lower() if "\u03a3" not in lowered else "".join(map(str.lower, lowered))
            if lowered.isalpha():
                single[string] = words.setdefault(lowered, len(words))
            elif lowered[-1] in ",." and lowered[:-1].isalpha():
                several[string] = words.setdefault(lowered[:-1], len(words)), words.setdefault(lowered[-1], len(words))
            else:
                several[string] = tuple([words.setdefault(w, len(words)) for w in WORDS.findall(lowered)])
        ids = merge_words([w.encode() for w in words], self.vocabulary)
        self.known.update(zip(single, map(ids.__getitem__, single.values())))
        self.known.update((string, b"".join([ids[i] for i in parts])) for string, parts in several.items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        texts = [self._split(t) for t in texts]
        new = set().union(*texts).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict(self.special)
            new = set().union(*texts).difference(self.known)
        if new:
            self._learn(list(new))
        find = self.known.__getitem__
        return [b"".join(map(find, t)) for t in texts]


_encoders: dict[str, Encoder] = {}


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    if vocabulary.name not in _encoders:
        _encoders[vocabulary.name] = Encoder(vocabulary)
    encode = _encoders[vocabulary.name].encode
    return pa.array([x for i, j in slices(texts) for x in encode(texts[i:j].to_pylist())], pa.binary())


def _decode(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    token = vocabulary.tokens.__getitem__
    lists = (np.frombuffer(r.as_py() or b"", "<u4").tolist() for r in ids)
    return pa.array((" ".join(map(token, x)) for x in lists), pa.string(), size=len(ids))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """The ids of ``text`` as binary: one little-endian unsigned 32-bit integer each.

    A null or blank text has no ids.  The vocabulary's special tokens are
    recognised where a text spells them out.
    """

    @arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _encode(texts, vocabulary)

    return ids(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The tokens of ``ids`` (as ``encode`` gives them), joined by spaces; null and none read as empty."""

    @arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in batches:
            yield _decode(some, vocabulary)

    return text(ids)


def encode_and_decode(text: Column, vocabulary: Vocabulary) -> Column:
    """The ``token_ids`` of ``text`` and the text ``decoded`` from them, as ``encode`` and ``decode`` give them.

    Both come from one Python worker, which takes half the memory of two.
    """

    @arrow_udf("token_ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = _encode(texts, vocabulary)
            yield pa.StructArray.from_arrays([ids, _decode(ids, vocabulary)], ["token_ids", "decoded"])
            # Idle workers stay; let them not hold on to memory.
            pa.default_memory_pool().release_unused()

    return both(text)
