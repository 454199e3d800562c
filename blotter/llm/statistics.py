"""Counts that simple quality rules look at, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from blotter.llm.words import Words, byte_values, find_words, ngrams

SYMBOLS = b"#*$%&|<>"
REPEATED_WINDOW = 3


def per_text(words: Words, marked: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    total = np.concatenate([[0], np.cumsum(marked)])[words.offsets]
    return np.diff(total)


def among(data: np.ndarray, values: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table[data]


def recurring(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur twice or more in their text, and which repeat an earlier one."""
    key = text.astype(np.uint64) << np.uint64(52) | hashes >> np.uint64(12)
    order = np.argsort(key, kind="stable")
    same = np.diff(key[order]) == 0
    twice, later = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later


def rule_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """For each text: words, their characters, symbols, repeated lines and words in repeated phrases.

    A line counts as repeated if it has a word and equals an earlier line.  A
    word counts as repeated if it lies in a three-word window that the text has
    twice or more.  Null and empty texts have zeros.
    """
    n = len(texts)
    words = find_words(texts, byte_values())
    starts_character = (words.data & 0xC0) != 0x80
    word_bytes = (byte_values() != 0)[words.data]

    lines = find_words(texts, byte_values(b"\n"))
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    _, later = recurring(lines.text[filled], lines.hashes[filled])

    windows, at = ngrams(words, REPEATED_WINDOW)
    twice, _ = recurring(words.text[at], windows)
    inside = np.zeros(len(words.starts), dtype=bool)
    for k in range(REPEATED_WINDOW):
        inside[at[twice] + k] = True
    return {
        "n_words": words.counts,
        "word_chars": per_text(words, word_bytes & starts_character),
        "n_symbols": per_text(words, among(words.data, SYMBOLS)),
        "n_dup_lines": np.bincount(lines.text[filled][later], minlength=n),
        "n_repeat_words": np.bincount(words.text[inside], minlength=n),
        "n_lines": np.bincount(lines.text[filled], minlength=n),
        "n_capitals": per_text(words, (words.data >= 0x41) & (words.data <= 0x5A)),
        "n_marks": per_text(words, among(words.data, b"!?=_~^@+/\\{}[]")),
        "n_digits": per_text(words, (words.data >= 0x30) & (words.data <= 0x39)),
    }
