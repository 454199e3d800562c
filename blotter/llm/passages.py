"""Passages that occurred earlier in the corpus.

A passage is a window of some consecutive words.  Its first occurrence, in the
order of doc_id and position, stays; the words of every later one are removed.

Every document's windows are hashed, and the hashes are dealt out in blocks.
Within a block, the windows are ordered by hash, document and position, and all
but the first of each hash are reported back to their documents.  A window's
position isn't sent along: its rank among the document's windows in that block
says the same.  Windows that already recur within a slice of the corpus are
sent once for the slice.

Windows that very many documents share are known from a sample.  They aren't sent at all:
each task reports the first place of each, and the least of these is the one that stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.llm.common import common_hashes, places_in
from blotter.llm.words import Words, byte_values, find_words, mix, ngrams, sliced

WORDS = 20
#: Text whose windows one task holds at a time: more than a million windows.
BLOCK_TEXT = 8 << 20
LATER = "__later"


def _later(hashes: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which windows repeat an earlier one; they come ordered by document and place.

    A row that is given twice is one document, which doesn't repeat itself.
    """
    order = np.argsort(hashes, kind="stable")
    h, doc, place = hashes[order], doc[order], place[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = h[1:] != h[:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(h) else order
    later = np.empty(len(h), dtype=bool)
    later[order] = (doc != doc[first]) | (place != place[first])
    return later


def _windows(size: int):
    """The distinct windows of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = find_words(batch.column("text"), byte_values())
            hashes, at = ngrams(words, size)
            order = np.lexsort((hashes, words.text[at]))
            hashes, text = hashes[order], words.text[at[order]]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            ends = np.searchsorted(text[new], np.arange(len(batch) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[new].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "hashes"])

    return run


def _first_places(size: int, common: np.ndarray):
    """The first document and place of each common window among the rows of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.full((len(common), 2), np.iinfo(np.int64).max)
        for batch in sliced(batches):
            batch = batch.filter(batch.column("doc_id").is_valid())
            words = find_words(batch.column("text"), byte_values())
            hashes, at = ngrams(words, size)
            window = places_in(common, hashes)
            at, window = at[window >= 0], window[window >= 0]
            doc = batch.column("doc_id").to_numpy()[words.text[at]]
            place = at - (np.cumsum(words.counts) - words.counts)[words.text[at]]
            order = np.lexsort((place, doc, window))
            own, index = np.unique(window[order], return_index=True)
            here = np.stack([doc[order][index], place[order][index]], axis=1)
            before = (here[:, 0] < first[own, 0]) | (here[:, 0] == first[own, 0]) & (here[:, 1] < first[own, 1])
            first[own[before]] = here[before]
        found = np.flatnonzero(first[:, 1] < np.iinfo(np.int64).max)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *first[found].T)], ["window", "doc", "place"])

    return run


def _tiles(size: int, blocks: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            batch = batch.filter(batch.column("doc_id").is_valid())
            batch = batch.take(pa.array(np.argsort(batch.column("doc_id").to_numpy(), kind="stable")))
            ids = batch.column("doc_id").to_numpy()
            words = find_words(batch.column("text"), byte_values())
            hashes, at = ngrams(words, size)
            rare = places_in(common, hashes) < 0
            hashes, at = hashes[rare], at[rare]
            text = words.text[at]
            first_word = np.cumsum(words.counts) - words.counts
            later = _later(hashes, ids[text], at - first_word[text])
            block = (hashes % np.uint64(blocks)).astype(np.uint16 if blocks <= 1 << 16 else np.int64)
            order = np.argsort(block, kind="stable")
            hashes, text, later, block = hashes[order], text[order], later[order], block[order]
            edges = np.flatnonzero(np.diff(block)) + 1
            out = []
            for i, j in zip([0, *edges], [*edges, len(block)]):
                if i < j:
                    rows, counts = np.unique(text[i:j], return_counts=True)
                    repeats = later[i:j]
                    out.append((int(block[i]), ids[rows].tobytes(), counts.astype(np.int32).tobytes(),
                                np.packbits(repeats).tobytes(), hashes[i:j][~repeats].tobytes()))
            if out:
                kinds = (pa.int64(), *[pa.binary()] * 4)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), kinds)], ["block", "ids", "counts", "repeats", "hashes"]
                )

    return run


def _find_later(blocks: int):
    """Which windows of each document, in one block of hashes, repeat an earlier one.

    A window is named by block * 2^32 + its rank among the document's windows in
    that block.  The names are packed into one line for each part of the documents.
    """

    def run(tiles: pa.Table) -> pa.Table:
        doc, rank = _repeats(tiles)
        name = (tiles["block"][0].as_py() << 32) + rank.astype(np.int64)
        part = (mix(doc.view(np.uint64)) % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        doc, name, part = doc[order], name[order], part[order]
        parts, starts = np.unique(part, return_index=True)
        pieces = list(zip(starts, [*starts[1:], len(part)]))
        return pa.table({
            "part": parts,
            "ids": pa.array([doc[i:j].tobytes() for i, j in pieces], pa.binary()),
            "windows": pa.array([name[i:j].tobytes() for i, j in pieces], pa.binary()),
        })

    return run


def _by_document(found: pa.Table) -> pa.Table:
    """The names of each document's windows that repeat an earlier one, as 64-bit integers."""
    doc, name = (np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in found[c]]) for c in ("ids", "windows"))
    order = np.argsort(doc, kind="stable")
    ids, starts = np.unique(doc[order], return_index=True)
    ends = pa.py_buffer(np.append(starts, len(doc)).astype(np.int64) * 8)
    names = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, ends, pa.py_buffer(name[order])])
    return pa.table({"doc_id": ids, LATER: names.cast(pa.binary())})


def _repeats(tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Document and rank of the windows that repeat an earlier one."""
    doc, rank, repeats, hashes = [], [], [], []
    for tile in tiles.to_batches():
        for ids, counts, bits, fresh in zip(*(tile.column(c) for c in ("ids", "counts", "repeats", "hashes"))):
            counts = np.frombuffer(counts.as_py(), np.int32)
            n = int(counts.sum())
            doc.append(np.repeat(np.frombuffer(ids.as_py(), np.int64), counts))
            rank.append((np.arange(n) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32))
            repeats.append(np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=n).astype(bool))
            hashes.append(np.frombuffer(fresh.as_py(), np.uint64))
    doc, rank, repeats, hashes = map(np.concatenate, (doc, rank, repeats, hashes))
    fresh = np.flatnonzero(~repeats)
    order = np.argsort(doc[fresh], kind="stable")
    fresh, hashes = fresh[order], hashes[order]
    repeats[fresh[_later(hashes, doc[fresh], rank[fresh])]] = True
    return doc[repeats], rank[repeats]


def _removed(words: Words, ids: pa.Array, later: pa.Array, size: int, blocks: int, common: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words lie in a window that is reported as a repeat, or in a common one that isn't the first."""
    hashes, at = ngrams(words, size)
    window = places_in(common, hashes)
    often, window = at[window >= 0], window[window >= 0]
    place = often - (np.cumsum(words.counts) - words.counts)[words.text[often]]
    doc = ids.fill_null(0).to_numpy(zero_copy_only=False)[words.text[often]]
    known = ids.is_valid().to_numpy(zero_copy_only=False)[words.text[often]]
    starts = often[known & ((doc != first[window, 0]) | (place != first[window, 1]))]

    later = [x or b"" for x in later.to_pylist()]
    counts = np.fromiter(map(len, later), np.int64, len(later)) // 8
    names = np.frombuffer(b"".join(later), np.int64)
    if len(names):
        kept = (counts[words.text[at]] > 0) & (places_in(common, hashes) < 0)
        hashes, at = hashes[kept], at[kept]
        key = words.text[at] * blocks + (hashes % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(key, kind="stable")
        key = key[order]
        wanted = np.repeat(np.arange(len(counts)), counts) * blocks + (names >> 32)
        index = np.searchsorted(key, wanted) + (names & 0xFFFFFFFF)
        # A doc_id given with different texts can have ranks that one of them lacks.
        index = index[index < len(key)]
        starts = np.concatenate([starts, at[order[index]]])
    depth = np.bincount(starts, minlength=len(words.starts) + 1) - np.bincount(starts + size, minlength=len(words.starts) + 1)
    return np.cumsum(depth)[:-1] > 0


def keep_words(words: Words, kept: np.ndarray, layout: bool) -> pa.Array:
    """The texts without the words that aren't kept.

    With ``layout``, a kept word keeps the white space behind it; else one space
    joins the kept words.
    """
    data, n = words.data, len(words.data)
    text, starts, ends = words.text[kept], words.starts[kept], words.ends[kept]
    mark = np.zeros(n + 1, dtype=np.int8)
    if layout:
        after = words.offsets[words.text + 1].copy()
        same = words.text[1:] == words.text[:-1]
        after[:-1][same] = words.starts[1:][same]
        first = np.ones(len(words.text), dtype=bool)
        first[1:] = ~same
        starts = np.where(first, words.offsets[words.text], words.starts)[kept]
        ends = after[kept]
    else:
        data = data.copy()
        followed = np.zeros(len(text), dtype=bool)
        followed[:-1] = text[1:] == text[:-1]
        data[ends[followed]] = 0x20
        ends = ends + followed
    np.add.at(mark, starts, 1)
    np.add.at(mark, ends, -1)
    keep = np.cumsum(mark[:-1], dtype=np.int8) > 0
    sizes = np.concatenate([[0], np.cumsum(keep)])
    out = [None, pa.py_buffer(sizes[words.offsets]), pa.py_buffer(data[keep])]
    return pa.LargeStringArray.from_buffers(len(words.counts), out[1], out[2]).cast(pa.string())


def _cut(size: int, blocks: int, common: np.ndarray, first: np.ndarray, layout: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = find_words(batch.column("text"), byte_values())
            removed = _removed(words, batch.column("doc_id"), batch.column(LATER), size, blocks, common, first)
            n_removed = np.bincount(words.text[removed], minlength=len(batch))
            new = {"text": keep_words(words, ~removed, layout), "n_words": pa.array(words.counts), "n_removed": pa.array(n_removed)}
            names = [n for n in batch.schema.names if n not in (LATER, "n_words", "n_removed")]
            columns = [new["text"] if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, new["n_words"], new["n_removed"]], [*names, "n_words", "n_removed"])

    return run


def drop_repeated_passages(docs: DataFrame, words: int = WORDS, layout: bool = True) -> DataFrame:
    """Remove every word inside a window of ``words`` words that occurred earlier.

    ``docs`` has doc_id (a long) and text.  Words are runs without ASCII white
    space.  All windows are judged on the given texts, not on what is left of
    them.  Returns the columns of ``docs`` with text cut down to what is kept (in
    its layout or joined by single spaces), then n_words and n_removed, which
    replace columns of these names.  Null and blank texts
    give an empty text; texts with fewer words stay whole.  A row given twice is
    one document and comes back twice; a row without doc_id stays whole.
    """
    texts = docs.select("doc_id", "text")
    volume = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-volume // BLOCK_TEXT))
    common = common_hashes(texts, _windows(words))
    first = np.zeros((len(common), 2), np.int64)
    if len(common):
        found = texts.mapInArrow(_first_places(words, common), "window long, doc long, place long")
        for r in found.groupBy("window").agg(F.min(F.struct("doc", "place")).alias("at")).collect():
            first[r["window"]] = r["at"]
    later = (
        texts.mapInArrow(_tiles(words, blocks, common), "block long, ids binary, counts binary, repeats binary, hashes binary")
        .groupBy("block")
        .applyInArrow(_find_later(blocks), "part long, ids binary, windows binary")
        .groupBy("part")
        .applyInArrow(_by_document, f"doc_id long, {LATER} binary")
    )
    names = [n for n in docs.columns if n not in ("n_words", "n_removed")]
    result = StructType([docs.schema[n] for n in names]).add("n_words", "long").add("n_removed", "long")
    return docs.select(names).join(later, "doc_id", "left").select(*names, LATER).mapInArrow(_cut(words, blocks, common, first, layout), result)
