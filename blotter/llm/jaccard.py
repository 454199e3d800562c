"""Documents whose sets of word n-grams are nearly the same.

The documents form a sparse matrix with a row for each document and a column
for each n-gram.  The overlap of two documents is an entry of that matrix times
its transpose.  The product is never made in full:

1. Documents with equal sets are one row, whatever their number.
2. The columns are dealt out in blocks.  Each block counts how many n-grams of
   a row occur in other rows, too.  A row whose sum stays below the overlap that
   its size demands of any partner is linked with nothing and drops out.
   Columns that very many rows hold are known from a sample and count as shared
   right away, so none of them fills a task.
3. Of each remaining row, the rarest n-grams are looked at.  A pair that shares
   none of them can't reach the overlap either.  This splits the rows into small
   candidate groups.
4. Each candidate group is multiplied block by block.  Rows already known to be
   in the same component aren't multiplied with each other, so that a group of
   many near copies costs little more than its own size.

All bounds follow from the sizes and the threshold; no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.common import common_hashes, places_in
from blotter.llm.staging import settle
from blotter.llm.words import byte_values, distinct, find_words, mix, ngrams, sliced
from blotter.operators.components import connected_components
from blotter.operators.linking import bounded_broadcast

WORDS = 5
PERCENT = 80
#: Matrix entries that one task holds at a time, about 100 MB with its working copies.
BLOCK_ENTRIES = 2_000_000
GRAM_BITS = np.uint64(52)
GRAM = np.uint64((1 << 52) - 1)


def shingle_sets(texts: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as (index of the text, 52-bit n-gram), ordered.

    A-Z counts as a-z.  A text with fewer than ``size`` words has its whole
    sequence of words as one n-gram; a text without words has none.
    """
    words = find_words(texts, byte_values(fold_case=True))
    grams, at = ngrams(words, size)
    text = words.text[at]
    for length in range(1, size):
        if (words.counts == length).any():
            short, first = ngrams(words, length)
            whole = words.counts[words.text[first]] == length
            grams = np.concatenate([grams, mix(short[whole] + np.uint64(length))])
            text = np.concatenate([text, words.text[first[whole]]])
    keys = distinct(text.astype(np.uint64) << GRAM_BITS | grams >> np.uint64(12))
    return (keys >> GRAM_BITS).astype(np.int64), keys & GRAM


def _set_keys(text: np.ndarray, grams: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each text, the number of n-grams and two 64-bit digests of the set."""
    sizes = np.bincount(text, minlength=n)
    keys = np.zeros((2, n), dtype=np.uint64)
    if len(grams):
        full = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[full]
        for i, salt in enumerate((1, 0x51ED270B)):
            keys[i, full] = np.add.reduceat(mix(grams + np.uint64(salt)), starts)
    return sizes, keys[0].view(np.int64), keys[1].view(np.int64)


def _sets(size: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            text, grams = shingle_sets(batch.column("text"), size)
            sizes, key, check = _set_keys(text, grams, len(batch))
            n_common = np.bincount(text[places_in(common, grams) >= 0], minlength=len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (sizes, key, check, n_common))],
                ["doc_id", "n_shingles", "set_key", "set_check", "n_common"],
            )

    return run


def _tiles(size: int, blocks: int, common: np.ndarray):
    """Cut the matrix, without its common columns, into tiles: some rows by one block of columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            text, grams = shingle_sets(batch.column("text"), size)
            _, key, _ = _set_keys(text, grams, len(batch))
            first = np.zeros(len(batch), dtype=bool)
            first[np.unique(key, return_index=True)[1]] = True
            own = first[text] & (places_in(common, grams) < 0)
            text, grams = text[own], grams[own]
            block = (grams % np.uint64(blocks)).astype(np.uint16 if blocks <= 1 << 16 else np.int64)
            order = np.argsort(block, kind="stable")
            text, grams, block = text[order], (grams // np.uint64(blocks)).astype(np.uint32)[order], block[order]
            edges = np.flatnonzero(np.diff(block)) + 1
            out = []
            for i, j in zip([0, *edges], [*edges, len(block)]):
                if i < j:
                    rows, counts = np.unique(text[i:j], return_counts=True)
                    out.append((int(block[i]), key[rows].tobytes(), counts.astype(np.int32).tobytes(), grams[i:j].tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                    ["block", "set_keys", "counts", "grams"],
                )

    return run


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), kind) for x in column])


def _count_shared(blocks: int):
    """How many n-grams of each row, in one block of columns, occur in another row.

    The counts are packed into one line for each part of the rows, to be summed.
    """

    def run(tiles: pa.Table) -> pa.Table:
        keys, counts = _shared(tiles)
        part = keys % blocks
        order = np.argsort(part, kind="stable")
        keys, counts, part = keys[order], counts[order].astype(np.int32), part[order]
        parts, starts = np.unique(part, return_index=True)
        pieces = list(zip(starts, [*starts[1:], len(part)]))
        return pa.table({
            "part": parts,
            "set_keys": pa.array([keys[i:j].tobytes() for i, j in pieces], pa.binary()),
            "counts": pa.array([counts[i:j].tobytes() for i, j in pieces], pa.binary()),
        })

    return run


def _sum_shared(counted: pa.Table) -> pa.Table:
    keys, row = np.unique(_joined(counted["set_keys"], np.int64), return_inverse=True)
    shared = np.bincount(row, _joined(counted["counts"], np.int32)).astype(np.int64)
    return pa.table({"set_key": keys, "shared": shared})


def _shared(tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, row = np.unique(_joined(tiles["set_keys"], np.int64), return_inverse=True)
    row = np.repeat(row, _joined(tiles["counts"], np.int32))
    entries = distinct(_joined(tiles["grams"], np.uint32).astype(np.uint64) << np.uint64(32) | row.astype(np.uint64))
    column, row = entries >> np.uint64(32), (entries & np.uint64(0xFFFFFFFF)).astype(np.int64)
    same = column[1:] == column[:-1]
    shared = np.zeros(len(row), dtype=bool)
    shared[1:] |= same
    shared[:-1] |= same
    counts = np.bincount(row[shared], minlength=len(keys))
    return keys[counts > 0], counts[counts > 0]


def _grams(size: int, column: str = "grams"):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            text, grams = shingle_sets(batch.column("text"), size)
            ends = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(grams.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", column])

    return run


def link_rows(ids: np.ndarray, row: np.ndarray, grams: np.ndarray, percent: int) -> np.ndarray:
    """For each row of a sparse matrix, the smallest id that it reaches through links.

    ``ids`` are the rows' ids; ``row`` and ``grams`` the matrix entries.  A search
    from row to row multiplies some rows at a time with all rows not yet
    reached.  Rows reached leave the matrix, so they are never multiplied with
    each other.
    """
    n = len(ids)
    sizes = np.bincount(row, minlength=n)
    label, seen = np.arange(n), np.zeros(n, dtype=bool)
    _, column = np.unique(grams, return_inverse=True)
    by_row = np.argsort(row, kind="stable")
    row_start, row_columns = np.concatenate([[0], np.cumsum(sizes)]), column[by_row]
    order = np.argsort(column, kind="stable")
    members, member_column = row[order], column[order]
    width = int(column.max()) + 1 if len(column) else 0
    starts = np.searchsorted(member_column, np.arange(width + 1))
    left = alive = n
    for seed in range(n):
        if seen[seed]:
            continue
        seen[seed], left, frontier = True, left - 1, [seed]
        while frontier and left:
            if left < alive // 2:
                keep = ~seen[members]
                members, member_column = members[keep], member_column[keep]
                starts, alive = np.searchsorted(member_column, np.arange(width + 1)), left
            x = frontier.pop()
            columns = row_columns[row_start[x] : row_start[x + 1]]
            counts = starts[columns + 1] - starts[columns]
            total = int(counts.sum())
            at = np.repeat(starts[columns] - np.cumsum(counts) + counts, counts) + np.arange(total)
            partners, overlap = np.unique(members[at], return_counts=True)
            union = sizes[x] + sizes[partners] - overlap
            linked = partners[(100 * overlap >= percent * union) & ~seen[partners]]
            seen[linked], label[linked], left = True, seed, left - len(linked)
            frontier.extend(linked.tolist())
    least = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    return least[label]


def _link(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        ids, first = np.unique(rows["doc_id"].to_numpy(), return_index=True)
        lists = rows["grams"].combine_chunks().take(pa.array(first))
        counts = lists.value_lengths().to_numpy(zero_copy_only=False)
        reached = link_rows(ids, np.repeat(np.arange(len(ids)), counts), lists.flatten().to_numpy(), percent)
        return pa.table({"a": ids[reached != ids], "b": reached[reached != ids]})

    return run


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    ``docs`` has doc_id and text; other columns are ignored.  Two documents are
    linked when their sets of ``words``-word n-grams share at least ``percent``
    hundredths of their union.  Returns doc_id, n_shingles (the set's size) and
    component_id, the smallest doc_id that the document reaches by links, itself
    included.  Null, empty and blank texts have no n-grams and are linked with
    nothing.  A repeated row is returned as often as it is given; a null doc_id
    has a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    common = common_hashes(docs, _grams(words, "hashes"))
    sets = settle(
        docs.mapInArrow(_sets(words, common), "doc_id long, n_shingles long, set_key long, set_check long, n_common long")
    )
    entries = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    blocks = max(1, -(-entries // BLOCK_ENTRIES))

    key = ["set_key", "set_check", "n_shingles"]
    classes = sets.where("n_shingles > 0 and doc_id is not null").groupBy(key).agg(
        F.min("doc_id").alias("first_id"), F.first("n_common").alias("n_common")
    )
    shared = (
        docs.where("doc_id is not null")
        .mapInArrow(_tiles(words, blocks, common), "block long, set_keys binary, counts binary, grams binary")
        .groupBy("block")
        .applyInArrow(_count_shared(blocks), "part long, set_keys binary, counts binary")
        .groupBy("part")
        .applyInArrow(_sum_shared, "set_key long, shared long")
    )
    # Other rows hold the common n-grams, too.
    overlap = F.coalesce("shared", F.lit(0)) + F.col("n_common")
    possible = settle(
        classes.join(shared, "set_key", "left")
        .where(overlap * 100 >= F.col("n_shingles") * percent)
        .select(F.col("first_id").alias("doc_id"), "n_shingles")
    )
    rows = settle(
        docs.join(bounded_broadcast(possible.select("doc_id")), "doc_id", "left_semi")
        .mapInArrow(_grams(words), "doc_id long, grams array<long>")
    )
    links = connected_components(_links(rows, percent))

    component = F.coalesce("component", "first_id", "doc_id")
    copies = sets.join(classes.drop("n_common"), key, "left")
    return copies.join(links.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id")
    )


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the rows (doc_id, grams) as all their links do."""
    size = F.size("grams")
    entries = rows.select("doc_id", size.alias("size"), F.explode("grams").alias("gram"))
    frequent = entries.groupBy("gram").agg(F.count("*").alias("rows"), F.min("doc_id").alias("leader")).where("rows > 1")
    rarest = Window.partitionBy("doc_id").orderBy("rows", "gram")
    # A partner misses at most size - needed n-grams, so it has one of any size - needed + 1.
    needed = F.ceil(F.col("size") * percent / 100)
    groups = connected_components(
        entries.join(frequent, "gram")
        .withColumn("rank", F.row_number().over(rarest))
        .withColumn("alone", F.col("size") - F.count("*").over(Window.partitionBy("doc_id")))
        .where(F.col("rank") + F.col("alone") <= F.col("size") - needed + 1)
        .select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    )
    groups = groups.union(groups.select("component", "component").distinct())
    rows = rows.join(groups, rows.doc_id == groups.node).drop("node")
    totals = rows.groupBy("component").agg(F.sum(size).alias("total"))
    tasks = F.ceil(F.col("total") / BLOCK_ENTRIES).cast("int")
    # A group too large for one task is cut into parts, and each pair of parts is a task.
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    pairs = (
        rows.join(totals.select("component", tasks.alias("parts")), "component")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("component", "parts", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "doc_id", "grams")
    )
    entries_in_all = rows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    bins = max(1, -(-2 * entries_in_all // BLOCK_ENTRIES))
    # Small groups share tasks.
    group = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component"))
    return (
        pairs.withColumn("group", group)
        .groupBy(F.col("parts") == 1, "group", "x", "y")
        .applyInArrow(_link(percent), "a long, b long")
    )
