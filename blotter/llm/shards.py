"""Dealing documents out into shards of nearly equal size.

The documents are ordered by a key, and each shard takes a range of keys.  The
ranges' limits are found without sorting: the bytes below evenly spaced keys are
counted exactly; the gap that a limit must lie in is divided again, until the
bytes below a limit are close enough to what they should be.  Then the rows move
once.

Equal texts have neighbouring keys, so they share a shard wherever its size
allows, and many copies of a text can still be divided.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.staging import settle

#: How far a limit may lie from its place, as a share of a shard's size.
TOLERANCE = 0.001
#: A range of keys that one task numbers.
PIECE_BYTES = 1 << 30
#: How far the limits between a shard's pieces may lie from their place, as a share of a piece.
PIECE_TOLERANCE = 0.25
#: Ranges of keys counted at a time.
MAX_COUNTS = 1 << 18
KEY_BITS, STEP_BITS = 63, 12
KEY, SIZE, PIECE = "__shard_key", "__shard_size", "__shard_piece"


def text_size(text: Column) -> Column:
    """Bytes that a text takes in a file with a line end behind each text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def sort_key(doc_id: Column, text: Column) -> Column:
    """31 bits from the text, then 32 bits from the id."""
    of_text = F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit((1 << 31) - 1).cast("long")), 32)
    return of_text.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit((1 << 32) - 1)))


def find_limits(marks: DataFrame, wanted: list[tuple[int, float]]) -> list[tuple[int, int, int]]:
    """The key below which each of the ``wanted`` numbers of bytes lies, as nearly as it is ``allowed`` to be off.

    ``wanted`` ascends.  Returns (key, bytes below it, rows below it) for each.  A round counts
    ``MAX_COUNTS`` ranges of keys at most, or four for each limit if that is more.
    """
    limits: list[tuple[int, int, int]] = [(0, 0, 0)] * len(wanted)
    # The gaps to divide: first key -> bytes and rows below it, and the limits that lie in it.
    gaps = {0: (0, 0, range(len(wanted)))} if wanted else {}
    width = KEY_BITS
    while gaps:
        shift = max(width - min(STEP_BITS, max(2, (MAX_COUNTS // len(gaps)).bit_length() - 1)), 0)
        # Shifting a 64-bit number by 63 bits gives 0, the only gap of the first round.
        of_gap = marks.withColumn("gap", F.shiftright(KEY, width))
        if width < KEY_BITS:
            names = marks.sparkSession.createDataFrame([(g >> width,) for g in gaps], "gap long")
            of_gap = of_gap.join(F.broadcast(names), "gap", "left_semi")
        counted = defaultdict(list)
        steps = of_gap.groupBy(F.shiftright(KEY, shift).alias("step")).agg(F.sum(SIZE).alias("bytes"), F.count("*").alias("rows"))
        for step, size, rows in sorted(steps.collect()):
            counted[step << shift >> width << width].append((step, size, rows))
        deeper: dict[int, tuple[int, int, list[int]]] = {}
        for start, (size, rows, inside) in gaps.items():
            own = counted[start]
            keys = [start, *((step + 1) << shift for step, _, _ in own)]
            sizes = list(accumulate((b for _, b, _ in own), initial=size))
            numbers = list(accumulate((n for _, _, n in own), initial=rows))
            for i in inside:
                size, allowed = wanted[i]
                at = max(bisect_right(sizes, size) - 1, 0)
                near = min((j for j in (at, at + 1) if j < len(sizes)), key=lambda j: abs(sizes[j] - size))
                if abs(sizes[near] - size) <= allowed or not shift:
                    limits[i] = keys[near], sizes[near], numbers[near]
                else:
                    # What lies between two counted keys is in the last step before the next.
                    gap = keys[at + 1] - (1 << shift)
                    deeper.setdefault(gap, (sizes[at], numbers[at], []))[2].append(i)
        gaps, width = deeper, shift
    return limits


def _range_of(key: Column, limits: list[int]) -> Column:
    """How many of the ordered limits are at or below ``key``."""
    ordered = np.array(limits, dtype=np.int64)

    @F.arrow_udf("int")
    def run(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(ordered, keys.to_numpy(), side="right").astype(np.int32))

    return run(key)


def shard_by_bytes(docs: DataFrame, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (the row's place in it, from 0 without gaps).

    ``docs`` has doc_id and text, and keeps all its columns; columns named shard
    or slot are replaced.  The shards' bytes are equal but for the tolerance and
    the size of one document.  A null text counts as empty; repeated rows each
    take a slot.
    """
    docs = docs.withColumn(KEY, sort_key(F.col("doc_id"), F.col("text"))).withColumn(SIZE, text_size(F.col("text")))
    marks = settle(docs.select(KEY, SIZE))
    total = marks.agg(F.coalesce(F.sum(SIZE), F.lit(0))).first()[0]
    pieces = max(1, -(-total // (shards * PIECE_BYTES)))
    parts = shards * pieces
    # Only the shards' own limits need to be precise.
    off = [tolerance * pieces if i % pieces == 0 else PIECE_TOLERANCE for i in range(parts)]
    limits = find_limits(marks, [(total * i // parts, off[i] * total / parts) for i in range(1, parts)])
    rows_below = [0, *(rows for _, _, rows in limits)]
    before = [rows - rows_below[i - i % pieces] for i, rows in enumerate(rows_below)]
    offset = F.get(F.split(F.lit(",".join(map(str, before))), ",").cast("array<bigint>"), F.col(PIECE))
    place = F.row_number().over(Window.partitionBy(PIECE).orderBy(KEY, "doc_id"))
    return (
        docs.withColumn(PIECE, _range_of(F.col(KEY), [key for key, _, _ in limits]))
        .withColumn("slot", place - 1 + offset)
        .withColumn("shard", F.floor(F.col(PIECE) / pieces).cast("int"))
        .drop(KEY, SIZE, PIECE)
    )
