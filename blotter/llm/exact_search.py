"""The nearest vectors by inner product, found exactly with a vector-approximation file.

Beside each vector of whole numbers lies its approximation: a byte for each
component that says in which of 256 cells it is.  The cells give an upper and a lower bound of
the inner product with a query.  A search scans the cells of all vectors, then reads the
exact vectors of the most promising ones, best bound first, until no bound left reaches
the k-th best product found.

Vectors and queries are dealt out in blocks, and each pair of blocks is a task that
returns the k best of the block for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.staging import settle
from blotter.llm.vectors import as_matrix

CELLS = 256
#: Vectors, and queries, of one block.
BLOCK_ROWS = 16_384
#: Queries whose bounds are held at a time.
STEP_QUERIES = 64
#: Exact vectors that a query reads at first; it reads twice as many each further time.
FIRST_READ = 32

APPROXIMATED = "row long, id long, vector array<long>, low long, width long, cells binary"
FOUND = "query_row long, query_id long, id long, score long"


def _approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's cells: cell c holds the ``width`` whole numbers from ``low`` + c * ``width``."""
    for batch in batches:
        if not len(batch):
            continue
        lists = batch.column("vector")
        starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        values = lists.flatten().to_numpy()
        low = np.minimum.reduceat(values, starts[:-1])
        width = (np.maximum.reduceat(values, starts[:-1]) - low) // CELLS + 1
        sizes = np.diff(starts)
        cells = ((values - np.repeat(low, sizes)) // np.repeat(width, sizes)).astype(np.uint8).tobytes()
        packed = [cells[i:j] for i, j in zip(starts, starts[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("id"), lists, pa.array(low), pa.array(width), pa.array(packed, pa.binary())],
            ["row", "id", "vector", "low", "width", "cells"],
        )


def _read_exact(query: np.ndarray, upper: np.ndarray, least: float, vectors: np.ndarray, ids: np.ndarray, k: int):
    """The k best (places, scores): reads exact vectors by falling bound until the k-th best is certain."""
    left = np.flatnonzero(upper >= least)
    left = left[np.argsort(-upper[left], kind="stable")]
    places, scores, count = np.zeros(0, np.int64), np.zeros(0, np.int64), FIRST_READ
    while len(left) and (len(scores) < k or upper[left[0]] >= scores[k - 1]):
        now, left, count = left[:count], left[count:], 2 * count
        places, scores = np.concatenate([places, now]), np.concatenate([scores, vectors[now] @ query])
        best = np.lexsort((ids[places], -scores))[:k]
        places, scores = places[best], scores[best]
    return places, scores


def _search(k: int):
    def run(queries: pa.Table, block: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 4]
        if len(queries) and len(block):
            wanted, vectors = as_matrix(queries["vector"]), as_matrix(block["vector"])
            ids, rows = block["id"].to_numpy(), block["row"].to_numpy()
            low, width = block["low"].to_numpy().astype(float), block["width"].to_numpy().astype(float)
            cells = np.frombuffer(b"".join(block["cells"].to_pylist()), np.uint8).reshape(vectors.shape).T.astype(float)
            query_rows, query_ids = queries["row"].to_numpy(), queries["id"].to_numpy()
            for start in range(0, len(wanted), STEP_QUERIES):
                some = wanted[start : start + STEP_QUERIES].astype(float)
                # The product at the lower edge of every cell; a cell's other numbers add up to width - 1 times a component.
                edge = some.sum(1)[:, None] * low + (some @ cells) * width
                upper = edge + np.maximum(some, 0).sum(1)[:, None] * (width - 1)
                lower = edge + np.minimum(some, 0).sum(1)[:, None] * (width - 1)
                own = query_rows[start : start + STEP_QUERIES, None] == rows
                upper[own] = lower[own] = -np.inf
                least = np.partition(lower, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(some), -np.finfo(float).max)
                for i in range(len(some)):
                    at, scores = _read_exact(wanted[start + i], upper[i], max(least[i], -np.finfo(float).max), vectors, ids, k)
                    same = np.ones(len(at), np.int64)
                    out.append((same * query_rows[start + i], same * query_ids[start + i], ids[at], scores))
        return pa.table([np.concatenate(x) for x in zip(*out)], ["query_row", "query_id", "id", "score"])

    return run


def most_similar(vectors: DataFrame, is_query: Column, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row of ``vectors`` that ``is_query`` selects.

    ``vectors`` has id and vector, a list of whole numbers; ``is_query`` is an
    expression over its columns.  Returns query_id, rank (from 1), id and score.  Equal
    scores rank by smaller id.  A row is never its own result, but another row with the
    same id can be one, and each query row is answered, even if its id repeats.  With
    fewer than ``k`` other rows, all are returned.  Rows without an id, a vector or one of
    its components take no part, and vectors are compared only with those of their
    own length.  Products must stay below 2^53.
    """
    whole = F.forall("vector", lambda c: c.isNotNull()) & (F.size("vector") > 0)
    rows = settle(
        vectors.withColumn("wanted", F.coalesce(is_query, F.lit(False)))
        .where(F.col("id").isNotNull() & F.coalesce(whole, F.lit(False)))
        .select(F.monotonically_increasing_id().alias("row"), F.col("id").cast("long"), F.col("vector").cast("array<long>"), "wanted")
    )
    # Of equal vectors only the k + 1 smallest ids can be results, one of them perhaps being the query itself.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id", "row"))
    unlike = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("row", "id", "vector")
    index = settle(unlike.mapInArrow(_approximate, APPROXIMATED))
    queries = rows.where("wanted").drop("wanted")

    blocks, query_blocks = (max(1, -(-table.count() // block_rows)) for table in (index, queries))
    own = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["length", "query_block", "block"]
    queries = queries.withColumns({"length": F.size("vector"), "query_block": own(query_blocks)}).withColumn("block", every(blocks))
    index = index.withColumns({"length": F.size("vector"), "block": own(blocks)}).withColumn("query_block", every(query_blocks))
    found = queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(_search(k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
