"""Exact counts of distinct rows without shuffling every row whole.

Grouping a table on all of its columns moves every row, all columns, through
the shuffle.  Exact repeats are rare, so the count is taken in two passes:

1. Rows are grouped on a 64-bit hash of all their columns, which shuffles a
   hash and a count per row and combines on the map side.  A row whose hash
   occurs once has no identical row.
2. One more scan picks out the candidate rows, those whose hash occurs more
   than once (true repeats and the rare rows that share a hash by accident),
   with a semi-join, and groups only them on all their columns.  Then
   ``distinct rows = rows - candidate rows + distinct candidates``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.linking import bounded_broadcast


def _columns(df: DataFrame) -> list[Column]:
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of all columns of a row."""
    return F.xxhash64(*_columns(df))


def distinct_rows_by_table(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table``, ``rows`` and ``distinct_rows`` (rows counted
    once per set of equal values in all columns, NULLs equal to NULLs).

    All tables are hashed in one aggregation, so the repeated hashes of every
    table are found by a single job.
    """
    hashed = [
        df.select(F.lit(name).alias("__t"), row_hash(df).alias("__h"))
        for name, df in tables.items()
    ]
    per_hash = reduce(DataFrame.unionByName, hashed).groupBy("__t", "__h").agg(
        F.count(F.lit(1)).alias("__n")
    )
    repeated = bounded_broadcast(per_hash.where(F.col("__n") > 1).select("__t", "__h"))
    parts = []
    for name, df in tables.items():
        total = df.agg(
            F.lit(name).alias("__t"),
            F.count(F.lit(1)).alias("__rows"),
            F.count(F.lit(1)).alias("__distinct"),
        )
        candidates = df.select(
            F.lit(name).alias("__t"), row_hash(df).alias("__h"), *_columns(df)
        ).join(repeated, ["__t", "__h"], "left_semi")
        settled = candidates.groupBy(*_columns(df)).agg(F.count(F.lit(1)).alias("__n"))
        correction = settled.agg(
            F.lit(name).alias("__t"),
            F.lit(0).cast("long").alias("__rows"),
            (F.count(F.lit(1)) - F.coalesce(F.sum("__n"), F.lit(0))).alias("__distinct"),
        )
        parts += [total, correction]
    totals = reduce(DataFrame.unionByName, parts).groupBy("__t").agg(
        F.sum("__rows").cast("long").alias("rows"),
        F.sum("__distinct").cast("long").alias("distinct_rows"),
    )
    return totals.withColumnRenamed("__t", "table")


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``distinct_rows`` of ``df`` (see ``distinct_rows_by_table``)."""
    return distinct_rows_by_table({"t": df}).select("rows", "distinct_rows")
