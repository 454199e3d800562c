"""Global ranks without moving every row into one task.

``Window.orderBy`` with no partition key sorts the whole table in a single
task.  ``with_rank`` instead sorts with range partitioning, takes each row's
position inside its partition, and adds the number of rows in all earlier
partitions.  Those offsets come from a table with one row per partition, so
the broadcast that brings them back to the rows is bounded by the number
of partitions, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources.sinks import checkpoint_root

# monotonically_increasing_id puts the partition index above bit 33 and the
# row's position inside its partition below it.
_POSITION_BITS = 33


def with_rank(df: DataFrame, order: list[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """``df`` with ``name``: each row's 1-based position in ``order``.

    ``order`` should be total (break ties on enough columns); rows that tie
    on every column of ``order`` get distinct ranks in no fixed order.  Pass
    ``kind="long"`` for tables that may exceed 2^31 rows.
    """
    checkpoint_root(df.sparkSession)
    # Sizes and positions must come from one sort: another can split the rows elsewhere.
    ids = df.orderBy(*order).select("*", F.monotonically_increasing_id().alias("__id")).checkpoint()
    part = F.shiftright(F.col("__id"), _POSITION_BITS)
    sized = ids.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__size"))
    before = F.sum("__size").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sized.select("__part", F.coalesce(before, F.lit(0)).alias("__offset"))
    position = F.col("__id") - F.shiftleft(F.col("__part"), _POSITION_BITS)
    return (
        ids.withColumn("__part", part)
        .join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + position + 1).cast(kind))
        .drop("__id", "__part", "__offset")
    )
