"""Cutting the lineage of intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.sources.sinks import checkpoint_root


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it from there.

    Later steps then survive the loss of any executor and don't compute ``df``
    again.  Spark removes the files once nothing refers to the result, given
    ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
