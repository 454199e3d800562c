"""Embedding vectors as Spark columns and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def in_steps(vector: Column, per_unit: int) -> Column:
    """The components as whole numbers of steps, rounded down; one unit has ``per_unit`` steps."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * per_unit))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of equal length as a matrix with a row for each list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
