"""Rounding and percent labels.

The published metrics round in double precision with halves away from zero,
as ``round(x * 10^n) / 10^n``.  Spark's ``round(x, n)`` on a double rounds
the decimal form of ``x`` instead, which differs in rare cases such as
``201 / 400`` (0.503 against 0.502), so the scaled form is used throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column, digits: int) -> Column:
    """``round(value * 10^digits) / 10^digits`` in double, halves away from zero."""
    scale = float(10**digits)
    return F.round(value.cast("double") * F.lit(scale), 0) / F.lit(scale)


def percent_label(prefix: str, ratio: Column) -> Column:
    """``prefix`` followed by ``ratio`` as a whole percent, e.g. ``High: 133%``.

    The percent is ``ratio * 100`` rounded half to even, as Python's ``{:.0%}``
    format does.
    """
    percent = F.bround(ratio.cast("double") * F.lit(100.0), 0).cast("long")
    return F.concat(F.lit(prefix), percent.cast("string"), F.lit("%"))
