"""Linking incidents to arrests by report number.

An arrest report carries the number of the incident it follows up, so a
crime counts as cleared when some valid arrest has ``report_id = dr_no``,
whatever its area or date.  The arrest side is reduced to its distinct
report numbers before the join, so the join keeps the crime row count.

Key sets are joined with ``bounded_broadcast``: the set is computed once, into
the shared checkpoint folder, and broadcast only when it has at most a fixed
number of rows, so the large side is never shuffled for a key set that fits in
memory.  A larger set is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.sinks import checkpoint_root

_HIT = "__arrest_hit"
_KEY = "__arrest_key"

# Largest key set broadcast to the join: 4M report numbers, about 32 MB of
# longs before the hash table's overhead.
MAX_BROADCAST_KEYS = 4_000_000

# Largest set of narrow rows (a key plus a short text and a timestamp)
# broadcast to a join: about 40 MB.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(keys: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``keys`` marked for broadcast when counting shows at most ``max_rows`` rows.

    The keys are checkpointed first, so that counting and joining them don't
    compute them twice.  The count is a proof of size taken before planning the
    join; a larger set is returned unmarked and joined by shuffle.  ``max_rows``
    defaults to ``MAX_BROADCAST_KEYS``.
    """
    checkpoint_root(keys.sparkSession)
    keys = keys.checkpoint()
    limit = MAX_BROADCAST_KEYS if max_rows is None else max_rows
    return F.broadcast(keys) if keys.count() <= limit else keys


def arrest_keys(arrests: DataFrame, key: str = "report_id") -> DataFrame:
    """Distinct non-NULL report numbers of ``arrests``, as ``__arrest_key``."""
    return (
        arrests.select(F.col(key).alias(_KEY))
        .where(F.col(_KEY).isNotNull())
        .distinct()
        .withColumn(_HIT, F.lit(True))
    )


def carried_keys(
    crimes: DataFrame, arrests: DataFrame, crime_key: str = "dr_no", arrest_key: str = "report_id"
) -> DataFrame:
    """``arrest_keys`` of ``arrests``, ready for a left join to ``crimes``.

    When they are too many to broadcast, only those that a crime carries are kept, which moves just the
    numbers.  If these are still too many, ``crimes`` are joined by shuffle, but not sorted:
    sorting whole rows would write most of them to disk once more.
    """
    checkpoint_root(arrests.sparkSession)
    keys = arrest_keys(arrests, arrest_key).checkpoint()
    if keys.count() > MAX_BROADCAST_KEYS:
        numbers = crimes.select(F.col(crime_key).alias(_KEY)).distinct()
        keys = keys.join(numbers.hint("merge"), _KEY, "left_semi").checkpoint()
        if keys.count() > MAX_BROADCAST_KEYS:
            return keys.hint("shuffle_hash")
    return F.broadcast(keys)


def flag_arrested(
    crimes: DataFrame,
    arrests: DataFrame,
    crime_key: str = "dr_no",
    arrest_key: str = "report_id",
    flag: str = "wasArrested",
) -> DataFrame:
    """``crimes`` with a boolean ``flag``: true when an arrest carries the crime's number.

    The flag is never NULL and the row count does not change.
    """
    keys = carried_keys(crimes, arrests, crime_key, arrest_key)
    return (
        crimes.join(keys, F.col(crime_key) == F.col(_KEY), "left")
        .withColumn(flag, F.col(_HIT).isNotNull())
        .drop(_KEY, _HIT)
    )


def matched_pairs(
    crimes: DataFrame,
    arrests: DataFrame,
    crime_key: str = "dr_no",
    arrest_key: str = "report_id",
) -> DataFrame:
    """Every (crime row, arrest row) pair with equal report numbers.

    Repeated rows on either side multiply, as an inner join does.
    """
    return crimes.join(arrests, F.col(crime_key) == F.col(arrest_key), "inner")
