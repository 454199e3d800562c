"""Dates and clock times as the extracts store them.

The extracts keep dates as text in one of two layouts (``YYYY-MM-DD`` or
``MM/DD/YYYY``), sometimes followed by a time of day that carries no
information, and clock times as ``HHMM`` text that may or may not be
zero-padded.  ``2400`` stands for the midnight that ends the day.

All builders here are plain Spark expressions, so they stay inside
whole-stage code generation.  Results are ``timestamp_ntz``: the extracts
record wall-clock times without a zone, and a zoned timestamp would move
times that fall into a daylight-saving gap of the session's time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts the extracts use, tried in this order on the first ten
# characters of the text.
DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "MM/dd/yyyy")

# Names of the layouts reported by ``date_layout``, one per entry above.
DATE_LAYOUT_NAMES: tuple[str, ...] = ("iso", "us")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_shape(text: Column, fmt: str) -> Column:
    """True where ``text`` carries ``fmt``'s separators at their positions.

    A cheap test run before the parser: parsing a text in the wrong layout
    fails through an exception inside Spark, which costs far more per row
    than comparing a few characters.
    """
    checks = [
        F.substring(text, i + 1, 1) == F.lit(ch)
        for i, ch in enumerate(fmt)
        if not ch.isalpha()
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def _try_format(text: Column, fmt: str) -> Column:
    head = F.substring(text, 1, 10)
    return F.when(_has_shape(text, fmt), F.try_to_date(head, fmt))


def _parse_date(text: Column, formats: Sequence[str]) -> Column:
    return F.coalesce(*[_try_format(text, fmt) for fmt in formats])


def date_from_text(
    text: Column | str,
    formats: Sequence[str] = DATE_FORMATS,
    strict: bool = True,
) -> Column:
    """The date in the first ten characters of ``text``.

    Each format is tried in turn; a trailing time of day is ignored.  NULL
    text gives NULL.  With ``strict`` a non-NULL text that fits no format
    stops the job with an error naming the text; otherwise it gives NULL.
    """
    text = _col(text)
    parsed = _parse_date(text, formats)
    if not strict:
        return parsed
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unreadable date text: "), text)),
    ).otherwise(parsed)


def date_layout(text: Column | str) -> Column:
    """Which layout ``text`` uses: 'iso', 'us', 'null' or 'other'."""
    text = _col(text)
    layout = F.when(text.isNull(), F.lit("null"))
    for fmt, name in zip(DATE_FORMATS, DATE_LAYOUT_NAMES):
        layout = layout.when(_try_format(text, fmt).isNotNull(), F.lit(name))
    return layout.otherwise(F.lit("other"))


def clock_value(text: Column | str) -> Column:
    """The clock text read as an integer, NULL where it is not a number."""
    return _col(text).try_cast("int")


def is_clock_time(t: Column) -> Column:
    """True where the integer ``t`` is ``2400`` or a valid ``HHMM`` time."""
    return (t == 2400) | (
        (t >= 0) & (F.floor(t / 100) <= 23) & (t % 100 <= 59)
    )


def wall_clock_timestamp(
    date_text: Column | str,
    time_text: Column | str,
    formats: Sequence[str] = DATE_FORMATS,
    strict: bool = True,
) -> Column:
    """Combine a date text and an ``HHMM`` clock text into a ``timestamp_ntz``.

    The time is read as an integer ``t``: hour ``t div 100``, minute
    ``t mod 100``, so unpadded texts such as ``5`` or ``30`` mean 00:05 and
    00:30.  ``2400`` is 00:00 of the next day.  A NULL date or time gives
    NULL.  With ``strict`` a non-NULL time that is not a valid clock time, or
    a date text in no known layout, stops the job.
    """
    time_text = _col(time_text)
    day = date_from_text(date_text, formats, strict)
    t = clock_value(time_text)
    stamp = day.cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.floor(t / 100).cast("int"), (t % 100).cast("int"), F.lit(0)
    )
    if not strict:
        return F.when(is_clock_time(t), stamp)
    bad_time = time_text.isNotNull() & ~F.coalesce(is_clock_time(t), F.lit(False))
    return F.when(
        bad_time, F.raise_error(F.concat(F.lit("unreadable clock time: "), time_text))
    ).otherwise(stamp)


def clock_time_class(text: Column | str) -> Column:
    """Classify a raw clock text.

    'null'; 'midnight_2400' for exactly ``2400``; 'padded' for four digits
    with hour 00-23 and minute 00-59; 'unpadded' for one to three digits whose
    value is a valid time; 'invalid' for anything else, white space included.
    """
    text = _col(text)
    t = clock_value(text)
    valid = (F.floor(t / 100) <= 23) & (t % 100 <= 59)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text == "2400", F.lit("midnight_2400"))
        .when(text.rlike(r"\A[0-9]{4}\z") & valid, F.lit("padded"))
        .when(text.rlike(r"\A[0-9]{1,3}\z") & valid, F.lit("unpadded"))
        .otherwise(F.lit("invalid"))
    )


def month_number(date: Column | str) -> Column:
    """The months from January of year 0 to the month of ``date``."""
    date = _col(date)
    return F.year(date) * 12 + F.month(date) - 1
