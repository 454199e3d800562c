"""Cleaning: header normalisation, positional union, validity and typing.

The two extracts of each kind are combined by column *position*: a later
download may spell a header differently (an extra space, a different case),
and the source system's own loads ignore the names.  Rows are then filtered
on the person's age and sex before anything else looks at them, so that a
malformed time or a repeated key on a row that is thrown away anyway does
not stop the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from blotter.functions.datetime import date_from_text, wall_clock_timestamp
from blotter.schemas import CLEAN_ARREST, CLEAN_CRIME

# Person filter shared by both kinds of record: an age within this inclusive
# range and one of these sex codes, compared exactly (case and spaces count).
AGE_RANGE: tuple[int, int] = (0, 120)
VALID_SEXES: tuple[str, ...] = ("M", "F")


def quoted(name: str) -> Column:
    """Column by its exact name, even when it holds dots, hyphens or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def delete_spaces(name: str) -> str:
    return name.replace(" ", "")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Delete every space in each column name; case and hyphens stay.

    Raises ``ValueError`` naming the headers when two of them become equal.
    """
    renamed = [delete_spaces(c) for c in df.columns]
    seen: dict[str, str] = {}
    clashes = []
    for old, new in zip(df.columns, renamed):
        if new in seen:
            clashes.append(f"{seen[new]!r} and {old!r} both become {new!r}")
        seen.setdefault(new, old)
    if clashes:
        raise ValueError("headers collide after deleting spaces: " + "; ".join(clashes))
    if renamed == df.columns:
        return df
    return df.toDF(*renamed)


def exclude_columns(df: DataFrame, *names: str) -> DataFrame:
    """Every column except ``names``, in order.

    Unlike ``DataFrame.drop``, which ignores names it does not know, a name
    missing from ``df`` raises, so a renamed header cannot slip through.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot exclude unknown columns: {missing}")
    return df.select(*[quoted(c) for c in df.columns if c not in names])


def union_by_position(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Stack tables matching columns by position, keeping every row.

    Names come from ``first``.  Tables with a different number of columns
    are refused.
    """
    out = first
    for other in others:
        if len(other.columns) != len(first.columns):
            raise ValueError(
                f"cannot combine by position: {len(first.columns)} columns "
                f"against {len(other.columns)}"
            )
        out = out.union(other)
    return out


def checked_cast(value: Column, source: DataType, target: DataType, label: str) -> Column:
    """Cast ``value`` to ``target``; a non-NULL value that does not fit stops the job."""
    if source == target:
        return value
    cast = value.try_cast(target)
    return F.when(
        value.isNotNull() & cast.isNull(),
        F.raise_error(
            F.concat(
                F.lit(f"value does not fit {target.simpleString()} in {label}: "),
                value.cast("string"),
            )
        ),
    ).otherwise(cast)


def conform_by_position(df: DataFrame, layout: StructType) -> DataFrame:
    """Rename and cast ``df``'s columns, by position, to ``layout``."""
    if len(df.columns) != len(layout.fields):
        raise ValueError(
            f"expected {len(layout.fields)} columns, found {len(df.columns)}"
        )
    return df.select(
        *[
            checked_cast(quoted(src.name), src.dataType, dst.dataType, dst.name).alias(dst.name)
            for src, dst in zip(df.schema.fields, layout.fields)
        ]
    )


def valid_person(age: str, sex: str) -> Column:
    """True for a valid age and sex; NULL (so dropped by a filter) when either is NULL."""
    lo, hi = AGE_RANGE
    return F.col(age).between(lo, hi) & F.col(sex).isin(*VALID_SEXES)


def valid_victim() -> Column:
    return valid_person("vict_age", "vict_sex")


def valid_arrestee() -> Column:
    return valid_person("age", "sex_code")


def is_kept(predicate: Column) -> Column:
    """A filter predicate with NULL read as rejected."""
    return F.coalesce(predicate, F.lit(False))


def valid_crimes(crimes: DataFrame) -> DataFrame:
    """Crime rows whose victim age is 0-120 and victim sex exactly M or F."""
    return crimes.where(valid_victim())


def valid_arrests(arrests: DataFrame) -> DataFrame:
    """Arrest rows whose arrestee age is 0-120 and sex code exactly M or F."""
    return arrests.where(valid_arrestee())


def occurrence_time(strict: bool = True) -> Column:
    """``DATETIMEOCC`` from the ``date_occ`` and ``time_occ`` texts."""
    return wall_clock_timestamp("date_occ", "time_occ", strict=strict)


def arrest_time(strict: bool = True) -> Column:
    """``ArrestDateTime`` from the ``arrest_date`` and ``arrest_time`` texts."""
    return wall_clock_timestamp("arrest_date", "arrest_time", strict=strict)


def booking_time(strict: bool = True) -> Column:
    """``BookingDateTime`` from the ``booking_date`` and ``booking_time`` texts."""
    return wall_clock_timestamp("booking_date", "booking_time", strict=strict)


def _typed(df: DataFrame, layout: StructType, derived: dict[str, Column]) -> DataFrame:
    source = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in layout.fields:
        if field.name in derived:
            cols.append(derived[field.name].alias(field.name))
        else:
            cols.append(
                checked_cast(
                    quoted(field.name), source[field.name], field.dataType, field.name
                ).alias(field.name)
            )
    return df.select(*cols)


def type_crime_rows(crimes: DataFrame) -> DataFrame:
    """Raw crime rows in the published layout.

    ``date_rptd`` becomes a date, ``date_occ`` and ``time_occ`` fold into
    ``DATETIMEOCC``, coordinates become float and codes smallint.  A value
    that does not fit its type, or an unreadable date or time, stops the job.
    """
    return _typed(
        crimes,
        CLEAN_CRIME,
        {"date_rptd": date_from_text("date_rptd"), "DATETIMEOCC": occurrence_time()},
    )


def type_arrest_rows(arrests: DataFrame) -> DataFrame:
    """Raw arrest rows in the published layout, with arrest and booking timestamps."""
    return _typed(
        arrests,
        CLEAN_ARREST,
        {"ArrestDateTime": arrest_time(), "BookingDateTime": booking_time()},
    )


def clean_crime_rows(crimes: DataFrame) -> DataFrame:
    """Valid crime rows in the published layout; the key is not checked here."""
    return type_crime_rows(valid_crimes(crimes))


def clean_arrest_rows(arrests: DataFrame) -> DataFrame:
    """Valid arrest rows in the published layout; the key is not checked here."""
    return type_arrest_rows(valid_arrests(arrests))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values found on more than one row, and the NULL key if present.

    One row per such key: the key and ``rows``, its row count.  An empty
    result means ``key`` can serve as primary key.  Counting is a partial
    aggregation, so a key that holds a large share of the rows is combined
    on the map side before it is shuffled.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where((F.col("rows") > 1) | F.col(key).isNull())
