"""Staging jobs: combining extracts and folding dates and times.

These are the first steps of the monthly load: the two extracts of each
kind become one table by column position, headers lose their spaces, and
the date and clock texts become wall-clock timestamps.  A clock text that
is not a time, or a date in neither known layout, stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.datetime import date_from_text
from blotter.operators import cleaning
from blotter.schemas import ARREST_FILES, CRIME_FILES
from blotter.sources.extracts import Extracts
from blotter.sources.sinks import Release, append_by_position, output_root, replace_table

# Date and time texts the arrest staging table folds into two timestamps.
ARREST_TIME_TEXTS = ("arrest_date", "arrest_time", "booking_date", "booking_time")


def union_crimes(spark: SparkSession, folder: str) -> DataFrame:
    """Both crime extracts by column position, every row kept, spaces deleted from headers."""
    ex = Extracts(spark, folder)
    return cleaning.normalize_headers(
        cleaning.union_by_position(*[ex.read(n) for n in CRIME_FILES])
    )


def union_arrests(spark: SparkSession, folder: str) -> DataFrame:
    """Both arrest extracts by column position, with the older file's headers."""
    return Extracts(spark, folder).arrests()


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The current crime extract with every space deleted from its headers."""
    return cleaning.normalize_headers(Extracts(spark, folder).read(CRIME_FILES[1]))


def occurrence_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Every crime row's number and its occurrence timestamp."""
    crimes = Extracts(spark, folder).crimes()
    return crimes.select("dr_no", cleaning.occurrence_time().alias("DATETIMEOCC"))


def arrest_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrest row's report ID and its arrest timestamp."""
    arrests = Extracts(spark, folder).arrests()
    return arrests.select("report_id", cleaning.arrest_time().alias("ArrestDateTime"))


def booking_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrest row's report ID and its booking timestamp (NULL without booking)."""
    arrests = Extracts(spark, folder).arrests()
    return arrests.select("report_id", cleaning.booking_time().alias("BookingDateTime"))


def report_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every crime row's number and its report date."""
    crimes = Extracts(spark, folder).crimes()
    return crimes.select("dr_no", date_from_text("date_rptd").alias("date_rptd"))


def append_crime_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The crime staging table: the older extract, then the current one appended by position.

    The table is first replaced by the older extract, so a rerun starts from
    scratch and gives the same rows; no deduplication happens.
    """
    ex = Extracts(spark, folder)
    root = f"{output_root(spark)}/staging"
    with Release(spark, root) as release:
        release.stage("crime", ex.read(CRIME_FILES[0]))
        path = release.commit()["crime"]
    append_by_position(spark, ex.read(CRIME_FILES[1]), path)
    return spark.read.parquet(path)


def stage_arrest_rows(arrests: DataFrame) -> DataFrame:
    """Raw arrest rows with their date and time texts folded into two timestamps."""
    stamped = arrests.select(
        "*",
        cleaning.arrest_time().alias("ArrestDateTime"),
        cleaning.booking_time().alias("BookingDateTime"),
    )
    return cleaning.exclude_columns(stamped, *ARREST_TIME_TEXTS)


def load_arrest_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The current arrest extract as a staging table with arrest and booking timestamps.

    The staging table is replaced, so a rerun gives the same rows.
    """
    rows = stage_arrest_rows(Extracts(spark, folder).read(ARREST_FILES[1]))
    root = f"{output_root(spark)}/staging"
    with Release(spark, root) as release:
        release.stage("arrest_2020", rows)
        path = release.commit()["arrest_2020"]
    return spark.read.parquet(path)


def append_arrest_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The arrest staging table: the older extract, then the current one appended by position.

    Dates and times are folded into arrest and booking timestamps.  The table is
    first replaced by the older extract, so a rerun gives the same rows.
    """
    ex = Extracts(spark, folder)
    older = ex.read(ARREST_FILES[0])
    newer = ex.read(ARREST_FILES[1]).toDF(*older.columns)
    root = f"{output_root(spark)}/staging"
    replace_table(spark, stage_arrest_rows(older), root, "arrest")
    append_by_position(spark, stage_arrest_rows(newer), f"{root}/arrest")
    return spark.read.parquet(f"{root}/arrest")


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = (
    "union_crimes",
    "union_arrests",
    "normalize_headers",
    "occurrence_datetime",
    "arrest_datetime",
    "booking_datetime",
    "report_date",
    "append_crime_extract",
    "load_arrest_extract",
    "append_arrest_extract",
)
