"""Months in which an area's level of crimes or arrests changed for good."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.datetime import date_from_text, month_number
from blotter.operators import cleaning
from blotter.sources.extracts import Extracts

#: Months that a level lasts at least.
LEAST_MONTHS = 6
#: What a cut must gain in likelihood, times the logarithm of the number of months.
PENALTY = 3.0
BREAKS = "kind string, area string, month date, before double, after double"


def find_cuts(counts: np.ndarray) -> list[int]:
    """Where to cut a series of monthly counts into runs of even level, with the best penalised likelihood.

    All divisions into runs of at least ``LEAST_MONTHS`` are weighed, the best one up to each month
    being built on the best ones before it.
    """
    n = len(counts)
    total = np.concatenate([[0.0], np.cumsum(counts)])
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    best[0] = 0.0
    for end in range(LEAST_MONTHS, n + 1):
        starts = np.arange(0, end - LEAST_MONTHS + 1)
        sums, months = total[end] - total[starts], end - starts
        cost = best[starts] - 2 * sums * np.log(np.maximum(sums, 1) / months) + PENALTY * np.log(n) * (starts > 0)
        start[end] = starts[np.argmin(cost)]
        best[end] = cost.min()
    cuts, at = [], int(start[n])
    while at > 0:
        cuts.append(at)
        at = int(start[at])
    return cuts[::-1]


def _breaks(series: pd.DataFrame) -> pd.DataFrame:
    """The cuts of one series, which has a row for each month with reports."""
    first, last = int(series["first"].iloc[0]), int(series["last"].iloc[0])
    counts = np.zeros(last - first + 1)
    np.add.at(counts, series["month"].to_numpy() - first, series["reports"])
    edges = [0, *find_cuts(counts), len(counts)]
    level = [counts[i:j].mean() for i, j in zip(edges, edges[1:])]
    months = [dt.date((first + i) // 12, (first + i) % 12 + 1, 1) for i in edges[1:-1]]
    return pd.DataFrame({
        "kind": [series["kind"].iloc[0]] * len(months),
        "area": [series["area"].iloc[0]] * len(months),
        "month": months,
        "before": level[:-1],
        "after": level[1:],
    }, dtype=object)


def breaks_of(reports: DataFrame) -> DataFrame:
    """Breaks in the monthly numbers of ``reports`` (kind, area, day), per area and for the whole city (area NULL).

    A kind's series all run from its first to its last month in the city.  Rows without a day don't count.
    """
    monthly = (
        reports.where("day is not null").groupBy("kind", "area", month_number("day").alias("month"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    city = monthly.groupBy("kind", "month").agg(F.sum("reports").alias("reports")).withColumn("area", F.lit(None).cast("string"))
    limits = monthly.groupBy("kind").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    # A series has a row for each month at most, however many reports there are.
    series = monthly.where("area is not null").unionByName(city).join(F.broadcast(limits), "kind")
    return series.groupBy("kind", "area").applyInPandas(_breaks, BREAKS)


def series_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The months in which an area's or the city's level of crimes or arrests changed for good."""
    ex = Extracts(spark, folder)
    of = lambda rows, kind, date: rows.select(F.lit(kind).alias("kind"), F.col("area_name").alias("area"), date_from_text(date).alias("day"))
    crimes = of(cleaning.valid_crimes(ex.crimes()), "crime", "date_occ")
    return breaks_of(crimes.unionByName(of(cleaning.valid_arrests(ex.arrests()), "arrest", "arrest_date")))


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = ("series_breaks",)
