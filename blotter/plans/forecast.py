"""Forecasts of each area's monthly crimes."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.datetime import date_from_text, month_number
from blotter.operators import cleaning
from blotter.sources.extracts import Extracts
from blotter.sources.sinks import checkpoint_root

FORECAST = "area string, month date, crimes long, forecast double"
#: What a year counts relative to the one after it: from all years alike to the last one alone.
FADES = (1.0, 0.8, 0.5, 0.0)
#: How far the forecast follows the usual course of the year: from not at all to in full.
SEASONS = (0.0, 0.5, 1.0)


def next_year(years: np.ndarray, fade: float, season: float) -> np.ndarray:
    """The twelve months after ``years`` (a row of twelve for each year, oldest first, NaN where unknown)."""
    known = ~np.isnan(years)
    weights = fade ** np.arange(len(years))[::-1, None] * known
    sums, of_month = (weights * np.where(known, years, 0)).sum(axis=0), weights.sum(axis=0)
    level = sums.sum() / of_month.sum()
    usual = np.where(of_month > 0, sums / np.maximum(of_month, 1e-12), level)
    return (1 - season) * level + season * usual


def best_forecast(years: np.ndarray) -> np.ndarray:
    """The twelve months after ``years``, made in the way that would have forecast the earlier years best.

    Among the ways is the plain guess that the last year repeats itself.
    """
    def error(way: tuple[float, float]) -> float:
        return sum(np.nansum((next_year(years[:n], *way) - years[n]) ** 2) for n in range(1, len(years)))

    return next_year(years, *min(product(FADES, SEASONS), key=error))


def forecast_last_year(crimes: DataFrame) -> DataFrame:
    """Forecast the latest twelve months of ``crimes`` (area, day) from the months before them.

    Returns area, month, crimes (the actual number) and forecast, for each area
    with crimes before those months.  Months without reports count as zero from
    the first month of any area on.  Rows without an area or a day don't count.
    """
    # A row for each area and month, however many crimes there are.
    checkpoint_root(crimes.sparkSession)
    monthly = (
        crimes.where("area is not null and day is not null")
        .groupBy("area", month_number("day").alias("number"))
        .agg(F.count(F.lit(1)).alias("crimes"))
        .checkpoint()
    )
    first, last = monthly.agg(F.min("number"), F.max("number")).first()

    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        n_years = (last - first) // 12 + 1
        start = last + 1 - 12 * n_years
        counts = np.zeros(12 * n_years)
        counts[series["number"].to_numpy() - start] = series["crimes"]
        actual = counts[-12:].astype(int)
        counts[: first - start] = np.nan
        past = counts[:-12].reshape(-1, 12)
        if not np.nansum(past):
            return pd.DataFrame(columns=["area", "month", "crimes", "forecast"])
        months = [dt.date(m // 12, m % 12 + 1, 1) for m in range(last - 11, last + 1)]
        return pd.DataFrame({"area": series["area"].iloc[0], "month": months, "crimes": actual, "forecast": best_forecast(past)})

    return monthly.groupBy("area").applyInPandas(forecast, FORECAST)


def crime_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's valid crimes in the latest twelve months, beside their forecast from the time before."""
    crimes = cleaning.valid_crimes(Extracts(spark, folder).crimes())
    return forecast_last_year(crimes.select(F.col("area_name").alias("area"), date_from_text("date_occ").alias("day")))


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = ("crime_forecast",)
