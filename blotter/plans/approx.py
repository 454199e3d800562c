"""Approximate aggregates for very large extracts.

Exact distinct counts and quantiles need every distinct value (or every
value) of a group in one place; these jobs use fixed-size sketches instead
(HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles), which merge map-side and keep a constant amount of state per
group however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import cleaning
from blotter.plans.grid import grid_from
from blotter.sources.extracts import Extracts

# Relative standard deviation asked of the distinct-count sketches: 1% for
# the per-area type counts (5% allowed); 0.7% for the report counts (2%
# allowed), which Spark rounds to 2^15 registers, a standard error of about
# 0.6%, so the allowance is over three standard errors.  Finer sketches cost
# markedly more per row.
TYPES_RSD = 0.01
REPORTS_RSD = 0.007

# Accuracy of the quantile summaries: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_unique_crime_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per area name: exact valid crimes and an estimate of distinct crime descriptions."""
    crimes = cleaning.valid_crimes(Extracts(spark, folder).crimes())
    return crimes.groupBy(F.col("area_name").alias("neighborhood")).agg(
        F.count(F.lit(1)).alias("total_crimes"),
        F.approx_count_distinct("crm_cd_desc", TYPES_RSD).alias("approx_crime_types"),
    )


def approx_victim_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per area name: exact valid crimes and approximate median and 90th percentile age."""
    crimes = cleaning.valid_crimes(Extracts(spark, folder).crimes())
    q = F.percentile_approx("vict_age", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        crimes.groupBy(F.col("area_name").alias("neighborhood"))
        .agg(F.count(F.lit(1)).alias("total_crimes"), q.alias("__q"))
        .select(
            "neighborhood",
            "total_crimes",
            F.col("__q")[0].cast("int").alias("p50_age"),
            F.col("__q")[1].cast("int").alias("p90_age"),
        )
    )


def approx_ratio_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of the grid cells' normalized ratio (colour stops of the map)."""
    grid = grid_from(Extracts(spark, folder))
    values = grid.agg(
        F.percentile_approx("normalized_ratio", DECILES, QUANTILE_ACCURACY).alias("__v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("q"), F.col("__v").alias("value"))
    return values.select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value")
    )


def approx_distinct_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and estimated distinct report numbers, for crimes and for arrests."""
    ex = Extracts(spark, folder)

    def estimate(kind: str, df: DataFrame, key: str) -> DataFrame:
        return df.agg(
            F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(key, REPORTS_RSD).alias("approx_distinct"),
        )

    return estimate("crime", ex.crimes(), "dr_no").unionByName(
        estimate("arrest", ex.arrests(), "report_id")
    )


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = (
    "approx_unique_crime_types",
    "approx_victim_age_quantiles",
    "approx_ratio_quantiles",
    "approx_distinct_reports",
)
