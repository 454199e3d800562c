"""Jobs on how crimes were committed, from the method codes of their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import cleaning
from blotter.sources.extracts import Extracts
from blotter.sources.sinks import checkpoint_root


def typical_methods(crimes: DataFrame) -> DataFrame:
    """How typical each method is of each crime type, from ``crimes`` (crm_cd, mocodes).

    ``mocodes`` lists a report's method codes, parted by spaces; a code given twice
    counts once, and reports without codes don't count at all.  Returns crm_cd (NULL is
    a type of its own), method, crimes (of the type, with the method), share (of the
    type's crimes) and lift (how many times the method's share among all crimes that is).
    """
    codes = F.array_distinct(F.array_remove(F.split("mocodes", r"\s+"), ""))
    checkpoint_root(crimes.sparkSession)
    # The NULL code, which each report has once, counts the reports themselves.
    counts = (
        crimes.select("crm_cd", codes.alias("codes")).where("size(codes) > 0")
        .select("crm_cd", F.explode(F.array_append("codes", F.lit(None))).alias("method"))
        .groupBy("crm_cd", "method")
        .agg(F.count(F.lit(1)).alias("crimes"))
        .checkpoint()
    )
    # From here on there is a row for each type and code, however many reports there are.
    of_type = counts.where("method is null").select(F.col("crm_cd").alias("type"), F.col("crimes").alias("of_type"))
    of_method = counts.groupBy("method").agg(F.sum("crimes").alias("of_method"))
    everything = of_method.where("method is null").select("of_method").scalar()
    share = F.col("crimes") / F.col("of_type")
    return (
        counts.join(of_type, F.col("crm_cd").eqNullSafe(F.col("type")))
        .join(of_method, "method")
        .select("crm_cd", "method", "crimes", share.alias("share"), (share * everything / F.col("of_method")).alias("lift"))
    )


def method_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How typical each method is of each crime type, to tell what marks a burglary from what marks any crime."""
    return typical_methods(cleaning.valid_crimes(Extracts(spark, folder).crimes()).select("crm_cd", "mocodes"))


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = ("method_profile",)
