"""How firm the scorecard's ranking is.

A bootstrap counts every report a random number of times, drawn from the Poisson distribution
with mean 1, and ranks the areas again.  The sum of n such numbers follows the Poisson
distribution with mean n.  So one pass over the reports counts them per area, and all draws
are made from these counts, as if every report had been drawn on its own.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators import cleaning, metrics
from blotter.plans.scorecard import flagged_crimes
from blotter.sources.extracts import Extracts

DRAWS = 20_000
SEED = 7
#: The shares of draws whose ranks lie below the reported range and within or below it.
LOW, HIGH = 0.025, 0.975


def _draw(draws: int):
    @F.arrow_udf("array<struct<cleared:long,open:long,arrests:long>>")
    def run(area: pa.Array, cleared: pa.Array, open_: pa.Array, arrests: pa.Array) -> pa.Array:
        counts = []
        for name, *means in zip(*(column.to_pylist() for column in (area, cleared, open_, arrests))):
            # Seeded by the area, so that neither its place in the table nor a rerun matters.
            random = np.random.default_rng([SEED, zlib.crc32(name.encode())])
            counts.append([random.poisson(mean, draws) for mean in means])
        columns = [pa.array(np.concatenate(c)) if c else pa.array([], pa.int64()) for c in (zip(*counts) if counts else [()] * 3)]
        ends = pa.array(np.arange(len(area) + 1, dtype=np.int32) * draws)
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["cleared", "open", "arrests"]))

    return run


def rank_ranges(areas: DataFrame, draws: int = DRAWS) -> DataFrame:
    """The rank of each of ``areas`` by safety score, and the range of ranks that chance allows.

    ``areas`` has neighborhood, total_crimes, cleared_crimes and total_arrests; missing
    counts read as 0.  Areas without a name or a score take no part.
    """
    count = lambda name: F.coalesce(F.col(name), F.lit(0))
    score = lambda arrests, cleared, total: metrics.safety_score(arrests, cleared, F.nullif(total, F.lit(0)))
    order = [F.col("safety_score").desc_nulls_last(), "neighborhood"]
    scored = areas.select(
        "neighborhood",
        count("cleared_crimes").alias("cleared"),
        (count("total_crimes") - count("cleared_crimes")).alias("open"),
        count("total_arrests").alias("arrests"),
        score(F.col("total_arrests"), F.col("cleared_crimes"), F.col("total_crimes")).alias("safety_score"),
    ).where("neighborhood is not null and safety_score is not null")
    # One row for each area, on either side of every join and in every window.
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))

    drawn = scored.select("neighborhood", F.posexplode(_draw(draws)("neighborhood", "cleared", "open", "arrests")).alias("draw", "of"))
    drawn = drawn.withColumn("safety_score", score(F.col("of.arrests"), F.col("of.cleared"), F.col("of.cleared") + F.col("of.open")))
    places = drawn.withColumn("place", F.row_number().over(Window.partitionBy("draw").orderBy(*order)))
    so_far = F.sum("count").over(Window.partitionBy("neighborhood").orderBy("place"))
    reached = places.groupBy("neighborhood", "place").count().withColumn("so_far", so_far)
    lowest = lambda share: F.min(F.when(F.col("so_far") >= share * draws, F.col("place")))
    ranges = reached.groupBy("neighborhood").agg(lowest(LOW).alias("rank_low"), lowest(HIGH).alias("rank_high"))
    return ranked.join(ranges, "neighborhood").select("neighborhood", "safety_score", "rank", "rank_low", "rank_high")


def ranking_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """The range of ranks that each area of the safety ranking could have had by chance."""
    ex = Extracts(spark, folder)
    crimes = metrics.crime_area_stats(flagged_crimes(ex)).select("neighborhood", "total_crimes", "cleared_crimes")
    arrests = metrics.arrest_area_stats(cleaning.valid_arrests(ex.arrests())).select("neighborhood", "total_arrests")
    return rank_ranges(metrics.join_area_stats(crimes, arrests))


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = ("ranking_uncertainty",)
