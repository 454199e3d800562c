"""Coordinates for reports that lack them, from other reports at the same address."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.matching import normal_address
from blotter.schemas import ARREST_FILES, CRIME_FILES
from blotter.sources.extracts import Extracts

PLACE = ["area", "address"]


def fill_coordinates(reports: DataFrame) -> DataFrame:
    """The rows of ``reports`` without coordinates, with those that most others at their place share.

    ``reports`` has file, report_number, area, address, lat and lon; (0, 0) stands for
    unknown coordinates.  Ties go to the lowest lat, then lon.  ``witnesses`` is how many reports
    share the pair, 0 if there is none or the place is unknown.
    """
    lacking = F.col("lat").isNull() | F.col("lon").isNull() | ((F.col("lat") == 0) & (F.col("lon") == 0))
    # Equal pairs are counted before they meet, so a busy address is as cheap as a quiet one.
    pairs = reports.where(~lacking).dropna(subset=PLACE).groupBy(*PLACE, "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct("n", (-F.col("lat")).alias("south"), (-F.col("lon")).alias("west")))
    places = pairs.groupBy(*PLACE).agg(best.alias("best"))
    return reports.where(lacking).drop("lat", "lon").join(places, PLACE, "left").select(
        "file", "report_number", (-F.col("best.south")).alias("lat"), (-F.col("best.west")).alias("lon"),
        F.coalesce("best.n", F.lit(0)).cast("long").alias("witnesses"),
    )


def repair_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates for every report that is missing from the heat maps for lack of them."""
    ex = Extracts(spark, folder)
    columns = {name: ("dr_no", "area", "location") for name in CRIME_FILES} | {name: ("report_id", "area_id", "address") for name in ARREST_FILES}
    parts = [
        ex.read(name).select(
            F.lit(name).alias("file"), F.col(number).alias("report_number"), F.col(area).alias("area"),
            normal_address(F.col(address)).alias("address"), "lat", "lon",
        )
        for name, (number, area, address) in columns.items()
    ]
    return fill_coordinates(reduce(DataFrame.unionByName, parts))


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = ("repair_coordinates",)
