"""Jobs on how arrests follow crimes: which crime an arrest belongs to, and how soon it comes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.datetime import date_from_text
from blotter.operators import cleaning
from blotter.operators.linking import MAX_BROADCAST_ROWS, bounded_broadcast
from blotter.operators.matching import MAX_DAYS, learn_rates, link_arrests, normal_address
from blotter.schemas import ARREST_FILES
from blotter.sources.extracts import Extracts
from blotter.sources.sinks import Release, output_root

#: Probabilities above which the quality of links is reported.
THRESHOLDS = tuple(i / 10 for i in range(10))
#: Days after a crime for which the share of arrests is reported.
HORIZONS = (1, 7, 30, 90, 365)


def _places(rows: DataFrame, number: str, area: str, district: str, address: str, date: str) -> DataFrame:
    return rows.select(
        F.col(number).alias("number"),
        F.col(area).alias("area"),
        F.col(district).alias("district"),
        normal_address(F.col(address)).alias("address"),
        date_from_text(date).alias("day"),
    )


def _share(part: Column, whole: Column) -> Column:
    return part.cast("double") / F.nullif(whole, F.lit(0))


def link_quality(links: DataFrame, crimes: DataFrame) -> DataFrame:
    """Precision and recall of ``links`` on the arrests whose crime is known, per least probability."""
    known = crimes.select("number", F.col("area").alias("c_area"), F.col("day").alias("c_day")).distinct()
    days = F.datediff("day", "c_day")
    tested = links.join(known.hint("merge"), "number").where((F.col("area") == F.col("c_area")) & days.between(0, MAX_DAYS))
    right = F.col("linked") == F.col("number")
    per = tested.select(F.explode(F.array(*map(F.lit, THRESHOLDS))).alias("least"), "probability", right.alias("right")).groupBy("least")
    kept = F.col("probability") >= F.col("least")
    counts = per.agg(F.count(F.lit(1)).alias("known"), F.count_if(kept).alias("linked"), F.count_if(kept & F.col("right")).alias("right"))
    return counts.withColumns({
        "precision": _share(F.col("right"), F.col("linked")), "recall": _share(F.col("right"), F.col("known"))
    })


def link_by_place_and_time(spark: SparkSession, folder: str) -> DataFrame:
    """The crime that each arrest of the current extract most likely followed.

    The chances are learned from the older extract's arrests and their report numbers; those of
    the current one are only used afterwards, to measure how often the links are right.
    The links are published as ``arrest_links``, their precision and recall as
    ``arrest_link_quality``.
    """
    ex = Extracts(spark, folder)
    crimes = _places(cleaning.valid_crimes(ex.crimes()), "dr_no", "area", "rpt_dist_no", "location", "date_occ")
    older, current = (
        _places(cleaning.valid_arrests(ex.read(name)), "report_id", "area_id", "reporting_district", "address", "arrest_date")
        for name in ARREST_FILES
    )
    with Release(spark, output_root(spark)) as release:
        links = release.stage("arrest_links", link_arrests(current, crimes, learn_rates(older, crimes)))
        release.stage("arrest_link_quality", link_quality(links, crimes))
        path = release.commit()["arrest_links"]
    return spark.read.parquet(path).select(F.col("number").alias("report_id"), F.col("linked").alias("dr_no"), "probability")


def arrested_shares(crimes: DataFrame, arrests: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """The share of ``crimes`` (dr_no, crm_cd, day) with one of ``arrests`` (report_id, day) within each horizon.

    A recent crime has been watched for a short time only, up to the latest
    arrest; counting it as never followed by an arrest would make the share too
    small.  So each day's chance of an arrest is taken from the crimes still
    watched and open on that day, and the chances are combined (the Kaplan-Meier
    estimate).  Crimes without a day or after the latest arrest are left out, an
    arrest dated before its crime counts as on the same day, and without any
    dated arrest there are no rows.
    """
    dated = arrests.where("day is not null").groupBy("report_id").agg(F.min("day").alias("arrested"), F.max("day").alias("latest"))
    dated = bounded_broadcast(dated, MAX_BROADCAST_ROWS)
    end = dated.agg(F.max("latest")).scalar()
    watched = crimes.withColumn("end", end).where("day <= end").join(dated, F.col("dr_no") == F.col("report_id"), "left")
    # What happens after the last horizon doesn't matter, so a type has few different waits.
    wait = F.least(F.greatest(F.datediff(F.coalesce("arrested", "end"), "day"), F.lit(0)), F.lit(max(horizons) + 1))
    waits = watched.groupBy("crm_cd", wait.alias("wait")).agg(F.count(F.lit(1)).alias("crimes"), F.count("arrested").alias("arrested"))
    still_open = F.sum("crimes").over(Window.partitionBy("crm_cd").orderBy(F.desc("wait")))
    days = (
        waits.withColumn("missed", 1 - F.col("arrested") / still_open)
        .groupBy("crm_cd")
        .agg(F.sum("crimes").alias("crimes"), F.array_sort(F.collect_list(F.struct("wait", "missed"))).alias("chances"))
    )
    until = F.filter("chances", lambda c: c.wait <= F.col("days"))
    return days.withColumn("days", F.explode(F.array(*map(F.lit, horizons)))).select(
        "crm_cd", "days", "crimes", (1 - F.aggregate(until, F.lit(1.0), lambda open_, c: open_ * c.missed)).alias("arrested_share")
    )


def time_to_arrest(spark: SparkSession, folder: str) -> DataFrame:
    """Per crime type, the share of crimes followed by an arrest within a day, week, month, quarter and year."""
    ex = Extracts(spark, folder)
    crimes = cleaning.valid_crimes(ex.crimes()).select("dr_no", "crm_cd", date_from_text("date_occ").alias("day"))
    arrests = cleaning.valid_arrests(ex.arrests()).select("report_id", date_from_text("arrest_date").alias("day"))
    return arrested_shares(crimes, arrests)


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = ("link_by_place_and_time", "time_to_arrest")
