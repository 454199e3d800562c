"""Linking arrests to the crimes they followed by place and time, without a shared number.

A crime is a candidate for an arrest in its area that came at most ``MAX_DAYS`` days
later.  The likeliest candidates are those nearest: at the same address, else in the same
reporting district, else anywhere in the area.  Among them, the weeks between count.  How
often an arrest's crime is among its nearest candidates, and how much each week counts, is learned from
arrests that carry their crime's number.

A busy area has far too many pairs of an arrest and a candidate to list them.  But all
candidates of one place and day are equally likely, so crimes are counted per place and
day, once for each of the three places.  Sliding windows over the days of a place add them up
by weeks, and every arrest looks up one row at each place, however many crimes came before.

The joins are hinted to shuffle.  Spark guesses a table's size from its compressed files, which are many times
smaller than its rows in memory, and might broadcast all arrests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources.sinks import checkpoint_root

MAX_DAYS = 30
WEEKS = MAX_DAYS // 7 + 1
#: Each place lies within the one before it.
PLACES = ("area", "district", "address")
KEY = [*PLACES, "day"]


@dataclass(frozen=True)
class Rates:
    """What was learned from arrests with a known crime."""

    places: tuple[float, ...]  # how often the crime is among the nearest candidates, if these are at that place
    weeks: tuple[float, ...]  # how often a candidate is the right one, by the weeks between


def normal_address(text: Column) -> Column:
    """An address without white space at its ends, and with single blanks inside."""
    return F.regexp_replace(F.regexp_replace(text, r"\s+", " "), r"\A | \z", "")


def crimes_before(arrests: DataFrame, crimes: DataFrame, place: list[str]) -> DataFrame:
    """The crimes of the last ``MAX_DAYS`` days, for each ``place`` and day of ``arrests``.

    ``place`` names the columns that make up the place; rows without one of them have no such place.  ``crimes``
    also has a ``number``.  ``weeks`` holds, for each week back from the day, the number of ``crimes`` and ``one`` of their
    report numbers.  Days without any crime before them are left out.
    """
    number = crimes.schema["number"].dataType
    rows = crimes.select(*place, "day", "number", F.lit(1).alias("crime")).union(
        arrests.select(*place, "day", F.lit(None).cast(number), F.lit(0))
    )
    days = rows.dropna(subset=[*place, "day"]).groupBy(*place, "day").agg(
        F.sum("crime").alias("crimes"), F.min("number").alias("one"), (F.min("crime") == 0).alias("asked")
    )
    # A place has at most one row a day here, so the windows stay small.
    by_day = Window.partitionBy(*place).orderBy(F.unix_date("day"))

    def week(back: int) -> Column:
        span = by_day.rangeBetween(-min(7 * back + 6, MAX_DAYS), -7 * back)
        crimes = F.coalesce(F.sum("crimes").over(span), F.lit(0))
        return F.struct(crimes.alias("crimes"), F.max("one").over(span).alias("one"))

    weeks = days.select(*place, "day", "asked", F.array(*map(week, range(WEEKS))).alias("weeks"))
    return weeks.where(F.col("asked") & F.exists("weeks", lambda w: w.crimes > 0)).drop("asked")


def nearest_crimes(arrests: DataFrame, crimes: DataFrame) -> DataFrame:
    """``arrests`` that have candidates, with the ``place`` (index in PLACES) of the nearest and their ``weeks``.

    ``arrests`` has the columns of KEY, ``crimes`` also a ``number``; see ``crimes_before`` for the weeks.
    """
    found = arrests
    for i in range(len(PLACES)):
        place = PLACES[:i + 1]
        before = crimes_before(arrests, crimes, [*place]).withColumnRenamed("weeks", f"weeks_{i}").hint("merge")
        # Whatever is near in a district or at an address is also in the area.
        found = found.join(before, [*place, "day"], "left" if i else "inner")
    weeks = [F.col(f"weeks_{i}") for i in range(len(PLACES))]
    nearest = F.when(weeks[2].isNotNull(), 2).when(weeks[1].isNotNull(), 1).otherwise(0)
    return found.select(*arrests.columns, nearest.alias("place"), F.coalesce(*reversed(weeks)).alias("weeks"))


def _look_up(values: tuple[float, ...], index: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), index + 1)


def learn_rates(arrests: DataFrame, crimes: DataFrame) -> Rates:
    """Learn from ``arrests`` whose ``number`` may be that of their crime.

    All rates are smoothed, so weeks and places without an example stay possible.
    """
    checkpoint_root(arrests.sparkSession)
    placed = nearest_crimes(arrests, crimes).select("number", *KEY, "place").checkpoint()
    every = {r["place"]: r["count"] for r in placed.groupBy("place").count().collect()}

    own = crimes.select("number", *[F.col(c).alias(f"c_{c}") for c in KEY]).distinct()
    days = F.datediff("day", "c_day")
    linked = placed.join(own.hint("merge"), "number").where((F.col("area") == F.col("c_area")) & days.between(0, MAX_DAYS))
    same_district = F.coalesce(F.col("district") == F.col("c_district"), F.lit(False))
    same_address = same_district & F.coalesce(F.col("address") == F.col("c_address"), F.lit(False))
    own_place = same_district.cast("int") + same_address.cast("int")
    known = linked.groupBy(
        F.floor(days / 7).cast("int").alias("week"), "place", (own_place == F.col("place")).alias("nearest")
    ).count().collect()

    # Arrests at one place and day have the same candidates.
    asked = placed.select(*KEY).distinct().groupBy("area", "day").count()
    near = asked.join(crimes_before(asked, crimes, ["area"]).hint("merge"), ["area", "day"])
    near = near.select("count", F.posexplode("weeks").alias("week", "found"))
    pairs = {r["week"]: r["pairs"] for r in near.groupBy("week").agg(F.sum(F.col("count") * F.col("found.crimes")).alias("pairs")).collect()}

    weeks = tuple((sum(r["count"] for r in known if r["week"] == week) + 1) / (pairs.get(week, 0) + 1) for week in range(WEEKS))
    places = tuple(
        (sum(r["count"] for r in known if r["nearest"] and r["place"] == place) + 0.5) / (every.get(place, 0) + 1)
        for place in range(len(PLACES))
    )
    return Rates(places, weeks)


def link_arrests(arrests: DataFrame, crimes: DataFrame, rates: Rates) -> DataFrame:
    """The likeliest crime ``linked`` of each arrest that has candidates, with the ``probability`` that it is right.

    All columns of ``arrests`` stay; arrests at one place and day get the same crime.
    """
    weighted = F.transform("weeks", lambda w, week: F.struct(_look_up(rates.weeks, week).alias("weight"), w.one.alias("one"), w.crimes.alias("crimes")))
    total = F.aggregate("weighted", F.lit(0.0), lambda sum_, w: sum_ + w.weight * w.crimes)
    best = F.array_max(F.filter("weighted", lambda w: w.crimes > 0))
    likeliest = nearest_crimes(arrests, crimes).withColumn("weighted", weighted).withColumns({"total": total, "best": best})
    chance = _look_up(rates.places, F.col("place")) * F.col("best.weight") / F.col("total")
    return likeliest.select(*arrests.columns, F.col("best.one").alias("linked"), chance.alias("probability"))
