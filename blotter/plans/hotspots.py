"""Jobs that tell where crime gathers and where it is likely to return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.datetime import date_from_text
from blotter.functions.numeric import round_half_up
from blotter.operators import cleaning
from blotter.operators.components import connected_components
from blotter.operators.geo import CELL_DIGITS
from blotter.sources.extracts import Extracts
from blotter.sources.sinks import checkpoint_root

EARTH_RADIUS = 6_371_000.0  # metres

# A crime counts as a near repeat within this distance and time of an earlier one.
NEAR_METRES, NEAR_DAYS = 200.0, 14
# Edges of the cubes and the time slices in which near repeats are looked for.
# Larger ones compare more crimes, smaller ones copy each crime more often.
CUBE_METRES, SLICE_DAYS = 1000.0, 30


def _located_crimes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid crimes with coordinates; (0, 0) stands for an unknown place."""
    crimes = cleaning.valid_crimes(Extracts(spark, folder).crimes())
    return crimes.where("lat is not null and lon is not null and not (lat = 0 and lon = 0)")


def hotspot_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Getis-Ord Gi* score of each map cell of a hundredth of a degree.

    The score compares the crimes of a cell and its up to eight neighbours with
    what cells hold on average; only cells with crimes count.  It is NULL when
    all cells are neighbours or hold the same number.
    """
    checkpoint_root(spark)
    index = lambda degrees: F.round(F.col(degrees) * 100, 0).cast("long")
    cells = (
        _located_crimes(spark, folder)
        .groupBy(index("lat").alias("i"), index("lon").alias("j"))
        .agg(F.count(F.lit(1)).alias("x"))
        .checkpoint()
    )
    n, mean, deviation = cells.agg(F.count("x"), F.avg("x"), F.stddev_pop("x")).first()
    steps = F.array(*[
        F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di in (-1, 0, 1) for dj in (-1, 0, 1)
    ])
    # Each cell adds itself to all its neighbours; sums at places without crimes go.
    around = (
        cells.select("i", "j", "x", F.inline(steps))
        .groupBy((F.col("i") + F.col("di")).alias("i"), (F.col("j") + F.col("dj")).alias("j"))
        .agg(
            F.count(F.lit(1)).alias("w"),
            F.sum("x").alias("s"),
            F.max(F.when((F.col("di") == 0) & (F.col("dj") == 0), F.col("x"))).alias("crimes"),
        )
        .where("crimes is not null")
    )
    w = F.col("w").cast("double")
    z = F.lit(None).cast("double")
    if deviation:
        spread = F.lit(deviation) * F.sqrt((n * w - w * w) / F.lit(float(max(n - 1, 1))))
        z = F.when(F.col("w") < n, round_half_up((F.col("s") - F.lit(mean) * w) / F.nullif(spread, F.lit(0.0)), 4))
    return around.select(
        (F.col("i") / 100).alias("lat"), (F.col("j") / 100).alias("lon"), "crimes", z.alias("z_score")
    )


# A cell is a hotspot if chance alone gives such a score in one case of twenty, two-sided.
HOT_SCORE = 1.96
# Half of a cell's neighbours; the other half have it as their neighbour.
NEXT_CELLS = ((0, 1), (1, -1), (1, 0), (1, 1))
_COLUMN_BITS = 32


def join_regions(cells: DataFrame) -> DataFrame:
    """Join touching hot ``cells`` (lat, lon, crimes, z_score) into regions.

    Cells touch if they share an edge or a corner.  One row for each region: its first cell
    (lowest lat, then lon), its size, crimes and limits, and its cell with the highest score.
    """
    index = lambda degrees: F.round(F.col(degrees) * 100, 0).cast("long")
    # Numbers in the order of lat, then lon: the smallest one names the region.
    number = lambda i, j: F.shiftleft(i, _COLUMN_BITS) + j + (1 << (_COLUMN_BITS - 1))
    checkpoint_root(cells.sparkSession)
    hot = cells.where(F.col("z_score") >= HOT_SCORE).withColumns({"i": index("lat"), "j": index("lon")})
    hot = hot.withColumn("node", number(F.col("i"), F.col("j"))).checkpoint()
    near = F.array(*[number(F.col("i") + di, F.col("j") + dj) for di, dj in NEXT_CELLS])
    pairs = hot.select(F.col("node").alias("a"), F.explode(near).alias("b")).join(hot.select(F.col("node").alias("b")), "b", "left_semi")
    first = F.coalesce("component", "node")
    peak = F.max(F.struct("z_score", (-F.col("i")).alias("i"), (-F.col("j")).alias("j")))
    regions = hot.join(connected_components(pairs), "node", "left").groupBy(first.alias("first")).agg(
        F.min(F.struct("i", "j")).alias("start"),
        F.count(F.lit(1)).alias("cells"),
        F.sum("crimes").alias("crimes"),
        F.max("i").alias("north"),
        F.max("j").alias("east"),
        peak.alias("peak"),
    )
    return regions.select(
        (F.col("start.i") / 100).alias("first_lat"), (F.col("start.j") / 100).alias("first_lon"), "cells", "crimes",
        (F.col("north") / 100).alias("north"), (F.col("east") / 100).alias("east"),
        (-F.col("peak.i") / 100).alias("peak_lat"), (-F.col("peak.j") / 100).alias("peak_lon"), F.col("peak.z_score").alias("peak_z"),
    )


def hotspot_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring significant hotspots joined into regions, so that patrols get a few areas."""
    return join_regions(hotspot_significance(spark, folder))


def _distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between points in degrees."""
    a1, a2 = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((a2 - a1) / 2), 2) + F.cos(a1) * F.cos(a2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def near_repeat_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per crime code, its reports and those followed by another one nearby within two weeks.

    Reports of one code, place and day are one event, so a busy address isn't
    compared report by report.  Events are looked up in cubes of space and slices of time:
    each goes to every cube and slice that its reach touches, where it needs just
    one other report.
    """
    rows = (
        _located_crimes(spark, folder)
        .select("crm_cd", "dr_no", "lat", "lon", F.unix_date(date_from_text("date_occ")).alias("day"))
        .dropna()
        .distinct()
    )
    place = ["crm_cd", "lat", "lon", "day"]
    checkpoint_root(spark)
    events = rows.groupBy(*place).agg(F.min("dr_no").alias("low"), F.max("dr_no").alias("high")).checkpoint()
    across = EARTH_RADIUS * F.cos(F.radians("lat"))
    axes = {
        "x": across * F.cos(F.radians("lon")),
        "y": across * F.sin(F.radians("lon")),
        "z": EARTH_RADIUS * F.sin(F.radians("lat")),
    }
    cube = lambda metres: F.floor(metres / CUBE_METRES)
    time_slice = lambda day: F.floor(day / SLICE_DAYS)

    # A metre more than the reach allows for rounding; the exact distance decides.
    reach = NEAR_METRES + 1
    single = events.where("low = high")
    for name, metres in axes.items():
        single = single.withColumn(name, F.explode(F.sequence(cube(metres - reach), cube(metres + reach))))
    single = single.withColumn(
        "t", F.explode(F.sequence(time_slice(F.col("day")), time_slice(F.col("day") + NEAR_DAYS)))
    )
    later = events.select(
        *[F.col(c).alias(f"{c}_2") for c in events.columns],
        *[cube(metres).alias(f"{name}_2") for name, metres in axes.items()],
        time_slice(F.col("day")).alias("t_2"),
    )
    same_bucket = [F.col(c) == F.col(f"{c}_2") for c in ("crm_cd", "x", "y", "z", "t")]
    near = (
        (F.col("day_2") - F.col("day")).between(0, NEAR_DAYS)
        & ((F.col("low_2") != F.col("low")) | (F.col("high_2") != F.col("low")))
        & (_distance(F.col("lat"), F.col("lon"), F.col("lat_2"), F.col("lon_2")) <= NEAR_METRES)
    )
    followed = (
        single.join(later, [*same_bucket, near], "left_semi")
        .select(*place)
        .union(events.where("low < high").select(*place))
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    return (
        rows.join(followed, place, "left")
        .groupBy("crm_cd")
        .agg(
            F.count_distinct("dr_no").alias("reports"),
            F.count_distinct(F.when(F.col("hit"), F.col("dr_no"))).alias("followed"),
        )
    )


def concentration(crimes: DataFrame) -> DataFrame:
    """In how few places half of the ``crimes`` (area, year, lat, lon) of an area and year happened.

    Returns area, year, crimes, places (with any crime), places_with_half (the fewest that
    hold at least half of the crimes) and share (of the places that these are).
    """
    # Places with equally many crimes are alike, so an area has few rows however many places it has.
    levels = (
        crimes.groupBy("area", "year", "lat", "lon").agg(F.count(F.lit(1)).alias("each"))
        .groupBy("area", "year", "each").agg(F.count(F.lit(1)).alias("n"))
    )
    whole = Window.partitionBy("area", "year")
    busier = whole.orderBy(F.desc("each")).rowsBetween(Window.unboundedPreceding, -1)
    held = F.col("each") * F.col("n")
    before = lambda c: F.coalesce(F.sum(c).over(busier), F.lit(0))
    levels = levels.withColumns({
        "crimes": F.sum(held).over(whole), "places": F.sum("n").over(whole), "held_before": before(held), "n_before": before(F.col("n"))
    })
    lacking = F.col("crimes") - 2 * F.col("held_before")
    half = F.col("n_before") + F.ceil(lacking / (2 * F.col("each")))
    return levels.where((lacking > 0) & (lacking <= 2 * held)).select(
        "area", "year", "crimes", "places", half.alias("places_with_half"), (half / F.col("places")).alias("share")
    )


def crime_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and year, in how few places half of the crimes happened, to see if patrols of a few places can help."""
    degrees = lambda c: round_half_up(F.col(c), CELL_DIGITS).alias(c)
    crimes = _located_crimes(spark, folder).where("date_occ is not null")
    return concentration(crimes.select(F.col("area_name").alias("area"), F.year(date_from_text("date_occ")).alias("year"), degrees("lat"), degrees("lon")))


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = ("hotspot_significance", "hotspot_regions", "near_repeat_risk", "crime_concentration")
