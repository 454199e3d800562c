"""Keeping the scorecard and the ratio grid up to date without rebuilding them.

Beside both tables, the refresh publishes what they were counted from: crimes and
arrests per area and type, and the rows of the current extracts as far as the tables
depend on them.  A new download is compared with these rows.  The rows that came or
went change the counts by as many, and so do crimes whose report number gained
its first arrest or lost its last one.  Only areas and cells with such
changes are computed again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numeric import round_half_up
from blotter.operators import cleaning, geo, linking, metrics
from blotter.schemas import ARREST_FILES, CRIME_FILES
from blotter.sources.extracts import DOWNLOAD_SUFFIX, Extracts
from blotter.sources.sinks import Release, checkpoint_root, output_root, path_exists

CRIME_COLUMNS = {"dr_no": "number", "area_name": "area", "crm_cd_desc": "type", "vict_age": "age", "lat": "lat", "lon": "lon"}
ARREST_COLUMNS = {"report_id": "number", "area_name": "area", "charge_group_description": "type", "age": "age", "lat": "lat", "lon": "lon"}
CELL = ["area", "lat", "lon"]
#: Published beside the two tables, below the output root.
STATE = "refresh"


def _crimes(extract: DataFrame) -> DataFrame:
    return cleaning.valid_crimes(extract).select(*[F.col(c).alias(name) for c, name in CRIME_COLUMNS.items()])


def _arrests(extract: DataFrame) -> DataFrame:
    return cleaning.valid_arrests(extract).select(*[F.col(c).alias(name) for c, name in ARREST_COLUMNS.items()])


def _settled(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in names])


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that one table has more often than the other; ``times`` is negative for lost rows."""
    both = before.withColumn("times", F.lit(-1)).unionByName(after.withColumn("times", F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum("times").alias("times")).where("times <> 0")


def _counts(rows: DataFrame) -> DataFrame:
    """``rows`` (area, type, age, cleared, times) added up per area and type; types without rows go."""
    return (
        rows.groupBy("area", "type")
        .agg(
            F.sum("times").alias("rows"),
            F.sum(F.col("times") * F.col("age")).alias("ages"),
            F.sum("cleared").alias("cleared"),
        )
    )


def _add(counts: DataFrame, changes: DataFrame) -> DataFrame:
    total = counts.unionByName(changes).groupBy("area", "type")
    return total.agg(*[F.sum(c).alias(c) for c in ("rows", "ages", "cleared")]).where("rows <> 0")


def _scorecard(crimes: DataFrame, arrests: DataFrame) -> DataFrame:
    """The scorecard from the counts per area and type."""

    def stats(counts: DataFrame, total: str, types: str, age: str) -> DataFrame:
        mean = F.sum("ages").cast("double") / F.sum("rows")
        return counts.groupBy(F.col("area").alias("neighborhood")).agg(
            F.sum("rows").alias(total), F.sum("cleared").alias("cleared_crimes"), F.count("type").alias(types), mean.alias(age)
        )

    return metrics.scorecard(
        stats(crimes, "total_crimes", "unique_crime_types", "avg_victim_age"),
        stats(arrests, "total_arrests", "unique_charge_types", "avg_arrestee_age").drop("cleared_crimes"),
    )


def publish_in_full(spark: SparkSession, folder: str) -> None:
    """Publish the scorecard, the ratio grid and what later downloads are compared with."""
    ex = Extracts(spark, folder)
    crimes, arrests = _crimes(ex.crimes()), _arrests(ex.arrests())
    flagged = linking.flag_arrested(crimes, arrests, "number", "number", "hit")
    with Release(spark, output_root(spark)) as release:
        crime_counts = release.stage(
            f"{STATE}/crime_counts", _counts(flagged.withColumns({"times": F.lit(1), "cleared": F.col("hit").cast("int")}))
        )
        arrest_counts = release.stage(
            f"{STATE}/arrest_counts", _counts(arrests.withColumns({"times": F.lit(1), "cleared": F.lit(0)}))
        )
        release.stage(f"{STATE}/crimes", _crimes(ex.read(CRIME_FILES[1])))
        release.stage(f"{STATE}/arrests", _arrests(ex.read(ARREST_FILES[1])))
        release.stage("neighborhood_safety", _scorecard(crime_counts, arrest_counts))
        release.stage("ratio_grid", geo.ratio_grid(cleaning.valid_crimes(ex.crimes()), cleaning.valid_arrests(ex.arrests())))
        release.commit()


def _turned_numbers(changes: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Report numbers that gained their first arrest (``turn`` 1) or lost their last one (-1)."""
    touched = linking.bounded_broadcast(changes.select("number").distinct())
    of = lambda arrests, side: arrests.join(touched, "number", "left_semi").select("number", F.lit(side).alias("side"))
    sides = of(before, -1).union(of(after, 1)).groupBy("number", "side").agg(F.first("side").alias("one"))
    return sides.groupBy("number").agg(F.sum("one").alias("turn")).where("turn <> 0")


def _update_cells(grid: DataFrame, crimes: DataFrame, arrests: DataFrame) -> DataFrame:
    """``grid`` with the cells of changed rows computed anew."""

    def per_cell(rows: DataFrame, name: str) -> DataFrame:
        cell = [F.col("area"), *[round_half_up(F.col(c), geo.CELL_DIGITS).alias(c) for c in ("lat", "lon")]]
        return _settled(geo.geocoded(rows).groupBy(*cell).agg(F.sum("times").alias(name)))

    changes = {"crimes": per_cell(crimes, "crimes"), "arrests": per_cell(arrests, "arrests")}
    cells = linking.bounded_broadcast(
        changes["crimes"].select(*CELL).union(changes["arrests"].select(*CELL)).distinct(), linking.MAX_BROADCAST_ROWS
    )
    touched = grid.join(cells, _same(grid, cells, CELL), "left_semi")
    counts = [
        touched.where(F.col(name).isNotNull()).select(*CELL, name).unionByName(changed)
        .groupBy(*CELL).agg(F.sum(name).alias(name)).where(F.col(name) != 0)
        for name, changed in changes.items()
    ]
    return grid.join(cells, _same(grid, cells, CELL), "left_anti").unionByName(geo.with_arrest_ratio(geo.join_cells(*counts)))


def incremental_refresh(spark: SparkSession, folder: str, suffix: str = DOWNLOAD_SUFFIX) -> DataFrame:
    """Bring the published scorecard and ratio grid up to date with a new download.

    The download's current extracts (``crime_2020_next`` and ``arrest_2020_next``) take
    the place of the ones that the tables reflect; the older extracts stay.  Afterwards both
    tables equal a full rebuild.  They are published in full first if they never
    were.  Returns the scorecard with ``changed``: whether a row is new or other than
    before.  Applying a download again changes nothing.
    """
    root = output_root(spark)
    if not path_exists(spark, f"{root}/{STATE}"):
        publish_in_full(spark, folder)
    stored = {name: spark.read.parquet(f"{root}/{STATE}/{name}") for name in ("crimes", "arrests", "crime_counts", "arrest_counts")}
    card, grid = spark.read.parquet(f"{root}/neighborhood_safety"), spark.read.parquet(f"{root}/ratio_grid")
    ex, new = Extracts(spark, folder), Extracts(spark, folder, suffix)
    older_crimes, older_arrests = _crimes(ex.read(CRIME_FILES[0])), _arrests(ex.read(ARREST_FILES[0]))
    new_crimes, new_arrests = _crimes(new.read(CRIME_FILES[1])), _arrests(new.read(ARREST_FILES[1]))

    crimes = _settled(row_changes(stored["crimes"], new_crimes))
    arrests = _settled(row_changes(stored["arrests"], new_arrests))
    if crimes.isEmpty() and arrests.isEmpty():
        return card.withColumn("changed", F.lit(False))

    now = older_arrests.unionByName(new_arrests)
    turned = linking.bounded_broadcast(_turned_numbers(arrests, older_arrests.unionByName(stored["arrests"]), now))
    # What has come or gone counts with today's flags; what was there before, by how its flag turned.
    concerned = now.join(linking.bounded_broadcast(crimes.select("number").distinct()), "number", "left_semi")
    moved = linking.flag_arrested(crimes, concerned, "number", "number", "hit")
    moved = moved.withColumn("cleared", F.when(F.col("hit"), F.col("times")).otherwise(0)).drop("hit")
    flipped = older_crimes.unionByName(stored["crimes"]).join(turned, "number")
    flipped = flipped.withColumns({"times": F.lit(0), "cleared": F.col("turn")}).drop("turn")
    crime_changes = _settled(_counts(moved.unionByName(flipped)))
    arrest_changes = _settled(_counts(arrests.withColumn("cleared", F.lit(0))))

    # One row for each area.
    areas = F.broadcast(_settled(crime_changes.select("area").union(arrest_changes.select("area")).distinct()))
    with Release(spark, root) as release:
        crime_counts = release.stage(f"{STATE}/crime_counts", _add(stored["crime_counts"], crime_changes))
        arrest_counts = release.stage(f"{STATE}/arrest_counts", _add(stored["arrest_counts"], arrest_changes))
        release.stage(f"{STATE}/crimes", new_crimes)
        release.stage(f"{STATE}/arrests", new_arrests)
        within = lambda counts: counts.join(areas, _same(counts, areas, ["area"]), "left_semi")
        again = _scorecard(within(crime_counts), within(arrest_counts))
        kept = card.join(areas, card["neighborhood"].eqNullSafe(areas["area"]), "left_anti")
        was = card.distinct().select(*[F.col(c).alias(f"was_{c}") for c in card.columns], F.lit(True).alias("was"))
        equal = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"was_{c}")) for c in card.columns])
        marked = again.join(F.broadcast(was), equal, "left").select(*card.columns, F.col("was").isNull().alias("changed"))
        changes = release.stage("neighborhood_safety_changes", kept.withColumn("changed", F.lit(False)).unionByName(marked))
        release.stage("neighborhood_safety", changes.drop("changed"))
        release.stage("ratio_grid", _update_cells(grid, crimes, arrests))
        path = release.commit()["neighborhood_safety_changes"]
    return spark.read.parquet(path)


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = ("incremental_refresh",)
