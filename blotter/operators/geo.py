"""Coordinate grid, heat layers and hotspots.

Coordinates are rounded to four decimals (about 11 m), which puts every
report of one block into one cell.  Crime and arrest cells are counted per
(area name, lat, lon) on each side first and then full-outer-joined, so the
join sees at most one row per cell and side; a spot that lies in two areas
stays two cells.

Rounding always happens in double precision: the published crime table
stores coordinates as float, and a float rounded to four decimals widens to
a double that no longer equals the arrest side's value, which would keep
matching cells apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numeric import percent_label, round_half_up

CELL_DIGITS = 4
RATIO_DIGITS = 3


def geocoded(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows with both coordinates; the (0, 0) placeholder stays."""
    return df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())


def cell_counts(
    df: DataFrame,
    count_name: str,
    area: str = "area_name",
    lat: str = "lat",
    lon: str = "lon",
    digits: int = CELL_DIGITS,
) -> DataFrame:
    """Geocoded rows counted per (area, rounded lat, rounded lon).

    Columns: area, lat, lon, ``count_name``.  The NULL area is one group.
    """
    return (
        geocoded(df, lat, lon)
        .groupBy(
            F.col(area).alias("area"),
            round_half_up(F.col(lat), digits).alias("lat"),
            round_half_up(F.col(lon), digits).alias("lon"),
        )
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def heat_bins(
    df: DataFrame, lat: str = "lat", lon: str = "lon", digits: int = CELL_DIGITS
) -> DataFrame:
    """Geocoded rows counted per rounded (lat, lon) over all areas, as ``weight``."""
    return (
        geocoded(df, lat, lon)
        .groupBy(
            round_half_up(F.col(lat), digits).alias("lat"),
            round_half_up(F.col(lon), digits).alias("lon"),
        )
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def join_cells(crime_cells: DataFrame, arrest_cells: DataFrame) -> DataFrame:
    """Full outer join of crime and arrest cells on area, lat and lon.

    Unmatched cells keep a NULL count for the other side.  A NULL area never
    matches, so such cells never merge.  Columns: area, lat, lon, crimes,
    arrests.
    """
    c = crime_cells.select(
        F.col("area").alias("c_area"), F.col("lat").alias("c_lat"),
        F.col("lon").alias("c_lon"), "crimes",
    )
    a = arrest_cells.select(
        F.col("area").alias("a_area"), F.col("lat").alias("a_lat"),
        F.col("lon").alias("a_lon"), "arrests",
    )
    on = (
        (F.col("c_area") == F.col("a_area"))
        & (F.col("c_lat") == F.col("a_lat"))
        & (F.col("c_lon") == F.col("a_lon"))
    )
    joined = c.join(a, on, "full")
    return joined.select(
        F.coalesce("c_area", "a_area").alias("area"),
        F.coalesce("c_lat", "a_lat").alias("lat"),
        F.coalesce("c_lon", "a_lon").alias("lon"),
        "crimes",
        "arrests",
    )


def with_arrest_ratio(cells: DataFrame) -> DataFrame:
    """Add ``arrest_ratio`` and ``normalized_ratio`` to joined cells.

    ``arrest_ratio = round3((arrests + 1) / (crimes + 1))`` with a missing
    count read as 0; it may exceed 1.  ``normalized_ratio = ln(1 + ratio)``
    is taken from the rounded ratio.
    """
    arrests = F.coalesce(F.col("arrests"), F.lit(0)).cast("double")
    crimes = F.coalesce(F.col("crimes"), F.lit(0)).cast("double")
    ratio = round_half_up((arrests + F.lit(1.0)) / (crimes + F.lit(1.0)), RATIO_DIGITS)
    return cells.withColumn("arrest_ratio", ratio).withColumn(
        "normalized_ratio", F.log1p(F.col("arrest_ratio"))
    )


def ratio_grid(crime_rows: DataFrame, arrest_rows: DataFrame) -> DataFrame:
    """Per cell: area, lat, lon, crimes, arrests, arrest_ratio, normalized_ratio."""
    cells = join_cells(
        cell_counts(crime_rows, "crimes"), cell_counts(arrest_rows, "arrests")
    )
    return with_arrest_ratio(cells)


def _cell_order(highest: bool) -> list:
    ratio = F.col("arrest_ratio")
    return [
        ratio.desc_nulls_last() if highest else ratio.asc_nulls_last(),
        F.col("area").asc_nulls_last(),
        F.col("lat").asc_nulls_last(),
        F.col("lon").asc_nulls_last(),
    ]


def extreme_cells(grid: DataFrame, k: int = 5, highest: bool = True) -> DataFrame:
    """The ``k`` cells with the highest (or lowest) ratio, with their 1-based rank.

    Ties go by area, lat and lon ascending, NULLs last.  ``orderBy`` then
    ``limit`` runs as a distributed top-k: each partition keeps its own k
    best rows and only those reach the final merge, so the ranking window
    below sees at most k rows.
    """
    order = _cell_order(highest)
    top = grid.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "area", "lat", "lon", "crimes", "arrests", "arrest_ratio",
    )


def top_cells_per_area(grid: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-ratio cells within each area (the NULL area is one group).

    Ties go by lat, lon, crimes and arrests ascending, NULLs last.  The filter
    on the row number lets Spark keep only ``k`` rows per area in each task
    before the shuffle (a window group limit), so a busy area never moves
    whole.
    """
    order = Window.partitionBy("area").orderBy(
        F.col("arrest_ratio").desc_nulls_last(),
        F.col("lat").asc_nulls_last(),
        F.col("lon").asc_nulls_last(),
        F.col("crimes").asc_nulls_last(),
        F.col("arrests").asc_nulls_last(),
    )
    ranked = grid.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "area", "rank", "lat", "lon", "crimes", "arrests", "arrest_ratio"
    )


def hotspot_labels(grid: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest- and ``k`` lowest-ratio cells, labelled as on the map.

    ``kind`` is 'high' or 'low'; ``label`` reads 'High Arrest Rate: N%' or
    'Low Arrest Rate: N%' with ``N`` the ratio in whole percent.  A cell can
    be in both lists.
    """
    parts = []
    for kind, highest, prefix in (
        ("high", True, "High Arrest Rate: "),
        ("low", False, "Low Arrest Rate: "),
    ):
        cells = grid.orderBy(*_cell_order(highest)).limit(k)
        parts.append(
            cells.select(
                F.lit(kind).alias("kind"),
                "area", "lat", "lon", "arrest_ratio",
                percent_label(prefix, F.col("arrest_ratio")).alias("label"),
            )
        )
    return parts[0].unionByName(parts[1])
