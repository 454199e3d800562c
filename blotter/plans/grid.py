"""Jobs behind the three heat maps and the hotspot markers.

The maps themselves are drawn elsewhere; these jobs produce their data as
tables: the points of every geocoded crime and arrest, the same points
binned to rounded coordinates, the arrest-to-crime ratio grid and the
cells with the highest and lowest ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numeric import round_half_up
from blotter.operators import cleaning, geo
from blotter.sources.extracts import Extracts

TOP_CELLS = 5


def _crimes(ex: Extracts) -> DataFrame:
    return cleaning.valid_crimes(ex.crimes())


def _arrests(ex: Extracts) -> DataFrame:
    return cleaning.valid_arrests(ex.arrests())


def grid_from(ex: Extracts) -> DataFrame:
    return geo.ratio_grid(_crimes(ex), _arrests(ex))


def crime_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Geocoded valid crimes per area name and coordinates rounded to four decimals."""
    return geo.cell_counts(_crimes(Extracts(spark, folder)), "crimes")


def arrest_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Geocoded valid arrests per area name and coordinates rounded to four decimals."""
    return geo.cell_counts(_arrests(Extracts(spark, folder)), "arrests")


def cell_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Crime and arrest cell counts joined on area and coordinates, one-sided cells kept."""
    ex = Extracts(spark, folder)
    return geo.join_cells(
        geo.cell_counts(_crimes(ex), "crimes"), geo.cell_counts(_arrests(ex), "arrests")
    )


def ratio_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell: crime and arrest counts, smoothed arrest-to-crime ratio and its log."""
    return grid_from(Extracts(spark, folder))


def ratio_heat_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted points of the ratio map: lat, lon and the cell's normalized ratio."""
    return grid_from(Extracts(spark, folder)).select("lat", "lon", "normalized_ratio")


def top_ratio_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The five cells with the highest smoothed ratio over all areas, ranked."""
    return geo.extreme_cells(grid_from(Extracts(spark, folder)), TOP_CELLS, highest=True)


def bottom_ratio_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The five cells with the lowest smoothed ratio over all areas, ranked."""
    return geo.extreme_cells(grid_from(Extracts(spark, folder)), TOP_CELLS, highest=False)


def hotspot_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The high and low hotspot markers of the ratio map, with their labels."""
    return geo.hotspot_labels(grid_from(Extracts(spark, folder)), TOP_CELLS)


def area_top_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-ratio grid cells within each area, for per-area hotspot maps."""
    return geo.top_cells_per_area(grid_from(Extracts(spark, folder)), TOP_CELLS)


def cell_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Valid crimes and arrests per grid cell and month, to show how hotspots move.

    Cells are (area name, round4 lat, round4 lon) as in the ratio grid; the
    month is the first day of the month of the occurrence or arrest time.
    Crime and arrest counts are taken per side first and joined on all four
    keys; a side without rows in a cell and month keeps a NULL count, and
    NULL keys never match.
    """
    ex = Extracts(spark, folder)

    def monthly(rows: DataFrame, stamp, name: str) -> DataFrame:
        counted = geo.geocoded(rows).groupBy(
            F.col("area_name").alias("area"),
            round_half_up(F.col("lat"), geo.CELL_DIGITS).alias("lat"),
            round_half_up(F.col("lon"), geo.CELL_DIGITS).alias("lon"),
            F.trunc(stamp.cast("date"), "month").alias("month"),
        ).agg(F.count(F.lit(1)).alias(name))
        return counted.select(*[F.col(c).alias(f"{name}_{c}") for c in ("area", "lat", "lon", "month")], name)

    crimes = monthly(_crimes(ex), cleaning.occurrence_time(), "crimes")
    arrests = monthly(_arrests(ex), cleaning.arrest_time(), "arrests")
    keys = ("area", "lat", "lon", "month")
    on = None
    for k in keys:
        same = F.col(f"crimes_{k}") == F.col(f"arrests_{k}")
        on = same if on is None else on & same
    joined = crimes.join(arrests, on, "full")
    return joined.select(
        *[F.coalesce(f"crimes_{k}", f"arrests_{k}").alias(k) for k in keys], "crimes", "arrests"
    )


def crime_points(crimes: DataFrame) -> DataFrame:
    """Geocoded crimes as map points: float lat, lon, description, occurrence time."""
    return geo.geocoded(crimes).select(
        F.col("lat").cast("float").alias("lat"),
        F.col("lon").cast("float").alias("lon"),
        "crm_cd_desc",
        cleaning.occurrence_time().alias("DATETIMEOCC"),
    )


def arrest_points(arrests: DataFrame) -> DataFrame:
    """Geocoded arrests as map points: lat, lon, charge group, arrest time."""
    return geo.geocoded(arrests).select(
        "lat", "lon", "charge_group_description", cleaning.arrest_time().alias("ArrestDateTime")
    )


def crime_heat_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Points of every geocoded valid crime, the data of the crime heat map."""
    return crime_points(_crimes(Extracts(spark, folder)))


def arrest_heat_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Points of every geocoded valid arrest, the data of the arrest heat map."""
    return arrest_points(_arrests(Extracts(spark, folder)))


def crime_heat_bins(spark: SparkSession, folder: str) -> DataFrame:
    """The crime heat layer as one weighted point per rounded spot."""
    return geo.heat_bins(_crimes(Extracts(spark, folder)))


def arrest_heat_bins(spark: SparkSession, folder: str) -> DataFrame:
    """The arrest heat layer as one weighted point per rounded spot."""
    return geo.heat_bins(_arrests(Extracts(spark, folder)))


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = (
    "cell_trends",
    "area_top_cells",
    "crime_cell_counts",
    "arrest_cell_counts",
    "cell_outer_join",
    "ratio_grid",
    "ratio_heat_layer",
    "top_ratio_cells",
    "bottom_ratio_cells",
    "hotspot_labels",
    "crime_heat_layer",
    "arrest_heat_layer",
    "crime_heat_bins",
    "arrest_heat_bins",
)
