"""The crime heat map as tiles of smoothed densities, at the zoom levels of web maps.

At zoom z the world is a square of 256 * 2^z pixels in Mercator projection.  The map is
divided into squares of some pixels, whose density is the sum of a smooth bump around each
crime.  A crime reaches the squares around it, whatever tile they are in, so
no tile edges show.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import cleaning, geo
from blotter.sources.extracts import Extracts

ZOOMS = (9, 10, 11, 12, 13)
TILE_PIXELS, SQUARE_PIXELS = 256, 8
#: How far a crime reaches, in pixels.
REACH = 15.0
LEAST_DENSITY = 0.01
#: The projection stretches to infinity at the poles.
MAX_LAT, MAX_LON = 85.0, 180.0


def smooth_tiles(points: DataFrame) -> DataFrame:
    """Densities of ``points`` (lat, lon): one row for each zoom level and square that isn't nearly empty.

    Points at one spot are counted first, so a busy block costs no more than a quiet one.
    """
    on_map = F.col("lat").between(-MAX_LAT, MAX_LAT) & F.col("lon").between(-MAX_LON, MAX_LON)
    spots = points.where(on_map).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("weight"))
    angle = F.radians("lat")
    across = (F.col("lon") + 180) / 360
    down = (1 - F.ln(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2
    placed = spots.select("weight", across.alias("across"), down.alias("down"), F.explode(F.array(*map(F.lit, ZOOMS))).alias("zoom"))
    tiles = F.pow(F.lit(2.0), F.col("zoom"))
    world = TILE_PIXELS * tiles
    placed = placed.select("zoom", "weight", (F.col("across") * world).alias("x"), (F.col("down") * world).alias("y"))

    steps = math.ceil((REACH - SQUARE_PIXELS / 2) / SQUARE_PIXELS)
    around = F.sequence(F.lit(-steps), F.lit(steps))
    square = lambda pixel, step: (F.floor(F.col(pixel) / SQUARE_PIXELS) + F.col(step)).cast("int")
    near = placed.withColumn("right", F.explode(around)).withColumn("below", F.explode(around))
    near = near.withColumns({"i": square("x", "right"), "j": square("y", "below")})
    apart = lambda pixel, at: F.col(pixel) - (F.col(at) * SQUARE_PIXELS + SQUARE_PIXELS / 2)
    share = (F.pow(apart("x", "i"), F.lit(2.0)) + F.pow(apart("y", "j"), F.lit(2.0))) / REACH**2
    per_tile = TILE_PIXELS // SQUARE_PIXELS
    inside = lambda at: (F.col(at) >= 0) & (F.col(at) < per_tile * tiles)
    density = F.sum(F.col("weight") * F.pow(1 - F.col("share"), F.lit(2.0)))
    squares = (
        near.withColumn("share", share).where((F.col("share") < 1) & inside("i") & inside("j"))
        .groupBy("zoom", "i", "j").agg(density.alias("density")).where(F.col("density") >= LEAST_DENSITY)
    )
    tile = lambda at: F.floor(F.col(at) / per_tile).cast("int")
    return squares.select(
        "zoom", tile("i").alias("tile_x"), tile("j").alias("tile_y"),
        (F.col("i") % per_tile).alias("col"), (F.col("j") % per_tile).alias("row"), "density",
    )


def heat_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """The crime heat map as smoothed densities per tile, so that a browser needn't load every crime."""
    return smooth_tiles(geo.geocoded(cleaning.valid_crimes(Extracts(spark, folder).crimes())))


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = ("heat_tiles",)
