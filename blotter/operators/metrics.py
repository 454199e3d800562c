"""Per-area metrics and the neighbourhood scorecard.

Crimes and arrests are aggregated per area name separately and only then
joined, so the join sees one row per area on each side.  Counts, sums and
means aggregate partially on the map side; the distinct counts group first
by (area, value), which also combines map-side.  A busy area therefore
costs no more shuffle than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.numeric import round_half_up
from blotter.operators.ranking import with_rank

# Weights and scale of the safety score.
ARREST_WEIGHT = 0.4
CLEARED_WEIGHT = 0.6
SCORE_SCALE = 1000.0


def crime_area_stats(
    flagged_crimes: DataFrame,
    area: str = "area_name",
    description: str = "crm_cd_desc",
    age: str = "vict_age",
    flag: str = "wasArrested",
) -> DataFrame:
    """Per area name (NULL is one group): crimes, cleared crimes, crime types, mean age.

    Columns: neighborhood, total_crimes, cleared_crimes, unique_crime_types
    (distinct non-NULL descriptions), avg_victim_age (zeros included).
    """
    return flagged_crimes.groupBy(F.col(area).alias("neighborhood")).agg(
        F.count(F.lit(1)).alias("total_crimes"),
        F.count_if(F.col(flag)).alias("cleared_crimes"),
        F.count_distinct(F.col(description)).alias("unique_crime_types"),
        F.avg(F.col(age).cast("double")).alias("avg_victim_age"),
    )


def arrest_area_stats(
    arrests: DataFrame,
    area: str = "area_name",
    charge_group: str = "charge_group_description",
    age: str = "age",
) -> DataFrame:
    """Per area name (NULL is one group): arrests, charge groups, mean age."""
    return arrests.groupBy(F.col(area).alias("neighborhood")).agg(
        F.count(F.lit(1)).alias("total_arrests"),
        F.count_distinct(F.col(charge_group)).alias("unique_charge_types"),
        F.avg(F.col(age).cast("double")).alias("avg_arrestee_age"),
    )


def join_area_stats(crime_stats: DataFrame, arrest_stats: DataFrame) -> DataFrame:
    """Full outer join of per-area tables on the area name.

    Areas seen on one side only keep NULLs for the other side.  NULL names
    never match, so each side's NULL group stays a row of its own.
    """
    c = crime_stats.withColumnRenamed("neighborhood", "__c_area")
    a = arrest_stats.withColumnRenamed("neighborhood", "__a_area")
    joined = c.join(a, F.col("__c_area") == F.col("__a_area"), "full")
    rest = [x for x in joined.columns if x not in ("__c_area", "__a_area")]
    return joined.select(
        F.coalesce("__c_area", "__a_area").alias("neighborhood"), *rest
    )


def clearance_rate(cleared: Column, total: Column) -> Column:
    """Cleared share in percent with two decimals; NULL without crimes."""
    return round_half_up(cleared.cast("double") * F.lit(100.0) / F.nullif(total, F.lit(0)), 2)


def safety_score(
    arrests: Column,
    cleared: Column,
    total: Column,
    arrest_weight: float = ARREST_WEIGHT,
    cleared_weight: float = CLEARED_WEIGHT,
    scale: float = SCORE_SCALE,
) -> Column:
    """The scorecard's safety score, with the published formula's precedence.

    ``round2(A * 0.4 + C * 0.6 / T) / 1000``: only the cleared term is
    divided by the crime count ``T``, so the score mostly tracks the arrest
    count.  Missing arrest or cleared counts read as 0.  The score is NULL
    when ``T`` is NULL or exactly 1, and rounding happens before scaling.
    """
    a = F.coalesce(arrests, F.lit(0)).cast("double")
    c = F.coalesce(cleared, F.lit(0)).cast("double")
    t = F.nullif(total, F.lit(1)).cast("double")
    raw = a * F.lit(arrest_weight) + c * F.lit(cleared_weight) / t
    return round_half_up(raw, 2) / F.lit(scale)


def scorecard(crime_stats: DataFrame, arrest_stats: DataFrame) -> DataFrame:
    """The per-area scorecard from per-area crime and arrest statistics."""
    joined = join_area_stats(crime_stats, arrest_stats)
    return joined.select(
        "neighborhood",
        "total_crimes",
        "total_arrests",
        clearance_rate(F.col("cleared_crimes"), F.col("total_crimes")).alias("clearance_rate"),
        safety_score(
            F.col("total_arrests"), F.col("cleared_crimes"), F.col("total_crimes")
        ).alias("safety_score"),
        "unique_crime_types",
        "unique_charge_types",
        "avg_victim_age",
        "avg_arrestee_age",
    )


def rank_by_safety(card: DataFrame) -> DataFrame:
    """Scorecard rows ranked by safety score, highest first.

    Ties go by area name ascending with the NULL name last, then by the
    remaining columns, so the order is total.
    """
    order = [
        F.col("safety_score").desc_nulls_last(),
        F.col("neighborhood").asc_nulls_last(),
        F.col("total_crimes").asc_nulls_last(),
        F.col("total_arrests").asc_nulls_last(),
    ]
    return with_rank(card, order).select("rank", "neighborhood", "safety_score")
