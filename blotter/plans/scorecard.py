"""Jobs around the per-area scorecard.

Each job takes a ``SparkSession`` and the folder holding the four raw
extracts and returns its result as a ``DataFrame``.  Crimes and arrests are
always the rows of both files of their kind, combined by position, keeping
repeated rows; "valid" means the age and sex filter of
``blotter.operators.cleaning``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.datetime import date_from_text
from blotter.operators import cleaning, linking, metrics
from blotter.sources.extracts import Extracts
from blotter.sources.sinks import output_root, replace_table


def flagged_crimes(ex: Extracts) -> DataFrame:
    """Valid crimes with ``wasArrested``: some valid arrest carries their number."""
    crimes = cleaning.valid_crimes(ex.crimes())
    arrests = cleaning.valid_arrests(ex.arrests()).select("report_id")
    return linking.flag_arrested(crimes, arrests)


def scorecard_from(ex: Extracts) -> DataFrame:
    crime_stats = metrics.crime_area_stats(flagged_crimes(ex))
    arrest_stats = metrics.arrest_area_stats(cleaning.valid_arrests(ex.arrests()))
    return metrics.scorecard(crime_stats, arrest_stats)


def neighborhood_safety(spark: SparkSession, folder: str) -> DataFrame:
    """The per-area scorecard, published as the ``neighborhood_safety`` table.

    Per area name: crimes, arrests, clearance rate, safety score, distinct
    crime and charge types and mean ages.  Areas seen on one side only are
    kept; NULL names never match.  The table is replaced, then returned.
    """
    card = scorecard_from(Extracts(spark, folder))
    return replace_table(spark, card, output_root(spark), "neighborhood_safety")


def crime_area_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per crime area name: valid crimes, cleared crimes, crime types, mean victim age."""
    return metrics.crime_area_stats(flagged_crimes(Extracts(spark, folder)))


def arrest_area_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrest area name: valid arrests, charge groups, mean arrestee age."""
    ex = Extracts(spark, folder)
    return metrics.arrest_area_stats(cleaning.valid_arrests(ex.arrests()))


def area_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per-area crime and arrest counts joined on area name, one-sided areas kept."""
    ex = Extracts(spark, folder)
    crime_stats = metrics.crime_area_stats(flagged_crimes(ex)).select(
        "neighborhood", "total_crimes", "cleared_crimes"
    )
    arrest_stats = metrics.arrest_area_stats(cleaning.valid_arrests(ex.arrests())).select(
        "neighborhood", "total_arrests"
    )
    return metrics.join_area_stats(crime_stats, arrest_stats)


def clearance_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per area name: valid crimes, cleared crimes and the cleared share in percent."""
    stats = metrics.crime_area_stats(flagged_crimes(Extracts(spark, folder)))
    return stats.select(
        "neighborhood",
        "total_crimes",
        "cleared_crimes",
        metrics.clearance_rate(F.col("cleared_crimes"), F.col("total_crimes")).alias(
            "clearance_rate"
        ),
    )


def safety_score(spark: SparkSession, folder: str) -> DataFrame:
    """Per joined area: crime and arrest counts and the scorecard's safety score."""
    return scorecard_from(Extracts(spark, folder)).select(
        "neighborhood", "total_crimes", "total_arrests", "safety_score"
    )


def safety_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard areas ranked by safety score, highest first, ties by name."""
    return metrics.rank_by_safety(scorecard_from(Extracts(spark, folder)))


def valid_crimes(spark: SparkSession, folder: str) -> DataFrame:
    """Crime rows passing the victim filter: dr_no, area_name, vict_age, vict_sex."""
    ex = Extracts(spark, folder)
    return cleaning.valid_crimes(ex.crimes()).select("dr_no", "area_name", "vict_age", "vict_sex")


def valid_arrests(spark: SparkSession, folder: str) -> DataFrame:
    """Arrest rows passing the arrestee filter: report_id, area_name, age, sex_code."""
    ex = Extracts(spark, folder)
    return cleaning.valid_arrests(ex.arrests()).select("report_id", "area_name", "age", "sex_code")


def rejected_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Input, kept and rejected rows of the person filter, for crimes and arrests.

    Counted on the unfiltered input, so rows dropped for a NULL age or sex
    count as rejected.
    """
    ex = Extracts(spark, folder)

    def counts(kind: str, df: DataFrame, predicate) -> DataFrame:
        kept = cleaning.is_kept(predicate)
        return df.agg(
            F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(kept).alias("kept_rows"),
            F.count_if(~kept).alias("rejected_rows"),
        )

    return counts("crime", ex.crimes(), cleaning.valid_victim()).unionByName(
        counts("arrest", ex.arrests(), cleaning.valid_arrestee())
    )


def geocoded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows, those with both coordinates, and those at (0, 0), per kind."""
    ex = Extracts(spark, folder)

    def counts(kind: str, df: DataFrame) -> DataFrame:
        located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
        return df.agg(
            F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("valid_rows"),
            F.count_if(located).alias("geocoded_rows"),
            F.count_if(located & (F.col("lat") == 0) & (F.col("lon") == 0)).alias("zero_points"),
        )

    return counts("crime", cleaning.valid_crimes(ex.crimes())).unionByName(
        counts("arrest", cleaning.valid_arrests(ex.arrests()))
    )


def arrest_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrest file: valid arrests, those matching a valid crime, and those in another area.

    An arrest matches when its report number is the number of a valid crime
    in either crime file; it is in another area when none of those crimes
    has the arrest's area name (NULL names never equal).  Both lookups are
    joins against distinct keys, so repeated crime rows never multiply
    arrests and no key's rows are gathered in one place.
    """
    ex = Extracts(spark, folder)
    crimes = cleaning.valid_crimes(ex.crimes())
    numbers = crimes.select(F.col("dr_no").alias("__key")).distinct()
    numbers = linking.bounded_broadcast(numbers.withColumn("__matched", F.lit(True)))
    placed = linking.bounded_broadcast(
        crimes.where(F.col("area_name").isNotNull())
        .select(F.col("dr_no").alias("__pkey"), F.col("area_name").alias("__parea"))
        .distinct()
        .withColumn("__same", F.lit(True)),
        linking.MAX_BROADCAST_ROWS,
    )
    parts = []
    for name, df in ex.each_arrest_file():
        arrests = cleaning.valid_arrests(df).select("report_id", "area_name")
        joined = arrests.join(numbers, F.col("report_id") == F.col("__key"), "left").join(
            placed,
            (F.col("report_id") == F.col("__pkey")) & (F.col("area_name") == F.col("__parea")),
            "left",
        )
        matched = F.col("__matched").isNotNull()
        parts.append(
            joined.agg(
                F.lit(name).alias("file"),
                F.count(F.lit(1)).alias("valid_arrests"),
                F.count_if(matched).alias("matched_arrests"),
                F.count_if(matched & F.col("__same").isNull()).alias("other_area"),
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.withColumn(
        "match_share",
        F.col("matched_arrests").cast("double") / F.nullif(F.col("valid_arrests"), F.lit(0)),
    )


def monthly_crime_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and cleared crimes per area name and month of occurrence."""
    crimes = flagged_crimes(Extracts(spark, folder))
    month = F.trunc(cleaning.occurrence_time().cast("date"), "month")
    return crimes.groupBy(
        F.col("area_name").alias("area"), month.alias("month")
    ).agg(
        F.count(F.lit(1)).alias("crimes"),
        F.count_if(F.col("wasArrested")).alias("cleared"),
    )


def monthly_arrest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid arrests, and those matching a valid crime, per area name and month of arrest.

    The month is the first day of the month of ``ArrestDateTime``; an arrest
    matches when its report ID is the number of a valid crime in either
    crime file.  NULL names and months form their own groups.
    """
    ex = Extracts(spark, folder)
    numbers = cleaning.valid_crimes(ex.crimes()).select(F.col("dr_no").alias("__key")).distinct()
    numbers = linking.bounded_broadcast(numbers.withColumn("__matched", F.lit(True)))
    arrests = cleaning.valid_arrests(ex.arrests()).select(
        "report_id", "area_name", cleaning.arrest_time().alias("__at")
    )
    joined = arrests.join(numbers, F.col("report_id") == F.col("__key"), "left")
    month = F.trunc(F.col("__at").cast("date"), "month")
    return joined.groupBy(F.col("area_name").alias("area"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("arrests"),
        F.count_if(F.col("__matched").isNotNull()).alias("matched"),
    )


def area_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per area name and month: valid crimes, cleared crimes, valid arrests and clearance rate.

    Crimes count in the month they occurred, arrests in the month of arrest.
    Both sides are counted first and then full-outer-joined on area and
    month; NULL keys never match, and a side without rows keeps NULL counts.
    """
    ex = Extracts(spark, folder)
    crimes = flagged_crimes(ex).groupBy(
        F.col("area_name").alias("c_area"),
        F.trunc(cleaning.occurrence_time().cast("date"), "month").alias("c_month"),
    ).agg(
        F.count(F.lit(1)).alias("crimes"),
        F.count_if(F.col("wasArrested")).alias("cleared"),
    )
    arrests = cleaning.valid_arrests(ex.arrests()).groupBy(
        F.col("area_name").alias("a_area"),
        F.trunc(cleaning.arrest_time().cast("date"), "month").alias("a_month"),
    ).agg(F.count(F.lit(1)).alias("arrests"))
    joined = crimes.join(
        arrests,
        (F.col("c_area") == F.col("a_area")) & (F.col("c_month") == F.col("a_month")),
        "full",
    )
    return joined.select(
        F.coalesce("c_area", "a_area").alias("area"),
        F.coalesce("c_month", "a_month").alias("month"),
        "crimes",
        "cleared",
        "arrests",
        metrics.clearance_rate(F.col("cleared"), F.col("crimes")).alias("clearance_rate"),
    )


def charge_group_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Valid arrests per area name and charge group, with the group's share of the area.

    ``share`` is the group's arrests divided by all valid arrests of the area
    (NULL groups and names are groups of their own).  The share is taken over
    the counted groups, one row per charge group, so no area's arrests are
    gathered in one place.
    """
    arrests = cleaning.valid_arrests(Extracts(spark, folder).arrests())
    groups = arrests.groupBy(
        F.col("area_name").alias("area"), "charge_group_description"
    ).agg(F.count(F.lit(1)).alias("arrests"))
    area_total = F.sum("arrests").over(Window.partitionBy("area"))
    return groups.withColumn("share", F.col("arrests").cast("double") / area_total)


def hours_between(start, end):
    """``end - start`` in hours for wall-clock timestamps, independent of any time zone."""

    def seconds_of_day(t):
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

    days = F.datediff(F.to_date(end), F.to_date(start))
    seconds = days.cast("long") * 86400 + seconds_of_day(end) - seconds_of_day(start)
    return seconds.cast("double") / F.lit(3600.0)


def crime_arrest_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid (crime, arrest) pair sharing a report number, with the lag in hours."""
    ex = Extracts(spark, folder)
    crimes = cleaning.valid_crimes(ex.crimes()).select(
        "dr_no",
        F.col("area_name").alias("crime_area"),
        cleaning.occurrence_time().alias("DATETIMEOCC"),
    )
    arrests = cleaning.valid_arrests(ex.arrests()).select(
        "report_id",
        F.col("area_name").alias("arrest_area"),
        cleaning.arrest_time().alias("ArrestDateTime"),
    )
    pairs = linking.matched_pairs(
        crimes, linking.bounded_broadcast(arrests, linking.MAX_BROADCAST_ROWS)
    )
    lag = hours_between(F.col("DATETIMEOCC"), F.col("ArrestDateTime"))
    return pairs.select(
        "dr_no",
        "DATETIMEOCC",
        "ArrestDateTime",
        lag.alias("lag_hours"),
        (F.col("crime_area") == F.col("arrest_area")).alias("same_area"),
    )


def reporting_delay_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per area name: reports, mean and longest delay in days, and early reports."""
    crimes = Extracts(spark, folder).crimes()
    dated = crimes.where(F.col("date_occ").isNotNull() & F.col("date_rptd").isNotNull())
    delay = F.datediff(date_from_text("date_rptd"), date_from_text("date_occ"))
    return (
        dated.select(F.col("area_name").alias("area"), delay.alias("delay"))
        .groupBy("area")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.avg(F.col("delay").cast("double")).alias("avg_delay_days"),
            F.max("delay").alias("max_delay_days"),
            F.count_if(F.col("delay") < 0).alias("early_reports"),
        )
    )


def victim_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid crimes per area, victim sex and age band, for the scorecard's detail view.

    ``age_from`` is the band's lowest age: 0 for age 0 alone, which stands for
    an unknown age, 1 for ages 1 to 9, then one band for every ten years.
    """
    age = F.col("vict_age")
    band = F.when(age.between(1, 9), 1).otherwise(F.floor(age / 10) * 10).cast("int")
    return (
        cleaning.valid_crimes(Extracts(spark, folder).crimes())
        .groupBy(F.col("area_name").alias("area"), "vict_sex", band.alias("age_from"))
        .agg(F.count(F.lit(1)).alias("crimes"))
    )


# Case statuses that say someone was arrested: an adult, a juvenile.
ARREST_STATUSES = ("AA", "JA")


def clearance_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, how far the two signs of an arrest agree, to check the clearance rate.

    A valid crime is ``matched`` when a valid arrest carries its report number,
    and has an ``arrest_status`` when its case status says so.
    """
    status = F.coalesce(F.col("status").isin(*ARREST_STATUSES), F.lit(False))
    return (
        flagged_crimes(Extracts(spark, folder))
        .groupBy(F.col("area_name").alias("area"))
        .agg(
            F.count(F.lit(1)).alias("crimes"),
            F.count_if("wasArrested").alias("matched"),
            F.count_if(status).alias("arrest_status"),
            F.count_if(F.col("wasArrested") & status).alias("both"),
        )
    )


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = (
    "charge_group_mix",
    "area_trends",
    "monthly_arrest_counts",
    "neighborhood_safety",
    "crime_area_stats",
    "arrest_area_stats",
    "area_outer_join",
    "clearance_rate",
    "safety_score",
    "safety_ranking",
    "valid_crimes",
    "valid_arrests",
    "rejected_counts",
    "geocoded_rows",
    "arrest_match_rate",
    "monthly_crime_counts",
    "crime_arrest_pairs",
    "reporting_delay_by_area",
    "victim_profile",
    "clearance_agreement",
)
