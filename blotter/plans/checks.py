"""Data-quality jobs over the raw extracts.

Profiles (nulls, placeholders, ranges, code values, date and clock layouts,
repeats) run on every row of each file, unfiltered, and report one row per
measured item.  The two checker reports apply the incident and arrest rule
sets of ``blotter.operators.quality``; they write the report and then fail
once, naming every failed error rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.datetime import clock_time_class, date_from_text, date_layout
from blotter.operators import cleaning, linking
from blotter.operators.duplicates import distinct_rows_by_table
from blotter.operators.quality import (
    ARREST_RULES,
    CRIME_RULES,
    enforce,
    key_measures,
    measured_rows,
    quality_report,
)
from blotter.schemas import ARREST_FILES, CRIME_FILES
from blotter.sources.extracts import Extracts
from blotter.sources.sinks import output_root, replace_table

KEYS = {"crime": "dr_no", "arrest": "report_id"}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _files(ex: Extracts) -> list[tuple[str, str, DataFrame]]:
    """(file name, kind, table) for the four extracts."""
    out = [(n, "crime", df) for n, df in ex.each_crime_file()]
    return out + [(n, "arrest", df) for n, df in ex.each_arrest_file()]


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: non-NULL keys, distinct keys, their difference, NULL keys, passed."""
    parts = [
        key_measures(df, KEYS[kind]).select(F.lit(name).alias("file"), "*")
        for name, kind, df in _files(Extracts(spark, folder))
    ]
    return _union(parts).withColumn("passed", F.col("surplus") == 0)


def crime_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report numbers on more than one valid crime row (or NULL): dr_no, rows."""
    crimes = cleaning.valid_crimes(Extracts(spark, folder).crimes())
    return cleaning.key_violations(crimes.select("dr_no"), "dr_no")


def arrest_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report IDs on more than one valid arrest row (or NULL): report_id, rows."""
    arrests = cleaning.valid_arrests(Extracts(spark, folder).arrests())
    return cleaning.key_violations(arrests.select("report_id"), "report_id")


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and column: rows, NULLs and filled values.  Empty text is a value."""
    parts = []
    for name, _, df in _files(Extracts(spark, folder)):
        rows = [
            {
                "file": F.lit(name),
                "column_name": F.lit(c),
                "rows": F.count(F.lit(1)),
                "nulls": F.count_if(cleaning.quoted(c).isNull()),
            }
            for c in df.columns
        ]
        parts.append(measured_rows(df, rows))
    return _union(parts).withColumn("populated", F.col("rows") - F.col("nulls"))


def _age_column(kind: str) -> str:
    return "vict_age" if kind == "crime" else "age"


def age_zero_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: ages equal to the placeholder 0, NULL ages, rows."""
    parts = []
    for name, kind, df in _files(Extracts(spark, folder)):
        age = F.col(_age_column(kind))
        parts.append(
            df.agg(
                F.lit(name).alias("file"),
                F.count_if(age == 0).alias("zero_ages"),
                F.count_if(age.isNull()).alias("null_ages"),
                F.count(F.lit(1)).alias("rows"),
            )
        )
    return _union(parts)


# Inclusive ranges the checkers use: secondary crime codes and ages.
CRIME_RANGES = [("crm_cd_1", 100, 9999), ("crm_cd_2", 100, 9999),
                ("crm_cd_3", 100, 9999), ("crm_cd_4", 100, 9999),
                ("vict_age", 0, 120)]
ARREST_RANGES = [("age", 0, 120)]

# The city's bounding box.
LAT_BOUNDS = (30, 40)
LON_BOUNDS = (-120, -110)


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and column: the range and the non-NULL values outside it."""
    parts = []
    for name, kind, df in _files(Extracts(spark, folder)):
        ranges = CRIME_RANGES if kind == "crime" else ARREST_RANGES
        rows = [
            {
                "file": F.lit(name),
                "column_name": F.lit(c),
                "lo": F.lit(lo).cast("int"),
                "hi": F.lit(hi).cast("int"),
                "violations": F.count_if(~F.col(c).between(lo, hi)),
            }
            for c, lo, hi in ranges
        ]
        parts.append(measured_rows(df, rows))
    return _union(parts)


def coordinate_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and axis: coordinates NULL or outside the city's box, and the NULLs."""
    parts = []
    for name, _, df in _files(Extracts(spark, folder)):
        rows = []
        for axis, (lo, hi) in (("lat", LAT_BOUNDS), ("lon", LON_BOUNDS)):
            c = F.col(axis)
            rows.append(
                {
                    "file": F.lit(name),
                    "axis": F.lit(axis),
                    "violations": F.count_if(~F.coalesce(c.between(lo, hi), F.lit(False))),
                    "nulls": F.count_if(c.isNull()),
                }
            )
        parts.append(measured_rows(df, rows))
    return _union(parts)


def part_1_2_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per crime file: part_1_2 values other than 1 and 2, NULLs, passed."""
    parts = []
    for name, df in Extracts(spark, folder).each_crime_file():
        part = F.col("part_1_2")
        parts.append(
            df.agg(
                F.lit(name).alias("file"),
                F.count_if(~part.isin(1, 2)).alias("violations"),
                F.count_if(part.isNull()).alias("nulls"),
            )
        )
    return _union(parts).withColumn("passed", F.col("violations") == 0)


CODE_COLUMNS = {"crime": ["vict_sex"], "arrest": ["sex_code", "arrest_type_code"]}


def distinct_code_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and code column: each stored value (NULL included) and its rows."""
    parts = []
    for name, kind, df in _files(Extracts(spark, folder)):
        pairs = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in CODE_COLUMNS[kind]
            ]
        )
        parts.append(
            df.select(F.inline(pairs))
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("file"), "column_name", "value", "rows")
        )
    return _union(parts)


#: Jobs whose report decides whether a run may go on.
GATED = ("crime_quality_report", "arrest_quality_report", "quality_report_all_extracts")


def _publish(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    return replace_table(spark, report, f"{output_root(spark)}/quality", name)


def run_gated(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Run one of the ``GATED`` jobs, then fail once if its written report has failed error rules."""
    report = {
        "crime_quality_report": crime_quality_report,
        "arrest_quality_report": arrest_quality_report,
        "quality_report_all_extracts": quality_report_all_extracts,
    }[name](spark, folder)
    enforce(report, where=f"{output_root(spark)}/quality/{name}")
    return report


def crime_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The incident checker's 22 rules on the older crime extract.

    The report is written and returned whole; ``run_gated`` then fails the run
    if any error rule failed, naming each of them.
    """
    report = quality_report(Extracts(spark, folder).read(CRIME_FILES[0]), CRIME_RULES)
    return _publish(spark, report, "crime_quality_report")


def arrest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The arrest checker's 16 rules on the older arrest extract, written and returned."""
    report = quality_report(Extracts(spark, folder).read(ARREST_FILES[0]), ARREST_RULES)
    return _publish(spark, report, "arrest_quality_report")


def quality_report_all_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Both checkers' rules on every extract (76 rows), written and returned."""
    parts = []
    for name, kind, df in _files(Extracts(spark, folder)):
        rules = CRIME_RULES if kind == "crime" else ARREST_RULES
        parts.append(quality_report(df, rules).select(F.lit(name).alias("file"), "*"))
    return _publish(spark, _union(parts), "quality_report_all_extracts")


def header_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Position by position, the headers of the older and newer extract of each kind.

    Works on the files' schemas only; ``same_after_normalizing`` compares the
    names with every space deleted, ``exact`` as stored.
    """
    ex = Extracts(spark, folder)
    rows = []
    for kind, (older, newer) in (("crime", CRIME_FILES), ("arrest", ARREST_FILES)):
        a, b = ex.read(older).columns, ex.read(newer).columns
        for i in range(max(len(a), len(b))):
            x = a[i] if i < len(a) else None
            y = b[i] if i < len(b) else None
            same = x is not None and y is not None and (
                cleaning.delete_spaces(x) == cleaning.delete_spaces(y)
            )
            rows.append((kind, i + 1, x, y, same, x is not None and x == y))
    return spark.createDataFrame(
        rows,
        "kind string, position int, older_header string, newer_header string, "
        "same_after_normalizing boolean, exact boolean",
    )


DATE_COLUMNS = {"crime": ["date_rptd", "date_occ"], "arrest": ["arrest_date", "booking_date"]}
TIME_COLUMNS = {"crime": ["time_occ"], "arrest": ["arrest_time", "booking_time"]}


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, date column and layout: rows and the earliest and latest date read."""
    parts = []
    for name, kind, df in _files(Extracts(spark, folder)):
        items = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    date_layout(c).alias("layout"),
                    date_from_text(c, strict=False).alias("day"),
                )
                for c in DATE_COLUMNS[kind]
            ]
        )
        parts.append(
            df.select(F.inline(items))
            .groupBy("column_name", "layout")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.min("day").alias("min_date"),
                F.max("day").alias("max_date"),
            )
            .select(F.lit(name).alias("file"), "*")
        )
    return _union(parts)


def time_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, clock column and class (padded, unpadded, midnight, invalid, null): rows."""
    parts = []
    for name, kind, df in _files(Extracts(spark, folder)):
        items = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), clock_time_class(c).alias("class"))
                for c in TIME_COLUMNS[kind]
            ]
        )
        parts.append(
            df.select(F.inline(items))
            .groupBy("column_name", "class")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("file"), "*")
        )
    return _union(parts)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: rows, distinct rows, repeated rows and key values on several rows.

    Distinct rows are counted exactly by
    ``operators.duplicates.distinct_rows_by_table``, which shuffles row
    hashes rather than whole rows; repeated keys come from a count per key.
    """
    files = _files(Extracts(spark, folder))
    counted = distinct_rows_by_table({name: df for name, _, df in files}).select(
        F.col("table").alias("file"), "rows", "distinct_rows",
        F.lit(0).cast("long").alias("repeated_keys"),
    )
    parts = [counted]
    for name, kind, df in files:
        parts.append(
            df.groupBy(KEYS[kind])
            .agg(F.count(F.lit(1)).alias("__k"))
            .agg(
                F.lit(name).alias("file"),
                F.lit(0).cast("long").alias("rows"),
                F.lit(0).cast("long").alias("distinct_rows"),
                F.count_if(F.col("__k") > 1).alias("repeated_keys"),
            )
        )
    totals = _union(parts).groupBy("file").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("distinct_rows").cast("long").alias("distinct_rows"),
        F.sum("repeated_keys").cast("long").alias("repeated_keys"),
    )
    return totals.select(
        "file", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "repeated_keys",
    )


def shared_numbers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each ``dr_no`` that is on rows of both tables.

    One aggregation finds them.  A join of the two tables' numbers might broadcast all of one
    table's, as Spark guesses their size from the compressed files.
    """
    numbers = old.select("dr_no", F.lit(0).alias("table")).union(new.select("dr_no", F.lit(1)))
    found = numbers.where("dr_no is not null").groupBy("dr_no").agg(F.min("table").alias("first"), F.max("table").alias("last"))
    return found.where("first < last").select("dr_no")


def extract_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report numbers in both crime extracts, with row counts and whether all rows are equal.

    The numbers present in both files are found first on the key column
    alone; only rows with such a number are then compared on all columns.
    """
    ex = Extracts(spark, folder)
    (old_name, old), (new_name, new) = ex.each_crime_file()
    both = linking.bounded_broadcast(shared_numbers(old, new))
    tagged = cleaning.union_by_position(
        old.join(both, "dr_no", "left_semi").withColumn("__old", F.lit(1)),
        new.join(both, "dr_no", "left_semi").withColumn("__old", F.lit(0)),
    )
    content = [cleaning.quoted(c) for c in old.columns]
    versions = tagged.groupBy(*content).agg(
        F.sum("__old").alias("__r_old"), F.sum(1 - F.col("__old")).alias("__r_new")
    )
    return versions.groupBy("dr_no").agg(
        F.sum("__r_old").cast("long").alias("rows_2010"),
        F.sum("__r_new").cast("long").alias("rows_2020"),
        (F.count(F.lit(1)) == 1).alias("identical"),
    )


def area_code_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Every (area number, area name) pairing with its rows and the names per number.

    ``crime_rows`` and ``arrest_rows`` count the pairing's rows in the crime
    and arrest files; ``names_for_id`` counts the distinct non-NULL names
    seen with that number in any file.
    """
    ex = Extracts(spark, folder)
    pairs = cleaning.union_by_position(
        ex.crimes().select(
            F.col("area").cast("int").alias("area_id"), "area_name", F.lit(True).alias("__crime")
        ),
        ex.arrests().select(
            F.col("area_id").cast("int").alias("area_id"), "area_name", F.lit(False).alias("__crime")
        ),
    )
    counted = pairs.groupBy("area_id", "area_name").agg(
        F.count_if(F.col("__crime")).alias("crime_rows"),
        F.count_if(~F.col("__crime")).alias("arrest_rows"),
    )
    names = F.count(F.col("area_name")).over(Window.partitionBy("area_id"))
    return counted.withColumn("names_for_id", names)


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = (
    "key_uniqueness",
    "crime_key_violations",
    "arrest_key_violations",
    "null_profile",
    "age_zero_counts",
    "range_violations",
    "coordinate_violations",
    "part_1_2_violations",
    "distinct_code_values",
    "crime_quality_report",
    "arrest_quality_report",
    "quality_report_all_extracts",
    "header_alignment",
    "date_format_profile",
    "time_text_profile",
    "duplicate_rows",
    "extract_overlap",
    "area_code_consistency",
)
