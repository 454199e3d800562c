"""Bringing in a month's downloads: CSV files into extracts, extracts into the stored ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from blotter.operators.cleaning import quoted
from blotter.operators.linking import bounded_broadcast
from blotter.schemas import ARREST_FILES, CRIME_FILES, RAW_ARREST, RAW_CRIME
from blotter.sources.extracts import DOWNLOAD_SUFFIX, read_csv_extract, read_extract
from blotter.sources.csv_records import read_csv_texts
from blotter.sources.sinks import Release, output_root

LAYOUTS = {name: RAW_CRIME for name in CRIME_FILES} | {name: RAW_ARREST for name in ARREST_FILES}
#: The extracts that still change, with the key of their reports.
CURRENT = {"crime": (CRIME_FILES[1], "dr_no"), "arrest": (ARREST_FILES[1], "report_id")}


def column_contents(name: str, table: DataFrame) -> DataFrame:
    """One row per column of ``table``: its rows, filled values and characters of text (NULL for numbers)."""
    measures = []
    for position, field in enumerate(table.schema.fields, 1):
        characters = F.lit(None).cast("long")
        if isinstance(field.dataType, StringType):
            characters = F.coalesce(F.sum(F.length(quoted(field.name))), F.lit(0)).cast("long")
        measures.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.count(F.lit(1)).alias("rows"),
            F.count(quoted(field.name)).alias("filled"),
            characters.alias("characters"),
        ))
    found = table.agg(F.array(*measures).alias("columns"))
    return found.select(F.lit(name).alias("file"), F.inline("columns"))


def load_csv_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four CSV downloads in ``folder`` as typed extracts; report what each column holds.

    The files are named like ``crime_2020_next.csv``.  The extracts replace
    earlier ones in ``<output>/extracts`` together, where the other jobs can read
    them; a missing file or a value that doesn't fit replaces none.
    """
    names = [f"{name}{DOWNLOAD_SUFFIX}" for name in LAYOUTS]
    tables = [read_csv_extract(spark, f"{folder}/{name}.csv", layout) for name, layout in zip(names, LAYOUTS.values())]
    with Release(spark, f"{output_root(spark)}/extracts") as release:
        for name, table in zip(names, tables):
            release.stage(f"{name}.parquet", table)
        published = release.commit()
    return reduce(DataFrame.unionByName, [
        column_contents(name, spark.read.parquet(published[f"{name}.parquet"])) for name in names
    ])


ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}\z"
US_TIME = r"\A\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d:\d\d [AP]M\z"


def _as_time(text: Column) -> Column:
    """A wall-clock time written like 2020-01-31T23:59:00.000 or 01/31/2020 11:59:00 PM; else NULL."""
    part = lambda start, length: F.substring(text, start, length)
    hour = part(12, 2).try_cast("int") % 12 + F.when(part(21, 2) == "PM", 12).otherwise(0)
    day = F.concat_ws("-", part(7, 4), part(1, 2), part(4, 2))
    iso = F.concat(day, F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), part(14, 6))
    return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp_ntz")).when(text.rlike(US_TIME), iso.try_cast("timestamp_ntz"))


def _typed_readings(text: Column) -> dict[str, Column]:
    """What ``text`` is as a value of each type, from the narrowest; NULL where it doesn't fit.

    Numbers with needless leading zeros don't fit, since as clock times or codes they must keep them.
    """
    return {
        "bigint": F.when(text.rlike(r"\A(0|-?[1-9][0-9]{0,17})\z"), text.try_cast("bigint")),
        "double": F.when(text.rlike(r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"), text.try_cast("double")),
        "date": F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date")),
        "timestamp_ntz": _as_time(text),
    }


def find_types(texts: DataFrame) -> dict[str, str]:
    """For each text column, the first type that fits all its values; string if none does or it has no value."""
    counts = []
    for i, name in enumerate(texts.columns):
        counts.append(F.count(quoted(name)).alias(f"{i} string"))
        counts += [F.count(value).alias(f"{i} {kind}") for kind, value in _typed_readings(quoted(name)).items()]
    found = texts.agg(*counts).first().asDict()
    kinds = list(_typed_readings(F.lit("")))
    return {
        name: next((k for k in kinds if found[f"{i} {k}"] == found[f"{i} string"] > 0), "string")
        for i, name in enumerate(texts.columns)
    }


def distinct_counts(table: DataFrame) -> DataFrame:
    """For each column's ``position``: its non-NULL values, and how many of them are distinct.

    Values are counted one by one, so neither a frequent value nor a column gathers in one task.
    """
    cells = [F.struct(F.lit(i).alias("position"), quoted(c).cast("string").alias("value")) for i, c in enumerate(table.columns, 1)]
    values = table.select(F.inline(F.array(*cells))).groupBy("position", "value").agg(F.count(F.lit(1)).alias("rows"))
    return values.groupBy("position").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
    )


def load_csv_without_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four CSV downloads in ``folder`` knowing only their paths; report the types found.

    A column's type is the first of bigint, double, date, timestamp_ntz and string
    that fits all its values in the file.  The tables replace earlier ones in
    ``<output>/untyped_extracts`` together; a missing file replaces none.  One row per file and
    column: its type, filled and distinct values.
    """
    names = [f"{name}{DOWNLOAD_SUFFIX}" for name in LAYOUTS]
    texts = {name: read_csv_texts(spark, f"{folder}/{name}.csv") for name in names}
    reports = []
    with Release(spark, f"{output_root(spark)}/untyped_extracts") as release:
        for name, table in texts.items():
            types = find_types(table)
            readings = [{**_typed_readings(quoted(c)), "string": quoted(c)}[kind].alias(c) for c, kind in types.items()]
            release.stage(f"{name}.parquet", table.select(*readings))
            reports.append((name, types))
        published = release.commit()
    parts = []
    for name, types in reports:
        known = spark.createDataFrame(
            [(name, c, i, kind) for i, (c, kind) in enumerate(types.items(), 1)],
            "file string, column_name string, position int, type string",
        )
        counted = distinct_counts(spark.read.parquet(published[f"{name}.parquet"]))
        parts.append(
            known.join(F.broadcast(counted), "position", "left").select(
                "file", "column_name", "position", "type",
                *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("filled", "distinct_values")],
            )
        )
    return reduce(DataFrame.unionByName, parts)


def changed_reports(stored: DataFrame, downloaded: DataFrame, key: str) -> DataFrame:
    """Reports that differ between two versions of an extract.

    One row per report number: ``change`` is 'added', 'removed' or 'changed', and
    ``changed_columns`` lists the columns whose sets of values differ.  Repeated
    rows don't matter.  Only reports with differing rows are taken apart into values,
    and these are grouped one by one, so no report's rows gather in one place.
    """
    columns = stored.columns
    # The hash skips NULLs, so where they are is hashed too.
    content = F.xxhash64(*[quoted(c) for c in columns], F.array(*[quoted(c).isNull() for c in columns]))
    rows = stored.withColumn("__old", F.lit(True)).union(downloaded.withColumn("__old", F.lit(False)))
    either = [F.bool_or("__old").alias("old"), F.bool_or(~F.col("__old")).alias("new")]
    reports = bounded_broadcast(
        rows.groupBy(F.col(key).alias("report_number"), content.alias("content")).agg(*either)
        .groupBy("report_number")
        .agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new"), F.bool_or(F.col("old") != F.col("new")).alias("differs"))
        .where("differs")
    )
    one_sided = reports.where("not (old and new)").select(
        "report_number",
        F.when(F.col("new"), "added").otherwise("removed").alias("change"),
        F.array().cast("array<string>").alias("changed_columns"),
    )
    values = F.array(*[
        F.struct(F.lit(i).alias("position"), quoted(c).cast("string").alias("value")) for i, c in enumerate(columns)
    ])
    names = F.array(*[F.lit(c) for c in columns])
    changed = (
        rows.join(reports.where("old and new").select("report_number"), F.col(key).eqNullSafe(F.col("report_number")))
        .select("report_number", "__old", F.inline(values))
        .groupBy("report_number", "position", "value")
        .agg(*either)
        .where("old <> new")
        .groupBy("report_number")
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
        .select(
            "report_number",
            F.lit("changed").alias("change"),
            F.transform("positions", lambda i: F.get(names, i)).alias("changed_columns"),
        )
    )
    return one_sided.union(changed)


def apply_download(spark: SparkSession, stored: str, folder: str) -> DataFrame:
    """Replace the current extracts in ``stored`` by the downloads in ``folder``; return what changed.

    Both extracts are replaced together with the ``changes`` table that is
    returned, so applying a download again finds no change.
    """
    changes = []
    with Release(spark, stored) as release:
        for kind, (name, key) in CURRENT.items():
            downloaded = read_extract(spark, folder, name + DOWNLOAD_SUFFIX)
            found = changed_reports(read_extract(spark, stored, name), downloaded, key)
            changes.append(found.select(F.lit(kind).alias("kind"), "*"))
            release.stage(f"{name}.parquet", downloaded)
        release.stage("changes", reduce(DataFrame.unionByName, changes))
        path = release.commit()["changes"]
    return spark.read.parquet(path)


def update_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the current extracts in ``folder`` by the month's downloads beside them; return what changed."""
    return apply_download(spark, folder, folder)


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = ("load_csv_downloads", "load_csv_without_layout", "update_extracts")
