"""Publishing jobs: the clean tables, their quarantine, exports and the refresh.

Publishing follows one pattern: the new table is written to a staging
folder of the run, its key is checked by reading back the key column alone
(a cheap, pruned scan of the written files instead of a second evaluation of
the whole cleaning plan), and only then is it moved into place.  A failed
check leaves the published tables as they were.

The monthly jobs read the month's new download, files with the suffix
``DOWNLOAD_SUFFIX``; pass ``suffix=""`` to publish the stored extracts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.datetime import date_from_text
from blotter.operators import cleaning, geo, linking, metrics
from blotter.schemas import ARREST_FILES
from blotter.sources.extracts import DOWNLOAD_SUFFIX, Extracts
from blotter.sources.sinks import Release, output_root, path_exists, replace_table

# How many offending keys an error message shows; all of them are in the table it names.
KEYS_IN_MESSAGE = 20


class KeyViolationError(RuntimeError):
    """A table's key is repeated or NULL on some rows; nothing was published."""

    def __init__(self, table: str, key: str, total: int, sample: list, path: str):
        self.table, self.key, self.total, self.sample, self.path = table, key, total, sample, path
        shown = ", ".join(f"{k} ({n} rows)" for k, n in sample)
        more = f" and {total - len(sample)} more" if total > len(sample) else ""
        super().__init__(
            f"{table}: {total} {key} values are repeated or NULL: {shown}{more}; "
            f"nothing was published (all of them are in {path})"
        )


def check_key(df: DataFrame, key: str, table: str) -> None:
    """Raise ``KeyViolationError`` unless ``key`` is unique and never NULL in ``df``.

    All violations are written to ``<output>/key_violations/<table>`` before.
    """
    spark = df.sparkSession
    root = f"{output_root(spark)}/key_violations"
    violations = replace_table(spark, cleaning.key_violations(df.select(key), key), root, table)
    sample = violations.orderBy(F.col(key).asc_nulls_first()).limit(KEYS_IN_MESSAGE).collect()
    if sample:
        total = violations.count()
        raise KeyViolationError(table, key, total, [(r[key], r["rows"]) for r in sample], f"{root}/{table}")


def _publish_checked(spark: SparkSession, rows: DataFrame, name: str, key: str) -> DataFrame:
    root = output_root(spark)
    with Release(spark, root) as release:
        staged = release.stage(name, rows)
        check_key(staged, key, name)
        path = release.commit()[name]
    return spark.read.parquet(path)


def clean_crimes(spark: SparkSession, folder: str, suffix: str = DOWNLOAD_SUFFIX) -> DataFrame:
    """Both crime extracts as the published, typed ``crime`` table.

    Rows are matched by position, invalid victims are dropped before any
    time is parsed or key checked, and a report number on several kept rows
    (or a NULL one) fails the job, naming the numbers, with nothing published.
    """
    rows = cleaning.clean_crime_rows(Extracts(spark, folder, suffix).crimes())
    return _publish_checked(spark, rows, "crime", "dr_no")


def clean_arrests(spark: SparkSession, folder: str, suffix: str = DOWNLOAD_SUFFIX) -> DataFrame:
    """Both arrest extracts as the published, typed ``arrest`` table, with the key gate."""
    rows = cleaning.clean_arrest_rows(Extracts(spark, folder, suffix).arrests())
    return _publish_checked(spark, rows, "arrest", "report_id")


def route_on_key(rows: DataFrame, predicate, key: str) -> DataFrame:
    """Label every raw row with ``__outcome``: 'published', 'invalid' or 'repeated_key'.

    'invalid' rows fail ``predicate``; 'repeated_key' rows pass it but share
    their key with another passing row (or have a NULL key); the rest can be
    published.  Repeated keys are found by a partial aggregation over the
    passing rows' keys, so a key carried by a large share of the rows is
    combined before the shuffle, and one join against those few keys labels
    all rows.
    """
    kept = cleaning.is_kept(predicate)
    repeated = linking.bounded_broadcast(
        cleaning.key_violations(rows.where(kept).select(key), key)
        .select(F.col(key).alias("__rk"))
        .withColumn("__repeated", F.lit(True))
    )
    labelled = rows.withColumn("__kept", kept).join(
        repeated, F.col(key).eqNullSafe(F.col("__rk")), "left"
    )
    outcome = (
        F.when(~F.col("__kept"), F.lit("invalid"))
        .when(F.col("__repeated"), F.lit("repeated_key"))
        .otherwise(F.lit("published"))
    )
    return labelled.withColumn("__outcome", outcome).drop("__kept", "__rk", "__repeated")


def split_on_key(rows: DataFrame, predicate, key: str) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (publishable, quarantined with a ``reason``).

    Publishable: rows passing ``predicate`` whose key is on no other passing
    row.  Quarantined: every other row, once per occurrence, with ``reason``
    'invalid' or 'repeated_key'.
    """
    routed = route_on_key(rows, predicate, key)
    good = routed.where(F.col("__outcome") == "published").drop("__outcome")
    quarantine = routed.where(F.col("__outcome") != "published").withColumnRenamed(
        "__outcome", "reason"
    )
    return good, quarantine


def _with_quarantine(spark, raw, predicate, key, typed, name) -> DataFrame:
    good, quarantine = split_on_key(raw, predicate, key)
    with Release(spark, output_root(spark)) as release:
        release.stage(name, typed(good))
        release.stage(f"{name}_quarantine", quarantine)
        path = release.commit()[name]
    return spark.read.parquet(path)


def clean_crimes_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Publish valid crimes with unique numbers; every other row goes to quarantine.

    Published plus quarantined rows equal the input rows.  Returns the
    published table.
    """
    raw = Extracts(spark, folder).crimes()
    return _with_quarantine(
        spark, raw, cleaning.valid_victim(), "dr_no", cleaning.type_crime_rows, "crime"
    )


def clean_arrests_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Publish valid arrests with unique IDs; every other row goes to quarantine."""
    raw = Extracts(spark, folder).arrests()
    return _with_quarantine(
        spark, raw, cleaning.valid_arrestee(), "report_id", cleaning.type_arrest_rows, "arrest"
    )


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per kind, source file and outcome of the quarantine split, without publishing.

    ``outcome`` is 'published', 'invalid' or 'repeated_key', as the
    ``*_with_quarantine`` jobs would route each row.  Watching these shares
    month over month shows when an extract's quality changes.
    """
    ex = Extracts(spark, folder)
    parts = []
    for kind, files, predicate, key in (
        ("crime", ex.each_crime_file(), cleaning.valid_victim(), "dr_no"),
        ("arrest", ex.each_arrest_file(), cleaning.valid_arrestee(), "report_id"),
    ):
        rows = cleaning.union_by_position(
            *[df.withColumn("__file", F.lit(name)) for name, df in files]
        )
        routed = route_on_key(rows, predicate, key)
        parts.append(
            routed.groupBy(F.col("__file").alias("file"), F.col("__outcome").alias("outcome"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(kind).alias("kind"), "file", "outcome", "rows")
        )
    return parts[0].unionByName(parts[1])


def row_counts(tables: dict[str, DataFrame], label: str = "name") -> DataFrame:
    """One row per table: its name and row count, counted by Spark."""
    parts = [
        df.agg(F.lit(name).alias(label), F.count(F.lit(1)).alias("rows"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _stage_core(release: Release, ex: Extracts) -> dict[str, DataFrame]:
    """Stage and key-check the published crime and arrest tables and the scorecard."""
    arrest_rows = cleaning.clean_arrest_rows(ex.arrests())
    arrests = release.stage("arrest", arrest_rows)
    check_key(arrests, "report_id", "arrest")
    crime_rows = cleaning.clean_crime_rows(ex.crimes())
    crimes = release.stage("crime", linking.flag_arrested(crime_rows, arrests.select("report_id")))
    check_key(crimes, "dr_no", "crime")
    card = metrics.scorecard(metrics.crime_area_stats(crimes), metrics.arrest_area_stats(arrests))
    return {
        "crime": crimes,
        "arrest": arrests,
        "neighborhood_safety": release.stage("neighborhood_safety", card),
    }


def parquet_export(spark: SparkSession, folder: str, suffix: str = DOWNLOAD_SUFFIX) -> DataFrame:
    """Write the published crime (with ``wasArrested``), arrest and scorecard tables.

    Three unpartitioned Parquet folders under ``<output>/export`` replace the
    previous ones together; when a key check fails nothing is written.
    Returns one row per folder with the rows written.
    """
    ex = Extracts(spark, folder, suffix)
    root = f"{output_root(spark)}/export"
    with Release(spark, root) as release:
        _stage_core(release, ex)
        published = release.commit()
    return row_counts({n: spark.read.parquet(p) for n, p in published.items()})


def full_refresh(spark: SparkSession, folder: str, suffix: str = DOWNLOAD_SUFFIX) -> DataFrame:
    """The monthly rebuild of every output from the four extracts.

    Clean tables with the arrest flag, scorecard, both heat layers, the
    ratio heat layer and the hotspots are staged under one run folder, each
    later step reading the written tables of the earlier ones; only when
    every table is written and both key checks passed are they published
    together.  Outputs depend on the extracts alone, so a rerun (also after
    a stop part-way) gives the same outputs.  Returns each output's rows.
    """
    ex = Extracts(spark, folder, suffix)
    with Release(spark, output_root(spark)) as release:
        core = _stage_core(release, ex)
        crimes, arrests = core["crime"], core["arrest"]
        # The grid rounds the extracts' double coordinates (the published
        # crime table keeps them as float), so it reads the valid raw rows;
        # the point layers are column subsets of the staged tables.
        valid_crimes = cleaning.valid_crimes(ex.crimes())
        valid_arrests = cleaning.valid_arrests(ex.arrests())
        grid = release.stage("ratio_grid", geo.ratio_grid(valid_crimes, valid_arrests))
        crime_layer = geo.geocoded(crimes).select("lat", "lon", "crm_cd_desc", "DATETIMEOCC")
        arrest_layer = geo.geocoded(arrests).select(
            "lat", "lon", "charge_group_description", "ArrestDateTime"
        )
        outputs = {
            "crime_heat_layer": release.stage("crime_heat_layer", crime_layer),
            "arrest_heat_layer": release.stage("arrest_heat_layer", arrest_layer),
            "ratio_heat_layer": release.stage(
                "ratio_heat_layer", grid.select("lat", "lon", "normalized_ratio")
            ),
            "hotspot_labels": release.stage("hotspot_labels", geo.hotspot_labels(grid)),
        }
        exported = [f"export/{name}" for name in core]
        for name, table in core.items():
            release.stage(f"export/{name}", table)
        published = release.commit()
    tables = {
        "clean_crimes": spark.read.parquet(published["crime"]),
        "clean_arrests": spark.read.parquet(published["arrest"]),
        "was_arrested": spark.read.parquet(published["crime"]).select("dr_no", "wasArrested"),
        "neighborhood_safety": spark.read.parquet(published["neighborhood_safety"]),
    }
    tables.update({n: spark.read.parquet(published[n]) for n in outputs})
    counts = row_counts(tables, label="output")
    written = sum(path_exists(spark, published[name]) for name in exported)
    return counts.unionByName(spark.createDataFrame([("parquet_export", written)], "output string, rows bigint"))


# Partition column of the flagged crime table: the year of occurrence.  Late
# arrests mostly concern recent crimes, so a merge touches few partitions.
FLAG_PARTITION = "occ_year"
FLAGGED_TABLE = "flagged_crime"


def merge_arrest_flags(
    spark: SparkSession,
    root: str,
    table: str,
    arrests: DataFrame,
    partition_by: str | None = FLAG_PARTITION,
) -> DataFrame:
    """Merge arrests into the flagged crime table ``<root>/<table>``.

    Crimes whose number is the report ID of one of ``arrests`` get
    ``wasArrested`` set; flags never turn false and other rows keep their
    values.  When the table is partitioned by ``partition_by``, only the
    partitions holding a flag that changes are rewritten, all in one write, and
    swapped in; all other partition folders
    stay as they are.  A ``<table>_changes`` table (one row per report number
    whose flag turned true, with its crime rows) is published in the same
    release.  Merging the same arrests again finds nothing to change and
    rewrites nothing.  A table without flags gets them.  Returns the changes.
    """
    before = spark.read.parquet(f"{root}/{table}")
    unflagged = "wasArrested" not in before.columns
    if unflagged:
        before = before.withColumn("wasArrested", F.lit(False))
    partitioned = partition_by is not None and partition_by in before.columns
    hits = linking.carried_keys(before, arrests)
    merged = before.join(hits, F.col("dr_no") == F.col("__arrest_key"), "left")
    hit = F.col("__arrest_hit").isNotNull()
    turned = merged.where(~F.col("wasArrested") & hit)
    updated = merged.withColumn("wasArrested", F.col("wasArrested") | hit).drop("__arrest_key", "__arrest_hit")
    with Release(spark, root) as release:
        if not partitioned:
            changes = turned.groupBy("dr_no").agg(F.count(F.lit(1)).alias("crime_rows"))
            found = release.stage(f"{table}_changes", changes)
            if unflagged or not found.isEmpty():
                release.stage(table, updated)
        else:
            found = turned.groupBy("dr_no", partition_by).agg(F.count(F.lit(1)).alias("crime_rows")).checkpoint()
            changes = found.groupBy("dr_no").agg(F.sum("crime_rows").alias("crime_rows"))
            release.stage(f"{table}_changes", changes)
            # One value per partition holding a change: bounded by the
            # number of partitions, not by the data.
            touched = [r[0] for r in found.select(partition_by).distinct().collect()]
            if touched:
                same = F.col(partition_by).isin([v for v in touched if v is not None])
                rows = updated.where(same | F.col(partition_by).isNull() if None in touched else same)
                release.stage_partitions(table, rows, partition_by)
        published = release.commit()
    return spark.read.parquet(published[f"{table}_changes"])


def publish_flagged_crimes(spark: SparkSession, ex: Extracts, arrests: DataFrame) -> DataFrame:
    """Publish the valid crimes of ``ex`` with ``wasArrested``, partitioned by year of occurrence."""
    crimes = cleaning.valid_crimes(ex.crimes()).withColumn(FLAG_PARTITION, F.year(date_from_text("date_occ", strict=False)))
    flagged = linking.flag_arrested(crimes, arrests.select("report_id"))
    return replace_table(spark, flagged, output_root(spark), FLAGGED_TABLE, FLAG_PARTITION)


def flag_published_crimes(spark: SparkSession, arrests: DataFrame) -> None:
    """Merge ``arrests`` into the flags of the published ``crime`` table, if there is one."""
    root = output_root(spark)
    if path_exists(spark, f"{root}/crime"):
        merge_arrest_flags(spark, root, "crime", arrests, partition_by=None)


def was_arrested(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid crime: its number and whether a valid arrest carries it.

    The flag is stored as ``wasArrested`` in the published ``flagged_crime``
    table, which keeps repeated report numbers, and in the ``crime`` table, if one
    has been published.  ``merge_new_arrest_flags`` keeps both up to date.
    """
    ex = Extracts(spark, folder)
    arrests = cleaning.valid_arrests(ex.arrests())
    flagged = publish_flagged_crimes(spark, ex, arrests)
    flag_published_crimes(spark, arrests)
    return flagged.select("dr_no", "wasArrested")


def merge_new_arrest_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the current arrest extract into the crime flags; report newly flagged crimes.

    The flagged crime table (valid crimes with ``wasArrested``, partitioned
    by year of occurrence) is first built from the older arrest extract's
    valid arrests; then the current extract's valid arrests are merged into
    it with ``merge_arrest_flags``, which rewrites only the years whose flags
    change.  A published ``crime`` table gets the same flags.  Returns one row per
    report number whose flag turned true, with its valid crime rows.
    """
    ex = Extracts(spark, folder)
    publish_flagged_crimes(spark, ex, cleaning.valid_arrests(ex.read(ARREST_FILES[0])))
    newer = cleaning.valid_arrests(ex.read(ARREST_FILES[1]))
    flag_published_crimes(spark, newer)
    return merge_arrest_flags(spark, output_root(spark), FLAGGED_TABLE, newer)


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = (
    "quarantine_summary",
    "was_arrested",
    "clean_crimes",
    "clean_arrests",
    "clean_crimes_with_quarantine",
    "clean_arrests_with_quarantine",
    "parquet_export",
    "full_refresh",
    "merge_new_arrest_flags",
)
