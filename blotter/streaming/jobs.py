"""Streaming jobs over extract rows arriving as files.

Each job reads the extracts as a file stream (at most ``FILES_PER_BATCH``
new files per source and micro-batch), runs until every available file is processed
(``trigger(availableNow=True)``) and returns its final result read from the
sink.  Progress lives in checkpoints under
``<output>/streams/<job>/<input tag>``, so calling a job again, or restarting
it after a stop, resumes instead of starting over.

Two sink patterns are used:

* Row sinks (valid rows, quarantine, arrest keys) use Spark's Parquet file
  sink, which commits each batch exactly once.
* Aggregates run in update mode and write each batch's changed groups to a
  folder of their own, ``batch_id=<n>``, written once: a batch is written to
  an attempt folder and renamed into place, and a replayed batch whose
  folder already exists is not written again.  The current value of a group
  is the one from its latest batch, so each batch writes only the groups it
  changed.

Aggregation state grows with the number of groups (areas and descriptions,
cells, report numbers); on a cluster, configure the RocksDB state store
provider for the report-number state.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.numeric import round_half_up
from blotter.operators import cleaning, linking, quality
from blotter.schemas import ARREST_FILES, CRIME_FILES
from blotter.sources.extracts import extract_path
from blotter.sources.sinks import is_directory, move_into_place, output_root, path_exists

alerts_log = logging.getLogger("blotter.alerts")

# Upper bound on new files per source in one micro-batch: large enough that
# a backlog of thousands of files takes few batches, small enough that one
# batch's state update and sink files stay bounded.
FILES_PER_BATCH = 256


def stream_extract(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """One extract read as a file stream, with the schema of its files."""
    path = extract_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        # By default, files much older than the newest one seen are skipped.
        .option("maxFileAge", "36500d")
    )
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(parent)


def stream_kind(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Both extracts of a kind as one stream, matched by column position."""
    return cleaning.union_by_position(*[stream_extract(spark, folder, n) for n in names])


# Version of the sink and state layout; a change to a job's sinks or
# aggregation state gets a new number, so that a job never resumes from
# checkpoints written by an incompatible layout.
STATE_LAYOUT = 2


def stream_root(spark: SparkSession, job: str, folder: str) -> str:
    """Sinks and checkpoints of ``job`` for the extracts in ``folder``."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/streams/v{STATE_LAYOUT}/{job}/{tag}"


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()


def file_sink(df: DataFrame, root: str, name: str) -> StreamingQuery:
    """Append a stream to the Parquet folder ``<root>/<name>``, exactly once."""
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start(f"{root}/{name}")
    )


def update_log(df: DataFrame, root: str, name: str, after_batch=None) -> StreamingQuery:
    """Run an aggregate in update mode, writing each batch's changed groups.

    Batch ``n`` goes to ``<root>/<name>/batch_id=<n>`` exactly once: it is
    written under ``_attempts`` (ignored by readers) and renamed into place
    only if no earlier attempt got there first.  A replayed batch recomputes
    the same groups from the checkpointed state, so either copy is the same.
    ``after_batch(batch, n)`` runs after the write, on what was written.
    """
    path = f"{root}/{name}"

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch_id={batch_id}"
        if not path_exists(spark_of(batch), target):
            attempt = f"{path}/_attempts/{batch_id}-{uuid.uuid4().hex[:12]}"
            batch.write.mode("errorifexists").parquet(attempt)
            move_into_place(spark_of(batch), attempt, target)
        if after_batch is not None:
            # From the written copy, as the batch itself would be computed again.
            after_batch(spark_of(batch).read.schema(batch.schema).parquet(target), batch_id)

    return (
        df.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def latest_groups(
    spark: SparkSession, root: str, name: str, keys: list[str], values: list[str], schema: str
) -> DataFrame:
    """Current value of every group of an update log: the row of its latest batch."""
    path = f"{root}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__v")
    )
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def compact_update_log(spark: SparkSession, root: str, name: str, keys: list[str]) -> int:
    """Fold an update log into one folder holding each group's current row.

    Run while the stream is stopped.  The current rows are written under
    ``_attempts``; every batch folder is then moved (not deleted) to
    ``<root>/_compacted/<name>/<run>/``, and the snapshot takes the place of
    the latest batch, so readers and the resumed stream see the same state.
    Returns the number of batch folders folded.
    """
    path = f"{root}/{name}"
    if not path_exists(spark, path):
        return 0
    log = spark.read.parquet(path)
    batches = sorted(r[0] for r in log.select("batch_id").distinct().collect())
    if len(batches) < 2:
        return 0
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    current = latest_groups(spark, root, name, keys, values, "")
    run = uuid.uuid4().hex[:12]
    snapshot = f"{path}/_attempts/compact-{run}"
    current.write.mode("errorifexists").parquet(snapshot)
    archive = f"{root}/_compacted/{name}/{run}"
    for batch in batches:
        move_into_place(spark, f"{path}/batch_id={batch}", f"{archive}/batch_id={batch}")
    move_into_place(spark, snapshot, f"{path}/batch_id={batches[-1]}")
    return len(batches)


def _valid_crime_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_kind(spark, folder, CRIME_FILES).where(cleaning.valid_victim())


def streaming_crime_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Publish valid crime rows and quarantine the others as the rows stream in.

    The valid sink holds dr_no, area_name, vict_age, vict_sex and
    DATETIMEOCC; the quarantine sink holds every other row as it came.  Both
    are file sinks, so a restart neither loses nor repeats rows.  Returns
    the valid sink.
    """
    root = stream_root(spark, "crime_intake", folder)
    rows = stream_kind(spark, folder, CRIME_FILES)
    kept = cleaning.is_kept(cleaning.valid_victim())
    valid = rows.where(kept).select(
        "dr_no", "area_name", "vict_age", "vict_sex",
        cleaning.occurrence_time().alias("DATETIMEOCC"),
    )
    _finish(
        file_sink(valid, root, "valid"),
        file_sink(rows.where(~kept), root, "quarantine"),
    )
    return spark.read.parquet(f"{root}/valid")


def streaming_crime_area_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-area valid crimes, distinct descriptions and mean victim age, kept current.

    The stream keeps one group per (area, description) with its row count and
    age sum; the per-area figures are folded from those groups, so distinct
    descriptions need no distinct aggregate in the stream.
    """
    root = stream_root(spark, "crime_area_stats", folder)
    per_type = _valid_crime_stream(spark, folder).groupBy("area_name", "crm_cd_desc").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("vict_age").alias("age_sum")
    )
    _finish(update_log(per_type, root, "per_type"))
    groups = latest_groups(
        spark, root, "per_type", ["area_name", "crm_cd_desc"], ["rows", "age_sum"],
        "area_name string, crm_cd_desc string, rows bigint, age_sum bigint",
    )
    return groups.groupBy(F.col("area_name").alias("neighborhood")).agg(
        F.sum("rows").cast("long").alias("total_crimes"),
        F.count("crm_cd_desc").alias("unique_crime_types"),
        (F.sum("age_sum").cast("double") / F.sum("rows")).alias("avg_victim_age"),
    )


def streaming_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (area, rounded lat, rounded lon): geocoded valid crimes, kept current."""
    root = stream_root(spark, "cell_counts", folder)
    valid = _valid_crime_stream(spark, folder)
    located = valid.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cells = located.groupBy(
        F.col("area_name").alias("area"),
        round_half_up(F.col("lat"), 4).alias("lat"),
        round_half_up(F.col("lon"), 4).alias("lon"),
    ).agg(F.count(F.lit(1)).alias("crimes"))
    _finish(update_log(cells, root, "cells"))
    return latest_groups(
        spark, root, "cells", ["area", "lat", "lon"], ["crimes"],
        "area string, lat double, lon double, crimes bigint",
    )


def streaming_arrest_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid crime's arrested flag while crimes and arrests both stream in.

    Valid crime numbers go to one sink.  A number goes to the sink of flag
    updates once, as soon as both a valid crime and a valid arrest carry it,
    whichever came first; arrests without a crime change no flag.  Nothing is
    dropped for lateness: an arrest years after its crime still flags it.
    Returns one row per valid crime row: dr_no, wasArrested.
    """
    root = stream_root(spark, "arrest_flags", folder)
    crimes = _valid_crime_stream(spark, folder).select("dr_no")
    arrests = stream_kind(spark, folder, ARREST_FILES).where(cleaning.valid_arrestee())
    updates = (
        crimes.dropDuplicates(["dr_no"])
        .join(arrests.select(F.col("report_id").alias("dr_no")).dropDuplicates(["dr_no"]), "dr_no")
        .withColumn("wasArrested", F.lit(True))
    )
    _finish(file_sink(crimes, root, "crime_rows"), file_sink(updates, root, "flag_updates"))
    rows = spark.read.parquet(f"{root}/crime_rows")
    flags = linking.bounded_broadcast(
        spark.read.parquet(f"{root}/flag_updates")
        .select(F.col("dr_no").alias("__key"), "wasArrested")
        .distinct()
    )
    return rows.join(flags, F.col("dr_no") == F.col("__key"), "left").select(
        "dr_no", F.coalesce(F.col("wasArrested"), F.lit(False)).alias("wasArrested")
    )


def _alert(spark: SparkSession, root: str, rule: quality.Rule, observed: int, batch_id: int) -> None:
    """Record (once) and log that an error rule failed."""
    path = f"{root}/alerts/{rule.rule}_{rule.column}"
    if path_exists(spark, path):
        return
    alerts_log.warning(
        "error rule %s on %s failed at batch %d (observed %d)",
        rule.rule, rule.column, batch_id, observed,
    )
    spark.createDataFrame(
        [(rule.rule, rule.column, rule.severity, observed, batch_id)],
        "rule string, column_name string, severity string, observed bigint, batch_id bigint",
    ).write.mode("errorifexists").parquet(path)


def streaming_arrest_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The arrest checker's 16 measures over all arrest rows as they stream in.

    Counting rules run as one running aggregate; code values and report IDs
    keep one group each.  After every batch the error rules are evaluated
    and the first failure of each is recorded under ``alerts`` and logged.
    Returns the final report over every row of the stream.
    """
    root = stream_root(spark, "arrest_quality", folder)
    rows = stream_kind(spark, folder, ARREST_FILES)
    counting = [r for r in quality.ARREST_RULES if r.rule not in ("unique", "values")]
    valued = [r for r in quality.ARREST_RULES if r.rule == "values"]
    keyed = [r for r in quality.ARREST_RULES if r.rule == "unique"]

    def check_counters(batch: DataFrame, batch_id: int) -> None:
        current = batch.collect()
        if not current:
            return
        for i, r in enumerate(counting):
            observed = current[0][f"m{i}"] or 0
            if r.severity == quality.ERROR and observed > 0:
                _alert(spark, root, r, observed, batch_id)

    def check_keys(batch: DataFrame, batch_id: int) -> None:
        for r in keyed:
            repeated = batch.where(F.col("n") > 1).select(F.sum(F.col("n") - 1)).first()[0]
            if repeated:
                _alert(spark, root, r, repeated, batch_id)

    counters = rows.agg(*[quality.measure(r).alias(f"m{i}") for i, r in enumerate(counting)])
    pairs = F.array(
        *[F.struct(F.lit(r.column).alias("column_name"), F.col(r.column).cast("string").alias("value"))
          for r in valued]
    )
    values = rows.select(F.inline(pairs)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    keys = rows.where(F.col("report_id").isNotNull()).groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    _finish(
        update_log(counters, root, "counters", check_counters),
        update_log(values, root, "values"),
        update_log(keys, root, "keys", check_keys),
    )

    parts = []
    counter_log = f"{root}/counters"
    if path_exists(spark, counter_log):
        latest = spark.read.parquet(counter_log).orderBy(F.col("batch_id").desc()).limit(1)
        parts.append(
            latest.select(
                F.inline(F.array(*[quality.report_row(r, F.col(f"m{i}")) for i, r in enumerate(counting)]))
            )
        )
    value_groups = latest_groups(
        spark, root, "values", ["column_name", "value"], ["n"],
        "column_name string, value string, n bigint",
    )
    for r in valued:
        distinct = value_groups.where(F.col("column_name") == r.column).agg(F.count(F.lit(1)).alias("v"))
        parts.append(distinct.select(F.inline(F.array(quality.report_row(r, F.col("v"))))))
    key_groups = latest_groups(spark, root, "keys", ["report_id"], ["n"], "report_id bigint, n bigint")
    for r in keyed:
        surplus = key_groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
        parts.append(surplus.select(F.inline(F.array(quality.report_row(r, F.col("v"))))))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn(
        "passed", (F.col("severity") == quality.INFO) | (F.col("observed") == 0)
    )


# The jobs of this module, each a function (spark, folder) -> DataFrame.
JOBS = (
    "streaming_crime_intake",
    "streaming_crime_area_stats",
    "streaming_cell_counts",
    "streaming_arrest_flags",
    "streaming_arrest_quality",
)
