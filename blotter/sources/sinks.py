"""Publishing tables as Parquet folders.

Jobs write their outputs under an output root: the session setting
``blotter.output.dir`` when present, else a ``blotter`` folder inside the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).

``Release`` gives the all-or-nothing publish the monthly refresh needs:
every table is first written under a staging folder private to the run,
and only when all of them are written (and their checks passed) are they
moved into place.  A failed run leaves the previously published folders as
they were; its own staging folder is removed.  A replaced version is not
deleted but moved to ``<root>/_replaced/<run>/<name>``, from where it can be
restored; pruning old versions is left to the operator's retention policy.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import conform_by_position

OUTPUT_DIR_SETTING = "blotter.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  When it is unset and Spark runs in
    local mode, a fresh temporary folder is set as checkpoint folder; on a
    cluster an unset folder is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="blotter-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish their tables."""
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/blotter"


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jpath(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jpath(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def move_into_place(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` unless ``dst`` exists; True if this call moved it."""
    fs, jsrc = _jpath(spark, src)
    _, jdst = _jpath(spark, dst)
    fs.mkdirs(jdst.getParent())
    if fs.exists(jdst):
        return False
    return bool(fs.rename(jsrc, jdst))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _jpath(spark, src)
    _, jdst = _jpath(spark, dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def _delete_own(spark: SparkSession, path: str) -> None:
    fs, jpath = _jpath(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def _write(df: DataFrame, path: str, partition_by: str | None) -> None:
    """Write ``df``; partitions get a few large files, not one from each task."""
    if partition_by:
        # Spark divides a large partition over several tasks again, and merges small ones.
        df = df.hint("rebalance", F.col(partition_by))
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)


class Release:
    """Stage several tables, then publish them together.

    Use as a context manager: ``stage`` writes a table under
    ``<root>/_staging/<run>/<name>`` and returns it read back from there, so
    later steps read the written table instead of recomputing its lineage;
    ``commit`` moves every staged table to ``<root>/<name>`` and the earlier
    version to ``<root>/_replaced/<run>/<name>``.  Leaving the block with an
    exception, or without ``commit``, removes the run's staging folder and
    publishes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
        self.staging = f"{self.root}/_staging/{self.run}"
        self.staged: dict[str, str] = {}
        self.committed = False

    def __enter__(self) -> "Release":
        return self

    def __exit__(self, exc_type, exc, tb) -> None:
        if not self.committed:
            self.abort()

    def stage(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as the staged table ``name`` (a path below the root).

        ``name`` may point at one partition folder of a table, such as
        ``crime/year=2024``, so that a commit replaces that partition only.
        """
        path = f"{self.staging}/{name}"
        _write(df, path, partition_by)
        self.staged[name] = path
        return self.spark.read.parquet(path)

    def stage_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Write ``df``, so that a commit replaces just the partitions of table ``name`` that it holds."""
        path = f"{self.staging}/{name}"
        _write(df, path, partition_by)
        fs, jpath = _jpath(self.spark, path)
        for status in fs.listStatus(jpath):
            if status.isDirectory():
                folder = status.getPath().getName()
                self.staged[f"{name}/{folder}"] = f"{path}/{folder}"

    def target(self, name: str) -> str:
        return f"{self.root}/{name}"

    def commit(self) -> dict[str, str]:
        """Move every staged table into place; returns name -> published path.

        If a move fails, the moves before it are undone, so every earlier
        version is back in its place when the error is raised.
        """
        replaced = f"{self.root}/_replaced/{self.run}"
        published, moved = {}, []
        try:
            for name, path in self.staged.items():
                target = self.target(name)
                if path_exists(self.spark, target):
                    _rename(self.spark, target, f"{replaced}/{name}")
                    moved.append((target, f"{replaced}/{name}"))
                _rename(self.spark, path, target)
                moved.append((path, target))
                published[name] = target
        except Exception:
            for before, after in reversed(moved):
                _rename(self.spark, after, before)
            raise
        self.committed = True
        _delete_own(self.spark, self.staging)
        return published

    def abort(self) -> None:
        _delete_own(self.spark, self.staging)


def replace_table(
    spark: SparkSession, df: DataFrame, root: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Publish ``df`` as ``<root>/<name>``, replacing an earlier version.

    The new rows are written completely before the old folder is replaced,
    so ``df`` may itself read the table it replaces.
    """
    with Release(spark, root) as release:
        release.stage(name, df, partition_by)
        path = release.commit()[name]
    return spark.read.parquet(path)


def append_by_position(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``, matching columns by position.

    Columns take the existing table's names and types; a value that does not
    fit stops the job.  Rows are appended as they are, without deduplication.
    When ``path`` holds no table yet, ``df`` creates it.
    """
    if path_exists(spark, path):
        layout = spark.read.parquet(path).schema
        df = conform_by_position(df, layout)
    df.write.mode("append").parquet(path)
