"""A SparkSession with the settings these jobs are designed for.

Adaptive execution re-plans joins and aggregations from the sizes measured
at run time: it broadcasts a join side only when its measured size is under
the broadcast threshold, merges small shuffle partitions, and splits a
partition that holds a hot report number (one key may carry a large share
of the rows) into several tasks.  Jobs hint a broadcast only for key sets whose
rows they have counted (``operators.linking.bounded_broadcast``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Streaming state (one entry per report number for the arrest flags and
    # key checks) grows with the data; RocksDB keeps it on local disk rather
    # than in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# Target size of one shuffle partition and of one input split.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024
INPUT_SPLIT_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int) -> dict[str, str]:
    """Partition settings for extracts of ``input_bytes`` in total.

    The initial shuffle partition count gives each partition about 256 MB
    of input (at least 200 partitions); adaptive execution then
    merges partitions that turn out small, so a task's share of a shuffle
    stays within executor memory even when a few keys dominate.
    """
    partitions = max(200, -(-input_bytes // SHUFFLE_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(INPUT_SPLIT_BYTES),
    }


def build_session(
    app_name: str = "blotter",
    master: str | None = None,
    input_bytes: int | None = None,
    **settings: str,
) -> SparkSession:
    """Get or create a session with the recommended settings plus ``settings``.

    With ``input_bytes`` (the total size of the extracts), partition counts
    and split sizes follow ``scale_settings``.  ``spark.checkpoint.dir`` (the
    shared folder for outputs and stream checkpoints) is left to the
    cluster's configuration.
    """
    if input_bytes is not None:
        settings = {**scale_settings(input_bytes), **settings}
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **settings}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
