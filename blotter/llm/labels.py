"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import settle
from blotter.operators.linking import bounded_broadcast

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def _known(labels: DataFrame, label: str) -> DataFrame:
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return known.groupBy("doc_id").agg(F.max("label").alias("label"))


def all_labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Every labelled document outside the test fold: (doc_id, text, label)."""
    known = bounded_broadcast(settle(_known(labels, label)))
    return docs.select(F.col("doc_id").cast("long"), "text").join(known, "doc_id")


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` labelled documents outside the test fold: (doc_id, text, label, turn).

    ``turn`` is a random-looking but fixed order.  The sample's ids are few
    enough to be broadcast, so no text is shuffled to find it.
    """
    known = _known(labels, label).withColumn("turn", F.xxhash64("doc_id", F.lit(label)))
    total = known.count()
    grain = 1 << 20
    chosen = known.where(F.pmod("turn", F.lit(grain)) < grain * min(1.0, rows / max(total, 1)))
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")


def corpus_sample(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` documents outside the test fold, labelled or not: (text, turn).

    ``turn`` is as in ``training_sample``.  Rows without a doc_id belong to no
    fold and aren't drawn.
    """
    doc_id = F.col("doc_id").cast("long")
    known = docs.where(doc_id.isNotNull() & ~held_out(doc_id)).select("text", F.xxhash64(doc_id, F.lit("corpus")).alias("turn"))
    grain = 1 << 40
    return known.where(F.pmod("turn", F.lit(grain)) < grain * min(1.0, rows / max(known.count(), 1)))
