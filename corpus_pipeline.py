"""From raw documents to token ids, in stages.

Each stage reads what the one before kept.  ``run`` writes every stage's result
as Parquet under the session's shared checkpoint folder, so a lost executor or a
failed stage never costs the stages before it.

Stages judge documents by their doc_id.  Rows without one are named by their text, so
they are judged like all others.  Extra columns stay as they are, whatever their names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, decontamination, jaccard, jobs, passages, quality_rules
from blotter.llm.staging import settle
from blotter.operators.linking import bounded_broadcast
from blotter.sources.sinks import _delete_own, checkpoint_root

NAME = "__name"


def named(docs: DataFrame) -> DataFrame:
    """``docs`` with the name that stages know a row by: its doc_id, else a very low number made from its text."""
    of_text = F.lit(-(1 << 62)).cast("long") - F.pmod(F.xxhash64("text"), F.lit(1 << 62).cast("long"))
    return docs.withColumn(NAME, F.coalesce(F.col("doc_id").cast("long"), of_text))


def as_documents(docs: DataFrame) -> DataFrame:
    """The names and texts of ``docs``, as the operators take them."""
    return named(docs).select(F.col(NAME).alias("doc_id"), "text")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those named in ``rejected`` (doc_id)."""
    rejected = settle(rejected.select(F.col("doc_id").alias(NAME)).distinct())
    return named(docs).join(bounded_broadcast(rejected), NAME, "left_anti").select(docs.columns)


def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the base rules and the isolation forest let pass; null and blank texts don't."""
    forest = quality_rules.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_rules.passes(F.col("text"), forest))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates; of a row given several times, one."""
    groups = settle(jaccard.near_duplicates(as_documents(docs)).select("doc_id", "component_id"))
    kept = without(docs, groups.where("component_id <> doc_id"))
    repeated = settle(groups.groupBy(F.col("doc_id").alias(NAME)).count().where("count > 1").select(NAME))
    if repeated.isEmpty():
        return kept
    # Only rows that share their name are compared.
    repeated = bounded_broadcast(repeated)
    once = named(kept).join(repeated, NAME, "left_semi").dropDuplicates([NAME, "text"])
    return named(kept).join(repeated, NAME, "left_anti").unionByName(once).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occurred earlier; those of which nothing is left go."""
    whole = named(docs).select(F.col(NAME).alias("doc_id"), "text", F.struct(*docs.columns).alias("row"))
    cut = passages.drop_repeated_passages(whole).where("n_removed = 0 or n_removed < n_words")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any window of benchmark text."""
    leaks = decontamination.find_leaks(as_documents(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(docs, leaks.where("n_hit > 0"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, with their number and digests of the ids and of their decoded text."""
    vocabulary = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    return jobs.summarize_tokens(docs, vocabulary)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the last one's result.

    A stage's result is deleted once the next stage has been written.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
        _delete_own(spark, f"{root}/{number - 1}")
    return docs
