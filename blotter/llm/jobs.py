"""Corpus jobs over a folder of tables: documents, labels, pages, benchmark and embeddings.

Each job takes the session and the folder, applies one operator to a whole table
and returns a row for each of its documents or pages.  The jobs on embeddings
return some rows for each vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    bpe,
    decontamination,
    exact_search,
    jaccard,
    merkle,
    passages,
    quality_classifier,
    quality_rules,
    shards,
    toxicity,
    url_filter,
    whitening,
)
from blotter.llm.vectors import in_steps, is_complete

VOCABULARY = "word_bpe_49k.json"
SHARDS = 16
URL_RULES = (
    url_filter.Rule("net", "/", blocked=True),
    url_filter.Rule("example.net", "/en/", blocked=False),
    url_filter.Rule("example.com", "/de/", blocked=True),
    url_filter.Rule("org", "/fr/", blocked=False),
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model learned from the labelled ones."""
    docs = _read(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.train(docs, _read(spark, folder, "labels")))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules and by a model learned from URLs that the rules decide."""
    pages = _read(spark, folder, "pages")
    host, path = F.col("host"), F.col("path")
    known = pages.select(url_filter.host_of(F.col("url")).alias("host"), url_filter.path_of(F.col("url")).alias("path"))
    known = known.withColumn("blocked", url_filter.decided_by(URL_RULES, host, path)["blocked"])
    return url_filter.judge_urls(pages, URL_RULES, url_filter.train(known))


def tokenize_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of each document, with digests of its ids and of the text decoded from them."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return summarize_tokens(_read(spark, folder, "documents"), bpe.load_vocabulary(path)).drop("token_ids")


def summarize_tokens(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Encode the texts of ``docs`` and decode them again: doc_id, token_ids, n_tokens and two digests."""
    return (
        docs.select("doc_id", bpe.encode_and_decode(F.col("text"), vocabulary).alias("tokens"))
        .select("doc_id", "tokens.*")
        .select(
            "doc_id", "token_ids",
            F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("token_ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    kept = passages.drop_repeated_passages(docs, layout=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def screen_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that these look at."""
    docs = _read(spark, folder, "documents")
    return quality_rules.screen_documents(docs, quality_rules.fit(docs, _read(spark, folder, "labels"))).drop("margin")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, by 85 % of their four-word n-grams."""
    return jaccard.near_duplicates(_read(spark, folder, "documents"), words=4, percent=85)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of each document, with shards of equal bytes."""
    # What is returned of the text is taken before the rows move, so that the text needn't.
    docs = _read(spark, folder, "documents").select(
        "doc_id", "text",
        shards.text_size(F.col("text")).alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0).cast("long")).alias("text_crc32"),
    )
    return shards.shard_by_bytes(docs, SHARDS).select(
        "doc_id", "size", "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    leaks = decontamination.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return leaks.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document's text is, by a model learned from good and unlabelled ones."""
    docs = _read(spark, folder, "documents")
    return quality_classifier.score_quality(docs, quality_classifier.train(docs, _read(spark, folder, "labels")))


def summarize_manifest(docs: DataFrame) -> DataFrame:
    """A manifest of ``docs`` by source, and whether the texts received agree with it.

    ``docs`` has the columns of documents and ``received_text``.  A row is ``verified`` if
    its digest, made with the text received, leads to the manifest's root.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    # Most texts arrive as they were, and need no second digest.
    differs = ~F.col("text").eqNullSafe(F.col("received_text"))
    leaves = docs.select(
        "doc_id", "source",
        merkle.row_digest(*fields, F.col("text")).alias("leaf"),
        F.when(differs, merkle.row_digest(*fields, F.col("received_text"))).alias("received"),
    )
    proven = merkle.with_proofs(leaves, group="source", key="doc_id", digest="leaf")
    folded = proven.withColumn("folded_root", merkle.fold(F.coalesce("received", "leaf"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(merkle.proof_text(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def find_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five other embeddings with the highest inner product, for every fiftieth one, in steps of 1/256."""
    embeddings = _read(spark, folder, "embeddings").where(is_complete(F.col("embedding")))
    vectors = embeddings.select(F.col("vec_id").alias("id"), in_steps(F.col("embedding"), 256).alias("vector"))
    found = exact_search.most_similar(vectors, F.col("id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row for each.

    Components are counted in steps of 1/1024 from a common offset that makes them
    positive; whitening takes it off again.
    """
    embeddings = _read(spark, folder, "embeddings").where(is_complete(F.col("embedding")))
    steps = F.transform(in_steps(F.col("embedding"), 1024), lambda x: x + 100_000)
    vectors = embeddings.select("vec_id", steps.alias("vector"))
    model = whitening.fit(vectors, components=8)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return vectors.select(
        "vec_id",
        whitening.squared_deviation(F.col("vector"), model).alias("deviation"),
        F.posexplode(whitening.whiten(F.col("vector"), model)).alias("place", "whitened"),
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )
