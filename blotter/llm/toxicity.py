"""Scoring how toxic a text is, by logistic regression on hashed word n-grams.

Features are the words of a text, its pairs of neighbouring words and its pairs
with one word between them, each hashed to 32 bits; a feature counts once for a
text.  The model learns by follow-the-regularised-leader with per-coordinate
rates.  Its L1 term leaves all but a few weights at zero, so the model is a
short list, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.labels import held_out, training_sample
from blotter.llm.words import NOT_ALPHANUMERIC, byte_values, distinct, find_words, mix, ngrams, sliced

#: The model learns from about so many labelled documents.
TRAINING_ROWS = 6000
PASSES = 4
RATE, SMOOTHING, L1, L2 = 4.0, 1.0, 5.0, 0.0
SIEVE_BITS = 20


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of the text and 32-bit hash of each feature, repeats included."""
    words = find_words(texts, byte_values(NOT_ALPHANUMERIC, fold_case=True))
    pairs, at = ngrams(words, 2)
    apart = np.flatnonzero(words.text[:-2] == words.text[2:]) if len(words.text) > 2 else np.zeros(0, np.int64)
    skips = mix(words.hashes[apart] ^ mix(words.hashes[apart + 2]))
    found = np.concatenate([words.hashes, pairs, skips])
    text = np.concatenate([words.text, words.text[at], words.text[apart]])
    return text, (found >> np.uint64(32)).astype(np.uint32)


@dataclass(frozen=True)
class Model:
    """The weights that aren't zero, ordered by feature, and the constant term."""

    features: np.ndarray
    weights: np.ndarray
    constant: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        total = np.full(len(texts), self.constant)
        if len(self.features):
            low = np.uint32((1 << SIEVE_BITS) - 1)
            sieve = np.zeros(1 << SIEVE_BITS, dtype=bool)
            sieve[self.features & low] = True
            text, found = features(texts)
            near = sieve[found & low]
            text, found = text[near], found[near]
            at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            hit = self.features[at] == found
            once = np.unique(text[hit] * len(self.features) + at[hit])
            np.add.at(total, once // len(self.features), self.weights[once % len(self.features)])
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def learn(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit the model on each text's distinct features, in the given order."""
    if not len(rows):
        return Model(np.zeros(0, np.uint32), np.zeros(0), 0.0)
    names, index = np.unique(np.concatenate(rows), return_inverse=True)
    ends = np.cumsum([len(r) for r in rows])
    index = index.astype(np.int32)
    # The last coordinate is the constant term; it has no L1 term.
    z, n = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    l1 = np.append(np.full(len(names), L1), 0.0)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0)
        return -pull / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    for _ in range(PASSES):
        for i, label in enumerate(labels):
            at = np.append(index[ends[i] - len(rows[i]) : ends[i]], len(names))
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / RATE * w
            n[at] += slope * slope
    w = weights(slice(None))
    used = np.flatnonzero(w[:-1])
    return Model(names[used], w[used], float(w[-1]))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        text, found = features(batch.column("text"))
        rows = [distinct(r).tobytes() for r in _split(text, found, len(batch))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("turn"), batch.column("label"), pa.array(rows, pa.binary())], ["turn", "label", "features"]
        )


def _split(text: np.ndarray, found: np.ndarray, n: int) -> list[np.ndarray]:
    order = np.argsort(text, kind="stable")
    return np.split(found[order], np.cumsum(np.bincount(text, minlength=n))[:-1])


def _fit(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by("turn")
    rows = [np.frombuffer(x.as_py(), np.uint32) for x in examples["features"]]
    model = learn(rows, examples["label"].to_numpy())
    return pa.table({
        "feature": np.append(model.features.astype(np.int64), -1),
        "weight": np.append(model.weights, model.constant),
    })


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> Model:
    """Learn from about ``rows`` labelled documents outside the test fold.

    Without any, every score is one half.
    """
    examples = training_sample(docs, labels, label, rows).mapInArrow(_examples, "turn long, label int, features binary")
    fitted = examples.withColumn("model", F.lit(label)).groupBy("model").applyInArrow(_fit, "feature long, weight double").toPandas()
    fitted = fitted.sort_values("feature")
    used = fitted[fitted.feature >= 0]
    constant = float(fitted.weight[fitted.feature < 0].sum())
    return Model(used.feature.to_numpy(np.uint32), used.weight.to_numpy(), constant)


def score_toxicity(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, held_out (whether labels of this document stay unused in
    training), score (0 to 1) and predicted (1 from ``threshold`` on).  A null or
    empty text has the score of the constant term.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            score = pa.array(model.score(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), score], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
