"""Scoring text quality from trusted good documents and unlabelled ones.

Bad documents come in ever new kinds, so none are shown to the model.  It
learns from good ones, from a sample of the corpus and from the share of good
documents in it.  With these, the risk of a classifier can be estimated without
any negative example.  The part that stands for the negatives can't truly be
below zero; where its estimate is, the model has begun to overfit, and the step
goes the other way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.labels import corpus_sample, held_out, training_sample
from blotter.llm.statistics import per_text, recurring, rule_statistics
from blotter.llm.words import byte_values, find_words, sliced

#: The model learns from about so many good documents, and as many of the whole corpus.
TRAINING_ROWS = 6000
HIDDEN, STEPS, BATCH, RATE, DECAY = 24, 1500, 512, 0.01, 1e-4


def profile(texts: pa.Array) -> np.ndarray:
    """Shares of kinds of characters, of repetition and of word lengths, a row for each text."""
    counts = rule_statistics(texts)
    words = find_words(texts, byte_values(fold_case=True))
    n_words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    length = (words.ends - words.starts).astype(float)
    _, later = recurring(words.text, words.hashes)
    long, short = length > 12, length <= 2
    of_words = lambda marked: np.bincount(words.text[marked], minlength=len(texts)) / n_words
    ends_in_letter = (words.data[words.ends - 1] | 0x20) - 0x61 < 26 if len(words.ends) else np.zeros(0, dtype=bool)
    return np.stack([
        np.log(counts["word_chars"] / n_words + 1),
        np.sqrt(counts["n_symbols"] / chars),
        np.sqrt(counts["n_marks"] / chars),
        np.sqrt(counts["n_digits"] / chars),
        np.sqrt(counts["n_capitals"] / chars),
        np.sqrt(counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1)),
        np.sqrt(counts["n_repeat_words"] / n_words),
        of_words(later) / np.log(n_words + 2),
        of_words(long),
        of_words(short),
        of_words(ends_in_letter),
        per_text(words, words.data >= 0xC0) / chars,
        1 / np.sqrt(n_words),
    ], axis=1)


@dataclass(frozen=True)
class Model:
    """A network with one hidden layer over standardised profiles."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability that a text is good."""
        w1, b1, w2, b2 = self.weights
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(np.tanh(x @ w1 + b1) @ w2 + b2, -35, 35)))


def learn(good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0) -> Model:
    """Minimise the non-negative risk; ``prior`` is the share of good rows among the unlabelled."""
    random = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    good, unlabelled = (np.clip((x - mean) / scale, -8, 8) for x in (good, unlabelled))
    w = [random.normal(0, 1 / np.sqrt(good.shape[1]), (good.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
    for step in range(1, STEPS + 1):
        x = np.concatenate([good[random.integers(len(good), size=BATCH)], unlabelled[random.integers(len(unlabelled), size=BATCH)]])
        hidden = np.tanh(x @ w[0] + w[1])
        p = 1 / (1 + np.exp(-np.clip(hidden @ w[2] + w[3], -35, 35)))
        as_bad = -np.log(np.maximum(1 - p, 1e-12))
        negative = as_bad[BATCH:].mean() - prior * as_bad[:BATCH].mean()
        # Slopes of the loss by the output: p - 1 if taken for good, p if taken for bad.
        slope = np.concatenate([-prior * p[:BATCH], p[BATCH:]]) / BATCH
        if negative >= 0:
            slope[:BATCH] += prior * (p[:BATCH] - 1) / BATCH
        else:
            slope = -slope
        back = np.outer(slope, w[2]) * (1 - hidden**2)
        slopes = [x.T @ back + DECAY * w[0], back.sum(axis=0), hidden.T @ slope + DECAY * w[2], np.array([slope.sum()])]
        rate = RATE * (1 - step / (STEPS + 1))
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            w[i] -= rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, tuple(w))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, rounds: int = 2) -> float:
    """The share of good rows among the unlabelled; both come in random order.

    A model learned from one half of the rows scores the other.  Above any score,
    the unlabelled rows hold at least their good ones, so the share is at most
    the ratio of unlabelled to good rows there.  It comes close where hardly any
    bad row scores as high.
    """
    other_good, other = (x[1::2] if len(x) > 1 else x for x in (good, unlabelled))
    prior = 0.5
    for _ in range(rounds):
        model = learn(good[::2], unlabelled[::2], prior)
        known, scores = model.score(other_good), model.score(other)
        # Half of the good rows lie above the highest cut, enough for a steady ratio.
        cuts = np.quantile(known, np.linspace(0, 0.5, 100))
        ratio = min((scores >= cut).mean() / (known >= cut).mean() for cut in cuts)
        prior = float(np.clip(ratio, 1 / len(unlabelled), 1))
    return prior


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        rows = pa.array(list(profile(batch.column("text"))), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("turn"), rows], ["turn", "profile"])


def _collect_profiles(texts: DataFrame) -> np.ndarray:
    rows = texts.select("text", "turn").mapInArrow(_profiles, "turn long, profile array<double>").toPandas()
    return np.array(rows.sort_values("turn").profile.to_list())


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> Model | None:
    """Learn from about ``rows`` documents labelled good and as many of the whole corpus.

    Both samples lie outside the test fold.  The second is drawn whether or not
    its documents have labels, and the share of good ones in it is estimated
    from the texts; labels of bad documents aren't used.  Without any good
    document there is no model.
    """
    good = _collect_profiles(training_sample(docs, labels.where(F.col(label).cast("int") == 1), label, rows))
    if not len(good):
        return None
    unlabelled = _collect_profiles(corpus_sample(docs, rows))
    return learn(good, unlabelled, estimate_prior(good, unlabelled))


def score_quality(docs: DataFrame, model: Model | None, threshold: float = 0.3) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, held_out (whether labels of this document stay unused in
    training), score (0 to 1, higher for better text) and predicted (1 from
    ``threshold`` on).  Null and empty texts are scored as texts without words;
    without a model, every score is one half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            score = model.score(profile(batch.column("text"))) if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
