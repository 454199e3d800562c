"""Rejecting documents by simple rules and by how unusual their rule statistics are.

An isolation forest splits the statistics of some documents at random values
again and again.  An unusual document ends up alone after few splits, so a
short mean path marks it.  Some trees look at a single statistic, so that one that
is far off isn't hidden by the others.  The rest look at all of them, and find what is
unusual only in combination.  Below which path length a document is
rejected is read off labelled documents, for each statistic and for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.labels import all_labelled, training_sample
from blotter.llm.statistics import rule_statistics
from blotter.llm.words import sliced, slices

SHARES = 7
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MINIMUM_WORDS = 50
MAXIMUM_REPEATED = 50  # percent of the words

#: The forest grows on about so many labelled documents; its thresholds follow from all of them.
TRAINING_ROWS = 6000
TREES, TREE_ROWS = 100, 64  # for each statistic
#: Share of the labelled good documents that each threshold may reject.
GOOD_REJECTED = 0.0005
EULER = 0.5772156649


def shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The statistics as shares that don't depend on a text's length, a row for each text."""
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    return np.stack([
        counts["word_chars"] / words,
        counts["n_symbols"] / chars,
        counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        counts["n_repeat_words"] / words,
        counts["n_capitals"] / chars,
        counts["n_marks"] / chars,
        counts["n_digits"] / chars,
    ], axis=1)


def expected_path(n: np.ndarray | int) -> np.ndarray:
    """Mean path length to a row in a random tree over ``n`` rows."""
    n = np.asarray(n, dtype=float)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + EULER) - 2 * (n - 1) / np.maximum(n, 1), 0.0)


@dataclass(frozen=True)
class Forest:
    """Random trees as arrays (group, tree, node); the children of node i are 2i + 1 and 2i + 2.

    Each statistic has a group of trees of its own; the last group looks at all statistics.
    """

    value: np.ndarray  # where a node splits; NaN in a leaf
    column: np.ndarray  # the statistic that it splits
    path: np.ndarray  # path length that a row has if it ends here
    thresholds: np.ndarray  # a shorter mean path over a group's trees is unusual

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over each group's trees."""
        lengths = np.zeros((len(rows), len(self.thresholds)))
        for group, (values, columns, paths) in enumerate(zip(self.value, self.column, self.path)):
            own, back = rows, slice(None)
            if group < rows.shape[1]:
                # Many texts share a value, such as no symbols at all.
                one, back = np.unique(rows[:, group], return_inverse=True)
                own = np.repeat(one[:, None], rows.shape[1], axis=1)
            total, each = np.zeros(len(own)), np.arange(len(own))
            for value, column, path in zip(values, columns, paths):
                at = np.zeros(len(own), dtype=np.int64)
                while (inner := ~np.isnan(value[at])).any():
                    at = np.where(inner, 2 * at + 1 + (own[each, column[at]] >= value[at]), at)
                total += path[at]
            # Hundredths are enough, and bound the number of different lengths.
            lengths[:, group] = np.round(total / len(values), 2)[back]
        return lengths

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """How far each row is from being unusual; below 0 it is."""
        return (self.path_lengths(rows) - self.thresholds).min(axis=1)


def grow(rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 0) -> Forest:
    """Grow ``trees`` random trees for each column and for all together, each on some of ``rows``."""
    random = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(max(tree_rows, 2))))
    groups = [[column] for column in range(rows.shape[1])] + [list(range(rows.shape[1]))]
    shape = (len(groups), trees, (1 << (depth + 1)) - 1)
    value, column, path = np.full(shape, np.nan), np.zeros(shape, dtype=np.int64), np.zeros(shape)
    for group, allowed in enumerate(groups):
        for tree in range(trees):
            waiting = [(0, 0, rows[random.permutation(len(rows))[:tree_rows]])]
            while waiting:
                node, level, own = waiting.pop()
                path[group, tree, node] = level + expected_path(len(own))
                varied = [c for c in allowed if len(own) and own[:, c].min() < own[:, c].max()]
                if level < depth and varied:
                    column[group, tree, node] = c = varied[random.integers(len(varied))] if len(varied) > 1 else varied[0]
                    value[group, tree, node] = split = random.uniform(own[:, c].min(), own[:, c].max())
                    below = own[:, c] < split
                    waiting += [(2 * node + 1, level + 1, own[below]), (2 * node + 2, level + 1, own[~below])]
    return Forest(value, column, path, np.full(len(groups), -np.inf))


def calibrate(forest: Forest, lengths: pd.DataFrame, rejected: float = GOOD_REJECTED) -> Forest:
    """Set the thresholds that tell the labelled bad rows from the good ones best.

    ``lengths`` has the numbers of good and bad rows for each group of trees and mean
    path length.  At most the share ``rejected`` of the good ones may fall below
    each threshold.  A group that can't tell them apart rejects nothing.
    """
    thresholds = np.full(len(forest.thresholds), -np.inf)
    for column, counts in lengths.sort_values("length").groupby("statistic"):
        cuts, good, bad = (counts[c].to_numpy() for c in ("length", "good", "bad"))
        if good.any() and bad.any():
            below_good, below_bad = np.cumsum(good) / good.sum(), np.cumsum(bad) / bad.sum()
            gain = np.where(below_good <= rejected, below_bad - below_good, 0)
            best = int(np.argmax(gain))
            if gain[best] > 0:
                thresholds[column] = (cuts[best] + cuts[min(best + 1, len(cuts) - 1)]) / 2 + 1e-9
    return replace(forest, thresholds=thresholds)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        rows = shares(rule_statistics(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("turn"), batch.column("label"), pa.array(list(rows), pa.list_(pa.float64()))],
            ["turn", "label", "shares"],
        )


def _count_lengths(forest: Forest):
    """How many good and bad rows have each path length, by statistic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            good = batch.column("label").to_numpy() == 1
            for column, lengths in enumerate(forest.path_lengths(shares(rule_statistics(batch.column("text")))).T):
                own, at = np.unique(lengths, return_inverse=True)
                counts = [np.bincount(at[kind], minlength=len(own)) for kind in (good, ~good)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), column)), pa.array(own), *map(pa.array, counts)],
                    ["statistic", "length", "good", "bad"],
                )

    return run


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> Forest:
    """Grow a forest on about ``rows`` labelled documents and calibrate it on all (label 1: good).

    Documents of the test fold are left out.  Without labels of both kinds, no
    document is unusual.
    """
    known = training_sample(docs, labels, label, rows).mapInArrow(_measure, "turn long, label int, shares array<double>")
    known = known.toPandas().sort_values("turn")
    forest = grow(np.array(known.shares.to_list()).reshape(len(known), SHARES))
    # There are few different path lengths, however many documents there are.
    lengths = (
        all_labelled(docs, labels, label)
        .mapInArrow(_count_lengths(forest), "statistic long, length double, good long, bad long")
        .groupBy("statistic", "length")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    return calibrate(forest, lengths.toPandas())


def screen_documents(docs: DataFrame, forest: Forest) -> DataFrame:
    """Judge every document by the base rules and the forest.

    ``docs`` has doc_id and text; other columns are ignored.  Returns doc_id, the
    counts in ``COUNTS``, margin (how far it is from being unusual), base_failed (under 50 words, or more than
    half of the words in repeated phrases) and kept.  Null, empty and blank
    texts have no words and fail.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            counts = rule_statistics(batch.column("text"))
            columns = [batch.column("doc_id"), *(pa.array(counts[c]) for c in COUNTS)]
            margin = pa.array(forest.margin(shares(counts)))
            yield pa.RecordBatch.from_arrays([*columns, margin], ["doc_id", *COUNTS, "margin"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", margin double"
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * MAXIMUM_REPEATED
    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(run, schema)
        .withColumn("base_failed", (F.col("n_words") < MINIMUM_WORDS) | repeated)
        .withColumn("kept", ~F.col("base_failed") & (F.col("margin") >= 0))
    )


def passes(text: Column, forest: Forest) -> Column:
    """Whether ``screen_documents`` would keep a document with this text."""

    @F.arrow_udf("boolean")
    def run(texts: pa.Array) -> pa.Array:
        kept = [np.zeros(0, dtype=bool)]
        for i, j in slices(texts):
            counts = rule_statistics(texts.slice(i, j - i))
            failed = (counts["n_words"] < MINIMUM_WORDS) | (counts["n_repeat_words"] * 100 > counts["n_words"] * MAXIMUM_REPEATED)
            kept.append(~failed & (forest.margin(shares(counts)) >= 0))
        return pa.array(np.concatenate(kept))

    return run(text)
