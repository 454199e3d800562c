"""Hashes that a good part of all documents hold, such as those of a passage that every page of a site has.

Operators that bring equal hashes together treat these apart, so that none of them gathers
a good part of the corpus in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes count as common if at least LEAST of about SAMPLE documents hold them.  What is missed
#: costs time, but changes no result.
SAMPLE, LEAST = 2048, 8


def common_hashes(docs: DataFrame, hashes_of) -> np.ndarray:
    """The common ones among the hashes that ``hashes_of`` lists for each text, once each and in order.

    ``hashes_of`` maps Arrow batches of ``docs`` to doc_id and hashes.
    """
    grain = 1 << 40
    share = min(1.0, SAMPLE / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("common")), F.lit(grain)) < grain * share)
    found = (
        drawn.mapInArrow(hashes_of, "doc_id long, hashes array<long>")
        .select(F.explode("hashes").alias("hash"))
        .groupBy("hash")
        .count()
        .where(F.col("count") >= LEAST)
    )
    return np.sort(np.array([r["hash"] for r in found.collect()], dtype=np.int64).view(np.uint64))


def places_in(common: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each of ``hashes`` stands among the common ones; -1 if it isn't common."""
    if not len(common):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    return np.where(common[at] == hashes, at, -1)
