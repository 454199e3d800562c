"""Finding benchmark text in training documents, by winnowing.

The words of a text give a hash for each run of a few words.  Of every window of
such hashes, only the smallest is kept as a fingerprint.  Two texts that share a
window's words also share its fingerprint, so no shared window is missed, while
most hashes never leave their document.  Documents that share a fingerprint with
a benchmark item are read again: around each place with such a hash, the words
are compared with the item's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import settle
from blotter.operators.linking import MAX_BROADCAST_ROWS, bounded_broadcast

#: Words that an item and a document must share in a row; a shorter item counts as a whole.
WINDOW = 10
#: Words in a hashed run.
RUN = 5
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case; none for null."""
    # lower() would change letters beyond ASCII, too.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, LETTERS, LETTERS.lower()))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), NOT_IN_WORDS), "")


def with_runs(texts: DataFrame, run: int, name: str = "runs") -> DataFrame:
    """Add the column ``name``, the hash of each ``run`` words in a row, to texts with ``codes``."""
    codes = F.col("codes")
    return texts.withColumn(name, F.when(F.size(codes) < run, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(codes) - run), lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(run)]))
    ))


def with_codes(texts: DataFrame) -> DataFrame:
    """Add ``codes``, the hash of each word, to texts with ``words``."""
    return texts.withColumn("codes", F.transform("words", lambda w: F.xxhash64(w)))


def fingerprints(runs: Column, window: int) -> Column:
    """The smallest hash of each ``window`` hashes in a row, each once."""
    lowest = lambda i: F.least(*[F.get(runs, i + k) for k in range(window)]) if window > 1 else F.get(runs, i)
    return F.when(F.size(runs) < window, F.array().cast("array<bigint>")).otherwise(
        F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(runs) - window), lowest))
    )


def item_windows(items: DataFrame, run: int) -> DataFrame:
    """Every window of the items (item_id, words, length), with its fingerprint and the fingerprint's place in it."""
    places = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    windows = items.select("item_id", F.explode(F.transform(places, lambda i: F.slice("words", i, F.col("length")))).alias("words"))
    return with_runs(with_codes(windows), run).select(
        "item_id",
        F.col("words").alias("window"),
        F.array_min("runs").alias("fingerprint"),
        (F.array_position("runs", F.array_min("runs")) - 1).cast("int").alias("place"),
    )


def _sharing(docs: DataFrame, windows: DataFrame, shortest: dict[int, int]) -> DataFrame:
    """The documents that share fingerprints with the windows, and which: (doc_id, shared)."""
    texts = with_codes(docs.select("doc_id", words_of(F.col("text")).alias("words")))
    for run in shortest:
        texts = with_runs(texts, run, f"runs_{run}")
    # The smallest hash of a long window is also that of every shorter window around it.
    prints = [fingerprints(F.col(f"runs_{run}"), length - run + 1) for run, length in shortest.items()]
    return settle(
        texts.select("doc_id", F.explode(F.concat(*prints)).alias("fingerprint"))
        .join(bounded_broadcast(windows.select("fingerprint").distinct()), "fingerprint")
        .groupBy("doc_id")
        .agg(F.collect_set("fingerprint").alias("shared"))
    )


def _hits(docs: DataFrame, windows: DataFrame, shortest: dict[int, int], window: int) -> DataFrame:
    """Where the windows occur: (doc_id, start, length, item_id)."""

    def places(run: int) -> Column:
        """Each place with a shared run, and the words on both sides as far as a window around it can reach."""
        runs, reach = F.col(f"runs_{run}"), window - run if run == min(RUN, window) else 0
        near = lambda i: F.struct(
            i.alias("at"),
            F.get(runs, i).alias("fingerprint"),
            F.least(i, F.lit(reach)).alias("lead"),
            F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.lit(run + 2 * reach)).alias("around"),
        )
        all_places = F.when(F.size(runs) > 0, F.sequence(F.lit(0), F.size(runs) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(F.filter(all_places, lambda i: F.array_contains("shared", F.get(runs, i))), near)

    read_again = docs.join(bounded_broadcast(_sharing(docs, windows, shortest), MAX_BROADCAST_ROWS), "doc_id")
    texts = with_codes(read_again.select("doc_id", "shared", words_of(F.col("text")).alias("words")))
    for run in shortest:
        texts = with_runs(texts, run, f"runs_{run}")
    found = texts.select("doc_id", F.explode(F.concat(*map(places, shortest))).alias("found")).select("doc_id", "found.*")
    before = F.col("lead") - F.col("place")
    same = F.slice("around", F.greatest(before, F.lit(0)) + 1, F.size("window")) == F.col("window")
    return (
        found.join(bounded_broadcast(windows, MAX_BROADCAST_ROWS), "fingerprint")
        .where((before >= 0) & same)
        .select("doc_id", (F.col("at") - F.col("place")).alias("start"), F.size("window").alias("length"), "item_id")
    )


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the words of ``docs`` (doc_id, text) that lie in a window of ``items`` (item_id, text).

    A window is ``window`` words in a row of an item; an item with fewer words is
    one window.  Other columns are ignored.  Returns doc_id, n_words, n_hit (words
    inside any occurrence of a window) and items (the ids of the items found, as
    ordered strings).  Null and empty texts have no words.  Rows with the same
    doc_id are one document in the count of hits.  However many lengths the items
    have, the documents are searched once, and those that share fingerprints are
    read again.
    """
    docs = docs.select("doc_id", "text")
    items = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    items = settle(items.withColumn("length", F.least(F.size("words"), F.lit(window))))
    # Windows too short for a whole run are hashed as they are.
    run = F.least("length", F.lit(RUN))
    shortest = {r.run: r.length for r in items.groupBy(run.alias("run")).agg(F.min("length").alias("length")).collect()}
    shortest = shortest or {min(RUN, window): window}
    windows = settle(reduce(DataFrame.union, [item_windows(items.where(run == r), r) for r in shortest]))

    spans = F.transform("spans", lambda s: F.sequence(s.start, s.start + s.length - 1))
    leaks = (
        _hits(docs, windows, shortest, window).groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .select("doc_id", F.size(F.array_distinct(F.flatten(spans))).cast("long").alias("n_hit"), F.array_sort("items").alias("items"))
    )
    return (
        docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
