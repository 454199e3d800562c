"""A Merkle tree over a table, so that any row can be checked against a single digest.

The rows of each group form a tree, and the groups' roots form one more tree on
top.  Sixteen neighbouring digests are hashed into their parent.

Rows are numbered and dealt out in aligned blocks of 256.  A block keeps each level
of its part of the tree as one string, the hex digests of all nodes one behind
another.  As digests have a fixed width, a parent is the hash of a substring, and a
node's siblings are the substrings on either side of it.  The blocks' top digests are
the leaves of the next round, which is 256 times smaller.  No task ever holds more
than some blocks, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import settle
from blotter.operators.linking import bounded_broadcast
from blotter.operators.ranking import with_rank

FANOUT = 16
#: Levels that a block climbs; it holds FANOUT to the power of LEVELS digests.
LEVELS = 2
BLOCK = FANOUT**LEVELS
#: Characters of a digest.
WIDTH = 64


def row_digest(*fields: Column) -> Column:
    """The digest of a row's fields, each with its length in front, so that no two rows read alike."""
    texts = [field.cast("string") for field in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def _parents(level: Column) -> Column:
    """The level above: a digest for each run of FANOUT digests."""
    run = FANOUT * WIDTH
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / run).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each block of ``nodes`` (tree, at, digest, row) with its levels as strings.

    A level above a tree's root is null.
    """
    blocks = (
        nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"))
        .withColumn("level_0", F.array_join("nodes.digest", ""))
        .withColumn("alone", (F.col("block") == 0) & (F.length("level_0") < BLOCK * WIDTH))
    )
    for i in range(LEVELS):
        below = F.col(f"level_{i}")
        blocks = blocks.withColumn(f"level_{i + 1}", F.when(~(F.col("alone") & (F.length(below) == WIDTH)), _parents(below)))
    return blocks.withColumn("top", F.coalesce(*[f"level_{i}" for i in reversed(range(LEVELS + 1))]))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees of ``nodes``: the blocks of each round, and (tree, root)."""
    rounds = []
    while True:
        blocks = settle(_blocks(nodes))
        rounds.append(blocks)
        if blocks.where("block > 0").isEmpty():
            return rounds, blocks.select("tree", F.col("top").alias("root"))
        nodes = blocks.select("tree", F.col("block").alias("at"), F.col("top").alias("digest"), F.lit(None).alias("row"))


def _siblings(level: int, at: Column) -> Column:
    """The other digests in the run of the block's node ``at``, as text on its left and right; null above the root."""
    node = F.floor(at / FANOUT**level)
    place = node % FANOUT
    text = F.col(f"level_{level}")
    left = F.substring(text, (node - place) * WIDTH + 1, place * WIDTH)
    right = F.substring(text, (node + 1) * WIDTH + 1, (FANOUT - 1 - place) * WIDTH)
    return F.when(F.col(f"level_{level + 1}").isNotNull(), F.struct(left.alias("left"), right.alias("right")))


def _prove(rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf of the trees with its proof, which ends with the one given in ``roots`` (tree, root, proof)."""
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        nodes = blocks.join(above, ["tree", "block"]).select("*", F.posexplode("nodes").alias("place", "node"))
        own = F.array_compact(F.array(*[_siblings(level, F.col("place")) for level in range(LEVELS)]))
        leaves = nodes.select("tree", "root", "node.*", F.concat(own, "proof").alias("proof"))
        above = leaves.select("tree", "root", F.col("at").alias("block"), "proof")
    return leaves


def with_proofs(rows: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """Add to each row its group's root ``subroot``, the ``root`` of all, and the ``proof`` that leads there.

    Within a group, rows ascend by ``key``; groups ascend by name (text by its
    bytes).  A null group is one of its own and comes first, as does a null key.
    Rows that share a key are ordered by ``digest``, and repeated rows are leaves of
    their own.  ``proof`` lists, from the row up to the root, what stands ``left``
    and ``right`` of its ancestor among that one's siblings; see ``fold``.  Other columns stay,
    but for those named like results.  An empty table has no root and gives no rows.
    """
    rows = rows.drop("subroot", "root", "proof")
    # The digests are settled first: sorting reads its input twice.
    leaves = settle(
        rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    )
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest").asc()]
    ranked = with_rank(leaves, order, "rank", "long")
    groups = ranked.groupBy("group").agg(F.min("rank").alias("first"))
    groups = with_rank(groups, [F.col("first").asc()], "tree", "long").withColumnRenamed("group", "name")
    nodes = ranked.join(bounded_broadcast(groups), F.col("group").eqNullSafe(F.col("name")))
    rounds, subroots = _grow(nodes.select("tree", (F.col("rank") - F.col("first")).alias("at"), "digest", "row"))

    top = subroots.select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), F.col("root").alias("digest"), F.lit(None).alias("row")
    )
    top_rounds, root = _grow(top)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    proven = _prove(top_rounds, root.withColumn("proof", nothing))
    leaves = _prove(rounds, proven.select((F.col("at") + 1).alias("tree"), F.col("digest").alias("root"), "proof"))
    found = root.first()
    return leaves.select(
        "row.*", F.col("root").alias("subroot"), F.lit(found and found["root"]).cast("string").alias("root"), "proof"
    )


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's ``digest`` leads to; any change of the row changes it."""
    return F.aggregate(proof, digest, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def proof_text(proof: Column) -> Column:
    """All siblings of a proof in order, as one text."""
    return F.array_join(F.transform(proof, lambda side: F.concat(side["left"], side["right"])), "")
