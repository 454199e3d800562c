"""The Merkle manifest against a plain recursive tree, on made-up rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from blotter.llm import jobs, merkle

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def encoded(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of ``nodes`` and, for each, its siblings as [left, right, left, right, ...]."""
    sides: list[list[str]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for at, leaves in enumerate(under):
            start = at - at % 16
            for leaf in leaves:
                sides[leaf] += ["".join(nodes[start:at]), "".join(nodes[at + 1 : start + 16])]
        under = [sum(under[i : i + 16], []) for i in runs]
        nodes = [digest(*nodes[i : i + 16]) for i in runs]
    return nodes[0], sides


def make_rows() -> list[tuple]:
    """Made up: sources of 1, 16, 17, 256, 257 and 4,200 rows, null fields, and a very long text."""
    rows = []
    for source, size in (("b", 1), ("é", 16), ("a", 17), (None, 256), ("", 257), ("B", 4200)):
        for i in range(size):
            text = (None, "", f"Text {i} É", "line\nbreak")[i % 4]
            rows.append((len(rows) * 7, text, None if i % 3 else "en", source, i))
    rows.append((-5, "Word " * 50_000, "en", "b", None))
    return rows


def test_manifest_matches_a_plain_tree(spark):
    rows = make_rows()
    docs = spark.createDataFrame(rows, COLUMNS).repartition(7)
    received = F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text"))
    found = {r["doc_id"]: r for r in jobs.summarize_manifest(docs.withColumn("received_text", received)).collect()}

    by_source = defaultdict(list)
    for row in sorted(rows):
        by_source[row[3]].append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    leaf = lambda r, text: digest(*map(encoded, (r[0], r[3], r[2], r[4], text)))
    trees = [climb([leaf(r, r[1]) for r in by_source[name]]) for name in names]
    root, above = climb([subroot for subroot, _ in trees])
    assert len(found) == len(rows)
    for name, (subroot, sides), top in zip(names, trees, above):
        for row, own in zip(by_source[name], sides):
            proof = own + top
            text = row[1].upper() if row[1] and row[0] % 2 == 0 else row[1]
            node = leaf(row, text)
            for left, right in zip(proof[::2], proof[1::2]):
                node = digest(left, node, right)
            assert tuple(found[row[0]]) == (row[0], leaf(row, row[1]), subroot, root, digest(*proof), node, text == row[1])


def test_repeated_rows_null_keys_and_clashing_names(spark):
    rows = [(1, "x", "s", 7, "own"), (1, "x", "s", 7, "own"), (None, "y", "s", 8, "own"), (2, "z", None, 9, "own")]
    table = spark.createDataFrame(rows, "id long, digest string, group string, tree int, root string")
    table = table.withColumn("digest", F.sha2("digest", 256))
    proven = merkle.with_proofs(table, "group", "id", "digest")
    assert proven.columns == ["id", "digest", "group", "tree", "subroot", "root", "proof"]
    found = proven.withColumn("folded", merkle.fold(F.col("digest"), F.col("proof"))).collect()
    assert len(found) == 4 and all(r["folded"] == r["root"] for r in found)
    assert sorted(r["tree"] for r in found) == [7, 7, 8, 9]
    x, y, z = (hashlib.sha256(c.encode()).hexdigest() for c in "xyz")
    assert {r["root"] for r in found} == {digest(z, digest(y, x, x))}


def test_single_and_no_rows(spark):
    table = spark.createDataFrame([("a", 1, "d" * 64)], "name string, id long, digest string")
    (row,) = merkle.with_proofs(table, "name", "id", "digest").collect()
    assert (row["subroot"], row["root"], row["proof"]) == ("d" * 64, "d" * 64, [])
    assert merkle.with_proofs(table.limit(0), "name", "id", "digest").collect() == []
