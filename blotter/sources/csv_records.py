"""Reading CSV files in parallel, although quoted fields may hold line breaks.

A task that starts in the middle of a file can't tell from its own text whether it
starts inside a quoted field.  The number of quotes before it tells: it is odd inside
a field.  So the quotes of each split are counted first, and the counts are added up
along the file.  Then every split is cut into records on its own.  A record that
runs on into later splits belongs to the split where it starts, which gets the rest of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.sinks import checkpoint_root

RECORDS = "record string, is_header boolean"
CSV_OPTIONS = {"escape": '"', "mode": "FAILFAST", "multiLine": "true"}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the files at ``path``, in order within each split."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value"
    )


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bool, pa.Array]]:
    """The lines in pieces of one split: its other columns, whether it is the split's first piece, and the lines."""
    last = None
    for batch in batches:
        splits = batch.column("split").to_numpy()
        files = batch.column("file").dictionary_encode().indices.to_numpy()
        edges = np.flatnonzero((np.diff(splits) != 0) | (np.diff(files) != 0)) + 1
        for i, j in zip([0, *edges], [*edges, len(batch)]):
            if i == j:
                continue
            known = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "value"}
            at = known["file"], known["split"]
            yield known, at != last, batch.column("value").slice(i, j - i)
            last = at


def _odd_lines(lines: pa.Array) -> np.ndarray:
    """Which lines have an odd number of quotes, and so start or end a field with line breaks."""
    return pc.count_substring(lines, '"').to_numpy() % 2 == 1


def _openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of splits that start inside a field: the text up to the end of that record, or all of it."""
    texts: dict[tuple, list[str]] = {}
    closed = set()
    for known, _, lines in _by_split(batches):
        at = known["file"], known["split"]
        if at not in closed:
            odd = np.flatnonzero(_odd_lines(lines))
            texts.setdefault(at, []).extend(lines[: odd[0] + 1 if len(odd) else len(lines)].to_pylist())
            if len(odd):
                closed.add(at)
    if texts:
        rows = [(file, split, "\n".join(text), (file, split) in closed) for (file, split), text in texts.items()]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["file", "split", "opening", "closed"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lines into records.  A split's last record ends with ``rest``, which stands in later splits."""

    def made(records: pa.Array) -> pa.RecordBatch:
        nonlocal at_start
        records = pc.replace_substring_regex(records.cast(pa.string()), r"\r\z", "")
        records = records.filter(pc.not_equal(records, ""))
        flags = np.zeros(len(records), dtype=bool)
        flags[:1] = at_start
        at_start = at_start and not len(records)
        return pa.RecordBatch.from_arrays([records, pa.array(flags)], ["record", "is_header"])

    def finish() -> Iterator[pa.RecordBatch]:
        if unfinished:
            yield made(pa.array(["\n".join([*unfinished, *rest])]))

    unfinished: list[str] = []
    rest: list[str] = []
    inside = skipping = at_start = False
    for known, is_first, lines in _by_split(batches):
        if is_first:
            yield from finish()
            # The opening of a split that starts inside a field went to an earlier one.
            unfinished, inside, skipping = [], known["inside"], known["inside"]
            rest = [] if known["rest"] is None else [known["rest"]]
            at_start = known["split"] == 0
        odd = _odd_lines(lines)
        if skipping:
            closes = np.flatnonzero(odd)
            if not len(closes):
                continue
            lines, odd = lines[closes[0] + 1 :], odd[closes[0] + 1 :]
            inside = skipping = False
        before = (np.cumsum(odd) - odd + inside) % 2 == 1
        starts = np.flatnonzero(~before)
        first = starts[0] if len(starts) else len(lines)
        unfinished += lines[:first].to_pylist()
        if len(starts):
            if unfinished:
                yield made(pa.array(["\n".join(unfinished)]))
                unfinished = []
            inside = bool((odd.sum() + inside) % 2)
            if inside:
                unfinished = lines[starts[-1] :].to_pylist()
                lines, starts = lines[: starts[-1]], starts[:-1]
            if len(starts):
                ends = pa.array(np.append(starts, len(lines)).astype(np.int32))
                yield made(pc.binary_join(pa.ListArray.from_arrays(ends, lines), "\n"))
        else:
            inside = bool((odd.sum() + inside) % 2)
    yield from finish()


def _splits(lines: DataFrame) -> DataFrame:
    """One row for each split: whether it starts ``inside`` a field, and the ``rest`` of its last record."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    along = Window.partitionBy("file").orderBy("split")
    checkpoint_root(lines.sparkSession)
    splits = (
        lines.groupBy("file", "split")
        .agg(F.sum(quotes).alias("quotes"))
        .withColumn("before", F.sum("quotes").over(along.rowsBetween(Window.unboundedPreceding, -1)))
        .select("file", "split", (F.coalesce("before", F.lit(0)) % 2 == 1).alias("inside"))
        .checkpoint()
    )
    opened = splits.where("inside")
    if opened.isEmpty():
        return splits.withColumn("rest", F.lit(None).cast("string"))
    openings = (
        lines.join(F.broadcast(opened.select("file", "split")), ["file", "split"])
        .mapInArrow(_openings, "file string, split long, opening string, closed boolean")
    )
    # A record starts in the last split before its openings that isn't itself filled by one field.
    owner = F.sum(F.when(F.coalesce("closed", F.lit(True)), 1).otherwise(0)).over(along.rowsBetween(Window.unboundedPreceding, 0))
    owned = splits.join(openings, ["file", "split"], "left").withColumn("owner", owner)
    previous = F.when(F.col("closed"), F.col("owner") - 1).otherwise(F.col("owner"))
    rests = (
        owned.where("inside")
        .groupBy("file", previous.alias("owner"))
        .agg(F.array_join(F.array_sort(F.collect_list(F.struct("split", "opening")))["opening"], "\n").alias("rest"))
    )
    return owned.where(F.coalesce("closed", F.lit(True))).join(rests, ["file", "owner"], "left").select("file", "split", "inside", "rest").union(
        owned.where("not closed").select("file", "split", "inside", F.lit(None).cast("string"))
    )


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """The names in the first record; ``_c`` and the position for an empty one."""
    first = spark.read.csv(path, header=False, **CSV_OPTIONS).first()
    return [name or f"_c{i}" for i, name in enumerate(first or ())]


def read_csv_texts(spark: SparkSession, path: str) -> DataFrame:
    """The records of headered CSV files as text columns, read by as many tasks as the files have splits.

    Fields may be quoted and then hold commas, line breaks and doubled quotes.  Empty
    fields are NULL, all other text stays as it is.  Blank lines are skipped, and lines may end
    with a carriage return.  A record with too few or too many fields, or a file with
    another header than the first one, fails the read, as does a missing path.
    """
    names = csv_header(spark, path)
    if not names:
        raise ValueError(f"{path} has no header")
    lines = _lines(spark, path)
    # One row for each split of the input: small, however long the files are.
    records = lines.join(F.broadcast(_splits(lines)), ["file", "split"]).mapInArrow(_records, RECORDS)
    layout = ", ".join(f"f{i} string" for i in range(len(names)))
    fields = records.select("is_header", F.from_csv("record", layout, CSV_OPTIONS).alias("field"))
    cells = [F.nullif(F.col(f"field.f{i}"), F.lit("")) for i in range(len(names))]
    same = F.array(*[F.coalesce(c, F.lit(f"_c{i}")) for i, c in enumerate(cells)]) == F.array(*map(F.lit, names))
    wrong = F.raise_error(F.concat(F.lit("a file has another header: "), F.to_json("field"))).cast("boolean")
    rows = fields.where(F.when(~F.col("is_header"), True).when(same, False).otherwise(wrong))
    return rows.select(*[c.alias(name) for c, name in zip(cells, names)])
