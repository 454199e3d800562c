"""CSV files read by many tasks: every record is whole, wherever the splits fall."""

from __future__ import annotations

import csv
import random

import pytest

from blotter.sources.csv_records import read_csv_texts

# Made up for the test: what fields may hold.
PIECES = ["a", "", "two\nlines", '"', ",", "\n", 'say ""hi""', "É\r\nü", "\n\n\n", " x ", "back\\", "'"]


def write_file(path, rows, line_end="\n") -> None:
    with open(path, "w", newline="") as out:
        csv.writer(out, lineterminator=line_end).writerows(rows)


def make_rows(seed: int, count: int) -> list[list[str]]:
    rng = random.Random(seed)
    return [[str(i), "".join(rng.choices(PIECES, k=rng.randrange(6))), rng.choice(PIECES)] for i in range(count)]


@pytest.fixture()
def small_splits(spark, request):
    settings = {"spark.sql.files.maxPartitionBytes": str(request.param), "spark.sql.files.openCostInBytes": "0"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield request.param
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("small_splits, line_end", [(53, "\n"), (900, "\r\n"), (1 << 20, "\n")], indirect=["small_splits"])
def test_records_are_whole_wherever_splits_fall(spark, tmp_path, small_splits, line_end):
    rows = make_rows(small_splits, 60 if small_splits < 100 else 900)
    # One field fills several splits.
    rows.append(["long", "line\n" * 300, "end"])
    half = len(rows) // 2
    write_file(tmp_path / "a.csv", [["Id", "Some Text", "Other"], *rows[:half]], line_end)
    write_file(tmp_path / "b.csv", [["Id", "Some Text", "Other"], *rows[half:]], line_end)
    table = read_csv_texts(spark, str(tmp_path))
    assert table.columns == ["Id", "Some Text", "Other"]
    if small_splits < 1000:
        assert table.rdd.getNumPartitions() > 8
    assert sorted(map(tuple, table.collect()), key=str) == sorted((tuple(v or None for v in row) for row in rows), key=str)


def test_malformed_files_fail(spark, tmp_path):
    write_file(tmp_path / "a.csv", [["x", "y"], ["1", "2"]])
    write_file(tmp_path / "b.csv", [["x", "z"], ["1", "2"]])
    with pytest.raises(Exception, match="another header"):
        read_csv_texts(spark, str(tmp_path)).collect()
    write_file(tmp_path / "b.csv", [["x", "y"], ["1", "2", "3"]])
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv_texts(spark, str(tmp_path)).collect()
    (tmp_path / "b.csv").write_text("\n\nx,y\n\n3,\n")
    assert sorted(map(tuple, read_csv_texts(spark, str(tmp_path)).collect())) == [("1", "2"), ("3", None)]
