"""CSV downloads become extracts without losing text; new extracts are compared with stored ones."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException

from blotter.plans import downloads
from blotter.schemas import RAW_ARREST, RAW_CRIME
from helpers import arrest_rows, as_multiset, crime_rows

# Made up for the test: padding, quotes, line breaks and backslashes in text.
TEXTS = ["M ", " 100  MAIN ST ", 'a "quoted" word', "two\nlines", "two\r\nlines", "back\\slash\\", "a,b", "Ñandú 🚓", "\"", "#1", "x\ry"]


def write_downloads(tables: dict) -> str:
    folder = tempfile.mkdtemp(prefix="blotter-test-csv-")
    for name, df in tables.items():
        df.coalesce(1).write.csv(
            f"{folder}/{name}_next.csv", header=True, escape='"', emptyValue="",
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        )
    return folder


def test_csv_downloads_keep_every_text(spark, output_dir):
    crimes = crime_rows(spark, [dict(dr_no=i, location=t, vict_sex=t, cross_street=None) for i, t in enumerate(TEXTS)])
    arrests = arrest_rows(spark, [dict(report_id=1, address=TEXTS[3])])
    tables = {"crime_2010": crimes, "crime_2020": crimes.limit(0), "arrest_2010": arrests, "arrest_2020": arrests}
    report = {(r.file, r.column_name): r for r in downloads.load_csv_downloads(spark, write_downloads(tables)).collect()}
    assert len(report) == 2 * len(RAW_CRIME) + 2 * len(RAW_ARREST)
    location = report["crime_2010_next", "location"]
    assert (location.position, location.rows, location.filled) == (25, len(TEXTS), len(TEXTS))
    assert location.characters == sum(map(len, TEXTS))
    assert report["crime_2010_next", "dr_no"].characters is None
    assert report["crime_2020_next", "location"].characters == 0
    for name, df in tables.items():
        loaded = spark.read.parquet(f"{output_dir}/extracts/{name}_next.parquet")
        assert loaded.dtypes == df.dtypes
        assert as_multiset(loaded.collect()) == as_multiset(df.collect())


def test_a_missing_download_replaces_nothing(spark, output_dir):
    arrests = arrest_rows(spark, [dict(report_id=1)])
    with pytest.raises(AnalysisException):
        downloads.load_csv_downloads(spark, write_downloads({"arrest_2010": arrests, "arrest_2020": arrests}))
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{output_dir}/extracts/arrest_2010_next.parquet")


def test_a_download_lists_its_changes_and_applies_once(spark, output_dir, write_extracts):
    stored = crime_rows(spark, [
        dict(dr_no=1), dict(dr_no=1), dict(dr_no=2), dict(dr_no=3, crm_cd_2=5, crm_cd_3=None),
        dict(dr_no=4, status="IC"), dict(dr_no=5, status="IC", area=1), dict(dr_no=5, status="AA", area=2),
    ])
    new = crime_rows(spark, [
        dict(dr_no=1), dict(dr_no=3, crm_cd_2=None, crm_cd_3=5), dict(dr_no=4, status="IC ", lat=None),
        dict(dr_no=5, status="IC", area=2), dict(dr_no=5, status="AA", area=1), dict(dr_no=6),
    ])
    arrests = arrest_rows(spark, [dict(report_id=9)])
    folder = write_extracts({"crime_2020_next": new, "arrest_2020_next": arrests})
    root = write_extracts({"crime_2020": stored, "arrest_2020": arrests.limit(0)})
    changes = downloads.apply_download(spark, root, folder).collect()
    assert sorted((r.kind, r.report_number, r.change, r.changed_columns) for r in changes) == [
        ("arrest", 9, "added", []),
        ("crime", 2, "removed", []),
        ("crime", 3, "changed", ["crm_cd_2", "crm_cd_3"]),
        ("crime", 4, "changed", ["status", "lat"]),
        ("crime", 6, "added", []),
    ]
    assert as_multiset(spark.read.parquet(f"{root}/crime_2020.parquet").collect()) == as_multiset(new.collect())
    assert downloads.apply_download(spark, root, folder).count() == 0


def test_extracts_are_replaced_by_the_downloads_beside_them(spark, write_extracts):
    old, new = crime_rows(spark, [dict(dr_no=1)]), crime_rows(spark, [dict(dr_no=2)])
    arrests = arrest_rows(spark, [dict(report_id=9)])
    folder = write_extracts({"crime_2020": old, "crime_2020_next": new, "arrest_2020": arrests, "arrest_2020_next": arrests})
    assert sorted((r.report_number, r.change) for r in downloads.update_extracts(spark, folder).collect()) == [(1, "removed"), (2, "added")]
    assert spark.read.parquet(f"{folder}/crime_2020.parquet").first()["dr_no"] == 2
    assert spark.read.parquet(f"{folder}/crime_2020_next.parquet").first()["dr_no"] == 2


def test_types_are_found_from_all_values(spark):
    # Made up for the test: texts of each type, and texts that only look like one.
    columns = {
        "bigint": ["0", "-12", "123456789012345678", None],
        "double": ["1", "0.50", "-1.0E-4", None],
        "date": ["2020-02-29", "1999-12-31", None, None],
        "timestamp_ntz": ["2020-02-29T23:59:00.000", "02/29/2020 12:05:00 AM", "12/31/1999 12:00:00 PM", None],
        "string": ["0030", "1", None, None],
        "string 2": ["2021-02-29", "2020-01-01", None, None],
        "string 3": [" 1", "2", "3", "4"],
        "string 4": [None] * 4,
        "string 5": ["1234567890123456789x", "1", "1", "1"],
    }
    table = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns))
    assert downloads.find_types(table) == {c: c.split()[0] for c in columns}
    times = table.select(downloads._typed_readings(table["timestamp_ntz"])["timestamp_ntz"].cast("string"))
    assert [r[0] for r in times.collect()] == ["2020-02-29 23:59:00", "2020-02-29 00:05:00", "1999-12-31 12:00:00", None]
    counts = [tuple(r) for r in downloads.distinct_counts(table).orderBy("position").collect()]
    assert counts[0] == (1, 3, 3) and counts[7] == (8, 0, 0) and counts[8] == (9, 4, 2)
