"""Edge cases: unreadable times, header clashes, quoting, overflow, key checks,
NULL areas, rule boundaries and header-only files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, IntegerType

from blotter.functions.datetime import clock_time_class, date_layout, wall_clock_timestamp
from blotter.functions.numeric import percent_label
from blotter.operators import cleaning, quality
from blotter.plans import checks, grid, publish, scorecard
from blotter.sources.extracts import read_csv_extract
from helpers import arrest_rows, crime_rows


def stamp(spark, date_text, time_text):
    df = spark.createDataFrame([(date_text, time_text)], "d string, t string")
    return df.select(wall_clock_timestamp("d", "t").alias("ts")).first().ts


@pytest.mark.parametrize("bad", ["2401", "1275", "12345", "ab"])
def test_unreadable_clock_time_stops_the_job(spark, bad):
    with pytest.raises(Exception, match="unreadable clock time"):
        stamp(spark, "2020-01-01", bad)


def test_unreadable_date_stops_the_job(spark):
    with pytest.raises(Exception, match="unreadable date text"):
        stamp(spark, "2020/01/01", "1200")


def test_null_date_with_midnight_is_null(spark):
    assert stamp(spark, None, "2400") is None
    assert stamp(spark, "2020-12-31", None) is None
    assert stamp(spark, "2020-12-31", "2400") == dt.datetime(2021, 1, 1)


def test_bad_time_on_dropped_rows_does_not_fail(spark):
    crimes = crime_rows(spark, [dict(dr_no=1), dict(dr_no=2, vict_sex="X", time_occ="9999")])
    assert [r.dr_no for r in cleaning.clean_crime_rows(crimes).collect()] == [1]
    arrests = arrest_rows(spark, [dict(report_id=1), dict(report_id=2, age=200, arrest_time="ab")])
    assert [r.report_id for r in cleaning.clean_arrest_rows(arrests).collect()] == [1]


def test_headers_differing_by_a_space_become_one_column(spark):
    a = spark.createDataFrame([(1,)], "`AREA ` int")
    b = spark.createDataFrame([(2,)], "AREA int")
    out = cleaning.normalize_headers(cleaning.union_by_position(a, b))
    assert out.columns == ["AREA"]
    assert sorted(r.AREA for r in out.collect()) == [1, 2]


def test_headers_colliding_after_deleting_spaces_fail(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, ab int")
    with pytest.raises(ValueError, match="'a b' and 'ab'"):
        cleaning.normalize_headers(df)


def test_excluding_an_unknown_column_fails(spark):
    df = spark.createDataFrame([(1, 2)], "x int, y int")
    assert cleaning.exclude_columns(df, "y").columns == ["x"]
    with pytest.raises(ValueError, match="unknown columns"):
        cleaning.exclude_columns(df, "z")


def test_wrong_column_count_is_refused(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        cleaning.union_by_position(a, b)


def test_csv_doubled_quotes_and_header_only_file(spark):
    folder = tempfile.mkdtemp(prefix="blotter-test-csv-")
    path = os.path.join(folder, "quoted.csv")
    with open(path, "w") as f:
        f.write('Full Name,Count\n"a ""q"", b",7\n')
    layout = StructType([StructField("FullName", StringType()), StructField("Count", IntegerType())])
    row = read_csv_extract(spark, path, layout).first()
    assert (row.FullName, row.Count) == ('a "q", b', 7)
    empty = os.path.join(folder, "empty.csv")
    with open(empty, "w") as f:
        f.write("Full Name,Count\n")
    df = read_csv_extract(spark, empty, layout)
    assert df.count() == 0
    report = quality.quality_report(df, [quality.Rule("null", "Count", quality.ERROR)])
    assert [r.observed for r in report.collect()] == [0]


def test_smallint_overflow_stops_the_job(spark):
    crimes = crime_rows(spark, [dict(dr_no=1, crm_cd=40000)])
    with pytest.raises(Exception, match="does not fit smallint in crm_cd"):
        cleaning.clean_crime_rows(crimes).collect()


def test_repeated_key_across_extracts_publishes_nothing(spark, write_extracts, output_dir):
    crimes = crime_rows(spark, [dict(dr_no=7)])
    arrests = arrest_rows(spark, [dict(report_id=1)])
    folder = write_extracts({"crime_2010": crimes, "crime_2020": crimes,
                             "arrest_2010": arrests, "arrest_2020": arrest_rows(spark, [dict(report_id=2)])})
    with pytest.raises(publish.KeyViolationError, match="7 \\(2 rows\\)"):
        publish.clean_crimes(spark, folder, suffix="")
    assert not os.path.exists(os.path.join(output_dir, "crime"))


def test_key_repeated_only_on_a_dropped_row_passes(spark, write_extracts, output_dir):
    folder = write_extracts({
        "crime_2010": crime_rows(spark, [dict(dr_no=7)]),
        "crime_2020": crime_rows(spark, [dict(dr_no=7, vict_sex="m")]),
        "arrest_2010": arrest_rows(spark, [dict(report_id=1)]),
        "arrest_2020": arrest_rows(spark, [dict(report_id=2)]),
    })
    assert publish.clean_crimes(spark, folder, suffix="").count() == 1


def test_two_null_keys_pass_uniqueness_but_fail_the_key_check(spark):
    df = spark.createDataFrame([(None,), (None,), (1,)], "k bigint")
    report = quality.quality_report(df, [quality.Rule("unique", "k", quality.ERROR)]).first()
    assert (report.observed, report.passed) == (0, True)
    assert [tuple(r) for r in cleaning.key_violations(df, "k").collect()] == [(None, 2)]


def test_null_area_on_both_sides_gives_two_rows(spark, write_extracts):
    folder = write_extracts({
        "crime_2010": crime_rows(spark, [dict(dr_no=1, area_name=None)]),
        "crime_2020": crime_rows(spark, [dict(dr_no=2, area_name="North")]),
        "arrest_2010": arrest_rows(spark, [dict(report_id=5, area_name=None)]),
        "arrest_2020": arrest_rows(spark, [dict(report_id=6, area_name="North")]),
    })
    areas = scorecard.area_outer_join(spark, folder)
    assert areas.where(F.col("neighborhood").isNull()).count() == 2
    cells = grid.cell_outer_join(spark, folder)
    assert cells.where(F.col("area").isNull()).count() == 2
    assert cells.where(F.col("area") == "North").count() == 1


def test_rule_boundaries(spark):
    codes = spark.createDataFrame([(99,), (100,), (9999,), (10000,), (None,)], "c int")
    assert quality.quality_report(codes, [quality.Rule("range", "c", quality.INFO, 100, 9999)]).first().observed == 2
    lats = spark.createDataFrame([(29.9,), (30.0,), (40.0,), (40.1,), (None,)], "lat double")
    assert quality.quality_report(lats, [quality.Rule("coordinates", "lat", quality.INFO, 30, 40)]).first().observed == 3
    parts = spark.createDataFrame([(1,), (2,), (3,), (None,)], "p int")
    row = quality.quality_report(parts, [quality.Rule("accepted", "p", quality.ERROR, accepted=(1, 2))]).first()
    assert (row.observed, row.passed) == (1, False)
    sexes = spark.createDataFrame([("M",), ("m",), ("M ",), (None,), (None,)], "s string")
    assert quality.quality_report(sexes, [quality.Rule("values", "s", quality.INFO)]).first().observed == 4


def test_quality_gate_names_every_failed_error_rule(spark):
    df = spark.createDataFrame([(1, None, None), (1, 5, None)], "k int, a int, b int")
    rules = [
        quality.Rule("unique", "k", quality.ERROR),
        quality.Rule("null", "a", quality.ERROR),
        quality.Rule("null", "b", quality.INFO),
    ]
    report = quality.quality_report(df, rules)
    assert report.count() == 3
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce(report)
    assert err.value.failures == ["null a (observed 1)", "unique k (observed 1)"]


def test_percent_label_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.0,), (1.333,)], "r double")
    labels = [r[0] for r in df.select(percent_label("Low: ", F.col("r"))).collect()]
    assert labels == ["Low: 12%", "Low: 14%", "Low: 200%", "Low: 133%"]


def test_clock_text_classes(spark):
    texts = ["0030", "30", "5", "2400", " 30", "2360", "0960", None, "12\n", "-5", "024"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    classes = [r[0] for r in df.select(clock_time_class("t")).collect()]
    assert classes == ["padded", "unpadded", "unpadded", "midnight_2400", "invalid", "invalid",
                       "invalid", "null", "invalid", "invalid", "unpadded"]


def test_date_layouts(spark):
    texts = ["2020-02-29", "02/29/2020 12:00:00 AM", "2021-02-29", "2020-1-5", None, "2022-04-22T00:00:00.000"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    assert [r[0] for r in df.select(date_layout("d")).collect()] == ["iso", "us", "other", "other", "null", "iso"]


def test_header_alignment_of_the_extracts(spark, data_dir):
    rows = checks.header_alignment(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == 28 + 25
    assert all(r.same_after_normalizing and r.exact for r in rows)


def test_distinct_rows_is_exact_on_both_paths(spark, monkeypatch):
    from blotter.operators import linking
    from blotter.operators.duplicates import distinct_rows

    # (1, NULL) and (NULL, 1) share a hash, since the hash skips NULLs.
    rows = [(1, None), (None, 1), (1, None), (2, 2), (2, 2), (2, 2), (None, None), (3, 4)]
    df = spark.createDataFrame(rows, "a int, b int")
    for bound in (0, 1000):
        monkeypatch.setattr(linking, "MAX_BROADCAST_KEYS", bound)
        got = distinct_rows(df).first()
        assert (got.rows, got.distinct_rows) == (8, 5)
        empty = distinct_rows(df.limit(0)).first()
        assert (empty.rows, empty.distinct_rows) == (0, 0)


def test_scale_settings_bound_the_partition_count():
    from blotter.session import scale_settings

    assert scale_settings(10 * 1024**2)["spark.sql.shuffle.partitions"] == "200"
    assert scale_settings(1024**4)["spark.sql.shuffle.partitions"] == "4096"
    assert scale_settings(100 * 1024**4)["spark.sql.shuffle.partitions"] == "409600"
