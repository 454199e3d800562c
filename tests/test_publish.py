"""Publishing: the refresh is all-or-nothing and reruns give identical outputs;
quarantine keeps every row; exports read back as their source tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter.operators import cleaning
from blotter.plans import grid, publish, scorecard
from blotter.schemas import ARREST_FILES, CRIME_FILES
from blotter.sources.extracts import Extracts
from blotter.sources.sinks import replace_table
from helpers import arrest_rows, as_multiset, crime_rows


def without_repeated_keys(frames: dict, key: str) -> dict:
    """Drop every row whose key is on more than one row of the two files together."""
    names = list(frames)
    both = cleaning.union_by_position(*frames.values())
    repeated = both.groupBy(key).count().where("count > 1").select(key)
    return {n: df.join(repeated, key, "left_anti") for n, df in frames.items()}


@pytest.fixture(scope="module")
def unique_folder(spark, data_dir, write_extracts):
    """The smallest extracts with every repeated report number removed."""
    ex = Extracts(spark, f"{data_dir}/sf0.001")
    frames = without_repeated_keys({n: ex.read(n) for n in CRIME_FILES}, "dr_no")
    frames.update(without_repeated_keys({n: ex.read(n) for n in ARREST_FILES}, "report_id"))
    return write_extracts(frames)


def snapshot(spark, path):
    return as_multiset(spark.read.parquet(path).collect())


def test_full_refresh_counts_match_the_jobs_and_reruns_are_identical(spark, unique_folder, output_dir):
    counts = {r.output: r.rows for r in publish.full_refresh(spark, unique_folder, suffix="").collect()}
    assert counts["clean_crimes"] == cleaning.valid_crimes(Extracts(spark, unique_folder).crimes()).count()
    assert counts["was_arrested"] == publish.was_arrested(spark, unique_folder).count()
    assert counts["ratio_heat_layer"] == grid.ratio_heat_layer(spark, unique_folder).count()
    layer = spark.read.parquet(f"{output_dir}/crime_heat_layer")
    assert as_multiset(layer.collect()) == as_multiset(grid.crime_heat_layer(spark, unique_folder).collect())
    layer = spark.read.parquet(f"{output_dir}/arrest_heat_layer")
    assert as_multiset(layer.collect()) == as_multiset(grid.arrest_heat_layer(spark, unique_folder).collect())
    assert counts["hotspot_labels"] == 10
    assert counts["parquet_export"] == 3
    crime = spark.read.parquet(f"{output_dir}/crime")
    assert crime.columns[-2:] == ["DATETIMEOCC", "wasArrested"] and len(crime.columns) == 28
    before = {n: snapshot(spark, f"{output_dir}/{n}") for n in ("crime", "arrest", "neighborhood_safety", "hotspot_labels")}
    publish.full_refresh(spark, unique_folder, suffix="")
    after = {n: snapshot(spark, f"{output_dir}/{n}") for n in before}
    assert before == after
    assert not os.listdir(f"{output_dir}/_staging")
    archived = os.listdir(f"{output_dir}/_replaced")
    assert len(archived) == 1
    assert snapshot(spark, f"{output_dir}/_replaced/{archived[0]}/neighborhood_safety") == before["neighborhood_safety"]


def test_failed_refresh_keeps_previous_outputs(spark, unique_folder, output_dir, write_extracts):
    publish.full_refresh(spark, unique_folder, suffix="")
    before = snapshot(spark, f"{output_dir}/neighborhood_safety")
    ex = Extracts(spark, unique_folder)
    first = cleaning.valid_crimes(ex.read("crime_2010")).limit(1)
    broken = write_extracts({
        "crime_2010": ex.read("crime_2010"),
        "crime_2020": ex.read("crime_2020").unionByName(first),
        "arrest_2010": ex.read("arrest_2010"),
        "arrest_2020": ex.read("arrest_2020"),
    })
    with pytest.raises(publish.KeyViolationError):
        publish.full_refresh(spark, broken, suffix="")
    assert snapshot(spark, f"{output_dir}/neighborhood_safety") == before
    assert not os.listdir(f"{output_dir}/_staging")


def test_parquet_export_reads_back_as_the_sources(spark, unique_folder, output_dir):
    counts = {r.name: r.rows for r in publish.parquet_export(spark, unique_folder, suffix="").collect()}
    card = scorecard.scorecard_from(Extracts(spark, unique_folder))
    assert snapshot(spark, f"{output_dir}/export/neighborhood_safety") == as_multiset(card.collect())
    assert counts["neighborhood_safety"] == card.count()
    arrests = spark.read.parquet(f"{output_dir}/export/arrest")
    assert len(arrests.columns) == 23 and counts["arrest"] == arrests.count()


def test_quarantine_keeps_every_row(spark, data_dir, output_dir):
    folder = f"{data_dir}/odd"
    published = publish.clean_crimes_with_quarantine(spark, folder)
    quarantine = spark.read.parquet(f"{output_dir}/crime_quarantine")
    total = Extracts(spark, folder).crimes().count()
    assert published.count() + quarantine.count() == total
    assert published.groupBy("dr_no").count().where("count > 1").count() == 0
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons == {"invalid", "repeated_key"}


def test_merge_of_the_same_extract_is_a_no_op(spark, data_dir, output_dir):
    folder = f"{data_dir}/sf0.001"
    changes = publish.merge_new_arrest_flags(spark, folder)
    assert changes.count() > 0
    flagged = spark.read.parquet(f"{output_dir}/flagged_crime")
    expected = scorecard.flagged_crimes(Extracts(spark, folder)).select("dr_no", "wasArrested")
    assert as_multiset(flagged.select("dr_no", "wasArrested").collect()) == as_multiset(expected.collect())
    before = snapshot(spark, f"{output_dir}/flagged_crime")
    newer = cleaning.valid_arrests(Extracts(spark, folder).read("arrest_2020"))
    again = publish.merge_arrest_flags(spark, output_dir, "flagged_crime", newer)
    assert again.count() == 0
    assert snapshot(spark, f"{output_dir}/flagged_crime") == before


def test_the_flag_is_stored_with_the_published_crimes(spark, data_dir, output_dir):
    flags = publish.was_arrested(spark, f"{data_dir}/odd")
    stored = spark.read.parquet(f"{output_dir}/flagged_crime")
    assert "area_name" in stored.columns
    assert as_multiset(stored.select("dr_no", "wasArrested").collect()) == as_multiset(flags.collect())


def test_append_keeps_positions_and_repeats(spark, write_extracts, output_dir):
    from blotter.plans import staging
    crimes = crime_rows(spark, [dict(dr_no=1), dict(dr_no=1)])
    renamed = crime_rows(spark, [dict(dr_no=2)]).withColumnRenamed("area_name", "AREA NAME")
    folder = write_extracts({"crime_2010": crimes, "crime_2020": renamed})
    out = staging.append_crime_extract(spark, folder)
    assert sorted(r.dr_no for r in out.collect()) == [1, 1, 2]
    assert "area_name" in out.columns
    assert out.where(F.col("dr_no") == 2).first().area_name == "North"
    again = staging.append_crime_extract(spark, folder)
    assert again.count() == 3


def test_merge_rewrites_only_partitions_with_changes(spark, output_dir):
    from helpers import arrest_rows

    crimes = crime_rows(spark, [
        dict(dr_no=1, date_occ="2019-05-01"), dict(dr_no=2, date_occ="2020-05-01"),
        dict(dr_no=3, date_occ="2021-05-01"), dict(dr_no=3, date_occ="2021-05-01"),
    ])
    flagged = linking_flag(spark, crimes, [1])
    from blotter.sources.sinks import replace_table
    replace_table(spark, flagged, output_dir, "flags", "occ_year")
    files = lambda year: sorted(os.listdir(f"{output_dir}/flags/occ_year={year}"))
    before = {y: files(y) for y in (2019, 2020, 2021)}
    changes = publish.merge_arrest_flags(
        spark, output_dir, "flags", arrest_rows(spark, [dict(report_id=3), dict(report_id=1)])
    )
    assert [tuple(r) for r in changes.collect()] == [(3, 2)]
    assert files(2019) == before[2019] and files(2020) == before[2020]
    assert files(2021) != before[2021]
    table = spark.read.parquet(f"{output_dir}/flags")
    assert sorted((r.dr_no, r.wasArrested) for r in table.collect()) == [(1, True), (2, False), (3, True), (3, True)]
    again = publish.merge_arrest_flags(spark, output_dir, "flags", arrest_rows(spark, [dict(report_id=3)]))
    assert again.count() == 0


def linking_flag(spark, crimes, arrested):
    from blotter.operators import linking
    from helpers import arrest_rows

    flagged = linking.flag_arrested(crimes, arrest_rows(spark, [dict(report_id=k) for k in arrested]))
    return flagged.withColumn("occ_year", F.substring("date_occ", 1, 4).cast("int"))


def test_a_failed_move_brings_back_every_earlier_table(spark, output_dir, monkeypatch):
    from blotter.sources import sinks

    for name in ("a", "b"):
        sinks.replace_table(spark, spark.range(1), output_dir, name)
    rename = sinks._rename
    for failing in range(4):
        calls = []

        def move(session, src, dst):
            calls.append(dst)
            if len(calls) == failing + 1:
                raise OSError("made up for the test")
            rename(session, src, dst)

        monkeypatch.setattr(sinks, "_rename", move)
        with pytest.raises(OSError), sinks.Release(spark, output_dir) as release:
            release.stage("a", spark.range(2))
            release.stage("b", spark.range(2))
            release.commit()
        monkeypatch.setattr(sinks, "_rename", rename)
        assert [spark.read.parquet(f"{output_dir}/{n}").count() for n in ("a", "b")] == [1, 1]


def test_ranks_of_many_wide_rows_are_gapless(spark):
    from pyspark.sql import functions as F

    from blotter.operators.ranking import with_rank

    rows = spark.range(1_000_000).select("id", F.xxhash64("id").alias("v"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 2).alias("text"))
    ranked = with_rank(rows.repartition(16), [F.col("v")])
    least, most, distinct, texts = ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank"), F.count_distinct("text")).first()
    assert (least, most, distinct, texts) == (1, 1_000_000, 1_000_000, 1_000_000)


def test_partitioned_writes_make_few_files(spark, output_dir):
    rows = spark.range(5000).withColumn("year", (F.col("id") % 7).cast("int")).repartition(50)
    replace_table(spark, rows, output_dir, "by_year", "year")
    for year in range(7):
        files = [f for f in os.listdir(f"{output_dir}/by_year/year={year}") if f.endswith(".parquet")]
        assert 1 <= len(files) <= 3
    assert spark.read.parquet(f"{output_dir}/by_year").count() == 5000


def test_flags_of_the_published_crimes_stay_current(spark, output_dir):
    crimes = crime_rows(spark, [dict(dr_no=i) for i in range(6)])
    replace_table(spark, cleaning.clean_crime_rows(crimes), output_dir, "crime")
    flags = lambda: dict(spark.read.parquet(f"{output_dir}/crime").select("dr_no", "wasArrested").collect())
    publish.flag_published_crimes(spark, arrest_rows(spark, [dict(report_id=2), dict(report_id=99)]))
    assert flags() == {i: i == 2 for i in range(6)}
    newer = arrest_rows(spark, [dict(report_id=2), dict(report_id=4)])
    publish.flag_published_crimes(spark, newer)
    assert flags() == {i: i in (2, 4) for i in range(6)}
    before = sorted(os.listdir(f"{output_dir}/crime"))
    publish.flag_published_crimes(spark, newer)
    assert sorted(os.listdir(f"{output_dir}/crime")) == before


@pytest.mark.parametrize("most, join", [(3, "BroadcastHashJoin"), (1, "ShuffledHashJoin")])
def test_many_arrests_do_not_sort_the_crimes(spark, monkeypatch, most, join):
    from blotter.operators import linking

    monkeypatch.setattr(linking, "MAX_BROADCAST_KEYS", most)
    crimes = crime_rows(spark, [dict(dr_no=i) for i in (1, 2, 2, 3, None)])
    flagged = linking.flag_arrested(crimes, arrest_rows(spark, [dict(report_id=i) for i in (2, 3, 7, 8, 9)]))
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert join in plan and "SortMergeJoin" not in plan
    assert sorted((r.dr_no or 0, r.wasArrested) for r in flagged.collect()) == [(0, False), (1, False), (2, True), (2, True), (3, True)]
