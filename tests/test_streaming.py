"""Streaming jobs resume after a stop without losing or repeating rows."""

from __future__ import annotations

import tempfile

from blotter.operators import cleaning
from blotter.plans import grid, publish, scorecard
from blotter.sources.extracts import Extracts
from blotter.streaming import jobs
from helpers import as_multiset


def test_intake_resumes_with_new_files_exactly_once(spark, data_dir, output_dir):
    source = Extracts(spark, f"{data_dir}/sf0.001")
    folder = tempfile.mkdtemp(prefix="blotter-test-stream-")
    old = source.read("crime_2010")
    old.coalesce(1).write.parquet(f"{folder}/crime_2010.parquet")
    new = source.read("crime_2020")
    first, second = new.randomSplit([0.5, 0.5], seed=7)
    first.coalesce(1).write.parquet(f"{folder}/crime_2020.parquet")
    jobs.streaming_crime_intake(spark, folder)
    second.coalesce(1).write.mode("append").parquet(f"{folder}/crime_2020.parquet")
    result = jobs.streaming_crime_intake(spark, folder)
    again = jobs.streaming_crime_intake(spark, folder)
    expected = cleaning.valid_crimes(old.unionByName(new)).select("dr_no", "area_name", "vict_age", "vict_sex")
    assert as_multiset(result.drop("DATETIMEOCC").collect()) == as_multiset(expected.collect())
    assert again.count() == result.count()
    quarantine = spark.read.parquet(f"{jobs.stream_root(spark, 'crime_intake', folder)}/quarantine")
    assert quarantine.count() + result.count() == old.count() + new.count()


def test_arrest_flags_and_area_stats_match_batch(spark, data_dir, output_dir):
    folder = f"{data_dir}/odd"
    flags = jobs.streaming_arrest_flags(spark, folder)
    assert as_multiset(flags.collect()) == as_multiset(publish.was_arrested(spark, folder).collect())
    updates = spark.read.parquet(f"{jobs.stream_root(spark, 'arrest_flags', folder)}/flag_updates")
    arrested = flags.where("wasArrested and dr_no is not null").select("dr_no").distinct()
    assert as_multiset(updates.select("dr_no").collect()) == as_multiset(arrested.collect())
    stats = jobs.streaming_crime_area_stats(spark, folder)
    batch = scorecard.crime_area_stats(spark, folder).drop("cleared_crimes")
    assert as_multiset(stats.collect()) == as_multiset(batch.collect())
    assert as_multiset(jobs.streaming_crime_area_stats(spark, folder).collect()) == as_multiset(stats.collect())


def test_arrest_quality_alerts_once_per_failed_error_rule(spark, data_dir, output_dir):
    folder = f"{data_dir}/odd"
    report = {(r.rule, r.column_name): r for r in jobs.streaming_arrest_quality(spark, folder).collect()}
    assert len(report) == 16
    failed = {k for k, r in report.items() if not r.passed}
    alerts = spark.read.parquet(f"{jobs.stream_root(spark, 'arrest_quality', folder)}/alerts/*")
    assert {(r.rule, r.column_name) for r in alerts.collect()} == failed


def test_compacting_cell_counts_keeps_the_state(spark, data_dir, output_dir):
    source = Extracts(spark, f"{data_dir}/sf0.001")
    folder = tempfile.mkdtemp(prefix="blotter-test-stream-")
    source.read("crime_2010").coalesce(1).write.parquet(f"{folder}/crime_2010.parquet")
    first, second = source.read("crime_2020").randomSplit([0.5, 0.5], seed=3)
    first.coalesce(1).write.parquet(f"{folder}/crime_2020.parquet")
    jobs.streaming_cell_counts(spark, folder)
    second.coalesce(1).write.mode("append").parquet(f"{folder}/crime_2020.parquet")
    before = as_multiset(jobs.streaming_cell_counts(spark, folder).collect())
    root = jobs.stream_root(spark, "cell_counts", folder)
    assert jobs.compact_update_log(spark, root, "cells", ["area", "lat", "lon"]) == 2
    assert as_multiset(jobs.streaming_cell_counts(spark, folder).collect()) == before
    assert spark.read.parquet(f"{root}/cells").select("batch_id").distinct().count() == 1
    assert before == as_multiset(grid.crime_cell_counts(spark, folder).collect())
