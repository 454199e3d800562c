"""Plan shape: no Python UDFs or cartesian products, filters and column pruning
reach the Parquet scans, and a rule set measures a table in two scans."""

from __future__ import annotations

import pytest

from blotter.operators import cleaning, quality
from blotter.plans import approx, checks, grid, scorecard, staging
from blotter.sources.extracts import Extracts

JOBS = [
    scorecard.crime_area_stats, scorecard.area_outer_join, scorecard.safety_ranking,
    scorecard.arrest_match_rate, scorecard.monthly_crime_counts, scorecard.crime_arrest_pairs,
    grid.ratio_grid, grid.hotspot_labels, grid.top_ratio_cells, grid.crime_heat_layer,
    checks.key_uniqueness, checks.null_profile, checks.duplicate_rows, checks.extract_overlap,
    checks.area_code_consistency, checks.date_format_profile, staging.occurrence_datetime,
    approx.approx_ratio_quantiles,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian_product(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in text


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    crimes = cleaning.valid_crimes(Extracts(spark, f"{data_dir}/sf0.001").crimes()).select("dr_no")
    text = plan_text(crimes)
    assert "PushedFilters: [IsNotNull(vict_age), GreaterThanOrEqual(vict_age,0)" in text
    assert "ReadSchema: struct<dr_no:bigint,vict_age:int,vict_sex:string>" in text


def test_rule_set_scans_the_table_twice(spark, data_dir):
    raw = Extracts(spark, f"{data_dir}/sf0.001").read("crime_2010")
    report = quality.quality_report(raw, quality.CRIME_RULES)
    assert plan_text(report).count("FileScan parquet") == 2


def test_key_set_joins_broadcast_the_key_set(spark, data_dir):
    # Turn off size-based broadcasting so only the counted bound can choose it.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(scorecard.flagged_crimes(Extracts(spark, f"{data_dir}/sf0.001")).select("dr_no", "wasArrested"))
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_per_area_top_cells_limit_each_group_before_the_shuffle(spark, data_dir):
    text = plan_text(grid.area_top_cells(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text
