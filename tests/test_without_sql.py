"""Jobs without a DuckDB statement, checked against brute-force pandas results:
the checker reports (written before their gate fails), the key gates, and the
approximate aggregates within their stated error bounds."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from blotter.operators.quality import QualityGateError
from blotter.plans import approx, checks, grid, publish

CRIME_NULL_RULES = {
    "date_rptd": "error", "date_occ": "error", "time_occ": "error", "area_name": "error",
    "crm_cd": "error", "crm_cd_desc": "error", "vict_descent": "info", "premis_desc": "info",
    "status": "info", "location": "info", "lat": "info", "lon": "info",
}
ARREST_NULL_RULES = {
    "arrest_date": "error", "area_name": "error", "descent_code": "error", "arrest_time": "info",
    "area_id": "info", "charge": "info", "disposition_description": "info", "address": "info",
    "location": "info",
}


def outside(s: pd.Series, lo, hi) -> int:
    return int(((s < lo) | (s > hi)).sum())


def crime_measures(p: pd.DataFrame) -> dict:
    out = {
        ("unique", "dr_no"): (int(p.dr_no.count() - p.dr_no.nunique()), "error"),
        ("zero", "vict_age"): (int((p.vict_age == 0).sum()), "info"),
        ("range", "vict_age"): (outside(p.vict_age, 0, 120), "info"),
        ("accepted", "part_1_2"): (int((p.part_1_2.notna() & ~p.part_1_2.isin([1, 2])).sum()), "error"),
        ("values", "vict_sex"): (int(p.vict_sex.nunique(dropna=False)), "info"),
        ("populated", "weapon_used_cd"): (int(p.weapon_used_cd.notna().sum()), "info"),
    }
    for c in ("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4"):
        out[("range", c)] = (outside(p[c], 100, 9999), "info")
    for c, sev in CRIME_NULL_RULES.items():
        out[("null", c)] = (int(p[c].isna().sum()), sev)
    return out


def arrest_measures(p: pd.DataFrame) -> dict:
    out = {
        ("unique", "report_id"): (int(p.report_id.count() - p.report_id.nunique()), "error"),
        ("zero", "age"): (int((p.age == 0).sum()), "info"),
        ("range", "age"): (outside(p.age, 0, 120), "info"),
        ("values", "sex_code"): (int(p.sex_code.nunique(dropna=False)), "info"),
        ("values", "arrest_type_code"): (int(p.arrest_type_code.nunique(dropna=False)), "info"),
        ("coordinates", "lat"): (int((p.lat.isna() | (p.lat < 30) | (p.lat > 40)).sum()), "info"),
        ("coordinates", "lon"): (int((p.lon.isna() | (p.lon < -120) | (p.lon > -110)).sum()), "info"),
    }
    for c, sev in ARREST_NULL_RULES.items():
        out[("null", c)] = (int(p[c].isna().sum()), sev)
    return out


def as_report(measures: dict) -> dict:
    return {k: (obs, sev, sev == "info" or obs == 0) for k, (obs, sev) in measures.items()}


def read(data_dir, scale, name) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{scale}/{name}.parquet")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_checker_reports_are_written_then_fail(spark, data_dir, output_dir, scale):
    folder = f"{data_dir}/{scale}"
    for job, name, measures in (
        (checks.crime_quality_report, "crime_2010", crime_measures),
        (checks.arrest_quality_report, "arrest_2010", arrest_measures),
    ):
        expected = as_report(measures(read(data_dir, scale, name)))
        failed = sorted(f"{r} {c}" for (r, c), (_, sev, ok) in expected.items() if not ok)
        with pytest.raises(QualityGateError) as err:
            checks.run_gated(spark, folder, job.__name__)
        assert sorted(f.rsplit(" (", 1)[0] for f in err.value.failures) == failed
        written = spark.read.parquet(f"{output_dir}/quality/{job.__name__}").collect()
        assert {(r.rule, r.column_name): (r.observed, r.severity, r.passed) for r in written} == expected


def test_all_extract_report_covers_every_file(spark, data_dir, output_dir):
    folder = f"{data_dir}/odd"
    with pytest.raises(QualityGateError):
        checks.run_gated(spark, folder, "quality_report_all_extracts")
    written = spark.read.parquet(f"{output_dir}/quality/quality_report_all_extracts").collect()
    assert len(written) == 76
    got = {(r.file, r.rule, r.column_name): (r.observed, r.severity, r.passed) for r in written}
    for name, measures in (("crime_2010", crime_measures), ("crime_2020", crime_measures),
                           ("arrest_2010", arrest_measures), ("arrest_2020", arrest_measures)):
        for (rule, column), value in as_report(measures(read(data_dir, "odd", name))).items():
            assert got[(name, rule, column)] == value


def test_key_gate_counts_every_repeated_key(spark, data_dir, output_dir):
    folder = f"{data_dir}/odd"
    with pytest.raises(publish.KeyViolationError) as err:
        publish.clean_crimes(spark, folder, suffix="")
    assert err.value.total == checks.crime_key_violations(spark, folder).count()
    assert spark.read.parquet(err.value.path).count() == err.value.total


def valid_crimes_pd(data_dir, scale) -> pd.DataFrame:
    p = pd.concat([read(data_dir, scale, "crime_2010"), read(data_dir, scale, "crime_2020")])
    return p[p.vict_age.between(0, 120) & p.vict_sex.isin(["M", "F"])]


def rank_within(sorted_values: list, value, q: float, n: int) -> bool:
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(positions) and min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_aggregates_within_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    valid = valid_crimes_pd(data_dir, scale)
    groups = {k: g for k, g in valid.groupby("area_name", dropna=False)}

    def group(name):
        key = name if name is not None else next(k for k in groups if not isinstance(k, str))
        return groups[key]

    for r in approx.approx_unique_crime_types(spark, folder).collect():
        g = group(r.neighborhood)
        exact = g.crm_cd_desc.nunique()
        assert r.total_crimes == len(g)
        assert abs(r.approx_crime_types - exact) <= 0.05 * exact
    for r in approx.approx_victim_age_quantiles(spark, folder).collect():
        ages = sorted(group(r.neighborhood).vict_age.tolist())
        assert rank_within(ages, r.p50_age, 0.5, len(ages))
        assert rank_within(ages, r.p90_age, 0.9, len(ages))
    ratios = sorted(x[0] for x in grid.ratio_grid(spark, folder).select("normalized_ratio").collect())
    rows = approx.approx_ratio_quantiles(spark, folder).collect()
    assert [r.q for r in rows] == pytest.approx([0.1 * i for i in range(1, 10)])
    assert all(rank_within(ratios, r.value, r.q, len(ratios)) for r in rows)
    keys = {
        "crime": pd.concat([read(data_dir, scale, "crime_2010").dr_no, read(data_dir, scale, "crime_2020").dr_no]),
        "arrest": pd.concat([read(data_dir, scale, "arrest_2010").report_id, read(data_dir, scale, "arrest_2020").report_id]),
    }
    for r in approx.approx_distinct_reports(spark, folder).collect():
        assert r.rows == len(keys[r.kind])
        assert abs(r.approx_distinct - keys[r.kind].nunique()) <= 0.02 * keys[r.kind].nunique()
