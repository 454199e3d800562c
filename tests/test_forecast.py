"""Forecasts of monthly crimes and waits for arrests, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from blotter.plans import forecast, links

CRIMES = "area string, day date"


def day(month: int) -> dt.date:
    return dt.date(2015 + month // 12, month % 12 + 1, 5)


def test_forecast_is_made_from_the_months_before(spark):
    rng = np.random.default_rng(5)
    # Made up: an area with a strong summer, one that grew lately, one that is new, and rows that don't count.
    summer = [(20 if m % 12 in (5, 6, 7) else 4) for m in range(3, 72)]
    rows = [("Summer", day(m)) for m, n in enumerate(summer, 3) for _ in range(rng.poisson(n))]
    rows += [("Grown", day(m)) for m in range(3, 72) for _ in range(3 if m < 36 else 30)]
    rows += [("New", day(70))] * 3 + [(None, day(80)), ("Summer", None), ("Grown", day(71))]
    found = forecast.forecast_last_year(spark.createDataFrame(rows, CRIMES)).collect()
    assert sorted({r["area"] for r in found}) == ["Grown", "Summer"] and len(found) == 24
    by_month = {(r["area"], r["month"]): r for r in found}
    assert by_month["Grown", dt.date(2020, 12, 1)]["crimes"] == 31
    assert all(by_month["Grown", dt.date(2020, m, 1)]["forecast"] == pytest.approx(30) for m in range(1, 13))
    assert by_month["Summer", dt.date(2020, 7, 1)]["forecast"] > 3 * by_month["Summer", dt.date(2020, 2, 1)]["forecast"]

    earlier = [r for r in rows if r[1] is None or r[1] < dt.date(2020, 1, 1)]
    other = forecast.forecast_last_year(spark.createDataFrame([*earlier, ("Summer", day(71))], CRIMES)).collect()
    assert {(r["area"], r["month"]): r["forecast"] for r in other} == {k: r["forecast"] for k, r in by_month.items()}
    assert sum(r["crimes"] for r in other) == 1


@pytest.mark.parametrize("rows", [[], [("A", dt.date(2020, 1, 1))], [(None, dt.date(2020, 1, 1)), ("A", None)]])
def test_without_earlier_months_there_is_no_forecast(spark, rows):
    assert forecast.forecast_last_year(spark.createDataFrame(rows, CRIMES)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_years_counts(spark, data_dir, scale):
    found = forecast.crime_forecast(spark, f"{data_dir}/{scale}").toPandas()
    counts = forecast.cleaning.valid_crimes(forecast.Extracts(spark, f"{data_dir}/{scale}").crimes())
    counts = counts.select("area_name", forecast.date_from_text("date_occ").alias("day")).toPandas().dropna()
    months = counts.groupby(["area_name", counts.day.map(lambda d: d.replace(day=1))]).size()
    guess = [months.get((a, m.replace(year=m.year - 1)), 0) for a, m in zip(found.area, found.month)]
    assert [months.get(key, 0) for key in zip(found.area, found.month)] == list(found.crimes)
    assert ((found.forecast - found.crimes) ** 2).sum() < 0.8 * ((guess - found.crimes) ** 2).sum()


def test_recent_crimes_count_only_while_watched(spark):
    at = lambda n: dt.date(2021, 1, 1) + dt.timedelta(days=n)
    # Made up: one type with arrests at once and after 5 days, and crimes watched for 3 and 100 days.
    crimes = [(1, 7, at(0)), (2, 7, at(0)), (3, 7, at(97)), (4, 7, at(0)), (5, None, at(0)), (6, 7, None), (7, 7, at(101)), (4, 7, at(0))]
    arrests = [(1, at(5)), (1, at(9)), (2, at(-3)), (2, at(4)), (5, at(0)), (99, at(100)), (4, None)]
    of = lambda crimes, arrests: links.arrested_shares(
        spark.createDataFrame(crimes, "dr_no int, crm_cd int, day date"), spark.createDataFrame(arrests, "report_id int, day date")
    )
    found = {(r["crm_cd"], r["days"]): (r["crimes"], r["arrested_share"]) for r in of(crimes, arrests).collect()}
    # Of five, one is arrested at once; on day 5, three are still watched and open.
    soon, later = pytest.approx(1 / 5), pytest.approx(1 - 4 / 5 * 2 / 3)
    assert found == {(7, 1): (5, soon)} | {(7, d): (5, later) for d in (7, 30, 90, 365)} | {(None, d): (1, 1.0) for d in links.HORIZONS}
    assert of(crimes, [(1, None)]).collect() == [] and of([], arrests).collect() == []
