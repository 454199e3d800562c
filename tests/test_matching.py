"""Arrests linked by place and time, against a search through all candidates."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from blotter.operators.matching import Rates, learn_rates, link_arrests, nearest_crimes, normal_address

LAYOUT = "number long, area int, district int, address string, day date"
RATES = Rates((0.1, 0.3, 0.8), (5.0, 4.0, 3.0, 2.0, 1.0))


@pytest.fixture(scope="module")
def tables():
    """Made up: few places with many crimes each, some fields missing, and repeated rows."""
    rng = random.Random(2)
    start = dt.date(2020, 1, 1)

    def make(n, first):
        rows = []
        for i in range(n):
            area = rng.choice([1, 2, 3])
            district = rng.choice([None, area * 10, area * 10 + 1])
            rows.append((first + i, rng.choice([area, area, None]), district, rng.choice([None, "A ST", "B ST"]), start + dt.timedelta(rng.randrange(90))))
        return rows + rows[:5] + [(first + n, 1, 10, "A ST", None)]

    return make(120, 0), make(150, 1000)


def place_of(arrest, crime) -> int:
    same_district = arrest[2] is not None and arrest[2] == crime[2]
    return same_district + (same_district and arrest[3] is not None and arrest[3] == crime[3])


def test_links_match_a_search_through_all_candidates(spark, tables):
    arrests, crimes = tables
    expected = []
    for a in arrests:
        near = [c for c in crimes if a[4] and c[4] and a[1] and a[1] == c[1] and 0 <= (a[4] - c[4]).days <= 30]
        if near:
            place = max(place_of(a, c) for c in near)
            weights = {}
            for c in near:
                if place_of(a, c) == place:
                    weights.setdefault(c[0], []).append(RATES.weeks[(a[4] - c[4]).days // 7])
            total, best = sum(map(sum, weights.values())), max(max(w) for w in weights.values())
            expected.append((a, {n for n, w in weights.items() if max(w) == best}, RATES.places[place] * best / total))
    found = link_arrests(spark.createDataFrame(arrests, LAYOUT), spark.createDataFrame(crimes, LAYOUT), RATES).collect()
    assert len(found) == len(expected)
    by_arrest = {a: (candidates, chance) for a, candidates, chance in expected}
    for row in found:
        candidates, chance = by_arrest[tuple(row)[:5]]
        assert row["linked"] in candidates and row["probability"] == pytest.approx(chance)


def test_rates_follow_the_known_crimes(spark):
    # Made up: eight arrests at their crime's address, two elsewhere in its district.
    day = dt.date(2020, 5, 1)
    crimes = [(i, 1, 10, f"{i} ST", day) for i in range(20)]
    arrests = [(i, 1, 10, f"{i if i < 8 else i + 10} ST", day + dt.timedelta(3)) for i in range(10)]
    rates = learn_rates(spark.createDataFrame(arrests, LAYOUT), spark.createDataFrame(crimes, LAYOUT))
    assert rates.places == pytest.approx((0.5, 0.5, 8.5 / 11))
    assert rates.weeks[0] == pytest.approx(11 / 201)


def test_the_work_does_not_grow_with_the_days_before_an_arrest(spark, tables):
    arrests, crimes = (spark.createDataFrame(rows, LAYOUT) for rows in tables)
    found = nearest_crimes(arrests, crimes)
    assert 0 < found.count() <= arrests.count()
    plan = link_arrests(arrests, crimes, RATES)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan and "Generate" not in plan


def test_addresses_are_compared_without_padding(spark):
    table = spark.createDataFrame([("  100   MAIN\t ST  ",), (None,), ("",)], "a string")
    assert [r[0] for r in table.select(normal_address(table["a"])).collect()] == ["100 MAIN ST", None, ""]
