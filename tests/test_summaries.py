"""Stored summaries, frequent values, drift and breaks against exact results on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from blotter.plans import breaks, summaries
from helpers import crime_rows


def test_counts_to_date_match_exact_distinct_counts(spark):
    # Made up: numbers that recur in later months and other areas, and rows without a date or area.
    rng = random.Random(4)
    rows = []
    for _ in range(1500):
        month = rng.choice([m for m in range(30) if m not in (7, 8)])
        date = f"{2018 + month // 12}-{month % 12 + 1:02}-{rng.randrange(1, 28):02}"
        rows.append(dict(dr_no=rng.randrange(400), date_occ=date, area_name=rng.choice(["A", "A", "B"])))
    rows += [dict(dr_no=1, date_occ=None), dict(dr_no=2, area_name=None)]
    found = summaries.counts_to_date(summaries.monthly_summaries(crime_rows(spark, rows))).collect()
    assert len(found) == 2 * 30
    month_of = lambda r: int(r["date_occ"][:4]) * 12 + int(r["date_occ"][5:7]) - 1
    for r in found:
        now = r["month"].year * 12 + r["month"].month - 1
        own = [(month_of(x), x["dr_no"]) for x in rows[:1500] if x["area_name"] == r["area"]]
        distinct = lambda first: len({n for m, n in own if first <= m <= now})
        assert tuple(r)[2:] == (distinct(now), distinct(now - now % 12), distinct(now - 11))


def test_every_frequent_value_is_listed(spark):
    rng = random.Random(1)
    # Made up: two dominant values, one at the limit, an empty text, and very many rare ones.
    values = ["UNKNOWN"] * 4000 + [""] * 900 + ["x "] * 200 + ["rare"] * 170 + [None] * 3000
    values += [str(i) for i in range(20_000 - len(values))]
    rng.shuffle(values)
    table = spark.createDataFrame([(v, None, 1) for v in values], "`a b` string, empty string, n int").repartition(4)
    found = {(r["column_name"], r["value"]): r["rows"] for r in summaries.dominant_values(table).collect()}
    assert found.keys() == {("a b", "UNKNOWN"), ("a b", ""), ("a b", "x ")}
    counts = Counter(values)
    assert all(abs(n - counts[value]) <= 20 for (_, value), n in found.items())


def test_shifted_values_drift_and_reordered_ones_do_not(spark):
    rng = np.random.default_rng(2)
    ages = np.where(rng.random(8000) < 0.2, 0, rng.normal(40, 12, 8000).round().clip(1))
    changed = np.where(rng.random(8000) < 0.3, 0, ages)
    table = lambda a, b: spark.createDataFrame([(float(x), None if y < 0 else int(y), None) for x, y in zip(a, b)], "age double, n int, none int")
    before = summaries.distributions(table(ages, ages))
    same = summaries.distributions(table(ages[::-1], rng.permutation(ages)))
    assert [(r["distance"] or 0) < 0.005 and not r["drifted"] for r in summaries.compare_distributions(before, same).collect()] == [True] * 3
    after = {r["column_name"]: r for r in summaries.compare_distributions(before, summaries.distributions(table(changed, np.where(ages > 50, -1, ages)))).collect()}
    exact = max(abs((ages <= v).mean() - (changed <= v).mean()) for v in np.unique(ages))
    assert after["age"]["drifted"] and after["age"]["distance"] == pytest.approx(exact, abs=0.01)
    assert after["n"]["drifted"] and after["n"]["filled_after"] == (ages <= 50).mean()
    assert after["none"]["distance"] is None and not after["none"]["drifted"]


def cost(counts, cuts) -> float:
    edges = [0, *cuts, len(counts)]
    sums = [(sum(counts[i:j]), j - i) for i, j in zip(edges, edges[1:])]
    return 3 * np.log(len(counts)) * len(cuts) - sum(2 * s * np.log(s / n) for s, n in sums if s)


def test_cuts_are_the_best_of_all_divisions():
    rng = np.random.default_rng(3)
    for levels in ([10, 10, 10, 10], [3, 9, 9, 2], [0, 0, 20, 20], [5, 5, 5, 9]):
        counts = rng.poisson(np.repeat(levels, 7))
        options = [c for k in range(4) for c in combinations(range(6, 23), k) if all(b - a >= 6 for a, b in zip((0, *c), (*c, 28)))]
        assert cost(counts, breaks.find_cuts(counts)) == pytest.approx(min(cost(counts, c) for c in options))
    assert breaks.find_cuts(np.full(100, 50)) == [] and breaks.find_cuts(np.array([1, 2])) == []


def test_planted_breaks_are_found(spark):
    # Made up: area A doubles in its second year, area B stays even.
    start = dt.date(2015, 1, 1)
    month = lambda m: dt.date(2015 + m // 12, m % 12 + 1, 3)
    rows = [("crime", "A", month(m)) for m in range(24) for _ in range(40 if m < 12 else 80)]
    rows += [("crime", "B", month(m)) for m in range(24) for _ in range(30)] + [("crime", None, start), ("crime", "A", None)]
    found = sorted((tuple(r) for r in breaks.breaks_of(spark.createDataFrame(rows, "kind string, area string, day date")).collect()), key=str)
    assert found == [("crime", "A", dt.date(2016, 1, 1), 40.0, 80.0), ("crime", None, dt.date(2016, 1, 1), pytest.approx(70 + 1 / 12), 110.0)]
