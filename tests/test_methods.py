"""Typical methods and concentration on rows made up for the tests."""

from __future__ import annotations

from blotter.plans import hotspots, methods


def test_a_method_is_typical_where_it_is_more_common_than_elsewhere(spark):
    # Made up: codes given twice, odd spaces, no codes, and a type that is NULL.
    rows = [(310, "0100 0200"), (310, " 0100  0100 "), (330, "0200"), (330, "0300"), (None, "0100"), (330, None), (330, ""), (440, "  ")]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in methods.typical_methods(spark.createDataFrame(rows, "crm_cd int, mocodes string")).collect()}
    assert found == {
        (310, "0100"): (2, 1.0, 5 / 3), (310, "0200"): (1, 0.5, 1.25), (330, "0200"): (1, 0.5, 1.25),
        (330, "0300"): (1, 0.5, 2.5), (None, "0100"): (1, 1.0, 5 / 3),
    }
    assert methods.typical_methods(spark.createDataFrame([(1, None)], "crm_cd int, mocodes string")).collect() == []


def test_few_places_hold_half_of_the_crimes(spark):
    # Made up: one busy place, places alike, and an area without a name.
    rows = [("A", 2020, 34.0, -118.0)] * 4 + [("A", 2020, 34.1, lon / 10) for lon in range(6) for _ in range(2)]
    rows += [("A", 2021, 34.0, -118.0), (None, 2020, 34.0, -118.0), (None, 2020, 34.1, -118.0), (None, 2020, 34.2, -118.0)]
    found = hotspots.concentration(spark.createDataFrame(rows, "area string, year int, lat double, lon double")).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {
        ("A", 2020): (16, 7, 3, 3 / 7), ("A", 2021): (1, 1, 1, 1.0), (None, 2020): (3, 3, 2, 2 / 3),
    }
