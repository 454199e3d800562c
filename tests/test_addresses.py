"""Coordinates filled in from other reports at the same address, against a plain count."""

from __future__ import annotations

import random
from collections import Counter

from blotter.plans.addresses import fill_coordinates
from helpers import as_multiset


def test_missing_coordinates_come_from_most_witnesses(spark):
    # Made up: few places with several spots each, ties, unknown places, and half-known coordinates.
    rng = random.Random(9)
    spots = [(34.0, -118.2), (34.0, -118.3), (34.1, -118.2), (0.0, 0.0), (None, -118.2), (34.0, None), (0.0, -118.0)]
    rows = [("f", i, rng.choice([1, 2, None]), rng.choice(["A", "B", "C", "", None]), *rng.choice(spots)) for i in range(150)]
    rows += [("g", 1, 9, "A", None, None)] * 2
    known = lambda r: r[4] is not None and r[5] is not None and r[4:] != (0.0, 0.0)
    expected = []
    for r in rows:
        if not known(r):
            seen = Counter(o[4:] for o in rows if known(o) and None not in r[2:4] and o[2:4] == r[2:4])
            spot, n = min(seen.items(), key=lambda s: (-s[1], s[0])) if seen else ((None, None), 0)
            expected.append((*r[:2], *spot, n))
    layout = "file string, report_number long, area int, address string, lat double, lon double"
    assert as_multiset(fill_coordinates(spark.createDataFrame(rows, layout)).collect()) == as_multiset(expected)
