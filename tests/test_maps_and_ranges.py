"""Heat tiles, hotspot regions and rank ranges against direct computations on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from blotter.plans import hotspots, tiles, uncertainty
from helpers import crime_rows


def test_tiles_match_a_direct_sum(spark):
    # Made up: a cluster, the (0, 0) placeholder, a tile corner, the map's edge and places off the map.
    rng = random.Random(1)
    points = [(34 + rng.random() / 50, -118 + rng.random() / 50) for _ in range(30)] * 2
    points += [(0.0, 0.0)] * 3 + [(34.0, 180.0), (89.0, 10.0), (10.0, 181.0)]
    expected = defaultdict(float)
    for lat, lon in points:
        if abs(lat) > 85 or abs(lon) > 180:
            continue
        for zoom in range(9, 14):
            world, angle = 256 * 2**zoom, math.radians(lat)
            x = world * (lon + 180) / 360
            y = world * (1 - math.log(math.tan(angle) + 1 / math.cos(angle)) / math.pi) / 2
            for i in range(int(x // 8) - 4, int(x // 8) + 5):
                for j in range(int(y // 8) - 4, int(y // 8) + 5):
                    d = math.hypot(x - (8 * i + 4), y - (8 * j + 4))
                    if d < 15 and 0 <= i < world // 8:
                        expected[zoom, i // 32, j // 32, i % 32, j % 32] += (1 - (d / 15) ** 2) ** 2
    found = {tuple(r)[:5]: r["density"] for r in tiles.smooth_tiles(spark.createDataFrame(points, "lat double, lon double")).collect()}
    expected = {k: v for k, v in expected.items() if v >= 0.01}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_regions_match_a_flood_fill(spark):
    rng = random.Random(8)
    cells = {(i, j): (rng.randrange(1, 50), rng.choice([None, 1.95, 1.96, 2.5, 3.0])) for i in range(-5, 15) for j in range(-11810, -11790)}
    hot, expected = {c for c, (_, z) in cells.items() if z and z >= 1.96 and rng.random() < 0.6}, set()
    rows = [(i / 100, j / 100, n, z if (i, j) in hot else None) for (i, j), (n, z) in cells.items()]
    while hot:
        region, reached = [], [hot.pop()]
        while reached:
            i, j = reached.pop()
            region.append((i, j))
            near = {(i + di, j + dj) for di in (-1, 0, 1) for dj in (-1, 0, 1)} & hot
            hot -= near
            reached += near
        peak = min(region, key=lambda c: (-cells[c][1], c))
        limits = max(i for i, _ in region) / 100, max(j for _, j in region) / 100
        first = min(region)
        expected.add((first[0] / 100, first[1] / 100, len(region), sum(cells[c][0] for c in region), *limits, peak[0] / 100, peak[1] / 100, cells[peak][1]))
    found = hotspots.join_regions(spark.createDataFrame(rows, "lat double, lon double, crimes long, z_score double")).collect()
    assert len(found) == len(expected) > 3 and {tuple(r) for r in found} == expected


def test_rank_ranges_match_plain_resampling(spark):
    # Made up: areas that differ clearly, hardly or not at all, and some that take no part.
    areas = [("A", 40, 10, 60), ("B", 50, 20, 62), ("C", 30, 0, 62), ("D", 3, 1, 5), ("E", 90, 40, 200), (None, 9, 9, 9), ("F", 1, 1, 8), ("G", None, None, 8)]
    table = spark.createDataFrame(areas, "neighborhood string, total_crimes long, cleared_crimes long, total_arrests long")
    found = {r[0]: tuple(r)[2:] for r in uncertainty.rank_ranges(table).collect()}
    assert found == {r[0]: tuple(r)[2:] for r in uncertainty.rank_ranges(table.repartition(3)).collect()}

    rng, places = np.random.default_rng(5), defaultdict(Counter)
    for _ in range(3000):
        scores = []
        for name, crimes, cleared, arrests in areas[:5]:
            times = rng.poisson(1, crimes)  # a number for each report
            total, hits = times.sum(), times[:cleared].sum()
            score = -1.0 if total < 2 else round(rng.poisson(1, arrests).sum() * 0.4 + hits * 0.6 / total, 2)
            scores.append((-score, name))
        for place, (_, name) in enumerate(sorted(scores), 1):
            places[name][place] += 1
    assert {name: r[0] for name, r in found.items()} == {"E": 1, "B": 2, "C": 3, "A": 4, "D": 5}
    for name, (_, low, high) in found.items():
        share = lambda place: sum(n for p, n in places[name].items() if p <= place) / 3000
        assert share(low) >= 0.012 and share(low - 1) <= 0.038
        assert share(high) >= 0.962 and share(high - 1) <= 0.988


def located(spark, write_extracts, rows: list[dict]) -> str:
    crimes = crime_rows(spark, rows)
    return write_extracts({"crime_2010": crimes.limit(0), "crime_2020": crimes})


def test_significance_matches_the_formula(spark, write_extracts):
    rng = random.Random(8)
    # Made up: a busy corner, scattered crimes and unknown places.
    cells = Counter((3400 + rng.randrange(8), -11800 + rng.randrange(8)) for _ in range(40))
    cells.update({(3401, -11799): 60, (3402, -11799): 30})
    rows = [dict(dr_no=n, lat=i / 100, lon=j / 100) for n, (i, j) in enumerate(cells.elements())]
    rows += [dict(lat=0.0, lon=0.0), dict(lat=None), dict(lat=34.0, lon=-118.0, vict_sex="X")]
    values = np.array(list(cells.values()), dtype=float)
    n, mean, deviation = len(values), values.mean(), values.std()
    want = {}
    for i, j in cells:
        near = [cells[i + a, j + b] for a in (-1, 0, 1) for b in (-1, 0, 1) if (i + a, j + b) in cells]
        w = len(near)
        want[i, j] = (cells[i, j], (sum(near) - mean * w) / (deviation * math.sqrt((n * w - w * w) / (n - 1))))
    found = hotspots.hotspot_significance(spark, located(spark, write_extracts, rows)).collect()
    assert {(round(r["lat"] * 100), round(r["lon"] * 100)): (r["crimes"], r["z_score"]) for r in found} == {
        cell: (crimes, pytest.approx(z, abs=1e-4)) for cell, (crimes, z) in want.items()
    }


def test_near_repeats_match_a_comparison_of_all_pairs(spark, write_extracts):
    rng = random.Random(9)
    # Made up: crimes within a kilometre and two months, some at the same place and day, some reported twice.
    rows = [
        dict(dr_no=n, crm_cd=rng.choice([310, 330]), lat=34 + rng.randrange(90) / 10_000, lon=-118 + rng.randrange(90) / 10_000,
             date_occ=f"2020-{rng.randrange(1, 4):02}-{rng.randrange(1, 29):02}")
        for n in range(250)
    ]
    rows += [{**r, "dr_no": r["dr_no"] + 1000 * (r["dr_no"] % 2)} for r in rows[:20]]
    rows += [dict(dr_no=2000, crm_cd=440), dict(dr_no=2000, crm_cd=440), dict(dr_no=2001, crm_cd=440, date_occ=None)]
    days = [r.get("date_occ", "2020-01-01") and np.datetime64(r.get("date_occ", "2020-01-01")).astype(int) for r in rows]
    rows = [{"lat": 34.0522, "lon": -118.2437, **r, "day": d} for r, d in zip(rows, days) if d is not None]

    def metres(a: dict, b: dict) -> float:
        x, y = ([math.cos(math.radians(p["lat"])) * f(math.radians(p["lon"])) for f in (math.cos, math.sin)] + [math.sin(math.radians(p["lat"]))] for p in (a, b))
        return 2 * 6_371_000 * math.asin(math.dist(x, y) / 2)

    reports, followed = defaultdict(set), defaultdict(set)
    for a in rows:
        reports[a["crm_cd"]].add(a["dr_no"])
        if any(a["crm_cd"] == b["crm_cd"] and a["dr_no"] != b["dr_no"] and 0 <= b["day"] - a["day"] <= 14 and metres(a, b) <= 200 for b in rows):
            followed[a["crm_cd"]].add(a["dr_no"])
    extracts = located(spark, write_extracts, [{k: v for k, v in r.items() if k != "day"} for r in rows])
    found = {r["crm_cd"]: (r["reports"], r["followed"]) for r in hotspots.near_repeat_risk(spark, extracts).collect()}
    assert found == {code: (len(own), len(followed[code])) for code, own in reports.items()}
    assert 10 < found[310][1] < found[310][0] and found[440] == (1, 0)
