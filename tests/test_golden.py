"""Hand-derived results on a small fixture with every edge of the scorecard and grid.

Crimes 7-11 fail the victim filter (age -1 and 121, sex X, NULL sex, NULL
age).  Crime 2's only arrest has an invalid age, so it stays uncleared;
crime 5 is cleared by an arrest filed in another area.  'Solo' has exactly
one crime and 'West' none, so both safety scores are NULL.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.plans import grid, publish, scorecard, staging
from helpers import arrest_rows, as_multiset, crime_rows

# Made-up incident and arrest rows, small enough to derive results by hand.
CRIMES = [
    dict(dr_no=1, date_occ="2019-12-31", time_occ="2400", area_name="North", crm_cd_desc="THEFT", vict_age=30, vict_sex="M", lat=34.05221, lon=-118.24371),
    dict(dr_no=2, date_occ="02/28/2020 12:00:00 AM", time_occ="2400", area_name="North", crm_cd_desc="THEFT", vict_age=0, vict_sex="F", lat=34.05224, lon=-118.24374),
    dict(dr_no=3, date_occ="2020-03-08", time_occ="0230", area_name="North", crm_cd_desc="ASSAULT", vict_age=120, vict_sex="F", lat=None, lon=-118.2),
    dict(dr_no=4, date_occ="2020-03-01", time_occ="30", area_name="Solo", crm_cd_desc="THEFT", vict_age=40, vict_sex="M", lat=34.1001, lon=-118.3001),
    dict(dr_no=5, date_occ="2020-03-02", time_occ=None, area_name="East", crm_cd_desc="THEFT", vict_age=20, vict_sex="F", lat=0.0, lon=0.0),
    dict(dr_no=6, date_occ="2020-03-02", time_occ="2359", area_name="East", crm_cd_desc=None, vict_age=21, vict_sex="M", lat=0.0, lon=0.0),
    dict(dr_no=7, date_occ="2020-03-03", time_occ="1200", area_name="North", vict_age=-1, vict_sex="M"),
    dict(dr_no=8, date_occ="2020-03-03", time_occ="1200", area_name="North", vict_age=121, vict_sex="F"),
    dict(dr_no=9, date_occ="2020-03-03", time_occ="1200", area_name="North", vict_age=30, vict_sex="X"),
    dict(dr_no=10, date_occ="2020-03-03", time_occ="1200", area_name="North", vict_age=30, vict_sex=None),
    dict(dr_no=11, date_occ="2020-03-03", time_occ="1200", area_name="North", vict_age=None, vict_sex="M"),
]

ARRESTS = [
    dict(report_id=1, area_name="North", charge_group_description="Larceny", age=25, sex_code="M", lat=34.0522, lon=-118.2437),
    dict(report_id=2, area_name="North", charge_group_description="Larceny", age=130, sex_code="M", lat=34.0522, lon=-118.2437),
    dict(report_id=5, area_name="West", charge_group_description="Robbery", age=35, sex_code="F", lat=34.2001, lon=-118.5001),
    dict(report_id=20, area_name="North", charge_group_description=None, age=45, sex_code="F", lat=34.0522, lon=-118.2437),
    dict(report_id=21, area_name="Solo", charge_group_description="Larceny", age=50, sex_code="M", lat=None, lon=None),
    dict(report_id=22, area_name="North", charge_group_description="Robbery", age=20, sex_code="M", lat=34.0522, lon=-118.2437),
]


@pytest.fixture(scope="module")
def folder(spark, write_extracts):
    crimes = crime_rows(spark, CRIMES)
    arrests = arrest_rows(spark, ARRESTS)
    return write_extracts({
        "crime_2010": crimes.where("dr_no % 2 = 1"),
        "crime_2020": crimes.where("dr_no % 2 = 0"),
        "arrest_2010": arrests.where("report_id < 20"),
        "arrest_2020": arrests.where("report_id >= 20"),
    })


def test_occurrence_times_and_flags(spark, folder, output_dir):
    times = dict(staging.occurrence_datetime(spark, folder).where("dr_no <= 6").collect())
    assert times == {
        1: dt.datetime(2020, 1, 1, 0, 0),
        2: dt.datetime(2020, 2, 29, 0, 0),
        3: dt.datetime(2020, 3, 8, 2, 30),
        4: dt.datetime(2020, 3, 1, 0, 30),
        5: None,
        6: dt.datetime(2020, 3, 2, 23, 59),
    }
    flags = dict(publish.was_arrested(spark, folder).collect())
    assert flags == {1: True, 2: False, 3: False, 4: False, 5: True, 6: False}


def test_rejected_counts(spark, folder):
    rows = {r.kind: (r.input_rows, r.kept_rows, r.rejected_rows) for r in scorecard.rejected_counts(spark, folder).collect()}
    assert rows == {"crime": (11, 6, 5), "arrest": (6, 5, 1)}


def test_neighborhood_safety(spark, folder, output_dir):
    rows = scorecard.neighborhood_safety(spark, folder).collect()
    assert as_multiset(rows) == as_multiset([
        ("North", 3, 3, 33.33, 0.0014, 2, 2, 50.0, 30.0),
        ("East", 2, None, 50.0, 0.0003, 1, None, 20.5, None),
        ("Solo", 1, 1, 0.0, None, 1, 1, 40.0, 50.0),
        ("West", None, 1, None, None, None, 1, None, 35.0),
    ])


def test_safety_ranking_order(spark, folder):
    ranked = [(r["rank"], r.neighborhood) for r in scorecard.safety_ranking(spark, folder).orderBy("rank").collect()]
    assert ranked == [(1, "North"), (2, "East"), (3, "Solo"), (4, "West")]


def test_ratio_grid_and_hotspots(spark, folder):
    cells = grid.ratio_grid(spark, folder).select("area", "lat", "lon", "crimes", "arrests", "arrest_ratio")
    assert as_multiset(cells.collect()) == as_multiset([
        ("West", 34.2001, -118.5001, None, 1, 2.0),
        ("North", 34.0522, -118.2437, 2, 3, 1.333),
        ("Solo", 34.1001, -118.3001, 1, None, 0.5),
        ("East", 0.0, 0.0, 2, None, 0.333),
    ])
    labels = {(r.kind, r.area): r.label for r in grid.hotspot_labels(spark, folder).collect()}
    assert labels[("high", "West")] == "High Arrest Rate: 200%"
    assert labels[("high", "North")] == "High Arrest Rate: 133%"
    assert labels[("low", "East")] == "Low Arrest Rate: 33%"
    top = grid.top_ratio_cells(spark, folder).orderBy("rank").select("rank", "area").collect()
    assert [tuple(r) for r in top] == [(1, "West"), (2, "North"), (3, "Solo"), (4, "East")]


def test_normalized_ratio_uses_rounded_ratio(spark, folder):
    row = grid.ratio_grid(spark, folder).where(F.col("area") == "North").first()
    import math
    assert row.normalized_ratio == pytest.approx(math.log1p(1.333), abs=1e-12)
