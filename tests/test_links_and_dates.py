"""Links between crimes and arrests, and dates and delays, against results derived by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.plans import checks, scorecard, staging
from helpers import arrest_rows, as_multiset, crime_rows

# Made-up reports.  Report 2 is in both files and differs, report 3 is in both and
# doesn't, report 4 fails the victim filter.
CRIMES_2010 = [
    dict(dr_no=1, area_name="North", date_occ="2019-12-30", date_rptd="2020-01-02", time_occ="2400"),
    dict(dr_no=2, area_name="North", date_occ="01/10/2020 12:00:00 AM", date_rptd="2020-01-09", time_occ="1200"),
    dict(dr_no=3, area_name=None, date_occ="2020-01-01", date_rptd="01/01/2020 12:00:00 AM", time_occ=None),
]
CRIMES_2020 = [
    dict(dr_no=2, area_name="East", date_occ="2020-01-10", date_rptd="2020-01-10", time_occ="1200"),
    dict(dr_no=3, area_name=None, date_occ="2020-01-01", date_rptd="01/01/2020 12:00:00 AM", time_occ=None),
    dict(dr_no=3, area_name=None, date_occ="2020-01-01", date_rptd="01/01/2020 12:00:00 AM", time_occ=None),
    dict(dr_no=4, area_name="East", date_occ=None, date_rptd="2020-01-10", vict_sex="X"),
]
ARRESTS_2010 = [
    dict(report_id=1, area_name="West", arrest_date="2019-12-31", arrest_time="0030", booking_date=None, booking_time=None),
    dict(report_id=2, area_name="East", arrest_date="01/10/2020 12:00:00 AM", arrest_time="1030", booking_date="2020-02-29", booking_time="2400"),
    dict(report_id=3, area_name=None, arrest_date="2020-01-05", arrest_time="5", booking_date="2020-01-05", booking_time=None),
    dict(report_id=4, area_name="East", arrest_date="2020-12-31", arrest_time="2400", booking_date="12/31/2020", booking_time="2359"),
]
ARRESTS_2020 = [dict(report_id=1, area_name="North", age=-1, arrest_date="2020-01-05", arrest_time=None)]


@pytest.fixture(scope="module")
def folder(spark, write_extracts):
    return write_extracts({
        "crime_2010": crime_rows(spark, CRIMES_2010),
        "crime_2020": crime_rows(spark, CRIMES_2020),
        "arrest_2010": arrest_rows(spark, ARRESTS_2010),
        "arrest_2020": arrest_rows(spark, ARRESTS_2020),
    })


def test_arrests_matching_a_valid_crime(spark, folder):
    # Report 2 has a crime in East; report 3 has no area on either side, so none agrees.
    rows = scorecard.arrest_match_rate(spark, folder).collect()
    assert as_multiset(rows) == as_multiset([("arrest_2010", 4, 3, 2, 0.75), ("arrest_2020", 0, 0, 0, None)])


def test_every_pair_of_crime_and_arrest(spark, folder):
    noon, half_past_ten = dt.datetime(2020, 1, 10, 12), dt.datetime(2020, 1, 10, 10, 30)
    unknown = (3, None, dt.datetime(2020, 1, 5, 0, 5), None, None)
    assert as_multiset(scorecard.crime_arrest_pairs(spark, folder).collect()) == as_multiset([
        (1, dt.datetime(2019, 12, 31), dt.datetime(2019, 12, 31, 0, 30), 0.5, False),
        (2, noon, half_past_ten, -1.5, False),
        (2, noon, half_past_ten, -1.5, True),
        unknown, unknown, unknown,
    ])


def test_reports_in_both_extracts(spark, folder):
    assert as_multiset(checks.extract_overlap(spark, folder).collect()) == as_multiset([(2, 1, 1, False), (3, 1, 2, True)])


def test_shared_report_numbers_are_found_without_a_join(spark):
    old, new = (spark.createDataFrame([(n,) for n in numbers], "dr_no long") for numbers in ([1, 2, 2, None], [2, 3, 3, None]))
    shared = checks.shared_numbers(old, new)
    assert [r.dr_no for r in shared.collect()] == [2]
    assert "Join" not in shared._jdf.queryExecution().executedPlan().toString()


def test_arrest_and_booking_times(spark, folder):
    assert as_multiset(staging.arrest_datetime(spark, folder).collect()) == as_multiset([
        (1, dt.datetime(2019, 12, 31, 0, 30)), (2, dt.datetime(2020, 1, 10, 10, 30)),
        (3, dt.datetime(2020, 1, 5, 0, 5)), (4, dt.datetime(2021, 1, 1)), (1, None),
    ])
    assert as_multiset(staging.booking_datetime(spark, folder).collect()) == as_multiset([
        (1, None), (2, dt.datetime(2020, 3, 1)), (3, None), (4, dt.datetime(2020, 12, 31, 23, 59)),
        (1, dt.datetime(2020, 1, 5, 11)),
    ])


def test_days_from_crime_to_report(spark, folder):
    assert as_multiset(scorecard.reporting_delay_by_area(spark, folder).collect()) == as_multiset([
        ("North", 2, 1.0, 3, 1), ("East", 1, 0.0, 0, 0), (None, 3, 0.0, 0, 0),
    ])
