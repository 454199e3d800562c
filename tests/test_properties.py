"""Properties over generated rows: filters partition their input, the flag keeps
the row count, cells add up to the geocoded rows, and clock times round-trip."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.datetime import wall_clock_timestamp
from blotter.operators import cleaning, geo, linking
from blotter.sources.extracts import Extracts
from helpers import arrest_rows, crime_rows

FEW = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

ages = st.one_of(st.none(), st.integers(-5, 130))
sexes = st.sampled_from([None, "M", "F", "X", "m", "M ", ""])
coords = st.one_of(st.none(), st.just(0.0), st.floats(33.7, 34.3, allow_nan=False).map(lambda v: round(v, 5)))


@FEW
@given(st.lists(st.tuples(ages, sexes), min_size=1, max_size=30))
def test_kept_plus_rejected_is_input(spark, people):
    crimes = crime_rows(spark, [dict(dr_no=i, vict_age=a, vict_sex=s) for i, (a, s) in enumerate(people)])
    kept = cleaning.valid_crimes(crimes).count()
    rejected = crimes.where(~cleaning.is_kept(cleaning.valid_victim())).count()
    assert kept + rejected == len(people)
    assert kept == sum(1 for a, s in people if a is not None and 0 <= a <= 120 and s in ("M", "F"))


@FEW
@given(st.lists(st.integers(1, 8), min_size=1, max_size=25), st.lists(st.integers(1, 8), max_size=25))
def test_flag_keeps_the_row_count(spark, crime_keys, arrest_keys):
    crimes = crime_rows(spark, [dict(dr_no=k) for k in crime_keys])
    arrests = arrest_rows(spark, [dict(report_id=k) for k in arrest_keys] or [dict(report_id=-1)])
    flagged = linking.flag_arrested(crimes, arrests).collect()
    assert len(flagged) == len(crime_keys)
    assert all(r.wasArrested == (r.dr_no in set(arrest_keys)) for r in flagged)


@FEW
@given(st.lists(st.tuples(st.sampled_from([None, "North", "East"]), coords, coords), min_size=1, max_size=30))
def test_cells_sum_to_geocoded_rows(spark, points):
    crimes = crime_rows(spark, [dict(dr_no=i, area_name=a, lat=la, lon=lo) for i, (a, la, lo) in enumerate(points)])
    cells = geo.cell_counts(crimes, "crimes")
    total = cells.agg(F.coalesce(F.sum("crimes"), F.lit(0))).first()[0]
    assert total == sum(1 for _, la, lo in points if la is not None and lo is not None)


@FEW
@given(st.integers(0, 23), st.integers(0, 59), st.booleans())
def test_clock_times_round_trip(spark, hour, minute, padded):
    value = hour * 100 + minute
    text = f"{value:04d}" if padded else str(value)
    df = spark.createDataFrame([("2020-03-08", text)], "d string, t string")
    stamp = df.select(wall_clock_timestamp("d", "t")).first()[0]
    assert stamp == dt.datetime(2020, 3, 8, hour, minute)


@FEW
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)), ages, sexes), min_size=1, max_size=30))
def test_routing_gives_each_row_one_outcome(spark, rows):
    from blotter.plans.publish import route_on_key

    crimes = crime_rows(spark, [dict(dr_no=k, vict_age=a, vict_sex=s) for k, a, s in rows])
    routed = route_on_key(crimes, cleaning.valid_victim(), "dr_no").collect()
    assert len(routed) == len(rows)
    valid = [k for k, a, s in rows if a is not None and 0 <= a <= 120 and s in ("M", "F")]
    published = [r.dr_no for r in routed if r["__outcome"] == "published"]
    assert sorted(published) == sorted(k for k in valid if k is not None and valid.count(k) == 1)
    assert sum(r["__outcome"] == "invalid" for r in routed) == len(rows) - len(valid)


def test_key_joins_give_the_same_rows_without_broadcast(spark, data_dir, output_dir, monkeypatch):
    from blotter.operators import linking
    from blotter.plans import publish, scorecard
    from helpers import as_multiset

    folder = f"{data_dir}/odd"
    broadcast = as_multiset(scorecard.flagged_crimes(Extracts(spark, folder)).select("dr_no", "wasArrested").collect())
    summary = as_multiset(publish.quarantine_summary(spark, folder).collect())
    monkeypatch.setattr(linking, "MAX_BROADCAST_KEYS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert as_multiset(scorecard.flagged_crimes(Extracts(spark, folder)).select("dr_no", "wasArrested").collect()) == broadcast
        assert as_multiset(publish.quarantine_summary(spark, folder).collect()) == summary
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@FEW
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60), st.integers(1, 7))
def test_global_rank_matches_sorted_positions(spark, values, parts):
    from blotter.operators.ranking import with_rank

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int").repartition(parts)
    ranked = with_rank(df, [F.col("v").desc(), F.col("i").asc()]).collect()
    expected = sorted(range(len(values)), key=lambda i: (-values[i], i))
    assert sorted((r["rank"], r.i) for r in ranked) == [(pos + 1, i) for pos, i in enumerate(expected)]


small = st.one_of(st.none(), st.integers(0, 3))


@FEW
@given(st.lists(st.tuples(small, small), max_size=40))
def test_distinct_rows_match_a_set(spark, rows):
    from blotter.operators.duplicates import distinct_rows

    got = distinct_rows(spark.createDataFrame(rows, "a int, b int")).first()
    assert (got.rows, got.distinct_rows) == (len(rows), len(set(rows)))
