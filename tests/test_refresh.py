"""Refreshing the published tables from changed reports gives what a full rebuild gives."""

from __future__ import annotations

import os

import pytest

from blotter.plans import grid, refresh, scorecard
from blotter.schemas import ARREST_FILES, CRIME_FILES
from blotter.sources.extracts import Extracts
from helpers import arrest_rows, as_multiset, crime_rows


class AfterDownload(Extracts):
    """The older extracts with the download in place of the current ones."""

    def read(self, name):
        self.suffix = "_next" if name in (CRIME_FILES[1], ARREST_FILES[1]) else ""
        return super().read(name)


@pytest.fixture(scope="module")
def small_folder(spark, write_extracts):
    """Made up: arrests that come, go or turn invalid, for crimes in either file and in other areas."""
    crimes = lambda *rows: crime_rows(spark, [dict(zip(("dr_no", "area_name", "vict_age", "crm_cd_desc", "lat"), r)) for r in rows])
    arrests = lambda *rows: arrest_rows(spark, [dict(zip(("report_id", "area_name", "age", "lat"), r)) for r in rows])
    return write_extracts({
        "crime_2010": crimes((1, "North", 30, "A", 34.1), (2, "South", 40, "A", None), (3, None, 20, None, 34.2), (9, "East", 20, "A", 1.0)),
        "crime_2020": crimes((4, "North", 50, "B", 34.1), (4, "North", 50, "B", 34.1), (5, "West", 10, "C", 34.3), (6, None, 1, "A", 34.4)),
        "crime_2020_next": crimes((4, "North", 50, "B", 34.1), (6, None, 2, "A", 34.4), (7, "Port", 33, "D", 34.5), (8, "South", 999, "D", 34.5)),
        "arrest_2010": arrests((2, "South", 30, 34.1), (4, None, 30, 34.4)),
        "arrest_2020": arrests((1, "South", 30, 34.1), (2, "West", 20, 34.1), (5, "West", 20, 34.3)),
        "arrest_2020_next": arrests((1, "South", 999, 34.1), (3, "Port", 20, 34.6), (7, None, 25, 34.4)),
    })


@pytest.mark.parametrize("name", ["small", "sf0.001"])
def test_refresh_equals_a_full_rebuild(spark, data_dir, output_dir, small_folder, name):
    folder = small_folder if name == "small" else f"{data_dir}/{name}"
    rows = lambda table: as_multiset(spark.read.parquet(f"{output_dir}/{table}").collect())
    refresh.publish_in_full(spark, folder)
    before = rows("neighborhood_safety")
    assert before == as_multiset(scorecard.scorecard_from(Extracts(spark, folder)).collect())

    result = as_multiset(refresh.incremental_refresh(spark, folder).collect())
    after = AfterDownload(spark, folder)
    assert rows("neighborhood_safety") == as_multiset(scorecard.scorecard_from(after).collect())
    assert rows("ratio_grid") == as_multiset(grid.grid_from(after).collect())
    assert sorted(result, key=str) == sorted([(*r, r not in before) for r in rows("neighborhood_safety")], key=str)
    assert {r[-1] for r in result} == {True, False}

    files = sorted(os.listdir(f"{output_dir}/ratio_grid"))
    again = refresh.incremental_refresh(spark, folder).collect()
    assert not any(r["changed"] for r in again) and sorted(os.listdir(f"{output_dir}/ratio_grid")) == files
