"""CSV extracts read back exactly: headers with spaces, quoting, positional typing."""

from __future__ import annotations

import tempfile

from blotter.operators import cleaning
from blotter.schemas import RAW_ARREST, RAW_CRIME
from blotter.sources.extracts import Extracts, read_csv_extract
from helpers import as_multiset


def raw_style(name: str) -> str:
    """A header in the source system's spelling, e.g. 'Date Rptd' for date_rptd."""
    return " ".join(part.capitalize() for part in name.split("_"))


def test_csv_round_trip(spark, data_dir):
    ex = Extracts(spark, f"{data_dir}/odd")
    for name, layout in (("crime_2020", RAW_CRIME), ("arrest_2010", RAW_ARREST)):
        original = ex.read(name)
        folder = tempfile.mkdtemp(prefix="blotter-test-csv-")
        headed = original.toDF(*[raw_style(c) for c in original.columns])
        headed.coalesce(1).write.csv(folder + "/x", header=True, escape='"', emptyValue="")
        back = read_csv_extract(spark, folder + "/x", layout)
        assert back.columns == layout.names
        assert as_multiset(back.collect()) == as_multiset(original.collect())


def test_raw_style_headers_normalize_without_clashes(spark, data_dir):
    original = Extracts(spark, f"{data_dir}/sf0.001").read("crime_2010")
    headed = original.toDF(*[raw_style(c) for c in original.columns])
    assert cleaning.normalize_headers(headed).columns == [
        raw_style(c).replace(" ", "") for c in original.columns
    ]


def test_command_line_lists_every_job(capsys):
    from blotter.__main__ import main
    from blotter.plans import job_names

    main(["--list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split()[0] for line in lines] == job_names()
    assert all(len(line.split()) > 1 for line in lines)
