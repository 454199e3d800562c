"""Each job with a DuckDB statement returns the same rows and types as DuckDB.

DuckDB runs the statement over views named after the four extracts; the
Spark job reads the same files.  Rows are compared as multisets.
"""

from __future__ import annotations

import duckdb
import pytest

from blotter import plans, streaming
from blotter.plans import approx, checks, grid, hotspots, links, methods, publish, scorecard, staging
from blotter.streaming import jobs as streaming_jobs
from conftest import EXTRACTS
from helpers import as_multiset

MODULES = [scorecard, grid, checks, staging, hotspots, links, methods, publish, approx, streaming_jobs]

DUCKDB_TYPES = {
    "BIGINT": "bigint", "INTEGER": "int", "SMALLINT": "smallint", "DOUBLE": "double",
    "FLOAT": "float", "VARCHAR": "string", "DATE": "date", "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
}


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def statements() -> list[tuple[str, str]]:
    out = [(n, plans.duckdb_sql(n)) for n in plans.duckdb_sql_names()]
    out += [(n, streaming.duckdb_sql(n)) for n in streaming.duckdb_sql_names()]
    return out


def duckdb_result(folder: str, sql: str):
    con = duckdb.connect()
    for t in EXTRACTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, [DUCKDB_TYPES.get(str(t), str(t)) for t in rel.types], rel.fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", statements(), ids=[n for n, _ in statements()])
def test_job_matches_duckdb(spark, data_dir, output_dir, scale, name, sql):
    folder = f"{data_dir}/{scale}"
    df = job(name)(spark, folder)
    columns, types, expected = duckdb_result(folder, sql)
    assert df.columns == columns
    assert [f.dataType.simpleString() for f in df.schema.fields] == types
    assert as_multiset(df.collect()) == as_multiset(expected)
