"""Shared fixtures: one local Spark session, the extract folders, a fresh output root."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

EXTRACTS = ("crime_2010", "crime_2020", "arrest_2010", "arrest_2020")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("blotter-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A zone with daylight saving: wall-clock results must not depend on it.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="blotter-test-checkpoints-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def output_dir(spark):
    """A fresh output root for jobs that publish tables."""
    folder = tempfile.mkdtemp(prefix="blotter-test-out-")
    spark.conf.set("blotter.output.dir", folder)
    yield folder
    spark.conf.unset("blotter.output.dir")


@pytest.fixture(scope="session")
def write_extracts(spark):
    """Write small DataFrames as an extract folder and return the folder."""

    def write(tables: dict) -> str:
        folder = tempfile.mkdtemp(prefix="blotter-test-extracts-")
        for name, df in tables.items():
            df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write
