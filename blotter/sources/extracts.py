"""Reading the raw extracts.

Each extract is one Parquet file (or folder) named after it, e.g.
``<folder>/crime_2010.parquet``.  Raw CSV downloads are read with
``read_csv_extract``, which keeps every field as text until it is cast to
the raw layout, so that clock times such as ``0030`` are not turned into
numbers by schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.operators.cleaning import (
    conform_by_position,
    normalize_headers,
    union_by_position,
)
from blotter.schemas import ARREST_FILES, CRIME_FILES
from blotter.sources.csv_records import read_csv_texts


def extract_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw extract as stored in ``folder``."""
    return spark.read.parquet(extract_path(folder, name))


def read_csv_extract(spark: SparkSession, path: str, layout: StructType) -> DataFrame:
    """A headered CSV extract, conformed by position to ``layout``.

    Spaces are deleted from the headers, and each column is cast to the type at its
    position in ``layout``.  A value that does not fit its type stops the job.  For
    the rest see ``read_csv_texts``, which reads a large file with many tasks.
    """
    return conform_by_position(normalize_headers(read_csv_texts(spark, path)), layout)


#: A month's new download lies beside the stored extracts, e.g. ``crime_2020_next.parquet``.
DOWNLOAD_SUFFIX = "_next"


class Extracts:
    """The four raw extracts in one folder.

    ``crimes()`` and ``arrests()`` give both files of a kind as one table,
    matched by column position and keeping every row.  ``suffix`` follows each
    file's name: ``DOWNLOAD_SUFFIX`` reads a month's new download.
    """

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ""):
        self.spark = spark
        self.folder = folder
        self.suffix = suffix

    def read(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.folder, name + self.suffix)

    def crimes(self) -> DataFrame:
        return union_by_position(*[self.read(n) for n in CRIME_FILES])

    def arrests(self) -> DataFrame:
        return union_by_position(*[self.read(n) for n in ARREST_FILES])

    def each_crime_file(self) -> list[tuple[str, DataFrame]]:
        return [(n, self.read(n)) for n in CRIME_FILES]

    def each_arrest_file(self) -> list[tuple[str, DataFrame]]:
        return [(n, self.read(n)) for n in ARREST_FILES]
