"""Reading extracts and publishing tables."""

from blotter.sources.extracts import (
    Extracts,
    read_csv_extract,
    read_extract,
)
from blotter.sources.sinks import (
    Release,
    append_by_position,
    output_root,
    replace_table,
)

__all__ = [
    "Extracts",
    "Release",
    "append_by_position",
    "output_root",
    "read_csv_extract",
    "read_extract",
    "replace_table",
]
