"""Column builders shared by the operators."""

from blotter.functions.datetime import (
    clock_time_class,
    date_from_text,
    date_layout,
    month_number,
    wall_clock_timestamp,
)
from blotter.functions.numeric import percent_label, round_half_up

__all__ = [
    "clock_time_class",
    "date_from_text",
    "date_layout",
    "month_number",
    "percent_label",
    "round_half_up",
    "wall_clock_timestamp",
]
