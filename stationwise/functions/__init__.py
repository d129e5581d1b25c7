"""Column expressions shared by the operators.

Everything here builds native Spark expressions, so it runs inside
whole-stage code generation on the executors; nothing calls back into
Python per row.
"""

from stationwise.functions.measures import abs_change, mean_of, round2
from stationwise.functions.timestamps import (
    format_iso_utc,
    is_no_cursor,
    parse_iso_instant,
)

__all__ = [
    "abs_change",
    "format_iso_utc",
    "is_no_cursor",
    "mean_of",
    "parse_iso_instant",
    "round2",
]
