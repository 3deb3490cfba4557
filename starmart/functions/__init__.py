"""Column -> Column helpers.  All are built from Spark's own functions, so
they stay inside whole-stage code generation."""

from starmart.functions.numeric import whole_units, whole_units_decimal
from starmart.functions.timeparts import (
    epoch_ms_to_timestamp,
    epoch_seconds,
    extract_day,
    extract_hour,
    extract_month,
    extract_week,
    extract_year,
    format_second,
    utc_date,
    weekday_name,
)

__all__ = [
    "whole_units",
    "whole_units_decimal",
    "epoch_ms_to_timestamp",
    "epoch_seconds",
    "extract_day",
    "extract_hour",
    "extract_month",
    "extract_week",
    "extract_year",
    "format_second",
    "utc_date",
    "weekday_name",
]
