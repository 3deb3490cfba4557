"""Truncation of fractional values to whole units, as the warehouse's
scale-0 NUMERIC columns store them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_units(c: Column | str) -> Column:
    """Truncate toward zero (213.94 -> 213, -73.99 -> -73) as a bigint.

    NULL stays NULL; NaN and values beyond the bigint range give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    truncated = F.when(c < 0, F.ceil(c)).otherwise(F.floor(c))
    return F.when(F.isnan(c.cast("double")), F.lit(None)).otherwise(truncated).cast("bigint")


def whole_units_decimal(c: Column | str) -> Column:
    """Truncate toward zero and type as ``decimal(18,0)``, the declared type of
    durations, lengths and coordinates."""
    return whole_units(c).try_cast("decimal(18,0)")
