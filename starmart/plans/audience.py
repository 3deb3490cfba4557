"""Audience sizes of any period from stored daily summaries.

A day's listeners are kept as one HyperLogLog sketch.  Sketches of several
days merge into that of all of them, in which a listener counts once, so no
period needs the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import utc_date
from starmart.operators.materialize import materialize
from starmart.plans.reports import PLAY, known_user
from starmart.sources.tables import Warehouse
from starmart.spec import TableSpec

DAILY_LISTENERS = TableSpec(
    name="daily_listeners",
    columns=(("day", "date"), ("listeners", "binary")),
    not_null=("day", "listeners"),
    primary_key="day",
    sort_by=("day",),
)

#: 2^16 counters: a standard error of 0.4 % in at most 64 KB a day.
PRECISION = 16


def daily_listeners(events: DataFrame, precision: int = PRECISION) -> DataFrame:
    """One sketch of the distinct known listeners of each UTC day with a play."""
    plays = events.where((F.col("page") == PLAY) & known_user() & F.col("ts").isNotNull())
    return plays.groupBy(utc_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", precision).alias("listeners")).where(F.col("day").isNotNull())


def store_daily_listeners(wh: Warehouse, events: DataFrame) -> DataFrame:
    """Merges the listeners of ``events`` into the stored days and returns these.

    Late events may reach any day, and events that were merged before change
    nothing, so a load can be repeated.  The table has one row a day."""
    days = daily_listeners(events)
    if wh.exists(DAILY_LISTENERS.name):
        both = wh.rows(DAILY_LISTENERS).unionByName(days)
        days = materialize(both.groupBy("day").agg(F.hll_union_agg("listeners").alias("listeners")), "daily-listeners")
    wh.overwrite(DAILY_LISTENERS, days)
    return wh.rows(DAILY_LISTENERS)


def rolling_audience(days: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """For each stored day, the estimated distinct listeners (``listeners_7d`` ...)
    of the spans of calendar days that end with it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
    counted = days.select("day", "listeners", ahead.alias("age")).select(F.date_add("day", F.col("age")).alias("day"), "age", "listeners")
    within = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("listeners"))))
    # Days without a listener of their own are no rows of the result.
    return counted.groupBy("day").agg(*(within(n).alias(f"listeners_{n}d") for n in spans), F.min("age").alias("age")).where("age = 0").drop("age")
