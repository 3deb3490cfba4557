"""Erasing listeners from the stored tables, as a privacy request demands.

Rows are removed from the staged events and everything derived from them.
Parquet files can't be changed, so the parts of a table that hold such rows
are written anew, and no file keeps an erased row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import epoch_ms_to_timestamp
from starmart.operators.materialize import materialize
from starmart.sources.tables import Warehouse
from starmart.spec import SONGPLAYS, STAGING_EVENTS, TIME, USERS


def orphaned_seconds(events: DataFrame, user_ids: DataFrame) -> DataFrame:
    """``start_time`` of the seconds in which only the given users did anything."""
    second = epoch_ms_to_timestamp("ts").alias("start_time")
    theirs = events.join(user_ids, "user_id", "left_semi").where("ts is not null").select(second).distinct()
    others = events.join(user_ids, "user_id", "left_anti").where("ts is not null").select(second)
    return theirs.join(others, "start_time", "left_anti")


def erase_users(wh: Warehouse, user_ids: DataFrame) -> DataFrame:
    """Removes all rows of the users in ``user_ids`` (column ``user_id``, exact
    text; NULL names nobody) from staged events, song plays and users, and
    the seconds of the time table in which nobody else did anything.

    Afterwards the star equals one built from the remaining staged events, and
    the remaining facts keep their ids.  Returns each table's rows before,
    erased and after.  Staged events go last: the other rows are found through
    them, so a run that was stopped is made good by the next, and a run after
    a complete one erases nothing."""
    asked = materialize(user_ids.select(F.col("user_id").cast("string").alias("user_id")).where("user_id is not null").distinct(), "erased-users")
    seconds = materialize(orphaned_seconds(wh.table(STAGING_EVENTS.name), asked), "erased-seconds")
    found = {}
    for spec, keys in ((TIME, seconds), (USERS, asked), (SONGPLAYS, asked), (STAGING_EVENTS, asked)):
        before = wh.row_count(spec.name)
        erased = wh.delete_rows(spec, keys)
        found[spec.name] = (spec.name, before, erased, before - erased)
    rows = [found[spec.name] for spec in (STAGING_EVENTS, SONGPLAYS, USERS, TIME)]
    return wh.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")
