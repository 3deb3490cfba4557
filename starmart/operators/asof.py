"""As-of join: each row gets the latest earlier row of another table.

Both tables are laid in one order of (group, time) and cut into ranges, so a
group of any size spans many tasks.  A row takes the last value seen before
it in its range; one small row per range carries the value over its edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.materialize import materialize


def as_of(left: DataFrame, right: DataFrame, by: str, at: str, since: str, partitions: int | None = None) -> DataFrame:
    """Every row of ``left`` once, with the other columns of the ``right`` row of
    the same ``by`` that has the latest ``since`` not after ``at``.

    Without such a row, or where ``by`` or ``at`` is NULL, these are NULL.  Of
    several ``right`` rows at one time the greatest by its other columns
    counts.  Column names of the two must differ but for ``by``."""
    n = partitions or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = [c for c in right.columns if c != by]
    known = right.where(F.col(by).isNotNull() & F.col(since).isNotNull())
    row, value = F.struct(*left.columns), F.struct(by, *values)
    both = left.select(F.col(by).alias("_by"), F.col(at).alias("_at"), row.alias("_row")).unionByName(
        known.select(F.col(by).alias("_by"), F.col(since).alias("_at"), value.alias("_value")), allowMissingColumns=True
    )
    # At one time the values come first; equal rows of a busy second still spread.
    order = [F.col("_by"), F.col("_at"), F.col("_value").isNull(), F.col("_value"), F.xxhash64("_row")]
    # The bounds of the ranges are sampled in each run, so the ranges are written once.
    ranged = materialize(both.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()), "as-of")

    seen = F.last("_value", ignorenulls=True).over(Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    ends = ranged.groupBy("_pid").agg(F.max(F.when(F.col("_value").isNotNull(), F.struct("_by", "_at", "_value")))["_value"].alias("_end"))
    before = ends.select("_pid", F.last("_end", ignorenulls=True).over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    joined = ranged.withColumn("_seen", seen).where(F.col("_row").isNotNull()).join(F.broadcast(before), "_pid")
    latest = F.coalesce("_seen", "_before")
    latest = F.when((latest[by] == F.col("_by")) & F.col("_at").isNotNull(), latest)
    return joined.withColumn("_latest", latest).select("_row.*", *(F.col("_latest")[c].alias(c) for c in values))
