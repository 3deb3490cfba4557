"""Ordered scans within groups that stay balanced when one group is huge.

``Window.partitionBy(group)`` sends every row of a group to one task, so a
listener or session holding a third of the log would stall one executor.
Here rows are range-partitioned on (group, order), which splits a large
group across many partitions, written once to the checkpoint folder (so
every pass sees the same partitions), and each partition is scanned by a
window over the partition id.  The only cross-partition facts needed — the last row
and the row count of each partition — form one small row per partition and
are broadcast back to patch the first row of every partition.

The scan yields, per row:

* ``_gidx``: the row's position in the global (group, order) sequence;
* ``_first``: whether it is the first row of its group;
* ``prev_<c>``: the previous row's value of each carried column within the
  same group (NULL for the group's first row);
* optionally ``_segment``: the ``_gidx`` of the first row of the row's
  segment, where a segment starts at each group start and wherever a
  caller's predicate on (previous, current) row says so.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.materialize import materialize


def _unique(names):
    seen, out = set(), []
    for n in names:
        if n not in seen:
            seen.add(n)
            out.append(n)
    return out


def ordered_scan(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    carry_cols: list[str],
    new_segment: Callable[[Callable[[str], Column], Callable[[str], Column]], Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``_gidx``, ``_first``, ``prev_<c>`` and (with ``new_segment``)
    ``_segment``.

    ``order_cols`` should make the order total within a group for carried
    values to be repeatable.  ``new_segment(prev, cur)`` receives two column
    getters and returns a boolean Column."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Remaining columns break ties, so the order is total and every pass
    # over the rows numbers them the same way.
    keys = _unique([*group_cols, *order_cols, *df.columns])
    fields = _unique([*keys, *carry_cols])
    sort = [F.col(c).asc_nulls_first() for c in keys]

    # The range partitioner samples its bounds per run, so the partitioned
    # rows are written once and every later pass reads the same partitions.
    ranged = materialize(
        df.repartitionByRange(n, *sort).withColumn("_pid", F.spark_partition_id()), "scan"
    )
    in_part = Window.partitionBy("_pid").orderBy(*sort)
    scanned = ranged.withColumn("_rn", F.row_number().over(in_part) - 1).withColumn(
        "_prev_row", F.lag(F.struct(*fields)).over(in_part)
    )
    # One row per partition: its size and its last row in scan order.
    per_part = ranged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct(*fields)).alias("_last")
    )
    by_pid = Window.orderBy("_pid")
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_n").over(by_pid.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(by_pid).alias("_before"),
    )
    joined = scanned.join(F.broadcast(offsets), "_pid", "inner")
    prev = F.when(F.col("_rn") == 0, F.col("_before")).otherwise(F.col("_prev_row"))
    same = prev.isNotNull()
    for g in group_cols:
        same = same & prev[g].eqNullSafe(F.col(g))
    out = joined.withColumn("_gidx", F.col("_offset") + F.col("_rn")).withColumn("_first", ~same)
    out = out.withColumn("_prev", prev)
    for c in carry_cols:
        out = out.withColumn(f"prev_{c}", F.when(~F.col("_first"), F.col("_prev")[c]))
    out = out.drop("_rn", "_prev_row", "_offset", "_before")

    if new_segment is not None:
        starts = F.col("_first") | F.coalesce(
            new_segment(lambda c: F.col(f"prev_{c}"), lambda c: F.col(c)), F.lit(False)
        )
        out = out.withColumn("_start", starts)
        local = F.max(F.when(F.col("_start"), F.col("_gidx"))).over(
            in_part.rowsBetween(Window.unboundedPreceding, 0)
        )
        marked = out.withColumn("_seg_local", local)
        last_start = out.groupBy("_pid").agg(F.max(F.when(F.col("_start"), F.col("_gidx"))).alias("_m"))
        carry = last_start.select(
            "_pid", F.max("_m").over(by_pid.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
        )
        out = (
            marked.join(F.broadcast(carry), "_pid", "inner")
            .withColumn("_segment", F.coalesce(F.col("_seg_local"), F.col("_carry")))
            .drop("_seg_local", "_carry", "_start")
        )
    return out.drop("_pid", "_prev")
