"""Surrogate keys: unique, dense, repeatable row ids in a stated order.

A global ``row_number()`` window puts every row in one task, and
``monotonically_increasing_id()`` leaves gaps that depend on partitioning.
Here the rows are sorted with Spark's distributed sort (range partitions)
and written once to the shared checkpoint folder: each written file holds
one sorted range, and Parquet's row index gives each row's position in its
file.  The per-file counts (one small row per file) give running offsets
that are broadcast back.  The result equals
``row_number() OVER (ORDER BY order_cols NULLS FIRST) - 1`` and reads
stored files, so a lost executor does not reshuffle the numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.materialize import remove_at_end, scratch_path


def assign_row_ids(
    df: DataFrame,
    id_col: str,
    order_cols: list[str],
    start: int | Column = 0,
    step: int = 1,
    distinct: bool = False,
) -> DataFrame:
    """Adds ``id_col`` = start + step * n for n = 0, 1, 2 ... in
    ``order_cols`` order (NULLs first); repeatable when that order has no
    ties.  With ``distinct``, repeated rows are removed first, inside the
    same range partitions, so de-duplication and numbering share one
    shuffle."""
    spark = df.sparkSession
    path = scratch_path(df, "ids")
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    if distinct:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Sorting for the window puts equal rows side by side and in the wanted
        # order, so no table of all different rows is held in memory.
        equal = Window.partitionBy(*order_cols, *[c for c in df.columns if c not in order_cols]).orderBy(F.lit(1))
        first = df.repartitionByRange(n, *order).withColumn("_copy", F.row_number().over(equal)).where("_copy = 1").drop("_copy")
        ranged = first.sortWithinPartitions(*order)
    else:
        ranged = df.orderBy(*order)
    ranged.write.parquet(path)
    remove_at_end(spark, path)
    stored = spark.read.parquet(path)
    numbered = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_idx"))
    # Files are named part-<task>-<uuid>-c<seq>; a task that rolls over to a
    # new file (maxRecordsPerFile) continues its range in the next <seq>.
    counts = numbered.groupBy("_file").agg(F.count(F.lit(1)).alias("_n")).select(
        "_file",
        "_n",
        F.regexp_extract("_file", r"^part-(\d+)", 1).cast("bigint").alias("_part"),
        F.coalesce(F.regexp_extract("_file", r"-c(\d+)(\.[^-]*)?$", 1).try_cast("bigint"), F.lit(0)).alias("_seq"),
    )
    # One row per written file: a window without partitioning is bounded here.
    offsets = counts.select(
        "_file",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part", "_seq").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(F.broadcast(offsets), "_file", "inner")
        .withColumn(id_col, (start_col + F.lit(step) * (F.col("_offset") + F.col("_idx"))).cast("bigint"))
        .drop("_file", "_idx", "_offset")
    )
