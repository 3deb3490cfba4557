"""Top-k rows per group in two rounds, so that a huge group is ranked in
pieces.

Round one ranks within (group, hash bucket) and keeps k rows per bucket;
round two ranks the at most k * spread survivors of each group.  The result
equals a single ``row_number()`` over the group when the order is total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    spread_cols: list[str],
    spread: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which should be total), with
    ``rank_col`` added.  ``spread_cols`` pick the hash bucket of round one."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(spread))
    first = Window.partitionBy(*[F.col(c) for c in group_cols], bucket).orderBy(*order)
    survivors = df.withColumn("_r1", F.row_number().over(first)).where(F.col("_r1") <= k).drop("_r1")
    second = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(second)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows overall, ranked 1..k.  ``limit`` after ``orderBy``
    runs as a per-partition top-k merged on one task, which holds only k
    rows per partition."""
    top = df.orderBy(*order).limit(k)
    # k rows at most: numbering them in one partition is bounded.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
