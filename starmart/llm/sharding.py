"""A uniform random shuffle of all rows into shards of exact size.

Rows lie in blocks by a hash of their key.  How many rows of each block go
to each shard is drawn first, from the law that a uniform shuffle would give
(hypergeometric), so shard sizes come out exactly.  Then each block is put
in random order and dealt out by those counts, the shards' parts are
exchanged, and each part is put in random order again.

Blocks are drawn in two steps, first for groups of blocks and then within
each group, so no task draws for all of them.  All random numbers are hashes
of the seed and what they are for: a task that runs again gives the same
rows."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def uniform(*parts: Column | int) -> Column:
    """A number from 0 to below 1 that depends on ``parts`` only."""
    mixed = F.xxhash64(*(x if isinstance(x, Column) else F.lit(x) for x in parts))
    return F.shiftrightunsigned(mixed, 11) / F.lit(float(1 << 53))


def draw_marked(marked: Column, others: Column, n: Column, *seed: Column | int) -> Column:
    """How many marked rows are among ``n`` drawn from ``marked`` + ``others``
    without putting back.  Walks over the possible counts, weighs each by its
    likelihood, and keeps one with the chance of its weight.  Counts over 12
    standard deviations from the mean are left out: a hardware fault is
    likelier."""
    total = (marked + others).cast("double")
    mean = n * (marked / F.greatest(total, F.lit(1.0)))
    reach = 12 * F.sqrt(mean * (others / F.greatest(total, F.lit(1.0))) * (total - n) / F.greatest(total - 1, F.lit(1.0))) + 40
    low = F.greatest(n - others, F.floor(mean - reach).cast("bigint"), F.lit(0).cast("bigint"))
    high = F.least(n, marked, F.ceil(mean + reach).cast("bigint"))

    def step(state: Column, k: Column) -> Column:
        sum_ = state["sum"] + state["weight"]
        odds = ((marked - k).cast("double") * (n - k)) / ((k + 1).cast("double") * F.greatest(others - n + k + 1, F.lit(1)))
        return F.struct(
            (state["weight"] * odds).alias("weight"),
            sum_.alias("sum"),
            F.when(uniform(*seed, k) * sum_ < state["weight"], k).otherwise(state["drawn"]).alias("drawn"),
        )

    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), low.alias("drawn"))
    return F.aggregate(F.sequence(low, high), start, step, lambda state: state["drawn"])


def draw_row(room: Column, n: Column, *seed: Column | int) -> Column:
    """How many of ``n`` rows go to each shard, given the room each has left."""

    def step(state: Column, i: Column) -> Column:
        here = F.get(room, i)
        drawn = draw_marked(here, state["room"] - here, state["left"], *seed, i)
        return F.struct(
            F.concat(state["counts"], F.array(drawn)).alias("counts"),
            (state["left"] - drawn).alias("left"),
            (state["room"] - here).alias("room"),
        )

    zero = F.lit(0).cast("bigint")
    start = F.struct(F.array().cast("array<bigint>").alias("counts"), n.alias("left"), F.aggregate(room, zero, lambda a, b: a + b).alias("room"))
    return F.aggregate(F.sequence(F.lit(0), F.size(room) - 1), start, step, lambda state: state["counts"])


def draw_matrix(parts: Column, room: Column, seed: int) -> Column:
    """For each of ``parts`` (structs of id and n), in order, the counts that
    go to each shard; together they fill ``room`` exactly."""

    def step(state: Column, part: Column) -> Column:
        return F.transform(
            F.array(draw_row(state["room"], part["n"], seed, part["id"])),
            lambda counts: F.struct(
                F.zip_with(state["room"], counts, lambda a, b: a - b).alias("room"),
                F.concat(state["rows"], F.array(F.struct(part["id"].alias("id"), counts.alias("counts")))).alias("rows"),
            ),
        )[0]

    start = F.struct(room.alias("room"), F.array().cast("array<struct<id:bigint,counts:array<bigint>>>").alias("rows"))
    return F.aggregate(parts, start, step, lambda state: state["rows"])


def shuffle_into_shards(rows: DataFrame, key: list[str], shards: int, seed: int = 0, block_rows: int = 5_000) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (the place in the shard, from 0
    without gaps) to every row.  Shards differ by one row at most.

    ``key`` should tell rows apart: rows with equal keys, NULLs among them,
    stay in one block (about ``block_rows`` rows otherwise) and next to each
    other.  All rows and columns are kept; columns named shard or slot are
    replaced.  No rows give no rows."""
    total = rows.count()
    blocks = max(1, -(-total // block_rows))
    groups = isqrt(blocks - 1) + 1
    by = lambda salt: F.xxhash64(F.lit(seed), F.lit(salt), *(F.col(c) for c in key))
    room = F.array(*(F.lit(total // shards + (i < total % shards)).cast("bigint") for i in range(shards)))

    sizes = rows.select(F.pmod(by(1), F.lit(blocks)).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    listed = lambda: F.sort_array(F.collect_list(F.struct("id", "n"))).alias("parts")  # at most the root of the number of blocks
    grouped = sizes.groupBy(F.pmod("id", F.lit(groups)).alias("group")).agg(listed(), F.sum("n").alias("n"))
    of_groups = grouped.select(F.col("group").alias("id"), "n").agg(listed()).select(F.inline(draw_matrix(F.col("parts"), room, seed + 1)))
    of_blocks = grouped.join(of_groups, grouped["group"] == of_groups["id"]).select(F.inline(draw_matrix(F.col("parts"), F.col("counts"), seed + 2)))
    upto = of_blocks.select(F.col("id").alias("_block"), F.transform("counts", lambda _, i: F.aggregate(F.slice("counts", F.lit(1), i + 1), F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("_upto"))

    def dealt(rows: DataFrame) -> DataFrame:
        """Local order, then the shard by the block's counts, and the part of
        the shard that the row goes to."""
        placed = rows.withColumns({"_block": F.pmod(by(1), F.lit(blocks)), "_first": by(2), "_second": by(3)}).join(upto, "_block")
        place = F.row_number().over(Window.partitionBy("_block").orderBy("_first"))
        return placed.withColumn("_place", place).withColumns({
            "shard": F.size(F.filter("_upto", lambda x: x < F.col("_place"))),
            "_part": F.pmod("_second", F.lit(-(-blocks // shards))),
        })

    parts = dealt(rows.select(*key)).groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("shard", "_part", F.coalesce(before, F.lit(0)).alias("_before"))
    again = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_second", "_first"))
    joined = dealt(rows.drop("shard", "slot")).join(parts, ["shard", "_part"])
    return joined.withColumn("slot", F.col("_before") + again - 1).drop("_block", "_first", "_second", "_upto", "_place", "_part", "_before")
