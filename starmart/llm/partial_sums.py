"""Adding up arrays that the partitions of a job have counted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed(parts: DataFrame, spread: int = 64) -> dict[int, np.ndarray]:
    """The sum of ``values`` (array<double>, equally long for equal ``row``)
    for each ``row``.  Sums of ``spread`` groups of partitions are made first,
    so no task holds the arrays of all."""

    def add(rows: pa.Table) -> pa.Table:
        values = rows.column("values").combine_chunks()
        total = values.values.to_numpy(zero_copy_only=False).reshape(len(values), -1).sum(axis=0)
        return pa.table({"row": rows.column("row").slice(0, 1), "part": rows.column("part").slice(0, 1), "values": pa.array([total], pa.list_(pa.float64()))})

    kind = "row int, part int, values array<double>"
    some = parts.withColumn("part", F.spark_partition_id() % spread).select("row", "part", "values").groupBy("row", "part").applyInArrow(add, kind)
    total = some.groupBy("row").applyInArrow(add, kind)
    return {r["row"]: np.array(r["values"]) for r in total.toLocalIterator()}
