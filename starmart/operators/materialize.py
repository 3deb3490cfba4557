"""Cutting lineage with a written table.

Long jobs write an intermediate result once as Parquet into the shared
checkpoint folder (``spark.checkpoint.dir``) and read it back: later steps
then read stored files instead of recomputing the plan, and a lost
executor costs a re-read rather than a re-run.  Unlike RDD checkpoints this
takes one columnar write and no second computation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.session import checkpoint_dir


def scratch_path(df: DataFrame, label: str) -> str:
    base = checkpoint_dir(df.sparkSession).rstrip("/")
    return f"{base}/starmart-{label}-{uuid.uuid4().hex}"


def remove_at_end(spark: SparkSession, path: str) -> None:
    """Has a folder just written removed when the application ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a new folder under the checkpoint folder and returns
    a DataFrame reading it back.  The copy lasts as long as the application,
    since results may read it until then."""
    path = scratch_path(df, label)
    df.write.parquet(path)
    remove_at_end(df.sparkSession, path)
    return df.sparkSession.read.parquet(path)
