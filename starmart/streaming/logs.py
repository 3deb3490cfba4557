"""The arriving log stream and the exactly-once batch writer."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.files import file_path, split_lines
from starmart.sources.tables import Warehouse, replace_partition


def log_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """(path, line_no, line) of every log file arriving below ``landing``;
    ``path`` is relative to the landing folder."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    root = re.escape(urlsplit(landing).path.rstrip("/")) + "/"
    files = reader.load(landing).select(
        F.regexp_replace(file_path(), "^.*?" + root, "").alias("path"),
        F.col("value").alias("content"),
    )
    return split_lines(files)


def batch_table(wh: Warehouse, name: str, ddl: str) -> None:
    """A table partitioned by the stream and micro-batch that wrote each row."""
    wh.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {wh.name(name)} ({ddl}, stream string, batch_id bigint) "
        "USING parquet PARTITIONED BY (stream, batch_id)"
    )


def write_batch(wh: Warehouse, name: str, df: DataFrame, checkpoint: str, batch_id: int) -> None:
    """Replaces the rows of one micro-batch in table ``name`` (idempotent).
    Streams count their batches from 0 each; the checkpoint, which a stream
    keeps for life, tells them apart."""
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    replace_partition(df, wh.name(name), stream=stream, batch_id=batch_id)


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        once: bool = True, output_mode: str = "append", trigger_seconds: int = 60) -> StreamingQuery:
    """Starts the stream with ``handler`` per micro-batch.  ``once`` processes
    what has arrived and stops (a scheduled run); otherwise it keeps running
    with a processing-time trigger."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
