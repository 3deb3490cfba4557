"""Readers for raw input folders.

Log files are JSON lines and are read in parallel, large ones in several
parts, with the path and number of every line, which bad-record reports need.
Song files hold JSON objects and are read whole.  Nested folders are
included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _whole_files(spark: SparkSession, folder: str) -> DataFrame:
    # text() sets its own wholetext default, so the options go as arguments.
    return (
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
        .select(file_path(), F.col("value").alias("content"))
    )


def file_path():
    """The path of the file a row comes from, as written: Spark gives it
    encoded for use in a URL."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path")


def split_lines(files: DataFrame, content_col: str = "content") -> DataFrame:
    """(path, line_no, line) for every line of each file, numbered from 1."""
    return files.select(
        "path",
        F.posexplode(F.split(F.col(content_col), "\n", -1)).alias("pos", "line"),
    ).select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(path, line_no, line) of all JSON-lines log files below ``folder``.

    A task reads a part of a file and knows how far into the part each line
    is; the numbers of lines in the parts before it make up the rest."""
    lines = spark.read.text(folder, recursiveFileLookup=True, lineSep="\n").select(
        file_path(), F.col("_metadata.file_block_start").alias("_from"), F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")
    )
    parts = lines.groupBy("path", "_from").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("path").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("path", "_from", (F.coalesce(earlier, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(parts, ["path", "_from"]).select("path", (F.col("_id") + F.col("_shift")).cast("int").alias("line_no"), "line")


def read_song_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, content) of all song files below ``folder``."""
    return _whole_files(spark, folder)
