"""Finding documents with equal texts as they arrive.

A stream reads document files that it has not read before.  For each digest
of a text it keeps, on disk and for good, how many rows have had it and which
of them stays: its doc_id and where it lies (file and row).  The state never
expires, so a copy is recognised however late it comes.

A digest that is met again is a hit, and hits are checked on their full
texts.  Should different texts share a digest, they are grouped by the texts
themselves.  Everything is DataFrame functions and Spark's own state store."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.materialize import materialize, remove_at_end, scratch_path
from starmart.session import settings

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Else each partition of the state sets aside some megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def placed(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Rows of document files with their digest, whole text and place."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row = F.struct(F.col("doc_id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(digest(text).alias("digest"), text.alias("text"), row.alias("at"))


def remember(spark: SparkSession, documents: str, folder: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Takes in the document files not read by an earlier call with the same
    ``folder``, which holds the stream's state and results, and returns all
    digests so far: digest, n (rows) and ``stays`` (doc_id, file, row).

    A call that was stopped is made good by the next one."""
    schema = spark.read.parquet(documents).schema
    # A stream takes a single file, as well as a folder, if its path is a pattern.
    pattern = re.sub(r"([^/])/*$", r"[\1]", documents)
    arriving = spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(pattern)
    seen = placed(arriving, digest).groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("stays"))

    def store(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/seen/batch={number}")

    with settings(spark, STATE_STORE):
        run = seen.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start()
    run.awaitTermination()
    # A digest is stored again whenever it is met; its count only grows.
    stored = spark.read.parquet(f"{folder}/seen")
    return stored.groupBy("digest").agg(F.max(F.struct("n", "stays")).alias("x")).select("digest", "x.n", "x.stays")


def exact_copies(spark: SparkSession, documents: str, folder: str | None = None, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row of the Parquet files at ``documents``: doc_id, ``keep_id``
    (the doc_id of the row that stays of those with an equal text),
    ``group_size``, ``kept`` and the text's ``digest``.

    Of equal texts the row with the largest doc_id stays, and one of them if
    several have it.  A NULL text is an empty one; rows without a doc_id stay
    only where no equal row has one.  Other columns are not looked at; no rows
    give no rows.  ``folder`` keeps what was seen for later calls; without it,
    nothing is kept."""
    state = folder or scratch_path(spark.range(0), "seen-texts")
    seen = materialize(remember(spark, documents, state, digest), "digests")
    if folder is None:
        remove_at_end(spark, state)
    rows = placed(spark.read.parquet(documents), digest)
    groups = seen.select("digest", "n", "stays")
    result = lambda rows, groups, by: rows.join(groups, by).select(
        "at.doc_id", F.col("stays.doc_id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("at") == F.col("stays")).alias("kept"), "digest"
    )
    # Copies are combined before they are sent anywhere, so many are no burden.
    texts = rows.select("digest", "text").distinct().join(seen.filter("n > 1").select("digest"), "digest", "left_semi")
    shared = materialize(texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1").select("digest"), "shared-digests")
    if shared.isEmpty():
        return result(rows.drop("text"), groups, "digest")
    of_texts = rows.join(shared, "digest", "left_semi").groupBy("digest", "text").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("stays"))
    alone = result(rows.drop("text").join(shared, "digest", "left_anti"), groups, "digest")
    return alone.union(result(rows.join(shared, "digest", "left_semi"), of_texts, ["digest", "text"]))
