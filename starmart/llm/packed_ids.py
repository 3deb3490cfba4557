"""Token ids in binary files, each id in as few bits as the vocabulary needs.

A file holds whole documents in ascending ``doc_id`` order.  All numbers are
little-endian 64-bit words:

* header: format mark, bits per id, documents, ids, ids per block, number
  of the write task, number of the file within the task, blocks;
* per document: 1 if its doc_id is known; its doc_id; its number of ids;
* per block: the offset of its first byte in the file;
* the blocks.  64 ids fill exactly ``bits`` words, so a block unpacks with a
  few array operations, and id ``i`` is found in block ``i // ids per block``
  without reading the others.

Spark writes the files (one record each), so they may lie in any store, and
a repeated task replaces its own files.  One line feed follows the last
block."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tokens import encoder, in_slices, read_tokenizer
from starmart.operators.materialize import materialize, remove_at_end, scratch_path

MARK = 0x31_53_44_49_4B_4F_54  # "TOKIDS1"
HEADER_WORDS = 8
BLOCK_IDS = 4096


def pack_bits(ids: np.ndarray, bits: int) -> np.ndarray:
    """Words holding ``ids``, ``bits`` bits each, padded to 64 ids."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(rows), bits), np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= rows[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= rows[:, i] >> np.uint64(64 - shift)
    return words.reshape(-1)


def unpack_bits(words: np.ndarray, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids held by ``words``."""
    words = words.reshape(-1, bits)
    rows = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        rows[:, i] = value & mask
    return rows.reshape(-1)[:n]


def file_bytes(doc_ids: list[int | None], sizes: np.ndarray, ids: np.ndarray, bits: int, task: int = 0, number: int = 0) -> bytes:
    """One file with the given documents."""
    blocks = -(-len(ids) // BLOCK_IDS)
    block_words = BLOCK_IDS // 64 * bits
    first = 8 * (HEADER_WORDS + 3 * len(doc_ids) + blocks)
    parts = [
        np.array([MARK, bits, len(doc_ids), len(ids), BLOCK_IDS, task, number, blocks], "<i8"),
        np.array([x is not None for x in doc_ids], "<i8"),
        np.array([x or 0 for x in doc_ids], "<i8"),
        np.asarray(sizes, "<i8"),
        first + 8 * block_words * np.arange(blocks, dtype="<i8"),
        *(pack_bits(ids[i : i + 256 * BLOCK_IDS], bits).astype("<u8") for i in range(0, len(ids), 256 * BLOCK_IDS)),
    ]
    return b"".join(x.tobytes() for x in parts)


class PackedFile:
    """Reads a packed file held as bytes or as a memory map."""

    def __init__(self, data):
        self.data = data
        mark, self.bits, n, self.n_ids, self.block_ids, self.task, self.number, blocks = self._words(0, HEADER_WORDS)
        if mark != MARK:
            raise ValueError("not a file of packed token ids")
        known, ids, self.sizes = self._words(8 * HEADER_WORDS, 3 * n).reshape(3, n)
        self.doc_ids = [int(x) if k else None for k, x in zip(known, ids)]
        self.offsets = self._words(8 * (HEADER_WORDS + 3 * n), blocks)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _words(self, offset: int, n: int, kind: str = "<i8") -> np.ndarray:
        return np.frombuffer(self.data, kind, int(n), int(offset))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids at positions ``start`` to ``end`` (exclusive) of the file;
        only their blocks are unpacked."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, (end - 1) // self.block_ids
        upto = min(self.n_ids, (last + 1) * self.block_ids) - first * self.block_ids
        words = self._words(self.offsets[first], -(-upto // 64) * self.bits, "<u8")
        at = start - first * self.block_ids
        return unpack_bits(words, self.bits, at + end - start)[at:]


def write_packed(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, file_ids: int = 16_000_000) -> None:
    """Encodes ``text`` of every row and writes the packed files to ``path``.

    ``end_id`` follows each document.  A file ends with the document that
    takes it to ``file_ids`` ids.  NULL texts count as empty; rows without a
    doc_id come first; repeated rows are all kept; other columns are left
    out.  No rows give no ids."""
    spec = read_tokenizer(tokenizer_path)

    def files(batches):
        coder = encoder(spec, 1_000_000)
        bits = max(coder.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        task, number = TaskContext.get().partitionId(), 0
        doc_ids, sizes, ids = [], [], []
        n = 0
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in in_slices(texts):
                found, lengths = coder.encode([x or "" for x in texts[a:b]])
                ids.append(np.insert(found, np.cumsum(lengths), end_id).astype(np.uint32))
                sizes.append(lengths + 1)
                doc_ids += keys[a:b]
                n += len(ids[-1])
                if n >= file_ids:
                    yield _row(file_bytes(doc_ids, np.concatenate(sizes), np.concatenate(ids), bits, task, number))
                    doc_ids, sizes, ids, n, number = [], [], [], 0, number + 1
        if doc_ids:
            yield _row(file_bytes(doc_ids, np.concatenate(sizes), np.concatenate(ids), bits, task, number))

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    packed = ordered.mapInArrow(files, "file binary")
    # The text writer puts out the bytes of each record as they are.
    packed.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def _row(data: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["file"])


def read_packed(spark, path: str) -> DataFrame:
    """Documents of packed files in the order written: doc_id, ``ids`` (32-bit
    little-endian), n_tokens, and place (task, number, start in the file)."""

    def documents(batches):
        for batch in batches:
            for data in batch.column(0):
                file = PackedFile(data.as_buffer())
                ends = file.starts + file.sizes
                a = 0
                while a < len(ends):  # some documents at a time
                    b = max(a + 1, int(np.searchsorted(ends, file.starts[a] + 1_000_000)))
                    ids = file.ids(int(file.starts[a]), int(ends[b - 1])).astype("<u4")
                    cut = np.concatenate([file.starts[a:b], ends[b - 1 : b]]) - file.starts[a]
                    raw = pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(4 * cut), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[a:b], pa.int64()), raw.cast(pa.binary()), pa.array(file.sizes[a:b]),
                         pa.array([file.task] * (b - a), pa.int64()), pa.array([file.number] * (b - a), pa.int64()), pa.array(file.starts[a:b])],
                        ["doc_id", "ids", "n_tokens", "task", "number", "start"],
                    )
                    a = b

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(documents, "doc_id bigint, ids binary, n_tokens bigint, task bigint, number bigint, start bigint")


def token_index(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Writes all documents as packed files under the checkpoint folder, reads
    them back and gives per document its place in the whole sequence of ids
    (``start``), ``n_tokens`` and a checksum of its ids (``ids_crc32``)."""
    path = scratch_path(docs, "token-ids")
    write_packed(docs, path, tokenizer_path, end_id)
    remove_at_end(docs.sparkSession, path)
    read = read_packed(docs.sparkSession, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    stored = materialize(read, "token-index")
    files = stored.groupBy("task", "number").agg(F.sum("n_tokens").alias("n"))
    tasks = files.groupBy("task").agg(F.sum("n").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = tasks.select("task", before(Window.orderBy("task")).alias("_task_start"))  # a row per write task
    files = files.select("task", "number", before(Window.partitionBy("task").orderBy("number")).alias("_file_start"))
    return (
        stored.join(files, ["task", "number"]).join(tasks, "task")
        .select("doc_id", (F.col("_task_start") + F.col("_file_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
    )
