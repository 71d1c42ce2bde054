"""Pack documents into fixed-length token sequences by concatenating and cutting.

All documents form one long token stream that is cut every ``length`` tokens, so only the very last
sequence needs padding. Two passes give every document its place in the stream without a shuffle:

1. each task encodes its documents and notes how many tokens precede each of them in that task;
2. the tasks' totals, summed up in task order, give the stream position at which each task begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.llm.tokenizer import default_rank_file, encode_with_added, load_encoding
from staysight.llm.workspace import stored, texts_of

SEQUENCE_LENGTH = 1024
SENT_TOGETHER = 1 << 20  # bytes of ids that a task holds before it hands them on


def encode_documents(docs: DataFrame, rank_file: str, end_id: int = 0, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: its ids (little-endian unsigned 32-bit, ``end_id`` last) and its place in its task."""

    def encode_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, before = load_encoding(rank_file, with_added=True), TaskContext.get().partitionId(), 0

        def encoded(doc_ids: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            starts = before + np.cumsum(counts) - counts
            return pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(ids, pa.binary()), pa.array(counts), pa.array(np.full(len(ids), task, np.int32)), pa.array(starts)],
                names=["doc_id", "ids", "doc_tokens", "task", "start_in_task"])

        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids, first, size = [], 0, 0
            for place, text in enumerate(texts_of(batch.column(1))):
                ids.append(encode_with_added(encoding, text).tobytes() + end)
                size += len(ids[-1])
                if size > SENT_TOGETHER:
                    yield encoded(batch.column(0).slice(first, len(ids)), ids)
                    ids, first, before, size = [], place + 1, before + size // 4, 0
            yield encoded(batch.column(0).slice(first, len(ids)), ids)
            before += size // 4

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        encode_task, f"doc_id {kind}, ids binary, doc_tokens bigint, task int, start_in_task bigint")


def pack_documents(docs: DataFrame, rank_file: str | None = None, length: int = SEQUENCE_LENGTH, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in sequences of ``length`` tokens; one row per piece of a document.

    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's. ``ids`` holds the
    piece's tokens as little-endian unsigned 32-bit numbers. The tokenizer's added tokens are recognised in texts. A null or empty text is its end token alone.
    Repeated rows are packed once each, rows without an id too; no rows give no pieces. The order of
    documents follows the input's partitions. Other columns of ``docs`` are ignored.
    """
    encoded = stored(encode_documents(docs, rank_file or default_rank_file(), end_id, id_col, text_col),
                     "packing-tokens", "zstd")
    totals = encoded.groupBy("task").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    task_starts = totals.select("task", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("task_start"))
    # One row per task of the first pass, so the broadcast side is bounded by the number of tasks.
    placed = encoded.join(F.broadcast(task_starts), "task").withColumn(
        "position", F.col("task_start") + F.col("start_in_task"))
    end = F.col("position") + F.col("doc_tokens")
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(
        F.floor(F.col("position") / length), F.floor((end - 1) / length))))
    first = F.greatest(F.col("position"), F.col("sequence_id") * length)
    last = F.least(end, (F.col("sequence_id") + 1) * length)
    pieces = cut.select("doc_id", "doc_tokens", "sequence_id", (first - F.col("position")).alias("start"),
                        (last - first).alias("length"), (first - F.col("sequence_id") * length).alias("offset"), "ids")
    return pieces.withColumn("ids", F.substring(
        "ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")))


def assemble_sequences(pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0) -> DataFrame:
    """One row per sequence: its ids, padded to ``length`` unless their number is a power of two."""

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for parts in batch.column(1).to_pylist():
                ids = np.frombuffer(b"".join(part["ids"] for part in parts), "<u4").astype(np.int32)
                padding = 0 if len(ids) & (len(ids) - 1) == 0 else length - len(ids)
                rows.append((np.pad(ids, (0, padding), constant_values=pad_id), len(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1] for r in rows], pa.int32())], names=["sequence_id", "ids", "n_tokens"])

    # A sequence holds at most `length` tokens, so each group is small.
    grouped = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return grouped.mapInArrow(join_pieces, "sequence_id bigint, ids array<int>, n_tokens int")


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole documents table and list every piece with its checksum."""
    return piece_checksums(pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet")))
