"""Reject documents that repeat themselves or consist of lines their host puts everywhere.

A line that many documents of one host share (a menu, a notice, a licence line) says nothing about any of them.
Lines are hashed after normalisation, the different texts that have each line are counted per host, and lines above
the limit are removed. Documents that keep too little are rejected, as are those with few words or much repetition.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import count as numbers_from

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.workspace import stored

MAX_DOCUMENTS = 6  # a line in more different texts of one host is removed
MIN_WORDS = 10
MIN_PERCENT_LEFT = 30  # of a document's words, after removing lines
MAX_PERCENT_REPEATED = 20  # of a document's words, in repeated runs
RUN_WORDS = 5
# So many removed lines are sent to every task (8 bytes each); more are joined.
SHARED_LINES = 1_000_000
SALTS = 16

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
# Lines that differ in letter case or digits only are the same line.
SAME = bytes.maketrans((string.ascii_uppercase + string.digits).encode(), (string.ascii_lowercase + "0" * 10).encode())


def repeated_words(words: list[bytes], size: int = RUN_WORDS) -> int:
    """How many words lie in a run of ``size`` words that occurs twice or more; the first occurrence counts too."""
    if len(words) <= size:
        return 0
    numbers: defaultdict = defaultdict(numbers_from().__next__)
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    runs = codes
    for length in range(1, size):  # equal runs get equal numbers, one word longer each time
        runs = np.unique(runs[:-1] * len(numbers) + codes[length:], return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(runs)[runs] > 1)
    steps = np.zeros(len(words) + 1, np.int64)
    steps[again] += 1
    steps[again + size] -= 1
    return int((np.cumsum(steps) > 0).sum())


def measure(text: str, host: str) -> tuple[list[int], int, list[int], list[int]]:
    """The text's measures, its hash, and the hashes of its different lines with the words in each.

    Measures: words, code points in words, symbols, lines equal to an earlier one, words in repeated runs.
    """
    encoded = text.encode("utf-8", "replace")
    words = encoded.split()
    seed = xxhash.xxh64_intdigest(host.encode("utf-8", "replace"))
    seen, repeats, lines = set(), 0, defaultdict(int)
    for line in encoded.split(b"\n"):
        in_line = line.split()
        if in_line:
            repeats += line in seen
            seen.add(line)
            lines[xxhash.xxh64_intdigest(b" ".join(in_line).translate(SAME), seed)] += len(in_line)
    chars = len(text) - len(encoded) + len(encoded.translate(None, WHITE_SPACE))
    symbols = len(encoded) - len(encoded.translate(None, SYMBOLS))
    return ([len(words), chars, symbols, repeats, repeated_words(words)], xxhash.xxh64_intdigest(encoded),
            list(lines), list(lines.values()))


def measure_documents(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One row per document with its measures, the hash of its text, and its different lines (hash, words)."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [measure(text.as_py() or "", host.as_py() or "") for text, host in zip(batch.column(1), batch.column(2))]
            numbers = np.array([m[0] for m in made], np.int64).reshape(-1, len(measures))
            ends = pa.array(np.cumsum([0, *(len(m[2]) for m in made)]), pa.int32())
            hashes = np.array([h for m in made for h in m[2]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, numbers.T), pa.array(np.array([m[1] for m in made], np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(ends, pa.array(hashes)),
                 pa.ListArray.from_arrays(ends, pa.array([w for m in made for w in m[3]], pa.int64()))],
                names=["doc_id", *measures, "text_hash", "line", "words"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(host_col).cast("string").alias("host"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, {', '.join(f'{m} bigint' for m in measures)}, text_hash bigint, "
                                "line array<bigint>, words array<bigint>")


def frequent_lines(measured: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The lines (of one host each) that more than ``max_documents`` different texts have."""
    having = measured.select("text_hash", F.explode("line").alias("line")).distinct()
    return having.groupBy("line").count().where(F.col("count") > max_documents).select("line")


def words_removed(measured: DataFrame, removed: DataFrame, shared_lines: int = SHARED_LINES) -> DataFrame:
    """(row, n_removed): how many words the ``removed`` lines take from each document that has any."""
    each = measured.select("row", F.explode(F.arrays_zip("line", "words")).alias("part")).select("row", "part.line", "part.words")
    if removed.count() <= shared_lines:
        found = each.join(F.broadcast(removed), "line")
    else:
        # One line may be in a third of all documents, so every line is dealt over several tasks.
        dealt = removed.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        found = each.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int")).join(dealt, ["line", "salt"])
    return found.groupBy("row").agg(F.sum("words").alias("n_removed"))


def judge_quality(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text",
                  host_col: str = "source", shared_lines: int = SHARED_LINES) -> DataFrame:
    """One row per document with its measures, ``base_failed``, ``n_words_left`` and ``kept``.

    ``base_failed`` holds for documents with few words or many in repeated runs. The others are kept unless removing
    the lines that their host repeats leaves too few words. Copies of a whole text count once for its lines:
    whether a copy stays is left to deduplication. A null text has no words, documents without a host are those of
    one host, repeated rows and rows without an id are judged each, and no documents give no rows. Other columns of
    ``docs`` are ignored.
    """
    measured = stored(measure_documents(docs, id_col, text_col, host_col).withColumn("row", F.monotonically_increasing_id()),
                      "quality-measures")
    removed = words_removed(measured, stored(frequent_lines(measured, max_documents), "quality-lines"), shared_lines)
    words, left = F.col("n_words"), F.col("n_words") - F.coalesce("n_removed", F.lit(0))
    failed = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_PERCENT_REPEATED * words)
    return measured.drop("text_hash", "line", "words").join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (left >= MIN_WORDS) & (100 * left >= MIN_PERCENT_LEFT * words)).alias("kept"), left.alias("n_words_left"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the whole documents table; a document's source is its host."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
