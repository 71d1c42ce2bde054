"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints within a few bits of each other are found without comparing all pairs. A fingerprint is cut
into 32 segments of two bits, and the number of set bits in each segment makes a point on a grid. The
Manhattan distance of two points never exceeds the Hamming distance of their fingerprints, so pairs within
``max_bits`` = 4 bits lie within 4 grid steps, and within 2 steps in at least one half of the segments.
Two half-points within 2 steps have a common point within one step of both: every fingerprint is entered
at its own half-points and all points one step away, and fingerprints that meet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.components import smallest_reachable
from staysight.llm.workspace import stored, texts_of

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
HALF_SEGMENTS = 16
# Larger cells are searched outwards from one member at a time instead of pair by pair.
PAIRWISE_CELL = 64


def shingles(text: str, size: int) -> list[bytes]:
    """All runs of ``size`` words, A-Z in lower case; a shorter text is one shingle, an empty one has none."""
    words = text.encode().lower().split()  # on bytes both touch ASCII only
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """Each bit is set if it is set in more than half of the shingles' hashes."""
    parts = shingles(text, size)
    if not parts:
        return 0
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), "<u8", len(parts))
    set_bits = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 1 << 16):
        octets = hashes[block:block + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(parts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every document."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, shingle_words) for text in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(hash_texts, f"doc_id {kind}, fingerprint bigint")


def grid_cells(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cell, fingerprint) for the two half-points of each fingerprint and the points one step away."""
    unsigned = values.view(np.uint64)
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    counts = np.bitwise_count((unsigned[:, None] >> shifts) & np.uint64(3)).astype(np.int64)
    steps = 3 ** np.arange(HALF_SEGMENTS, dtype=np.int64)
    cells, members = [], []
    for half in range(2):
        part = counts[:, half * HALF_SEGMENTS:(half + 1) * HALF_SEGMENTS]
        own = part @ steps + half * 3 ** HALF_SEGMENTS
        cells.append(own)
        members.append(values)
        for change, allowed in ((1, part < 2), (-1, part > 0)):
            row, segment = np.nonzero(allowed)
            cells.append(own[row] + change * steps[segment])
            members.append(values[row])
    return np.concatenate(cells), np.concatenate(members)


def links_in_cell(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the members of one cell, without listing all pairs of a dense group."""
    rest = members
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count(one ^ rest) <= max_bits
            found = rest[near]
            if len(found):
                yield np.full(len(found), one), found
                queue.extend(found)
                rest = rest[~near]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between fingerprints at most ``max_bits`` bits apart that connect all such pairs."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the grid finds pairs up to 4 bits apart")

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, members = grid_cells(batch.column(0).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(members)], names=["cell", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_cells, kept = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(cells: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if len(cells) else np.empty(0, int)
            sizes = np.diff(np.r_[starts, len(cells)])
            pairs = []
            for start, size in zip(starts[sizes > PAIRWISE_CELL], sizes[sizes > PAIRWISE_CELL]):
                pairs.extend(links_in_cell(members[start:start + size], max_bits))
            small = np.repeat(sizes <= PAIRWISE_CELL, sizes)
            cells, members = cells[small], members[small]
            for lag in range(1, int(min(PAIRWISE_CELL, sizes.max(initial=1)))):
                same = np.flatnonzero(cells[lag:] == cells[:-lag])
                if not len(same):
                    break
                near = same[np.bitwise_count(members[same] ^ members[same + lag]) <= max_bits]
                pairs.append((members[near], members[near + lag]))
            found = np.concatenate([np.stack(p) for p in pairs], axis=1) if pairs else np.empty((2, 0), np.uint64)
            found = np.unique(np.sort(found, axis=0), axis=1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

        for batch in batches:
            cells = np.concatenate([kept_cells, batch.column(0).to_numpy(zero_copy_only=False)])
            members = np.concatenate([kept, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            # The last cell may go on in the next batch.
            whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            kept_cells, kept = cells[whole:], members[whole:]
            yield links(cells[:whole], members[:whole])
        yield links(kept_cells, kept)

    entered = distinct.select("fingerprint").mapInArrow(enter, "cell bigint, fingerprint bigint")
    return (entered.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its fingerprint (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; a component is everything
    reachable over links and is named by its smallest doc_id. Texts without words (null ones too) have
    fingerprint zero. Repeated rows return once each; rows without an id take part and return a null id.
    No documents give no rows. Other columns of ``docs`` are ignored.
    """
    hashed = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash-fingerprints")
    # Copies share a fingerprint, so only distinct ones are compared.
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = stored(near_links(distinct, max_bits), "simhash-links")
    groups = smallest_reachable(links)
    linked = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").withColumn(
        "root", F.coalesce("component", "fingerprint"))
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_fingerprint = linked.join(named, "root").select("fingerprint", "component_id")
    return hashed.join(of_fingerprint, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns, that have the smallest id of their group of near duplicates.

    Rows without an id stay. Repeated rows of an id that stays all stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    dropped = stored(found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("dropped")),
                     "simhash-dropped")
    return docs.join(dropped, docs[id_col] == dropped["dropped"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near duplicates in the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
