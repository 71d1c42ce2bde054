"""Exact deduplication as a stateful stream.

Documents land in the shared folder with the digest of their normalised text and a locator, their row in
that table. A streaming aggregation keeps one entry per digest in a disk-backed (RocksDB) state store
that never expires: the first document's id and locator, and the number of copies. Texts whose digest was
hit more than once are then read again by digest and compared byte for byte.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.workspace import new_folder, stored

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Store the changes of each batch instead of whole database files, and reserve no disk ahead of use:
    # there is one small database for each shuffle partition.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # All databases of an executor share one bounded piece of native memory.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


@contextlib.contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Let streams that start inside keep their state in RocksDB."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def earliest() -> Column:
    """The first document of a group: smallest id, then smallest locator; rows without an id come last."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator"))


def land_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Store every document whole (as ``row``) with its id, locator and digest of the normalised text."""
    return stored(docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("locator"),
        digest(normalised(F.col(text_col))).alias("digest")), "dedup-landing")


def first_seen(landed: DataFrame) -> DataFrame:
    """Stream the landed documents through keyed state: first document and number of copies per digest."""
    spark = landed.sparkSession
    source = landed.inputFiles()[0].rsplit("/", 1)[0]
    arrivals = spark.readStream.schema(landed.schema).parquet(source)
    state = arrivals.groupBy("digest").agg(earliest().alias("first"), F.count("*").alias("copies"))
    changes = new_folder(spark, "dedup-changes")
    spark.createDataFrame([], state.schema).write.parquet(changes)

    def keep_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(changes)

    with disk_backed_state(spark):
        stream = (state.writeStream.outputMode("update").foreachBatch(keep_changes).trigger(availableNow=True)
                  .option("checkpointLocation", new_folder(spark, "dedup-state")).start())
        stream.awaitTermination()
    # An entry's first document only moves forward and its count only grows, so a batch written twice is harmless.
    written = spark.read.schema(state.schema).parquet(changes)
    return written.groupBy("digest").agg(F.min("first").alias("first"), F.max("copies").alias("copies"))


def find_copies(landed: DataFrame, text_col: str = "text") -> DataFrame:
    """For every landed document the first one with the same text.

    Columns: doc_id, locator, digest, keep_id, group_size, kept. ``kept`` holds for one row of each group,
    also among repeated rows.
    """
    hits = stored(first_seen(landed).where("copies > 1").select(F.xxhash64("digest").alias("hit")), "dedup-hits")
    rows = landed.withColumn("text", normalised(F.col("row")[text_col])).drop("row")
    # The full texts behind each hit. Equal ones meet in the partial aggregation, so a large group moves little.
    same_text = rows.join(hits, F.xxhash64("digest") == F.col("hit"), "left_semi").groupBy("digest", "text").agg(
        earliest().alias("first"), F.count("*").alias("copies"))
    groups, keys = stored(same_text.drop("text"), "dedup-groups"), ["digest"]
    if not groups.groupBy("digest").count().where("count > 1").isEmpty():  # different texts share a digest
        groups, keys = same_text, ["digest", "text"]
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator")
    first = F.coalesce("first", own)
    return rows.join(groups, keys, "left").select(
        "doc_id", "locator", "digest", first["doc_id"].alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (first["locator"] == F.col("locator")).alias("kept"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns, without those whose text an earlier one (by id) has."""
    landed = land_documents(docs, id_col, text_col)
    dropped = stored(find_copies(landed, text_col).where("NOT kept").select("locator"), "dedup-dropped")
    return landed.join(dropped, "locator", "left_anti").select("row.*")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the document that stays for its text, and whether it is that one.

    A null text equals an empty one. Of equal texts the smallest id stays; rows without an id come last, and of
    repeated rows one stays. No documents give no rows.
    """
    landed = land_documents(docs.select(id_col, text_col), id_col, text_col)
    return find_copies(landed, text_col).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the exact copies in the whole documents table."""
    return mark_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
