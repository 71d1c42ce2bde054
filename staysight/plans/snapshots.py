"""Merging scrape batches into a stored current-listings table keyed by id.

Each batch is merged with the stored table by keeping, per id, the row with
the greatest scrape_id (:func:`staysight.operators.current.latest_per_id`). That merge is
commutative and idempotent, so replaying a batch, applying batches in any
order after the first pass, or resuming after a stop all converge to the same
table. Applied batches are recorded as marker files after the new version is
published; a batch whose marker exists is skipped.

Rows are kept in buckets by a hash of their id. A batch reads and rewrites only
the buckets its ids fall into, then publishes the list of each bucket's newest
files; until then readers see the table as it was.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.operators.current import latest_per_id
from staysight.sources.publish import _fs, publish_table, read_published

BUCKETS = 16
ROWS_PER_BUCKET = 100_000


class SnapshotTable:
    """``buckets`` is fixed by the first batch. One task merges a bucket, so choose enough for about 1 GB in each."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _marker(self, batch_id) -> str:
        return f"{self.root}/_batches/{batch_id}"

    def applied(self, batch_id) -> bool:
        p, fs = _fs(self.spark, self._marker(batch_id))
        return bool(fs.exists(p))

    def files(self) -> dict[int, str | None]:
        """The folder of each bucket (None while it is empty); no buckets before the first batch."""
        listed = read_published(self.spark, f"{self.root}/buckets")
        return {} if listed is None else {row.bucket: row.folder for row in listed.collect()}

    def current(self) -> DataFrame | None:
        folders = [folder for folder in self.files().values() if folder]
        return self.spark.read.parquet(*folders) if folders else None

    def apply(self, batch: DataFrame, batch_id) -> bool:
        """Upsert one batch; returns False when it was applied before. Rows without id or scrape are left out."""
        if self.applied(batch_id):
            return False
        files = self.files() or dict.fromkeys(range(self.buckets))
        bucket = F.pmod(F.xxhash64("id"), F.lit(len(files))).cast("int")
        rows = batch.where("id IS NOT NULL AND scrape_id IS NOT NULL")
        touched = [row[0] for row in rows.select(bucket).distinct().collect()]
        stored = [files[b] for b in touched if files[b]]
        if stored:
            rows = rows.unionByName(self.spark.read.schema(batch.schema).parquet(*stored))
        if touched:
            folder = f"{self.root}/files/{uuid.uuid4().hex}"
            placed = rows.withColumn("bucket", bucket).repartition(len(touched), "bucket")
            latest_per_id(placed, placed_by=["bucket"]).write.partitionBy("bucket").parquet(folder)
            files.update({b: f"{folder}/bucket={b}" for b in touched})
            listed = self.spark.createDataFrame(list(files.items()), "bucket int, folder string")
            publish_table(listed.coalesce(1), f"{self.root}/buckets")
        p, fs = _fs(self.spark, self._marker(batch_id))
        fs.create(p, True).close()
        return True


def upsert_scrapes(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Apply every scrape of ``raw`` as one batch, in ascending scrape order; return the table.

    A new table gets as many buckets as keep the rows of each, and so the memory of its task, bounded.
    """
    rows = {r["scrape_id"]: r["count"] for r in raw.where("scrape_id IS NOT NULL").groupBy("scrape_id").count().collect()}
    table = SnapshotTable(spark, root, max(BUCKETS, math.ceil(sum(rows.values()) / ROWS_PER_BUCKET)))
    for scrape in sorted(rows):
        table.apply(raw.where(F.col("scrape_id") == F.lit(scrape)), scrape)
    return table.current()


# Reference SQL (DuckDB): after all batches, each id's row with the greatest scrape_id.
UPSERT_LISTING_SNAPSHOTS_SQL = (
    "SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1"
)
