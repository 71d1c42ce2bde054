"""Streaming audit of landings: rows per scrape and landing day, and how many were late.

Exact copies share every column, including the landing time, so they are
removed by deduplication on (id, scrape_id, ingested_at). The keys are kept for
good: a row counts however late it arrives, at the price of state that grows
with the rows seen. Each micro-batch adds its row counts per
(scrape, landing second) to a stored table, committed per batch id so a
replayed batch is skipped. Whether a row is late depends on the start of the
*next* scrape, which may not have been seen yet when the row lands, so
lateness is decided when the audit is read: counts per second are compared
with the scrape calendar known at that point. After the whole stream the
audit is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.operators.history import scrape_calendar
from staysight.streaming.listing_state import VersionedTables


class LandingCountsSink:
    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = VersionedTables(batch.sparkSession, self.root)
        if store.has_batch(batch_id):
            return
        counts = batch.groupBy("scrape_id", F.date_trunc("second", "ingested_at").alias("landed")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        previous = store.read("landings")
        if previous is not None:
            counts = previous.unionByName(counts).groupBy("scrape_id", "landed").agg(F.sum("rows").alias("rows"))
        store.commit(batch_id, {"landings": counts})


def deduplicated_landings(stream: DataFrame) -> DataFrame:
    """Distinct (id, scrape_id, ingested_at) rows, in whatever order they land."""
    return stream.select("id", "scrape_id", "ingested_at").dropDuplicates()


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """(scrape_id, landing_date, rows, late_rows) from the stored landing counts."""
    counts = VersionedTables(spark, root).read("landings")
    cal = scrape_calendar(counts)
    late = F.col("next_start").isNotNull() & (F.col("landed") >= F.col("next_start"))
    return (
        counts.join(cal.select("scrape_id", "next_start"), "scrape_id", "left")
        .groupBy("scrape_id", F.to_date("landed").alias("landing_date"))
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).cast("long").alias("late_rows"),
        )
    )
