"""Continuous scoring of price requests with a model fitted beforehand.

Resubmissions are exact copies (same id and request time), so deduplication on
(request_id, requested_at) removes them across micro-batches. The keys are kept
for good, so a request is scored however late it arrives. Each micro-batch is validated like any request table;
accepted requests are scored, rejected ones go to the quarantine, and both
outputs of a batch are committed together under the batch id, so a batch
replayed after a restart is skipped rather than written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staysight.operators import validate as v
from staysight.sources.publish import _fs
from staysight.streaming.listing_state import VersionedTables


class RequestScoringSink:
    def __init__(self, root: str, model, known, table: str = "price_requests"):
        self.root, self.model, self.known, self.table = root, model, known, table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = VersionedTables(batch.sparkSession, self.root)
        if store.has_batch(batch_id):
            return
        checked = v.validate_requests(batch, self.table, self.known).persist()
        accepted = v.accepted_requests(checked)
        scored = self.model.predict(accepted)
        store.commit(
            batch_id,
            {
                "predictions": scored.select("request_id", "requested_at", "predicted_price"),
                "quarantine": v.rejected_requests(checked, self.table),
            },
        )
        checked.unpersist()


def deduplicated_requests(stream: DataFrame) -> DataFrame:
    """Requests without resubmitted copies, in whatever order they land."""
    return stream.dropDuplicates(["request_id", "requested_at"])


def committed_output(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Union of ``table`` over every committed batch."""
    store = VersionedTables(spark, root)
    paths = []
    for version in store.committed_versions():
        path = f"{store.root}/versions/{version}/{table}"
        p, fs = _fs(spark, path)
        if fs.exists(p):
            paths.append(path)
    return spark.read.parquet(*paths) if paths else None
