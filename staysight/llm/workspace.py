"""Tables that an operator writes for itself in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staysight.session import shared_work_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_work_dir(spark)}/staysight-llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    Cuts the lineage: later steps survive lost executors without repeating the work, and
    every reader sees the same rows.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(column: pa.Array) -> Iterator[str]:
    """The column's texts one at a time, so that a batch of long ones isn't copied as a whole; null is empty."""
    return (value.as_py() or "" for value in column)
