"""Publishing a table so readers always see one complete version.

Each publish writes a new version folder; Spark's job committer writes the
``_SUCCESS`` marker only after every file of the version is in place.
Readers take the newest version that has the marker, so a job stopped half
way leaves only an unmarked folder that nobody reads, and a rerun simply
publishes again. Older versions are left for the operator's retention policy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staysight.session import shared_work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """Complete versions under ``root``, oldest first."""
    p, fs = _fs(spark, f"{root}/versions")
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        marker, _ = _fs(spark, f"{root}/versions/{name}/_SUCCESS")
        if status.isDirectory() and fs.exists(marker):
            names.append(name)
    return sorted(names)


def publish_table(df: DataFrame, root: str, label: str = "", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns the version name.

    With ``partition_by``, readers that filter by these columns open only the files they need.
    """
    version = f"{int(time.time() * 1000):015d}{('-' + label) if label else ''}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{root}/versions/{version}")
    return version


def read_published(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest complete version of the table at ``root`` (None before the first publish).

    A partitioned table needs its ``schema``, or names that look like numbers would be read as such.
    """
    versions = published_versions(spark, root)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{root}/versions/{versions[-1]}")


def stored_step(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and return the written one.

    Later steps then neither repeat the work nor depend on executors that may be lost.
    """
    path = f"{shared_work_dir(df.sparkSession)}/staysight/steps/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
