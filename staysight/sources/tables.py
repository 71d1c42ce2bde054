"""Readers for the Parquet tables the jobs consume.

Schemas are declared, not inferred, and columns are bound by name, so an
export that reorders or adds columns still reads correctly. Parquet readers
get column pruning and predicate pushdown from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.sources.schemas import LISTINGS_SCHEMA, REQUEST_SCHEMAS


def _by_name(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Raw listing rows (one per listing per scrape) with the declared schema."""
    return _by_name(spark.read.parquet(path), LISTINGS_SCHEMA)


def read_listing_files(spark: SparkSession, path: str) -> DataFrame:
    """:func:`read_listings` with each row's ``file`` and its ``row`` number there."""
    rows = spark.read.parquet(path).select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return _by_name(rows, T.StructType([*LISTINGS_SCHEMA, T.StructField("file", T.StringType()), T.StructField("row", T.LongType())]))


def read_requests(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One scoring-request table with its declared schema."""
    return _by_name(spark.read.parquet(path), REQUEST_SCHEMAS[table])


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listings(spark, table_path(data_dir, "listings"))


def load_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listing_files(spark, table_path(data_dir, "listings"))


def load_requests(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_requests(spark, table_path(data_dir, table), table)
