"""Listings delivered as CSV text: write, read with the declared schema, load into Parquet.

Exports quote text fields, double inner quotes and may break lines inside a quoted field. Files are read in
parallel all the same: tasks read lines, and the number of quotes before a line tells whether it starts a record
or goes on inside a quoted field. Columns are bound by the header of their own file, so files may differ in their
columns and column order. Every column is read as text and cast: integers exactly or, failing that, through DOUBLE
so '2.0' reads as 2, and the export's missing-value tokens become NULL in every column.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.functions.columns import null_tokens
from staysight.sources.publish import publish_table, published_versions, stored_step
from staysight.sources.schemas import LISTINGS_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
PARSING = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false"}


# One task reads a compressed file, so an export is cut into files of bounded size.
ROWS_PER_FILE = 500_000


def write_listings_csv(df: DataFrame, path: str) -> None:
    """Write listing rows as compressed CSV with a header, every field quoted, NULL as an empty field."""
    (
        df.write.mode("overwrite")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return null_tokens(text)
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        # Exact integer text first (18-digit ids do not survive a DOUBLE), then text like '2.0'; '2.7' is no integer.
        number = text.try_cast("double")
        return F.coalesce(text.try_cast(data_type), F.when(number == F.floor(number), number.try_cast(data_type)))
    return null_tokens(text).try_cast(data_type)


def count_odd_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``odds``, how many lines before this one in its block have an odd number of quotes; lines come in order."""
    last, count = None, 0
    for batch in batches:
        if batch.num_rows:
            part, odd = (batch.column(name).to_numpy() for name in ("part", "odd"))
            before = np.cumsum(odd) - odd + count
            starts = np.flatnonzero(np.r_[last is None or part[0] != last, part[1:] != part[:-1]])
            odds = before - np.r_[0, before[starts]][np.searchsorted(starts, np.arange(len(part)), "right")]
            last, count = part[-1], odds[-1] + odd[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(odds, pa.int64())], names=[*batch.schema.names, "odds"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, is_header, record): the text of every CSV record, line breaks inside quotes included.

    A file of any size is read by many tasks. A line with an odd number of quotes opens or closes a quoted field
    that spans lines. Each line knows how many of them precede it in its block of the file. With the sums of the
    blocks before, that tells whether it starts inside a field, so only records that span lines are shuffled.
    Lines end in a line feed, with or without a carriage return.
    """
    file, block = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        file.alias("file"), block.alias("block"), F.xxhash64(file, block).alias("part"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"), F.col("value").rlike(r"\S").alias("filled"),
        ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2).cast("long").alias("odd"))
    # Stored, because another scan might cut the files into other blocks.
    lines = stored_step(lines.mapInArrow(count_odd_lines, T.StructType([*lines.schema, T.StructField("odds", T.LongType())])), "csv-lines")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct("block", "line")
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("sum"), F.min(F.when(F.col("filled"), place)).alias("first"))
    blocks = blocks.select(
        "file", "block", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("odds_before"),
        F.min("first").over(Window.partitionBy("file")).alias("header_place"))
    passed = F.col("odds_before") + F.col("odds")
    # Lines between an opening and a closing one, both included, belong to one record.
    placed = lines.join(F.broadcast(blocks), ["file", "block"]).select(
        "file", "text", place.alias("place"), ((passed % 2 == 1) | (F.col("odd") == 1)).alias("spread"),
        (passed - passed % 2).alias("start"), place.eqNullSafe(F.col("header_place")).alias("is_header"))
    whole = placed.where("NOT spread").select("file", "is_header", F.col("text").alias("record"))
    pieces = F.array_sort(F.collect_list(F.struct("place", "text")))
    joined = placed.where("spread").groupBy("file", "start").agg(
        F.max("is_header").alias("is_header"), F.array_join(F.transform(pieces, lambda x: x["text"]), "\n").alias("record"))
    return whole.unionByName(joined.drop("start")).withColumn("record", F.regexp_replace("record", r"\r\z", "")).where(
        F.col("record").rlike(r"\S"))


def read_listings_csv(spark: SparkSession, path: str, schema: T.StructType = LISTINGS_SCHEMA) -> DataFrame:
    """CSV listing rows as typed columns, bound by the header of each file.

    A column that a file lacks is NULL in its rows; columns that the schema lacks are left out. A file whose header
    names no column of the schema is refused. Files without any text give no rows.
    """
    records = csv_records(spark, path)
    headers = stored_step(records.where("is_header").select("file", F.col("record").alias("header")), "csv-headers")
    # One entry per layout, not per file.
    layouts = {row.header: next(csv.reader([row.header.lstrip("\ufeff")])) for row in headers.select("header").distinct().collect()}
    for names in layouts.values():
        if not set(names) & set(schema.names):
            raise ValueError(f"CSV header without any known column: {names}")
    width = max(map(len, layouts.values()), default=1)
    fields = F.from_csv("record", ", ".join(f"c{i} string" for i in range(width)), PARSING)
    rows = records.where("NOT is_header").join(headers, "file").select("header", fields.alias("fields"))

    def text_of(name: str) -> Column:
        found = F.lit(None).cast("string")
        for header, names in layouts.items():
            if name in names:
                found = F.when(F.col("header") == header, F.col(f"fields.c{names.index(name)}")).otherwise(found)
        return found

    return rows.select(*[text_of(f.name).alias(f.name) for f in schema.fields]).select(
        *[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def ingest_listings_csv(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Parse the CSV once into Parquet and return the typed Parquet table."""
    read_listings_csv(spark, csv_path).write.mode("overwrite").parquet(parquet_path)
    return spark.read.parquet(parquet_path)


def load_delivery(spark: SparkSession, csv_path: str, root: str, delivery: str) -> None:
    """Load one CSV delivery into the table at ``root``.

    Each delivery keeps its rows apart under its name, so loading it again replaces them and the order doesn't matter.
    """
    publish_table(read_listings_csv(spark, csv_path), f"{root.rstrip('/')}/{delivery}")


def read_deliveries(spark: SparkSession, root: str, deliveries: list[str], schema: T.StructType = LISTINGS_SCHEMA) -> DataFrame:
    """The rows of the named deliveries, each as it was last loaded."""
    folders = {name: f"{root.rstrip('/')}/{name}" for name in deliveries}
    newest = {name: published_versions(spark, folder)[-1:] for name, folder in folders.items()}
    paths = [f"{folders[name]}/versions/{version}" for name, versions in newest.items() for version in versions]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
