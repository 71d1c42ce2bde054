"""Turn raw documents into packed token sequences, one stored stage after another.

Null texts and texts without a letter are dropped first. Of repeated rows and equal texts one stays, and no documents
give no pieces. All columns of the documents are kept up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staysight.llm.exact_dedup import drop_copies
from staysight.llm.language_id import drop_undetermined
from staysight.llm.packing import pack_documents
from staysight.llm.simhash import keep_first_of_near_duplicates
from staysight.llm.workspace import stored


def in_some_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text in some language."""
    return drop_undetermined(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group of near duplicates."""
    return keep_first_of_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the remaining documents, with their token ids, in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language ID", in_some_language),
    ("exact dedup", without_copies),
    ("near-duplicate removal", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage is stored and read again by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
