"""Category lists, fitted trees as column expressions, and numeric columns as NumPy blocks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_labels(df: DataFrame, column: str) -> list[str]:
    """Distinct non-NULL values sorted by code point (a small category list)."""
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().collect()
    return sorted((r[0] for r in rows), key=lambda s: s.encode("utf-8"))


_IF = re.compile(r"^\s*If \(feature (\d+) <= ([-+0-9.eEInfinityNa]+)\)$")
_PREDICT = re.compile(r"^\s*Predict: ([-+0-9.eEInfinityNa]+)$")


def tree_expression(debug_string: str, features: list[Column]) -> Column:
    """Compile a fitted regression tree (continuous splits) into a CASE expression.

    The tree's text dump is parsed once on the driver; the result is a plain
    column expression, so the tree is evaluated inside generated code without
    a model UDF and can be combined with other expressions freely.
    """
    lines = [ln for ln in debug_string.splitlines()[1:] if ln.strip()]
    pos = 0

    def parse() -> Column:
        nonlocal pos
        line = lines[pos]
        m = _PREDICT.match(line)
        if m:
            pos += 1
            return F.lit(float(m.group(1)))
        m = _IF.match(line)
        if not m:
            raise ValueError(f"unsupported tree node: {line.strip()}")
        feature, threshold = int(m.group(1)), float(m.group(2))
        pos += 1
        left = parse()
        pos += 1  # the matching "Else" line
        right = parse()
        return F.when(features[feature] <= F.lit(threshold), left).otherwise(right)

    return parse()


def number_blocks(df: DataFrame, columns: list[Column], partitions: int) -> RDD:
    """The columns as one NumPy matrix of doubles per partition; they reach Python in Arrow batches."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.column_stack([column.to_numpy(zero_copy_only=False) for column in b.columns]) for b in batches if b.num_rows]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(parts).tobytes()], pa.binary())], names=["block"])

    width = len(columns)
    rows = df.select(*(c.cast("double").alias(f"c{i}") for i, c in enumerate(columns))).repartition(partitions)
    return rows.mapInArrow(pack, "block binary").rdd.map(lambda row: np.frombuffer(row[0]).reshape(-1, width))


def added_up(parts: RDD, add: Callable) -> object:
    """The sum of one value per partition. Many are added on the executors first, so the driver gets few."""
    return parts.treeReduce(add, depth=1 if parts.getNumPartitions() <= 64 else 2)
