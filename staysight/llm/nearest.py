"""Nearest neighbours by inner product through multi-index hashing.

Rotations learnt from a sample turn each vector into a binary code, and each code is cut into substrings of
eight bits. Two codes within a Hamming radius must be close in at least one substring, so probing the values
near the query's in each substring's index finds every code within the radius. The original vectors of those
codes are then compared exactly. The radius is learnt too: it covers nearly all true neighbours in the sample.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.llm.workspace import stored

SAMPLE = 20_000
ROTATIONS = 3
BLOCK = 16_384
BIT_COUNT = np.bitwise_count(np.arange(256, dtype=np.uint8))


@dataclass
class HashIndex:
    projections: np.ndarray  # (dimensions + 1) x bits
    scale: float  # largest length of a vector
    radius: int

    def codes(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Packed codes. One more dimension evens out the lengths, so that the angle ranks like the inner product."""
        scaled = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) if query else self.scale)
        rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1, keepdims=True)))
        return np.packbits(np.hstack([scaled, 0 * rest if query else rest]) @ self.projections > 0, axis=1)


def learn_rotation(vectors: np.ndarray, rng: np.random.Generator, rounds: int = 20) -> np.ndarray:
    """A rotation that puts the vectors close to the corners of a cube (iterative quantisation)."""
    rotation = np.linalg.qr(rng.standard_normal((vectors.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(vectors.T @ np.sign(vectors @ rotation), full_matrices=False)
        rotation = left @ right
    return rotation


def fit_index(sample: np.ndarray, scale: float, neighbours: int, rotations: int = ROTATIONS, covered: float = 0.99,
              seed: int = 0) -> HashIndex:
    """Learn rotations, and the radius within which the share ``covered`` of the sample's neighbours lie."""
    rng = np.random.default_rng(seed)
    scaled = sample / scale
    even = np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1, keepdims=True)))])
    projections = np.hstack([learn_rotation(even, rng) for _ in range(rotations)])
    index = HashIndex(projections, scale, projections.shape[1])
    if len(sample) > 1:
        queries = rng.choice(len(sample), min(500, len(sample)), replace=False)
        products = sample[queries] @ sample.T
        products[np.arange(len(queries)), queries] = -np.inf
        near = np.argsort(-products, axis=1)[:, :min(neighbours, len(sample) - 1)]
        own, others = index.codes(sample[queries], query=True), index.codes(sample)
        index.radius = int(np.quantile(BIT_COUNT[own[:, None] ^ others[near]].sum(axis=2), covered))
    return index


def distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Differing bits; codes are columns of 64-bit words."""
    return sum(np.bitwise_count(column ^ word).astype(np.int16) for column, word in zip(codes, code))


def words(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8)))).view(np.uint64)


def probed_rows(codes: np.ndarray, asked: np.ndarray, radius: int) -> list[dict[int, np.ndarray]]:
    """Per substring, the rows to look at for each value that a query has there, one bit per row."""
    tables, values = np.ascontiguousarray(codes.T), np.arange(256, dtype=np.uint8)
    # Some substring is within its limit if the limits, plus one each, add up to more than the radius.
    spare = max(0, radius + 1 - len(tables))
    limits = spare // len(tables) + (np.arange(len(tables)) < spare % len(tables))
    return [{value: np.packbits((BIT_COUNT[values ^ value] <= limit)[table]) for value in np.unique(own)}
            for table, own, limit in zip(tables, asked.T, limits)]


def search_block(index: HashIndex, queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, codes: np.ndarray,
                 rows: np.ndarray, ids: np.ndarray, neighbours: int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place of the query, place of the neighbour, score) of each query's nearest rows within the radius in a block."""
    asked, found = index.codes(queries, query=True), []
    probes, columns = probed_rows(codes, asked, radius), np.ascontiguousarray(words(codes).T)
    for place, (query, code, word) in enumerate(zip(queries, asked, words(asked))):
        bits = np.bitwise_or.reduce([probe[value] for probe, value in zip(probes, code)])
        near = np.flatnonzero(np.unpackbits(bits, count=len(rows)))
        near = near[distances(columns[:, near], word) <= radius]
        near = near[rows[near] != query_rows[place]]
        if len(near) > neighbours:
            # A fast product leaves out what is surely too far; its last digits may differ between equal vectors.
            rough = vectors[near] @ query
            least = np.partition(rough, -neighbours)[-neighbours]
            near = near[rough >= least - 1e-9 * index.scale * np.linalg.norm(query)]
        scores = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:neighbours]
        found.append((np.full(len(best), place), near[best], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", sample: int = SAMPLE) -> DataFrame:
    """For each row that ``is_query`` selects, its nearest other rows: query_id, rank, vec_id, score.

    The score is the inner product in double precision, ties go to the smaller id. Vectors that are null or zero
    or hold null or non-finite components take no part, nor do those of another length than most. Repeated rows
    are neighbours of each other. The index is fitted on at most ``sample`` vectors and holds every row.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).where(usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).alias("square"),
        F.count_if("is_query").alias("queries")).orderBy(F.desc("n"), "length").first()
    schema = "query_row bigint, query_id bigint, vec_id bigint, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("vector") == common["length"])
    chosen = rows.select("vector").orderBy(F.xxhash64("vector")).limit(sample).toArrow()["vector"]
    fitted = np.concatenate([chunk.flatten().to_numpy() for chunk in chosen.chunks]).reshape(-1, common["length"])
    index = fit_index(fitted, math.sqrt(common["square"]), neighbours)

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, common["length"])

    def encode(batches):
        for batch in batches:
            codes = index.codes(matrix(pa.chunked_array([batch.column("vector")]))) if batch.num_rows else []
            yield batch.append_column("code", pa.array([code.tobytes() for code in codes], pa.binary()))

    kind = "vec_id bigint, vector array<double>, is_query boolean, code binary"
    indexed = stored(rows.mapInArrow(encode, kind).withColumn("row", F.monotonically_increasing_id()), "vector-index")
    # Blocks of queries meet blocks of rows; both have a bounded size.
    row_blocks, query_blocks = math.ceil(common["n"] / BLOCK) * 2, max(1, math.ceil(common["queries"] / BLOCK))
    position = F.pmod(F.xxhash64("row"), F.lit(1 << 31))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    data = indexed.select("row", "vec_id", "vector", "code", (position % row_blocks).alias("row_block"),
                          every(query_blocks).alias("query_block"))
    keys = ["row_block", "query_block"]

    def within(radius: int, asked_rows: DataFrame) -> DataFrame:
        """Each block's nearest rows within the radius."""
        def search(asked: pa.Table, block: pa.Table) -> pa.Table:
            names = ["query_row", "query_id", "vec_id", "score"]
            if not asked.num_rows or not block.num_rows:
                return pa.table([pa.array([], pa.int64())] * 3 + [pa.array([], pa.float64())], names=names)
            codes = np.frombuffer(b"".join(block["code"].to_pylist()), np.uint8).reshape(block.num_rows, -1)
            ids = block["vec_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
            of, near, scores = search_block(index, matrix(asked["vector"]), asked["row"].to_numpy(), matrix(block["vector"]),
                                            codes, block["row"].to_numpy(), ids, neighbours, radius)
            return pa.table([asked["row"].take(of), asked["vec_id"].take(of), block["vec_id"].take(near), pa.array(scores)],
                            names=names)

        queries = asked_rows.select("row", "vec_id", "vector", (position % query_blocks).alias("query_block"),
                                    every(row_blocks).alias("row_block"))
        # Stored, so that a caller who selects or counts few columns doesn't change what the search is given.
        return stored(queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(search, schema), "vector-neighbours")

    asked_rows = indexed.where("is_query")
    found = within(index.radius, asked_rows)
    # Queries with too few rows within the radius, over all blocks, are compared with every row.
    enough = found.groupBy("query_row").count().where(F.col("count") >= min(neighbours, common["n"] - 1))
    lonely = stored(asked_rows.join(enough.withColumnRenamed("query_row", "row"), "row", "left_anti"), "lonely-vectors")
    if not lonely.isEmpty():
        found = found.join(enough, "query_row", "left_semi").unionByName(within(index.projections.shape[1], lonely))
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every embedding whose id is divisible by 20, among all embeddings."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
