"""Language identification with a string kernel.

Two texts are as similar as the number of character n-grams (1 to 4 characters) that occur in both,
whatever their frequency, divided by the geometric mean of their own numbers. Kernel ridge regression,
one against the rest, learns each language from a bounded sample of labelled texts. The Nyström method
expresses the kernel by a few landmark texts, which folds the model into one weight per n-gram bucket and
language, so a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.llm.workspace import texts_of

NGRAM_SIZES = (1, 2, 3, 4)
BUCKET_BITS = 15
LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"
SCORED_TOGETHER = 128


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of the n-grams of the whole text in lower case, with repeats."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    found, rolling = [], np.zeros(len(codes), np.uint32)
    for size in NGRAM_SIZES:
        if len(codes) < size:
            break
        rolling = rolling[:len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1:] + np.uint32(size)
        found.append((rolling * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def presence(texts: Sequence[str]) -> np.ndarray:
    """One row per text: which buckets its n-grams fall into, scaled to length one."""
    rows = np.zeros((len(texts), 1 << BUCKET_BITS), np.float32)
    for row, text in zip(rows, texts):
        row[ngram_buckets(text)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram buckets x languages

    def predict(self, texts: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Language and score (0 to 1) of each text; ``und`` and 0 for texts without a letter."""
        for some in itertools.batched(texts, SCORED_TOGETHER):
            usable = np.array([bool(self.languages and LETTER.search(text)) for text in some])
            if not usable.any():
                yield from itertools.repeat((UNDETERMINED, 0.0), len(some))
                continue
            margins = presence(some) @ self.weights
            scores = np.clip((margins.max(axis=1) + 1) / 2, 0, 1)
            for known, language, score in zip(usable, margins.argmax(axis=1), scores):
                yield (self.languages[language], float(score)) if known else (UNDETERMINED, 0.0)


def fit_ridge(rows: np.ndarray, labels: Sequence[str], landmarks: int, ridge: float) -> LanguageModel:
    """Nyström kernel ridge regression on packed presence rows (uint8 bits)."""
    languages = sorted(set(labels))
    codes = np.array([languages.index(x) for x in labels])
    turn = np.zeros(len(codes), int)  # the how-manieth row of its language
    for language in range(len(languages)):
        turn[codes == language] = np.arange((codes == language).sum())

    def unpacked(some: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(some, axis=1).astype(np.float32)
        return bits / np.sqrt(np.maximum(bits.sum(axis=1, keepdims=True), 1))

    chosen = unpacked(rows[np.argsort(turn, kind="stable")[:landmarks]])
    kernel = np.concatenate([unpacked(rows[i:i + 256]) @ chosen.T for i in range(0, len(rows), 256)]).astype(float)
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(float))
    solid = values > 1e-6 * values.max()
    root = vectors[:, solid] / np.sqrt(values[solid])
    features = kernel @ root
    targets = np.where(codes[:, None] == np.arange(len(languages)), 1.0, -1.0)
    share = 1 / np.bincount(codes)[codes][:, None]  # every language weighs the same
    solved = np.linalg.solve(features.T @ (features * share) + ridge * np.eye(features.shape[1]),
                             features.T @ (targets * share))
    return LanguageModel(languages, (chosen.T @ (root @ solved)).astype(np.float32))


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 400,
                         landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Learn from at most ``texts_per_language`` different texts of each language.

    Which texts those are depends on their hash alone. Rows without language or text are left out; without
    any usable row the model knows no language and finds every text undetermined.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("key", F.xxhash64("text"))
    # Hashes are chosen first and texts fetched after, so only the sample's texts are moved. Choosing within
    # 16 parts of each language first keeps a frequent language out of a single task.
    chosen = labelled.groupBy("lang", "key").agg(F.pmod("key", F.lit(16)).alias("part"))
    for group in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("key"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= texts_per_language)
    chosen = chosen.select("lang", "key")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(presence([text])[0] > 0).tobytes() for text in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], names=["lang", "bits"])

    # At most texts_per_language rows of 8 bytes for each language are broadcast.
    sample = labelled.join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"]).orderBy("lang", "key")
    rows = sample.select("lang", "text").mapInArrow(pack, "lang string, bits binary").collect()
    if not rows:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32))
    packed = np.stack([np.frombuffer(r["bits"], np.uint8) for r in rows])
    return fit_ridge(packed, [r["lang"] for r in rows], landmarks, ridge)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Predict every whole text's language: (row, lang_pred, score), ``row`` holding the columns to ``keep``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight per bucket and language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.column(0)
            texts = batch.column(1) if batch.num_columns > 1 else kept.field(text_col)
            found = list(shared.value.predict(texts_of(texts)))
            yield pa.RecordBatch.from_arrays(
                [kept, pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=["row", "lang_pred", "score"])

    kept = F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in keep))
    rows = docs.select(kept.alias("row"), *([] if text_col in keep else [F.col(text_col).alias("text")]))
    return rows.mapInArrow(predict, T.StructType([
        rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def drop_undetermined(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents, all columns, whose text is in some language: texts without a letter go.

    Unlabelled documents teach no language; then every text with a letter stays.
    """
    model = train_language_model(docs, text_col, lang_col)
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    return identify_languages(docs, model, text_col, docs.columns).where(
        F.col("lang_pred") != UNDETERMINED).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
