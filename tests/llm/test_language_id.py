from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from staysight.llm.language_id import (
    document_languages, drop_undetermined, fit_ridge, identify_languages, ngram_buckets, presence, train_language_model,
)


def test_presence_ignores_frequency_and_case():
    assert set(ngram_buckets("Aba")) == set(ngram_buckets("abaBA".lower()[:3]))
    a, b = presence(["xyxyxyxy", "xyxyxy"])
    assert np.isclose(a @ b, 1) and presence(["", "ab"])[0].sum() == 0


def test_folded_weights_equal_kernel_regression():
    texts = ["the cat sat", "the dog ran", "der hund lief", "die katze sass", "the hat", "das haus"]
    labels = ["en", "en", "de", "de", "en", "de"]
    rows = presence(texts)
    model = fit_ridge(np.packbits(rows > 0, axis=1), labels, 6, 1e-3)
    # With every text a landmark this is plain kernel ridge regression, rows weighted by language.
    kernel = (rows @ rows.T).astype(float)
    targets = np.array([[1, -1] if x == "de" else [-1, 1] for x in labels], float)
    dual = np.linalg.solve(kernel + 1e-3 * 3 * np.eye(6), targets)
    assert np.allclose(rows @ model.weights, kernel @ dual, atol=1e-3)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = document_languages(spark, folder).where("held_out")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    right, rows = found.join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 250 and right > 0.95


def test_odd_rows(spark):
    # Texts made up for the test.
    rows = [(1, "the house and the garden", "en"), (2, "das haus und der garten", "de"), (3, None, "en"), (4, "", None),
            (5, "123 !?", "de"), (None, "the garden", None), (6, "haus " * 50_000, None), (6, "haus " * 50_000, None), (7, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    found = identify_languages(docs, train_language_model(docs)).collect()
    assert [(r.row.doc_id, r.lang_pred) for r in found if r.row.doc_id != 7] == [
        (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (None, "en"), (6, "de"), (6, "de")]
    assert all(0 <= r.score <= 1 for r in found)
    kept = drop_undetermined(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1, 2, None, 6, 6, 7]
    empty = docs.limit(0)
    assert drop_undetermined(empty).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, train_language_model(empty)).collect()} == {"und"}


def test_unlabelled_documents_with_letters_stay(spark):
    # Texts made up for the test.
    rows = [(1, "the house", None), (2, None, None), (3, "123 !?", None), (4, "é", None), (5, "", None), (5, "家", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = drop_undetermined(docs)
    assert kept.columns == docs.columns and [r.text for r in kept.collect()] == ["the house", "é", "家"]
    # A label on a text without letters teaches nothing either.
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") == 3, "en"))
    assert drop_undetermined(labelled).count() == 3
