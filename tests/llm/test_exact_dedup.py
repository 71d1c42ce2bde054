from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from staysight.llm.exact_dedup import drop_copies, find_copies, land_documents, mark_copies

# Texts made up for the test.
ROWS = [(5, "a  b"), (3, "a\t\nb"), (9, "A b"), (7, None), (2, ""), (None, "a b"), (4, " a b"), (8, "x y"), (1, "x y"),
        (6, "word " * 30_000), (11, "word  " * 30_000), (12, "same"), (12, "same")]


def expected(rows):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    out = []
    for (doc_id, _), text in zip(rows, norm):
        ids = [i for (i, _), other in zip(rows, norm) if other == text]
        keep = min((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def test_marks_match_brute_force(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("digest", F.lit(1)).repartition(3)
    found = mark_copies(docs).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=str) == expected(ROWS)
    kept = [r.doc_id for r in found if r.kept]
    assert sorted(kept) == [1, 2, 3, 4, 6, 8, 9, 12]


def test_kept_rows_have_all_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("first", F.lit("x"))
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 8, 9, 12]


def test_texts_that_share_a_digest_stay_apart(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab"), (4, "xyz")], "doc_id long, text string")
    landed = land_documents(docs, digest=lambda text: F.length(text))
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in find_copies(landed).collect()}
    assert found == {1: (1, 2, True), 2: (2, 1, True), 3: (1, 2, False), 4: (4, 1, True)}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(docs).count() == 0 and drop_copies(docs).count() == 0
