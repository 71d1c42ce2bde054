from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.test_packing import reference_ids

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_tokens_of_every_kept_document(spark, scratch):
    # Texts made up for the test.
    own = lambda name: " ".join(f"{name}{i}" for i in range(300))
    rows = [(1, own("river"), "en"), (2, own("river"), "en"), (3, own("river") + " end", "en"), (4, own("berg"), "de"), (5, own("berg"), None),
            (6, "12 34 56", "en"), (7, None, "en"), (8, "", None), (9, "Short text.", "en"), (10, own("a\n"), "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({"a.b": F.lit(1), "row": F.lit("clash"), "ids": F.lit(2)})
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = defaultdict(list)
    for piece in corpus_pipeline.run(spark, scratch).collect():
        found[piece.doc_id].append(piece)
    texts = {i: text for i, text, _ in rows}
    assert sorted(found) == [1, 4, 9, 10]
    for doc_id, pieces in found.items():
        pieces.sort(key=lambda piece: piece.start)
        assert np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist() == reference_ids(texts[doc_id])


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
