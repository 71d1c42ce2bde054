from __future__ import annotations

import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staysight.llm.prefix_bpe import PieceEncoder, PrefixTable, decode_texts, encode_texts, load_encoder
from staysight.llm.tokenizer import default_rank_file, load_encoding

RULES = load_encoder(default_rank_file()).rules


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80) | st.text("abehilnorst .,\n'", max_size=200))
def test_ids_equal_the_library_encoder(text):
    ids = np.frombuffer(next(PieceEncoder(RULES).encode([text])), "<u4")
    assert ids.tolist() == load_encoding(default_rank_file()).encode_ordinary(text)


@settings(max_examples=100, deadline=None)
@given(st.text("theingonsr", min_size=1, max_size=300), st.integers(0, 300), st.integers(0, 20), st.text("theingonsr", max_size=9))
def test_edits_equal_a_new_table(text, start, length, new):
    data, start = text.encode(), min(start, len(text))
    end = min(len(data), start + length)
    table = PrefixTable(RULES, data)
    table.replace(start, end, new.encode())
    table.append(b"ing")
    fresh = PrefixTable(RULES, data[:start] + new.encode() + data[end:] + b"ing")
    assert (table.data, table.last, table.ids()) == (fresh.data, fresh.last, fresh.ids())


def test_documents_round_trip(spark):
    rows = [(1, "It's 2 tests\n\n  and Ünïcode 漢字 🎉"), (2, None), (3, ""), (None, "no id"), (4, "twice"), (4, "twice"),
            (5, "x" * 20_000), (6, "<|endoftext|>")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(0))
    encoded = encode_texts(docs)
    library = load_encoding(default_rank_file())
    assert [(r.doc_id, r.decoded.decode()) for r in decode_texts(encoded).collect()] == [(i, text or "") for i, text in rows]
    for r, (doc_id, text) in zip(encoded.collect(), rows):
        assert r.doc_id == doc_id and np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text or "")
    digests = {r.doc_id: r for r in encode_texts(docs, digest=True).collect()}
    ids = library.encode_ordinary(rows[0][1])
    assert digests[1].n_tokens == len(ids) and digests[2].n_tokens == 0
    assert digests[1].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert digests[1].decoded_sha256 == hashlib.sha256(rows[0][1].encode()).hexdigest()
    assert encode_texts(docs.limit(0)).count() == 0


def test_whole_table_matches_the_library(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    found = {r.doc_id: r.ids for r in encode_texts(docs).collect()}
    library = load_encoding(default_rank_file())
    assert found == {r.doc_id: np.array(library.encode_ordinary(r.text), "<u4").tobytes() for r in docs.collect()}
