from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staysight.llm.packing import assemble_sequences, pack_documents, piece_checksums


def reference_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_pieces_rebuild_every_document(spark):
    # Texts made up for the test.
    rows = [(1, "It's a test, isn't it?\n\n  Ünïcode 漢字 🎉"), (2, None), (3, ""), (None, "no id"), (4, "repeated"), (4, "repeated"),
            (8, "<|endoftext|>a <|endoftext|> b<|endoftext|>"), (9, "<|endoftext|>" + "word  " * 30_000 + "<|endoftext|>\n"),
            (5, "many words " * 3000), (6, "x" * 50_000), (7, " " * 150_000 + "end")] + [(i, f"doc {i} " * i) for i in range(10, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(3)).repartition(5)
    pieces = pack_documents(docs).cache()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in pieces.collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows:
        copies = 2 if doc_id == 4 else 1
        ids = reference_ids(text)
        found = sorted(by_doc[doc_id], key=lambda r: r.start)
        assert sum(r.length for r in found) == copies * len(ids) and all(r.doc_tokens == len(ids) for r in found)
        if copies == 1:
            assert np.frombuffer(b"".join(r.ids for r in found), "<u4").tolist() == ids
    last = max(by_sequence)
    assert sorted(by_sequence) == list(range(last + 1))
    for sequence, spans in by_sequence.items():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end == 1024 or sequence == last
    check = {(r.doc_id, r.start): r.ids_crc32 for r in piece_checksums(pieces).where("doc_id = 5").collect()}
    assert check == {(5, r.start): zlib.crc32(r.ids) for r in by_doc[5]}
    sequences = {r.sequence_id: r for r in assemble_sequences(pieces).collect()}
    assert len(sequences) == last + 1 and all(len(r.ids) == 1024 for s, r in sequences.items() if s < last)
    pieces.unpersist()


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
