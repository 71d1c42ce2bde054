from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staysight.llm.line_quality import document_quality, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, max_documents=6):
    """{doc_id: measures and verdict} of rows (doc_id, text, host)."""
    normal = lambda line: re.sub("[0-9]", "0", re.sub("[A-Z]", lambda c: c[0].lower(), " ".join(WORD.findall(line))))
    having = defaultdict(set)
    for _, text, host in docs:
        for line in (text or "").split("\n"):
            having[host or "", normal(line)].add(text)
    found = {}
    for doc_id, text, host in docs:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        places, repeated = defaultdict(list), set()
        for i in range(len(words) - 4):
            places[tuple(words[i:i + 5])].append(i)
        for starts in places.values():
            if len(starts) > 1:
                repeated.update(i + k for i in starts for k in range(5))
        left = sum(len(WORD.findall(x)) for x in lines if len(having[host or "", normal(x)]) <= max_documents)
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        found[doc_id] = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                         len(lines) - len(set(lines)), len(repeated), failed,
                         not failed and left >= 10 and 100 * left >= 30 * len(words), left)
    return found


def as_dict(found):
    return {r.doc_id: tuple(r)[1:] for r in found.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_agrees_with_brute_force(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text", "source").collect()]
    assert len({d[0] for d in docs}) == len(docs)
    assert as_dict(document_quality(spark, path)) == brute_force(docs)


@pytest.mark.parametrize("shared_lines", [0, 100])
def test_removes_what_a_host_repeats(spark, shared_lines):
    # Texts made up for the test.
    own = lambda i: " ".join(f"w{i}x{'abcdefghijkl'[k]}" for k in range(12))
    menu = "Home News Sport Weather Shop Page {} of 9 Contact About Imprint Jobs Press Help Terms Privacy Cookies " + "more " * 3
    docs = [(i, f"{menu.format(i)}\n{own(chr(97 + i))}", "a.example") for i in range(8)]
    docs += [(20 + i, menu.format(i), "a.example") for i in range(3)] + [(30, menu.format(1), "b.example")]
    docs += [(40 + i, own("copy"), None) for i in range(20)] + [(70, None, None), (71, "", "x"), (72, "ä b \x0b" * 5000, "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumns(
        {"line": F.lit(1), "row": F.lit(2), "a.b": F.lit(3)}).repartition(4)
    found = as_dict(judge_quality(table, shared_lines=shared_lines))
    assert found == brute_force(docs)
    assert not any(found[20 + i][6] for i in range(3)) and found[30][6]
    assert all(found[i][6] for i in range(8)) and all(found[40 + i][6] for i in range(20))
    assert judge_quality(table.union(table)).count() == 2 * len(docs) and judge_quality(table.limit(0)).count() == 0
