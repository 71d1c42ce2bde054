from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staysight.llm.class_lm import document_scores, exchange, score_texts, train_class_model


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


# Texts made up for the test.
ROWS = [(1, "the cat sat on the mat"), (2, "The dog sat on the rug"), (3, None), (4, ""), (None, "a cat"), (5, "the cat sat"),
        (5, "the cat sat"), (6, "Élan élan\x0bend")]


@pytest.mark.parametrize("shared_words", [3, 1000])
def test_base_score_matches_brute_force(spark, shared_words):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("n", F.lit(1))
    model = train_class_model(docs, clustered_words=3, classes=2, shared_words=shared_words)
    counts = Counter(t for _, text in ROWS for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    new = [(7, "the unseen cat"), (8, None)] + ROWS
    found = score_texts(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    expected = [(i, len(t := tokens(text)), sum(counts[x] > 0 for x in t),
                 sum(math.log10((counts[x] + .1) / (total + .1 * (distinct + 1))) for x in t)) for i, text in new]
    key = lambda r: (str(r[0]), r[3])
    for r, e in zip(sorted(((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in found), key=key), sorted(expected, key=key)):
        assert r[:3] == e[:3] and math.isclose(r[3], e[3], rel_tol=1e-9)
    assert (model.tokens, model.distinct) == (total, distinct)


def test_probabilities_of_next_words_sum_to_one(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    model = train_class_model(docs, clustered_words=3, classes=2, shared_words=4)
    words = sorted({t for _, text in ROWS for t in tokens(text) if t} | {"neverseen"})
    scores = {r.doc_id: r.score for r in score_texts(
        spark.createDataFrame([(i, w) for i, w in enumerate(words)] + [(-1, "")], "doc_id long, text string"), model).collect()}
    # One word and the end, divided by the end after that word, leaves the first word's probability.
    where = [model.word_class[model.frequent[w.encode()]] if w.encode() in model.frequent else len(model.log_share) - 1 for w in words]
    end = len(model.log_share) - 2
    total = sum(10 ** (scores[i] - model.log_transition[c, end]) for i, c in enumerate(where)) + 10 ** scores[-1]
    assert math.isclose(total, 1, rel_tol=1e-6)


@pytest.mark.parametrize("shared_words", [4, 1000])
def test_score_matches_plain_python(spark, shared_words):
    # Texts made up for the test.
    rng = np.random.default_rng(9)
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(words[min(int(rng.exponential(6)), 39)] for _ in range(int(rng.integers(0, 12))))) for i in range(120)]
    model = train_class_model(spark.createDataFrame(rows, "doc_id long, text string"), clustered_words=6, classes=3, shared_words=shared_words)
    of = {bytes(r["word"]).decode() or None: r["class"] for r in model.counts.collect()}
    counts, pairs, size = Counter(t for _, text in rows for t in tokens(text)), Counter(), len(model.log_share)
    other, end = size - 1, size - 2
    path = lambda text: [end, *(of.get(t, other) for t in tokens(text))]
    for _, text in rows:
        pairs.update(zip(path(text), path(text)[1:]))
    in_class = Counter()
    for word, n in counts.items():
        in_class[of[word]] += n
    alone = sum(c == other for c in of.values()) + 1  # one more for words never seen

    def probability(word, before):
        kind = of.get(word, other)
        step = (pairs[before, kind] + 0.1) / (sum(pairs[before, c] for c in range(size)) + 0.1 * size)
        return step * ((counts[word] + 0.1) / (in_class[other] + 0.1 * alone) if kind == other else counts[word] / in_class[kind])

    new = rows + [(-1, "w1 unseen w39 w38 w2"), (-2, None), (-3, "unseen other w30")]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    for i, text in new:
        assert math.isclose(found[i], sum(math.log10(probability(*pair)) for pair in zip(tokens(text), path(text))), rel_tol=1e-9)


def test_exchange_finds_planted_classes():
    rng = np.random.default_rng(1)
    kind = np.arange(40) % 2
    pairs = rng.poisson(np.where(kind[:, None] != kind, 30, 1))
    pairs = np.pad(pairs, (0, 2), constant_values=1)
    of = exchange(pairs, 2)
    assert len(set(zip(kind, of[:40]))) == 2 and list(of[40:]) == [2, 3]


def test_words_outside_the_head_join_its_classes(spark):
    # Texts made up for the test: a name is followed by a verb and a verb by a name, also the less frequent ones.
    names, verbs = [[f"{kind}{i}" for i in range(12)] for kind in ("name", "verb")]
    rng = np.random.default_rng(3)
    pick = lambda words: words[min(int(rng.exponential(3)), 11)]
    rows = [(i, " ".join(pick(k) for _ in range(6) for k in (names, verbs))) for i in range(400)] + [(-1, "once")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = Counter(t for _, text in rows for t in tokens(text))
    scores = []
    for shared_words in (5, 1000):
        model = train_class_model(docs, clustered_words=4, classes=2, shared_words=shared_words)
        of = {bytes(r["word"]).decode(): (r["n"], r["class"]) for r in model.counts.collect()}
        assert {w: n for w, (n, _) in of.items()} == {w or "": n for w, n in counts.items()}
        assert all(of[w][1] == of[k[0]][1] for k in (names, verbs) for w in k if counts[w] >= 5)
        assert of["name0"][1] != of["verb0"][1] and of["once"][1] == 3
        new = spark.createDataFrame(rows + [(-2, "name9 verb9 unseen verb8 name8"), (-3, "unseen")], docs.schema)
        scores.append({r.doc_id: r.score for r in score_texts(new, model).collect()})
    # What is sent to every task changes no score.
    assert all(math.isclose(scores[0][i], scores[1][i], rel_tol=1e-9) for i in scores[1])


def test_classes_help_on_held_out_documents(spark):
    found = document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).where("held_out")
    base, score, rows = found.agg(F.sum("base_score"), F.sum("score"), F.count("*")).first()
    assert rows > 50 and score > base


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = train_class_model(none)
    assert score_texts(none, model).count() == 0
    assert score_texts(spark.createDataFrame([(1, "a b")], none.schema), model).first().n_known == 0
