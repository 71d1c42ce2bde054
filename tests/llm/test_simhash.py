from __future__ import annotations

import re

import numpy as np
import xxhash

from staysight.llm.components import smallest_reachable
from staysight.llm.simhash import fingerprint, keep_first_of_near_duplicates, near_duplicates, near_links


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_components(nodes, near):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            low = min(root[b] for b in nodes if near(a, b))
            if low < root[a]:
                root[a], changed = low, True
    return root


def test_fingerprint_matches_definition():
    for text in ("", "  \n", "One", "Ünï A b\tC d e\x0bf", "a b c d", "x y " * 50 + "É z", "a b c d e f g h"):
        assert fingerprint(text) == plain_fingerprint(text)


def test_links_connect_all_close_pairs(spark):
    rng = np.random.default_rng(7)
    values = list(rng.integers(0, 1 << 64, 300, dtype=np.uint64))
    for _ in range(500):  # chains and dense groups of close values
        bits = rng.choice(64, rng.integers(1, 6), replace=False).astype(np.uint64)
        values.append(values[rng.integers(len(values))] ^ np.bitwise_or.reduce(np.uint64(1) << bits))
    dense = [values[0] ^ (np.uint64(1) << np.uint64(a)) ^ (np.uint64(1) << np.uint64(b)) for a in range(30) for b in range(a)]
    nodes = [int(v) for v in np.unique(np.array(values + dense, np.uint64).view(np.int64))]
    links = near_links(spark.createDataFrame([(n,) for n in nodes], "fingerprint long"))
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4
    assert all(near(r.a, r.b) for r in links.collect())
    found = {r.node: r.component for r in smallest_reachable(links).collect()}
    assert {n: found.get(n, n) for n in nodes} == plain_components(nodes, near)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in smallest_reachable(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_documents_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(2000))  # made up
    rows = [(4, text), (2, text.replace("w77 ", "other ")), (9, None), (3, ""), (None, text), (7, "quite different words here now"),
            (7, "quite different words here now"), (8, "long " * 40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("nothing", "x")
    prints = [plain_fingerprint(t or "") for _, t in rows]
    assert (prints[0] ^ prints[1]).bit_count() <= 4
    found = sorted([(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()], key=str)
    first = {0: 2, 1: 2, 2: 3, 3: 3, 4: 2, 5: 7, 6: 7, 7: 8}
    assert found == sorted([(i, f"{p:016x}", first[n]) for n, ((i, _), p) in enumerate(zip(rows, prints))], key=str)
    assert sorted([r.doc_id for r in keep_first_of_near_duplicates(docs).collect()], key=str) == [2, 3, 7, 7, 8, None]


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
