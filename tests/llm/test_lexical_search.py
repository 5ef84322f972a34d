"""Ranked word search against scores computed for every pair of item and document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from skyweave.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def brute_force(docs, items, k):
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        words, found = set(TERM.findall((text or "").translate(LOWER))), []
        for i, c in counts:
            m = 50 + (50 * c.total() * n_docs) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in words if c[w])
            if score > 0:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def rows(df):
    return sorted(map(tuple, df.select("item_id", "rank", "doc_id", "score").collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_equals_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    assert rows(ls.rank_for_benchmark(spark, root)) == brute_force(docs, items, 50)


def test_bucket_search_loses_nothing():
    """With any floor, a bucket gives exactly the documents that reach it."""
    rng = np.random.default_rng(3)
    for _ in range(200):
        vectors = [np.sort(rng.choice(12, rng.integers(1, 8), replace=False)) for _ in range(rng.integers(1, 30))]
        impacts = [rng.integers(0, 50, len(v)) ** 2 for v in vectors]
        bucket = ls.Bucket(np.arange(len(vectors)), np.array([len(v) for v in vectors]), np.concatenate(vectors), np.concatenate(impacts))
        query = np.sort(rng.choice(14, rng.integers(1, 8), replace=False))
        floor = int(rng.choice([0, 1, 500, 2500, 6000]))
        want = {i: int(p[np.isin(v, query)].sum()) for i, (v, p) in enumerate(zip(vectors, impacts, strict=True))}
        ids, scores = bucket.search(query, floor)
        assert dict(zip(ids.tolist(), scores.tolist(), strict=True)) == {i: s for i, s in want.items() if s >= max(floor, 1)}
