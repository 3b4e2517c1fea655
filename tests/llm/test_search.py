"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from navflow.llm import search
from navflow.llm.search import Postings, Queries, Ranking, best_documents, search_portion

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranked(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    counted = {i: c for i, t in docs if (c := terms(t))}
    n_docs, n_terms = len(counted), sum(sum(c.values()) for c in counted.values())
    holding = Counter(t for c in counted.values() for t in c)
    found = set()
    for item, text in set(items):
        scores = []
        for i, c in counted.items():
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t, times in terms(text).items() if t in c
            )
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)}
    return found


def test_given_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, items = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "benchmark"))
    expected = ranked([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert {tuple(r) for r in best_documents(docs, items).collect()} == expected


def test_odd_texts_ties_and_repeats(spark, monkeypatch):
    # Made-up texts: many equal ones, so that scores tie across the tenth place.
    texts = [None, "", "?!", "Straße naïve_x", "alpha BETA", "alpha beta gamma " * 3000] + ["alpha beta"] * 30 + [f"alpha w{i}" for i in range(30)]
    docs = [(100 - i, t) for i, t in enumerate(texts)]
    items = [(1, "Alpha alpha beta"), (1, "Alpha alpha beta"), (2, None), (3, "..."), (4, "unknown"), (5, "STRASSE straße x"), (6, "w1 w2 w29 gamma")]
    monkeypatch.setattr(search, "QUERY_BLOCK", 2)
    got = best_documents(spark.createDataFrame([(*d, "h") for d in docs], "doc_id long, text string, terms string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in got.collect()} == ranked(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs, items).collect() == []
    assert best_documents(items.withColumnRenamed("item_id", "doc_id"), docs.withColumnRenamed("doc_id", "item_id")).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_bounds_skip_documents_but_lose_none(seed):
    rng = np.random.default_rng(seed)
    n_docs, n_terms = 3000, 40
    held = [(t, d) for t in range(n_terms) for d in rng.choice(n_docs, rng.integers(1, 40 if t < 20 else 1500), replace=False)]
    term, doc = map(np.array, zip(*held))
    impact = np.where(term < 20, rng.integers(500, 1000, len(term)), rng.integers(1, 20, len(term)))
    asked = [{int(t): random.Random(seed).randint(1, 3) for t in rng.choice(n_terms, 8, replace=False)} for _ in range(12)]
    ranking = Ranking(len(asked), 10)
    scored = search_portion(Postings(term, doc, impact, n_terms, n_docs), Queries(asked), np.arange(n_docs) * 2, ranking)
    assert scored < n_docs * len(asked) / 2
    for q, weights in enumerate(asked):
        scores = np.zeros(n_docs, np.int64)
        for t, times in weights.items():
            scores[doc[term == t]] += times * impact[term == t]
        best = [(2 * d, scores[d]) for d in np.lexsort((np.arange(n_docs), -scores))[:10] if scores[d]]
        assert list(ranking.rows[ranking.rows["query"] == q][["doc", "score"]].itertuples(index=False, name=None)) == best
