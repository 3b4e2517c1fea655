"""Repeated passages against a comparison of all windows."""

from __future__ import annotations

import os
import random
import re

import pytest

from navflow.llm import substring_dedup
from navflow.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kept_words(docs: list[tuple], window: int) -> dict[int, list[str]]:
    words = {i: WORD.findall(t or "") for i, t in docs}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    kept = {}
    for i, w in words.items():
        gone = {x for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for x in range(k, k + window)}
        kept[i] = [x for k, x in enumerate(w) if k not in gone]
    return kept


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")
    if not os.path.exists(path):
        pytest.skip("no such tables")
    docs = spark.read.parquet(path)
    expected = kept_words([tuple(r) for r in docs.select("doc_id", "text").collect()], 50)
    got = remove_repeated_passages(docs).collect()
    assert len(got) == len(expected) and sum(r["n_removed"] for r in got) > 0
    for r in got:
        assert WORD.findall(r["text"] or "") == expected[r["doc_id"]]
        assert r["n_words"] - r["n_removed"] == len(expected[r["doc_id"]])


def test_made_up_repeats_in_small_portions(spark, monkeypatch):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a", "b", "A", "bb"]) + rng.choice([" ", "\n", " \t"]) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    texts += [None, "", "  ", texts[3], texts[3] + "tail", "x " * 500, "x " * 700, "naïve " * 9]
    docs = [((i * 37) % 97 * 10 ** (i % 2 * 16) - 50, t) for i, t in enumerate(texts)]
    monkeypatch.setattr(substring_dedup, "PORTION_WINDOWS", 50)
    frame = spark.createDataFrame([(*d, 1, "p") for d in docs], "doc_id long, text string, n_removed int, _CUT string").repartition(3)
    got = remove_repeated_passages(frame, window=6)
    assert got.columns == ["doc_id", "text", "_CUT", "n_words", "n_removed"]
    expected = kept_words(docs, 6)
    whole = dict(docs)
    rows = got.collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert WORD.findall(r["text"] or "") == expected[r["doc_id"]]
        assert r["n_removed"] or r["text"] == whole[r["doc_id"]]


def test_nothing_to_remove(spark):
    docs = spark.createDataFrame([(None, "x " * 99), (1, "x " * 99), (None, None)], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in remove_repeated_passages(docs).collect()) == [0, 0, 0]
    assert remove_repeated_passages(docs.limit(0)).collect() == []
