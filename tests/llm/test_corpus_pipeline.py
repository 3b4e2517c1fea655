"""The stages that turn documents into training sequences."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import drop_repeated_lines, keep_known_languages, keep_one_of_each_class, mix_by_source, pack_sequences
from navflow.llm.jobs import END_ID, vocabulary_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_without_stated_languages_stay(spark):
    rows = [(1, "some words", None, "a", 10), (2, "123 !", None, "a", 5), (3, None, None, "a", 0), (4, "", "en", "a", 0), (5, "слова", None, None, 5)]
    found = keep_known_languages(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert sorted(tuple(r) for r in found) == [rows[0], rows[4]]


def test_a_near_copy_leaves_no_fragment(spark):
    lines = [f"line {i} of the text" for i in range(40)]
    edited = [*lines[:20], "an edited line", *lines[21:]]
    longer = [*lines[:3], *[f"something new {i}" for i in range(5)]]
    docs = spark.createDataFrame([(i, "\n".join(t), "en", "a", 0) for i, t in enumerate([lines, edited, longer])], DOCUMENTS)
    found = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark, docs, "").collect()}
    assert found == {0: "\n".join(lines), 2: "\n".join(longer[3:])}


def test_one_document_of_each_class_stays(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join([*words[:100], "x", *words[101:]]), " ".join(words[::-1]), None, None]
    docs = spark.createDataFrame([(9 - i, t, "en", "a", 0) for i, t in enumerate(texts)], DOCUMENTS)
    assert sorted(r["doc_id"] for r in keep_one_of_each_class(spark, docs, "").collect()) == [5, 6, 7, 8]


def test_every_repeat_can_be_traced_and_read_back(spark, scratch_dir):
    # The second source is small and weighs more, so it is repeated.
    rows = [(-3 + i, f"text number {i} " * 60, "en", "a" if i < 30 else "b", 0) for i in range(33)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    mixed = mix_by_source(spark, docs, scratch_dir)
    assert mixed.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in mixed.collect()}
    assert mixed.count() == len(texts) > len({r["source"] for r in mixed.collect()})
    packed = pack_sequences(spark, mixed, scratch_dir).collect()
    keys = {(r["doc_id"], r["repeat"], r["piece"]) for r in packed}
    assert len(keys) == len(packed) and {d for d, _, _ in keys} <= {r[0] for r in rows} and {n for _, n, _ in keys} == {0, 1, 2}
    encode = Tokenizer.from_file(vocabulary_path()).encode
    read: dict[int, list[int]] = {}
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["repeat"], r["start"])):
        read.setdefault(r["doc_id"] + 33 * r["repeat"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert read == {i: [*encode(t, add_special_tokens=False).ids, END_ID] for i, t in texts.items()}


def test_all_stages_on_given_and_on_no_documents(spark, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = corpus_pipeline.run(spark, folder)
    assert found.count() == found.select("doc_id", "repeat", "piece").distinct().count() > 100
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).columns == found.columns
