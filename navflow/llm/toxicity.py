"""Scoring texts for toxicity with a sparse linear model.

The features of a text are its words without punctuation, word pairs and pairs with one word between
them, hashed.  Logistic regression is fitted with FTRL-proximal: each coordinate
has its own learning rate, and the L1 penalty leaves few weights other than zero,
so the model that every task gets is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navflow.llm.common import stored
from navflow.llm.words import mixed, text_chunks, word_hashes
from navflow.runtime import ship_package

FEATURE_BITS = 22

# Labelled documents that the model is fitted on, about, at most.
TRAINING_DOCS = 16000

_U = np.uint64


def features(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of many documents' words, and the document that each is of."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found, of = [words], [doc]
    for gap in (1, 2):
        same = np.flatnonzero(doc[:-gap] == doc[gap:]) if len(doc) > gap else np.zeros(0, np.int64)
        found.append(mixed(words[same] * _U(3) + _U(gap)) + words[same + gap])
        of.append(doc[same])
    return (mixed(np.concatenate(found)) >> _U(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(of)


def ftrl(
    docs: list[np.ndarray], labels: np.ndarray, passes: int = 12, alpha: float = 10.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.1,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature numbers with a weight, their weights, and the bias.

    ``docs`` holds the distinct features of each document.  Features enter the
    model once three documents have them.  Documents are visited in an order that
    is shuffled before each pass, the same in every run.
    """
    names, where, count = np.unique(np.concatenate(docs), return_inverse=True, return_counts=True)
    known = np.flatnonzero(count >= 3)
    place = np.full(len(names), -1)
    place[known] = np.arange(1, len(known) + 1)  # 0 is the bias
    rows = [np.r_[0, p[p > 0]] for p in np.split(place[where], np.cumsum([len(d) for d in docs])[:-1])]
    z, n = np.zeros(len(known) + 1), np.zeros(len(known) + 1)

    def weights(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1 * (i > 0), 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2 * (i > 0))

    order = np.random.default_rng(1)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            i = rows[k]
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            z[i] += error - (np.sqrt(n[i] + error * error) - np.sqrt(n[i])) / alpha * w
            n[i] += error * error
    w = weights(np.arange(len(z)))
    used = np.flatnonzero(w[1:]) + 1
    return names[known[used - 1]], w[used], float(w[0])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, labels = [], []
    for batch in batches:
        labels.append(batch.column("label").to_numpy())
        for _, data, offsets in text_chunks(batch.column("text")):
            found, of = features(*word_hashes(data, offsets, punctuation=False))
            both = np.unique((of << FEATURE_BITS) | found)
            cuts = np.searchsorted(both >> FEATURE_BITS, np.arange(1, len(offsets) - 1))
            docs.extend(np.split((both & ((1 << FEATURE_BITS) - 1)).astype(np.int32), cuts))
    if docs and sum(map(len, docs)):
        names, weights, bias = ftrl(docs, np.concatenate(labels).astype(float))
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, names].astype(np.int64)), pa.array(np.r_[bias, weights])], ["feature", "weight"])


def fit_toxicity(labelled: DataFrame, most: int = TRAINING_DOCS) -> tuple[np.ndarray, float]:
    """All weights and the bias, learned from ``doc_id``, ``text`` and ``label`` (0 or 1).

    Of more than ``most`` documents a sample of about that size is taken by the
    hash of the id.  One task fits the model, so ``most`` bounds its memory.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("text is not null and label is not null")
    share = min(1.0, most / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    sample = stored(sample.select("doc_id", "text", F.col("label").cast("int").alias("label")), "toxicity-sample")
    model = sample.repartition(1).sortWithinPartitions("doc_id", "text").select("text", "label").mapInArrow(_fit, "feature long, weight double").toArrow()
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    names = model["feature"].to_numpy()
    values = model["weight"].to_numpy()
    weights[names[names >= 0]] = values[names >= 0]
    return weights, float(values[names < 0].sum())


def _scores(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, values, bias = model.value
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[names] = values
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column("text")):
                found, of = features(*word_hashes(data, offsets, punctuation=False))
                hit = np.flatnonzero(weights[found])
                both = np.unique((of[hit] << FEATURE_BITS) | found[hit])  # a feature counts once in a document
                total = np.bincount(both >> FEATURE_BITS, weights[both & ((1 << FEATURE_BITS) - 1)], len(offsets) - 1) + bias
                part = batch.slice(at, len(offsets) - 1).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], [*part.schema.names, "score"])

    return run


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every document; null and empty texts get the score of a text without features."""
    ship_package(docs.sparkSession)
    weights, bias = model
    names = np.flatnonzero(weights)
    small = docs.sparkSession.sparkContext.broadcast((names, weights[names], bias))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    return docs.select("doc_id", "text").mapInArrow(_scores(small), schema)


def toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, limit: float = 0.7) -> DataFrame:
    """Scores all of ``docs`` with a model learned from the labelled ones that aren't held out.

    ``labels`` has ``doc_id`` and ``toxic``.  Returns ``doc_id``, ``held_out``,
    ``score`` and ``predicted``, 1 from a score of ``limit`` up.
    """
    known = labels.select("doc_id", F.col("toxic").alias("label"))
    training = docs.where(~held_out).select("doc_id", "text").join(known, "doc_id")
    scored = score_toxicity(docs, fit_toxicity(training))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))
