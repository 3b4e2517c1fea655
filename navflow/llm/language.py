"""Identifying the language of texts by how well each language's model compresses them.

Each language has a tree of byte contexts up to three bytes long, with the counts
of the bytes that followed them.  As in prediction by partial matching, a byte that
a context has never seen costs an escape to the next shorter one.  The counts are
frozen after training, so the cost of a byte depends on the three before it alone
and comes from a table; the language with the shortest code for the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navflow.llm.words import text_chunks
from navflow.runtime import ship_package

ORDER = 3

# Labelled documents that the models are fitted on, about, at most.
TRAINING_DOCS = 4000

# Each language has so many of them, about, or all that it has, even if that makes more in all.
LEAST_DOCS = 20

# Contexts of two or three bytes enter the trees when the training texts have them so often.
LEAST_SEEN = 8

UNKNOWN = "und"


def _padded(data: np.ndarray, offsets: np.ndarray, blank: int) -> list[np.ndarray]:
    """The bytes one, two and three places before each byte; ``blank`` before a text begins."""
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = []
    for back in range(1, ORDER + 1):
        before = np.full(len(data), blank, data.dtype)
        before[back:] = data[:-back] if back < len(data) else before[back:]
        before[place < back] = blank
        out.append(before)
    return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each byte with its three predecessors, by language; 256 stands before a text."""
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for at, data, offsets in text_chunks(batch.column("text")):
            wide = data.astype(np.int64)
            one, two, three = _padded(wide, offsets, 256)
            gram = ((three * 512 + two) * 512 + one) * 512 + wide
            own = np.array(languages[at : at + len(offsets) - 1])
            per_byte = np.repeat(np.arange(len(own)), np.diff(offsets))
            for lang in np.unique(own):
                grams, count = np.unique(gram[(own == lang)[per_byte]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([str(lang)] * len(grams)), pa.array(grams), pa.array(count)], ["lang", "gram", "n"])


class Model:
    """Code lengths in bits of every byte after every context, for all languages.

    ``symbol`` numbers the bytes seen in training (all others share the last number),
    ``row`` has the longest known context for each three symbols, and
    ``bits[row, symbol]`` the cost for each language.
    """

    def __init__(self, languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.languages = languages
        parts = [(gram >> (9 * k)) & 511 for k in range(ORDER, -1, -1)]  # three back ... the byte itself
        seen = np.unique(parts[-1])
        self.symbol = np.full(257, len(seen), np.int64)
        self.symbol[seen] = np.arange(len(seen))
        self.size = size = len(seen) + 1
        share = np.ones((1, size, 1), np.float32)
        share[0, -1] = 256 - len(seen)  # bytes that the last symbol stands for
        three, two, one, byte = (self.symbol[p] for p in parts)
        shape = (size, len(languages))

        def table(rows: np.ndarray, count: int, shorter: np.ndarray) -> np.ndarray:
            """Probabilities [context, symbol, language], escaping to ``shorter`` of each context."""
            held = np.zeros((count, *shape), np.float32)
            known = rows >= 0
            np.add.at(held, (rows[known], byte[known], lang[known]), n[known])
            total, kinds = held.sum(axis=1, keepdims=True), (held > 0).sum(axis=1, keepdims=True)
            # An escape leaves only the bytes that the context has never seen.
            rest = ((held == 0) * shorter * share).sum(axis=1, keepdims=True)
            escape = np.where(rest > 0, kinds, 0)
            with np.errstate(invalid="ignore", divide="ignore"):
                mixed = np.where(held > 0, held, escape * shorter / rest) / (total + escape)
            return np.where(total > 0, mixed, shorter).astype(np.float32)

        zero = table(np.zeros(len(n), np.int64), 1, np.float32(1 / 256))
        first = table(one, size, zero)
        tables, self.row = [first], np.tile(np.arange(size), size * size)
        for context, span in ((two * size + one, size), ((three * size + two) * size + one, 1)):
            often = np.bincount(context, n)
            chosen = np.flatnonzero(often >= LEAST_SEEN)
            number = np.full(len(often), -1)
            number[chosen] = np.arange(len(chosen))
            below = self.row[chosen]  # the longest shorter context so far, as row numbers repeat with their last symbols
            done = np.concatenate(tables)
            new = table(number[context], len(chosen), done[below])
            where = chosen + np.arange(span)[:, None] * size * size if span > 1 else chosen
            self.row[where] = np.arange(len(chosen)) + len(done)
            tables.append(new)
        self.row = self.row.astype(np.int32)
        self.bits = -np.log2(np.maximum(np.concatenate(tables), 1e-30)).reshape(-1, len(languages))

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each text takes in each language."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            symbols = self.symbol[data]
            one, two, three = _padded(symbols, offsets, self.size - 1)
            bits = self.bits[self.row[(three * self.size + two) * self.size + one].astype(np.int64) * self.size + symbols]
            out[full] = np.add.reduceat(bits, offsets[:-1][full], axis=0, dtype=np.float64)
        return out


def sample_shares(counts: dict[str, int], most: int) -> dict[str, float]:
    """The share of each language's documents to take, for about ``most`` in all."""
    shares, left = {}, float(most)
    for k, (lang, n) in enumerate(sorted(counts.items(), key=lambda x: x[1])):
        take = min(n, max(LEAST_DOCS, left / (len(counts) - k)))
        shares[lang] = take / n
        left -= take
    return shares


def fit_languages(labelled: DataFrame, most: int = TRAINING_DOCS) -> Model | None:
    """The models of all values of ``lang``, learned from ``doc_id``, ``text`` and ``lang``.

    Of more than ``most`` documents a sample of about that size is taken by the hash
    of the id.  All languages have equal shares of it, and those with fewer documents
    give all and leave the rest to the others, so that no rare language is missed.
    None when there is nothing to learn from.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("text != '' and lang is not null")
    shares = sample_shares({r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}, most)
    table = labelled.sparkSession.createDataFrame(list(shares.items()), "lang string, _share double")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    sample = labelled.join(F.broadcast(table), "lang").where(place < F.col("_share"))
    grams = sample.select("text", "lang").mapInArrow(_count_grams, "lang string, gram long, n long")
    counts = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not len(counts):
        return None
    languages, lang = np.unique(counts["lang"].to_pylist(), return_inverse=True)
    return Model(languages.tolist(), lang, counts["gram"].to_numpy(), counts["n"].to_numpy())


def _identify(model, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        names = np.array(known.languages)
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column("text")):
                bits = known.code_lengths(data, offsets)
                best = bits.argmin(axis=1)
                score = 1 / np.exp2(np.clip(bits.min(axis=1, keepdims=True) - bits, -1000, 0)).sum(axis=1)
                part = batch.slice(at, len(best))
                part = part if keep_text else part.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names[best].tolist(), pa.string()), pa.array(score)], [*part.schema.names, "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, model: Model | None, keep_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, and without ``text`` unless ``keep_text``.

    ``score`` is the probability of the language when all are as likely beforehand.
    Null texts, texts without a letter, and all texts when there is no model are
    ``und`` with score 0.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    docs = docs.drop("lang_pred", "score", "_letters")
    if model is None:
        return (docs if keep_text else docs.drop("text")).withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    ship_package(docs.sparkSession)
    from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

    fields = [f for f in docs.schema.fields if keep_text or f.name != "text"]
    schema = StructType([*fields, StructField("_letters", BooleanType()), StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    found = docs.withColumn("_letters", letters).mapInArrow(_identify(docs.sparkSession.sparkContext.broadcast(model), keep_text), schema)
    return found.withColumns({
        "lang_pred": F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(F.col("_letters"), F.col("score")).otherwise(0.0),
    }).drop("_letters")


def languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """The language of all of ``docs`` by models learned from those with ``lang`` that aren't held out.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    model = fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
