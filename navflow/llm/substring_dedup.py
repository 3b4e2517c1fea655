"""Removing passages that earlier documents hold word for word.

Every run of ``window`` consecutive words gets a Rabin-Karp hash: a polynomial in the
words' hashes, so that prefix sums give the hashes of all windows at once.  The hashes
are counted in ranges, each small enough for one task: the first document of each hash keeps the window, and
all later ones lose it.  Repeated windows that overlap or touch merge into intervals.

Windows that several documents of one portion of the input share are settled before the shuffle,
which then carries only those of the portion's first document.  So a passage that a
large part of the corpus repeats makes no large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navflow.llm.common import GAP, WORD, free_name
from navflow.llm.words import mixed, text_chunks, word_hashes
from navflow.runtime import ship_package

WINDOW = 50

# Windows that one task counts at a time, about.
RANGE_WINDOWS = 2_000_000

# Windows that are hashed together before they are sent on.
PORTION_WINDOWS = 1_000_000

_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)  # odd, so each has an inverse modulo 2**64


def window_hashes(words: np.ndarray, window: int, base: int) -> np.ndarray:
    """The Rabin-Karp hashes modulo 2**64 of all runs of ``window`` values."""
    if len(words) < window:
        return np.zeros(0, np.uint64)

    def powers(b: int) -> np.ndarray:
        return np.cumprod(np.r_[np.uint64(1), np.full(len(words) - 1, b, np.uint64)])

    total = np.r_[np.uint64(0), np.cumsum(words * powers(base))]
    count = len(words) - window + 1
    return mixed((total[window:] - total[:-window]) * powers(pow(base, -1, 2**64))[:count])


def _portions(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(hash, second hash, document, first word) of all windows, in portions."""
    held, size = [], 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for at, data, offsets in text_chunks(batch.column(1)):
            words, first = word_hashes(data, offsets, fold_case=False)
            lengths = np.maximum(np.diff(first) - window + 1, 0)
            if not lengths.sum():
                continue
            # Windows start at all words that have enough others of their document behind them.
            starts = np.cumsum(lengths) - lengths
            place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
            index = np.repeat(first[:-1], lengths) + place
            one, two = (window_hashes(words, window, base)[index] for base in _BASES)
            held.append((one, two, np.repeat(ids[at : at + len(lengths)], lengths), place.astype(np.int32)))
            size += len(place)
            if size >= PORTION_WINDOWS:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _after_first(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each hash also belongs to a smaller document."""
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]])
    first = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(np.r_[starts, len(order)]))
    later = np.zeros(len(order), bool)
    later[order] = docs[order] > first
    return later


_ENTRIES = pa.schema([("range", pa.int32()), ("n", pa.int32()), ("hashes", pa.binary()), ("least", pa.int64()), ("docs", pa.binary()), ("places", pa.binary())])
_REPEATED = pa.schema([("doc_id", pa.int64()), ("places", pa.list_(pa.int32()))])


def _narrow(values: np.ndarray) -> bytes:
    """Integers from 0 on in the fewest bytes each that hold them all."""
    return values.astype(np.min_scalar_type(int(values.max()))).tobytes()


def _wide(data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers of ``_narrow``."""
    return np.frombuffer(data, f"u{len(data) // n}").astype(np.int64)


def _deal(batches: Iterator[pa.RecordBatch], window: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """The windows of documents dealt to ranges; those known to be repeated come without hashes."""
    for one, two, docs, places in _portions(batches, window):
        later = _after_first(one, docs)
        number = (two % np.uint64(ranges)).astype(np.int32)
        rows = []
        for known in (False, True):
            chosen = np.flatnonzero(later == known)
            chosen = chosen[np.argsort(number[chosen], kind="stable")]
            cuts = np.flatnonzero(np.diff(number[chosen])) + 1
            for part in np.split(chosen, cuts) if len(chosen) else []:
                least = int(docs[part].min())
                above = docs[part].astype(np.uint64) - np.uint64(least % 2**64)  # ids may lie further apart than 2**63
                rows.append((int(number[part[0]]), len(part), None if known else one[part].tobytes(), least, _narrow(above), _narrow(places[part])))
        for at in range(0, len(rows), 256):
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows[at : at + 256]), _ENTRIES)], schema=_ENTRIES)


def _repeated(entries: pa.Table) -> pa.Table:
    """The windows of one range that also start in an earlier document, by document."""
    hashes, settled = [], []
    for n, h, least, d, p in zip(*(entries.column(c).to_pylist() for c in ("n", "hashes", "least", "docs", "places"))):
        into = settled if h is None else hashes
        into.append((_wide(d, n) + least, _wide(p, n).astype(np.int32), *([] if h is None else [np.frombuffer(h, np.uint64)])))
    if hashes:
        d, p, h = map(np.concatenate, zip(*hashes))
        later = _after_first(h, d)
        settled.append((d[later], p[later]))
    docs, places = map(np.concatenate, zip(*settled))
    order = np.argsort(docs, kind="stable")
    docs, places = docs[order], places[order]
    starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.zeros(0, int)
    lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(docs)], pa.int32()), pa.array(places, pa.int32()))
    return pa.Table.from_arrays([pa.array(docs[starts], pa.int64()), lists], schema=_REPEATED)


def _intervals(places: Column, window: int) -> Column:
    """Sorted starts of windows merged into intervals of words, ``begin`` to before ``end``."""
    begins = F.filter(places, lambda x, i: (i == 0) | (x > F.get(places, i - 1) + window))
    lasts = F.filter(places, lambda x, i: F.coalesce(F.get(places, i + 1) > x + window, F.lit(True)))
    return F.zip_with(begins, lasts, lambda b, e: F.struct(b.alias("begin"), (e + window).alias("end")))


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The maximal intervals of words that windows repeated from smaller ``doc_id`` s cover.

    Returns ``doc_id`` and ``passages``, an ordered array of (``begin``, ``end``), for documents that have any.
    """
    ship_package(docs.sparkSession)
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # A word and the gap after it take some six bytes.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(32, size // 6 // RANGE_WINDOWS)
    entries = texts.mapInArrow(lambda batches: _deal(batches, window, ranges), "range int, n int, hashes binary, least long, docs binary, places binary")
    found = entries.groupBy("range").applyInArrow(_repeated, "doc_id long, places array<int>")
    places = found.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"))
    return places.select("doc_id", _intervals(F.col("places"), window).alias("passages"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, any more columns) without the passages of ``window`` words or more
    that a document with a smaller ``doc_id`` holds word for word.

    What is repeated is judged on the input, not on what is left of it.  Words go with the white space before them;
    documents without such a passage, null texts and rows without an id stay as they are.  Adds ``n_words``,
    counted before, and ``n_removed``.  Rows that share an id count as one document: passages found in any are cut from all.
    """
    cut_id, cut = free_name(docs, "_cut_id"), free_name(docs, "_cut")
    cuts = repeated_passages(docs, window).select(F.col("doc_id").alias(cut_id), F.col("passages").alias(cut))
    words = F.regexp_extract_all("text", F.lit(f"(?:{GAP})?{WORD}"), F.lit(0))

    def kept(word: Column) -> Column:
        # The words between one passage and the next, from the start to the end of the text.
        after = F.concat(F.array(F.lit(0)), F.transform(cut, lambda p: p["end"]))
        until = F.concat(F.transform(cut, lambda p: p["begin"]), F.array(F.size(word)))
        return F.array_join(F.flatten(F.zip_with(after, until, lambda a, b: F.slice(word, a + 1, F.greatest(b - a, F.lit(0))))), "")

    text = F.when(F.col(cut_id).isNull(), F.col("text")).otherwise(F.transform(F.array(words), kept)[0])
    removed = F.aggregate(cut, F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["begin"])
    more = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return docs.select(*more).join(cuts, F.col("doc_id") == F.col(cut_id), "left").select(
        *[text.alias("text") if c == "text" else F.col(c) for c in more],
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"), F.coalesce(removed, F.lit(0)).alias("n_removed"),
    )
