"""Ranked lexical search with range maxima over posting lists.

The documents of a portion of the corpus are numbered, and each query term has a list of
those that hold it, with its impact on each one's score.  A sparse table over the lists answers what the
largest impact within any interval of documents is.  The sum of these answers over a query's
terms bounds every score in the interval.  The search takes the intervals with the highest bounds
first, scores the document with the largest impact, and goes on with the intervals on both sides of it.
Intervals bounded below the best scores found so far are never looked into.

Documents that hold the same of the commonest terms, such as those of one language, are numbered side by side, which
keeps bounds low.  Portions are searched independently and their best documents merged.  All steps work on many
intervals of all queries at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navflow.llm.common import stored
from navflow.llm.words import text_chunks, word_hashes
from navflow.runtime import ship_package

BEST = 10

# Queries that are held in memory and searched together.
QUERY_BLOCK = 2_000

# Postings that one table covers at most, unless a single document has more.
PORTION_POSTINGS = 500_000

# Documents are numbered by which of so many of the commonest terms they hold.
ORDER_TERMS = 24

# Intervals of so few documents are scored document by document.
LEAF = 64

# Intervals of each query that one step looks into.
STEP = 32


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``starts``, one range after the other."""
    first = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) - np.repeat(first - starts, lengths)


class Postings:
    """The posting lists of some documents, one after the other, with range maxima."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((docs, terms))
        self.n_docs = n_docs
        self.docs, self.impacts = docs[order], impacts[order]
        # One sorted number for each posting finds the place of any document in any list.
        self.codes = terms[order].astype(np.int64) * (n_docs + 1) + self.docs
        longest = int(np.bincount(terms, minlength=n_terms).max(initial=1))
        # Level k has the place of the largest of the 2**k impacts from each place on.
        self.levels = [np.arange(len(order), dtype=np.int32)]
        for k in range(longest.bit_length() - 1):
            left, half = self.levels[-1], 1 << k
            right = left[np.minimum(np.arange(len(left)) + half, len(left) - 1)]
            self.levels.append(np.where(self.impacts[right] > self.impacts[left], right, left))

    def places(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Where the postings of ``docs`` and later documents begin in the lists of ``terms``."""
        return np.searchsorted(self.codes, terms * (self.n_docs + 1) + docs)

    def largest(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of the largest impact from ``begin`` to before ``end``, which are never equal."""
        found = np.empty(len(begin), np.int32)
        level = np.frexp((end - begin).astype(float))[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            left, right = self.levels[k][begin[at]], self.levels[k][end[at] - (1 << int(k))]
            found[at] = np.where(self.impacts[right] > self.impacts[left], right, left)
        return found


def similar_first(terms: np.ndarray, docs: np.ndarray, n_docs: int, common: np.ndarray) -> np.ndarray:
    """An order of the documents in which those with the same ``common`` terms are neighbours."""
    held = np.zeros(n_docs, np.int64)
    for i, term in enumerate(common):
        held[docs[terms == term]] |= 1 << (len(common) - 1 - i)
    return np.argsort(held, kind="stable")


class Queries:
    """Queries as runs of term numbers with how often each term occurs."""

    def __init__(self, terms: list[dict[int, int]]):
        self.lengths = np.array([len(t) for t in terms], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.terms = np.array([t for q in terms for t in q], np.int64)
        self.times = np.array([n for q in terms for n in q.values()], np.int64)

    def spread(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index into ``queries``, index into ``terms``) for each term of each of them."""
        lengths = self.lengths[queries]
        return np.repeat(np.arange(len(queries)), lengths), _ranges(self.starts[queries], lengths)


class Ranking:
    """The best documents found so far of each query; equal scores rank by document."""

    def __init__(self, queries: int, best: int):
        self.best = best
        self.rows = pd.DataFrame({"query": np.zeros(0, np.int64), "score": np.zeros(0, np.int64), "doc": np.zeros(0, np.int64)})
        self.least = np.ones(queries, np.int64)  # scores below can't rank any more

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        good = score >= self.least[query]
        if not good.any():
            return
        rows = pd.concat([self.rows, pd.DataFrame({"query": query[good], "score": score[good], "doc": doc[good]})], ignore_index=True)
        order = np.lexsort((rows["doc"], -rows["score"], rows["query"]))
        rows = rows.iloc[order].reset_index(drop=True)
        rank = rows.groupby("query").cumcount()
        self.rows = rows[rank < self.best]
        last = rows[rank == self.best - 1]
        self.least[last["query"]] = last["score"]


def search_portion(postings: Postings, queries: Queries, ids: np.ndarray, ranking: Ranking) -> int:
    """Adds the documents of one portion to ``ranking`` and returns how many of their scores were computed."""
    query = np.flatnonzero(queries.lengths)
    begin, end = np.zeros(len(query), np.int64), np.full(len(query), postings.n_docs)
    bound = np.full(len(query), np.iinfo(np.int64).max)
    scored = 0
    while len(query):
        # The intervals with the highest bounds of each query.
        open_ = bound >= ranking.least[query]
        query, begin, end, bound = query[open_], begin[open_], end[open_], bound[open_]
        order = np.lexsort((-bound, query))
        query, begin, end, bound = query[order], begin[order], end[order], bound[order]
        starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.zeros(0, int)
        rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.r_[starts, len(query)]))
        now = rank < STEP
        q, a, b = query[now], begin[now], end[now]
        query, begin, end, bound = query[~now], begin[~now], end[~now], bound[~now]

        # Short intervals end here; the others are split at the document with the largest impact.
        owner, term = queries.spread(q)
        low, high = (postings.places(queries.terms[term], x[owner]) for x in (a, b))
        held = high > low
        owner, term, low, high = owner[held], term[held], low[held], high[held]
        long = (b - a > LEAF)[owner]
        top = postings.largest(low[long], high[long])
        weight = postings.impacts[top] * queries.times[term[long]]
        order = np.lexsort((weight, owner[long]))
        whose = owner[long][order]
        last = np.flatnonzero(np.r_[whose[1:] != whose[:-1], True]) if len(whose) else np.zeros(0, int)
        split, at = whose[last], postings.docs[top[order[last]]].astype(np.int64)

        short = np.flatnonzero(b - a <= LEAF)
        s_query, s_begin, s_end = np.r_[q[short], q[split]], np.r_[a[short], at], np.r_[b[short], at + 1]
        scored += _score(postings, queries, ids, ranking, s_query, s_begin, s_end)

        n_query, n_begin, n_end = np.r_[q[split], q[split]], np.r_[a[split], at + 1], np.r_[at, b[split]]
        some = n_end > n_begin
        n_query, n_begin, n_end = n_query[some], n_begin[some], n_end[some]
        query, begin, end = np.r_[query, n_query], np.r_[begin, n_begin], np.r_[end, n_end]
        bound = np.r_[bound, _bounds(postings, queries, n_query, n_begin, n_end)]
    return scored


def _bounds(postings: Postings, queries: Queries, query: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The sums of the largest impacts of each query's terms in its interval."""
    owner, term = queries.spread(query)
    low, high = (postings.places(queries.terms[term], x[owner]) for x in (begin, end))
    held = high > low
    top = postings.largest(low[held], high[held])
    total = np.zeros(len(query), np.int64)
    np.add.at(total, owner[held], postings.impacts[top] * queries.times[term[held]])
    return total


def _score(postings: Postings, queries: Queries, ids: np.ndarray, ranking: Ranking, query: np.ndarray, begin: np.ndarray, end: np.ndarray) -> int:
    """Scores all documents of some short intervals."""
    owner, term = queries.spread(query)
    low, high = (postings.places(queries.terms[term], x[owner]) for x in (begin, end))
    length = high - low
    at = _ranges(low, length)
    width = LEAF + 1
    cell = np.repeat(owner, length) * width + postings.docs[at] - np.repeat(begin[owner], length)
    total = np.zeros(len(query) * width, np.int64)
    np.add.at(total, cell, postings.impacts[at] * np.repeat(queries.times[term], length))
    found = np.flatnonzero(total)
    ranking.add(query[found // width], total[found], ids[begin[found // width] + found % width])
    return int((end - begin).sum())


def _terms(text: str | None) -> np.ndarray:
    chunks = list(text_chunks(pa.array([text], pa.string())))
    return np.concatenate([word_hashes(data, offsets, punctuation=False)[0] for _, data, offsets in chunks])


def _count_terms(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each document with terms: their number, and which of the ``known`` ones it holds how often."""
    for batch in batches:
        for at, data, offsets in text_chunks(batch.column("text")):
            hashes, first = word_hashes(data, offsets, punctuation=False)
            n = np.diff(first)
            doc = np.repeat(np.arange(len(n)), n)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[place] == hashes
            code, tf = np.unique(doc[hit] * len(known) + place[hit], return_counts=True)
            ends = np.searchsorted(code, np.arange(len(n) + 1) * len(known))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (code % len(known), tf)]
            ids = batch.column("doc_id").slice(at, len(n))
            rows = pa.RecordBatch.from_arrays([ids, pa.array(n), *lists], ["doc_id", "n", "terms", "tfs"])
            yield rows.filter(pa.array(n > 0))


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower case.  Rare terms weigh more, and repeats
    in long documents less; scores are whole numbers.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, equal scores
    by ``doc_id``.  Documents that share no term with an item aren't among its best, so an item may have fewer, or
    none if it has no text.  Repeated items count once, and rows of ``docs`` without an id not at all.
    """
    spark = docs.sparkSession
    ship_package(spark)
    asked = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    asked = stored(asked.withColumn("block", F.floor(F.row_number().over(Window.orderBy("item_id", "text")) / QUERY_BLOCK).cast("int")), "queries")
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [_search(texts, asked.where(F.col("block") == r["block"]).collect(), best) for r in asked.select("block").distinct().collect()]
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in found:
        result = result.unionByName(part)
    return result


def _search(texts: DataFrame, asked: list, best: int) -> DataFrame:
    """The best documents for one block of queries."""
    spark = texts.sparkSession
    hashes = [_terms(r["text"]) for r in asked]
    known = np.unique(np.concatenate(hashes))
    if not len(known):
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    queries = Queries([dict(zip(*(x.tolist() for x in np.unique(np.searchsorted(known, h), return_counts=True)))) for h in hashes])
    counted = stored(texts.mapInArrow(lambda b: _count_terms(b, known), "doc_id long, n long, terms array<int>, tfs array<int>"), "postings")
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    # One row for each term of the block's queries.
    holding = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(known))], np.int64)
    common = np.array(sorted(holding, key=holding.get, reverse=True)[:ORDER_TERMS])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(len(queries.lengths), best)
        held: list[pa.RecordBatch] = []

        def flush() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            if not len(table):
                return
            ids, n = (table.column(c).to_numpy() for c in ("doc_id", "n"))
            lists = [table.column(c).combine_chunks() for c in ("terms", "tfs")]
            terms, tf = (x.flatten().to_numpy().astype(np.int64) for x in lists)
            doc = np.repeat(np.arange(len(ids)), np.diff(lists[0].offsets.to_numpy()))
            m = 25 + 75 * n * n_docs // n_terms
            impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
            if len(terms):
                order = similar_first(terms, doc, len(ids), common)
                number = np.empty(len(ids), np.int64)
                number[order] = np.arange(len(ids))
                search_portion(Postings(terms, number[doc], impacts, len(known), len(ids)), queries, ids[order], ranking)

        size = 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= PORTION_POSTINGS:
                flush()
                size = 0
        if held:
            flush()
        rows = ranking.rows
        yield pa.RecordBatch.from_arrays([pa.array(rows[c].to_numpy(), pa.int64()) for c in ("query", "doc", "score")], ["query", "doc_id", "score"])

    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(asked)], "query long, item_id long")
    ranked = counted.mapInArrow(search, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= best).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
