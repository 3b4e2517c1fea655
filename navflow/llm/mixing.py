"""Mixing sources into one training corpus by target weights.

The texts of each source, one after the other, are cut into blocks of a fixed number
of words, which is lower for small sources.  A multinomial draw for each source says how many of its blocks every shard of
the mix takes.  The blocks that a source gives are numbered on through all shards, and a pseudorandom permutation of
its block numbers, another one in each pass over the source, says which block each number stands
for.  So a source repeats no block before it has given all, and any part of the mix can be
made, or made again, by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navflow.llm.common import WORD, in_parts, stored, with_total_before
from navflow.llm.words import mixed
from navflow.runtime import ship_package

BLOCK_WORDS = 256

# Blocks of a shard, about.
SHARD_BLOCKS = 1 << 14

# A source has so many blocks at least, or one for each word, as whole blocks are taken.
LEAST_BLOCKS = 16

# No source is repeated more often than this.
MOST_PASSES = 3


def target_sizes(sources: DataFrame, most: float = MOST_PASSES) -> DataFrame:
    """Adds ``target``, the words to take of each source: all sources together as many as they have.

    ``sources`` has ``size`` and ``weight`` of each.  They share the total by weight; none gets more than ``most`` times its size, and
    what it can't take is shared by weight among the others until all fit.
    """
    # Sources reach their limit in the order of limit by weight.  The share of a unit of weight grows with each that is
    # left out at its limit, and is highest when just those are out that can't take their share.
    limit = F.col("size") * F.lit(float(most))
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy(limit / F.col("weight"), "size").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("size").over(every) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    shared = sources.withColumn("_unit", rest / weights)
    return shared.withColumn("target", F.least(limit, F.max("_unit").over(every) * F.col("weight"))).drop("_unit")


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The place of each ``index`` in a pseudorandom permutation of the numbers below ``size``, one for each ``key``.

    A Feistel network permutes the numbers of an even count of bits; what falls outside goes through again.
    """
    half = ((np.frexp(np.maximum(size - 1, 1).astype(float))[1] + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    found, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = found[todo] >> half[todo], found[todo] & mask[todo]
        for step in range(4):
            left, right = right, left ^ (mixed(mixed(right + key[todo].astype(np.uint64)) + np.uint64(step)) & mask[todo])
        found[todo] = left << half[todo] | right
        todo = todo[found[todo] >= size[todo].astype(np.uint64)]
    return found.astype(np.int64)


@dataclass
class Mix:
    """A mix as tables.

    ``documents``: ``doc_id``, ``source``, ``source_no``, ``size`` and, within its source,
    the words ``before`` each document.  ``sources``: ``source``, ``source_no``,
    ``source_size``, ``target``.  ``slots``: each block of the mix in its ``shard``, as
    ``source_no`` and ``block``.  ``parts``: the words from ``begin`` to before ``end`` of a
    document that are in a block, with the ``times`` that the mix has the block.
    """

    documents: DataFrame
    sources: DataFrame
    slots: DataFrame
    parts: DataFrame


def plan_mix(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> Mix:
    """Plans a mix of ``docs`` (``doc_id``, ``text``, ``source``) that is as long as they are.

    Sources in the order of their code points, null last, weigh 1, 2, 3 and again 1, 2, 3.
    Null and empty texts have no words and are never taken.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    order = ["source", "doc_id"]
    parts = in_parts(docs.select("doc_id", "source", size.alias("size")), order, "sized-documents")
    placed = stored(with_total_before(parts, order, "size", "before").drop("part"), "placed-documents")

    # One row for each source, so one task can order them all.
    sources = placed.groupBy("source").agg(F.sum("size").alias("size"), F.min("before").alias("first"))
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1)
    sources = target_sizes(sources.withColumn("weight", F.col("source_no") % 3 + 1))
    sources = sources.withColumn("block_words", F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("size") / LEAST_BLOCKS))))
    sources = sources.withColumn("blocks", F.ceil(F.col("size") / F.col("block_words")))
    wanted = F.greatest(F.lit(1), F.round(F.col("blocks") * F.col("target") / F.col("size")).cast("long"))
    sources = stored(sources.withColumn("slots", F.when(F.col("size") > 0, F.least(F.col("blocks") * MOST_PASSES, wanted)).otherwise(0)), "sources")
    placed = placed.join(sources.drop("size"), placed["source"].eqNullSafe(sources["source"])).select(
        "doc_id", placed["source"], "source_no", "size", (F.col("before") - F.col("first")).alias("before"), "block_words"
    )

    shards = 1 + (sources.agg(F.sum("slots")).first()[0] or 0) // shard_blocks

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, slots, blocks in zip(*(batch.column(c).to_pylist() for c in ("source_no", "slots", "blocks"))):
                counts = np.random.default_rng([seed, number]).multinomial(slots, np.full(shards, 1 / shards))
                some = np.flatnonzero(counts)
                columns = [np.full(len(some), number), np.full(len(some), blocks), some, (np.cumsum(counts) - counts)[some], counts[some]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["source_no", "blocks", "shard", "first_number", "count"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, blocks, shard, number = (batch.column(c).to_numpy() for c in ("source_no", "blocks", "shard", "number"))
            if len(number):
                key = mixed(source.astype(np.uint64) * np.uint64(MOST_PASSES + 1) + (number // blocks).astype(np.uint64) + mixed(np.full(len(number), seed, np.uint64)))
                columns = [shard, source, number, permuted(number % blocks, blocks, key)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["shard", "source_no", "number", "block"])

    counts = sources.where("slots > 0").select("source_no", "slots", "blocks").mapInArrow(draw, "source_no long, blocks long, shard long, first_number long, count long")
    numbers = counts.repartition("source_no", "shard").select(
        "source_no", "blocks", "shard", F.explode(F.sequence(F.col("first_number"), F.col("first_number") + F.col("count") - 1)).alias("number")
    )
    drawn = stored(numbers.mapInArrow(choose, "shard long, source_no long, number long, block long"), "mix-slots")

    end, length = F.col("before") + F.col("size"), F.col("block_words")
    pieces = placed.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("before") / length), F.floor((end - 1) / length)))
    ).select(
        "doc_id", "source_no", "block", F.greatest(F.lit(0), F.col("block") * length - F.col("before")).alias("begin"),
        (F.least(end, (F.col("block") + 1) * length) - F.col("before")).alias("end"),
    )
    times = drawn.groupBy("source_no", "block").agg(F.count("*").alias("times"), F.array_sort(F.collect_list("shard")).alias("shards"))
    about = sources.select("source", "source_no", F.col("size").alias("source_size"), "target")
    return Mix(placed.drop("block_words"), about, drawn, pieces.join(times, ["source_no", "block"]))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """What a mix takes of each document of ``docs``.

    Returns ``doc_id``, ``size`` in words, ``source_size`` and ``target`` of its source,
    ``taken``, the words in the mix with all repeats, and the ``shards`` of the mix that have some of them.  Ids are unique.
    """
    mix = plan_mix(docs, seed=seed)
    taken = mix.parts.groupBy("doc_id").agg(
        F.sum((F.col("end") - F.col("begin")) * F.col("times")).alias("taken"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("shards")))).alias("shards")
    )
    return mix.documents.join(mix.sources.drop("source"), "source_no").join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), F.coalesce("shards", F.array().cast("array<long>")).alias("shards")
    )


def mixed_documents(docs: DataFrame, repeat: str | None = None) -> DataFrame:
    """``docs`` as a mix has them: a row for each time that it takes some of a document.

    The text of a row is what that pass takes of the document, whole where it takes all.
    Other columns stay as they are.  Null and empty texts don't occur in a mix.  With ``repeat`` given, a column of
    that name numbers the rows of each document from 0.
    """
    mix = plan_mix(docs)
    passes = mix.parts.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("times").cast("int") - 1))).groupBy("doc_id", "pass").agg(
        F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans"), F.sum(F.col("end") - F.col("begin")).alias("words")
    ).join(mix.documents.select("doc_id", "size"), "doc_id")
    # Both sides as one column each, so that no names can clash.
    taken = passes.select(F.col("doc_id").alias("id"), F.struct("pass", "spans", F.expr("words = size").alias("whole")).alias("taken"))
    whole = docs.select(F.col("doc_id").alias("own_id"), F.struct(*docs.columns).alias("doc"))
    both = whole.join(taken, F.col("own_id") == F.col("id"))
    # Words with the white space before them.
    words = F.regexp_extract_all("doc.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    some = F.transform(F.array(words), lambda w: F.array_join(
        F.flatten(F.transform("taken.spans", lambda s: F.slice(w, s["begin"].cast("int") + 1, (s["end"] - s["begin"]).cast("int")))), ""
    ))[0]
    text = F.when(F.col("taken.whole"), F.col("doc.text")).otherwise(some)
    number = [F.col("taken.pass").alias(repeat)] if repeat else []
    return both.select(*[text.alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns], *number)
