"""Packing documents into training sequences of fixed length.

How well pieces fill sequences depends on their lengths alone.  So the plan is made
for the counts of each length, a table no longer than a sequence, and then
distributed: the n-th piece of a length gets the n-th place planned for that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navflow.llm.common import stored
from navflow.llm.tokens import encoder, share_vocabulary
from navflow.runtime import ship_package


class Plan:
    """Places for all pieces, as runs of equal places in consecutive sequences.

    A run ``(length, count, sequence, offset)`` puts one piece of ``length`` at
    ``offset`` of each of ``count`` sequences from number ``sequence`` on.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {length: n for length, n in counts.items() if n}
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int]] = []
        self._fix_dominant_sets()
        self._fit_the_rest()

    def _fix(self, lengths: list[int], n: int) -> None:
        """Fills ``n`` new sequences with one piece of each of ``lengths``."""
        offset = 0
        for length in lengths:
            self.runs.append((length, n, self.sequences, offset))
            offset += length
            self.left[length] -= n
            if not self.left[length]:
                del self.left[length]
        self.sequences += n

    def _fix_dominant_sets(self) -> None:
        """Fixes pieces whose best company is certain (Martello and Toth's reduction).

        A piece and the largest one that fits beside it can share a sequence in some
        best packing if they fill it, or if no two of the pieces left fit beside the
        first: whatever stood there could change places with the second.
        """
        fixed = True
        while fixed:
            fixed = False
            for length in sorted(self.left, reverse=True):
                while company := self._certain_company(length):
                    fixed = True
                    # Fewer pieces left never make another choice better, so all copies go at once.
                    n = min(self.left[x] // company.count(x) for x in company)
                    self._fix(company, n)

    def _certain_company(self, length: int) -> list[int]:
        """A set with a piece of ``length`` that some best packing has; empty if none is certain."""
        if length not in self.left:
            return []
        gap = self.capacity - length
        others = sorted(x for x in self.left if x <= gap and (x != length or self.left[x] > 1))
        if not others:
            return [length]
        least, best = others[0], others[-1]
        twice = self.left[least] - (least == length) > 1
        second = least if twice else others[1] if len(others) > 1 else self.capacity
        return [length, best] if best == gap or least + second > gap else []

    def _fit_the_rest(self) -> None:
        """Places the other pieces, longest first, each where it leaves the smallest gap."""
        gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), sorted
        for length in sorted(self.left, reverse=True):
            n = self.left.pop(length)
            while n:
                at = bisect_left(gaps, (length,))
                if at == len(gaps):
                    each = self.capacity // length
                    insort(gaps, (self.capacity, self.sequences, -(-n // each)))
                    self.sequences += -(-n // each)
                    continue
                gap, first, sequences = gaps.pop(at)
                each = min(gap // length, n)
                used = min(sequences, n // each)
                for k in range(each):
                    self.runs.append((length, used, first, self.capacity - gap + k * length))
                n -= used * each
                if gap > each * length:
                    insort(gaps, (gap - each * length, first, used))
                if sequences > used:
                    insort(gaps, (gap, first + used, sequences - used))

    def places(self) -> np.ndarray:
        """Rows (length, number of its first piece, sequence, offset), sorted."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 4)
        total = np.cumsum(runs[:, 1]) - runs[:, 1]
        first = np.searchsorted(runs[:, 0], runs[:, 0])
        return np.stack([runs[:, 0], total - total[first], runs[:, 2], runs[:, 3]], axis=1) if len(runs) else runs


def _pieces(vocabulary, end_id: int, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids, begin = encoder(vocabulary).encode_documents(part.column("text").to_pylist(), end_id)
                ids = memoryview(ids.astype("<u4").tobytes())
                size = np.diff(begin)
                count = -(-size // capacity)
                doc = np.repeat(np.arange(len(part)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                # The first piece takes what whole sequences leave over.
                stop = size[doc] - (count[doc] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                own = [ids[4 * a : 4 * b] for a, b in zip((begin[doc] + start).tolist(), (begin[doc] + stop).tolist())]
                checks = [zlib.crc32(x) for x in own]
                columns = [part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(stop - start), pa.array(checks, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(map(bytes, own), pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _placed(places: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            number = batch.column("_number").to_numpy()
            row = places[np.searchsorted(key, batch.column("length").to_numpy() << 48 | number, "right") - 1]
            part = batch.drop_columns(["_number"])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])], [*part.schema.names, "sequence_id", "offset"]
            )

    return run


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` (long) from 1 to ``capacity``.

    ``pieces`` is read more than once, so pass a stored table.  Sequences are numbered
    from 0 and filled from offset 0 without gaps between their pieces.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = Plan(counts, capacity).places()
    # Pieces of one length are numbered in many groups at once, each from where those before it end.
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(256)))
    sizes = salted.groupBy("length", "_salt").count()  # 256 rows for each length at most
    earlier = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_salt", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    numbered = salted.withColumn("_rank", F.row_number().over(within)).join(F.broadcast(sizes), ["length", "_salt"])
    numbered = numbered.select(*pieces.columns, (F.col("_base") + F.col("_rank") - 1).alias("_number"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return numbered.mapInArrow(_placed(places), f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Packs the token ids of ``doc_id`` and ``text`` into as few sequences as it can.

    ``end_id`` follows every document.  Documents longer than ``capacity`` are cut into
    pieces of that length, the first of which may be shorter.  Returns for each piece
    ``doc_id``, ``piece``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``, and ``with_ids`` also ``ids``, the piece's token ids as little-endian
    32-bit integers.  Null texts count as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    pieces = docs.mapInArrow(_pieces(share_vocabulary(spark, vocabulary_path), end_id, capacity, with_ids), schema)
    return pack_pieces(stored(pieces, "pieces"), capacity)
