"""Token ids in compact binary files with random access.

A file is a row of segments, each followed by a newline byte.  A segment holds whole
documents in ascending order of their ids:

====================  ==========================================================
``TOKIDS01``          8 bytes
header                5 unsigned 64-bit numbers: bytes of the segment, documents,
                      token ids, bits of a token id, token ids in a block
document ids          a signed 64-bit number for each
beginnings            for each document the place of its first token id, then the
                      number of token ids
block offsets         for each block the byte that it begins at, counted from the
                      first block, then the end
blocks                token ids in as many bits each as the largest one of the
                      vocabulary takes, lowest bit first, padded to whole bytes
====================  ==========================================================

All numbers are little-endian.  Any token id's block and bits follow from its place,
so numpy unpacks a block, or one document, without reading what lies before it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navflow.llm.tokens import encoder, share_vocabulary, vocabulary_size
from navflow.runtime import ship_package

MAGIC = b"TOKIDS01"
HEADER = struct.Struct("<5Q")
BLOCK_IDS = 1 << 16

# A segment is closed once it has so many token ids, and a file once it has so many segments.
SEGMENT_IDS = 1 << 21
FILE_SEGMENTS = 16

# Texts that are tokenized together.
_TEXTS = 256


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits, dtype=np.uint32)).astype(np.uint8) & 1, bitorder="little").tobytes()


def unpack(data: np.ndarray, bits: int, begin: int, end: int) -> np.ndarray:
    """The ids from place ``begin`` to before ``end`` of a block, as unsigned 32-bit numbers."""
    at = np.arange(begin, end, dtype=np.int64) * bits
    first, total = at >> 3, np.zeros(end - begin, np.uint64)
    for k in range((bits + 14) // 8):
        total |= data[np.minimum(first + k, len(data) - 1)].astype(np.uint64) << np.uint64(8 * k)
    return ((total >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


def write_segment(doc_ids: np.ndarray, begin: np.ndarray, ids: np.ndarray, bits: int) -> bytes:
    blocks = [pack(ids[a : a + BLOCK_IDS], bits) for a in range(0, len(ids), BLOCK_IDS)]
    offsets = np.cumsum([0, *map(len, blocks)])
    body = doc_ids.astype("<i8").tobytes() + begin.astype("<u8").tobytes() + offsets.astype("<u8").tobytes() + b"".join(blocks)
    size = len(MAGIC) + HEADER.size + len(body)
    return MAGIC + HEADER.pack(size, len(doc_ids), len(ids), bits, BLOCK_IDS) + body


class Segment:
    """A segment that begins at byte ``at`` of ``data`` (any buffer, such as a memory-mapped file)."""

    def __init__(self, data, at: int = 0):
        if bytes(data[at : at + len(MAGIC)]) != MAGIC:
            raise ValueError(f"no segment begins at byte {at}")
        self.size, docs, self.n_ids, self.bits, self.block_ids = HEADER.unpack_from(data, at + len(MAGIC))
        at += len(MAGIC) + HEADER.size
        self.doc_ids = np.frombuffer(data, "<i8", docs, at)
        self.begin = np.frombuffer(data, "<u8", docs + 1, at := at + 8 * docs).astype(np.int64)
        blocks = -(-self.n_ids // self.block_ids)
        self.offsets = np.frombuffer(data, "<u8", blocks + 1, at := at + 8 * (docs + 1)).astype(np.int64)
        self.blocks = np.frombuffer(data, np.uint8, int(self.offsets[-1]), at + 8 * (blocks + 1))

    def ids(self, begin: int, end: int) -> np.ndarray:
        """Token ids from place ``begin`` to before ``end``."""
        parts = []
        while begin < end:
            block = begin // self.block_ids
            stop = min(end, (block + 1) * self.block_ids)
            first = block * self.block_ids
            parts.append(unpack(self.blocks[self.offsets[block] : self.offsets[block + 1]], self.bits, begin - first, stop - first))
            begin = stop
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def document(self, k: int) -> np.ndarray:
        """All token ids of the segment's document number ``k``."""
        return self.ids(self.begin[k], self.begin[k + 1])


def _segments(vocabulary, end_id: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: list[np.ndarray] = []
        held: list[np.ndarray] = []
        sizes: list[np.ndarray] = []

        def closed() -> pa.RecordBatch:
            begin = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            segment = write_segment(np.concatenate(docs), begin, np.concatenate(held), bits)
            docs.clear(), held.clear(), sizes.clear()
            return pa.RecordBatch.from_arrays([pa.array([segment], pa.binary())], ["segment"])

        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                part = batch.slice(at, _TEXTS)
                ids, begin = encoder(vocabulary).encode_documents(part.column("text").to_pylist(), end_id)
                docs.append(part.column("doc_id").to_numpy())
                held.append(ids)
                sizes.append(np.diff(begin))
                if sum(map(len, held)) >= SEGMENT_IDS:
                    yield closed()
        if docs:
            yield closed()

    return run


def write_token_files(docs: DataFrame, vocabulary_path: str, path: str, end_id: int) -> None:
    """Writes the token ids of ``doc_id`` and ``text`` to binary files below ``path``.

    ``end_id`` follows every document.  Ids ascend within each file and from file to
    file.  Null texts count as empty; rows without an id are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bits = max(1, (max(vocabulary_size(vocabulary_path) - 1, end_id)).bit_length())
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    segments = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        _segments(share_vocabulary(spark, vocabulary_path), end_id, bits), "segment binary"
    )
    # Spark's text writer writes strings as the bytes they are, and commits each task's files once, on any storage.
    segments.select(F.col("segment").cast("string")).write.option("maxRecordsPerFile", FILE_SEGMENTS).text(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            data, at = content.as_buffer(), 0
            while at < len(data):
                segment = Segment(memoryview(data), at)
                at += segment.size + 1
                for low in range(0, len(segment.doc_ids), 1024):
                    ks = range(low, min(low + 1024, len(segment.doc_ids)))
                    ids = segment.ids(segment.begin[ks[0]], segment.begin[ks[-1] + 1]).astype("<u4")
                    cuts = segment.begin[ks[0] : ks[-1] + 2] - segment.begin[ks[0]]
                    values = pa.Array.from_buffers(pa.large_binary(), len(ks), [None, pa.py_buffer(cuts * 4), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays([pa.array(segment.doc_ids[ks[0] : ks[-1] + 1]), values.cast(pa.binary())], ["doc_id", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document below ``path``; ``ids`` are little-endian unsigned 32-bit numbers."""
    ship_package(spark)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_documents, "doc_id long, ids binary")
