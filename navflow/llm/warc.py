"""Writing and reading WARC archives.

A reader that looks for the line that begins a record also finds it inside payloads.
Here every such line is a candidate, and its header says where the next record would
begin.  Only candidates on the chain of these successors from the start of the file
are records.

In compressed archives every record is a gzip member of its own, as WARC readers expect,
so that a record can be read from its offset alone.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navflow.llm.common import stored
from navflow.operators.joins import bounded_broadcast
from navflow.runtime import ship_package
from navflow.sources.reports import arrow_uri

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"

# Smaller payloads are written out even if an earlier record has the same.
LEAST_REVISIT_BYTES = 100

_END = re.compile(END.encode())
_LENGTH = re.compile(rb"(?i)(?:^|\r\n)content-length:[ \t]*(\d+)[ \t]*(?=\r\n|$)")


def _members(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Writes an archive with the records of one task, under a name that a repeated task takes again."""
        filesystem, root = FileSystem.from_uri(arrow_uri(path))
        filesystem.create_dir(root, recursive=True)
        name, unfinished, n = f"part-{TaskContext.get().partitionId():06d}.warc.gz", f"{root}/.{uuid.uuid4().hex}.tmp", 0
        with filesystem.open_output_stream(unfinished, compression=None) as out:
            for batch in batches:
                for record in batch.column("record"):
                    out.write(gzip.compress(record.as_buffer(), 6, mtime=0))
                n += len(batch)
        filesystem.move(unfinished, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [n]})

    return run


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to gzip-compressed files below ``path``.

    ``path`` is a new folder.  A table of the files and their numbers of records is written to ``_manifest`` in it.

    Of the pages with the same payload of at least 100 bytes, that with the smallest id
    is written as a response and the others as revisits, which refer to it and have no
    payload of their own; smaller payloads are all responses.  Null payloads are empty.
    ``date`` is the capture time that all records state.  Rows without an id are left out.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest, size = F.sha2(F.col("html").cast("binary"), 256), F.octet_length("html")
    large = stored(pages.where(size >= LEAST_REVISIT_BYTES).select("page_id", digest.alias("digest")), "page-digests")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(stored(firsts, "repeated-payloads"), "digest").where("page_id != refers_to").select("page_id", "refers_to")
    pages = pages.join(bounded_broadcast(stored(revisits, "revisits")), "page_id", "left")
    again = F.col("refers_to").isNotNull()

    def line(name: str, value) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        line("WARC-Refers-To", F.when(again, F.format_string("<urn:page:%d>", "refers_to"))),
        F.when(again, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))).otherwise(""),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")), line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)), line("WARC-Payload-Length", size.cast("string")),
        line("Content-Type", F.lit("text/html; charset=utf-8")), line("Content-Length", F.when(again, "0").otherwise(size.cast("string"))),
        F.lit("\r\n"), F.when(again, "").otherwise(F.col("html")), F.lit(END),
    )
    ship_package(pages.sparkSession)
    files = pages.select(record.cast("binary").alias("record")).mapInArrow(_members(path), "file string, records long")
    files.write.parquet(f"{path}/_manifest")


def _segments(keep: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Files from one candidate to the next, each with its size and that of the record its header describes.

        A task reads whole blocks of files in order, so ``at`` counts bytes from a block's first candidate.
        """
        source, at = None, 0
        for batch in batches:
            sources, values = list(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist())), batch.column("value")
            rows: list[tuple] = []
            for i, value in enumerate(values):
                value = value.as_buffer()
                if sources[i] != source:
                    source, at = sources[i], 0
                    if source[1] == 0:  # what stands before the first candidate of the file
                        continue
                end = _END.search(value)
                head = end.start() if end else value.size
                length = _LENGTH.search(value, 0, head)
                rows.append((i, at, len(MAGIC) + value.size, len(MAGIC) + head + 2 * len(END) + int(length[1]) if length else -1))
                at += len(MAGIC) + value.size
            index, begins, sizes, stated = (pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 4))
            columns = {"file": batch.column("file").take(index), "block": batch.column("block").take(index), "at": begins, "size": sizes, "stated": stated}
            if keep:
                columns["value"] = values.take(index)
            yield pa.RecordBatch.from_pydict(columns)

    return run


def reachable(successor: np.ndarray) -> np.ndarray:
    """Which of n candidates are on the chain from the first; ``successor`` n ends the chain.

    Each round doubles the length of all jumps, so it takes log n of them.
    """
    jump = np.append(successor, len(successor))
    on = np.zeros(len(jump), bool)
    on[0] = True
    while not (jump == len(successor)).all():
        on[jump[on]] = True
        jump = jump[jump]
    on[jump[on]] = True
    return on[:-1]


def _verify(table: pa.Table) -> pa.Table:
    """The candidates of a file that aren't exactly one record, with the number of the record that each is a part of."""
    table = table.sort_by([("block", "ascending"), ("at", "ascending")])
    size, stated = table["size"].to_numpy(), table["stated"].to_numpy()
    n = len(size)
    at = np.cumsum(size) - size  # blocks join without gaps
    after = np.where(stated < 0, -1, at + stated)
    where = np.searchsorted(at, after)
    hit = (where < n) & (at[np.minimum(where, n - 1)] == after)
    on = reachable(np.where(hit, where, n))
    record = np.maximum.accumulate(np.where(on, np.arange(n), 0))
    alone = on & (np.append(on[1:], True)) & (after >= 0)
    odd = pa.array(np.flatnonzero(~alone))
    return table.select(["file", "block", "at"]).take(odd).append_column("record", pa.array(record).take(odd))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, compressed (``.gz``) or plain.

    Plain archives may be of any size: Spark splits them, and several tasks read one.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``uri``, ``payload_digest``,
    ``payload_length`` (as the header states them, null where it doesn't) and ``payload``.
    """
    ship_package(spark)
    text = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value")
    )
    candidate, place = "file string, block long, at long, size long, stated long", ["file", "block", "at"]
    candidates = text.mapInArrow(_segments(False), candidate)
    odd = stored(candidates.groupBy("file").applyInArrow(_verify, "file string, block long, at long, record long"), "record-parts")
    segments = text.mapInArrow(_segments(True), f"{candidate}, value binary")
    marked = segments.join(bounded_broadcast(odd), place, "left")
    whole = marked.where("record is null").select("value")
    # Records with a candidate in their payload are put together again.
    parts = segments.join(bounded_broadcast(odd), place).groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("parts"))
    joined = parts.select(F.array_join(F.transform("parts", lambda p: p["value"].cast("string")), MAGIC).cast("binary").alias("value"))
    record = whole.union(joined).select(F.col("value").cast("string").alias("value")).withColumn("head", F.substring_index("value", END, 1))

    def header(name: str) -> Column:
        found = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
        return F.when(found != "", found)

    begin = F.octet_length("head") + len(END)
    payload = F.substring(F.col("value").cast("binary"), begin + 1, header("Content-Length").cast("int"))
    return record.select(
        header("WARC-Type").alias("record_type"), header("WARC-Record-ID").alias("record_id"), header("WARC-Refers-To").alias("refers_to"),
        header("WARC-Target-URI").alias("uri"), header("WARC-Payload-Digest").alias("payload_digest"),
        header("WARC-Payload-Length").cast("long").alias("payload_length"), payload.alias("payload"),
    )
