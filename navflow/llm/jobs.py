"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and reads whole tables, ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navflow.config import run_dir
from navflow.llm.common import GAP, in_parts, with_total_before
from navflow.llm.clustering import cluster_vectors
from navflow.llm.fingerprints import fingerprint_edits
from navflow.llm.jaccard_join import near_duplicate_classes
from navflow.llm.language import languages
from navflow.llm.line_dedup import remove_repeated_lines
from navflow.llm.mixing import mix_sources
from navflow.llm.packing import pack_documents
from navflow.llm.search import best_documents
from navflow.llm.substring_dedup import remove_repeated_passages
from navflow.llm.token_files import read_token_files, write_token_files
from navflow.llm.toxicity import toxicity
from navflow.llm.vector_links import link_vectors
from navflow.llm.warc import read_archives, write_archives

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int, held_out: int) -> Column:
    """True for the documents of one of ``folds`` groups by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that occurred before."""
    return remove_repeated_lines(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings of equal label with a cosine of 0.93 or more."""
    return link_vectors(_table(spark, data_dir, "embeddings"), cosine=0.93)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each."""
    return fingerprint_edits(_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labelled ones."""
    return toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), held_out=_fold(3, 1))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and returns what these hold: size, place and checksum of each."""
    path = run_dir(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), vocabulary_path(), path, END_ID)
    read = read_token_files(spark, path).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    order = ["doc_id"]
    return with_total_before(in_parts(read, order, "token-counts"), order, "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as WARC archives and returns what these hold of each."""
    path = run_dir(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), path)
    read = read_archives(spark, path)
    response = F.col("record_type") == "response"
    number = r"<urn:page:(-?\d+)>"
    return read.select(
        F.regexp_extract("record_id", number, 1).cast("long").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", F.expr(rf"try_cast(regexp_extract(refers_to, r'{number}', 1) as long)").alias("refers_to"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), vocabulary_path(), END_ID, SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"), words_per_shingle=3, percent=90)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix by source weights takes."""
    return mix_sources(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from three quarters of those that state it."""
    return languages(_table(spark, data_dir, "documents"), held_out=_fold(4, 2))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passages of 50 words and more, repeated from earlier documents, take of all documents."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), GAP, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters after five rounds."""
    found = cluster_vectors(_table(spark, data_dir, "embeddings"), clusters=40, rounds=5, seed=2)
    return found.select(*found.columns[:-1], F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
