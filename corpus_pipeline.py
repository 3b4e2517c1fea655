"""Turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what it makes of ``docs``, which
is written as Parquet and read again for the next stage.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navflow.config import run_dir
from navflow.llm.jaccard_join import near_duplicate_classes
from navflow.llm.jobs import END_ID, SEQUENCE_TOKENS, vocabulary_path
from navflow.llm.language import UNKNOWN, fit_languages, identify_languages
from navflow.llm.line_dedup import remove_repeated_lines
from navflow.llm.mixing import mixed_documents
from navflow.llm.packing import pack_documents
from navflow.operators.joins import bounded_broadcast

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# A document that lost more than this share of its lines was hardly anything but repeats.
MOST_REPEATED = 0.8


def _documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their language, which replaces the stated one; null texts and those without a letter go.

    Where no document states a language there is none to learn, and ``lang`` stays null.
    """
    model = fit_languages(docs)
    if model is None:
        return _documents(docs.where(F.col("text").rlike(r"\p{L}")))
    found = identify_languages(docs.select(*COLUMNS), model, keep_text=True)
    return _documents(found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that occurred before; those that were mostly such passages go.

    So of a near copy with a few edited lines these lines don't stay as a document of their own.
    """
    cleaned = remove_repeated_lines(docs)
    return _documents(cleaned.where((F.col("removed_lines") == 0) | (F.col("removed_lines") <= MOST_REPEATED * F.col("n_lines"))))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, that with the smallest id."""
    classes = near_duplicate_classes(docs, words_per_shingle=5, percent=80)
    return _documents(docs.join(bounded_broadcast(classes.where("doc_id != component_id").select("doc_id").distinct()), "doc_id", "left_anti"))


def _ids(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """The smallest id of the documents, and how far their ids span."""
    least, largest = spark.read.parquet(f"{data_dir}/documents.parquet").agg(F.min("doc_id"), F.max("doc_id")).first()
    return (0, 1) if least is None else (least, largest - least + 1)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as a mix by source weights takes them.

    The first row of a document keeps its id.  Repeats get ids beyond those of all documents, one span
    of ids further each, so that every row has its own.
    """
    _, span = _ids(spark, data_dir)
    mixed = mixed_documents(docs, repeat="repeat")
    return _documents(mixed.withColumn("doc_id", F.col("doc_id") + F.col("repeat") * F.lit(span)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents' tokens in training sequences.

    Each row is a piece of a document with its ``ids``; the pieces of a ``sequence_id`` by ``offset`` are the
    sequence.  ``doc_id`` is that of the original document and ``repeat`` tells which of its rows in the mix it is.
    """
    least, span = _ids(spark, data_dir)
    packed = pack_documents(docs, vocabulary_path(), END_ID, SEQUENCE_TOKENS, with_ids=True)
    repeat = F.floor((F.col("doc_id") - F.lit(least)) / F.lit(span)).cast("long")
    return packed.withColumn("repeat", repeat).withColumn("doc_id", F.col("doc_id") - F.col("repeat") * F.lit(span))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_class),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
