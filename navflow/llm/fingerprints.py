"""Fingerprints of documents that scale with their length.

The fingerprint of a text is every hash of its five-word shingles that falls
below a fixed fraction of the hash range.  Longer texts keep more hashes, so the
share of one text that is contained in another can be read off two fingerprints
even when one text is a page and the other a book, and the fingerprint of several
texts together is the union of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navflow.llm.common import GAP, in_parts

SHINGLE_WORDS = 5

# One hash in so many is kept.
KEEP_ONE_IN = 4


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, not at each use inside lambdas."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column) -> Column:
    """The kept shingle hashes of ``text``, sorted, as ``array<long>``.

    A text of fewer than five words is one shingle.  Where no hash is low enough
    the lowest is kept, so that every text with a word has a fingerprint; null
    and texts without words have an empty one.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), GAP), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        # get() is null past the end, and xxhash64 passes over nulls: a short text is hashed whole.
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - SHINGLE_WORDS, F.lit(0)))
        return F.when(F.size(h) > 0, F.transform(
            starts, lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(h, i + k) for k in range(SHINGLE_WORDS)]), 1)
        )).otherwise(F.array().cast("array<long>"))

    def lowest(h: Column) -> Column:
        low = F.array_sort(F.array_distinct(F.filter(h, lambda x: x < (1 << 63) // KEEP_ONE_IN)))
        return _let(low, lambda x: F.when((F.size(x) > 0) | (F.size(h) == 0), x).otherwise(F.array(F.array_min(h))))

    return _let(_let(hashed, shingles), lowest)


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shorter text's shingles that the longer one has, 0 to 1.

    Two empty fingerprints are alike (1); an empty one is unlike any other (0).
    """
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def next_readers(docs: DataFrame) -> DataFrame:
    """For each document the one that it follows in descending order of ids.

    Returns ``doc_id``, ``reader_id`` (the next higher id; the lowest for the
    highest, so that all stand in a ring) and ``reader_chars``, its length.
    """
    ids = docs.where("doc_id is not null").select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"))
    parts = in_parts(ids, ["doc_id"], "documents-in-order")
    me = F.struct("doc_id", "n_chars")
    firsts = parts.groupBy("part").agg(F.min(me).alias("first"))
    by_part = Window.orderBy("part")  # one row for each part
    everything = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("part", F.coalesce(F.lead("first").over(by_part), F.first("first").over(everything)).alias("after"))
    reader = F.coalesce(F.lead(me).over(Window.partitionBy("part").orderBy("doc_id")), "after")
    return parts.join(F.broadcast(after), "part").select("doc_id", reader.alias("reader")).select(
        "doc_id", F.col("reader.doc_id").alias("reader_id"), F.col("reader.n_chars").alias("reader_chars")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: every document against an edited copy of itself.

    In the copy the last third of the characters gives way to the beginning of the
    next document in descending order of ids.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints as text, and how alike the document's is to
    the copy's (``near_edited``) and to the next document's (``near_next``).  Ids are
    unique; null texts count as empty; rows without an id are left out.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    beginnings = texts.join(next_readers(docs), "doc_id").select(
        F.col("reader_id").alias("doc_id"),
        F.expr("substring(text, 1, cast(floor(reader_chars / 3) as int))").alias("beginning"),
        fingerprint(F.col("text")).alias("next_hashes"),
    )
    n_chars = F.char_length("text")
    edited = F.concat(F.expr("substring(text, 1, char_length(text) - cast(floor(char_length(text) / 3) as int))"), "beginning")
    own = F.struct(
        n_chars.cast("long").alias("n_chars"), fingerprint(F.col("text")).alias("hashes"),
        _let(edited, lambda x: F.struct(F.sha2(x.cast("binary"), 256).alias("sha256"), fingerprint(x).alias("hashes"))).alias("edited"),
    )
    return texts.join(beginnings, "doc_id").select("doc_id", "next_hashes", F.explode(F.array(own)).alias("d")).select(
        "doc_id", "d.n_chars", F.col("d.edited.sha256").alias("edited_sha256"),
        as_text(F.col("d.hashes")).alias("fingerprint"), as_text(F.col("d.edited.hashes")).alias("edited_fingerprint"),
        containment(F.col("d.hashes"), F.col("d.edited.hashes")).alias("near_edited"),
        containment(F.col("d.hashes"), F.col("next_hashes")).alias("near_next"),
    )
