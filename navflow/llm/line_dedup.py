"""Removing passages of lines that already occurred elsewhere.

Every three consecutive lines of a document form a window, and a shorter document is
one window.  Windows overlap, so
a repeated passage of any length from three lines up is a run of repeated
windows, and its lines are those that the windows cover together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navflow.llm.common import free_name, stored

WINDOW = 3

# A line ends before a newline that is followed by a line with visible text, so
# blank lines belong to the line above them and never form windows of their own.
_LINE_END = r"\n(?=[^\S\n]*\S)"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, not at each use inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _lines(text: str) -> Column:
    return F.split(text, _LINE_END)


def _windows(lines: Column) -> Column:
    """96-bit hashes of all windows, each with its position."""
    hashes = F.transform(lines, lambda x: F.xxhash64(F.btrim(x, F.lit(" \t\r\n"))))

    def window(h: Column) -> Column:
        def at(i: Column) -> Column:
            three = [F.get(h, i + k) for k in range(WINDOW)]
            return F.struct(F.xxhash64(*three).alias("h"), F.hash(*three[::-1]).alias("g"), i.alias("pos"))

        # Only a text with nothing visible has a blank last line.
        visible = F.get(h, F.size(h) - 1) != F.xxhash64(F.lit(""))
        return F.when((F.size(h) >= WINDOW) | visible, F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - WINDOW, F.lit(0))), at))

    return _let(hashes, window)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, any more columns) without repeated passages.

    The first occurrence of a window, by ``doc_id`` and position, stays; the
    lines of all later ones go, except lines that the first occurrence itself
    covers, as in a line repeated many times in a row.  Lines compare without
    white space at their ends.  Adds ``n_lines`` and ``removed_lines``.

    Of documents with fewer than three lines only whole copies go.  Null or blank texts
    and rows without an id stay as they are.  Rows that share an id count as one document.
    """
    covered_, result_ = free_name(docs, "_covered"), free_name(docs, "_result")
    windows = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.explode(_windows(_lines("text"))).alias("w")
    ).select("w.h", "w.g", "doc_id", "w.pos")
    place = F.struct("doc_id", "pos")
    repeated = (
        windows.groupBy("h", "g").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first < last")
        .select("h", "g", F.col("first.doc_id").alias("first_doc"), F.col("first.pos").alias("first_pos"))
    )
    # Stored, so that the join below shuffles both sides itself and can split a very frequent window.
    repeated = stored(repeated, "repeated-windows")
    later = windows.join(repeated, ["h", "g"]).where("doc_id != first_doc or pos != first_pos")
    own = (F.col("doc_id") == F.col("first_doc")) & (F.col("pos") < F.col("first_pos") + WINDOW)
    covered = later.select(
        "doc_id",
        F.when(own, F.col("first_pos") + WINDOW).otherwise(F.col("pos")).alias("begin"),
        (F.col("pos") + WINDOW - 1).alias("end"),
    ).groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias(covered_))

    def without(lines: Column) -> Column:
        gone = F.array_distinct(F.flatten(F.transform(covered_, lambda c: F.sequence(c["begin"], c["end"]))))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.struct(
            F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n").alias("text"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(kept)).alias("removed_lines"),
        )

    untouched = F.struct(
        F.col("text"), F.coalesce(F.size(_lines("text")), F.lit(0)).alias("n_lines"), F.lit(0).alias("removed_lines")
    )
    more = [c for c in docs.columns if c not in ("n_lines", "removed_lines")]
    result = docs.select(*more).join(covered, "doc_id", "left").withColumn(
        result_, F.when(F.col(covered_).isNull() | F.col("text").isNull(), untouched).otherwise(_let(_lines("text"), without))
    )
    return result.select(
        *[F.col(result_)["text"].alias("text") if c == "text" else F.col(c) for c in more],
        F.col(result_)["n_lines"].alias("n_lines"), F.col(result_)["removed_lines"].alias("removed_lines"),
    )
