"""Investor, portfolio and link dimensions loaded from change feeds.

A feed row is valid when no field is NULL, its id has at most 10 characters
and each name (and city) at most 100, counted in Unicode characters.  The
valid row with the highest ``seq`` of each id gives the attributes; text is
kept exactly as sent.  Loading is a merge of the stored table with the feed by
highest ``seq``, so reloading the same feed, or a feed with repeated rows,
changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navflow.config import ID_MAX_CHARS, TEXT_MAX_CHARS

INVESTOR_FIELDS = ["seq", "investor_id", "name", "city", "updated_at"]
PORTFOLIO_FIELDS = ["seq", "portfolio_id", "name", "cumulative", "updated_at"]


def _no_nulls(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _short(id_col: str, text_cols: list[str]) -> Column:
    ok = F.char_length(id_col) <= ID_MAX_CHARS
    for c in text_cols:
        ok = ok & (F.char_length(c) <= TEXT_MAX_CHARS)
    return ok


def valid_investor_rows(feed: DataFrame) -> DataFrame:
    return feed.filter(_no_nulls(INVESTOR_FIELDS) & _short("investor_id", ["name", "city"]))


def valid_portfolio_rows(feed: DataFrame) -> DataFrame:
    return feed.filter(_no_nulls(PORTFOLIO_FIELDS) & _short("portfolio_id", ["name"]))


def _newest(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    w = F.max_by(F.struct(*[F.col(c) for c in attrs], F.col("seq")), F.col("seq"))
    return rows.groupBy(key).agg(w.alias("w")).select(key, *[F.col(f"w.{c}").alias(c) for c in attrs], "w.seq")


def upsert_investors(feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The investor table after applying ``feed`` to ``current`` (if any).

    Columns: investor_id, name, city, seq.
    """
    rows = valid_investor_rows(feed).select("investor_id", "name", "city", "seq")
    if current is not None:
        rows = rows.unionByName(current.select("investor_id", "name", "city", "seq"))
    return _newest(rows, "investor_id", ["name", "city"])


def investor_versions(feed: DataFrame) -> DataFrame:
    """Every version of each investor's name and city, with the time from which and until which it held.

    A version starts at each valid row that differs from the valid row before it in ``seq`` order, so attributes that
    return after a change make a new one.  ``valid_to`` is NULL for the newest.
    """
    in_order = Window.partitionBy("investor_id").orderBy("seq")
    before = F.lag(F.struct("name", "city")).over(in_order)
    rows = valid_investor_rows(feed).withColumn("same", before.eqNullSafe(F.struct("name", "city"))).where("not same")
    return rows.select(
        "investor_id", F.row_number().over(in_order).cast("long").alias("version"), "name", "city",
        F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_order).alias("valid_to"),
    )


def upsert_portfolios(feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The portfolio table after applying ``feed``: portfolio_id, name, cumulative, seq."""
    rows = valid_portfolio_rows(feed).select("portfolio_id", "name", "cumulative", "seq")
    if current is not None:
        rows = rows.unionByName(current.select("portfolio_id", "name", "cumulative", "seq"))
    return _newest(rows, "portfolio_id", ["name", "cumulative"])


def link_table(links: DataFrame, investors: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Distinct links whose investor and portfolio both exist."""
    return (
        links.select("investor_id", "portfolio_id").distinct()
        .join(investors.select("investor_id"), "investor_id", "left_semi")
        .join(portfolios.select("portfolio_id"), "portfolio_id", "left_semi")
        .select("investor_id", "portfolio_id")
    )


def integrity_violations(
    investor_feed: DataFrame, portfolio_feed: DataFrame, links: DataFrame
) -> DataFrame:
    """Every breach of the key, not-null, length and foreign-key rules.

    Columns: table_name, investor_id, portfolio_id, reason, n_rows.  One row
    per (table, ids, reason); the id not belonging to the table is NULL; a row
    counts once under each reason it breaks.
    """
    def feed_issues(feed: DataFrame, table: str, key: str, fields: list[str], texts: list[str]) -> DataFrame:
        nulls = feed.filter(~_no_nulls(fields)).select(F.col(key).alias("_id"), F.lit("null_value").alias("reason"))
        too_long = F.coalesce(~_short(key, []), F.lit(False))
        for c in texts:
            too_long = too_long | F.coalesce(F.char_length(c) > TEXT_MAX_CHARS, F.lit(False))
        longs = feed.filter(too_long).select(F.col(key).alias("_id"), F.lit("too_long").alias("reason"))
        issues = nulls.unionByName(longs).groupBy("_id", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
        inv = F.col("_id") if key == "investor_id" else F.lit(None).cast("string")
        port = F.col("_id") if key == "portfolio_id" else F.lit(None).cast("string")
        return issues.select(F.lit(table).alias("table_name"), inv.alias("investor_id"),
                             port.alias("portfolio_id"), "reason", "n_rows")

    inv_issues = feed_issues(investor_feed, "investor_updates", "investor_id", INVESTOR_FIELDS, ["name", "city"])
    port_issues = feed_issues(portfolio_feed, "portfolio_updates", "portfolio_id", PORTFOLIO_FIELDS, ["name"])

    valid_inv = valid_investor_rows(investor_feed).select("investor_id").distinct()
    valid_port = valid_portfolio_rows(portfolio_feed).select("portfolio_id").distinct()
    l = links.select("investor_id", "portfolio_id")
    orphan_inv = l.join(valid_inv, "investor_id", "left_anti").withColumn("reason", F.lit("orphan_investor"))
    orphan_port = l.join(valid_port, "portfolio_id", "left_anti").withColumn("reason", F.lit("orphan_portfolio"))
    link_issues = orphan_inv.unionByName(orphan_port).groupBy("investor_id", "portfolio_id", "reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    dups = l.groupBy("investor_id", "portfolio_id").agg(F.count(F.lit(1)).alias("n_rows")).filter(
        F.col("n_rows") > 1
    ).withColumn("reason", F.lit("duplicate_link"))
    link_all = link_issues.unionByName(dups).select(
        F.lit("portfolio_links").alias("table_name"), "investor_id", "portfolio_id", "reason", "n_rows"
    )
    return inv_issues.unionByName(port_issues).unionByName(link_all)


def dimension_view(investors: DataFrame, portfolios: DataFrame, links: DataFrame) -> DataFrame:
    """Kept links with the investor's and the portfolio's attributes."""
    i = investors.select("investor_id", F.col("name").alias("investor_name"), "city")
    p = portfolios.select("portfolio_id", F.col("name").alias("portfolio_name"), "cumulative")
    return links.join(i, "investor_id").join(p, "portfolio_id").select(
        "investor_id", "portfolio_id", "investor_name", "city", "portfolio_name", "cumulative"
    )
