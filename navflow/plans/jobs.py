"""Batch jobs over a folder of input tables.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame.
Jobs whose purpose includes storing something (a valuations table, a NAV
table, rejects, report files) write it under a fresh folder below the
cluster's shared folder (``spark.checkpoint.dir``), or under ``out_dir`` when
given, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navflow.config import run_dir
from navflow.functions import parse_strict_day
from navflow.operators import (
    audit, dimensions, estimates, live, market, messages, months, nav, performance, pricing, repairs, report, risk, stats,
)
from navflow.sources import feeds, nav_store, reports
from navflow.sources.versioned import VersionedTable
from navflow.sources.tables import read_table, table_path
from navflow.streaming import closing

# ------------------------------------------------------------------ helpers


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)


# -------------------------------------------------- calendar and prices


def trading_day_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks dated on trading days, unchanged, copies kept."""
    return pricing.trading_day_ticks(_t(spark, data_dir, "ticks"))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trading day in the span of the tick feed, as a date dimension."""
    return pricing.trading_calendar(_t(spark, data_dir, "ticks").select("as_of"))


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest price of each ticker and day, no calendar filter."""
    return pricing.latest_price(_t(spark, data_dir, "ticks").select("seq", "ticker", "as_of", "price", "exchange"))


def required_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers each investor needs priced: union over its portfolios."""
    return pricing.required_tickers(_t(spark, data_dir, "holdings"))


def position_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holding priced on each trading day its ticker has a price."""
    return pricing.position_values(_t(spark, data_dir, "ticks"), _t(spark, data_dir, "holdings"))


def complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investor-days on which every required ticker is priced."""
    return pricing.complete_days(_t(spark, data_dir, "ticks"), _t(spark, data_dir, "holdings"))


def portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio values on the days their investor is complete."""
    return pricing.portfolio_value(_t(spark, data_dir, "ticks"), _t(spark, data_dir, "holdings"))


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, change and percent change per portfolio and valued day."""
    return pricing.daily_valuations(_t(spark, data_dir, "ticks"), _t(spark, data_dir, "holdings"))


def blocked_investor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investor-days that could not be valued, with the unpriced tickers."""
    return pricing.blocked_investor_days(_t(spark, data_dir, "ticks"), _t(spark, data_dir, "holdings"))


def ticks_to_valuations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Value every portfolio from ticks and store the valuations table."""
    v = pricing.daily_valuations(_t(spark, data_dir, "ticks"), _t(spark, data_dir, "holdings"))
    return _write_read(v, _out(spark, "valuations", out_dir))


def estimated_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of every portfolio on every trading day, at carried prices where a stock has none."""
    return estimates.estimated_valuations(_t(spark, data_dir, "ticks"), _t(spark, data_dir, "holdings"))


def holdings_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct misspelled tickers in a new copy of the holdings; the days that frees for each investor concerned."""
    root = _out(spark, "holdings_repair", out_dir)
    holdings = _t(spark, data_dir, "holdings")
    corrections = _write_read(repairs.ticker_corrections(holdings, _t(spark, data_dir, "listings")), f"{root}/corrections")
    corrected = _write_read(repairs.corrected_holdings(holdings, corrections), f"{root}/holdings")
    return repairs.freed_days(_t(spark, data_dir, "ticks"), holdings, corrected, corrections)


def outdated_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live valuations that later ticks left outdated, with the figures to republish."""
    ticks, holdings = _t(spark, data_dir, "ticks"), _t(spark, data_dir, "holdings")
    return live.outdated_valuations(live.live_valuations(ticks, holdings), pricing.daily_valuations(ticks, holdings))


def _stored_prices(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The latest price of each held ticker and trading day, stored because it is used more than once."""
    return _write_read(pricing.held_prices(_t(spark, data_dir, "ticks"), _t(spark, data_dir, "holdings")), run_dir(spark, job))


def change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which holdings made or lost each portfolio's money in every month."""
    return months.change_attribution(_stored_prices(spark, data_dir, "change_attribution"), _t(spark, data_dir, "holdings"))


def investor_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of every investor over all its portfolios."""
    investors = dimensions.upsert_investors(_t(spark, data_dir, "investor_updates"))
    return months.investor_statements(_stored_prices(spark, data_dir, "investor_statements"), _t(spark, data_dir, "holdings"), investors)


def market_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every portfolio's return against an index of all listed stocks, and how it follows that index."""
    # The index needs the prices of stocks nobody holds too; they are stored because they are used more than once.
    ticks = _t(spark, data_dir, "ticks").select("seq", "ticker", "as_of", "price")
    prices = _write_read(pricing.latest_price(pricing.trading_day_ticks(ticks)), run_dir(spark, "market_comparison"))
    return market.market_comparison(prices, _t(spark, data_dir, "holdings"), _t(spark, data_dir, "listings"))


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each portfolio could lose in a day: 95% value at risk and expected shortfall."""
    holdings = _t(spark, data_dir, "holdings")
    return risk.portfolio_risk(pricing.held_prices(_t(spark, data_dir, "ticks"), holdings), holdings)


def performance_by_investor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, volatility and deepest drawdown of every investor over all its portfolios, month by month."""
    return performance.investor_performance(investor_statements(spark, data_dir))


def _nav_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    v = pricing.daily_valuations(_t(spark, data_dir, "ticks"), _t(spark, data_dir, "holdings"))
    return nav.nav_rows_from_valuations(v, _t(spark, data_dir, "shares"))


def nav_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """NAV per share rows of every portfolio straight from ticks."""
    return _nav_from_ticks(spark, data_dir)


def monthly_nav_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average NAV per share per portfolio and month, from ticks."""
    return stats.monthly_avg_nav(_nav_from_ticks(spark, data_dir))


def ticks_to_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole system in batch: ticks -> NAV table -> statistics reports.

    Stores the NAV table and one report file per portfolio; returns the
    report lines.
    """
    root = _out(spark, "ticks_to_reports", out_dir)
    nav_rows = _write_read(_nav_from_ticks(spark, data_dir), f"{root}/nav")
    lines = _write_read(report.report_lines(nav_rows), f"{root}/report_lines")
    reports.write_report_files(lines, f"{root}/reports")
    return lines


# ------------------------------------------------------------ tick feed


def tick_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks decoded from raw tick messages."""
    return messages.decoded_ticks(messages.classify_ticks(_t(spark, data_dir, "tick_messages")))


def tick_message_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tick messages that cannot be decoded, with their reason; stored."""
    rej = messages.classify_ticks(_t(spark, data_dir, "tick_messages"))
    rej = rej.filter(F.col("reason").isNotNull()).select("seq", "payload", "reason")
    return _write_read(rej, _out(spark, "tick_rejects", out_dir))


def tick_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tick table as JSON wire messages, written to a folder."""
    msgs = feeds.tick_messages_from(_t(spark, data_dir, "ticks"))
    path = _out(spark, "tick_messages", out_dir)
    feeds.publish(msgs, path, "json")
    return spark.read.schema("seq long, payload string").json(path)


def feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tick feed and decoded raw tick feed as one feed of ticks."""
    typed = audit.distinct_ticks(_t(spark, data_dir, "ticks").select("seq", "ticker", "as_of", "price", "exchange"))
    typed = typed.select(F.lit("ticks").alias("source"), "seq", "ticker", "as_of", "price", "exchange")
    raw = messages.decoded_ticks(messages.classify_ticks(_t(spark, data_dir, "tick_messages")))
    raw = raw.select(F.lit("tick_messages").alias("source"), "seq", "ticker", "as_of", "price", "exchange")
    return typed.unionByName(raw)


def tick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days quoted with more than one price."""
    return audit.tick_corrections(_t(spark, data_dir, "ticks"))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks that arrived after the feed had moved to a later day."""
    return audit.late_ticks(_t(spark, data_dir, "ticks"))


def dropped_ticks(spark: SparkSession, data_dir: str, lateness: int = closing.DEFAULT_LATENESS_DAYS) -> DataFrame:
    """Ticks that came after their day had closed for every exchange, and the lateness that would have kept them."""
    return closing.dropped_ticks(_t(spark, data_dir, "ticks"), _t(spark, data_dir, "listings"), lateness)


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seqs delivered more than once per feed, with copy counts."""
    return audit.redelivered({
        name: _t(spark, data_dir, name).select("seq")
        for name in ("ticks", "tick_messages", "valuation_messages")
    })


def valuation_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valuations computed from ticks, published as six-field JSON messages."""
    v = pricing.daily_valuations(_t(spark, data_dir, "ticks"), _t(spark, data_dir, "holdings"))
    msgs = v.select("investor_id", "portfolio_id", "as_of", feeds.valuation_payload().alias("payload"))
    path = _out(spark, "valuation_messages", out_dir)
    # There are far more valuations than ticks, and their messages are mostly field names.
    feeds.publish(msgs, path, "json", {"compression": "gzip"})
    return spark.read.schema("investor_id string, portfolio_id string, as_of date, payload string").json(path)


# ------------------------------------------------------- valuation feed


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.classify_valuations(_t(spark, data_dir, "valuation_messages"), _t(spark, data_dir, "shares"))


def valuation_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every distinct valuation message, with malformed flag."""
    d = messages.decode_valuations(_t(spark, data_dir, "valuation_messages"))
    return d.select("seq", "investor_id", "portfolio_id", "date", "value", "change", "change_pct", "malformed")


def valuation_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed messages carrying both ids, a date and a value."""
    d = messages.decode_valuations(_t(spark, data_dir, "valuation_messages"))
    d = d.filter(~F.col("malformed") & messages.has_required_fields())
    return d.select("seq", "investor_id", "portfolio_id", "date", "value", "change", "change_pct")


def _considered(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _classified(spark, data_dir).filter(~F.col("malformed") & messages.has_required_fields())
    return c.filter(F.col("as_of").isNotNull())


def valuation_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete messages whose date is a real yyyy-m-d day, parsed."""
    dated = valuation_required_fields(spark, data_dir).select("seq", "date", parse_strict_day(F.col("date")).alias("as_of"))
    return dated.filter(F.col("as_of").isNotNull())


def money_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored measures rounded to cents and whether they fit DECIMAL(10,2)."""
    return _considered(spark, data_dir).select(
        "seq", "nav_per_share", "daily_change", "daily_change_pct", "in_range"
    )


def shares_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares outstanding of each portfolio named in complete messages."""
    d = messages.decode_valuations(_t(spark, data_dir, "valuation_messages"))
    keys = d.filter(~F.col("malformed") & messages.has_required_fields()).select(
        "investor_id", "portfolio_id"
    ).distinct()
    return messages.shares_lookup(keys, _t(spark, data_dir, "shares")).select(
        "investor_id", "portfolio_id", "shares", "defaulted"
    )


def nav_per_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """NAV per share (value / shares, cents half-up) of complete messages."""
    c = _considered(spark, data_dir)
    return c.select("seq", "shares", F.col("nav_x").try_cast("decimal(18,2)").alias("nav_per_share"))


def nav_change_per_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily change per share (change / shares, cents half-up)."""
    c = _considered(spark, data_dir)
    return c.select("seq", F.col("change_ps_x").try_cast("decimal(18,2)").alias("daily_change_per_share"))


def valuation_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valuation message that cannot be stored, with one reason; stored."""
    return _write_read(messages.rejected(_classified(spark, data_dir)), _out(spark, "valuation_rejects", out_dir))


def nav_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the valuation feed into the NAV table.

    The stored history is attached in place as the table's base snapshot;
    the feed is one upsert batch with its rejects quarantined beside it, so
    a load writes the batch, not the history.  Replaying the batch rewrites
    the same batch folder and changes nothing.
    """
    table = nav_store.NavTable(spark, _out(spark, "nav_ingest", out_dir))
    table.attach(table_path(data_dir, "nav_history"))
    table.write_outcomes(0, _classified(spark, data_dir))
    return table.read()


def nav_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge accepted NAV rows into the stored history; written to a new place."""
    accepted = messages.accepted_nav_rows(_classified(spark, data_dir))
    merged = nav.upsert(_t(spark, data_dir, "nav_history"), accepted)
    return _write_read(merged, _out(spark, "nav_upsert", out_dir))


def nav_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored NAV row that loading the valuation feed inserts or changes, before and after."""
    return nav.load_changes(_t(spark, data_dir, "nav_history"), messages.accepted_nav_rows(_classified(spark, data_dir)))


def nav_compaction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact history plus upsert batches into one new snapshot."""
    table = nav_store.NavTable(spark, _out(spark, "nav_compaction", out_dir))
    table.attach(table_path(data_dir, "nav_history"))
    table.write_outcomes(0, _classified(spark, data_dir))
    snap = table.compact()
    return spark.read.schema(nav_store.NAV_SCHEMA).parquet(snap)


# ------------------------------------------------------------ NAV history


def nav_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored NAV history of every portfolio, typed."""
    return _t(spark, data_dir, "nav_history")


def nav_partitioned_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history with one folder per portfolio, then read it back."""
    path = _out(spark, "nav_partitioned", out_dir)
    nav_store.write_partitioned(_t(spark, data_dir, "nav_history"), path)
    return nav_store.read_partitioned(spark, path)


def nav_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days missing from each portfolio's stored NAV history."""
    return audit.nav_history_gaps(_t(spark, data_dir, "nav_history"))


def nav_period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """NAV rows inside the 2020-2024 reporting period."""
    return stats.period_filter(_t(spark, data_dir, "nav_history"))


def change_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time extremes of daily change and percent per portfolio."""
    return stats.change_extremes(_t(spark, data_dir, "nav_history"))


def yearly_change_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremes per portfolio and calendar year."""
    return stats.yearly_change_extremes(_t(spark, data_dir, "nav_history"))


def nav_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NAV per share and sample deviation over all history."""
    return stats.nav_stats(_t(spark, data_dir, "nav_history"))


def nav_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation over the reporting period, every portfolio."""
    return stats.nav_period_stats(_t(spark, data_dir, "nav_history"))


def monthly_avg_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NAV per share per portfolio and month with rows."""
    return stats.monthly_avg_nav(_t(spark, data_dir, "nav_history"))


def portfolio_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statistic of every portfolio in one row."""
    return stats.portfolio_analysis_view(stats.portfolio_analysis(_t(spark, data_dir, "nav_history")))


def portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, volatility and deepest drawdown of every portfolio."""
    return performance.portfolio_performance(_t(spark, data_dir, "nav_history"))


def ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history in date order with each row's position."""
    return stats.ordered_history(_t(spark, data_dir, "nav_history"))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-section report of every portfolio, one row per line."""
    return report.report_lines(_t(spark, data_dir, "nav_history"))


def portfolio_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report lines of every portfolio plus one text file per portfolio."""
    root = _out(spark, "portfolio_report", out_dir)
    lines = _write_read(report.report_lines(_t(spark, data_dir, "nav_history")), f"{root}/lines")
    reports.write_report_files(lines, f"{root}/reports")
    return lines


def report_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The written report file of every portfolio: its name and how many lines it holds."""
    root = _out(spark, "report_files", out_dir)
    lines = _write_read(report.report_lines(_t(spark, data_dir, "nav_history")), f"{root}/lines")
    return reports.write_report_files(lines, f"{root}/reports")


# -------------------------------------------------------------- dimensions


def dimension_upsert_investors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Investor dimension from its change feed; newest valid row wins; stored.

    The feed is merged with the stored table (if ``out_dir`` holds one), so
    loading the same feed again changes nothing.
    """
    store = VersionedTable(spark, _out(spark, "investors", out_dir))
    return store.write(dimensions.upsert_investors(_t(spark, data_dir, "investor_updates"), store.read()))


def investor_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each investor's name and city with the time it held; stored."""
    versions = dimensions.investor_versions(_t(spark, data_dir, "investor_updates"))
    return VersionedTable(spark, _out(spark, "investor_history", out_dir)).write(versions)


def dimension_upsert_portfolios(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Portfolio dimension from its change feed; newest valid row wins; stored."""
    store = VersionedTable(spark, _out(spark, "portfolios", out_dir))
    return store.write(dimensions.upsert_portfolios(_t(spark, data_dir, "portfolio_updates"), store.read()))


def portfolio_link_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct links between known investors and portfolios; stored."""
    inv = dimensions.upsert_investors(_t(spark, data_dir, "investor_updates"))
    port = dimensions.upsert_portfolios(_t(spark, data_dir, "portfolio_updates"))
    links = dimensions.link_table(_t(spark, data_dir, "portfolio_links"), inv, port)
    return VersionedTable(spark, _out(spark, "links", out_dir)).write(links)


def integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every breach of the dimension rules in one table."""
    return dimensions.integrity_violations(
        _t(spark, data_dir, "investor_updates"), _t(spark, data_dir, "portfolio_updates"),
        _t(spark, data_dir, "portfolio_links"),
    )


def dimension_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load and check all three dimensions; returns links with attributes.

    Writes investors, portfolios, links and the integrity violations under
    ``out_dir``.  Investors and portfolios are merged with the versions
    already stored there, newest valid seq winning, and links are the
    distinct stored and new links whose ids both exist, so loading the same
    feeds again changes nothing.
    """
    root = _out(spark, "dimensions", out_dir)
    inv_store = VersionedTable(spark, f"{root}/investors")
    port_store = VersionedTable(spark, f"{root}/portfolios")
    link_store = VersionedTable(spark, f"{root}/links")
    inv = inv_store.write(dimensions.upsert_investors(_t(spark, data_dir, "investor_updates"), inv_store.read()))
    port = port_store.write(dimensions.upsert_portfolios(_t(spark, data_dir, "portfolio_updates"), port_store.read()))
    feed_links = _t(spark, data_dir, "portfolio_links")
    stored_links = link_store.read()
    if stored_links is not None:
        feed_links = feed_links.select("investor_id", "portfolio_id").unionByName(stored_links)
    links = link_store.write(dimensions.link_table(feed_links, inv, port))
    VersionedTable(spark, f"{root}/violations").write(integrity_violations(spark, data_dir))
    return dimensions.dimension_view(inv, port, links)
