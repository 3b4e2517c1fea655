"""Decoding and validation of the raw JSON feeds.

A message is one distinct ``seq``; redelivered copies are identical, so they
are collapsed with a map-side combined aggregate before anything else.  Each
decoder keeps every message and gives the rejected ones exactly one reason
(the first that applies), so accepted plus rejected always equals the input
and a bad message never stops the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navflow.config import DEFAULT_SHARES, PRICE, STORED
from navflow.functions import (
    allow_repeated_names,
    div_half_up,
    field_string,
    field_type,
    fits_decimal,
    is_absent,
    is_json_object,
    is_number_type,
    parse_payload,
    parse_strict_day,
    round_half_up,
)

# Exact decimal used for numbers as written in messages.
EXACT = "decimal(38,4)"


def exact_number(text: Column) -> Column:
    """Number text as a decimal that rounds to cents, or divides by shares and rounds, as the number does.

    Every rounding boundary is a multiple of 0.005.  So decimals after the third
    only matter as being zero or not, which a fourth one tells.
    """
    cut = F.regexp_replace(text, r"^([+-]?\d*\.\d{3})0*$", "$1")
    return F.regexp_replace(cut, r"^([+-]?\d*\.\d{3})\d*[1-9]\d*$", "$11").try_cast(EXACT)


VALUATION_TEXT = ["investor_id", "portfolio_id", "date"]
VALUATION_NUMBERS = ["value", "change", "change_pct"]

# A decimal number written as text: optional sign, digits, optional fraction.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per seq; copies of a redelivered seq are identical."""
    allow_repeated_names(messages.sparkSession)
    return messages.select("seq", "payload").distinct()


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) > 0)


# ---------------------------------------------------------------- valuations

def decode_valuations(messages: DataFrame) -> DataFrame:
    """Typed fields of each distinct valuation message.

    Columns: seq, payload, investor_id, portfolio_id, date (strings as sent),
    value, change, change_pct (doubles), value_x, change_x, change_pct_x
    (exact decimals as written) and malformed.  A payload that is NULL,
    empty, not a JSON object, or has one of the six fields of another JSON
    type (a quoted number included) is malformed and all fields are NULL.

    The payload is parsed once, and the validity flag and each field's text
    are computed once into columns before the typed fields are derived.
    """
    m = distinct_messages(messages).withColumn("_v", parse_payload(F.col("payload")))
    v = F.col("_v")
    ok = is_json_object(v)
    for name in VALUATION_TEXT:
        t = field_type(v, name)
        ok = ok & (is_absent(t) | (t == "STRING"))
    for name in VALUATION_NUMBERS:
        t = field_type(v, name)
        ok = ok & (is_absent(t) | is_number_type(t))
    fields = VALUATION_TEXT + VALUATION_NUMBERS
    m = m.select("seq", "payload", ok.alias("_ok"), *[field_string(v, n).alias(f"_s_{n}") for n in fields])
    good = F.col("_ok")
    cols = [F.col("seq"), F.col("payload")]
    for name in VALUATION_TEXT:
        cols.append(F.when(good, F.col(f"_s_{name}")).alias(name))
    for name in VALUATION_NUMBERS:
        cols.append(F.when(good, F.col(f"_s_{name}").try_cast("double")).alias(name))
    for name in VALUATION_NUMBERS:
        text = F.col(f"_s_{name}")
        cols.append(F.when(good, exact_number(text)).alias(f"{name}_x"))
        cols.append(F.when(good, text).alias(f"_{name}_text"))
    cols.append((~good).alias("malformed"))
    return m.select(*cols)


def has_required_fields() -> Column:
    """Both ids and the date non-NULL and non-empty, and a non-NULL value."""
    return (
        _nonempty(F.col("investor_id")) & _nonempty(F.col("portfolio_id"))
        & _nonempty(F.col("date")) & F.col("value").isNotNull()
    )


def shares_lookup(keys: DataFrame, shares: DataFrame) -> DataFrame:
    """Attach shares outstanding by exact ``(investor_id, portfolio_id)``.

    Portfolios missing from ``shares`` get 1000 and ``defaulted`` true.
    """
    s = shares.select("investor_id", "portfolio_id", F.col("shares").alias("_shares"))
    out = keys.join(s, ["investor_id", "portfolio_id"], "left")
    return out.withColumn("defaulted", F.col("_shares").isNull()).withColumn(
        "shares", F.coalesce(F.col("_shares"), F.lit(DEFAULT_SHARES).cast("long"))
    ).drop("_shares")


def _measure(exact: Column, text: Column) -> tuple[Column, Column]:
    """Rounded stored measure and whether it fits DECIMAL(10,2).

    A number too large even for the exact decimal does not fit either.
    """
    rounded = round_half_up(exact, 2)
    fits = F.when(text.isNull(), True).when(exact.isNull(), False).otherwise(fits_decimal(rounded))
    return F.when(fits & exact.isNotNull(), rounded.cast("decimal(38,2)")), fits


def valuation_measures(decoded: DataFrame, shares: DataFrame) -> DataFrame:
    """Stored NAV measures of each valuation message with a shares lookup.

    Adds shares, defaulted, as_of (strict day or NULL), nav_x (value / shares
    rounded half away from zero, unchecked, decimal(38,2)), change_ps_x
    (change / shares likewise), nav_per_share, daily_change, daily_change_pct
    (decimal(10,2), NULL when out of range) and in_range.
    """
    d = shares_lookup(decoded, shares)
    d = d.withColumn("as_of", parse_strict_day(F.col("date")))
    nav_x = div_half_up(F.col("value_x"), F.col("shares"), 2)
    d = d.withColumn("nav_x", F.when(F.col("value_x").isNotNull(), nav_x))
    d = d.withColumn("change_ps_x", div_half_up(F.col("change_x"), F.col("shares"), 2))
    nav_fits = F.col("_value_text").isNull() | (
        F.col("nav_x").isNotNull() & fits_decimal(F.col("nav_x"))
    )
    chg, chg_fits = _measure(F.col("change_x"), F.col("_change_text"))
    pct, pct_fits = _measure(F.col("change_pct_x"), F.col("_change_pct_text"))
    return (
        d.withColumn("nav_per_share", F.when(nav_fits, F.col("nav_x")).cast(STORED))
        .withColumn("daily_change", chg.cast(STORED))
        .withColumn("daily_change_pct", pct.cast(STORED))
        .withColumn("in_range", nav_fits & chg_fits & pct_fits)
    )


def valuation_reason() -> Column:
    """The first reason a measured valuation message cannot be stored."""
    return (
        F.when(F.col("malformed"), "malformed")
        .when(~has_required_fields(), "missing_field")
        .when(F.col("as_of").isNull(), "bad_date")
        .when(~F.col("in_range"), "out_of_range")
    )


def classify_valuations(messages: DataFrame, shares: DataFrame) -> DataFrame:
    """Every distinct valuation message with its measures and ``reason``.

    ``reason`` is NULL for messages that can be stored.
    """
    measured = valuation_measures(decode_valuations(messages), shares)
    return measured.withColumn("reason", valuation_reason())


def accepted_nav_rows(classified: DataFrame) -> DataFrame:
    """NAV rows of accepted messages, keyed by portfolio and day, with seq."""
    return classified.filter(F.col("reason").isNull()).select(
        "investor_id", "portfolio_id", "as_of", "nav_per_share", "daily_change", "daily_change_pct", "seq"
    )


def rejected(classified: DataFrame) -> DataFrame:
    """seq, payload and reason of every message that cannot be stored."""
    return classified.filter(F.col("reason").isNotNull()).select("seq", "payload", "reason")


# --------------------------------------------------------------------- ticks

def classify_ticks(messages: DataFrame) -> DataFrame:
    """Every distinct tick message decoded, with ``reason`` NULL if accepted.

    ``TICK`` and ``DATE`` must be strings, ``EXCHANGE`` a string when present,
    ``PRICE`` a JSON number or a string holding a decimal number; a JSON null
    counts as absent.  Reasons, first wins: malformed, missing_field,
    bad_date, out_of_range (price rounded to cents beyond DECIMAL(12,2)).
    """
    m = distinct_messages(messages).withColumn("_v", parse_payload(F.col("payload")))
    v = F.col("_v")
    names = ("TICK", "PRICE", "DATE", "EXCHANGE")
    m = m.select(
        "seq", "payload", is_json_object(v).alias("_obj"),
        *[field_type(v, n).alias(f"_t_{n}") for n in names],
        *[field_string(v, n).alias(f"_s_{n}") for n in names],
    )
    t_tick, t_price, t_date, t_exch = (F.col(f"_t_{n}") for n in names)
    price_text = F.col("_s_PRICE")
    price_ok = (
        is_absent(t_price) | is_number_type(t_price)
        | ((t_price == "STRING") & price_text.rlike(_DECIMAL_TEXT))
    )
    ok = (
        F.col("_obj")
        & (is_absent(t_tick) | (t_tick == "STRING"))
        & (is_absent(t_date) | (t_date == "STRING"))
        & (is_absent(t_exch) | (t_exch == "STRING"))
        & price_ok
    )
    present = ~is_absent(t_tick) & ~is_absent(t_price) & ~is_absent(t_date)
    m = m.select(
        "seq", "payload", ok.alias("_ok"), present.alias("_present"),
        parse_strict_day(F.col("_s_DATE")).alias("_as_of"),
        round_half_up(exact_number(price_text), 2).alias("_price"),
        F.col("_s_TICK").alias("_ticker"), F.col("_s_EXCHANGE").alias("_exchange"),
    )
    price_fits = F.col("_price").isNotNull() & fits_decimal(F.col("_price"), 12, 2)
    reason = (
        F.when(~F.col("_ok"), "malformed")
        .when(~F.col("_present"), "missing_field")
        .when(F.col("_as_of").isNull(), "bad_date")
        .when(~price_fits, "out_of_range")
    )
    return m.select(
        "seq", "payload",
        F.col("_ticker").alias("ticker"),
        F.col("_as_of").alias("as_of"),
        F.when(price_fits, F.col("_price")).cast(PRICE).alias("price"),
        F.col("_exchange").alias("exchange"),
        reason.alias("reason"),
    )


def decoded_ticks(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select("seq", "ticker", "as_of", "price", "exchange")
