"""Decoding and validation of single valuation and tick messages.

Every payload here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from navflow.operators import messages
from navflow.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 6, 2, 30)
BASE = '"investor_id": "Inv1", "portfolio_id": "P11"'


def _classify(spark, payloads, shares=(("Inv1", "P11", 12200),)):
    rows = [(i + 1, T0, p) for i, p in enumerate(payloads)]
    msgs = spark.createDataFrame(rows, SCHEMAS["valuation_messages"])
    sh = spark.createDataFrame(list(shares), SCHEMAS["shares"])
    out = messages.classify_valuations(msgs, sh).collect()
    return {r["seq"]: r for r in sorted(out, key=lambda r: r["seq"])}


def test_base_message_is_stored(spark):
    r = _classify(spark, ['{' + BASE + ', "date": "2024-01-02", "value": 3218476.00, "change": 1220.00, "change_pct": 0.04}'])[1]
    assert r["reason"] is None
    assert (r["nav_per_share"], r["daily_change"], r["daily_change_pct"]) == (Decimal("263.81"), Decimal("1220.00"), Decimal("0.04"))
    assert r["change_ps_x"] == Decimal("0.10")


@pytest.mark.parametrize("payload,reason", [
    ('{' + BASE + ', "date": "2024-02-30", "value": 1.0}', "bad_date"),
    ('{' + BASE + ', "date": "2024/01/05", "value": 1.0}', "bad_date"),
    ('{' + BASE + ', "date": "2024", "value": 1.0}', "bad_date"),
    ('{' + BASE + ', "date": " 2024-01-05", "value": 1.0}', "bad_date"),
    ('{' + BASE + ', "date": "", "value": 1.0}', "missing_field"),
    ('{"investor_id": "Inv1", "date": "2024-01-05", "value": 1.0}', "missing_field"),
    ('{' + BASE + ', "date": "2024-01-05", "value": null}', "missing_field"),
    ('{' + BASE + ', "date": "2024-01-05", "value": 1.0, "change": 100000000}', "out_of_range"),
    ('{' + BASE + ', "date": "2024-01-05", "value": "12.5"}', "malformed"),
    ('{' + BASE + ', "date": 20240105, "value": 1.0}', "malformed"),
    ('not json at all', "malformed"),
    ('{"investor_id": "Inv1", "portf', "malformed"),
    ('[1, 2]', "malformed"),
    ('', "malformed"),
    (None, "malformed"),
])
def test_reject_reasons(spark, payload, reason):
    assert _classify(spark, [payload])[1]["reason"] == reason


def test_accepted_variants(spark):
    out = _classify(spark, [
        '{' + BASE + ', "date": "2024-1-5", "value": 3218476.00}',
        '{' + BASE + ', "date": "2024-01-05", "value": 0}',
        '{' + BASE + ', "date": "2024-01-05", "value": 10.0, "change": null}',
        '{"investor_id": "Inv9", "portfolio_id": "P99", "date": "2024-01-05", "value": 12340.00}',
        '{' + BASE + ', "date": "2024-01-05", "value": 1.0, "note": "extra fields are ignored"}',
        '{' + BASE + ', "date": "2024-01-05", "value": -2440.01}',
    ])
    assert all(r["reason"] is None for r in out.values())
    assert out[1]["as_of"] == dt.date(2024, 1, 5)
    assert out[2]["nav_per_share"] == Decimal("0.00")
    assert out[3]["daily_change"] is None
    assert (out[4]["shares"], out[4]["nav_per_share"]) == (1000, Decimal("12.34"))
    assert out[6]["nav_per_share"] == Decimal("-0.20")


def test_half_cent_rounds_away_from_zero(spark):
    # 12345.675 and -0.125 are exact ties at the third decimal.
    out = _classify(spark, ['{' + BASE + ', "date": "2024-01-05", "value": 1.0, "change": 12345.675, "change_pct": -0.125}'])
    assert (out[1]["daily_change"], out[1]["daily_change_pct"]) == (Decimal("12345.68"), Decimal("-0.13"))


def test_redelivered_message_counts_once(spark):
    payload = '{' + BASE + ', "date": "2024-01-05", "value": 1.0}'
    msgs = spark.createDataFrame([(7, T0, payload), (7, T0, payload)], SCHEMAS["valuation_messages"])
    sh = spark.createDataFrame([], SCHEMAS["shares"])
    assert messages.classify_valuations(msgs, sh).count() == 1


def _ticks(spark, payloads):
    rows = [(i + 1, T0, p) for i, p in enumerate(payloads)]
    out = messages.classify_ticks(spark.createDataFrame(rows, SCHEMAS["tick_messages"])).collect()
    return {r["seq"]: r for r in out}


def test_tick_messages(spark):
    out = _ticks(spark, [
        '{"TICK": "AAA", "PRICE": "10.5", "DATE": "2025-1-5", "EXCHANGE": "MKT-A"}',
        '{"TICK": "AAA", "PRICE": 10.555, "DATE": "2025-01-06"}',
        '{"TICK": "AAA", "PRICE": "n/a", "DATE": "2025-01-06"}',
        '{"TICK": "AAA", "PRICE": null, "DATE": "2025-01-06"}',
        '{"tick": "AAA", "PRICE": 1.0, "DATE": "2025-01-06"}',
        '{"TICK": "AAA", "PRICE": 1.0}',
        '{"TICK": "AAA", "PRICE": 1.0, "DATE": "2025-02-30"}',
        '{"TICK": "AAA", "PRICE": 1e20, "DATE": "2025-01-06"}',
        '{"TICK": "AAA", "PRICE": 1.0, "DATE": "2025-01-06", "EXCHANGE": 5}',
        '{"TICK": "AA',
    ])
    assert (out[1]["reason"], out[1]["price"], out[1]["as_of"], out[1]["exchange"]) == (
        None, Decimal("10.50"), dt.date(2025, 1, 5), "MKT-A")
    assert (out[2]["reason"], out[2]["price"], out[2]["exchange"]) == (None, Decimal("10.56"), None)
    assert [out[i]["reason"] for i in range(3, 11)] == [
        "malformed", "missing_field", "missing_field", "missing_field", "bad_date", "out_of_range",
        "malformed", "malformed"]


def test_text_after_the_object_is_malformed_and_numbers_round_once(spark):
    # Messages made up for the test.
    from navflow.functions.json_fields import is_json_object, parse_payload
    from navflow.operators.messages import exact_number

    payloads = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},"b":2', "[1]", "", None]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, payload string")
    from pyspark.sql import functions as F

    found = [r[1] for r in sorted(rows.select("i", is_json_object(parse_payload(F.col("payload")))).collect())]
    assert found == [True, True] + [False] * 7
    numbers = {"0.00499999999999": "0.0041", "4.99999999999999": "4.9991", "-1.005": "-1.005", "1.0050000": "1.005", "12": "12", "1.0050000000000001": "1.0051"}
    rows = spark.createDataFrame([(n,) for n in numbers], "n string")
    from decimal import Decimal

    assert {r[0]: r[1] for r in rows.select("n", exact_number(F.col("n"))).collect()} == {n: Decimal(v) for n, v in numbers.items()}


def test_repeated_names_and_trailing_text(spark):
    day = '"date": "2024-01-05", "value": 1.0'
    out = _classify(spark, [
        '{' + BASE + ', "note": 1, "note": 2, ' + day + '}',
        '{' + BASE + ', ' + day + '} {"more": 1}',
        '{' + BASE + ', ' + day + '}, {"more": 1}',
        '{' + BASE + ', ' + day + '}] [',
        ' {' + BASE + ', ' + day + '}\n',
    ])
    assert [out[i]["reason"] for i in range(1, 6)] == [None, "malformed", "malformed", "malformed", None]


def test_values_of_24_digits_divide_exactly(spark):
    value = "3" + "0" * 23
    out = _classify(spark, ['{' + BASE + ', "date": "2024-01-05", "value": ' + value + '}'], shares=[("Inv1", "P11", 10**12)])
    assert out[1]["nav_x"] == Decimal(3 * 10**11) and out[1]["reason"] == "out_of_range"


def test_price_text_is_a_plain_decimal_number(spark):
    texts = ["10.5", "10.5\\n", " 10.5", "1e3", "+.5", "5."]
    rows = [(i, T0, '{"TICK": "X", "DATE": "2024-01-05", "PRICE": "' + t + '"}') for i, t in enumerate(texts)]
    found = messages.classify_ticks(spark.createDataFrame(rows, SCHEMAS["tick_messages"])).orderBy("seq").collect()
    assert [r["reason"] for r in found] == [None, "malformed", "malformed", "malformed", None, None]
