"""Laws the jobs must keep whatever the data."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from navflow.operators import dimensions, messages, nav, pricing
from navflow.plans import jobs
from navflow.sources.nav_store import NavTable
from navflow.sources.tables import read_table

SMALL = "sf0.001"


def test_accepted_plus_rejected_is_everything(spark):
    folder = data_dir(SMALL)
    msgs = read_table(spark, folder, "valuation_messages")
    c = messages.classify_valuations(msgs, read_table(spark, folder, "shares"))
    n_all = msgs.select("seq").distinct().count()
    n_acc = messages.accepted_nav_rows(c).count()
    n_rej = messages.rejected(c).count()
    assert n_acc + n_rej == n_all
    assert c.filter(F.col("reason").isNotNull()).select("reason").distinct().count() <= 4


def test_tick_decode_and_rejects_partition_the_feed(spark):
    folder = data_dir(SMALL)
    seqs = read_table(spark, folder, "tick_messages").select("seq").distinct()
    decoded = jobs.tick_decode(spark, folder).select("seq")
    rejected = jobs.tick_message_rejects(spark, folder).select("seq")
    assert decoded.join(rejected, "seq").count() == 0
    assert decoded.unionByName(rejected).distinct().count() == seqs.count()


def test_upsert_is_idempotent(spark):
    folder = data_dir(SMALL)
    history = read_table(spark, folder, "nav_history")
    c = messages.classify_valuations(read_table(spark, folder, "valuation_messages"), read_table(spark, folder, "shares"))
    batch = messages.accepted_nav_rows(c)
    once = nav.upsert(history, batch)
    twice = nav.upsert(once.drop("seq"), batch)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    folder = data_dir(SMALL)
    table = NavTable(spark, scratch_dir)
    table.initialize(read_table(spark, folder, "nav_history"))
    c = messages.classify_valuations(read_table(spark, folder, "valuation_messages"), read_table(spark, folder, "shares"))
    table.write_outcomes(0, c)
    first = table.read().collect()
    rejects = sorted(table.rejects().collect())
    assert rejects == sorted(messages.rejected(c).collect())
    table.write_outcomes(0, c)
    table.write_outcomes(1, c)
    assert sorted(table.read().collect()) == sorted(first)
    assert sorted(table.rejects().collect()) == rejects
    table.compact()
    assert sorted(table.read().collect()) == sorted(first)


def test_older_message_loses_after_compaction(spark, scratch_dir):
    columns = "investor_id string, portfolio_id string, as_of date, nav_per_share decimal(10,2), daily_change decimal(10,2), daily_change_pct decimal(10,2)"
    day, zero = dt.date(2024, 1, 2), Decimal("0.00")

    def rows(*values):
        return spark.createDataFrame([("i", p, day, Decimal(nav), zero, zero, *seq) for p, nav, *seq in values], columns + (", seq long" if len(values[0]) > 2 else ""))

    def stored():
        return {r["portfolio_id"]: str(r["nav_per_share"]) for r in table.read().collect()}

    table = NavTable(spark, scratch_dir)
    table.initialize(rows(("a", "1.00"), ("b", "2.00"), ("c", "3.00")))
    table.write_batch(0, rows(("a", "9.00", 9), ("b", "9.00", 9)))
    table.compact()
    table.write_batch(1, rows(("a", "5.00", 5), ("b", "10.00", 10), ("c", "5.00", 5), ("d", "5.00", 5)))
    expected = {"a": "9.00", "b": "10.00", "c": "5.00", "d": "5.00"}
    assert stored() == expected
    table.compact()
    assert stored() == expected


def test_changes_sum_to_last_minus_first(spark):
    folder = data_dir(SMALL)
    v = pricing.daily_valuations(read_table(spark, folder, "ticks"), read_table(spark, folder, "holdings"))
    w = v.groupBy("investor_id", "portfolio_id").agg(
        F.sum("change").alias("s"), F.max_by("value", "as_of").alias("last"),
        F.min_by("value", "as_of").alias("first"), F.min("value").alias("lo"),
    ).filter(F.col("lo") > 0)
    assert w.count() > 0
    assert w.filter(F.col("s") != F.col("last") - F.col("first")).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir(SMALL)
    ticks = read_table(spark, folder, "ticks")
    holdings = read_table(spark, folder, "holdings")
    a = pricing.daily_valuations(ticks, holdings)
    b = pricing.daily_valuations(ticks.repartition(7, "seq"), holdings.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_salting_splits_a_hot_key_without_changing_the_join(spark):
    from navflow.operators.joins import salted_join

    big = spark.range(0, 5000).select(F.lit("HOT").alias("k"), F.col("id"))
    big = big.unionByName(spark.range(0, 10).select(F.lit("cold").alias("k"), F.col("id")))
    other = spark.createDataFrame([("HOT", 1), ("HOT", 2), ("cold", 3)], "k string, v int")
    out = salted_join(big, other, ["k"], rows_per_bucket=100)
    assert out.count() == 5000 * 2 + 10
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in big.join(other, "k").collect())


def test_uniform_salting_when_keys_are_many(spark, monkeypatch):
    from navflow.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 1)
    monkeypatch.setattr(joins.is_small, "__defaults__", (1,))
    big = spark.range(0, 3000).select((F.col("id") % 3).cast("string").alias("k"), F.col("id"))
    other = spark.createDataFrame([("0", 1), ("1", 2), ("1", 3)], "k string, v int")
    out = joins.salted_join(big, other, ["k"], uniform_buckets=5)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in big.join(other, "k").collect())


def test_of_many_keys_only_hot_ones_are_salted(spark, monkeypatch):
    from navflow.operators import joins

    monkeypatch.setattr(joins.is_small, "__defaults__", (3,))
    big = spark.range(0, 3000).select(F.when(F.col("id") < 2000, 0).otherwise(F.col("id") % 20).cast("string").alias("k"), F.col("id"))
    other = spark.createDataFrame([("0", 1), ("0", 2), ("1", 3), ("x", 4)], "k string, v int")
    # No row could be copied so many times.
    out = joins.salted_join(big, other, ["k"], rows_per_bucket=100, uniform_buckets=2**31 - 1)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in big.join(other, "k").collect())


def test_dimension_reload_changes_nothing(spark):
    folder = data_dir(SMALL)
    feed = read_table(spark, folder, "investor_updates")
    once = dimensions.upsert_investors(feed)
    again = dimensions.upsert_investors(feed.unionByName(feed), current=once)
    assert sorted(once.collect()) == sorted(again.collect())


def test_trading_day_filter_is_idempotent(spark):
    folder = data_dir(SMALL)
    once = pricing.trading_day_ticks(read_table(spark, folder, "ticks"))
    twice = pricing.trading_day_ticks(once)
    assert once.count() == twice.count()
    bad = once.filter((F.weekday("as_of") >= 5) | (F.month("as_of") * 100 + F.dayofmonth("as_of")).isin(
        101, 106, 325, 501, 815, 1028, 1225, 1226))
    assert bad.count() == 0


def test_partitioned_write_prunes_and_round_trips(spark, scratch_dir):
    from navflow.sources.nav_store import read_partitioned, write_partitioned

    folder = data_dir(SMALL)
    hist = read_table(spark, folder, "nav_history")
    write_partitioned(hist, scratch_dir)
    back = read_partitioned(spark, scratch_dir)
    assert hist.exceptAll(back).count() == 0 and back.exceptAll(hist).count() == 0
    first = hist.select("investor_id", "portfolio_id").first()
    one = read_partitioned(spark, scratch_dir, first["investor_id"], first["portfolio_id"])
    assert "PartitionFilters: [isnotnull(investor" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == hist.filter((F.col("investor_id") == first[0]) & (F.col("portfolio_id") == first[1])).count()
    assert len(os.listdir(scratch_dir)) >= 1


@pytest.mark.parametrize("odd_id", [" PF 1", "pf/é", ""])
def test_partition_folders_keep_odd_ids(spark, scratch_dir, odd_id):
    import datetime as dt
    from decimal import Decimal

    from navflow.sources.nav_store import read_partitioned, write_partitioned
    from navflow.sources.tables import SCHEMAS

    # Made-up ids with blanks, a slash, non-ASCII text and an empty string.
    rows = [("IV 1", odd_id, dt.date(2024, 1, 2), Decimal("1.00"), None, Decimal("0.00"))]
    df = spark.createDataFrame(rows, SCHEMAS["nav_history"])
    write_partitioned(df, scratch_dir)
    assert [tuple(r) for r in read_partitioned(spark, scratch_dir).collect()] == rows


def test_dimension_load_twice_changes_nothing(spark, scratch_dir):
    folder = data_dir(SMALL)
    first = sorted(jobs.dimension_load(spark, folder, out_dir=scratch_dir).collect())
    second = sorted(jobs.dimension_load(spark, folder, out_dir=scratch_dir).collect())
    assert first == second
    inv1 = sorted(jobs.dimension_upsert_investors(spark, folder, out_dir=f"{scratch_dir}/i").collect())
    inv2 = sorted(jobs.dimension_upsert_investors(spark, folder, out_dir=f"{scratch_dir}/i").collect())
    assert inv1 == inv2


def test_empty_ids_read_back_by_id(spark, scratch_dir):
    from navflow.sources.nav_store import read_partitioned, write_partitioned

    hist = read_table(spark, data_dir(SMALL), "nav_history").limit(3).withColumn("portfolio_id", F.lit(""))
    write_partitioned(hist, scratch_dir)
    assert read_partitioned(spark, scratch_dir, portfolio_id="").count() == 3
