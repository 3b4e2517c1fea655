"""Correcting tickers of a few holdings, with the expected rows written out."""

from __future__ import annotations

from navflow.plans import jobs
from navflow.sources.tables import SCHEMAS
from tables import D, tick, write_tables


def test_corrections_free_days_and_repeat_to_nothing(spark, scratch_dir):
    listings = [(t, "E1", t, D(2020, 1, 1), None) for t in ("ABC", "Dup", "DUP", "XY")]
    holdings = [("A", "P", "abc ", 5), ("A", "P", "ABC", 2), ("A", "Q", "XY", 1), ("B", "P", "dup", 1), ("C", "P", " xy", 4), ("D", "P", "none", 1)]
    ticks = [tick(1, "ABC", D(2024, 4, 2), "1.00"), tick(2, "XY", D(2024, 4, 2), "1.00"), tick(3, "XY", D(2024, 4, 3), "1.00"), tick(4, "XY", D(2024, 4, 6), "1.00")]
    folder = write_tables(spark, f"{scratch_dir}/in", {"listings": listings, "holdings": holdings, "ticks": ticks})
    found = {r["investor_id"]: ([tuple(c) for c in r["corrections"]], r["days_before"], r["days_after"]) for r in jobs.holdings_repair(spark, folder, f"{scratch_dir}/out").collect()}
    assert found == {"A": ([("abc ", "ABC")], 0, 1), "C": ([(" xy", "XY")], 0, 2)}
    corrected = spark.read.schema(SCHEMAS["holdings"]).parquet(f"{scratch_dir}/out/holdings")
    assert ("A", "P", "ABC", 7) in [tuple(r) for r in corrected.collect()] and corrected.count() == 5
    again = write_tables(spark, f"{scratch_dir}/again", {"listings": listings, "ticks": ticks})
    corrected.write.parquet(f"{again}/holdings.parquet")
    assert jobs.holdings_repair(spark, again).count() == 0


def test_prices_are_carried_from_the_first_to_the_end_of_the_feed(spark, scratch_dir):
    holdings = [("A", "P", "X", 10), ("A", "P", "Y", 1), ("A", "Q", "Z", 1)]
    ticks = [tick(1, "X", D(2024, 4, 2), "1.00"), tick(2, "Y", D(2024, 4, 4), "2.00"), tick(3, "X", D(2024, 4, 5), "3.00"), tick(4, "W", D(2024, 4, 8), "1.00")]
    folder = write_tables(spark, scratch_dir, {"holdings": holdings, "ticks": ticks})
    found = [tuple(map(str, r))[1:] for r in jobs.estimated_valuations(spark, folder).orderBy("as_of").collect()]
    assert found == [
        ("P", "2024-04-04", "12.00", "10.00", "1", "2024-04-02"),
        ("P", "2024-04-05", "32.00", "2.00", "1", "2024-04-04"),
        ("P", "2024-04-08", "32.00", "32.00", "2", "2024-04-04"),
    ]
