"""Report files: names, line counts and storage paths."""

from __future__ import annotations

from collections import Counter

from conftest import data_dir
from navflow.plans import jobs
from navflow.sources.reports import arrow_uri, write_report_files


def test_each_portfolio_has_its_own_file(spark, tmp_path):
    ids = [("a", "b"), ("a_b", "c"), ("a", "b_c"), ("x/y", "z"), ("50%", ""), ("long", "n" * 300)]
    lines = spark.createDataFrame(
        [(inv, port, n, f"{inv} {port} {n}") for inv, port in ids for n in range(3)],
        "investor_id string, portfolio_id string, line_no int, line string",
    )
    rows = write_report_files(lines, f"file://{tmp_path}/out").collect()
    names = {(r["investor_id"], r["portfolio_id"]): r["file_name"] for r in rows}
    assert len(rows) == len(set(names.values())) == len(ids)
    assert names["a", "b"] == "a_b_stats.txt" and names["50%", ""] == "50%__stats.txt"
    for (inv, port), name in names.items():
        assert (tmp_path / "out" / name).read_text() == "".join(f"{inv} {port} {n}\n" for n in range(3))
    assert {r["lines"] for r in rows} == {3}


def test_files_hold_all_report_lines(spark):
    folder = data_dir("sf0.001")
    expected = Counter((r["investor_id"], r["portfolio_id"]) for r in jobs.report_lines(spark, folder).collect())
    found = {(r["investor_id"], r["portfolio_id"]): r["lines"] for r in jobs.report_files(spark, folder).collect()}
    assert found == expected


def test_object_store_paths():
    assert arrow_uri("s3a://bucket/reports") == "s3://bucket/reports"
    assert arrow_uri("hdfs://name/reports") == "hdfs://name/reports"
