"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "navflow", "plans", "sql")


def sql_for(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v)) if v != v.to_integral_value() or abs(v) < 1e15 else int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def normalized(rows, cols) -> Counter:
    return Counter(tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows)


def compare(spark_df, data_dir: str, sql: str, float_tol: float = 1e-6) -> tuple[bool, str]:
    """Multiset comparison of a Spark DataFrame with a DuckDB query.

    Columns are matched by name.  Decimals and doubles compare as floats
    rounded to 6 places, which tolerates differences in summation order.
    """
    cols, drows = duckdb_rows(data_dir, sql)
    srows = [r.asDict(recursive=True) for r in spark_df.select(*cols).collect()]
    a = normalized(srows, cols)
    b = normalized([dict(zip(cols, r)) for r in drows], cols)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, (
        f"spark={sum(a.values())} duckdb={sum(b.values())} rows; "
        f"only in spark: {only_s}; only in duckdb: {only_d}"
    )
