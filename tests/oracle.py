"""Compare a Spark job's rows with a DuckDB statement over the same landing files."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_rows(landing_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(landing_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def diff(spark_df, landing_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (as multisets), else a report."""
    cols, expected = duckdb_rows(landing_dir, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} vs duckdb {cols}"
    got = normalized(tuple(r) for r in spark_df.collect())
    exp = normalized(expected)
    if got == exp:
        return None
    missing = list((exp - got).elements())[:limit]
    extra = list((got - exp).elements())[:limit]
    return (
        f"spark {sum(got.values())} rows, duckdb {sum(exp.values())} rows\n"
        f"  only in duckdb: {missing}\n  only in spark: {extra}"
    )
