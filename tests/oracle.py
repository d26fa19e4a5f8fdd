"""Run a reference SQL file on DuckDB over a folder of input tables and
compare its rows with a Spark DataFrame's, as multisets."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["bronze_records", "api_pages", "bronze_lines", "lookup_requests"]
SQL_DIR = Path(__file__).resolve().parents[1] / "lakerefine" / "plans"


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_sql(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.collect())


def diff(spark_df, name: str, data_dir: str, limit: int = 5) -> str:
    """'' when equal, else a short description of the difference."""
    cols, rows = run_sql(name, data_dir)
    if sorted(cols) != sorted(spark_df.columns):
        return f"columns differ: sql {cols} vs spark {spark_df.columns}"
    got = rows_of(spark_df, cols)
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    if got == want:
        return ""
    missing = list((want - got).elements())[:limit]
    extra = list((got - want).elements())[:limit]
    return f"{sum(want.values())} expected, {sum(got.values())} got; missing {missing}; extra {extra}"
