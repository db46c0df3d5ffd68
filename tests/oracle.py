"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["customer_profile", "bank_event", "holdings_lines", "zip_override",
          "social_vertex", "social_edge"]


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def spark_rows(df, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in con.sql(sql).fetchall()]


def diff(df, con, sql: str, digits: int = 9) -> str | None:
    """None when the two results hold the same rows (as multisets), else a short report."""
    a = Counter(spark_rows(df, digits))
    b = Counter(duck_rows(con, sql, digits))
    if a == b:
        return None
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
            f"only in spark: {only_a}; only in sql: {only_b}")
