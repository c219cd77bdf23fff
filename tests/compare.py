"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

from retailspark.sources.tables import TABLE_NAMES

SQL_DIR = Path(__file__).resolve().parent.parent / "retailspark" / "plans" / "sql"


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def oracle_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def normalize(value):
    if value is None:
        return None
    if isinstance(value, Decimal):
        return ("num", float(value))
    if isinstance(value, float):
        return ("num", value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def canonical(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == ("num",) and b[:1] == ("num",):
        x, y = a[1], b[1]
        return x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff_rows(spark_rows, oracle_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets, compared in canonical order."""
    left, right = canonical(spark_rows), canonical(oracle_rows)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n      oracle {b}")
            if len(problems) >= limit:
                break
    return problems
