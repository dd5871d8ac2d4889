"""Helpers to compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb


def duck(tables_dir: str, sql: str, tables: tuple[str, ...]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(v, 6) if isinstance(v, float) else v for v in row))


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    """Same multiset of rows; floats compare with a relative tolerance of 1e-9."""
    na = sorted((tuple(_norm(v) for v in r) for r in a), key=_sort_key)
    nb = sorted((tuple(_norm(v) for v in r) for r in b), key=_sort_key)
    return len(na) == len(nb) and all(_close(x, y) for x, y in zip(na, nb))
