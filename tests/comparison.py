"""Helpers that compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("statement_files", "statement_lines", "cards")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", Decimal(v).normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("0",)
    return ("v", v)


def _key(row):
    return tuple(repr(x) for x in row)


def _close(a, b, rel=1e-9):
    if a[0] == "f" and b[0] in ("f", "n"):
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return a == b


def _rows_equal(r1, r2) -> bool:
    return len(r1) == len(r2) and all(_close(a, b) or _close(b, a) for a, b in zip(r1, r2))


def _round_floats(row):
    return tuple(("f", round(x[1], 6)) if x[0] == "f" else x for x in row)


def compare(spark_rows, duck_rows, ordered: bool = False) -> list[str]:
    """Differences between two row lists (empty when they agree)."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    if not ordered:
        a = sorted(a, key=lambda r: _key(_round_floats(r)))
        b = sorted(b, key=lambda r: _key(_round_floats(r)))
    for i, (x, y) in enumerate(zip(a, b)):
        if not _rows_equal(x, y):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) > 5:
                break
    return problems
