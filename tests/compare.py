"""Comparing Spark results with DuckDB reference SQL as bags of rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime

INPUT_TABLES = ["weather_sites", "weather_payloads", "payload_batch", "weather_forecasts", "final_history"]


def _norm(value):
    if value is None:
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    # Floats are rounded coarsely only to line rows up; values are compared exactly below.
    return tuple(
        (0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (1, v) if not isinstance(v, (str, date)) else (2, str(v))
        for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def same_bags(got, want) -> tuple[bool, str]:
    """Compare two row lists as bags, floats within a relative 1e-9."""
    g, w = normalise(got), normalise(want)
    if len(g) != len(w):
        missing = Counter(w) - Counter(g)
        extra = Counter(g) - Counter(w)
        return False, f"{len(g)} rows vs {len(w)} expected; missing e.g. {list(missing)[:2]}; extra e.g. {list(extra)[:2]}"
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row differs: {a} vs expected {b}"
    return True, ""


def duckdb_rows(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return columns, rows


def assert_same_rows(df, sql: str, data_dir: str) -> None:
    """The Spark result and the DuckDB reference hold the same bag of rows."""
    columns, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns], (df.columns, columns)
    ok, why = same_bags([tuple(r) for r in df.collect()], expected)
    assert ok, why
