"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["parcels", "landuse_types", "meal_checks", "car_models", "districts"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows_of(records, digits: int = 8):
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_rows, duck_rows, digits: int = 8, limit: int = 5) -> list[str]:
    """Rows in one result but not the other (multiset difference)."""
    from collections import Counter

    a, b = Counter(rows_of(spark_rows, digits)), Counter(rows_of(duck_rows, digits))
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return [f"spark only: {r}" for r in only_a] + [f"sql only: {r}" for r in only_b]
