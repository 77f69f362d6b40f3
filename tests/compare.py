"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb

SOURCE_TABLES = ["arrivals", "label_lines", "demographics", "airports", "temperatures"]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each source table of ``root`` as a view."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time() else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff_rows(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets, as readable lines; empty when equal."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    out = []
    if len(a) != len(b):
        out.append(f"row counts differ: spark {len(a)} duckdb {len(b)}")
        sa, sb = set(map(_key, a)), set(map(_key, b))
        out += [f"only spark: {r}" for r in a if _key(r) not in sb][:limit]
        out += [f"only duckdb: {r}" for r in b if _key(r) not in sa][:limit]
        return out
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            out.append(f"spark {ra} != duckdb {rb}")
            if len(out) >= limit:
                break
    return out
