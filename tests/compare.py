"""Order-insensitive comparison of result rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import numpy as np


def canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, np.generic):
        return canon(v.item())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when they match)."""
    g = sorted((tuple(canon(x) for x in r) for r in got), key=_sort_key)
    w = sorted((tuple(canon(x) for x in r) for r in want), key=_sort_key)
    out = []
    if len(g) != len(w):
        out.append(f"row counts differ: got {len(g)}, want {len(w)}")
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            out.append(f"got {a}\n want {b}")
            if len(out) >= limit:
                break
    return out


def duckdb_rows(sql: str, tables_dir: str, columns: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in ("uploads", "export_lines", "trade_exports", "strategy_slots", "trade_edits", "accounts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return rel.fetchall()
