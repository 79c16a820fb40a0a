"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _canon(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):+020.4f}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{int(v):+020d}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_equal(spark_rows, duck_rows, ordered: bool = False, limit: int = 5):
    """Compare two row lists as multisets (or in order); returns (ok, message)."""
    left = [tuple(_canon(v) for v in r) for r in spark_rows]
    right = [tuple(_canon(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs reference {len(right)}"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    bad = []
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            bad.append((a, b))
            if len(bad) >= limit:
                break
    if bad:
        return False, "first differing rows:\n" + "\n".join(f"  spark {a}\n  ref   {b}" for a, b in bad)
    return True, ""


def assert_matches(df, con, sql: str, ordered: bool = False):
    """Assert a Spark DataFrame equals the result of ``sql`` on ``con`` (names and rows)."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert list(df.columns) == names, f"columns differ: {df.columns} vs {names}"
    ok, msg = rows_equal(df.collect(), duck_rows, ordered)
    assert ok, msg
