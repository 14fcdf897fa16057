"""Compare a Spark DataFrame with the rows of a DuckDB expected-result query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["passages", "passages_one_level", "user_lists", "denials", "evidence", "tag_codes", "passage_feed"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str, label: str = "") -> None:
    """Assert equal multisets of rows (columns in the Spark frame's order, matched by name)."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    cols = spark_df.columns
    assert sorted(c.lower() for c in cols) == sorted(n.lower() for n in names), (label, cols, names)
    pos = {n.lower(): i for i, n in enumerate(names)}
    duck_rows = [tuple(r[pos[c.lower()]] for c in cols) for r in duck_rows]
    got, want = normalized(spark_df.collect()), normalized(duck_rows)
    missing, extra = _pair_close(want - got, got - want)
    assert not missing and not extra, f"{label}: {sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; {sum(extra.values())} extra, e.g. {list(extra)[:3]}"


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
            if not math.isclose(x, float(y), rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
            if not math.isclose(float(x), y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Cancel rows that differ only by floating-point rounding."""
    missing, extra = Counter(missing), Counter(extra)
    for m in list(missing):
        for e in list(extra):
            while missing[m] > 0 and extra[e] > 0 and _close(m, e):
                missing[m] -= 1
                extra[e] -= 1
    return +missing, +extra
