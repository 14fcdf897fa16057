"""Trips stitched across time buckets equal a plain sequential sessionization."""

from __future__ import annotations

import datetime as dt
import random

from docnorm.operators.sessions import session_starts


def _sequential(events, gap):
    out = {}
    by_key = {}
    for k, t, i in events:
        by_key.setdefault(k, []).append((t, i))
    for k, evs in by_key.items():
        evs.sort()
        start = None
        prev = None
        for t, i in evs:
            if prev is None or (t - prev).total_seconds() > gap:
                start = t
            out[i] = start
            prev = t
    return out


def test_matches_sequential_sessions_with_small_buckets(spark):
    # Plates and passage times are made up for the test.
    rng = random.Random(3)
    base = dt.datetime(2024, 6, 1)
    events = []
    n = 0
    for k in ["AAA111", "BBB222", "CCC333"]:
        t = base
        for _ in range(300):
            t = t + dt.timedelta(seconds=rng.choice([30, 600, 3000, 7200, 7201, 20000, 90000]))
            events.append((k, t, f"e{n:05d}"))
            n += 1
            if rng.random() < 0.1:
                events.append((k, t, f"e{n:05d}"))
                n += 1
    df = spark.createDataFrame(events, "k STRING, t TIMESTAMP, id STRING")
    want = _sequential(events, 7200)
    for bucket in (3600, 86400):
        got = {r.id: r.session_start for r in session_starts(df, "k", "t", "id", 7200, bucket).collect()}
        assert got == want, bucket
