"""Alerts for unaccepted passages against brute force, in other batches and after a restart."""

from __future__ import annotations

import datetime as dt
import json
from docnorm.streaming.overdue import OverdueConfirmations

DAY = dt.timedelta(hours=24)


def alerts_by_hand(rows, invalid):
    rows = sorted(rows, key=lambda r: (r.received_at, r.lsn))
    open_, settled = {}, set()
    for r in rows:
        if r.lsn in invalid:
            continue
        body = json.loads(r.body) if r.operation != "delete" else {}
        if r.operation != "delete" and r.doc_id not in open_:
            open_[r.doc_id] = (r.doc_id, body.get("codigoPaso"), r.received_at, r.received_at + DAY)
        taken = any(c and c.get("codigoRespuesta") == 0 for c in body.get("confirmacionesProcesamiento") or [])
        if r.doc_id in open_ and (taken or r.operation == "delete") and r.received_at <= open_[r.doc_id][3]:
            settled.add(r.doc_id)
    return sorted(a for d, a in open_.items() if d not in settled and a[3] <= rows[-1].received_at)


def run(spark, folder, feed, cuts):
    overdue = OverdueConfirmations(spark, folder)
    ordered = feed.collect()
    ordered.sort(key=lambda r: (r.received_at, r.lsn))
    for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(ordered)])):
        batch = spark.createDataFrame(ordered[a:b], feed.schema)
        overdue.process_batch(batch, n)
        if n == 1:
            overdue.process_batch(batch, n)  # replayed after a restart
    return sorted(map(tuple, overdue.alerts().collect()))


def test_moments_of_the_deadline(spark, scratch):
    start, done = dt.datetime(2024, 6, 1), {"confirmacionesProcesamiento": [None, {"codigoRespuesta": 0}]}
    events = [
        ("late", 0, {}), ("just", 0, {}), ("again", 0, {"codigoPaso": "A"}), ("gone", 0, {}), ("once", 0, done),
        ("again", 5, {"codigoPaso": "B"}), ("gone", 7, None), ("just", 24, done), ("late", 24.001, done), ("end", 25, {}), ("again", 60, {}), ("other", 49, {}),
    ]
    rows = [
        (i, "S", "create" if b is not None else "delete", d, start + dt.timedelta(hours=h), None if b is None else json.dumps(b)) for i, (d, h, b) in enumerate(events)
    ]
    feed = spark.createDataFrame([r for r in rows if r[3] != "again" or r[0] < 10], "lsn BIGINT, partition_key STRING, operation STRING, doc_id STRING, received_at TIMESTAMP, body STRING")
    for cuts in ([], [7], [3, 9]):
        got = run(spark, f"{scratch}/{len(cuts)}", feed, cuts)
        assert [(d, c) for d, c, *_ in got] == [("again", "A"), ("end", None), ("late", None)]
