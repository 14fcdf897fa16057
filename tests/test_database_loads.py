"""Loads into a database that are interrupted, repeated or compared with their source. All rows are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from docnorm.operators.compare import table_differences
from docnorm.plans import catalog, migration
from docnorm.plans.source_checks import json_fields
from docnorm.sinks.sinks import JdbcSink
from tests.conftest import data_dir
from tests.test_odd_cases import passages

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_interrupted_database_backfill_ends_like_a_whole_one(spark):
    docs = catalog.passages(spark, data_dir("odd"))
    period = "2024-06-01T00:00:00Z", "2024-06-04T00:00:00Z"
    new_sink = lambda: JdbcSink(spark, migration.private_database(), DERBY, push_down=False, partition_by=migration.WINDOW_KEY)
    whole, resumed = new_sink(), new_sink()
    want = migration.load_passages_database(spark, docs, whole, *period).collect()

    def stop(table, windows):
        if table == "Ajustes":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        migration.load_passages_database(spark, docs, resumed, *period, 2, stop)
    # A writer that died left part of a window behind.
    part = whole.read("ConfirmacionAjustes").limit(3)
    resumed.write("ConfirmacionAjustes", part)
    for _ in range(2):
        got = migration.load_passages_database(spark, docs, resumed, *period, 2)
        assert sorted(got.collect()) == sorted(want) and all(r.matches for r in want)
    for table in ("Pasos", "Ajustes", "ConfirmacionAjustes"):
        keys = lambda sink: sorted(r[0] for r in sink.read(table).select("Id").collect())
        assert keys(whole) == keys(resumed)
    assert resumed.count("load_check") == 3 * 8 and resumed.count("load_summary") == 3


def test_travel_times_across_midnight_and_ties(spark, scratch):
    from docnorm.plans.passage_reports import station_travel_times

    seen = [
        ("a", "2024-06-01T23:59:00", "ab 1", "N"), ("b", "2024-06-02T01:59:00", "AB1", "S"),  # exactly two hours, next day
        ("c", "2024-06-02T03:59:01", "AB1", "N"),  # a second too late
        ("d", "2024-06-02T03:59:01", "AB1", "S"),  # same time: ids decide the order
        ("e", "2024-06-02T04:00:00", " ", "N"), ("f", "2024-06-02T04:00:01", "", "S"), ("g", None, "AB1", "N"),
    ]
    rows = [{"id": i, "fechaHora": t, "placa": p, "estacion": s} for i, t, p, s in seen]
    got = station_travel_times(spark, passages(spark, scratch, rows)).collect()
    assert [tuple(r) for r in got] == [("N", "S", 2, 0.0, 3600.0)]


def test_table_differences(spark):
    schema = "k STRING, v INT, w STRING"
    source = spark.createDataFrame([("same", 1, None), ("lost", 1, "a"), ("new", None, "a"), ("twice", 1, "a"), (None, 1, "a")], schema)
    loaded = spark.createDataFrame([("same", 1, None), ("extra", 1, "a"), ("new", 2, "b"), ("twice", 1, "a"), ("twice", 1, "a"), (None, 1, "a")], schema)
    got = {r[0]: tuple(r)[1:] for r in table_differences(source, loaded, ["k"]).collect()}
    assert got == {
        "lost": (1, 0, "missing", None), "extra": (0, 1, "extra", None), "new": (1, 1, "changed", "v,w"), "twice": (1, 2, "repeated", None),
    }
    assert table_differences(source.limit(0), loaded.limit(0), ["k"]).count() == 0
    with pytest.raises(ValueError):
        table_differences(source, loaded.drop("w"), ["k"])


def test_json_fields():
    assert json_fields('{"a": [{"b": 1}, {"b": null}, true, [2.5]], "c.d": "x", "e": {}}') == {
        ("a", "array"), ("a[]", "object"), ("a[].b", "number"), ("a[].b", "null"), ("a[]", "boolean"), ("a[]", "array"), ("a[][]", "number"),
        ("c.d", "text"), ("e", "object"),
    }
    for other in ("", "[1]", '{"a": 1} {}', '{"a": 1, "a": 2}', '{"a": {"b": 1, "b": 1}}', '{"a": NaN}', '{"a": 1', "[" * 100_000):
        assert json_fields(other) == set()


def feed(spark, rows):
    """Feed records from (lsn, doc_id, operation, document)."""
    rows = [(lsn, "S", op, doc, None if body is None else body if isinstance(body, str) else json.dumps(body)) for lsn, doc, op, body in rows]
    records = spark.createDataFrame(rows, "lsn BIGINT, partition_key STRING, operation STRING, doc_id STRING, body STRING")
    return records.withColumn("received_at", F.current_timestamp())
