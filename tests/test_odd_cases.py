"""Cases that clean data does not show: odd texts, long chains, rare groups, repeated merges. All rows are made up."""

from __future__ import annotations

import random
import unicodedata

from pyspark.sql import functions as F

from docnorm.functions.text import fold_text
from docnorm.functions.times import parse_fixed_timestamp, parse_instant
from docnorm.operators.components import connected_components
from docnorm.mappings import PASSAGES_SCHEMA
from docnorm.plans import catalog, migration, passage_quality, passage_reports
from docnorm.sinks.sinks import FolderSink
from docnorm.streaming.lateness import running_max_before
from docnorm.streaming.station_counts import first_creates


def passages(spark, folder, rows):
    """Write passage documents with the given fields; the others are null."""
    schema = spark.createDataFrame([], PASSAGES_SCHEMA).schema
    spark.createDataFrame([{"_ts": 1, **r} for r in rows], schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/passages.parquet")
    return folder


def test_components_of_a_chain_numbered_against_its_direction(spark):
    n = 1000
    edges = spark.createDataFrame([(0, n), *((i + 1, i) for i in range(1, n))], "src long, dst long")
    found = connected_components(edges).agg(F.count("*"), F.max("component")).first()
    assert tuple(found) == (n + 1, 0)


def test_a_final_newline_is_not_part_of_a_time(spark):
    row = spark.range(1).select(
        parse_fixed_timestamp(F.lit("2024-01-02T03:04:05.123\n")), parse_instant(F.lit("2024-01-02T03:04:05Z\n")), parse_instant(F.lit("2024-01-02T03:04:05Z"))
    ).first()
    assert row[0] is None and row[1] is None and row[2] is not None


def test_folding_follows_unicode_decomposition(spark):
    texts = ["Válido", "가각힣", "\U0001109a x", "Ώ é", "한국 ABC"]
    got = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(fold_text("t")).collect()]
    want = ["".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.category(c).startswith("M")).lower() for t in texts]
    assert got == want


def test_lanes_of_any_length(spark, scratch):
    folder = passages(spark, scratch, [{"id": "a", "estacion": "E", "carril": "0000000003", "placa": "AAA111", "placaOCR": "AAA111"}])
    assert [r.lane for r in passage_reports.plate_discrepancy_by_lane(spark, folder).collect()] == [3]


def test_unusual_amounts_in_small_groups_and_negative_ones_anywhere(spark, scratch):
    usual = [{"id": f"u{i}", "estacion": "E", "categoriaCobrada": "I", "fechaHora": f"2024-06-01T{i % 24:02d}:00:00.000", "valor": 100} for i in range(48)]
    odd = [
        {"id": "high", "estacion": "F", "categoriaCobrada": "I", "fechaHora": "2024-06-01T01:00:00.000", "valor": 900},
        {"id": "negative", "estacion": "E", "categoriaCobrada": "I", "fechaHora": "N/A", "valor": -5},
    ]
    found = passage_quality.toll_amount_anomalies(spark, passages(spark, scratch, usual + odd)).collect()
    assert {(r.id, r.reason) for r in found} == {("high", "above_usual"), ("negative", "negative_amount")}


def test_validation_writes_every_document_once(spark, scratch):
    good = {"codigoPaso": "P", "fechaHora": "2024-06-01T01:00:00.000", "valor": 1, "categoriaCobrada": "I"}
    folder = passages(spark, scratch, [{"id": "good", **good}, {"id": "bad", **good, "valor": -1}, {"id": "bad", **good, "valor": -1}])
    rules = passage_quality.validate_passages(spark, folder, f"{scratch}/out").collect()
    assert [tuple(r) for r in rules] == [("bad", 1, "bad_amount")]
    assert [r.id for r in spark.read.parquet(f"{scratch}/out/valid").collect()] == ["good"]
    assert [(r.id, r.valor, r.rules) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == [("bad", -1, ["bad_amount"])] * 2


def test_merging_follows_the_rows_not_their_files(spark, scratch):
    target = f"{scratch}/table"
    merge = lambda folder: {r.id: r.rows_seen for r in passage_quality.upsert_passages_latest(spark, folder, target).collect()}
    folder = passages(spark, scratch, [{"id": "a"}])
    assert merge(folder) == {"a": 1}
    assert merge(f"{folder}/") == {"a": 1}
    spark.read.parquet(f"{folder}/passages.parquet").write.parquet(f"{scratch}/copied/passages.parquet")
    assert merge(f"{scratch}/copied") == {"a": 1}
    assert merge(passages(spark, scratch, [{"id": "a", "_ts": 2}, {"id": "b"}])) == {"a": 2, "b": 1}


def test_running_maximum_over_many_records(spark):
    random.seed(3)
    values = [random.randrange(10**9) for _ in range(100_000)]
    rows = spark.createDataFrame(list(enumerate(values)), "lsn long, t long").repartition(7)
    got = dict(running_max_before(rows, "lsn", "t", 8).select("lsn", "prior_max").collect())
    top = None
    for i, v in enumerate(values):
        assert got[i] == top
        top = v if top is None else max(top, v)


def test_a_document_counts_at_its_first_create(spark):
    rows = spark.createDataFrame([("d", 5, "B"), ("d", 2, "A"), ("e", 1, "C")], "doc_id string, lsn long, partition_key string").withColumn("t", F.lit(None).cast("timestamp"))
    assert {(r.doc_id, r.lsn, r.partition_key) for r in first_creates(rows).collect()} == {("d", 2, "A"), ("e", 1, "C")}


def test_reloading_clears_what_the_source_lost(spark, scratch):
    day, end = "2024-06-01T00:00:00Z", "2024-06-02T00:00:00Z"
    old = {"id": "a", "codigoPaso": "P", "fechaHora": "2024-06-01T01:00:00.000", "ajustes": [{"id": "x", "codigoAjuste": "A"}]}
    docs = catalog.passages(spark, passages(spark, f"{scratch}/old", [old]))
    migration.reload_window(spark, f"{scratch}/out", docs, day, end)
    docs = catalog.passages(spark, passages(spark, f"{scratch}/new", [{**old, "ajustes": None}]))
    rows = {r.table_name: r.rows_in_window for r in migration.reload_window(spark, f"{scratch}/out", docs, day, end).collect()}
    assert rows["Pasos"] == 1 and rows["Ajustes"] == rows["auditoria_Ajustes"] == 0


def test_migrating_a_range_from_json(spark, scratch):
    folder = passages(spark, scratch, [{"id": i, "fechaHora": f"2024-06-0{i}T01:00:00.000"} for i in "123"])
    catalog.passages(spark, folder).write.json(f"{scratch}/json")
    sink = FolderSink(spark, f"{scratch}/out")
    loaded = migration.migrate_documents(spark, "passages", f"{scratch}/json", sink, "2024-06-02T00:00:00Z", "2024-06-03T00:00:00Z", "json")
    assert dict(loaded.collect())["Pasos"] == 1
