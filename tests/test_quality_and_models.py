"""Jobs whose answers are checked by brute force, exact recomputation or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import re
import uuid
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docnorm.functions.keys import python_stable_uuid
from docnorm.plans import catalog, normalization, passage_quality, passage_reports, tag_reports
from docnorm.plans.passage_quality import LatestTable, latest_report
from docnorm.plans.sql_text import instant
from tests.conftest import data_dir
from tests.oracle_support import compare, duck


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.mark.parametrize(
    "job,table,source",
    [
        (normalization.conformed_passages, "Pasos", "Id"),
        (normalization.conformed_passage_confirmations, "ConfirmacionPasos", "Id"),
        (normalization.conformed_adjustments, "Ajustes", "Id"),
        (normalization.conformed_adjustment_confirmations, "ConfirmacionAjustes", "Id"),
    ],
)
def test_conformed_keys_are_uuid5_of_table_and_source_id(spark, folder, job, table, source):
    raw = normalization.passage_tables(spark, folder)[table].select(F.col("Id").alias("src"))
    keys = job(spark, folder).select("Id")
    pairs = raw.withColumn("i", F.monotonically_increasing_id()).join(
        keys.withColumn("i", F.monotonically_increasing_id()), "i"
    )
    for r in pairs.collect():
        if r.src is None:
            assert uuid.UUID(r.Id).version == 4
        else:
            assert r.Id == python_stable_uuid(table, r.src)


def test_surrogate_keys(spark, folder):
    rows = normalization.passage_keys(spark, folder).collect()
    assert len({r.id for r in rows}) == len(rows)
    assert all(r.key == python_stable_uuid("Pasos", r.id) for r in rows)


def fixed_time(text):
    """The pattern's date-times read with the standard library."""
    if text is None or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}", text, re.ASCII):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return None


def number(value):
    return None if value is None else float(value)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conformed_times_and_amounts(spark, scale):
    f = data_dir(scale)
    passages, adjustments = Counter(), Counter()
    for p in catalog.passages(spark, f).select("codigoPaso", "fechaHora", "fechaRecaudo", "fechaActualizacionUsuario", "_ts", "valor", "ajustes").toLocalIterator():
        written = dt.datetime.fromtimestamp(p["_ts"], dt.timezone.utc).replace(tzinfo=None)
        passages[p.codigoPaso, fixed_time(p.fechaHora), fixed_time(p.fechaRecaudo), fixed_time(p.fechaActualizacionUsuario), written, number(p.valor)] += 1
        for a in p.ajustes or []:
            a = a or {k: None for k in ("codigoAjuste", "fechaHora", "fechaRecaudo", "valorAjuste", "valor")}
            adjustments[p.codigoPaso, a["codigoAjuste"], fixed_time(a["fechaHora"]), fixed_time(a["fechaRecaudo"]), number(a["valorAjuste"]), number(a["valor"])] += 1
    got = normalization.conformed_passages(spark, f).select("CodigoPaso", "FechaHora", "FechaRecaudo", "FechaActualizacionUsuario", "FechaCreacion", "Valor")
    assert Counter(map(tuple, got.collect())) == passages and any(k[1] is None for k in passages)
    got = normalization.conformed_adjustments(spark, f).select("CodigoPaso", "CodigoAjuste", "FechaHora", "FechaRecaudo", "ValorAjuste", "Valor")
    assert Counter(map(tuple, got.collect())) == adjustments and any(k[4] for k in adjustments)


def test_audit_latency_quantiles_are_near_the_exact_ones(spark, folder):
    current, times = {}, defaultdict(list)
    for r in catalog.passages(spark, folder).select("id", "_ts", "auditoria").toLocalIterator():
        current[r.id] = max(current.get(r.id, (-1, None)), (r["_ts"], r.auditoria), key=lambda x: x[0])
    for _, a in current.values():
        if a and a.tiempoInicio and a.tiempoFin and a.tiempoFin >= a.tiempoInicio:
            times[a.respondedor].append((a.tiempoFin - a.tiempoInicio) / dt.timedelta(milliseconds=1))
    rows = passage_reports.audit_latency_quantiles(spark, folder).collect()
    assert {r.respondedor: r.n for r in rows} == {k: len(v) for k, v in times.items()}
    for r in rows:
        own = sorted(times[r.respondedor])
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            rank = math.ceil(q * r.n)
            assert value in own and bisect_left(own, value) + 1 - 0.01 * r.n <= rank <= bisect_right(own, value) + 0.01 * r.n


def test_conformed_passages_values(spark, folder):
    out = normalization.conformed_passages(spark, folder)
    assert len(out.columns) == 26 and "_ts" not in out.columns
    got = out.where("FechaCreacion IS NULL OR CodigoIntermediador IS NOT NULL OR AuditoriaId IS NOT NULL").count()
    assert got == 0
    assert out.count() == duck(folder).execute("SELECT count(*) FROM passages").fetchall()[0][0]




@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_passages(spark, scale):
    f = data_dir(scale)
    compare(passage_quality.validate_passages(spark, f), duck(f), passage_quality.VALIDATE_PASSAGES_SQL, "validate_passages")




def test_upsert_latest_is_order_and_replay_independent(spark, folder, scratch):
    docs = catalog.passages(spark, folder)
    table = LatestTable(spark, f"{scratch}/latest")
    parts = docs.randomSplit([0.3, 0.3, 0.4], seed=7)
    for i in (2, 0, 1):
        assert table.merge(parts[i], f"part-{i}")
        if i == 0:
            table.compact()
    assert not table.merge(parts[0], "part-0")
    compare(latest_report(table.read()), duck(folder), passage_quality.UPSERT_PASSAGES_LATEST_SQL, "upsert in batches")
    compare(passage_quality.upsert_passages_latest(spark, folder), duck(folder), passage_quality.UPSERT_PASSAGES_LATEST_SQL, "upsert at once")


def test_category_model_reaches_required_accuracy(spark):
    for scale in ("sf0.01", "sf0.1"):
        f = data_dir(scale)
        out = passage_quality.category_from_axles(spark, f)
        n = out.count()
        right = out.where("actual = predicted").count()
        assert n > 0 and right / n >= 0.9, (scale, right, n)
        assert out.where("predicted NOT IN ('I','II','III','IV','V','VI','VII')").count() == 0


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    out = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            out[m] = (smallest, len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    f = data_dir(scale)
    edges = [(r.src, r.dst) for r in tag_reports.identity_edges(spark, f).collect()]
    want = _union_find(edges)
    got = {r.node: (r.component, r.size) for r in tag_reports.tag_plate_identity_clusters(spark, f).collect()}
    assert got == want


def test_long_chain_converges(spark):
    from docnorm.operators.components import connected_components

    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)], "src STRING, dst STRING")
    comp = connected_components(edges)
    assert comp.select("component").distinct().collect()[0].component == "n0000"
    assert comp.count() == 301


def _exact_rank_value(values, q):
    v = sorted(values)
    return v[max(1, math.ceil(q * len(v))) - 1]


def test_approx_toll_quantiles_within_rank_bound(spark, folder):
    out = {r.categoria: r for r in passage_reports.approx_toll_quantiles(spark, folder).collect()}
    docs = passage_reports._current(spark, folder, None, ["categoriaCobrada", "valor"]).collect()
    groups = defaultdict(list)
    for d in docs:
        if d.categoriaCobrada is not None and d.valor is not None:
            groups[d.categoriaCobrada.strip().upper()].append(d.valor)
    assert set(out) == set(groups)
    for cat, vals in groups.items():
        s = sorted(vals)
        n = len(s)
        assert out[cat].n == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            got = getattr(out[cat], name)
            ranks = [i + 1 for i, x in enumerate(s) if x == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (cat, name)


def test_distinct_plates_within_five_percent(spark, folder):
    got = {(r.estacion, r.day): r.plates for r in passage_reports.distinct_plates_per_station_day(spark, folder).collect()}
    t = instant("fechaHora")
    rows = duck(folder).execute(
        f"""SELECT estacion, CAST({t} AS DATE) AS day, count(DISTINCT upper(regexp_replace(placa, '\\s+', '', 'g')))
            FROM passages WHERE estacion IS NOT NULL AND placa IS NOT NULL AND {t} IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    exact = {(e, d): n for e, d, n in rows}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_toll_anomalies_are_far_from_their_group(spark, folder):
    out = passage_quality.toll_amount_anomalies(spark, folder).collect()
    for r in out:
        assert r.valor < 0 or r.score > 5.0
