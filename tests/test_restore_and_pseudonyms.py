"""Restored documents and pseudonymized copies against values worked out in Python."""

from __future__ import annotations

import hashlib
import hmac
import re

import pytest
from pyspark.sql import functions as F

from docnorm.mappings import COLLECTIONS, PASSAGES_MAPPING
from docnorm.operators.normalize import normalize
from docnorm.operators.restore import restore
from docnorm.plans import catalog
from docnorm.plans.pseudonyms import PERSONAL, pseudonymized_copy
from docnorm.plans.rollback import compare_restored, restore_documents
from tests.conftest import data_dir
from tests.test_plans import plan_text


def canonical(value):
    if isinstance(value, dict):
        inner = tuple((k, canonical(v)) for k, v in sorted(value.items()))
        return inner if any(v is not None for _, v in inner) else None
    if isinstance(value, list):
        return frozenset(map(canonical, value)) or None
    return value


DETAILS = {"confirmacionesProcesamiento": "codigoPaso", "ajustes": "codigoPaso", "confirmacionProcesamientos": "codigoAjuste"}


def rebuilt(docs):
    """Each document from the distinct rows and audits of all: ``{id: (document, whether an owner has several audits)}``."""
    rows, audits = {}, {}

    def split(table, key, value):
        own = {k: v for k, v in value.items() if k != "auditoria" and k not in DETAILS}
        if value.get("id") is not None:
            audits.setdefault((table, value["id"]), {})[canonical(value["auditoria"] or {})] = value["auditoria"]
        if key is not None or table == "root":
            rows.setdefault((table, key), {})[canonical(own)] = own
        for name in value.keys() & DETAILS.keys():
            for element in value[name] or []:
                split(name, value[DETAILS[name]], element or dict.fromkeys(shapes[name]))

    def join(table, own):
        found = list(audits.get((table, own["id"]), {None: None}).values()) if own["id"] is not None else [None]
        value, several = own | {"auditoria": found[0]}, len(found) > 1
        for name in DETAILS.keys() & shapes[table]:
            parts = [join(name, r) for r in rows.get((name, own[DETAILS[name]]), {}).values()] if own[DETAILS[name]] is not None else []
            value[name], several = [p for p, _ in parts], several or any(s for _, s in parts)
        return value, several

    shapes = {"root": set(docs[0])}
    for name, outer in (("confirmacionesProcesamiento", docs), ("ajustes", docs), ("confirmacionProcesamientos", [a for d in docs for a in d["ajustes"] or [] if a])):
        shapes[name] = set(next(e for o in outer for e in o[name] or [] if e))
    for d in docs:
        split("root", None, d)
    return {own["id"]: join("root", own) for own in rows["root", None].values()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restored_documents(spark, scale):
    f = data_dir(scale)
    current = {}
    for r in catalog.passages(spark, f).collect():
        if r.id not in current or r["_ts"] > current[r.id]["_ts"]:
            current[r.id] = r.asDict(recursive=True)
    want = {}
    for i, (doc, several) in rebuilt(list(current.values())).items():
        inner = sum(len(a["confirmacionProcesamientos"]) for a in doc["ajustes"])
        want[i] = (i, len(doc["confirmacionesProcesamiento"]), len(doc["ajustes"]), inner, not several and canonical(doc) == canonical(current[i]))
    got = {r.id: tuple(r) for r in restore_documents(spark, f).collect()}
    assert got == want and any(w[4] for w in want.values())


def test_lost_and_changed_values_are_noticed(spark):
    docs = catalog.passages(spark, data_dir("sf0.001")).dropDuplicates(["id"]).dropDuplicates(["codigoPaso"]).where("codigoPaso IS NOT NULL").checkpoint()
    tables = normalize(docs, PASSAGES_MAPPING)
    whole = {r.id for r in compare_restored(docs, restore(tables, PASSAGES_MAPPING, docs.schema)).where("restored").collect()}
    lost = tables["ConfirmacionPasos"].where("CodigoPaso IS NOT NULL AND Id IS NOT NULL").join(docs.where(F.col("id").isin(list(whole))).select(F.col("codigoPaso").alias("CodigoPaso")), "CodigoPaso").first()
    changed = tables["Pasos"].where(F.col("Id").isin(list(whole)) & (F.col("CodigoPaso") != lost.CodigoPaso)).first().Id
    damaged = tables | {
        "ConfirmacionPasos": tables["ConfirmacionPasos"].where(~F.col("Id").eqNullSafe(lost.Id)),
        "Pasos": tables["Pasos"].withColumn("Estacion", F.when(F.col("Id") == changed, "elsewhere").otherwise(F.col("Estacion"))),
    }
    still = {r.id for r in compare_restored(docs, restore(damaged, PASSAGES_MAPPING, docs.schema)).where("restored").collect()}
    owner = docs.where(F.col("codigoPaso") == lost.CodigoPaso).first().id
    assert whole - still == {owner, changed}


def test_restoring_shuffles_rows_once_per_key(spark):
    docs = catalog.passages(spark, data_dir("sf0.001"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(restore(normalize(docs, PASSAGES_MAPPING), PASSAGES_MAPPING, docs.schema))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Four audit tables by Id, Pasos by Id and CodigoPaso, the two confirmation tables by Id and owner, Ajustes by all three keys.
    assert plan.count("Arguments: hashpartitioning(") == 4 + 2 + 2 * 2 + 3


def test_pseudonymized_copy(spark, scratch):
    f, secret = data_dir("odd"), b"made up for this test"
    listed = {(r.kind, r.original): r.pseudonym for r in pseudonymized_copy(spark, f, scratch, secret).collect()}
    originals, names = {o for _, o in listed}, set(listed.values())
    assert len(names) == len(listed) and not names & originals
    for (kind, value), name in list(listed.items())[:50]:
        assert name == kind[0] + hmac.new(secret, f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()[:40]

    bare = lambda v: re.sub(r"\s+", "", v).upper()
    seen = set()
    for name, collection in COLLECTIONS.items():
        for table, df in normalize(catalog.load(spark, f, name), collection.mapping).items():
            want = []
            for r in df.collect():
                row = r.asDict()
                for c, kind in PERSONAL.items():
                    if row.get(c) and bare(row[c]):
                        seen.add((kind, bare(row[c])))
                        row[c] = listed[kind, bare(row[c])]
                want.append(repr(sorted(row.items())))
            got = [repr(sorted(r.asDict().items())) for r in spark.read.parquet(f"{scratch}/copy/{name}/{table}").collect()]
            assert sorted(got) == sorted(want), table
    assert seen == listed.keys()
