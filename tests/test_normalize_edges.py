"""Edge cases of normalization, validation and conformance on small hand-built documents."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from docnorm.functions.keys import python_stable_uuid
from docnorm.operators.conform import Cast, ConformError, Placeholder, Rename, SurrogateKey, conform
from docnorm.operators.normalize import array_to_table, capitalize_columns, normalize, rename_columns, struct_to_table
from docnorm.sinks.sinks import FolderSink, SinkError, write_tables
from docnorm.spec import Detail, Mapping, MappingError, capitalize, validate

# Small documents invented for these tests, with the odd shapes real exports have.
SCHEMA = (
    "id STRING, code STRING, items ARRAY<STRUCT<id: STRING, sku: STRING, qty: INT, auditoria: STRUCT<who: STRING>, "
    "parts ARRAY<STRUCT<pn: STRING>>>>, info STRUCT<note: STRING, auditoria: STRUCT<who: STRING>>, "
    "auditoria STRUCT<who: STRING>, tags ARRAY<STRING>, n INT"
)

DOCS = [
    ("d1", "C1", [("i1", "a", 1, ("u1",), [("p1",), ("p2",)]), ("i1", "a", 1, ("u1",), [("p1",), ("p2",)]), None],
     ("n1", None), ("x",), ["t"], 1),
    ("d2", "C2", None, None, None, None, 2),
    ("d3", "C3", [], ("n3", ("w",)), ("y",), [], 3),
    (None, None, [("i9", "b", 2, None, None)], None, None, None, 4),
]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA)


MAPPING = Mapping(
    table="Root",
    audit=True,
    details=(
        Detail(
            field="ITEMS",
            table="Items",
            key="code",
            audit=True,
            details=(Detail(field="parts", table="Parts", key="Sku"),),
        ),
        Detail(field="info", table="Info", audit=True),
    ),
)


def test_capitalize_names():
    assert [capitalize(n) for n in ["placaOCR", "_ts", "a.b", "x"]] == ["PlacaOCR", "_ts", "A.b", "X"]


def test_array_nulls_repeats_and_empty(spark, docs):
    rows = array_to_table(capitalize_columns(docs), "items", key="Code").collect()
    # d1 has [x, x, null]: three rows; d2 null and d3 empty give none; a null owner key is kept.
    assert len(rows) == 4
    assert sum(1 for r in rows if r.Code == "C1" and r.Sku is None and r.Qty is None) == 1
    assert sum(1 for r in rows if r.Code == "C1" and r.Sku == "a") == 2
    assert any(r.Code is None and r.Sku == "b" for r in rows)


def test_struct_keeps_one_row_per_owner(spark, docs):
    rows = struct_to_table(capitalize_columns(docs), "info").collect()
    assert len(rows) == 4
    assert {r.Id: r.Note for r in rows} == {"d1": "n1", "d2": None, "d3": "n3", None: None}


def test_whole_mapping_counts_and_order(spark, docs):
    tables = normalize(docs, MAPPING)
    assert list(tables) == ["Root", "auditoria_Root", "Items", "auditoria_Items", "Parts", "Info", "auditoria_Info"]
    counts = {k: v.count() for k, v in tables.items()}
    assert counts == {"Root": 4, "auditoria_Root": 4, "Items": 4, "auditoria_Items": 4, "Parts": 4, "Info": 4, "auditoria_Info": 4}
    assert tables["Root"].columns == ["Id", "Code", "Tags", "N"]
    assert tables["Items"].columns == ["Code", "Id", "Sku", "Qty"]
    assert tables["Parts"].columns == ["Sku", "Pn"]
    assert tables["auditoria_Items"].columns == ["Id", "Who"]
    assert tables["auditoria_Items"].where("Id IS NULL").count() == 1


def test_sibling_arrays_do_not_multiply(spark):
    df = spark.createDataFrame([("k", [(1,), (2,)], [(1,), (2,), (3,)])], "id STRING, a ARRAY<STRUCT<x: INT>>, b ARRAY<STRUCT<y: INT>>")
    m = Mapping(table="R", details=(Detail(field="a", table="A"), Detail(field="b", table="B")))
    t = normalize(df, m)
    assert (t["A"].count(), t["B"].count()) == (2, 3)


@pytest.mark.parametrize(
    "field,ddl",
    [
        ("n", "id STRING, n INT"),
        ("m", "id STRING, m MAP<STRING, INT>"),
        ("tags", "id STRING, tags ARRAY<STRING>"),
        ("missing", "id STRING"),
    ],
)
def test_invalid_details_name_the_path(spark, field, ddl):
    df = spark.createDataFrame([], ddl)
    with pytest.raises(MappingError, match=field):
        validate(Mapping(table="R", details=(Detail(field=field, table="X"),)), df.schema)


def test_carried_key_collision_needs_alias(spark):
    df = spark.createDataFrame([("p", [("e",)])], "id STRING, xs ARRAY<STRUCT<id: STRING>>")
    with pytest.raises(MappingError, match="collides"):
        validate(Mapping(table="R", details=(Detail(field="xs", table="X"),)), df.schema)
    ok = Mapping(table="R", details=(Detail(field="xs", table="X", key_alias="OwnerId"),))
    assert normalize(df, ok)["X"].columns == ["OwnerId", "Id"]


def test_rename_absent_and_no_rules(spark, docs):
    flat = capitalize_columns(docs).select("Id", "N")
    assert rename_columns(flat, {"Nope": "X"}).columns == ["Id", "N"]
    assert conform(flat, "T", ()).columns == ["Id", "N"]
    assert conform(flat, "T", (Rename("Nope", "X"),)).columns == ["Id", "N"]


def test_placeholder_needs_overwrite(spark, docs):
    flat = capitalize_columns(docs).select("Id", "N")
    with pytest.raises(ConformError):
        conform(flat, "T", (Placeholder("N"),))
    out = conform(flat, "T", (Placeholder("N", overwrite=True), Placeholder("Extra"), Cast("Id", "string")))
    assert out.columns == ["Id", "N", "Extra"]
    assert out.where("N IS NOT NULL OR Extra IS NOT NULL").count() == 0


def test_stable_keys_equal_python_uuid5_and_survive_repartitioning(spark):
    ids = [f"id-{i}" for i in range(200)] + ["ñandú", ""]
    df = spark.createDataFrame([(i,) for i in ids], "Id STRING")
    a = {r.src: r.Id for r in conform(df.withColumn("src", F.col("Id")), "Pasos", (SurrogateKey("Id"),)).collect()}
    b = {r.src: r.Id for r in conform(df.repartition(7).withColumn("src", F.col("Id")), "Pasos", (SurrogateKey("Id"),)).collect()}
    assert a == b
    for k, v in a.items():
        assert v == python_stable_uuid("Pasos", k)
        assert uuid.UUID(v).version == 5
    assert len(set(a.values())) == len(a)


def test_null_and_random_keys_are_version_4(spark):
    df = spark.createDataFrame([(None,), (None,), ("x",)], "Id STRING")
    keys = [r.Id for r in conform(df, "T", (SurrogateKey("Id"),)).collect()]
    nulls = [k for k in keys if uuid.UUID(k).version == 4]
    assert len(nulls) == 2 and len(set(nulls)) == 2
    rnd = [r.Id for r in conform(df, "T", (SurrogateKey("Id", mode="random"),)).collect()]
    assert all(uuid.UUID(k).version == 4 for k in rnd) and len(set(rnd)) == 3


def test_nested_column_left_in_a_table_fails_before_any_write(spark, docs, scratch):
    tables = {"Good": capitalize_columns(docs).select("Id"), "Bad": capitalize_columns(docs).select("Id", "Info")}
    sink = FolderSink(spark, scratch)
    with pytest.raises(SinkError):
        write_tables(tables, sink)
    assert not sink.exists("Good")

