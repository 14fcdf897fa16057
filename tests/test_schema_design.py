"""Discovered references and column sizes against brute force over all documents."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest

from docnorm.mappings import COLLECTIONS
from docnorm.operators.normalize import normalize
from docnorm.plans import catalog
from docnorm.plans.schema_design import column_sizes, discover_keys, discover_references, minimal_keys, references_between, target_column_sizes
from docnorm.plans.source_checks import REFERENCES
from tests.conftest import data_dir


def texts(value, path, owner):
    if isinstance(value, list):
        for element in value:
            yield from texts(element, path, owner)
    elif isinstance(value, dict):
        owner = value.get("id") if value.get("id") is not None else owner
        for name, inner in value.items():
            yield from texts(inner, f"{path}.{name}", owner)
    elif isinstance(value, str):
        yield path, value, owner


def references_by_hand(documents):
    owners = defaultdict(lambda: defaultdict(set))
    for name, rows in documents.items():
        for row in rows:
            for field, value, owner in texts(row, name, None):
                owners[field][value].add(owner)
    found = set()
    for target, held in owners.items():
        if 100 * sum(len(o) == 1 for o in held.values()) >= 95 * len(held):
            for field, values in owners.items():
                common = len(values.keys() & held.keys())
                if field != target and 100 * common >= 80 * len(values):
                    found.add((field, target, len(values), common, common / len(values)))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_discovered_references(spark, scale):
    f = data_dir(scale)
    documents = {name: [r.asDict(recursive=True) for r in catalog.load(spark, f, name).collect()] for name in COLLECTIONS}
    rows = discover_references(spark, f).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == references_by_hand(documents)


def test_known_references_are_found(spark):
    found = {(r.field, r.target) for r in discover_references(spark, data_dir("sf0.01")).collect()}
    known = {(field, target) for field, target in REFERENCES.items() if target != "tag_codes.epc"}  # tags are spelt in several ways
    assert len(found & known) >= len(known) - 1


def test_no_documents_have_no_references(spark):
    empty = {name: catalog.load(spark, data_dir("odd"), name).limit(0) for name in ("tag_codes", "denials")}
    assert references_between(empty).isEmpty()
    sizes = column_sizes(empty | {"denials": empty["denials"].drop("auditoria")}).collect()
    assert len(sizes) == 2 + 16 and all((r.rows, r.nulls, r.distinct_values, r.max_characters) == (0, 0, 0, None) for r in sizes)


def test_column_sizes(spark):
    f = data_dir("odd")
    want = {}
    for name, collection in COLLECTIONS.items():
        for table, df in normalize(catalog.load(spark, f, name), collection.mapping).items():
            rows = df.collect()
            for i, field in enumerate(df.schema.fields):
                values = [r[i] for r in rows if r[i] is not None]
                longest = max((len(v) for v in values if isinstance(v, str)), default=None)
                want[table, field.name] = (field.dataType.simpleString(), len(rows), len(rows) - len(values), len(set(values)), longest)
                assert not values or isinstance(values[0], (str, int, bool, dt.datetime))
    got = target_column_sizes(spark, f).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)


def keys_by_hand(columns, rows, most):
    found = []
    for size in range(1, most + 1):
        for key in combinations(range(len(columns)), size):
            held = {tuple(row[i] for i in key) for row in rows}
            if rows and len(held) == len(set(rows)) and not any(None in v for v in held) and not any(set(k) <= set(key) for k in found):
                found.append(key)
    return {tuple(columns[i] for i in key) for key in found}


def test_minimal_keys_of_odd_rows(spark):
    rows = [(1, "a", None, 0), (1, "b", "x", 0), (2, "a", "y", 0), (2, "a", "y", 0), (3, "c", "z", 1), (3, "d", "v", 1)]
    table = spark.createDataFrame(rows, "`a.b` INT, c STRING, d STRING, e INT").repartition(3)
    for most, first_rows in ((1, 2), (2, 1), (3, 100)):
        got = {tuple(r.key_columns) for r in minimal_keys({"t": table, "none": table.limit(0)}, most, first_rows).collect()}
        assert got == keys_by_hand(table.columns, rows, most)


def test_discovered_keys(spark):
    f = data_dir("odd")
    want = set()
    for name, collection in COLLECTIONS.items():
        for table, df in normalize(catalog.load(spark, f, name), collection.mapping).items():
            want |= {(table, key) for key in keys_by_hand(df.columns, [tuple(r) for r in df.collect()], 2)}
    got = [(r.table_name, tuple(r.key_columns)) for r in discover_keys(spark, f).collect()]
    assert set(got) == want and len(got) == len(want)
