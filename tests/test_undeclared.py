"""Tables derived from raw documents against a recursive count, and documents of odd shapes."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from docnorm.plans import catalog
from docnorm.plans.source_checks import json_document
from docnorm.plans.undeclared import Number, migrate_undeclared, migrate_undeclared_documents
from tests.conftest import data_dir


def counts_by_hand(bodies):
    rows, kinds, filled, objects = Counter(), defaultdict(set), Counter(), defaultdict(set)

    def scalar(table, column, value):
        if isinstance(value, Number):
            whole = value.lstrip("-").isdigit() and -(2**63) <= int(value) < 2**63
            kinds[table, column].add("bigint" if whole else "double")
        else:
            kinds[table, column].add("boolean" if isinstance(value, bool) else "string")
        filled[table, column] += 1

    def fields(table, path, value):
        for name, v in value.items():
            at = f"{path}.{name}" if path else name
            if isinstance(v, dict):
                objects[table].add(at)
                fields(at, at, v)
            elif isinstance(v, list):
                elements(at, v)
            elif v is not None:
                scalar(table, name, v)

    def elements(path, value):
        for v in value:
            rows[f"{path}[]"] += 1
            if isinstance(v, dict):
                fields(f"{path}[]", f"{path}[]", v)
            elif isinstance(v, list):
                elements(f"{path}[]", v)
            elif v is not None:
                scalar(f"{path}[]", "value", v)

    for body in bodies:
        document = json_document(body, Number) if body is not None else None
        if document is not None:
            rows[""] += 1
            fields("", "", document)
    todo = list(rows)
    while todo:
        table = todo.pop()
        for inner in objects[table]:
            rows[inner] = rows[table]
            todo.append(inner)
    kind = lambda k: next(iter(k)) if len(k) == 1 else "double" if k == {"bigint", "double"} else "string"
    return {(t, c, kind(k), rows[t], filled[t, c]) for (t, c), k in kinds.items()}


def test_feed_documents(spark):
    f = data_dir("odd")
    got = migrate_undeclared_documents(spark, f).collect()
    assert set(map(tuple, got)) == counts_by_hand([r.body for r in catalog.passage_feed(spark, f).collect()]) and len(got) == len(set(got))


def test_odd_documents(spark, scratch):
    documents = [
        {"a": 1, "A": "x", "b": {"c": True, "d": {}}, "list": [1, 2.5, None, {"value": 3, "e": [[4], []]}]}, {"a": 2**70, "b": None, "row_key": "k", "list": []},
        {"b": "text", "empty": [], "n e.w": {"é": False}}, {}, {"a": -5, "b": {"c": "no"}},
    ]
    bodies = [*map(json.dumps, documents), None, "[1]", '{"a": 1, "a": 2}', '{"a": 1} x']
    rows = spark.createDataFrame(list(enumerate(bodies)), "key INT, body STRING")
    got = migrate_undeclared(rows, f"{scratch}/out")
    assert set(map(tuple, got.collect())) == counts_by_hand(bodies)
    parents = {r.row_key for r in spark.read.parquet(f"{scratch}/out/tables/root").collect()}
    children = spark.read.parquet(f"{scratch}/out/tables/list").collect()
    assert parents == {"0", "1", "2", "3", "4"} and [r.parent_key for r in children] == ["0"] * 4 and len({r.row_key for r in children}) == 4
    assert migrate_undeclared(rows.limit(0), f"{scratch}/none").count() == 0
