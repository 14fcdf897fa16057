"""Migrate raw JSON documents that nobody has declared a schema for.

One pass over the documents finds every field at every depth and what its values are; from
that follow the relational tables.  A second pass cuts each document into rows for all
tables at once.  Fields that ever hold an object or an array become tables of their own,
whose rows name the row of the table around them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.plans import catalog
from docnorm.plans.source_checks import json_document
from docnorm.session import work_folder
from docnorm.sinks.sinks import write_concurrently

MAPPING = "table_path STRING, table_name STRING, parent STRING, column_name STRING, stored_name STRING, type STRING"


class Number(str):
    """A JSON number as it is written."""

    @property
    def kind(self) -> str:
        return "bigint" if re.fullmatch(r"-?[0-9]{1,19}", self) and -(1 << 63) <= int(self) < 1 << 63 else "double"


def _kind(value) -> str:
    return value.kind if isinstance(value, Number) else "boolean" if isinstance(value, bool) else "string"


def _text(value) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value).encode("utf-8", "replace").decode()


def _inside(path: str, value) -> Iterator[tuple[str, str, object]]:
    """``(field, path, value)`` of what an object or array holds; elements have no field."""
    if isinstance(value, dict):
        yield from ((name, f"{path}.{name}" if path else name, v) for name, v in value.items())
    elif isinstance(value, list):
        yield from (("", f"{path}[]", v) for v in value)


def fields(document: dict) -> Iterator[tuple[str, str | None, str | None, str | None]]:
    """``(table, parent, column, kind)`` of every value, and ``(table, parent, None, None)`` of every table."""
    yield "", None, None, None
    todo: list[tuple[str, str, object]] = [("", "", document)]  # table, path, value
    while todo:
        table, path, value = todo.pop()
        for name, at, v in _inside(path, value):
            own = table
            if isinstance(value, list):
                own = at
                yield own, table, None, None
            if isinstance(v, dict) and not isinstance(value, list):
                yield at, table, None, None
                own = at
            if isinstance(v, (dict, list)):
                if isinstance(v, list):
                    yield f"{at}[]", own, None, None  # also without elements
                todo.append((own, at, v))
            elif v is not None:
                yield own, None, name or "value", _kind(v)


def _found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(f for body in batch.column("body") if (d := json_document(body.as_py(), Number)) is not None for f in fields(d))
        columns = zip(*counts) if counts else [[]] * 4
        clean = [pa.array([None if v is None else _text(v) for v in c], pa.string()) for c in columns]
        yield pa.RecordBatch.from_arrays(clean, ["table_path", "parent", "column_name", "type"])


def _stored(names: list[str], taken: tuple[str, ...] = ()) -> dict[str, str]:
    """A name for each that databases and file formats accept, different also if case doesn't count."""
    out, used = {}, set(taken)
    for name in names:
        plain = re.sub(r"\W+", "_", name).strip("_") or "root"
        n, free = 1, plain
        while free.lower() in used:
            n, free = n + 1, f"{plain}_{n + 1}"
        used.add(free.lower())
        out[name] = free
    return out


def derive_mapping(documents: DataFrame) -> DataFrame:
    """The tables and columns that hold all of ``documents`` (``body``), a row for each column; tables without any have one without column.

    Edit or keep it, and pass it to :func:`load_undeclared`.  Its size follows the number of different fields.
    """
    found = documents.select(F.col("body").cast("string").alias("body")).where("body IS NOT NULL").mapInArrow(_found, "table_path STRING, parent STRING, column_name STRING, type STRING")
    parents, types = {}, {}
    for table, parent, column, kind in found.distinct().collect():
        if column is None:
            parents[table] = parent
        else:
            types.setdefault(table, {}).setdefault(column, set()).add(kind)
    names, rows = _stored(sorted(parents)), []
    for table in sorted(parents):
        stored = _stored(sorted(types.get(table, {})), ("row_key", "parent_key"))
        for column in stored or [None]:
            kinds = types[table][column] if column is not None else set()
            kind = next(iter(kinds)) if len(kinds) == 1 else "double" if kinds == {"bigint", "double"} else "string"
            rows.append((table, names[table], parents[table], column, stored.get(column), kind if column is not None else None))
    return documents.sparkSession.createDataFrame(rows, MAPPING)


@dataclass
class Table:
    number: int
    columns: dict[str, int] = field(default_factory=dict)
    objects: list[str] = field(default_factory=list)  #: tables with one row for each row of this one


def cut(key: str, document: dict, tables: dict[str, Table]) -> Iterator[tuple[int, str, str | None, list[str | None]]]:
    """``(table, row key, parent's key, values)`` of all rows of a document."""
    todo: list[tuple[str, str, str, str | None, object]] = [("", "", key, None, document)]
    while todo:
        table, path, row, parent, value = todo.pop()
        own, inner = tables[table], {}
        values: list[str | None] = [None] * len(own.columns)
        if isinstance(value, list):  # an array that is itself an element
            inner[""] = (path, value)
        elif isinstance(value, dict):
            for name, at, v in _inside(path, value):
                if isinstance(v, (dict, list)):
                    inner[name] = (at, v)
                elif v is not None and _text(name) in own.columns:
                    values[own.columns[_text(name)]] = _text(v)
        elif value is not None and "value" in own.columns:
            values[own.columns["value"]] = _text(value)
        yield own.number, row, parent, values
        given = {_text(at): (at, v) for at, v in inner.values() if isinstance(v, dict)}
        for name in own.objects:  # also where this row has none
            at, v = given.get(name, (name, None))
            todo.append((name, at, row, row, v))
        for n, (at, v) in enumerate(inner.values()):
            if isinstance(v, list) and (name := _text(f"{at}[]")) in tables:
                todo += [(name, f"{at}[]", f"{row}.{n}.{i}", row, element) for i, element in enumerate(v)]


def load_undeclared(documents: DataFrame, mapping: DataFrame, destination: str) -> dict[str, DataFrame]:
    """Load ``documents`` (``key``, ``body``) into the tables of ``mapping``, as Parquet folders; the tables by path.

    Rows carry ``row_key`` and the ``parent_key`` of the row around them.
    """
    spark, tables, kinds, folders = documents.sparkSession, {}, {}, {}
    for r in sorted(mapping.collect(), key=lambda r: (r.table_path, r.column_name or "")):
        own = tables.setdefault(r.table_path, Table(len(tables)))
        folders[r.table_path] = r.table_name
        kinds.setdefault(r.table_path, [])
        if r.column_name is not None:
            own.columns[r.column_name] = len(own.columns)
            kinds[r.table_path].append((r.stored_name, r.type))
        if r.parent is not None and not r.table_path.endswith("[]"):
            around = tables.setdefault(r.parent, Table(len(tables)))
            if r.table_path not in around.objects:
                around.objects.append(r.table_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                pairs = zip(batch.column("key").to_pylist(), batch.column("body").to_pylist())
                rows = [r for key, body in pairs if (d := json_document(body, Number)) is not None for r in cut(key, d, tables)]
                types = [pa.int32(), pa.string(), pa.string(), pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)], ["number", "row_key", "parent_key", "row_values"])

    bodies = documents.select(F.col("key").cast("string").alias("key"), F.col("body").cast("string").alias("body")).where("body IS NOT NULL")
    rows = f"{destination}/rows"
    bodies.mapInArrow(run, "number INT, row_key STRING, parent_key STRING, row_values ARRAY<STRING>").write.partitionBy("number").parquet(rows)

    def write(path: str) -> None:
        cut_rows = spark.read.schema("row_key STRING, parent_key STRING, row_values ARRAY<STRING>, number INT").parquet(rows).where(F.col("number") == tables[path].number)
        columns = [F.get("row_values", F.lit(i)).cast(kind).alias(name) for i, (name, kind) in enumerate(kinds[path])]
        cut_rows.select("row_key", "parent_key", *columns).write.parquet(f"{destination}/tables/{folders[path]}")

    write_concurrently([(path, partial(write, path)) for path in tables])
    return {path: spark.read.parquet(f"{destination}/tables/{folders[path]}") for path in tables}


def migrate_undeclared(documents: DataFrame, destination: str) -> DataFrame:
    """Derive the tables of ``documents`` (``key``, ``body``), load them, and count what every column holds.

    ``destination/mapping`` keeps the derived mapping as JSON.  Bodies that are not one
    complete JSON object, or in which an object names a field twice, are left out.
    """
    spark = documents.sparkSession
    derive_mapping(documents).coalesce(1).write.json(f"{destination}/mapping")
    mapping = spark.read.schema(MAPPING).json(f"{destination}/mapping")
    tables = load_undeclared(documents, mapping, destination)
    if not tables:
        return spark.createDataFrame([], "table_path STRING, column_name STRING, type STRING, rows BIGINT, filled BIGINT")
    held = [
        df.agg(F.count("*").alias("rows"), F.array(*(F.struct(F.lit(c).alias("stored_name"), F.count(f"`{c}`").alias("filled")) for c in df.columns)).alias("c"))
        .select(F.lit(path).alias("table_path"), "rows", F.inline("c"))
        for path, df in tables.items()
    ]
    return mapping.join(reduce(DataFrame.unionAll, held), ["table_path", "stored_name"]).select("table_path", "column_name", "type", "rows", "filled")


def migrate_undeclared_documents(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Derive relational tables from the raw documents of the change feed, load them, and count what every column holds."""
    documents = catalog.passage_feed(spark, root).select(F.col("lsn").alias("key"), "body")
    return migrate_undeclared(documents, (destination or work_folder(spark, "undeclared")).rstrip("/"))
