"""Checks of the source collections before a migration: references between them and fields of raw documents."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from docnorm.plans import catalog
from docnorm.streaming.feed import document_schema

#: Fields that name a document of another collection, and the field that holds the name there.
REFERENCES = {
    "passages.codigoListaUsuario": "user_lists.codigoLista",
    "passages_one_level.codigoListaUsuario": "user_lists.codigoLista",
    "denials.codigoLista": "user_lists.codigoLista",
    "user_lists.codigoListaAnterior": "user_lists.codigoLista",
    "evidence.codigoPaso": "passages.codigoPaso",
    "passages.ajustes.codigoPasoReferencia": "passages.codigoPaso",
    "passages_one_level.ajustes.codigoPasoReferencia": "passages_one_level.codigoPaso",
    "passages.epc": "tag_codes.epc",
    "passages_one_level.epc": "tag_codes.epc",
    "denials.epc": "tag_codes.epc",
    "user_lists.Usuarios.epc": "tag_codes.epc",
}


def _values(spark: SparkSession, root: str, reference: str) -> DataFrame:
    """``value`` of every row, or of every non-null element if the field lies in an array."""
    collection, *outer, field = reference.split(".")
    docs = catalog.load(spark, root, collection)
    if not outer:
        return docs.select(F.col(field).alias("value"))
    elements = F.explode(F.filter(outer[0], lambda x: x.isNotNull()))
    return docs.select(elements.alias("x")).select(F.col("x")[field].alias("value"))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Per reference between collections: values that name no document, or several, as a foreign key would see them.

    ``rows`` counts rows (or array elements), ``nulls`` those without a value, ``unmatched``
    those whose value no target document holds, ``ambiguous`` those whose value documents with
    different ids hold, and ``unmatched_values`` the distinct unmatched values.  Values are
    compared exactly.  Equal values are counted before they meet their targets, so a value
    that most rows share costs no more than another.
    """
    counted = reduce(DataFrame.unionAll, [
        _values(spark, root, reference).groupBy("value").agg(F.count("*").alias("n"))
        .select(F.lit(reference).alias("reference"), F.lit(target).alias("target"), "value", "n")
        for reference, target in REFERENCES.items()
    ])
    held = []
    for target in dict.fromkeys(REFERENCES.values()):
        collection, field = target.split(".")
        docs = catalog.load(spark, root, collection).where(F.col(field).isNotNull())
        several = F.min("id") != F.max("id")
        held.append(docs.groupBy(F.col(field).alias("value")).agg(several.alias("several")).withColumn("target", F.lit(target)))
    met = counted.join(reduce(DataFrame.unionByName, held), ["target", "value"], "left")
    names = spark.createDataFrame(list(REFERENCES.items()), "reference STRING, target STRING")
    unmatched = F.col("value").isNotNull() & F.col("several").isNull()
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    sums = met.groupBy("reference").agg(
        F.sum("n").alias("rows"), total(F.col("value").isNull()).alias("nulls"), total(unmatched).alias("unmatched"),
        total(F.col("several")).alias("ambiguous"), F.count(F.when(unmatched, 1)).alias("unmatched_values"),
    )
    return names.join(sums, "reference", "left").na.fill(0)


def declared_paths(dtype: DataType, path: str = "") -> list[str]:
    """The paths of all fields and array elements below ``path``, such as ``ajustes[].id``."""
    if isinstance(dtype, ArrayType):
        return [f"{path}[]", *declared_paths(dtype.elementType, f"{path}[]")]
    if not isinstance(dtype, StructType):
        return []
    below = [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in dtype.fields]
    return [p for name, inner in below for p in (name, *declared_paths(inner, name))]


JSON_TYPES = {str: "text", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def _object(pairs: list[tuple]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("an object names a field twice")
    return found


def _no_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def json_document(body: str, number: Callable[[str], object]) -> dict | None:
    """The JSON object that ``body`` holds, its numbers read by ``number``; None if it is anything else or names a field twice."""
    try:
        document = json.loads(body, object_pairs_hook=_object, parse_int=number, parse_float=number, parse_constant=_no_json)
    except (ValueError, RecursionError):
        return None
    return document if isinstance(document, dict) else None


def json_fields(body: str) -> set[tuple[str, str]]:
    """``(path, type)`` of every value inside a JSON object; none if ``body`` is anything else."""
    document = json_document(body, lambda _: 0.0)
    found, todo = set(), [("", document)] if document is not None else []
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if value is not document else name, v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, JSON_TYPES[type(v)]) for p, v in inner)
        todo.extend((p, v) for p, v in inner if isinstance(v, (dict, list)))
    return found


def _count_fields(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(field for body in batch.column(0) for field in json_fields(body.as_py()))
        # A name can hold half of a surrogate pair, which UTF-8 cannot write.
        paths = [path.encode("utf-8", "replace").decode() for path, _ in counts]
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array([t for _, t in counts], pa.string()), pa.array(counts.values(), pa.int64())],
            ["path", "json_type", "records"],
        )


def document_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the change feed's raw documents at every depth: their JSON types, how many records have them, and whether they are declared.

    Bodies that are not one complete JSON object, or in which an object names a field
    twice, are left out.  Each batch of records is counted where it is read.
    """
    bodies = catalog.passage_feed(spark, root).select("body").where("body IS NOT NULL")
    fields = bodies.mapInArrow(_count_fields, "path STRING, json_type STRING, records BIGINT")
    declared = F.col("path").isin(declared_paths(document_schema()))
    return fields.groupBy("path", "json_type").agg(F.sum("records").alias("records")).withColumn("declared", declared)


# Expected results in SQL (DuckDB) ----------------------------------------------------------------

CHECK_REFERENCES_SQL = """
WITH v AS (
  SELECT 'passages.codigoListaUsuario' AS reference, 'user_lists.codigoLista' AS target, codigoListaUsuario AS value FROM passages
  UNION ALL SELECT 'passages_one_level.codigoListaUsuario', 'user_lists.codigoLista', codigoListaUsuario FROM passages_one_level
  UNION ALL SELECT 'denials.codigoLista', 'user_lists.codigoLista', codigoLista FROM denials
  UNION ALL SELECT 'user_lists.codigoListaAnterior', 'user_lists.codigoLista', codigoListaAnterior FROM user_lists
  UNION ALL SELECT 'evidence.codigoPaso', 'passages.codigoPaso', codigoPaso FROM evidence
  UNION ALL SELECT 'passages.ajustes.codigoPasoReferencia', 'passages.codigoPaso', a.codigoPasoReferencia
    FROM (SELECT unnest(ajustes) AS a FROM passages) WHERE a IS NOT NULL
  UNION ALL SELECT 'passages_one_level.ajustes.codigoPasoReferencia', 'passages_one_level.codigoPaso', a.codigoPasoReferencia
    FROM (SELECT unnest(ajustes) AS a FROM passages_one_level) WHERE a IS NOT NULL
  UNION ALL SELECT 'passages.epc', 'tag_codes.epc', epc FROM passages
  UNION ALL SELECT 'passages_one_level.epc', 'tag_codes.epc', epc FROM passages_one_level
  UNION ALL SELECT 'denials.epc', 'tag_codes.epc', epc FROM denials
  UNION ALL SELECT 'user_lists.Usuarios.epc', 'tag_codes.epc', u.epc
    FROM (SELECT unnest(Usuarios) AS u FROM user_lists) WHERE u IS NOT NULL),
k AS (
  SELECT 'user_lists.codigoLista' AS target, codigoLista AS value, count(DISTINCT id) AS ids FROM user_lists GROUP BY ALL
  UNION ALL SELECT 'passages.codigoPaso', codigoPaso, count(DISTINCT id) FROM passages GROUP BY ALL
  UNION ALL SELECT 'passages_one_level.codigoPaso', codigoPaso, count(DISTINCT id) FROM passages_one_level GROUP BY ALL
  UNION ALL SELECT 'tag_codes.epc', epc, count(DISTINCT id) FROM tag_codes GROUP BY ALL)
SELECT reference, v.target, count(*) AS rows, count(*) FILTER (v.value IS NULL) AS nulls,
       count(*) FILTER (v.value IS NOT NULL AND ids IS NULL) AS unmatched, count(*) FILTER (ids > 1) AS ambiguous,
       count(DISTINCT v.value) FILTER (ids IS NULL) AS unmatched_values
FROM v LEFT JOIN k ON v.target = k.target AND v.value = k.value GROUP BY ALL
"""
