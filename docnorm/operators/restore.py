"""Put nested documents together again from the tables that a mapping split them into."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampType

from docnorm.spec import AUDIT_FIELD, AUDIT_PREFIX, Detail, Mapping, capitalize, detail_struct, resolve_field

#: Marks rows for which a table holds several different audit records.
AMBIGUOUS = "__ambiguous"


def _fields(struct: StructType) -> Column:
    """The columns of a table under their names in the document."""
    return F.struct(*(F.col(f"`{capitalize(f.name)}`").alias(f.name) for f in struct.fields))


def _joined(frame: DataFrame, key: str, found: DataFrame, name: str) -> DataFrame:
    """``frame`` with column ``name`` from ``found`` (``key, value, ambiguous``); null keys match nothing."""
    both = frame.join(found.select(F.col("key").alias("__key"), F.col("value").alias(name), "ambiguous"), F.col(f"`{key}`") == F.col("__key"), "left")
    return both.withColumn(AMBIGUOUS, F.col(AMBIGUOUS) | F.coalesce("ambiguous", F.lit(False))).drop("__key", "ambiguous")


def _owners(
    tables: dict[str, DataFrame], table: str, audit: bool, details: tuple[Detail, ...], struct: StructType, distinct: bool = False
) -> DataFrame:
    """The rows of a table, or its ``distinct`` ones, with their audit record and details attached."""
    frame = tables[table].withColumn(AMBIGUOUS, F.lit(False))
    if audit:
        field = resolve_field(struct, AUDIT_FIELD, table)
        audits = tables[AUDIT_PREFIX + table].where("Id IS NOT NULL").repartition("Id").distinct()  # one shuffle for both groupings
        one = audits.groupBy(F.col("Id").alias("key")).agg(F.min(_fields(struct[field].dataType)).alias("value"), (F.count("*") > 1).alias("ambiguous"))
        frame = _joined(frame, "Id", one, capitalize(field))
    if distinct:  # after the join, whose shuffle by ``Id`` serves this as well
        frame = frame.distinct()
    for d in details:
        field = resolve_field(struct, d.field, f"{table}.{d.field}")
        inner, is_array = detail_struct(struct[field].dataType, f"{table}.{d.field}")
        key = capitalize(resolve_field(struct, d.key, f"{table}.{d.field} (key)"))
        child = _owners(tables, d.table, d.audit, d.details, inner)
        carried = F.col(f"`{d.key_alias or key}`")
        value = F.collect_set(_fields(inner)) if is_array else F.min(_fields(inner))
        grouped = child.where(carried.isNotNull()).groupBy(carried.alias("key")).agg(value.alias("value"), F.max(AMBIGUOUS).alias("ambiguous"))
        frame = _joined(frame, key, grouped, capitalize(field))
    return frame


def restore(tables: dict[str, DataFrame], mapping: Mapping, schema: StructType) -> DataFrame:
    """The documents behind the unconformed ``tables`` of ``mapping``, under the source ``schema``.

    Equal rows of a table count once.  Rows belong to every owner with their key, audit
    records to every owner with their ``Id``.  Column ``__ambiguous`` tells whether some
    owner in the document has several different audit records; it then gets one of them.
    """
    root = _owners(tables, mapping.table, mapping.audit, mapping.details, schema, distinct=True)
    return root.select(*(F.col(f"`{capitalize(f.name)}`").cast(f.dataType).alias(f.name) for f in schema.fields), AMBIGUOUS)


def canonical(value: Column, kind: DataType) -> Column:
    """``value`` in a form that is equal for documents with the same content.

    The order and repetition of array elements don't matter, a null array equals an empty
    one, and a null struct equals one that holds only nulls.  Every value is used once, so
    that the expression grows with the schema only.
    """
    if isinstance(kind, StructType):
        return F.to_json(F.struct(*(canonical(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields)))
    if isinstance(kind, ArrayType):
        return F.coalesce(F.array_sort(F.array_distinct(F.transform(value, lambda x: canonical(x, kind.elementType)))), F.array())
    return F.unix_micros(value) if isinstance(kind, TimestampType) else value
