"""Nested-to-relational normalization.

Every output table is one lazy chain of ``select`` / ``explode`` over the source
DataFrame, so normalization never shuffles: each table's rows are produced inside
the task that read their document, and Catalyst prunes the columns each table
does not need.

Semantics (those of Spark's generators):

* struct detail -> one row per owner row, the owner's ``Id`` then the struct's
  fields; a null struct gives a row of nulls next to the key;
* array detail -> one row per element, the owner's key then the element's fields;
  a null element gives a row of nulls next to the key, null or empty arrays give
  no row, repeats are kept and the position is not;
* audit split -> the table without ``auditoria`` plus ``auditoria_<table>`` of
  ``Id`` and the audit fields, one row per owner row even when the audit is null.

All column names are capitalized on every table and at every depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docnorm.spec import (
    AUDIT_FIELD,
    AUDIT_PREFIX,
    Detail,
    Mapping,
    capitalize,
    detail_struct,
    resolve_field,
    validate,
)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def capitalize_columns(df: DataFrame) -> DataFrame:
    """Upper-case the first character of every top-level column name."""
    return df.toDF(*[capitalize(c) for c in df.columns])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop the named top-level columns (matched regardless of case); row count unchanged."""
    lower = {n.lower() for n in names}
    return df.select(*[F.col(_q(c)) for c in df.columns if c.lower() not in lower])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names absent from the frame are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def _struct_fields(df: DataFrame, column: str, prefix: str = "") -> list[Column]:
    struct = df.schema[column].dataType
    assert isinstance(struct, StructType)
    return [F.col(f"{_q(column)}.{_q(f.name)}").alias(prefix + capitalize(f.name)) for f in struct.fields]


def _carried(carry: tuple[str, ...]) -> list[Column]:
    return [F.col(_q(c)) for c in carry]


def struct_to_table(df: DataFrame, column: str, key: str = "Id", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per owner row: ``key`` then the struct's fields (nulls when the struct is null).

    ``carry`` names owner columns appended unchanged (for example a partition value).
    """
    actual = resolve_field(df.schema, column, column)
    key_col = resolve_field(df.schema, key, key)
    detail_struct(df.schema[actual].dataType, actual)
    return df.select(F.col(_q(key_col)).alias(capitalize(key_col)), *_struct_fields(df, actual), *_carried(carry))


def array_to_table(
    df: DataFrame, column: str, key: str = "Id", key_alias: str | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per array element: the owner's ``key`` then the element's fields.

    Null elements give a row with only the key set; null or empty arrays give no row.
    ``carry`` names owner columns appended unchanged.
    """
    actual = resolve_field(df.schema, column, column)
    key_col = resolve_field(df.schema, key, key)
    _, is_array = detail_struct(df.schema[actual].dataType, actual)
    if not is_array:
        raise ValueError(f"{actual} is not an array")
    carried = key_alias or capitalize(key_col)
    exploded = df.select(
        F.col(_q(key_col)).alias(carried), *_carried(carry), F.explode(F.col(_q(actual))).alias("__element")
    )
    return exploded.select(F.col(_q(carried)), *_struct_fields(exploded, "__element"), *_carried(carry))


def split_audit(df: DataFrame, table: str, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split ``auditoria`` off a table: ``(table without it, auditoria_<table>)``.

    The audit table holds the owner's ``Id`` and the audit fields, one row per owner row.
    """
    audit = resolve_field(df.schema, AUDIT_FIELD, f"{table} (audit)")
    owner = drop_columns(df, audit)
    audit_df = df.select(F.col("Id"), *_struct_fields(df, audit), *_carried(carry))
    return owner, audit_df


def normalize(df: DataFrame, mapping: Mapping, check: bool = True, carry: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Apply a whole mapping and return ``{table name: DataFrame}`` in write order.

    The root comes first, each table is followed by its audit table, and every
    parent precedes its children.  The mapping is validated against the schema
    first (``check=False`` skips that when the caller already validated it).
    ``carry`` names root columns (not part of the mapping) appended to every table
    under their own names, so that children can be partitioned like their document.
    """
    data = df.drop(*carry) if carry else df
    if check:
        validate(mapping, data.schema)
    root = capitalize_columns(data)
    if carry:
        root = df.select(*[F.col(_q(c)).alias(capitalize(c)) for c in data.columns], *_carried(carry))
    out: dict[str, DataFrame] = {}
    _emit(root, mapping.table, mapping.audit, mapping.details, out, tuple(carry))
    return out


def _emit(
    frame: DataFrame,
    table: str,
    audit: bool,
    details: tuple[Detail, ...],
    out: dict,
    carry: tuple[str, ...],
) -> None:
    children: list[tuple[Detail, DataFrame]] = []
    consumed: list[str] = []
    for d in details:
        actual = resolve_field(frame.schema, d.field, f"{table}.{d.field}")
        _, is_array = detail_struct(frame.schema[actual].dataType, f"{table}.{d.field}")
        if is_array:
            child = array_to_table(frame, actual, d.key, d.key_alias, carry)
        else:
            child = struct_to_table(frame, actual, d.key, carry)
            if d.key_alias:
                child = child.withColumnRenamed(capitalize(resolve_field(frame.schema, d.key, d.key)), d.key_alias)
        children.append((d, child))
        consumed.append(actual)
    own = drop_columns(frame, *consumed)
    if audit:
        own, audit_df = split_audit(own, table, carry)
        out[table] = own
        out[AUDIT_PREFIX + table] = audit_df
    else:
        out[table] = own
    for d, child in children:
        _emit(child, d.table, d.audit, d.details, out, carry)
