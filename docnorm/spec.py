"""Declarative mappings from a nested document collection to flat tables.

A :class:`Mapping` names the root table and lists its :class:`Detail` children.  A
detail is a struct field (one row per owner) or an array of structs (one row per
element) promoted to its own table; details nest to any depth.  Each table can
split its ``auditoria`` struct into a side table ``auditoria_<table>`` keyed by the
table's ``Id``.

Mappings are plain frozen data: no Spark objects are built until a DataFrame is
normalized, so they can be declared at import time and validated against a schema
before anything is read or written (:func:`validate`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import ArrayType, DataType, StructType

AUDIT_FIELD = "auditoria"
AUDIT_PREFIX = "auditoria_"


class MappingError(ValueError):
    """A mapping does not fit the schema it is applied to."""


@dataclass(frozen=True)
class Detail:
    """A nested field promoted to its own table.

    ``field`` is matched against the owner's field names regardless of case.
    ``key`` is the owner column copied into every row of the child (default ``Id``);
    for a struct detail it is the owner's ``Id``.  ``key_alias`` renames the copied
    key when it would collide with a field of the detail.
    """

    field: str
    table: str
    key: str = "Id"
    audit: bool = False
    details: tuple["Detail", ...] = ()
    key_alias: str | None = None


@dataclass(frozen=True)
class Mapping:
    """Root of a collection: its table name, audit split and details."""

    table: str
    audit: bool = False
    details: tuple[Detail, ...] = ()

    def table_names(self) -> list[str]:
        """Destination tables in write order: every parent before its children."""
        names = [self.table] + ([AUDIT_PREFIX + self.table] if self.audit else [])

        def walk(details: tuple[Detail, ...]) -> None:
            for d in details:
                names.append(d.table)
                if d.audit:
                    names.append(AUDIT_PREFIX + d.table)
                walk(d.details)

        walk(self.details)
        return names

    def table_levels(self) -> list[list[str]]:
        """Destination tables grouped by depth: a level's tables only depend on earlier levels.

        Tables of one level can be written concurrently while parents still land
        before their children.
        """
        levels: list[list[str]] = [[self.table] + ([AUDIT_PREFIX + self.table] if self.audit else [])]

        def walk(details: tuple[Detail, ...], depth: int) -> None:
            for d in details:
                while len(levels) <= depth:
                    levels.append([])
                levels[depth].append(d.table)
                if d.audit:
                    levels[depth].append(AUDIT_PREFIX + d.table)
                walk(d.details, depth + 1)

        walk(self.details, 1)
        return levels


@dataclass(frozen=True)
class Collection:
    """A named source collection: read schema (DDL), mapping and optional time column.

    ``time_column`` is the field that selects documents by time; ``time_is_text``
    tells whether it holds text (parsed as an instant) or a timestamp.
    """

    name: str
    schema: str
    mapping: Mapping
    time_column: str | None = None
    time_is_text: bool = True
    extra: dict = field(default_factory=dict, compare=False)


def capitalize(name: str) -> str:
    """First character upper-cased, the rest kept: ``placaOCR`` -> ``PlacaOCR``; ``_ts`` unchanged."""
    return name[:1].upper() + name[1:]


def resolve_field(struct: StructType, name: str, where: str) -> str:
    """Actual field name in ``struct`` matching ``name`` regardless of case."""
    if name in struct.fieldNames():
        return name
    hits = [f for f in struct.fieldNames() if f.lower() == name.lower()]
    if not hits:
        raise MappingError(f"{where}: no field {name!r} among {struct.fieldNames()}")
    if len(hits) > 1:
        raise MappingError(f"{where}: {name!r} is ambiguous among {hits}")
    return hits[0]


def detail_struct(dtype: DataType, where: str) -> tuple[StructType, bool]:
    """The struct type a detail promotes and whether it is an array."""
    if isinstance(dtype, StructType):
        return dtype, False
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
        return dtype.elementType, True
    raise MappingError(f"{where}: detail must be a struct or an array of structs, found {dtype.simpleString()}")


def capitalized_struct(struct: StructType) -> StructType:
    return StructType([f.__class__(capitalize(f.name), f.dataType, f.nullable) for f in struct.fields])


def validate(mapping: Mapping, schema: StructType) -> None:
    """Check a whole mapping against a schema; raise :class:`MappingError` naming the path.

    Checks that every detail exists (any case) and is a struct or an array of
    structs, that every carried key exists in its owner, that a carried key does
    not collide with a field of the detail, that audited tables have an ``Id`` and
    an ``auditoria`` struct, and that no table name is used twice.
    """
    names = mapping.table_names()
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise MappingError(f"table names used twice: {dupes}")
    root = capitalized_struct(schema)
    _check_level(root, mapping.details, mapping.audit, mapping.table)


def _check_level(owner: StructType, details: tuple[Detail, ...], audit: bool, path: str) -> None:
    if audit:
        _check_audit(owner, path)
    for d in details:
        where = f"{path}.{d.field}"
        actual = resolve_field(owner, d.field, where)
        struct, _ = detail_struct(owner[actual].dataType, where)
        key = resolve_field(owner, d.key, f"{where} (key)")
        child_fields = [capitalize(f) for f in struct.fieldNames()]
        carried = d.key_alias or capitalize(key)
        if carried in child_fields:
            raise MappingError(
                f"{where}: carried key {carried!r} collides with a field of the detail; set key_alias"
            )
        child = StructType([owner[key].__class__(carried, owner[key].dataType, True)] + capitalized_struct(struct).fields)
        _check_level(child, d.details, d.audit, where)


def _check_audit(owner: StructType, where: str) -> None:
    names = owner.fieldNames()
    if "Id" not in names:
        raise MappingError(f"{where}: an audited table needs an Id column")
    audit = resolve_field(owner, AUDIT_FIELD, f"{where} (audit)")
    if not isinstance(owner[audit].dataType, StructType):
        raise MappingError(f"{where}: {audit} must be a struct")
