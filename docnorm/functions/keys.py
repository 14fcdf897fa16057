"""Surrogate keys computed inside the JVM.

:func:`stable_uuid` is a name-based version-5 UUID (RFC 4122 section 4.3): SHA-1 of
a namespace UUID followed by the UTF-8 name, truncated to 128 bits with the version
and variant bits set.  It equals Python's ``uuid.uuid5(namespace, name)``, so keys
can be recomputed anywhere.  The name is the table name and the source id, each
prefixed with its length so that no two (table, id) pairs share a name.  Equal
source ids give equal keys on every run, retry and partitioning.

A null source id cannot identify its row; it gets a random version-4 UUID.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace of all keys this library derives (itself a version-5 UUID of the URL namespace).
KEY_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:docnorm:surrogate-key")


def key_name(table: str, source_id: str) -> str:
    """The name hashed for ``(table, source_id)``; mirrors :func:`stable_uuid`."""
    return f"{len(table)}:{table}{len(source_id)}:{source_id}"


def python_stable_uuid(table: str, source_id: str) -> str:
    """Reference implementation with Python's ``uuid`` module (used by tests and audits)."""
    return str(uuid.uuid5(KEY_NAMESPACE, key_name(table, source_id)))


def _uuid5_from_name(name: Column) -> Column:
    digest = F.sha1(F.concat(F.unhex(F.lit(KEY_NAMESPACE.hex)), F.encode(name, "UTF-8")))
    variant = F.substring(F.lit("89ab89ab89ab89ab"), F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def stable_uuid(table: str, source_id: Column | str) -> Column:
    """Version-5 UUID of ``(table, source_id)``; a random version-4 UUID when the id is null."""
    sid = F.col(source_id) if isinstance(source_id, str) else source_id
    sid = sid.cast("string")
    name = F.concat(F.lit(f"{len(table)}:{table}"), F.length(sid).cast("string"), F.lit(":"), sid)
    return F.when(sid.isNull(), random_uuid()).otherwise(_uuid5_from_name(name))


def random_uuid() -> Column:
    """A fresh random version-4 UUID per row (Spark's built-in ``uuid()``)."""
    return F.expr("uuid()")
