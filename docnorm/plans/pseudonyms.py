"""A copy of the migrated tables for test systems, without real plates, tags and clients.

A pseudonym is a keyed hash (HMAC-SHA-256) of the value, so equal values get equal ones in
every table and links survive, new data changes none, and nobody can work them out without
the secret.  It is written in lower case and values in upper case, so it never equals one.
"""

from __future__ import annotations

import secrets
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.functions.text import plate_key
from docnorm.mappings import COLLECTIONS
from docnorm.operators.normalize import normalize
from docnorm.plans import catalog
from docnorm.session import work_folder
from docnorm.sinks.sinks import FolderSink, write_concurrently, write_tables

#: Columns of the migrated tables that tell who drove or paid, and what kind of value they hold.
PERSONAL = {"Placa": "plate", "PlacaOCR": "plate", "Tid": "tag", "Epc": "tag", "CodigoCliente": "client", "NumeroCliente": "client"}


def original(value: Column) -> Column:
    """``value`` without white space and in upper case; null if nothing is left."""
    bare = plate_key(value)
    return F.when(bare != "", bare)


def pseudonym(kind: str, value: Column, secret: bytes) -> Column:
    """The pseudonym of an :func:`original`: the kind's first letter and 160 bits of its keyed hash."""
    key = secret if len(secret) <= 64 else bytes.fromhex(_sha256(secret))
    inner, outer = (bytearray(b ^ pad for b in key.ljust(64, b"\0")) for pad in (0x36, 0x5C))
    message = F.encode(F.concat(F.lit(f"{kind}:"), value), "UTF-8")
    digest = F.sha2(F.concat(F.lit(outer), F.unhex(F.sha2(F.concat(F.lit(inner), message), 256))), 256)
    return F.concat(F.lit(kind[0]), F.substring(digest, 1, 40))


def _sha256(value: bytes) -> str:
    from hashlib import sha256

    return sha256(value).hexdigest()


def pseudonymized(df: DataFrame, secret: bytes) -> DataFrame:
    """``df`` with every personal value replaced; null and blank ones stay as they are."""
    return df.withColumns({
        c: F.coalesce(pseudonym(kind, original(F.col(c)), secret), F.col(c)) for c, kind in PERSONAL.items() if c in df.columns
    })


def personal_values(tables: list[DataFrame]) -> DataFrame:
    """``kind, original``: each different personal value of the tables once."""
    found = []
    for df in tables:
        values = [F.struct(F.lit(kind).alias("kind"), original(F.col(c)).alias("original")) for c, kind in PERSONAL.items() if c in df.columns]
        if values:
            found.append(df.select(F.inline(F.array(*values))).where("original IS NOT NULL"))
    return reduce(DataFrame.unionAll, found).distinct()


def pseudonymized_copy(spark: SparkSession, root: str, destination: str | None = None, secret: bytes | None = None) -> DataFrame:
    """Copy all collections' 26 tables, unconformed, with pseudonyms; returns ``kind, original, pseudonym``.

    The copy goes to ``destination/copy`` and the list of pseudonyms, which undoes it, to
    ``destination/private``: give test systems the first folder only.  Pass the same
    ``secret`` again to get the same pseudonyms; without one, a new one is drawn and forgotten.
    """
    destination = (destination or work_folder(spark, "pseudonymized")).rstrip("/")
    secret = secret or secrets.token_bytes(32)
    tables = {name: normalize(catalog.load(spark, root, name), c.mapping) for name, c in COLLECTIONS.items()}

    def copy(name: str) -> None:
        # A user list holds all its users in one document: spread their rows before writing.
        sink = FolderSink(spark, f"{destination}/copy/{name}", rebalance=name == "user_lists")
        write_tables({table: pseudonymized(df, secret) for table, df in tables[name].items()}, sink, levels=COLLECTIONS[name].mapping.table_levels())

    write_concurrently([(name, partial(copy, name)) for name in tables])
    values = personal_values([df for own in tables.values() for df in own.values()])
    listed = reduce(
        lambda c, kind: c.when(F.col("kind") == kind, pseudonym(kind, F.col("original"), secret)), sorted(set(PERSONAL.values())), F.when(F.lit(False), F.lit(None).cast("string"))
    )
    values.select("kind", "original", listed.alias("pseudonym")).write.parquet(f"{destination}/private")
    return spark.read.parquet(f"{destination}/private")
