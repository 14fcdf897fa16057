"""Table conformance: per-table column rules applied as a single ``select``.

Rules are plain frozen data; Columns are only built when a rule set is applied,
so rule sets can be declared at import time before any session exists.  Replaced
columns keep their position, dropped ones disappear, and added columns are
appended in rule order.  Everything is a built-in expression, so a conformed table
stays inside whole-stage code generation and never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docnorm.functions.keys import random_uuid, stable_uuid
from docnorm.functions.times import epoch_seconds_to_timestamp, parse_fixed_timestamp, parse_instant
from docnorm.spec import AUDIT_PREFIX


@dataclass(frozen=True)
class SurrogateKey:
    """Replace ``column`` with a key derived from ``source`` (default: the column itself).

    ``mode="stable"`` gives a version-5 UUID of the table name and the source id
    (random version 4 when the id is null); ``mode="random"`` a random version-4 UUID.
    """

    column: str = "Id"
    source: str | None = None
    mode: str = "stable"


@dataclass(frozen=True)
class ParseTime:
    """Parse a text column into a timestamp.

    ``pattern="fixed"`` accepts only ``yyyy-MM-ddTHH:mm:ss`` with a 1-3 digit
    fraction; ``pattern=None`` accepts any ISO-8601 instant.  Text that does not
    parse becomes null (``on_error="null"``) or fails the job (``on_error="raise"``).
    """

    column: str
    pattern: str | None = "fixed"
    on_error: str = "null"


@dataclass(frozen=True)
class EpochToTimestamp:
    """Add ``column`` as the instant ``source`` epoch seconds after 1970-01-01T00:00:00Z."""

    source: str
    column: str
    drop_source: bool = True


@dataclass(frozen=True)
class Cast:
    """Cast a column in place (no scaling)."""

    column: str
    to: str


@dataclass(frozen=True)
class Placeholder:
    """A typed all-null column; replacing an existing column requires ``overwrite=True``."""

    column: str
    to: str = "string"
    overwrite: bool = False


@dataclass(frozen=True)
class Rename:
    """Rename a column; nothing happens when it is absent."""

    old: str
    new: str


Rule = SurrogateKey | ParseTime | EpochToTimestamp | Cast | Placeholder | Rename


class ConformError(ValueError):
    """A rule set does not fit the table it is applied to."""


def _parse(rule: ParseTime, c: Column) -> Column:
    parsed = parse_fixed_timestamp(c) if rule.pattern == "fixed" else parse_instant(c)
    if rule.on_error == "raise":
        bad = c.isNotNull() & parsed.isNull()
        return F.when(bad, F.raise_error(F.concat(F.lit(f"unparseable {rule.column}: "), c))).otherwise(parsed)
    return parsed


def conform(df: DataFrame, table: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Apply ``rules`` to ``df`` (the table ``table``) in one projection."""
    cols: dict[str, Column] = {c: F.col(f"`{c}`") for c in df.columns}
    source = dict(cols)
    for rule in rules:
        if isinstance(rule, SurrogateKey):
            src = source.get(rule.source or rule.column)
            if src is None:
                raise ConformError(f"{table}: no column {rule.source or rule.column} for the key")
            cols[rule.column] = stable_uuid(table, src) if rule.mode == "stable" else random_uuid()
        elif isinstance(rule, ParseTime):
            if rule.column in cols:
                cols[rule.column] = _parse(rule, source[rule.column])
        elif isinstance(rule, EpochToTimestamp):
            if rule.source not in source:
                raise ConformError(f"{table}: no column {rule.source}")
            cols[rule.column] = epoch_seconds_to_timestamp(source[rule.source])
            if rule.drop_source:
                cols.pop(rule.source, None)
        elif isinstance(rule, Cast):
            if rule.column in cols:
                cols[rule.column] = source[rule.column].cast(rule.to)
        elif isinstance(rule, Placeholder):
            if rule.column in source and not rule.overwrite:
                raise ConformError(f"{table}: placeholder {rule.column} would erase a column; set overwrite=True")
            cols[rule.column] = F.lit(None).cast(rule.to)
        elif isinstance(rule, Rename):
            if rule.old in cols:
                cols = {(rule.new if k == rule.old else k): v for k, v in cols.items()}
        else:
            raise ConformError(f"{table}: unknown rule {rule!r}")
    return df.select(*[c.alias(name) for name, c in cols.items()])


def conform_tables(
    tables: dict[str, DataFrame], rules_by_table: dict[str, tuple[Rule, ...]], link_audit: bool = False
) -> dict[str, DataFrame]:
    """Conform every table that has rules; tables without rules (audit tables) pass unchanged.

    With ``link_audit`` an audit table ``auditoria_<owner>`` whose owner gets a
    stable surrogate key has its ``Id`` replaced by that same key, so audit rows
    join their owner's conformed row.
    """
    out = {}
    for name, df in tables.items():
        if name in rules_by_table:
            out[name] = conform(df, name, rules_by_table[name])
            continue
        owner = name[len(AUDIT_PREFIX):] if name.startswith(AUDIT_PREFIX) else None
        stable = [
            r for r in rules_by_table.get(owner, ())
            if isinstance(r, SurrogateKey) and r.mode == "stable" and r.column == "Id" and r.source in (None, "Id")
        ]
        out[name] = conform(df, owner, (SurrogateKey("Id"),)) if link_audit and stable else df
    return out
