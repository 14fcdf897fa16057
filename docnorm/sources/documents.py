"""Read nested document collections under a declared schema and select them by time.

The reader takes any Spark data source: Parquet exports, JSON lines, or a
document-store connector given by its format name and options.  The declared
schema is always applied (never inferred), so a collection read twice has the
same types.  JSON defaults to ``FAILFAST``: a wrong type or an overflow fails the
read instead of silently becoming null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.functions.times import parse_instant
from docnorm.spec import Collection


def read_documents(spark: SparkSession, path: str | None, schema: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read documents with format ``fmt`` under the DDL ``schema``; ``path`` may be None for connectors."""
    if fmt == "json":
        options.setdefault("mode", "FAILFAST")
    reader = spark.read.format(fmt).schema(schema).options(**options)
    return reader.load(path) if path is not None else reader.load()


def read_existing(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The frame that ``read`` opens, or None if its path holds nothing yet; other errors are raised."""
    try:
        return read()
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_collection(
    spark: SparkSession,
    root: str,
    collection: Collection,
    fmt: str = "parquet",
    **options,
) -> DataFrame:
    """Read ``<root>/<collection name>.<fmt>`` under the collection's declared schema."""
    return read_documents(spark, f"{root.rstrip('/')}/{collection.name}.{fmt}", collection.schema, fmt, **options)


def with_instant(df: DataFrame, column: str, is_text: bool = True, name: str = "t") -> DataFrame:
    """Add ``name``: the time column as an instant (text parsed leniently as ISO-8601, UTC by default)."""
    c = F.col(column)
    return df.withColumn(name, parse_instant(c) if is_text else c.cast("timestamp"))


def _bound(value) -> Column:
    return F.lit(value).cast("timestamp") if not isinstance(value, Column) else value


def in_range(t: Column, start, end, closed: str = "both") -> Column:
    """Predicate ``start <= t <= end`` (``closed="both"``) or ``start <= t < end`` (``"left"``).

    Bounds are instants (``datetime`` or ISO text with a zone); a null ``t`` is never in range.
    """
    lo, hi = _bound(start), _bound(end)
    if closed == "both":
        return (t >= lo) & (t <= hi)
    if closed == "left":
        return (t >= lo) & (t < hi)
    raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")


def in_window(t: Column, start, end) -> Column:
    """Half-open window predicate ``start <= t < end``."""
    return in_range(t, start, end, closed="left")
