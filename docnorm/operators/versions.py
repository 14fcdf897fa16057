"""Keep the latest version of each document.

Exports overlap, so a document arrives several times: as exact copies and as
later versions with a larger write time.  :func:`latest_versions` keeps, per key,
the row with the greatest version.  It is a single aggregation whose partial step
runs before the shuffle, so any number of copies of one hot document collapse to
one row per input task before they move: a key holding a third of all rows costs
no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame,
    key: str = "id",
    version: str = "_ts",
    columns: list[str] | None = None,
) -> DataFrame:
    """Per ``key``, the row with the largest ``version`` (rows tied on both must be identical).

    ``columns`` limits the carried columns (the key and version are always kept);
    pass only what the consumer needs so the shuffle stays narrow.
    """
    carried = [c for c in (columns if columns is not None else df.columns) if c not in (key,)]
    if version not in carried:
        carried.append(version)
    latest = F.max_by(F.struct(*[F.col(f"`{c}`") for c in carried]), F.col(version))
    return df.groupBy(key).agg(latest.alias("__latest")).select(key, *[F.col(f"__latest.`{c}`").alias(c) for c in carried])


def current_passages(passages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current passage documents: per ``id`` the row with the largest ``_ts``."""
    return latest_versions(passages, "id", "_ts", columns)


def distinct_by(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key`` for data whose rows sharing a key are copies (any row is kept)."""
    carried = [c for c in (columns if columns is not None else df.columns) if c != key]
    if not carried:
        return df.select(key).distinct()
    return df.groupBy(key).agg(F.any_value(F.struct(*[F.col(f"`{c}`") for c in carried])).alias("__row")).select(
        key, *[F.col(f"__row.`{c}`").alias(c) for c in carried]
    )
