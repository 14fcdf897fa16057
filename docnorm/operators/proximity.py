"""Pairs of events that share a key and happen close together in time.

A naive self-join on the key compares every pair of a key's events, which is
quadratic in a hot key (a fleet plate, a busy station).  Here each event is put in
a time bucket as wide as the tolerance; an event can only match events of its own
or the next bucket, so the join key is ``(key, bucket)`` and each event is probed
against at most two buckets.  The work per key grows with the number of events
that really are close, not with the square of the key's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(t: Column, seconds: float) -> Column:
    return F.floor(F.unix_micros(t) / F.lit(int(seconds * 1_000_000)))


def close_pairs(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    order_col: str,
    seconds: float,
    cols: list[str],
    extra: Column | None = None,
) -> DataFrame:
    """Unordered pairs of distinct rows with equal ``keys`` and ``|dt| <= seconds``.

    Each pair appears once as ``(first, second)`` ordered by ``(time_col, order_col)``;
    output columns are ``keys`` plus ``<c>_first``/``<c>_second`` for ``cols`` and
    ``seconds_apart`` (double, >= 0).  ``extra`` is an additional condition over
    those output columns.
    """
    base = df.select(*keys, time_col, order_col, *[c for c in cols if c not in (time_col, order_col)])
    base = base.withColumn("__b", _bucket(F.col(time_col), seconds))
    carried = list(dict.fromkeys([time_col, order_col, *cols]))
    left = base.select(*keys, F.explode(F.array(F.col("__b"), F.col("__b") + 1)).alias("__b"),
                       *[F.col(c).alias(f"{c}_first") for c in carried])
    right = base.select(*keys, "__b", *[F.col(c).alias(f"{c}_second") for c in carried])
    t1, t2 = F.col(f"{time_col}_first"), F.col(f"{time_col}_second")
    o1, o2 = F.col(f"{order_col}_first"), F.col(f"{order_col}_second")
    micros = F.unix_micros(t2) - F.unix_micros(t1)
    before = (t1 < t2) | ((t1 == t2) & (o1 < o2))
    joined = left.join(right, [*keys, "__b"]).where(before & (micros <= int(seconds * 1_000_000)))
    joined = joined.withColumn("seconds_apart", (micros / 1_000_000.0).cast("double"))
    if extra is not None:
        joined = joined.where(extra)
    return joined.drop("__b")


def follow_ups(
    events: DataFrame,
    later: DataFrame,
    keys: list[str],
    time_col: str,
    seconds: float,
) -> DataFrame:
    """Rows of ``later`` with equal ``keys`` and ``0 <= later.t - events.t <= seconds``.

    ``events`` and ``later`` must carry ``keys`` and ``time_col``; their other
    columns must not clash.  Uses the same bucketed equi-join as :func:`close_pairs`.
    """
    w = int(seconds * 1_000_000)
    e = events.withColumn("__b", _bucket(F.col(time_col), seconds)).withColumnRenamed(time_col, "__t_event")
    e = e.select("*", F.explode(F.array(F.col("__b"), F.col("__b") + 1)).alias("__probe")).drop("__b")
    lt = later.withColumn("__probe", _bucket(F.col(time_col), seconds)).withColumnRenamed(time_col, "__t_later")
    joined = e.join(lt, [*keys, "__probe"])
    delta = F.unix_micros(F.col("__t_later")) - F.unix_micros(F.col("__t_event"))
    return joined.where((delta >= 0) & (delta <= w)).withColumn("__delta_micros", delta).drop("__probe")
