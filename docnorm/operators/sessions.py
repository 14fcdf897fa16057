"""Gap-based sessions (trips) per key, without putting a hot key into one task.

A plain window over each key's events sorts all of a key's events in one task.
Here events are first cut by time bucket: inside ``(key, bucket)`` a window finds
the local sessions (a new one wherever the gap exceeds the limit).  Sessions that
run across bucket edges are then stitched with windows over one summary row per
``(key, bucket)``, whose number per key is bounded by the time span, not by the
number of events.  Each event ends up with the start time of its whole session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_starts(
    df: DataFrame,
    key: str,
    time_col: str,
    order_col: str,
    gap_seconds: float,
    bucket_seconds: float = 86400,
) -> DataFrame:
    """Add ``session_start``: the time of the first event of the event's session.

    Events of one ``key`` are ordered by ``(time_col, order_col)``; a session ends
    where the next event is more than ``gap_seconds`` later.
    """
    gap = int(gap_seconds * 1_000_000)
    width = int(bucket_seconds * 1_000_000)
    us = F.unix_micros(F.col(time_col))
    ev = df.withColumn("__us", us).withColumn("__b", F.floor(F.col("__us") / width))
    local = Window.partitionBy(key, "__b").orderBy("__us", order_col)
    prev = F.lag("__us").over(local)
    ev = ev.withColumn("__new", prev.isNull() | (F.col("__us") - prev > gap))
    ev = ev.withColumn("__first_in_bucket", prev.isNull())
    # Start (in micros) of the local session each event belongs to.
    ev = ev.withColumn(
        "__local_start",
        F.last(F.when(F.col("__new"), F.col("__us")), ignorenulls=True).over(local.rowsBetween(Window.unboundedPreceding, 0)),
    )
    summary = ev.groupBy(key, "__b").agg(
        F.min("__us").alias("__first"),
        F.max("__us").alias("__last"),
        F.max(F.col("__local_start")).alias("__last_start"),
        F.count(F.when(F.col("__new"), 1)).alias("__sessions"),
    )
    per_key = Window.partitionBy(key).orderBy("__b")
    connects = (F.col("__first") - F.lag("__last").over(per_key)) <= gap
    summary = summary.withColumn("__connects", F.coalesce(connects, F.lit(False)))
    # The start of the session open at a bucket's end: its own last local start,
    # unless the bucket is one session continuing the previous bucket's.
    anchor = F.when(~(F.col("__connects") & (F.col("__sessions") == 1)), F.col("__last_start"))
    summary = summary.withColumn(
        "__open_start", F.last(anchor, ignorenulls=True).over(per_key.rowsBetween(Window.unboundedPreceding, 0))
    )
    summary = summary.withColumn(
        "__first_start", F.when(F.col("__connects"), F.lag("__open_start").over(per_key)).otherwise(F.col("__first"))
    )
    joined = ev.join(summary.select(key, "__b", "__first_start"), [key, "__b"])
    # Events before the bucket's second local session belong to its first one.
    second = F.min(F.when(F.col("__new") & ~F.col("__first_in_bucket"), F.col("__us"))).over(Window.partitionBy(key, "__b"))
    in_first = F.coalesce(F.col("__us") < second, F.lit(True))
    start = F.when(in_first, F.col("__first_start")).otherwise(F.col("__local_start"))
    return joined.withColumn("session_start", F.timestamp_micros(start)).drop(
        "__us", "__b", "__new", "__first_in_bucket", "__local_start", "__first_start"
    )
