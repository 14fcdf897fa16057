"""As-of join: for each event, the latest state of its key issued at or before it.

Spark has no as-of join.  Instead of a window over the union of both sides
(which would put every event of a hot key into one task and order them there),
the state side, which is small per key, is turned into validity intervals
``[valid_from, valid_to)`` with a window over the states only; events then join
their key's intervals with an equi-join plus a range condition.  Each event
matches at most one interval.  The event side is never sorted by time, and a hot
key on the event side is split by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(states: DataFrame, key: str, time_col: str, tie_cols: list[str]) -> DataFrame:
    """Add ``valid_from``/``valid_to`` to ``states``: one interval per (key, time, ties) in order.

    States of one key are ordered by ``time_col`` then ``tie_cols``; the last one
    in that order among equal times wins, so equal-time states get empty intervals
    except the greatest.
    """
    order = [F.col(time_col), *[F.col(c) for c in tie_cols]]
    w = Window.partitionBy(key).orderBy(*order)
    return states.withColumn("valid_from", F.col(time_col)).withColumn(
        "valid_to", F.lead(F.col(time_col)).over(w)
    )


def asof_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_time: str,
    state_time: str,
    tie_cols: list[str],
) -> DataFrame:
    """Left join of each event to the latest state with ``state_time <= event_time`` for its key.

    Among states with the same time the greatest ``tie_cols`` wins.  Events
    without a matching state keep null state columns.  Column names of the two
    sides must not clash except ``key``.
    """
    iv = validity_intervals(states, key, state_time, tie_cols)
    t = F.col(event_time)
    cond = (
        (events[key] == iv[key])
        & (iv["valid_from"] <= t)
        & (iv["valid_to"].isNull() | (t < iv["valid_to"]))
        & (iv["valid_from"] < F.coalesce(iv["valid_to"], F.lit("9999-12-31").cast("timestamp")))
    )
    joined = events.join(iv, cond, "left")
    return joined.drop(iv[key]).drop("valid_from", "valid_to")
