"""Time parsing that does not depend on the session time zone.

Document stores export times as text, and the text drifts: missing or long
fractions, a trailing ``Z``, an offset, a space for ``T``, placeholders such as
``N/A`` and impossible dates.  Two readings are offered:

* :func:`parse_fixed_timestamp` accepts only ``yyyy-MM-ddTHH:mm:ss`` followed by a
  1 to 3 digit fraction, read as UTC (the pattern the target tables were designed
  for);
* :func:`parse_instant` accepts any ISO-8601-like instant: ``T`` or one space,
  optional fraction, optional ``Z`` or ``+HH:mm``/``-HH:mm`` offset, UTC when no
  zone is given.

Both gate the text with a regular expression and then let Spark's own cast do the
calendar validation (``2024-02-30`` or hour ``24`` give null).  A zone-less value
gets an explicit ``Z`` so the result never depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss followed by '.' and 1 to 3 digits, nothing else.
FIXED_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,3}\z"

# yyyy-MM-dd, 'T' or one space, HH:mm:ss, optional fraction, optional Z or offset.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_fixed_timestamp(c: Column | str) -> Column:
    """Text in the fixed ``yyyy-MM-ddTHH:mm:ss.SSS`` form (1-3 digit fraction) as a UTC timestamp.

    Any other text, empty text or null gives null.
    """
    s = _col(c)
    return F.when(s.rlike(FIXED_PATTERN), F.try_to_timestamp(F.concat(s, F.lit("Z"))))


def parse_instant(c: Column | str) -> Column:
    """Lenient ISO-8601 instant; UTC when the text carries no zone.

    Fractions longer than microseconds are truncated to microseconds.
    """
    s = _col(c)
    with_zone = F.when(s.rlike(_ZONE_SUFFIX), s).otherwise(F.concat(s, F.lit("Z")))
    iso = F.regexp_replace(with_zone, " ", "T")
    return F.when(s.rlike(INSTANT_PATTERN), F.try_to_timestamp(iso))


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds (int or long) as a timestamp, without a detour through local-time text."""
    return F.timestamp_seconds(_col(c).cast("long"))


_MICROS_PER_DAY = 86_400_000_000


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / _MICROS_PER_DAY).cast("int"))


def floor_to_seconds(c: Column | str, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` length holding the timestamp.

    Buckets are aligned to the epoch, so 3600 gives the UTC hour and 900 the
    quarter hour whatever the session time zone.
    """
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / width) * width)
