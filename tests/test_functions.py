"""Time parsing, epoch conversion, text keys and windows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docnorm.functions.text import fold_text, plate_key, tag_key
from docnorm.functions.times import epoch_seconds_to_timestamp, parse_fixed_timestamp, parse_instant, utc_date

UTC = dt.timezone.utc


def _one(spark, expr, value, ddl="s STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


@pytest.mark.parametrize(
    "text,fixed,instant",
    [
        ("2024-01-02T03:04:05.123", dt.datetime(2024, 1, 2, 3, 4, 5, 123000), dt.datetime(2024, 1, 2, 3, 4, 5, 123000)),
        ("2024-01-02T03:04:05.1", dt.datetime(2024, 1, 2, 3, 4, 5, 100000), dt.datetime(2024, 1, 2, 3, 4, 5, 100000)),
        ("2024-01-02T03:04:05", None, dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("2024-01-02T03:04:05.123Z", None, dt.datetime(2024, 1, 2, 3, 4, 5, 123000)),
        ("2024-01-02T03:04:05.1234567", None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
        ("2024-01-02T03:04:05.123-05:00", None, dt.datetime(2024, 1, 2, 8, 4, 5, 123000)),
        ("2024-01-02 03:04:05.123", None, dt.datetime(2024, 1, 2, 3, 4, 5, 123000)),
        ("2024-02-30T00:00:00.000", None, None),
        ("2024-1-2T03:04:05.000", None, None),
        ("N/A", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_time_parsing(spark, text, fixed, instant):
    assert _one(spark, parse_fixed_timestamp("s"), text) == fixed
    assert _one(spark, parse_instant("s"), text) == instant


def test_parsing_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame([("2024-01-02T03:04:05.000",)], "s STRING").select(
            F.unix_seconds(parse_fixed_timestamp("s")).alias("a"), F.unix_seconds(parse_instant("s")).alias("b")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = int(dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC).timestamp())
    assert (got.a, got.b) == (expected, expected)


def test_epoch_round_trip_across_dst(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        back = spark.createDataFrame([(1730615400,)], "e INT").select(
            F.unix_seconds(epoch_seconds_to_timestamp("e")).alias("r")
        ).first().r
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert back == 1730615400


def test_utc_date(spark):
    assert _one(spark, utc_date(parse_instant("s")), "2024-06-01T23:30:00-05:00") == dt.date(2024, 6, 2)


def test_text_keys(spark):
    assert _one(spark, plate_key("s"), " ab c 12 ") == "ABC12"
    assert _one(spark, tag_key("s"), "  e280ab  ") == "E280AB"
    assert _one(spark, tag_key("s"), "   ") is None
    assert _one(spark, fold_text("s"), "  Tag  NO\tVálido ") == "tag no valido"
    assert _one(spark, fold_text("s"), "TAG NO VÁLIDO") == "tag no valido"
    assert _one(spark, fold_text("s"), "Ñandú") == "nandu"


def test_time_policy_raise_or_null(spark):
    from docnorm.operators.conform import ParseTime, conform

    df = spark.createDataFrame([("2024-01-02T03:04:05.123",), ("2024-01-02T03:04:05Z",)], "FechaHora STRING")
    nulls = conform(df, "T", (ParseTime("FechaHora"),)).where("FechaHora IS NULL").count()
    assert nulls == 1
    lenient = conform(df, "T", (ParseTime("FechaHora", pattern=None),)).where("FechaHora IS NULL").count()
    assert lenient == 0
    with pytest.raises(Exception, match="unparseable"):
        conform(df, "T", (ParseTime("FechaHora", on_error="raise"),)).collect()
