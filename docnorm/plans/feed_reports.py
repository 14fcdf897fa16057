"""Batch reports over the passage change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.functions.times import floor_to_seconds, parse_instant
from docnorm.plans import catalog
from docnorm.streaming.feed import classify_records


def feed_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per station and delivery hour: valid creates and replaces, and how far delivery trailed the passage time.

    Lag is ``received_at`` minus the body's ``fechaHora`` read as an instant, in seconds;
    records whose passage time does not parse are counted but carry no lag.
    """
    feed = classify_records(catalog.passage_feed(spark, root)).where("reason IS NULL AND operation <> 'delete'")
    lag = (F.unix_micros("received_at") - F.unix_micros(parse_instant("fecha_hora"))) / 1_000_000.0
    rows = feed.select("partition_key", floor_to_seconds("received_at", 3600).alias("delivery_hour"), lag.alias("lag"))
    return rows.groupBy("partition_key", "delivery_hour").agg(
        F.count("*").alias("records"),
        F.count("lag").alias("timed"),
        F.avg("lag").alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("over_one_hour"),
    )
