"""Streaming count of new passages per station in 15-minute event-time windows.

Each document counts once, at its first valid ``create``.  Every micro-batch appends the
first create of each document it saw to a log under ``root/creates``; reading the counts
picks each document's create with the smallest ``lsn`` and counts those with a readable
passage time.  No record is dropped for lateness, no streaming state grows with the number
of documents, and a replayed batch overwrites its own part of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docnorm.functions.times import parse_instant
from docnorm.sources.documents import read_existing
from docnorm.streaming.feed import classify_records, spread

CREATES = "doc_id STRING, lsn BIGINT, partition_key STRING, t TIMESTAMP, batch_id INT"


def first_creates(rows: DataFrame) -> DataFrame:
    """The row with the smallest ``lsn`` of each ``doc_id``."""
    first = F.min(F.struct("lsn", "partition_key", "t"))
    return rows.groupBy("doc_id").agg(first.alias("c")).select("doc_id", "c.*")


def start_station_counts(stream: DataFrame, root: str) -> StreamingQuery:
    """Log the first creates of everything available in the stream, then stop."""

    def log(batch: DataFrame, batch_id: int) -> None:
        creates = classify_records(spread(batch)).where("reason IS NULL AND operation = 'create'").withColumn("t", parse_instant("fecha_hora"))
        part = first_creates(creates).withColumn("batch_id", F.lit(batch_id))
        part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/creates")

    return stream.writeStream.foreachBatch(log).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()


def read_station_counts(spark: SparkSession, root: str, minutes: int = 15) -> DataFrame:
    """``partition_key, window_start, window_end, passages`` over all batches logged so far."""
    logged = read_existing(lambda: spark.read.parquet(f"{root}/creates"))
    creates = first_creates(spark.createDataFrame([], CREATES) if logged is None else logged).where("t IS NOT NULL")
    counted = creates.groupBy("partition_key", F.window("t", f"{minutes} minutes").alias("w")).agg(F.count("*").alias("passages"))
    return counted.select("partition_key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "passages")
