"""Flag change-feed records whose passage time lags the newest passage time already seen.

The yardstick of a record is the greatest passage time among valid create
and replace records with a smaller ``lsn`` - a running maximum over the feed
order.  Inside a micro-batch the running maximum is computed as a parallel prefix
scan: the batch is cut by ``lsn`` into contiguous chunks, each chunk
computes its own running maximum with a window, and the maxima of the earlier
chunks (one row per chunk) are added to it.  The maximum of all earlier batches is
kept as one row per batch in ``root/state``, so a replayed batch recomputes the
same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docnorm.functions.times import parse_instant
from docnorm.sources.documents import read_existing
from docnorm.streaming.feed import classify_records, spread


def _write_partition(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def running_max_before(df: DataFrame, order: str, value: str, chunks: int) -> DataFrame:
    """Add ``prior_max``: the greatest ``value`` over rows with a smaller ``order`` (null for the first)."""
    # Fixed bounds, so that both uses of the chunks below agree.
    bounds = sorted(set(df.approxQuantile(order, [i / chunks for i in range(1, chunks)], 0.01))) if chunks > 1 else []
    chunk = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: F.col(order) > b))
    parts = df.withColumn("__chunk", chunk)
    w = Window.partitionBy("__chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = parts.withColumn("__within", F.max(value).over(w))
    per_chunk = parts.groupBy("__chunk").agg(F.max(value).alias("__chunk_max"))
    earlier = Window.orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.withColumn("__before", F.max("__chunk_max").over(earlier)).select("__chunk", "__before")
    out = within.join(F.broadcast(prefix), "__chunk")
    return out.withColumn("prior_max", F.greatest("__within", "__before")).drop("__chunk", "__within", "__before")


class LateRecords:
    """Writes late feed records of every micro-batch under ``root/late``."""

    def __init__(self, spark: SparkSession, root: str, threshold_seconds: float = 3600, chunks: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.threshold = threshold_seconds
        self.chunks = chunks

    def _state_before(self, batch_id: int):
        st = read_existing(lambda: self.spark.read.parquet(f"{self.root}/state"))
        if st is None:
            return None
        row = st.where(F.col("batch_id") < batch_id).agg(F.max("max_t")).first()
        return row[0] if row else None

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        c = classify_records(spread(batch)).where("reason IS NULL AND operation IN ('create', 'replace')")
        c = c.select("lsn", "doc_id", parse_instant("fecha_hora").alias("t")).where("t IS NOT NULL").persist()
        try:
            self._flag(c, batch_id)
        finally:
            c.unpersist()

    def _flag(self, c: DataFrame, batch_id: int) -> None:
        chunks = self.chunks or self.spark.sparkContext.defaultParallelism
        scanned = running_max_before(c, "lsn", "t", chunks)
        before = self._state_before(batch_id)
        prior = F.greatest(F.col("prior_max"), F.lit(before).cast("timestamp")) if before is not None else F.col("prior_max")
        lateness = (F.unix_micros(prior) - F.unix_micros("t")) / 1_000_000.0
        late = scanned.select("lsn", "doc_id", "t", lateness.alias("lateness_seconds")).where(
            F.col("lateness_seconds") > self.threshold
        )
        _write_partition(late.withColumn("batch_id", F.lit(batch_id)), f"{self.root}/late")
        _write_partition(c.agg(F.max("t").alias("max_t")).withColumn("batch_id", F.lit(batch_id)), f"{self.root}/state")

    def start(self, stream: DataFrame) -> StreamingQuery:
        return (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )

    def late(self) -> DataFrame:
        found = read_existing(lambda: self.spark.read.parquet(f"{self.root}/late"))
        if found is None:
            return self.spark.createDataFrame([], "lsn BIGINT, doc_id STRING, t TIMESTAMP, lateness_seconds DOUBLE")
        return found.select("lsn", "doc_id", "t", "lateness_seconds")
