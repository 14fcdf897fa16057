"""Alerts for new passages that no intermediary has accepted in time.

The feed must arrive in the order of ``received_at``.  Each micro-batch adds to three logs,
partitioned by batch id: the first record of every new document, the records that accept or
delete one, and how far the feed has come.  A document whose time ran out since the batch
before, and which nothing settled, gives an alert.  A batch that is replayed after a restart
overwrites its own partitions, so every alert is raised exactly once.

A batch reads the ids of all documents seen so far, and otherwise only the last ``hours``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docnorm.sources.documents import read_existing
from docnorm.streaming.feed import DELETE, classify_records, spread
from docnorm.streaming.ingest import write_partition

SEEN = "doc_id STRING, codigo_paso STRING, first_seen TIMESTAMP, lsn BIGINT, batch_id INT"
SETTLED = "doc_id STRING, received_at TIMESTAMP, lsn BIGINT, batch_id INT"
CLOCK = "newest TIMESTAMP, batch_id INT"
ALERTS = "doc_id STRING, codigo_paso STRING, first_seen TIMESTAMP, due_at TIMESTAMP, batch_id INT"


def accepted(body: Column) -> Column:
    """Whether a valid document has a confirmation with answer code 0."""
    found = F.from_json(body, "confirmacionesProcesamiento ARRAY<STRUCT<codigoRespuesta: INT>>")["confirmacionesProcesamiento"]
    return F.coalesce(F.exists(found, lambda c: F.coalesce(c["codigoRespuesta"] == 0, F.lit(False))), F.lit(False))


class OverdueConfirmations:
    """Raises an alert for each document that is neither accepted nor deleted ``hours`` after its first record."""

    def __init__(self, spark: SparkSession, root: str, hours: int = 24):
        self.spark, self.root, self.time = spark, root.rstrip("/"), F.expr(f"INTERVAL {int(hours)} HOURS")

    def _read(self, name: str, schema: str) -> DataFrame:
        found = read_existing(lambda: self.spark.read.schema(schema).parquet(f"{self.root}/{name}"))
        return self.spark.createDataFrame([], schema) if found is None else found

    def _write(self, name: str, df: DataFrame, batch_id: int) -> None:
        write_partition(df.withColumn("batch_id", F.lit(batch_id)), f"{self.root}/{name}")

    def _unsettled(self, batch_id: int, due: Column) -> DataFrame:
        """Documents seen up to a batch that meet the condition ``due`` on ``due_at`` and were not settled by then."""
        upto = F.col("batch_id") <= batch_id
        seen = self._read("seen", SEEN).where(upto).withColumn("due_at", F.col("first_seen") + self.time).where(due).alias("seen")
        settled = self._read("settled", SETTLED).where(upto).alias("settled")
        in_time = (F.col("settled.received_at") <= F.col("seen.due_at")) & (
            F.struct("settled.received_at", "settled.lsn") >= F.struct(F.col("seen.first_seen").alias("received_at"), F.col("seen.lsn"))
        )
        open_ = seen.join(settled, (F.col("seen.doc_id") == F.col("settled.doc_id")) & in_time, "left_anti")
        return open_.select("doc_id", "codigo_paso", "first_seen", "due_at")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler."""
        columns = ["doc_id", "lsn", "received_at", "operation", "codigo_paso", "reason"]
        records = classify_records(spread(batch)).select(*columns, accepted(F.col("body")).alias("accepted")).persist()
        try:
            valid, before = records.where("reason IS NULL"), F.col("batch_id") < batch_id
            first = F.min_by(F.struct("codigo_paso", F.col("received_at").alias("first_seen"), "lsn"), F.struct("received_at", "lsn"))
            new = valid.where(F.col("operation") != DELETE).groupBy("doc_id").agg(first.alias("f")).select("doc_id", "f.*")
            self._write("seen", new.join(self._read("seen", SEEN).where(before).select("doc_id"), "doc_id", "left_anti"), batch_id)
            settling = valid.where(F.col("accepted") | (F.col("operation") == DELETE))
            self._write("settled", settling.select("doc_id", "received_at", "lsn"), batch_id)
            self._write("clock", records.agg(F.max("received_at").alias("newest")), batch_id)
        finally:
            records.unpersist()
        clock = self._read("clock", CLOCK)
        since = clock.where(before).agg(F.max("newest")).first()[0]
        now = clock.where(F.col("batch_id") <= batch_id).agg(F.max("newest")).first()[0]
        # A record of the very instant at which the feed stands may still come, so that instant waits.
        due = F.col("due_at") < F.lit(now)
        self._write("alerts", self._unsettled(batch_id, due if since is None else due & (F.col("due_at") >= F.lit(since))), batch_id)

    def start(self, stream: DataFrame) -> StreamingQuery:
        """Process what is available and stop; start again to go on from the committed progress."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.root}/_checkpoint")
        return writer.trigger(availableNow=True).start()

    def alerts(self) -> DataFrame:
        """``doc_id, codigo_paso, first_seen, due_at`` of all alerts, those due at the newest record's instant included."""
        raised = self._read("alerts", ALERTS).drop("batch_id")
        last = self._read("clock", CLOCK).agg(F.max("newest"), F.max("batch_id")).first()
        return raised if last[0] is None else raised.unionByName(self._unsettled(last[1], F.col("due_at") == F.lit(last[0])))
