"""Roll a migration back: passage documents restored from the eight migrated tables, and compared with their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.mappings import PASSAGES_MAPPING
from docnorm.operators.normalize import normalize
from docnorm.operators.restore import AMBIGUOUS, canonical, restore
from docnorm.operators.versions import current_passages
from docnorm.plans import catalog
from docnorm.session import work_folder
from docnorm.sinks.sinks import FolderSink, write_tables


def compare_restored(source: DataFrame, restored: DataFrame) -> DataFrame:
    """Per passage document of ``source``: the elements of its restored arrays, and whether every value is back.

    Documents meet as SHA-256 digests of their canonical form, so that their text isn't shuffled.
    """
    size = lambda array: F.coalesce(F.array_size(array), F.lit(0)).cast("bigint")
    inner = F.aggregate("ajustes", F.lit(0).cast("bigint"), lambda n, a: n + size(a["confirmacionProcesamientos"]))
    whole = lambda df: F.unhex(F.sha2(canonical(F.struct(*df.columns), df.drop(AMBIGUOUS).schema), 256))
    back = restored.select(
        "id", size("confirmacionesProcesamiento").alias("confirmations"), size("ajustes").alias("adjustments"),
        F.coalesce(inner, F.lit(0)).alias("adjustment_confirmations"), AMBIGUOUS, whole(restored).alias("restored"),
    )
    both = source.select("id", whole(source).alias("source")).join(back, "id", "left")
    same = F.col("source").eqNullSafe(F.col("restored")) & ~F.coalesce(AMBIGUOUS, F.lit(False))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("confirmations", "adjustments", "adjustment_confirmations")]
    return both.select("id", *counts, same.alias("restored"))


def restore_documents(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Split the current passages into their eight tables, restore the documents from these, and tell what is missing.

    Writes the tables to ``destination/tables`` and the documents to ``destination/documents``.
    """
    destination = (destination or work_folder(spark, "restored-documents")).rstrip("/")
    docs = catalog.passages(spark, root)
    current_passages(docs).select(*docs.columns).write.parquet(f"{destination}/current")
    source = spark.read.schema(docs.schema).parquet(f"{destination}/current")
    sink = FolderSink(spark, f"{destination}/tables")
    tables = normalize(source, PASSAGES_MAPPING)
    write_tables(tables, sink, levels=PASSAGES_MAPPING.table_levels())
    restored = restore({name: sink.read(name) for name in tables}, PASSAGES_MAPPING, docs.schema)
    restored.write.parquet(f"{destination}/documents")
    return compare_restored(source, spark.read.schema(restored.schema).parquet(f"{destination}/documents"))
