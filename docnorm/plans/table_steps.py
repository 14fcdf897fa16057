"""Single steps of a migration, each run over a whole collection so it can be inspected alone.

Reading under the declared schema, capitalizing, dropping promoted columns,
renaming, adding placeholders, converting epoch seconds, casting amounts,
conforming every table of a mapping, and writing a table set to a sink.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm import mappings as M
from docnorm.functions.times import epoch_seconds_to_timestamp
from docnorm.operators.conform import Cast, Placeholder, conform, conform_tables
from docnorm.operators.normalize import capitalize_columns, drop_columns, normalize, rename_columns
from docnorm.plans import catalog
from docnorm.session import work_folder
from docnorm.sinks.sinks import FolderSink, write_tables


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passage documents read under the declared nested schema, one row per document."""
    return catalog.passages(spark, root)


def capitalized_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passage documents with every top-level name's first letter upper-cased (``_ts`` unchanged)."""
    return capitalize_columns(catalog.passages(spark, root))


def passages_without_details(spark: SparkSession, root: str) -> DataFrame:
    """Passage documents without their promoted arrays and audit record; one row per document."""
    return drop_columns(catalog.passages(spark, root), "confirmacionesProcesamiento", "ajustes", "auditoria")


def renamed_denials(spark: SparkSession, root: str) -> DataFrame:
    """The denial table with ``Version`` renamed to ``VersionLista``; renaming an absent column does nothing."""
    table = normalize(catalog.denials(spark, root), M.DENIALS_MAPPING)["negaciones_pasos_hab"]
    return rename_columns(table, {"Version": "VersionLista", "CodigoInexistente": "Nada"})


def confirmations_with_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Passage confirmations with the target's missing columns added as typed nulls."""
    table = normalize(catalog.passages(spark, root), M.PASSAGES_MAPPING)["ConfirmacionPasos"]
    rules = (Placeholder("FechaCreacion", "timestamp"), Placeholder("CodigoOperador", "int"), Placeholder("AuditoriaId"))
    return conform(table, "ConfirmacionPasos", rules)


def passage_creation_times(spark: SparkSession, root: str) -> DataFrame:
    """Each passage document's write time ``_ts`` as an instant."""
    docs = catalog.passages(spark, root)
    return docs.select("id", "_ts", epoch_seconds_to_timestamp("_ts").alias("FechaCreacion"))


def adjustment_amounts_as_double(spark: SparkSession, root: str) -> DataFrame:
    """Adjustments with their two amounts cast to double, values unscaled."""
    table = normalize(catalog.passages(spark, root), M.PASSAGES_MAPPING)["Ajustes"]
    return conform(table, "Ajustes", (Cast("Valor", "double"), Cast("ValorAjuste", "double"))).drop("Auditoria")


def _describe(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.groupBy().count().select(
            F.lit(i).alias("position"), F.lit(name).alias("table_name"), F.col("count").alias("rows"),
            F.lit(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)).alias("columns"),
        )
        for i, (name, df) in enumerate(tables.items())
    ]
    return reduce(DataFrame.unionByName, parts)


def normalized_passage_tables(spark: SparkSession, root: str) -> DataFrame:
    """The whole two-level mapping applied: every table in write order with its rows and columns."""
    return _describe(normalize(catalog.passages(spark, root), M.PASSAGES_MAPPING))


def conformed_passage_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every table of the two-level mapping after its rules (audit tables pass unchanged)."""
    tables = normalize(catalog.passages(spark, root), M.PASSAGES_MAPPING)
    return _describe(conform_tables(tables, M.PASSAGES_RULES))


def write_passage_table_set(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Write the eight conformed passage tables (parents first) to fresh folders; rows loaded per table."""
    tables = conform_tables(normalize(catalog.passages(spark, root), M.PASSAGES_MAPPING), M.PASSAGES_RULES)
    sink = FolderSink(spark, destination or work_folder(spark, "table-set"))
    loaded = write_tables(tables, sink, levels=M.PASSAGES_MAPPING.table_levels())
    return spark.createDataFrame([(k, int(v)) for k, v in loaded.items()], "table_name STRING, rows_written BIGINT")


# Expected results in SQL (DuckDB)

PASSAGE_CREATION_TIMES_SQL = "SELECT id, _ts, timezone('UTC', to_timestamp(_ts)) AS FechaCreacion FROM passages"

ADJUSTMENT_AMOUNTS_AS_DOUBLE_SQL = """
SELECT codigoPaso AS CodigoPaso, a.id AS Id, a.codigoAjuste AS CodigoAjuste, a.codigoOperador AS CodigoOperador,
       a.fechaHora AS FechaHora, a.fechaRecaudo AS FechaRecaudo, a.codigoPasoReferencia AS CodigoPasoReferencia,
       a.motivoAjuste AS MotivoAjuste, CAST(a.valorAjuste AS DOUBLE) AS ValorAjuste, CAST(a.valor AS DOUBLE) AS Valor,
       a.categoria AS Categoria, a.tipoOperacion AS TipoOperacion
FROM (SELECT codigoPaso, unnest(ajustes) AS a FROM passages)
"""

WRITE_PASSAGE_TABLE_SET_SQL = """
WITH c AS (SELECT count(*) AS p, coalesce(sum(len(confirmacionesProcesamiento)), 0) AS cp,
                  coalesce(sum(len(ajustes)), 0) AS aj,
                  coalesce(sum(list_sum(list_transform(ajustes, lambda a: coalesce(len(a.confirmacionProcesamientos), 0)))), 0) AS ca
           FROM passages)
SELECT table_name, CAST(n AS BIGINT) AS rows_written FROM c,
  LATERAL (VALUES ('Pasos', p), ('auditoria_Pasos', p), ('ConfirmacionPasos', cp), ('auditoria_ConfirmacionPasos', cp),
                  ('Ajustes', aj), ('auditoria_Ajustes', aj), ('ConfirmacionAjustes', ca),
                  ('auditoria_ConfirmacionAjustes', ca)) v(table_name, n)
"""
