"""Backfill any of the collections, window by window, into a folder or a database.

Collections with a time are loaded for a period, the others whole.  All tables share one
destination, whose log lets an interrupted run go on where it stopped.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm import mappings as M
from docnorm.operators.windows import window_count
from docnorm.plans import catalog
from docnorm.plans.migration import (
    BACKFILL_END,
    BACKFILL_START,
    WINDOW_KEY,
    BackfillResult,
    backfill,
    backfill_result,
    load_windows,
    tables_of,
)
from docnorm.plans.sql_text import instant
from docnorm.session import work_folder
from docnorm.sinks.sinks import FolderSink, JdbcSink, write_concurrently
from docnorm.spec import validate

#: What rows of a collection without a time carry as the start of their window.
WHOLE = 0


def _rules(name: str) -> dict:
    return M.PASSAGES_RULES if name == "passages" else {}


def load_whole(docs: DataFrame, name: str, sink: FolderSink | JdbcSink) -> BackfillResult:
    """Load all documents of a collection once, as one window without start and end."""
    keyed = docs.withColumn(WINDOW_KEY, F.lit(WHOLE).cast("bigint"))
    load_windows(sink, M.COLLECTIONS[name], _rules(name), lambda _: keyed, [WHOLE])
    window = docs.sparkSession.createDataFrame([(None, None, WHOLE)], f"window_start TIMESTAMP, window_end TIMESTAMP, {WINDOW_KEY} BIGINT")
    return backfill_result(sink, keyed, M.COLLECTIONS[name], window, {})


def backfill_collections(
    sources: dict[str, DataFrame], sink: FolderSink | JdbcSink, start=BACKFILL_START, end=BACKFILL_END, step_days: float = 1, windows_per_job: int | None = None
) -> DataFrame:
    """Load the named collections' documents into ``sink``, whose ``partition_by`` is ``WINDOW_KEY``.

    Returns, per collection, window and destination table: the window's documents, the rows
    expected from them, the rows now loaded, and whether both are equal.  The destination
    keeps this as ``load_check`` and the documents per window as ``load_summary``.  Collections without a time have one
    window, without start and end.  Names, mappings and windows are checked before the
    first write.  Call it again after an interruption.
    """
    unknown = sorted(set(sources) - set(M.COLLECTIONS))
    if unknown or not sources:
        raise ValueError(f"unknown collections {unknown}; known are {sorted(M.COLLECTIONS)}" if unknown else "no collection is named")
    window_count(start, end, step_days)
    for name, docs in sources.items():
        validate(M.COLLECTIONS[name].mapping, docs.schema)
        tables_of(docs.withColumn(WINDOW_KEY, F.lit(WHOLE)), M.COLLECTIONS[name], _rules(name))
    results: dict[str, BackfillResult] = {}

    def load(name: str, docs: DataFrame) -> None:
        if M.COLLECTIONS[name].time_column:
            results[name] = backfill(docs.sparkSession, docs, M.COLLECTIONS[name], _rules(name), sink, start, end, step_days, windows_per_job)
        else:
            results[name] = load_whole(docs, name, sink)

    write_concurrently([(name, partial(load, name, docs)) for name, docs in sources.items()])
    check = reduce(DataFrame.unionAll, [
        r.reconciliation.select(
            F.lit(name).alias("collection"), "window_start", "window_end", "table_name",
            F.col("source_rows").alias("documents"), "expected_rows", "loaded_rows", "matches",
        )
        for name, r in results.items()
    ])
    sink.report("load_summary", reduce(DataFrame.unionAll, [r.summary for r in results.values()]))
    return sink.report("load_check", check)


def backfill_listed_collections(
    spark: SparkSession, root: str, names: list[str] | None = None, sink: FolderSink | JdbcSink | None = None, start=BACKFILL_START, end=BACKFILL_END, step_days: float = 1
) -> DataFrame:
    """Backfill the named collections of a data folder (all six by default); the count check per window and table.

    Without a ``sink`` the tables go to a new folder.
    """
    names = list(M.COLLECTIONS) if names is None else names
    sink = sink or FolderSink(spark, work_folder(spark, "collections"), partition_by=WINDOW_KEY)
    known = {name: catalog.load(spark, root, name) if name in M.COLLECTIONS else None for name in names}
    return backfill_collections(known, sink, start, end, step_days)


# Expected results in SQL (DuckDB) ----------------------------------------------------------------

_CONFIRMATIONS = "coalesce(len(confirmacionesProcesamiento), 0)"
_ADJUSTMENTS = "coalesce(len(ajustes), 0)"
_ADJUSTMENT_CONFIRMATIONS = "coalesce(list_sum(list_transform(ajustes, lambda a: coalesce(len(a.confirmacionProcesamientos), 0))), 0)"


def _timed(collection: str, time: str, rows: dict[str, str]) -> str:
    """Rows per day and table; ``rows`` counts those of one document, for each table and its audit table."""
    sums = ", ".join(f"coalesce(sum({n}) FILTER (WHERE t IS NOT NULL), 0) AS \"{table}\"" for table, n in rows.items())
    tables = ", ".join(f"('{table}', \"{table}\"), ('auditoria_{table}', \"{table}\")" for table in rows)
    return f"""
SELECT '{collection}' AS collection, window_start, window_end, table_name, CAST(documents AS BIGINT) AS documents, CAST(n AS BIGINT) AS rows
FROM (SELECT window_start, window_end, count(t) AS documents, {sums}
      FROM w LEFT JOIN (SELECT *, {time} AS t FROM {collection}) d ON t >= window_start AND t < window_end GROUP BY ALL),
     LATERAL (VALUES {tables}) v(table_name, n)"""


def _whole(collection: str, rows: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{collection}', NULL, NULL, '{table}', count(*), CAST(coalesce(sum({n}), 0) AS BIGINT) FROM {collection}" for table, n in rows.items()
    )


BACKFILL_LISTED_COLLECTIONS_SQL = f"""
WITH w AS (SELECT TIMESTAMP '2024-05-20 00:00:00' + k * INTERVAL 1 DAY AS window_start,
                  TIMESTAMP '2024-05-20 00:00:00' + (k + 1) * INTERVAL 1 DAY AS window_end FROM range(31) r(k)),
c AS ({_timed("passages", instant("fechaHora"), {
    "Pasos": "1", "ConfirmacionPasos": _CONFIRMATIONS, "Ajustes": _ADJUSTMENTS, "ConfirmacionAjustes": _ADJUSTMENT_CONFIRMATIONS})}
UNION ALL {_timed("passages_one_level", "timezone('UTC', fechaHora)", {
    "pasos_hab": "1", "confirmaciones_procesamiento_pasos_hab": _CONFIRMATIONS, "ajustes_pasos_hab": _ADJUSTMENTS})}
UNION ALL {_timed("denials", instant("fechaHora"), {"negaciones_pasos_hab": "1"})}
UNION ALL {_whole("user_lists", {
    "lista_usuarios_hab": "1", "auditoria_lista_usuarios_hab": "1",
    "usuarios_lista_usuarios_hab": "len(Usuarios)", "auditoria_usuarios_lista_usuarios_hab": "len(Usuarios)"})}
UNION ALL {_whole("evidence", {
    "pruebas_hab": "1", "auditoria_pruebas_hab": "1", "ticket_pruebas_hab": "1", "auditoria_ticket_pruebas_hab": "1", "pruebas_pruebas_hab": "len(pruebas)"})}
UNION ALL {_whole("tag_codes", {"codigos_epc_hab": "1"})})
SELECT collection, window_start, window_end, table_name, documents, rows AS expected_rows, rows AS loaded_rows, true AS matches FROM c
"""
