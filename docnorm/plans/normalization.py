"""Normalization and conformance jobs over the collections of a data folder.

Each function takes the session and the data folder and returns one table of the
collection's mapping (or of a variant of it), so a table can be inspected on its
own.  All of them are narrow: projections and generators, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm import mappings as M
from docnorm.functions.keys import KEY_NAMESPACE, stable_uuid
from docnorm.functions.times import parse_fixed_timestamp
from docnorm.operators.conform import conform
from docnorm.operators.normalize import (
    array_to_table,
    capitalize_columns,
    drop_columns,
    normalize,
)
from docnorm.plans import catalog
from docnorm.plans.sql_text import fixed_time as _fixed_time
from docnorm.spec import Detail, Mapping


def passage_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight tables of the two-level passage mapping, unconformed."""
    return normalize(catalog.passages(spark, root), M.PASSAGES_MAPPING)


def conformed_passage_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One conformed table of the two-level passage mapping."""
    return conform(passage_tables(spark, root)[table], table, M.PASSAGES_RULES[table])


def adjustments_table(spark: SparkSession, root: str) -> DataFrame:
    """Adjustments of each passage keyed by the passage code, values untouched."""
    docs = capitalize_columns(catalog.passages(spark, root))
    table = array_to_table(docs, "ajustes", key="CodigoPaso")
    return drop_columns(table, "Auditoria", "ConfirmacionProcesamientos")


def adjustment_confirmations_table(spark: SparkSession, root: str) -> DataFrame:
    """Confirmations inside each adjustment, keyed by the adjustment code."""
    return passage_tables(spark, root)["ConfirmacionAjustes"]


def ticket_table(spark: SparkSession, root: str) -> DataFrame:
    """The ticket struct of each evidence document, keyed by the evidence id."""
    return normalize(catalog.evidence(spark, root), M.EVIDENCE_MAPPING)["ticket_pruebas_hab"]


# The adjustment's audit declared as a struct detail instead of an audit split.
ADJUSTMENT_AUDIT_AS_DETAIL = Mapping(
    table="Pasos",
    details=(
        Detail(
            field="ajustes",
            table="Ajustes",
            key="codigoPaso",
            details=(Detail(field="auditoria", table="AuditoriaAjustes"),),
        ),
    ),
)


def adjustment_audit_detail_table(spark: SparkSession, root: str) -> DataFrame:
    """Each adjustment's audit promoted to a grandchild table keyed by the adjustment's id."""
    docs = catalog.passages(spark, root).select("id", "codigoPaso", "ajustes")
    return normalize(docs, ADJUSTMENT_AUDIT_AS_DETAIL)["AuditoriaAjustes"]


def passage_audit_table(spark: SparkSession, root: str) -> DataFrame:
    """``auditoria_Pasos``: the audit record of each passage document."""
    return passage_tables(spark, root)["auditoria_Pasos"]


def adjustment_audit_table(spark: SparkSession, root: str) -> DataFrame:
    """``auditoria_Ajustes``: the audit record of each adjustment."""
    return passage_tables(spark, root)["auditoria_Ajustes"]


def passages_root_table(spark: SparkSession, root: str) -> DataFrame:
    """``Pasos`` before conformance: each document without its arrays and audit."""
    return passage_tables(spark, root)["Pasos"]


def one_level_confirmations_table(spark: SparkSession, root: str) -> DataFrame:
    """Confirmations of the one-level passage collection keyed by the passage code."""
    docs = catalog.passages_one_level(spark, root)
    return normalize(docs, M.PASSAGES_ONE_LEVEL_MAPPING)["confirmaciones_procesamiento_pasos_hab"]


def user_list_users_table(spark: SparkSession, root: str) -> DataFrame:
    """Users of every list keyed by the list code."""
    return normalize(catalog.user_lists(spark, root), M.USER_LISTS_MAPPING)["usuarios_lista_usuarios_hab"]


def denials_table(spark: SparkSession, root: str) -> DataFrame:
    """Denials without their audit record."""
    return normalize(catalog.denials(spark, root), M.DENIALS_MAPPING)["negaciones_pasos_hab"]


def evidence_links_table(spark: SparkSession, root: str) -> DataFrame:
    """Photo links of each evidence record keyed by the evidence id."""
    return normalize(catalog.evidence(spark, root), M.EVIDENCE_MAPPING)["pruebas_pruebas_hab"]


def tag_codes_table(spark: SparkSession, root: str) -> DataFrame:
    """The tag registry with capitalized column names."""
    return normalize(catalog.tag_codes(spark, root), M.TAG_CODES_MAPPING)["codigos_epc_hab"]


def conformed_passages(spark: SparkSession, root: str) -> DataFrame:
    """``Pasos`` conformed: stable keys, parsed times, creation time from ``_ts``, amount as double, placeholders."""
    return conformed_passage_table(spark, root, "Pasos")


def conformed_passage_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """``ConfirmacionPasos`` conformed: stable keys from the element ids and three placeholder columns."""
    return conformed_passage_table(spark, root, "ConfirmacionPasos")


def conformed_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """``Ajustes`` conformed: stable keys, parsed times, amounts as double and placeholders."""
    return conformed_passage_table(spark, root, "Ajustes")


def conformed_adjustment_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """``ConfirmacionAjustes`` conformed: stable keys and five placeholder columns."""
    return conformed_passage_table(spark, root, "ConfirmacionAjustes")


def passage_keys(spark: SparkSession, root: str) -> DataFrame:
    """One stable surrogate key per distinct passage id (table ``Pasos``)."""
    ids = catalog.passages(spark, root).select("id").distinct()
    return ids.select("id", stable_uuid("Pasos", F.col("id")).alias("key"))


def passage_time_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct passage time text and its reading under the fixed pattern."""
    texts = catalog.passages(spark, root).select(F.col("fechaHora").alias("fecha_hora")).where("fecha_hora IS NOT NULL")
    return texts.distinct().select("fecha_hora", parse_fixed_timestamp("fecha_hora").alias("parsed"))


# Expected results in SQL (DuckDB) ----------------------------------------------------------------

_CONF_COLS = "c.codigoIntermediador AS CodigoIntermediador, c.tokenConfirmacion AS TokenConfirmacion, " \
    "c.codigoRespuesta AS CodigoRespuesta, c.descripcion AS Descripcion, c.id AS Id"
_AUDIT_COLS = "{a}.solicitante AS Solicitante, {a}.codigoCorrelacion AS CodigoCorrelacion, " \
    "{a}.fechaHoraServidor AS FechaHoraServidor, {a}.respondedor AS Respondedor, {a}.tiempoInicio AS TiempoInicio, " \
    "{a}.tiempoFin AS TiempoFin, {a}.idPrueba AS IdPrueba"
# The same with the three times (stored with a zone) as UTC timestamps.
_AUDIT_TS_COLS = "{a}.solicitante AS Solicitante, {a}.codigoCorrelacion AS CodigoCorrelacion, " \
    "timezone('UTC', {a}.fechaHoraServidor) AS FechaHoraServidor, {a}.respondedor AS Respondedor, " \
    "timezone('UTC', {a}.tiempoInicio) AS TiempoInicio, timezone('UTC', {a}.tiempoFin) AS TiempoFin, {a}.idPrueba AS IdPrueba"
_ADJ_COLS = "a.id AS Id, a.codigoAjuste AS CodigoAjuste, a.codigoOperador AS CodigoOperador, a.fechaHora AS FechaHora, " \
    "a.fechaRecaudo AS FechaRecaudo, a.codigoPasoReferencia AS CodigoPasoReferencia, a.motivoAjuste AS MotivoAjuste, " \
    "a.valorAjuste AS ValorAjuste, a.valor AS Valor, a.categoria AS Categoria, a.tipoOperacion AS TipoOperacion"

ADJUSTMENTS_TABLE_SQL = f"SELECT codigoPaso AS CodigoPaso, {_ADJ_COLS} FROM (SELECT codigoPaso, unnest(ajustes) AS a FROM passages)"

ADJUSTMENT_CONFIRMATIONS_TABLE_SQL = f"""
SELECT a.codigoAjuste AS CodigoAjuste, {_CONF_COLS}
FROM (SELECT a, unnest(a.confirmacionProcesamientos) AS c
      FROM (SELECT unnest(ajustes) AS a FROM passages) WHERE a IS NOT NULL)
"""

TICKET_TABLE_SQL = """
SELECT id AS Id, ticket.codigo AS Codigo, ticket.fecha AS Fecha, ticket.referencia AS Referencia,
       ticket.codigoMotivo AS CodigoMotivo FROM evidence
"""

ADJUSTMENT_AUDIT_DETAIL_TABLE_SQL = f"SELECT a.id AS Id, {_AUDIT_COLS.format(a='a.auditoria')} FROM (SELECT unnest(ajustes) AS a FROM passages)"

PASSAGE_AUDIT_TABLE_SQL = f"SELECT id AS Id, {_AUDIT_TS_COLS.format(a='auditoria')} FROM passages"

ADJUSTMENT_AUDIT_TABLE_SQL = ADJUSTMENT_AUDIT_DETAIL_TABLE_SQL

PASSAGES_ROOT_TABLE_SQL = """
SELECT id AS Id, codigoPaso AS CodigoPaso, codigoOperador AS CodigoOperador, fechaHora AS FechaHora,
       fechaRecaudo AS FechaRecaudo, codigoCliente AS CodigoCliente, placa AS Placa, tid AS Tid, epc AS Epc,
       estacion AS Estacion, carril AS Carril, valor AS Valor, cantidadEjes AS CantidadEjes,
       cantidadDobleRuedas AS CantidadDobleRuedas, categoriaDAC AS CategoriaDAC, categoriaCobrada AS CategoriaCobrada,
       tipoLectura AS TipoLectura, sentido AS Sentido, placaOCR AS PlacaOCR, existeDescrepancia AS ExisteDescrepancia,
       fechaActualizacionUsuario AS FechaActualizacionUsuario, codigoListaUsuario AS CodigoListaUsuario,
       existeDiscrepanciaPlaca AS ExisteDiscrepanciaPlaca, _ts
FROM passages
"""

ONE_LEVEL_CONFIRMATIONS_TABLE_SQL = f"""
SELECT codigoPaso AS CodigoPaso, {_CONF_COLS}
FROM (SELECT codigoPaso, unnest(confirmacionesProcesamiento) AS c FROM passages_one_level)
"""

USER_LIST_USERS_TABLE_SQL = """
SELECT codigoLista AS CodigoLista, u.id AS Id, u.codigoIntermediador AS CodigoIntermediador, u.placa AS Placa,
       u.tid AS Tid, u.epc AS Epc, u.categoria AS Categoria, u.estado AS Estado, u.estadoSaldo AS EstadoSaldo,
       u.saldo AS Saldo, u.saldoBajo AS SaldoBajo, u.numeroCliente AS NumeroCliente, u.modalidad AS Modalidad,
       timezone('UTC', u.version) AS Version
FROM (SELECT codigoLista, unnest(Usuarios) AS u FROM user_lists)
"""

DENIALS_TABLE_SQL = """
SELECT codigoNegacion AS CodigoNegacion, codigoOperador AS CodigoOperador, fechaHora AS FechaHora,
       diaContable AS DiaContable, placa AS Placa, tid AS Tid, epc AS Epc, estacion AS Estacion, carril AS Carril,
       tipoLectura AS TipoLectura, sentido AS Sentido, version AS Version, codigoLista AS CodigoLista,
       codigoRazon AS CodigoRazon, descripcionRazon AS DescripcionRazon, id AS Id
FROM denials
"""

EVIDENCE_LINKS_TABLE_SQL = "SELECT id AS Id, p.href AS Href, p.rel AS Rel FROM (SELECT id, unnest(pruebas) AS p FROM evidence)"

TAG_CODES_TABLE_SQL = "SELECT id AS Id, epc AS Epc FROM tag_codes"

PASSAGE_TIME_PARSING_SQL = f"SELECT DISTINCT fechaHora AS fecha_hora, {_fixed_time('fechaHora')} AS parsed FROM passages WHERE fechaHora IS NOT NULL"

_NAME = "'5:Pasos' || length(id) || ':' || id"
_DIGEST = f"sha1(unhex('{KEY_NAMESPACE.hex}') || encode({_NAME}))"

SURROGATE_KEYS_SQL = f"""
SELECT id, substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-'
           || substr('89ab', (position(substr(d, 17, 1) IN '0123456789abcdef') - 1) % 4 + 1, 1) || substr(d, 18, 3)
           || '-' || substr(d, 21, 12) AS key
FROM (SELECT id, {_DIGEST} AS d FROM (SELECT DISTINCT id FROM passages))
"""
