"""The toll-interoperability collections: read schemas, mappings and conformance rules.

Field names keep the source's Spanish spelling and case (``existeDescrepancia``
included): JSON and Parquet readers match names exactly, and a misspelt field would
silently read as null.  Six collections give 26 destination tables; only the
two-level passage collection has conformance rules.
"""

from __future__ import annotations

from docnorm.operators.conform import (
    Cast,
    EpochToTimestamp,
    ParseTime,
    Placeholder,
    Rename,
    SurrogateKey,
)
from docnorm.spec import Collection, Detail, Mapping

# The audit record, with its three times as timestamps or as text.
AUDIT_TS = (
    "STRUCT<solicitante: INT, codigoCorrelacion: STRING, fechaHoraServidor: TIMESTAMP, respondedor: INT, "
    "tiempoInicio: TIMESTAMP, tiempoFin: TIMESTAMP, idPrueba: INT>"
)
AUDIT_TEXT = (
    "STRUCT<solicitante: INT, codigoCorrelacion: STRING, fechaHoraServidor: STRING, respondedor: INT, "
    "tiempoInicio: STRING, tiempoFin: STRING, idPrueba: INT>"
)

_PASSAGE_FIELDS = (
    "id STRING, codigoPaso STRING, codigoOperador INT, fechaHora {t}, fechaRecaudo {t}, codigoCliente STRING, "
    "placa STRING, tid STRING, epc STRING, estacion STRING, carril STRING, valor INT, cantidadEjes INT, "
    "cantidadDobleRuedas INT, categoriaDAC STRING, categoriaCobrada STRING, tipoLectura INT, sentido STRING, "
    "placaOCR STRING, existeDescrepancia BOOLEAN, fechaActualizacionUsuario {t}, codigoListaUsuario STRING, "
    "existeDiscrepanciaPlaca BOOLEAN"
)
_CONFIRMATION_FIELDS = "codigoIntermediador: INT, tokenConfirmacion: STRING, codigoRespuesta: INT, descripcion: STRING"
_ADJUSTMENT_FIELDS = (
    "id: STRING, codigoAjuste: STRING, codigoOperador: INT, fechaHora: STRING, fechaRecaudo: STRING, "
    "codigoPasoReferencia: STRING, motivoAjuste: INT, valorAjuste: BIGINT, valor: BIGINT, categoria: STRING, "
    "tipoOperacion: INT"
)

PASSAGES_SCHEMA = (
    _PASSAGE_FIELDS.format(t="STRING")
    + f", confirmacionesProcesamiento ARRAY<STRUCT<{_CONFIRMATION_FIELDS}, auditoria: {AUDIT_TEXT}, id: STRING>>"
    + f", ajustes ARRAY<STRUCT<{_ADJUSTMENT_FIELDS}, auditoria: {AUDIT_TEXT}, confirmacionProcesamientos: "
    + f"ARRAY<STRUCT<{_CONFIRMATION_FIELDS}, auditoria: {AUDIT_TEXT}, id: STRING>>>>"
    + f", auditoria {AUDIT_TS}, _ts INT"
)

PASSAGES_ONE_LEVEL_SCHEMA = (
    _PASSAGE_FIELDS.format(t="TIMESTAMP")
    + f", confirmacionesProcesamiento ARRAY<STRUCT<{_CONFIRMATION_FIELDS}, auditoria: {AUDIT_TS}, id: STRING>>"
    + f", ajustes ARRAY<STRUCT<{_ADJUSTMENT_FIELDS}, auditoria: {AUDIT_TEXT}>>"
    + f", auditoria {AUDIT_TS}"
)

USER_LISTS_SCHEMA = (
    "codigoIntermediador INT, codigoLista STRING, tipoLista STRING, fechaEmision TIMESTAMP, "
    "codigoListaAnterior STRING, numeroRegistros INT, Usuarios ARRAY<STRUCT<id: STRING, codigoIntermediador: INT, "
    "placa: STRING, tid: STRING, epc: STRING, categoria: STRING, estado: INT, estadoSaldo: INT, saldo: INT, "
    f"saldoBajo: BOOLEAN, numeroCliente: STRING, modalidad: STRING, version: TIMESTAMP, auditoria: {AUDIT_TS}>>, "
    f"auditoria {AUDIT_TS}, id STRING"
)

DENIALS_SCHEMA = (
    "codigoNegacion STRING, codigoOperador INT, fechaHora STRING, diaContable STRING, placa STRING, tid STRING, "
    "epc STRING, estacion STRING, carril STRING, tipoLectura INT, sentido STRING, version STRING, "
    f"codigoLista STRING, codigoRazon INT, descripcionRazon STRING, auditoria {AUDIT_TEXT}, id STRING"
)

EVIDENCE_SCHEMA = (
    "ticket STRUCT<codigo: STRING, fecha: STRING, referencia: STRING, codigoMotivo: INT, "
    f"auditoria: {AUDIT_TEXT}>, codigoPaso STRING, codigoRespuesta INT, "
    f"pruebas ARRAY<STRUCT<href: STRING, rel: STRING>>, auditoria {AUDIT_TEXT}, id STRING"
)

TAG_CODES_SCHEMA = "id STRING, epc STRING"

# Flat copy of the tag registry.
TAG_CODES_MAPPING = Mapping(table="codigos_epc_hab")

# A list of users keyed by the list's business code.
USER_LISTS_MAPPING = Mapping(
    table="lista_usuarios_hab",
    audit=True,
    details=(Detail(field="Usuarios", table="usuarios_lista_usuarios_hab", key="codigoLista", audit=True),),
)

# Denials: the root and its audit only.
DENIALS_MAPPING = Mapping(table="negaciones_pasos_hab", audit=True)

# Evidence: a struct detail (ticket) and an array of links without ids.
EVIDENCE_MAPPING = Mapping(
    table="pruebas_hab",
    audit=True,
    details=(
        Detail(field="ticket", table="ticket_pruebas_hab", audit=True),
        Detail(field="pruebas", table="pruebas_pruebas_hab"),
    ),
)

# One-level passages: two sibling arrays keyed by the passage code.
PASSAGES_ONE_LEVEL_MAPPING = Mapping(
    table="pasos_hab",
    audit=True,
    details=(
        Detail(
            field="confirmacionesProcesamiento",
            table="confirmaciones_procesamiento_pasos_hab",
            key="codigoPaso",
            audit=True,
        ),
        Detail(field="ajustes", table="ajustes_pasos_hab", key="codigoPaso", audit=True),
    ),
)

# Two-level passages: confirmations and adjustments, and each adjustment's confirmations.
PASSAGES_MAPPING = Mapping(
    table="Pasos",
    audit=True,
    details=(
        Detail(field="ConfirmacionesProcesamiento", table="ConfirmacionPasos", key="CodigoPaso", audit=True),
        Detail(
            field="Ajustes",
            table="Ajustes",
            key="CodigoPaso",
            audit=True,
            details=(
                Detail(
                    field="ConfirmacionProcesamientos",
                    table="ConfirmacionAjustes",
                    key="CodigoAjuste",
                    audit=True,
                ),
            ),
        ),
    ),
)

# Conformance of the two-level passage tables to the target database's columns.
PASSAGES_RULES = {
    "Pasos": (
        SurrogateKey("Id"),
        ParseTime("FechaHora"),
        ParseTime("FechaRecaudo"),
        ParseTime("FechaActualizacionUsuario"),
        EpochToTimestamp(source="_ts", column="FechaCreacion"),
        Cast("Valor", "double"),
        Placeholder("CodigoIntermediador"),
        Placeholder("AuditoriaId"),
    ),
    "ConfirmacionPasos": (
        SurrogateKey("Id"),
        Placeholder("FechaCreacion"),
        Placeholder("CodigoOperador"),
        Placeholder("AuditoriaId"),
    ),
    "ConfirmacionAjustes": (
        SurrogateKey("Id"),
        Placeholder("CodigoOperador"),
        Placeholder("CodigoIntermediador", overwrite=True),
        Placeholder("AuditoriaId"),
        Placeholder("CodigoPaso"),
        Placeholder("FechaCreacion"),
    ),
    "Ajustes": (
        SurrogateKey("Id"),
        Placeholder("AuditoriaId"),
        Placeholder("FechaCreacion"),
        ParseTime("FechaHora"),
        ParseTime("FechaRecaudo"),
        Cast("Valor", "double"),
        Cast("ValorAjuste", "double"),
        Placeholder("CodigoIntermediador"),
        Rename("CodigoPasoRef", "CodigoPasoReferencia"),
    ),
}

PASSAGES = Collection("passages", PASSAGES_SCHEMA, PASSAGES_MAPPING, time_column="fechaHora", time_is_text=True)
PASSAGES_ONE_LEVEL = Collection(
    "passages_one_level", PASSAGES_ONE_LEVEL_SCHEMA, PASSAGES_ONE_LEVEL_MAPPING, time_column="fechaHora", time_is_text=False
)
USER_LISTS = Collection("user_lists", USER_LISTS_SCHEMA, USER_LISTS_MAPPING)
DENIALS = Collection("denials", DENIALS_SCHEMA, DENIALS_MAPPING, time_column="fechaHora", time_is_text=True)
EVIDENCE = Collection("evidence", EVIDENCE_SCHEMA, EVIDENCE_MAPPING)
TAG_CODES = Collection("tag_codes", TAG_CODES_SCHEMA, TAG_CODES_MAPPING)

COLLECTIONS = {c.name: c for c in (PASSAGES, PASSAGES_ONE_LEVEL, DENIALS, USER_LISTS, EVIDENCE, TAG_CODES)}
