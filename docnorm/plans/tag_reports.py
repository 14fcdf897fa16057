"""Reports that tie passages to the tag registry and the user lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.functions.text import plate_key, tag_key
from docnorm.functions.times import parse_instant
from docnorm.operators.asof import asof_join
from docnorm.operators.components import connected_components, with_component_sizes
from docnorm.operators.versions import current_passages
from docnorm.plans import catalog
from docnorm.plans.sql_text import CURRENT_PASSAGES as _CUR
from docnorm.plans.sql_text import instant as _instant
from docnorm.plans.sql_text import tag as _tag
from docnorm.plans.user_list_reports import entries_once_per_list, user_entries


def tag_registry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Tags registered more than once once case and surrounding spaces are ignored."""
    tags = catalog.tag_codes(spark, root).select("id", "epc", tag_key("epc").alias("key")).where("key IS NOT NULL")
    out = tags.groupBy(F.col("key").alias("epc")).agg(
        F.count("*").alias("rows"), F.countDistinct("id").alias("ids"), F.countDistinct(F.col("epc")).alias("spellings")
    )
    return out.where("rows >= 2").select("epc", "ids", "spellings")


def _tag_passages(spark: SparkSession, root: str) -> DataFrame:
    p = current_passages(catalog.passages(spark, root), ["fechaHora", "tipoLectura", "epc", "estacion"])
    p = p.select("id", tag_key("epc").alias("epc"), "estacion", parse_instant("fechaHora").alias("t"), "tipoLectura")
    return p.where("tipoLectura = 1 AND epc IS NOT NULL").drop("tipoLectura")


def passages_unknown_tag(spark: SparkSession, root: str) -> DataFrame:
    """Tag-read passages whose tag is missing from the registry."""
    registry = catalog.tag_codes(spark, root).select(tag_key("epc").alias("epc")).where("epc IS NOT NULL").distinct()
    return _tag_passages(spark, root).join(registry, "epc", "left_anti").select("id", "epc", "estacion", "t")


def passages_against_user_list(spark: SparkSession, root: str) -> DataFrame:
    """Each tag passage with the tag's state in the latest list issued at or before it (as-of join)."""
    p = _tag_passages(spark, root).where("t IS NOT NULL").select("id", "epc", "t")
    entries = entries_once_per_list(user_entries(catalog.user_lists(spark, root)))
    entries = entries.select(
        tag_key("epc").alias("epc"), "codigo_lista", "fecha_emision", "estado", F.col("saldoBajo").alias("saldo_bajo"),
        "version", "saldo", "user_id",
    ).where("epc IS NOT NULL AND fecha_emision IS NOT NULL")
    # One state per (tag, list): several users of a list may carry the same tag.
    state_cols = ["estado", "saldo_bajo", "version", "saldo", "user_id"]
    per_list = entries.groupBy("epc", "codigo_lista", "fecha_emision").agg(
        F.max_by(F.struct(*state_cols), F.struct("version", "estado", "saldo", "user_id")).alias("s")
    ).select("epc", "codigo_lista", "fecha_emision", "s.estado", "s.saldo_bajo")
    joined = asof_join(p, per_list, "epc", "t", "fecha_emision", ["codigo_lista"])
    return joined.select(
        "id", "epc", "codigo_lista", "fecha_emision", "estado", "saldo_bajo", (F.col("estado") == 2).alias("blocked")
    )


def identity_edges(spark: SparkSession, root: str) -> DataFrame:
    """Plate-tag pairs seen together in a passage or a user entry, as graph edges."""
    p = catalog.passages(spark, root).select("placa", "epc")
    u = catalog.user_lists(spark, root).select(F.explode("Usuarios").alias("u")).where("u IS NOT NULL").select("u.placa", "u.epc")
    both = p.union(u)
    plate = plate_key("placa")
    edges = both.select(
        F.concat(F.lit("P:"), plate).alias("src"), F.concat(F.lit("E:"), tag_key("epc")).alias("dst"), plate.alias("plate")
    )
    return edges.where("plate IS NOT NULL AND plate <> '' AND dst IS NOT NULL").select("src", "dst").distinct()


def tag_plate_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Plates and tags linked into identity clusters (connected components), with cluster sizes."""
    return with_component_sizes(connected_components(identity_edges(spark, root)))


# Expected results in SQL (DuckDB) ----------------------------------------------------------------

TAG_REGISTRY_DUPLICATES_SQL = f"""
SELECT {_tag('epc')} AS epc, count(DISTINCT id) AS ids, count(DISTINCT epc) AS spellings
FROM tag_codes WHERE {_tag('epc')} IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

PASSAGES_UNKNOWN_TAG_SQL = f"""
SELECT id, {_tag('epc')} AS epc, estacion, {_instant('fechaHora')} AS t FROM {_CUR} p
WHERE tipoLectura = 1 AND {_tag('epc')} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tag_codes r WHERE {_tag('r.epc')} = {_tag('p.epc')})
"""

PASSAGES_AGAINST_USER_LIST_SQL = f"""
WITH p AS (SELECT id, {_tag('epc')} AS epc, {_instant('fechaHora')} AS t FROM {_CUR}
           WHERE tipoLectura = 1 AND {_tag('epc')} IS NOT NULL AND {_instant('fechaHora')} IS NOT NULL),
e AS (SELECT codigoLista AS codigo_lista, timezone('UTC', fechaEmision) AS fecha_emision, u.id AS user_id,
             {_tag('u.epc')} AS epc,
             u.estado, u.saldoBajo AS saldo_bajo, u.version, u.saldo
      FROM (SELECT *, unnest(Usuarios) AS u FROM user_lists) WHERE u IS NOT NULL AND u.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY codigoLista, u.id
                                 ORDER BY u.version DESC NULLS LAST, u.estado DESC NULLS LAST, u.saldo DESC NULLS LAST) = 1),
m AS (SELECT p.id, p.epc, e.codigo_lista, e.fecha_emision, e.estado, e.saldo_bajo FROM p JOIN e
      ON p.epc = e.epc AND e.fecha_emision <= p.t
      QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY e.fecha_emision DESC, e.codigo_lista DESC,
               e.version DESC NULLS LAST, e.estado DESC NULLS LAST, e.saldo DESC NULLS LAST, e.user_id DESC) = 1)
SELECT p.id, p.epc, m.codigo_lista, m.fecha_emision, m.estado, m.saldo_bajo, m.estado = 2 AS blocked
FROM p LEFT JOIN m ON p.id = m.id
"""


def user_list_unknown_tags(spark: SparkSession, root: str) -> DataFrame:
    """User entries (once per list) whose tag is blank or missing from the tag registry."""
    entries = entries_once_per_list(user_entries(catalog.user_lists(spark, root)))
    entries = entries.select(
        "codigo_lista", F.col("list_intermediary").alias("codigo_intermediador"), "user_id", "epc",
        tag_key("epc").alias("key"),
    )
    registry = catalog.tag_codes(spark, root).select(tag_key("epc").alias("key")).where("key IS NOT NULL").distinct()
    blank = entries.where("key IS NULL").withColumn("problem", F.lit("blank"))
    unknown = entries.where("key IS NOT NULL").join(registry, "key", "left_anti").withColumn("problem", F.lit("unregistered"))
    return blank.unionByName(unknown).select("codigo_lista", "codigo_intermediador", "user_id", "epc", "problem")


USER_LIST_UNKNOWN_TAGS_SQL = f"""
WITH e AS (SELECT codigoLista AS codigo_lista, codigoIntermediador AS codigo_intermediador, u.id AS user_id, u.epc
           FROM (SELECT *, unnest(Usuarios) AS u FROM user_lists) WHERE u IS NOT NULL AND u.id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY codigoLista, u.id
                                      ORDER BY u.version DESC NULLS LAST, u.estado DESC NULLS LAST, u.saldo DESC NULLS LAST) = 1)
SELECT codigo_lista, codigo_intermediador, user_id, epc,
       CASE WHEN {_tag('epc')} IS NULL THEN 'blank' ELSE 'unregistered' END AS problem
FROM e WHERE {_tag('epc')} IS NULL
   OR NOT EXISTS (SELECT 1 FROM tag_codes r WHERE {_tag('r.epc')} = {_tag('e.epc')})
"""
