"""Reports over evidence filed for disputed passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.functions.times import parse_instant
from docnorm.operators.versions import current_passages
from docnorm.plans import catalog
from docnorm.plans.passage_reports import non_null_count
from docnorm.plans.sql_text import CURRENT_PASSAGES as _CUR
from docnorm.plans.sql_text import instant as _instant


def evidence_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per evidence record: its links, links with a target, a front photo, and its ticket."""
    e = catalog.evidence(spark, root)
    links = F.col("pruebas")
    with_href = F.coalesce(F.array_size(F.filter(links, lambda x: x.isNotNull() & x["href"].isNotNull())), F.lit(0))
    front = F.exists(links, lambda x: F.lower(F.regexp_replace(x["rel"], r"(?U)^\s+|\s+$", "")) == "foto-frontal")
    return e.select(
        "id",
        non_null_count("pruebas").alias("links"),
        with_href.cast("bigint").alias("with_href"),
        F.coalesce(front, F.lit(False)).alias("front_photo"),
        F.col("ticket").isNotNull().alias("has_ticket"),
        parse_instant(F.col("ticket.fecha")).alias("ticket_date"),
    )


def evidence_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Evidence whose passage code is null or matches no passage document."""
    e = catalog.evidence(spark, root).select("id", F.col("codigoPaso").alias("codigo_paso"))
    codes = catalog.passages(spark, root).select(F.col("codigoPaso").alias("codigo_paso")).where("codigo_paso IS NOT NULL")
    codes = codes.distinct()
    return e.join(codes, "codigo_paso", "left_anti").select("id", "codigo_paso")


def adjusted_passages_with_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Current passages with adjustments, and the evidence records filed for each."""
    p = current_passages(catalog.passages(spark, root), ["codigoPaso", "ajustes"])
    p = p.select("id", F.col("codigoPaso").alias("codigo_paso"), non_null_count("ajustes").alias("adjustments")).where("adjustments > 0")
    e = catalog.evidence(spark, root).where("codigoPaso IS NOT NULL")
    per_code = e.groupBy(F.col("codigoPaso").alias("codigo_paso")).agg(
        F.count("*").alias("evidence"), F.count(F.when(F.col("ticket").isNotNull(), 1)).alias("with_ticket")
    )
    out = p.join(per_code, "codigo_paso", "left")
    return out.select(
        "id", "codigo_paso", "adjustments",
        F.coalesce("evidence", F.lit(0)).cast("bigint").alias("evidence"),
        F.coalesce("with_ticket", F.lit(0)).cast("bigint").alias("with_ticket"),
    )


# Expected results in SQL (DuckDB) ----------------------------------------------------------------

EVIDENCE_COMPLETENESS_SQL = f"""
SELECT id, CAST(coalesce(len(list_filter(pruebas, lambda x: x IS NOT NULL)), 0) AS BIGINT) AS links,
       CAST(coalesce(len(list_filter(pruebas, lambda x: x.href IS NOT NULL)), 0) AS BIGINT) AS with_href,
       coalesce(len(list_filter(pruebas, lambda x: lower(trim(x.rel, ' \t\n\r')) = 'foto-frontal')) > 0, false) AS front_photo,
       ticket IS NOT NULL AS has_ticket, {_instant('ticket.fecha')} AS ticket_date
FROM evidence
"""

EVIDENCE_ORPHANS_SQL = """
SELECT id, codigoPaso AS codigo_paso FROM evidence e
WHERE codigoPaso IS NULL OR NOT EXISTS (SELECT 1 FROM passages p WHERE p.codigoPaso = e.codigoPaso)
"""

ADJUSTED_PASSAGES_WITH_EVIDENCE_SQL = f"""
SELECT p.id, p.codigoPaso AS codigo_paso, p.n AS adjustments, coalesce(e.n, 0) AS evidence, coalesce(e.wt, 0) AS with_ticket
FROM (SELECT id, codigoPaso, CAST(coalesce(len(list_filter(ajustes, lambda x: x IS NOT NULL)), 0) AS BIGINT) AS n FROM {_CUR}) p
LEFT JOIN (SELECT codigoPaso, count(*) AS n, count(*) FILTER (WHERE ticket IS NOT NULL) AS wt FROM evidence
           WHERE codigoPaso IS NOT NULL GROUP BY 1) e ON p.codigoPaso = e.codigoPaso
WHERE p.n > 0
"""
