"""Reports over denied (refused) passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.functions.text import fold_text, plate_key
from docnorm.functions.times import parse_instant, utc_date
from docnorm.operators.proximity import follow_ups
from docnorm.operators.versions import current_passages, distinct_by
from docnorm.plans import catalog
from docnorm.plans.sql_text import CURRENT_PASSAGES as _CUR
from docnorm.plans.sql_text import UNIQUE_DENIALS as _UNIQUE
from docnorm.plans.sql_text import instant as _instant
from docnorm.plans.sql_text import plate as _plate


def unique_denials(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Denials with repeated rows (same id) counted once."""
    return distinct_by(catalog.denials(spark, root), "id", columns)


def denials_by_reason_day(spark: SparkSession, root: str) -> DataFrame:
    """Denials per accounting day and reason, with distinct plates and stations."""
    d = unique_denials(spark, root, ["diaContable", "codigoRazon", "placa", "estacion"])
    text = F.col("diaContable")
    day = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    d = d.withColumn("day", day).where("day IS NOT NULL")
    return d.groupBy("day", F.col("codigoRazon").alias("codigo_razon")).agg(
        F.count("*").alias("denials"),
        F.countDistinct(plate_key("placa")).alias("plates"),
        F.countDistinct("estacion").alias("stations"),
    )


def denial_reason_texts(spark: SparkSession, root: str) -> DataFrame:
    """Free-text denial reasons grouped per reason code once case, accents and spacing are folded."""
    d = unique_denials(spark, root, ["codigoRazon", "descripcionRazon"])
    return d.groupBy(
        F.col("codigoRazon").alias("codigo_razon"), fold_text("descripcionRazon").alias("normalized_text")
    ).agg(F.count("*").alias("denials"), F.countDistinct("descripcionRazon").alias("variants"))


def denial_rate_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of refused passages per station: denials / (denials + charged passages)."""
    p = current_passages(catalog.passages(spark, root), ["fechaHora", "estacion"])
    d = unique_denials(spark, root, ["fechaHora", "estacion"])

    def per_day(df: DataFrame, name: str) -> DataFrame:
        df = df.withColumn("t", parse_instant("fechaHora")).where("t IS NOT NULL AND estacion IS NOT NULL")
        return df.groupBy("estacion", utc_date("t").alias("day")).agg(F.count("*").alias(name))

    both = per_day(p, "passages").join(per_day(d, "denials"), ["estacion", "day"], "full_outer")
    both = both.select("estacion", "day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("passages", "denials")])
    return both.withColumn("rate", (F.col("denials") / (F.col("passages") + F.col("denials"))).cast("double"))


def denied_then_passed(spark: SparkSession, root: str, seconds: int = 1800) -> DataFrame:
    """Denials followed within ``seconds`` by a charged passage of the same plate at the same station."""
    d = unique_denials(spark, root, ["fechaHora", "placa", "estacion"])
    d = d.select(F.col("id").alias("denial_id"), plate_key("placa").alias("placa"), "estacion", parse_instant("fechaHora").alias("t"))
    d = d.where("t IS NOT NULL AND placa IS NOT NULL AND estacion IS NOT NULL")
    p = current_passages(catalog.passages(spark, root), ["fechaHora", "placa", "estacion"])
    p = p.select(F.col("id").alias("passage_id"), plate_key("placa").alias("placa"), "estacion", parse_instant("fechaHora").alias("t"))
    p = p.where("t IS NOT NULL AND placa IS NOT NULL AND estacion IS NOT NULL")
    hits = follow_ups(d, p, ["placa", "estacion"], "t", seconds)
    return hits.select("denial_id", "passage_id", "placa", "estacion", (F.col("__delta_micros") / 60_000_000.0).alias("minutes_after"))


# Expected results in SQL (DuckDB) ----------------------------------------------------------------

DENIALS_BY_REASON_DAY_SQL = f"""
SELECT day, codigoRazon AS codigo_razon, count(*) AS denials, count(DISTINCT {_plate('placa')}) AS plates,
       count(DISTINCT estacion) AS stations
FROM (SELECT *, CASE WHEN regexp_full_match(diaContable, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast(diaContable AS DATE) END AS day
      FROM {_UNIQUE})
WHERE day IS NOT NULL GROUP BY ALL
"""

DENIAL_RATE_BY_STATION_SQL = f"""
WITH p AS (SELECT estacion, CAST({_instant('fechaHora')} AS DATE) AS day, count(*) AS passages FROM {_CUR}
           WHERE {_instant('fechaHora')} IS NOT NULL AND estacion IS NOT NULL GROUP BY ALL),
d AS (SELECT estacion, CAST({_instant('fechaHora')} AS DATE) AS day, count(*) AS denials FROM {_UNIQUE}
      WHERE {_instant('fechaHora')} IS NOT NULL AND estacion IS NOT NULL GROUP BY ALL)
SELECT coalesce(p.estacion, d.estacion) AS estacion, coalesce(p.day, d.day) AS day,
       coalesce(passages, 0) AS passages, coalesce(denials, 0) AS denials,
       coalesce(denials, 0) / (coalesce(passages, 0) + coalesce(denials, 0)) AS rate
FROM p FULL OUTER JOIN d ON p.estacion = d.estacion AND p.day = d.day
"""

DENIED_THEN_PASSED_SQL = f"""
WITH d AS (SELECT id, {_plate('placa')} AS placa, estacion, {_instant('fechaHora')} AS t FROM {_UNIQUE}),
p AS (SELECT id, {_plate('placa')} AS placa, estacion, {_instant('fechaHora')} AS t FROM {_CUR})
SELECT d.id AS denial_id, p.id AS passage_id, d.placa, d.estacion, (epoch_us(p.t) - epoch_us(d.t)) / 60e6 AS minutes_after
FROM d JOIN p ON d.placa = p.placa AND d.estacion = p.estacion
WHERE d.t IS NOT NULL AND p.t IS NOT NULL AND p.t >= d.t AND epoch_us(p.t) - epoch_us(d.t) <= 1800000000
"""

DENIAL_REASON_TEXTS_SQL = f"""
SELECT codigoRazon AS codigo_razon,
       trim(regexp_replace(lower(strip_accents(descripcionRazon)), '\\s+', ' ', 'g')) AS normalized_text,
       count(*) AS denials, count(DISTINCT descripcionRazon) AS variants
FROM {_UNIQUE} GROUP BY ALL
"""
