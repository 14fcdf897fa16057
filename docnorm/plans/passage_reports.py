"""Reports over passage documents: revenue, traffic, adjustments, confirmations, fraud signals.

Most reports read *current* documents: per ``id`` only the version with the
largest ``_ts`` (exports overlap, so copies and older versions are dropped by one
partially-aggregated shuffle, see :mod:`docnorm.operators.versions`).  Each report
selects only the columns it needs before that shuffle.  Per-document sums over
the nested arrays use higher-order functions (``aggregate``, ``filter``,
``exists``) instead of exploding and re-grouping, so they cost no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docnorm.functions.text import clean_text, plate_key, tag_key
from docnorm.functions.times import floor_to_seconds, parse_instant, utc_date
from docnorm.operators.proximity import close_pairs
from docnorm.operators.sessions import session_starts
from docnorm.operators.versions import current_passages
from docnorm.plans import catalog
from docnorm.plans.sql_text import CURRENT_PASSAGES as _CUR
from docnorm.plans.sql_text import clean as _clean
from docnorm.plans.sql_text import instant as _instant
from docnorm.plans.sql_text import plate as _plate
from docnorm.plans.sql_text import tag as _tag


def _current(spark: SparkSession, root: str, current: DataFrame | None, columns: list[str]) -> DataFrame:
    """Current passages with ``columns``: from ``current`` when given (a precomputed snapshot), else derived."""
    if current is not None:
        return current.select("id", *columns)
    return current_passages(catalog.passages(spark, root), columns)


def _t() -> Column:
    return parse_instant("fechaHora")


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1)).cast("bigint")


def adjustment_sum(array: str = "ajustes") -> Column:
    """Sum of the non-null ``valorAjuste`` of an array's non-null elements (0 if none)."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(F.aggregate(F.col(array), zero, lambda acc, x: acc + F.coalesce(x["valorAjuste"], zero)), zero)


def non_null_count(array: str) -> Column:
    """Number of non-null elements of an array column (0 for null or empty)."""
    return F.coalesce(F.array_size(F.filter(F.col(array), lambda x: x.isNotNull())), F.lit(0)).cast("bigint")


def daily_station_revenue(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Per station and UTC day: passages, toll total, exempt and unpriced passages."""
    docs = _current(spark, root, current, ["fechaHora", "estacion", "valor"]).withColumn("t", _t())
    docs = docs.where("t IS NOT NULL AND estacion IS NOT NULL")
    return docs.groupBy("estacion", utc_date("t").alias("day")).agg(
        F.count("*").alias("passages"),
        _sum0(F.col("valor")).alias("toll_total"),
        _count_if(F.col("valor") == 0).alias("exempt"),
        _count_if(F.col("valor").isNull()).alias("null_amount"),
    )


def hourly_station_traffic(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Passages and toll per station, UTC hour and direction."""
    docs = _current(spark, root, current, ["fechaHora", "estacion", "sentido", "valor"]).withColumn("t", _t())
    docs = docs.where("t IS NOT NULL AND estacion IS NOT NULL")
    return docs.groupBy(
        "estacion", floor_to_seconds("t", 3600).alias("hour"), clean_text("sentido").alias("sentido")
    ).agg(F.count("*").alias("passages"), _sum0(F.col("valor")).alias("toll_total"))


def _top(df: DataFrame, n: int, order: list[Column], cols: list[str]) -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank; a per-partition top-n, then a merge."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def top_stations_by_revenue(spark: SparkSession, root: str, n: int = 10, current: DataFrame | None = None) -> DataFrame:
    """The ``n`` stations with the highest toll total (ties by station code)."""
    docs = _current(spark, root, current, ["estacion", "valor"]).where("estacion IS NOT NULL")
    per = docs.groupBy("estacion").agg(_sum0(F.col("valor")).alias("toll_total"), F.count("*").alias("passages"))
    return _top(per, n, [F.desc("toll_total"), F.asc("estacion")], ["estacion", "toll_total", "passages"])


def top_clients_by_passages(spark: SparkSession, root: str, n: int = 10, current: DataFrame | None = None) -> DataFrame:
    """The ``n`` clients with the most passages and their share of all counted passages."""
    docs = _current(spark, root, current, ["codigoCliente"]).where("codigoCliente IS NOT NULL")
    per = docs.groupBy(F.col("codigoCliente").alias("codigo_cliente")).agg(F.count("*").alias("passages"))
    total = docs.agg(F.count("*")).scalar()
    top = _top(per, n, [F.desc("passages"), F.asc("codigo_cliente")], ["codigo_cliente", "passages"])
    return top.withColumn("share", (F.col("passages") / total).cast("double"))


def client_monthly_statement(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Per client and UTC month: passages, tolls, adjustments and the net amount."""
    docs = _current(spark, root, current, ["fechaHora", "codigoCliente", "valor", "ajustes"]).withColumn("t", _t())
    docs = docs.where("t IS NOT NULL AND codigoCliente IS NOT NULL")
    out = docs.groupBy(
        F.col("codigoCliente").alias("codigo_cliente"), F.trunc(utc_date("t"), "month").alias("month")
    ).agg(
        F.count("*").alias("passages"),
        _sum0(F.col("valor")).alias("toll_total"),
        _sum0(adjustment_sum()).alias("adjustment_total"),
    )
    return out.withColumn("net_total", (F.col("toll_total") + F.col("adjustment_total")).cast("bigint"))


def net_passage_value(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Each current passage's charged amount after all the adjustments in its own array."""
    docs = _current(spark, root, current, ["codigoPaso", "valor", "ajustes"])
    total = adjustment_sum()
    return docs.select(
        "id",
        F.col("codigoPaso").alias("codigo_paso"),
        "valor",
        non_null_count("ajustes").alias("adjustments"),
        total.alias("adjustment_total"),
        (F.col("valor").cast("bigint") + total).alias("net_value"),
    )


def _current_adjustments(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    docs = _current(spark, root, current, ["codigoPaso", "ajustes"])
    return docs.select("id", "codigoPaso", F.explode("ajustes").alias("a")).where("a IS NOT NULL")


def adjustment_totals_by_reason(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Adjustments per reason and operation type: count, passages, total change, reductions."""
    adj = _current_adjustments(spark, root, current)
    return adj.groupBy(
        F.col("a.motivoAjuste").alias("motivo_ajuste"), F.col("a.tipoOperacion").alias("tipo_operacion")
    ).agg(
        F.count("*").alias("adjustments"),
        F.countDistinct("id").alias("passages"),
        _sum0(F.col("a.valorAjuste")).alias("total_change"),
        _count_if(F.col("a.valorAjuste") < 0).alias("negative"),
    )


def adjustment_reference_mismatch(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Adjustments whose referenced passage code is missing or not their own passage's code."""
    adj = _current_adjustments(spark, root, current)
    ref = F.col("a.codigoPasoReferencia")
    problem = F.when(ref.isNull(), "missing").when(~ref.eqNullSafe(F.col("codigoPaso")), "different")
    return adj.select(
        "id",
        F.col("codigoPaso").alias("codigo_paso"),
        F.col("a.codigoAjuste").alias("codigo_ajuste"),
        ref.alias("codigo_paso_referencia"),
        problem.alias("problem"),
    ).where("problem IS NOT NULL")


def category_mismatch_rate(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Per station: detected vs charged category mismatches and disagreements with the source flag."""
    docs = _current(spark, root, current, ["estacion", "categoriaDAC", "categoriaCobrada", "existeDescrepancia"])
    docs = docs.where("estacion IS NOT NULL")
    compared = F.col("categoriaDAC").isNotNull() & F.col("categoriaCobrada").isNotNull()
    mismatch = clean_text("categoriaDAC") != clean_text("categoriaCobrada")
    flag = F.col("existeDescrepancia")
    out = docs.groupBy("estacion").agg(
        _count_if(compared).alias("compared"),
        _count_if(compared & mismatch).alias("mismatches"),
        _count_if(compared & flag.isNotNull() & (flag != mismatch)).alias("flag_disagreements"),
    )
    rate = F.when(F.col("compared") > 0, F.col("mismatches") / F.col("compared")).cast("double")
    return out.select("estacion", "compared", "mismatches", rate.alias("rate"), "flag_disagreements")


def _lane() -> Column:
    """``carril`` trimmed and read as an integer; null if it isn't one."""
    text = F.regexp_replace(F.col("carril"), r"(?U)^\s+|\s+$", "")
    return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("int"))


def plate_discrepancy_by_lane(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Per station and lane: camera plate reads that disagree with the registered plate."""
    docs = _current(spark, root, current, ["estacion", "carril", "placa", "placaOCR"])
    docs = docs.withColumn("lane", _lane()).where("estacion IS NOT NULL AND lane IS NOT NULL")
    reads = F.col("placa").isNotNull() & F.col("placaOCR").isNotNull()
    out = docs.groupBy("estacion", "lane").agg(
        _count_if(reads).alias("reads"),
        _count_if(reads & (plate_key("placa") != plate_key("placaOCR"))).alias("discrepancies"),
    )
    rate = F.when(F.col("reads") > 0, F.col("discrepancies") / F.col("reads")).cast("double")
    return out.select("estacion", "lane", "reads", "discrepancies", rate.alias("rate"))


def _accepting(x: Column) -> Column:
    return x.isNotNull() & (x["codigoRespuesta"] == 0)


def unconfirmed_passages(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Current passages that no intermediary accepted: no confirmation, or only rejections."""
    docs = _current(spark, root, current, ["codigoPaso", "estacion", "confirmacionesProcesamiento"])
    arr = F.col("confirmacionesProcesamiento")
    accepted = F.coalesce(F.exists(arr, _accepting), F.lit(False))
    count = non_null_count("confirmacionesProcesamiento")
    return docs.where(~accepted).select(
        "id",
        F.col("codigoPaso").alias("codigo_paso"),
        "estacion",
        count.alias("confirmations"),
        F.when(count == 0, "none").otherwise("rejected").alias("status"),
    )


def confirmation_error_rates(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Daily rejection rate of passage confirmations per intermediary."""
    docs = _current(spark, root, current, ["fechaHora", "confirmacionesProcesamiento"]).withColumn("t", _t())
    conf = docs.where("t IS NOT NULL").select("t", F.explode("confirmacionesProcesamiento").alias("c")).where("c IS NOT NULL")
    out = conf.groupBy(F.col("c.codigoIntermediador").alias("codigo_intermediador"), utc_date("t").alias("day")).agg(
        F.count("*").alias("confirmations"),
        _count_if(~F.coalesce(F.col("c.codigoRespuesta") == 0, F.lit(False))).alias("rejected"),
    )
    return out.withColumn("rate", (F.col("rejected") / F.col("confirmations")).cast("double"))


def confirmation_latency(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Time from passage to its earliest acceptance, per accepting intermediary and UTC day."""
    docs = _current(spark, root, current, ["fechaHora", "confirmacionesProcesamiento"]).withColumn("t", _t())
    accepted = F.transform(
        F.filter(
            F.col("confirmacionesProcesamiento"),
            lambda x: _accepting(x) & parse_instant(x["auditoria"]["fechaHoraServidor"]).isNotNull(),
        ),
        lambda x: F.struct(
            parse_instant(x["auditoria"]["fechaHoraServidor"]).alias("server"),
            x["codigoIntermediador"].alias("intermediary"),
        ),
    )
    first = docs.where("t IS NOT NULL").select("t", F.array_min(accepted).alias("first")).where("first IS NOT NULL")
    latency = (F.unix_micros(F.col("first.server")) - F.unix_micros(F.col("t"))) / 1_000_000.0
    first = first.select(F.col("first.intermediary").alias("codigo_intermediador"), utc_date("t").alias("day"), latency.alias("latency"))
    return first.groupBy("codigo_intermediador", "day").agg(
        F.count("*").alias("confirmed"),
        F.avg("latency").cast("double").alias("avg_seconds"),
        F.max("latency").cast("double").alias("max_seconds"),
        _count_if(F.col("latency") > 86400).alias("over_one_day"),
    )


def operator_settlement(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """What each lane operator collects from each intermediary for accepted passages, net of adjustments."""
    docs = _current(spark, root, current, ["codigoOperador", "valor", "ajustes", "confirmacionesProcesamiento"])
    names = F.array_distinct(
        F.transform(F.filter(F.col("confirmacionesProcesamiento"), _accepting), lambda x: x["codigoIntermediador"])
    )
    docs = docs.withColumn("names", names).where(F.array_size("names") > 0)
    docs = docs.withColumn("codigo_intermediador", F.when(F.array_size("names") == 1, F.col("names")[0]))
    out = docs.groupBy(F.col("codigoOperador").alias("codigo_operador"), "codigo_intermediador").agg(
        F.count("*").alias("passages"),
        _sum0(F.col("valor")).alias("toll_total"),
        _sum0(adjustment_sum()).alias("adjustment_total"),
    )
    return out.withColumn("net_total", (F.col("toll_total") + F.col("adjustment_total")).cast("bigint"))


def late_arrival_lag(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Per passage day: documents written late (over a day after the passage) and the worst lag."""
    docs = _current(spark, root, current, ["fechaHora", "_ts"]).withColumn("t", _t()).where("t IS NOT NULL")
    lag = (F.col("_ts").cast("double") * 1_000_000 - F.unix_micros("t")) / 1_000_000.0
    docs = docs.select(utc_date("t").alias("day"), lag.alias("lag"))
    return docs.groupBy("day").agg(
        F.count("*").alias("documents"),
        _count_if(F.col("lag") > 86400).alias("late"),
        (F.max("lag") / 3600.0).cast("double").alias("max_lag_hours"),
        _count_if(F.col("lag") < 0).alias("negative"),
    )


def duplicate_passage_reads(
    spark: SparkSession,
    root: str,
    seconds: int = 120,
    current: DataFrame | None = None,
) -> DataFrame:
    """Pairs of current passages of one plate at one station within ``seconds``: likely double charges."""
    docs = _current(spark, root, current, ["fechaHora", "placa", "estacion"]).withColumn("t", _t())
    docs = docs.select("id", "t", plate_key("placa").alias("placa"), "estacion")
    docs = docs.where("t IS NOT NULL AND placa IS NOT NULL AND estacion IS NOT NULL")
    pairs = close_pairs(docs, ["placa", "estacion"], "t", "id", seconds, [])
    return pairs.select("id_first", "id_second", "placa", "estacion", "seconds_apart")


def cloned_tag_suspects(
    spark: SparkSession,
    root: str,
    seconds: int = 600,
    current: DataFrame | None = None,
) -> DataFrame:
    """Pairs of current passages of one tag at different stations within ``seconds``."""
    docs = _current(spark, root, current, ["fechaHora", "epc", "estacion"]).withColumn("t", _t())
    docs = docs.select("id", "t", tag_key("epc").alias("epc"), "estacion")
    docs = docs.where("t IS NOT NULL AND epc IS NOT NULL AND estacion IS NOT NULL")
    pairs = close_pairs(docs, ["epc"], "t", "id", seconds, ["estacion"], F.col("estacion_first") != F.col("estacion_second"))
    return pairs.select(
        "epc",
        "id_first",
        "id_second",
        F.col("estacion_first").alias("station_first"),
        F.col("estacion_second").alias("station_second"),
        "seconds_apart",
    )


def vehicle_trips(
    spark: SparkSession,
    root: str,
    gap_seconds: int = 7200,
    current: DataFrame | None = None,
) -> DataFrame:
    """Each plate's passages split into trips wherever the next passage is over ``gap_seconds`` later."""
    docs = _current(spark, root, current, ["fechaHora", "placa", "estacion", "valor"]).withColumn("t", _t())
    docs = docs.select("id", "t", plate_key("placa").alias("placa"), "estacion", "valor").where("t IS NOT NULL AND placa IS NOT NULL")
    trips = session_starts(docs, "placa", "t", "id", gap_seconds, bucket_seconds=86400)
    return trips.groupBy("placa", F.col("session_start").alias("trip_start")).agg(
        F.max("t").alias("trip_end"),
        F.count("*").alias("passages"),
        F.countDistinct("estacion").alias("stations"),
        _sum0(F.col("valor")).alias("toll_total"),
    )


def station_travel_times(
    spark: SparkSession, root: str, limit_seconds: int = 7200, current: DataFrame | None = None
) -> DataFrame:
    """Journeys between stations, from consecutive passages of a plate: their number, fastest and median time.

    A journey ends at the plate's next passage, if that is at another station and at most
    ``limit_seconds`` later.  Passages without a readable time, plate or station are left out.

    Plates are cut by day so that a busy one is spread over tasks; each day also sees the
    next day's first ``limit_seconds``, in which a journey begun before midnight can end.
    """
    docs = _current(spark, root, current, ["fechaHora", "placa", "estacion"])
    docs = docs.select("id", F.unix_micros(_t()).alias("us"), plate_key("placa").alias("plate"), "estacion")
    docs = docs.where("us IS NOT NULL AND plate <> '' AND estacion IS NOT NULL")
    day, limit = 86400 * 1_000_000, limit_seconds * 1_000_000
    own = F.floor(F.col("us") / day)
    days = F.when(F.col("us") - own * day <= limit, F.array(own, own - 1)).otherwise(F.array(own))
    seen = docs.withColumn("own", own).withColumn("day", F.explode(days))
    following = F.lead(F.struct("us", "estacion")).over(Window.partitionBy("plate", "day").orderBy("us", "id"))
    seen = seen.withColumn("next", following).where("own = day AND estacion <> next.estacion").select(
        F.col("estacion").alias("from_station"), F.col("next.estacion").alias("to_station"), (F.col("next.us") - F.col("us")).alias("took")
    )
    # Equal times are counted before they are ranked, so that a busy pair of stations stays small.
    pair = ["from_station", "to_station"]
    times = seen.where(F.col("took") <= limit).groupBy(*pair, "took").agg(F.count("*").alias("n"))
    ranked = times.withColumn("upto", F.sum("n").over(Window.partitionBy(*pair).orderBy("took")))
    ranked = ranked.withColumn("all", F.sum("n").over(Window.partitionBy(*pair)))
    middle = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("took")))
    return ranked.groupBy(*pair).agg(
        F.sum("n").alias("journeys"),
        (F.min("took") / 1e6).alias("fastest_seconds"),
        ((middle(F.floor((F.col("all") + 1) / 2)) + middle(F.floor(F.col("all") / 2) + 1)) / 2e6).alias("median_seconds"),
    )


def distinct_plates_per_station_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct plates per station and UTC day (HyperLogLog++, relative error ``rsd``)."""
    docs = catalog.passages(spark, root).select("estacion", "placa", _t().alias("t"))
    docs = docs.where("t IS NOT NULL AND estacion IS NOT NULL AND placa IS NOT NULL")
    return docs.groupBy("estacion", utc_date("t").alias("day")).agg(
        F.approx_count_distinct(plate_key("placa"), rsd).cast("double").alias("plates")
    )


def approx_toll_quantiles(
    spark: SparkSession,
    root: str,
    accuracy: int = 10000,
    current: DataFrame | None = None,
) -> DataFrame:
    """Approximate median, p90 and p99 of the charged toll per charged category."""
    docs = _current(spark, root, current, ["categoriaCobrada", "valor"])
    docs = docs.select(clean_text("categoriaCobrada").alias("categoria"), "valor").where("categoria IS NOT NULL AND valor IS NOT NULL")
    q = F.percentile_approx("valor", [0.5, 0.9, 0.99], accuracy)
    out = docs.groupBy("categoria").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("categoria", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def audit_latency_quantiles(
    spark: SparkSession,
    root: str,
    accuracy: int = 10000,
    current: DataFrame | None = None,
) -> DataFrame:
    """Approximate p50, p95 and p99 of passage audit processing time (ms) per responding operator."""
    docs = _current(spark, root, current, ["auditoria"])
    ms = (F.unix_micros("auditoria.tiempoFin") - F.unix_micros("auditoria.tiempoInicio")) / 1000.0
    docs = docs.select(F.col("auditoria.respondedor").alias("respondedor"), ms.alias("ms")).where("ms IS NOT NULL AND ms >= 0")
    q = F.percentile_approx("ms", [0.5, 0.95, 0.99], accuracy)
    out = docs.groupBy("respondedor").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("respondedor", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


# Expected results in SQL (DuckDB) ----------------------------------------------------------------

_T = _instant("fechaHora")
_ADJ_SUM = "coalesce(list_sum(list_transform(ajustes, lambda x: coalesce(x.valorAjuste, 0))), 0)"
_ADJ_COUNT = "coalesce(len(list_filter(ajustes, lambda x: x IS NOT NULL)), 0)"

DAILY_STATION_REVENUE_SQL = f"""
SELECT estacion, CAST(t AS DATE) AS day, count(*) AS passages,
       CAST(coalesce(sum(valor), 0) AS BIGINT) AS toll_total,
       count(*) FILTER (WHERE valor = 0) AS exempt, count(*) FILTER (WHERE valor IS NULL) AS null_amount
FROM (SELECT *, {_T} AS t FROM {_CUR}) WHERE t IS NOT NULL AND estacion IS NOT NULL
GROUP BY ALL
"""

HOURLY_STATION_TRAFFIC_SQL = f"""
SELECT estacion, date_trunc('hour', t) AS hour, {_clean('sentido')} AS sentido, count(*) AS passages,
       CAST(coalesce(sum(valor), 0) AS BIGINT) AS toll_total
FROM (SELECT *, {_T} AS t FROM {_CUR}) WHERE t IS NOT NULL AND estacion IS NOT NULL
GROUP BY ALL
"""

TOP_STATIONS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY toll_total DESC, estacion) AS INT) AS rank, estacion, toll_total, passages
FROM (SELECT estacion, CAST(coalesce(sum(valor), 0) AS BIGINT) AS toll_total, count(*) AS passages
      FROM {_CUR} WHERE estacion IS NOT NULL GROUP BY estacion)
ORDER BY rank LIMIT 10
"""

TOP_CLIENTS_BY_PASSAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY passages DESC, codigo_cliente) AS INT) AS rank, codigo_cliente, passages,
       passages / (SELECT count(*) FROM {_CUR} WHERE codigoCliente IS NOT NULL) AS share
FROM (SELECT codigoCliente AS codigo_cliente, count(*) AS passages FROM {_CUR}
      WHERE codigoCliente IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""

CLIENT_MONTHLY_STATEMENT_SQL = f"""
SELECT codigo_cliente, month, passages, toll_total, adjustment_total, toll_total + adjustment_total AS net_total FROM (
  SELECT codigoCliente AS codigo_cliente, CAST(date_trunc('month', t) AS DATE) AS month, count(*) AS passages,
         CAST(coalesce(sum(valor), 0) AS BIGINT) AS toll_total, CAST(sum({_ADJ_SUM}) AS BIGINT) AS adjustment_total
  FROM (SELECT *, {_T} AS t FROM {_CUR}) WHERE t IS NOT NULL AND codigoCliente IS NOT NULL GROUP BY ALL)
"""

NET_PASSAGE_VALUE_SQL = f"""
SELECT id, codigoPaso AS codigo_paso, valor, CAST({_ADJ_COUNT} AS BIGINT) AS adjustments,
       CAST({_ADJ_SUM} AS BIGINT) AS adjustment_total, CAST(valor + {_ADJ_SUM} AS BIGINT) AS net_value
FROM {_CUR}
"""

_CURRENT_ADJUSTMENTS = f"(SELECT id, codigoPaso, a FROM (SELECT id, codigoPaso, unnest(ajustes) AS a FROM {_CUR}) WHERE a IS NOT NULL)"

ADJUSTMENT_TOTALS_BY_REASON_SQL = f"""
SELECT a.motivoAjuste AS motivo_ajuste, a.tipoOperacion AS tipo_operacion, count(*) AS adjustments,
       count(DISTINCT id) AS passages, CAST(coalesce(sum(a.valorAjuste), 0) AS BIGINT) AS total_change,
       count(*) FILTER (WHERE a.valorAjuste < 0) AS negative
FROM {_CURRENT_ADJUSTMENTS} GROUP BY ALL
"""

ADJUSTMENT_REFERENCE_MISMATCH_SQL = f"""
SELECT id, codigoPaso AS codigo_paso, a.codigoAjuste AS codigo_ajuste, a.codigoPasoReferencia AS codigo_paso_referencia,
       CASE WHEN a.codigoPasoReferencia IS NULL THEN 'missing' ELSE 'different' END AS problem
FROM {_CURRENT_ADJUSTMENTS}
WHERE a.codigoPasoReferencia IS NULL OR a.codigoPasoReferencia IS DISTINCT FROM codigoPaso
"""

CATEGORY_MISMATCH_RATE_SQL = f"""
SELECT estacion, compared, mismatches, CASE WHEN compared > 0 THEN mismatches / compared END AS rate, flag_disagreements
FROM (SELECT estacion,
        count(*) FILTER (WHERE categoriaDAC IS NOT NULL AND categoriaCobrada IS NOT NULL) AS compared,
        count(*) FILTER (WHERE categoriaDAC IS NOT NULL AND categoriaCobrada IS NOT NULL
                         AND {_clean('categoriaDAC')} <> {_clean('categoriaCobrada')}) AS mismatches,
        count(*) FILTER (WHERE categoriaDAC IS NOT NULL AND categoriaCobrada IS NOT NULL AND existeDescrepancia IS NOT NULL
                         AND existeDescrepancia <> ({_clean('categoriaDAC')} <> {_clean('categoriaCobrada')})) AS flag_disagreements
      FROM {_CUR} WHERE estacion IS NOT NULL GROUP BY estacion)
"""

PLATE_DISCREPANCY_BY_LANE_SQL = f"""
SELECT estacion, lane, reads, discrepancies, CASE WHEN reads > 0 THEN discrepancies / reads END AS rate
FROM (SELECT estacion, lane,
        count(*) FILTER (WHERE placa IS NOT NULL AND placaOCR IS NOT NULL) AS reads,
        count(*) FILTER (WHERE placa IS NOT NULL AND placaOCR IS NOT NULL AND {_plate('placa')} <> {_plate('placaOCR')}) AS discrepancies
      FROM (SELECT *, CASE WHEN regexp_full_match(trim(carril, ' \t\n\r'), '[+-]?\\d+')
                           THEN TRY_CAST(trim(carril, ' \t\n\r') AS INT) END AS lane FROM {_CUR})
      WHERE estacion IS NOT NULL AND lane IS NOT NULL GROUP BY ALL)
"""

UNCONFIRMED_PASSAGES_SQL = f"""
SELECT id, codigoPaso AS codigo_paso, estacion, n AS confirmations, CASE WHEN n = 0 THEN 'none' ELSE 'rejected' END AS status
FROM (SELECT *, CAST(coalesce(len(list_filter(confirmacionesProcesamiento, lambda x: x IS NOT NULL)), 0) AS BIGINT) AS n,
             coalesce(len(list_filter(confirmacionesProcesamiento, lambda x: x.codigoRespuesta = 0)), 0) AS accepted FROM {_CUR})
WHERE accepted = 0
"""

CONFIRMATION_ERROR_RATES_SQL = f"""
SELECT c.codigoIntermediador AS codigo_intermediador, CAST(t AS DATE) AS day, count(*) AS confirmations,
       count(*) FILTER (WHERE c.codigoRespuesta IS DISTINCT FROM 0) AS rejected,
       count(*) FILTER (WHERE c.codigoRespuesta IS DISTINCT FROM 0) / count(*) AS rate
FROM (SELECT t, unnest(confirmacionesProcesamiento) AS c FROM (SELECT *, {_T} AS t FROM {_CUR}) WHERE t IS NOT NULL)
WHERE c IS NOT NULL GROUP BY ALL
"""

LATE_ARRIVAL_LAG_SQL = f"""
SELECT CAST(t AS DATE) AS day, count(*) AS documents, count(*) FILTER (WHERE lag > 86400) AS late,
       max(lag) / 3600.0 AS max_lag_hours, count(*) FILTER (WHERE lag < 0) AS negative
FROM (SELECT t, _ts - epoch_us(t) / 1e6 AS lag FROM (SELECT *, {_T} AS t FROM {_CUR}) WHERE t IS NOT NULL)
GROUP BY ALL
"""

OPERATOR_SETTLEMENT_SQL = f"""
SELECT codigo_operador, codigo_intermediador, count(*) AS passages, CAST(coalesce(sum(valor), 0) AS BIGINT) AS toll_total,
       CAST(sum(adj) AS BIGINT) AS adjustment_total, CAST(coalesce(sum(valor), 0) + sum(adj) AS BIGINT) AS net_total
FROM (SELECT codigoOperador AS codigo_operador, valor, {_ADJ_SUM} AS adj, names,
             CASE WHEN len(names) = 1 THEN names[1] END AS codigo_intermediador
      FROM (SELECT *, list_distinct(list_transform(list_filter(confirmacionesProcesamiento, lambda x: x.codigoRespuesta = 0),
                                                   lambda x: coalesce(CAST(x.codigoIntermediador AS VARCHAR), 'null'))) AS names0,
                   list_transform(names0, lambda x: CASE WHEN x = 'null' THEN NULL ELSE CAST(x AS INT) END) AS names
            FROM {_CUR})
      WHERE len(names) > 0)
GROUP BY ALL
"""

DUPLICATE_PASSAGE_READS_SQL = f"""
WITH d AS (SELECT id, {_T} AS t, {_plate('placa')} AS placa, estacion FROM {_CUR})
SELECT a.id AS id_first, b.id AS id_second, a.placa, a.estacion, (epoch_us(b.t) - epoch_us(a.t)) / 1e6 AS seconds_apart
FROM d a JOIN d b ON a.placa = b.placa AND a.estacion = b.estacion
WHERE a.t IS NOT NULL AND b.t IS NOT NULL AND (a.t < b.t OR (a.t = b.t AND a.id < b.id))
  AND epoch_us(b.t) - epoch_us(a.t) <= 120000000
"""

CLONED_TAG_SUSPECTS_SQL = f"""
WITH d AS (SELECT id, {_T} AS t, {_tag('epc')} AS epc, estacion FROM {_CUR})
SELECT a.epc, a.id AS id_first, b.id AS id_second, a.estacion AS station_first, b.estacion AS station_second,
       (epoch_us(b.t) - epoch_us(a.t)) / 1e6 AS seconds_apart
FROM d a JOIN d b ON a.epc = b.epc AND a.estacion <> b.estacion
WHERE a.t IS NOT NULL AND b.t IS NOT NULL AND (a.t < b.t OR (a.t = b.t AND a.id < b.id))
  AND epoch_us(b.t) - epoch_us(a.t) <= 600000000
"""

VEHICLE_TRIPS_SQL = f"""
WITH d AS (SELECT id, {_T} AS t, {_plate('placa')} AS placa, estacion, valor FROM {_CUR}),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 7200000000 THEN 1 ELSE 0 END AS s
      FROM d WHERE t IS NOT NULL AND placa IS NOT NULL WINDOW w AS (PARTITION BY placa ORDER BY t, id)),
h AS (SELECT *, sum(s) OVER (PARTITION BY placa ORDER BY t, id ROWS UNBOUNDED PRECEDING) AS trip FROM g)
SELECT placa, min(t) AS trip_start, max(t) AS trip_end, count(*) AS passages, count(DISTINCT estacion) AS stations,
       CAST(coalesce(sum(valor), 0) AS BIGINT) AS toll_total
FROM h GROUP BY placa, trip
"""

CONFIRMATION_LATENCY_SQL = f"""
WITH d AS (SELECT {_T} AS t, unnest(confirmacionesProcesamiento) AS c, id FROM {_CUR}),
a AS (SELECT id, t, c.codigoIntermediador AS ci, {_instant('c.auditoria.fechaHoraServidor')} AS s FROM d
      WHERE c IS NOT NULL AND c.codigoRespuesta = 0),
f AS (SELECT * FROM a WHERE t IS NOT NULL AND s IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY s, ci NULLS FIRST) = 1)
SELECT ci AS codigo_intermediador, CAST(t AS DATE) AS day, count(*) AS confirmed,
       avg((epoch_us(s) - epoch_us(t)) / 1e6) AS avg_seconds, max((epoch_us(s) - epoch_us(t)) / 1e6) AS max_seconds,
       count(*) FILTER (WHERE (epoch_us(s) - epoch_us(t)) / 1e6 > 86400) AS over_one_day
FROM f GROUP BY ALL
"""


def unaccepted_adjustments(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Adjustments of current passages that no intermediary accepted: no confirmation, or only rejections."""
    adj = _current_adjustments(spark, root, current)
    confs = F.col("a.confirmacionProcesamientos")
    count = F.coalesce(F.array_size(F.filter(confs, lambda x: x.isNotNull())), F.lit(0)).cast("bigint")
    accepted = F.coalesce(F.exists(confs, _accepting), F.lit(False))
    return adj.where(~accepted).select(
        "id",
        F.col("codigoPaso").alias("codigo_paso"),
        F.col("a.codigoAjuste").alias("codigo_ajuste"),
        count.alias("confirmations"),
        F.when(count == 0, "none").otherwise("rejected").alias("status"),
    )


UNACCEPTED_ADJUSTMENTS_SQL = f"""
SELECT id, codigoPaso AS codigo_paso, a.codigoAjuste AS codigo_ajuste, n AS confirmations,
       CASE WHEN n = 0 THEN 'none' ELSE 'rejected' END AS status
FROM (SELECT *, CAST(coalesce(len(list_filter(a.confirmacionProcesamientos, lambda x: x IS NOT NULL)), 0) AS BIGINT) AS n,
             coalesce(len(list_filter(a.confirmacionProcesamientos, lambda x: x.codigoRespuesta = 0)), 0) AS accepted
      FROM {_CURRENT_ADJUSTMENTS})
WHERE accepted = 0
"""


# Running many reports from one snapshot ------------------------------------------------------

REPORTS_ON_CURRENT = {
    f.__name__: f
    for f in (
        daily_station_revenue, hourly_station_traffic, top_stations_by_revenue, top_clients_by_passages,
        client_monthly_statement, net_passage_value, adjustment_totals_by_reason, adjustment_reference_mismatch,
        category_mismatch_rate, plate_discrepancy_by_lane, unconfirmed_passages, confirmation_error_rates,
        confirmation_latency, operator_settlement, late_arrival_lag, duplicate_passage_reads, cloned_tag_suspects,
        vehicle_trips, approx_toll_quantiles, audit_latency_quantiles, unaccepted_adjustments,
    )
}


def write_current_snapshot(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the current passage documents to ``path`` once and return them read back.

    Every report then starts from this table instead of repeating the
    latest-version shuffle, and the written table cuts the lineage: a lost
    executor re-reads it rather than recomputing the deduplication.
    """
    current_passages(catalog.passages(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_passage_reports(spark: SparkSession, root: str, destination: str, names: list[str] | None = None) -> dict[str, str]:
    """Run passage reports from one current snapshot and write each under ``destination``; returns their paths."""
    base = destination.rstrip("/")
    current = write_current_snapshot(spark, root, f"{base}/current_passages")
    out = {}
    for name in names or list(REPORTS_ON_CURRENT):
        path = f"{base}/{name}"
        REPORTS_ON_CURRENT[name](spark, root, current=current).write.mode("overwrite").parquet(path)
        out[name] = path
    return out


def station_lane_balance(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Per station and UTC hour: lanes used, passages, and the busiest lane with its share of the passages.

    A lane that carries most of a station's traffic for an hour points at closed or
    failing neighbours.  Lanes are ``carril`` trimmed and read as an integer; rows
    without a time, station or numeric lane are left out.  Ties between lanes go
    to the lower lane number.
    """
    docs = _current(spark, root, current, ["fechaHora", "estacion", "carril"]).withColumn("t", _t())
    docs = docs.withColumn("lane", _lane())
    docs = docs.where("t IS NOT NULL AND estacion IS NOT NULL AND lane IS NOT NULL")
    per_lane = docs.groupBy("estacion", floor_to_seconds("t", 3600).alias("hour"), "lane").agg(F.count("*").alias("n"))
    busiest = F.max_by(F.col("lane"), F.struct(F.col("n"), -F.col("lane")))
    out = per_lane.groupBy("estacion", "hour").agg(
        F.count("*").alias("lanes"), F.sum("n").alias("passages"), busiest.alias("busiest_lane"), F.max("n").alias("top")
    )
    return out.select(
        "estacion", "hour", "lanes", "passages", "busiest_lane",
        (F.col("top") / F.col("passages")).cast("double").alias("busiest_share"),
    )


STATION_LANE_BALANCE_SQL = f"""
WITH d AS (SELECT estacion, date_trunc('hour', {_T}) AS hour,
                  CASE WHEN regexp_full_match(trim(carril, ' \t\n\r'), '[+-]?\\d+')
                       THEN TRY_CAST(trim(carril, ' \t\n\r') AS INT) END AS lane
           FROM {_CUR}),
l AS (SELECT estacion, hour, lane, count(*) AS n FROM d
      WHERE hour IS NOT NULL AND estacion IS NOT NULL AND lane IS NOT NULL GROUP BY ALL)
SELECT estacion, hour, count(*) AS lanes, sum(n) AS passages, arg_max(lane, n * 1000000000 - lane) AS busiest_lane,
       max(n) / sum(n) AS busiest_share
FROM l GROUP BY estacion, hour
"""


REPORTS_ON_CURRENT[station_lane_balance.__name__] = station_lane_balance

STATION_TRAVEL_TIMES_SQL = f"""
WITH d AS (SELECT id, {_instant("fechaHora")} AS t, {_plate("placa")} AS plate, estacion FROM {_CUR}),
n AS (SELECT estacion, lead(estacion) OVER w AS next_station, epoch_us(lead(t) OVER w) - epoch_us(t) AS took
      FROM d WHERE t IS NOT NULL AND plate <> '' AND estacion IS NOT NULL WINDOW w AS (PARTITION BY plate ORDER BY t, id))
SELECT estacion AS from_station, next_station AS to_station, count(*) AS journeys,
       min(took) / 1e6 AS fastest_seconds, median(took) / 1e6 AS median_seconds
FROM n WHERE estacion <> next_station AND took <= 7200000000 GROUP BY ALL
"""
