"""Data-quality and modelling jobs over passage documents.

* :func:`validate_passages` checks documents against basic rules and splits them
  into valid documents and a quarantine of (document, broken rule) rows;
* :func:`upsert_passages_latest` merges exported documents into a latest-version
  table that is idempotent under replays;
* :func:`category_from_axles` learns the charged category from the axle counts;
* :func:`toll_amount_anomalies` flags amounts far from their group's median.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docnorm.functions.text import clean_text
from docnorm.functions.times import parse_fixed_timestamp, parse_instant
from docnorm.operators.classify import fit_decision_table, predict_decision_table
from docnorm.operators.versions import current_passages
from docnorm.plans import catalog
from docnorm.session import work_folder
from docnorm.sources.documents import read_existing

CATEGORIES = ["I", "II", "III", "IV", "V", "VI", "VII"]


def _blank(c: Column) -> Column:
    return c.isNull() | (F.regexp_replace(c, r"(?U)\s+", "") == "")


def passage_rule_breaks(df: DataFrame) -> Column:
    """Array of the names of the rules a passage document breaks (empty when valid)."""
    rules = [
        ("bad_time", parse_fixed_timestamp("fechaHora").isNull()),
        ("missing_code", _blank(F.col("codigoPaso"))),
        ("bad_amount", F.col("valor").isNull() | (F.col("valor") < 0)),
        ("bad_category", ~F.coalesce(F.col("categoriaCobrada").isin(CATEGORIES), F.lit(False))),
        ("missing_tag", F.coalesce(F.col("tipoLectura") == 1, F.lit(False)) & _blank(F.col("epc"))),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid documents unchanged, failing documents with the names of their broken rules in ``rules``)``."""
    flagged = df.withColumn("rules", passage_rule_breaks(df))
    return flagged.where(F.array_size("rules") == 0).drop("rules"), flagged.where(F.array_size("rules") > 0)


def validate_passages(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Rules broken by each passage document, copies counted once.

    Writes the valid documents unchanged to ``destination/valid`` and the failing ones, with
    their rules, to ``destination/quarantine``.  Without a destination a new folder is used.
    """
    destination = (destination or work_folder(spark, "validated-passages")).rstrip("/")
    valid, failing = split_valid(catalog.passages(spark, root))
    valid.write.mode("append").parquet(f"{destination}/valid")
    failing.write.mode("append").parquet(f"{destination}/quarantine")
    written = spark.read.schema(failing.schema).parquet(f"{destination}/quarantine")
    return written.select("id", F.col("_ts").alias("ts"), F.explode("rules").alias("rule")).distinct()


# Latest-version table -----------------------------------------------------------------


class LatestTable:
    """A table keeping the latest version of every document, merged batch by batch.

    Each merge appends only the batch's versions - one row per (id, version) with
    the rows that carried it, copies collapsed by a partially aggregated
    ``groupBy`` - into its own folder and then commits a line naming the batch.  A
    crash before the commit leaves the table as it was, and merging a batch id
    already committed changes nothing.  Reads aggregate the committed folders per
    (id, version) and then per id; :meth:`compact` folds them into one snapshot so
    reads stay cheap however many batches arrive.  No per-document list is built.
    """

    SCHEMA = "id STRING, ts INT, codigo_paso STRING, valor INT, categoria_cobrada STRING, rows BIGINT"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> list[dict]:
        commits = read_existing(lambda: self.spark.read.text(f"{self.path}/_commits"))
        return [json.loads(r.value) for r in commits.collect()] if commits is not None else []

    @staticmethod
    def _aggregate(rows: DataFrame) -> DataFrame:
        fields = F.any_value(F.struct("codigo_paso", "valor", "categoria_cobrada"))
        return rows.groupBy("id", "ts").agg(fields.alias("f"), F.sum("rows").alias("rows")).select(
            "id", "ts", "f.codigo_paso", "f.valor", "f.categoria_cobrada", "rows"
        )

    def _live(self) -> list[str]:
        """Folders of the latest snapshot and of the batches committed after it."""
        commits = self._commits()
        snaps = [c for c in commits if c["kind"] == "snapshot"]
        last = max(snaps, key=lambda c: c["seq"]) if snaps else None
        covered = set(last["batches"]) if last else set()
        paths = [last["path"]] if last else []
        return paths + [c["path"] for c in commits if c["kind"] == "batch" and c["batch"] not in covered]

    def batches(self) -> set[str]:
        return {c["batch"] for c in self._commits() if c["kind"] == "batch"}

    def versions(self) -> DataFrame:
        """One row per (id, version) seen so far, with the rows that carried it."""
        paths = self._live()
        if not paths:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self._aggregate(self.spark.read.parquet(*paths))

    def _commit(self, record: dict) -> None:
        self.spark.createDataFrame([(json.dumps(record),)], "value STRING").coalesce(1).write.mode("append").text(
            f"{self.path}/_commits"
        )

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge passage rows; returns False when ``batch_id`` was already merged."""
        if batch_id in self.batches():
            return False
        rows = batch.select(
            "id", F.col("_ts").alias("ts"), F.col("codigoPaso").alias("codigo_paso"), "valor",
            F.col("categoriaCobrada").alias("categoria_cobrada"), F.lit(1).cast("bigint").alias("rows"),
        )
        path = f"{self.path}/batches/{uuid.uuid4().hex}"
        self._aggregate(rows).write.parquet(path)
        self._commit({"kind": "batch", "batch": batch_id, "path": path})
        return True

    def compact(self) -> None:
        """Fold the live folders into one snapshot (committed after it is written)."""
        commits = self._commits()
        path = f"{self.path}/snapshots/{uuid.uuid4().hex}"
        self.versions().write.parquet(path)
        seq = 1 + max([c["seq"] for c in commits if c["kind"] == "snapshot"], default=0)
        batches = sorted(c["batch"] for c in commits if c["kind"] == "batch")
        self._commit({"kind": "snapshot", "seq": seq, "path": path, "batches": batches})

    def read(self) -> DataFrame:
        """Per id: the fields of the largest version, the number of versions and of rows seen."""
        keep = F.max_by(F.struct("codigo_paso", "ts", "valor", "categoria_cobrada"), F.col("ts"))
        return self.versions().groupBy("id").agg(
            keep.alias("k"), F.count("*").alias("versions"), F.sum("rows").alias("rows_seen")
        ).select("id", "k.codigo_paso", "k.ts", "k.valor", "k.categoria_cobrada", "versions", "rows_seen")


def batch_name(docs: DataFrame) -> str:
    """A name for the rows that :class:`LatestTable` keeps of ``docs``, whatever their order and the files they come from."""
    row = F.to_json(F.struct("id", "_ts", "codigoPaso", "valor", "categoriaCobrada"))
    hashed = docs.select(*(F.xxhash64(F.lit(seed), row).cast("decimal(38,0)").alias(name) for seed, name in enumerate("ab")))
    return "-".join(str(v) for v in hashed.agg(F.count("*"), F.sum("a"), F.sum("b")).first())


def latest_report(table: DataFrame) -> DataFrame:
    return table.select(
        "id", "codigo_paso", "ts", "valor", "categoria_cobrada",
        F.col("versions").cast("bigint").alias("versions"), F.col("rows_seen").cast("bigint").alias("rows_seen"),
    )


def upsert_passages_latest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the passage export into a latest-version table and return it."""
    table = LatestTable(spark, target or work_folder(spark, "latest-passages"))
    docs = catalog.passages(spark, root)
    table.merge(docs, batch_id=batch_name(docs))
    return latest_report(table.read())


# Category model --------------------------------------------------------------------------

FEATURES = ["cantidadEjes", "cantidadDobleRuedas", "estacion"]


def category_from_axles(spark: SparkSession, root: str) -> DataFrame:
    """Charged category predicted from axles, dual wheels and station for held-out passages.

    Documents whose id ends in hex 0-b train the model; those ending in c-f are
    predicted.  The model is a majority decision table with back-off.
    """
    docs = current_passages(catalog.passages(spark, root), [*FEATURES, "categoriaCobrada"])
    docs = docs.where(" AND ".join(f"{c} IS NOT NULL" for c in [*FEATURES, "categoriaCobrada"]))
    last = F.lower(F.substring(F.col("id"), -1, 1))
    train = docs.where(last.isin(list("0123456789ab"))).withColumn("label", clean_text("categoriaCobrada"))
    train = train.where(F.col("label").isin(CATEGORIES))
    test = docs.where(last.isin(list("cdef")))
    model = fit_decision_table(train, FEATURES, "label")
    pred = predict_decision_table(test, model, train, "label", "predicted")
    return pred.select("id", F.col("categoriaCobrada").alias("actual"), "predicted")


# Amount anomalies ------------------------------------------------------------------------


def toll_amount_anomalies(spark: SparkSession, root: str, threshold: float = 5.0, min_group: int = 5) -> DataFrame:
    """Passages whose amount is far from the median of their station, category and UTC hour of day.

    Deviation is measured in robust units: 1.4826 times the median absolute
    deviation (MAD) of the group, floored at 1% of the median so that groups with
    one fixed tariff still flag a different amount.  A passage whose group has fewer than
    ``min_group`` documents, or that lacks a readable time, station or category, is judged
    by the next wider group: station and category, category, all passages.  Negative
    amounts are always flagged.
    """
    docs = current_passages(catalog.passages(spark, root), ["fechaHora", "estacion", "categoriaCobrada", "valor"])
    hour = F.pmod(F.floor(F.unix_micros(parse_instant("fechaHora")) / 3_600_000_000), F.lit(24)).cast("int")
    charge = F.struct("estacion", clean_text("categoriaCobrada").alias("categoria"), hour.alias("hour_of_day"), "valor")
    docs = docs.where("valor IS NOT NULL").select("id", charge.alias("charge"))
    flagged = unusual_charges(docs.groupBy("charge").agg(F.count("*").alias("n")), threshold, min_group)
    valor, median = F.col("charge.valor"), F.col("usual_amount")
    reason = F.when(valor < 0, "negative_amount").when(valor > median, "above_usual").otherwise("below_usual")
    return docs.join(flagged, "charge").select("id", "charge.*", "usual_amount", "score", reason.alias("reason"))


def unusual_charges(charges: DataFrame, threshold: float, min_group: int) -> DataFrame:
    """The flagged ones of ``charges``: each different ``charge`` (station, category, hour and amount) with its ``n`` passages.

    Passages with the same charge are judged alike, so the groups are made of charges.
    The widest group then holds as many rows as there are different amounts.
    """
    station, category, hour = F.col("charge.estacion"), F.col("charge.categoria"), F.col("charge.hour_of_day").cast("string")
    none = F.lit(None).cast("string")
    group = lambda width, *parts: F.struct(F.lit(width).alias("width"), *(p.alias(n) for p, n in zip(parts, ("e", "c", "h"))))
    whole = lambda *parts: F.concat(*parts).isNotNull()
    groups = F.array_compact(F.array(
        F.when(whole(station, category, hour), group(0, station, category, hour)),
        F.when(whole(station, category), group(1, station, category, none)),
        F.when(whole(category), group(2, none, category, none)),
        group(3, none, none, none),
    ))
    each = charges.withColumn("group", F.explode(groups))
    amounts = each.groupBy("group", F.col("charge.valor").alias("valor")).agg(F.sum("n").alias("n"))
    of_group = Window.partitionBy("group")
    in_lower_half = lambda value: 2 * F.sum("n").over(of_group.orderBy(value)) < F.col("size")
    measured = amounts.withColumn("size", F.sum("n").over(of_group)).where((F.col("size") >= min_group) | (F.col("group.width") == 3))
    measured = measured.withColumn("below", in_lower_half("valor"))
    measured = measured.withColumn("median", F.min(F.when(~F.col("below"), F.col("valor"))).over(of_group))
    measured = measured.withColumn("abs_dev", F.abs(F.col("valor") - F.col("median"))).withColumn("near", in_lower_half("abs_dev"))
    usual = measured.groupBy("group").agg(F.any_value("median").alias("median"), F.min(F.when(~F.col("near"), F.col("abs_dev"))).alias("mad"))
    narrowest = F.min_by(F.struct("median", "mad"), F.col("group.width"))
    judged = each.join(usual, "group").groupBy("charge").agg(narrowest.alias("usual")).select("charge", "usual.*")
    valor, median = F.col("charge.valor"), F.col("median")
    scale = F.greatest(F.col("mad") * 1.4826, F.abs(median) * 0.01, F.lit(1.0))
    scored = judged.select("charge", median.alias("usual_amount"), (F.abs(valor - median) / scale).cast("double").alias("score"))
    return scored.where((F.col("score") > threshold) | (valor < 0))


# Expected results in SQL (DuckDB) ----------------------------------------------------------------

VALIDATE_PASSAGES_SQL = r"""
SELECT DISTINCT id, _ts AS ts, rule FROM (
  SELECT id, _ts, unnest(list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(fechaHora, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,3}')
                           AND try_cast(fechaHora AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_time' END,
    CASE WHEN codigoPaso IS NULL OR trim(codigoPaso, ' \t\n\r') = '' THEN 'missing_code' END,
    CASE WHEN valor IS NULL OR valor < 0 THEN 'bad_amount' END,
    CASE WHEN categoriaCobrada IS NULL OR categoriaCobrada NOT IN ('I','II','III','IV','V','VI','VII') THEN 'bad_category' END,
    CASE WHEN tipoLectura = 1 AND (epc IS NULL OR trim(epc, ' \t\n\r') = '') THEN 'missing_tag' END
  ], lambda x: x IS NOT NULL)) AS rule FROM passages)
"""

UPSERT_PASSAGES_LATEST_SQL = """
SELECT id, codigoPaso AS codigo_paso, _ts AS ts, valor, categoriaCobrada AS categoria_cobrada,
       (SELECT count(DISTINCT _ts) FROM passages q WHERE q.id = p.id) AS versions,
       (SELECT count(*) FROM passages q WHERE q.id = p.id) AS rows_seen
FROM passages p QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ts DESC) = 1
"""
