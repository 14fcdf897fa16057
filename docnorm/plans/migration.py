"""Migration jobs: read collections, normalize, conform, load, reconcile and summarize.

The windowed backfill processes a whole period in one pass: every document is
assigned its window by arithmetic, every table is written once for all the
windows of a job (partitioned by window), and a progress log records which
(table, window) pairs are complete.  A restarted run skips completed pairs and
replaces the partitions of incomplete ones, so an interruption anywhere - inside
a write, between tables or between windows - ends in the same destination as an
uninterrupted run.  Stable surrogate keys make the replayed rows identical.

Expected row counts come from the source (array sizes along each table's path)
and are compared with what the destination actually holds afterwards.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial, reduce
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docnorm import mappings as M
from docnorm.functions.times import parse_instant, utc_date
from docnorm.operators.conform import conform_tables
from docnorm.operators.normalize import normalize
from docnorm.operators.windows import as_utc, time_windows, window_count, window_index
from docnorm.plans import catalog
from docnorm.plans.sql_text import instant
from docnorm.session import checkpoint_root, work_folder
from docnorm.sinks.sinks import FolderSink, JdbcSink, check_flat, write_concurrently, write_tables
from docnorm.sources.documents import in_range, read_documents
from docnorm.spec import AUDIT_PREFIX, Collection, Detail, Mapping, detail_struct, resolve_field, validate

WINDOW_KEY = "window_start_epoch"

BACKFILL_START = "2024-05-20T00:00:00Z"
BACKFILL_END = "2024-06-20T00:00:00Z"


# Expected rows ------------------------------------------------------------------------------


def _get(obj: Column | None, name: str) -> Column:
    return F.col(f"`{name}`") if obj is None else obj[name]


def _rows(obj: Column | None, struct: StructType, chain: list[Detail]) -> Column:
    d = chain[0]
    actual = resolve_field(struct, d.field, d.field)
    child, is_array = detail_struct(struct[actual].dataType, d.field)
    value = _get(obj, actual)
    if len(chain) == 1:
        return F.coalesce(F.array_size(value), F.lit(0)).cast("bigint") if is_array else F.lit(1).cast("bigint")
    rest = chain[1:]
    if is_array:
        summed = F.aggregate(value, F.lit(0).cast("bigint"), lambda acc, x: acc + _rows(x, child, rest))
        return F.coalesce(summed, F.lit(0).cast("bigint"))
    return _rows(value, child, rest)


def expected_row_exprs(mapping: Mapping, schema: StructType) -> dict[str, Column]:
    """Per-document row count of every table of ``mapping``, as expressions over the source row."""
    out = {mapping.table: F.lit(1).cast("bigint")}
    if mapping.audit:
        out[AUDIT_PREFIX + mapping.table] = F.lit(1).cast("bigint")

    def walk(details: tuple[Detail, ...], chain: list[Detail]) -> None:
        for d in details:
            expr = _rows(None, schema, chain + [d])
            out[d.table] = expr
            if d.audit:
                out[AUDIT_PREFIX + d.table] = expr
            walk(d.details, chain + [d])

    walk(mapping.details, [])
    return out


def expected_rows(docs: DataFrame, mapping: Mapping, group: list[str] | None = None) -> DataFrame:
    """``[group...], table_name, source_rows, expected_rows`` computed from the source in one pass."""
    exprs = expected_row_exprs(mapping, docs.drop(*(group or [])).schema)
    names = list(exprs)
    aggs = [F.count("*").alias("__docs")] + [F.sum(e).alias(f"__e{i}") for i, e in enumerate(exprs.values())]
    agg = docs.groupBy(*(group or [])).agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("table_name"), F.col(f"__e{i}").alias("expected_rows")) for i, n in enumerate(names)]))
    return agg.select(*(group or []), F.col("__docs").alias("source_rows"), stack.alias("s")).select(
        *(group or []), "s.table_name", "source_rows", F.coalesce("s.expected_rows", F.lit(0)).cast("bigint").alias("expected_rows")
    )


# Time selection ------------------------------------------------------------------------------


def document_time(collection: Collection) -> Column:
    """The collection's time column as an instant (text parsed as ISO-8601, UTC by default)."""
    c = F.col(collection.time_column)
    return parse_instant(c) if collection.time_is_text else c.cast("timestamp")


def text_prefilter(collection: Collection, start, end) -> Column:
    """A bound on the raw time column that reaches the scan: for text, two days either side.

    Valid instants begin with their local ``yyyy-MM-dd``, which differs from the UTC
    date by less than a day, so this string range keeps every row of the exact
    range and lets Parquet skip row groups on min/max statistics.
    """
    c = F.col(collection.time_column)
    if not collection.time_is_text:
        return in_range(c.cast("timestamp"), as_utc(start), as_utc(end), closed="both")
    lo = (as_utc(start) - timedelta(days=2)).strftime("%Y-%m-%d")
    hi = (as_utc(end) + timedelta(days=2)).strftime("%Y-%m-%d")
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def select_range(docs: DataFrame, collection: Collection, start, end, closed: str = "left") -> DataFrame:
    """Documents whose time lies in the range; null times are never selected."""
    t = document_time(collection)
    return docs.where(text_prefilter(collection, start, end) & in_range(t, as_utc(start), as_utc(end), closed))


# Windowed backfill ----------------------------------------------------------------------------


@dataclass
class BackfillResult:
    """What a backfill wrote: rows per window and table, the reconciliation and the run summary."""

    written: DataFrame
    reconciliation: DataFrame
    summary: DataFrame


class ProgressLog:
    """Completed (table, window) pairs of a destination, as JSON lines that its sink keeps."""

    _writing = Lock()  # loads that run side by side share a log

    def __init__(self, sink: FolderSink | JdbcSink):
        self.sink = sink

    def done(self) -> set[tuple[str, int]]:
        lines = map(json.loads, self.sink.logged())
        return {(t, w) for line in lines for t in line["tables"] for w in line["windows"]}

    def record(self, tables: list[str], windows: list[int]) -> None:
        with self._writing:
            self.sink.log(json.dumps({"tables": sorted(tables), "windows": sorted(windows)}))


def windowed_documents(docs: DataFrame, collection: Collection, start, end, step_days: float) -> DataFrame:
    """Documents of ``[start, end)`` with ``window_start_epoch``, the epoch second their window starts."""
    step_s = round(step_days * 86400)
    lo_s = int(as_utc(start).timestamp())
    wid = window_index(document_time(collection), as_utc(start), as_utc(end), step_days)
    windowed = docs.where(text_prefilter(collection, start, end)).withColumn("__w", wid).where("__w IS NOT NULL")
    return windowed.withColumn(WINDOW_KEY, (F.lit(lo_s) + F.col("__w").cast("bigint") * step_s)).drop("__w")


def tables_of(windowed: DataFrame, collection: Collection, rules: dict) -> dict[str, DataFrame]:
    """Normalized, conformed tables of windowed documents, each carrying ``window_start_epoch``."""
    tables = conform_tables(normalize(windowed, collection.mapping, check=False, carry=(WINDOW_KEY,)), rules)
    for name, df in tables.items():
        check_flat(name, df.drop(WINDOW_KEY))
    return tables


def windowed_tables(
    docs: DataFrame, collection: Collection, rules: dict, start, end, step_days: float
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Normalized, conformed tables carrying ``window_start_epoch``; and the windowed documents."""
    validate(collection.mapping, docs.schema)
    windowed = windowed_documents(docs, collection, start, end, step_days)
    return tables_of(windowed, collection, rules), windowed


def load_windows(
    sink: FolderSink | JdbcSink,
    collection: Collection,
    rules: dict,
    documents_of: Callable[[list[int]], DataFrame],
    windows: list[int],
    windows_per_job: int | None = None,
    listener: Callable[[str, list[int]], None] | None = None,
    cache_group: bool = False,
) -> None:
    """Write the tables of ``windows`` (their ``window_start_epoch``), skipping what the sink's log has as complete.

    ``documents_of`` gives the windowed documents of some windows.
    """
    log = ProgressLog(sink)
    done = log.done()
    names, levels = collection.mapping.table_names(), collection.mapping.table_levels()
    group = windows_per_job or len(windows) or 1
    for g in range(0, len(windows), group):
        some = windows[g : g + group]
        if all((name, w) in done for name in names for w in some):
            continue
        group_docs = documents_of(some)
        if cache_group:
            group_docs = group_docs.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            group_tables = tables_of(group_docs, collection, rules)
            for level in levels:
                todo = {name: [w for w in some if (name, w) not in done] for name in level}
                todo = {name: ws for name, ws in todo.items() if ws}
                if not todo:
                    continue
                jobs = [
                    (name, partial(sink.replace_partitions, name, group_tables[name].where(F.col(WINDOW_KEY).isin(ws)), ws))
                    for name, ws in todo.items()
                ]
                write_concurrently(jobs)
                for ws in {tuple(v) for v in todo.values()}:
                    log.record([name for name, v in todo.items() if tuple(v) == ws], list(ws))
                if listener is not None:
                    for name, ws in todo.items():
                        listener(name, ws)
        finally:
            if cache_group:
                group_docs.unpersist()


def keyed_windows(spark: SparkSession, start, end, step_days: float) -> DataFrame:
    """The windows of a period with the ``window_start_epoch`` that their rows carry."""
    return time_windows(spark, start, end, step_days).withColumn(WINDOW_KEY, F.unix_seconds("window_start"))


def backfill(
    spark: SparkSession,
    docs: DataFrame,
    collection: Collection,
    rules: dict,
    destination: str | JdbcSink,
    start,
    end,
    step_days: float = 1,
    windows_per_job: int | None = None,
    listener: Callable[[str, list[int]], None] | None = None,
    cache_group: bool = False,
    totals: dict[str, str] | None = None,
) -> BackfillResult:
    """Load ``[start, end)`` window by window into ``destination``.

    That is a folder for Parquet tables, or the sink of a database whose ``partition_by``
    is ``WINDOW_KEY``.  The whole mapping is checked before the first write.

    ``windows_per_job`` windows are written per table write (all by default).  The
    tables of one mapping level are written concurrently, levels in order, so
    parents land before children.  A progress log beside the
    tables records each completed level and makes the run resumable; ``listener(table, windows)`` is called for each table written.

    With ``cache_group`` the documents of each window group are persisted
    (memory, spilling to disk) while its tables are written, so the nested arrays
    that several tables explode are read from the source once per group instead of
    once per table.  Lost cached blocks are recomputed from the source.

    ``totals`` names a numeric column for some tables; the reconciliation adds it up.
    """
    sink = FolderSink(spark, destination, partition_by=WINDOW_KEY) if isinstance(destination, str) else destination
    validate(collection.mapping, docs.schema)
    windowed = windowed_documents(docs, collection, start, end, step_days)
    tables_of(windowed, collection, rules)
    step_s, lo_s = round(step_days * 86400), int(as_utc(start).timestamp())

    def documents_of(windows: list[int]) -> DataFrame:
        """The windows' documents; the scan gets their own bounds, not only the period's."""
        first, last = (datetime.fromtimestamp(w, timezone.utc) for w in (windows[0], windows[-1] + step_s))
        near = docs.where(text_prefilter(collection, first, last))
        return windowed_documents(near, collection, start, end, step_days).where(F.col(WINDOW_KEY).isin(windows))

    windows = [lo_s + i * step_s for i in range(window_count(start, end, step_days))]
    load_windows(sink, collection, rules, documents_of, windows, windows_per_job, listener, cache_group)
    return backfill_result(sink, windowed, collection, keyed_windows(spark, start, end, step_days), totals or {})


def _loaded_per_window(spark: SparkSession, sink: FolderSink | JdbcSink, names: list[str], totals: dict[str, str]) -> DataFrame:
    parts = [sink.per_partition(name, totals.get(name)).withColumn("table_name", F.lit(name)) for name in names if sink.exists(name)]
    if not parts:
        return spark.createDataFrame([], f"{WINDOW_KEY} BIGINT, rows BIGINT, total DOUBLE, table_name STRING")
    return reduce(DataFrame.unionByName, parts)


def backfill_result(
    sink: FolderSink | JdbcSink, windowed: DataFrame, collection: Collection, windows: DataFrame, totals: dict[str, str]
) -> BackfillResult:
    """What ``sink`` holds of ``windows`` (``window_start, window_end, window_start_epoch``) against their documents."""
    spark, names = windowed.sparkSession, collection.mapping.table_names()
    grid = windows.select("window_start", "window_end", WINDOW_KEY, F.explode(F.array(*map(F.lit, names))).alias("table_name"))
    loaded = _loaded_per_window(spark, sink, names, totals)
    written = grid.join(loaded, [WINDOW_KEY, "table_name"], "left").select(
        "window_start", "window_end", "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows_written")
    )
    expected = expected_rows(windowed, collection.mapping, [WINDOW_KEY])
    rec = grid.join(expected, [WINDOW_KEY, "table_name"], "left").join(loaded, [WINDOW_KEY, "table_name"], "left")
    summed = F.when(F.col("table_name").isin(list(totals)), F.coalesce("total", F.lit(0.0)))
    reconciliation = rec.select(
        "window_start", "window_end", "table_name",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("expected_rows", F.lit(0)).cast("bigint").alias("expected_rows"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
        summed.cast("double").alias("total"),
    ).withColumn("matches", F.col("expected_rows") == F.col("loaded_rows"))
    return BackfillResult(written, reconciliation, run_summary_of(windowed, collection, windows))


def run_summary_of(windowed: DataFrame, collection: Collection, windows: DataFrame) -> DataFrame:
    """Per window: tables written and documents read (empty windows included)."""
    docs = windowed.groupBy(WINDOW_KEY).agg(F.count("*").alias("document_count"))
    return windows.join(docs, WINDOW_KEY, "left").select(
        F.lit(collection.name).alias("collection"), "window_start", "window_end",
        F.lit(len(collection.mapping.table_names())).cast("int").alias("table_count"),
        F.coalesce("document_count", F.lit(0)).cast("bigint").alias("document_count"),
    )


def backfill_passages(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Daily backfill of the passage collection into its eight conformed tables; rows per window and table.

    Each run also writes the expected and loaded rows of every window and table to
    ``destination/_runs/<run>/reconciliation`` and the documents of every window to
    ``.../summary``.
    """
    dest = destination or work_folder(spark, "backfill-passages")
    docs = catalog.passages(spark, root)
    result = backfill(spark, docs, M.PASSAGES, M.PASSAGES_RULES, dest, BACKFILL_START, BACKFILL_END, 1)
    run = f"{dest.rstrip('/')}/_runs/{uuid.uuid4().hex}"
    write_concurrently([
        ("reconciliation", partial(result.reconciliation.write.parquet, f"{run}/reconciliation")),
        ("summary", partial(result.summary.write.parquet, f"{run}/summary")),
    ])
    return result.written


def load_passages_database(
    spark: SparkSession,
    docs: DataFrame,
    sink: JdbcSink,
    start=BACKFILL_START,
    end=BACKFILL_END,
    windows_per_job: int = 8,
    listener: Callable[[str, list[int]], None] | None = None,
) -> DataFrame:
    """Daily backfill of passage documents into the eight conformed tables of a database.

    Returns, per window and table, the documents of the window, the rows expected from
    them, the rows the database holds, whether both are equal, and the sum of ``Valor``
    for passages and adjustments.  The database keeps this as table ``load_check`` and the
    documents per window as ``load_summary``.  Call it again after an interruption:
    completed windows are skipped, the others are cleared and loaded.
    """
    amounts = {"Pasos": "Valor", "Ajustes": "Valor"}
    result = backfill(
        spark, docs, M.PASSAGES, M.PASSAGES_RULES, sink, start, end, 1, windows_per_job, listener, totals=amounts
    )
    checkpoint_root(spark)
    check = result.reconciliation.select(
        "window_start", "window_end", "table_name", F.col("source_rows").alias("documents"), "expected_rows", "loaded_rows",
        "matches", F.col("total").alias("valor_total"),
    ).checkpoint()  # a row per window and table, read once from the source and the database
    sink.overwrite("load_check", check)
    sink.overwrite("load_summary", result.summary)
    return check


def backfill_database(
    spark: SparkSession, root: str, url: str | None = None, driver: str = "org.apache.derby.jdbc.EmbeddedDriver"
) -> DataFrame:
    """The passage backfill period loaded into a database; the count check per window and table.

    Without ``url`` a private in-memory Derby database of this JVM is used, which only
    serves sessions in local mode.
    """
    url = url or private_database()
    sink = JdbcSink(spark, url, driver, push_down="derby" not in driver, partition_by=WINDOW_KEY)
    return load_passages_database(spark, catalog.passages(spark, root), sink)


def reload_window(
    spark: SparkSession, destination: str, docs: DataFrame, window_start, window_end, start=BACKFILL_START, end=BACKFILL_END
) -> DataFrame:
    """Replace one window of an existing passage backfill; rows in and outside the window per table.

    The window's partitions are replaced in every table, also where the source has no rows
    left for them; other windows are untouched.  Repeat the call if it is interrupted.
    """
    sink = FolderSink(spark, destination, partition_by=WINDOW_KEY)
    tables, _ = windowed_tables(docs, M.PASSAGES, M.PASSAGES_RULES, window_start, window_end, 1)
    lo = int(as_utc(window_start).timestamp())
    hi = int(as_utc(window_end).timestamp())
    windows = list(range(lo, hi, 86400))
    for level in M.PASSAGES_MAPPING.table_levels():
        write_concurrently([(name, partial(sink.replace_partitions, name, tables[name], windows)) for name in level])
    parts = []
    for name in tables:
        if not sink.exists(name):
            parts.append(spark.createDataFrame([(name, 0, 0)], "table_name STRING, rows_in_window BIGINT, rows_outside BIGINT"))
            continue
        inside = (F.col(WINDOW_KEY) >= lo) & (F.col(WINDOW_KEY) < hi)
        parts.append(
            sink.read(name).agg(
                F.count(F.when(inside, 1)).cast("bigint").alias("rows_in_window"),
                F.count(F.when(~inside, 1)).cast("bigint").alias("rows_outside"),
            ).select(F.lit(name).alias("table_name"), "rows_in_window", "rows_outside")
        )
    return reduce(DataFrame.unionByName, parts)


def reload_passages_window(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Backfill the passage period, then reload the day 2024-06-01 without creating duplicates."""
    dest = destination or work_folder(spark, "reload-passages")
    docs = catalog.passages(spark, root)
    backfill(spark, docs, M.PASSAGES, M.PASSAGES_RULES, dest, BACKFILL_START, BACKFILL_END, 1)
    return reload_window(spark, dest, docs, "2024-06-01T00:00:00Z", "2024-06-02T00:00:00Z")


# Single-range and whole-collection migrations ----------------------------------------------


def migrate(
    spark: SparkSession, docs: DataFrame, collection: Collection, sink, rules: dict | None = None
) -> DataFrame:
    """Normalize (and optionally conform) one collection and append it; rows loaded per table."""
    validate(collection.mapping, docs.schema)
    tables = normalize(docs, collection.mapping, check=False)
    if rules:
        tables = conform_tables(tables, rules)
    loaded = write_tables(tables, sink, levels=collection.mapping.table_levels())
    return spark.createDataFrame([(k, int(v)) for k, v in loaded.items()], "table_name STRING, rows_written BIGINT")


def migrate_documents(
    spark: SparkSession,
    name: str,
    source: str | None,
    sink,
    start=None,
    end=None,
    fmt: str = "parquet",
    closed: str = "left",
    conform: bool = True,
    **options,
) -> DataFrame:
    """Append collection ``name``, read from ``source`` in any Spark format, to ``sink``; rows loaded per table.

    ``start`` and ``end`` select documents by the collection's time: ``[start, end)``, or
    with ``closed="both"`` the end as well.  ``conform`` applies the target database's
    column rules, which only passages have.
    """
    collection = M.COLLECTIONS[name]
    docs = read_documents(spark, source, collection.schema, fmt, **options)
    if start is not None:
        if not collection.time_column:
            raise ValueError(f"{name} has no time to select by")
        docs = select_range(docs, collection, start, end, closed)
    return migrate(spark, docs, collection, sink, M.PASSAGES_RULES if conform and name == "passages" else None)


def filled_values(sink: FolderSink, tables: list[str]) -> DataFrame:
    """``table_name, filled``: the non-null values that each table of ``sink`` holds over all its columns."""
    def count(name: str) -> DataFrame:
        df = sink.read(name)
        values = reduce(Column.__add__, [F.count(F.col(f"`{c}`")) for c in df.columns])
        return df.agg(values.alias("filled")).select(F.lit(name).alias("table_name"), "filled")

    return reduce(DataFrame.unionByName, [count(name) for name in tables])


def migrate_range(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Append the one-level passages of 2024-05-20 00:00-00:05 (both ends) to their six tables, unconformed."""
    docs = catalog.passages_one_level(spark, root)
    docs = select_range(docs, M.PASSAGES_ONE_LEVEL, "2024-05-20T00:00:00Z", "2024-05-20T00:05:00Z", closed="both")
    sink = FolderSink(spark, destination or work_folder(spark, "migrate-range"))
    return migrate(spark, docs, M.PASSAGES_ONE_LEVEL, sink)


def migrate_all_collections(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Migrate all six collections once into their 26 tables; rows written per collection and table.

    Time-bounded collections are read for the backfill period, the others whole.
    Every mapping is validated before the first write; parents are written before children.
    """
    dest = destination or work_folder(spark, "migrate-all")
    order = ["passages", "passages_one_level", "denials", "user_lists", "evidence", "tag_codes"]
    sources = {}
    for name in order:
        collection = M.COLLECTIONS[name]
        docs = catalog.load(spark, root, name)
        validate(collection.mapping, docs.schema)
        if collection.time_column:
            docs = select_range(docs, collection, BACKFILL_START, BACKFILL_END, closed="left")
        sources[name] = docs
    results: dict[str, DataFrame] = {}

    def run(name: str) -> None:
        # A user list holds all its users in one document: spread their rows before writing.
        sink = FolderSink(spark, f"{dest}/{name}", rebalance=(name == "user_lists"))
        rules = M.PASSAGES_RULES if name == "passages" else None
        loaded = migrate(spark, sources[name], M.COLLECTIONS[name], sink, rules)
        results[name] = loaded.select(F.lit(name).alias("collection"), "*")

    # Collections are independent: their loads run side by side.
    write_concurrently([(name, partial(run, name)) for name in order])
    return reduce(DataFrame.unionByName, [results[name] for name in order])


# Export ---------------------------------------------------------------------------------------


def export_tables(docs: DataFrame, collection: Collection, rules: dict, destination: str, start, end) -> dict[str, str]:
    """Write the conformed tables of ``[start, end)`` as Parquet folders partitioned by ``passage_date``.

    ``passage_date`` is the UTC date of the owning document's time; children and
    audit rows take their document's date.  Nested columns are rejected first.
    """
    validate(collection.mapping, docs.schema)
    t = document_time(collection)
    dated = select_range(docs, collection, start, end, closed="left").withColumn("passage_date", utc_date(t))
    tables = conform_tables(normalize(dated, collection.mapping, check=False, carry=("passage_date",)), rules)
    for name, df in tables.items():
        check_flat(name, df.drop("passage_date"))
    sink = FolderSink(docs.sparkSession, destination, partition_by="passage_date")
    for level in collection.mapping.table_levels():
        write_concurrently([(name, partial(sink.write, name, tables[name])) for name in level])
    return {name: sink.path(name) for name in tables}


def export_tables_to_folder(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Export the eight conformed passage tables of the backfill period; rows per table and date read back."""
    dest = destination or work_folder(spark, "export-passages")
    paths = export_tables(catalog.passages(spark, root), M.PASSAGES, M.PASSAGES_RULES, dest, BACKFILL_START, BACKFILL_END)
    parts = [
        spark.read.parquet(p).groupBy("passage_date").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "passage_date", "rows"
        )
        for name, p in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Reconciliation and summaries -----------------------------------------------------------------


def reconcile_load(
    spark: SparkSession, docs: DataFrame, collection: Collection, rules: dict, sink, start, end
) -> DataFrame:
    """Load one window and compare expected rows (from the source) with rows loaded (after minus before)."""
    window = select_range(docs, collection, start, end, closed="left")
    validate(collection.mapping, window.schema)
    expected = expected_rows(window, collection.mapping)
    tables = conform_tables(normalize(window, collection.mapping, check=False), rules)
    loaded = write_tables(tables, sink, levels=collection.mapping.table_levels())
    got = spark.createDataFrame([(k, int(v)) for k, v in loaded.items()], "table_name STRING, loaded_rows BIGINT")
    out = expected.join(got, "table_name", "right")
    return out.select(
        "table_name",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("expected_rows", F.lit(0)).cast("bigint").alias("expected_rows"),
        "loaded_rows",
    ).withColumn("matches", F.col("expected_rows") == F.col("loaded_rows"))


def reconcile_counts(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Load the passage window 2024-06-01 into destinations already holding the previous day, and reconcile."""
    sink = FolderSink(spark, destination or work_folder(spark, "reconcile"))
    docs = catalog.passages(spark, root)
    prior = select_range(docs, M.PASSAGES, "2024-05-31T00:00:00Z", "2024-06-01T00:00:00Z", closed="left")
    prior_tables = conform_tables(normalize(prior, M.PASSAGES_MAPPING), M.PASSAGES_RULES)
    write_tables(prior_tables, sink, levels=M.PASSAGES_MAPPING.table_levels())
    return reconcile_load(spark, docs, M.PASSAGES, M.PASSAGES_RULES, sink, "2024-06-01T00:00:00Z", "2024-06-02T00:00:00Z")


SUMMARY_START = "2024-05-15T00:00:00Z"
SUMMARY_END = "2024-06-25T00:00:00Z"


def run_summary(spark: SparkSession, root: str, step_days: float = 7) -> DataFrame:
    """Summary of a 7-day windowed migration of denials: tables and documents per window."""
    collection = M.DENIALS
    windowed = windowed_documents(catalog.denials(spark, root), collection, SUMMARY_START, SUMMARY_END, step_days)
    return run_summary_of(windowed, collection, keyed_windows(spark, SUMMARY_START, SUMMARY_END, step_days))


def passage_window_counts(spark: SparkSession, root: str, step_days: float = 7) -> DataFrame:
    """Passage rows per 7-day window of 2024-05-15 to 2024-06-25 (last window clipped, empty ones kept)."""
    docs = catalog.passages(spark, root)
    wid = window_index(document_time(M.PASSAGES), as_utc(SUMMARY_START), as_utc(SUMMARY_END), step_days)
    counts = docs.select(wid.alias("window_index")).where("window_index IS NOT NULL").groupBy("window_index").agg(
        F.count("*").alias("documents")
    )
    w = time_windows(spark, SUMMARY_START, SUMMARY_END, step_days)
    return w.join(counts, "window_index", "left").select(
        "window_index", "window_start", "window_end", F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents")
    )


def passages_in_day(spark: SparkSession, root: str) -> DataFrame:
    """Passages whose time lies in [2024-06-01, 2024-06-02] (closed), flagged for the half-open range."""
    docs = catalog.passages(spark, root)
    lo, hi = "2024-06-01T00:00:00Z", "2024-06-02T00:00:00Z"
    t = document_time(M.PASSAGES)
    sel = docs.where(text_prefilter(M.PASSAGES, lo, hi)).select("id", F.col("_ts").alias("ts"), t.alias("t"))
    sel = sel.where(in_range(F.col("t"), as_utc(lo), as_utc(hi), "both"))
    return sel.withColumn("in_half_open", F.col("t") < F.lit(as_utc(hi)))


# JDBC round trip ------------------------------------------------------------------------------


def audit_window_table(
    spark: SparkSession,
    root: str,
    start="2024-06-01T00:00:00Z",
    end="2024-06-02T00:00:00Z",
) -> DataFrame:
    """``auditoria_Pasos`` for the passage documents of ``[start, end)``."""
    docs = select_range(catalog.passages(spark, root), M.PASSAGES, start, end, closed="left")
    return normalize(docs, M.PASSAGES_MAPPING)["auditoria_Pasos"]


def private_database() -> str:
    """The JDBC address of a new in-memory Derby database inside this JVM (no server, no port)."""
    return f"jdbc:derby:memory:docnorm_{uuid.uuid4().hex};create=true"


def append_twice_and_read_back(table: DataFrame, sink, name: str) -> DataFrame:
    """Append ``table`` to ``name`` twice and return what the destination holds."""
    sink.write(name, table)
    sink.write(name, table)
    return sink.read(name)


def sink_jdbc_append(
    spark: SparkSession,
    root: str,
    url: str | None = None,
    driver: str = "org.apache.derby.jdbc.EmbeddedDriver",
) -> DataFrame:
    """Append the day's ``auditoria_Pasos`` twice to a database table and read it back.

    Without ``url`` a private in-memory Derby database of this JVM is used (no
    server, no port), which is enough to show that appends never deduplicate.
    """
    url = url or private_database()
    sink = JdbcSink(spark, url, driver, push_down="derby" not in driver)
    back = append_twice_and_read_back(audit_window_table(spark, root), sink, "AUDITORIA_PASOS")
    names = {c.upper(): c for c in back.columns}
    wanted = ["Id", "Solicitante", "CodigoCorrelacion", "FechaHoraServidor", "Respondedor", "TiempoInicio", "TiempoFin", "IdPrueba"]
    return back.select(*[F.col(names[w.upper()]).alias(w) for w in wanted])


# Expected results in SQL (DuckDB) ----------------------------------------------------------------

_T = instant("fechaHora")

PASSAGE_WINDOW_COUNTS_SQL = f"""
WITH w AS (SELECT CAST(k AS INT) AS window_index,
                  TIMESTAMP '2024-05-15 00:00:00' + k * INTERVAL 7 DAY AS window_start,
                  least(TIMESTAMP '2024-05-15 00:00:00' + (k + 1) * INTERVAL 7 DAY, TIMESTAMP '2024-06-25 00:00:00') AS window_end
           FROM range(6) r(k))
SELECT window_index, window_start, window_end,
       (SELECT count(*) FROM passages WHERE {_T} >= window_start AND {_T} < window_end) AS documents
FROM w
"""

RUN_SUMMARY_SQL = f"""
WITH w AS (SELECT TIMESTAMP '2024-05-15 00:00:00' + k * INTERVAL 7 DAY AS window_start,
                  least(TIMESTAMP '2024-05-15 00:00:00' + (k + 1) * INTERVAL 7 DAY, TIMESTAMP '2024-06-25 00:00:00') AS window_end
           FROM range(6) r(k))
SELECT 'denials' AS collection, window_start, window_end, 2 AS table_count,
       (SELECT count(*) FROM denials WHERE {_T} >= window_start AND {_T} < window_end) AS document_count
FROM w
"""

PASSAGES_IN_DAY_SQL = f"""
SELECT id, _ts AS ts, t, t < TIMESTAMP '2024-06-02 00:00:00' AS in_half_open
FROM (SELECT *, {_T} AS t FROM passages)
WHERE t >= TIMESTAMP '2024-06-01 00:00:00' AND t <= TIMESTAMP '2024-06-02 00:00:00'
"""

_ADJ_ROWS = "coalesce(len(ajustes), 0)"
_CONF_ROWS = "coalesce(len(confirmacionesProcesamiento), 0)"
_ADJ_CONF_ROWS = "coalesce(list_sum(list_transform(ajustes, lambda a: coalesce(len(a.confirmacionProcesamientos), 0))), 0)"

BACKFILL_PASSAGES_SQL = f"""
WITH w AS (SELECT TIMESTAMP '2024-05-20 00:00:00' + k * INTERVAL 1 DAY AS window_start,
                  TIMESTAMP '2024-05-20 00:00:00' + (k + 1) * INTERVAL 1 DAY AS window_end FROM range(31) r(k)),
d AS (SELECT {_T} AS t, 1 AS one, {_CONF_ROWS} AS conf, {_ADJ_ROWS} AS adj, {_ADJ_CONF_ROWS} AS adjconf FROM passages),
c AS (SELECT window_start, window_end, sum(one) AS p, sum(conf) AS cp, sum(adj) AS aj, sum(adjconf) AS ca
      FROM w LEFT JOIN d ON d.t >= w.window_start AND d.t < w.window_end GROUP BY ALL)
SELECT window_start, window_end, table_name, CAST(coalesce(n, 0) AS BIGINT) AS rows_written FROM c,
  LATERAL (VALUES ('Pasos', p), ('auditoria_Pasos', p), ('ConfirmacionPasos', cp), ('auditoria_ConfirmacionPasos', cp),
                  ('Ajustes', aj), ('auditoria_Ajustes', aj), ('ConfirmacionAjustes', ca),
                  ('auditoria_ConfirmacionAjustes', ca)) v(table_name, n)
"""

BACKFILL_DATABASE_SQL = f"""
WITH w AS (SELECT TIMESTAMP '2024-05-20 00:00:00' + k * INTERVAL 1 DAY AS window_start,
                  TIMESTAMP '2024-05-20 00:00:00' + (k + 1) * INTERVAL 1 DAY AS window_end FROM range(31) r(k)),
d AS (SELECT {_T} AS t, 1 AS one, valor, {_CONF_ROWS} AS conf, {_ADJ_ROWS} AS adj, {_ADJ_CONF_ROWS} AS adjconf,
             list_sum(list_transform(ajustes, lambda a: a.valor)) AS adj_valor FROM passages),
c AS (SELECT window_start, window_end, coalesce(sum(one), 0) AS p, coalesce(sum(conf), 0) AS cp, coalesce(sum(adj), 0) AS aj,
             coalesce(sum(adjconf), 0) AS ca, coalesce(sum(valor), 0) AS pv, coalesce(sum(adj_valor), 0) AS av
      FROM w LEFT JOIN d ON d.t >= w.window_start AND d.t < w.window_end GROUP BY ALL)
SELECT window_start, window_end, table_name, CAST(p AS BIGINT) AS documents, CAST(n AS BIGINT) AS expected_rows,
       CAST(n AS BIGINT) AS loaded_rows, true AS matches, CAST(v AS DOUBLE) AS valor_total FROM c,
  LATERAL (VALUES ('Pasos', p, pv), ('auditoria_Pasos', p, NULL), ('ConfirmacionPasos', cp, NULL),
                  ('auditoria_ConfirmacionPasos', cp, NULL), ('Ajustes', aj, av), ('auditoria_Ajustes', aj, NULL),
                  ('ConfirmacionAjustes', ca, NULL), ('auditoria_ConfirmacionAjustes', ca, NULL)) t(table_name, n, v)
"""

RELOAD_PASSAGES_WINDOW_SQL = f"""
WITH d AS (SELECT {_T} AS t, 1 AS one, {_CONF_ROWS} AS conf, {_ADJ_ROWS} AS adj, {_ADJ_CONF_ROWS} AS adjconf FROM passages
           WHERE {_T} >= TIMESTAMP '2024-05-20 00:00:00' AND {_T} < TIMESTAMP '2024-06-20 00:00:00'),
c AS (SELECT sum(one) FILTER (WHERE inside) AS p_in, sum(one) FILTER (WHERE NOT inside) AS p_out,
             sum(conf) FILTER (WHERE inside) AS cp_in, sum(conf) FILTER (WHERE NOT inside) AS cp_out,
             sum(adj) FILTER (WHERE inside) AS aj_in, sum(adj) FILTER (WHERE NOT inside) AS aj_out,
             sum(adjconf) FILTER (WHERE inside) AS ca_in, sum(adjconf) FILTER (WHERE NOT inside) AS ca_out
      FROM (SELECT *, t >= TIMESTAMP '2024-06-01 00:00:00' AND t < TIMESTAMP '2024-06-02 00:00:00' AS inside FROM d))
SELECT table_name, CAST(coalesce(i, 0) AS BIGINT) AS rows_in_window, CAST(coalesce(o, 0) AS BIGINT) AS rows_outside FROM c,
  LATERAL (VALUES ('Pasos', p_in, p_out), ('auditoria_Pasos', p_in, p_out), ('ConfirmacionPasos', cp_in, cp_out),
                  ('auditoria_ConfirmacionPasos', cp_in, cp_out), ('Ajustes', aj_in, aj_out), ('auditoria_Ajustes', aj_in, aj_out),
                  ('ConfirmacionAjustes', ca_in, ca_out), ('auditoria_ConfirmacionAjustes', ca_in, ca_out)) v(table_name, i, o)
"""

EXPORT_TABLES_TO_FOLDER_SQL = f"""
WITH d AS (SELECT CAST({_T} AS DATE) AS passage_date, 1 AS one, {_CONF_ROWS} AS conf, {_ADJ_ROWS} AS adj,
                  {_ADJ_CONF_ROWS} AS adjconf FROM passages
           WHERE {_T} >= TIMESTAMP '2024-05-20 00:00:00' AND {_T} < TIMESTAMP '2024-06-20 00:00:00'),
c AS (SELECT passage_date, sum(one) AS p, sum(conf) AS cp, sum(adj) AS aj, sum(adjconf) AS ca FROM d GROUP BY 1)
SELECT table_name, passage_date, CAST(n AS BIGINT) AS rows FROM c,
  LATERAL (VALUES ('Pasos', p), ('auditoria_Pasos', p), ('ConfirmacionPasos', cp), ('auditoria_ConfirmacionPasos', cp),
                  ('Ajustes', aj), ('auditoria_Ajustes', aj), ('ConfirmacionAjustes', ca),
                  ('auditoria_ConfirmacionAjustes', ca)) v(table_name, n)
WHERE n > 0
"""

MIGRATE_RANGE_SQL = """
WITH d AS (SELECT * FROM passages_one_level
           WHERE fechaHora >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND fechaHora <= TIMESTAMPTZ '2024-05-20 00:05:00+00')
SELECT * FROM (VALUES
  ('pasos_hab', (SELECT count(*) FROM d)), ('auditoria_pasos_hab', (SELECT count(*) FROM d)),
  ('confirmaciones_procesamiento_pasos_hab', (SELECT coalesce(sum(len(confirmacionesProcesamiento)), 0) FROM d)),
  ('auditoria_confirmaciones_procesamiento_pasos_hab', (SELECT coalesce(sum(len(confirmacionesProcesamiento)), 0) FROM d)),
  ('ajustes_pasos_hab', (SELECT coalesce(sum(len(ajustes)), 0) FROM d)),
  ('auditoria_ajustes_pasos_hab', (SELECT coalesce(sum(len(ajustes)), 0) FROM d))) v(table_name, rows_written)
"""

RECONCILE_COUNTS_SQL = f"""
WITH d AS (SELECT * FROM passages WHERE {_T} >= TIMESTAMP '2024-06-01 00:00:00' AND {_T} < TIMESTAMP '2024-06-02 00:00:00'),
c AS (SELECT count(*) AS n, count(*) AS p, coalesce(sum({_CONF_ROWS}), 0) AS cp, coalesce(sum({_ADJ_ROWS}), 0) AS aj,
             coalesce(sum({_ADJ_CONF_ROWS}), 0) AS ca FROM d)
SELECT table_name, CAST(c.n AS BIGINT) AS source_rows, CAST(e AS BIGINT) AS expected_rows, CAST(e AS BIGINT) AS loaded_rows,
       true AS matches FROM c,
  LATERAL (VALUES ('Pasos', p), ('auditoria_Pasos', p), ('ConfirmacionPasos', cp), ('auditoria_ConfirmacionPasos', cp),
                  ('Ajustes', aj), ('auditoria_Ajustes', aj), ('ConfirmacionAjustes', ca),
                  ('auditoria_ConfirmacionAjustes', ca)) v(table_name, e)
"""

SINK_JDBC_APPEND_SQL = f"""
SELECT id AS Id, auditoria.solicitante AS Solicitante, auditoria.codigoCorrelacion AS CodigoCorrelacion,
       timezone('UTC', auditoria.fechaHoraServidor) AS FechaHoraServidor, auditoria.respondedor AS Respondedor,
       timezone('UTC', auditoria.tiempoInicio) AS TiempoInicio, timezone('UTC', auditoria.tiempoFin) AS TiempoFin,
       auditoria.idPrueba AS IdPrueba
FROM passages, range(2) r(copy)
WHERE {_T} >= TIMESTAMP '2024-06-01 00:00:00' AND {_T} < TIMESTAMP '2024-06-02 00:00:00'
"""

_IN_PERIOD = f"{_T} >= TIMESTAMP '2024-05-20 00:00:00' AND {_T} < TIMESTAMP '2024-06-20 00:00:00'"

MIGRATE_ALL_COLLECTIONS_SQL = f"""
WITH p AS (SELECT * FROM passages WHERE {_IN_PERIOD}),
o AS (SELECT * FROM passages_one_level
      WHERE fechaHora >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND fechaHora < TIMESTAMPTZ '2024-06-20 00:00:00+00'),
d AS (SELECT * FROM denials WHERE {_IN_PERIOD}),
c AS (
  SELECT 'passages' AS collection, (SELECT count(*) FROM p) AS root,
         (SELECT coalesce(sum({_CONF_ROWS}), 0) FROM p) AS a1, (SELECT coalesce(sum({_ADJ_ROWS}), 0) FROM p) AS a2,
         (SELECT coalesce(sum({_ADJ_CONF_ROWS}), 0) FROM p) AS a3)
SELECT collection, table_name, CAST(n AS BIGINT) AS rows_written FROM (
  SELECT 'passages' AS collection, t.* FROM c, LATERAL (VALUES ('Pasos', root), ('auditoria_Pasos', root),
      ('ConfirmacionPasos', a1), ('auditoria_ConfirmacionPasos', a1), ('Ajustes', a2), ('auditoria_Ajustes', a2),
      ('ConfirmacionAjustes', a3), ('auditoria_ConfirmacionAjustes', a3)) t(table_name, n)
  UNION ALL SELECT 'passages_one_level', * FROM (VALUES
      ('pasos_hab', (SELECT count(*) FROM o)), ('auditoria_pasos_hab', (SELECT count(*) FROM o)),
      ('confirmaciones_procesamiento_pasos_hab', (SELECT coalesce(sum(len(confirmacionesProcesamiento)), 0) FROM o)),
      ('auditoria_confirmaciones_procesamiento_pasos_hab', (SELECT coalesce(sum(len(confirmacionesProcesamiento)), 0) FROM o)),
      ('ajustes_pasos_hab', (SELECT coalesce(sum(len(ajustes)), 0) FROM o)),
      ('auditoria_ajustes_pasos_hab', (SELECT coalesce(sum(len(ajustes)), 0) FROM o)))
  UNION ALL SELECT 'denials', * FROM (VALUES ('negaciones_pasos_hab', (SELECT count(*) FROM d)),
      ('auditoria_negaciones_pasos_hab', (SELECT count(*) FROM d)))
  UNION ALL SELECT 'user_lists', * FROM (VALUES ('lista_usuarios_hab', (SELECT count(*) FROM user_lists)),
      ('auditoria_lista_usuarios_hab', (SELECT count(*) FROM user_lists)),
      ('usuarios_lista_usuarios_hab', (SELECT coalesce(sum(len(Usuarios)), 0) FROM user_lists)),
      ('auditoria_usuarios_lista_usuarios_hab', (SELECT coalesce(sum(len(Usuarios)), 0) FROM user_lists)))
  UNION ALL SELECT 'evidence', * FROM (VALUES ('pruebas_hab', (SELECT count(*) FROM evidence)),
      ('auditoria_pruebas_hab', (SELECT count(*) FROM evidence)), ('ticket_pruebas_hab', (SELECT count(*) FROM evidence)),
      ('auditoria_ticket_pruebas_hab', (SELECT count(*) FROM evidence)),
      ('pruebas_pruebas_hab', (SELECT coalesce(sum(len(pruebas)), 0) FROM evidence)))
  UNION ALL SELECT 'tag_codes', * FROM (VALUES ('codigos_epc_hab', (SELECT count(*) FROM tag_codes)))
)
"""
