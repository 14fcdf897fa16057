"""Write normalized tables and read them back.

Both sinks refuse a table that still holds nested columns before anything is
written (a relational target cannot store them), and both can read back and
count what they hold, which is how loads are reconciled.

* :class:`FolderSink` keeps one Parquet folder per table, optionally partitioned
  by a column.  ``replace=True`` overwrites only the partitions present in the
  written data (dynamic partition overwrite).  The commit deletes and then renames
  one partition after the other, so a write that was interrupted has to be run again.
* :class:`JdbcSink` appends to ``<schema>.<table>`` (or ``<table>``) of any JDBC
  database, with the write parallelism and batch size as parameters.  Appends
  are never deduplicated.

Both replace the rows of chosen partitions with ``replace_partitions`` and keep a log of
text lines beside the tables, which is how a windowed load resumes after an interruption.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from docnorm.session import checkpoint_root
from docnorm.sources.documents import read_existing


class SinkError(ValueError):
    """A table cannot be written to a relational destination, or didn't arrive as written."""


def check_flat(name: str, df: DataFrame) -> None:
    """Raise :class:`SinkError` if ``df`` has a struct, array or map column."""
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (StructType, ArrayType, MapType))]
    if nested:
        raise SinkError(f"table {name} still has nested columns {nested}; map them as details first")


class FolderSink:
    """One Parquet folder per table under ``root``, optionally partitioned by ``partition_by``.

    ``rebalance`` adds Spark's ``REBALANCE`` hint before each write: rows exploded
    from one very large array (a user list of millions of users) leave the task
    that read their document and are spread evenly over the write tasks, at the
    cost of a shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: str | None = None, rebalance: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by
        self.rebalance = rebalance

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, df: DataFrame, replace: bool = False) -> None:
        """Append ``df``; with ``replace`` overwrite exactly the partitions it holds."""
        check_flat(table, df.drop(self.partition_by) if self.partition_by else df)
        if self.rebalance:
            df = df.hint("rebalance", self.partition_by) if self.partition_by else df.hint("rebalance")
        writer = df.write.format("parquet")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        if replace:
            if not self.partition_by:
                raise SinkError("replace needs a partitioned folder")
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("append")
        writer.save(self.path(table))

    def replace_partitions(self, table: str, df: DataFrame, keys: list) -> None:
        """Make the partitions ``keys`` hold exactly the rows of ``df``, also where it has none.

        Spark only swaps partitions that get rows, so the others that hold some are
        overwritten by an empty file.  Running it again after a crash completes it.
        """
        held = self._try_read(table)
        if held is not None:
            among = lambda x: {r[0] for r in x.where(F.col(self.partition_by).isin(keys)).select(self.partition_by).distinct().collect()}
            old = among(held)
            for key in old - (among(df) if old else set()):
                df.limit(0).drop(self.partition_by).write.mode("overwrite").parquet(f"{self.path(table)}/{self.partition_by}={key}")
        self.write(table, df, replace=True)

    def _try_read(self, table: str) -> DataFrame | None:
        return read_existing(lambda: self.spark.read.parquet(self.path(table)))

    def exists(self, table: str) -> bool:
        """Whether the table's folder holds data."""
        return self._try_read(table) is not None

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def count(self, table: str) -> int:
        df = self._try_read(table)
        return df.count() if df is not None else 0

    def counts(self, tables: list[str]) -> dict[str, int]:
        """Rows held per table, counted in one job over all existing folders."""
        frames = {t: self._try_read(t) for t in tables}
        present = [t for t, df in frames.items() if df is not None]
        out = {t: 0 for t in tables}
        if present:
            parts = [frames[t].select(F.lit(t).alias("table_name")) for t in present]
            union = reduce(DataFrame.unionAll, parts)
            out.update({r.table_name: r["count"] for r in union.groupBy("table_name").count().collect()})
        return out


    def per_partition(self, table: str, total: str | None = None) -> DataFrame:
        """The partition column, ``rows`` and the sum ``total`` of column ``total`` (null without one)."""
        summed = F.sum(total) if total else F.lit(None).cast("double")
        return self.read(table).groupBy(self.partition_by).agg(F.count("*").alias("rows"), summed.alias("total"))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Keep a run's report ``name`` beside the tables and return it as stored; earlier ones stay."""
        path = f"{self.root}/_runs/{uuid.uuid4().hex}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def log(self, line: str) -> None:
        self.spark.createDataFrame([(line,)], "value STRING").coalesce(1).write.mode("append").text(f"{self.root}/_progress")

    def logged(self) -> list[str]:
        lines = read_existing(lambda: self.spark.read.text(f"{self.root}/_progress"))
        return [r.value for r in lines.collect()] if lines is not None else []


class JdbcSink:
    """Append tables to a JDBC database and read them back.

    ``url`` and ``driver`` select the database (for example PostgreSQL, or an
    in-memory Derby database for tests); ``schema`` prefixes table names.  ``push_down``
    lets the database apply filters; turn it off for one that cannot, such as Derby.
    ``partition_by`` names the column whose values ``replace_partitions`` replaces.
    ``column_types`` gives the database type of some columns (``{"doc_id": "VARCHAR(255)"}``)
    for tables that a write creates; text otherwise gets the database's type for long text,
    which many cannot compare.
    """

    LOG = "load_progress"

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        driver: str,
        schema: str | None = None,
        num_partitions: int | None = None,
        batch_size: int = 1000,
        push_down: bool = True,
        partition_by: str | None = None,
        column_types: dict[str, str] | None = None,
        **properties: str,
    ):
        self.spark = spark
        self.url = url
        self.driver = driver
        self.schema = schema
        self.num_partitions = num_partitions
        self.batch_size = batch_size
        self.push_down = push_down
        self.partition_by = partition_by
        self.column_types = column_types or {}
        self.properties = properties

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def _options(self, table: str) -> dict[str, str]:
        return {"url": self.url, "driver": self.driver, "dbtable": self.qualified(table), **self.properties}

    def write(self, table: str, df: DataFrame, replace: bool = False) -> None:
        if replace:
            raise SinkError("a JDBC sink only appends")
        self._save(table, df, "append")

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Make ``table`` hold exactly ``df``."""
        self._save(table, df, "overwrite")

    def _save(self, table: str, df: DataFrame, mode: str) -> None:
        check_flat(table, df)
        writer = df.write.format("jdbc").options(**self._options(table)).option("batchsize", str(self.batch_size))
        types = ", ".join(f"{c} {self.column_types[c]}" for c in df.columns if c in self.column_types)
        if types:
            writer = writer.option("createTableColumnTypes", types)
        if self.num_partitions:
            writer = writer.option("numPartitions", str(self.num_partitions))
        writer.mode(mode).save()

    def read(self, table: str, **split: str) -> DataFrame:
        """The table's rows; ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` split the read."""
        options = self._options(table) | {"pushDownPredicate": str(self.push_down).lower()} | split
        return self.spark.read.format("jdbc").options(**options).load()

    def _query(self, select: str) -> DataFrame:
        """The result of a SELECT that the database evaluates."""
        return self.spark.read.format("jdbc").options(**self._options("") | {"dbtable": f"({select}) q"}).load()

    def quoted(self, column: str) -> str:
        """``column`` as the database's SQL writes the exact name."""
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).quoteIdentifier(column)

    def _execute(self, statement: str) -> None:
        """Run a statement that returns no rows, over a connection of the driver process."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        connection = loader.loadClass(self.driver).newInstance().connect(self.url, properties)
        try:
            connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()

    def exists(self, table: str) -> bool:
        """Whether the database has the table."""
        try:
            self._query(f"SELECT 1 AS N FROM {self.qualified(table)} WHERE 1 = 0")
            return True
        except Exception as exc:
            if "does not exist" in str(exc).lower() or "not found" in str(exc).lower():
                return False
            raise

    def count(self, table: str) -> int:
        return int(self._query(f"SELECT COUNT(*) AS N FROM {self.qualified(table)}").first()[0]) if self.exists(table) else 0

    def delete(self, table: str, condition: str) -> None:
        """Delete the table's rows that meet an SQL condition; a table that does not exist has none."""
        if self.exists(table):
            self._execute(f"DELETE FROM {self.qualified(table)} WHERE {condition}")

    def replace_partitions(self, table: str, df: DataFrame, keys: list[int]) -> None:
        """Make the rows whose partition column is one of ``keys`` exactly those of ``df``."""
        self.replace_where(table, df, f"{self.quoted(self.partition_by)} IN ({', '.join(str(int(k)) for k in keys)})")

    def replace_where(self, table: str, df: DataFrame, condition: str, attempts: int = 3) -> None:
        """Delete the rows that meet an SQL condition and append ``df``, whose rows all meet it.

        A load that was interrupted is simply run again.  A task repeated after its executor
        was lost may have appended its rows twice: the database then holds more rows than
        were written, and they are loaded again, up to ``attempts`` times in all.  If it still
        holds another number of rows, for example because a trigger drops some, the load
        fails with :class:`SinkError`.
        """
        for _ in range(attempts):
            self.delete(table, condition)
            written = Observation()
            self.write(table, df.observe(written, F.count(F.lit(1)).alias("rows")))
            held = self._query(f"SELECT COUNT(*) AS N FROM {self.qualified(table)} WHERE {condition}").first()[0]
            if held == (rows := written.get.get("rows", 0)):
                return
        raise SinkError(f"table {table} holds {held} rows where {rows} were written, after {attempts} attempts ({condition})")

    def per_partition(self, table: str, total: str | None = None) -> DataFrame:
        """The partition column, ``rows`` and the sum ``total`` of column ``total`` (null without one), added up by the database."""
        key = self.quoted(self.partition_by)
        summed = f", SUM({self.quoted(total)}) AS S" if total else ""
        found = self._query(f"SELECT {key} AS K, COUNT(*) AS N{summed} FROM {self.qualified(table)} GROUP BY {key}")
        # Databases differ in the case of unquoted names, so columns are taken by position.
        return found.toDF(*["K", "N", "S"][: len(found.columns)]).select(
            F.col("K").alias(self.partition_by), F.col("N").cast("bigint").alias("rows"),
            (F.col("S") if total else F.lit(None).cast("double")).alias("total"),
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Keep a run's report as table ``name``, in place of an earlier one, and return it."""
        checkpoint_root(self.spark)
        df = df.checkpoint()  # the source and the database are read once
        self.overwrite(name, df)
        return df

    def log(self, line: str) -> None:
        self.write(self.LOG, self.spark.createDataFrame([(line,)], "value STRING").coalesce(1))

    def logged(self) -> list[str]:
        return [r[0] for r in self.read(self.LOG).collect()] if self.exists(self.LOG) else []

    def counts(self, tables: list[str]) -> dict[str, int]:
        return {t: self.count(t) for t in tables}


def write_concurrently(jobs: list[tuple[str, Callable[[], None]]], parallel: int = 8) -> None:
    """Run independent write jobs from driver threads so Spark schedules them side by side."""
    if len(jobs) <= 1 or parallel <= 1:
        for _, job in jobs:
            job()
        return
    with ThreadPoolExecutor(max_workers=min(parallel, len(jobs))) as pool:
        for future in [pool.submit(job) for _, job in jobs]:
            future.result()


def write_tables(
    tables: dict[str, DataFrame],
    sink,
    replace: bool = False,
    levels: list[list[str]] | None = None,
    parallel: int = 8,
) -> dict[str, int]:
    """Write every table and return rows loaded per table.

    With ``levels`` (see :meth:`docnorm.spec.Mapping.table_levels`) the tables of
    one level are written concurrently and levels in order, so parents land before
    children; without, tables are written one by one in their order.  All tables
    are checked for nested columns before the first write.  Rows loaded are the
    destination's count after the writes minus before.
    """
    for name, df in tables.items():
        check_flat(name, df.drop(sink.partition_by) if getattr(sink, "partition_by", None) else df)
    names = list(tables)
    groups = [[n for n in level if n in tables] for level in levels] if levels else [[n] for n in names]
    missing = [n for n in names if not any(n in g for g in groups)]
    groups.append(missing)
    before = sink.counts(names)
    for group in groups:
        write_concurrently([(n, partial(sink.write, n, tables[n], replace)) for n in group], parallel)
    after = sink.counts(names)
    return {name: after[name] - before[name] for name in names}
