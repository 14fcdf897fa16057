"""Command line: run a migration job or a report over a data folder.

    python -m docnorm backfill --root /data/exports --destination /data/warehouse/passages
    python -m docnorm backfill passages denials evidence --root /data/exports --start 2024-05-20 --end 2024-06-20 --days 1 \\
        --database jdbc:postgresql://host/tolls --driver org.postgresql.Driver --schema etl --property user=loader
    python -m docnorm migrate denials --source /data/denials.json --format json \\
        --start 2024-06-01T00:00:00Z --end 2024-06-02T00:00:00Z --destination /data/warehouse/denials
    python -m docnorm migrate-all --root /data/exports --destination /data/warehouse/all
    python -m docnorm report daily_station_revenue --root /data/exports --output /data/reports/revenue
    python -m docnorm passage-reports --root /data/exports --destination /data/reports

Spark settings (master, memory, ``spark.checkpoint.dir``) come from ``spark-submit``
or the environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from docnorm.mappings import COLLECTIONS
from docnorm.plans import (
    collection_backfill,
    denial_reports,
    evidence_reports,
    feed_reports,
    migration,
    passage_quality,
    passage_reports,
    source_checks,
    tag_reports,
    user_list_reports,
)
from docnorm.sinks.sinks import FolderSink, JdbcSink

REPORT_MODULES = [passage_reports, passage_quality, denial_reports, evidence_reports, tag_reports, user_list_reports, feed_reports, source_checks]


def _reports() -> dict:
    out = {}
    for module in REPORT_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                required = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
                if required == ["spark", "root"]:
                    out[name] = fn
    return out


def _sink(spark: SparkSession, args: argparse.Namespace) -> FolderSink | JdbcSink:
    if args.destination:
        return FolderSink(spark, args.destination, partition_by=migration.WINDOW_KEY)
    properties = dict(p.split("=", 1) for p in args.property)
    return JdbcSink(
        spark, args.database, args.driver, args.schema, push_down="derby" not in args.driver, partition_by=migration.WINDOW_KEY, **properties
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="docnorm", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("backfill", help="backfill collections window by window into Parquet folders or a database; run it again to resume")
    b.add_argument("collections", nargs="*", default=["passages"], metavar="collection", help=f"any of {', '.join(COLLECTIONS)}; passages by default")
    b.add_argument("--root", required=True)
    b.add_argument("--start", default=migration.BACKFILL_START, help="first instant, included")
    b.add_argument("--end", default=migration.BACKFILL_END, help="last instant, excluded")
    b.add_argument("--days", type=float, default=1, help="length of a window")
    to = b.add_mutually_exclusive_group(required=True)
    to.add_argument("--destination", help="folder for Parquet tables")
    to.add_argument("--database", help="JDBC address")
    b.add_argument("--driver", help="JDBC driver class")
    b.add_argument("--schema", help="database schema of the tables")
    b.add_argument("--property", action="append", default=[], metavar="NAME=VALUE", help="connection property; may be repeated")
    c = sub.add_parser("migrate", help="migrate one collection, or a time range of it, from any Spark source")
    c.add_argument("collection", choices=sorted(COLLECTIONS))
    c.add_argument("--source", help="path of the documents; leave out for connectors that need none")
    c.add_argument("--format", default="parquet")
    c.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="reader option; may be repeated")
    c.add_argument("--start", help="first instant, included")
    c.add_argument("--end", help="last instant, excluded")
    c.add_argument("--destination", required=True)
    m = sub.add_parser("migrate-all", help="migrate all six collections once")
    m.add_argument("--root", required=True)
    m.add_argument("--destination", required=True)
    a = sub.add_parser("passage-reports", help="run all passage reports from one current snapshot")
    a.add_argument("--root", required=True)
    a.add_argument("--destination", required=True)
    r = sub.add_parser("report", help="run a report and write it as Parquet")
    r.add_argument("name", choices=sorted(_reports()))
    r.add_argument("--root", required=True)
    r.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    if args.command == "backfill":
        if unknown := sorted(set(args.collections) - set(COLLECTIONS)):
            parser.error(f"unknown collections {unknown}")
        if args.days <= 0:
            parser.error("--days must be positive")
        if args.database and not args.driver:
            parser.error("--database needs --driver")
    if args.command == "migrate" and (args.start is None) != (args.end is None):
        parser.error("--start and --end go together")

    spark = SparkSession.builder.appName(f"docnorm-{args.command}").getOrCreate()
    if args.command == "backfill":
        check = collection_backfill.backfill_listed_collections(spark, args.root, args.collections, _sink(spark, args), args.start, args.end, args.days)
        check.orderBy("collection", "window_start", "table_name").show(10_000, truncate=False)
    elif args.command == "migrate":
        options = dict(o.split("=", 1) for o in args.option)
        sink = FolderSink(spark, args.destination)
        migration.migrate_documents(spark, args.collection, args.source, sink, args.start, args.end, args.format, **options).show(truncate=False)
    elif args.command == "migrate-all":
        migration.migrate_all_collections(spark, args.root, args.destination).show(100, truncate=False)
    elif args.command == "passage-reports":
        for name, path in passage_reports.run_passage_reports(spark, args.root, args.destination).items():
            print(name, path)
    else:
        _reports()[args.name](spark, args.root).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
