"""Backfills of any collections from the command line, and what a window group reads."""

from __future__ import annotations

import pytest

from docnorm import __main__ as command
from docnorm import mappings as M
from docnorm.plans import catalog, migration
from docnorm.plans.collection_backfill import BACKFILL_LISTED_COLLECTIONS_SQL, backfill_collections, backfill_listed_collections
from docnorm.sinks.sinks import FolderSink, JdbcSink, SinkError
from tests.conftest import data_dir
from tests.oracle_support import compare, duck

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_all_collections_match_their_expected_rows(spark):
    f = data_dir("odd")
    compare(backfill_listed_collections(spark, f), duck(f), BACKFILL_LISTED_COLLECTIONS_SQL)


def test_command_loads_a_database_and_resumes(spark, capsys):
    url = migration.private_database()
    arguments = ["backfill", "denials", "tag_codes", "--root", data_dir("odd"), "--start", "2024-06-01", "--end", "2024-06-04", "--days", "2"]
    for _ in range(2):
        command.main([*arguments, "--database", url, "--driver", DERBY])
    shown = [line.split("|")[1:-1] for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    rows = [[c.strip() for c in line] for line in shown if line[0].strip() != "collection"]
    assert len(rows) == 2 * 5 and all(r[-1] == "true" for r in rows)
    sink = JdbcSink(spark, url, DERBY, push_down=False)
    assert sink.count("codigos_epc_hab") == catalog.tag_codes(spark, data_dir("odd")).count()
    assert sink.count("negaciones_pasos_hab") == sum(int(r[6]) for r in rows[:4] if r[3] == "negaciones_pasos_hab")
    assert sink.count("load_check") == 5 and sink.count("load_summary") == 3


@pytest.mark.parametrize("wrong", [["unknown"], ["passages", "--days", "0"]])
def test_command_refuses_before_writing(tmp_path, wrong):
    with pytest.raises(SystemExit):
        command.main(["backfill", *wrong, "--root", "nowhere", "--destination", str(tmp_path / "out")])
    assert not (tmp_path / "out").exists()


def test_a_wrong_mapping_stops_all_loads(spark, tmp_path):
    sink = FolderSink(spark, str(tmp_path / "out"), partition_by=migration.WINDOW_KEY)
    folder = data_dir("odd")
    with pytest.raises(ValueError):
        backfill_collections({"tag_codes": catalog.tag_codes(spark, folder), "evidence": catalog.evidence(spark, folder).drop("ticket")}, sink)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("collection", [M.PASSAGES, M.PASSAGES_ONE_LEVEL])
def test_each_group_of_windows_reads_its_own_range(spark, scratch, monkeypatch, collection):
    plans = []

    class Watching(FolderSink):
        def replace_partitions(self, table, df, keys):
            # Tables are written from several threads, which share standard output.
            plans.append(spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted"))

        def log(self, line):
            pass

    monkeypatch.setattr(migration, "_loaded_per_window", lambda spark, *_: spark.createDataFrame([], "window_start_epoch BIGINT, rows BIGINT, total DOUBLE, table_name STRING"))
    docs = catalog.load(spark, data_dir("sf0.001"), collection.name)
    sink = Watching(spark, scratch, partition_by=migration.WINDOW_KEY)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        migration.backfill(spark, docs, collection, {}, sink, "2024-06-09", "2024-06-12", 1, windows_per_job=1)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [next(line for line in p.splitlines() if "PushedFilters" in line) for p in plans]
    tables = len(collection.mapping.table_names())
    assert len(pushed) == 3 * tables
    first, last = ("2024-06-08", "2024-06-13") if collection.time_is_text else ("2024-06-10", "2024-06-11")  # of the window June 10
    assert sum(f"{first}" in p and f"{last}" in p for p in pushed) == tables


def test_a_database_that_keeps_an_extra_row_fails_the_load(spark):
    class Stubborn(JdbcSink):
        """Keeps a row of its own in one table whatever is deleted."""

        def delete(self, table, condition):
            super().delete(table, condition)
            if table == "Ajustes" and self.exists(table):
                row = self.read(table).limit(0)
                key = 1717200000  # June 1
                self.write(table, spark.createDataFrame([tuple({"Id": "extra", migration.WINDOW_KEY: key}.get(c) for c in row.columns)], row.schema))

    docs, period = catalog.passages(spark, data_dir("odd")), ("2024-06-01T00:00:00Z", "2024-06-02T00:00:00Z")
    sink = Stubborn(spark, migration.private_database(), DERBY, push_down=False, partition_by=migration.WINDOW_KEY)
    sink.write("Ajustes", migration.windowed_tables(docs, M.PASSAGES, M.PASSAGES_RULES, *period, 1)[0]["Ajustes"].limit(1))
    with pytest.raises(SinkError, match="Ajustes"):
        migration.load_passages_database(spark, docs, sink, *period)
    assert not any(table == "Ajustes" for table, _ in migration.ProgressLog(sink).done())
