"""Normalized tables and migration jobs against their DuckDB expected-result queries."""

from __future__ import annotations

import pytest

from docnorm.plans import migration as G
from docnorm.plans import normalization as N
from tests.conftest import data_dir
from tests.oracle_support import compare, duck

TABLE_CASES = [
    (N.adjustments_table, N.ADJUSTMENTS_TABLE_SQL),
    (N.adjustment_confirmations_table, N.ADJUSTMENT_CONFIRMATIONS_TABLE_SQL),
    (N.ticket_table, N.TICKET_TABLE_SQL),
    (N.adjustment_audit_detail_table, N.ADJUSTMENT_AUDIT_DETAIL_TABLE_SQL),
    (N.passage_audit_table, N.PASSAGE_AUDIT_TABLE_SQL),
    (N.adjustment_audit_table, N.ADJUSTMENT_AUDIT_TABLE_SQL),
    (N.passages_root_table, N.PASSAGES_ROOT_TABLE_SQL),
    (N.one_level_confirmations_table, N.ONE_LEVEL_CONFIRMATIONS_TABLE_SQL),
    (N.user_list_users_table, N.USER_LIST_USERS_TABLE_SQL),
    (N.denials_table, N.DENIALS_TABLE_SQL),
    (N.evidence_links_table, N.EVIDENCE_LINKS_TABLE_SQL),
    (N.tag_codes_table, N.TAG_CODES_TABLE_SQL),
    (N.passage_time_parsing, N.PASSAGE_TIME_PARSING_SQL),
    (G.passage_window_counts, G.PASSAGE_WINDOW_COUNTS_SQL),
    (G.run_summary, G.RUN_SUMMARY_SQL),
    (G.passages_in_day, G.PASSAGES_IN_DAY_SQL),
]

JOB_CASES = [
    (G.backfill_passages, G.BACKFILL_PASSAGES_SQL),
    (G.reload_passages_window, G.RELOAD_PASSAGES_WINDOW_SQL),
    (G.export_tables_to_folder, G.EXPORT_TABLES_TO_FOLDER_SQL),
    (G.migrate_range, G.MIGRATE_RANGE_SQL),
    (G.reconcile_counts, G.RECONCILE_COUNTS_SQL),
    (G.sink_jdbc_append, G.SINK_JDBC_APPEND_SQL),
    (G.backfill_database, G.BACKFILL_DATABASE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", TABLE_CASES, ids=[c[0].__name__ for c in TABLE_CASES])
def test_tables_match_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    compare(job(spark, folder), duck(folder), sql, job.__name__)


@pytest.mark.parametrize("job,sql", JOB_CASES, ids=[c[0].__name__ for c in JOB_CASES])
def test_jobs_match_reference_sql(spark, job, sql):
    folder = data_dir("odd")
    compare(job(spark, folder), duck(folder), sql, job.__name__)


EXTRA_CASES = [
    (N.passage_keys, N.SURROGATE_KEYS_SQL),
    (G.migrate_all_collections, G.MIGRATE_ALL_COLLECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", EXTRA_CASES, ids=[c[0].__name__ for c in EXTRA_CASES])
def test_keys_and_all_collections_match_reference_sql(spark, job, sql):
    folder = data_dir("sf0.01")
    compare(job(spark, folder), duck(folder), sql, job.__name__)
