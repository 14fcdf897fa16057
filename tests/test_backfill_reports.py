"""The reconciliation and summary a backfill returns beside its written counts."""

from __future__ import annotations

from docnorm import mappings as M
from docnorm.plans import catalog
from docnorm.plans.migration import BACKFILL_END, BACKFILL_START, backfill
from docnorm.plans.sql_text import instant
from tests.conftest import data_dir
from tests.oracle_support import duck


def test_backfill_reconciles_and_summarizes(spark, scratch):
    f = data_dir("sf0.01")
    result = backfill(spark, catalog.passages(spark, f), M.PASSAGES, M.PASSAGES_RULES, scratch, BACKFILL_START, BACKFILL_END, 1)
    rec = result.reconciliation.collect()
    assert len(rec) == 31 * 8 and all(r.matches for r in rec)
    summary = {r.window_start.date(): (r.table_count, r.document_count) for r in result.summary.collect()}
    t = instant("fechaHora")
    rows = duck(f).execute(
        f"""SELECT CAST({t} AS DATE), count(*) FROM passages
            WHERE {t} >= TIMESTAMP '2024-05-20' AND {t} < TIMESTAMP '2024-06-20' GROUP BY 1"""
    ).fetchall()
    want = {d: n for d, n in rows}
    assert len(summary) == 31
    assert all(tc == 8 for tc, _ in summary.values())
    assert {d: n for d, (_, n) in summary.items() if n} == want
