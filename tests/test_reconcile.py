"""Reconciliation reports lost rows instead of failing, and audit rows can carry their owner's key."""

from __future__ import annotations

from docnorm import mappings as M
from docnorm.operators.conform import conform_tables
from docnorm.operators.normalize import normalize
from docnorm.plans import catalog
from docnorm.plans.migration import reconcile_load
from docnorm.sinks.sinks import FolderSink
from tests.conftest import data_dir


class LossySink(FolderSink):
    """A destination that silently drops one row of one table (a lossy load, made up for the test)."""

    def write(self, table, df, replace=False):
        if table == "Ajustes":
            df = df.exceptAll(df.limit(1))
        super().write(table, df, replace)


def test_lost_row_is_reported_not_raised(spark, scratch):
    f = data_dir("sf0.01")
    docs = catalog.passages(spark, f)
    out = reconcile_load(
        spark, docs, M.PASSAGES, M.PASSAGES_RULES, LossySink(spark, scratch), "2024-05-20T00:00:00Z", "2024-06-20T00:00:00Z"
    )
    rows = {r.table_name: r for r in out.collect()}
    assert len(rows) == 8
    assert not rows["Ajustes"].matches and rows["Ajustes"].expected_rows - rows["Ajustes"].loaded_rows == 1
    assert all(r.matches for name, r in rows.items() if name != "Ajustes")


def test_linked_audit_rows_join_their_owner(spark):
    f = data_dir("sf0.01")
    tables = conform_tables(normalize(catalog.passages(spark, f), M.PASSAGES_MAPPING), M.PASSAGES_RULES, link_audit=True)
    owners, audits = tables["Pasos"], tables["auditoria_Pasos"]
    assert audits.join(owners.select("Id"), "Id", "left_anti").count() == 0
    unlinked = conform_tables(normalize(catalog.passages(spark, f), M.PASSAGES_MAPPING), M.PASSAGES_RULES)
    assert unlinked["auditoria_Pasos"].join(owners.select("Id"), "Id", "left_semi").count() == 0
