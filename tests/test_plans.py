"""Physical plans: no shuffle or Python in normalization and conformance, filters reach the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from docnorm.plans import denial_reports, evidence_reports, migration, normalization, passage_quality, passage_reports, tag_reports
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        normalization.conformed_passages,
        normalization.conformed_passage_confirmations,
        normalization.conformed_adjustments,
        normalization.conformed_adjustment_confirmations,
        normalization.adjustment_confirmations_table,
        normalization.user_list_users_table,
        normalization.ticket_table,
    ],
)
def test_normalize_and_conform_stay_narrow(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.01")))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_time_range_reaches_the_scan(spark):
    plan = plan_text(migration.passages_in_day(spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert scan and "fechaHora" in scan[0] and "GreaterThanOrEqual" in scan[0]


def test_reports_read_only_their_columns(spark):
    plan = plan_text(passage_reports.daily_station_revenue(spark, data_dir("sf0.01")))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "ajustes" not in schema and "confirmacionesProcesamiento" not in schema and "estacion" in schema


@pytest.mark.parametrize(
    "job",
    [
        passage_reports.daily_station_revenue,
        passage_reports.duplicate_passage_reads,
        passage_reports.vehicle_trips,
        passage_reports.confirmation_latency,
        tag_reports.passages_against_user_list,
        denial_reports.denial_reason_texts,
        evidence_reports.evidence_completeness,
    ],
)
def test_reports_run_without_python(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_amounts_are_grouped_without_copying_passages(spark):
    plan = plan_text(passage_quality.toll_amount_anomalies(spark, data_dir("sf0.01")))
    copied = re.findall(r"\) Generate\nInput \[\d+\]: (.*)", plan)
    assert copied and not any(re.search(r"\bid#", columns) for columns in copied)
