"""Passage reports against their DuckDB expected-result queries."""

from __future__ import annotations

import pytest

from docnorm.plans import passage_reports as R
from docnorm.plans import source_checks as S
from tests.oracle_support import compare, duck

CASES = [
    (R.daily_station_revenue, R.DAILY_STATION_REVENUE_SQL),
    (R.hourly_station_traffic, R.HOURLY_STATION_TRAFFIC_SQL),
    (R.top_stations_by_revenue, R.TOP_STATIONS_BY_REVENUE_SQL),
    (R.top_clients_by_passages, R.TOP_CLIENTS_BY_PASSAGES_SQL),
    (R.client_monthly_statement, R.CLIENT_MONTHLY_STATEMENT_SQL),
    (R.net_passage_value, R.NET_PASSAGE_VALUE_SQL),
    (R.adjustment_totals_by_reason, R.ADJUSTMENT_TOTALS_BY_REASON_SQL),
    (R.adjustment_reference_mismatch, R.ADJUSTMENT_REFERENCE_MISMATCH_SQL),
    (R.category_mismatch_rate, R.CATEGORY_MISMATCH_RATE_SQL),
    (R.plate_discrepancy_by_lane, R.PLATE_DISCREPANCY_BY_LANE_SQL),
    (R.unconfirmed_passages, R.UNCONFIRMED_PASSAGES_SQL),
    (R.confirmation_error_rates, R.CONFIRMATION_ERROR_RATES_SQL),
    (R.late_arrival_lag, R.LATE_ARRIVAL_LAG_SQL),
    (R.operator_settlement, R.OPERATOR_SETTLEMENT_SQL),
    (R.duplicate_passage_reads, R.DUPLICATE_PASSAGE_READS_SQL),
    (R.cloned_tag_suspects, R.CLONED_TAG_SUSPECTS_SQL),
    (R.vehicle_trips, R.VEHICLE_TRIPS_SQL),
    (R.confirmation_latency, R.CONFIRMATION_LATENCY_SQL),
    (R.unaccepted_adjustments, R.UNACCEPTED_ADJUSTMENTS_SQL),
    (R.station_lane_balance, R.STATION_LANE_BALANCE_SQL),
    (R.station_travel_times, R.STATION_TRAVEL_TIMES_SQL),
    (S.check_references, S.CHECK_REFERENCES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    compare(job(spark, folder), duck(folder), sql, job.__name__)


def test_reports_from_a_written_snapshot_equal_derived_ones(spark, scratch):
    from tests.conftest import data_dir

    folder = data_dir("sf0.01")
    current = R.write_current_snapshot(spark, folder, f"{scratch}/current")
    for name, job in R.REPORTS_ON_CURRENT.items():
        a, b = job(spark, folder), job(spark, folder, current=current)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    paths = R.run_passage_reports(spark, folder, f"{scratch}/reports", ["daily_station_revenue", "vehicle_trips"])
    assert spark.read.parquet(paths["vehicle_trips"]).count() == R.vehicle_trips(spark, folder).count()
