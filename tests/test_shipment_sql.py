"""Shipment jobs against their reference SQL on every test-data folder."""

from __future__ import annotations

import inspect

import pytest

from cargopulse.plans import shipments
from cargopulse.plans import shipments_sql as Q
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dirs

CASES = [
    ("clean_shipment_files", Q.CLEAN_SHIPMENT_FILES_SQL),
    ("clean_rows", Q.CLEAN_ROWS_SQL),
    ("rejected_rows", Q.REJECTED_ROWS_SQL),
    ("quality_summary", Q.QUALITY_SUMMARY_SQL),
    ("rejection_code_counts", Q.REJECTION_CODE_COUNTS_SQL),
    ("rejection_rate_by_file", Q.REJECTION_RATE_BY_FILE_SQL),
    ("rejection_codes_by_carrier", Q.REJECTION_CODES_BY_CARRIER_SQL),
    ("duplicate_raw_rows", Q.DUPLICATE_RAW_ROWS_SQL),
    ("late_landed_files", Q.LATE_LANDED_FILES_SQL),
    ("carrier_kpis", Q.CARRIER_KPIS_SQL),
    ("shipment_kpi_report", Q.SHIPMENT_KPI_REPORT_SQL),
    ("carrier_kpis_from_orders", Q.CARRIER_KPIS_FROM_ORDERS_SQL),
    ("carrier_kpis_by_month", Q.CARRIER_KPIS_BY_MONTH_SQL),
    ("carrier_kpis_with_sla", Q.CARRIER_KPIS_WITH_SLA_SQL),
    ("carrier_sla_breaches", Q.CARRIER_SLA_BREACHES_SQL),
    ("route_stats", Q.ROUTE_STATS_SQL),
    ("top_routes", Q.TOP_ROUTES_SQL),
    ("overall_kpis", Q.OVERALL_KPIS_SQL),
    ("flagged_shipments", Q.FLAGGED_SHIPMENTS_SQL),
    ("route_kpis_by_carrier", Q.ROUTE_KPIS_BY_CARRIER_SQL),
    ("delay_histogram_by_carrier", Q.DELAY_HISTOGRAM_BY_CARRIER_SQL),
    ("city_throughput", Q.CITY_THROUGHPUT_SQL),
    ("daily_status_counts", Q.DAILY_STATUS_COUNTS_SQL),
    ("upsert_clean_shipments", Q.UPSERT_CLEAN_SHIPMENTS_SQL),
    ("status_regressions", Q.STATUS_REGRESSIONS_SQL),
    ("outstanding_rejections", Q.OUTSTANDING_REJECTIONS_SQL),
    ("shipment_status_history", Q.SHIPMENT_STATUS_HISTORY_SQL),
    ("report_input_gate", Q.REPORT_INPUT_GATE_SQL),
]

# The day that the reference SQL takes as today.
AS_OF = "2026-01-01"
DIRS = data_dirs("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("data_dir", DIRS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, sql):
    job = getattr(shipments, name)
    dated = {"as_of": AS_OF} if "as_of" in inspect.signature(job).parameters else {}
    df = job(spark, data_dir, **dated)
    assert_same_rows(df, duck(data_dir), sql)
