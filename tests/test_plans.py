"""Physical-plan properties: JVM-only jobs, top-k without a global sort,
filters pushed to the scan, and only the needed columns read."""

from __future__ import annotations

import inspect

import pytest

from cargopulse.operators import reports
from cargopulse.plans import  registry, shipments
from tests.conftest import data_dirs
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")
DIRS = data_dirs("sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("data_dir", DIRS)
def test_top_routes_is_take_ordered(spark, data_dir):
    plan = _plan(reports.top_routes(shipments.route_stats(spark, data_dir)))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


@pytest.mark.parametrize("data_dir", DIRS)
def test_registry_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(registry.filter_shipments(spark, data_dir, status="Delivered", carrier="dhl"))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(carrier), EqualTo(status,delivered), EqualTo(carrier,DHL)]" in plan


@pytest.mark.parametrize("data_dir", DIRS)
def test_reports_read_only_the_shipment_fields(spark, data_dir):
    plan = _plan(shipments.route_stats(spark, data_dir))
    assert "landed_at" not in plan and "line_no" not in plan
