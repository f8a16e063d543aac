"""Approximate queries stay within their stated error bounds of the exact answer."""

from __future__ import annotations

import pytest

from cargopulse.plans import shipments, shipments_sql, vendors, vendors_sql
from tests.compare import duck
from tests.conftest import data_dirs

DIRS = data_dirs("sf0.001", "sf0.01", "odd")


def _close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("data_dir", DIRS)
def test_distinct_shipments_by_route(spark, data_dir):
    got = {(r[0], r[1]): r[2] for r in shipments.approx_distinct_shipments_by_route(spark, data_dir, "2026-01-01").collect()}
    exact_sql = shipments_sql._with(
        "SELECT origin, destination, count(DISTINCT shipment_id) FROM clean "
        "WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY origin, destination"
    )
    exact = {(r[0], r[1]): r[2] for r in duck(data_dir).sql(exact_sql).fetchall()}
    assert set(got) == set(exact)
    assert all(_close(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("data_dir", DIRS)
def test_distinct_queried_shipments_by_day(spark, data_dir):
    got = {r[0]: (r[1], r[2]) for r in vendors.approx_distinct_queried_shipments_by_day(spark, data_dir).collect()}
    exact_sql = vendors_sql._with(
        "SELECT CAST(timezone('UTC', received_at) AS DATE), count(DISTINCT request_id), count(DISTINCT query_id) "
        "FROM r GROUP BY 1"
    )
    exact = {r[0]: (r[1], r[2]) for r in duck(data_dir).sql(exact_sql).fetchall()}
    assert set(got) == set(exact)
    for day, (shipments_n, queries_n) in exact.items():
        assert _close(got[day][0], shipments_n) and got[day][1] == queries_n


@pytest.mark.parametrize("data_dir", DIRS)
def test_delay_quantiles_by_carrier(spark, data_dir):
    rows = shipments.approx_delay_quantiles_by_carrier(spark, data_dir, "2026-01-01").collect()
    clean = shipments.carrier_kpis(spark, data_dir, "2026-01-01")  # same input rows, exact counts
    totals = {r["carrier"]: r["total_shipments"] for r in clean.collect()}
    delays_sql = shipments_sql._with("SELECT carrier, delay_days FROM clean WHERE carrier IS NOT NULL")
    by_carrier: dict[str, list[int]] = {}
    for carrier, delay in duck(data_dir).sql(delays_sql).fetchall():
        by_carrier.setdefault(carrier, []).append(delay)
    assert {r["carrier"] for r in rows} == set(by_carrier)
    for r in rows:
        values = sorted(by_carrier[r["carrier"]])
        n = len(values)
        assert r["n"] == n == totals[r["carrier"]]
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            # Some rank held by the value lies within 1% of n of q * n.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
