"""Weather jobs against their reference SQL on every test-data folder."""

from __future__ import annotations

import inspect

import pytest

from cargopulse.plans import weather
from cargopulse.plans import weather_sql as Q
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dirs

CASES = [
    ("validate_weather_payloads", Q.VALIDATE_WEATHER_PAYLOADS_SQL),
    ("weather_rejection_counts", Q.WEATHER_REJECTION_COUNTS_SQL),
    ("weather_latest_by_city", Q.WEATHER_LATEST_BY_CITY_SQL),
    ("weather_dashboard_panel", Q.WEATHER_DASHBOARD_PANEL_SQL),
    ("panel_coverage", Q.PANEL_COVERAGE_SQL),
    ("hub_weather_watch", Q.HUB_WEATHER_WATCH_SQL),
    ("delay_by_weather", Q.DELAY_BY_WEATHER_SQL),
]


@pytest.mark.parametrize("data_dir", data_dirs("sf0.001", "sf0.01", "odd"))
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, sql):
    job = getattr(weather, name)
    # The reference SQL takes the first day of 2026 as today.
    dated = {"as_of": "2026-01-01"} if "as_of" in inspect.signature(job).parameters else {}
    assert_same_rows(job(spark, data_dir, **dated), duck(data_dir), sql)
