"""Rare values and restarts that must not lose rows, fail a job or pass as numbers."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from cargopulse.functions import json as J
from cargopulse.functions.dates import utc_hour
from cargopulse.operators import reports, vendors
from cargopulse.operators import registry as registry_ops
from cargopulse.plans import registry, shipments
from cargopulse.sources.csv import read_text_csv
from cargopulse.sources.registry import append_to_registry, read_registry
from cargopulse.sources.tables import SCHEMAS


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_extreme_delays_and_costs_do_not_stop_a_report(spark):
    rows = [("DHL", "delivered", "A", "B", 2**63 - 1, 5.0), ("DHL", "delivered", "A", "B", 5, 1.0)]
    clean = spark.createDataFrame(rows, "carrier string, status string, origin string, destination string, delay_days long, cost_usd double")
    for report in (reports.carrier_kpis(clean), reports.route_stats(clean), reports.overall_kpis(clean), reports.route_kpis_by_carrier(clean)):
        assert report.first()["avg_delay_days"] == pytest.approx(2**62)


def test_registry_costs_of_any_size_show_in_the_total(spark):
    rows = [(str(i), "DHL", s, c) for i, (s, c) in enumerate([("a", 1e30), ("a", 1.5), ("b", float("inf")), ("b", 2.0), ("c", 0.1), ("c", 0.2)])]
    costs = spark.createDataFrame(rows, "shipment_id string, carrier string, status string, cost_usd double")
    assert {r["status"]: r["total_cost"] for r in registry_ops.status_counts(costs).collect() if r["status"] != "b"} == {"a": 1e30, "c": 0.3}


def test_only_finite_numbers_count_as_json_numbers(spark):
    values = {'"70"': 70.0, '" 7.5 "': 7.5, "3": 3.0, '"70d"': None, '"12f"': None, '"nan"': None, '"Infinity"': None, "true": None, '"1e999"': None}
    bodies = spark.createDataFrame([(k,) for k in values], "raw string")
    parsed = F.try_parse_json(F.concat(F.lit('{"x":'), "raw", F.lit("}")))
    found = bodies.select("raw", J.as_double(J.field(parsed, "$.x")).alias("x")).collect()
    assert {r["raw"]: r["x"] for r in found} == values


def test_created_at_is_utc_by_default(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        request = spark.createDataFrame([(1, "SH1", "DHL", "Rome", "Oslo", 5.0, None)], SCHEMAS["create_requests"])
        registry.apply_create_batch(spark, request, f"{tmp_path}/registry", f"{tmp_path}/outcomes")
        created_at = dt.datetime.fromisoformat(spark.read.parquet(f"{tmp_path}/registry").first()["created_at"])
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - created_at) < dt.timedelta(minutes=5)


def test_batches_append_to_the_registry_and_reruns_create_nothing(spark):
    path = f"{_folder()}/registry"
    row = ("SH0000000001", "DHL", "pending", "Aa", "Bb", 1.0, "2026-01-01T00:00:00")
    names = SCHEMAS["registry"].names
    append_to_registry(spark.createDataFrame([row], SCHEMAS["registry"]), path, "start")
    request = [(1, "SH0000000002", "DHL", "Aa", "Bb", 5.0, dt.datetime(2025, 1, 1)), (2, "SH0000000001", "DHL", "Aa", "Bb", 5.0, dt.datetime(2025, 1, 1))]
    requests = spark.createDataFrame(request, SCHEMAS["create_requests"])
    for expected in (["created", "conflict"], ["conflict", "conflict"]):
        outcomes = registry.apply_create_batch(spark, requests, path, f"{_folder()}/outcomes").orderBy("request_seq").collect()
        assert [r["outcome"] for r in outcomes] == expected
        assert sorted(r["shipment_id"] for r in read_registry(spark, path).select(names).collect()) == ["SH0000000001", "SH0000000002"]


def test_csv_columns_are_matched_by_name(spark):
    folder = _folder()
    with open(f"{folder}/a.csv", "w") as file:
        file.write('carrier,note,shipment_id\nDHL,"two\nlines",007\n')
    rows = read_text_csv(spark, folder, ["shipment_id", "carrier", "status"], multi_line=True)
    assert [tuple(r) for r in rows.collect()] == [("007", "DHL", None, "two\nlines")]
    assert rows.columns == ["shipment_id", "carrier", "status", "note"]
    assert "note" in shipments.read_landed_csv(spark, folder).columns


def test_vendor_agreement(spark):
    at = dt.datetime(2025, 3, 1, 23, 0)
    rows = [(1, "delivered", True, 0), (1, "delivered", True, 2), (2, "delivered", True, 0), (2, "delayed", True, 0), (3, None, False, 0), (4, "unknown", True, 2)]
    replies = spark.createDataFrame(
        [(q, s, u, at + dt.timedelta(hours=h)) for q, s, u, h in rows], "query_id long, normalised_status string, usable boolean, received_at timestamp"
    )
    found = sorted(map(tuple, vendors.agreement_by_day(replies, "UTC").collect()))
    assert found == [(dt.date(2025, 3, 1), 2, 1, 50.0), (dt.date(2025, 3, 2), 1, 1, 100.0)]


def test_utc_hours_when_clocks_change(spark):
    seconds = [1710037800 + 900 * i for i in range(12)]  # around the change of 10 March 2024 in New York
    times = spark.createDataFrame([(s,) for s in seconds], "s long").select("s", F.timestamp_seconds("s").alias("at"))
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            hours = times.select("s", F.unix_seconds(utc_hour(F.col("at"), zone)).alias("hour")).collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert {r["s"]: r["hour"] for r in hours} == {s: s - s % 3600 for s in seconds}
