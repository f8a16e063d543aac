"""Streams with state for each key: corrections and retries, across batches and restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from cargopulse import streaming
from cargopulse.operators import quality, reports
from cargopulse.sources.tables import SCHEMAS
from cargopulse.streaming import current_kpis, fetch_retries
from tests.compare import rows_of_spark

NOON = dt.datetime(2025, 3, 1, 12)


def _land(spark, table, rows, folder):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(str(folder))


def _shipment(shipment_id, carrier, status, delay, cost, hour, line=1):
    # Made-up lines of landed files.
    return (shipment_id, carrier, status, "a@b.cd", "X", "Y", "2025-01-01", delay, cost, "ship_1.csv", line, NOON + dt.timedelta(hours=hour))


LANDINGS = [
    [_shipment("s1", "DHL", "in_transit", "9", "10.1", 0), _shipment("s2", "DHL", "delivered", "0", None, 0), _shipment("s3", None, "delivered", "1", "5", 0)],
    [_shipment("s1", "FEDEX", "delivered", "0", "12", 2), _shipment("s1", "FEDEX", "delivered", "0", "12", 2), _shipment("s3", "DHL", "late", "3", "5", 1)],
    [_shipment("s1", "DHL", "in_transit", "50", "1", 1), _shipment("s2", "DHL", "delivered", "late", "1", 9), _shipment("s3", "BLUEDART", "late", "3", "0.2", 2)],
    [_shipment("s2", "FEDEX", "delivered", "4", "0.7", 3, 2), _shipment("s2", "DHL", "delivered", "7", "3", 3, 1)],
]


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0]])
def test_corrected_shipments_leave_their_old_figures(spark, tmp_path, order):
    landed = []
    for i in order:
        _land(spark, "raw_shipments", LANDINGS[i], tmp_path / "landing")
        landed += LANDINGS[i]
        for _ in range(2):  # the second start finds nothing new
            paths = [str(tmp_path / name) for name in ("landing", "kpis", "ledger", "checkpoint")]
            streaming.run_available(streaming.stream_current_carrier_kpis(spark, *paths, as_of="2026-01-01"))
        clean = quality.clean_shipments(spark.createDataFrame(landed, SCHEMAS["raw_shipments"]), "2026-01-01")
        want = reports.carrier_kpis(quality.latest_clean_by_id(clean))
        assert rows_of_spark(spark.read.parquet(str(tmp_path / "kpis")), want.columns) == rows_of_spark(want, want.columns)


def test_a_new_checkpoint_counts_no_shipment_twice(spark, tmp_path):
    _land(spark, "raw_shipments", LANDINGS[0] + LANDINGS[1], tmp_path / "landing")
    for checkpoint in ("first", "second"):
        paths = [str(tmp_path / name) for name in ("landing", "kpis", "ledger", checkpoint)]
        streaming.run_available(streaming.stream_current_carrier_kpis(spark, *paths, as_of="2026-01-01"))
    kpis = spark.read.parquet(str(tmp_path / "kpis")).select("carrier", "total_shipments").collect()
    assert sorted(map(tuple, kpis)) == [("DHL", 2), ("FEDEX", 1)]


def test_replaced_versions_are_found_without_a_call_for_each_shipment(spark):
    clean = quality.clean_shipments(spark.createDataFrame(LANDINGS[0], SCHEMAS["raw_shipments"]), "2026-01-01")
    none_yet = spark.createDataFrame([], current_kpis._LEDGER)
    changes = current_kpis.changed_versions(clean, none_yet)
    assert "Pandas" not in changes._jdf.queryExecution().toString()
    assert sorted((r["shipment_id"], r["sign"]) for r in changes.collect()) == [("s1", 1), ("s2", 1), ("s3", 1)]


def test_retries_wait_for_their_time_and_outlive_restarts(spark, tmp_path):
    def reply(number, key, attempt, status, body, seconds):
        return (number, key, attempt, status, body, NOON + dt.timedelta(seconds=seconds))

    def queue_after(*rows):
        _land(spark, "api_responses", rows, tmp_path / "landing")
        paths = [str(tmp_path / name) for name in ("landing", "changes", "checkpoint")]
        streaming.run_available(streaming.stream_fetch_retries(spark, *paths, late_by="10 seconds"))
        queue = streaming.retry_queue(spark.read.parquet(paths[1])).collect()
        return {(r["shipment_id"], r["attempt"]): ((r["due_at"] - NOON).total_seconds(), r["retried"], r["released"]) for r in queue}

    first = queue_after(
        reply(1, "a", 1, 500, "{}", 0), reply(2, "b", 1, 429, '{"retry_after": 100}', 1), reply(3, "c", 1, 200, "{}", 1), reply(4, "d", 2, 500, "{}", 1)
    )
    assert first == {("a", 2): (2, False, False), ("b", 2): (101, False, False)}
    # The log goes on: a's wait is over, b's is not; a finished key stays finished.
    later = queue_after(reply(5, "c", 2, 500, "{}", 40))
    assert later == {("a", 2): (2, False, True), ("b", 2): (101, False, False)}
    last = queue_after(reply(6, "a", 2, 500, "{}", 50), reply(7, "b", 2, 401, "{}", 105))
    assert last == {("a", 2): (2, True, True), ("a", 3): (54, False, True), ("b", 2): (101, True, False)}


def test_the_queue_changes_without_a_call_for_each_key(spark):
    # Made-up replies: a's first attempt lands twice, b's retry lands without its first attempt.
    rows = [(2, "a", 1, 200, "{}", NOON), (1, "a", 1, 500, "{}", NOON), (3, "b", 2, 500, "{}", NOON)]
    attempts = fetch_retries.logged_attempts(spark.createDataFrame(rows, SCHEMAS["api_responses"]))
    noon_us = int(NOON.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    queue = spark.createDataFrame([("b", 3, noon_us, False, False, False), ("c", 2, noon_us, False, False, False)], "shipment_id string, attempt int, due_us long, retried boolean, released boolean, dropped boolean")
    changes = fetch_retries.queue_changes(fetch_retries.retries_called_for(attempts), queue, noon_us + 1)
    assert "Pandas" not in changes._jdf.queryExecution().toString()
    found = sorted(map(tuple, changes.select("shipment_id", "attempt", "due_us", "released", "dropped").collect()))
    assert found == [("a", 2, noon_us + 2_000_000, False, False), ("b", 3, noon_us, False, True), ("c", 2, noon_us, True, False)]
