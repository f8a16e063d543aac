"""Bringing feeds together by shipment, on a few made-up rows."""

from __future__ import annotations
from cargopulse.operators.reconciliation import reconcile_statuses


def test_statuses_side_by_side(spark):
    def feed(*rows):
        return spark.createDataFrame(list(rows), "shipment_id string, status string")

    feeds = {"a": feed(("1", "Delivered"), ("2", "pending"), (None, "pending")), "b": feed(("1", "delivered"), ("2", "DELAYED"), ("3", None)), "c": feed(("1", "unknown"))}
    found = reconcile_statuses(feeds)
    assert found.columns == ["shipment_id", "a", "b", "c", "conflict"]
    assert sorted(map(tuple, found.collect())) == [
        ("1", "delivered", "delivered", "unknown", False),
        ("2", "pending", "delayed", None, True),
        ("3", None, None, None, False),
    ]
