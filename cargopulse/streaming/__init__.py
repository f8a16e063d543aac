"""Structured Streaming jobs: the batch operators applied as data lands.

Every job reads a landing folder with a declared schema, keeps its progress
in a checkpoint folder, and writes with exactly-once effect: sinks are
either Spark's file sink (a commit log of written files) or a
``foreachBatch`` that overwrites the partition of its own batch id, so a
batch replayed after a failure replaces, never duplicates, its output.
"""

from cargopulse.streaming.current_kpis import stream_current_carrier_kpis
from cargopulse.streaming.fetch_retries import retry_queue, stream_fetch_retries
from cargopulse.streaming.jobs import (
    run_available,
    stream_carrier_kpis,
    stream_clean_shipments,
    stream_create_requests,
    stream_flatten_envelopes,
    stream_vendor_failures_hourly,
    stream_vendor_status,
    stream_weather_latest,
)

__all__ = [
    "retry_queue",
    "stream_current_carrier_kpis",
    "stream_fetch_retries",
    "run_available",
    "stream_carrier_kpis",
    "stream_clean_shipments",
    "stream_create_requests",
    "stream_flatten_envelopes",
    "stream_vendor_failures_hourly",
    "stream_vendor_status",
    "stream_weather_latest",
]
