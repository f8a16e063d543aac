"""Shipment analytics on Spark.

Clean landed shipment CSV rows, flatten nested carrier and weather payloads,
unify vendor tracking replies, validate and append registry inserts, replay
the tracking-service client's retry policy, and report carrier, route and
on-time KPIs. Every operator is a function from DataFrames to DataFrames
built on Spark's own expressions; the ``plans`` package wires them into jobs
that read tables from a folder and write their outputs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
