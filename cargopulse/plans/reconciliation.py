"""Jobs that bring the feeds about a shipment together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargopulse.operators.reconciliation import reconcile_statuses
from cargopulse.plans import enrichment, envelopes, shipments, vendors
from cargopulse.sources.tables import read_table


def reconcile_shipment_status(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Every shipment's current status in all feeds side by side, and whether they disagree."""
    # Written once: three columns come from it.
    by_vendor = vendors.latest_vendor_status(spark, data_dir)
    by_vendor = by_vendor.select(F.col("request_id").alias("shipment_id"), "source_vendor", F.col("normalised_status").alias("status"))
    feeds = {
        "registry_status": read_table(spark, data_dir, "registry"),
        "file_status": shipments.upsert_clean_shipments(spark, data_dir, as_of),
        "envelope_status": envelopes.dedupe_envelope_shipments(spark, data_dir).withColumnRenamed("status_code", "status"),
        **{f"{name}_status": by_vendor.where(F.col("source_vendor") == name) for name in ("vendor_a", "vendor_b", "vendor_c")},
        "fetched_status": enrichment.validate_fetched_records(spark, data_dir).where("valid"),
    }
    return reconcile_statuses(feeds)
