"""Jobs over the shipment registry and batches of create requests."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargopulse.operators import registry as R
from cargopulse.session import new_work_dir
from cargopulse.sources.registry import append_to_registry, read_registry
from cargopulse.sources.tables import read_table


def carrier_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier dimension: code, name and SLA days."""
    return read_table(spark, data_dir, "carriers").select("code", "name", "sla_days")


def filter_shipments(
    spark: SparkSession, data_dir: str, status: str | None = None, carrier: str | None = None
) -> DataFrame:
    """Registry rows matching an optional status (lower-cased) and carrier (upper-cased)."""
    return R.filter_registry(read_table(spark, data_dir, "registry"), status, carrier)


def lookup_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the distinct ids named in the create requests."""
    ids = (
        read_table(spark, data_dir, "create_requests")
        .select("shipment_id")
        .where(F.col("shipment_id").isNotNull())
        .distinct()
    )
    return R.lookup(ids, read_table(spark, data_dir, "registry"))


def registry_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry shipments and total cost per carrier and status."""
    return R.status_counts(read_table(spark, data_dir, "registry"))


def validate_create_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each create request with its folded carrier, validity and failed checks."""
    checked = R.validate_create_requests(read_table(spark, data_dir, "create_requests"))
    return checked.select(
        "request_seq", "shipment_id", F.col("carrier_folded").alias("carrier"), "valid", "reasons"
    )


def _decided(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.decide_batch(read_table(spark, data_dir, "create_requests"), read_table(spark, data_dir, "registry"))


def create_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create requests per outcome, all three outcomes listed."""
    return R.outcome_summary(_decided(spark, data_dir))


def apply_create_batch(
    spark: SparkSession,
    requests: DataFrame,
    registry_path: str,
    outcomes_path: str,
    created_at: str | None = None,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Decide a batch against the registry and append the created rows.

    ``registry_path`` is a registry table as ``sources.registry`` lays it
    out, the same one that the create-request stream appends to; ``landed``
    are further registry rows, read where they are and never copied. The
    batch gets a partition of its own and no existing file is touched.
    Outcomes are written first, so the append never feeds back into the
    decision it came from. ``created_at`` is ISO text, by default the time now
    in UTC. Rerunning the same batch creates nothing, because
    its ids are then in the registry. Returns the outcomes.
    """
    registry = read_registry(spark, registry_path).select(*R.REGISTRY_COLUMNS)
    if landed is not None:
        registry = registry.unionByName(landed.select(*R.REGISTRY_COLUMNS))
    decided = R.decide_batch(requests, registry)
    decided.write.mode("overwrite").parquet(outcomes_path)
    written = spark.read.schema(decided.schema).parquet(outcomes_path)
    created_at = created_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat()
    append_to_registry(R.created_rows(written, created_at), registry_path, f"batch-{uuid.uuid4().hex}")
    return R.batch_outcomes(written)


def _applied(spark: SparkSession, data_dir: str, created_at: str | None, registry_path: str | None) -> tuple[str, DataFrame]:
    work_dir = new_work_dir(spark, "registry")
    path = registry_path or f"{work_dir}/created"
    requests, landed = read_table(spark, data_dir, "create_requests"), read_table(spark, data_dir, "registry")
    return path, apply_create_batch(spark, requests, path, f"{work_dir}/outcomes", created_at, landed)


def registry_create_batch(
    spark: SparkSession, data_dir: str, created_at: str | None = None, registry_path: str | None = None
) -> DataFrame:
    """Run one create batch: append created rows, return every request's outcome.

    The registry is the landed table together with the rows created so far
    at ``registry_path``, where the new ones are appended.
    """
    return _applied(spark, data_dir, created_at, registry_path)[1]


def append_created_shipments(
    spark: SparkSession, data_dir: str, created_at: str | None = None, registry_path: str | None = None
) -> DataFrame:
    """Run one create batch and return the whole registry after it."""
    path, _ = _applied(spark, data_dir, created_at, registry_path)
    landed = read_table(spark, data_dir, "registry").select(*R.REGISTRY_COLUMNS)
    return landed.unionByName(read_registry(spark, path).select(*R.REGISTRY_COLUMNS))
