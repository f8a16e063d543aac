"""Shipment registry: validated batch inserts, filters and lookups.

A create request carries ``shipment_id, carrier, origin, destination,
cost_usd`` and its submission order ``request_seq``. The registry is an
append-only table keyed by ``shipment_id``; a batch is decided against the
registry as it was before the batch, and within the batch the first valid
request for an id wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargopulse.functions.numbers import amount_sum, round_half_even
from cargopulse.functions.text import strip_text

# Carrier codes a create request may name, after upper-casing and stripping.
KNOWN_CARRIERS = ("DHL", "FEDEX", "BLUEDART")

REGISTRY_COLUMNS = (
    "shipment_id", "carrier", "status", "origin", "destination", "cost_usd", "created_at",
)

ID_MIN, ID_MAX, CITY_MIN = 3, 20, 2


def folded_carrier(c: Column) -> Column:
    """Upper-cased, then stripped of outer white space."""
    return strip_text(F.upper(c))


def validate_create_requests(requests: DataFrame) -> DataFrame:
    """Each request with ``carrier`` folded, ``valid`` and the failed checks.

    Checks, in order: missing_field, id_length, origin_length,
    destination_length, cost (NaN or not above 0), carrier. A check on a
    null field does not fire beyond missing_field. Lengths count characters
    as given.
    """
    sid, origin, dest, cost = (F.col(c) for c in ("shipment_id", "origin", "destination", "cost_usd"))
    carrier = folded_carrier(F.col("carrier"))
    missing = F.greatest(*[F.col(c).isNull() for c in ("shipment_id", "carrier", "origin", "destination", "cost_usd")])
    checks = [
        F.when(missing, F.lit("missing_field")),
        F.when((F.length(sid) < ID_MIN) | (F.length(sid) > ID_MAX), F.lit("id_length")),
        F.when(F.length(origin) < CITY_MIN, F.lit("origin_length")),
        F.when(F.length(dest) < CITY_MIN, F.lit("destination_length")),
        F.when(F.isnan(cost) | ~(cost > 0), F.lit("cost")),
        F.when(~carrier.isin(*KNOWN_CARRIERS), F.lit("carrier")),
    ]
    reasons = F.concat_ws(";", *checks)
    return requests.withColumn("carrier_folded", carrier).withColumn("reasons", reasons).withColumn(
        "valid", F.col("reasons") == ""
    )


def decide_batch(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Label each request ``created``, ``conflict`` or ``invalid``.

    A valid request conflicts when its id is already in the registry or a
    valid request with a lower ``request_seq`` has the same id. The first
    valid request per id is a ``min`` aggregate (partial on each map task),
    not a window, so an id repeated many times never lands in one task.
    """
    checked = validate_create_requests(requests)
    first_valid = (
        checked.where("valid")
        .groupBy("shipment_id")
        .agg(F.min("request_seq").alias("first_seq"))
    )
    existing = registry.select("shipment_id").withColumn("in_registry", F.lit(True))
    decided = checked.join(first_valid, "shipment_id", "left").join(
        existing.dropDuplicates(["shipment_id"]), "shipment_id", "left"
    )
    outcome = (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(F.coalesce(F.col("in_registry"), F.lit(False)), F.lit("conflict"))
        .when(F.col("request_seq") != F.col("first_seq"), F.lit("conflict"))
        .otherwise(F.lit("created"))
    )
    return decided.withColumn("outcome", outcome).withColumn(
        "carrier_shown", F.when(F.col("valid"), F.col("carrier_folded")).otherwise(F.col("carrier"))
    )


def batch_outcomes(decided: DataFrame) -> DataFrame:
    """Request order, id, shown carrier and outcome of each decided request."""
    return decided.select("request_seq", "shipment_id", F.col("carrier_shown").alias("carrier"), "outcome")


def created_rows(decided: DataFrame, created_at: str) -> DataFrame:
    """Registry rows for the created requests: status pending, given created_at."""
    return decided.where(F.col("outcome") == "created").select(
        "shipment_id",
        F.col("carrier_folded").alias("carrier"),
        F.lit("pending").alias("status"),
        "origin",
        "destination",
        "cost_usd",
        F.lit(created_at).alias("created_at"),
    )


def outcome_summary(decided: DataFrame) -> DataFrame:
    """Requests per outcome, all three outcomes present (zeros included)."""
    counts = decided.agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("created", "conflict", "invalid")]
    )
    return counts.unpivot([], ["created", "conflict", "invalid"], "outcome", "requests")


def filter_registry(registry: DataFrame, status: str | None = None, carrier: str | None = None) -> DataFrame:
    """Rows matching the given status (lower-cased) and carrier (upper-cased).

    The arguments are folded, never the stored values, so the equality
    filters push down to the Parquet scan.
    """
    out = registry
    if status:
        out = out.where(F.col("status") == F.lit(status.lower()))
    if carrier:
        out = out.where(F.col("carrier") == F.lit(carrier.upper()))
    return out.select(*REGISTRY_COLUMNS)


def lookup(ids: DataFrame, registry: DataFrame) -> DataFrame:
    """Each requested id with ``found`` and the registry row's columns."""
    reg = registry.select(*REGISTRY_COLUMNS).withColumn("found", F.lit(True))
    return ids.join(reg, "shipment_id", "left").select(
        "shipment_id",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "carrier", "status", "origin", "destination", "cost_usd", "created_at",
    )


def status_counts(registry: DataFrame) -> DataFrame:
    """Registry rows and exact total cost per carrier and status."""
    return (
        registry.groupBy("carrier", "status")
        .agg(F.count(F.lit(1)).alias("shipments"), amount_sum(F.col("cost_usd")).alias("cost_sum"))
        .select(
            "carrier", "status", "shipments",
            round_half_even(F.coalesce(F.col("cost_sum").cast("double"), F.lit(0.0)), 2).alias("total_cost"),
        )
    )
