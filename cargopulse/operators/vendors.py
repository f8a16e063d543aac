"""Vendor tracking replies: normalise three payload shapes into one schema.

Each status query fans out to three vendors; each reply is one row with the
payload text (null when the call failed) or an error. A usable reply is
normalised to ``shipment_id, source_vendor, normalised_status, raw``:

* ``vendor_a`` ``{id, current_status}``: id required; status copied as is,
  ``unknown`` when absent.
* ``vendor_b`` ``{shipmentRef, trackingState}`` and ``vendor_c``
  ``{shipment: {identifier, state: {code}}}``: an absent id gives
  ``unknown``; the state, ``UNKNOWN`` when absent, is upper-cased and mapped
  through :data:`STATUS_MAP`, anything else giving ``unknown``.

An explicit null, or a non-text value where text is read, makes the reply
unusable, as does a payload that is not a JSON object or an unknown vendor.
All of it is one projection of built-in expressions per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargopulse.functions import json as J
from cargopulse.functions.dates import utc_date, utc_hour
from cargopulse.operators.quality import rows_where

# Upper-cased vendor states and the unified status each maps to.
STATUS_MAP = {"IN_TRANSIT": "in_transit", "DELAYED": "delayed", "DELIVERED": "delivered"}

VENDORS = ("vendor_a", "vendor_b", "vendor_c")

FANIN_COLUMNS = (
    "reply_id", "query_id", "request_id", "shipment_id", "source_vendor", "normalised_status", "raw",
)


def _map_state(code: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in STATUS_MAP.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, F.upper(code)), F.lit("unknown"))


def _text_or_default(x: Column, default: str) -> tuple[Column, Column]:
    """(value, ok): the default when absent, the text when text, else not ok."""
    ok = J.is_absent(x) | J.is_text(x)
    return F.when(J.is_absent(x), F.lit(default)).otherwise(J.as_text(x)), ok


def normalise_replies(replies: DataFrame) -> DataFrame:
    """Every reply with ``shipment_id``, ``normalised_status`` and ``usable``.

    ``usable`` is false for failed calls and payloads that do not normalise;
    their other normalised columns are null.
    """
    v = J.parse_object(F.when(F.col("error").isNull(), F.col("payload")))
    with_v = replies.withColumn("_v", v)
    pv = F.col("_v")

    a_id = J.field(pv, "$.id")
    a_status, a_status_ok = _text_or_default(J.field(pv, "$.current_status"), "unknown")
    a_ok = J.is_text(a_id) & a_status_ok

    b_id, b_id_ok = _text_or_default(J.field(pv, "$.shipmentRef"), "unknown")
    b_code, b_code_ok = _text_or_default(J.field(pv, "$.trackingState"), "UNKNOWN")

    c_ship = J.field(pv, "$.shipment")
    c_state = J.field(pv, "$.shipment.state")
    c_id, c_id_ok = _text_or_default(J.field(pv, "$.shipment.identifier"), "unknown")
    c_code, c_code_ok = _text_or_default(J.field(pv, "$.shipment.state.code"), "UNKNOWN")
    c_parents_ok = (J.is_absent(c_ship) | J.is_object(c_ship)) & (
        J.is_absent(c_state) | J.is_object(c_state)
    )

    vendor = F.col("vendor")
    sid = (
        F.when(vendor == "vendor_a", J.as_text(a_id))
        .when(vendor == "vendor_b", b_id)
        .when(vendor == "vendor_c", c_id)
    )
    status = (
        F.when(vendor == "vendor_a", a_status)
        .when(vendor == "vendor_b", _map_state(b_code))
        .when(vendor == "vendor_c", _map_state(c_code))
    )
    ok = pv.isNotNull() & (
        F.when(vendor == "vendor_a", a_ok)
        .when(vendor == "vendor_b", b_id_ok & b_code_ok)
        .when(vendor == "vendor_c", c_parents_ok & c_id_ok & c_code_ok)
        .otherwise(F.lit(False))
    )
    return (
        with_v.withColumn("usable", F.coalesce(ok, F.lit(False)))
        .withColumn("shipment_id", F.when(F.col("usable"), sid))
        .withColumn("normalised_status", F.when(F.col("usable"), status))
        .drop("_v")
    )


def dedupe_replies(replies: DataFrame) -> DataFrame:
    """One row per ``reply_id``; copies of a reply are identical rows.

    A hash aggregate on the key with partial de-duplication on each map
    task, so re-landed copies are dropped before the shuffle.
    """
    return replies.dropDuplicates(["reply_id"])


def status_fanin(normalised: DataFrame) -> DataFrame:
    """Usable replies in the unified schema (deduplicated input expected).

    Rows are kept through a generator rather than ``where`` so the payload
    checks run once per reply (see ``quality.rows_where``).
    """
    unified = normalised.select(
        "reply_id", "query_id", "request_id", "shipment_id",
        F.col("vendor").alias("source_vendor"), "normalised_status", F.col("payload").alias("raw"),
        "usable",
    )
    return rows_where(unified, F.col("usable"), list(FANIN_COLUMNS))


def unreachable_queries(normalised: DataFrame) -> DataFrame:
    """Queries with no usable reply, each with its smallest request id.

    One aggregation per query id; re-landed copies do not change a maximum
    or a minimum, so no de-duplication shuffle is needed first.
    """
    return (
        normalised.groupBy("query_id")
        .agg(F.max("usable").alias("answered"), F.min("request_id").alias("request_id"))
        .where(~F.col("answered"))
        .select("query_id", "request_id")
    )


def failure_rates(normalised: DataFrame) -> DataFrame:
    """Per vendor: calls, failed calls, unusable answers and the failure share."""
    failed = F.col("error").isNotNull()
    unusable = F.col("error").isNull() & ~F.col("usable")
    return (
        normalised.groupBy("vendor")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(failed).alias("failed"),
            F.count_if(unusable).alias("unusable"),
        )
        .withColumn(
            "failure_pct", (F.col("failed") + F.col("unusable")) / F.col("calls") * F.lit(100.0)
        )
    )


def failures_by_day(replies: DataFrame, session_tz: str) -> DataFrame:
    """Calls and failed calls per vendor and UTC day."""
    return (
        replies.withColumn("utc_day", utc_date(F.col("received_at"), session_tz))
        .groupBy("vendor", "utc_day")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("error").isNotNull()).alias("failed"))
    )


def failures_hourly(replies: DataFrame, session_tz: str) -> DataFrame:
    """Calls and failed calls per vendor and UTC hour."""
    return (
        replies.withColumn("window_start", utc_hour(F.col("received_at"), session_tz))
        .groupBy("vendor", "window_start")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("error").isNotNull()).alias("failed"))
    )


def status_conflicts(normalised: DataFrame) -> DataFrame:
    """Queries whose usable replies disagree on the normalised status.

    Grouped by query id, which holds at most one reply per vendor, so the
    collected set is bounded by the number of vendors.
    """
    usable = F.col("usable")
    return (
        normalised.groupBy("query_id")
        .agg(
            F.min("request_id").alias("request_id"),
            F.collect_set(F.when(usable, F.col("normalised_status"))).alias("statuses"),
            F.count_if(usable).alias("answers"),
        )
        .where(F.size("statuses") >= 2)
        .select("query_id", "request_id", F.array_sort("statuses").alias("statuses"), "answers")
    )


def latest_status(fanin: DataFrame, received: DataFrame | None = None) -> DataFrame:
    """Per (request_id, source_vendor), the status of the newest reply.

    ``max`` over (received_at, reply_id, status) combines partially on each
    map task, so a shipment that is asked about very often is reduced
    before the shuffle instead of gathering every reply in one task.
    """
    best = F.max(F.struct("received_at", "reply_id", "normalised_status")).alias("best")
    return fanin.groupBy("request_id", "source_vendor").agg(best).select(
        "request_id",
        "source_vendor",
        F.col("best.normalised_status").alias("normalised_status"),
        F.col("best.reply_id").alias("reply_id"),
        F.col("best.received_at").alias("received_at"),
    )


def registry_mismatches(latest: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows whose status differs from a vendor's latest known status."""
    reg = registry.select("shipment_id", F.col("status").alias("registry_status"))
    return (
        latest.where(F.col("normalised_status") != "unknown")
        .join(reg, latest["request_id"] == reg["shipment_id"], "inner")
        .where(F.col("normalised_status") != F.col("registry_status"))
        .select(
            reg["shipment_id"], "source_vendor", "registry_status",
            F.col("normalised_status").alias("vendor_status"),
        )
    )


def id_mismatches(fanin: DataFrame) -> DataFrame:
    """Unified replies whose payload id differs from the id asked about."""
    return fanin.where(~F.col("shipment_id").eqNullSafe(F.col("request_id"))).select(
        "reply_id", "query_id", "request_id", "shipment_id", "source_vendor"
    )


def queries_per_shipment(normalised_deduped: DataFrame) -> DataFrame:
    """Per requested shipment: distinct queries, answered queries, replies.

    First reduced per (request_id, query_id), which spreads a hot shipment
    over its many queries, then per request_id with partial aggregation.
    """
    per_query = normalised_deduped.groupBy("request_id", "query_id").agg(
        F.max("usable").alias("answered"), F.count(F.lit(1)).alias("replies")
    )
    return per_query.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if("answered").alias("answered"),
        F.sum("replies").cast("long").alias("replies"),
    )


def approx_distinct_shipments_by_day(replies: DataFrame, session_tz: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct shipments asked about, exact queries.

    Copies of a reply carry the same day, shipment and query, so distinct
    counts need no de-duplication first.
    """
    days = replies.select(utc_date(F.col("received_at"), session_tz).alias("utc_day"), "request_id", "query_id")
    # Apart, so that no sketch is built for every single query.
    shipments = days.groupBy("utc_day").agg(F.approx_count_distinct("request_id", rsd).alias("shipments"))
    queries = days.groupBy("utc_day").agg(F.count_distinct("query_id").alias("queries"))
    return shipments.join(queries, "utc_day")


def agreement_by_day(normalised: DataFrame, session_tz: str) -> DataFrame:
    """Per UTC day: answered queries, those whose usable replies agree, and the share.

    A query counts on the day of its earliest reply. All its replies agree
    when the smallest and the largest status are the same, so copies of a
    reply change nothing and no payload crosses the shuffle.
    """
    status = F.when(F.col("usable"), F.col("normalised_status"))
    queries = normalised.groupBy("query_id").agg(
        F.min("received_at").alias("first_at"), F.min(status).alias("low"), F.max(status).alias("high")
    )
    return (
        queries.where(F.col("low").isNotNull())
        .groupBy(utc_date(F.col("first_at"), session_tz).alias("utc_day"))
        .agg(F.count(F.lit(1)).alias("answered"), F.count_if(F.col("low") == F.col("high")).alias("agreed"))
        .withColumn("agreement_pct", F.col("agreed") / F.col("answered") * F.lit(100.0))
    )


#: Entries of a monthly sketch, as a power of two: estimates are off by 0.3 % of the shipments of either month.
SKETCH_BITS = 17


def enquiries_by_month(replies: DataFrame, session_tz: str) -> DataFrame:
    """Per UTC month, a theta sketch of the shipments asked about: ``month`` and ``shipments``.

    A sketch has a bounded size and takes copies of a reply for one. A new
    month's summary can be stored beside the old ones.
    """
    month = F.date_format(utc_date(F.col("received_at"), session_tz), "yyyy-MM")
    # A sketch leaves out empty text, hence the prefix.
    shipments = F.theta_sketch_agg(F.concat(F.lit("="), F.col("request_id")), SKETCH_BITS)
    return replies.groupBy(month.alias("month")).agg(shipments.alias("shipments"))


def repeat_enquiries(summaries: DataFrame) -> DataFrame:
    """For every two months, estimated shipments asked about in both and in either, from their summaries."""
    first = summaries.select(F.col("month").alias("first_month"), F.col("shipments").alias("first"))
    second = summaries.select(F.col("month").alias("second_month"), F.col("shipments").alias("second"))
    pairs = first.join(second, F.col("first_month") < F.col("second_month"))  # a row a month on either side
    return pairs.select(
        "first_month",
        "second_month",
        F.theta_sketch_estimate(F.theta_intersection("first", "second")).alias("in_both"),
        F.theta_sketch_estimate(F.theta_union("first", "second", SKETCH_BITS)).alias("in_either"),
    )
