"""Jobs over landed vendor replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargopulse.operators import consensus
from cargopulse.operators import vendors as V
from cargopulse.session import new_work_dir, session_time_zone
from cargopulse.sources.tables import read_table


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vendor_replies")


def _normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.normalise_replies(V.dedupe_replies(_replies(spark, data_dir)))


def _fanin(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.status_fanin(_normalised(spark, data_dir))


def vendor_status_fanin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable vendor replies, once per reply id, in the unified status schema."""
    return _fanin(spark, data_dir)


def unreachable_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status queries no vendor answered usably, with the shipment asked about."""
    return V.unreachable_queries(V.normalise_replies(_replies(spark, data_dir)))


def dedupe_vendor_replies(
    spark: SparkSession, data_dir: str, out_path: str | None = None
) -> DataFrame:
    """Write the distinct replies table and read it back.

    The table is rewritten from the landed replies, so a rerun adds no
    copies.
    """
    out_path = out_path or new_work_dir(spark, "vendor_replies_distinct")
    V.dedupe_replies(_replies(spark, data_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def vendor_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, failed calls, unusable answers and failure share per vendor."""
    return V.failure_rates(_normalised(spark, data_dir))


def vendor_failures_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and failed calls per vendor and UTC day."""
    return V.failures_by_day(V.dedupe_replies(_replies(spark, data_dir)), session_time_zone(spark))


def vendor_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status queries whose usable replies disagree, with the distinct statuses."""
    return V.status_conflicts(_normalised(spark, data_dir))


def latest_vendor_status(
    spark: SparkSession, data_dir: str, current_path: str | None = None, out_path: str | None = None
) -> DataFrame:
    """Merge new replies into the current status per (shipment asked about, vendor).

    The table at ``current_path``, if given, and the replies are reduced
    together to the newest reply, so an older one never replaces a newer one
    and a rerun changes nothing. The result is written to ``out_path``, a new
    folder, and read back.
    """
    latest = _latest(spark, data_dir)
    if current_path is not None:
        latest = V.latest_status(spark.read.schema(latest.schema).parquet(current_path).unionByName(latest))
    out_path = out_path or new_work_dir(spark, "vendor_status_current")
    latest.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(latest.schema).parquet(out_path)


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    # Copies of a reply do not change a maximum, so they need not be removed first.
    normalised = V.normalise_replies(_replies(spark, data_dir)).withColumnRenamed("vendor", "source_vendor")
    fanin = V.rows_where(
        normalised,
        normalised["usable"],
        ["reply_id", "request_id", "source_vendor", "normalised_status", "received_at"],
    )
    return V.latest_status(fanin)


def registry_vendor_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry shipments whose status differs from a vendor's latest known status."""
    return V.registry_mismatches(_latest(spark, data_dir), read_table(spark, data_dir, "registry"))


def vendor_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable replies naming a different shipment than the one asked about."""
    return V.id_mismatches(_fanin(spark, data_dir))


def queries_per_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipment asked about: distinct queries, answered queries and replies."""
    return V.queries_per_shipment(_normalised(spark, data_dir))


def approx_distinct_queried_shipments_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: estimated distinct shipments asked about and exact queries."""
    return V.approx_distinct_shipments_by_day(_replies(spark, data_dir), session_time_zone(spark))


def vendor_agreement_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of answered status queries on which all vendors agree, per UTC day."""
    return V.agreement_by_day(V.normalise_replies(_replies(spark, data_dir)), session_time_zone(spark))


def vendor_consensus(spark: SparkSession, data_dir: str, reliability_path: str | None = None) -> DataFrame:
    """The most probable status of each answered query, weighing vendors by their estimated reliability.

    The reliabilities are written to ``reliability_path``, a row for each vendor.
    """
    replies = V.normalise_replies(V.dedupe_replies(_replies(spark, data_dir)))
    estimate = consensus.vendor_consensus(replies)
    reliability = spark.createDataFrame(list(estimate.reliability.items()), "vendor string, reliability double")
    reliability.coalesce(1).write.mode("overwrite").parquet(reliability_path or new_work_dir(spark, "vendor_reliability"))
    return estimate.statuses


def repeat_enquiries_by_month(spark: SparkSession, data_dir: str, summaries_path: str | None = None) -> DataFrame:
    """For any two months, how many shipments were asked about in both, from stored monthly summaries."""
    summaries_path = summaries_path or new_work_dir(spark, "monthly_enquiries")
    V.enquiries_by_month(_replies(spark, data_dir), session_time_zone(spark)).write.mode("overwrite").parquet(summaries_path)
    return V.repeat_enquiries(spark.read.parquet(summaries_path))
