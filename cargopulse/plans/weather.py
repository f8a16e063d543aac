"""Jobs over weather payloads and dashboard requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargopulse.operators import quality
from cargopulse.operators import weather as W
from cargopulse.session import session_time_zone
from cargopulse.sources.tables import read_table


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.validate_payloads(read_table(spark, data_dir, "weather_payloads"))


def validate_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather payload flattened and range-checked, with the failing checks."""
    return _validated(spark, data_dir)


def weather_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads failing each weather check."""
    return W.rejection_counts(_validated(spark, data_dir))


def weather_latest_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid weather reading per city key."""
    return W.latest_valid_by_city(_validated(spark, data_dir))


def weather_dashboard_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dashboard request with the payload current at request time, or why it was skipped."""
    return W.dashboard_panel(
        read_table(spark, data_dir, "weather_requests"), read_table(spark, data_dir, "weather_payloads")
    )


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested and succeeded cities per dashboard panel."""
    return W.panel_coverage(weather_dashboard_panel(spark, data_dir))


def hub_weather_watch(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """In-transit clean shipments per origin hub with the latest valid weather there."""
    raw = read_table(spark, data_dir, "raw_shipments").select(*quality.SHIPMENT_CSV_FIELDS)
    clean = quality.clean_shipments(raw, as_of)
    return W.hub_weather(clean, W.latest_valid_by_city(_validated(spark, data_dir)))


def delay_by_weather(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """How delivery delay goes with the weather at the destination on the estimated delivery day."""
    raw = read_table(spark, data_dir, "raw_shipments").select(*quality.SHIPMENT_CSV_FIELDS, "src_file", "line_no", "landed_at")
    current = quality.latest_clean_by_id(quality.clean_shipments(raw, as_of))
    return W.delay_by_condition(current, _validated(spark, data_dir), session_time_zone(spark))
