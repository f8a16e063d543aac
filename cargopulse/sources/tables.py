"""Declared schemas of the landed tables and a reader that enforces them.

Reading under a declared schema skips inference, keeps every raw CSV field
as text and lets Parquet prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cargopulse.session import accept_repeated_names


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, T, B = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType(), BooleanType()

# The nine CSV fields of a landed shipment line, all text.
SHIPMENT_CSV_FIELDS = (
    "shipment_id", "carrier", "status", "carrier_email", "origin",
    "destination", "est_delivery", "delay_days", "cost_usd",
)

SCHEMAS: dict[str, StructType] = {
    "raw_shipments": _schema(
        *[(c, S) for c in SHIPMENT_CSV_FIELDS],
        ("src_file", S), ("line_no", L), ("landed_at", T),
    ),
    "shipment_envelopes": _schema(("envelope_id", L), ("received_at", T), ("body", S)),
    "weather_payloads": _schema(("payload_id", L), ("city", S), ("fetched_at", T), ("body", S)),
    "weather_requests": _schema(
        ("request_id", L), ("panel_id", L), ("position", I), ("city", S), ("requested_at", T)
    ),
    "registry": _schema(
        ("shipment_id", S), ("carrier", S), ("status", S), ("origin", S),
        ("destination", S), ("cost_usd", D), ("created_at", S),
    ),
    "carriers": _schema(("code", S), ("name", S), ("sla_days", L)),
    "create_requests": _schema(
        ("request_seq", L), ("shipment_id", S), ("carrier", S), ("origin", S),
        ("destination", S), ("cost_usd", D), ("submitted_at", T),
    ),
    "vendor_replies": _schema(
        ("reply_id", L), ("query_id", L), ("request_id", S), ("vendor", S),
        ("payload", S), ("error", S), ("received_at", T),
    ),
    "api_responses": _schema(
        ("response_id", L), ("shipment_id", S), ("attempt", I), ("status", I),
        ("body", S), ("received_at", T),
    ),
    "orders": _schema(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
    ),
    "customer": _schema(("c_custkey", L), ("c_nationkey", L)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` under its declared schema.

    For the shared order tables only the columns the jobs use are declared,
    so the scan reads nothing else. The session is set to accept JSON bodies
    that repeat a name.
    """
    accept_repeated_names(spark)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    if name in ("orders", "customer"):
        return spark.read.parquet(path).select(*schema.fieldNames())
    return spark.read.schema(schema).parquet(path)
