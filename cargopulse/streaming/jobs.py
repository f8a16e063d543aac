"""Streaming jobs over landing folders of Parquet files."""

from __future__ import annotations

import datetime as _dt
import functools
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargopulse.operators import envelopes as E
from cargopulse.operators import quality
from cargopulse.operators import registry as R
from cargopulse.operators import reports
from cargopulse.operators import vendors as V
from cargopulse.operators import weather as W
from cargopulse.session import accept_repeated_names, session_time_zone
from cargopulse.sources.registry import LOAD_COLUMN, append_to_registry, read_registry, write_load
from cargopulse.sources.tables import SCHEMAS


def read_landing(spark: SparkSession, table: str, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream over the Parquet files of ``landing_dir``, oldest first."""
    accept_repeated_names(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to drain its input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def load_names(spark: SparkSession, checkpoint: str) -> Callable[[int], str]:
    """Names of a query's batches, from the query id that its checkpoint keeps.

    A restarted query goes on under its id; a query with a new checkpoint
    starts again at batch 0 but under a new id.
    """

    @functools.cache
    def query_id() -> str:
        return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]

    return lambda batch_id: f"{query_id()}-{batch_id}"


def stream_clean_shipments(
    spark: SparkSession,
    landing_dir: str,
    clean_path: str,
    rejected_path: str,
    checkpoint: str,
    as_of: _dt.date | str,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Judge landed shipment rows as they arrive; append clean and rejected rows.

    Each micro-batch is judged once and written to the clean and the
    rejected table, each in the partition of its query and batch, so a replayed
    batch overwrites its own output and no row is lost or repeated. The
    clean table keeps the stripped text as landed;
    ``quality.type_clean`` gives it the typed cost and delay on read.
    """
    assessed = quality.assess_shipments(read_landing(spark, "raw_shipments", landing_dir, files_per_batch), as_of)
    load = load_names(spark, checkpoint)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            clean_text = [c for c in df.columns if c != "rejection_reasons"]
            clean = quality.rows_where(df, F.col("rejection_reasons") == "", clean_text)
            write_load(clean, clean_path, load(batch_id), "batch_id")
            write_load(quality.rejected_rows(df), rejected_path, load(batch_id), "batch_id")
        finally:
            df.unpersist()

    return (
        assessed.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_carrier_kpis(
    spark: SparkSession,
    landing_dir: str,
    kpi_path: str,
    checkpoint: str,
    as_of: _dt.date | str,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Keep per-carrier KPIs current as cleaned rows stream in.

    The stream keeps exact running partials per carrier in the state store
    (counts, a decimal cost sum, the maximum delay); after each batch the
    KPI table is rebuilt from them, so batch boundaries and restarts do not
    change the figures.
    """
    clean = quality.clean_shipments(read_landing(spark, "raw_shipments", landing_dir, files_per_batch), as_of)
    partials = clean.where(F.col("carrier").isNotNull()).groupBy("carrier").agg(*reports.kpi_partials())

    def per_batch(df: DataFrame, batch_id: int) -> None:
        finals = df.select(*reports.kpi_finals(["carrier"]))
        finals.write.mode("overwrite").parquet(kpi_path)

    return (
        partials.writeStream.outputMode("complete")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_vendor_status(
    spark: SparkSession,
    landing_dir: str,
    status_path: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Normalise vendor replies as they land into the unified status table.

    Reply ids already seen are remembered in the state store across batches
    and restarts, so a copy that lands late is still dropped. The sink is
    the file sink, whose commit log makes each batch's output appear once.
    """
    replies = read_landing(spark, "vendor_replies", landing_dir, files_per_batch)
    fanin = V.status_fanin(V.normalise_replies(replies.dropDuplicates(["reply_id"])))
    return (
        fanin.writeStream.format("parquet")
        .option("path", status_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def stream_vendor_failures_hourly(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Hourly calls and failures per vendor, counting late replies in their hour.

    No watermark closes an hour, so a reply is counted whenever it lands;
    the table is rewritten from the state after each batch.
    """
    replies = read_landing(spark, "vendor_replies", landing_dir, files_per_batch).dropDuplicates(["reply_id"])
    hourly = V.failures_hourly(replies, session_time_zone(spark))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_path)

    return (
        hourly.writeStream.outputMode("complete")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_create_requests(
    spark: SparkSession,
    landing_dir: str,
    registry_path: str,
    outcomes_path: str,
    checkpoint: str,
    created_at: str,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Decide create requests batch by batch and append created rows.

    ``registry_path`` is a table of ``sources.registry``, which batch jobs
    append to as well. A batch is decided against every load except its own
    and writes its outcomes and created rows under its own name, so a
    replayed batch reaches the same decisions and never creates an id twice.
    Conflicts across batches follow arrival order, so requests must land in
    submission order (``request_seq``); within a batch the lowest
    ``request_seq`` wins.
    """
    load = load_names(spark, checkpoint)
    requests = read_landing(spark, "create_requests", landing_dir, files_per_batch)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        # Only the ids asked for matter to the decision.
        asked = df.select("shipment_id").distinct()
        registry = read_registry(spark, registry_path).where(F.col(LOAD_COLUMN) != load(batch_id))
        decided = R.decide_batch(df, registry.join(asked, "shipment_id", "left_semi")).persist()
        try:
            write_load(R.batch_outcomes(decided), outcomes_path, load(batch_id), "batch_id")
            append_to_registry(R.created_rows(decided, created_at), registry_path, load(batch_id))
        finally:
            decided.unpersist()

    return (
        requests.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


STREAM_FLAT_COLUMNS = (
    "envelope_id", "position", "shipment_id", "status_code", "carrier_code", "origin_city",
    "destination_city", "total_charge", "fuel_surcharge", "delay_days",
)


def stream_flatten_envelopes(
    spark: SparkSession,
    landing_dir: str,
    flat_path: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Flatten envelopes as they are received, appending to the flat table."""
    envelopes = read_landing(spark, "shipment_envelopes", landing_dir, files_per_batch)
    flat = E.flatten_envelopes(envelopes).select(*STREAM_FLAT_COLUMNS)
    return (
        flat.writeStream.format("parquet")
        .option("path", flat_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def stream_weather_latest(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Keep the latest valid weather per city as payloads stream in.

    The state holds, per city, the maximum of (fetched_at, payload_id, ...)
    over valid payloads, so an older payload landing after a newer one
    never replaces it. The current-conditions table is rewritten from the
    state after each batch; it has one row per city.
    """
    payloads = read_landing(spark, "weather_payloads", landing_dir, files_per_batch)
    latest = W.latest_valid_by_city(W.validate_payloads(payloads))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(table_path)

    return (
        latest.writeStream.outputMode("complete")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
