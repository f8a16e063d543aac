"""Carrier KPIs that stay right while corrected shipments stream in.

Each shipment counts in its current version only. When a newer version
replaces it, the old one is subtracted from its carrier's figures and the new
one added to those of its own carrier. A ledger keeps every such change, so it
also tells which version of a shipment is current; a batch finds the versions
it replaces by one aggregation over shipment ids.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargopulse.functions.numbers import exact_sum
from cargopulse.operators import quality, reports
from cargopulse.sources.registry import write_load
from cargopulse.streaming.jobs import load_names, read_landing

# Versions compare by their first three fields.
_VERSION = ("landed_us", "src_file", "line_no", "carrier", "status", "delay_days", "cost_usd")
_LEDGER = (
    "shipment_id string, sign int, landed_us long, src_file string, line_no long, "
    "carrier string, status string, delay_days long, cost_usd double, batch_id string"
)


def changed_versions(clean: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each version that leaves (``sign`` -1) or becomes (1) current when ``clean`` rows land after those of ``ledger``.

    A version is newer if it landed later; ties go to the larger ``src_file``,
    then the larger ``line_no``. One that is not newer changes nothing.
    """
    landed = clean.where(F.col("shipment_id").isNotNull()).withColumn("landed_us", F.unix_micros("landed_at"))
    versions = ledger.where("sign = 1").select("shipment_id", F.struct(*_VERSION).alias("before"), F.lit(None).alias("after")).unionByName(
        landed.select("shipment_id", F.lit(None).alias("before"), F.struct(*_VERSION).alias("after"))
    )
    latest = versions.groupBy("shipment_id").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    signed = lambda sign, version: F.struct(F.lit(sign).alias("sign"), *[F.col(f"{version}.{c}").alias(c) for c in _VERSION])
    added = F.array(signed(1, "after"))
    changes = F.when(F.col("before").isNull(), added).when(F.col("after") > F.col("before"), F.concat(F.array(signed(-1, "before")), added))
    return latest.where(F.col("after").isNotNull()).select("shipment_id", F.inline(changes))


def kpis_of_ledger(ledger: DataFrame) -> DataFrame:
    """The eight KPIs per carrier with a current shipment; the highest delay is one that still has shipments."""
    is_delivered = F.lower("status") == "delivered"
    signed = lambda condition: F.sum(F.when(condition, F.col("sign")).otherwise(0))
    entries = ledger.where(F.col("carrier").isNotNull()).groupBy("carrier", "delay_days").agg(
        F.sum("sign").alias("shipments"),
        signed(is_delivered).alias("delivered"),
        signed(F.lower("status") == "in_transit").alias("in_transit"),
        exact_sum(F.col("cost_usd") * F.col("sign")).alias("cost_sum"),
        signed(F.col("cost_usd").isNotNull()).alias("cost_n"),
    )
    n, delay = F.col("shipments"), F.col("delay_days")
    partials = entries.groupBy("carrier").agg(
        F.sum(n).alias("total_shipments"),
        F.sum("delivered").alias("delivered"),
        F.sum("in_transit").alias("in_transit"),
        F.sum(F.when(delay == 0, F.col("delivered")).otherwise(0)).alias("_on_time"),
        F.sum(delay.cast("decimal(20,0)") * n).alias("_delay_sum"),
        F.sum(F.when(delay.isNotNull(), n)).alias("_delay_n"),
        F.max(F.when(n > 0, delay)).alias("max_delay_days"),
        F.sum("cost_sum").alias("_cost_sum"),
        F.sum("cost_n").alias("_cost_n"),
    )
    return partials.where("total_shipments > 0").select(*reports.kpi_finals(["carrier"]))


def stream_current_carrier_kpis(
    spark: SparkSession,
    landing_dir: str,
    kpi_path: str,
    ledger_path: str,
    checkpoint: str,
    as_of: _dt.date | str,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Keep the KPI table at ``kpi_path`` equal to the KPIs over each shipment's current version.

    Every batch adds its changes to the ledger at ``ledger_path`` under its own
    name, so a replayed batch counts once, and rewrites the KPI table from the
    ledger. A restart goes on from the ledger and the query's checkpoint.
    """
    load = load_names(spark, checkpoint)
    clean = quality.clean_shipments(read_landing(spark, "raw_shipments", landing_dir, files_per_batch), as_of)

    # The first batch reads a ledger without rows.
    spark.createDataFrame([], _LEDGER).write.mode("append").partitionBy("batch_id").parquet(ledger_path)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        others = spark.read.schema(_LEDGER).parquet(ledger_path).where(F.col("batch_id") != load(batch_id))
        write_load(changed_versions(df, others), ledger_path, load(batch_id), "batch_id")
        kpis_of_ledger(spark.read.schema(_LEDGER).parquet(ledger_path)).write.mode("overwrite").parquet(kpi_path)

    return (
        clean.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
