"""Jobs over landed shipment CSV rows: cleaning, reports and exports.

``as_of`` is the day that future deliveries are judged against, by default
today.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cargopulse.operators import quality, reports
from cargopulse.session import new_work_dir, session_time_zone
from cargopulse.sources.csv import read_mixed_csv, read_text_csv, write_csv
from cargopulse.sources.tables import read_table


class ReportInputError(ValueError):
    """The clean table may not feed the report."""


LANDING_COLUMNS = ("src_file", "line_no", "landed_at")
SUMMARY_COLUMNS = ("total_count", "clean_count", "rejected_count")


def _assessed(
    spark: SparkSession, data_dir: str, as_of: str | None, keep: tuple[str, ...] = LANDING_COLUMNS
) -> DataFrame:
    """Judged rows of the nine fields plus the ``keep`` landing columns.

    The projection comes first so the scan reads only the columns a job
    uses; the clean-row split carries every column it is given.
    """
    raw = read_table(spark, data_dir, "raw_shipments").select(*quality.SHIPMENT_CSV_FIELDS, *keep)
    return quality.assess_shipments(raw, as_of)


def _clean(spark: SparkSession, data_dir: str, as_of: str | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed clean rows; reports need none of the landing columns."""
    return quality.clean_rows(_assessed(spark, data_dir, as_of, keep))


def run_cleaning(assessed: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the judged, clean, rejected and summary tables of one run.

    The rules run once: every judged row is written to ``judged``,
    partitioned by outcome. The clean table (typed, without reasons) and the
    rejected table (text, with reasons) are then written from that table,
    each reading only its own partition, so neither re-parses the landed
    files. All tables are overwritten on a rerun. Returns the table paths.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("judged", "clean", "rejected", "summary")}
    clean_text, rejected = _write_judged(assessed, paths)
    quality.type_clean(clean_text).write.mode("overwrite").parquet(paths["clean"])
    rejected.write.mode("overwrite").parquet(paths["rejected"])
    return paths


def _write_judged(assessed: DataFrame, paths: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Write the judged rows and their counts; return the clean and the rejected ones as stored text.

    The rows are counted while they are written, so the table is not read again for it.
    """
    spark = assessed.sparkSession
    counts = Observation("cleaning run")
    outcome = F.when(F.col("rejection_reasons") == "", F.lit("clean")).otherwise(F.lit("rejected"))
    observed = assessed.withColumn("outcome", outcome).observe(
        counts,
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("outcome") == "clean").alias("clean_count"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected_count"),
    )
    observed.write.mode("overwrite").partitionBy("outcome").parquet(paths["judged"])
    summary = spark.createDataFrame([tuple(counts.get[name] for name in SUMMARY_COLUMNS)], ", ".join(f"{name} long" for name in SUMMARY_COLUMNS))
    summary.coalesce(1).write.mode("overwrite").parquet(paths["summary"])
    # Read under the known schema, so a run over no rows still has columns.
    judged = spark.read.schema(observed.schema).parquet(paths["judged"])
    clean = judged.where(F.col("outcome") == "clean").drop("outcome", "rejection_reasons")
    return clean, judged.where(F.col("outcome") == "rejected").drop("outcome")


def read_landed_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Landed shipment CSV files as text rows, whatever the order of their columns.

    The nine shipment fields come first, matched by the files' headers;
    further columns come along. Leading zeros, odd values and line breaks
    reach the rules as they were landed.
    """
    return read_mixed_csv(spark, csv_dir, list(quality.SHIPMENT_CSV_FIELDS))


def clean_landed_csv(spark: SparkSession, csv_dir: str, out_dir: str, as_of: str | None = None) -> dict[str, str]:
    """The cleaning job from CSV to CSV; returns the paths of its outputs.

    ``clean`` and ``rejected`` are headed CSV folders of text, the latter
    with ``rejection_reasons``. ``judged`` (all rows) and ``summary`` (their
    counts) are Parquet tables. A rerun overwrites them all.
    """
    landed = quality.assess_shipments(read_landed_csv(spark, csv_dir), as_of)
    paths = {name: f"{out_dir}/{name}" for name in ("judged", "clean", "rejected", "summary")}
    clean, rejected = _write_judged(landed, paths)
    write_csv(clean, paths["clean"])
    write_csv(rejected, paths["rejected"])
    return paths


def clean_shipment_files(
    spark: SparkSession, data_dir: str, as_of: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Judge every landed row, write the clean and rejected tables, and
    return every row with its stripped fields and ``rejection_reasons``,
    read back from the run's judged table."""
    out_dir = out_dir or new_work_dir(spark, "cleaning")
    paths = run_cleaning(_assessed(spark, data_dir, as_of), out_dir)
    schema = quality.assess_shipments(read_table(spark, data_dir, "raw_shipments"), as_of).schema
    return spark.read.schema(schema).parquet(paths["judged"]).select(
        *quality.SHIPMENT_CSV_FIELDS, "src_file", "line_no", "rejection_reasons"
    )


def clean_rows(
    spark: SparkSession, data_dir: str, as_of: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """The clean table as written by a cleaning run, read back."""
    out_dir = out_dir or new_work_dir(spark, "cleaning")
    paths = run_cleaning(_assessed(spark, data_dir, as_of), out_dir)
    return spark.read.parquet(paths["clean"]).select(
        *quality.SHIPMENT_CSV_FIELDS, "src_file", "line_no"
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, as_of: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """The rejected table as written by a cleaning run, read back."""
    out_dir = out_dir or new_work_dir(spark, "cleaning")
    paths = run_cleaning(_assessed(spark, data_dir, as_of), out_dir)
    return spark.read.parquet(paths["rejected"]).select(
        *quality.SHIPMENT_CSV_FIELDS, "src_file", "line_no", "rejection_reasons"
    )


def quality_summary(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Total, clean and rejected counts of one judging of the landed rows."""
    return quality.quality_summary(_assessed(spark, data_dir, as_of, ()))


def rejection_code_counts(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Landed rows carrying each of the seven rejection codes."""
    return quality.rejection_code_counts(_assessed(spark, data_dir, as_of, ()))


def rejection_rate_by_file(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Rows, rejected rows and rejected share per landed source file."""
    return quality.rejection_rate_by_file(_assessed(spark, data_dir, as_of, ("src_file",)))


def rejection_codes_by_carrier(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Rejection codes per stripped carrier value (null its own group)."""
    return quality.rejection_codes_by_carrier(_assessed(spark, data_dir, as_of, ()))


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows stored more than once with identical content, and how often."""
    return quality.duplicate_raw_rows(read_table(spark, data_dir, "raw_shipments"))


def late_landed_files(spark: SparkSession, data_dir: str, max_lag_days: int = 2) -> DataFrame:
    """Source files whose landing came more than ``max_lag_days`` after the date in their name."""
    raw = read_table(spark, data_dir, "raw_shipments").select("src_file", "landed_at")
    return quality.late_landed_files(raw, session_time_zone(spark), max_lag_days)


def upsert_clean_shipments(
    spark: SparkSession,
    data_dir: str,
    as_of: str | None = None,
    current_path: str | None = None,
    out_path: str | None = None,
) -> DataFrame:
    """Merge clean rows into a current-state table keyed by shipment id.

    The current table (if ``current_path`` is given) and the new clean rows
    are reduced together to the latest landing per id, so a rerun over the
    same files changes nothing and an older landing never replaces a newer
    one. The merged snapshot is written to ``out_path`` (a new folder; the
    table being read is never overwritten in place) and read back.
    """
    columns = [*quality.SHIPMENT_CSV_FIELDS, *LANDING_COLUMNS]
    updates = _clean(spark, data_dir, as_of, LANDING_COLUMNS).select(*columns)
    merged_input = updates
    if current_path is not None:
        merged_input = spark.read.parquet(current_path).select(*columns).unionByName(updates)
    merged = quality.latest_clean_by_id(merged_input).select(*columns)
    out_path = out_path or new_work_dir(spark, "shipments_current")
    merged.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def status_regressions(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Clean shipments whose status moved back after they were reported delivered."""
    return quality.status_regressions(_clean(spark, data_dir, as_of, LANDING_COLUMNS))


def outstanding_rejections(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Work list for data stewards: rejected rows that no later clean landing has corrected."""
    return quality.outstanding_rejections(_assessed(spark, data_dir, as_of))


def shipment_status_history(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Each clean shipment's status and delay as periods of validity."""
    return quality.status_history(_clean(spark, data_dir, as_of, LANDING_COLUMNS))


def report_input_gate(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Whether the clean table may feed the report: required columns, then a row."""
    return reports.input_gate(_clean(spark, data_dir, as_of), quality.REQUIRED_REPORT_COLUMNS)


def run_report(clean: DataFrame, out_dir: str, top_n: int = 5, threshold: int = 3) -> dict[str, DataFrame]:
    """The report job: gate the input, write the KPI and route tables.

    Raises ``ReportInputError`` before writing anything when a required
    column is missing or the table is empty. Returns the carrier KPIs, top
    routes, overall KPIs and flagged shipments, read back as written.
    """
    gate = reports.input_gate(clean, quality.REQUIRED_REPORT_COLUMNS).first()
    if not gate["passed"]:
        raise ReportInputError(gate["reason"])
    spark = clean.sparkSession
    reports.carrier_kpis(clean).write.mode("overwrite").parquet(f"{out_dir}/carrier_kpis")
    top = reports.top_routes(reports.route_stats(clean), top_n)
    top.write.mode("overwrite").parquet(f"{out_dir}/top_routes")
    reports.overall_kpis(clean).write.mode("overwrite").parquet(f"{out_dir}/overall_kpis")
    reports.flagged_shipments(clean, threshold).write.mode("overwrite").parquet(f"{out_dir}/flagged_shipments")
    names = ("carrier_kpis", "top_routes", "overall_kpis", "flagged_shipments")
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in names}


def shipment_kpi_report(
    spark: SparkSession, data_dir: str, as_of: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Clean, gate and report; returns the carrier KPI table as written."""
    out_dir = out_dir or new_work_dir(spark, "report")
    # Staged apart, so that nothing is in the report's folder unless the input passes the gate.
    clean_path = new_work_dir(spark, "report_input")
    _clean(spark, data_dir, as_of).write.parquet(clean_path)
    outputs = run_report(spark.read.parquet(clean_path), out_dir)
    return outputs["carrier_kpis"].orderBy(F.desc("total_shipments"), F.asc("carrier"))


def carrier_kpis(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The eight delivery KPIs per carrier over clean shipments."""
    return reports.carrier_kpis(_clean(spark, data_dir, as_of))


def route_stats(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Per directed route: count, mean delay, revenue and the most used carrier."""
    return reports.route_stats(_clean(spark, data_dir, as_of))


def top_routes(
    spark: SparkSession, data_dir: str, as_of: str | None = None, top_n: int = 5, out_path: str | None = None
) -> DataFrame:
    """Write the report of the ``top_n`` busiest routes, ties broken by origin then destination."""
    top = reports.top_routes(reports.route_stats(_clean(spark, data_dir, as_of)), top_n)
    out_path = out_path or new_work_dir(spark, "top_routes")
    top.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(top.schema).parquet(out_path)


def overall_kpis(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Headline count, revenue, on-time-in-full share and mean delay."""
    return reports.overall_kpis(_clean(spark, data_dir, as_of))


def flagged_shipments(
    spark: SparkSession, data_dir: str, as_of: str | None = None, threshold: int = 3
) -> DataFrame:
    """Clean shipments delayed by more than ``threshold`` days."""
    return reports.flagged_shipments(_clean(spark, data_dir, as_of), threshold)


def carrier_kpis_by_month(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Carrier KPIs per calendar month of estimated delivery."""
    return reports.carrier_kpis_by_month(_clean(spark, data_dir, as_of))


def route_kpis_by_carrier(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Count, mean delay and revenue per route and carrier."""
    return reports.route_kpis_by_carrier(_clean(spark, data_dir, as_of))


def carrier_kpis_with_sla(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Carrier KPIs with the carrier dimension's name and SLA days."""
    kpis = reports.carrier_kpis(_clean(spark, data_dir, as_of))
    return reports.carrier_kpis_with_sla(kpis, read_table(spark, data_dir, "carriers"))


def carrier_sla_breaches(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Clean shipments delayed beyond their carrier's SLA, per carrier and month."""
    return reports.sla_breaches(_clean(spark, data_dir, as_of), read_table(spark, data_dir, "carriers"))


def delay_histogram_by_carrier(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Clean shipments per carrier and delay value."""
    return reports.delay_histogram_by_carrier(_clean(spark, data_dir, as_of))


def city_throughput(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Outbound and inbound clean shipments per city."""
    return reports.city_throughput(_clean(spark, data_dir, as_of))


def daily_status_counts(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Clean shipments per estimated delivery day and lower-cased status."""
    return reports.daily_status_counts(_clean(spark, data_dir, as_of))


def approx_distinct_shipments_by_route(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Estimated distinct shipment ids per route (HyperLogLog++)."""
    return reports.approx_distinct_shipments_by_route(_clean(spark, data_dir, as_of))


def approx_delay_quantiles_by_carrier(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per carrier."""
    return reports.approx_delay_quantiles_by_carrier(_clean(spark, data_dir, as_of))


def carrier_kpis_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier KPIs over stand-in shipments derived from orders and customers."""
    shipments = reports.derive_order_shipments(
        read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "customer")
    )
    return reports.carrier_kpis(shipments)


def export_report_csv(
    spark: SparkSession, data_dir: str, as_of: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the carrier KPI and top-route tables as headed CSV folders.

    Returns the carrier folder read back as text.
    """
    out_dir = out_dir or new_work_dir(spark, "report_csv")
    # Both tables come from one written clean table: the rules run once.
    _clean(spark, data_dir, as_of).write.mode("overwrite").parquet(f"{out_dir}/clean")
    clean = spark.read.parquet(f"{out_dir}/clean")
    kpis = reports.carrier_kpis(clean)
    write_csv(kpis, f"{out_dir}/carrier_kpis")
    write_csv(reports.top_routes(reports.route_stats(clean)), f"{out_dir}/top_routes")
    return read_text_csv(spark, f"{out_dir}/carrier_kpis", ["carrier", *reports.KPI_COLUMNS], multi_line=True)
