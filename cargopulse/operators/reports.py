"""Delivery KPIs, route statistics and report views over clean shipments.

Input is the typed clean table: text columns stripped, ``delay_days`` a
long truncated toward zero and ``cost_usd`` a double (null when unknown).
Aggregates are partial on each map task and final after one shuffle on the
group keys; money is summed as a wide decimal so results do not depend on
partitioning. Rounding follows the exact binary value, halves to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargopulse.functions.dates import parse_ymd
from cargopulse.functions.numbers import exact_sum, round_half_even, round_pct_tenths, whole_sum

KPI_COLUMNS = (
    "total_shipments", "delivered", "in_transit", "otif_pct", "avg_delay_days",
    "max_delay_days", "total_revenue", "avg_cost_per_ship",
)

ROUTE_COLUMNS = ("route", "shipment_count", "avg_delay_days", "total_revenue", "most_used_carrier")


def _status_is(word: str) -> Column:
    return F.lower(F.col("status")) == F.lit(word)


def kpi_partials() -> list[Column]:
    """Mergeable per-group partials of the KPIs (counts, sums, maximum)."""
    delivered = _status_is("delivered")
    return [
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(_status_is("in_transit")).alias("in_transit"),
        F.count_if(delivered & (F.col("delay_days") == 0)).alias("_on_time"),
        whole_sum(F.col("delay_days")).alias("_delay_sum"),
        F.count("delay_days").alias("_delay_n"),
        F.max("delay_days").alias("max_delay_days"),
        exact_sum(F.col("cost_usd")).alias("_cost_sum"),
        F.count("cost_usd").alias("_cost_n"),
    ]


def kpi_finals(keys: list[str]) -> list[Column]:
    """The eight KPI columns, rounded, from the partials."""
    cost_sum = F.col("_cost_sum").cast("double")
    return [
        *[F.col(k) for k in keys],
        F.col("total_shipments"),
        F.col("delivered"),
        F.col("in_transit"),
        round_pct_tenths(
            F.col("_on_time").cast("double") / F.col("total_shipments") * F.lit(100.0)
        ).alias("otif_pct"),
        round_half_even(
            F.col("_delay_sum").cast("double") / F.col("_delay_n"), 1
        ).alias("avg_delay_days"),
        F.col("max_delay_days").cast("long").alias("max_delay_days"),
        round_half_even(F.coalesce(cost_sum, F.lit(0.0)), 2).alias("total_revenue"),
        round_half_even(
            F.when(F.col("_cost_n") > 0, cost_sum / F.col("_cost_n")), 2
        ).alias("avg_cost_per_ship"),
    ]


def carrier_kpis(clean: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Eight delivery KPIs per carrier (null carriers left out).

    ``otif_pct`` counts delivered rows with no delay over all rows of the
    carrier. Rows are ordered by ``total_shipments`` descending, then
    carrier; the sort runs on the small aggregated result only.
    """
    keys = ["carrier", *extra_keys]
    kept = clean.where(F.col("carrier").isNotNull())
    for k in extra_keys:
        kept = kept.where(F.col(k).isNotNull())
    return (
        kept.groupBy(*keys)
        .agg(*kpi_partials())
        .select(*kpi_finals(keys))
        .orderBy(F.desc("total_shipments"), *[F.asc(k) for k in keys])
    )


def carrier_kpis_by_month(clean: DataFrame) -> DataFrame:
    """Carrier KPIs per calendar month (``yyyy-MM``) of estimated delivery."""
    with_month = clean.withColumn(
        "delivery_month", F.date_format(parse_ymd(F.col("est_delivery")), "yyyy-MM")
    )
    return carrier_kpis(with_month, extra_keys=("delivery_month",))


def carrier_kpis_with_sla(kpis: DataFrame, carriers: DataFrame) -> DataFrame:
    """KPI rows with the carrier dimension's name and SLA days (left join)."""
    dim = carriers.select(
        F.col("code").alias("carrier"), F.col("name").alias("carrier_name"), "sla_days"
    )
    return kpis.join(dim, "carrier", "left").select(
        "carrier", "carrier_name", "sla_days", "total_shipments", "otif_pct",
        "avg_delay_days", "total_revenue",
    )


def sla_breaches(clean: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per carrier with an SLA and delivery month: shipments and SLA breaches.

    A shipment breaches when its delay is above the carrier's ``sla_days``.
    The carrier dimension is joined after aggregating per (carrier, month,
    delay), so the join sees one row per distinct delay, not per shipment.
    """
    per_delay = (
        clean.where(F.col("carrier").isNotNull())
        .withColumn("delivery_month", F.date_format(parse_ymd(F.col("est_delivery")), "yyyy-MM"))
        .groupBy("carrier", "delivery_month", "delay_days")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dim = carriers.select(F.col("code").alias("carrier"), "sla_days")
    return (
        per_delay.join(dim, "carrier", "inner")
        .groupBy("carrier", "delivery_month", "sla_days")
        .agg(
            F.sum("n").cast("long").alias("shipments"),
            F.sum(F.when(F.col("delay_days") > F.col("sla_days"), F.col("n")).otherwise(0)).cast("long").alias("breaches"),
        )
        .withColumn("breach_pct", F.col("breaches") / F.col("shipments") * F.lit(100.0))
        .select("carrier", "delivery_month", "sla_days", "shipments", "breaches", "breach_pct")
    )


def route_stats(clean: DataFrame) -> DataFrame:
    """Per directed (origin, destination): count, mean delay, revenue, top carrier.

    Two aggregation steps without a join: first per (origin, destination,
    carrier), then per route, where the most used non-null carrier is the
    minimum of (-count, carrier), so ties go to the smallest code. Both
    steps combine partially on the map side, so a hub city that holds a
    large share of the rows does not overload one task.
    """
    per_carrier = (
        clean.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .groupBy("origin", "destination", "carrier")
        .agg(
            F.count(F.lit(1)).alias("n"),
            whole_sum(F.col("delay_days")).alias("delay_sum"),
            F.count("delay_days").alias("delay_n"),
            exact_sum(F.col("cost_usd")).alias("cost_sum"),
        )
    )
    top = F.min(
        F.when(F.col("carrier").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("carrier")))
    )
    per_route = per_carrier.groupBy("origin", "destination").agg(
        F.sum("n").alias("shipment_count"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("delay_n").alias("delay_n"),
        F.sum("cost_sum").alias("cost_sum"),
        top.alias("top"),
    )
    return per_route.select(
        "origin",
        "destination",
        F.concat(F.col("origin"), F.lit(" -> "), F.col("destination")).alias("route"),
        F.col("shipment_count").cast("long").alias("shipment_count"),
        round_half_even(F.col("delay_sum").cast("double") / F.col("delay_n"), 1).alias(
            "avg_delay_days"
        ),
        round_half_even(F.coalesce(F.col("cost_sum").cast("double"), F.lit(0.0)), 2).alias(
            "total_revenue"
        ),
        F.coalesce(F.col("top.carrier"), F.lit("Unknown")).alias("most_used_carrier"),
    )


def top_routes(routes: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` busiest routes; ties broken by origin, then destination.

    Planned as a take-ordered (per-partition top-k, then a merge), never a
    global sort.
    """
    if top_n < 0:
        raise ValueError(f"top_n must not be negative, got {top_n}")
    return (
        routes.orderBy(F.desc("shipment_count"), F.asc("origin"), F.asc("destination"))
        .limit(top_n)
        .select(*ROUTE_COLUMNS)
    )


def overall_kpis(clean: DataFrame) -> DataFrame:
    """One row of headline figures over every clean row; zeros when empty."""
    delivered_on_time = (F.lower(F.col("status")) == "delivered") & (F.col("delay_days") == 0)
    agg = clean.agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("cost_usd")).alias("cost_sum"),
        F.count_if(delivered_on_time).alias("on_time"),
        whole_sum(F.col("delay_days")).alias("delay_sum"),
        F.count("delay_days").alias("delay_n"),
    )
    return agg.select(
        F.col("n").alias("total_shipments"),
        round_half_even(F.coalesce(F.col("cost_sum").cast("double"), F.lit(0.0)), 2).alias(
            "total_revenue"
        ),
        F.coalesce(
            round_pct_tenths(F.try_divide(F.col("on_time").cast("double"), F.col("n")) * F.lit(100.0)),
            F.lit(0.0),
        ).alias("otif_pct"),
        F.coalesce(
            round_half_even(F.try_divide(F.col("delay_sum").cast("double"), F.col("delay_n")), 1),
            F.lit(0.0),
        ).alias("avg_delay_days"),
    )


def flagged_shipments(clean: DataFrame, threshold: int = 3) -> DataFrame:
    """Clean rows whose delay is strictly above ``threshold``, any status."""
    return clean.where(F.col("delay_days") > threshold).select(
        "shipment_id", "carrier", "status", "delay_days", "cost_usd"
    )


def input_gate(clean: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """One row ``passed, reason``: every required column present, then a row.

    The column check reads only the schema; the row check reads at most one
    row (a limit pushed into the scan), not the whole table.
    """
    spark = clean.sparkSession
    for name in required:
        if name not in clean.columns:
            return spark.createDataFrame(
                [(False, f"missing_column:{name}")], "passed boolean, reason string"
            )
    probe = clean.select(F.lit(1).alias("one")).limit(1).agg(F.count(F.lit(1)).alias("n"))
    return probe.select(
        (F.col("n") > 0).alias("passed"),
        F.when(F.col("n") == 0, F.lit("empty")).cast("string").alias("reason"),
    )


def delay_histogram_by_carrier(clean: DataFrame) -> DataFrame:
    """Rows per carrier and delay value, null carriers left out."""
    return (
        clean.where(F.col("carrier").isNotNull())
        .groupBy("carrier", "delay_days")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def route_kpis_by_carrier(clean: DataFrame) -> DataFrame:
    """Count, mean delay and revenue per (origin, destination, carrier)."""
    return (
        clean.where(
            F.col("origin").isNotNull() & F.col("destination").isNotNull() & F.col("carrier").isNotNull()
        )
        .groupBy("origin", "destination", "carrier")
        .agg(
            F.count(F.lit(1)).alias("shipment_count"),
            whole_sum(F.col("delay_days")).alias("delay_sum"),
            F.count("delay_days").alias("delay_n"),
            exact_sum(F.col("cost_usd")).alias("cost_sum"),
        )
        .select(
            "origin", "destination", "carrier", "shipment_count",
            round_half_even(F.col("delay_sum").cast("double") / F.col("delay_n"), 1).alias(
                "avg_delay_days"
            ),
            round_half_even(F.coalesce(F.col("cost_sum").cast("double"), F.lit(0.0)), 2).alias(
                "total_revenue"
            ),
        )
    )


def city_throughput(clean: DataFrame) -> DataFrame:
    """Outbound and inbound counts per city in one aggregation, no join.

    Each row contributes (origin, 1, 0) and (destination, 0, 1).
    """
    sides = F.array(
        F.struct(F.col("origin").alias("city"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("destination").alias("city"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )
    return (
        clean.select(F.inline(sides))
        .where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.sum("o").cast("long").alias("outbound"), F.sum("i").cast("long").alias("inbound"))
    )


def daily_status_counts(clean: DataFrame) -> DataFrame:
    """Rows per estimated delivery date and lower-cased status."""
    return (
        clean.select(
            parse_ymd(F.col("est_delivery")).alias("est_date"), F.lower("status").alias("status")
        )
        .groupBy("est_date", "status")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def approx_distinct_shipments_by_route(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per route (fixed-size state)."""
    return (
        clean.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .groupBy("origin", "destination")
        .agg(F.approx_count_distinct("shipment_id", rsd).alias("distinct_shipments"))
    )


def approx_delay_quantiles_by_carrier(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile delay per carrier from a mergeable sketch."""
    q = F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.where(F.col("carrier").isNotNull())
        .groupBy("carrier")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
        .select(
            "carrier",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
            "n",
        )
    )


def derive_order_shipments(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Stand-in shipments from the shared order tables, one per order.

    Carrier from the customer key, status from the order status, delay from
    the order key and cost from the total price; the join is on the
    customer key.
    """
    k = F.col("o_orderkey")
    cust = F.col("o_custkey") % 10
    joined = orders.join(customer, orders["o_custkey"] == customer["c_custkey"], "inner")
    return joined.select(
        F.concat(F.lit("SH"), F.lpad(k.cast("string"), 9, "0")).alias("shipment_id"),
        F.when(cust < 5, "DHL").when(cust < 8, "FEDEX").otherwise("BLUEDART").alias("carrier"),
        F.when(F.col("o_orderstatus") == "F", "delivered")
        .when(F.col("o_orderstatus") == "O", "in_transit")
        .otherwise("delayed")
        .alias("status"),
        F.greatest(k % 11 - 4, F.lit(0)).cast("long").alias("delay_days"),
        (F.floor(F.col("o_totalprice") * 2) / 100).cast("double").alias("cost_usd"),
    )
