"""Shipment data quality: strip landed text, apply five rules, split rows.

A landed shipment line has nine text fields. Values that are exactly a
missing-value token become null, the rest lose outer Unicode white space,
and five rules each add at most one code to ``rejection_reasons``:

1. ``MISSING_SHIPMENT_ID``: id null or empty.
2. ``INVALID_EMAIL``: not ``local@domain.suffix`` in ASCII.
3. ``INVALID_COST``: not a number, below 0 or above 10000 (null and nan pass).
4. ``INVALID_DELIVERY_DATE`` when not a real year-month-day date, else
   ``FUTURE_DELIVERY_DATE`` when after the ``as_of`` day.
5. ``INVALID_DELAY`` when not a finite number, else ``NEGATIVE_DELAY`` when
   its value truncated toward zero is below 0.

Everything is one narrow projection: no shuffle, no Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargopulse.functions.dates import parse_ymd, utc_date
from cargopulse.functions.numbers import is_nan_text, parse_number
from cargopulse.functions.text import null_missing, strip_text
from cargopulse.sources.tables import SHIPMENT_CSV_FIELDS

# The seven rejection codes, in the order rules are evaluated.
REJECTION_CODES = (
    "MISSING_SHIPMENT_ID",
    "INVALID_EMAIL",
    "INVALID_COST",
    "INVALID_DELIVERY_DATE",
    "FUTURE_DELIVERY_DATE",
    "INVALID_DELAY",
    "NEGATIVE_DELAY",
)

# local@domain.suffix: local of letters, digits and ._%+-, domain of letters,
# digits and .-, suffix of two or more letters.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

COST_MIN, COST_MAX = 0.0, 10000.0

REQUIRED_REPORT_COLUMNS = (
    "shipment_id", "carrier", "status", "delay_days", "cost_usd", "origin", "destination",
)


def _as_of_lit(as_of: _dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def strip_fields(df: DataFrame, columns: tuple[str, ...] = SHIPMENT_CSV_FIELDS) -> DataFrame:
    """Null the missing-value tokens, then strip outer white space.

    Idempotent: stripping a stripped table changes nothing.
    """
    cols = set(columns)
    return df.select(
        *[
            strip_text(null_missing(F.col(c))).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def rule_missing_id(shipment_id: Column) -> Column:
    """MISSING_SHIPMENT_ID when the id is null or empty."""
    return F.when(shipment_id.isNull() | (shipment_id == ""), F.lit("MISSING_SHIPMENT_ID"))


def rule_email(email: Column) -> Column:
    """INVALID_EMAIL unless the value is an ASCII local@domain.suffix address."""
    return F.when(~F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False)), F.lit("INVALID_EMAIL"))


def rule_cost(cost: Column) -> Column:
    """INVALID_COST unless the cost is null, nan, or a number in [0, 10000]."""
    value = parse_number(cost)
    ok = (
        cost.isNull()
        | is_nan_text(cost)
        | (value.isNotNull() & (value >= COST_MIN) & (value <= COST_MAX))
    )
    return F.when(~ok, F.lit("INVALID_COST"))


def rule_delivery_date(est_delivery: Column, as_of: Column) -> Column:
    """INVALID_DELIVERY_DATE for a non-date, else FUTURE_DELIVERY_DATE after ``as_of``."""
    day = parse_ymd(est_delivery)
    return F.when(day.isNull(), F.lit("INVALID_DELIVERY_DATE")).when(
        day > as_of, F.lit("FUTURE_DELIVERY_DATE")
    )


def rule_delay(delay: Column) -> Column:
    """INVALID_DELAY for a non-finite value, else NEGATIVE_DELAY below 0 after truncation."""
    value = parse_number(delay)
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(~finite, F.lit("INVALID_DELAY")).when(
        _trunc(value) < 0, F.lit("NEGATIVE_DELAY")
    )


def _trunc(value: Column) -> Column:
    """Truncate a double toward zero, as a double."""
    return F.when(value < 0, F.ceil(value)).otherwise(F.floor(value)).cast("double")


def typed_cost(cost: Column) -> Column:
    """Cost text as a double; null for null, nan text and non-numbers."""
    return parse_number(cost)


def typed_delay(delay: Column) -> Column:
    """Delay text truncated toward zero, as a long."""
    value = parse_number(delay)
    return F.when(value < 0, F.ceil(value)).otherwise(F.floor(value)).try_cast("long")


def rejection_reasons(as_of: _dt.date | str | None = None) -> Column:
    """The ';'-joined codes of the five rules over stripped fields."""
    day = _as_of_lit(as_of)
    return F.concat_ws(
        ";",
        rule_missing_id(F.col("shipment_id")),
        rule_email(F.col("carrier_email")),
        rule_cost(F.col("cost_usd")),
        rule_delivery_date(F.col("est_delivery"), day),
        rule_delay(F.col("delay_days")),
    )


def assess_shipments(raw: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Every landed row, stripped, with its ``rejection_reasons`` ('' if clean).

    Columns other than the nine shipment fields pass through unchanged.
    """
    return strip_fields(raw).withColumn("rejection_reasons", rejection_reasons(as_of))


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    A plain ``where`` on a computed column is pushed below the projection
    that computes it, so every strip and regex of the rules would run twice
    per row. Selecting through a generator keeps the rule projection as the
    only place they run: each row yields a one-element array or nothing.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))))


def type_clean(clean_text: DataFrame) -> DataFrame:
    """Clean rows with cost as a double and delay as a long."""
    return clean_text.withColumn("delay_days", typed_delay(F.col("delay_days"))).withColumn(
        "cost_usd", typed_cost(F.col("cost_usd"))
    )


def clean_rows(assessed: DataFrame) -> DataFrame:
    """Rows with no reason, without the reasons column, cost and delay typed."""
    columns = [c for c in assessed.columns if c != "rejection_reasons"]
    return type_clean(rows_where(assessed, F.col("rejection_reasons") == "", columns))


def rejected_rows(assessed: DataFrame) -> DataFrame:
    """Rows with at least one reason, all text, with the reasons."""
    return rows_where(assessed, F.col("rejection_reasons") != "", assessed.columns)


def clean_shipments(raw: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Typed clean rows straight from landed rows."""
    return clean_rows(assess_shipments(raw, as_of))


def quality_summary(assessed: DataFrame) -> DataFrame:
    """One row: total, clean and rejected counts."""
    is_clean = F.col("rejection_reasons") == ""
    return assessed.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(is_clean).alias("clean_count"),
        F.count_if(~is_clean).alias("rejected_count"),
    )


def rejection_code_counts(assessed: DataFrame) -> DataFrame:
    """Rows carrying each of the seven codes, zero counts included.

    One pass with seven conditional counts; the single-row result is then
    unpivoted, so no shuffle of the input is needed beyond the partial
    aggregate.
    """
    codes = F.split(F.col("rejection_reasons"), ";")
    counts = assessed.agg(
        *[F.count_if(F.array_contains(codes, code)).alias(code) for code in REJECTION_CODES]
    )
    return counts.unpivot([], list(REJECTION_CODES), "code", "row_count")


def rejection_rate_by_file(assessed: DataFrame) -> DataFrame:
    """Rows, rejected rows and rejected share per source file."""
    rejected = F.col("rejection_reasons") != ""
    return (
        assessed.groupBy("src_file")
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(rejected).alias("rejected_rows"))
        .withColumn("rejected_pct", F.col("rejected_rows") / F.col("total_rows") * F.lit(100.0))
    )


def rejection_codes_by_carrier(assessed: DataFrame) -> DataFrame:
    """Per carrier value (null its own group) and code, rows carrying it."""
    reasons = F.col("rejection_reasons")
    return (
        assessed.select("carrier", F.explode(F.when(reasons != "", F.split(reasons, ";"))).alias("code"))
        .groupBy("carrier", "code")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Rows stored more than once with identical content, and their count.

    Grouping treats two nulls as equal, as the comparison requires.
    """
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("src_file", "line_no", "landed_at", "shipment_id", "copies")
    )


FILE_DATE_PATTERN = r"^ship_([0-9]{8})"


def late_landed_files(raw: DataFrame, session_tz: str, max_lag_days: int = 2) -> DataFrame:
    """(file, landing) pairs landing more than ``max_lag_days`` after the name's date."""
    digits = F.regexp_extract(F.col("src_file"), FILE_DATE_PATTERN, 1)
    file_date = F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
    pairs = (
        raw.groupBy("src_file", "landed_at")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("file_date", file_date)
        .where(F.col("file_date").isNotNull())
        .withColumn(
            "lag_days",
            F.datediff(utc_date(F.col("landed_at"), session_tz), F.col("file_date")).cast("long"),
        )
        .where(F.col("lag_days") > max_lag_days)
    )
    return pairs.select("src_file", "landed_at", "file_date", "lag_days", "row_count")


def latest_clean_by_id(clean: DataFrame) -> DataFrame:
    """One row per shipment id: the version with the latest landing.

    Ties go to the larger ``src_file``, then the larger ``line_no``. The
    choice is a ``max`` over a struct ordered by those keys, which Spark
    aggregates partially on each map task, so a shipment id landed many
    times never gathers all its versions in one task.
    """
    order_keys = ["landed_at", "src_file", "line_no"]
    payload = [c for c in clean.columns if c not in order_keys and c != "shipment_id"]
    best = F.max(F.struct(*[F.col(c) for c in order_keys + payload])).alias("best")
    return clean.where(F.col("shipment_id").isNotNull()).groupBy("shipment_id").agg(best).select(
        "shipment_id", *[F.col(f"best.{c}").alias(c) for c in order_keys + payload]
    )


def status_regressions(clean: DataFrame) -> DataFrame:
    """Shipments reported delivered and later landed with another status.

    One aggregation per shipment id: the first landing that says
    ``delivered`` (lower-cased) and the latest landing that says anything
    else (ties to the larger ``src_file``, then ``line_no``). A shipment
    regressed when that latest other landing comes after the first
    delivered one. Both parts combine partially on each map task, so a
    shipment restated many times is never gathered in one task.
    """
    delivered = F.lower(F.col("status")) == "delivered"
    other = F.struct("landed_at", "src_file", "line_no", "status")
    per_id = (
        clean.where(F.col("shipment_id").isNotNull() & F.col("status").isNotNull())
        .groupBy("shipment_id")
        .agg(
            F.min(F.when(delivered, F.col("landed_at"))).alias("delivered_at"),
            F.max(F.when(~delivered, other)).alias("later"),
        )
    )
    return per_id.where(F.col("later.landed_at") > F.col("delivered_at")).select(
        "shipment_id",
        "delivered_at",
        F.col("later.landed_at").alias("regressed_at"),
        F.col("later.status").alias("regressed_status"),
        F.col("later.src_file").alias("src_file"),
    )


def outstanding_rejections(assessed: DataFrame) -> DataFrame:
    """Per shipment id, the rejected rows that no later clean landing corrects.

    Rows are first reduced to one per id and landing, so an id that was landed
    very often, or the many rows without an id, reach the window as few rows.
    Rows with a null or empty id cannot be corrected and share a null id.
    """
    rejected = F.col("rejection_reasons") != ""
    row = F.struct("src_file", "line_no", "rejection_reasons")
    per_landing = (
        assessed.groupBy(F.when(F.col("shipment_id") != "", F.col("shipment_id")).alias("shipment_id"), "landed_at")
        .agg(
            F.count_if(rejected).alias("rejected_rows"),
            F.max(F.when(rejected, row)).alias("row"),
            F.max(F.when(~rejected, F.col("landed_at"))).alias("clean_at"),
        )
        .withColumn("clean_at", F.max("clean_at").over(Window.partitionBy("shipment_id")))
    )
    corrected = F.coalesce(F.col("clean_at") > F.col("landed_at"), F.lit(False))
    return (
        per_landing.where((F.col("rejected_rows") > 0) & ~corrected)
        .groupBy("shipment_id")
        .agg(
            F.sum("rejected_rows").alias("rejected_rows"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.max(F.struct("landed_at", "row"))["row"]["rejection_reasons"].alias("rejection_reasons"),
        )
    )


def status_history(clean: DataFrame) -> DataFrame:
    """Periods in which a shipment's lower-cased status and delay stayed the same.

    One version counts per id and landing: the larger ``src_file``, then the
    larger ``line_no``. A period ends where the next one starts; the last one
    is open.
    """
    version = F.struct("src_file", "line_no", F.lower("status").alias("status"), "delay_days")
    versions = clean.groupBy("shipment_id", "landed_at").agg(F.max(version).alias("v"))
    versions = versions.select("shipment_id", "landed_at", F.struct("v.status", "v.delay_days").alias("state"))
    in_order = Window.partitionBy("shipment_id").orderBy("landed_at")
    changed = versions.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(
        "shipment_id",
        "state.status",
        "state.delay_days",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"),
    )
