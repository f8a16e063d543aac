"""Weather payloads: flatten, range-check and pick the latest per city.

A payload is ``{location, current, forecast}``. It flattens to ten columns;
``else`` defaults apply to absent keys only. A payload fails as a whole
when it is not a JSON object or when ``location``, ``current``,
``forecast``, the first forecast day, its ``day`` or either ``condition``
is present but not an object (an explicit null included). Otherwise each
range check fails on its own: ``temp_c`` in [-90, 60], ``humidity_pct`` a
whole number in [0, 100], ``wind_kph`` at least 0, ``city`` and
``condition`` present. Numeric text counts as its number.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from cargopulse.functions import json as J
from cargopulse.functions.dates import parse_ymd, utc_date

WEATHER_COLUMNS = (
    "city", "region", "temp_c", "condition", "humidity_pct", "wind_kph", "pm2_5",
    "tomorrow_max_c", "tomorrow_min_c", "tomorrow_outlook",
)

CHECK_NAMES = ("payload", "temp_c", "humidity_pct", "wind_kph", "city", "condition")

TEMP_MIN, TEMP_MAX = -90.0, 60.0
HUMIDITY_MIN, HUMIDITY_MAX = 0.0, 100.0


def _object_or_absent(x: Column) -> Column:
    return J.is_absent(x) | J.is_object(x)


#: Values read from a payload: column, JSON path, reader, and what counts if the key is absent.
_DAY = "$.forecast.forecastday[0].day"
READINGS = (
    ("_city", "$.location.name", J.as_text, "Unknown"),
    ("region", "$.location.region", J.as_text, None),
    ("temp_c", "$.current.temp_c", J.as_double, 0.0),
    ("condition", "$.current.condition.text", J.as_text, "Unknown"),
    ("humidity_pct", "$.current.humidity", J.as_double, 0.0),
    ("wind_kph", "$.current.wind_kph", J.as_double, 0.0),
    ("pm2_5", "$.current.air_quality.pm2_5", J.as_double, None),
    ("tomorrow_max_c", f"{_DAY}.maxtemp_c", J.as_double, None),
    ("tomorrow_min_c", f"{_DAY}.mintemp_c", J.as_double, None),
    ("tomorrow_outlook", f"{_DAY}.condition.text", J.as_text, None),
)

#: Parts of a payload that must be objects where they are present.
OBJECTS = ("$.location", "$.current", "$.current.condition", "$.forecast", "$.forecast.forecastday[0]", _DAY, f"{_DAY}.condition")


def assess_payloads(payloads: DataFrame) -> DataFrame:
    """Add the ten weather columns, ``failed`` and ``valid`` to each payload.

    ``failed`` is null when valid, ``payload`` when the body is unusable, or
    the failing checks joined with ';'. A column whose check fails is null.

    Every value is read once, in a projection of its own, and only then
    checked: Spark keeps projections apart whose results are used repeatedly.
    """
    body = F.col("_body")
    usable = reduce(lambda a, b: a & b, (_object_or_absent(J.field(body, path)) for path in OBJECTS), body.isNotNull())
    fields = [J.field(body, path).alias(name) for name, path, _, _ in READINGS]
    parsed = payloads.select(F.struct(*payloads.columns).alias("_payload"), J.parse_object(F.col("body")).alias("_body"))
    found = parsed.select("_payload", usable.alias("_usable"), *fields)

    def value(name: str, read: Callable[[Column], Column], default: object) -> Column:
        x = read(F.col(name))
        return x if default is None else F.when(J.is_absent(F.col(name)), F.lit(default)).otherwise(x)

    read = found.select("_payload", "_usable", *(value(name, read, default).alias(name) for name, _, read, default in READINGS))
    temp, humidity, wind = F.col("temp_c"), F.col("humidity_pct"), F.col("wind_kph")
    checks = {
        "temp_c": temp.between(TEMP_MIN, TEMP_MAX),
        "humidity_pct": (humidity == F.floor(humidity)) & humidity.between(HUMIDITY_MIN, HUMIDITY_MAX),
        "wind_kph": wind >= 0,
        "city": F.col("_city").isNotNull(),
        "condition": F.col("condition").isNotNull(),
    }
    failed = F.concat_ws(";", *(F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks.items()))
    kept = {name: F.when(F.col("_usable") & checks.get(name.removeprefix("_"), F.lit(True)), F.col(name)) for name, _, _, _ in READINGS}
    kept["humidity_pct"] = kept["humidity_pct"].cast("long")
    return read.select(
        "_payload.*",
        F.when(~F.col("_usable"), F.lit("payload")).otherwise(F.nullif(failed, F.lit(""))).alias("failed"),
        *(column.alias("city_value" if name == "_city" else name) for name, column in kept.items()),
    ).withColumn("valid", F.col("failed").isNull())


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Each payload with its city key, validity, failed checks and ten weather columns."""
    assessed = assess_payloads(payloads)
    return assessed.select(
        "payload_id", F.col("city").alias("city_key"), "fetched_at", "valid", "failed",
        F.col("city_value").alias("city"),
        *WEATHER_COLUMNS[1:],
    )


def rejection_counts(validated: DataFrame) -> DataFrame:
    """Payloads failing each check, zero counts included."""
    names = F.split(F.col("failed"), ";")
    counts = validated.agg(
        *[F.count_if(F.coalesce(F.array_contains(names, n), F.lit(False))).alias(n) for n in CHECK_NAMES]
    )
    return counts.unpivot([], list(CHECK_NAMES), "check_name", "payloads")


LATEST_COLUMNS = ("payload_id", "fetched_at", "temp_c", "condition", "humidity_pct", "wind_kph", "pm2_5")


def latest_valid_by_city(validated: DataFrame) -> DataFrame:
    """Per city key, the valid payload with the latest fetch (ties: larger id).

    A ``max`` over an ordered struct, partially aggregated per map task.
    Invalid payloads enter the maximum as nulls, which it ignores, rather
    than through a filter that Spark would evaluate as a second copy of the
    whole payload check.
    """
    ordered = F.struct(
        "fetched_at", "payload_id", *[c for c in LATEST_COLUMNS if c not in ("fetched_at", "payload_id")]
    )
    best = F.max(F.when(F.col("valid"), ordered)).alias("best")
    return (
        validated.groupBy("city_key")
        .agg(best)
        .where(F.col("best").isNotNull())
        .select("city_key", *[F.col(f"best.{c}").alias(c) for c in LATEST_COLUMNS])
    )


def latest_payload_asof(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """For each request, the payload of its city fetched at or before it.

    An as-of join without pairing rows. Payloads and requests of a city and
    minute are ordered by time, payloads first on ties, and a running maximum
    of (fetched_at, payload_id) gives each request the latest payload of its
    minute. Running maxima over the city's minutes of an hour, and over its
    hours, add the latest payload before that minute. Work is linear in the
    rows, and a busy hour of one city spreads over as many tasks as it has
    minutes. Returns ``request_id, payload_id`` (null when no payload
    qualifies).
    """
    key_type = "struct<fetched_at:timestamp,payload_id:bigint>"
    minute = lambda time: F.floor(F.unix_seconds(time) / 60).alias("minute")
    p = payloads.where(F.col("city").isNotNull()).select(
        "city", minute("fetched_at"), F.col("fetched_at").alias("ts"), F.struct("fetched_at", "payload_id").alias("key"), F.lit(None).cast("bigint").alias("request_id")
    )
    r = requests.select("city", minute("requested_at"), F.col("requested_at").alias("ts"), F.lit(None).cast(key_type).alias("key"), "request_id")
    both = p.unionByName(r)

    def before(*group: str) -> WindowSpec:
        return Window.partitionBy("city", *group).rowsBetween(Window.unboundedPreceding, -1)

    # Payloads have no request_id, and nulls come first.
    so_far = Window.partitionBy("city", "minute").orderBy("ts", "request_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.withColumn("same", F.max("key").over(so_far)).where(F.col("request_id").isNotNull()).select("request_id", "city", "minute", "same")

    minutes = both.groupBy("city", "minute").agg(F.max("key").alias("latest")).withColumn("hour", F.floor(F.col("minute") / 60))
    hours = minutes.groupBy("city", "hour").agg(F.max("latest").alias("latest"))
    hours = hours.select("city", "hour", F.max("latest").over(before().orderBy("hour")).alias("earlier_hours"))
    earlier = minutes.withColumn("earlier_minutes", F.max("latest").over(before("hour").orderBy("minute"))).join(hours, ["city", "hour"])
    earlier = earlier.select("city", "minute", F.greatest("earlier_minutes", "earlier_hours").alias("earlier"))
    chosen = within.join(earlier, ["city", "minute"], "left")
    return chosen.select("request_id", F.greatest("same", "earlier")["payload_id"].alias("payload_id"))


def dashboard_panel(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each request with the flattened latest payload, or a skip reason."""
    picks = latest_payload_asof(requests, payloads)
    shown = payloads.select("payload_id", "body").join(picks.select("payload_id").distinct(), "payload_id", "left_semi")
    assessed = assess_payloads(shown).select(
        "payload_id", "failed", F.col("city_value").alias("city"), *WEATHER_COLUMNS[1:]
    )
    asked = requests.select(
        "request_id", "panel_id", "position", F.col("city").alias("requested_city")
    )
    joined = asked.join(picks, "request_id", "left").join(assessed, "payload_id", "left")
    skip = F.when(F.col("payload_id").isNull(), F.lit("unknown_city")).when(
        F.col("failed").isNotNull(), F.lit("invalid_payload")
    )
    ok = skip.isNull()
    return joined.select(
        "request_id", "panel_id", "position", "requested_city", "payload_id",
        *[F.when(ok, F.col(c)).alias(c) for c in WEATHER_COLUMNS],
        skip.alias("skip_reason"),
    )


def panel_coverage(panel: DataFrame) -> DataFrame:
    """Requested and succeeded requests per panel."""
    return panel.groupBy("panel_id").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("skip_reason").isNull()).alias("succeeded"),
    )


def hub_weather(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """In-transit clean shipments per origin with the latest valid weather there."""
    hubs = (
        clean.where((F.lower("status") == "in_transit") & F.col("origin").isNotNull())
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("in_transit"))
    )
    weather = latest.select(F.col("city_key").alias("origin"), "temp_c", "condition", "fetched_at")
    return hubs.join(weather, "origin", "left").select(
        "origin", "in_transit", "temp_c", "condition", "fetched_at"
    )


def delay_by_condition(shipments: DataFrame, validated: DataFrame, session_tz: str) -> DataFrame:
    """Shipments, late ones and mean delay per weather condition at the destination on the delivery day.

    The weather is the latest valid payload of that city and UTC day. Both
    sides are reduced to one row a city and day before they are joined, so a
    busy destination does not burden one task. Shipments without a payload
    form the row with a null condition.
    """
    day = utc_date(F.col("fetched_at"), session_tz).alias("day")
    reading = F.max(F.when(F.col("valid"), F.struct("fetched_at", "payload_id", "condition"))).alias("reading")
    daily = validated.groupBy(F.col("city_key").alias("destination"), day).agg(reading)
    delay = F.col("delay_days").cast("decimal(38,0)")
    arrivals = shipments.groupBy("destination", parse_ymd(F.col("est_delivery")).alias("day")).agg(
        F.count("*").alias("shipments"), F.count_if(F.col("delay_days") > 0).alias("late"), F.sum(delay).alias("days"), F.count("delay_days").alias("n")
    )
    return (
        arrivals.join(daily, ["destination", "day"], "left")
        .groupBy("reading.condition")
        .agg(
            F.sum("shipments").alias("shipments"),
            F.sum("late").alias("late"),
            F.try_divide(F.sum("days").cast("double"), F.sum("n")).alias("avg_delay_days"),
        )
    )
