"""Reference SQL (DuckDB) for the weather jobs, over the landed tables as views."""

# Each payload with its ten weather columns, the failing checks and validity.
VALIDATED_PAYLOADS_CTE = """
w AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
  FROM weather_payloads
),
x AS (
  SELECT *,
    doc IS NOT NULL
      AND coalesce(json_type(doc, '$.location'), 'OBJECT') = 'OBJECT'
      AND coalesce(json_type(doc, '$.current'), 'OBJECT') = 'OBJECT'
      AND coalesce(json_type(doc, '$.forecast'), 'OBJECT') = 'OBJECT'
      AND coalesce(json_type(doc, '$.forecast.forecastday[0]'), 'OBJECT') = 'OBJECT'
      AND coalesce(json_type(doc, '$.forecast.forecastday[0].day'), 'OBJECT') = 'OBJECT'
      AND coalesce(json_type(doc, '$.current.condition'), 'OBJECT') = 'OBJECT'
      AND coalesce(json_type(doc, '$.forecast.forecastday[0].day.condition'), 'OBJECT') = 'OBJECT' AS payload_ok,
    CASE WHEN json_type(doc, '$.location.name') IS NULL THEN 'Unknown'
         WHEN json_type(doc, '$.location.name') = 'VARCHAR' THEN doc ->> '$.location.name' END AS city_v,
    CASE WHEN json_type(doc, '$.current.temp_c') IS NULL THEN 0.0
         ELSE TRY_CAST(doc ->> '$.current.temp_c' AS DOUBLE) END AS temp_v,
    CASE WHEN json_type(doc, '$.current.condition.text') IS NULL THEN 'Unknown'
         WHEN json_type(doc, '$.current.condition.text') = 'VARCHAR' THEN doc ->> '$.current.condition.text' END AS cond_v,
    CASE WHEN json_type(doc, '$.current.humidity') IS NULL THEN 0.0
         ELSE TRY_CAST(doc ->> '$.current.humidity' AS DOUBLE) END AS hum_v,
    CASE WHEN json_type(doc, '$.current.wind_kph') IS NULL THEN 0.0
         ELSE TRY_CAST(doc ->> '$.current.wind_kph' AS DOUBLE) END AS wind_v
  FROM w
),
c AS (
  SELECT *,
    coalesce(temp_v BETWEEN -90 AND 60, false) AS temp_ok,
    coalesce(hum_v = floor(hum_v) AND hum_v BETWEEN 0 AND 100, false) AS hum_ok,
    coalesce(wind_v >= 0, false) AS wind_ok,
    city_v IS NOT NULL AS city_ok,
    cond_v IS NOT NULL AS cond_ok
  FROM x
),
validated AS (
  SELECT payload_id, city AS city_key, fetched_at,
    CASE WHEN NOT payload_ok THEN 'payload'
         ELSE nullif(concat_ws(';',
           CASE WHEN NOT temp_ok THEN 'temp_c' END, CASE WHEN NOT hum_ok THEN 'humidity_pct' END,
           CASE WHEN NOT wind_ok THEN 'wind_kph' END, CASE WHEN NOT city_ok THEN 'city' END,
           CASE WHEN NOT cond_ok THEN 'condition' END), '') END AS failed,
    CASE WHEN payload_ok AND city_ok THEN city_v END AS city,
    CASE WHEN payload_ok AND json_type(doc, '$.location.region') = 'VARCHAR' THEN doc ->> '$.location.region' END AS region,
    CASE WHEN payload_ok AND temp_ok THEN temp_v END AS temp_c,
    CASE WHEN payload_ok AND cond_ok THEN cond_v END AS condition,
    CASE WHEN payload_ok AND hum_ok THEN CAST(hum_v AS BIGINT) END AS humidity_pct,
    CASE WHEN payload_ok AND wind_ok THEN wind_v END AS wind_kph,
    CASE WHEN payload_ok THEN TRY_CAST(doc ->> '$.current.air_quality.pm2_5' AS DOUBLE) END AS pm2_5,
    CASE WHEN payload_ok THEN TRY_CAST(doc ->> '$.forecast.forecastday[0].day.maxtemp_c' AS DOUBLE) END AS tomorrow_max_c,
    CASE WHEN payload_ok THEN TRY_CAST(doc ->> '$.forecast.forecastday[0].day.mintemp_c' AS DOUBLE) END AS tomorrow_min_c,
    CASE WHEN payload_ok THEN doc ->> '$.forecast.forecastday[0].day.condition.text' END AS tomorrow_outlook
  FROM c
),
latest AS (
  SELECT * FROM validated WHERE failed IS NULL
  QUALIFY row_number() OVER (PARTITION BY city_key ORDER BY fetched_at DESC, payload_id DESC) = 1
)"""


def _with(body: str) -> str:
    return f"WITH {VALIDATED_PAYLOADS_CTE}\n{body}"


VALIDATE_WEATHER_PAYLOADS_SQL = _with("""
SELECT payload_id, city_key, fetched_at, failed IS NULL AS valid, failed, city, region, temp_c, condition,
       humidity_pct, wind_kph, pm2_5, tomorrow_max_c, tomorrow_min_c, tomorrow_outlook
FROM validated""")

WEATHER_REJECTION_COUNTS_SQL = _with("""
SELECT n.check_name, count(v.failed)::BIGINT AS payloads
FROM (VALUES ('payload'), ('temp_c'), ('humidity_pct'), ('wind_kph'), ('city'), ('condition')) AS n(check_name)
LEFT JOIN validated v ON list_contains(string_split(v.failed, ';'), n.check_name)
GROUP BY n.check_name""")

WEATHER_LATEST_BY_CITY_SQL = _with("""
SELECT city_key, payload_id, fetched_at, temp_c, condition, humidity_pct, wind_kph, pm2_5 FROM latest""")

# The dashboard: the payload of the requested city current at request time.
WEATHER_DASHBOARD_PANEL_SQL = _with("""
, pick AS (
  SELECT r.request_id, max({'f': p.fetched_at, 'id': p.payload_id}).id AS payload_id
  FROM weather_requests r JOIN weather_payloads p ON p.city = r.city AND p.fetched_at <= r.requested_at
  GROUP BY r.request_id
)
SELECT r.request_id, r.panel_id, r.position, r.city AS requested_city, k.payload_id,
       CASE WHEN v.failed IS NULL AND k.payload_id IS NOT NULL THEN v.city END AS city,
       CASE WHEN v.failed IS NULL AND k.payload_id IS NOT NULL THEN v.region END AS region,
       CASE WHEN v.failed IS NULL AND k.payload_id IS NOT NULL THEN v.temp_c END AS temp_c,
       CASE WHEN v.failed IS NULL AND k.payload_id IS NOT NULL THEN v.condition END AS condition,
       CASE WHEN v.failed IS NULL AND k.payload_id IS NOT NULL THEN v.humidity_pct END AS humidity_pct,
       CASE WHEN v.failed IS NULL AND k.payload_id IS NOT NULL THEN v.wind_kph END AS wind_kph,
       CASE WHEN v.failed IS NULL AND k.payload_id IS NOT NULL THEN v.pm2_5 END AS pm2_5,
       CASE WHEN v.failed IS NULL AND k.payload_id IS NOT NULL THEN v.tomorrow_max_c END AS tomorrow_max_c,
       CASE WHEN v.failed IS NULL AND k.payload_id IS NOT NULL THEN v.tomorrow_min_c END AS tomorrow_min_c,
       CASE WHEN v.failed IS NULL AND k.payload_id IS NOT NULL THEN v.tomorrow_outlook END AS tomorrow_outlook,
       CASE WHEN k.payload_id IS NULL THEN 'unknown_city' WHEN v.failed IS NOT NULL THEN 'invalid_payload' END AS skip_reason
FROM weather_requests r LEFT JOIN pick k ON k.request_id = r.request_id
LEFT JOIN validated v ON v.payload_id = k.payload_id""")

PANEL_COVERAGE_SQL = (
    "SELECT panel_id, count(*)::BIGINT AS requested, count_if(skip_reason IS NULL)::BIGINT AS succeeded FROM ("
    + WEATHER_DASHBOARD_PANEL_SQL
    + ") GROUP BY panel_id"
)


def _hub_sql() -> str:
    from cargopulse.plans.shipments_sql import JUDGED_SHIPMENTS_CTE

    return f"""WITH {JUDGED_SHIPMENTS_CTE},
{VALIDATED_PAYLOADS_CTE}
SELECT h.origin, h.in_transit, l.temp_c, l.condition, l.fetched_at
FROM (SELECT origin, count(*)::BIGINT AS in_transit FROM clean
      WHERE lower(status) = 'in_transit' AND origin IS NOT NULL GROUP BY origin) h
LEFT JOIN latest l ON l.city_key = h.origin"""


# In-transit clean shipments per origin with the latest valid weather there.
HUB_WEATHER_WATCH_SQL = _hub_sql()


def _delay_sql() -> str:
    from cargopulse.plans.shipments_sql import JUDGED_SHIPMENTS_CTE

    return f"""WITH {JUDGED_SHIPMENTS_CTE},
{VALIDATED_PAYLOADS_CTE},
arrivals AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, src_file DESC, line_no DESC) = 1
),
daily AS (
  SELECT city_key, CAST(fetched_at AS DATE) AS day, condition FROM validated WHERE failed IS NULL
  QUALIFY row_number() OVER (PARTITION BY city_key, CAST(fetched_at AS DATE) ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT d.condition, count(*)::BIGINT AS shipments, count_if(a.delay_days > 0)::BIGINT AS late, avg(a.delay_days) AS avg_delay_days
FROM arrivals a LEFT JOIN daily d ON d.city_key = a.destination AND d.day = a.est_date
GROUP BY d.condition"""


# Delay by the latest valid weather at the destination on the delivery day.
DELAY_BY_WEATHER_SQL = _delay_sql()
