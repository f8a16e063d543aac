"""Reference SQL (DuckDB) for the envelope jobs, over the landed tables as views."""

# One row per shipment element with its 18 flat columns.
FLAT_SHIPMENTS_CTE = """
env AS (
  SELECT envelope_id, received_at, body AS doc FROM shipment_envelopes
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.shipments') = 'ARRAY'
),
el AS (
  SELECT envelope_id, received_at, position,
         json_extract(doc, '$.shipments[' || position || ']') AS s
  FROM (SELECT envelope_id, received_at, doc,
               unnest(range(json_array_length(doc, '$.shipments')::BIGINT))::INT AS position FROM env)
),
flat AS (
  SELECT envelope_id, received_at, position,
    s ->> '$.id' AS shipment_id,
    s ->> '$.reference' AS reference,
    s ->> '$.status.code' AS status_code,
    s ->> '$.status.updated_at' AS status_updated_at,
    s ->> '$.carrier.name' AS carrier_name,
    s ->> '$.carrier.code' AS carrier_code,
    s ->> '$.carrier.service_type' AS service_type,
    s ->> '$.route.origin.city' AS origin_city,
    s ->> '$.route.origin.state' AS origin_state,
    s ->> '$.route.destination.city' AS destination_city,
    s ->> '$.route.destination.state' AS destination_state,
    TRY_CAST(s ->> '$.route.distance_km' AS BIGINT) AS distance_km,
    s ->> '$.route.estimated_delivery' AS estimated_delivery,
    TRY_CAST(s ->> '$.charges.base' AS DOUBLE) AS base_charge,
    CASE WHEN json_type(s, '$.charges.fuel_surcharge') IS NULL
         THEN 0.0 ELSE TRY_CAST(s ->> '$.charges.fuel_surcharge' AS DOUBLE) END AS fuel_surcharge,
    TRY_CAST(s ->> '$.charges.gst' AS DOUBLE) AS gst_charge,
    TRY_CAST(s ->> '$.charges.total' AS DOUBLE) AS total_charge,
    CASE WHEN json_type(s, '$.delay_days') IS NULL THEN 0
         ELSE TRY_CAST(s ->> '$.delay_days' AS BIGINT) END AS delay_days
  FROM el
),
latest AS (
  SELECT * FROM flat WHERE shipment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY received_at DESC, envelope_id DESC, position) = 1
)"""


def _with(body: str) -> str:
    return f"WITH {FLAT_SHIPMENTS_CTE}\n{body}"


FLATTEN_ENVELOPE_FEED_SQL = _with("""
SELECT envelope_id, position, shipment_id, reference, status_code, status_updated_at, carrier_name,
       carrier_code, service_type, origin_city, origin_state, destination_city, destination_state,
       distance_km, estimated_delivery, base_charge, fuel_surcharge, gst_charge, total_charge, delay_days
FROM flat""")

SHIPMENT_PREVIEW_SQL = _with(
    "SELECT envelope_id, position, shipment_id, carrier_code, status_code, origin_city, total_charge FROM flat"
)

ENVELOPE_STATUS_COUNTS_SQL = _with("""
SELECT carrier_code, upper(status_code) AS status, count(*)::BIGINT AS row_count,
       count(DISTINCT shipment_id)::BIGINT AS shipments
FROM flat GROUP BY carrier_code, upper(status_code)""")

DEDUPE_ENVELOPE_SHIPMENTS_SQL = _with("""
SELECT shipment_id, envelope_id, position, received_at, status_code, carrier_code, estimated_delivery,
       total_charge, delay_days
FROM latest""")

ENVELOPE_ROUTE_CHARGES_SQL = _with("""
SELECT origin_city, destination_city, count(*)::BIGINT AS shipments,
       printf('%.2f', coalesce(sum(total_charge::DECIMAL(38,10))::DOUBLE, 0.0))::DOUBLE AS total_charge,
       CASE WHEN count(distance_km) > 0
            THEN printf('%.1f', sum(distance_km)::DOUBLE / count(distance_km))::DOUBLE END AS avg_distance_km
FROM latest WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL
GROUP BY origin_city, destination_city""")

ENVELOPE_QUARANTINE_SQL = """
SELECT envelope_id, received_at, reason FROM (
  SELECT envelope_id, received_at,
    CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
         WHEN json_type(body, '$.shipments') IS NULL OR json_type(body, '$.shipments') = 'NULL' THEN 'no_shipments'
         WHEN json_type(body, '$.shipments') <> 'ARRAY' THEN 'not_a_list'
         WHEN json_array_length(body, '$.shipments') = 0 THEN 'empty_shipments' END AS reason
  FROM shipment_envelopes
) WHERE reason IS NOT NULL"""

# The streamed flat table keeps a subset of the columns.
STREAMED_FLAT_ENVELOPES_SQL = _with("""
SELECT envelope_id, position, shipment_id, status_code, carrier_code, origin_city, destination_city,
       total_charge, fuel_surcharge, delay_days
FROM flat""")

_EVENTS = """
, ev AS (
  SELECT envelope_id, position, s, s ->> '$.id' AS shipment_id,
         unnest(range(json_array_length(s, '$.events')::BIGINT))::INT AS event_index
  FROM el WHERE json_type(s, '$.events') = 'ARRAY'
)
, events AS (
  SELECT envelope_id, position, event_index, shipment_id,
         json_extract(s, '$.events[' || event_index || ']') ->> '$.ts' AS ts,
         json_extract(s, '$.events[' || event_index || ']') ->> '$.location' AS location,
         json_extract(s, '$.events[' || event_index || ']') ->> '$.type' AS event_type
  FROM ev
)"""

SHIPMENT_EVENT_ROWS_SQL = _with(_EVENTS + "SELECT * FROM events")

TRACKING_ORDER_ERRORS_SQL = _with(_EVENTS + r"""
, timed AS (
  SELECT *, CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN TRY_CAST(ts AS TIMESTAMP) END AS event_time FROM events
),
paired AS (
  SELECT *, lag(event_type) OVER w AS previous_type, lag(event_time) OVER w AS previous_time
  FROM timed WINDOW w AS (PARTITION BY envelope_id, position ORDER BY event_index)
)
SELECT envelope_id, position, shipment_id, event_index, event_type, ts, previous_type,
       CASE WHEN upper(previous_type) = 'DELIVERED' THEN 'after_delivered'
            WHEN upper(event_type) = 'PICKUP' AND event_index > 0 THEN 'late_pickup'
            WHEN event_time < previous_time THEN 'back_in_time' END AS reason
FROM paired WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY envelope_id, position ORDER BY event_index) = 1""")

CHARGE_DISCREPANCIES_SQL = _with("""
SELECT * FROM (
  SELECT shipment_id, carrier_code, base_charge, fuel_surcharge, gst_charge, total_charge,
         coalesce(base_charge, 0) + coalesce(fuel_surcharge, 0) + coalesce(gst_charge, 0) AS expected_total,
         total_charge - expected_total AS difference
  FROM latest
) WHERE abs(difference) > 0.005""")
