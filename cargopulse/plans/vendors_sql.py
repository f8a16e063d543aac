"""Reference SQL (DuckDB) for the vendor-reply jobs, over the landed tables as views."""

_STATUS_MAP = (
    "CASE upper({x}) WHEN 'IN_TRANSIT' THEN 'in_transit' WHEN 'DELAYED' THEN 'delayed' "
    "WHEN 'DELIVERED' THEN 'delivered' ELSE 'unknown' END"
)

# Replies once per reply_id, each normalised and marked usable or not.
NORMALISED_REPLIES_CTE = f"""
r AS (SELECT * FROM vendor_replies QUALIFY row_number() OVER (PARTITION BY reply_id ORDER BY received_at) = 1),
p AS (
  SELECT *, CASE WHEN error IS NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
  FROM r
),
n AS (
  SELECT *,
    coalesce(obj IS NOT NULL AND CASE vendor
      WHEN 'vendor_a' THEN json_type(obj, '$.id') = 'VARCHAR'
                       AND coalesce(json_type(obj, '$.current_status'), 'VARCHAR') = 'VARCHAR'
      WHEN 'vendor_b' THEN coalesce(json_type(obj, '$.shipmentRef'), 'VARCHAR') = 'VARCHAR'
                       AND coalesce(json_type(obj, '$.trackingState'), 'VARCHAR') = 'VARCHAR'
      WHEN 'vendor_c' THEN coalesce(json_type(obj, '$.shipment'), 'OBJECT') = 'OBJECT'
                       AND coalesce(json_type(obj, '$.shipment.state'), 'OBJECT') = 'OBJECT'
                       AND coalesce(json_type(obj, '$.shipment.identifier'), 'VARCHAR') = 'VARCHAR'
                       AND coalesce(json_type(obj, '$.shipment.state.code'), 'VARCHAR') = 'VARCHAR'
      ELSE false END, false) AS usable,
    CASE vendor
      WHEN 'vendor_a' THEN obj ->> '$.id'
      WHEN 'vendor_b' THEN coalesce(obj ->> '$.shipmentRef', 'unknown')
      WHEN 'vendor_c' THEN coalesce(obj ->> '$.shipment.identifier', 'unknown') END AS sid,
    CASE vendor
      WHEN 'vendor_a' THEN coalesce(obj ->> '$.current_status', 'unknown')
      WHEN 'vendor_b' THEN {_STATUS_MAP.format(x="coalesce(obj ->> '$.trackingState', 'UNKNOWN')")}
      WHEN 'vendor_c' THEN {_STATUS_MAP.format(x="coalesce(obj ->> '$.shipment.state.code', 'UNKNOWN')")} END AS st
  FROM p
),
fanin AS (
  SELECT reply_id, query_id, request_id, sid AS shipment_id, vendor AS source_vendor,
         st AS normalised_status, payload AS raw, received_at
  FROM n WHERE usable
),
latest AS (
  SELECT request_id, source_vendor, normalised_status, reply_id, received_at FROM fanin
  QUALIFY row_number() OVER (PARTITION BY request_id, source_vendor ORDER BY received_at DESC, reply_id DESC) = 1
)"""


def _with(body: str) -> str:
    return f"WITH {NORMALISED_REPLIES_CTE}\n{body}"


VENDOR_STATUS_FANIN_SQL = _with(
    "SELECT reply_id, query_id, request_id, shipment_id, source_vendor, normalised_status, raw FROM fanin"
)

UNREACHABLE_SHIPMENTS_SQL = _with(
    "SELECT query_id, min(request_id) AS request_id FROM n GROUP BY query_id HAVING NOT bool_or(usable)"
)

DEDUPE_VENDOR_REPLIES_SQL = _with(
    "SELECT reply_id, query_id, request_id, vendor, payload, error, received_at FROM r"
)

VENDOR_FAILURE_RATES_SQL = _with("""
SELECT vendor, count(*)::BIGINT AS calls, count_if(error IS NOT NULL)::BIGINT AS failed,
       count_if(error IS NULL AND NOT usable)::BIGINT AS unusable,
       (count_if(error IS NOT NULL) + count_if(error IS NULL AND NOT usable)) / count(*) * 100.0 AS failure_pct
FROM n GROUP BY vendor""")

VENDOR_FAILURES_BY_DAY_SQL = _with("""
SELECT vendor, CAST(timezone('UTC', received_at) AS DATE) AS utc_day, count(*)::BIGINT AS calls,
       count_if(error IS NOT NULL)::BIGINT AS failed
FROM r GROUP BY ALL""")

VENDOR_STATUS_CONFLICTS_SQL = _with("""
SELECT query_id, min(request_id) AS request_id,
       list_sort(list_distinct(list(st) FILTER (WHERE usable))) AS statuses,
       count_if(usable)::BIGINT AS answers
FROM n GROUP BY query_id
HAVING count(DISTINCT st) FILTER (WHERE usable) >= 2""")

LATEST_VENDOR_STATUS_SQL = _with(
    "SELECT request_id, source_vendor, normalised_status, reply_id, received_at FROM latest"
)

REGISTRY_VENDOR_MISMATCH_SQL = _with("""
SELECT g.shipment_id, l.source_vendor, g.status AS registry_status, l.normalised_status AS vendor_status
FROM latest l JOIN registry g ON l.request_id = g.shipment_id
WHERE l.normalised_status <> 'unknown' AND l.normalised_status <> g.status""")

VENDOR_ID_MISMATCHES_SQL = _with("""
SELECT reply_id, query_id, request_id, shipment_id, source_vendor FROM fanin
WHERE shipment_id IS DISTINCT FROM request_id""")

QUERIES_PER_SHIPMENT_SQL = _with("""
SELECT request_id, count(DISTINCT query_id)::BIGINT AS queries,
       count(DISTINCT query_id) FILTER (WHERE usable)::BIGINT AS answered,
       count(DISTINCT reply_id)::BIGINT AS replies
FROM n GROUP BY request_id""")

VENDOR_FAILURES_HOURLY_SQL = _with("""
SELECT vendor, date_trunc('hour', received_at) AS window_start, count(*)::BIGINT AS calls,
       count_if(error IS NOT NULL)::BIGINT AS failed
FROM r GROUP BY ALL""")

# Exact counts, which the sketches give as well while a month has fewer shipments than a sketch has entries.
REPEAT_ENQUIRIES_BY_MONTH_SQL = """
WITH asked AS (
  SELECT DISTINCT strftime(timezone('UTC', received_at), '%Y-%m') AS month, request_id FROM vendor_replies
),
sizes AS (SELECT month, count(*) AS n FROM asked GROUP BY month),
common AS (
  SELECT a.month AS first_month, b.month AS second_month, count(*) AS n
  FROM asked a JOIN asked b ON a.request_id = b.request_id AND a.month < b.month GROUP BY ALL
)
SELECT a.month AS first_month, b.month AS second_month, coalesce(c.n, 0)::BIGINT AS in_both,
       (a.n + b.n - coalesce(c.n, 0))::BIGINT AS in_either
FROM sizes a JOIN sizes b ON a.month < b.month LEFT JOIN common c ON c.first_month = a.month AND c.second_month = b.month"""
