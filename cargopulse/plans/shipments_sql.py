"""Reference SQL (DuckDB) for the shipment jobs, over the landed tables as views.

Each constant states what one job returns in plain SQL, independently of
the Spark operators, so tests can compare the two. The cut-off day is the
jobs' default ``as_of``.
"""

from cargopulse.functions.text import MISSING_TOKENS, PY_WHITESPACE

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
_FIELDS = (
    "shipment_id", "carrier", "status", "carrier_email", "origin",
    "destination", "est_delivery", "delay_days", "cost_usd",
)
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_EMAIL = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
_DATE = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

_STRIPPED = ",\n    ".join(
    f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE trim({c}, '{PY_WHITESPACE}') END AS {c}"
    for c in _FIELDS
)

# Every landed row, stripped, with its reasons (as_of 2026-01-01).
JUDGED_SHIPMENTS_CTE = f"""
stripped AS (
  SELECT
    {_STRIPPED},
    src_file, line_no, landed_at
  FROM raw_shipments
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(cost_usd, '{_NUMBER}') THEN TRY_CAST(cost_usd AS DOUBLE) END AS cost_num,
    CASE WHEN regexp_full_match(delay_days, '{_NUMBER}') THEN TRY_CAST(delay_days AS DOUBLE) END AS delay_num,
    CASE WHEN regexp_full_match(est_delivery, '{_DATE}') AND NOT starts_with(est_delivery, '0000')
         THEN CAST(try_strptime(est_delivery, '%Y-%m-%d') AS DATE) END AS est_date
  FROM stripped
),
judged AS (
  SELECT *, concat_ws(';',
    CASE WHEN shipment_id IS NULL OR shipment_id = '' THEN 'MISSING_SHIPMENT_ID' END,
    CASE WHEN coalesce(regexp_full_match(carrier_email, '{_EMAIL}'), false) THEN NULL ELSE 'INVALID_EMAIL' END,
    CASE WHEN cost_usd IS NULL OR regexp_full_match(cost_usd, '(?i)[+-]?nan')
              OR (cost_num IS NOT NULL AND cost_num >= 0 AND cost_num <= 10000) THEN NULL
         ELSE 'INVALID_COST' END,
    CASE WHEN est_date IS NULL THEN 'INVALID_DELIVERY_DATE'
         WHEN est_date > DATE '2026-01-01' THEN 'FUTURE_DELIVERY_DATE' END,
    CASE WHEN delay_num IS NULL OR NOT isfinite(delay_num) THEN 'INVALID_DELAY'
         WHEN trunc(delay_num) < 0 THEN 'NEGATIVE_DELAY' END
  ) AS rejection_reasons
  FROM parsed
),
clean AS (
  SELECT shipment_id, carrier, status, carrier_email, origin, destination, est_delivery,
         CAST(trunc(delay_num) AS BIGINT) AS delay_days, cost_num AS cost_usd,
         src_file, line_no, landed_at, est_date
  FROM judged WHERE rejection_reasons = ''
)"""


def _with(body: str) -> str:
    return f"WITH {JUDGED_SHIPMENTS_CTE}\n{body}"


CLEAN_SHIPMENT_FILES_SQL = _with(
    "SELECT " + ", ".join(_FIELDS) + ", src_file, line_no, rejection_reasons FROM judged"
)

# CSV files hold text only.
CLEAN_LANDED_CSV_SQL = f"SELECT * REPLACE (line_no::VARCHAR AS line_no) FROM ({CLEAN_SHIPMENT_FILES_SQL})"

CLEAN_ROWS_SQL = _with(
    "SELECT shipment_id, carrier, status, carrier_email, origin, destination, est_delivery, "
    "delay_days, cost_usd, src_file, line_no FROM clean"
)

REJECTED_ROWS_SQL = _with(
    "SELECT " + ", ".join(_FIELDS) + ", src_file, line_no, rejection_reasons FROM judged "
    "WHERE rejection_reasons <> ''"
)

QUALITY_SUMMARY_SQL = _with(
    "SELECT count(*)::BIGINT AS total_count, count_if(rejection_reasons = '')::BIGINT AS clean_count, "
    "count_if(rejection_reasons <> '')::BIGINT AS rejected_count FROM judged"
)

REJECTION_CODE_COUNTS_SQL = _with("""
SELECT c.code, count(j.rejection_reasons)::BIGINT AS row_count
FROM (VALUES ('MISSING_SHIPMENT_ID'), ('INVALID_EMAIL'), ('INVALID_COST'), ('FUTURE_DELIVERY_DATE'),
             ('INVALID_DELIVERY_DATE'), ('NEGATIVE_DELAY'), ('INVALID_DELAY')) AS c(code)
LEFT JOIN judged j ON list_contains(string_split(j.rejection_reasons, ';'), c.code)
GROUP BY c.code""")

REJECTION_RATE_BY_FILE_SQL = _with("""
SELECT src_file, count(*)::BIGINT AS total_rows, count_if(rejection_reasons <> '')::BIGINT AS rejected_rows,
       count_if(rejection_reasons <> '') / count(*) * 100.0 AS rejected_pct
FROM judged GROUP BY src_file""")

REJECTION_CODES_BY_CARRIER_SQL = _with("""
SELECT carrier, code, count(*)::BIGINT AS row_count
FROM (SELECT carrier, unnest(string_split(rejection_reasons, ';')) AS code FROM judged WHERE rejection_reasons <> '')
GROUP BY carrier, code""")

DUPLICATE_RAW_ROWS_SQL = """
SELECT src_file, line_no, landed_at, shipment_id, count(*)::BIGINT AS copies
FROM raw_shipments
GROUP BY ALL_COLUMNS
HAVING count(*) > 1""".replace(
    "ALL_COLUMNS",
    ", ".join([*_FIELDS, "src_file", "line_no", "landed_at"]),
)

LATE_LANDED_FILES_SQL = """
SELECT src_file, landed_at, file_date, (CAST(timezone('UTC', landed_at) AS DATE) - file_date)::BIGINT AS lag_days,
       row_count
FROM (
  SELECT src_file, landed_at, count(*)::BIGINT AS row_count,
         CAST(try_strptime(regexp_extract(src_file, '^ship_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_date
  FROM raw_shipments GROUP BY src_file, landed_at
)
WHERE file_date IS NOT NULL AND (CAST(timezone('UTC', landed_at) AS DATE) - file_date) > 2"""

_KPIS = """
  count(*)::BIGINT AS total_shipments,
  count_if(lower(status) = 'delivered')::BIGINT AS delivered,
  count_if(lower(status) = 'in_transit')::BIGINT AS in_transit,
  round_even(count_if(lower(status) = 'delivered' AND delay_days = 0) / count(*) * 100 * 10, 0) / 10 AS otif_pct,
  printf('%.1f', sum(delay_days)::DOUBLE / count(delay_days))::DOUBLE AS avg_delay_days,
  max(delay_days)::BIGINT AS max_delay_days,
  printf('%.2f', coalesce(sum(cost_usd::DECIMAL(38,10))::DOUBLE, 0.0))::DOUBLE AS total_revenue,
  CASE WHEN count(cost_usd) > 0
       THEN printf('%.2f', sum(cost_usd::DECIMAL(38,10))::DOUBLE / count(cost_usd))::DOUBLE END AS avg_cost_per_ship"""

CARRIER_KPIS_SQL = _with(f"SELECT carrier, {_KPIS}\nFROM clean WHERE carrier IS NOT NULL GROUP BY carrier")
SHIPMENT_KPI_REPORT_SQL = CARRIER_KPIS_SQL

CARRIER_KPIS_FROM_ORDERS_SQL = f"""
WITH clean AS (
  SELECT CASE WHEN o_custkey % 10 < 5 THEN 'DHL' WHEN o_custkey % 10 < 8 THEN 'FEDEX' ELSE 'BLUEDART' END AS carrier,
         CASE o_orderstatus WHEN 'F' THEN 'delivered' WHEN 'O' THEN 'in_transit' ELSE 'delayed' END AS status,
         greatest(o_orderkey % 11 - 4, 0)::BIGINT AS delay_days,
         floor(o_totalprice * 2) / 100 AS cost_usd
  FROM orders JOIN customer ON o_custkey = c_custkey
)
SELECT carrier, {_KPIS}
FROM clean GROUP BY carrier"""

CARRIER_KPIS_BY_MONTH_SQL = _with(
    f"SELECT carrier, strftime(est_date, '%Y-%m') AS delivery_month, {_KPIS}\n"
    "FROM clean WHERE carrier IS NOT NULL GROUP BY carrier, delivery_month"
)

CARRIER_KPIS_WITH_SLA_SQL = _with(f"""
SELECT k.carrier, c.name AS carrier_name, c.sla_days, k.total_shipments, k.otif_pct, k.avg_delay_days, k.total_revenue
FROM (SELECT carrier, {_KPIS} FROM clean WHERE carrier IS NOT NULL GROUP BY carrier) k
LEFT JOIN carriers c ON c.code = k.carrier""")

ROUTE_STATS_SQL = _with("""
SELECT origin, destination, origin || ' -> ' || destination AS route,
       count(*)::BIGINT AS shipment_count,
       printf('%.1f', sum(delay_days)::DOUBLE / count(delay_days))::DOUBLE AS avg_delay_days,
       printf('%.2f', coalesce(sum(cost_usd::DECIMAL(38,10))::DOUBLE, 0.0))::DOUBLE AS total_revenue,
       coalesce((SELECT c2.carrier FROM clean c2
                 WHERE c2.origin = c.origin AND c2.destination = c.destination AND c2.carrier IS NOT NULL
                 GROUP BY c2.carrier ORDER BY count(*) DESC, c2.carrier LIMIT 1), 'Unknown') AS most_used_carrier
FROM clean c
WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination""")

TOP_ROUTES_SQL = (
    "SELECT route, shipment_count, avg_delay_days, total_revenue, most_used_carrier FROM ("
    + ROUTE_STATS_SQL
    + ") ORDER BY shipment_count DESC, origin, destination LIMIT 5"
)

OVERALL_KPIS_SQL = _with("""
SELECT count(*)::BIGINT AS total_shipments,
       printf('%.2f', coalesce(sum(cost_usd::DECIMAL(38,10))::DOUBLE, 0.0))::DOUBLE AS total_revenue,
       coalesce(round_even(count_if(lower(status) = 'delivered' AND delay_days = 0) / count(*) * 100 * 10, 0) / 10, 0.0) AS otif_pct,
       coalesce(printf('%.1f', sum(delay_days)::DOUBLE / count(delay_days))::DOUBLE, 0.0) AS avg_delay_days
FROM clean""")

FLAGGED_SHIPMENTS_SQL = _with(
    "SELECT shipment_id, carrier, status, delay_days, cost_usd FROM clean WHERE delay_days > 3"
)

ROUTE_KPIS_BY_CARRIER_SQL = _with("""
SELECT origin, destination, carrier, count(*)::BIGINT AS shipment_count,
       printf('%.1f', sum(delay_days)::DOUBLE / count(delay_days))::DOUBLE AS avg_delay_days,
       printf('%.2f', coalesce(sum(cost_usd::DECIMAL(38,10))::DOUBLE, 0.0))::DOUBLE AS total_revenue
FROM clean WHERE origin IS NOT NULL AND destination IS NOT NULL AND carrier IS NOT NULL
GROUP BY origin, destination, carrier""")

DELAY_HISTOGRAM_BY_CARRIER_SQL = _with(
    "SELECT carrier, delay_days, count(*)::BIGINT AS row_count FROM clean "
    "WHERE carrier IS NOT NULL GROUP BY carrier, delay_days"
)

CITY_THROUGHPUT_SQL = _with("""
SELECT city, sum(o)::BIGINT AS outbound, sum(i)::BIGINT AS inbound FROM (
  SELECT origin AS city, 1 AS o, 0 AS i FROM clean
  UNION ALL SELECT destination, 0, 1 FROM clean
) WHERE city IS NOT NULL GROUP BY city""")

DAILY_STATUS_COUNTS_SQL = _with(
    "SELECT est_date, lower(status) AS status, count(*)::BIGINT AS row_count FROM clean GROUP BY est_date, lower(status)"
)

UPSERT_CLEAN_SHIPMENTS_SQL = _with("""
SELECT shipment_id, carrier, status, carrier_email, origin, destination, est_delivery, delay_days, cost_usd,
       src_file, line_no, landed_at
FROM clean WHERE shipment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, src_file DESC, line_no DESC) = 1""")

CURRENT_CARRIER_KPIS_SQL = f"SELECT carrier, {_KPIS}\nFROM ({UPSERT_CLEAN_SHIPMENTS_SQL}) WHERE carrier IS NOT NULL GROUP BY carrier"

REPORT_INPUT_GATE_SQL = _with(
    "SELECT count(*) > 0 AS passed, CASE WHEN count(*) = 0 THEN 'empty' END AS reason FROM clean"
)

CARRIER_SLA_BREACHES_SQL = _with("""
SELECT c.carrier, strftime(c.est_date, '%Y-%m') AS delivery_month, k.sla_days, count(*)::BIGINT AS shipments,
       count_if(c.delay_days > k.sla_days)::BIGINT AS breaches,
       count_if(c.delay_days > k.sla_days) / count(*) * 100.0 AS breach_pct
FROM clean c JOIN carriers k ON k.code = c.carrier
GROUP BY c.carrier, delivery_month, k.sla_days""")

STATUS_REGRESSIONS_SQL = _with("""
SELECT shipment_id, delivered_at, later.landed_at AS regressed_at, later.status AS regressed_status,
       later.src_file AS src_file
FROM (
  SELECT shipment_id,
         min(landed_at) FILTER (WHERE lower(status) = 'delivered') AS delivered_at,
         max({'landed_at': landed_at, 'src_file': src_file, 'line_no': line_no, 'status': status})
           FILTER (WHERE lower(status) <> 'delivered') AS later
  FROM clean WHERE shipment_id IS NOT NULL AND status IS NOT NULL
  GROUP BY shipment_id
)
WHERE later.landed_at > delivered_at""")

OUTSTANDING_REJECTIONS_SQL = _with("""
SELECT nullif(shipment_id, '') AS shipment_id, count(*)::BIGINT AS rejected_rows,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       max({'landed_at': landed_at, 'src_file': src_file, 'line_no': line_no, 'reasons': rejection_reasons}).reasons
         AS rejection_reasons
FROM judged r
WHERE rejection_reasons <> ''
  AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.shipment_id = r.shipment_id AND c.landed_at > r.landed_at)
GROUP BY nullif(shipment_id, '')""")

SHIPMENT_STATUS_HISTORY_SQL = _with(""",
versions AS (
  SELECT shipment_id, landed_at, lower(status) AS status, delay_days FROM clean
  QUALIFY row_number() OVER (PARTITION BY shipment_id, landed_at ORDER BY src_file DESC, line_no DESC) = 1
),
compared AS (
  SELECT *, lag(status) OVER w AS old_status, lag(delay_days) OVER w AS old_delay, row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY shipment_id ORDER BY landed_at)
)
SELECT shipment_id, status, delay_days, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY shipment_id ORDER BY landed_at) AS valid_to
FROM compared
WHERE n = 1 OR status IS DISTINCT FROM old_status OR delay_days IS DISTINCT FROM old_delay""")
