"""Reference SQL (DuckDB) for the registry jobs, over the landed tables as views."""

from cargopulse.functions.text import PY_WHITESPACE

# Every create request with its folded carrier and failed checks.
CHECKED_REQUESTS_CTE = f"""
checked AS (
  SELECT *, trim(upper(carrier), '{PY_WHITESPACE}') AS carrier_folded,
    concat_ws(';',
      CASE WHEN shipment_id IS NULL OR carrier IS NULL OR origin IS NULL OR destination IS NULL
                OR cost_usd IS NULL THEN 'missing_field' END,
      CASE WHEN length(shipment_id) < 3 OR length(shipment_id) > 20 THEN 'id_length' END,
      CASE WHEN length(origin) < 2 THEN 'origin_length' END,
      CASE WHEN length(destination) < 2 THEN 'destination_length' END,
      CASE WHEN isnan(cost_usd) OR NOT (cost_usd > 0) THEN 'cost' END,
      CASE WHEN trim(upper(carrier), '{PY_WHITESPACE}') NOT IN ('DHL', 'FEDEX', 'BLUEDART') THEN 'carrier' END
    ) AS reasons
  FROM create_requests
),
decided AS (
  SELECT *,
    CASE WHEN reasons <> '' THEN 'invalid'
         WHEN shipment_id IN (SELECT shipment_id FROM registry) THEN 'conflict'
         WHEN request_seq <> min(request_seq) FILTER (WHERE reasons = '') OVER (PARTITION BY shipment_id) THEN 'conflict'
         ELSE 'created' END AS outcome
  FROM checked
)"""


def _with(body: str) -> str:
    return f"WITH {CHECKED_REQUESTS_CTE}\n{body}"


VALIDATE_CREATE_REQUESTS_SQL = _with(
    "SELECT request_seq, shipment_id, carrier_folded AS carrier, reasons = '' AS valid, reasons FROM checked"
)

REGISTRY_CREATE_BATCH_SQL = _with("""
SELECT request_seq, shipment_id, CASE WHEN reasons = '' THEN carrier_folded ELSE carrier END AS carrier, outcome
FROM decided""")

CREATE_OUTCOME_SUMMARY_SQL = _with("""
SELECT o.outcome, count(d.outcome)::BIGINT AS requests
FROM (VALUES ('created'), ('conflict'), ('invalid')) AS o(outcome)
LEFT JOIN decided d ON d.outcome = o.outcome GROUP BY o.outcome""")

APPEND_CREATED_SHIPMENTS_SQL = _with("""
SELECT shipment_id, carrier, status, origin, destination, cost_usd, created_at FROM registry
UNION ALL
SELECT shipment_id, carrier_folded, 'pending', origin, destination, cost_usd, '2026-01-01T00:00:00'
FROM decided WHERE outcome = 'created'""")

REGISTRY_STATUS_COUNTS_SQL = """
SELECT carrier, status, count(*)::BIGINT AS shipments,
       printf('%.2f', sum(cost_usd::DECIMAL(38,10))::DOUBLE)::DOUBLE AS total_cost
FROM registry GROUP BY carrier, status"""

# Delivered DHL shipments: the filter arguments 'Delivered' and 'dhl' folded.
FILTER_SHIPMENTS_SQL = """
SELECT shipment_id, carrier, status, origin, destination, cost_usd, created_at FROM registry
WHERE status = 'delivered' AND carrier = 'DHL'"""

LOOKUP_SHIPMENTS_SQL = """
SELECT i.shipment_id, g.shipment_id IS NOT NULL AS found, g.carrier, g.status, g.origin, g.destination,
       g.cost_usd, g.created_at
FROM (SELECT DISTINCT shipment_id FROM create_requests WHERE shipment_id IS NOT NULL) i
LEFT JOIN registry g ON g.shipment_id = i.shipment_id"""

CARRIER_LIST_SQL = "SELECT code, name, sla_days FROM carriers"
