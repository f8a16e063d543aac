"""Reference SQL (DuckDB) for the tracking-service jobs, over the landed tables as views."""

# Each logged response classified by status and body.
DECODED_RESPONSES_CTE = """
b AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj,
         (status IN (200, 429, 401, 403) OR status >= 500) AS reads_body
  FROM api_responses
),
decoded AS (
  SELECT response_id, shipment_id, attempt, outcome,
         outcome IN ('rate_limited', 'server_error') AS retriable,
         CASE WHEN outcome = 'rate_limited'
              THEN coalesce(TRY_CAST(obj ->> '$.retry_after' AS BIGINT), 60) END AS retry_after,
         CASE WHEN outcome = 'auth_error' THEN coalesce(err, 'Auth failed')
              WHEN outcome = 'server_error' THEN coalesce(err, 'Server error')
              WHEN outcome = 'unexpected' THEN 'Unexpected status: ' || status END AS message,
         CASE WHEN outcome = 'success' THEN body END AS payload
  FROM (
    SELECT *,
      nullif(obj ->> '$.error', 'null') AS err,
      CASE WHEN reads_body AND obj IS NULL THEN 'bad_body'
           WHEN status = 200 THEN 'success'
           WHEN status = 429 THEN 'rate_limited'
           WHEN status IN (401, 403) THEN 'auth_error'
           WHEN status >= 500 THEN 'server_error'
           ELSE 'unexpected' END AS outcome
    FROM b)
),
tries AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY attempt) AS rn,
         coalesce(count_if(NOT retriable) OVER (PARTITION BY shipment_id ORDER BY attempt
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS finals_before,
         CASE outcome WHEN 'rate_limited' THEN greatest(retry_after, 0)
                      WHEN 'server_error' THEN CAST(pow(2, attempt) AS BIGINT) ELSE 0 END AS wait
  FROM decoded WHERE attempt BETWEEN 1 AND 4
  QUALIFY row_number() OVER (PARTITION BY shipment_id, attempt ORDER BY response_id) = 1
),
used AS (SELECT * FROM tries WHERE attempt = rn AND finals_before = 0),
replayed AS (
  SELECT k.shipment_id, coalesce(count(u.attempt), 0)::INT AS attempts,
         coalesce(sum(u.wait) - arg_max(u.wait, u.attempt), 0)::BIGINT AS waited_s,
         arg_max({'outcome': u.outcome, 'message': u.message, 'payload': u.payload}, u.attempt) AS last
  FROM (SELECT DISTINCT shipment_id FROM tries) k LEFT JOIN used u ON u.shipment_id = k.shipment_id
  GROUP BY k.shipment_id
)"""


def _with(body: str) -> str:
    return f"WITH {DECODED_RESPONSES_CTE}\n{body}"


DECODE_RESPONSES_SQL = _with(
    "SELECT response_id, shipment_id, attempt, outcome, retriable, retry_after, message, payload FROM decoded"
)

REPLAY_FETCH_OUTCOMES_SQL = _with(
    "SELECT shipment_id, attempts, waited_s, last.outcome AS outcome, last.message AS message, "
    "last.payload AS payload FROM replayed"
)

FETCH_OUTCOME_SUMMARY_SQL = _with("""
SELECT last.outcome AS outcome, count(*)::BIGINT AS key_count, sum(attempts)::BIGINT AS attempts,
       sum(waited_s)::BIGINT AS waited_s
FROM replayed GROUP BY last.outcome""")

FETCH_KEYS_PENDING_SQL = """
SELECT shipment_id FROM registry
WHERE shipment_id NOT IN (SELECT shipment_id FROM api_responses WHERE shipment_id IS NOT NULL)"""

# A retry is called for by each attempt in use that was retriable, but for the last one allowed.
FETCH_RETRIES_SQL = _with("""
SELECT u.shipment_id, (u.attempt + 1)::INT AS attempt, r.received_at + to_seconds(u.wait) AS due_at, n.attempt IS NOT NULL AS retried
FROM used u JOIN api_responses r USING (response_id)
LEFT JOIN tries n ON n.shipment_id = u.shipment_id AND n.attempt = u.attempt + 1
WHERE u.retriable AND u.attempt < 4""")
