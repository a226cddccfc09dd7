"""DuckDB reference queries for the expected final output of the ``lookups`` streaming jobs, used in tests."""

from payglass.plans.lookups_sql import MATCHES, ROUTE_ADDRESSES

_ROUTED_REQUESTS_SQL = f"(SELECT DISTINCT * FROM lookup_requests) LEFT JOIN ({ROUTE_ADDRESSES}) USING (email)"

STREAM_LOOKUP_PAY = f"""
WITH found AS (
    SELECT email, count(*) AS n, min(monthly_pay) AS min_pay, max(monthly_pay) AS max_pay
    FROM ({MATCHES}) GROUP BY email
)
SELECT request_id, email,
    CASE
        WHEN is_valid IS NOT true THEN 'invalid' WHEN portal IS NULL THEN 'unrouted'
        WHEN n IS NULL THEN 'unmatched' WHEN n = 1 THEN 'unique' ELSE 'ambiguous'
    END AS outcome,
    if(is_valid, portal, NULL) AS portal, coalesce(n, 0) AS n_matches, min_pay, max_pay
FROM {_ROUTED_REQUESTS_SQL} LEFT JOIN found USING (email)
"""

STREAM_LOOKUP_TRAFFIC = f"""
SELECT coalesce(portal, 'unrouted') AS portal, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_requests, count(DISTINCT lower(email)) AS n_addresses,
    count(*) FILTER (epoch_us(received_at) - epoch_us(requested_at) > 3600e6) AS n_late
FROM {_ROUTED_REQUESTS_SQL} GROUP BY ALL
"""
