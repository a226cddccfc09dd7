"""DuckDB SQL reference implementations of the log replay jobs in ``discovery``, used for comparison in tests."""

_DATED_PROBES = "SELECT *, make_timestamp(epoch_us(probed_at))::DATE AS probe_day FROM release_probes"

LATEST_AVAILABLE_MONTH = f"""
WITH probes AS ({_DATED_PROBES} WHERE portal IN ('pa.gov.test', 'pr.gov.test', 'ms.gov.test')),
days AS (SELECT DISTINCT portal, probe_day FROM probes),
states AS (
    SELECT d.portal, d.probe_day, pay_month, http_status, redirected, n_records,
        date_diff('month', pay_month, d.probe_day) AS age
    FROM days d JOIN probes p ON p.portal = d.portal AND p.probe_day <= d.probe_day
    WHERE age BETWEEN 0 AND 11
    QUALIFY row_number() OVER (PARTITION BY d.portal, d.probe_day, pay_month ORDER BY probed_at DESC, probe_id DESC) = 1
),
available AS (
    FROM states QUALIFY CASE portal
        WHEN 'pa.gov.test' THEN n_records > 0
        WHEN 'pr.gov.test' THEN http_status = 200 AND NOT redirected
        ELSE http_status = 200
            AND count(*) FILTER (http_status = 404) OVER (PARTITION BY portal, probe_day ORDER BY age) = age
    END
)
SELECT portal, probe_day, max(pay_month) AS pay_month
FROM days LEFT JOIN available USING (portal, probe_day) GROUP BY ALL
"""

LATEST_COMPLETE_RELEASE = f"""
WITH probes AS ({_DATED_PROBES} WHERE portal = 'gov.test' AND pay_system IN ('SIAPE', 'BACEN')),
days AS (SELECT DISTINCT pay_system, probe_day FROM probes),
states AS (
    SELECT d.pay_system, d.probe_day, pay_month, n_bytes,
        http_status = 200 AND n_bytes > if(d.pay_system = 'SIAPE', 51200000, 102400) AS is_complete
    FROM days d JOIN probes p ON p.pay_system = d.pay_system AND p.probe_day <= d.probe_day
    QUALIFY row_number() OVER (
        PARTITION BY d.pay_system, d.probe_day, pay_month ORDER BY probed_at DESC, probe_id DESC
    ) = 1
)
SELECT pay_system, probe_day, max(pay_month) FILTER (is_complete) AS pay_month,
    arg_max(n_bytes, pay_month) FILTER (is_complete) AS n_bytes
FROM states GROUP BY ALL
"""

PORTAL_OUTAGES = """
WITH polls AS (
    SELECT portal, page_id, fetched_at, http_status IS DISTINCT FROM 200 AS failed,
        row_number() OVER in_order AS poll_no, lead(fetched_at) OVER in_order AS next_at
    FROM portal_pages WHERE page_kind = 'listing' WINDOW in_order AS (PARTITION BY portal ORDER BY fetched_at, page_id)
),
failures AS (
    SELECT *, poll_no - row_number() OVER (PARTITION BY portal ORDER BY poll_no) AS run FROM polls WHERE failed
)
SELECT arg_min(page_id, poll_no) AS first_page_id, portal, min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at, last(next_at ORDER BY poll_no) AS recovered_at, count(*) AS n_polls
FROM failures GROUP BY portal, run
"""
