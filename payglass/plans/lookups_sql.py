"""DuckDB SQL reference implementations of the ``lookups`` jobs, used to verify their results in tests."""

from payglass.plans.store_sql import CURRENT_PAYROLL, STORED_ROWS

ROUTE_ADDRESSES = """
WITH judged AS (
    SELECT DISTINCT email,
        len(string_split(email, '@')) = 2 AND len(string_split(split_part(email, '@', 1), '.')) = 2 AS is_valid,
        if(contains(email, '@'), lower(string_split(email, '@')[-1]), NULL) AS host
    FROM lookup_requests WHERE email IS NOT NULL
)
SELECT email, is_valid,
    if(is_valid, split_part(split_part(email, '@', 1), '.', 1), NULL) AS login_first,
    if(is_valid, split_part(split_part(email, '@', 1), '.', 2), NULL) AS login_last,
    host,
    (SELECT arg_max(portal, length(portal)) FROM portals WHERE ends_with('.' || host, '.' || portal)) AS portal
FROM judged
"""

_MATCH_CONDITION = """
lower(acronym || '.' || agency_domain) LIKE '%' || host AND (
    lower(staff_name) LIKE lower('%' || login_first || '%' || login_last || '%')
    OR lower(replace(staff_name, ' ', '')) LIKE lower(login_first || '%' || login_last || '%')
)
"""

MATCHES = f"""
SELECT DISTINCT email, portal, agency, staff_name, monthly_pay, acronym, agency_domain
FROM ({ROUTE_ADDRESSES}) JOIN ({CURRENT_PAYROLL}) USING (portal)
WHERE is_valid AND {_MATCH_CONDITION}
"""

LOOKUP_PAY = rf"""
SELECT email, portal, agency, staff_name, monthly_pay,
    if(contains(agency_domain, acronym), agency_domain, acronym || '.' || agency_domain) AS display_domain,
    list_append(regexp_extract_all(staff_name, '[^\s\p{{Z}}]+'), display_domain) AS tokens
FROM ({MATCHES})
"""

INDEX_AND_LOOKUP_PAY = LOOKUP_PAY

EXPORT_MATCHES_JSON = f"SELECT agency AS orgao, staff_name AS nome, monthly_pay AS valor, email FROM ({MATCHES})"

LOOKUP_OUTCOMES_BY_HOST = f"""
WITH asked AS (SELECT email, count(DISTINCT request_id) AS n FROM lookup_requests GROUP BY email),
found AS (SELECT email, count(*) AS n_matches FROM ({MATCHES}) GROUP BY email)
SELECT host, portal, sum(n)::BIGINT AS n_requests, count(*) AS n_addresses,
    count(*) FILTER (n_matches IS NULL) AS n_unmatched,
    count(*) FILTER (n_matches = 1) AS n_unique,
    count(*) FILTER (n_matches > 1) AS n_ambiguous
FROM ({ROUTE_ADDRESSES}) JOIN asked USING (email) LEFT JOIN found USING (email)
WHERE is_valid GROUP BY host, portal
"""

LOOKUP_PAY_AS_OF = f"""
WITH placed AS (
    SELECT request_id, email, login_first, login_last, host, (
        SELECT snapshot_id FROM snapshots s
        WHERE is_valid AND s.portal = a.portal AND published_at <= requested_at
        ORDER BY published_at DESC, snapshot_id DESC LIMIT 1
    ) AS snapshot_id
    FROM (SELECT DISTINCT * FROM lookup_requests) LEFT JOIN ({ROUTE_ADDRESSES}) a USING (email)
),
matches AS (
    SELECT DISTINCT request_id, agency, staff_name, monthly_pay, acronym, agency_domain
    FROM placed JOIN ({STORED_ROWS}) USING (snapshot_id) WHERE {_MATCH_CONDITION}
)
SELECT request_id, email, snapshot_id,
    count(staff_name) AS n_matches, min(monthly_pay) AS min_pay, max(monthly_pay) AS max_pay
FROM placed LEFT JOIN matches USING (request_id) GROUP BY ALL
"""

INDEX_AND_LOOKUP_PAY_AS_OF = LOOKUP_PAY_AS_OF

SUGGEST_UNMATCHED_ADDRESSES = rf"""
WITH names AS (
    SELECT DISTINCT portal, staff_name, regexp_extract_all(strip_accents(lower(staff_name)), '[^\s\p{{Z}}]+') AS words
    FROM ({CURRENT_PAYROLL})
),
candidates AS (
    SELECT email, staff_name, levenshtein(words[-1], strip_accents(lower(login_last)))::INT AS distance
    FROM ({ROUTE_ADDRESSES}) a JOIN names n ON n.portal = a.portal AND words[1] = strip_accents(lower(login_first))
    WHERE len(words) > 1 AND email NOT IN (SELECT email FROM ({MATCHES}))
)
SELECT email, row_number() OVER (PARTITION BY email ORDER BY distance, staff_name)::INT AS suggestion_no,
    staff_name, distance
FROM candidates WHERE distance <= 1 QUALIFY suggestion_no <= 3
"""

FREQUENT_LOOKUP_ADDRESSES = """
SELECT lower(email) AS email, count(DISTINCT request_id) AS n_estimate,
    sum(count(DISTINCT request_id)) OVER ()::BIGINT AS n_total
FROM lookup_requests WHERE email IS NOT NULL GROUP BY lower(email)
QUALIFY n_estimate >= 0.005 * n_total
"""
