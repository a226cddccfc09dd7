"""DuckDB SQL reference implementations of the ``store`` jobs, used to compute expected results in tests."""

CURRENT_SNAPSHOTS = """
SELECT * FROM snapshots
QUALIFY row_number() OVER (PARTITION BY portal ORDER BY published_at DESC, snapshot_id DESC) = 1
"""

STORED_ROWS = "SELECT * REPLACE (if(isnan(monthly_pay), NULL, monthly_pay) AS monthly_pay) FROM snapshot_rows"

CURRENT_PAYROLL = f"SELECT s.portal, r.* FROM ({STORED_ROWS}) r JOIN ({CURRENT_SNAPSHOTS}) s USING (snapshot_id)"

_AGE_DAYS = "floor((epoch_us(TIMESTAMPTZ '2024-03-15 00:00:00+00') - epoch_us(published_at)) / 86400e6)::BIGINT"

SNAPSHOT_FRESHNESS = f"""
SELECT snapshot_id, portal,
    sha256(lower(array_to_string(
        regexp_extract_all(coalesce(array_to_string(list_sort(release_ids), ''), ''), '(?s).'), '_'
    ))) AS fingerprint,
    n_bytes, published_at, {_AGE_DAYS} AS age_days, {_AGE_DAYS} <= 31 AS is_fresh,
    snapshot_id IN (SELECT snapshot_id FROM ({CURRENT_SNAPSHOTS})) AS is_current
FROM snapshots
"""

COVERAGE_DIGEST = f"""
WITH counts AS (SELECT portal, agency_domain AS d, count(*) AS c FROM ({CURRENT_PAYROLL}) GROUP BY ALL),
domains AS (SELECT portal, list({{'d': d, 'c': c}} ORDER BY d) AS subs FROM counts GROUP BY portal)
SELECT p.portal AS tld, jurisdiction AS uf, portal_url AS portal, coalesce(subs, []) AS subs,
    coalesce({_AGE_DAYS} <= 31, false) AS refreshed
FROM portals p
LEFT JOIN domains ON domains.portal = p.portal
LEFT JOIN ({CURRENT_SNAPSHOTS}) s ON s.portal = p.portal
"""

INDEX_PAYROLL_STORE = f"""
WITH searchable AS (
    SELECT DISTINCT * EXCLUDE (row_id), replace(lower(staff_name), ' ', '') AS name
    FROM ({CURRENT_PAYROLL}) WHERE staff_name IS NOT NULL
), filed AS (
    SELECT snapshot_id, ending, fragment FROM searchable,
        unnest(['', right(lower(acronym || '.' || agency_domain), length(portal) + 4)]) AS endings(ending),
        unnest(list_distinct([''] || [name[start:start + 3] FOR start IN range(1, length(name) - 2)])) AS cut(fragment)
)
SELECT portal, snapshot_id, count(DISTINCT ending || ' ' || fragment) AS n_keys, count(fragment) AS n_entries
FROM ({CURRENT_SNAPSHOTS}) LEFT JOIN filed USING (snapshot_id) GROUP BY ALL
"""
