"""DuckDB SQL reference implementations of the ``reports`` jobs, used to verify their results in tests."""

from payglass.plans.store_sql import CURRENT_PAYROLL, STORED_ROWS

AGENCY_PAY_STATISTICS = f"""
WITH payroll AS (SELECT *, if(monthly_pay > 0, monthly_pay, NULL) AS pay FROM ({CURRENT_PAYROLL})),
differences AS (
    SELECT portal, agency, sum(abs(a.pay - b.pay)) / 2 AS difference
    FROM payroll a JOIN payroll b USING (portal, agency) GROUP BY ALL
)
SELECT portal, agency, count(*) AS n_rows, count(pay) AS n_paid, avg(pay) AS mean_pay,
    quantile_cont(pay, 0.5) AS median_pay, quantile_cont(pay, 0.9) AS p90_pay,
    any_value(difference) / (count(pay) * sum(pay)) AS gini
FROM payroll JOIN differences USING (portal, agency) GROUP BY ALL
"""

PAY_TOTALS_ROLLUP = f"""
SELECT CASE grouping(jurisdiction, portal, agency)
        WHEN 0 THEN 'agency' WHEN 1 THEN 'portal' WHEN 3 THEN 'jurisdiction' ELSE 'all'
    END AS group_level,
    jurisdiction, portal, agency, count(*) AS n_rows, count(DISTINCT staff_name) AS n_names,
    sum(monthly_pay) AS total_pay, avg(monthly_pay) AS mean_pay
FROM ({CURRENT_PAYROLL}) JOIN portals USING (portal)
GROUP BY ROLLUP (jurisdiction, portal, agency) HAVING count(*) > 0
"""

TOP_EARNERS_PER_AGENCY = f"""
WITH people AS (
    SELECT portal, agency, staff_name, max(monthly_pay) AS monthly_pay FROM ({CURRENT_PAYROLL})
    WHERE staff_name IS NOT NULL AND monthly_pay IS NOT NULL GROUP BY ALL
)
SELECT portal, agency,
    row_number() OVER (PARTITION BY portal, agency ORDER BY monthly_pay DESC, staff_name)::INT AS pay_rank,
    staff_name, monthly_pay
FROM people QUALIFY pay_rank <= 10
"""

MULTIPLE_POST_HOLDERS = rf"""
WITH posts AS (
    SELECT trim(regexp_replace(strip_accents(upper(staff_name)), '[\s\p{{Z}}]+', ' ', 'g')) AS name_key,
        portal, agency, max(monthly_pay) AS pay
    FROM ({CURRENT_PAYROLL}) GROUP BY ALL
)
SELECT name_key, count(*) AS n_posts, count(DISTINCT portal) AS n_portals, sum(pay) AS total_pay
FROM posts WHERE name_key <> '' GROUP BY name_key HAVING count(*) >= 2
"""

SNAPSHOT_CHANGES = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY portal ORDER BY published_at DESC, snapshot_id DESC) AS recency
    FROM snapshots QUALIFY count(*) OVER (PARTITION BY portal) >= 2
),
people AS (
    SELECT portal, agency, staff_name, recency, count(*) AS n, max(monthly_pay) AS pay
    FROM ({STORED_ROWS}) JOIN ranked USING (snapshot_id) WHERE staff_name IS NOT NULL GROUP BY ALL
)
SELECT portal, agency, staff_name,
    CASE WHEN earlier.n IS NULL THEN 'added' WHEN later.n IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    coalesce(earlier.n, 0) AS old_rows, coalesce(later.n, 0) AS new_rows, earlier.pay AS old_pay, later.pay AS new_pay
FROM (FROM people WHERE recency = 2) earlier
FULL JOIN (FROM people WHERE recency = 1) later USING (portal, agency, staff_name)
WHERE earlier.n IS DISTINCT FROM later.n OR earlier.pay IS DISTINCT FROM later.pay
"""
