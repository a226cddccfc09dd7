"""DuckDB SQL reference implementations of the ``history`` jobs, used to verify their results in tests."""

TYPED_LINES = """
WITH parsed AS (
    SELECT * REPLACE (
        if(regexp_full_match(pay_month, '(0[1-9]|1[0-2])/(19|20)[0-9][0-9]'),
            try_strptime(pay_month, '%m/%Y')::DATE, NULL) AS pay_month,
        if(regexp_full_match(amount, ' *-?[0-9]{1,15}(,[0-9]{1,2})? *'),
            try_cast(replace(trim(amount), ',', '.') AS DECIMAL(18, 2)), NULL) AS amount
    ),
    CASE WHEN credit_flag IN ('V', 'v', 'C', 'c') THEN true WHEN credit_flag IN ('D', 'd') THEN false END AS is_credit
    FROM pay_lines
)
SELECT *, if(is_credit, coalesce(amount, 0), 0) AS credit,
    if(regexp_matches(coalesce(pay_label, ''), 'DECIMO TERCEIRO|13| FER'), 0, credit) AS recurring_amount
FROM parsed
"""

_RECURRING_PAY = "sum(recurring_amount)::DECIMAL(28, 2)"

_EMPLOYEE_MONTHS = f"""
SELECT portal, staff_no, pay_month, {_RECURRING_PAY} AS recurring_pay
FROM ({TYPED_LINES}) WHERE pay_month IS NOT NULL AND staff_no IS NOT NULL GROUP BY ALL
"""

CLEAN_PAY_LINES = f"""
SELECT line_id, pay_month, is_credit, amount,
    if(pay_month IS NULL, ['month'], []) || if(is_credit IS NULL, ['flag'], []) || if(amount IS NULL, ['amount'], [])
        || if(agency IS NULL, ['agency'], []) || if(staff_name IS NULL, ['name'], []) AS problems
FROM ({TYPED_LINES})
"""

MONTHLY_PAYROLL_HISTORY = f"""
SELECT portal, pay_month, agency, staff_name, {_RECURRING_PAY} AS recurring_pay,
    sum(recurring_amount)::DOUBLE * 10 / 9 AS monthly_pay, acronym, agency_domain
FROM ({TYPED_LINES}) JOIN agencies USING (portal, agency)
WHERE pay_month IS NOT NULL AND staff_name IS NOT NULL GROUP BY ALL
"""

MERGE_PAY_INTERVALS = f"""
WITH marked AS (
    SELECT *, coalesce(
        lag(pay_month) OVER by_month + INTERVAL 1 MONTH = pay_month
            AND lag(recurring_pay) OVER by_month = recurring_pay,
        false
    ) AS continues
    FROM ({_EMPLOYEE_MONTHS}) WINDOW by_month AS (PARTITION BY portal, staff_no ORDER BY pay_month)
),
runs AS (SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY portal, staff_no ORDER BY pay_month) AS run FROM marked)
SELECT portal, staff_no, min(pay_month) AS from_month, max(pay_month) AS to_month, recurring_pay,
    run = max(run) OVER (PARTITION BY portal, staff_no) AS is_latest
FROM runs GROUP BY portal, staff_no, recurring_pay, run
"""

NAMESAKE_COLLISIONS = f"""
WITH employees AS (
    SELECT portal, pay_month, agency, staff_name, staff_no, {_RECURRING_PAY} AS pay FROM ({TYPED_LINES})
    WHERE pay_month IS NOT NULL AND agency IS NOT NULL AND staff_name IS NOT NULL AND staff_no IS NOT NULL GROUP BY ALL
)
SELECT portal, pay_month, agency, staff_name, count(*) AS n_staff,
    sum(pay)::DECIMAL(28, 2) AS merged_pay, max(pay) AS largest_pay
FROM employees GROUP BY ALL HAVING count(*) >= 2
"""

REPEATED_PAY_LINES = f"""
WITH copies AS (
    SELECT min(line_id) AS first_line_id, count(*) AS n_copies,
        min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM pay_lines GROUP BY portal, pay_month, agency, staff_no, staff_name, job_title, pay_label, credit_flag, amount
)
SELECT first_line_id, portal, n_copies, first_landed_at, last_landed_at,
    (amount * (n_copies - 1))::DECIMAL(28, 2) AS excess_amount
FROM copies JOIN ({TYPED_LINES}) ON line_id = first_line_id WHERE n_copies >= 2
"""

EXCLUDED_LABEL_AUDIT = f"""
WITH labels AS (
    SELECT portal, coalesce(pay_label, '') AS pay_label, count(*) AS n_lines,
        sum(credit)::DECIMAL(28, 2) AS total_amount
    FROM ({TYPED_LINES}) WHERE is_credit GROUP BY ALL
)
SELECT *,
    CASE
        WHEN contains(pay_label, 'DECIMO TERCEIRO') THEN 'DECIMO TERCEIRO'
        WHEN contains(pay_label, '13') THEN '13'
        WHEN contains(pay_label, ' FER') THEN ' FER'
    END AS excluded_by,
    excluded_by IS NULL AND regexp_matches(strip_accents(upper(pay_label)), 'DECIMO TERCEIRO|FERIAS') AS slips_through
FROM labels
"""

UPLIFT_AGAINST_ACTUAL_PAY = f"""
SELECT portal, staff_no, year(pay_month)::INT AS pay_year, sum(credit)::DOUBLE / 12 AS actual_pay,
    sum(recurring_amount)::DOUBLE / 12 * 10 / 9 AS estimated_pay,
    estimated_pay / nullif(actual_pay, 0) AS estimate_ratio
FROM ({TYPED_LINES}) WHERE staff_no IS NOT NULL
GROUP BY portal, staff_no, year(pay_month) HAVING count(DISTINCT pay_month) = 12
"""

PAY_SPIKES = f"""
WITH months AS ({_EMPLOYEE_MONTHS}),
medians AS (
    SELECT portal, staff_no, median(recurring_pay::DECIMAL(30, 3)) AS middle
    FROM months GROUP BY ALL HAVING count(*) >= 6
)
SELECT portal, staff_no, pay_month, recurring_pay, middle::DOUBLE AS median_pay
FROM months JOIN medians USING (portal, staff_no) WHERE middle > 0 AND recurring_pay > 3 * middle
"""

AGENCY_MONTHLY_TREND = f"""
WITH observed AS (
    SELECT portal, agency, pay_month, count(DISTINCT staff_no) AS headcount, sum(credit) AS gross_pay
    FROM ({TYPED_LINES}) WHERE pay_month IS NOT NULL AND agency IS NOT NULL GROUP BY ALL
),
spine AS (
    SELECT portal, agency, unnest(generate_series(min(pay_month), max(pay_month), INTERVAL 1 MONTH))::DATE AS pay_month
    FROM observed GROUP BY portal, agency
),
months AS (
    SELECT portal, agency, pay_month, coalesce(headcount, 0) AS headcount,
        coalesce(gross_pay, 0)::DECIMAL(28, 2) AS gross_pay
    FROM spine LEFT JOIN observed USING (portal, agency, pay_month)
)
SELECT *,
    gross_pay::DOUBLE / nullif(lag(gross_pay, 1) OVER by_month, 0) AS month_ratio,
    gross_pay::DOUBLE / nullif(lag(gross_pay, 12) OVER by_month, 0) AS year_ratio,
    sum(gross_pay) OVER (by_month ROWS 11 PRECEDING)::DECIMAL(28, 2) AS trailing_pay
FROM months WINDOW by_month AS (PARTITION BY portal, agency ORDER BY pay_month)
"""

STAFF_TURNOVER = f"""
WITH months AS (
    SELECT portal, staff_no, pay_month, list(DISTINCT agency) AS agencies,
        pay_month > min(pay_month) OVER (PARTITION BY portal) AS has_past,
        pay_month < max(pay_month) OVER (PARTITION BY portal) AS has_future
    FROM ({TYPED_LINES}) WHERE pay_month IS NOT NULL AND agency IS NOT NULL AND staff_no IS NOT NULL
    GROUP BY portal, staff_no, pay_month
),
present AS (
    SELECT m.portal, m.pay_month, m.has_past, m.has_future, unnest(m.agencies) AS agency,
        b.agencies AS earlier, a.agencies AS later
    FROM months m
    LEFT JOIN months b
        ON (b.portal, b.staff_no) = (m.portal, m.staff_no) AND b.pay_month = m.pay_month - INTERVAL 1 MONTH
    LEFT JOIN months a
        ON (a.portal, a.staff_no) = (m.portal, m.staff_no) AND a.pay_month = m.pay_month + INTERVAL 1 MONTH
)
SELECT portal, agency, pay_month, count(*) AS n_present,
    if(has_past, count(*) FILTER (earlier IS NULL), NULL) AS n_hired,
    if(has_past, count(*) FILTER (NOT list_contains(earlier, agency)), NULL) AS n_moved_in,
    if(has_future, count(*) FILTER (later IS NULL), NULL) AS n_leaving,
    if(has_future, count(*) FILTER (NOT list_contains(later, agency)), NULL) AS n_moving_out
FROM present GROUP BY portal, agency, pay_month, has_past, has_future
"""

STAFF_IDENTITY_CHAINS = """
WITH RECURSIVE identities AS (
    SELECT DISTINCT portal, agency, staff_no, staff_name FROM pay_lines
    WHERE agency IS NOT NULL AND staff_no IS NOT NULL AND staff_name IS NOT NULL
),
links AS (
    SELECT DISTINCT portal, a.staff_no, b.staff_no AS other
    FROM identities a JOIN identities b USING (portal, agency, staff_name)
),
reached AS (
    FROM links
    UNION
    SELECT r.portal, r.staff_no, l.other FROM reached r JOIN links l ON l.portal = r.portal AND l.staff_no = r.other
),
chains AS (SELECT portal, staff_no, min(other) AS chain_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY portal, chain_id) AS chain_size
FROM identities JOIN chains USING (portal, staff_no)
"""
