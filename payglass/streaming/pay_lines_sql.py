"""DuckDB reference query for the final output of the ``pay_lines`` streaming job, used in tests."""

from payglass.plans.history_sql import TYPED_LINES

STREAM_MONTHLY_PAY = f"""
SELECT portal, pay_month, agency, staff_name, count(*) AS n_lines,
    count(*) FILTER (make_timestamp(epoch_us(landed_at)) >= pay_month + INTERVAL 2 MONTH) AS n_late,
    sum(recurring_amount)::DOUBLE * 10 / 9 AS monthly_pay
FROM ({TYPED_LINES}) WHERE pay_month IS NOT NULL AND agency IS NOT NULL AND staff_name IS NOT NULL GROUP BY ALL
"""
