"""Parse the archive of raw pay lines and aggregate it by person and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from payglass.functions.dates import slashed_month
from payglass.functions.money import TOTAL_TYPE, amount, excluded_by, is_credit, total

EMPLOYEE_KEY = ["portal", "staff_no"]
PERSON_MONTH_KEY = ["portal", "pay_month", "agency", "staff_name"]

# Maps each problem type, in reporting order, to the parsed column that is null when a line has that problem.
PROBLEM_COLUMNS = {
    "month": "pay_month",
    "flag": "is_credit",
    "amount": "amount",
    "agency": "agency",
    "name": "staff_name",
}


def parse_pay_lines(lines: DataFrame, *required_columns: str) -> DataFrame:
    """Parse month, flag and amount independently, and drop lines with a null in any of ``required_columns``.

    The original values are preserved in ``raw_month`` and ``raw_amount``. ``credit`` and ``recurring`` hold the
    amount on lines of that type and are null otherwise.
    """
    parsed = lines.withColumnsRenamed(
        {"pay_month": "raw_month", "amount": "raw_amount"}
    ).withColumns(
        {
            "pay_month": slashed_month(col("raw_month")),
            "is_credit": is_credit(col("credit_flag")),
            "amount": amount(col("raw_amount")),
            "excluded_by": excluded_by(col("pay_label")),
        }
    )
    classified = parsed.selectExpr(
        "*",
        "if(is_credit, amount, NULL) AS credit",
        "if(is_credit AND excluded_by IS NULL, amount, NULL) AS recurring",
    )
    return (
        classified.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in required_columns)
        )
        if required_columns
        else classified
    )


def with_problems(
    parsed_lines: DataFrame, problem_types: Sequence[str] = tuple(PROBLEM_COLUMNS)
) -> DataFrame:
    """Add ``problems``, an array of the ``problem_types`` that apply to each line."""
    checks = ", ".join(
        f"if({PROBLEM_COLUMNS[problem]} IS NULL, '{problem}', NULL)"
        for problem in problem_types
    )
    return parsed_lines.withColumn(
        "problems", expr(f"array_except(array({checks}), array(string(NULL)))")
    )


def recurring_pay(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum recurring amounts exactly for every ``keys`` group that has any line. Lines with a null key are dropped."""
    return (
        parse_pay_lines(lines, *keys)
        .groupBy(*keys)
        .agg(total("recurring").alias("recurring_pay"))
    )


def build_month_intervals(lines: DataFrame) -> DataFrame:
    """Build a one-month interval per employee and month, in the schema that ``coalesce_intervals`` expects."""
    monthly_totals = recurring_pay(lines, [*EMPLOYEE_KEY, "pay_month"])
    return monthly_totals.selectExpr(
        *EMPLOYEE_KEY,
        "pay_month AS from_month",
        "pay_month AS to_month",
        "recurring_pay",
        "false AS is_latest",
    )


def coalesce_intervals(intervals: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Sum overlapping pay intervals, then merge consecutive months with equal pay.

    A late-arriving line can therefore split a stored interval or fill the gap between two. The sweep-line algorithm
    processes only interval boundaries, regardless of interval length. Rows are repartitioned by employee into
    ``n_tasks`` partitions; by default Spark chooses the number.
    """
    partitioned = (
        intervals.repartition(n_tasks, *EMPLOYEE_KEY)
        if n_tasks
        else intervals.repartition(*EMPLOYEE_KEY)
    )
    boundaries = partitioned.selectExpr(
        *EMPLOYEE_KEY,
        "stack(2, from_month, recurring_pay, 1, add_months(to_month, 1), -recurring_pay, -1) AS (month, rise, opened)",
    )
    deltas = boundaries.groupBy(*EMPLOYEE_KEY, "month").agg(
        expr("sum(rise) AS rise"), expr("sum(opened) AS opened")
    )
    over_clause = f"OVER (PARTITION BY {', '.join(EMPLOYEE_KEY)} ORDER BY month)"
    running_totals = deltas.selectExpr(
        "*", f"sum(rise) {over_clause} AS pay", f"sum(opened) {over_clause} AS n_open"
    )
    changes = running_totals.filter(
        "rise != 0 OR n_open = 0 OR n_open = opened"
    ).selectExpr(
        *EMPLOYEE_KEY,
        "month AS from_month",
        f"add_months(lead(month) {over_clause}, -1) AS to_month",
        f"CAST(pay AS {TOTAL_TYPE}) AS recurring_pay",
        f"lead(month, 2) {over_clause} IS NULL AS is_latest",
        "n_open",
    )
    return changes.filter("n_open > 0").drop("n_open")
