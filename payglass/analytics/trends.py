"""Gross pay and headcount trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from payglass.functions.money import TOTAL_TYPE, total
from payglass.operators.agencies import AGENCY_KEY
from payglass.operators.pay_lines import parse_pay_lines

# HyperLogLog with 2**14 registers takes at most 16 KiB and has a standard error of 0.8%.
_SKETCH_BITS = 14

_AGENCY_MONTH_WINDOW = "PARTITION BY portal, agency ORDER BY pay_month"


def aggregate_agency_months(lines: DataFrame) -> DataFrame:
    """Compute monthly headcount, gross pay and growth ratios per agency.

    Missing months between an agency's first and last month are filled with zeros.
    """
    parsed_lines = parse_pay_lines(lines, "pay_month", "agency")
    monthly_totals = parsed_lines.groupBy(*AGENCY_KEY, "pay_month").agg(
        expr("count(DISTINCT staff_no) AS headcount"),
        total("credit").alias("gross_pay"),
    )
    totals_with_gaps = monthly_totals.selectExpr(
        "*",
        f"months_between(lead(pay_month) OVER ({_AGENCY_MONTH_WINDOW}), pay_month) AS to_next",
    )
    gap_filled_totals = totals_with_gaps.withColumn(
        "offset", expr("explode(sequence(0, int(nvl(to_next, 1)) - 1))")
    ).selectExpr(
        *AGENCY_KEY,
        "add_months(pay_month, offset) AS pay_month",
        "if(offset = 0, headcount, 0) AS headcount",
        "if(offset = 0, gross_pay, 0) AS gross_pay",
    )
    return gap_filled_totals.selectExpr(
        "*",
        f"try_divide(double(gross_pay), lag(gross_pay, 1) OVER ({_AGENCY_MONTH_WINDOW})) AS month_ratio",
        f"try_divide(double(gross_pay), lag(gross_pay, 12) OVER ({_AGENCY_MONTH_WINDOW})) AS year_ratio",
        f"CAST(sum(gross_pay) OVER ({_AGENCY_MONTH_WINDOW} ROWS 11 PRECEDING) AS {TOTAL_TYPE}) AS trailing_pay",
    )


def build_staff_sketches(lines: DataFrame) -> DataFrame:
    """Build a line count and a mergeable, bounded-size HyperLogLog sketch of staff for each pay label and month."""
    return (
        parse_pay_lines(lines, "pay_month", "pay_label", "staff_no")
        .groupBy("pay_label", "pay_month")
        .agg(
            expr("count(*) AS n_lines"),
            expr(
                f"hll_sketch_agg(xxhash64(portal, staff_no), {_SKETCH_BITS}) AS staff"
            ),
        )
    )


def estimate_distinct_staff(sketches: DataFrame) -> DataFrame:
    """Estimate distinct staff per pay label and year by merging the output of ``build_staff_sketches``.

    Rows with ``pay_year`` 0 cover all years.
    """
    sketches_with_year = sketches.withColumn(
        "pay_year", expr("explode(array(year(pay_month), 0))")
    )
    return sketches_with_year.groupBy("pay_label", "pay_year").agg(
        expr("sum(n_lines) AS n_lines"),
        expr("hll_sketch_estimate(hll_union_agg(staff)) AS staff_estimate"),
    )
