"""Data quality audits that use raw pay lines to measure where the payroll rules give misleading results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, try_divide, upper, xxhash64

from payglass.cluster import get_limit, stage, compute_num_partitions
from payglass.functions.money import (
    CREDIT_FLAGS,
    TOTAL_TYPE,
    amount,
    excluded_by,
    total,
    uplift,
)
from payglass.functions.text import without_accents
from payglass.operators.bloom import BYTES_PER_KEY, BloomFilter
from payglass.operators.pay_lines import (
    EMPLOYEE_KEY,
    PERSON_MONTH_KEY,
    recurring_pay,
    parse_pay_lines,
)

# Matches annual pay labels after uppercasing and stripping accents.
_ANNUAL_PAY_PATTERN = "DECIMO TERCEIRO|FERIAS"


def find_name_collisions(lines: DataFrame) -> DataFrame:
    """Find months in which several staff numbers share a name in one agency, with their combined and maximum pay."""
    employee_pay = recurring_pay(lines, [*PERSON_MONTH_KEY, "staff_no"])
    pay_by_name = employee_pay.groupBy(*PERSON_MONTH_KEY).agg(
        expr("count(*) AS n_staff"),
        total("recurring_pay").alias("merged_pay"),
        expr("max(recurring_pay) AS largest_pay"),
    )
    return pay_by_name.filter("n_staff > 1")


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find groups of lines that are identical in every column except ``line_id`` and ``landed_at``."""
    content_columns = [
        column for column in lines.columns if column not in ("line_id", "landed_at")
    ]
    groups = (
        _find_duplicate_candidates(lines, content_columns)
        .groupBy("hash", *content_columns)
        .agg(
            expr("min(line_id) AS first_line_id"),
            expr("count(*) AS n_copies"),
            expr("min(landed_at) AS first_landed_at"),
            expr("max(landed_at) AS last_landed_at"),
        )
    )
    excess_amount = amount(col("amount")) * expr("CAST(n_copies - 1 AS decimal(19, 0))")
    return groups.filter("n_copies > 1").select(
        "first_line_id",
        "portal",
        "n_copies",
        "first_landed_at",
        "last_landed_at",
        excess_amount.cast(TOTAL_TYPE).alias("excess_amount"),
    )


def audit_label_exclusions(lines: DataFrame) -> DataFrame:
    """Return each credit label's total amount and matching exclusion, flagging annual pay that is not excluded."""
    credit_lines = lines.filter(col("credit_flag").isin(*CREDIT_FLAGS))
    label_totals = credit_lines.groupBy(
        "portal", expr("nvl(pay_label, '') AS pay_label")
    ).agg(
        expr("count(*) AS n_lines"), total(amount(col("amount"))).alias("total_amount")
    )
    is_annual_pay = without_accents(upper("pay_label")).rlike(_ANNUAL_PAY_PATTERN)
    classified_labels = label_totals.withColumn(
        "excluded_by", excluded_by(col("pay_label"))
    )
    return classified_labels.withColumn(
        "slips_through", isnull("excluded_by") & is_annual_pay
    )


def compare_uplift_to_actual(lines: DataFrame) -> DataFrame:
    """Compare average monthly credits with uplifted recurring pay for each employee's full calendar years."""
    parsed_lines = parse_pay_lines(lines, "pay_month", "staff_no")
    employee_years = parsed_lines.groupBy(
        *EMPLOYEE_KEY, expr("year(pay_month) AS pay_year")
    ).agg(
        expr("bit_count(bit_or(shiftleft(1, month(pay_month)))) AS n_months"),
        (total("credit").cast("double") / 12).alias("actual_pay"),
        uplift(total("recurring").cast("double") / 12).alias("estimated_pay"),
    )
    full_years = employee_years.filter("n_months = 12").drop("n_months")
    return full_years.withColumn(
        "estimate_ratio", try_divide("estimated_pay", "actual_pay")
    )


def find_pay_spikes(
    lines: DataFrame, factor: int = 3, min_months: int = 6
) -> DataFrame:
    """Find months in which pay exceeds ``factor`` times the employee's median.

    The collected arrays hold one element per month, so their size is bounded.
    """
    monthly_pay = recurring_pay(lines, [*EMPLOYEE_KEY, "pay_month"])
    pay_histories = monthly_pay.groupBy(*EMPLOYEE_KEY).agg(
        expr("sort_array(collect_list(struct(recurring_pay, pay_month))) AS months")
    )
    # Twice the median is still a decimal with scale 2, so the comparison is exact.
    pay_with_median = pay_histories.filter(
        f"size(months) >= {int(min_months)}"
    ).selectExpr(
        *EMPLOYEE_KEY,
        "months[(size(months) - 1) DIV 2].recurring_pay + months[size(months) DIV 2].recurring_pay AS twice_median",
        "inline(months)",
    )
    return pay_with_median.filter(
        f"twice_median > 0 AND 2 * recurring_pay > {factor} * twice_median"
    ).selectExpr(
        *EMPLOYEE_KEY,
        "pay_month",
        "recurring_pay",
        "double(twice_median) / 2 AS median_pay",
    )


def _find_duplicate_candidates(
    lines: DataFrame, content_columns: list[str]
) -> DataFrame:
    """Return lines whose ``hash`` of ``content_columns`` occurs more than once, plus Bloom filter false positives.

    All other lines are unique and can skip the full aggregation.
    """
    spark = lines.sparkSession
    hashed_lines = lines.withColumn("hash", xxhash64(*content_columns))
    duplicate_hashes = stage(
        hashed_lines.groupBy("hash").count().filter("count > 1").select("hash")
    )
    n_groups = duplicate_hashes.count()
    max_keys = max(get_limit(spark, "broadcastBytes"), 0) // BYTES_PER_KEY
    candidates = BloomFilter(duplicate_hashes, min(n_groups, max_keys)).passing(
        hashed_lines
    )
    # With few groups, map-side aggregation is cheapest. With many, repartition first so they fit in task memory.
    if n_groups <= get_limit(spark, "groupedRowsPerTask"):
        return candidates
    return candidates.repartition(
        compute_num_partitions(spark, n_groups, "groupedRowsPerTask"), "hash"
    )
