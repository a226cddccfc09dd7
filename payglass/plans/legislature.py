"""Jobs that expose each step of building the legislature's payroll from its saved pages as a separate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payglass.sources import legislature
from payglass.sources.tables import Tables


def legislature_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the ordered staff roster from the JSON embedded in the roster pages."""
    return legislature.build_numbered_roster(_read_legislature_pages(spark, input_dir))


def open_contracts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee's active contract."""
    return legislature.find_active_contracts(_read_legislature_pages(spark, input_dir))


def payslip_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract payslip items from truncated JSON, with one row per monthly amount."""
    return legislature.explode_payslip_amounts(
        _read_legislature_pages(spark, input_dir)
    )


def payslip_average_pay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the average monthly pay for each payslip as of its last paid month."""
    paid_payslips = legislature.extract_payslip_components(
        _read_legislature_pages(spark, input_dir)
    ).filter("month_no IS NOT NULL")
    monthly_pay = legislature.average_pay(col("month_no")).alias("monthly_pay")
    return paid_payslips.select(
        "contract_id", "month_no", "has_thirteenth", monthly_pay
    )


def legislature_modal_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most common payroll month among the first roster entries and compare it with the full roster."""
    return legislature.count_month_votes(_read_legislature_pages(spark, input_dir))


def _read_legislature_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    return Tables(spark, input_dir)["legislature_pages"]
