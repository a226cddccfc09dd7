"""Jobs that train a model on the landed tables and apply it in the same run."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from payglass.learning import forecast, linkage, profiles, ranking, repair
from payglass.operators.snapshots import replace_nan_pay_with_null
from payglass.plans.lookups import build_payroll_search
from payglass.sources.tables import Tables


def predict_credit_flag(
    spark: SparkSession, input_dir: str, hold_out_from: date = repair.HOLD_OUT_FROM
) -> DataFrame:
    """Classify pay lines with a missing or malformed flag, and the holdout set, as earnings or deductions."""
    return repair.predict_credit(Tables(spark, input_dir)["pay_lines"], hold_out_from)


def impute_missing_amounts(
    spark: SparkSession, input_dir: str, hold_out_from: date = repair.HOLD_OUT_FROM
) -> DataFrame:
    """Impute the unparseable amounts that the payroll jobs treat as zero, and predict amounts for the holdout set."""
    return repair.impute_amounts(Tables(spark, input_dir)["pay_lines"], hold_out_from)


def rank_ambiguous_matches(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    train_before: datetime = ranking.TRAIN_BEFORE,
) -> DataFrame:
    """Rank the candidate names for each ambiguous email address, training on earlier requester confirmations."""
    tables = Tables(spark, input_dir)
    requests = tables["lookup_requests"]
    return ranking.rank_names(
        build_payroll_search(tables, store_dir).lookup(requests), requests, train_before
    )


def cluster_pay_profiles(spark: SparkSession, input_dir: str, k: int = 6) -> DataFrame:
    """Cluster employees by pay profile to identify those for whom a single month's pay is representative."""
    return profiles.cluster_profiles(
        profiles.build_pay_profiles(Tables(spark, input_dir)["pay_lines"]), k
    )


def forecast_agency_payroll(
    spark: SparkSession,
    input_dir: str,
    cut_off: date = forecast.CUTOFF_DATE,
    horizon: int = 3,
) -> DataFrame:
    """Forecast each agency's wage bill for the months after ``cut_off`` and compare it with actuals."""
    return forecast.forecast_wage_bills(
        Tables(spark, input_dir)["pay_lines"], cut_off, horizon
    )


def link_staff_across_portals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign a person ID to all snapshot rows using record linkage on name rarity, spelling, agency and pay."""
    tables = Tables(spark, input_dir)
    rows = replace_nan_pay_with_null(tables["snapshot_rows"]).join(
        tables["snapshots"], "snapshot_id"
    )
    return linkage.link_people(
        rows.select(
            "row_id", "portal", "snapshot_id", "agency", "staff_name", "monthly_pay"
        )
    )
