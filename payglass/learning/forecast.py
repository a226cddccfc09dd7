"""Forecast each agency's wage bill."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, lit, zeroifnull

from payglass.cluster import materialize
from payglass.functions.money import total
from payglass.operators.agencies import AGENCY_KEY
from payglass.operators.pay_lines import parse_pay_lines

CUTOFF_DATE = date(2022, 10, 1)

# Fallback factors for calendar months with no observations. December is doubled to account for the 13th salary.
_DEFAULT_SEASONAL_FACTORS = [1.0] * 11 + [2.0]


def forecast_wage_bills(
    pay_lines_df: DataFrame, cutoff: date = CUTOFF_DATE, horizon: int = 3
) -> DataFrame:
    """Forecast the ``horizon`` months after ``cutoff`` for each agency active at the cutoff, alongside actual pay.

    A forecast is the agency's level times a seasonal factor. The level is an exponentially weighted mean of its
    seasonally adjusted wage bills, with each month weighted three times as much as the previous one. Seasonal
    factors are pooled across agencies, since a single agency has too few observations per calendar month.
    """
    parsed_df = parse_pay_lines(pay_lines_df, "pay_month", "agency")
    wage_bills_df = materialize(
        parsed_df.groupBy(*AGENCY_KEY, "pay_month").agg(
            total("credit").alias("actual_pay")
        )
    )
    with_age_df = wage_bills_df.selectExpr(
        "*",
        "double(actual_pay) AS bill",
        f"int(months_between(DATE '{cutoff}', pay_month)) AS age",
    )
    history_df = with_age_df.filter("age >= 0")
    seasonal_factor = element_at(
        lit(_compute_seasonal_factors(history_df)), F.month("pay_month")
    )

    weighted_df = history_df.withColumns(
        {"adjusted": col("bill") / seasonal_factor, "weight": expr("pow(3, -age)")}
    )
    levels_df = weighted_df.groupBy(*AGENCY_KEY).agg(
        expr("greatest(try_divide(sum(adjusted * weight), sum(weight)), 0) AS level"),
        expr("min(age) AS age"),
    )
    months_sql = f"transform(sequence(1, {int(horizon)}), ahead -> add_months(DATE '{cutoff}', ahead))"
    horizon_df = levels_df.filter("age = 0").withColumn(
        "pay_month", expr(f"explode({months_sql})")
    )
    forecasts_df = horizon_df.select(
        *AGENCY_KEY, "pay_month", (col("level") * seasonal_factor).alias("forecast_pay")
    )
    with_actuals_df = forecasts_df.join(
        wage_bills_df, [*AGENCY_KEY, "pay_month"], "left"
    )
    return with_actuals_df.withColumn("actual_pay", zeroifnull("actual_pay"))


def _compute_seasonal_factors(history_df: DataFrame) -> list[float]:
    """Compute each calendar month's ratio of wage bills to their centered five-month rolling medians."""
    window_sql = "PARTITION BY portal, agency ORDER BY age RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING"
    windowed_df = history_df.selectExpr(
        "pay_month",
        "bill",
        f"sort_array(collect_list(bill) OVER ({window_sql})) AS nearby",
    )
    ratio = expr(
        "try_divide(sum(bill), sum(nearby[(size(nearby) - 1) DIV 2])) AS factor"
    )
    factors_df = (
        windowed_df.filter("size(nearby) >= 3").groupBy(F.month("pay_month")).agg(ratio)
    )
    observed_factors = dict(factors_df.filter("factor > 0").collect())
    return [
        observed_factors.get(month, default)
        for month, default in enumerate(_DEFAULT_SEASONAL_FACTORS, start=1)
    ]
