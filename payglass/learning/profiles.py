"""Cluster employees by pay level, pay volatility and deductions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit

from payglass.cluster import run_concurrently, materialize_with_metrics
from payglass.operators.pay_lines import EMPLOYEE_KEY, parse_pay_lines

FEATURES = ("log_pay", "peak_ratio", "debit_share")

# A standard deviation below this is rounding error, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def build_pay_profiles(lines: DataFrame, min_months: int = 6) -> DataFrame:
    """Compute ``FEATURES`` for each employee with at least ``min_months`` months of positive gross pay."""
    parsed_df = parse_pay_lines(lines, "pay_month", "staff_no")
    monthly_df = parsed_df.groupBy(*EMPLOYEE_KEY, "pay_month").agg(
        expr("sum(credit) AS gross"),
        expr("sum(amount) FILTER (WHERE NOT is_credit) AS debits"),
    )
    employees_df = (
        monthly_df.filter("gross > 0")
        .groupBy(*EMPLOYEE_KEY)
        .agg(
            expr("count(*) AS n_months"),
            expr("double(sum(gross)) AS gross"),
            expr("double(max(gross)) AS peak"),
            expr("double(nvl(sum(debits), 0)) AS debits"),
        )
    )
    return employees_df.filter(f"n_months >= {int(min_months)}").selectExpr(
        *EMPLOYEE_KEY,
        "ln(gross / n_months) AS log_pay",
        "peak / (gross / n_months) AS peak_ratio",
        "debits / gross AS debit_share",
    )


def cluster_profiles(profiles: DataFrame, k: int = 6, restarts: int = 3) -> DataFrame:
    """Add ``cluster_id`` from k-means on the standardised features, using the lowest-cost of ``restarts`` runs."""
    stat_exprs = {
        f"{stat}_{name}": expr(f"{stat}({name})")
        for name in FEATURES
        for stat in ("avg", "stddev_pop")
    }
    profiles_df, metrics = materialize_with_metrics(
        profiles, n_employees=expr("count(*)"), **stat_exprs
    )
    if metrics["n_employees"] < 2:
        return profiles_df.withColumn("cluster_id", lit(0))

    def standardise(name: str) -> Column:
        stddev = metrics[f"stddev_pop_{name}"]
        return (
            (col(name) - metrics[f"avg_{name}"]) / stddev
            if stddev > _MIN_STDDEV
            else lit(0.0)
        )

    features_df = profiles_df.withColumn(
        "features", array_to_vector(array(*map(standardise, FEATURES)))
    )
    estimators = [
        KMeans(k=k, seed=seed, maxIter=20, tol=0.02, predictionCol="cluster_id")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        [
            lambda estimator=estimator: estimator.fit(features_df)
            for estimator in estimators
        ],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
