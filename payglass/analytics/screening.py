"""Detect incomplete or anomalous releases by comparing each one with the previous release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, expr, lit, size, when

from payglass.cluster import run_concurrently, stage
from payglass.operators.joins import join_summary
from payglass.operators.running import with_running_total

_RELEASE_KEY = ["portal", "release_id"]


def with_previous_release(files: DataFrame, series: Column) -> DataFrame:
    """Return each release with its ``previous_release_id`` per portal and series, ordered by earliest ``landed_at``."""
    releases = files.groupBy(*_RELEASE_KEY, series.alias("series")).agg(
        F.min("landed_at").alias("landed_at")
    )
    previous_id_expr = "lag(release_id) OVER (PARTITION BY portal, series ORDER BY landed_at, release_id)"
    return releases.selectExpr(
        *_RELEASE_KEY, f"{previous_id_expr} AS previous_release_id"
    )


def compare_with_previous_release(releases: DataFrame, payroll: DataFrame) -> DataFrame:
    """Add ``n_rows`` to each release, plus ``kept_share`` and ``pay_shift`` relative to the previous release.

    ``kept_share`` is the fraction of the previous release's people, keyed by agency and name, who are still present.
    ``pay_shift`` is the exact Kolmogorov-Smirnov distance between the two pay distributions, with pay rounded to
    cents. Each metric is null if there is nothing to compare.
    """
    successors = releases.selectExpr(
        "portal", "previous_release_id AS release_id", "release_id AS successor"
    )
    previous_payroll = (
        payroll.join(successors, _RELEASE_KEY)
        .withColumn("release_id", col("successor"))
        .drop("successor")
    )
    combined_payroll = payroll.withColumn("is_own", lit(True)).unionByName(
        previous_payroll.withColumn("is_own", lit(False))
    )
    retention, pay_shifts = run_concurrently(
        releases.sparkSession,
        [
            lambda: stage(_compute_staff_retention(combined_payroll)),
            lambda: stage(_compute_pay_shifts(combined_payroll)),
        ],
    )
    return (
        releases.join(retention, _RELEASE_KEY, "left")
        .join(pay_shifts, _RELEASE_KEY, "left")
        .fillna(0, "n_rows")
    )


def with_hold_reasons(
    release_metrics: DataFrame, min_kept_share: float, max_pay_shift: float
) -> DataFrame:
    """Add ``is_held`` and the failed checks as ``reasons``. A metric that is null or equal to its threshold passes."""
    failure_conditions = {
        "no rows": col("n_rows") == 0,
        "too few people kept": col("kept_share") < min_kept_share,
        "pay shifted": col("pay_shift") > max_pay_shift,
    }
    reasons = array_compact(
        array(
            *(
                when(condition, reason)
                for reason, condition in failure_conditions.items()
            )
        )
    )
    return release_metrics.withColumns(
        {"is_held": size(reasons) > 0, "reasons": reasons}
    )


def _release_count_columns() -> list[Column]:
    return [
        expr("count_if(is_own) AS n_own"),
        expr("count_if(NOT is_own) AS n_previous"),
    ]


def _compute_staff_retention(combined_payroll: DataFrame) -> DataFrame:
    counts_by_person = combined_payroll.groupBy(
        *_RELEASE_KEY, "agency", "staff_name"
    ).agg(*_release_count_columns())
    in_previous_release = (
        "n_previous > 0 AND agency IS NOT NULL AND staff_name IS NOT NULL"
    )
    return counts_by_person.groupBy(*_RELEASE_KEY).agg(
        expr("sum(n_own) AS n_rows"),
        expr(
            f"try_divide(count_if({in_previous_release} AND n_own > 0), count_if({in_previous_release})) AS kept_share"
        ),
    )


def _compute_pay_shifts(combined_payroll: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the pay distributions of each release and its predecessor.

    The CDF difference is a running total over amounts, scaled to integers so it stays exact until the final division.
    """
    rows_with_pay = combined_payroll.filter("monthly_pay IS NOT NULL")
    amount_counts = stage(
        rows_with_pay.groupBy(
            *_RELEASE_KEY, expr("round(monthly_pay, 2) AS amount")
        ).agg(*_release_count_columns())
    )
    sample_sizes = amount_counts.groupBy(*_RELEASE_KEY).agg(
        *(
            expr(f"CAST(sum(n_{side}) AS decimal(14)) AS all_{side}")
            for side in ("own", "previous")
        )
    )
    counts_with_sizes = join_summary(
        amount_counts,
        sample_sizes.filter("all_own > 0 AND all_previous > 0"),
        _RELEASE_KEY,
    )
    cdf_differences = with_running_total(
        counts_with_sizes,
        _RELEASE_KEY,
        ["amount"],
        "n_own * all_previous - n_previous * all_own",
    )
    ks_distance_expr = "double(max(abs(running_total))) / double(max(all_own * all_previous)) AS pay_shift"
    return cdf_differences.groupBy(*_RELEASE_KEY).agg(expr(ks_distance_expr))
