"""Pay distributions, totals and snapshot diffs for stored payrolls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, get, lit, percentile_approx

from payglass.functions.text import name_key
from payglass.operators.agencies import AGENCY_KEY
from payglass.operators.running import with_running_total
from payglass.operators.snapshots import get_recent_snapshots
from payglass.operators.versions import top_k_per_group

PERCENTILES = (10, 25, 50, 75, 90, 99)

_EXACT_QUANTILES = {"median_pay": "0.5", "p90_pay": "0.9"}


def compute_agency_statistics(payroll: DataFrame) -> DataFrame:
    """Compute exact statistics over each agency's positive pay values.

    Equal values are counted first, then ranked with a distributed running total. Quantiles and the Gini
    coefficient reduce to simple aggregations over ranks, so no task has to hold all of an agency's values.
    """
    value_counts = payroll.groupBy(
        *AGENCY_KEY, expr("if(monthly_pay > 0, monthly_pay, NULL) AS pay")
    ).agg(expr("count(*) AS n_rows"), expr("count_if(monthly_pay > 0) AS n_paid"))
    ranked_values = with_running_total(value_counts, AGENCY_KEY, ["pay"], "n_paid")
    quantile_bounds = [
        expr(
            f"min(pay) FILTER (WHERE running_total > {rounding}({q} * (group_total - 1))) AS {name}_{rounding}"
        )
        for name, q in _EXACT_QUANTILES.items()
        for rounding in ("floor", "ceil")
    ]
    agency_stats = ranked_values.groupBy(*AGENCY_KEY).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_paid) AS n_paid"),
        expr("sum(pay * n_paid) AS total_pay"),
        # Sum of pairwise differences: a value is added once per smaller value and subtracted once per larger one.
        expr(
            "sum(pay * n_paid * ((running_total - n_paid) - (group_total - running_total))) AS differences"
        ),
        *quantile_bounds,
    )
    quantiles = [
        f"{name}_floor + ({name}_ceil - {name}_floor) * ({q} * (n_paid - 1) % 1) AS {name}"
        for name, q in _EXACT_QUANTILES.items()
    ]
    return agency_stats.selectExpr(
        *AGENCY_KEY,
        "n_rows",
        "n_paid",
        "try_divide(total_pay, n_paid) AS mean_pay",
        *quantiles,
        "try_divide(differences, n_paid * total_pay) AS gini",
    )


def compute_approximate_quantiles(
    payroll: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate pay quantiles per portal and overall (``all``), using mergeable sketches with a 1/2,000 rank error."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        payroll.filter("monthly_pay IS NOT NULL")
        .rollup("portal")
        .agg(
            expr("count(*) AS n_values"),
            percentile_approx("monthly_pay", probabilities, 2_000).alias("estimates"),
        )
    )
    return estimates.selectExpr("*", "posexplode(estimates)").select(
        expr("nvl(portal, 'all') AS portal"),
        get(lit(list(percentiles)), "pos").alias("pct"),
        "n_values",
        expr("col AS pay_estimate"),
    )


def rollup_totals(payroll: DataFrame, portals: DataFrame) -> DataFrame:
    """Roll up row counts, distinct names and pay by agency, portal, jurisdiction and overall.

    Rows are pre-aggregated by name, because the rollup replicates its input once per level.
    """
    pay_by_name = payroll.groupBy(*AGENCY_KEY, "staff_name").agg(
        expr("count(*) AS n_rows"),
        expr("count(monthly_pay) AS n_paid"),
        expr("sum(monthly_pay) AS pay"),
    )
    pay_with_jurisdiction = pay_by_name.join(
        portals.select("portal", "jurisdiction"), "portal"
    )
    totals = pay_with_jurisdiction.rollup("jurisdiction", *AGENCY_KEY).agg(
        expr(
            "elt(1 + bit_count(grouping_id()), 'agency', 'portal', 'jurisdiction', 'all') AS group_level"
        ),
        expr("sum(n_rows) AS n_rows"),
        expr("count(DISTINCT staff_name) AS n_names"),
        expr("sum(pay) AS total_pay"),
        expr("try_divide(sum(pay), sum(n_paid)) AS mean_pay"),
    )
    return totals.select(
        "group_level",
        "jurisdiction",
        *AGENCY_KEY,
        "n_rows",
        "n_names",
        "total_pay",
        "mean_pay",
    )


def find_top_earners(payroll: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-paid names in each agency. Each name is ranked once, by its maximum pay."""
    valid_rows = payroll.filter("staff_name IS NOT NULL AND monthly_pay IS NOT NULL")
    max_pay_by_name = valid_rows.groupBy(*AGENCY_KEY, "staff_name").agg(
        expr("max(monthly_pay) AS monthly_pay")
    )
    top_earners = top_k_per_group(
        max_pay_by_name, AGENCY_KEY, [desc("monthly_pay"), "staff_name"], k, "pay_rank"
    )
    return top_earners.select(*AGENCY_KEY, "pay_rank", "staff_name", "monthly_pay")


def find_multi_agency_names(payroll: DataFrame) -> DataFrame:
    """Find names that appear in two or more agencies, ignoring case, accents and whitespace differences."""
    positions = payroll.groupBy(
        name_key(col("staff_name")).alias("name_key"), *AGENCY_KEY
    ).agg(expr("max(monthly_pay) AS pay"))
    name_stats = positions.groupBy("name_key").agg(
        expr("count_if(name_key != '') AS n_posts"),
        expr("bigint(size(collect_set(portal))) AS n_portals"),
        expr("sum(pay) AS total_pay"),
    )
    return name_stats.filter("n_posts > 1")


def diff_latest_snapshots(snapshots: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Return people added, removed or changed between each portal's two latest snapshots, using one aggregation."""
    latest_snapshots = get_recent_snapshots(snapshots, 2).selectExpr(
        "snapshot_id",
        "portal",
        "recency = 1 AS is_new",
        "count(*) OVER (PARTITION BY portal) AS n_snapshots",
    )
    rows = snapshot_rows.filter("staff_name IS NOT NULL").join(
        latest_snapshots.filter("n_snapshots = 2"), "snapshot_id"
    )
    comparison = rows.groupBy(*AGENCY_KEY, "staff_name").agg(
        expr("count_if(NOT is_new) AS old_rows"),
        expr("count_if(is_new) AS new_rows"),
        expr("max(monthly_pay) FILTER (WHERE NOT is_new) AS old_pay"),
        expr("max(monthly_pay) FILTER (WHERE is_new) AS new_pay"),
    )
    return comparison.filter(
        "old_rows != new_rows OR old_pay IS DISTINCT FROM new_pay"
    ).selectExpr(
        *AGENCY_KEY,
        "staff_name",
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change_kind",
        "old_rows",
        "new_rows",
        "old_pay",
        "new_pay",
    )
