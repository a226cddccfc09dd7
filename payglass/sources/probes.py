"""Derive a portal's latest available release month from the probe log, either now or as of each past day.

The log is first deduplicated to one probe per pay month and day, so window sizes depend on the date range
rather than on how often a portal is polled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from payglass.functions.arrays import select_by_key
from payglass.functions.dates import utc_day, utc_month
from payglass.operators.versions import get_latest_records

LOOK_BACK_MONTHS = 12

# A pay system's archive is considered complete only if its size in bytes exceeds this threshold.
COMPLETE_SIZE_THRESHOLDS = {"SIAPE": 51_200_000, "BACEN": 102_400}

_PROBE_ORDER = ["probed_at", "probe_id"]


@dataclass(frozen=True)
class AvailabilityRule:
    """SQL predicates on a probe that control the search backwards from a portal's latest month.

    The search stops without a result at a month that matches neither ``available`` nor ``pass_over``.
    """

    available: str
    pass_over: str = "true"

    def verdict(self) -> Column:
        """Return true if the month is available, false if it stops the search, and null if it is skipped."""
        return expr(
            f"CASE WHEN {self.available} THEN true WHEN {self.pass_over} THEN NULL ELSE false END"
        )


HAS_RECORDS = AvailabilityRule("n_records > 0")
NOT_REDIRECTED = AvailabilityRule("http_status = 200 AND NOT redirected")
FIRST_AFTER_NOT_FOUND = AvailabilityRule(
    "http_status = 200", pass_over="http_status = 404"
)


def find_latest_available_month(
    probes: DataFrame, portal: str, rule: AvailabilityRule, as_of: datetime
) -> DataFrame:
    """Return the latest available month according to a portal's most recent probes, looking back from ``as_of``."""
    portal_probes = probes.filter(col("portal") == portal).withColumn(
        "probe_day", utc_month(lit(as_of))
    )
    return (
        _join_probes_as_of_day(portal_probes, {portal: rule})
        .filter("pay_month IS NOT NULL")
        .select("pay_month")
    )


def find_latest_available_month_by_day(
    probes: DataFrame, rules: Mapping[str, AvailabilityRule]
) -> DataFrame:
    """Return each portal's latest available month as of the end of each day on which it was probed."""
    portal_probes = probes.filter(col("portal").isin(*rules)).withColumn(
        "probe_day", utc_day(col("probed_at"))
    )
    return _join_probes_as_of_day(portal_probes, rules)


def find_complete_months(probes: DataFrame, portal: str) -> DataFrame:
    """Return each pay system's months whose latest probe shows a complete archive."""
    latest_probes = get_latest_records(
        _get_pay_system_probes(probes, portal),
        ["pay_system", "pay_month"],
        _PROBE_ORDER,
    )
    return latest_probes.filter("is_complete").select("pay_system", "pay_month")


def find_latest_complete_month_by_day(probes: DataFrame, portal: str) -> DataFrame:
    """Return each pay system's latest complete archive as of the end of each day on which it was probed."""
    dated_probes = _get_pay_system_probes(probes, portal).withColumn(
        "probe_day", utc_day(col("probed_at"))
    )
    validity_intervals = get_latest_records(
        dated_probes, ["pay_system", "pay_month", "probe_day"], _PROBE_ORDER
    ).selectExpr(
        "pay_system",
        "probe_day AS from_day",
        """coalesce(
            lead(probe_day) OVER (PARTITION BY pay_system, pay_month ORDER BY probe_day) - 1,
            max(probe_day) OVER (PARTITION BY pay_system)
        ) AS to_day""",
        "if(is_complete, struct(pay_month, n_bytes), NULL) AS archive",
    )
    daily_states = validity_intervals.withColumn(
        "probe_day",
        expr("explode(sequence(from_day, nvl2(archive, to_day, from_day)))"),
    )
    latest_archives = daily_states.groupBy("pay_system", "probe_day").agg(
        expr("max(archive) AS archive"),
        expr("bool_or(probe_day = from_day) AS was_probed"),
    )
    return latest_archives.filter("was_probed").select(
        "pay_system", "probe_day", "archive.pay_month", "archive.n_bytes"
    )


def _get_pay_system_probes(probes: DataFrame, portal: str) -> DataFrame:
    portal_probes = probes.filter(
        (col("portal") == portal) & col("pay_system").isin(*COMPLETE_SIZE_THRESHOLDS)
    )
    exceeds_threshold = col("n_bytes") > select_by_key(
        col("pay_system"), COMPLETE_SIZE_THRESHOLDS
    )
    return portal_probes.withColumn(
        "is_complete", expr("http_status = 200") & exceeds_threshold
    )


def _join_probes_as_of_day(
    probes: DataFrame, rules: Mapping[str, AvailabilityRule]
) -> DataFrame:
    """As-of join each day's look-back months to their latest probes, using a union and a window."""
    keys = ["portal", "pay_month", "probe_day"]
    daily_probes = get_latest_records(probes, keys, _PROBE_ORDER)
    states = daily_probes.selectExpr(
        *keys,
        "struct(http_status, redirected, n_bytes, n_records) AS state",
        "false AS is_asked",
    )
    look_back_sql = f"transform(sequence(0, {LOOK_BACK_MONTHS - 1}), n -> add_months(trunc(probe_day, 'month'), -n))"
    spine = probes.select("portal", "probe_day").distinct()
    spine = spine.selectExpr(
        "*", f"explode({look_back_sql}) AS pay_month", "true AS is_asked"
    )
    forward_filled = states.unionByName(spine, allowMissingColumns=True).withColumn(
        "state",
        expr(
            "last(state) IGNORE NULLS OVER (PARTITION BY portal, pay_month ORDER BY probe_day, is_asked)"
        ),
    )
    verdict = select_by_key(
        col("portal"), {portal: rule.verdict() for portal, rule in rules.items()}
    )
    evaluated = (
        forward_filled.filter("is_asked")
        .select(*keys, "state.*")
        .withColumn("verdict", verdict)
    )
    search_results = evaluated.groupBy("portal", "probe_day").agg(
        expr("max(pay_month) FILTER (WHERE verdict) AS found"),
        expr("max(pay_month) FILTER (WHERE NOT verdict) AS stopped"),
    )
    return search_results.selectExpr(
        "portal", "probe_day", "if(stopped > found, NULL, found) AS pay_month"
    )
