"""Meeting costs, calendar load and attendance graph analysis."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from payglass.cluster import materialize
from payglass.functions.addresses import extract_host
from payglass.functions.dates import SECONDS_PER_HOUR, utc_month
from payglass.operators.graph import connected_components, page_rank
from payglass.operators.joins import join_summary
from payglass.operators.matching import with_matched_pay
from payglass.operators.running import with_running_total

HOURS_PER_MONTH = 200


def join_participant_pay(
    meetings: DataFrame, lookup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per participant of each meeting with a positive duration, joined to the pay from ``lookup``."""
    duration_expr = f"(unix_seconds(end_ts) - unix_seconds(start_ts)) / {SECONDS_PER_HOUR} AS duration_hours"
    valid_meetings = materialize(
        _filter_positive_duration(meetings).selectExpr(
            "uid", "organizer", "start_ts", duration_expr, "participants"
        )
    )
    participants = valid_meetings.withColumn("email", explode("participants")).drop(
        "participants"
    )
    return with_matched_pay(participants, lookup(participants))


def costs(
    participants: DataFrame, hours_per_month: float = HOURS_PER_MONTH
) -> DataFrame:
    """Compute each meeting's cost, with lower and upper bounds because an address may match several payroll rows."""
    cost_to_pay_column = {
        "cost": "mean_pay",
        "cost_low": "min_pay",
        "cost_high": "max_pay",
    }
    return participants.groupBy("uid", "duration_hours").agg(
        expr("count(*) AS n_participants"),
        expr("count(mean_pay) AS n_priced"),
        *(
            expr(
                f"sum({pay_column}) * duration_hours / {hours_per_month} AS {cost_column}"
            )
            for cost_column, pay_column in cost_to_pay_column.items()
        ),
    )


def aggregate_costs_by_host_month(
    participants: DataFrame, hours_per_month: float = HOURS_PER_MONTH
) -> DataFrame:
    """Aggregate participant hours and cost by email host and month.

    ``guest_cost`` is the portion spent in meetings organized by other hosts.
    """
    participant_costs = participants.withColumns(
        {
            "host": extract_host(col("email")),
            "organizer_host": extract_host(col("organizer")),
            "meeting_month": utc_month(col("start_ts")),
            "seat_cost": expr(
                f"zeroifnull(mean_pay) * duration_hours / {hours_per_month}"
            ),
        }
    )
    return (
        participant_costs.filter("host IS NOT NULL")
        .groupBy("host", "meeting_month")
        .agg(
            expr("count(DISTINCT uid) AS n_meetings"),
            expr("count(*) AS n_seats"),
            expr("count(mean_pay) AS n_priced"),
            expr("sum(duration_hours) AS seat_hours"),
            expr("sum(seat_cost) AS cost"),
            expr("sum(if(host <=> organizer_host, 0, seat_cost)) AS guest_cost"),
        )
    )


def compute_busy_time(meetings: DataFrame) -> DataFrame:
    """Compute booked seconds, busy seconds (overlaps counted once) and peak concurrent meetings per address.

    Uses a sweep line over start and end events, whose running total is the number of meetings in progress. Busy
    time is the sum of the timestamps at which that total drops to 0 minus those at which it rises from 0.
    """
    participants = _filter_positive_duration(meetings).selectExpr(
        "explode(participants) AS email", "start_ts", "end_ts"
    )
    events = participants.selectExpr(
        "email",
        "stack(2, unix_seconds(start_ts), 1, unix_seconds(end_ts), -1) AS (instant, step)",
    )
    deltas = events.groupBy("email", "instant").agg(
        expr("sum(step) AS step"), expr("count_if(step > 0) AS n_starts")
    )
    overlap_counts = with_running_total(deltas, ["email"], ["instant"], "step")
    return overlap_counts.groupBy("email").agg(
        expr("sum(n_starts) AS n_meetings"),
        expr("-sum(step * instant) AS booked_seconds"),
        expr(
            "sum((int(running_total = 0) - int(running_total = step)) * instant) AS busy_seconds"
        ),
        expr("max(running_total) AS peak_overlap"),
    )


def find_meeting_components(meetings: DataFrame) -> DataFrame:
    """Assign each person to a connected component (``circle_id``) of the attendance graph.

    Linking each participant to the organizer connects a meeting without generating all participant pairs.
    """
    edges = _build_attendance_edges(meetings)
    nodes = edges.groupBy(expr("src AS node")).agg(
        expr("sum(if(src = dst, weight, 0)) AS n_organized")
    )
    node_components = materialize(
        nodes.join(connected_components(edges.drop("weight")).hint("merge"), "node")
    )
    component_stats = node_components.groupBy("component").agg(
        expr("min(node) AS circle_id"),
        expr("count(*) AS circle_size"),
        expr("sum(n_organized) AS n_meetings"),
    )
    nodes_with_stats = join_summary(node_components, component_stats, ["component"])
    return nodes_with_stats.selectExpr(
        "node AS email", "circle_id", "circle_size", "n_meetings"
    )


def compute_pagerank(meetings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over participant-to-organizer edges, weighted by the number of meetings."""
    edges = _build_attendance_edges(meetings)
    endpoints = edges.selectExpr(
        "stack(2, src, false, dst, src != dst) AS (node, is_followed)"
    )
    nodes = endpoints.groupBy("node").agg(expr("count_if(is_followed) AS n_followers"))
    ranks = page_rank(nodes, edges.filter("src != dst"), iterations)
    return ranks.selectExpr("node AS email", "score", "n_followers")


def _filter_positive_duration(meetings: DataFrame) -> DataFrame:
    return meetings.filter("end_ts > start_ts")


def _build_attendance_edges(meetings: DataFrame) -> DataFrame:
    """Build edges from participant ``src`` to organizer ``dst``, weighted by meeting count, including self-loops."""
    attendance = meetings.selectExpr(
        "explode(array_distinct(transform(participants, email -> lower(email)))) AS src",
        "lower(organizer) AS dst",
    )
    return materialize(attendance.groupBy("src", "dst").agg(expr("count(*) AS weight")))
