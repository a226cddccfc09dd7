"""Jobs that parse emailed calendar invites into meeting tables and compute the cost of meeting time."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from payglass.analytics import meetings as reports
from payglass.analytics.meetings import HOURS_PER_MONTH
from payglass.cluster import run_concurrently, stage
from payglass.functions.dates import utc_month
from payglass.operators import meetings
from payglass.operators.joins import salted_join
from payglass.operators.matching import collect_portal_names
from payglass.plans.lookups import build_payroll_search
from payglass.sources import invites
from payglass.sources.tables import Tables
from payglass.storage.table import OutputFolder, Table


def parse_invites(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode and parse every invite into meeting fields, flagging invalid ones."""
    return _read_parsed_invites(spark, input_dir).select(
        "invite_id", "is_valid", *invites.MEETING_FIELDS
    )


def complete_meeting_ends(
    spark: SparkSession, input_dir: str, mailed: DataFrame | None = None
) -> DataFrame:
    """Return the end time and duration of each valid invite in ``mailed`` (default: all), imputing missing end times."""
    parsed = invites.parse(
        Tables(spark, input_dir)["invites"] if mailed is None else mailed
    )
    imputed = invites.with_imputed_end_times(parsed.filter("is_valid"))
    return imputed.select(
        "invite_id", "uid", "start_ts", "end_ts", "end_source", "duration_seconds"
    )


def meeting_participants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each invite's participants and the portal that covers their email address."""
    return meetings.explode_participants(
        _read_parsed_invites(spark, input_dir),
        collect_portal_names(Tables(spark, input_dir)["portals"]),
    )


def meeting_summaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the notification fields for each meeting."""
    return meetings.summaries(_read_parsed_invites(spark, input_dir))


def ingest_meetings(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    mailed: DataFrame | None = None,
) -> DataFrame:
    """Append the ``mailed`` invites (default: all) to the ``events``, ``participants`` and ``salaries`` tables.

    IDs are derived from the invite and each table only appends events it does not already contain, so reruns and
    restarts are idempotent. Invalid invites are written to ``quarantine``. Returns the three tables joined.
    """
    tables = Tables(spark, input_dir)
    outputs = OutputFolder(spark, output_dir)
    projected = invites.parse(
        tables["invites"] if mailed is None else mailed
    ).selectExpr(
        "invite_id AS event_id",
        "organizer",
        "start_ts",
        "end_ts",
        "location",
        "summary",
        "nvl(calendar_text, payload) AS calendar_text",
        "participants",
        "problem",
    )
    parsed, payroll_search = run_concurrently(
        spark,
        [lambda: stage(projected), lambda: build_payroll_search(tables, store_dir)],
    )
    participant_rows = parsed.selectExpr(
        "event_id", "posexplode(participants) AS (seat_no, email)"
    ).selectExpr("event_id || '-' || seat_no AS participant_id", "event_id", "email")

    def build_salary_rows() -> DataFrame:
        pay = payroll_search.lookup(participant_rows).selectExpr(
            "email", "monthly_pay AS amount"
        )
        return salted_join(participant_rows, pay, ["email"]).drop("email")

    row_builders = {
        "events": lambda: parsed.filter("problem IS NULL").drop(
            "participants", "problem"
        ),
        "participants": lambda: participant_rows,
        "salaries": build_salary_rows,
        "quarantine": lambda: parsed.filter("problem IS NOT NULL").select(
            "event_id", "calendar_text", "problem"
        ),
    }
    append_tasks = [
        partial(_add_new_events, outputs.table(name), build_rows)
        for name, build_rows in row_builders.items()
    ]
    events, participants, salaries, _ = run_concurrently(spark, append_tasks)
    _check_referential_integrity(events, participants, salaries)

    participant_pay = participants.join(
        salaries.selectExpr("*", "true AS has_salary"),
        ["event_id", "participant_id"],
        "left",
    )
    return events.join(participant_pay, "event_id").selectExpr(
        "event_id AS invite_id",
        "organizer",
        "start_ts",
        "end_ts",
        "location",
        "summary",
        "email",
        "nvl(has_salary, false) AS has_salary",
        "amount",
    )


def upsert_meeting_revisions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert invites into the ``meetings`` table in monthly batches and return the active meetings.

    The table keeps each meeting's latest version, with cancellations as tombstones, so a late-arriving older version
    cannot restore a cancelled meeting and merges are idempotent. Rejected invites are written to ``quarantine``.
    """
    outputs = OutputFolder(spark, output_dir)
    target = outputs.keyed_table("meetings", ["uid"])
    quarantine = outputs.table("quarantine")
    revisions = meetings.select_revision_columns(_read_parsed_invites(spark, input_dir))
    batches = stage(
        revisions.withColumn("received_month", utc_month(col("received_at"))),
        "received_month",
    )

    def merge_batches() -> None:
        for month in sorted(batches.select(collect_set("received_month")).first()[0]):
            target.merge(
                meetings.filter_valid_versions(
                    batches.filter(col("received_month") == month)
                ),
                meetings.winners,
            )

    run_concurrently(
        spark,
        [
            merge_batches,
            lambda: quarantine.add_missing(
                meetings.find_rejected_invites(batches), "invite_id"
            ),
        ],
    )
    return meetings.drop_cancelled(
        target.read() if target.exists else meetings.filter_valid_versions(batches)
    )


def meeting_costs(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    hours_per_month: float = HOURS_PER_MONTH,
) -> DataFrame:
    """Compute the staff cost of each active meeting from its participants' matched pay."""
    return reports.costs(
        _read_attendance_with_pay(spark, input_dir, store_dir), hours_per_month
    )


def meeting_cost_by_host_month(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    hours_per_month: float = HOURS_PER_MONTH,
) -> DataFrame:
    """Aggregate meeting time and cost by participant email host and month."""
    return reports.aggregate_costs_by_host_month(
        _read_attendance_with_pay(spark, input_dir, store_dir), hours_per_month
    )


def participant_busy_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each participant's meeting load and double bookings."""
    return reports.compute_busy_time(_read_active_meetings(spark, input_dir))


def meeting_circles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group people into connected components based on shared meetings."""
    return reports.find_meeting_components(_read_active_meetings(spark, input_dir))


def organizer_influence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank people by PageRank on the attendee-to-organizer graph."""
    return reports.compute_pagerank(_read_active_meetings(spark, input_dir))


def _read_parsed_invites(spark: SparkSession, input_dir: str) -> DataFrame:
    return invites.parse(Tables(spark, input_dir)["invites"])


def _read_active_meetings(spark: SparkSession, input_dir: str) -> DataFrame:
    return meetings.get_active_meetings(_read_parsed_invites(spark, input_dir))


def _read_attendance_with_pay(
    spark: SparkSession, input_dir: str, store_dir: str | None
) -> DataFrame:
    payroll_search = build_payroll_search(Tables(spark, input_dir), store_dir)
    return reports.join_participant_pay(
        _read_active_meetings(spark, input_dir), payroll_search.lookup
    )


def _add_new_events(table: Table, rows: Callable[[], DataFrame]) -> DataFrame:
    return table.add_missing(rows(), "event_id").read()


def _check_referential_integrity(
    events: DataFrame, participants: DataFrame, salaries: DataFrame
) -> None:
    orphan_participants = participants.join(events, "event_id", "left_anti")
    orphan_salaries = salaries.join(
        participants, ["event_id", "participant_id"], "left_anti"
    )
    n_orphans = (
        orphan_participants.select("participant_id")
        .union(orphan_salaries.select("participant_id"))
        .count()
    )
    if n_orphans:
        raise ValueError(
            f"{n_orphans} rows of the meeting tables link to a missing event or participant"
        )
