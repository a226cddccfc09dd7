"""Incrementally update the meeting calendar from the invite stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from payglass.cluster import run_concurrently, materialize
from payglass.operators import meetings
from payglass.operators.matching import with_matched_pay
from payglass.plans.lookups import build_payroll_search
from payglass.sources import invites
from payglass.sources.tables import Tables
from payglass.storage.table import OutputFolder
from payglass.streaming.runner import CATCH_UP, Pace, run_stream, read_balanced_stream


def stream_meeting_calendar(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain each active meeting's attendees and their pay in the ``seats`` table.

    A revision replaces all of a meeting's attendee rows. A cancellation replaces them with a tombstone row with a
    null email, so a late-arriving older version cannot restore them. Invalid invites go to ``quarantine``.
    """
    tables = Tables(spark, input_dir)
    outputs = OutputFolder(spark, output_dir)
    calendar = outputs.keyed_table("seats", ["uid"])
    quarantine = outputs.table("quarantine")

    def upsert_attendees(revisions: DataFrame, batch_id: int) -> None:
        email = expr("explode_outer(if(is_cancelled, NULL, participants))")
        latest_versions = meetings.winners(meetings.filter_valid_versions(revisions))
        attendees = latest_versions.withColumn("email", email).drop(
            "participants", "summary"
        )
        attendees_with_pay = with_matched_pay(
            attendees, build_payroll_search(tables, store_dir).lookup(attendees)
        )
        calendar.merge(attendees_with_pay, _get_latest_version_attendees, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        revisions = materialize(
            meetings.select_revision_columns(invites.parse(batch_df))
        )
        run_concurrently(
            spark,
            [
                lambda: upsert_attendees(revisions, batch_id),
                lambda: quarantine.append(
                    meetings.find_rejected_invites(revisions), batch_id
                ),
            ],
        )

    run_stream(
        read_balanced_stream(tables, "invites", pace), process_batch, outputs, pace
    )
    active_df = calendar.read().filter("NOT is_cancelled")
    return active_df.select(
        "uid", "email", "invite_id", "start_ts", "end_ts", "n_matches", "mean_pay"
    )


def _get_latest_version_attendees(seats: DataFrame) -> DataFrame:
    newest_first = ", ".join(f"{column} DESC" for column in meetings.VERSION_ORDER)
    ranked = seats.withColumn(
        "version", expr(f"rank() OVER (PARTITION BY uid ORDER BY {newest_first})")
    )
    return ranked.filter("version = 1").drop("version").dropDuplicates(["uid", "email"])
