"""Derive meetings, participants and notifications from parsed invites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, isnull, when

from payglass.functions.addresses import extract_host, match_portal
from payglass.functions.calendar import format_datetime
from payglass.operators.versions import get_latest_records

# A meeting's latest version is the one that sorts last by these columns.
VERSION_ORDER = ["sequence_no", "received_at", "invite_id"]

VERSION_COLUMNS = [
    "uid",
    "invite_id",
    "sequence_no",
    "organizer",
    "start_ts",
    "end_ts",
    "summary",
    "participants",
    "received_at",
    "is_cancelled",
]


def explode_participants(invites: DataFrame, portals: Sequence[str]) -> DataFrame:
    """Return one row per address of each valid invite, with its roles and the portal that serves it."""
    roles = invites.selectExpr(
        "invite_id",
        "organizer",
        "array_contains(attendees, organizer) AS organizer_attends",
        "participants",
    )
    participants = roles.withColumn("email", explode("participants")).selectExpr(
        "invite_id",
        "email",
        "email = organizer AS is_organizer",
        "email != organizer OR organizer_attends AS is_attendee",
    )
    return participants.withColumn(
        "portal", match_portal(extract_host(col("email")), portals)
    )


def summaries(invites: DataFrame) -> DataFrame:
    """Build the notification text fields for each valid invite. Times stay in their original time zone."""
    return invites.filter("is_valid").select(
        "invite_id",
        expr("nvl(summary, '') AS summary"),
        "organizer",
        expr("array_join(participants, ', ') AS participants"),
        _format_display_time("start").alias("starts_text"),
        _format_display_time("end").alias("ends_text"),
        expr("nvl(location, '') AS location"),
        expr("nvl(description, '') AS description"),
    )


def select_revision_columns(invites: DataFrame) -> DataFrame:
    """Select the columns ``filter_valid_versions`` and ``find_rejected_invites`` need, to materialize once for both."""
    return invites.selectExpr(
        *VERSION_COLUMNS,
        "problem",
        "transfer_encoding",
        "if(uid IS NULL, payload, NULL) AS payload",
    )


def filter_valid_versions(invites: DataFrame) -> DataFrame:
    """Keep the valid invites that have a uid. Only these can create, revise or cancel a meeting."""
    return invites.filter("uid IS NOT NULL").select(*VERSION_COLUMNS)


def find_rejected_invites(invites: DataFrame) -> DataFrame:
    """Return the invites that ``filter_valid_versions`` drops, with their raw payload and rejection reason."""
    return invites.filter("uid IS NULL").selectExpr(
        "invite_id",
        "received_at",
        "transfer_encoding",
        "payload",
        "nvl(problem, 'no uid') AS problem",
    )


def winners(meeting_versions: DataFrame) -> DataFrame:
    """Return each meeting's latest version, which may be a cancellation, regardless of duplicates or input order."""
    return get_latest_records(meeting_versions, ["uid"], VERSION_ORDER)


def drop_cancelled(latest_versions: DataFrame) -> DataFrame:
    """Filter out cancelled meetings."""
    return latest_versions.filter("NOT is_cancelled").drop(
        "received_at", "is_cancelled"
    )


def get_active_meetings(invites: DataFrame) -> DataFrame:
    """Return the meetings that remain active after applying all revisions and cancellations."""
    return drop_cancelled(winners(filter_valid_versions(invites)))


def _format_display_time(column_prefix: str) -> Column:
    formatted = format_datetime(col(f"{column_prefix}_value"), "$3-$2-$1 $4:$5:$6")
    return when(isnull(f"{column_prefix}_ts"), "").otherwise(formatted)
