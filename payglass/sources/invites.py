"""Parse emailed calendar invites into meeting fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    equal_null,
    explode,
    explode_outer,
    expr,
    get,
    isnotnull,
    lit,
    unix_seconds,
    when,
)

from payglass.cluster import repartition_for_parallelism
from payglass.functions import calendar
from payglass.functions.arrays import select_by_key

MEETING_FIELDS = [
    "uid",
    "sequence_no",
    "is_cancelled",
    "organizer",
    "attendees",
    "start_ts",
    "end_ts",
    "location",
    "summary",
    "description",
]


def decode(invites: DataFrame) -> DataFrame:
    """Add ``calendar_text``, which is null if the payload is missing or undecodable."""
    payload = col("payload")
    text = when(
        expr("transfer_encoding = 'base64'"), calendar.from_base64(payload)
    ).otherwise(payload)
    return invites.withColumn("calendar_text", text)


def parse(invites: DataFrame) -> DataFrame:
    """Add ``MEETING_FIELDS``, ``participants`` and the raw time values, such as ``start_value``.

    Malformed invites never fail the job. Their fields are null and ``problem`` holds the reason.
    """
    # Generators block predicate pushdown, which would make Spark reparse the full text for downstream filters.
    events = decode(repartition_for_parallelism(invites, "invite_id")).select(
        "*",
        explode(array(calendar.extract_last_event(col("calendar_text")))).alias(
            "any_event"
        ),
    )
    organizer = get(calendar.extract_addresses(col("any_event"), "ORGANIZER"), 0)
    validated = events.withColumn(
        "organizer", explode_outer(array_remove(array(organizer), ""))
    ).selectExpr(
        "*",
        "nvl2(organizer, any_event, NULL) AS event",
        "organizer IS NOT NULL AS is_valid",
        """CASE
            WHEN organizer IS NOT NULL THEN NULL
            WHEN any_event IS NOT NULL THEN 'no organizer'
            WHEN calendar_text IS NOT NULL THEN 'no complete event'
            ELSE 'missing or undecodable payload'
        END AS problem""",
    )
    with_properties = validated.withColumns(_extract_event_properties(col("event")))
    return with_properties.withColumns(
        {
            "sequence_no": expr(
                r"if(is_valid, nvl(try_cast(regexp_substr(sequence_no, r'\A[+-]?[0-9]+\z') AS int), 0), NULL)"
            ),
            "start_ts": calendar.parse_timestamp(col("start_value"), col("start_zone")),
            "end_ts": calendar.parse_timestamp(col("end_value"), col("end_zone")),
            "participants": expr(
                "sort_array(array_union(attendees, array(organizer)))"
            ),
        }
    ).drop("any_event", "event", "end_zone")


def with_imputed_end_times(parsed_invites: DataFrame) -> DataFrame:
    """Impute missing ``end_ts`` values, record the method in ``end_source``, and add ``duration_seconds``.

    An explicit end (``dtend``) takes precedence over a ``duration``. Without either, an event with a date-only start
    is ``all_day`` and any other is an ``instant``. If the selected source cannot be parsed, the end stays null.
    """
    end_source_sql = """CASE
        WHEN end_value IS NOT NULL THEN 'dtend'
        WHEN duration_value IS NOT NULL THEN 'duration'
        WHEN length(start_value) = 8 AND start_ts IS NOT NULL THEN 'all_day'
        ELSE 'instant'
    END"""
    start_cols = col("start_value"), col("start_zone")
    end_by_source = {
        "dtend": calendar.epoch_seconds_to_timestamp(unix_seconds("end_ts")),
        "duration": calendar.add_duration(*start_cols, col("duration_value")),
        "all_day": calendar.epoch_seconds_to_timestamp(
            expr("unix_seconds(start_ts + INTERVAL 24 HOURS)")
        ),
        "instant": calendar.epoch_seconds_to_timestamp(unix_seconds("start_ts")),
    }
    imputed = parsed_invites.withColumn("end_source", expr(end_source_sql)).withColumn(
        "end_ts", select_by_key(col("end_source"), end_by_source)
    )
    return imputed.withColumn(
        "duration_seconds", unix_seconds("end_ts") - unix_seconds("start_ts")
    )


def _extract_event_properties(event: Column) -> dict[str, Column]:
    return {
        "uid": calendar.value(event, "UID"),
        "sequence_no": calendar.value(event, "SEQUENCE"),
        "is_cancelled": when(
            isnotnull(event),
            equal_null(calendar.value(event, "STATUS"), lit("CANCELLED")),
        ),
        "attendees": calendar.extract_addresses(event, "ATTENDEE"),
        "start_value": calendar.value(event, "DTSTART"),
        "start_zone": calendar.extract_tzid(event, "DTSTART"),
        "end_value": calendar.value(event, "DTEND"),
        "end_zone": calendar.extract_tzid(event, "DTEND"),
        "duration_value": calendar.value(event, "DURATION"),
        "location": calendar.text(event, "LOCATION"),
        "summary": calendar.text(event, "SUMMARY"),
        "description": calendar.text(event, "DESCRIPTION"),
    }
