"""Parse iCalendar text with native Spark expressions."""

from __future__ import annotations

import zoneinfo
from datetime import date
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    date_from_unix_date,
    find_in_set,
    get,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    timestamp_seconds,
    transform,
    try_element_at,
    try_to_binary,
    try_validate_utf8,
    unix_date,
    unix_seconds,
    when,
    zeroifnull,
)

from payglass.functions.arrays import let
from payglass.functions.text import extract_first_match, extract_all_matches

_EVENT_PATTERN = (
    r"(?imd)^BEGIN:VEVENT(\n(?:(?!(?:BEGIN|END):VEVENT$).*+\n)*+)END:VEVENT$"
)
_NESTED_BLOCK_PATTERN = r"(?is)\nBEGIN:([^\n]*+).*?(?:\nEND:\1(?=\n)|\z)"
_PARAMETERS_PATTERN = r'(?:;(?:"[^"\n]*+"|[^":\n]++)*+)?+'
_TZID_PATTERN = r'(?i)\A(?:;(?!TZID=)(?:"[^"]*+"|[^";]++)*+)*+;TZID="?+([^";]*+)'
_TIME_PATTERN = (
    r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})Z?\z"
)
_DURATION_TIME_PATTERN = (
    r"T(?:[0-9]++H(?:[0-9]++M(?:[0-9]++S)?)?|[0-9]++M(?:[0-9]++S)?|[0-9]++S)"
)
_DURATION_PATTERN = rf"(?i)\A[+-]?P(?:[0-9]++W|[0-9]++D(?:{_DURATION_TIME_PATTERN})?|{_DURATION_TIME_PATTERN})\z"

_SECONDS_PER_DAY = 86_400
_FIRST_DAY, _LAST_DAY = ((day - date(1970, 1, 1)).days for day in (date.min, date.max))


def from_base64(payload: Column) -> Column:
    """Decode Base64 to UTF-8 text, ignoring whitespace and padding. Invalid Base64 or UTF-8 yields null."""
    cleaned_payload = regexp_replace(payload, r"\s++|=(?=\s*+=?\s*+\z)", "")
    return try_validate_utf8(
        try_to_binary(cleaned_payload, lit("base64")).cast("string")
    )


def extract_last_event(calendar: Column) -> Column:
    """Return the last complete event's unfolded lines, each prefixed with a newline, with nested blocks removed."""
    normalized = replace(calendar, lit("\r\n"), lit("\n"))
    unfolded = regexp_replace(normalized, r"\n[ \t]", "")
    return regexp_replace(
        try_element_at(extract_all_matches(unfolded, _EVENT_PATTERN), lit(-1)),
        _NESTED_BLOCK_PATTERN,
        "",
    )


def values(event: Column, name: str) -> Column:
    """Return the values of all event properties called ``name``."""
    return extract_all_matches(event, rf"(?id)\n{name}{_PARAMETERS_PATTERN}:(.*+)")


def value(event: Column, name: str) -> Column:
    """Return the value of the first property called ``name``, or null if there is none."""
    return get(values(event, name), 0)


def extract_addresses(event: Column, name: str) -> Column:
    """Return the values of all properties called ``name``, with any ``mailto:`` prefix removed."""
    return extract_all_matches(
        event, rf"(?id)\n{name}{_PARAMETERS_PATTERN}:(?:mailto:)?+(.*+)"
    )


def text(event: Column, name: str) -> Column:
    """Return an unescaped text property. Splitting on escaped backslashes first prevents double unescaping."""
    segments = transform(
        split(value(event, name), r"\\\\"),
        lambda segment: regexp_replace(
            replace(segment, lit("\\n"), lit("\n")), r"\\([,;])", "$1"
        ),
    )
    return array_join(segments, "\\")


def extract_tzid(event: Column, name: str) -> Column:
    """Return the ``TZID`` parameter of the first property called ``name``, or null if it has none."""
    return extract_first_match(
        extract_first_match(event, rf"(?i)\n{name}({_PARAMETERS_PATTERN}):"),
        _TZID_PATTERN,
    )


def format_datetime(time: Column, template: str) -> Column:
    """Format a date or date-time using groups ``$1`` (year) to ``$6`` (second). Dates are treated as midnight."""
    date_time = when(length(time) == 8, concat(time, lit("T000000"))).otherwise(time)
    return when(
        date_time.rlike(_TIME_PATTERN),
        regexp_replace(date_time, _TIME_PATTERN, template),
    )


def parse_timestamp(time: Column, zone_name: Column) -> Column:
    """Parse a date or date-time as a timestamp. Invalid values and non-IANA time zones yield null."""
    is_local = (length(time) == 15) & isnotnull(zone_name)
    is_named_zone = zone_name.contains("/") | (
        find_in_set(zone_name, lit(_regionless_zones_pattern())) > 0
    )
    effective_zone = when(~is_local, "UTC").when(is_named_zone, zone_name)
    return concat(format_datetime(time, "$1-$2-$3 $4:$5:$6 "), effective_zone).try_cast(
        "timestamp_ltz"
    )


def add_duration(time: Column, zone_name: Column, duration: Column) -> Column:
    """Add a duration to a date or date-time. Invalid inputs and out-of-range results yield a null timestamp.

    Per RFC 5545, weeks and days are added in local wall-clock time, and the remaining units as elapsed time.
    """

    def parse_component(unit: str) -> Column:
        magnitude = zeroifnull(
            extract_first_match(duration, rf"(?i)(?<![0-9])([0-9]++){unit}").cast(
                "double"
            )
        )
        return when(duration.startswith("-"), -magnitude).otherwise(magnitude)

    epoch_day = (
        unix_date(format_datetime(time, "$1-$2-$3").try_cast("date"))
        + 7 * parse_component("W")
        + parse_component("D")
    )
    shifted_date = when(
        epoch_day.between(_FIRST_DAY, _LAST_DAY),
        date_from_unix_date(epoch_day.try_cast("int")),
    )
    shifted_time = concat(
        replace(shifted_date.cast("string"), lit("-")), substr(time, lit(9))
    )
    seconds = let(
        shifted_time, lambda value: unix_seconds(parse_timestamp(value, zone_name))
    )
    return when(
        duration.rlike(_DURATION_PATTERN),
        epoch_seconds_to_timestamp(
            seconds
            + 3600 * parse_component("H")
            + 60 * parse_component("M")
            + parse_component("S")
        ),
    )


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp, or null if it falls outside the years 1 to 9999."""
    min_seconds = _FIRST_DAY * _SECONDS_PER_DAY
    max_seconds = (_LAST_DAY + 1) * _SECONDS_PER_DAY - 1
    return let(
        seconds,
        lambda value: when(
            value.between(min_seconds, max_seconds),
            timestamp_seconds(value.try_cast("bigint")),
        ),
    )


@cache
def _regionless_zones_pattern() -> str:
    """Return a comma-separated allowlist of IANA zones without a slash, as Spark also accepts offsets and abbreviations."""
    return ",".join(
        sorted(
            {"UTC"}
            | {name for name in zoneinfo.available_timezones() if "/" not in name}
        )
    )
