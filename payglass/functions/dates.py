"""Parsing of the payroll month formats used by portals, and UTC date arithmetic.

A month is represented by the date of its first day. All functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    find_in_set,
    floor,
    lit,
    octet_length,
    substring,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from payglass.functions.text import fold_case_and_accents

# Default ``as_of`` for jobs. They never read the system clock, so runs are reproducible.
REPORTING_DATE = datetime(2024, 3, 15, tzinfo=timezone.utc)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Portuguese month names, lowercased and without accents.
MONTH_NAMES = (
    "janeiro",
    "fevereiro",
    "marco",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)


def parse_month(year: Column, month: Column) -> Column:
    """Parse a four-digit year and an optionally zero-padded month number. Invalid input yields null."""
    year_month = concat(year, lit("-"), month)
    return when(
        year_month.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}\z"), year_month
    ).try_cast("date")


def parse_named_month(year: Column, name: Column) -> Column:
    """Parse a year and a Portuguese month name, ignoring case and accents."""
    month_number = find_in_set(fold_case_and_accents(name), lit(",".join(MONTH_NAMES)))
    return parse_month(year, month_number.cast("string"))


def slashed_month(text: Column) -> Column:
    """Parse a month in strict ``MM/YYYY`` format with a year from 1900 to 2099. Any other input yields null."""
    matches_format = (octet_length(text) == 7) & substring(text, 3, 3).isin(
        "/19", "/20"
    )
    iso_date = concat(
        substring(text, 4, 4), lit("-"), substring(text, 1, 2), lit("-01")
    )
    return when(matches_format, iso_date.try_cast("date"))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def elapsed_days(since: Column, as_of: datetime) -> Column:
    """Return the number of 24-hour periods from ``since`` to ``as_of``, rounded down."""
    return floor(
        (unix_micros(lit(as_of)) - unix_micros(since)) / (SECONDS_PER_DAY * 1_000_000)
    )
