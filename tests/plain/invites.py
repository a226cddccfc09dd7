"""Line-by-line reference parser for iCalendar invites."""

import base64
import re
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from tests.plain.basics import current

FIELDS = "uid sequence_no is_cancelled organizer attendees start_ts end_ts location summary description".split()


def decode_calendar_text(invite):
    if invite["transfer_encoding"] != "base64" or invite["payload"] is None:
        return invite["payload"]
    unpadded = "".join(invite["payload"].split()).rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), validate=True
        ).decode()
    except ValueError:
        return None


def _parse_property(line):
    """Split a content line into its name, parameters and value, ignoring delimiters inside quotes."""
    parts, in_quotes = [""], False
    for i, char in enumerate(line):
        if char == '"':
            in_quotes = not in_quotes
        elif char == ":" and not in_quotes:
            parameters = {
                part.partition("=")[0].upper(): part.partition("=")[2]
                for part in reversed(parts[1:])
            }
            return parts[0].upper(), parameters, line[i + 1 :]
        elif char == ";" and not in_quotes:
            parts.append("")
        else:
            parts[-1] += char
    return "", {}, ""


def _parse_last_event(text):
    last_complete_event, event, depth = [], None, 0
    for line in re.split(r"\r?\n", re.sub(r"\r?\n[ \t]", "", text)):
        name, parameters, value = _parse_property(line)
        if line.upper() == "BEGIN:VEVENT":
            event, depth = [], 0
        elif event is None:
            continue
        elif line.upper() == "END:VEVENT":
            last_complete_event, event = event, None
        elif name in ("BEGIN", "END"):
            depth = depth + 1 if name == "BEGIN" else max(depth - 1, 0)
        elif depth == 0:
            event.append((name, parameters, value))
    return last_complete_event


def _parse_time(parameters, value):
    """Return the UTC timestamp and the formatted local time, or ``(None, "")`` if parsing fails."""
    try:
        assert re.fullmatch("[0-9]{8}(T[0-9]{6}Z?)?", value)
        local_time = datetime.strptime((value + "T000000")[:15], "%Y%m%dT%H%M%S")
        tz = (
            ZoneInfo(parameters["TZID"])
            if len(value) == 15 and "TZID" in parameters
            else timezone.utc
        )
        return (
            local_time.replace(tzinfo=tz).astimezone(timezone.utc),
            f"{local_time:%d-%m-%Y %H:%M:%S}",
        )
    except (AssertionError, ValueError, KeyError, TypeError, OSError):
        return None, ""


def parse(invite):
    event = _parse_last_event(decode_calendar_text(invite) or "")
    first_by_name = {
        name: (parameters, value) for name, parameters, value in reversed(event)
    }

    def get_value(name):
        return first_by_name.get(name, ({}, None))[1]

    def strip_mailto(address):
        return address[7:] if address[:7].lower() == "mailto:" else address

    def get_unescaped_text(name):
        return get_value(name) and re.sub(
            r"\\([n,;\\])", lambda match: match[1].replace("n", "\n"), get_value(name)
        )

    metadata = {"invite_id": invite["invite_id"], "received_at": invite["received_at"]}
    organizer = strip_mailto(get_value("ORGANIZER") or "")
    if not organizer:
        return {**metadata, "is_valid": False, **dict.fromkeys(FIELDS)}
    attendees = [strip_mailto(value) for name, _, value in event if name == "ATTENDEE"]
    (start_ts, starts_text), (end_ts, ends_text) = (
        _parse_time(*first_by_name.get(name, ({}, None)))
        for name in ("DTSTART", "DTEND")
    )
    return {
        **metadata,
        "is_valid": True,
        "uid": get_value("UID"),
        "sequence_no": (
            int(get_value("SEQUENCE"))
            if re.fullmatch("[+-]?[0-9]{1,9}", get_value("SEQUENCE") or "")
            else 0
        ),
        "is_cancelled": get_value("STATUS") == "CANCELLED",
        "organizer": organizer,
        "attendees": attendees,
        "participants": sorted({organizer, *attendees}),
        "start_ts": start_ts,
        "end_ts": end_ts,
        "starts_text": starts_text,
        "ends_text": ends_text,
        **{
            name: get_unescaped_text(name.upper())
            for name in ("location", "summary", "description")
        },
    }


def parse_valid_invites(invites):
    return [meeting for meeting in map(parse, invites) if meeting["is_valid"]]


def get_active_meetings(invites):
    versions = [
        meeting
        for meeting in parse_valid_invites(invites)
        if meeting["uid"] is not None
    ]
    return [
        m
        for m in current(versions, ["uid"], ["sequence_no", "received_at", "invite_id"])
        if not m["is_cancelled"]
    ]


def get_timed_meetings(invites):
    return [
        m
        for m in get_active_meetings(invites)
        if m["start_ts"] and m["end_ts"] and m["end_ts"] > m["start_ts"]
    ]
