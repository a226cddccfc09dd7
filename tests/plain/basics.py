"""Helpers shared by the pure-Python reference implementations."""

import json
import re
import unicodedata
from collections import defaultdict
from datetime import date
from decimal import Decimal


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def current(rows, keys, order_by):
    return [
        max(group, key=lambda row: [row[column] for column in order_by])
        for group in group_by(rows, *keys).values()
    ]


def select_columns(row, *columns):
    return {column: row[column] for column in columns}


def unaccented(text):
    return "".join(
        c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)
    )


def from_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def field(element, key):
    return element.get(key) if isinstance(element, dict) else None


def as_text(value):
    return None if value is None else str(value)


def as_number(value):
    return float(value) if type(value) in (int, float) else None


def first_day_of_month(year, month):
    if re.fullmatch("[0-9]{4}", str(year)) and re.fullmatch("[0-9]{1,2}", str(month)):
        if int(year) and 1 <= int(month) <= 12:
            return date(int(year), int(month), 1)
    return None


def parse_month(text):
    match = re.fullmatch("([0-9]{2})/([0-9]{4})", text if isinstance(text, str) else "")
    return (
        first_day_of_month(match[2], match[1])
        if match and 1900 <= int(match[2]) <= 2099
        else None
    )


def parse_amount(text, decimal_mark):
    if text is None or not re.fullmatch(
        f"-?[0-9]{{1,15}}([{decimal_mark}][0-9]{{1,2}})?", text.strip(" ")
    ):
        return None
    return Decimal(text.replace(decimal_mark, "."))


def components(groups):
    """Map each group member to its connected component, merging groups that overlap."""
    component_by_member = {}
    for group in groups:
        member_components = sorted(
            (component_by_member.get(member, {member}) for member in group), key=len
        )
        merged = member_components.pop()
        for member in {
            *group,
            *(
                member
                for component in member_components
                if component is not merged
                for member in component
            ),
        }:
            merged.add(member)
            component_by_member[member] = merged
    return component_by_member
