"""Validate and parse institutional email addresses of the form ``first.last@host``."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, substring_index, when

from payglass.functions.text import extract_first_match


def is_valid(email: Column) -> Column:
    """Check whether the address has exactly one ``@`` and exactly one dot before it. Null is invalid."""
    return coalesce(email.rlike(r"\A[^.@]*+\.[^.@]*+@[^@]*+\z"), lit(False))


def login_first(email: Column) -> Column:
    """Return the part of the login before the dot, without normalizing it."""
    return substring_index(email, ".", 1)


def login_last(email: Column) -> Column:
    """Return the part of the login after the dot, without normalizing it."""
    return substring_index(substring_index(email, "@", 1), ".", -1)


def extract_host(email: Column) -> Column:
    """Return the lowercased host after the last ``@``, or null if there is no ``@``."""
    return when(email.contains("@"), lower(substring_index(email, "@", -1)))


def match_portal(host: Column, portals: Iterable[str]) -> Column:
    """Return the longest portal that equals the host or is a parent domain of it. The leftmost match is the longest."""
    portal_pattern = "|".join(map(re.escape, portals)) or "(?!)"
    return extract_first_match(host, rf"(?:\A|\.)({portal_pattern})\z")
