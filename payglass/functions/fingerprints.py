"""Fingerprints that identify a snapshot by its source releases."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lower, sha2, sort_array

from payglass.functions.text import extract_all_matches


def fingerprint(release_ids: Column) -> Column:
    """Return the SHA-256 of the sorted ids' characters, joined by ``_`` and lowercased. Null ids are skipped."""
    characters = extract_all_matches(
        array_join(sort_array(release_ids), ""), r"(?s).", 0
    )
    return sha2(lower(array_join(characters, "_")), 256)


def fingerprint_of(release_ids: Iterable[str]) -> str:
    """Compute the same hash as ``fingerprint`` in plain Python, for ids already on the driver."""
    return hashlib.sha256(
        "_".join("".join(sorted(release_ids))).lower().encode()
    ).hexdigest()
