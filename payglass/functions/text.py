"""Text normalization helpers shared by name matching, HTML parsing and label audits."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    translate,
    trim,
    upper,
    when,
)


def extract_all_matches(text: Column, pattern: str, group: int = 1) -> Column:
    """Return capture group ``group`` from every match of ``pattern``, in order."""
    return regexp_extract_all(text, lit(pattern), group)


def extract_first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Return capture group ``group`` from the first match. Unlike ``regexp_extract``, no match yields null."""
    return get(extract_all_matches(text, pattern, group), 0)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def split_words(text: Column) -> Column:
    """Split the text into whitespace-delimited tokens."""
    return extract_all_matches(text, r"(?U)\S+", 0)


def last_segment(url: Column) -> Column:
    """Return the part of the URL after the last slash."""
    return substring_index(url, "/", -1)


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map characters to their base character where NFD yields a different base plus optional combining marks."""
    base_letters = {}
    for character in map(chr, range(0xC0, 0x3100)):
        base, *marks = unicodedata.normalize("NFD", character)
        if base != character and all(
            unicodedata.category(mark).startswith("M") for mark in marks
        ):
            base_letters[character] = base
    return base_letters


def without_accents(text: Column) -> Column:
    """Remove diacritics from both composed and decomposed Unicode text."""
    base_letters = _build_base_letter_map()
    stripped = regexp_replace(
        translate(text, "".join(base_letters), "".join(base_letters.values())),
        r"\p{M}",
        "",
    )
    return when(F.length(text) == octet_length(text), text).otherwise(stripped)


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase the text and remove accents, matching how names appear in logins."""
    return without_accents(lower(text))


def name_key(name: Column) -> Column:
    """Normalize a name for matching: uppercase it, remove accents, and collapse and trim whitespace."""
    return trim(regexp_replace(without_accents(upper(name)), r"(?U)\s+", " "))


def char_ngrams(text: Column, length: int) -> Column:
    """Return all character n-grams of the given length in order, or an empty array if the text is shorter."""
    return extract_all_matches(text, rf"(?s)(?=(.{{{length}}}))")
