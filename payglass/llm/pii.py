"""Detect and mask personally identifiable information (PII) using only built-in Spark functions.

A regular expression finds candidate spans, leftmost first and non-overlapping within a PII type. A validator, a
checksum where possible, accepts or rejects each one; rejected spans are not searched again. Context keywords then raise
or lower the score. Offsets are in code points, and end offsets are exclusive.

Each row is processed independently in near-linear time, so very long texts, duplicate rows and empty tables need no
special handling. A null text has no spans and stays null when masked. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
)

from payglass.functions.arrays import let

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_CONTEXT_CHARS = 40
_CUE_WEIGHT = 0.3

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII. ``cues`` and ``counter_cues`` are regex alternations of context keywords.

    If ``always_kept`` is set, validated spans are reported regardless of score. ``needs`` is a short prefilter pattern
    that occurs in every match, which lets most texts skip the full search.
    """

    name: str
    pattern: str
    needs: str
    confirms: Callable[[Column], Column]
    score: float
    cues: str
    counter_cues: str = "(?<![.@])example|sample|dummy"
    always_kept: bool = False


def passes_luhn(span: Column) -> Column:
    """Check that the span has 13 to 19 digits and a valid Luhn check digit."""

    def checksum(digits: Column) -> Column:
        weighted = transform(reverse(digits), lambda digit, i: digit * (1 + i % 2))
        return aggregate(
            weighted,
            lit(0),
            lambda acc, value: acc + value - 9 * (value > 9).cast("int"),
        )

    return _count_digits(span).between(13, 19) & (
        checksum(_extract_digits(span)) % 10 == 0
    )


def passes_mod_97(span: Column) -> Column:
    """Check that an IBAN meets the minimum length and has valid check digits (ISO 7064)."""
    rotated = regexp_replace(replace(span, lit(" ")), "^(.{4})(.*)", "$2$1")
    values = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        values,
        lit(0),
        lambda acc, value: (acc * when(value > 9, 100).otherwise(10) + value) % 97,
    )
    return (F.length(rotated) >= 15) & (remainder == 1)


def passes_mod_11(span: Column) -> Column:
    """Check that an 11-digit Brazilian taxpayer number (CPF) has valid check digits and is not one repeated digit."""

    def has_valid_check_digit(digits: Column, n: int) -> Column:
        weighted = transform(
            F.slice(digits, 1, n), lambda digit, i: digit * (n + 1 - i)
        )
        return (
            aggregate(weighted, lit(0), lambda acc, value: acc + value) * 10 % 11 % 10
            == digits[n]
        )

    has_distinct_digits = size(array_distinct(_extract_digits(span))) > 1
    return has_distinct_digits & let(
        _extract_digits(span),
        lambda digits: has_valid_check_digit(digits, 9)
        & has_valid_check_digit(digits, 10),
    )


def _iban_pattern() -> str:
    """Build the IBAN regex. Country-specific lengths keep a following word out of the match."""
    body_pattern = "[0-9]{2}(?: ?[A-Z0-9])"
    country_patterns = [
        f"(?:{'|'.join(codes.split())}){body_pattern}{{{length - 4}}}"
        for length, codes in IBAN_COUNTRIES.items()
    ]
    fallback_pattern = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return (
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join([*country_patterns, fallback_pattern])})\b"
    )


def _has_valid_octets(span: Column) -> Column:
    return forall(split(span, r"\."), lambda octet: octet.try_cast("int") <= 255)


# The possessive quantifiers and lookbehinds do not change what matches. They prevent stack overflows and rescanning in
# Java's regex engine on very long runs of digits or letters.
PII_TYPES = (
    PiiType(
        "email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        confirms=lambda span: lit(True),
        score=0.7,
        cues="e-?mail|mailto|contact|correo|courriel|kontakt",
        always_kept=True,
    ),
    PiiType(
        "ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs=r"\.[0-9]",
        confirms=_has_valid_octets,
        score=0.5,
        cues="ip|ipv4|address|host|server|client|login",
        counter_cues="version|release|build|section|chapter",
        always_kept=True,
    ),
    PiiType(
        "card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        needs="[0-9]",
        confirms=passes_luhn,
        score=0.6,
        cues="card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta",
        counter_cues="order|invoice|tracking|isbn|serial",
        always_kept=True,
    ),
    PiiType(
        "phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        needs=r"\+[0-9]",
        confirms=lambda span: _count_digits(span).between(9, 15),
        score=0.6,
        cues="phone|tel|call|mobile|fax|telefon|teléfono|téléphone",
        always_kept=True,
    ),
    PiiType(
        "iban",
        pattern=_iban_pattern(),
        needs="[A-Z][0-9]{2}",
        confirms=passes_mod_97,
        score=0.7,
        cues="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    PiiType(
        "cpf",
        pattern=r"\b[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b",
        needs="-[0-9]{2}",
        confirms=passes_mod_11,
        score=0.7,
        cues="cpf|contribuinte|taxpayer",
    ),
    PiiType(
        "ssn",
        pattern=r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        needs="-[0-9]{2}-",
        confirms=lambda span: ~span.rlike("^(000|666|9)|-00-|0000$"),
        score=0.3,
        cues="ssn|social security",
    ),
    PiiType(
        "secret",
        pattern=r"""(?<=[=:"' ])(?=[A-Za-z0-9_+/-]{16})(?<=[=:] {0,3}["']?)[A-Za-z0-9_+/-]++=*+""",
        needs="[=:]",
        confirms=lambda span: span.rlike("[0-9]")
        & span.rlike("[A-Za-z]")
        & ~span.startswith("/"),
        score=0.3,
        cues=r"\w*(?:token|secret|key|password|passwd)",
    ),
)


def find_personal_data(
    docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES, min_score: float = 0.5
) -> DataFrame:
    """Add ``spans``, an array of ``kind``, ``start``, ``end`` and ``score``, ordered by ``pii_types`` and start."""
    return docs.withColumn("spans", spans(col("text"), pii_types, min_score))


def mask_personal_data(
    docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES, min_score: float = 0.5
) -> DataFrame:
    """Replace each span in ``text`` with its type, such as ``[EMAIL]``. Overlapping spans take the first one's type."""
    text = col("text")
    masked = let(
        spans(text, pii_types, min_score),
        lambda pii_spans: when(size(pii_spans) > 0, _mask_spans(text, pii_spans)),
    )
    return docs.withColumn("text", coalesce(masked, text))


def spans(
    text: Column, pii_types: Sequence[PiiType] = PII_TYPES, min_score: float = 0.5
) -> Column:
    """Return the validated spans that reach ``min_score`` or whose type is ``always_kept``."""
    empty_spans = array().cast(_SPANS_TYPE)
    spans_by_type = [
        when(
            text.rlike(pii_type.needs), _find_spans(text, pii_type, min_score)
        ).otherwise(empty_spans)
        for pii_type in pii_types
    ]
    return concat(empty_spans, *spans_by_type)


def _find_spans(text: Column, pii_type: PiiType, min_score: float) -> Column:
    """Find and score the spans of one PII type.

    Offsets are derived from the lengths of the matches and the gaps between them. The gaps also provide the context.
    """

    def score_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = when(
                pii_type.confirms(matches[i]),
                _score_span(pii_type, gaps[i], gaps[i + 1]),
            )
            fields = {
                "kind": lit(pii_type.name),
                "start": end - F.length(matches[i]),
                "end": end,
                "score": score,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        offset_deltas = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(_prefix_scan(offset_deltas, add), build_span)

    candidates = let(
        array(
            regexp_extract_all(text, lit(pii_type.pattern), 0),
            split(text, pii_type.pattern),
        ),
        lambda parts: score_matches(parts[0], parts[1]),
    )
    return F.filter(
        candidates,
        lambda span: span["score"] >= (0 if pii_type.always_kept else min_score),
    )


def _score_span(pii_type: PiiType, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(_CONTEXT_CHARS)), left(after, lit(_CONTEXT_CHARS))
    )
    has_cue, has_counter_cue = (
        context.rlike(rf"(?iU)\b({keywords})\b")
        for keywords in (pii_type.cues, pii_type.counter_cues)
    )
    adjusted_score = pii_type.score + _CUE_WEIGHT * (
        has_cue.cast("int") - has_counter_cue.cast("int")
    )
    return least(lit(1.0), greatest(lit(0.0), F.round(adjusted_score, 6)))


def _mask_spans(text: Column, pii_spans: Column) -> Column:
    """Replace spans with placeholders. Slices fixed-width UTF-32 bytes, since slicing a string scans from its start."""

    def rebuild_text(utf32: Column, sorted_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_order_mark = unhex(lit("0000FEFF"))
            return decode(
                concat(
                    byte_order_mark, substring(utf32, 4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def build_segment(prev_end: Column, i: Column) -> Column:
            span = get(sorted_spans, i)
            masked = concat(
                slice_text(prev_end, span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span.isNull(), slice_text(prev_end, F.length(text))).when(
                span["start"] >= prev_end, masked
            )

        return array_join(
            transform(
                _prefix_scan(array_prepend(sorted_spans["end"], 0), greatest),
                build_segment,
            ),
            "",
        )

    sortable_spans = transform(
        pii_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    encoded = encode(text, "UTF-32")
    return let(
        encoded,
        lambda utf32: let(
            sort_array(sortable_spans),
            lambda sorted_spans: rebuild_text(utf32, sorted_spans),
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(items) + 1).cast("int")), items, scan_step
        )

    return let(values.cast("array<int>"), scan)


def _count_digits(span: Column) -> Column:
    return F.length(regexp_replace(span, "[^0-9]", ""))


def _extract_digits(span: Column) -> Column:
    return regexp_extract_all(span, lit("[0-9]"), 0).cast("array<int>")
