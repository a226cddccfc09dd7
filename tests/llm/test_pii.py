"""Test PII detection against a Python regex reference. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

import pytest

from payglass.llm import jobs, pii
from tests.llm.corpus import assert_no_python_stage, make_documents
from tests.support import assert_same_rows, collect_rows, collect_sorted_values


def extract_digits(span):
    return [int(char) for char in span if char.isdigit()]


def is_card(span):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(span)))
    )
    return 13 <= len(extract_digits(span)) <= 19 and luhn_sum % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: all(int(octet) <= 255 for octet in span.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_spans(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def detect_spans(spark, texts):
    spans_df = pii.find_personal_data(make_documents(spark, enumerate(texts))).select(
        "doc_id", "spans"
    )
    return [
        row["spans"]
        for row in sorted(collect_rows(spans_df), key=lambda row: row["doc_id"])
    ]


def test_job_matches_regex_reference(spark, input_dir, landed):
    expected = []
    for row in landed["documents"]:
        spans = reference_spans(row["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans) for kind in BASE_RULES
        }
        spans += [
            ("secret", *match.span(1))
            for match in re.finditer(r'(?i)token = "(\w{16,})', row["text"] or "")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            {
                "doc_id": row["doc_id"],
                **counts,
                "base_sha256": digest,
                "spans": serialized_spans,
            }
        )
    audit = jobs.personal_data_audit(spark, input_dir)
    assert_no_python_stage(audit)
    assert_same_rows(audit, expected)


def test_fuzzed_texts_match_reference_spans(spark):
    rng = random.Random(0)
    fragments = [
        *"@.+- ()_é😀\n0159a",
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "0000000000007",
        "4111 1111 1111 1111",
        "+55 27 9999",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)),
    ]
    actual = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] in BASE_RULES
        ]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(BASE_RULES)


def test_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.7)],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "IBAN: DE88370400440532013000": [],
        "IBAN ES91 2100 0418 4502 0005 1332 BIC CAIXESBB": [("iban", 1.0)],
        "IBAN BE68539007547034 EUR 20": [("iban", 1.0)],
        'token = "0123456789abcdef0123"': [("secret", 0.6)],
        "API_KEY:aaaabbbbccccdddd1==": [("secret", 0.6)],
        "commit: 0123456789abcdef0123": [],
        "the key: internationalisations": [],
        "a sample DE89370400440532013000": [],
        "529.982.247-25": [("cpf", 0.7)],
        "cpf 529.982.247-26 or 111.111.111-11": [],
        "078-05-1120": [],
        "078-05-1120 is the SSN": [("ssn", 0.6)],
        "ssn 666-05-1120": [],
        "server 10.0.0.1": [("ip", 0.8)],
        "version 10.0.0.1": [("ip", 0.2)],
    }
    assert [
        [(span["kind"], span["score"]) for span in spans if span["kind"] != "card"]
        for spans in detect_spans(spark, cases)
    ] == list(cases.values())


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 300_000 + ".1",
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "+1" + " " * 300_000,
        "é a@b.c" * 30_000,
    ]
    actual = detect_spans(spark, texts)
    assert [len(spans) for spans in actual] == [0, 0, 1, 0, 30_000]
    assert actual[-1][-1]["end"] == len(texts[-1])


@pytest.mark.parametrize("copies", [0, 2])
def test_masking(spark, copies):
    cases = [
        (None, None),
        ("", ""),
        ("nothing here", "nothing here"),
        ("😀 a@b.example\ufeff, é 10.0.0.1", "😀 [EMAIL]\ufeff, é [IP]"),
        ("x1.2.3.4@b.example and +1 (555) 555-0100!", "[EMAIL] and [PHONE]!"),
    ] * copies
    docs = make_documents(spark, [(None, text) for text, _ in cases])
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert collect_sorted_values(masked, "text") == collect_sorted_values(
        [{"text": text} for _, text in cases], "text"
    )
