"""Compare sentence deduplication with a brute-force reference that tracks every sentence span."""

import random
import zlib
from itertools import accumulate

import pytest

from payglass.llm import jobs
from payglass.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_sentences,
    split_sentences,
)
from tests.llm.corpus import make_documents, generate_text
from tests.support import assert_same_rows, collect_rows, collect_sorted_values

COLUMNS = ["doc_id", "text", "n_sentences", "n_removed_sentences", "n_removed_chars"]


def reference_result(rows, rule=SpanRule()):
    seen_spans, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        sentences, removed_indices = split_sentences(text or ""), set()
        sentence_words = [tuple(sentence.split()) for sentence in sentences]
        for start in range(len(sentence_words)):
            for end in range(
                start + 1,
                min(start + rule.min_words + rule.sentences, len(sentence_words)) + 1,
            ):
                span = tuple(sentence_words[start:end])
                n_words = sum(map(len, span))
                if n_words >= rule.enough_words or (
                    len(span) >= rule.sentences and n_words >= rule.min_words
                ):
                    removed_indices |= (
                        set(range(start, end)) if span in seen_spans else set()
                    )
                    seen_spans.add(span)
        deduped_text = (
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            )
            if removed_indices
            else text
        )
        results[doc_id, text] = dict(
            zip(
                COLUMNS,
                [
                    doc_id,
                    deduped_text,
                    len(sentences),
                    len(removed_indices),
                    len(text or "") - len(deduped_text or ""),
                ],
            )
        )
    return [results[row] for row in rows]


def test_splits_on_sentence_boundaries():
    sentences = [
        '\n He said "stop." ',
        "Pi is 3.14!? ",
        "At 9:30, ",
        "1,000; ",
        "No mark\r\n\n",
        "一。",
        "End",
    ]
    assert split_sentences("".join(sentences)) == sentences
    assert split_sentences(" \n") == []


def test_job_matches_brute_force_reference(spark, input_dir, landed):
    expected = reference_result(
        [(row["doc_id"], row["text"]) for row in landed["documents"]]
    )
    assert_same_rows(jobs.texts_without_repeats(spark, input_dir), expected)


def test_matches_reference_with_few_distinct_sentences(spark):
    rng = random.Random(0)
    rule = SpanRule(sentences=3, min_words=5, enough_words=8)
    sentences = [
        "A. ",
        "B!\n",
        "C d. ",
        "C  d.\t",
        "E f g? ",
        "H i j k l m\n",
        "N o p q r s t u. ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(sentences, k=rng.randint(0, 12))))
        for doc_id in range(80)
    ]
    assert_same_rows(
        remove_repeated_sentences(make_documents(spark, rows), rule).select(COLUMNS),
        reference_result(rows, rule),
    )


def test_splits_run_on_sentence_at_local_checksum_minima():
    words = generate_text(0, 2_000).replace(".", "").split() + ["same"] * 30
    checksums = [zlib.crc32(word.encode()) for word in words]
    boundaries = [
        n + 1
        for n in range(5, len(words) - 5)
        if min(checksums[n - 5 : n]) > checksums[n] <= min(checksums[n : n + 6])
    ]
    chunks = split_sentences(" " + "\t ".join(words))
    assert list(accumulate(len(chunk.split()) for chunk in chunks)) == [
        *boundaries,
        len(words),
    ]
    assert "".join(chunks) == " " + "\t ".join(words)


@pytest.mark.parametrize("share_of_marks", [7, 0])
def test_removes_duplicates_not_aligned_to_sentences_and_preserves_originals(
    spark, share_of_marks
):
    rng = random.Random(1)

    def generate_words(n):
        punctuation = rng.choices(
            ["", ",", "."], [86, share_of_marks, share_of_marks], k=n
        )
        return [f"w{rng.randrange(5000)}{mark}" for mark in punctuation]

    originals = [generate_words(300) for _ in range(200)]
    partial_duplicates = [
        generate_words(40) + original[rng.randrange(200) :][:55] + generate_words(40)
        for original in originals
    ]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate(originals + partial_duplicates)
    ]
    result = collect_sorted_values(
        remove_repeated_sentences(make_documents(spark, rows)), "doc_id", "text"
    )
    assert result[:200] == rows[:200]
    assert sum(len(text.split()) <= 135 - 20 for _, text in result[200:]) >= 0.95 * 200
    assert all(
        text.split()[:40] == input_words[:40]
        for (_, text), input_words in zip(result[200:], partial_duplicates)
    )


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 30)
    long_text = generate_text(2, 100_000)
    short_text = "Yes. No. Maybe."
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, text),
        (4, f"New. {text} End."),
        (5, f"{long_text}\n{long_text}"),
        (6, short_text),
        (7, short_text),
    ]
    deduped_df = remove_repeated_sentences(make_documents(spark, rows))
    assert collect_sorted_values(deduped_df, "doc_id", "text") == [
        (None, ""),
        *rows[:4],
        (4, "New. End."),
        (5, f"{long_text}\n"),
        *rows[-2:],
    ]
    assert deduped_df.first()["spans"] == "extra"


def test_handles_empty_input(spark):
    assert collect_rows(remove_repeated_sentences(make_documents(spark, []))) == []
