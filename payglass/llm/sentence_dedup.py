"""Deduplicate passages using a sliding window of sentences (based on Raffel et al., 2020).

A sentence ends at a line break, or at a period, question mark or exclamation mark followed by whitespace, and includes
that trailing whitespace. Quoted passages rarely align with the sentence boundaries of the surrounding document, so long
sentences are split further: after a comma, semicolon or colon and, in runs of more than ten words without one, after
each word whose checksum is lower than those of the five words on either side. These content-defined boundaries depend
only on nearby words, so they are the same in every copy of a passage. Sentences are compared by their words, ignoring
differences in whitespace.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, make_valid_utf8, struct

from payglass.llm.frames import (
    DOCUMENT_KEY,
    build_bounded_bloom_filter,
    document_key,
    materialize_and_clean_shuffle,
    with_struct_fields,
    left_join_as_struct,
)
from payglass.llm.hot_keys import HotKeys, n_rows

_SENTENCE_END_PATTERN = re.compile(
    r"""[\n.!?…,;:。！？，；](?:(?<=[\n。！？，；])|["'”’»)\]]{0,3}(?=\s))\s*"""
)
_SPACED_WORD_PATTERN = re.compile(r"\s*\S+\s*")
_REACH = 5
_SPAN_SCHEMA = "doc long, digest long, start int, size int, high long, low long"
_SPANS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SpanRule:
    """Minimum size for a span to be eligible for deduplication.

    A span needs at least ``sentences`` sentences and ``min_words`` words, or ``enough_words`` words in fewer sentences.
    """

    sentences: int = 2
    min_words: int = 20
    enough_words: int = 20

    def spans(self, word_counts: list[int]) -> list[tuple[int, int]]:
        """Return the shortest eligible spans starting and ending at each sentence, as (start, exclusive end) pairs.

        Any eligible span is fully covered by the returned spans that it contains.
        """
        prefix_sums = [0, *accumulate(word_counts)]
        n = len(word_counts)
        candidates = set()
        for i, word_offset in enumerate(prefix_sums):
            end = max(
                i + self.sentences,
                bisect_left(prefix_sums, word_offset + self.min_words),
            )
            candidates.add(
                (i, min(end, bisect_left(prefix_sums, word_offset + self.enough_words)))
            )
            start = min(
                i - self.sentences,
                bisect_right(prefix_sums, word_offset - self.min_words) - 1,
            )
            candidates.add(
                (
                    max(
                        start,
                        bisect_right(prefix_sums, word_offset - self.enough_words) - 1,
                    ),
                    i,
                )
            )
        return sorted(
            (start, end) for start, end in candidates if start >= 0 and end <= n
        )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove from ``text`` every sentence in a span that duplicates an earlier one, leaving the rest unchanged.

    Spans are ordered by ``doc_id``, then by position in the document. They are computed on the original text and
    compared by 128-bit hash. Adds ``n_sentences``, ``n_removed_sentences`` and ``n_removed_chars``.

    Null text stays null and has no sentences, and text is never truncated. Null ids sort last, and different texts
    with the same id are ordered by hash. Rows with the same id and text are treated as one document and get the same
    result. Empty input produces empty output, and other columns pass through.
    """
    text = make_valid_utf8("text")
    texts = docs.select(
        *(column.alias(name) for name, column in document_key().items()),
        text.alias("text"),
    )
    all_spans = materialize_and_clean_shuffle(
        texts.mapInArrow(partial(_hash_spans, rule=rule), _SPAN_SCHEMA)
    ).withColumn("hash", col("high"))
    # Most spans are unique. Prefilter on half of the hash so that only candidates are shuffled with their positions.
    duplicate_hashes = materialize_and_clean_shuffle(
        all_spans.groupBy("hash").count().filter("count > 1").drop("count")
    )
    candidate_spans = materialize_and_clean_shuffle(
        build_bounded_bloom_filter(duplicate_hashes).passing(all_spans).drop("hash")
    )

    position = struct(*DOCUMENT_KEY, "start")
    first_occurrences = materialize_and_clean_shuffle(
        candidate_spans.groupBy("high", "low")
        .agg(F.min(position).alias("first"), n_rows())
        .filter("n_rows > 1")
    )
    duplicate_spans = (
        HotKeys(first_occurrences, ["high", "low"])
        .join(candidate_spans, first_occurrences, ["digest", "start"])
        .filter(position > col("first"))
    )
    spans_by_doc = materialize_and_clean_shuffle(
        duplicate_spans.groupBy(*DOCUMENT_KEY).agg(
            expr("collect_set(array(start, size)) AS spans")
        )
    )

    joined, match_col = left_join_as_struct(docs, document_key(), spans_by_doc)
    remove_spans_udf = arrow_udf(
        _remove_spans,
        "text string, n_sentences long, n_removed_sentences long, n_removed_chars long",
    )
    return with_struct_fields(
        joined, remove_spans_udf(text, col(match_col)["spans"])
    ).drop(match_col)


def split_sentences(text: str) -> list[str]:
    """Split text into non-blank sentences that concatenate back to the input. Blank text returns an empty list."""
    first_word_offset = len(text) - len(text.lstrip())
    if first_word_offset == len(text):
        return []
    boundaries = [
        0,
        *(
            match.end()
            for match in _SENTENCE_END_PATTERN.finditer(text, first_word_offset)
        ),
        len(text),
    ]
    return [
        part
        for start, end in zip(boundaries, boundaries[1:])
        if start < end
        for part in _split_long_sentence(text[start:end])
    ]


def _split_long_sentence(sentence: str) -> list[str]:
    words = sentence.split()
    if len(words) <= 2 * _REACH:
        return [sentence]
    checksums = list(map(zlib.crc32, map(str.encode, words)))
    boundaries = []
    i = _REACH
    while i < len(words) - _REACH:
        # Skip ahead: no word before the window's minimum, or up to _REACH words after it, can be a local minimum.
        min_idx = checksums.index(min(checksums[i : i + _REACH + 1]), i)
        if min_idx == i and checksums[i] < min(checksums[i - _REACH : i]):
            boundaries.append(i + 1)
        i = min_idx if min_idx > i else i + _REACH + 1
    spaced_words = _SPACED_WORD_PATTERN.findall(sentence) if boundaries else [sentence]
    return [
        "".join(spaced_words[start:end])
        for start, end in zip([0, *boundaries], [*boundaries, None])
    ]


def _hash_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    keys, span_counts, spans, hashes = [], [], [], []

    def build_batch() -> pa.RecordBatch:
        doc, digest = np.repeat(np.array(keys).T, span_counts, axis=1)
        start, end = np.array(spans, np.int32).T
        high, low = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
        return pa.record_batch(
            dict(
                doc=doc,
                digest=digest,
                start=start,
                size=end - start,
                high=high,
                low=low,
            )
        )

    for batch in batches:
        for doc, digest, text in zip(
            batch["doc"].to_pylist(), batch["digest"].to_pylist(), batch["text"]
        ):
            sentence_words = [
                sentence.split() for sentence in split_sentences(text.as_py() or "")
            ]
            normalized = [" ".join(words).encode() for words in sentence_words]
            doc_spans = rule.spans([len(words) for words in sentence_words])
            keys.append((doc, digest))
            span_counts.append(len(doc_spans))
            spans += doc_spans
            hashes += [
                xxhash.xxh3_128_digest(b"\n".join(normalized[start:end]))
                for start, end in doc_spans
            ]
            if len(spans) >= _SPANS_PER_BATCH:
                yield build_batch()
                keys, span_counts, spans, hashes = [], [], [], []
    if spans:
        yield build_batch()


def _remove_spans(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    def remove_from_text(text: str | None, spans: list[list[int]] | None) -> tuple:
        sentences = split_sentences(text or "")
        if not spans:
            return text, len(sentences), 0, 0
        keep_mask = [True] * len(sentences)
        for start, size in spans:
            keep_mask[start : start + size] = [False] * size
        deduped_text = "".join(compress(sentences, keep_mask))
        return (
            deduped_text,
            len(sentences),
            keep_mask.count(False),
            len(text) - len(deduped_text),
        )

    count_fields = dict.fromkeys(
        ["n_sentences", "n_removed_sentences", "n_removed_chars"], pa.int64()
    )
    results = [
        remove_from_text(text.as_py(), spans.as_py())
        for text, spans in zip(texts, repeated)
    ]
    return pa.array(results, pa.struct({"text": texts.type} | count_fields))
