"""Filter documents by text statistics, using two heuristic rules and an isolation forest for other outliers.

``with_quality_statistics`` computes the statistics, ``fit`` trains the forest and calibrates its threshold on labels,
and ``apply_quality_model`` flags the documents to keep. Words are delimited by ASCII whitespace. Null text is treated
as empty and fails the heuristic rules, and text is never truncated. Rows are scored independently, so duplicate rows
get the same result and empty input produces empty output. Other columns pass through.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import compress, count, islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr

from payglass.llm.frames import bounded_sample, text_bytes, with_struct_fields
from payglass.llm.isolation_forest import IsolationForest

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_doubled_words",
    "n_capitals",
    "n_punctuation",
    "n_exclamations",
)

# Model features as (numerator, denominator, floor). Ratios keep a document from being an outlier on length alone,
# and ratios below the floor are clipped to it because some repetition is normal in good text.
_FEATURES = (
    ("word_chars", "n_words", 0.0),
    ("n_symbols", "n_words", 0.0),
    ("n_exclamations", "n_words", 0.0),
    ("n_capitals", "word_chars", 0.0),
    ("n_punctuation", "word_chars", 0.0),
    ("n_doubled_words", "n_words", 0.05),
    ("n_repeat_words", "n_words", 0.2),
    ("n_dup_lines", "n_lines", 0.3),
)

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_SCORE_DIGITS = 4
_UNCALIBRATED_THRESHOLD = 0.6


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and its ``threshold``. Documents scoring strictly above the threshold are dropped."""

    forest: IsolationForest
    threshold: float


def with_quality_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns and ``base_failed``, which flags too few words or too many repeated words.

    ``word_chars`` counts code points. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    ``n_repeat_words`` counts words in any trigram that occurs more than once, and ``n_doubled_words`` counts words
    equal to the previous word. Only ASCII capitals and punctuation are counted.
    """

    @arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_statistics(text.as_py()) for text in texts],
            pa.struct(dict.fromkeys(STATISTICS, pa.int64())),
        )

    fails_rules = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return with_struct_fields(docs, statistics_udf(text_bytes())).withColumn(
        "base_failed", fails_rules
    )


def fit(
    stats_df: DataFrame,
    labels: DataFrame,
    n_trees: int = 300,
    rows_per_tree: int = 64,
    sample_rows: int = 16_384,
    seed: int = 0,
) -> QualityModel:
    """Train a forest on documents that pass the heuristic rules, and pick the threshold with the fewest label errors.

    Each tree draws ``rows_per_tree`` rows from a sample of at most ``sample_rows`` distinct feature vectors, so
    duplication cannot make an outlier look normal. Calibration uses every row of ``labels`` (``doc_id`` and
    ``quality``, 1 for good and 0 for bad), after dropping nulls and duplicates. The threshold defaults to 0.6 unless
    both classes are present.
    """
    passing_df = stats_df.filter("NOT base_failed")
    sample = bounded_sample(
        passing_df.select(_features().alias("features")), sample_rows
    ).toArrow()["features"]
    forest = IsolationForest.grow(
        _to_matrix(sample.combine_chunks()), n_trees, rows_per_tree, seed
    )

    binary_labels = (
        labels.select("doc_id", (col("quality").cast("int") > 0).alias("is_good"))
        .dropna()
        .distinct()
    )
    labelled_df = (
        passing_df.select("doc_id", *STATISTICS)
        .join(binary_labels, "doc_id")
        .withColumn("score", _anomaly_score(forest))
    )
    # Scores are rounded, so this collects at most 10,001 rows.
    histogram = (
        labelled_df.groupBy("score")
        .agg(expr("count_if(is_good)"), expr("count_if(NOT is_good)"))
        .collect()
    )
    return QualityModel(
        forest,
        _find_best_threshold(*np.array(sorted(histogram), float).reshape(-1, 3).T),
    )


def apply_quality_model(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add the ``anomaly`` score, from 0 to 1, and the ``kept`` flag."""
    scored_df = stats_df.withColumn("anomaly", _anomaly_score(model.forest))
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("anomaly") <= model.threshold)
    )


def _features() -> Column:
    ratios = (
        f"greatest({numerator} / greatest({denominator}, 1), {floor}D)"
        for numerator, denominator, floor in _FEATURES
    )
    return array(*map(expr, ratios))


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(_FEATURES))


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def anomaly_udf(features: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_to_matrix(features)).round(_SCORE_DIGITS))

    return anomaly_udf(_features())


def _find_best_threshold(
    scores: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray
) -> float:
    """Return the midpoint of adjacent scores with the fewest errors, breaking ties toward keeping more documents."""
    if not (n_good.any() and n_bad.any()):
        return _UNCALIBRATED_THRESHOLD
    errors = np.cumsum(n_bad - n_good)
    best_idx = np.flatnonzero(errors == errors.min())[-1]
    return float(scores[best_idx : best_idx + 2].mean())


def _compute_text_statistics(text: bytes) -> dict[str, int]:
    def count_bytes(byte_set: bytes) -> int:
        return len(text) - len(text.translate(None, byte_set))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text) - count_bytes(_WHITESPACE_AND_CONTINUATION_BYTES),
        "n_symbols": count_bytes(_SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_doubled_words": sum(map(eq, words, islice(words, 1, None))),
        "n_capitals": count_bytes(_CAPITALS),
        "n_punctuation": count_bytes(_PUNCTUATION),
        "n_exclamations": text.count(b"!"),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, islice(words, 1, None), islice(words, 2, None)))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    repeated = {trigram for trigram, n in counts.items() if n > 1}
    starts = list(compress(count(), map(repeated.__contains__, trigrams)))
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )
