"""Score documents for toxicity after deobfuscating their text.

The score is a noisy OR over the distinct words of the restored text: each toxic word independently makes the document
toxic with its own probability, and a small leak term covers all other causes. Long texts therefore do not dilute an insult.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    make_valid_utf8,
)

from payglass.llm import deobfuscation
from payglass.llm.deobfuscation import Restorer
from payglass.llm.frames import bounded_sample, materialize_and_clean_shuffle
from payglass.operators.versions import top_k_per_group

_WORD_PATTERN = re.compile(r"[^\W\d_]+")

# Threshold for selecting a word. Roughly that of a word seen in three documents, all toxic, at a 10% base rate.
_MIN_LOG_LIKELIHOOD_RATIO = 6.0

# Subtracted from each word's expected count in every EM step, so the strengths of redundant words shrink to zero.
_SPARSITY_PENALTY = 0.01
_SELECTING_STEPS, _FINAL_STEPS = 300, 30

# A word is considered spurious if each of its toxic documents has another word with this many times its support.
_DOMINANCE_RATIO = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A text restorer plus the noisy-OR parameters: per-word toxicity probabilities and the leak probability."""

    restorer: Restorer
    strengths: Mapping[str, float]
    leak: float

    def probability(self, restored_text: str) -> float:
        """Return the toxicity score of a deobfuscated text."""
        toxic_words = sorted(
            self.strengths.keys() & _WORD_PATTERN.findall(restored_text)
        )
        return 1 - (1 - self.leak) * prod(
            1 - self.strengths[word] for word in toxic_words
        )


def train(
    docs: DataFrame, labels: DataFrame, per_label: int = 10_000, n_words: int = 5_000
) -> ToxicityModel:
    """Train the character model on every ``text``, and the toxic word model on the documents in ``labels``.

    Fitting uses a bounded sample: ``per_label`` documents for each value of ``toxic``, reweighted to the true class
    proportions, and the ``n_words`` words most significantly associated with toxicity. Duplicates and most
    near-duplicates in the sample count once. Null labels are ignored, and a document with several labels is toxic if
    any of them is. Without labels every text scores 0.5. Training is deterministic for the same input rows.
    """
    restorer = deobfuscation.train(docs)
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(expr("max(int(toxic) > 0) AS is_toxic"))
    )
    labelled = materialize_and_clean_shuffle(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Broadcast the sampled ids (at most 2 * per_label) so that only their texts are shuffled.
    sampled = docs.select("doc_id", "text").join(
        broadcast(bounded_sample(labelled, per_label, "is_toxic")), "doc_id"
    )
    texts = top_k_per_group(sampled, ["doc_id"], ["text"], 1, "place")
    repartitioned = texts.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    examples = materialize_and_clean_shuffle(
        _deduplicate_examples(deobfuscation.restore_texts(repartitioned, restorer))
    )

    doc_words = examples.select("doc_id", "is_toxic", explode("words").alias("word"))
    occurrences = doc_words.join(
        broadcast(_select_toxic_words(doc_words, n_words)), "word", "left_semi"
    ).toArrow()
    n_sampled, n_labelled = (_count_by_label(df) for df in (examples, labelled))
    sorted_occurrences = occurrences.sort_by(
        [("word", "ascending"), ("doc_id", "ascending")]
    )
    return ToxicityModel(
        restorer, *_fit_noisy_or(sorted_occurrences, n_sampled, n_labelled)
    )


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least ``threshold`` and 0 otherwise.

    Only ``text`` is read, and it is never truncated. A null or empty text scores the model's leak probability. Rows are
    scored independently, so duplicates get the same score. Empty input returns no rows, and other columns pass through.
    """

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        restored = model.restorer.restore(text.as_py() or "" for text in texts)
        return pa.array(map(model.probability, restored), pa.float64())

    with_scores = docs.withColumn("score", score_texts(make_valid_utf8("text")))
    return with_scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _deduplicate_examples(restored: DataFrame) -> DataFrame:
    """Keep one document per label and MinHash signature of five-word shingles, with its distinct ``words``."""
    words = restored.selectExpr(
        "doc_id", "is_toxic", r"regexp_extract_all(restored, r'\p{L}+', 0) AS words"
    )
    minhash_expr = "array_min(transform(sequence(1, greatest(size(words) - 4, 1)), at -> xxhash64(slice(words, at, 5))))"
    with_signatures = words.selectExpr(
        "doc_id",
        "is_toxic",
        f"{minhash_expr} AS signature",
        "array_distinct(words) AS words",
    )
    return top_k_per_group(
        with_signatures, ["signature", "is_toxic"], ["doc_id"], 1, "place"
    ).drop("signature", "place")


def _select_toxic_words(doc_words: DataFrame, n_words: int) -> DataFrame:
    """Select the words overrepresented in toxic documents, using the likelihood-ratio test of Dunning (1993)."""
    base_rate = doc_words.selectExpr(
        "(count_if(is_toxic) + 0.5D) / (count(*) + 1)"
    ).first()[0]
    counts = doc_words.groupBy("word").agg(
        expr("count_if(is_toxic) AS k"), expr("count(*) AS n")
    )
    llr_expr = f"k * ln(k / n / {base_rate!r}D) + if(k < n, (n - k) * ln((1 - k / n) / {1 - base_rate!r}D), 0)"
    significant = counts.filter(
        f"k > 1 AND k / n > {base_rate!r}D AND {llr_expr} >= {_MIN_LOG_LIKELIHOOD_RATIO}"
    )
    return (
        significant.orderBy(expr(llr_expr).desc(), "word").limit(n_words).select("word")
    )


def _count_by_label(df: DataFrame) -> np.ndarray:
    return np.array(
        df.selectExpr("count_if(NOT is_toxic)", "count_if(is_toxic)").first()
    )


def _fit_noisy_or(
    occurrences: pa.Table, n_sampled: np.ndarray, n_labelled: np.ndarray
) -> tuple[dict[str, float], float]:
    """Fit the noisy OR by expectation-maximisation, attributing each toxic document to its words by their strengths."""
    vocabulary = pc.dictionary_encode(occurrences["word"].combine_chunks())
    word_ids, vocab_size = vocabulary.indices.to_numpy(), len(vocabulary.dictionary)
    is_toxic = occurrences["is_toxic"].to_numpy()
    sampling_weights = np.maximum(n_labelled, 1) / np.maximum(n_sampled, 1)
    class_weights = sampling_weights / sampling_weights[1]
    weighted_counts = np.bincount(
        word_ids, class_weights[is_toxic.astype(int)], vocab_size
    )
    word_ids, doc_indices = (
        word_ids[is_toxic],
        np.unique(occurrences["doc_id"].to_numpy()[is_toxic], return_inverse=True)[1],
    )

    def run_em(
        strengths: np.ndarray, penalty: float, n_steps: int
    ) -> tuple[np.ndarray, float]:
        leak = 0.01
        for _ in range(n_steps):
            doc_probs = 1 - (1 - leak) * np.exp(
                np.bincount(doc_indices, np.log1p(-strengths)[word_ids], n_sampled[1])
            )
            expected_counts = strengths * np.bincount(
                word_ids, 1 / doc_probs[doc_indices], vocab_size
            )
            strengths = np.clip((expected_counts - penalty) / weighted_counts, 0, 0.999)
            leak = (leak * (1 / doc_probs).sum() + 0.5) / (
                n_sampled @ class_weights + 1
            )
        return strengths, float(leak)

    # The penalty also shrinks words that always co-occur, so the selected words are refitted without it.
    toxic_rates = np.bincount(word_ids, minlength=vocab_size) / (weighted_counts + 1)
    is_selected = run_em(toxic_rates, _SPARSITY_PENALTY, _SELECTING_STEPS)[0] > 0
    support = (is_selected * toxic_rates**2 * weighted_counts)[word_ids]
    max_support = np.zeros(n_sampled[1])
    np.maximum.at(max_support, doc_indices, support)
    is_undominated = (
        np.bincount(
            word_ids, _DOMINANCE_RATIO * support > max_support[doc_indices], vocab_size
        )
        > 0
    )
    strengths, leak = run_em(toxic_rates * is_undominated, 0, _FINAL_STEPS)
    return {
        word: p
        for word, p in zip(vocabulary.dictionary.to_pylist(), strengths.tolist())
        if p > 0
    }, leak
