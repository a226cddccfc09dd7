"""Word-level language identification with a linear-chain conditional random field (CRF), supporting code-switching.

Text is split on whitespace and each token is normalized to its lowercase letters; tokens without letters are skipped.
A word's features are its character n-grams, prefixes, suffixes and lexicon membership. Texts are never truncated, and
memory use is proportional to the longest one. Rows are labelled independently, so duplicate rows get the same result.
Empty input gives empty output, and other columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    xxhash64,
)

from payglass.llm.crf import Posterior
from payglass.llm.frames import (
    bounded_sample,
    materialize_and_clean_shuffle,
    iter_text_batches,
    with_struct_fields,
)

UNDETERMINED = "und"

_HASH_BITS = 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_PASSAGE_PATTERN = r"(?s)\S.{0,119}(?=\s|\z)|\S{120}"
_PASSAGES_PER_SEQUENCE = 8
_LEXICON_MIN_COUNT = 3
_BATCHES = 8
_EPOCHS = 5
_STEP_SIZE = 0.3
_DECAY = 0.1
_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: sorted ``languages``, each with a lexicon, a row of feature weights and a row of transitions."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray


def train(
    labelled_docs: DataFrame,
    documents_per_language: int = 400,
    passages_per_language: int = 2000,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows where either is null or the text has no letters.

    Training uses a bounded sample: per language, ``passages_per_language`` passages of at most 120 characters drawn
    from anywhere in ``documents_per_language`` documents. Passages are concatenated in random order into code-switched
    sequences, from which the transitions are learned. Training is deterministic for the same input rows.
    """
    has_letter = col("text").rlike(r"\p{L}")
    valid_docs = (
        labelled_docs.select("lang", make_valid_utf8("text").alias("text"))
        .dropna()
        .filter(has_letter)
    )
    sampled_docs = materialize_and_clean_shuffle(
        bounded_sample(valid_docs, documents_per_language, "lang")
    )
    passages = sampled_docs.select(
        "lang",
        explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias("text"),
    )
    sampled_passages = bounded_sample(
        passages.filter(has_letter), passages_per_language, "lang"
    )
    return _fit(
        sampled_passages.withColumn("draw", xxhash64("text", "lang"))
        .toArrow()
        .sort_by("draw")
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the highest expected fraction of words, and ``score``, that fraction.

    Ties go to the language that sorts first. Null texts and texts without letters get ``und`` and a score of 0, as do
    all texts if the model has no languages.
    """
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, for which ``identify_language`` detects a language with at least ``min_score``."""
    prediction = _predict_language(model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``words`` array with each original ``word``, its most likely ``lang`` and that language's ``probability``.

    The array is empty where ``identify_language`` returns ``und``.
    """
    fields = {"word": pa.string(), "lang": pa.string(), "probability": pa.float64()}

    def label_batch(texts: pa.Array) -> pa.Array:
        words = _WordBatch(texts, model.lexicons)
        if not (len(words.owners) and model.languages):
            return pa.array([[]] * len(texts), pa.list_(pa.struct(fields)))
        marginals = words.posterior(model).marginals()
        columns = [
            words.as_written(),
            pa.array(model.languages).take(marginals.argmax(axis=0)),
            marginals.max(axis=0),
        ]
        offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, list(fields))
        )

    @arrow_udf("array<struct<word: string, lang: string, probability: double>>")
    def label_words_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [label_batch(batch) for batch in iter_text_batches(texts, _BYTES_PER_BATCH)]
        )

    return docs.withColumn("words", label_words_udf(make_valid_utf8("text")))


def _predict_language(model: LanguageModel) -> Column:
    language_codes = pa.array([UNDETERMINED, *model.languages])

    def predict_batch(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(language_codes), len(texts)))
        words = _WordBatch(texts, model.lexicons)
        if len(words.owners) and model.languages:
            expected_counts = [
                np.bincount(words.owners, row, len(texts))
                for row in words.posterior(model).marginals()
            ]
            scores[1:] = np.round(
                expected_counts / np.maximum(np.sum(expected_counts, axis=0), 1), 6
            )
        predictions = language_codes.take(scores.argmax(axis=0))
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=0)], ["lang_pred", "score"]
        )

    @arrow_udf("lang_pred string, score double")
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                predict_batch(batch)
                for batch in iter_text_batches(texts, _BYTES_PER_BATCH)
            ]
        )

    return predict_language_udf(make_valid_utf8("text"))


class _WordBatch:
    """The flattened words of a batch of texts. Features are computed once per distinct normalized word."""

    def __init__(self, texts: pa.Array, lexicons: list[pa.Array]):
        tokens = pc.utf8_split_whitespace(texts.cast(pa.string()).fill_null(""))
        self._runs = tokens.flatten().dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self._runs.dictionary), r"\P{L}+", ""
        ).dictionary_encode()
        codes = normalized.indices.to_numpy()[self._runs.indices.to_numpy()]
        self._is_word = (pc.binary_length(normalized.dictionary).to_numpy() > 0)[codes]
        self.spellings, self.codes = normalized.dictionary, codes[self._is_word]
        self.owners = pc.list_parent_indices(tokens).to_numpy()[self._is_word]
        self._holders, self._features = _features(self.spellings, lexicons)

    def as_written(self) -> pa.Array:
        return self._runs.filter(self._is_word).dictionary_decode()

    def begins(self, texts_per_sequence: int = 1) -> np.ndarray:
        return np.diff(self.owners // texts_per_sequence, prepend=-1) > 0

    def posterior(self, model: LanguageModel, texts_per_sequence: int = 1) -> Posterior:
        scores = [
            np.bincount(self._holders, row[self._features], len(self.spellings))
            for row in model.weights
        ]
        return Posterior(
            np.take(scores, self.codes, axis=1),
            self.begins(texts_per_sequence),
            model.transitions,
        )

    def by_feature(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """Sum the per-word ``values`` by feature."""
        word_totals = np.bincount(self.codes, values, len(self.spellings))
        return np.bincount(self._features, word_totals[self._holders], n_features)


def _features(
    vocabulary: pa.Array, lexicons: list[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and feature ids. N-grams and affixes are hashed; lexicon ids follow."""
    padded = pc.binary_join_element_wise("<", vocabulary, ">", "")
    chars = np.frombuffer(
        "".join(padded.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    lengths = pc.utf8_length(padded).to_numpy()
    ends = np.cumsum(lengths)
    char_to_word = np.repeat(np.arange(len(padded)), lengths)
    word_indices = []
    feature_ids = []
    ngram_hashes = np.zeros(len(chars) + 1, np.uint64)
    for n in range(1, _MAX_AFFIX_LENGTH + 2):
        ngram_hashes = (ngram_hashes[:-1] + chars[n - 1 :]) * _HASH_MULTIPLIER
        if n <= _MAX_NGRAM_LENGTH:
            starts = np.flatnonzero(
                char_to_word[: len(ngram_hashes)] == char_to_word[n - 1 :]
            )
        else:
            starts = np.concatenate(
                [(ends - lengths)[lengths >= n], (ends - n)[lengths > n]]
            )
        word_indices.append(char_to_word[starts])
        feature_ids.append(
            (ngram_hashes[starts] >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        )
    for feature_id, lexicon in enumerate(lexicons, 1 << _HASH_BITS):
        word_indices.append(
            np.flatnonzero(pc.is_in(vocabulary, lexicon).to_numpy(zero_copy_only=False))
        )
        feature_ids.append(np.full(len(word_indices[-1]), feature_id))
    return np.concatenate(word_indices), np.concatenate(feature_ids)


def _fit(passages: pa.Table) -> LanguageModel:
    """Maximize the L2-regularized conditional log-likelihood with AdaGrad."""
    languages = sorted(passages["lang"].unique().to_pylist())
    texts = pa.array(passages["text"].to_pylist(), pa.string())
    labels = pc.index_in(passages["lang"], pa.array(languages, pa.string())).to_numpy()
    lexicons = [
        _build_lexicon(texts.filter(labels == label)) for label in range(len(languages))
    ]
    n_labels = len(languages)
    n_features = (1 << _HASH_BITS) + len(languages)
    model = LanguageModel(
        languages,
        lexicons,
        np.zeros((n_labels, n_features)),
        np.zeros((n_labels, n_labels)),
    )

    batch_indices = np.array_split(np.arange(len(texts)), _BATCHES)
    batches = [
        (_WordBatch(texts.take(indices), lexicons), labels[indices])
        for indices in batch_indices
    ]
    parameters = [model.weights, model.transitions]
    accumulators = [np.ones_like(param) for param in parameters]
    for words, passage_labels in [
        batch for batch in batches if len(batch[0].owners)
    ] * _EPOCHS:
        one_hot = np.eye(n_labels)[:, passage_labels[words.owners]]
        non_start_indices = np.flatnonzero(~words.begins(_PASSAGES_PER_SEQUENCE))
        posterior = words.posterior(model, _PASSAGES_PER_SEQUENCE)
        gradients = [
            np.array(
                [
                    words.by_feature(errors, n_features)
                    for errors in one_hot - posterior.marginals()
                ]
            ),
            one_hot[:, non_start_indices - 1] @ one_hot[:, non_start_indices].T
            - posterior.expected_transitions(),
        ]
        for param, accumulator, gradient in zip(parameters, accumulators, gradients):
            gradient -= _DECAY * param
            accumulator += gradient**2
            param += _STEP_SIZE * gradient / np.sqrt(accumulator)
    return model


def _build_lexicon(texts: pa.Array) -> pa.Array:
    words = _WordBatch(texts, [])
    return words.spellings.filter(
        np.bincount(words.codes, minlength=len(words.spellings)) >= _LEXICON_MIN_COUNT
    )
