"""Test the conditional random field against brute-force enumeration, and the classifier on held-out texts."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from payglass.cluster import create_local_df
from payglass.llm import jobs, language
from payglass.llm.crf import Posterior
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns
from tests.support import collect_rows, collect_sorted_values

# Three synthetic languages that share the word "no".
SYLLABLES = {"aa": "ka lo mi nu no", "bb": "zhe tri ügh brö no", "cc": "да не по ли no"}
LABELLED_TEXTS = [
    (lang, generate_text(seed, 80, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(30)
]


def train_model(spark, rows, partitions=3):
    return language.train(
        with_conflicting_columns(
            create_local_df(spark, rows, "lang string, text string")
        ).repartition(partitions)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, LABELLED_TEXTS)


@pytest.mark.parametrize("lengths", [[1], [7], [1, 4, 1, 6, 2, 5]])
def test_forward_backward_matches_brute_force(lengths):
    rng = np.random.default_rng(0)
    scores = 3 * rng.normal(size=(3, sum(lengths)))
    transitions = rng.normal(size=(3, 3))
    starts = np.cumsum([0, *lengths[:-1]])
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for start, length in zip(starts, lengths):
        positions = np.arange(start, start + length)
        paths = np.array(list(product(range(3), repeat=length)))
        weights = np.exp(
            scores[paths, positions].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = Posterior(scores, np.isin(np.arange(sum(lengths)), starts), transitions)
    assert np.allclose(posterior.marginals(), marginals)
    assert np.allclose(posterior.expected_transitions(), transition_counts)


def test_evidence_propagates_along_slowly_mixing_chain():
    scores = np.zeros((2, 400))
    transitions = np.array([[0.0, -7.0], [-7.0, 0.0]])
    scores[0, 0] = 30
    marginals = Posterior(scores, np.arange(400) == 0, transitions).marginals()
    assert np.allclose(marginals[0], (1 + np.tanh(3.5) ** np.arange(400)) / 2)


def test_features_are_ngrams_affixes_and_lexicon_matches():
    def hash_ngram(ngram):
        value = 0
        for char in ngram:
            value = (value + ord(char)) * 0x9E3779B97F4A7C15 % 2**64
        return value >> 47

    words = ["a", "no", "ügh", "kalomi", "дане"]
    lexicons = [["no", "ka"], ["no", "дане"]]
    expected = []
    for word_index, padded in enumerate(f"<{word}>" for word in words):
        spans = {(i, i + n) for n in (1, 2, 3) for i in range(len(padded) - n + 1)}
        spans |= {
            span
            for n in (4, 5)
            if n <= len(padded)
            for span in ((0, n), (len(padded) - n, len(padded)))
        }
        expected += [
            (word_index, hash_ngram(padded[start:end])) for start, end in spans
        ]
        expected += [
            (word_index, 2**17 + n)
            for n, lexicon in enumerate(lexicons)
            if padded[1:-1] in lexicon
        ]
    assert sorted(
        zip(*language._features(pa.array(words), list(map(pa.array, lexicons))))
    ) == sorted(expected)


def test_held_out_accuracy(spark, input_dir, landed):
    labels = {
        row["doc_id"]: row["lang"]
        for row in landed["documents"]
        if row["lang"] and row["text"]
    }
    predictions = collect_rows(jobs.document_languages(spark, input_dir))
    assert len(predictions) == len(landed["documents"])
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"] and row["doc_id"] in labels
            ]
        )
        >= 0.98
    )


def test_code_switched_words_are_labelled_from_context(spark, model):
    text = (
        "Kalo mika no numi lolo, 123 zhetri brözhe no ÜGHTRI trizhe — дане поли no лида"
    )
    labelled = language.label_words(
        make_documents(spark, [(1, text), (2, None)]), model
    )
    words, null_text_words = (
        row["words"] for row in collect_rows(labelled.orderBy("doc_id"))
    )
    assert [word["lang"] for word in words] == ["aa"] * 5 + ["bb"] * 5 + ["cc"] * 4
    assert words[4]["word"] == "lolo," and null_text_words == []
    assert (model.transitions.argmax(axis=1) == [0, 1, 2]).all()


def test_edge_case_rows(spark, model):
    long_text = f"{generate_text(1, 100_000, SYLLABLES['aa'])} {generate_text(2, 300_000, SYLLABLES['bb'])}"
    evenly_mixed_text = " ".join(
        generate_text(3, 50, syllables) for syllables in SYLLABLES.values()
    )
    docs = make_documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ?! 😀"),
            (4, long_text),
            (5, "kalo"),
            (5, "kalo"),
            (6, evenly_mixed_text),
            (None, "да" * 50_000),
        ],
    )
    predictions = collect_sorted_values(
        language.identify_language(docs, model).drop("text"),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1] for row in predictions[:-1]] == [
        "cc",
        "und",
        "und",
        "und",
        "bb",
        "aa",
        "aa",
    ]
    assert [row[2] for row in predictions[1:5]] == [
        0,
        0,
        0,
        pytest.approx(0.75, abs=0.02),
    ]
    filtered_df = language.filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and collect_sorted_values(
        filtered_df.select("doc_id"), "doc_id"
    ) == [None, 4, 5, 5]


def test_training_ignores_partitioning_duplicates_and_invalid_rows(spark, model):
    retrained = train_model(
        spark,
        [
            *LABELLED_TEXTS[::-1],
            *LABELLED_TEXTS[:5],
            (None, "kalo"),
            ("dd", None),
            ("ee", "123"),
        ],
        partitions=5,
    )
    assert retrained.languages == ["aa", "bb", "cc"] and np.array_equal(
        retrained.weights, model.weights
    )


def test_empty_training_set_and_empty_input(spark, model):
    assert collect_sorted_values(
        language.identify_language(
            make_documents(spark, [(1, "kalo")]), train_model(spark, [])
        ),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert (
        collect_rows(language.identify_language(make_documents(spark, []), model)) == []
    )
