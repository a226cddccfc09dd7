"""Compare quality rule statistics with SQL and evaluate the isolation forest on held-out labels."""

from collections import Counter

import numpy as np
import pytest

from payglass.cluster import create_local_df
from payglass.llm import jobs, jobs_sql, quality
from payglass.llm.isolation_forest import IsolationForest
from tests.llm.corpus import (
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, collect_sorted_values

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def train_and_evaluate(spark, rows, labels):
    stats_df = quality.with_quality_statistics(make_documents(spark, rows))
    model = quality.fit(
        stats_df,
        with_conflicting_columns(
            create_local_df(spark, labels, "doc_id long, quality int")
        ),
        n_trees=50,
    )
    return model, quality.apply_quality_model(stats_df, model)


def test_job_statistics_match_sql(spark, input_dir, corpus_sql):
    verdicts_df = jobs.quality_verdicts(spark, input_dir)
    assert_same_rows(
        verdicts_df.select("doc_id", *BASE_COLUMNS),
        corpus_sql(jobs_sql.RULE_STATISTICS_SQL),
    )
    assert verdicts_df.filter("base_failed AND kept").count() == 0


def test_job_statistics_match_reference_and_threshold_minimizes_errors(
    spark, input_dir, landed
):
    verdicts_by_id = {
        row["doc_id"]: row
        for row in collect_rows(jobs.quality_verdicts(spark, input_dir))
    }
    for document in landed["documents"]:
        text, row = document["text"] or "", verdicts_by_id[document["doc_id"]]
        words, lines = split_words(text), [
            line for line in text.split("\n") if split_words(line)
        ]
        trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
        counts = [
            len(words),
            len("".join(words)),
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
        ]
        assert [row[name] for name in BASE_COLUMNS[:5]] == [
            *counts,
            len(repeated_positions),
        ]

    labelled = [
        (verdicts_by_id[label["doc_id"]], label["quality"] == 1)
        for label in landed["labels"]
    ]
    labelled = [(row, is_good) for row, is_good in labelled if not row["base_failed"]]
    min_errors = min(
        sum(
            (row["anomaly"] <= threshold_row["anomaly"]) != is_good
            for row, is_good in labelled
        )
        for threshold_row, _ in labelled
    )
    assert sum(row["kept"] != is_good for row, is_good in labelled) == min_errors


def test_model_generalizes_to_held_out_labels(spark, input_dir):
    stats_df = quality.with_quality_statistics(
        jobs.read_table(spark, input_dir, "documents")
    )
    labels_df = jobs.read_table(spark, input_dir, "labels")
    verdicts_df = quality.apply_quality_model(
        stats_df, quality.fit(stats_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = verdicts_df.filter("NOT base_failed").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rate_by_label = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rate_by_label[1] >= 0.97 and pass_rate_by_label[0] <= 0.15


def test_handles_edge_case_rows(spark):
    half_repeated = " ".join(["x"] * 25 + [f"w{i}" for i in range(25)])
    cases = {
        None: (0, 0, 0, 0, 0, True),
        " \n \n": (0, 0, 0, 0, 0, True),
        "é😀\u00a0<\x0bb|": (2, 6, 2, 0, 0, True),
        "a b\na b\na b\r\n\n": (6, 6, 0, 1, 6, True),
        half_repeated: (50, 90, 0, 0, 25, False),
        f"x {half_repeated}": (51, 91, 0, 0, 26, True),
        "ab " * 200_000: (200_000, 400_000, 0, 0, 200_000, True),
    }
    model, verdicts_df = train_and_evaluate(
        spark, [(None, text) for text in cases] * 2, [(None, 1), (1, None)]
    )
    expected = [
        dict(zip(BASE_COLUMNS, counts), kept=not counts[-1])
        for counts in cases.values()
    ] * 2
    assert model.threshold == 0.6
    assert_same_rows(verdicts_df.select(*BASE_COLUMNS, "kept"), expected)


def test_heavily_duplicated_low_quality_text_remains_anomalous(spark):
    low_quality_text = generate_text(0, 200).upper().replace(" ", "!!$ ")
    rows = [
        (doc_id, generate_text(doc_id, 200) if doc_id < 100 else low_quality_text)
        for doc_id in range(200)
    ]
    _, verdicts_df = train_and_evaluate(
        spark, rows, [(doc_id, int(doc_id < 100)) for doc_id in range(110)]
    )
    assert collect_sorted_values(
        verdicts_df.filter("kept").select("doc_id"), "doc_id"
    ) == list(range(100))


def test_handles_empty_input(spark):
    assert train_and_evaluate(spark, [], [])[1].collect() == []


def test_isolation_forest_scores_outlier_highest():
    points = np.vstack([np.random.default_rng(0).normal(size=(255, 2)), [[9, 9]]])
    scores = IsolationForest.grow(
        points, n_trees=50, points_per_tree=256, seed=0
    ).scores(points)
    assert scores[-1] > 0.8 > scores[:-1].max() and np.median(scores) < 0.5
    assert IsolationForest.grow(np.ones((64, 2)), 5, 64, 0).scores(
        np.ones((1, 2))
    ) == pytest.approx(0.5)


def test_scores_match_reference_tree_traversal():
    def average_path_length(n):
        return 2 * sum(1 / i for i in range(1, n)) - 2 * (n - 1) / n

    def path_length(tree, point):
        node, node_points, n_splits = 1, points, 0
        while node < forest.features.shape[1] and np.isfinite(
            forest.thresholds[tree, node]
        ):
            feature = forest.features[tree, node]
            threshold = forest.thresholds[tree, node]
            node_points = node_points[
                (node_points[:, feature] > threshold) == (point[feature] > threshold)
            ]
            node = 2 * node + (point[feature] > threshold)
            n_splits = n_splits + 1
        return n_splits + average_path_length(len(node_points))

    points = np.random.default_rng(1).integers(0, 5, (40, 3)).astype(float)
    forest = IsolationForest.grow(points, n_trees=7, points_per_tree=40, seed=0)
    expected = [
        2
        ** (
            -np.mean([path_length(tree, point) for tree in range(7)])
            / average_path_length(40)
        )
        for point in points
    ]
    assert forest.scores(points) == pytest.approx(expected)
