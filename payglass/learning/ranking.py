"""Rank the candidate names for an email address with a model trained on confirmed lookups."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from payglass.cluster import materialize, materialize_with_metrics
from payglass.functions.addresses import login_first, login_last
from payglass.functions.text import fold_case_and_accents, name_key, split_words
from payglass.operators.joins import join_summary
from payglass.operators.running import with_running_total

TRAIN_BEFORE = datetime(2024, 2, 15, tzinfo=timezone.utc)

# Maps each feature's SQL expression to its default weight, used until there are confirmations to train on.
_FEATURES = {
    "startswith(array_join(words, ''), login_first)": 1.0,
    "get(words, 0) = login_first OR array_join(slice(words, 1, 2), '') = login_first": 1.0,
    "try_element_at(words, -1) = login_last": 2.0,
    "array_contains(words, login_last)": 0.5,
    "pay = top_pay": 0.0,
    "greatest(try_divide(pay, abs(top_pay)), 0)": 0.0,
    "ln(n_names)": 0.0,
}


def rank_names(
    matches: DataFrame, requests: DataFrame, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Score and rank the candidate names for each email address that matches more than one.

    Scores come from a logistic regression on the position of the login's tokens in the name and on pay relative
    to the other candidates. Only requests made before ``train_before`` are used for training.
    """
    candidates_df = materialize(_build_candidate_features(matches))
    weights = _fit_weights(
        candidates_df, requests.filter(col("requested_at") < lit(train_before))
    )
    score_expr = " + ".join(
        f"{weight!r}D * features[{i}]" for i, weight in enumerate(weights)
    )
    scored_df = candidates_df.selectExpr(
        "email", "staff_name", f"{score_expr} AS score"
    ).withColumn("shortfall", -col("score"))
    ranked_df = with_running_total(
        scored_df, ["email"], ["shortfall", "staff_name"], "1"
    )
    return ranked_df.selectExpr(
        "email", "staff_name", "score", "int(running_total) AS match_rank"
    )


def _build_candidate_features(matches: DataFrame) -> DataFrame:
    names_df = materialize(
        matches.groupBy("email", "staff_name").agg(expr("max(monthly_pay) AS pay"))
    )
    email_stats_df = names_df.groupBy("email").agg(
        expr("count(*) AS n_names"), expr("max(pay) AS top_pay")
    )
    email = fold_case_and_accents(col("email"))
    candidates_df = join_summary(
        names_df, email_stats_df.filter("n_names > 1"), ["email"]
    ).withColumns(
        {
            "words": split_words(fold_case_and_accents(col("staff_name"))),
            "login_first": login_first(email),
            "login_last": login_last(email),
        }
    )
    features_sql = ", ".join(
        f"nanvl(zeroifnull(double({feature})), 0)" for feature in _FEATURES
    )
    return candidates_df.selectExpr(
        "email", "staff_name", f"array({features_sql}) AS features"
    )


def _fit_weights(candidates_df: DataFrame, requests: DataFrame) -> list[float]:
    """Fit the feature weights. Each address's label is its latest confirmation, since users correct earlier ones."""
    confirmations_by_email = requests.filter("confirmed_name IS NOT NULL").groupBy(
        "email"
    )
    labels_df = confirmations_by_email.agg(
        expr(
            "max_by(confirmed_name, struct(requested_at, request_id)) AS confirmed_name"
        )
    )
    is_confirmed = name_key(col("staff_name")) == name_key(col("confirmed_name"))
    examples_df, metrics = materialize_with_metrics(
        candidates_df.join(labels_df, "email").select(
            "features", is_confirmed.cast("double").alias("label")
        ),
        has_both_labels=expr("min(label) < max(label)"),
    )
    if not metrics["has_both_labels"]:
        return list(_FEATURES.values())
    training_df = examples_df.withColumn("features", array_to_vector(col("features")))
    model = LogisticRegression(regParam=0.02, maxIter=25, tol=1e-3).fit(training_df)
    return model.coefficients.toArray().tolist()
