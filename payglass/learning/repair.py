"""Impute missing credit flags and amounts in pay lines.

Both models hold out the lines from a given month onwards and predict those too, so that the accuracy
of every run can be evaluated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from payglass.cluster import materialize, materialize_with_metrics
from payglass.operators.joins import join_summary
from payglass.operators.pay_lines import EMPLOYEE_KEY, parse_pay_lines

HOLD_OUT_FROM = date(2022, 11, 1)

# Prior strength: the pseudo-count of lines given to the parent level's estimate during shrinkage.
_PRIOR_LINES = 2


def predict_credit(lines: DataFrame, hold_out_from: date = HOLD_OUT_FROM) -> DataFrame:
    """Predict the probability that a line is a credit, for held-out lines and those with an unknown flag.

    The model is a hierarchy of credit rates, each shrunk towards the previous level: all lines, the label family
    (labels with the same first word), the label, and the label with the amount's sign. An unseen label therefore
    falls back to the rate of its family.
    """
    features_df = parse_pay_lines(lines).select(
        "line_id",
        "is_credit",
        _is_held_out("is_credit", hold_out_from),
        expr("nvl(pay_label, '') AS label"),
        expr("nvl(startswith(ltrim(raw_amount), '-'), false) AS is_negative"),
    )
    counts_df = features_df.groupBy("label", "is_negative").agg(
        expr("count(is_credit) FILTER (WHERE NOT is_held_out) AS n_lines"),
        expr("count_if(is_credit AND NOT is_held_out) AS n_credits"),
    )
    groups_df, metrics = materialize_with_metrics(
        counts_df.withColumn("family", expr("substring_index(upper(label), ' ', 1)")),
        rate=expr("(nvl(sum(n_credits), 0) + 1) / (nvl(sum(n_lines), 0) + 2)"),
    )
    rates_df = groups_df.withColumn("p_credit", lit(metrics["rate"]))
    for level in ("family", "label"):
        totals_df = groups_df.groupBy(level).agg(
            expr("sum(n_credits) AS level_credits"), expr("sum(n_lines) AS level_lines")
        )
        rates_df = _apply_shrinkage(
            rates_df.join(totals_df, level), "level_credits", "level_lines"
        )
    rates_df = _apply_shrinkage(rates_df, "n_credits", "n_lines")

    scored_df = features_df.filter("is_held_out OR is_credit IS NULL").join(
        rates_df, ["label", "is_negative"]
    )
    return scored_df.selectExpr(
        "line_id", "is_held_out", "p_credit", "p_credit >= 0.5 AS predicted_credit"
    )


def impute_amounts(lines: DataFrame, hold_out_from: date = HOLD_OUT_FROM) -> DataFrame:
    """Estimate the amount of held-out lines and those whose amount is missing or invalid.

    The estimate is the first available of: the median of the employee's own amounts for that label in the
    three nearest months; the label's median share of pay, times the employee's pay level; the label's median
    amount; the median amount across all labels.
    """
    history_key = [*EMPLOYEE_KEY, "label"]
    features_df = parse_pay_lines(lines).select(
        "line_id",
        *EMPLOYEE_KEY,
        expr("xxhash64(pay_label) AS label"),
        expr("unix_date(pay_month) AS day_no"),
        expr("double(amount) AS amount"),
        _is_held_out("amount", hold_out_from),
    )
    training_df = features_df.filter("amount IS NOT NULL AND NOT is_held_out")
    monthly_df = training_df.groupBy(*history_key, "day_no").agg(
        expr("avg(amount) AS amount")
    )
    collected_df = monthly_df.groupBy(*history_key).agg(
        expr("collect_list(struct(day_no, amount)) AS history")
    )
    histories_df, metrics = materialize_with_metrics(
        collected_df.withColumn("usual", _median("history.amount")),
        usual=expr("nvl(percentile_approx(usual, 0.5), 0)"),
    )

    pay_level = expr("max(usual) FILTER (WHERE usual > 0) AS level")
    pay_levels_df = materialize(histories_df.groupBy(*EMPLOYEE_KEY).agg(pay_level))
    label_stats_df = (
        histories_df.drop("history")
        .join(pay_levels_df, EMPLOYEE_KEY, "left")
        .groupBy("label")
        .agg(
            expr("percentile_approx(usual / level, 0.5) AS label_share"),
            expr("percentile_approx(usual, 0.5) AS label_amount"),
        )
    )
    to_impute_df = features_df.filter("is_held_out OR amount IS NULL").drop("amount")
    to_impute_df = to_impute_df.join(histories_df.drop("usual"), history_key, "left")
    distances_expr = "transform(history, known -> struct(nvl(abs(known.day_no - day_no), 99999), known.amount AS amount))"
    nearest_df = to_impute_df.withColumn(
        "nearest", expr(f"slice(sort_array({distances_expr}), 1, 3).amount")
    )
    nearest_df = nearest_df.withColumn("own_amount", _median("nearest")).drop(
        "history", "nearest"
    )
    enriched_df = join_summary(
        nearest_df.join(pay_levels_df, EMPLOYEE_KEY, "left"),
        label_stats_df,
        ["label"],
        "left",
    )
    estimate = coalesce(
        "own_amount", expr("label_share * level"), "label_amount", lit(metrics["usual"])
    )
    return enriched_df.select(
        "line_id", "is_held_out", estimate.alias("estimated_amount")
    )


def _is_held_out(target_col: str, hold_out_from: date) -> Column:
    return expr(
        f"{target_col} IS NOT NULL AND nvl(pay_month >= DATE '{hold_out_from}', false) AS is_held_out"
    )


def _apply_shrinkage(
    rates_df: DataFrame, credit_count_col: str, line_count_col: str
) -> DataFrame:
    rate = expr(
        f"({credit_count_col} + {_PRIOR_LINES} * p_credit) / ({line_count_col} + {_PRIOR_LINES})"
    )
    return rates_df.withColumn("p_credit", rate).drop(credit_count_col, line_count_col)


def _median(array_col: str) -> Column:
    return expr(f"get(sort_array({array_col}), int(size({array_col}) DIV 2))")
