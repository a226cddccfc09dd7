"""Tests for the models on small inputs with known results, including checks for leakage of held-out data."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import floor

from payglass.cluster import create_local_df
from payglass.learning import forecast, linkage, profiles, ranking, repair
from tests.plain.basics import group_by
from tests.samples import pay_line, lookup_request
from tests.support import collect_rows, table, collect_sorted_values


def test_unseen_label_is_predicted_from_similar_labels_ignoring_held_out_flags(spark):
    flags_by_label = {"LOAN BANK A": "D", "BONUS LAW 1": "V", None: "V"}
    lines = [
        pay_line("01/2022", "x", pay_label=label, credit_flag=flag)
        for label, flag in flags_by_label.items()
    ] * 10
    lines += [
        pay_line("12/2022", "1", pay_label="LOAN BANK B", credit_flag="V")
        for _ in range(50)
    ]
    lines += [pay_line(None, None, pay_label="BONUS LAW 2", credit_flag="?")]
    predictions_df = repair.predict_credit(table(spark, "pay_lines", lines))
    assert set(
        collect_sorted_values(predictions_df, "is_held_out", "predicted_credit")
    ) == {(True, False), (False, True)}


def test_imputation_falls_back_from_person_to_label_to_global_estimate(
    spark, any_scale
):
    salaries = ["1000", "1000", "1000", "2000", "7", "2000"]
    lines = [
        pay_line(f"0{month}/2022", salary)
        for month, salary in enumerate(salaries, start=2)
    ]
    lines += [
        pay_line("01/2022", "600", "2"),
        pay_line("01/2022", "60", "2", pay_label="TAX"),
    ]
    lines_to_impute = [
        pay_line("01/2022", "junk"),
        pay_line("12/2022", "999999"),
        pay_line("12/2022", None, pay_label="TAX"),
        pay_line("12/2022", None, None, pay_label="TAX"),
        pay_line(None, None, "new", pay_label=None),
    ]
    estimates = collect_sorted_values(
        repair.impute_amounts(table(spark, "pay_lines", lines + lines_to_impute)),
        "line_id",
        "estimated_amount",
    )
    assert [estimate for _, estimate in estimates] == [1000, 2000, 100, 60, 600]


@pytest.mark.parametrize(("first_year", "december"), [(2021, 150), (2022, 200)])
def test_forecast_learns_december_seasonality_if_observed_and_ignores_data_after_cutoff(
    spark, first_year, december
):
    months = [
        date(year, month, 1)
        for year in range(first_year, 2023)
        for month in range(1, 13)
    ]
    wage_bills = {
        m: "9999" if m > forecast.CUTOFF_DATE else "150" if m.month == 12 else "100"
        for m in months
    }
    lines = [
        pay_line(f"{month:%m/%Y}", wage_bill) for month, wage_bill in wage_bills.items()
    ]
    lines += [pay_line("01/1900", "1", agency="CLOSED")]
    forecasts = collect_sorted_values(
        forecast.forecast_wage_bills(table(spark, "pay_lines", lines)),
        "pay_month",
        "forecast_pay",
    )
    assert [pay for _, pay in forecasts] == pytest.approx([100, december, 100])


def test_ranking_trains_only_on_early_confirmations(spark):
    matches = [
        (f"ana.s{n}@x", name, 1.0)
        for n in range(40)
        for name in (f"ANA S{n} REIS", f"ANA REIS S{n}")
    ]
    early_requests = [
        lookup_request(n, f"ana.s{n}@x", "2024-01-01", confirmed_name=f"ANA S{n} REIS")
        for n in range(10)
    ]
    late_requests = [
        lookup_request(
            100 + n, f"ana.s{n}@x", "2024-02-15", confirmed_name=f"ANA REIS S{n}"
        )
        for n in range(40)
    ]
    ranked_df = ranking.rank_names(
        create_local_df(
            spark,
            [*matches, ("only.one@x", "ONLY ONE", None)],
            "email string, staff_name string, monthly_pay double",
        ),
        table(spark, "lookup_requests", early_requests + late_requests),
    )
    assert collect_sorted_values(
        ranked_df.filter("match_rank = 1"), "staff_name"
    ) == sorted(f"ANA S{n} REIS" for n in range(40))


def test_clustering_separates_groups_despite_constant_feature(spark):
    points = [
        (level + n / 1000, peak, 0.1)
        for level in (5.0, 9.0)
        for peak in (1.0, 1.1)
        for n in range(20)
    ]
    df = create_local_df(
        spark, points, "log_pay double, peak_ratio double, debit_share double"
    )
    clustered_df = profiles.cluster_profiles(df, k=4).withColumn(
        "level", floor("log_pay")
    )
    groups = set(
        collect_sorted_values(clustered_df, "cluster_id", "level", "peak_ratio")
    )
    assert sorted(cluster_id for cluster_id, *_ in groups) == [0, 1, 2, 3]


def test_record_linkage_requires_more_evidence_for_common_names(spark, any_scale):
    rng = random.Random(2)

    def make_random_token():
        return "".join(rng.choices("BCDFGHJKLMNP", k=9))

    background_rows = [
        (f"other {n}", f"MARIA {make_random_token()} SILVA", f"unit {n % 50}", 1000.0)
        for n in range(400)
    ]
    cases = [
        ("rare", "Zuleica Quintão Xavantes", "unit 1", 1000.0),
        ("rare", "ZULEICA  QUINTAO XAVANTES", "unit 2", 9000.0),
        ("rare", "ZULEICA QUINTAO XAVANTEZ", "unit 2", 9100.0),
        ("uncommon", "MARIA ORLEANS", "unit 3", 1000.0),
        ("uncommon", "MARIA ORLEANS", "unit 3", 1050.0),
        ("namesake", "MARIA ORLEANS", "unit 4", 8000.0),
        ("common", "MARIA SILVA", "unit 5", 1000.0),
        ("common", "MARIA SILVA", "unit 5", 1000.0),
        ("colleague", "MARIA SILVA", "unit 5", 1010.0),
        ("nameless", None, "unit 6", None),
        ("also nameless", None, "unit 6", None),
    ]
    rows = [(row_id, "p", *row) for row_id, row in enumerate(background_rows + cases)]
    schema = "row_id bigint, portal string, truth string, staff_name string, agency string, monthly_pay double"
    linked_rows = collect_rows(
        linkage.link_people(create_local_df(spark, rows, schema))
    )
    n_people = len(group_by(linked_rows, "truth"))
    assert (
        len(group_by(linked_rows, "person_id"))
        == len(group_by(linked_rows, "truth", "person_id"))
        == n_people
    )
