"""Compare the generic operators with brute-force results, using both the small-input and large-input plans."""

import random
from itertools import accumulate, combinations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from payglass.cluster import create_local_df, materialize_with_metrics, session_settings
from payglass.operators import matching
from payglass.operators.graph import connected_components, page_rank
from payglass.operators.joins import salted_join
from payglass.operators.matching import match
from payglass.operators.payroll import conform_schema
from payglass.operators.running import with_row_numbers, with_running_total
from tests.plain.basics import components, group_by
from tests.plain.payrolls import COLUMNS, find_matching_rows
from tests.support import assert_same_rows, collect_rows, collect_sorted_values

PAYROLL_SCHEMA = "staff_name string, monthly_pay double, agency string, acronym string, agency_domain string"


def assert_matches_like_brute_force(spark, emails, rows):
    addresses_df = create_local_df(
        spark, [(email, "p") for email in emails], "email string, portal string"
    )
    payroll_df = create_local_df(spark, rows, PAYROLL_SCHEMA).withColumn(
        "portal", lit("p")
    )
    payroll_records = [dict(zip(COLUMNS, row)) for row in rows]
    expected = [
        {"email": e, "portal": "p", **row}
        for e in set(emails)
        for row in find_matching_rows(e, payroll_records)
    ]
    assert_same_rows(match(addresses_df, payroll_df, "portal"), expected)
    return expected


def test_matching_rules(spark, any_scale):
    names = [
        "ANA DA SILVA",
        "MARIANA SILVANO",
        "SILVA ANA",
        "ANA MARIA SILVA",
        "JOÃO LIMA",
        "A\\ (B",
        None,
    ]
    rows = [
        (name, pay, "HEALTH", "sefaz", "Sefaz.es.gov.br")
        for name in names
        for pay in (None, None, 1.0)
    ]
    logins = [
        "ana.silva",
        "AnaMaria.Silva",
        "joao.lima",
        "jo_o.l%a",
        "a\\.(b",
        "ana.dasilva",
        "mariana ma.silva",
        ".",
    ]
    emails = [
        f"{login}@{host}"
        for login in logins
        for host in ("es.gov.br", "FAZ.es.gov.br", "se_az.%.br", "x.gov.br")
    ]
    matches_by_email = group_by(
        assert_matches_like_brute_force(spark, emails * 2, rows), "email"
    )
    assert set(
        collect_sorted_values(matches_by_email[("ana.silva@es.gov.br",)], "staff_name")
    ) == {names[0], names[1], names[3]}
    assert (
        collect_sorted_values(
            matches_by_email[("AnaMaria.Silva@FAZ.es.gov.br",)], "staff_name"
        )
        == [names[3]] * 2
    )
    assert (
        not matches_by_email[("joao.lima@es.gov.br",)]
        and not matches_by_email[("ana.silva@x.gov.br",)]
    )


@given(
    st.lists(
        st.tuples(st.text("aaabbB %_", max_size=8), st.text("aaabbb_", max_size=8)),
        min_size=30,
        max_size=60,
    ),
    st.lists(st.text("aAb ", min_size=4, max_size=24), min_size=30, max_size=60),
)
def test_blocking_on_names_preserves_all_matches(spark, logins, names):
    emails = [f"{first}.{last}@x.test" for first, last in logins]
    emails += [f"{name[:7]}.{name[-6:]}@x.test" for name in names]
    assert_matches_like_brute_force(
        spark, emails, [(name, 1.0, "A", "", "x.test") for name in names]
    )


@given(
    st.lists(st.text("aaaaA.%_", max_size=10), min_size=30, max_size=60),
    st.lists(st.text("aaA.", max_size=14), min_size=20, max_size=40),
)
def test_blocking_on_hosts_preserves_all_matches(spark, hosts, domains):
    emails = [
        f"ana.lima@{host}" for host in [*hosts, *(domain[1:] for domain in domains)]
    ]
    assert_matches_like_brute_force(
        spark, emails, [("ANA LIMA", 1.0, "A", "aA", domain) for domain in domains]
    )


def test_matching_does_not_hang_on_many_wildcards(spark):
    addresses_df = create_local_df(
        spark, [("%_" * 30 + "x.%@", "p")], "email string, portal string"
    )
    payroll_df = create_local_df(
        spark, [("a" * 200, 1.0, "A", "", "x", "p")], f"{PAYROLL_SCHEMA}, portal string"
    )
    assert match(addresses_df, payroll_df, "portal").isEmpty()


def make_keyed_inputs(spark, emails, names):
    addresses_df = create_local_df(
        spark, [(email, "p") for email in emails], "email string, portal string"
    )
    payroll_df = create_local_df(
        spark,
        [(name, 1.0, "A", "", "x.test", "p") for name in names],
        f"{PAYROLL_SCHEMA}, portal string",
    )
    return (
        *materialize_with_metrics(
            matching.with_key_hashes(addresses_df, "portal"),
            **matching.address_size_aggregates(),
        ),
        payroll_df,
    )


def test_payroll_rows_get_only_requested_composite_keys(spark, any_scale):
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(300)]
    names = sorted({" ".join(rng.sample(words, 5)) for _ in range(2_000)})
    emails = {f"{name[:6]}.{name[-6:]}@x.test" for name in names}
    expected = [
        (email, name)
        for name in names
        for a, b in combinations(name.split(), 2)
        if (email := f"{a}.{b}@x.test") in emails
    ]
    keyed_df, size_metrics, payroll_df = make_keyed_inputs(spark, emails, names)
    assert collect_sorted_values(
        matching.match_keyed(keyed_df, size_metrics, payroll_df, "portal"),
        "email",
        "staff_name",
    ) == sorted(expected)
    # Every word is requested as both a first and a last name, so filtering each key part separately would keep ten pairs per row.
    assert matching.under_asked_keys(
        payroll_df, keyed_df, 3 * len(emails), "portal"
    ).count() < 1.5 * len(names)


def test_payroll_is_scanned_once_regardless_of_address_count(spark):
    n_read = spark.sparkContext.accumulator(0)
    rng = random.Random(2)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    logins = sorted(
        {
            ".".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in "fl")
            for _ in range(12_000)
        }
    )
    emails = [f"{login}@x.test" for login in logins]
    names = [login.replace(".", " DA ") for login in logins[::4]]
    keyed_df, size_metrics, payroll_df = make_keyed_inputs(spark, emails, names)
    with session_settings(spark, {"spark.payglass.broadcastBytes": "0"}):
        matches_df = matching.match_keyed(
            keyed_df,
            size_metrics,
            payroll_df.mapInArrow(count_rows, payroll_df.schema),
            "portal",
        )
    assert collect_sorted_values(matches_df, "email", "staff_name") == list(
        zip(emails[::4], names)
    )
    assert n_read.value == len(names)


def test_short_logins_pair_only_with_names_containing_their_letters(spark, any_scale):
    emails = [
        f"{first}.{last}@x.test"
        for first, last in product(["q", "z", "qz", "zq", "a"], ["q", "zz", "qa"])
    ]
    keyed_df, size_metrics, payroll_df = make_keyed_inputs(
        spark, emails, [*(f"MARIA SILVA {n}" for n in range(500)), "ZE QUIM"]
    )
    assert collect_sorted_values(
        matching.find_candidate_pairs(keyed_df, size_metrics, payroll_df, "portal"),
        "email",
        "staff_name",
    ) == [("z.q@x.test", "ZE QUIM")]


@pytest.mark.parametrize(
    "login", ["antonio.carvalho{}", "antoniocarvalho{}.", "antoniocarvalho{}.de"]
)
def test_logins_with_common_prefix_pair_only_with_matching_names(
    spark, any_scale, login
):
    suffixes = ["".join(letters) for letters in product("bcfghjk", repeat=3)]
    emails = [f"{login.format(suffix)}@x.test" for suffix in suffixes]
    names = [f"ANTONIO CARVALHO{suffix.upper()} DE LIMA" for suffix in suffixes]
    pairs_df = matching.find_candidate_pairs(
        *make_keyed_inputs(spark, emails, names), "portal"
    )
    assert collect_sorted_values(pairs_df, "email", "staff_name") == list(
        zip(emails, names)
    )


def test_edge_case_rows_and_login_part_lengths_match_brute_force(spark, any_scale):
    long_token = "abcdefghijklmnopqrstuvwxyz0123"
    names = [
        None,
        "",
        " ",
        "A",
        "AB",
        "ANA ANA",
        "ANA ANA ANA",
        "LIMA ANA",
        f"{long_token} {long_token}",
        f"ANA {long_token[:25]}",
    ]
    hosts = [("", "x.test"), (None, "x.test"), ("", None)]
    rows = [
        (name, pay, None, *host)
        for name in names
        for pay in (None, 1.0, 1.0)
        for host in hosts
    ]
    login_parts = [
        "",
        "%",
        "_",
        "a",
        "b",
        "an",
        "ana",
        "lima",
        "anaana",
        "a_a",
        "b%fghijkl",
        long_token[:24],
        long_token[:25],
        long_token,
    ]
    emails = [
        f"{first}.{last}@x.test" for first, last in product(login_parts, repeat=2)
    ]
    matches_by_email = group_by(
        assert_matches_like_brute_force(spark, emails * 2, rows), "email"
    )
    assert len(matches_by_email[(".@x.test",)]) == 2 * (len(names) - 1)
    assert (
        collect_sorted_values(
            matches_by_email[(f"ana.{long_token[:25]}@x.test",)], "staff_name"
        )
        == [names[-1]] * 2
    )
    assert not matches_by_email[(f"ana.{long_token}@x.test",)]


def test_non_broadcast_matching_deduplicates_without_post_join_shuffle(spark):
    emails = ["ana.lima@x.test", "Ana.Lima@x.test"]
    keyed_df, size_metrics, payroll_df = make_keyed_inputs(
        spark, emails, ["ANA ANA LIMA LIMA", "ANA LIMA", None] * 2
    )
    with session_settings(spark, {"spark.payglass.broadcastBytes": "0"}):
        matches_df = matching.match_keyed(keyed_df, size_metrics, payroll_df, "portal")
    assert collect_sorted_values(matches_df, "email", "staff_name") == sorted(
        product(emails, ["ANA ANA LIMA LIMA", "ANA LIMA"])
    )
    assert (
        "Aggregate" not in matches_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_salted_join_equals_unsalted_join(spark, any_scale):
    left_df = create_local_df(
        spark,
        list(enumerate(["hot"] * 300 + [None] * 50 + list("abcabz"))),
        "id int, key string",
    )
    right_df = create_local_df(
        spark,
        list(enumerate(["hot"] * 3 + ["a"] * 40 + [None, "b", "y"])),
        "value int, key string",
    )
    assert_same_rows(
        salted_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], are_stored=True),
        left_df.join(right_df, "key"),
    )


def test_salted_join_rematerializes_stored_inputs_only_for_hot_keys(spark):
    unique_keys_df, hot_key_df = (
        spark.range(3000).selectExpr(f"{key} AS key") for key in ("id", "id % 1")
    )
    assert not salted_join(
        unique_keys_df, unique_keys_df, ["key"], are_stored=True
    ).inputFiles()
    partition_counts_df = (
        salted_join(hot_key_df, hot_key_df, ["key"], are_stored=True)
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(sizes) == 9_000_000 and max(sizes) < 4_500_000


def test_salted_join_spreads_many_to_many_key_and_computes_each_side_once(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(batch.num_rows)
            yield batch

    hot_key_df = (
        spark.range(3_000)
        .selectExpr("'placeholder' AS key")
        .mapInArrow(count_rows, "key string")
    )
    partition_counts_df = (
        salted_join(hot_key_df, hot_key_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = collect_sorted_values(partition_counts_df, "count")
    assert sum(sizes) == 9_000_000 and len(sizes) >= 4 and max(sizes) < 3_500_000
    assert n_computed.value == 6_000


def test_running_totals_carry_across_partitions(spark, any_scale):
    rows = [
        (key, n, n % 7 - 3)
        for key, size in (("hot", 500), (None, 40), ("small", 1))
        for n in range(size)
    ]
    df = create_local_df(
        spark, random.Random(0).sample(rows, len(rows)), "key string, n int, value int"
    )
    for group in group_by(
        collect_rows(with_running_total(df, ["key"], ["n"], "value").orderBy("n")),
        "key",
    ).values():
        totals = list(accumulate(row["value"] for row in group))
        assert [(row["running_total"], row["group_total"]) for row in group] == [
            (t, totals[-1]) for t in totals
        ]
    assert collect_sorted_values(
        with_row_numbers(df.select("key"), ["key"], "place"), "key", "place"
    ) == collect_sorted_values(
        [{"key": key, "place": n + 1} for key, n, _ in rows], "key", "place"
    )


def test_connected_components_handles_chains_hubs_and_cycles(spark, any_scale):
    edges = [(f"c{n}", f"c{n + 1}") for n in range(150)] + [
        ("hub", f"s{n}") for n in range(150)
    ]
    edges += [("alone", "alone"), ("x", "y"), ("y", "x")]
    labelled_nodes = collect_rows(
        connected_components(create_local_df(spark, edges, "src string, dst string"))
    )
    actual = [
        sorted(row["node"] for row in group)
        for group in group_by(labelled_nodes, "component").values()
    ]
    assert sorted(actual) == sorted(
        map(sorted, {frozenset(nodes) for nodes in components(edges).values()})
    )


def test_page_rank_redistributes_dangling_node_scores(spark, any_scale):
    nodes_df = create_local_df(spark, [("a",), ("b",), ("c",)], "node string")
    edges_df = create_local_df(
        spark, [("a", "b", 3), ("a", "c", 1)], "src string, dst string, weight int"
    )
    scores = dict(
        collect_sorted_values(
            page_rank(nodes_df, edges_df, iterations=1, damping=0.6), "node", "score"
        )
    )
    base_score = 0.4 / 3 + 0.6 * (2 / 3) / 3
    assert scores == pytest.approx(
        {"a": base_score, "b": base_score + 0.15, "c": base_score + 0.05}
    )


def test_conform_schema_ignores_case_and_reports_missing_columns(spark):
    raw_df = spark.sql(
        "SELECT 'A' Staff_Name, 'NaN' MONTHLY_PAY, 1 agency, '' acronym, 'd' agency_domain, 0 extra"
    )
    assert collect_sorted_values(
        conform_schema(raw_df, "release_id"), "release_id", *COLUMNS
    ) == [(None, "A", None, "1", "", "d")]
    with pytest.raises(ValueError, match="monthly_pay, acronym"):
        conform_schema(raw_df.drop("monthly_pay", "acronym"))
