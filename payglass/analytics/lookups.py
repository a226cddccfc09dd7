"""Resolve individual lookup requests and report on address match rates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, expr, get

from payglass.cluster import materialize, materialize_with_metrics
from payglass.functions.addresses import login_first, login_last
from payglass.functions.dates import SECONDS_PER_HOUR, utc_hour
from payglass.functions.text import fold_case_and_accents, split_words
from payglass.operators.joins import salted_join
from payglass.operators.matching import (
    address_size_aggregates,
    match_keyed,
    route_to_portals,
    with_key_hashes,
    with_matched_pay,
)
from payglass.operators.similarity import with_deletion_keys
from payglass.operators.snapshots import compute_validity_periods
from payglass.operators.versions import top_k_per_group


def resolve_requests(
    requests: DataFrame, portals: Sequence[str], matches: DataFrame
) -> DataFrame:
    """Add the outcome, portal, match count and matched pay range to each request."""
    routed_requests = route_to_portals(requests, portals).withColumn(
        "portal", expr("if(is_valid, portal, NULL)")
    )
    outcome_expr = """CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN portal IS NULL THEN 'unrouted'
        WHEN n_matches = 0 THEN 'unmatched'
        WHEN n_matches = 1 THEN 'unique'
        ELSE 'ambiguous'
    END AS outcome"""
    resolved_requests = with_matched_pay(routed_requests, matches)
    return resolved_requests.selectExpr(
        *requests.columns, outcome_expr, "portal", "n_matches", "min_pay", "max_pay"
    )


def resolve_requests_as_of(
    requests: DataFrame,
    portals: Sequence[str],
    snapshots: DataFrame,
    match: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Resolve each request with a point-in-time join to the portal snapshot that was valid at ``requested_at``.

    ``match`` receives each request's ``email``, ``portal`` and ``snapshot_id``, and returns the matches per snapshot.
    """
    routed_requests = route_to_portals(
        requests.select("request_id", "email", "requested_at").distinct(), portals
    )
    validity_periods = compute_validity_periods(snapshots).withColumnRenamed(
        "portal", "publisher"
    )
    join_condition = expr(
        "portal = publisher AND is_valid AND requested_at >= valid_from AND nvl(requested_at < valid_until, true)"
    )
    request_snapshots = materialize(
        routed_requests.join(validity_periods, join_condition, "left").select(
            "request_id", "email", "portal", "snapshot_id"
        )
    )
    resolved_requests = with_matched_pay(
        request_snapshots, match(request_snapshots), ["email", "snapshot_id"]
    )
    return resolved_requests.select(
        "request_id", "email", "snapshot_id", "n_matches", "min_pay", "max_pay"
    )


def count_outcomes_by_host(
    requests: DataFrame, matches: DataFrame, portals: Sequence[str]
) -> DataFrame:
    """Count requests and unmatched, unique and ambiguous addresses per host, ignoring invalid addresses."""
    request_events = (
        requests.select("request_id", "email")
        .distinct()
        .selectExpr("email", "true AS is_request")
    )
    events = request_events.union(matches.selectExpr("email", "false"))
    address_counts = events.groupBy("email").agg(
        expr("count_if(is_request) AS n_requests"),
        expr("count_if(NOT is_request) AS n_matches"),
    )
    return (
        route_to_portals(address_counts, portals)
        .filter("is_valid")
        .groupBy("host", "portal")
        .agg(
            expr("sum(n_requests) AS n_requests"),
            expr("count(*) AS n_addresses"),
            expr("count_if(n_matches = 0) AS n_unmatched"),
            expr("count_if(n_matches = 1) AS n_unique"),
            expr("count_if(n_matches > 1) AS n_ambiguous"),
        )
    )


def suggest_names(
    requests: DataFrame,
    portals: Sequence[str],
    payroll: DataFrame,
    k: int = 3,
    match: Callable[[DataFrame, dict], DataFrame] | None = None,
) -> DataFrame:
    """Suggest the ``k`` closest names across the whole portal for each routed address that has no match.

    Ignoring case and accents, a name's first word must equal the login's first token, and its last word must be
    within edit distance 1 of the second. Such words share a deletion key, which allows an equi-join. Pass ``match``
    to find the unmatched addresses through an index instead of running ``match_keyed`` on ``payroll``.
    """
    routed_addresses = route_to_portals(
        requests.select("email").distinct(), portals
    ).filter("is_valid AND portal IS NOT NULL")
    keyed_addresses, size_metrics = materialize_with_metrics(
        with_key_hashes(routed_addresses.select("email", "portal"), "portal"),
        **address_size_aggregates(),
    )
    matches = (
        match(keyed_addresses, size_metrics)
        if match
        else match_keyed(keyed_addresses, size_metrics, payroll, "portal")
    )
    matched_addresses = matches.select("email").distinct()
    email = col("email")
    unmatched_logins = keyed_addresses.join(
        matched_addresses, "email", "left_anti"
    ).select(
        "email",
        "portal",
        fold_case_and_accents(login_first(email)).alias("first_word"),
        fold_case_and_accents(login_last(email)).alias("login_last"),
    )

    names = payroll.select("portal", "staff_name").distinct()
    tokenized_names = names.filter(col("staff_name").rlike(r"(?U)\S\s+\S")).withColumn(
        "words", split_words(col("staff_name"))
    )
    name_parts = tokenized_names.withColumns(
        {
            "first_word": fold_case_and_accents(get("words", 0)),
            "last_word": fold_case_and_accents(element_at("words", -1)),
        }
    )
    # Names with the same first and last word tie on distance, so only the first k of them can ever be suggested.
    candidate_names = top_k_per_group(
        name_parts.drop("words"),
        ["portal", "first_word", "last_word"],
        ["staff_name"],
        k,
        "place",
    )

    candidate_pairs = salted_join(
        with_deletion_keys(candidate_names, "last_word", "portal", "first_word"),
        with_deletion_keys(
            unmatched_logins, "login_last", "portal", "first_word"
        ).select("bucket", "email", "login_last"),
        ["bucket"],
    )
    distances = candidate_pairs.selectExpr(
        "email", "staff_name", "levenshtein(last_word, login_last, 1) AS distance"
    )
    fuzzy_matches = distances.filter("distance >= 0").distinct()
    suggestions = top_k_per_group(
        fuzzy_matches, ["email"], ["distance", "staff_name"], k, "suggestion_no"
    )
    return suggestions.select("email", "suggestion_no", "staff_name", "distance")


def find_frequent_addresses(requests: DataFrame, one_in: int) -> DataFrame:
    """Find the lowercased addresses that account for at least ``1 / one_in`` of all requests.

    Counts are exact, because approximating them would be no cheaper here.
    """
    distinct_requests = (
        requests.filter("email IS NOT NULL")
        .selectExpr("request_id", "lower(email) AS email")
        .distinct()
    )
    counts, metrics = materialize_with_metrics(
        distinct_requests.groupBy("email").agg(expr("count(*) AS n_estimate")),
        n_total=expr("nvl(sum(n_estimate), 0)"),
    )
    return counts.selectExpr("*", f"{metrics['n_total']}L AS n_total").filter(
        f"n_estimate * {int(one_in)} >= n_total"
    )


def aggregate_hourly_traffic(
    distinct_requests: DataFrame, portals: Sequence[str]
) -> DataFrame:
    """Count requests, distinct addresses and requests that arrived over an hour late, by portal and UTC hour."""
    routed_requests = route_to_portals(distinct_requests, portals).fillna(
        {"portal": "unrouted"}
    )
    delay_seconds = "(unix_micros(received_at) - unix_micros(requested_at)) / 1e6"
    return routed_requests.groupBy(
        "portal", utc_hour(col("requested_at")).alias("hour_start")
    ).agg(
        expr("count(*) AS n_requests"),
        expr("count(DISTINCT lower(email)) AS n_addresses"),
        expr(f"count_if({delay_seconds} > {SECONDS_PER_HOUR}) AS n_late"),
    )
