"""Record linkage: identify the payroll rows that belong to the same person across portals and snapshots.

Match weights follow the Fellegi-Sunter model and are measured in bits. Two rows are linked if the combined
weight of name, agency and pay exceeds the prior log odds against a match. A rare name is therefore enough on
its own, while a common or misspelt one also needs the same agency, similar pay, or both.

Candidate row pairs are never generated. Whether an agreement pattern reaches the threshold can be determined
from a single row, so each row gets a blocking key for every pattern that does, such as (name, agency). A person
is a connected component of the blocking keys, where keys are connected by the rows that share them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from payglass.cluster import (
    materialize,
    materialize_with_metrics,
    stage,
    repartition_for_parallelism,
)
from payglass.functions.text import name_key
from payglass.operators.graph import connected_components
from payglass.operators.joins import join_summary
from payglass.operators.similarity import one_edit_apart

# m-probabilities: how often two rows of the same person differ in spelling, agree on agency, and agree on pay.
_MISSPELT = 0.02
_SAME_AGENCY = 0.9
_SIMILAR_PAY = 0.8

# u-probability that two different people have similar pay, and the width of the log-pay bucket that defines "similar".
_SIMILAR_PAY_BY_CHANCE, _PAY_CELL = 0.15, 0.3


def link_people(rows: DataFrame) -> DataFrame:
    """Add ``person_id`` (the person's minimum ``row_id``) and the person's row and portal counts.

    Each row without a name is treated as a separate person.
    """
    key_columns = {
        "name": name_key(col("staff_name")),
        "post": xxhash64("portal", "agency"),
    }
    keyed_df = materialize(
        repartition_for_parallelism(rows, "row_id").withColumns(key_columns)
    )
    # Named rows without a blocking key still resolve to one person if they are duplicates.
    fallback_node_expr = (
        "if(name != '', xxhash64(name, post, monthly_pay), xxhash64(row_id))"
    )
    node_expr = f"nvl(get(hubs, 0), {fallback_node_expr}) AS node"
    nodes_df = materialize(
        _with_blocking_keys(keyed_df).selectExpr(*rows.columns, "hubs", node_expr)
    )

    components_df = connected_components(
        nodes_df.selectExpr("node AS src", "explode(hubs) AS dst").filter("src != dst")
    )
    linked_df = nodes_df.drop("hubs").join(components_df, "node", "left")
    linked_df = stage(linked_df.withColumn("component", expr("nvl(component, node)")))
    people_df = linked_df.groupBy("component").agg(
        expr("min(row_id) AS person_id"),
        expr("count(*) AS person_rows"),
        expr("bigint(size(collect_set(portal))) AS person_portals"),
    )
    return join_summary(linked_df, people_df, ["component"]).drop("component", "node")


def _with_blocking_keys(rows: DataFrame) -> DataFrame:
    """Add the blocking keys as ``hubs``, broadest first. Frequencies count each (name, agency) pair as one person."""
    name_agency_df = rows.filter("name != ''").select("name", "post").distinct()
    name_agency_df, metrics = materialize_with_metrics(
        name_agency_df, n_people=expr("greatest(count(*), 1)")
    )
    n_people = metrics["n_people"]
    agency_weights_df = name_agency_df.groupBy("post").agg(
        expr(f"log2({_SAME_AGENCY} * {n_people} / count(*)) AS agency_bits")
    )
    weighted_df = rows.join(
        _find_name_variants(name_agency_df, n_people), "name", "left"
    )
    weighted_df = weighted_df.join(agency_weights_df, "post", "left")

    # Use two offset grids so that pay values less than half a bucket apart always share a bucket.
    pay_buckets = [
        f"2 * floor(ln(monthly_pay) / {_PAY_CELL} + {grid / 2}) + {grid}"
        for grid in (0, 1)
    ]
    pay_match_bits = math.log2(_SIMILAR_PAY / _SIMILAR_PAY_BY_CHANCE)
    pay_mismatch_bits = math.log2((1 - _SIMILAR_PAY) / (1 - _SIMILAR_PAY_BY_CHANCE))
    pay_agreements = {"'any pay'": pay_mismatch_bits} | dict.fromkeys(
        pay_buckets, f"if(monthly_pay > 0, {pay_match_bits}D, NULL)"
    )
    agency_agreements = {
        "'any agency'": math.log2(1 - _SAME_AGENCY),
        "post": "agency_bits",
    }
    blocking_keys_sql = ", ".join(
        f"if(s.bits + {agency_bits} + {pay_bits} > {math.log2(n_people)}, xxhash64(s.name, {agency}, {pay}), NULL)"
        for agency, agency_bits in agency_agreements.items()
        for pay, pay_bits in pay_agreements.items()
    )
    blocked_df = weighted_df.withColumn(
        "hubs", expr(f"flatten(transform(spellings, s -> array({blocking_keys_sql})))")
    )
    # A name that reaches the threshold on its own needs the narrower keys only to match its spelling variants.
    pruned_keys_expr = "if(get(hubs, 0) IS NOT NULL AND size(spellings) = 1, slice(hubs, 1, 1), array_compact(hubs))"
    return blocked_df.withColumn("hubs", expr(pruned_keys_expr))


def _find_name_variants(name_agency_df: DataFrame, n_people: int) -> DataFrame:
    """Return each name's ``spellings`` with their match weights: the name itself, then those at edit distance 1."""
    words_expr = "explode(array_distinct(split(name, ' '))) AS word"
    word_weights_df = (
        name_agency_df.selectExpr(words_expr)
        .groupBy("word")
        .agg(expr(f"log2({n_people} / count(*)) AS bits"))
    )
    name_words_df = (
        name_agency_df.select("name")
        .distinct()
        .selectExpr("name", words_expr)
        .join(word_weights_df, "word")
    )
    names_df = materialize(
        name_words_df.groupBy("name").agg(expr("round(sum(bits), 6) AS bits"))
    )

    pairs_df = one_edit_apart(names_df).selectExpr(
        "stack(2, name_a, name_b, name_b, name_a) AS (written, name)"
    )
    variants_df = (
        pairs_df.join(names_df, "name")
        .groupBy("written")
        .agg(
            expr(
                f"sort_array(collect_list(struct(name, bits + {math.log2(_MISSPELT)} AS bits))) AS variants"
            )
        )
    )
    return names_df.join(
        variants_df.withColumnRenamed("written", "name"), "name", "left"
    ).selectExpr(
        "name", "array_prepend(nvl(variants, array()), struct(name, bits)) AS spellings"
    )
