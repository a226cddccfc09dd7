"""Graph algorithms on edge lists with the columns ``src`` and ``dst``. Nodes of any degree are handled safely."""

from __future__ import annotations

from itertools import cycle

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from payglass.cluster import get_limit, materialize, materialize_with_metrics, stage
from payglass.operators import union_find

cloudpickle.register_pickle_by_value(union_find)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by one of the component's nodes.

    Two contraction steps alternate until no edges remain. The first runs union-find within each partition.
    The second is randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the smallest hash, reseeded each round, which shrinks the graph geometrically even along chains.
    """
    mappings = []
    for contract in cycle([_contract_within_partitions, _contract_into_neighbours]):
        mapping, edges = contract(edges, seed=len(mappings) // 2)
        mappings.append(mapping)
        edges = stage(
            edges.filter("src != dst")
            .selectExpr("least(src, dst) src", "greatest(src, dst) dst")
            .distinct()
        )
        if edges.count() == 0:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "nvl(final, component) AS component"
        )
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add the PageRank ``score`` to ``nodes``, given distinct edges with a ``weight``. Scores sum to 1.

    Dangling nodes distribute their score uniformly. Each score is a uniform base plus incoming contributions,
    and the base is derived from their total, so each iteration materializes only nodes with incoming edges.
    """
    n_bytes = expr("zeroifnull(sum(48 + octet_length(string(node))))")
    nodes, node_metrics = materialize_with_metrics(
        nodes, n_nodes=expr("greatest(count(*), 1)"), n_bytes=n_bytes
    )
    n_nodes = node_metrics["n_nodes"]
    can_broadcast = node_metrics["n_bytes"] <= get_limit(
        nodes.sparkSession, "broadcastBytes"
    )
    transitions = materialize(_compute_transition_weights(edges))

    base_score = 1 / n_nodes
    contributions = nodes.selectExpr("node", "0D AS arrived").limit(0)

    def with_scores(df: DataFrame) -> DataFrame:
        joined = df.join(
            contributions.hint("broadcast" if can_broadcast else "merge"),
            "node",
            "left",
        )
        return joined.withColumn(
            "score", expr(f"{base_score!r}D + zeroifnull(arrived)")
        ).drop("arrived")

    for _ in range(iterations):
        sums = (
            with_scores(transitions)
            .groupBy("dst")
            .agg(expr("sum(score * share) AS total"))
        )
        damped = sums.selectExpr("dst AS node", f"{damping!r}D * total AS arrived")
        contributions, step_metrics = materialize_with_metrics(
            damped, total=F.sum("arrived")
        )
        base_score = (1 - (step_metrics["total"] or 0)) / n_nodes
    return with_scores(nodes)


def _compute_transition_weights(edges: DataFrame) -> DataFrame:
    """Compute the ``share`` of its score that each ``node`` contributes to ``dst``.

    Nodes without incoming edges always have the base score, so they are collapsed into a single null node.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, double(weight), false, dst, 0D, true) AS (src, weight, is_target)"
    )
    nodes = endpoints.groupBy("src").agg(
        expr("sum(weight) AS total"), expr("bool_or(is_target) AS is_target")
    )
    grouped = edges.join(nodes, "src").groupBy(
        expr("if(is_target, src, NULL) AS node"), "dst"
    )
    return grouped.agg(expr("sum(weight / total) AS share"))


def _contract_within_partitions(
    edges: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the node-to-component mapping and the remaining edges.

    A node has at most one union-find root (``centre``) per partition, and the remaining edges connect those roots.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    ranked = edges.selectExpr(
        "src",
        "dst",
        f"xxhash64({seed}, src) AS src_rank",
        f"xxhash64({seed}, dst) AS dst_rank",
    )
    stars = ranked.mapInArrow(union_find.stars, f"node {node_type}, centre {node_type}")
    representative = expr(f"min_by(centre, xxhash64({seed}, centre)) AS component")
    mapping = stage(
        stars.groupBy("node").agg(
            representative, expr("collect_set(centre) AS centres")
        )
    )
    return mapping.drop("centres"), mapping.selectExpr(
        "component AS src", "explode(centres) AS dst"
    )


def _contract_into_neighbours(
    edges: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the node-to-component mapping and the remaining edges."""
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbour)"
    )
    rank_exprs = [
        f"struct(xxhash64({seed}, {column}) AS rank, {column} AS id)"
        for column in ("node", "neighbour")
    ]
    mapping = stage(
        symmetric_edges.groupBy("node").agg(
            expr(f"least({rank_exprs[0]}, min({rank_exprs[1]})).id AS component")
        )
    )
    for endpoint in ("src", "dst"):
        edges = (
            edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    return mapping, edges
