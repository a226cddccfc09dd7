"""Subtree sums over a forest of any shape, using parallel tree contraction (Miller and Reif, 1985).

Each round first rakes all leaves into their parents and then compresses chains of single-child nodes by splicing out
an independent set of them. This removes a constant fraction of the nodes on average, so the number of rounds is
logarithmic in the forest's size and the total work amounts to a few passes. The rounds are then expanded in reverse
order, and each spliced node derives its sum from its remaining child.

During contraction, a node's ``own`` holds its values plus everything raked into it, and its ``edge`` holds the values
spliced out between it and its current parent. Children are combined into their parent by partial aggregation and all
joins are on unique keys, so a node may have any number of children.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from payglass.llm.frames import materialize_and_clean_shuffle

Rank = Callable[[Column, int], Column]

# Safety limit: no forest of a storable size needs this many rounds.
_MAX_ROUNDS = 500


def random_rank(node: Column, round_no: int) -> Column:
    """Return a pseudorandom node rank that changes every round but is deterministic across task retries."""
    return xxhash64(node, lit(round_no))


def compute_subtree_sums(
    nodes: DataFrame, value_cols: Sequence[str], rank: Rank = random_rank
) -> DataFrame:
    """Sum the integer columns ``value_cols`` over the subtree of each ``node``, including the node itself.

    ``nodes`` has one row per ``node`` with its ``parent`` (null for a root) and its ``n_children``. Null values count
    as 0, and empty input returns no rows. A chain node is spliced out if its ``rank`` is below that of both neighbours;
    the ranking affects only the number of rounds. Raises ``ValueError`` if the parent links form a cycle.
    """
    vector_ops = _VectorOps(value_cols)
    own = vector_ops.of(lambda name: zeroifnull(name))
    zeros = vector_ops.of(lambda name: lit(0))
    active = nodes.select(
        "node", "parent", "n_children", own.alias("own"), zeros.alias("edge")
    )
    rounds: list[DataFrame] = []
    while (
        not rounds
        or not rounds[-1].filter("n_children > 0 AND NOT is_spliced").isEmpty()
    ):
        if len(rounds) == _MAX_ROUNDS:
            raise ValueError("the nodes do not form a forest")
        rounds.append(
            materialize_and_clean_shuffle(
                _rake(active, vector_ops).withColumn(
                    "is_spliced", _is_spliced(rank, len(rounds))
                )
            )
        )
        active = _compress(rounds[-1], vector_ops)

    sums = (
        rounds[-1]
        .filter("NOT is_raked AND NOT is_spliced")
        .select("node", col("own").alias("sum"))
    )
    for contracted in reversed(rounds):
        sums = materialize_and_clean_shuffle(_expand(contracted, sums, vector_ops))
    return sums.select("node", "sum.*")


class _VectorOps:
    """Element-wise arithmetic on structs with one numeric field per summed column."""

    def __init__(self, names: Sequence[str]):
        self._names = list(names)

    def of(self, build_field: Callable[[str], Column]) -> Column:
        return struct(
            *(build_field(name).cast("long").alias(name) for name in self._names)
        )

    def plus(self, left: str, right: str) -> Column:
        return self.of(
            lambda name: zeroifnull(col(left)[name]) + zeroifnull(col(right)[name])
        )

    def total(self, vector: Column, condition: Column) -> Column:
        return self.of(lambda name: F.sum(when(condition, vector[name])))


def _rake(active: DataFrame, vector_ops: _VectorOps) -> DataFrame:
    """Add leaf values to their parents. For nodes left with one child, record that ``child`` and its ``child_edge``."""
    is_leaf = col("n_children") == 0
    child_aggregates = active.groupBy(col("parent").alias("node")).agg(
        vector_ops.total(vector_ops.plus("own", "edge"), is_leaf).alias("raked"),
        vector_ops.total(col("edge"), ~is_leaf).alias("child_edge"),
        count_if(~is_leaf).alias("n_left"),
        F.max(when(~is_leaf, col("node"))).alias("child"),
    )
    return active.join(child_aggregates, "node", "left").select(
        "node",
        "parent",
        "edge",
        "child",
        "child_edge",
        is_leaf.alias("is_raked"),
        zeroifnull("n_left").alias("n_children"),
        vector_ops.plus("own", "raked").alias("own"),
    )


def _is_spliced(rank: Rank, round_no: int) -> Column:
    node_rank, parent_rank, child_rank = (
        rank(col(name), round_no) for name in ("node", "parent", "child")
    )
    return (
        (col("n_children") == 1)
        & (node_rank < child_rank)
        & (isnull("parent") | (node_rank < parent_rank))
    )


def _compress(contracted: DataFrame, vector_ops: _VectorOps) -> DataFrame:
    """Return the remaining nodes. A spliced node's child is reparented and gets that node's weight on its ``edge``."""
    parent_updates = contracted.filter("is_spliced").select(
        col("child").alias("node"),
        col("parent").alias("new_parent"),
        vector_ops.plus("own", "edge").alias("skipped"),
    )
    remaining = contracted.filter("NOT is_raked AND NOT is_spliced").join(
        parent_updates, "node", "left"
    )
    parent = expr("if(skipped IS NULL, parent, new_parent) AS parent")
    return remaining.select(
        "node",
        parent,
        "n_children",
        "own",
        vector_ops.plus("edge", "skipped").alias("edge"),
    )


def _expand(
    contracted: DataFrame, sums: DataFrame, vector_ops: _VectorOps
) -> DataFrame:
    """Compute the sums of all of a round's input nodes from the ``sums`` of the nodes that remained after it."""
    spliced = contracted.filter("is_spliced").select(
        "node", "child", vector_ops.plus("own", "child_edge").alias("above")
    )
    with_child_sums = spliced.join(sums.withColumnRenamed("node", "child"), "child")
    raked = contracted.filter("is_raked").select("node", "own")
    return sums.union(raked).union(
        with_child_sums.select("node", vector_ops.plus("above", "sum"))
    )
