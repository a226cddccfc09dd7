"""Equi-joins on skewed keys.

Adaptive query execution broadcasts a small side, and splits partitions that are large in bytes if both sides come
directly from a shuffle. It does not split a join against an aggregate just computed on the join key, and it cannot
detect that a few thousand rows on each side will produce millions of output rows. These joins cover those two cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from payglass.cluster import run_concurrently, get_limit, stage
from payglass.operators.heavy_hitters import JoinSketch


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per key, staging it first so that Spark can split skewed partitions of ``rows``."""
    return rows.join(stage(summary), list(keys), how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], are_stored: bool = False
) -> DataFrame:
    """Inner join that cuts each key with more than ``spark.payglass.rowsPerTask`` result rows into a grid of tasks.

    Each side is computed once and stored. Salts come from the stored row numbers, so even equal rows are spread, and
    a retried task sends every row to the same place again. Any number of keys may be hot. Sides that merely
    scan stored rows, as ``are_stored`` says, are written again only if a key turns out to be hot.
    """
    keys = list(keys)
    sides = [side.dropna(subset=keys) for side in (left, right)]
    left, right = sides if are_stored else _stage_with_row_ids(sides)
    all_keys = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    key_counts = all_keys.groupBy(*keys).agg(
        expr("count_if(_is_left) AS _left"), expr("count_if(NOT _is_left) AS _right")
    )
    grids = _compute_salt_grids(key_counts, keys)
    if are_stored and grids is not None:
        left, right = _stage_with_row_ids(sides)
    return _join_with_salt_grids(left, right, keys, grids)


def salted_join_with_sketch(
    left: DataFrame, right: DataFrame, keys: Sequence[str], sketch: JoinSketch
) -> DataFrame:
    """Run ``salted_join`` with hot keys taken from ``sketch``, so each side is read only for the join itself.

    Each side must have a unique row id column ``_row``. Estimation errors affect partitioning but never the result.
    """
    key_counts = sketch.sizes(keys)
    return _join_with_salt_grids(
        left,
        right,
        list(keys),
        None if key_counts is None else _compute_salt_grids(key_counts, keys),
    )


def _compute_salt_grids(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with the number of salt buckets for each side, or None if there are no hot keys."""
    n_tasks = expr(
        f"ceil(double(_left) * _right / {get_limit(key_counts.sparkSession, 'rowsPerTask')})"
    )
    hot_keys = key_counts.withColumn("_n_tasks", n_tasks).filter("_n_tasks > 1")
    if hot_keys.isEmpty():
        return None
    # Choose the grid shape that minimizes row replication for this number of tasks.
    grids = hot_keys.withColumn(
        "_n_left", expr("least(ceil(sqrt(_n_tasks * (_left / _right))), _n_tasks)")
    )
    return stage(
        grids.selectExpr(*keys, "_n_left", "ceil(_n_tasks / _n_left) AS _n_right")
    )


def _join_with_salt_grids(
    left: DataFrame, right: DataFrame, keys: list[str], grids: DataFrame | None
) -> DataFrame:
    if grids is None:
        return left.drop("_row").join(right.drop("_row"), keys)
    salted_keys = [*keys, "_left_salt", "_right_salt"]

    def salt_and_repartition(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = rows.join(grids, keys, "left").selectExpr(
            "*",
            f"pmod(xxhash64(_row), nvl(_n_{side}, 1)) AS _{side}_salt",
            f"explode(sequence(0L, nvl(_n_{other_side}, 1) - 1)) AS _{other_side}_salt",
        )
        # An explicit partition count stops AQE from coalescing partitions that are small in bytes.
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return salted.drop("_row", "_n_left", "_n_right").repartition(
            n_partitions, *salted_keys
        )

    joined = salt_and_repartition(left, "left", "right").join(
        salt_and_repartition(right, "right", "left").hint("merge"), salted_keys
    )
    return joined.drop("_left_salt", "_right_salt")


def _stage_with_row_ids(sides: Sequence[DataFrame]) -> list[DataFrame]:
    with_row_ids = [
        side.withColumn("_row", monotonically_increasing_id()) for side in sides
    ]
    return run_concurrently(
        sides[0].sparkSession, [partial(stage, side) for side in with_row_ids]
    )
