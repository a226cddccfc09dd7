"""Running totals and row numbers over groups that are too large for one task.

A plain window sorts each group in a single task. Here each group is split into one slice per partition,
slices are aggregated independently, and only their totals are combined to compute each slice's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from payglass.cluster import materialize

_SLICE_KEY = ["_group", "_slice"]


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_expr: str
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value_expr`` including the current row, and ``group_total``.

    ``order_by`` must be unique within each group of ``keys``. Pass empty ``keys`` to treat all rows
    as one group.
    """
    # Materialize the slices first, because recomputing them could produce different range boundaries.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    sliced = _with_group_key(partitioned, keys)
    offsets = _with_slice_offsets(
        sliced.groupBy(*_SLICE_KEY).agg(expr(f"sum({value_expr}) AS total"))
    )
    window = (
        Window.partitionBy(*_SLICE_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = sliced.join(offsets.hint("shuffle_hash"), _SLICE_KEY)
    return joined.withColumn(
        "running_total", F.sum(expr(value_expr)).over(window) + col("_carried")
    ).select(*df.columns, "running_total", "group_total")


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Number the rows of each group from 1 without gaps, in no particular order and without shuffling them."""
    position_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sliced = _with_group_key(
        materialize(df.sortWithinPartitions(*keys).withColumns(position_columns)), keys
    )
    slice_stats = sliced.groupBy(*_SLICE_KEY).agg(
        expr("count(*) AS total"), expr("min(_place) AS _first")
    )
    joined = sliced.join(_with_slice_offsets(slice_stats), _SLICE_KEY)
    return joined.select(
        *df.columns, expr("_carried + _place - _first + 1").alias(output_column)
    )


def _with_group_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a struct to get a null-safe join key that also works when ``keys`` is empty."""
    return df.withColumn("_group", struct(lit(0), *keys))


def _with_slice_offsets(slice_totals: DataFrame) -> DataFrame:
    """Replace each slice's ``total`` with its offset (the sum of the group's earlier slices) and the group total."""
    return slice_totals.selectExpr(
        "*",
        "sum(total) OVER (PARTITION BY _group ORDER BY _slice) - total AS _carried",
        "sum(total) OVER (PARTITION BY _group) AS group_total",
    ).drop("total")
