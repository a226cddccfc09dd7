"""Select the top-k rows or the latest record of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Spark plans this as a window group limit, which limits every group to ``k`` rows in each task before
    the shuffle. It is therefore safe for groups of any size.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_column} <= {int(k)}")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key: the row with the greatest ``order_by`` values."""
    return top_k_per_group(
        df, keys, [desc(column) for column in order_by], 1, "_version"
    ).drop("_version")
