"""Column profiling for release files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from payglass.functions.money import is_amount
from payglass.sources.layouts import Layout


def profile_columns(records: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Return the headers, non-null count and amount count for each column position of each release.

    Files without data rows are ignored. ``header_varies`` flags schema drift: a position that loaders rely on has
    had more than one header.
    """
    column_key = ["portal", "release_id", "cell_no"]
    cell = col("cell")
    dot_decimal_portals = [
        portal for portal, layout in layouts.items() if layout.decimal_mark == "."
    ]
    is_amount_cell = when(
        col("portal").isin(dot_decimal_portals), is_amount(cell, ".")
    ).otherwise(is_amount(cell))
    cells = records.selectExpr("*", "posexplode(cells) AS (cell_no, cell)").withColumn(
        "holds_amount", is_amount_cell
    )

    # Using the header as a grouping key rather than an aggregate keeps the pass over all cells a hash aggregation.
    cell_stats = cells.groupBy(
        *column_key, "file_id", expr("if(row_no = 0, upper(cell), NULL) AS header")
    ).agg(
        expr("count_if(row_no > 0) AS n_rows"),
        expr("count_if(row_no > 0 AND cell IS NOT NULL) AS n_filled"),
        expr("count_if(row_no > 0 AND holds_amount) AS n_amounts"),
        expr("max(if(row_no > 0, nvl(length(cell), 0), 0)) AS max_length"),
    )
    aggregates = [
        expr(f"sum({name}) AS {name}") for name in ("n_rows", "n_filled", "n_amounts")
    ]
    aggregates.append(expr("max(max_length) AS max_length"))
    file_stats = (
        cell_stats.groupBy(*column_key, "file_id")
        .agg(expr("max(header) AS header"), *aggregates)
        .filter("n_rows > 0")
    )
    release_stats = file_stats.groupBy(*column_key).agg(
        expr("sort_array(collect_set(header)) AS headers"), *aggregates
    )
    position_window = "OVER (PARTITION BY portal, cell_no)"
    header_varies = f"nvl(min(array_min(headers)) {position_window} != max(array_max(headers)) {position_window}, false)"
    return release_stats.withColumn("header_varies", expr(header_varies))
