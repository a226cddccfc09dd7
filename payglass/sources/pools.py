"""Read files by column name, for portals whose layout is unknown or may have changed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    expr,
    get,
    map_keys,
    map_values,
    to_json,
    transform,
    upper,
)

from payglass.cluster import run_concurrently, stage
from payglass.functions.json import extract_json_fields
from payglass.sources.files import (
    read_json_records,
    read_tabular_records,
    find_unreadable_files,
)
from payglass.sources.layouts import Layout

# Fallback for portals with no configured layout: infer the separator and read the first sheet of a workbook.
DEFAULT_LAYOUT = Layout("csv", separator=None, sheet=0)

_ROW_METADATA_COLUMNS = ["portal", "part", "release_id", "file_id"]


@dataclass(frozen=True)
class NamedRows:
    """The ``rows`` of the readable files, and the ``unreadable`` files with their errors.

    Each row has ``portal``, ``part``, ``release_id``, ``file_id`` and three arrays of equal length: ``columns``,
    ``cells`` and ``is_number``. Column names are upper-cased header cells or JSON keys; empty names and duplicates of
    an earlier name are null. ``is_json`` marks rows in which only numeric values count as amounts.
    """

    rows: DataFrame
    unreadable: DataFrame


def read_named_rows(
    files: DataFrame,
    layouts: Mapping[str, Layout],
    fallback_layout: Layout = Layout("csv"),
) -> NamedRows:
    """Read all cells of files in any format. Portals without a layout use the separator and sheet of ``fallback_layout``."""
    tabular_records, json_records = run_concurrently(
        files.sparkSession,
        [
            lambda: read_tabular_records(
                files.filter("file_type != 'json'"), layouts, True, fallback_layout
            ),
            lambda: stage(
                read_json_records(files.filter("file_type = 'json'"), layouts)
            ),
        ],
    )
    headers = stage(
        tabular_records.filter("row_no = 0").select(
            "file_id", "part", _build_column_index(col("cells"))
        )
    )
    data_rows = tabular_records.filter("row_no > 0").join(headers, ["file_id", "part"])

    string_map, variant_map = (
        extract_json_fields(get("cells", 0), f"map<string, {value_type}>")
        for value_type in ("string", "variant")
    )
    is_number = transform(
        map_values(variant_map), lambda value: to_json(value).rlike(r"\A-?[0-9]")
    )
    json_rows = json_records.filter("row_no > 0").select(
        *_ROW_METADATA_COLUMNS,
        _build_column_index(map_keys(string_map)),
        map_values(string_map),
        is_number,
    )
    tabular_rows = data_rows.selectExpr(
        *_ROW_METADATA_COLUMNS, "columns", "cells", "is_number", "false AS is_json"
    )
    return NamedRows(
        tabular_rows.union(json_rows.selectExpr("*", "true")),
        find_unreadable_files(tabular_records.unionByName(json_records)),
    )


def get_element_by_column_name(array_col: str, name_col: str) -> Column:
    """Return the element of ``array_col`` for the column name held in ``name_col``, or null if the row lacks it."""
    return expr(f"get({array_col}, int(array_position(columns, {name_col})) - 1)")


def _build_column_index(names: Column) -> Column:
    upper_names = transform(names, lambda name: upper(name))
    deduplicate_sql = "names -> transform(names, (name, at) -> if(name != '' AND array_position(names, name) > at, name, NULL))"
    return get(
        call_function("transform", array(upper_names), expr(deduplicate_sql)), 0
    ).alias("columns")
