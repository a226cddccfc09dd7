"""Decode landed release files into the record format described in ``payglass.sources.records``.

The files arrive as a binary column, which Spark's CSV reader does not accept, and three of the formats are
ZIP containers. These are decoded in Arrow batches; JSON is parsed in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, get, isnull, regexp_replace, when

from payglass.cluster import repartition_for_parallelism, stage
from payglass.functions.arrays import select_by_key
from payglass.functions.json import extract_json_fields, parse_json
from payglass.functions.money import amount
from payglass.sources import csv_records, decoding, layouts, remote, spreadsheets
from payglass.sources.layouts import PAY, Layout, TableSpec
from payglass.sources.records import Records, create_decoder, store_records

FILE_KEY = ["portal", "release_id", "file_name"]

# Numeric cells may have more decimal places than amounts stored as text.
NUMERIC_CELL_TYPE = "decimal(28,10)"

# A row cannot span Arrow batches, so files are sent to workers in slices of at most this many bytes.
_SLICE_BYTES = 256 * 1024

# Pickle the decoder modules by value so that executors do not need this package installed.
for _module in (csv_records, decoding, layouts, remote, spreadsheets):
    cloudpickle.register_pickle_by_value(_module)


def with_is_current(files: DataFrame) -> DataFrame:
    """Add an ``is_current`` column that flags the latest landed version of each file.

    Only keys with multiple versions are joined. Materializing them first gives Spark an accurate size estimate,
    which avoids shuffling the file contents.
    """
    latest_versions = (
        files.groupBy(*FILE_KEY)
        .agg(
            expr("max(struct(landed_at, file_id)).file_id AS current_id"),
            expr("count(*) AS n_versions"),
        )
        .filter("n_versions > 1")
    )
    joined = files.join(stage(latest_versions), FILE_KEY, "left")
    return joined.selectExpr(
        *files.columns, "nvl(current_id, file_id) = file_id AS is_current"
    )


def filter_current_files(files: DataFrame) -> DataFrame:
    """Deduplicate files, keeping the latest landed version of each."""
    return with_is_current(files).filter("is_current").drop("is_current")


def read_files(
    files: DataFrame, portal_layouts: Mapping[str, Layout], other_portals: bool = False
) -> Records:
    """Decode files of any format and materialize their records, keeping only the fields defined in their layouts.

    Files from portals without a layout are skipped unless ``other_portals`` is set.
    """
    json_portals = [
        portal
        for portal, layout in portal_layouts.items()
        if layout.file_type == "json"
    ]
    has_layout = col("portal").isin(list(portal_layouts))
    is_json = col("portal").isin(json_portals)
    if other_portals:
        is_json |= ~has_layout & (col("file_type") == "json")
    else:
        files = files.filter(has_layout)
    decoder = create_decoder(files.sparkSession, portal_layouts)
    decoded = None
    json_records = None
    if other_portals or len(json_portals) < len(portal_layouts):
        decoded = _decode_files(files.filter(~is_json), decoder)
    if other_portals or json_portals or decoded is None:
        json_records = read_json_records(files.filter(is_json), portal_layouts)
    return store_records(decoder, decoded, json_records)


def read_records(
    files: DataFrame, portal_layouts: Mapping[str, Layout], other_portals: bool = False
) -> DataFrame:
    """Return only the rows from ``read_files``."""
    return read_files(files, portal_layouts, other_portals).rows


def read_tabular_records(
    files: DataFrame,
    portal_layouts: Mapping[str, Layout],
    all_cells: bool = False,
    default_layout: Layout = Layout("csv"),
) -> DataFrame:
    """Return the materialized records of CSV, ZIP, XLSX and ODS files, with all cells or only the layouts' fields.

    Files from other portals are decoded by file type, using the separator and sheet of ``default_layout``.
    """
    decoder = create_decoder(
        files.sparkSession, portal_layouts, all_cells, default_layout
    )
    return store_records(decoder, _decode_files(files, decoder)).rows


def read_json_records(
    files: DataFrame, portal_layouts: Mapping[str, Layout]
) -> DataFrame:
    """Explode API pages into records, each with a single cell holding the JSON text of one ``data`` element."""
    non_json_portals = [
        portal
        for portal, layout in portal_layouts.items()
        if layout.file_type != "json"
    ]
    decoded_text = expr("""CASE upper(nvl(text_charset, 'UTF-8'))
            WHEN 'UTF-8' THEN try_validate_utf8(string(file_bytes))
            WHEN 'ISO-8859-1' THEN decode(file_bytes, 'ISO-8859-1')
        END""")
    error_reason = (
        when(expr("nvl(length(file_bytes), 0) = 0"), "it is empty")
        .when(
            expr("file_type != 'json'") | col("portal").isin(non_json_portals),
            "the portal uses another format",
        )
        .when(isnull("text"), "it is not text in its charset")
        .when(isnull("page"), "it is not valid JSON")
        .when(isnull("page.data"), "the data array is missing")
    )
    pages = (
        repartition_for_parallelism(files, "file_id")
        .withColumn("text", regexp_replace(decoded_text, "^\N{BYTE ORDER MARK}", ""))
        .withColumn("page", parse_json(col("text"), "data array<string>"))
        .withColumn(
            "problem",
            concat(expr("'unreadable ' || file_type || ' file: '"), error_reason),
        )
    )
    exploded = pages.selectExpr(
        "file_id",
        "portal",
        "release_id",
        "problem",
        "posexplode(array_prepend(if(problem IS NULL, page.data, array()), NULL))",
    )
    return exploded.selectExpr(
        "file_id",
        "portal",
        "release_id",
        f"if(problem IS NULL, '{PAY}', NULL) AS part",
        "string(NULL) AS member_name",
        "problem",
        "bigint(pos) AS row_no",
        "array(col) AS cells",
        "array(false) AS is_number",
    )


def parse_typed_rows(
    records: DataFrame, layout: Layout, part_name: str = PAY
) -> DataFrame:
    """Return one table of a portal's records with named columns and parsed amounts."""
    part = layout.parts[part_name]
    fields = [_parse_field(layout, part, name).alias(name) for name in part.fields]
    return records.filter(f"row_no > 0 AND part = '{part_name}'").select(
        "release_id", "file_id", "row_no", *fields
    )


def extract_agency_names(
    records: DataFrame, portal_layouts: Mapping[str, Layout]
) -> DataFrame:
    """Return each row's ``agency`` for the tables that have one and need its domain looked up in the dimension table."""
    agency_columns = {
        f"{portal} {name}": _parse_field(layout, part, "agency")
        for portal, layout in portal_layouts.items()
        for name, part in layout.parts.items()
        if "agency" in part.fields and "agency_domain" not in part.fields
    }
    agency = select_by_key(expr("portal || ' ' || part"), agency_columns)
    return records.filter("row_no > 0").select(
        "portal", "release_id", agency.alias("agency")
    )


def find_unreadable_files(records: DataFrame) -> DataFrame:
    """Return the files that failed to decode, each with its error message."""
    return records.filter("problem IS NOT NULL").select(
        "file_id", "portal", "release_id", "problem"
    )


def _decode_files(files: DataFrame, decoder: decoding.Decoder) -> DataFrame:
    """Run the decoder on the files. Slicing happens in the decoding task, so slices stay contiguous and ordered."""
    metadata_columns = ["file_id", "portal", "release_id", "file_type", "text_charset"]
    repartitioned = repartition_for_parallelism(
        files.select(*metadata_columns, "file_bytes"), "file_id"
    )
    slice_offsets = expr(
        f"explode(sequence(0, greatest(length(file_bytes) - 1, 0), {_SLICE_BYTES}))"
    )
    slices = repartitioned.withColumn("start", slice_offsets).selectExpr(
        *metadata_columns,
        f"substring(file_bytes, start + 1, {_SLICE_BYTES}) AS file_bytes",
        f"length(file_bytes) - start > {_SLICE_BYTES} AS has_more",
    )
    return slices.mapInArrow(decoder.files, decoding.DECODED_SCHEMA)


def _parse_field(layout: Layout, part: TableSpec, name: str) -> Column:
    """Return an expression that extracts the typed value of one of a part's fields from a record."""
    if layout.file_type == "json":
        ddl_fields = (
            f"`{key}` {'double' if field in part.amounts else 'string'}"
            for field, key in part.fields.items()
        )
        return extract_json_fields(get("cells", 0), ", ".join(ddl_fields))[
            part.fields[name]
        ]
    index = list(part.fields).index(name)
    cell = get("cells", index)
    if name not in part.amounts:
        return cell
    parsed_amount = amount(cell, layout.decimal_mark)
    if layout.file_type not in layouts.DEFAULT_SHEETS:
        return parsed_amount
    return when(get("is_number", index), cell.try_cast(NUMERIC_CELL_TYPE)).otherwise(
        parsed_amount
    )
