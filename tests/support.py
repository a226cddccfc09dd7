"""Test helpers for building small inputs and comparing results."""

import math
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payglass.cluster import create_local_df
from payglass.sources.tables import SCHEMAS


class LandedTables(dict):
    """Lazily load and cache the tables of an input folder as lists of dicts."""

    def __init__(self, folder):
        self.folder = folder

    def __missing__(self, name):
        return self.setdefault(
            name, pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        )


def parse_utc(text):
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_input_tables(folder, **tables):
    """Append one Parquet file to each named table in ``folder``. Columns omitted from a row are null."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(folder)


def write_landing_files(folder, files, transcode=False):
    """Write ``release_files`` rows to a landing folder, converting Latin-1 text to UTF-8 if ``transcode`` is set."""
    for file in files:
        name = file["file_name"]
        data = file["file_bytes"] or b""
        if (
            transcode
            and file["text_charset"] == "ISO-8859-1"
            and file["file_type"] in ("csv", "json")
        ):
            data = data.decode("latin-1").encode()
        release_dir = Path(folder) / file["portal"] / quote(file["release_id"], safe="")
        release_dir.mkdir(parents=True, exist_ok=True)
        extension = (
            "" if name.lower().endswith(file["file_type"]) else f".{file['file_type']}"
        )
        (release_dir / f"{name}{extension}").write_bytes(data)
    return str(folder)


def table(spark, name, rows):
    """Create a DataFrame from dicts using the schema of the named input table."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_local_df(
        spark, [[row.get(column) for column in columns] for row in rows], SCHEMAS[name]
    )


def evaluate_expression(spark, expression, values, data_type="string"):
    """Apply a column function to a list of values and return the results in input order."""
    df = create_local_df(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    ).repartition(1)
    return [
        row["result"]
        for row in collect_rows(
            df.orderBy("place").select(expression(df.value).alias("result"))
        )
    ]


def collect_rows(result):
    """Collect a DataFrame or an iterable of rows into a list of dicts."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_sorted_values(result, *columns):
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    tuples = sorted(
        (tuple(row[column] for column in columns) for row in collect_rows(result)),
        key=_sort_key,
    )
    return [values[0] for values in tuples] if len(columns) == 1 else tuples


def assert_same_rows(actual, expected):
    """Assert that two results are equal as multisets, allowing for floating-point rounding."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}\nbut expected {expected_row}"
    assert len(actual) == len(expected)


def get_file_mtimes(folder):
    """Map every file under a folder to its modification time, to detect whether a job wrote anything."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key([value[name] for name in sorted(value)])
    if isinstance(value, (list, tuple)):
        floats_last = sorted(value, key=lambda item: isinstance(item, float))
        return "list", tuple(map(_sort_key, floats_last))
    if isinstance(value, (float, Decimal)):
        return "number", float(f"{value:.9g}")
    if isinstance(value, str):
        return "text", value
    return type(value).__name__, 0 if value is None else value


def _is_close(got, wanted):
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[name], wanted[name]) for name in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
