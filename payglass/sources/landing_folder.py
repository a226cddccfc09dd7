"""Read downloads of any size from ``<portal>/<release id>/<name>`` paths without loading them fully into memory.

CSV files are split into byte ranges and read in two parallel passes. The first pass summarizes each range for both
possible initial parser states: outside quotes and inside quotes. A prefix scan over those summaries resolves the actual
state, and with it the offset and row number of each range's first record. The second pass parses the records.

Each table in an archive is decompressed by its own task, directly from the file system. For a large table, that task
only splits the data into record-aligned blocks, which are then parsed in parallel. Workbooks are streamed the same way.
API pages are small, so they are read in full.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from math import ceil
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, when, xxhash64

from payglass.cluster import create_local_df, stage
from payglass.functions.arrays import select_by_key
from payglass.sources import remote
from payglass.sources.decoding import DECODED_SCHEMA, Decoder
from payglass.sources.files import filter_current_files, read_json_records, read_files
from payglass.sources.layouts import PAY, REGISTER, Layout
from payglass.sources.records import Records, create_decoder, store_records
from payglass.sources.tables import Tables
from payglass.storage.folder import Folder

# The name of the landing folder inside an input folder.
LANDING_FOLDER = "landing"

_LISTING_SCHEMA = "portal string, release_id string, file_name string, path string, n_bytes bigint, changed_at bigint"
_RECORD_BOUNDARIES_SCHEMA = "crossings array<struct<first_record: bigint, n_records: bigint, ends_quoted: boolean>>"
_MIN_RANGE_BYTES = 256 * 1024

# Finding record boundaries takes several times a range's size in memory, so each task processes many small ranges.
_MAX_RANGE_BYTES = 2 * 1024 * 1024


def get_landed_files(tables: Tables, portals: Collection[str]) -> DataFrame:
    """Return the ``release_files`` table, or list the portals' downloads if the input only has a landing folder."""
    if tables.has("release_files") or not Folder(tables.spark, tables.folder).find(
        LANDING_FOLDER
    ):
        return tables["release_files"]
    return list_downloads(tables.spark, f"{tables.folder}/{LANDING_FOLDER}", portals)


def read_landed(files: DataFrame, layouts: Mapping[str, Layout]) -> Records:
    """Read the records of the current files in the output of ``get_landed_files``."""
    return (
        read_downloads(files, layouts)
        if "path" in files.columns
        else read_files(filter_current_files(files), layouts)
    )


def list_downloads(
    spark: SparkSession, folder: str, portals: Collection[str], charset: str = "UTF-8"
) -> DataFrame:
    """List the given portals' files, using one task per portal. Text files are assumed to be encoded in ``charset``.

    Release ids are percent-encoded in folder names, so ``01/2024`` is ``01%2F2024``. The extension gives the file type.
    Names that start with a dot or an underscore are skipped, so either prefix can mark an in-progress download.
    """
    root = Folder(spark, folder).path

    def list_portal_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for portal in (
            portal for batch in batches for portal in batch["portal"].to_pylist()
        ):
            files = [
                {
                    "portal": portal,
                    "release_id": unquote(relative_path.partition("/")[0]),
                    "file_name": file.base_name,
                    "path": f"{root}/{portal}/{relative_path}",
                    "n_bytes": file.size,
                    "changed_at": file.mtime_ns or 0,
                }
                for relative_path, file in remote.list_files_recursive(
                    f"{root}/{portal}"
                )
                if relative_path.count("/") == 1
                and not file.base_name.startswith((".", "_"))
            ]
            if files:
                yield pa.RecordBatch.from_pylist(files)

    downloads = create_local_df(
        spark, [(portal,) for portal in portals], "portal string"
    ).mapInArrow(list_portal_files, _LISTING_SCHEMA)
    metadata_cols = {
        "file_id": xxhash64("path", "changed_at"),
        "file_type": F.expr("lower(substring_index(file_name, '.', -1))"),
        "text_charset": lit(charset),
        "landed_at": F.expr("timestamp_micros(changed_at DIV 1000)"),
    }
    return stage(downloads.withColumns(metadata_cols).drop("changed_at"))


def read_downloads(
    downloads: DataFrame, layouts: Mapping[str, Layout], all_cells: bool = False
) -> Records:
    """Read the listed files into records, in the format described in ``payglass.sources.records``.

    Each task parses at most about ``spark.payglass.splitBytes`` of CSV text at a time. A file that is corrupt
    anywhere yields its error and none of its rows.
    """
    spark = downloads.sparkSession
    decoder = create_decoder(spark, layouts, all_cells)
    n_cores = spark.sparkContext.defaultParallelism
    json_portals = [
        portal for portal, layout in layouts.items() if layout.file_type == "json"
    ]
    is_api_page = (col("file_type") == "json") & col("portal").isin(json_portals)
    n_bytes, n_pages = downloads.agg(
        F.expr("zeroifnull(sum(n_bytes))"), count_if(is_api_page)
    ).first()
    task_bytes = min(decoder.split_bytes, max(n_bytes // n_cores, _MIN_RANGE_BYTES))
    n_tasks = max(n_cores, ceil(n_bytes / max(task_bytes, _MIN_RANGE_BYTES)))
    range_bytes = min(task_bytes, _MAX_RANGE_BYTES)

    file_parts = downloads.filter(~is_api_page).withColumn(
        "part", explode(_get_part_names(layouts))
    )
    ranges = _split_into_record_ranges(
        file_parts.filter("file_type = 'csv'"), decoder, range_bytes, n_tasks
    )
    decoded_csv = ranges.repartition(n_tasks).mapInArrow(decoder.ranges, DECODED_SCHEMA)
    decoded_non_csv = (
        file_parts.filter("file_type != 'csv'")
        .repartition(n_tasks)
        .mapInArrow(decoder.tables, DECODED_SCHEMA)
    )
    json_records = (
        read_json_records(
            _with_file_bytes(downloads.filter(is_api_page).repartition(n_tasks)),
            layouts,
        )
        if n_pages
        else None
    )
    return store_records(decoder, decoded_csv.union(decoded_non_csv), json_records)


def _get_part_names(layouts: Mapping[str, Layout]) -> Column:
    """Return the names of the tables that a file contains."""
    register_release_parts, payroll_release_parts = (
        select_by_key(
            col("portal"),
            {
                portal: lit(list(layout.parts_in(release_id)))
                for portal, layout in layouts.items()
            },
        )
        for release_id in (REGISTER, "")
    )
    return coalesce(
        when(col("release_id") == REGISTER, register_release_parts),
        payroll_release_parts,
        lit([PAY]),
    )


def _split_into_record_ranges(
    files: DataFrame, decoder: Decoder, range_bytes: int, n_tasks: int
) -> DataFrame:
    """Split CSV files into record-aligned ranges from ``start`` to ``end``; ``row_no`` numbers the first record."""
    start_offsets = F.expr(
        f"explode(sequence(0L, greatest(n_bytes - 1, 0), {range_bytes}))"
    )
    ranges = files.withColumn("start", start_offsets).withColumn(
        "end", F.expr(f"least(start + {range_bytes}, n_bytes)")
    )
    summaries = ranges.repartition(n_tasks).mapInArrow(
        decoder.summaries, f"{ranges.schema.toDDL()}, {_RECORD_BOUNDARIES_SCHEMA}"
    )

    # A range preserves the quote state, toggles it, or ends in a fixed state whichever state it starts in.
    # The last case resets the toggle count.
    partition_by = "PARTITION BY file_id, part"
    quoted_from_outside = "crossings[0].ends_quoted"
    quoted_from_inside = "crossings[1].ends_quoted"
    scan_exprs = {
        "n_settled": f"count_if({quoted_from_outside} = {quoted_from_inside}) OVER ({partition_by} ORDER BY start)",
        "ends_quoted": f"count_if({quoted_from_outside}) OVER ({partition_by}, n_settled ORDER BY start) % 2 = 1",
        "crossing": f"crossings[int(lag(ends_quoted, 1, false) OVER ({partition_by} ORDER BY start))]",
        "row_no": f"sum(crossing.n_records) OVER ({partition_by} ORDER BY start) - crossing.n_records",
        "is_cut_off": f"max_by(ends_quoted, start) OVER ({partition_by})",
    }
    for name, expr in scan_exprs.items():
        summaries = summaries.withColumn(name, F.expr(expr))

    # Keep the first range even if it has no records, so that empty files are still reported.
    end_sql = f"nvl(lead(crossing.first_record) OVER ({partition_by} ORDER BY start), n_bytes)"
    aligned = summaries.filter("crossing.n_records > 0 OR start = 0").withColumn(
        "end", F.expr(end_sql)
    )
    return aligned.selectExpr(
        *files.columns,
        "nvl(crossing.first_record, end) AS start",
        "end",
        "row_no",
        "is_cut_off",
    )


def _with_file_bytes(files: DataFrame) -> DataFrame:
    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            with remote.open_file(file["path"][0].as_py()) as stream:
                yield file.append_column(
                    "file_bytes",
                    pa.array([stream.read(file["n_bytes"][0].as_py())], pa.binary()),
                )

    return files.mapInArrow(read_contents, f"{files.schema.toDDL()}, file_bytes binary")
