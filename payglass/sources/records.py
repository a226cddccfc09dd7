"""Persist decoder output and use Spark for the steps that are too large for the task that reads a file.

All five formats decode to the same schema (``RECORD_SCHEMA``). Row 0 of each table is its header, and data rows start
at 1. An unreadable file yields only a row 0 with the error in ``problem``, so one pass produces both data and audit.

Repeated rows are exploded on write. Output is partitioned by kind, so any follow-up step without input is skipped at
no cost. These steps parse blocks of large CSV files in parallel, join references to their shared strings, and retract
the rows of files that were found to be corrupt partway through.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from payglass.cluster import (
    MAX_OPEN_FILES,
    get_limit,
    new_scratch_path,
    small_batches,
    repartition_for_parallelism,
    stage,
    unsorted_writes,
)
from payglass.operators.heavy_hitters import JoinSketch, sampling_step
from payglass.sources.decoding import (
    BLOCKS,
    CODED_ROWS,
    DECODED_SCHEMA,
    RETRACTED,
    ROWS,
    STAFF_IDS,
    STRINGS,
    Decoder,
)
from payglass.sources.layouts import PAY, REGISTER, STAFF_ID, Layout
from payglass.storage.folder import Folder

RECORD_SCHEMA = (
    "file_id bigint, portal string, release_id string, part string, member_name string, problem string, "
    "row_no bigint, cells array<string>, is_number array<boolean>"
)

_RECORD_COLUMNS = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
_ROW_METADATA_COLUMNS = _RECORD_COLUMNS[: _RECORD_COLUMNS.index("cells")]
_REPEAT_CHUNK_SIZE = 4096

# Each open file buffers one row group, so split Parquet's default row group size across all open files.
_ROW_GROUP_BYTES = 128 * 1024 * 1024 // MAX_OPEN_FILES


def create_decoder(
    spark: SparkSession,
    layouts_by_portal: Mapping[str, Layout],
    all_cells: bool = False,
    default_layout: Layout = Layout("csv"),
) -> Decoder:
    """Create a decoder that uses the session's limits and sketches staff ids for CSV sources that have a register."""
    peak_accumulators = {
        (portal, part): spark.sparkContext.accumulator(0)
        for portal, layout in layouts_by_portal.items()
        if layout.joins_on_staff_id
        and layout.file_type in ("csv", "zip")
        and not all_cells
        for part in layout.parts
    }
    return Decoder(
        dict(layouts_by_portal),
        all_cells,
        default_layout,
        get_limit(spark, "splitBytes"),
        peak_accumulators,
        sampling_step(spark),
    )


@dataclass(frozen=True)
class Records:
    """Persisted ``rows`` (partitioned by portal when used by loaders) and any per-portal register join sketches."""

    rows: DataFrame
    sketches: Mapping[str, JoinSketch]


def store_records(
    decoder: Decoder, decoded_df: DataFrame | None, finished_df: DataFrame | None = None
) -> Records:
    """Persist and post-process the output of ``decoder``, along with the already complete records in ``finished_df``."""
    outputs = [] if decoded_df is None else [_explode_repeated_rows(decoded_df)]
    outputs += (
        [] if finished_df is None else [finished_df.withColumn("kind", lit(ROWS))]
    )
    store = _DecodePassStore(
        outputs[0].sparkSession, ["kind"] if decoder.all_cells else ["kind", "portal"]
    )
    store.write(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), outputs)
    )
    if store.has(BLOCKS):
        store.write(
            repartition_for_parallelism(
                store.read(BLOCKS), "file_id", "row_no"
            ).mapInArrow(decoder.blocks, DECODED_SCHEMA)
        )
    if store.has(CODED_ROWS):
        store.write(
            _resolve_shared_strings(store.read(CODED_ROWS), store.read(STRINGS))
        )

    rows_df = store.read(ROWS).select(*_RECORD_COLUMNS)
    if store.has(RETRACTED):
        retractions_by_file = store.read(RETRACTED).groupBy(
            "file_id", "portal", "release_id"
        )
        problems_df = stage(
            retractions_by_file.agg(
                expr("min(struct(row_no, problem)).problem AS problem"),
                expr("0L AS row_no"),
            )
        )
        valid_df = rows_df.join(problems_df.select("file_id"), "file_id", "left_anti")
        rows_df = valid_df.unionByName(problems_df, allowMissingColumns=True)
    return Records(rows_df, _sketches(decoder, store) if decoder.peaks else {})


class _DecodePassStore:
    """A scratch folder that stores the output of each decoding pass."""

    def __init__(self, spark: SparkSession, partition_by: list[str]):
        self._spark = spark
        self._folder = Folder(spark, new_scratch_path(spark))
        self._partition_by = partition_by
        self._n_passes, self._kinds = 0, []

    def write(self, df: DataFrame) -> None:
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        with small_batches(self._spark), unsorted_writes(self._spark):
            writer.parquet(
                f"{self._folder.path}/pass={self._n_passes}",
                partitionBy=self._partition_by,
            )
        self._n_passes, self._kinds = self._n_passes + 1, self._folder.find(
            "pass=*/kind=*"
        )

    def has(self, kind: str) -> bool:
        return bool(self._folders(kind))

    def read(self, kind: str) -> DataFrame:
        reader = self._spark.read.schema(DECODED_SCHEMA)
        folders = self._folders(kind)
        return (
            reader.option("basePath", self._folder.path) if folders else reader
        ).parquet(*folders)

    def _folders(self, kind: str) -> list[str]:
        return [
            f"{self._folder.path}/{folder}"
            for folder in self._kinds
            if folder.endswith(f"/kind={kind}")
        ]


def _explode_repeated_rows(decoded_df: DataFrame) -> DataFrame:
    """Explode each table row by its repeat count. Row numbers are generated in two steps to keep the arrays small."""
    last_row_expr = f"row_no + if(kind = '{STAFF_IDS}', 0, n_repeats - 1)"
    chunks_df = decoded_df.selectExpr(
        "*",
        f"explode(sequence(row_no, {last_row_expr}, {_REPEAT_CHUNK_SIZE})) AS _first",
    )
    row_no_expr = f"explode(sequence(_first, least(_first + {_REPEAT_CHUNK_SIZE - 1}, {last_row_expr})))"
    return chunks_df.withColumn("row_no", expr(row_no_expr)).drop("_first")


def _resolve_shared_strings(coded_df: DataFrame, strings_df: DataFrame) -> DataFrame:
    """Replace shared string references with their text. Both join sides are scans, so Spark can split skewed keys."""
    cells_df = coded_df.selectExpr(
        *_ROW_METADATA_COLUMNS, "posexplode(arrays_zip(cells, is_number, is_reference))"
    ).selectExpr(
        *_ROW_METADATA_COLUMNS,
        "pos",
        "col.cells AS cell",
        "col.is_number",
        "col.is_reference",
    )
    lookup_df = strings_df.selectExpr(
        "file_id", "part", "cells[0] AS cell", "cells[1] AS text"
    )
    matched_df = (
        cells_df.filter("is_reference")
        .join(lookup_df, ["file_id", "part", "cell"])
        .drop("cell")
    )
    resolved_df = cells_df.filter("NOT is_reference").unionByName(
        matched_df.withColumnRenamed("text", "cell")
    )
    rows_df = resolved_df.groupBy(*_ROW_METADATA_COLUMNS).agg(
        expr("sort_array(collect_list(struct(pos, cell, is_number))) AS row")
    )
    return rows_df.selectExpr(
        f"'{ROWS}' AS kind",
        *_ROW_METADATA_COLUMNS,
        "row.cell AS cells",
        "row.is_number",
    )


def _sketches(decoder: Decoder, store: _DecodePassStore) -> dict[str, JoinSketch]:
    sample_df = store.read(STAFF_IDS).selectExpr(
        "portal",
        "release_id",
        f"cells[0] AS {STAFF_ID}",
        f"part = '{PAY}' AS is_left",
        "n_repeats AS weight",
    )
    return {
        portal: JoinSketch(
            peak.value,
            decoder.peaks[portal, REGISTER].value,
            sample_df.filter(col("portal") == portal),
            decoder.sampling_step,
        )
        for (portal, part), peak in decoder.peaks.items()
        if part == PAY
    }
