"""Executor-side decoding of release files: converts Arrow batches of files or file splits into batches of cells.

Most output is of kind ``ROWS`` and needs no further processing. ``payglass.sources.records`` post-processes the rest.
"""

from __future__ import annotations

import csv
import io
import lzma
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain, islice, repeat
from tempfile import TemporaryFile
from typing import BinaryIO, NamedTuple
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator

from payglass.sources.csv_records import (
    crossings,
    read_lines_in_range,
    iter_record_blocks,
)
from payglass.sources.layouts import SEPARATORS, STAFF_ID, Layout, TableSpec
from payglass.sources.remote import open_file, reader_of
from payglass.sources.spreadsheets import (
    NumericCell,
    SharedStringRef,
    SharedStrings,
    iter_ods_row_runs,
    iter_xlsx_rows,
)

# Output kinds:
#   ROWS: fully decoded rows.
#   BLOCKS: unparsed CSV blocks, as separator, text and header.
#   CODED_ROWS: rows with unresolved shared string references.
#   STRINGS: the shared strings, as index and text.
#   RETRACTED: the error for a file that may already have emitted other output.
#   STAFF_IDS: sampled staff ids, weighted by ``n_repeats``.
ROWS, BLOCKS, CODED_ROWS, STRINGS, RETRACTED, STAFF_IDS = (
    "rows",
    "blocks",
    "coded",
    "strings",
    "retracted",
    "staff_ids",
)

DECODED_SCHEMA = (
    "kind string, file_id bigint, portal string, release_id string, part string, member_name string, problem string, "
    "row_no bigint, n_repeats bigint, cells array<string>, is_number array<boolean>, is_reference array<boolean>"
)

_CODECS = {"UTF-8": "utf-8", "ISO-8859-1": "latin-1"}
_LEGACY_WORKBOOK_MAGIC = b"\xd0\xcf\x11\xe0"
_CORRUPT_FILE_ERRORS = (
    ValueError,
    LookupError,
    EOFError,
    OSError,
    RuntimeError,
    BadZipFile,
    ParseError,
    OverflowError,
    csv.Error,
    struct.error,
    zlib.error,
    lzma.LZMAError,
)

# A chunk takes about 2 MB. A file of up to MAX_BUFFERED_CHUNKS chunks is buffered until it has decoded without errors.
CELLS_PER_CHUNK = 200_000
_CHARS_PER_CHUNK = 2 * 1024 * 1024
MAX_BUFFERED_CHUNKS = 8

# Python strings have a high memory overhead, so each chunk is parsed and converted to Arrow in smaller sub-chunks.
_CELLS_PER_PARSE_BATCH = 10_000

# Keep blocks small, because Spark's readers load thousands of rows at a time.
_BLOCK_BYTES = 32 * 1024
_BLOCKS_PER_CHUNK = 64
_BYTES_PER_BATCH = 8 * 1024 * 1024

# Each chunk allocates its own arrays, whose overhead far exceeds the cell data for tiny or unreadable files.
_CHUNKS_PER_BATCH = 1_000


class _ChunkMetadata(NamedTuple):
    """Column values shared by all rows of a chunk."""

    kind: str
    file_id: int | None
    portal: str
    release_id: str
    part: str | None = None
    member_name: str | None = None
    problem: str | None = None


class _Chunk(NamedTuple):
    """Equal-width rows, run-length encoded by ``n_repeats``, with cells and their type flags in flat arrays."""

    origin: _ChunkMetadata
    row_nos: np.ndarray
    n_repeats: np.ndarray
    cells: pa.StringArray
    is_number: np.ndarray
    is_reference: np.ndarray

    @classmethod
    def of_text(
        cls, origin: _ChunkMetadata, row_nos: Iterable[int], cells: Iterable[str]
    ) -> _Chunk:
        """Build a chunk of plain text rows, with no repeats and no type flags set."""
        row_no_array = np.array(row_nos, np.int64)
        cell_array = pa.array(cells, pa.string())
        return cls(
            origin,
            row_no_array,
            np.ones_like(row_no_array),
            cell_array,
            np.zeros(len(cell_array), bool),
            np.zeros(0, bool),
        )


@dataclass(frozen=True)
class Decoder:
    """Decodes files using their portals' ``layouts``, returning either all cells or only the layouts' fields.

    Files from other portals are decoded by file type, using the separator and sheet of ``otherwise``. ``split_bytes``
    limits both the size of a CSV that a single task parses and the workbook shared strings it keeps in memory. The keys
    of ``peaks`` are the portals and parts whose staff ids are sampled; see ``payglass.operators.heavy_hitters``.
    """

    layouts: Mapping[str, Layout]
    all_cells: bool = False
    otherwise: Layout = Layout("csv")
    split_bytes: int = 2**25
    peaks: Mapping[tuple[str, str], Accumulator] = field(default_factory=dict)
    sampling_step: int = 1

    def files(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decode whole files from ``file_bytes``, which continues in the next row when ``has_more`` is set."""

        def read_chunks(file: dict) -> Iterator[_Chunk]:
            for part_name in self._checked_layout(file, file["n_bytes"]).parts_in(
                file["release_id"]
            ):
                yield from self._table(file, part_name, file["opened"], file["n_bytes"])

        return self._decode(batches, read_chunks, is_whole_file=True)

    def tables(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decode one ``part`` of each archive or workbook, streaming it from its ``path``."""

        def read_chunks(file: dict) -> Iterator[_Chunk]:
            self._checked_layout(file, file["n_bytes"])
            yield from self._table(
                file, file["part"], partial(open_file, file["path"]), file["n_bytes"]
            )

        return self._decode(batches, read_chunks)

    def blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parse the ``BLOCKS`` emitted by an upstream task."""

        def read_chunks(block: dict) -> Iterator[_Chunk]:
            separator, text, *header = (cell or "" for cell in block["cells"])
            rows = _parse_csv_rows(io.StringIO(text, newline=""), separator)
            yield from self._rows(
                _build_chunk_metadata(block),
                header,
                zip(rows, repeat(1)),
                block["row_no"],
            )

        return self._decode(batches, read_chunks)

    def summaries(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a ``crossings`` column summarizing each CSV split's records for an unquoted and a quoted initial state."""
        summary_type = pa.list_(
            pa.struct(
                {
                    "first_record": pa.int64(),
                    "n_records": pa.int64(),
                    "ends_quoted": pa.bool_(),
                }
            )
        )

        def summarize_split(split: dict) -> list[tuple]:
            try:
                text = self._text_at(split)
            except _CORRUPT_FILE_ERRORS:
                return [(None, 0, False)] * 2
            with text.open() as file:
                offset, lines = read_lines_in_range(
                    file, split["start"], split["end"], text.may_have_mark
                )
            boundaries = crossings(lines, text.separator.encode(text.codec))
            return [
                (offset + int(starts[0]) if len(starts) else None, len(starts), quoted)
                for starts, quoted in boundaries
            ]

        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            yield batch.append_column(
                "crossings",
                pa.array(map(summarize_split, batch.to_pylist()), summary_type),
            )

    def ranges(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parse the whole records between ``start`` and ``end`` of each CSV split, numbering them from ``row_no``."""

        def read_chunks(split: dict) -> Iterator[_Chunk]:
            text = self._text_at(split)
            if split["is_cut_off"]:
                raise ValueError("unexpected end of data")
            with text.open() as file:
                file.seek(split["start"])
                lines = io.TextIOWrapper(
                    io.BytesIO(file.read(split["end"] - split["start"])),
                    text.codec,
                    newline="",
                )
            rows = _parse_csv_rows(lines, text.separator)
            yield from self._rows(
                _build_chunk_metadata(split),
                text.header,
                zip(rows, repeat(1)),
                split["row_no"],
            )

        return self._decode(batches, read_chunks)

    def _decode(
        self,
        batches: Iterable[pa.RecordBatch],
        read_chunks: Callable[[dict], Iterator[_Chunk]],
        is_whole_file: bool = False,
    ) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        pending: list[_Chunk] = []
        n_cells = n_bytes = 0
        input_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for work_item in _reassemble_files(input_rows) if is_whole_file else input_rows:
            for chunk in _catch_decode_errors(
                work_item, read_chunks(work_item), is_whole_file
            ):
                pending.append(chunk)
                n_cells = n_cells + len(chunk.cells) + len(chunk.row_nos)
                n_bytes = n_bytes + chunk.cells.nbytes
                if (
                    n_cells >= CELLS_PER_CHUNK
                    or n_bytes >= _BYTES_PER_BATCH
                    or len(pending) >= _CHUNKS_PER_BATCH
                ):
                    yield _to_arrow([*pending, *self._sampled_staff_ids(pending)])
                    pending, n_cells, n_bytes = [], 0, 0
                    # Arrow's memory pool retains freed pages, so worker memory would otherwise grow with each batch.
                    pa.default_memory_pool().release_unused()
        if pending:
            yield _to_arrow([*pending, *self._sampled_staff_ids(pending)])

    def _layout(self, portal: str) -> Layout:
        return self.layouts.get(portal, self.otherwise)

    def _checked_layout(self, file: dict, n_bytes: int) -> Layout:
        layout = self.layouts.get(file["portal"]) or replace(
            self.otherwise, file_type=file["file_type"]
        )
        if not n_bytes:
            raise ValueError("it is empty")
        if file["file_type"] != layout.file_type:
            raise ValueError(f"the portal publishes {layout.file_type}")
        return layout

    def _text_at(self, split: dict) -> _CsvText:
        separator = self._checked_layout(split, split["n_bytes"]).separator
        return _CsvText(
            partial(open_file, split["path"]), split["text_charset"], separator
        )

    def _table(
        self, file: dict, part_name: str, opened: Callable[[], BinaryIO], n_bytes: int
    ) -> Iterator[_Chunk]:
        layout = self._checked_layout(file, n_bytes)
        origin = _build_chunk_metadata(file)._replace(part=part_name)
        if layout.file_type == "csv":
            return self._csv_table(
                origin,
                _CsvText(opened, file["text_charset"], layout.separator),
                n_bytes,
            )
        if layout.file_type == "zip":
            archive = ZipFile(opened())
            pattern = layout.parts[part_name].member
            members = [
                m
                for m in archive.infolist()
                if re.search(pattern, m.filename) and not m.is_dir()
            ]
            if not members:
                raise ValueError(f"no member matches '{pattern}'")
            text = _CsvText(
                partial(archive.open, members[-1]), "ISO-8859-1", layout.separator
            )
            return self._csv_table(
                origin._replace(member_name=members[-1].filename),
                text,
                members[-1].file_size,
            )
        if layout.file_type not in ("xlsx", "ods"):
            raise ValueError("the file type is not supported")
        if opened().read(len(_LEGACY_WORKBOOK_MAGIC)) == _LEGACY_WORKBOOK_MAGIC:
            raise ValueError("it is a legacy .xls workbook; save it as .xlsx")
        if layout.file_type == "xlsx":
            return self._xlsx_table(origin, ZipFile(opened()), layout.sheet_no)
        row_runs = iter_ods_row_runs(ZipFile(opened()), layout.sheet_no)
        header_run = _read_header(row_runs)
        return self._rows(
            origin, header_run[0], chain([header_run], row_runs), is_sheet=True
        )

    def _csv_table(
        self, origin: _ChunkMetadata, text: _CsvText, n_bytes: int
    ) -> Iterator[_Chunk]:
        """Parse a small CSV directly. Split a large one into unparsed blocks, which is many times faster."""
        if n_bytes <= self.split_bytes:
            yield from self._rows(origin, text.header, zip(text.rows, repeat(1)))
            return
        blocks = iter_record_blocks(
            text.open(),
            text.separator.encode(text.codec),
            _BLOCK_BYTES,
            text.may_have_mark,
        )
        while chunk_blocks := list(islice(blocks, _BLOCKS_PER_CHUNK)):
            cells = [
                cell
                for _, data in chunk_blocks
                for cell in (text.separator, data.decode(text.codec), *text.header)
            ]
            yield _Chunk.of_text(
                origin._replace(kind=BLOCKS),
                [row_no for row_no, _ in chunk_blocks],
                cells,
            )

    def _xlsx_table(
        self, origin: _ChunkMetadata, workbook: ZipFile, sheet_no: int
    ) -> Iterator[_Chunk]:
        shared_strings = SharedStrings(workbook, self.split_bytes)
        rows = iter_xlsx_rows(workbook, sheet_no, shared_strings)
        header = shared_strings.spelt_out(_read_header(rows))
        yield from self._rows(
            origin, header, zip(chain([header], rows), repeat(1)), is_sheet=True
        )
        uncached_strings = zip(shared_strings.not_held(), repeat(1))
        while entries := [
            entry
            for entry, _ in islice(
                _take_chunk_rows(uncached_strings), max(1, CELLS_PER_CHUNK // 8)
            )
        ]:
            yield _Chunk.of_text(
                origin._replace(kind=STRINGS),
                [0] * len(entries),
                list(chain.from_iterable(entries)),
            )

    def _rows(
        self,
        origin: _ChunkMetadata,
        header: list[str],
        row_runs: Iterator[tuple[list[str], int]],
        row_no: int = 0,
        is_sheet: bool = False,
    ) -> Iterator[_Chunk]:
        """Chunk ``(row, repeat count)`` pairs, padding or truncating to the header width and selecting the needed cells."""
        width, positions = len(header), _resolve_field_positions(
            self._layout(origin.portal).parts[origin.part], header
        )

        def iter_sub_chunks(
            chunk_runs: Iterator[tuple[list[str], int]],
        ) -> Iterator[_Chunk]:
            nonlocal row_no
            while runs := list(
                islice(chunk_runs, max(1, _CELLS_PER_PARSE_BATCH // width))
            ):
                normalized_rows = (
                    row if len(row) == width else (row + [""] * width)[:width]
                    for row, _ in runs
                )
                if self.all_cells:
                    cells = list(chain.from_iterable(normalized_rows))
                else:
                    cells = [
                        row[pos] if pos < width else ""
                        for row in normalized_rows
                        for pos in positions
                    ]
                n_repeats = np.array([count for _, count in runs], np.int64)
                run_ends = row_no + np.cumsum(n_repeats)
                sub_chunk = _Chunk.of_text(
                    origin, run_ends - n_repeats, cells
                )._replace(n_repeats=n_repeats)
                yield _mark_cell_types(sub_chunk, cells) if is_sheet else sub_chunk
                row_no = int(run_ends[-1])

        rows_per_chunk = max(1, CELLS_PER_CHUNK // width)
        while sub_chunks := list(
            iter_sub_chunks(islice(_take_chunk_rows(row_runs), rows_per_chunk))
        ):
            yield _concat_chunks(sub_chunks)

    def _sampled_staff_ids(self, chunks: list[_Chunk]) -> Iterator[_Chunk]:
        """Yield a threshold sample of a batch's staff ids, and add each table's top id count to its peak accumulator."""
        ids_by_table = defaultdict(list)
        for chunk in chunks:
            kind, _, portal, release_id, part, *_ = chunk.origin
            if kind == ROWS and (portal, part) in self.peaks:
                field_names = list(self.layouts[portal].parts[part].fields)
                id_indices = np.flatnonzero(chunk.row_nos) * len(
                    field_names
                ) + field_names.index(STAFF_ID)
                ids_by_table[portal, release_id, part].append(
                    chunk.cells.take(id_indices).drop_null()
                )
        rng = np.random.default_rng(
            [chunks[0].origin.file_id % 2**64, chunks[0].row_nos[0]]
        )
        for (portal, release_id, part), ids in ids_by_table.items():
            value_counts = pc.value_counts(pa.chunked_array(ids))
            counts = value_counts.field("counts").to_numpy()
            self.peaks[portal, part].add(int(counts.max(initial=0)))
            sampled_indices = np.flatnonzero(
                counts > rng.random(len(counts)) * self.sampling_step
            )
            if len(sampled_indices):
                origin = _ChunkMetadata(STAFF_IDS, None, portal, release_id, part)
                sample = _Chunk.of_text(
                    origin,
                    [0] * len(sampled_indices),
                    value_counts.field("values").take(sampled_indices),
                )
                yield sample._replace(
                    n_repeats=np.maximum(counts[sampled_indices], self.sampling_step)
                )


class _CsvText:
    """A CSV input with its header parsed. The separator defaults to the most frequent candidate in the header line."""

    def __init__(
        self, opened: Callable[[], BinaryIO], charset: str | None, separator: str | None
    ):
        charset = (charset or "UTF-8").upper()
        if charset not in _CODECS:
            raise ValueError(f"charset {charset} is not supported")
        self.open = opened
        self.codec = _CODECS[charset]
        self.may_have_mark = charset == "UTF-8"
        lines = io.TextIOWrapper(
            opened(), "utf-8-sig" if self.may_have_mark else self.codec, newline=""
        )
        first_line = next((line for line in lines if line.strip("\r\n")), "")
        self.separator = separator or max(SEPARATORS, key=first_line.count)
        rows = _parse_csv_rows(chain([first_line], lines), self.separator)
        self.header = _read_header(rows)
        self.rows = chain([self.header], rows)


def _reassemble_files(slices: Iterator[dict]) -> Iterator[dict]:
    """Yield each file with its size and an opener that stays valid until the next file is requested.

    Files with several slices are spooled to Spark's local disk, because archives require random access.
    """
    local_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    for file in slices:
        data = file["file_bytes"] or b""
        if not file.get("has_more"):
            yield file | {"n_bytes": len(data), "opened": partial(io.BytesIO, data)}
            continue
        with TemporaryFile(dir=local_dir) as spool:
            spool.write(data)
            while file["has_more"]:
                file = next(slices)
                spool.write(file["file_bytes"])
            # Flush here so that a full disk fails the task instead of being reported as a corrupt file.
            spool.flush()
            yield file | {
                "n_bytes": spool.tell(),
                "opened": partial(reader_of, pa.PythonFile(spool, "r")),
            }


def _catch_decode_errors(
    work_item: dict, chunks: Iterator[_Chunk], is_whole_file: bool
) -> Iterator[_Chunk]:
    """Yield the chunks, converting a decoding failure into an error row.

    The error row is of kind ``RETRACTED`` if other output for the file may already have been emitted.
    """
    is_only_output = is_whole_file
    try:
        buffered = list(islice(chunks, MAX_BUFFERED_CHUNKS))
        is_only_output = False
        while buffered:
            yield buffered.pop(0)
        yield from chunks
    except _CORRUPT_FILE_ERRORS as error:
        file_type = work_item.get(
            "file_type", "zip" if work_item.get("member_name") else "csv"
        )
        origin = _ChunkMetadata(
            ROWS if is_only_output else RETRACTED,
            work_item["file_id"],
            work_item["portal"],
            work_item["release_id"],
        )
        problem = f"unreadable {file_type} file: {error}"
        yield _Chunk.of_text(
            origin._replace(problem=problem), [work_item.get("row_no", 0)], []
        )


def _take_chunk_rows(
    row_runs: Iterator[tuple[list[str], int]],
) -> Iterator[tuple[list[str], int]]:
    """Yield rows until the chunk's character limit is reached, regardless of cell count. Separators count too."""
    n_chars = 0
    for run in row_runs:
        yield run
        n_chars += sum(map(len, run[0]), len(run[0]))
        if n_chars >= _CHARS_PER_CHUNK:
            return


def _parse_csv_rows(lines: Iterable[str], separator: str) -> Iterator[list[str]]:
    return filter(None, csv.reader(lines, delimiter=separator, strict=True))


def _read_header(rows: Iterator):
    header = next(rows, None)
    if header is None:
        raise ValueError("the header row is missing")
    return header


def _resolve_field_positions(part: TableSpec, header: list[str]) -> list[int]:
    column_names = [name.lower() for name in header]
    missing = [
        column
        for column in part.fields.values()
        if isinstance(column, str) and column.lower() not in column_names
    ]
    if missing:
        raise ValueError(f"the header lacks {', '.join(missing)}")
    return [
        column_names.index(column.lower()) if isinstance(column, str) else column
        for column in part.fields.values()
    ]


def _build_chunk_metadata(item: dict) -> _ChunkMetadata:
    return _ChunkMetadata(
        ROWS,
        item["file_id"],
        item["portal"],
        item["release_id"],
        item.get("part"),
        item.get("member_name"),
    )


def _mark_cell_types(chunk: _Chunk, cells: list[str]) -> _Chunk:
    """Flag the numeric cells and shared string references in a spreadsheet chunk."""
    cell_types = list(map(type, cells))
    chunk = chunk._replace(
        is_number=np.array([cell_type is NumericCell for cell_type in cell_types], bool)
    )
    if SharedStringRef not in cell_types:
        return chunk
    is_reference = np.array([cell_type is SharedStringRef for cell_type in cell_types])
    return chunk._replace(
        origin=chunk.origin._replace(kind=CODED_ROWS), is_reference=is_reference
    )


def _concat_chunks(chunks: list[_Chunk]) -> _Chunk:
    """Concatenate consecutive chunks of a table. The result is of kind ``CODED_ROWS`` if any input is."""
    if len(chunks) == 1:
        return chunks[0]
    origins, row_nos, n_repeats, cells, is_number, is_reference = zip(*chunks)
    coded_origins = [origin for origin in origins if origin.kind == CODED_ROWS]
    if coded_origins:
        is_reference = [
            np.pad(flags, (0, len(chunk_cells) - len(flags)))
            for flags, chunk_cells in zip(is_reference, cells)
        ]
    return _Chunk(
        (coded_origins or origins)[0],
        np.concatenate(row_nos),
        np.concatenate(n_repeats),
        pa.concat_arrays(cells),
        np.concatenate(is_number),
        np.concatenate(is_reference),
    )


def _to_arrow(chunks: list[_Chunk]) -> pa.RecordBatch:
    origins, row_nos, n_repeats, cells, is_number, is_reference = zip(*chunks)
    n_rows = list(map(len, row_nos))
    chunk_indices = np.repeat(np.arange(len(chunks)), n_rows)

    def to_list_array(chunk_arrays: tuple, values: pa.Array | np.ndarray) -> pa.Array:
        widths = np.repeat(
            [len(array) // n for array, n in zip(chunk_arrays, n_rows)], n_rows
        )
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(widths)), pa.int32()), values
        )

    flat_cells = pa.concat_arrays(cells)
    metadata_columns = {
        name: pa.array(values, pa.int64() if name == "file_id" else pa.string()).take(
            chunk_indices
        )
        for name, values in zip(_ChunkMetadata._fields, zip(*origins))
    }
    return pa.record_batch(
        {
            **metadata_columns,
            "row_no": np.concatenate(row_nos),
            "n_repeats": np.concatenate(n_repeats),
            "cells": to_list_array(
                cells, pc.if_else(pc.equal(flat_cells, ""), None, flat_cells)
            ),
            "is_number": to_list_array(is_number, np.concatenate(is_number)),
            "is_reference": to_list_array(is_reference, np.concatenate(is_reference)),
        }
    )
