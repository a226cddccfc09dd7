"""Find CSV record boundaries without a full parse, so that one file can be split across many tasks.

A line break ends a record unless it is inside quotes. Only odd-length runs of quotes change the quote state. A run at
the start of a cell toggles it, and any other run can only close a quote, since a quote inside an unquoted cell is a
literal character. A range of whole lines can therefore be scanned for both possible initial states before the actual
state is known. The input must use an ASCII-compatible charset, such as UTF-8 or ISO-8859-1.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

_LINE_BREAK = re.compile(rb"[\r\n]")
_BYTES_PER_READ = 1 << 22

# Spark cannot hold a much larger row, and a record of this size indicates an unterminated quote.
_MAX_RECORD_BYTES = 1 << 30

# Beyond this size, keep buffering a record only after checking that its open quote closes.
_LONG_RECORD_BYTES = 1 << 21


class RecordBoundaries(NamedTuple):
    """Record start offsets within a range of lines, and whether the range ends inside quotes."""

    record_starts: np.ndarray
    ends_quoted: bool


def crossings(
    lines: bytes, separator: bytes
) -> tuple[RecordBoundaries, RecordBoundaries]:
    """Return the record boundaries for an unquoted and a quoted initial state, in that order.

    ``lines`` must begin at the start of a line. Blank lines do not count as records.
    """
    data = np.frombuffer(b"\n" * len(separator) + lines, np.uint8)
    is_line_break = (data == ord("\n")) | (data == ord("\r"))
    line_starts = np.flatnonzero(is_line_break[:-1] & ~is_line_break[1:]) + 1

    quote_offsets = np.flatnonzero(data == ord('"'))
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-1) > 1)
    odd_run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    separator_matches = [
        data[odd_run_offsets - lag] == byte
        for lag, byte in enumerate(reversed(separator), 1)
    ]
    is_toggle = is_line_break[odd_run_offsets - 1] | np.logical_and.reduce(
        separator_matches
    )

    n_runs = np.arange(len(odd_run_offsets) + 1)
    last_closing_run = np.maximum.accumulate(
        np.where(np.append(True, is_toggle), 0, n_runs)
    )
    n_runs_before = np.searchsorted(odd_run_offsets, line_starts)

    def find_boundaries(starts_quoted: bool) -> RecordBoundaries:
        is_quoted_after = (
            n_runs - last_closing_run + (starts_quoted & (last_closing_run == 0))
        ) % 2 == 1
        return RecordBoundaries(
            line_starts[~is_quoted_after[n_runs_before]] - len(separator),
            bool(is_quoted_after[-1]),
        )

    return find_boundaries(False), find_boundaries(True)


def read_lines_in_range(
    file: BinaryIO, start: int, end: int, skip_bom: bool
) -> tuple[int, bytes]:
    """Return the offset and bytes of the whole lines that start in a byte range. ``skip_bom`` strips a leading BOM."""
    offset = file.seek(max(start - 1, 0))
    parts = [file.read(end - offset)]
    first_break = _LINE_BREAK.search(parts[0], 0, len(parts[0]) - 1)
    if start and not first_break:
        return end, b""
    while parts[-1] and parts[-1][-1] not in b"\r\n":
        data = file.read(1 << 16)
        line_end = _LINE_BREAK.search(data)
        parts.append(data[: line_end.end()] if line_end else data)
    lines = b"".join(parts)
    n_skipped = (
        first_break.end()
        if start
        else len(BOM_UTF8) * (skip_bom and lines.startswith(BOM_UTF8))
    )
    return offset + n_skipped, lines[n_skipped:]


def iter_record_blocks(
    stream: BinaryIO, separator: bytes, n_bytes: int, skip_bom: bool
) -> Iterator[tuple[int, bytes]]:
    """Split a sequential CSV stream into blocks of whole records, yielding ``(preceding record count, block)``."""
    buffer = stream.read(len(BOM_UTF8)).removeprefix(BOM_UTF8 * skip_bom)
    n_records_before = 0
    lookahead_threshold = _LONG_RECORD_BYTES
    while data := stream.read(max(_BYTES_PER_READ, len(buffer))):
        buffer += data
        starts, ends_quoted = crossings(buffer, separator)[0]
        if len(starts) > 1:
            split_indices = np.union1d(
                np.unique(starts // n_bytes, return_index=True)[1], len(starts) - 1
            ).tolist()
            for start_idx, end_idx in zip(split_indices, split_indices[1:]):
                yield n_records_before + start_idx, buffer[
                    starts[start_idx] : starts[end_idx]
                ]
            buffer = buffer[starts[-1] :]
            n_records_before = n_records_before + len(starts) - 1
        if len(buffer) > _MAX_RECORD_BYTES:
            raise ValueError(f"a record does not end within {_MAX_RECORD_BYTES} bytes")
        if (
            len(buffer) > lookahead_threshold
            and ends_quoted
            and not buffer.endswith(b'"')
        ):
            _check_quote_closes(stream)
            # Seeking backward in an archive decompresses it again, so back off to limit seeks when many records are long.
            lookahead_threshold = 2 * len(buffer)
    yield n_records_before, buffer


def _check_quote_closes(stream: BinaryIO) -> None:
    """Look ahead from inside quotes for an unescaped quote, then restore the stream position. Raise if there is none."""
    start, unescaped = stream.tell(), b""
    while b'"' not in unescaped[:-1] and (data := stream.read(_BYTES_PER_READ)):
        unescaped = (unescaped[-1:] + data).replace(b'""', b"")
    if b'"' not in unescaped:
        raise ValueError("unexpected end of data")
    stream.seek(start)
