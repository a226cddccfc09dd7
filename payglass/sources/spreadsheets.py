"""Stream the rows of one sheet from an Excel or OpenDocument workbook; Spark has no reader for either format.

Memory use does not grow with sheet size, repeat counts or the shared string table. A repeated row is emitted once with
its count, and an uncached string is emitted as a reference. Spark later explodes the repeats and joins the references.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from itertools import islice
from sys import getsizeof
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from zipfile import ZipFile

_OFFICE_NS = "{urn:oasis:names:tc:opendocument:xmlns:office:1.0}"
_TABLE_NS = "{urn:oasis:names:tc:opendocument:xmlns:table:1.0}"
_TEXT_NS = "{urn:oasis:names:tc:opendocument:xmlns:text:1.0}"
_ODS_NUMBER_TYPES = ("float", "currency", "percentage")
_ODS_WHITE_SPACE = {f"{_TEXT_NS}tab": "\t", f"{_TEXT_NS}line-break": "\n"}
_ODS_SHEET = f"{_TABLE_NS}table"
_ODS_ROW = f"{_TABLE_NS}table-row"
_ODS_PARAGRAPH = f"{_TEXT_NS}p"
_ODS_SPACES = f"{_TEXT_NS}s"
_ODS_VALUE_TYPE = f"{_OFFICE_NS}value-type"
_ODS_CELL_REPEATS = f"{_TABLE_NS}number-columns-repeated"
_SHARED_STRINGS_PATH = "xl/sharedStrings.xml"

# Neither format allows a sheet to exceed these dimensions.
_MAX_COLUMNS = 16_384
_MAX_ROWS = 2**24

# A few bytes of repeat counts can expand one row beyond any task's memory. Such files are treated as corrupt.
_MAX_CHARS_PER_ROW = 2**28


class NumericCell(str):
    """The raw text of a numeric cell, as stored in the file."""


class SharedStringRef(str):
    """An index into the workbook's shared string table, used in place of a cell's text."""


class SharedStrings:
    """A workbook's shared string table, with the first ``max_cache_bytes`` cached in memory.

    Writers list strings in order of first use, so the common ones end up in the cache. For the rest, a bitmap records
    which are empty.
    """

    def __init__(self, workbook: ZipFile, max_cache_bytes: int):
        self._workbook = workbook
        self._held = []
        self._empty = bytearray()
        self._n_strings = 0
        for index, text in enumerate(self._read()):
            max_cache_bytes -= getsizeof(text)
            if max_cache_bytes >= 0:
                self._held.append(text)
            elif not text:
                self._empty.extend(bytes(index // 8 + 1 - len(self._empty)))
                self._empty[-1] |= 1 << index % 8
            self._n_strings += 1

    def __getitem__(self, index: int) -> str:
        """Return the string if it is cached or empty, otherwise a ``SharedStringRef``."""
        if 0 <= index < len(self._held):
            return self._held[index]
        if not 0 <= index < self._n_strings:
            raise IndexError(f"shared string {index} is missing")
        is_empty = (
            index // 8 < len(self._empty) and self._empty[index // 8] >> index % 8 & 1
        )
        return "" if is_empty else SharedStringRef(index)

    def not_held(self) -> Iterator[list[str]]:
        """Re-read the workbook and yield the index and text of each string that a ``SharedStringRef`` may point to."""
        if len(self._held) < self._n_strings:
            uncached = islice(enumerate(self._read()), len(self._held), None)
            yield from ([str(index), text] for index, text in uncached if text)

    def spelt_out(self, cells: list[str]) -> list[str]:
        """Resolve the references in one row. Used for headers, whose column names are needed immediately."""
        refs = {cell for cell in cells if isinstance(cell, SharedStringRef)}
        text_by_ref = dict(
            islice((entry for entry in self.not_held() if entry[0] in refs), len(refs))
        )
        return [
            text_by_ref[cell] if isinstance(cell, SharedStringRef) else cell
            for cell in cells
        ]

    def _read(self) -> Iterator[str]:
        if _SHARED_STRINGS_PATH in self._workbook.namelist():
            yield from map(
                _xlsx_text, _iter_elements(self._workbook, _SHARED_STRINGS_PATH, "}si")
            )


def iter_xlsx_rows(
    workbook: ZipFile, sheet_no: int, shared_strings: SharedStrings
) -> Iterator[list[str]]:
    """Yield the non-empty rows of a sheet, without trailing empty cells."""
    sheets = fromstring(workbook.read("xl/workbook.xml")).findall("{*}sheets/{*}sheet")
    if sheet_no >= len(sheets):
        raise ValueError(f"sheet {sheet_no + 1} is missing")
    rel_id = {
        name.rpartition("}")[2]: value for name, value in sheets[sheet_no].items()
    }["id"]
    relationships = fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    targets = {rel.get("Id"): rel.get("Target", "") for rel in relationships}
    for row in _iter_elements(
        workbook, posixpath.normpath(posixpath.join("/xl", targets[rel_id]))[1:], "}row"
    ):
        cells: list[str] = []
        position = -1
        for cell in row:
            position = (
                _parse_column_index(cell.get("r")) if cell.get("r") else position + 1
            )
            _set_cells(cells, position, _xlsx_value(cell, shared_strings))
        if cells:
            yield cells


def iter_ods_row_runs(
    workbook: ZipFile, sheet_no: int
) -> Iterator[tuple[list[str], int]]:
    """Yield each non-empty row of a sheet with its repeat count. Empty runs are skipped without being expanded."""
    sheets_read = 0
    for element in _iter_elements(
        workbook, "content.xml", _ODS_ROW, container=_ODS_SHEET
    ):
        if element.tag == _ODS_SHEET:
            sheets_read += 1
        elif sheets_read == sheet_no:
            _check_repeat_limit(
                sum(
                    abs(int(space.get(f"{_TEXT_NS}c", 1)))
                    for space in element.iter(_ODS_SPACES)
                )
            )
            cells: list[str] = []
            position = 0
            for cell in element:
                n_repeats = int(cell.get(_ODS_CELL_REPEATS, 1))
                _set_cells(cells, position, _ods_value(cell), n_repeats)
                position += n_repeats
            n_repeats = (
                int(element.get(f"{_TABLE_NS}number-rows-repeated", 1)) if cells else 0
            )
            if n_repeats > _MAX_ROWS:
                raise ValueError("a row lies outside the sheet")
            if n_repeats > 0:
                _check_repeat_limit(sum(map(len, cells)))
                yield cells, n_repeats
    if sheets_read <= sheet_no:
        raise ValueError(f"sheet {sheet_no + 1} is missing")


def _iter_elements(
    workbook: ZipFile, member: str, tag_suffix: str, container: str | None = None
) -> Iterator[Element]:
    """Yield each matching element and each ``container`` once fully parsed, then prune it from the tree."""

    def drain_completed(parent: Element, is_open: bool) -> Iterator[Element]:
        n_completed = max(len(parent) - is_open, 0)
        for index, child in enumerate(parent):
            is_match = child.tag.endswith(tag_suffix)
            if not is_match:
                yield from drain_completed(child, is_open=index == n_completed)
            if index < n_completed and (is_match or child.tag == container):
                yield child
        del parent[:n_completed]

    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with workbook.open(member) as stream:
        while data := stream.read(1 << 16):
            parser.feed(data)
            yield from drain_completed(document, is_open=True)
    parser.close()
    yield from drain_completed(document, is_open=False)


def _check_repeat_limit(n_chars: int) -> None:
    if n_chars > _MAX_CHARS_PER_ROW:
        raise ValueError(f"the repeats in a row stand for {n_chars} characters")


def _set_cells(cells: list[str], position: int, value: str, n_repeats: int = 1) -> None:
    if not value:
        return
    if position + n_repeats > _MAX_COLUMNS:
        raise ValueError("a cell lies outside the sheet")
    if position == len(cells) and n_repeats == 1:
        cells.append(value)
    else:
        cells.extend([""] * (position - len(cells)))
        cells[position : position + n_repeats] = [value] * n_repeats


def _parse_column_index(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = column_no * 26 + int(letter, 36) - 9
    return column_no - 1


def _xlsx_text(item: Element) -> str:
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return item[0].text or ""
    return "".join(
        node.text or ""
        for node in [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    )


def _xlsx_value(cell: Element, shared_strings: SharedStrings) -> str:
    cell_type = cell.get("t", "n")
    for child in cell:
        if child.tag.endswith("}is"):
            return _xlsx_text(child)
        if child.tag.endswith("}v") and child.text:
            if cell_type == "s":
                return shared_strings[int(child.text)]
            return NumericCell(child.text) if cell_type == "n" else child.text
    return ""


def _ods_text(element: Element) -> str:
    if element.tag == _ODS_SPACES:
        return " " * int(element.get(f"{_TEXT_NS}c", 1))
    if element.tag in _ODS_WHITE_SPACE:
        return _ODS_WHITE_SPACE[element.tag]
    return (element.text or "") + "".join(
        [_ods_text(child) + (child.tail or "") for child in element]
    )


def _ods_value(cell: Element) -> str:
    if cell.get(_ODS_VALUE_TYPE) in _ODS_NUMBER_TYPES:
        return NumericCell(cell.get(f"{_OFFICE_NS}value", ""))
    return "\n".join(
        [_ods_text(child) for child in cell if child.tag == _ODS_PARAGRAPH]
    )
