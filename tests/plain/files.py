"""Reference readers that load release files entirely into memory."""

import csv
import io
import re
import zipfile
from xml.dom import minidom

from tests.plain.basics import from_json

# Each portal's file type, delimiter, decimal mark and required columns.
FORMATS = {
    "gov.test": ("zip", ";", ",", []),
    "es.gov.test": ("csv", ",", ",", []),
    "mg.gov.test": ("csv", ";", ",", []),
    "sp.gov.test": ("csv", ";", ",", ["NOME"]),
    "pe.gov.test": ("csv", ";", ".", []),
    "pr.gov.test": ("zip", ";", ".", []),
    "pa.gov.test": ("json", None, None, []),
    "ms.gov.test": ("json", None, None, []),
    "ro.gov.test": ("xlsx", None, ",", []),
    "contas.tc.test": ("csv", ",", ",", ["COMPETENCIA", "DESCRICAOEVENTO"]),
    "foro.jus.test": ("ods", None, ",", ["NOME", "TIPO", "VALOR"]),
    "corp.test": (
        "csv",
        ",",
        ".",
        ["NOME", "REMUNERACAO_MENSAL_MEDIA", "ORGAO", "SIGLA", "DOMINIO"],
    ),
}


class NumberCell(str):
    pass


def read(file):
    """Return a file's tables as ``(member name, upper-cased header, rows)`` tuples, or None if it is unreadable."""
    try:
        return _read(file)
    except Exception:
        return None


def _read(file):
    file_type, delimiter, _, required_columns = FORMATS.get(
        file["portal"], (file["file_type"], ";", ",", [])
    )
    data = file["file_bytes"]
    assert data and file_type == file["file_type"]
    if file_type == "json":
        records = from_json(data.decode(file["text_charset"] or "UTF-8"))["data"]
        assert isinstance(records, list)
        return [(None, [], records)]
    if file_type == "csv":
        raw_tables = [
            (
                None,
                parse_csv_rows(
                    data.decode(file["text_charset"] or "UTF-8").removeprefix("\ufeff"),
                    delimiter,
                ),
            )
        ]
    else:
        archive = zipfile.ZipFile(io.BytesIO(data))
        if file_type == "zip":
            members = _select_members(file, archive.namelist())
            raw_tables = [
                (name, parse_csv_rows(archive.read(name).decode("latin-1"), ";"))
                for name in members
            ]
        else:
            raw_tables = [(None, read_sheet_rows(archive, file_type))]
    tables = []
    for name, (header, *rows) in raw_tables:
        header = [cell.upper() for cell in header]
        assert set(required_columns) <= set(header)
        normalized_rows = [
            [row[i] or None if i < len(row) else None for i in range(len(header))]
            for row in rows
        ]
        tables.append((name, header, normalized_rows))
    return tables


def _select_members(file, names):
    if file["portal"] != "gov.test":
        return [names[-1]]
    pay_members = [name for name in names if "Remuneracao" in name]
    return [
        pay_members[-1],
        [name for name in names if "Cadastro" in name and name not in pay_members][-1],
    ]


def parse_csv_rows(text, delimiter):
    return [
        row
        for row in csv.reader(
            io.StringIO(text, newline=""), delimiter=delimiter, strict=True
        )
        if row
    ]


def read_sheet_rows(archive, file_type, ods_sheet=2):
    rows = _read_xlsx(archive) if file_type == "xlsx" else _read_ods(archive, ods_sheet)
    for row in rows:
        while row and not row[-1]:
            row.pop()
    return [row for row in rows if row]


def _node_text(node):
    if node.nodeType == node.TEXT_NODE:
        return node.data
    if node.tagName == "text:s":
        return " " * int(node.getAttribute("text:c") or 1)
    return "".join(map(_node_text, node.childNodes))


def _read_xlsx(archive):
    def find_elements(member, tag_name):
        return minidom.parseString(archive.read(member)).getElementsByTagName(tag_name)

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    rel_targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = (
        list(map(_node_text, find_elements("xl/sharedStrings.xml", "si")))
        if "xl/sharedStrings.xml" in archive.namelist()
        else []
    )
    rows = []
    for row in find_elements(f"xl/{rel_targets[sheet_rel_id]}", "row"):
        cells = [""] * 26
        for cell in row.getElementsByTagName("c"):
            convert = {
                "s": lambda text: shared_strings[int(text)],
                "inlineStr": str,
            }.get(cell.getAttribute("t"), NumberCell)
            cells[ord(re.sub("[0-9]", "", cell.getAttribute("r"))) - ord("A")] = (
                convert(_node_text(cell))
            )
        rows.append(cells)
    return rows


def _read_ods(archive, sheet_index):
    sheet = minidom.parseString(archive.read("content.xml")).getElementsByTagName(
        "table:table"
    )[sheet_index]
    rows = []
    for row in sheet.getElementsByTagName("table:table-row"):
        cells = []
        for cell in row.childNodes:
            value = NumberCell(cell.getAttribute("office:value")) or _node_text(cell)
            cells += [value] * int(
                cell.getAttribute("table:number-columns-repeated") or 1
            )
        if any(cells):
            rows += [cells] * int(row.getAttribute("table:number-rows-repeated") or 1)
    return rows
