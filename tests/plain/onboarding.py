"""Reference implementation that loads a new portal's latest release row by row from a given column mapping."""

import io
import zipfile
from collections import defaultdict

from tests.plain import files
from tests.plain.basics import parse_amount, current, from_json


def first_payroll(
    landed_files, portal, name_col, agency_col, label_col, flag_col, pay_col
):
    portal_files = [file for file in landed_files if file["portal"] == portal]
    release_id = max(file["release_id"] for file in portal_files)
    latest_files = current(
        [f for f in portal_files if f["release_id"] == release_id],
        ["file_name"],
        ["landed_at", "file_id"],
    )
    rows = [row for file in latest_files for row in _rows(file)]
    decimal_mark = max(
        ",.",
        key=lambda mark: sum(
            _parse_amount(row.get(pay_col), mark) is not None for row in rows
        ),
    )
    payments = [
        (
            (row.get(agency_col) or portal, row.get(name_col)),
            _parse_amount(row.get(pay_col), decimal_mark),
        )
        for row in rows
    ]
    if label_col and flag_col:
        totals = defaultdict(int)
        for row, (staff_key, amount) in zip(rows, payments):
            is_annual = any(
                keyword in (row.get(label_col) or "")
                for keyword in ("DECIMO TERCEIRO", "13", " FER")
            )
            totals[staff_key] += (
                (amount or 0)
                if row.get(flag_col) in tuple("VvCc") and not is_annual
                else 0
            )
        payments = [
            (staff_key, total)
            for staff_key, total in totals.items()
            if staff_key[1] is not None
        ]
    constant_fields = {
        "portal": portal,
        "release_id": release_id,
        "acronym": "",
        "agency_domain": portal,
    }
    return [
        constant_fields
        | {
            "agency": agency,
            "staff_name": staff_name,
            "monthly_pay": None if amount is None else float(amount) * 10 / 9,
        }
        for (agency, staff_name), amount in payments
    ]


def _parse_amount(cell, decimal_mark):
    if isinstance(cell, (files.NumberCell, int, float)):
        return float(cell)
    amount = None if isinstance(cell, _JsonText) else parse_amount(cell, decimal_mark)
    return amount if amount is None else float(amount)


class _JsonText(str):
    pass


def _rows(file):
    try:
        return list(_read(file))
    except Exception:
        return []


def _read(file):
    data = file["file_bytes"]
    file_type = file["file_type"]
    charset = file["text_charset"] or "UTF-8"
    if file_type == "json":
        for record in from_json(data.decode(charset))["data"]:
            fields = record.items() if isinstance(record, dict) else ()
            yield {
                key.upper(): _JsonText(cell) if isinstance(cell, str) else cell
                for key, cell in reversed(fields)
            }
        return
    if file_type in ("xlsx", "ods"):
        header, *rows = files.read_sheet_rows(
            zipfile.ZipFile(io.BytesIO(data)), file_type, ods_sheet=0
        )
    else:
        archive = file_type == "zip" and zipfile.ZipFile(io.BytesIO(data))
        text = (
            archive.read(archive.namelist()[-1]).decode("latin-1")
            if archive
            else data.decode(charset)
        )
        text = text.removeprefix("\N{BYTE ORDER MARK}")
        header, *rows = files.parse_csv_rows(
            text, max(";,\t|", key=text.lstrip("\r\n").partition("\n")[0].count)
        )
    for row in rows:
        yield {
            key.upper(): cell or None
            for key, cell in reversed(list(zip(header, row + [""] * len(header))))
        }
