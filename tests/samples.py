"""Builders for small release files, pages and invites. All people, amounts and text are synthetic test data."""

import csv
import io
import zipfile
from itertools import count

from tests.support import parse_utc

_ids = count(1)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_ODF_NS_PREFIX = "urn:oasis:names:tc:opendocument:xmlns"


def portal(name, fixed_agency=None, fixed_acronym=None):
    metadata = {"jurisdiction": "State", "portal_url": f"https://{name}/"}
    return {
        "portal": name,
        **metadata,
        "fixed_agency": fixed_agency,
        "fixed_acronym": fixed_acronym,
    }


def agency(portal_name, name="HEALTH", acronym="sesa"):
    return {
        "portal": portal_name,
        "agency": name,
        "acronym": acronym,
        "agency_domain": f"{acronym}.{portal_name}",
    }


def listing(portal_name, body, fetched_at="2024-03-01", status=200):
    page = {
        "page_id": next(_ids),
        "portal": portal_name,
        "page_kind": "listing",
        "page_url": "/",
    }
    return {
        **page,
        "fetched_at": parse_utc(fetched_at),
        "http_status": status,
        "page_body": body,
    }


def banner_listing(month, fetched_at="2024-03-01", status=200):
    return listing(
        "mg.gov.test", f"<strong>Período:</strong> {month}", fetched_at, status
    )


def probe(portal_name, month, status=200, probed_at="2024-03-10", **extra_fields):
    request = {
        "probe_id": next(_ids),
        "portal": portal_name,
        "pay_month": parse_utc(f"{month}-01").date(),
    }
    return {
        **request,
        "probed_at": parse_utc(probed_at),
        "http_status": status,
        **extra_fields,
    }


def release_file(
    portal_name, release_id, data, name="a.csv", landed_at="2024-03-01", charset=None
):
    file = {
        "file_id": next(_ids),
        "portal": portal_name,
        "release_id": release_id,
        "file_name": name,
    }
    file_type = name.rpartition(".")[2]
    return {
        **file,
        "file_type": file_type,
        "text_charset": charset,
        "landed_at": parse_utc(landed_at),
        "file_bytes": data,
    }


def csv_bytes(rows, separator=";", header=(), width=26):
    """Build a CSV from ``{position: cell}`` rows. Other cells hold a filler amount to expose wrong column indexes."""
    buffer = io.StringIO()
    lines = [[dict(header).get(position, f"C{position}") for position in range(width)]]
    lines += [[row.get(position, "7") for position in range(width)] for row in rows]
    csv.writer(buffer, delimiter=separator).writerows(lines)
    return buffer.getvalue().encode()


def mg_file(
    release_id, salaries, name="a.csv", landed_at="2024-03-01", agency_name="HEALTH"
):
    rows = [
        {1: staff_name, 6: agency_name, 9: salary, 16: ""}
        for staff_name, salary in salaries.items()
    ]
    return release_file("mg.gov.test", release_id, csv_bytes(rows), name, landed_at)


def zip_bytes(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def xlsx_bytes(rows_xml, shared_strings_xml=""):
    """Build an XLSX workbook whose first sheet is stored in ``sheet2.xml``."""
    sheets = '<sheets><sheet name="Pay" sheetId="7" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets>'
    relationships = '<Relationship Id="a" Target="worksheets/sheet1.xml"/>'
    relationships += '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/>'
    return zip_bytes(
        {
            "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{sheets}</workbook>',
            "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
            "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"/>',
            "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        }
    )


def xlsx_row(*cells):
    cells_xml = (
        (
            f'<c t="inlineStr"><is><t>{c}</t></is></c>'
            if isinstance(c, str)
            else f"<c><v>{c}</v></c>"
        )
        for c in cells
    )
    return f"<row>{''.join(cells_xml)}</row>"


def ods_bytes(rows_xml, sheets_before=2):
    namespaces = " ".join(
        f'xmlns:{name}="{_ODF_NS_PREFIX}:{name}:1.0"'
        for name in ("office", "table", "text")
    )
    sheets = (
        f"<table:table>{ods_row('decoy')}</table:table>" * sheets_before
        + f"<table:table>{rows_xml}</table:table>"
    )
    return zip_bytes(
        {
            "content.xml": f"<office:document-content {namespaces}>{sheets}</office:document-content>"
        }
    )


def ods_row(*cells, repeats=1, tail=""):
    cells_xml = (
        (
            f"<table:table-cell><text:p>{cell}</text:p></table:table-cell>"
            if isinstance(cell, str)
            else f'<table:table-cell office:value-type="float" office:value="{cell}"><text:p>R$</text:p></table:table-cell>'
        )
        for cell in cells
    )
    return f'<table:table-row table:number-rows-repeated="{repeats}">{"".join(cells_xml)}{tail}</table:table-row>'


def calendar_text(*lines):
    return "\r\n".join(
        ["BEGIN:VCALENDAR", "BEGIN:VEVENT", *lines, "END:VEVENT", "END:VCALENDAR", ""]
    )


def invite(payload, received_at="2024-01-10", encoding="plain"):
    return {
        "invite_id": next(_ids),
        "received_at": parse_utc(received_at),
        "transfer_encoding": encoding,
        "payload": payload,
    }


def meeting_invite(
    uid,
    sequence,
    *participants,
    received_at="2024-01-10",
    cancelled=False,
    start="0900",
    end="1000",
):
    lines = [
        f"UID:{uid}",
        f"SEQUENCE:{sequence}",
        f"DTSTART:20240401T{start}00Z",
        f"DTEND:20240401T{end}00Z",
    ]
    lines += [
        f"ORGANIZER:mailto:{participants[0]}",
        *(f"ATTENDEE:mailto:{attendee}" for attendee in participants[1:]),
    ]
    return invite(calendar_text(*lines, *["STATUS:CANCELLED"] * cancelled), received_at)


def pay_line(month, amount, staff_no="1", landed_at="2023-01-01", **overrides):
    staff_fields = {
        "portal": "es.gov.test",
        "agency": "HEALTH",
        "staff_no": staff_no,
        "staff_name": f"NAME {staff_no}",
    }
    pay_fields = {
        "pay_month": month,
        "pay_label": "SUBSIDIO",
        "credit_flag": "V",
        "amount": amount,
    }
    return {
        "line_id": next(_ids),
        **staff_fields,
        **pay_fields,
        "landed_at": parse_utc(landed_at),
        **overrides,
    }


def lookup_request(
    request_id,
    email,
    requested_at="2024-02-01T10:15",
    received_at=None,
    confirmed_name=None,
):
    timestamps = {
        "requested_at": parse_utc(requested_at),
        "received_at": parse_utc(received_at or requested_at),
    }
    return {
        "request_id": request_id,
        "email": email,
        **timestamps,
        "confirmed_name": confirmed_name,
    }


def stored_payroll(pay_by_name, portal_name="es.gov.test"):
    """Build the three store tables for a single snapshot of one agency."""
    snapshot = {
        "snapshot_id": 1,
        "portal": portal_name,
        "release_ids": ["r"],
        "n_bytes": 1,
    }
    rows = [
        {
            "row_id": next(_ids),
            "snapshot_id": 1,
            "staff_name": name,
            "monthly_pay": pay,
            **agency(portal_name),
        }
        for name, pay in pay_by_name.items()
    ]
    published_snapshot = {**snapshot, "published_at": parse_utc("2024-01-01")}
    return {
        "portals": [portal(portal_name)],
        "snapshots": [published_snapshot],
        "snapshot_rows": rows,
    }
