"""Tests that compare the file scan and audit jobs with an in-memory reference implementation on the sample tables."""

import hashlib

import pytest

from payglass.plans import landing
from payglass.storage.table import OutputFolder
from tests.plain import files
from tests.plain.basics import (
    parse_amount,
    as_number,
    as_text,
    field,
    group_by,
    select_columns,
)
from tests.plain.payrolls import get_latest_files
from tests.support import assert_same_rows, collect_sorted_values

SCAN_JOBS = {
    "csv": landing.scan_csv_releases,
    "zip": landing.scan_zipped_releases,
    "xlsx": landing.scan_xlsx_releases,
    "ods": landing.scan_ods_releases,
}


def records(input_tables, file_type):
    for file in input_tables["release_files"]:
        for member_name, _, rows in (
            file["file_type"] == file_type and files.read(file)
        ) or []:
            metadata = select_columns(file, "file_id", "portal", "release_id") | (
                {"member_name": member_name} if member_name else {}
            )
            for row_no, row in enumerate(rows, start=1):
                yield {**metadata, "row_no": row_no}, row


@pytest.mark.parametrize("file_type", SCAN_JOBS)
def test_tabular_scan(spark, input_dir, landed, tmp_path, file_type):
    scanned_df = SCAN_JOBS[file_type](spark, input_dir, tmp_path)
    assert_same_rows(
        scanned_df,
        [
            {**metadata, "cells": cells}
            for metadata, cells in records(landed, file_type)
        ],
    )
    unreadable_files = [
        f
        for f in landed["release_files"]
        if f["file_type"] == file_type and not files.read(f)
    ]
    quarantine_df = OutputFolder(spark, tmp_path).read("quarantine")
    assert collect_sorted_values(quarantine_df, "file_id") == collect_sorted_values(
        unreadable_files, "file_id"
    )


def test_json_scan(spark, input_dir, landed):
    def coalesce_fields(convert, element, *keys):
        return next(
            (
                value
                for key in keys
                if (value := convert(field(element, key))) is not None
            ),
            None,
        )

    expected = [
        {
            **metadata,
            "staff_id": coalesce_fields(
                as_text, element, "id_funcionario", "matricula"
            ),
            "staff_name": field(element, "nome"),
            "agency": field(element, "orgao"),
            "gross_pay": coalesce_fields(
                as_number, element, "salario_bruto", "remuneracaoFixa"
            ),
        }
        for metadata, element in records(landed, "json")
    ]
    assert_same_rows(landing.scan_json_releases(spark, input_dir), expected)


def test_validate_landed_files(spark, input_dir, landed, tmp_path):
    current_ids = {file["file_id"] for file in get_latest_files(landed)}
    files_by_content = group_by(
        landed["release_files"], "portal", "release_id", "file_bytes"
    )
    expected = []
    for (_, _, data), group in files_by_content.items():
        original_id = min(file["file_id"] for file in group)
        for file in group:
            tables = files.read(file)
            audit = {
                "n_bytes": None if data is None else len(data),
                "sha256": None if data is None else hashlib.sha256(data).hexdigest(),
                "is_current": file["file_id"] in current_ids,
                "copy_of": (
                    original_id
                    if data is not None and original_id < file["file_id"]
                    else None
                ),
                "is_readable": tables is not None,
                "n_rows": sum(len(rows) for _, _, rows in tables or []),
            }
            expected.append(
                select_columns(file, "file_id", "portal", "release_id") | audit
            )
    assert_same_rows(
        landing.validate_landed_files(spark, input_dir, tmp_path), expected
    )
    quarantine_df = OutputFolder(spark, tmp_path).read("quarantine")
    assert collect_sorted_values(quarantine_df, "file_id") == sorted(
        row["file_id"] for row in expected if not row["is_readable"]
    )


def test_profile_release_columns(spark, input_dir, landed):
    columns = [
        {
            **select_columns(file, "portal", "release_id"),
            "cell_no": index,
            "header": name,
            "cells": [row[index] for row in rows],
        }
        for file in get_latest_files(landed)
        for _, header, rows in (file["file_type"] == "csv" and files.read(file)) or []
        for index, name in enumerate(header)
        if rows
    ]
    columns_by_position = group_by(columns, "portal", "cell_no")
    expected = []
    for (portal, release_id, cell_no), group in group_by(
        columns, "portal", "release_id", "cell_no"
    ).items():
        cells = [cell for column in group for cell in column["cells"]]
        decimal_separator = files.FORMATS[portal][2] if portal in files.FORMATS else ","
        profile = {
            "headers": sorted({column["header"] for column in group} - {""}),
            "n_rows": len(cells),
            "n_filled": len(list(filter(None, cells))),
            "n_amounts": sum(
                parse_amount(cell, decimal_separator) is not None for cell in cells
            ),
            "max_length": max(len(cell or "") for cell in cells),
            "header_varies": len(
                {column["header"] for column in columns_by_position[portal, cell_no]}
                - {""}
            )
            > 1,
        }
        expected.append(
            {"portal": portal, "release_id": release_id, "cell_no": cell_no, **profile}
        )
    assert_same_rows(landing.profile_release_columns(spark, input_dir), expected)
