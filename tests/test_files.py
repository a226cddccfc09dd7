"""Tests for decoding hand-written release files. The corrupt files are synthetic."""

from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payglass.sources import decoding, files
from payglass.sources.catalog import LAYOUTS
from payglass.sources.folders import read_invites, read_release_files
from payglass.sources.layouts import Layout, TableSpec
from tests.samples import (
    ods_bytes,
    ods_row,
    release_file,
    xlsx_bytes,
    xlsx_row,
    zip_bytes,
)
from tests.support import collect_rows, table, collect_sorted_values

VALID_FILES = {
    "a.csv": b'A;B\r\n"1";2',
    "a.zip": zip_bytes({"pay.csv": "A;B\n1;2"}),
    "a.xlsx": xlsx_bytes(xlsx_row("A") + xlsx_row(1)),
    "a.ods": ods_bytes(ods_row("A") + ods_row(1)),
}


def read_cells(spark, *input_files):
    records_df = files.read_tabular_records(
        table(spark, "release_files", input_files), LAYOUTS, all_cells=True
    )
    return [
        row["cells"]
        for row in collect_rows(
            records_df.filter("row_no > 0").orderBy("file_id", "part", "row_no")
        )
    ]


def test_csv_rows_do_not_depend_on_charset_or_line_endings(spark):
    lines = [
        "",
        "A;B;C",
        '"x;\ny";"say ""é""";NA',
        "",
        " pad ;\\",
        "1;;3;surplus",
        '""',
    ]
    expected = [
        ["x;\ny", 'say "é"', "NA"],
        [" pad ", "\\", None],
        ["1", None, "3"],
        [None, None, None],
    ]
    input_files = [
        release_file("other.test", "r", "\r\n".join(lines).encode("utf-8-sig")),
        release_file(
            "other.test", "r", "\n".join(lines).encode("latin-1"), charset="ISO-8859-1"
        ),
    ]
    assert read_cells(spark, *input_files) == expected * 2


def test_reads_last_matching_archive_members(spark):
    names = [
        "Cadastro_old",
        "Remuneracao_old",
        "Cadastro",
        "Remuneracao_Cadastro",
        "remuneracao_notes",
    ]
    archive = zip_bytes({name: f"H\r\n{name} é".encode("latin-1") for name in names})
    input_files = [
        release_file(portal, "r", archive, "a.zip")
        for portal in ("gov.test", "pr.gov.test")
    ]
    assert read_cells(spark, *input_files) == [
        ["Remuneracao_Cadastro é"],
        ["Cadastro é"],
        ["remuneracao_notes é"],
    ]


def test_xlsx_preserves_cell_positions_and_full_text(spark):
    shared_strings = "<si><r><t>ANA </t></r><r><t>LIMA</t></r><rPh><t>phonetic</t></rPh></si><si><t/></si>"
    rows = (
        '<row r="1"><c r="A1" t="s"><v>1</v></c></row>'
        + xlsx_row("A", "", "C", "")
        + '<row r="5"><c r="A5" t="s"><v>0</v></c><c r="C5"><f>1+1</f><v>1.50E2</v></c><c r="AB5"><v>9</v></c></row>'
        + '<row r="6"><c r="B6"/></row><row r="7"><c r="B7" t="str"><v> b </v></c></row>'
    )
    input_file = release_file(
        "ro.gov.test", "r", xlsx_bytes(rows, shared_strings), "a.xlsx"
    )
    assert read_cells(spark, input_file) == [
        ["ANA LIMA", None, "1.50E2"],
        [None, " b ", None],
    ]


def test_ods_expands_repeats_except_empty_runs(spark):
    trailing_cells = "<table:covered-table-cell/>"
    trailing_cells += '<table:table-cell table:number-columns-repeated="2"><text:p>x</text:p></table:table-cell>'
    blank_cells = '<table:table-cell table:number-columns-repeated="16000"/>'
    rows = (
        ods_row(*"ABCDE", tail=blank_cells)
        + ods_row(
            'A<text:s text:c="2"/><text:span>B</text:span><text:s/>',
            7.5,
            repeats=2,
            tail=trailing_cells,
        )
        + ods_row(repeats=10**9, tail=blank_cells)
    )
    assert (
        read_cells(spark, release_file("other.test", "r", ods_bytes(rows), "a.ods"))
        == [["A  B ", "7.5", None, "x", "x"]] * 2
    )


def test_numeric_cell_parses_as_amount_regardless_of_decimal_separator(spark):
    layout = Layout("xlsx", TableSpec({"beyond": 9}, {"paid": "pay"}))
    rows = "".join(xlsx_row(cell) for cell in ["PAY", 2.75, "2.75", "2,75", 0.125])
    files_df = table(
        spark,
        "release_files",
        [release_file("own.test", "r", xlsx_bytes(rows), "a.xlsx")],
    )
    typed_df = files.parse_typed_rows(
        files.read_records(files_df, {"own.test": layout}), layout
    )
    expected_amounts = [Decimal("2.75"), None, Decimal("2.75"), Decimal("0.125")]
    assert collect_sorted_values(typed_df, "row_no", "beyond", "paid") == [
        (n, None, amount) for n, amount in enumerate(expected_amounts, start=1)
    ]


def test_api_page_yields_one_row_per_element_and_parses_only_numeric_amounts(spark):
    page = '{"data": [{"id_funcionario": 7, "nome": "JO\\u00c3O É", "salario_bruto": 1e3}, 5, {"salario_bruto": "1"}]}'
    input_files = [
        release_file("pa.gov.test", "r", page.encode("utf-8-sig"), "a.json"),
        release_file(
            "pa.gov.test", "r", page.encode("latin-1"), "b.json", charset="ISO-8859-1"
        ),
    ]
    typed_df = files.parse_typed_rows(
        files.read_records(table(spark, "release_files", input_files), LAYOUTS),
        LAYOUTS["pa.gov.test"],
    )
    expected = [(1, "7", "JOÃO É", 1000), (2, None, None, None), (3, None, None, None)]
    assert collect_sorted_values(
        typed_df, "row_no", "staff_id", "staff_name", "gross"
    ) == [row for row in expected for _ in input_files]


def test_unreadable_file_yields_error_and_no_data_rows(spark):
    corrupt_cases = [
        ("mg.gov.test", "a.csv", None, "empty"),
        ("mg.gov.test", "a.csv", b"A\n1\n\xff", "decode"),
        ("mg.gov.test", "a.csv", b'A\n1\n"cut off', "end of data"),
        ("mg.gov.test", "a.csv", b"\r\n", "header row"),
        ("mg.gov.test", "a.json", b'{"data": [{}]}', "publishes csv"),
        ("sp.gov.test", "a.csv", b"NAME\nANA", "lacks NOME"),
        ("gov.test", "a.zip", zip_bytes({"Remuneracao": "A\n1"}), "no member"),
        ("pr.gov.test", "a.zip", zip_bytes({"a": "A\n1"})[:-9], "not a zip"),
        ("ro.gov.test", "a.xlsx", b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1", "legacy"),
        (
            "ro.gov.test",
            "a.xlsx",
            xlsx_bytes(xlsx_row("A") + xlsx_row("1") + "<row>"),
            "mismatched tag",
        ),
        (
            "foro.jus.test",
            "a.ods",
            ods_bytes(ods_row("NOME"), sheets_before=1),
            "sheet 3",
        ),
        (
            "pa.gov.test",
            "a.json",
            b'{"data": [{"nome": "ANA"}]} and more',
            "not valid JSON",
        ),
        ("pa.gov.test", "a.json", b'{"data": {"nome": "ANA"}}', "data array"),
        ("pa.gov.test", "a.json", b'[{"data": []}]', "data array"),
        ("pa.gov.test", "a.json", b'{"data": ["\xe9"]}', "charset"),
        ("pa.gov.test", "a.csv", b'{"data": [{}]}', "another format"),
        ("other.test", "a.pdf", b"%PDF", "not supported"),
    ]
    input_files = [
        release_file(portal, "r", data, name) for portal, name, data, _ in corrupt_cases
    ]
    records = collect_rows(
        files.read_records(
            table(spark, "release_files", input_files), LAYOUTS, True
        ).orderBy("file_id")
    )
    assert len(records) == len(corrupt_cases)
    for record, (*_, expected_error) in zip(records, corrupt_cases):
        assert record["row_no"] == 0 and expected_error in record["problem"]


@pytest.mark.parametrize(("ending", "n_records"), [(b"", 20_001), (b"\xff", 1)])
def test_file_spanning_multiple_chunks_is_read_atomically(
    spark, monkeypatch, ending, n_records
):
    monkeypatch.setattr(decoding, "CELLS_PER_CHUNK", 100)
    data = b"N\n" + b"".join(b"%d\n" % n for n in range(1, 20_001)) + ending
    files_df = table(spark, "release_files", [release_file("other.test", "r", data)])
    records = collect_rows(
        files.read_tabular_records(files_df, {}, all_cells=True).orderBy("row_no")
    )
    assert [record["row_no"] for record in records] == list(range(n_records))
    assert all(record["cells"] == [str(record["row_no"])] for record in records[1:])


@settings(max_examples=400)
@given(
    st.sampled_from(sorted(VALID_FILES)),
    st.lists(st.tuples(st.floats(0, 1), st.binary(max_size=3)), max_size=4),
)
def test_decoder_never_raises_on_corrupt_input(file_name, mutations):
    data = bytearray(VALID_FILES[file_name])
    for fraction, replacement in mutations:
        offset = int(fraction * len(data))
        data[offset : offset + max(len(replacement), 1)] = replacement
    batch = pa.RecordBatch.from_pylist(
        [release_file("other.test", "r", bytes(data), file_name)]
    )
    records = pa.Table.from_batches(decoding.Decoder({}, all_cells=True).files([batch]))
    assert len(records) == 1 or records["problem"].null_count == len(records)


def test_folders_are_read_as_landing_tables(spark, tmp_path):
    release_dir = tmp_path / "downloads" / "sp.gov.test" / "01%2F24 a+b"
    release_dir.mkdir(parents=True)
    (release_dir / "pay roll.CSV").write_bytes("NOME\nJOÃO".encode("latin-1"))
    (tmp_path / "invite.ics").write_text("BEGIN:VCALENDAR")
    files_df = read_release_files(spark, tmp_path / "downloads")
    assert collect_sorted_values(files_df, *files.FILE_KEY) == [
        ("sp.gov.test", "01/24 a+b", "pay roll.CSV")
    ]
    assert read_cells(spark, *collect_rows(files_df)) == [["JOÃO"]]
    assert files_df.dtypes == table(spark, "release_files", []).dtypes
    assert read_invites(spark, tmp_path).dtypes == table(spark, "invites", []).dtypes
    assert collect_sorted_values(read_invites(spark, tmp_path), "payload") == [
        "BEGIN:VCALENDAR"
    ]


def test_keeps_latest_file_per_name(spark, any_scale):
    landing_dates = {
        "a.csv": ["2024-01-02", "2024-01-01"],
        "b.csv": ["2024-01-01", "2024-01-01"],
        "c.csv": ["2024-01-01"],
    }
    input_files = [
        release_file("p", "r", b"", name, day)
        for name in landing_dates
        for day in landing_dates[name]
    ]
    current_df = files.filter_current_files(table(spark, "release_files", input_files))
    assert collect_sorted_values(current_df, "file_id") == [
        input_files[index]["file_id"] for index in (0, 3, 4)
    ]
