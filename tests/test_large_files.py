"""Tests for files too large for a single task or one worker's memory. All contents, valid or corrupt, are synthetic."""

import csv
import io
import random
import tracemalloc
from collections import deque

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, input_file_name

from payglass.cluster import create_local_df, session_settings
from payglass.plans import landing, lookups, payrolls
from payglass.sources import csv_records, decoding, files, remote
from payglass.sources.catalog import LAYOUTS
from payglass.sources.landing_folder import list_downloads, read_downloads
from payglass.sources.layouts import Layout, TableSpec
from payglass.storage.table import OutputFolder
from tests import samples
from tests.plain import payrolls as plain
from tests.samples import ods_bytes, ods_row, release_file, xlsx_bytes, zip_bytes
from tests.support import (
    assert_same_rows,
    write_landing_files,
    write_input_tables,
    collect_rows,
    table,
    collect_sorted_values,
)

CUSTOM_LAYOUTS = {
    "own.test": Layout("csv"),
    "zip.test": Layout("zip"),
    "sniffed.test": Layout("csv", separator=None),
}
CSV_TEXT_STRATEGY = st.lists(
    st.sampled_from(['"', '"', '""', ";", "\n", "\r\n", "\r", "a", "é"]), max_size=30
).map("".join)


@pytest.fixture
def small_splits(spark):
    with session_settings(spark, {"spark.payglass.splitBytes": "997"}):
        yield


def parse_csv(text, strict=True):
    return [
        row
        for row in csv.reader(
            io.StringIO(text, newline=""), delimiter=";", strict=strict
        )
        if row
    ]


def make_edge_case_csv(n_rows, seed=0):
    """Build CSV text with record-like cells, literal quotes, blank lines and a cell spanning several byte ranges."""
    rng = random.Random(seed)
    cells = [
        "plain",
        "",
        '5" disk',
        '"a;b"',
        '"x\ny;z\r\nw"',
        '"say ""é"""',
        '"\n"',
        '""',
        '";""\n"";"',
        "x" * 90,
    ]
    lines = [
        ";".join([str(n), *rng.choices(cells, k=rng.randint(1, 3))])
        for n in range(n_rows)
    ]
    lines[n_rows // 2] = 'long;"' + "1;2;3\n" * 900 + '"'
    return (
        "".join(
            line + rng.choice(["\n", "\r\n", "\n\n"])
            for line in ["", 'A;"B\nb";C', *lines]
        )
        + "last;row"
    )


def parse_numbered_rows(text):
    return [
        (n, [cell or None for cell in (row + [""] * 3)[:3]])
        for n, row in enumerate(parse_csv(text))
    ]


@settings(max_examples=1500)
@given(CSV_TEXT_STRATEGY, st.integers(1, 9))
def test_record_boundaries_match_csv_parser_for_any_split_size(text, split_size):
    data, record_starts, is_quoted = text.encode("utf-8-sig"), [], False
    for start in range(0, len(data), split_size):
        offset, lines = csv_records.read_lines_in_range(
            io.BytesIO(data), start, min(start + split_size, len(data)), True
        )
        relative_starts, is_quoted = csv_records.crossings(lines, b";")[is_quoted]
        record_starts += (offset + relative_starts).tolist()
    records = [
        data[start:end].decode()
        for start, end in zip(record_starts, [*record_starts[1:], None])
    ]
    assert [parse_csv(record, strict=False) for record in records] == [
        [row] for row in parse_csv(text, strict=False)
    ]


@settings(max_examples=500)
@given(CSV_TEXT_STRATEGY, st.integers(1, 9))
def test_stream_is_split_only_at_record_boundaries(monkeypatch, text, read_size):
    monkeypatch.setattr(csv_records, "_BYTES_PER_READ", read_size)
    rows = []
    for row_offset, block in csv_records.iter_record_blocks(
        io.BytesIO(text.encode("utf-8-sig")), b";", 4, True
    ):
        assert row_offset == len(rows)
        rows += parse_csv(block.decode(), strict=False)
    assert rows == parse_csv(text, strict=False)


def test_parallel_read_of_one_file_preserves_rows_and_row_numbers(
    spark, tmp_path, small_splits
):
    text = make_edge_case_csv(12_000)
    files_by_portal = {
        "own.test": ("a b.csv", text.encode("utf-8-sig")),
        "sniffed.test": ("a.CSV", text.encode()),
        "zip.test": ("a.zip", zip_bytes({"decoy": "x", "pay": text.encode("latin-1")})),
    }
    input_files = [
        release_file(portal, "01/24 a+b", data, name.lower())
        for portal, (name, data) in files_by_portal.items()
    ]
    landing_dir = write_landing_files(
        tmp_path,
        [
            file | {"file_name": files_by_portal[file["portal"]][0]}
            for file in input_files
        ],
    )
    from_folder_df = read_downloads(
        list_downloads(spark, landing_dir, CUSTOM_LAYOUTS),
        CUSTOM_LAYOUTS,
        all_cells=True,
    ).rows
    from_table_df = files.read_tabular_records(
        table(spark, "release_files", input_files), CUSTOM_LAYOUTS, all_cells=True
    )
    for records_df in (from_folder_df, from_table_df):
        rows = collect_rows(
            records_df.withColumn("task", input_file_name()).orderBy("row_no")
        )
        for portal in files_by_portal:
            portal_rows = [
                row
                for row in rows
                if (row["portal"], row["release_id"]) == (portal, "01/24 a+b")
            ]
            assert [
                (row["row_no"], row["cells"]) for row in portal_rows
            ] == parse_numbered_rows(text)
            assert len({row["task"] for row in portal_rows}) >= min(
                spark.sparkContext.defaultParallelism, 3
            )


def test_corruption_anywhere_discards_all_rows_of_the_file(
    spark, tmp_path, small_splits
):
    valid_csv = make_edge_case_csv(3_000).encode()
    archive = zip_bytes({"pay": valid_csv})
    corrupt_cases = {
        "decode": ("own.test", "a.csv", valid_csv + b"\n\xff"),
        "end of data": (
            "own.test",
            "a.csv",
            valid_csv + b'\n"cut off' + b"\nrow" * 900,
        ),
        "expected after": ("own.test", "a.csv", valid_csv + b'\n"a"b\n' + valid_csv),
        "empty": ("own.test", "a.csv", b""),
        "header row": ("own.test", "a.csv", b"\n" * 3_000),
        "publishes csv": ("own.test", "a.zip", archive),
        "not a zip": ("zip.test", "a.zip", archive[:-9]),
        "CRC": ("zip.test", "a.zip", archive[:-55] + b"junk" + archive[-51:]),
        "no member": ("gov.test", "a.zip", zip_bytes({"Remuneracao": valid_csv})),
        "lacks NOME": ("sp.gov.test", "a.csv", valid_csv),
    }
    input_files = [
        release_file(portal, reason, data, name)
        for reason, (portal, name, data) in corrupt_cases.items()
    ]
    input_files.append(release_file("own.test", "sound", valid_csv))
    layouts = LAYOUTS | CUSTOM_LAYOUTS
    from_folder_df = read_downloads(
        list_downloads(spark, write_landing_files(tmp_path, input_files), layouts),
        layouts,
    ).rows
    for records_df in (
        from_folder_df,
        files.read_records(table(spark, "release_files", input_files), layouts),
    ):
        error_rows = collect_sorted_values(
            records_df.filter("release_id != 'sound'"),
            "release_id",
            "row_no",
            "problem",
        )
        assert [
            (reason, row_no, reason in problem)
            for reason, row_no, problem in error_rows
        ] == [(reason, 0, True) for reason in sorted(corrupt_cases)]
        assert records_df.filter("release_id = 'sound'").count() == 3_002


def test_storage_error_is_not_treated_as_corruption(tmp_path):
    missing_file = release_file("own.test", "r", None) | {
        "path": f"file:{tmp_path}/gone.csv",
        "n_bytes": 9,
        "part": "pay",
    }
    with pytest.raises(remote.StorageError):
        list(
            decoding.Decoder(CUSTOM_LAYOUTS).tables(
                [pa.RecordBatch.from_pylist([missing_file])]
            )
        )


def test_folder_load_matches_table_load_for_all_formats(
    spark, input_dir, landed, tmp_path
):
    landing_dir = write_landing_files(
        tmp_path, plain.get_latest_files(landed), transcode=True
    )
    with session_settings(spark, {"spark.payglass.splitBytes": "20000"}):
        assert_same_rows(
            payrolls.load_landing_folder(spark, input_dir, landing_dir),
            plain.backfill(landed),
        )


def test_rerun_overwrites_releases_and_quarantines_by_path(spark, tmp_path):
    inputs = write_input_tables(
        tmp_path, agencies=[samples.agency("mg.gov.test")], portals=[]
    )

    def write_and_load(*input_files):
        write_landing_files(tmp_path / "landing", input_files)
        loaded_df = payrolls.load_landing_folder(
            spark, inputs, output_dir=tmp_path / "out"
        )
        return collect_sorted_values(
            loaded_df, "release_id", "staff_name", "monthly_pay"
        )

    initial_files = [samples.mg_file(release, {"ANA": "900"}) for release in "abc"]
    assert write_and_load(
        *initial_files, samples.mg_file("a", {"HALF": "9"}, ".in progress.csv")
    ) == [(r, "ANA", 1000) for r in "abc"]
    rerun_rows = write_and_load(
        samples.mg_file("b", {"RUI": "1800"}), release_file("mg.gov.test", "c", b"\xff")
    )
    assert rerun_rows == [("a", "ANA", 1000), ("b", "RUI", 2000)]
    (path,) = collect_sorted_values(
        OutputFolder(spark, tmp_path / "out").read("quarantine"), "path"
    )
    assert path.endswith("/landing/mg.gov.test/c/a.csv")


def test_store_refresh_from_folder_retries_repaired_download(spark, tmp_path):
    portal = "mg.gov.test"
    tables = {
        "portals": [samples.portal(portal)],
        "agencies": [samples.agency(portal)],
        "search_pages": [],
    }
    inputs = write_input_tables(
        tmp_path, portal_pages=[samples.banner_listing("Janeiro/2024")], **tables
    )
    addresses_df = create_local_df(spark, [(f"ana.lima@{portal}",)], "email string")

    def refresh_and_lookup(file):
        write_landing_files(
            tmp_path / "landing", [file, samples.mg_file("1223", {"ANA LIMA": "9"})]
        )
        result_df = lookups.refresh_and_lookup_pay(
            spark, inputs, tmp_path / "store", addresses=addresses_df
        )
        return collect_sorted_values(result_df, "monthly_pay")

    valid_file = samples.mg_file("0124", {"ANA LIMA": "900"})
    assert (
        refresh_and_lookup(
            valid_file | {"file_bytes": valid_file["file_bytes"] + b'"cut off'}
        )
        == []
    )
    assert refresh_and_lookup(valid_file) == [1000]


def test_ods_supports_long_row_with_large_repeat_count(spark, tmp_path):
    sheet = ods_bytes(
        ods_row("A", "B", repeats=2)
        + ods_row("x" * 2_000, 1.5, repeats=140_000)
        + ods_row("end")
    )
    input_file = release_file("other.test", "r", sheet, "a.ods")
    assert (
        sum(
            map(
                len,
                decoding.Decoder({}, all_cells=True).files(
                    [pa.RecordBatch.from_pylist([input_file])]
                ),
            )
        )
        == 3
    )
    rows_df = landing.scan_ods_releases(
        spark, write_input_tables(tmp_path, release_files=[input_file])
    )
    runs_df = rows_df.groupBy(expr("length(cells[0]) AS size")).agg(
        expr("min(row_no) AS first"),
        expr("max(row_no) AS last"),
        expr("count(DISTINCT row_no) AS n"),
    )
    expected = [(1, 1, 1, 1), (2, 140_001, 140_000, 2_000), (140_002, 140_002, 1, 3)]
    assert (
        collect_sorted_values(runs_df, "first", "last", "n", "size") == expected
        and rows_df.count() == 140_002
    )


def make_names_workbook(n_rows):
    """Build an XLSX release file and return it with its shared strings.

    Every seventh name is empty, all non-empty data rows share one label, and the header strings come last.
    """
    shared_strings = [
        *(f"NAME {n} " + "x" * 60 if n % 7 else "" for n in range(n_rows)),
        "LABEL",
        "NOME",
        "PAY",
        "KIND",
    ]
    shared_cell = '<c t="s"><v>{}</v></c>'.format
    rows = [
        "".join(map(shared_cell, range(n_rows + 1, n_rows + 4)))
        + shared_cell(n_rows // 7 * 7 - 7)
    ]
    rows += [
        shared_cell(n) + (f"<c><v>{n}.5</v></c>{shared_cell(n_rows)}" if n % 14 else "")
        for n in range(n_rows)
    ]
    data = xlsx_bytes(
        "".join(f"<row>{row}</row>" for row in rows),
        "".join(f"<si><t>{text}</t></si>" for text in shared_strings),
    )
    return release_file("own.test", "r", data, "a.xlsx"), shared_strings


def test_shared_strings_too_large_for_memory_are_resolved_by_join(
    spark, small_splits, any_scale
):
    layout = Layout(
        "xlsx", TableSpec({"name": "NOME", "kind": "KIND"}, {"paid": "PAY"})
    )
    valid_file, shared_strings = make_names_workbook(500)
    missing_string_file = release_file(
        "own.test",
        "r",
        xlsx_bytes('<row><c t="s"><v>1</v></c></row>', "<si><t>A</t></si>"),
        "b.xlsx",
    )
    records_df = files.read_records(
        table(spark, "release_files", [valid_file, missing_string_file]),
        {"own.test": layout},
    )
    expected = [
        (shared_strings[n] or None, "LABEL", n + 0.5) for n in range(500) if n % 14
    ]
    actual = collect_sorted_values(
        files.parse_typed_rows(records_df, layout), "row_no", "name", "kind", "paid"
    )
    assert actual == [(row_no, *row) for row_no, row in enumerate(expected, 1)]
    assert collect_sorted_values(
        files.find_unreadable_files(records_df), "problem"
    ) == ["unreadable xlsx file: shared string 1 is missing"]


def test_worker_memory_does_not_grow_with_shared_string_table(monkeypatch):
    monkeypatch.setattr(decoding, "CELLS_PER_CHUNK", 2_000)

    def measure_peak_memory(n_rows):
        input_file, _ = make_names_workbook(n_rows)
        batch = pa.RecordBatch.from_pylist([input_file])
        tracemalloc.start()
        deque(
            decoding.Decoder({}, all_cells=True, split_bytes=10_000).files([batch]),
            maxlen=0,
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes - len(input_file["file_bytes"])

    measure_peak_memory(100)
    assert measure_peak_memory(40_000) < 1.2 * measure_peak_memory(8_000)
