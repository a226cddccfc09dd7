"""Test that Python workers never load a large file fully into memory. All data, valid or corrupt, is synthetic."""

import csv
import io
import random
import tracemalloc
from itertools import product

import pyarrow as pa
import pytest

from payglass.cluster import LIMITS
from payglass.plans import landing
from payglass.sources import csv_records, decoding, pools
from payglass.storage.table import OutputFolder
from tests import samples
from tests.support import write_input_tables, table, collect_sorted_values


@pytest.fixture
def bounded_batches(spark, monkeypatch):
    """Send all files to one task and fail its Python worker if a batch exceeds the size limit by more than 25%."""
    df_class = type(spark.range(0))
    max_batch_bytes = 1.25 * LIMITS["batchBytes"]
    map_in_arrow = df_class.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > max_batch_bytes:
            raise MemoryError(f"{batch.nbytes} bytes came at once")
        return batch

    def bounded_map_in_arrow(df, decode, schema):
        return map_in_arrow(
            df.coalesce(1),
            lambda batches: decode(map(check_batch_size, batches)),
            schema,
        )

    monkeypatch.setattr(df_class, "mapInArrow", bounded_map_in_arrow)


def test_large_files_with_unknown_layout_are_sliced_without_data_loss(
    spark, bounded_batches
):
    rng = random.Random(0)
    rows = [[f"JOSÉ {n:04}", rng.randbytes(1_500).hex()] for n in range(2_000)]
    lines = [["NOME", "NOTA"], *rows]
    text = "".join(f"{name};{note}\n" for name, note in lines)
    contents = {
        "csv": text.encode("utf-8-sig"),
        "ods": samples.ods_bytes(
            "".join(samples.ods_row(*line) for line in lines), sheets_before=0
        ),
        "xlsx": samples.xlsx_bytes("".join(samples.xlsx_row(*line) for line in lines)),
        "zip": samples.zip_bytes({"pay": text.encode("latin-1")}),
    }
    files = [
        samples.release_file("new.test", kind, data, f"a.{kind}")
        for kind, data in contents.items()
    ]
    result = pools.read_named_rows(
        table(spark, "release_files", files), {}, pools.DEFAULT_LAYOUT
    )
    assert collect_sorted_values(result.rows, "release_id", "cells") == [
        (kind, row) for kind in contents for row in rows
    ]
    assert result.unreadable.isEmpty()


def test_local_disk_error_is_not_treated_as_file_corruption(tmp_path, monkeypatch):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path / "gone"))
    file = samples.release_file("new.test", "r", b"A;B\n")
    slices = pa.RecordBatch.from_pylist(
        [file | {"has_more": True}, file | {"has_more": False}]
    )
    with pytest.raises(FileNotFoundError):
        list(decoding.Decoder({}, all_cells=True).files([slices]))


def test_profile_counts_every_byte_of_files_ending_near_slice_boundary(
    spark, tmp_path, bounded_batches
):
    text = b"A" * 1_023 + b"\n" + (b"x" * 1_023 + b"\n") * 3_070 + b"y" * 1_023
    assert len(text) == 3 * 2**20 - 1
    files = [
        samples.release_file("new.test", str(n), text + b"y" * n) for n in range(3)
    ]
    profile_df = landing.profile_release_columns(
        spark, write_input_tables(tmp_path, release_files=[files[0], *files])
    )
    expected = [("0", 2 * 3_071, 1_023), ("1", 3_071, 1_024), ("2", 3_071, 1_025)]
    assert (
        collect_sorted_values(profile_df, "release_id", "n_rows", "max_length")
        == expected
    )


def test_validation_separates_valid_large_files_from_corrupt_and_empty_files(
    spark, tmp_path, bounded_batches
):
    text = b"A;B\n" + (b"x" * 1_000 + b";1\n") * 3_000
    contents = [text + b'"cut off', None, text, b"", b"\xff" + text, b"A\n1"]
    files = [
        samples.release_file("new.test", str(n), data)
        for n, data in enumerate(contents)
    ]
    audit_df = landing.validate_landed_files(
        spark, write_input_tables(tmp_path, release_files=files), tmp_path / "out"
    )
    assert collect_sorted_values(
        audit_df.filter("is_readable"), "release_id", "n_rows"
    ) == [("2", 3_000), ("5", 1)]
    assert collect_sorted_values(
        audit_df.filter("NOT is_readable"), "release_id", "n_rows"
    ) == [(n, 0) for n in "0134"]
    assert collect_sorted_values(
        OutputFolder(spark, tmp_path / "out").read("quarantine"), "release_id"
    ) == list("0134")


@pytest.mark.parametrize("kind", ["csv", "zip"])
def test_worker_memory_stays_bounded_after_unclosed_quote(kind):
    def measure_peak_memory(n_rows):
        text = b'A;B\n"stray;1\n' + (b"x" * 1_000 + b';""\n') * n_rows
        data = text if kind == "csv" else samples.zip_bytes({"pay": text})
        batch = pa.RecordBatch.from_pylist(
            [samples.release_file("new.test", "r", data, f"a.{kind}")]
        )
        tracemalloc.start()
        output = pa.Table.from_batches(
            decoding.Decoder({}, split_bytes=2**20).files([batch])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes - len(data), output["problem"].to_pylist()

    (small_file_peak, _), (large_file_peak, problems) = measure_peak_memory(
        16_000
    ), measure_peak_memory(48_000)
    assert large_file_peak < 1.2 * small_file_peak
    assert problems == [f"unreadable {kind} file: unexpected end of data"]


@pytest.mark.parametrize("size", [1, 2, 3])
def test_closing_quote_lookahead_preserves_rows_and_parse_failures(monkeypatch, size):
    monkeypatch.setattr(csv_records, "_BYTES_PER_READ", size)
    monkeypatch.setattr(csv_records, "_LONG_RECORD_BYTES", 0)

    def parse_blocks(blocks):
        try:
            streams = (io.StringIO(block.decode(), newline="") for _, block in blocks)
            return [
                row
                for stream in streams
                for row in csv.reader(stream, delimiter=";", strict=True)
                if row
            ]
        except (ValueError, csv.Error):
            return None

    for data in map(bytes, product(b'"a\n', repeat=7)):
        assert parse_blocks(
            csv_records.iter_record_blocks(io.BytesIO(data), b";", 4, True)
        ) == parse_blocks([(0, data)])
