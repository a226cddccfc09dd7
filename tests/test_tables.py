"""Tests for transactional tables under reruns, failed writes and concurrent writers."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from payglass.cluster import create_local_df, session_settings
from payglass.storage.commits import ConcurrentWriteError
from payglass.storage.table import KeyedTable, OutputFolder, Table
from tests.support import get_file_mtimes, collect_sorted_values


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, "part string, n int")


def test_replace_affects_only_written_and_specified_partitions(spark, frame, tmp_path):
    edge_case_partitions = ["01/2024", "0124", "Março 24", "50% [a]*", ""]
    table = Table(spark, tmp_path, ["part"]).append(
        frame(*((part, 1) for part in edge_case_partitions))
    )
    assert collect_sorted_values(table.read(), "part") == sorted(edge_case_partitions)
    mtimes_before = get_file_mtimes(tmp_path)
    table.replace(frame(("01/2024", 2)), [("Março 24",)])
    reopened_table = Table(spark, tmp_path, ["part"])
    assert collect_sorted_values(reopened_table.read(), "part", "n") == [
        ("", 1),
        ("01/2024", 2),
        ("0124", 1),
        ("50% [a]*", 1),
    ]
    assert len(reopened_table.retired_folders()) == 2
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_append_skips_replayed_batches(spark, frame, tmp_path):
    for batch_id in (0, 1, 1, 0):
        Table(spark, tmp_path).append(frame(("a", batch_id)), batch_id)
    assert collect_sorted_values(Table(spark, tmp_path).read(), "n") == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, frame, tmp_path):
    table = Table(spark, tmp_path).overwrite(frame(("a", 1)))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(9).selectExpr(
                "'a' AS part", "int(if(id < 8, id, raise_error('lost'))) AS n"
            )
        )
    assert collect_sorted_values(Table(spark, tmp_path).read(), "n") == [1]


def test_concurrent_write_is_rejected(spark, frame, tmp_path):
    first_writer = Table(spark, tmp_path)
    second_writer = Table(spark, tmp_path)
    first_writer.append(frame(("a", 1)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(frame(("a", 2)))


def test_empty_table_preserves_schema_and_missing_table_raises(spark, frame, tmp_path):
    table = Table(spark, tmp_path, ["part"])
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.overwrite(frame()).read().columns == ["part", "n"]


def test_merge_matches_date_and_null_partitions(spark, tmp_path):
    df = create_local_df(
        spark, [(date(2024, 1, 1), 1), (None, 1)], "month date, n bigint"
    )
    table = Table(spark, tmp_path, ["month"])
    for _ in range(2):
        table.merge(
            df,
            lambda combined_df: combined_df.groupBy("month")
            .sum("n")
            .toDF("month", "n"),
        )
    assert collect_sorted_values(table.read(), "month", "n") == [
        (None, 2),
        (date(2024, 1, 1), 2),
    ]


def test_partition_lookup_is_not_capped_by_control_row_limit(spark, frame, tmp_path):
    table = Table(spark, tmp_path, ["part"]).append(
        frame(*((part, 1) for part in "abcde"))
    )
    with session_settings(spark, {"spark.payglass.controlRows": "2"}):
        assert table.partitions_of(frame(*((part, 1) for part in "abcdz"))) == {
            (part,) for part in "abcd"
        }


def greatest(rows):
    return rows.groupBy("part").max("n").toDF("part", "n")


def test_keyed_merge_writes_only_affected_keys(spark, frame, tmp_path):
    output_folder = OutputFolder(spark, tmp_path)
    keyed_table = output_folder.keyed_table("greatest", ["part"])
    keyed_table.merge(frame(*((str(key), 1) for key in range(1_000))), greatest)
    keyed_table.merge(
        frame(*((str(key), 5 * (key % 2)) for key in range(10))), greatest
    )
    assert (
        collect_sorted_values(output_folder.read("greatest"), "n")
        == [1] * 995 + [5] * 5
    )
    assert spark.read.parquet(keyed_table.table.folders()[-1]).count() == 10


def test_compaction_drops_superseded_rows_at_write_threshold(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("payglass.storage.table._MOST_WRITES", 2)
    keyed_table = KeyedTable(spark, tmp_path, ["part"])
    for rows in (
        [("a", 1), ("a", 2), ("b", 1)],
        [("a", 3)],
        [("c", 4)],
        [("a", 5), ("a", 6)],
    ):
        keyed_table.put(frame(*rows))
    assert collect_sorted_values(keyed_table.read(), "part", "n") == [
        ("a", 5),
        ("a", 6),
        ("b", 1),
        ("c", 4),
    ]
    assert len(keyed_table.table.folders()) == 2
