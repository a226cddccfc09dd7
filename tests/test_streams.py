"""Tests for streaming jobs across micro-batches, with late data, duplicate rows and mid-batch failures."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from payglass.sources import catalog
from payglass.storage.commits import CommitLog
from payglass.storage.table import OutputFolder
from payglass.streaming.lookups import stream_lookup_pay, stream_lookup_traffic
from payglass.streaming.meetings import stream_meeting_calendar
from payglass.streaming.pay_lines import stream_monthly_pay
from payglass.streaming.releases import stream_release_changes, stream_release_loads
from payglass.streaming.runner import Pace
from tests import samples
from tests.samples import (
    banner_listing,
    csv_bytes,
    meeting_invite,
    mg_file,
    pay_line,
    release_file,
    lookup_request,
    zip_bytes,
)
from tests.support import parse_utc, write_input_tables, collect_sorted_values

ANA = "ana.lima@es.gov.test"
RUI = "rui.sa@es.gov.test"
STORE_TABLES = samples.stored_payroll(
    {"ANA LIMA": 100.0, "MARIANA LIMA": 300.0, "RUI SA": None}
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a helper that writes one file per batch and runs a streaming job to completion.

    A failure is injected after each table's second commit, and the job is then restarted.
    """
    original_commit = CommitLog.commit
    interrupted_logs = []

    def commit_and_interrupt(log, **changes):
        original_commit(log, **changes)
        if log.version == 2:
            interrupted_logs.append(log)
            raise InterruptedError("stopped by the test")

    def run_job(job, table_name, batches, static_tables=None, **options):
        input_dir = write_input_tables(tmp_path / "in", **(static_tables or {}))
        for batch in batches:
            write_input_tables(input_dir, **{table_name: batch})
        monkeypatch.setattr(CommitLog, "commit", commit_and_interrupt)
        while True:
            try:
                result_df = job(
                    spark,
                    input_dir,
                    output_dir=tmp_path / "out",
                    pace=Pace(files_per_batch=1),
                    **options,
                )
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
            else:
                assert interrupted_logs
                return result_df

    return run_job


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "out").read


def test_late_pay_lines_update_monthly_totals(run, output):
    batches = [
        [
            pay_line("01/2022", "900", landed_at="2022-02-28T23:59"),
            pay_line("02/2022", "9", landed_at="2022-03-01"),
        ],
        [
            pay_line("01/2022", "90", landed_at="2022-03-01"),
            pay_line("13/2022", "1"),
            pay_line("01/2022", "1", agency=None),
        ],
        [
            pay_line("01/2022", "junk"),
            pay_line("01/2022", "5", pay_label="ADIC FERIAS"),
        ],
    ]
    result_df = run(stream_monthly_pay, "pay_lines", batches)
    expected = [(date(2022, 1, 1), 4, 3, 1100), (date(2022, 2, 1), 1, 0, 10)]
    assert (
        collect_sorted_values(
            result_df, "pay_month", "n_lines", "n_late", "monthly_pay"
        )
        == expected
    )
    assert collect_sorted_values(output("quarantine"), "problems") == [
        ["agency"],
        ["month"],
    ]


def test_each_lookup_request_is_processed_exactly_once(run):
    batches = [
        [lookup_request(1, ANA), lookup_request(1, ANA), lookup_request(2, None)],
        [
            lookup_request(1, ANA),
            lookup_request(3, RUI, "2024-01-05"),
            lookup_request(4, "a.b@abroad.example"),
        ],
        [lookup_request(3, RUI, "2024-01-05"), lookup_request(5, "no.one@es.gov.test")],
    ]
    assert collect_sorted_values(
        run(stream_lookup_pay, "lookup_requests", batches, STORE_TABLES),
        "request_id",
        "outcome",
        "max_pay",
    ) == [
        (1, "ambiguous", 300),
        (2, "invalid", None),
        (3, "unique", None),
        (4, "unrouted", None),
        (5, "unmatched", None),
    ]


def test_late_requests_update_only_their_hourly_window(run):
    batches = [
        [
            lookup_request(1, ANA),
            lookup_request(2, ANA, "2024-02-01T11:00"),
            lookup_request(3, None, "2024-02-20"),
        ],
        [
            lookup_request(1, ANA),
            lookup_request(
                4, ANA.upper(), "2024-02-01T10:59:59", received_at="2024-02-04"
            ),
        ],
        [lookup_request(5, RUI, "2024-02-01T10:00", received_at="2024-02-01T11:00")],
    ]
    result_df = run(stream_lookup_traffic, "lookup_requests", batches, STORE_TABLES)
    assert collect_sorted_values(
        result_df, "portal", "hour_start", "n_requests", "n_addresses", "n_late"
    ) == [
        ("es.gov.test", parse_utc("2024-02-01T10:00"), 3, 2, 1),
        ("es.gov.test", parse_utc("2024-02-01T11:00"), 1, 1, 0),
        ("unrouted", parse_utc("2024-02-20"), 1, 0, 0),
    ]


def test_revisions_replace_participants_and_cancellations_persist(run, output):
    revision = meeting_invite("kept", 2, ANA)
    batches = [
        [
            meeting_invite("kept", 1, ANA, RUI),
            meeting_invite("gone", 3, ANA, cancelled=True),
        ],
        [revision, samples.invite("no calendar")],
        [
            revision,
            meeting_invite("kept", 0, RUI),
            meeting_invite("gone", 2, ANA, received_at="2024-03-01"),
        ],
    ]
    result_df = run(stream_meeting_calendar, "invites", batches, STORE_TABLES)
    assert collect_sorted_values(
        result_df, "uid", "email", "n_matches", "mean_pay"
    ) == [("kept", ANA, 2, 200)]
    assert collect_sorted_values(output("quarantine"), "payload") == ["no calendar"]


def test_each_release_emits_one_refresh_request(run, output):
    batches = [
        [banner_listing("Janeiro/2024", "2024-02-10")],
        [
            banner_listing("Fevereiro/2024", "2024-03-01"),
            banner_listing("Março/2024", status=500),
            banner_listing("Nunca/2024"),
        ],
        [banner_listing("Janeiro/2024", "2024-02-01")],
    ]
    result_df = run(stream_release_changes, "portal_pages", batches)
    expected = [
        ("0124", parse_utc("2024-02-01"), 2),
        ("0224", parse_utc("2024-03-01"), 1),
    ]
    assert (
        collect_sorted_values(result_df, "release_id", "first_seen_at", "n_polls")
        == expected
    )
    assert collect_sorted_values(output("refresh_requests"), "release_id") == [
        "0124",
        "0224",
    ]


def test_duplicate_release_links_on_a_page_count_as_one_poll(spark, tmp_path):
    page = samples.listing(
        "foro.jus.test", '<a href="/ANEXO-VIII_202401_a.ods">x</a>' * 2
    )
    assert collect_sorted_values(
        stream_release_changes(
            spark, write_input_tables(tmp_path, portal_pages=[page])
        ),
        "n_polls",
    ) == [1]


def test_latest_file_version_wins_and_register_update_affects_all_releases(run, output):
    def make_pr_file(release_id, rows, landed_at="2024-03-01"):
        return release_file(
            "pr.gov.test",
            release_id,
            zip_bytes({"d.csv": csv_bytes(rows)}),
            "a.zip",
            landed_at,
        )

    register_row = {0: "1", 1: "RUI SA", 3: "HEALTH"}
    latest_file = mg_file("0124", {"ANA": "900"}, landed_at="2024-03-05")
    batches = [
        [
            mg_file("0124", {"ANA": "9"}),
            make_pr_file("2024-01", [{0: "1", 7: "10", 8: "100"}]),
            make_pr_file("register", [register_row]),
        ],
        [
            latest_file,
            release_file("mg.gov.test", "0124", None, "b.csv"),
            make_pr_file("register", [register_row] * 2, "2024-03-02"),
        ],
        [latest_file, mg_file("0124", {"ANA": "90"}, landed_at="2024-03-03")],
    ]
    static_tables = {
        "agencies": [samples.agency("mg.gov.test"), samples.agency("pr.gov.test")]
    }
    result_df = run(
        stream_release_loads,
        "release_files",
        batches,
        static_tables,
        sources=[catalog.MG, catalog.PR],
    )
    metrics = collect_sorted_values(
        result_df, "release_id", "n_files", "n_unreadable", "n_rows", "total_pay"
    )
    assert metrics == [("0124", 2, 1, 1, 1000), ("2024-01", 1, 0, 2, 200)]
    assert output("quarantine").count() == 1


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "pay_lines.parquet").mkdir()
    assert stream_monthly_pay(spark, tmp_path).isEmpty()


def test_new_file_with_old_mtime_is_ingested(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in", pay_lines=[pay_line("01/2022", "1")]
    )
    stream_monthly_pay(spark, input_dir, tmp_path / "out")
    write_input_tables(input_dir, pay_lines=[pay_line("01/2022", "1")])
    os.utime(max((tmp_path / "in").rglob("part-*")), (1_000, 1_000))
    assert collect_sorted_values(
        stream_monthly_pay(spark, input_dir, tmp_path / "out"), "n_lines"
    ) == [2]
