"""Compare the load, refresh and publish jobs with a row-by-row reference implementation on the sample tables."""

from collections import Counter

import pytest

from payglass.plans import agencies, lookups, payrolls, store
from payglass.streaming.releases import stream_release_loads
from tests.plain import files, pages
from tests.plain import payrolls as plain
from tests.plain.basics import field, group_by, select_columns
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    collect_sorted_values,
)

JOBS = {
    "gov.test": payrolls.payroll_federal,
    "es.gov.test": payrolls.payroll_es,
    "mg.gov.test": payrolls.payroll_mg,
    "sp.gov.test": payrolls.payroll_sp,
    "pe.gov.test": payrolls.payroll_pe,
    "pr.gov.test": payrolls.payroll_pr,
    "pa.gov.test": payrolls.payroll_pa,
    "ms.gov.test": payrolls.payroll_ms,
    "ro.gov.test": payrolls.payroll_ro,
    "contas.tc.test": payrolls.payroll_audit_court,
    "foro.jus.test": payrolls.payroll_state_court,
    "al.es.gov.test": payrolls.payroll_legislature,
    "corp.test": payrolls.payroll_custom_portal,
}


def total_pay(rows):
    return sum((row["monthly_pay"] or 0 for row in rows), 0.0)


@pytest.mark.parametrize("portal", JOBS)
def test_loads_latest_payroll(spark, input_dir, landed, portal):
    assert_same_rows(
        JOBS[portal](spark, input_dir), plain.load_latest_payroll(landed, portal)
    )


def test_backfill(spark, input_dir, landed):
    assert_same_rows(
        payrolls.backfill_all_releases(spark, input_dir), plain.backfill(landed)
    )


def test_stream_release_loads(spark, input_dir, landed):
    rows_by_release = group_by(plain.backfill(landed), "portal", "release_id")
    expected = [
        {
            "portal": portal,
            "release_id": release_id,
            "n_files": len(latest_files),
            "n_unreadable": sum(files.read(file) is None for file in latest_files),
            "n_rows": len(rows_by_release[portal, release_id]),
            "total_pay": total_pay(rows_by_release[portal, release_id]),
        }
        for (portal, release_id), latest_files in group_by(
            plain.get_latest_files(landed), "portal", "release_id"
        ).items()
        if release_id != "register"
    ]
    assert_same_rows(stream_release_loads(spark, input_dir), expected)


def test_newest_releases(spark, input_dir, landed):
    portals = [row["portal"] for row in landed["portals"]]
    expected = [
        {"portal": portal, "release_id": release_id}
        for portal in portals
        for release_id in plain.pick(landed, portal)
    ]
    assert_same_rows(store.newest_releases(spark, input_dir), expected)


def test_newest_release_problems_account_for_all_dropped_rows(spark, input_dir, landed):
    problems = group_by(
        collect_rows(store.newest_release_problems(spark, input_dir)),
        "portal",
        "release_id",
    )
    files_by_release = group_by(plain.get_latest_files(landed), "portal", "release_id")
    for portal in set(files.FORMATS) - {"corp.test"}:
        for release_id in plain.pick(landed, portal):
            n_dropped = len(plain.posts(landed, portal, release_id)) - len(
                plain.load(landed, portal, release_id)
            )
            n_unreadable = sum(
                files.read(file) is None
                for file in files_by_release[portal, release_id]
            )
            assert (
                sum(row["n_rows"] for row in problems[portal, release_id])
                == n_dropped + n_unreadable
            )


def test_release_agencies(spark, input_dir, landed):
    agency_columns = {
        "gov": 24,
        "es": 1,
        "mg": 6,
        "sp": 2,
        "pe": 0,
        "pr": 3,
        "ro": 1,
        "pa": "orgao",
        "ms": "orgao",
    }
    counts = Counter()
    for file in plain.get_latest_files(landed):
        column = agency_columns.get(file["portal"].split(".")[0])
        if column is not None and (
            file["portal"] != "pr.gov.test" or file["release_id"] == "register"
        ):
            for _, _, rows in (files.read(file) or [])[-1:]:
                names = (
                    field(row if column == "orgao" else dict(enumerate(row)), column)
                    for row in rows
                )
                counts.update(
                    (file["portal"], file["release_id"], name)
                    for name in names
                    if name is not None
                )
    domains = {
        (row["portal"], row["agency"]): row["agency_domain"]
        for row in landed["agencies"]
    }
    actual = collect_rows(agencies.release_agencies(spark, input_dir))
    assert collect_sorted_values(
        actual, "portal", "release_id", "agency", "n_rows"
    ) == sorted((*k, n) for k, n in counts.items())
    for row in actual:
        assert row["agency_domain"] == domains.get((row["portal"], row["agency"]))
        assert (row["search_text"] is None) == (row["agency_domain"] is not None)


def test_stale_portals(spark, input_dir, landed):
    stored_fingerprints = {
        portal: fingerprint for portal, (fingerprint, _) in plain.stored(landed).items()
    }
    latest_release_ids = {
        row["portal"]: plain.pick(landed, row["portal"]) for row in landed["portals"]
    }
    expected = [
        {
            "portal": portal,
            "release_ids": ids,
            "new_fingerprint": new_fingerprint,
            "stored_fingerprint": stored_fingerprints.get(portal),
        }
        for portal, ids in latest_release_ids.items()
        if ids
        and (new_fingerprint := plain.fingerprint(ids))
        != stored_fingerprints.get(portal)
    ]
    assert_same_rows(store.stale_portals(spark, input_dir), expected)


def test_refresh_rebuilds_changed_portals_and_is_idempotent(
    spark, input_dir, landed, tmp_path
):
    outcomes, refreshed = plain.refresh(landed)
    expected = []
    for portal, outcome in outcomes.items():
        fingerprint, rows = refreshed.get(portal, (None, []))
        n_domains = len({row["agency_domain"] for row in rows} - {None})
        metrics = {
            "n_rows": len(rows),
            "n_domains": n_domains,
            "total_pay": total_pay(rows),
        }
        expected.append(
            {
                "portal": portal,
                "outcome": outcome,
                "fingerprint": fingerprint,
                **metrics,
            }
        )
    assert_same_rows(store.refresh_payroll_store(spark, input_dir, tmp_path), expected)
    expected_on_rerun = [
        {**row, "outcome": row["outcome"].replace("rebuilt", "unchanged")}
        for row in expected
    ]
    assert_same_rows(
        store.refresh_payroll_store(spark, input_dir, tmp_path), expected_on_rerun
    )


def test_refresh_and_lookup(spark, input_dir, landed):
    _, refreshed = plain.refresh(landed, pages.extend_agencies(landed))
    emails = {request["email"] for request in landed["lookup_requests"]} - {None}
    expected = [
        row for email in emails for row in plain.lookup(landed, refreshed, email)
    ]
    assert_same_rows(lookups.refresh_and_lookup_pay(spark, input_dir), expected)


def test_publish_assigns_row_numbers_to_current_rows_and_is_idempotent(
    spark, input_dir, landed, tmp_path
):
    published = collect_rows(store.publish_snapshots(spark, input_dir, tmp_path))
    expected = [
        {
            "portal": portal,
            "fingerprint": fingerprint,
            **select_columns(row, "row_id", *plain.COLUMNS),
        }
        for portal, (fingerprint, rows) in plain.stored(landed).items()
        for row in rows
    ]
    assert_same_rows(
        [select_columns(row, *set(row) - {"row_no"}) for row in published], expected
    )
    for rows in group_by(published, "portal").values():
        assert sorted(row["row_no"] for row in rows) == list(range(1, len(rows) + 1))

    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(store.publish_snapshots(spark, input_dir, tmp_path), published)
    assert get_file_mtimes(tmp_path) == mtimes_before
