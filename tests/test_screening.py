"""Tests for release screening against a pure-Python reference. Hard-coded names and amounts are synthetic."""

from bisect import bisect_right
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal

from payglass.plans.payrolls import screen_releases
from payglass.plans.store import refresh_payroll_store, refresh_screened_releases
from payglass.sources import catalog
from payglass.sources.tables import Tables
from payglass.storage.store import SnapshotStore, open_store
from payglass.storage.table import OutputFolder
from tests import samples
from tests.plain import files
from tests.plain import payrolls as plain
from tests.plain.basics import group_by
from tests.samples import mg_file
from tests.support import (
    assert_same_rows,
    parse_utc,
    get_file_mtimes,
    write_input_tables,
    collect_rows,
    collect_sorted_values,
)


def reference_comparison(current_rows, previous_rows):
    def get_staff_keys(rows):
        return {
            (row["agency"], row["staff_name"])
            for row in rows
            if None not in (row["agency"], row["staff_name"])
        }

    def get_sorted_pay(rows):
        amounts = (
            Decimal(repr(row["monthly_pay"]))
            for row in rows
            if row["monthly_pay"] is not None
        )
        return sorted(pay.quantize(Decimal("0.01"), ROUND_HALF_UP) for pay in amounts)

    retention_rate = (
        len(get_staff_keys(current_rows) & get_staff_keys(previous_rows))
        / len(get_staff_keys(previous_rows))
        if get_staff_keys(previous_rows)
        else None
    )
    a = get_sorted_pay(current_rows)
    b = get_sorted_pay(previous_rows)
    ks_statistic = (
        max(
            abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b))
            for x in a + b
        )
        if a and b
        else None
    )
    is_held = (
        not current_rows
        or (retention_rate is not None and retention_rate < 0.5)
        or round(ks_statistic or 0, 12) > 0.25
    )
    return {"kept_share": retention_rate, "pay_shift": ks_statistic, "is_held": is_held}


def reference_screening(input_tables):
    rows_by_release = group_by(plain.backfill(input_tables), "portal", "release_id")
    last_release_by_series = {}
    file_groups = group_by(
        input_tables["release_files"], "portal", "release_id"
    ).items()
    for _, portal, release_id in sorted(
        (min(file["landed_at"] for file in group), *key) for key, group in file_groups
    ):
        if portal not in files.FORMATS or release_id == "register":
            continue
        series_key = portal, portal == "gov.test" and release_id[-5:]
        previous_release_id, last_release_by_series[series_key] = (
            last_release_by_series.get(series_key),
            release_id,
        )
        current_rows = rows_by_release[portal, release_id]
        previous_rows = rows_by_release[portal, previous_release_id]
        yield {
            "portal": portal,
            "release_id": release_id,
            "previous_release_id": previous_release_id,
            "n_rows": len(current_rows),
            **reference_comparison(current_rows, previous_rows),
        }


def test_screen_releases_matches_reference(spark, input_dir, landed):
    assert_same_rows(screen_releases(spark, input_dir), reference_screening(landed))


def test_metrics_at_threshold_pass_and_all_hold_reasons_are_listed(spark, tmp_path):
    release_files = [
        mg_file("z", {"A": "1", "B": "2", "C": "3", "D": "4"}, landed_at="2024-01-01"),
        mg_file("b", {"A": "9", "B": "2", "E": "3", "F": "4"}),
        mg_file("c", {"A": "90", "G": "80", "H": "70"}),
        samples.release_file("mg.gov.test", "d", b"\xff"),
        mg_file("e", {"A": "1"}),
    ]
    input_dir = write_input_tables(
        tmp_path,
        release_files=release_files,
        agencies=[samples.agency("mg.gov.test")],
        portals=[],
    )
    screened_df = screen_releases(spark, input_dir, tmp_path / "out")
    assert collect_sorted_values(screened_df, *screened_df.columns[1:]) == [
        ("b", "z", 4, 0.5, 0.25, False),
        ("c", "b", 3, 0.25, 1.0, True),
        ("d", "c", 0, 0.0, None, True),
        ("e", "d", 1, None, None, False),
        ("z", None, 4, None, None, False),
    ]
    assert collect_sorted_values(
        OutputFolder(spark, tmp_path / "out").read("held_releases"),
        "release_id",
        "reasons",
    ) == [
        ("c", ["too few people kept", "pay shifted"]),
        ("d", ["no rows", "too few people kept"]),
    ]


def test_screened_refresh_publishes_exactly_the_releases_passing_reference_checks(
    spark, input_dir, tmp_path
):
    store_before = open_store(Tables(spark, input_dir))
    outcomes = collect_rows(refresh_screened_releases(spark, input_dir, tmp_path))
    store_after = SnapshotStore(spark, tmp_path)
    loaded_outcomes = {
        row["portal"]: row for row in outcomes if row["outcome"] in ("rebuilt", "held")
    }
    held_snapshots = {
        portal: store_after.failed_load(portal).snapshot
        for portal, row in loaded_outcomes.items()
        if row["outcome"] == "held"
    }
    latest_df = store_after.rows((store_after.current | held_snapshots).values())
    old_rows = group_by(collect_rows(store_before.rows()), "portal")
    new_rows = group_by(collect_rows(latest_df), "portal")
    assert any(row["pay_shift"] for row in loaded_outcomes.values())
    for portal, row in loaded_outcomes.items():
        actual = {
            "kept_share": row["kept_share"],
            "pay_shift": row["pay_shift"],
            "is_held": portal in held_snapshots,
        }
        assert_same_rows(
            [actual], [reference_comparison(new_rows[portal,], old_rows[portal,])]
        )
    updated_portals = {
        portal
        for portal, snapshot in store_after.current.items()
        if snapshot != store_before.current.get(portal)
    }
    assert updated_portals == set(loaded_outcomes) - set(held_snapshots)


def test_release_is_held_until_missing_file_arrives_or_unscreened_refresh_runs(
    spark, tmp_path, monkeypatch
):
    mg_portal = "mg.gov.test"
    other_portal = "other.test"
    store_dir = tmp_path / "store"
    sources = [
        catalog.MG,
        replace(catalog.MG, portal=other_portal, pick=catalog.pick_greatest_landed),
    ]
    seed_tables = samples.stored_payroll(dict.fromkeys("ABCD", 1000.0), mg_portal)
    input_dir = write_input_tables(
        tmp_path,
        **seed_tables,
        agencies=[samples.agency(mg_portal), samples.agency(other_portal)],
    )

    def run_screened_refresh(month, *new_files):
        write_input_tables(
            tmp_path,
            portal_pages=[samples.banner_listing(month)],
            release_files=new_files,
        )
        outcomes_df = refresh_screened_releases(
            spark, input_dir, store_dir, sources=sources
        )
        return collect_sorted_values(
            outcomes_df, "portal", "outcome", "reason", "kept_share", "pay_shift"
        )

    def get_stored_pay():
        return collect_sorted_values(
            SnapshotStore(spark, store_dir).rows().filter(f"portal = '{mg_portal}'"),
            "monthly_pay",
        )

    incomplete_outcomes = [(mg_portal, "held", "too few people kept", 0.25, 0.0)]
    assert (
        run_screened_refresh("Janeiro/2024", mg_file("0124", {"A": "900"}))
        == incomplete_outcomes
        and get_stored_pay() == [1000] * 4
    )
    mtimes_before = get_file_mtimes(store_dir)
    assert (
        run_screened_refresh("Janeiro/2024") == incomplete_outcomes
        and get_file_mtimes(store_dir) == mtimes_before
    )
    assert run_screened_refresh(
        "Janeiro/2024", mg_file("0124", {"B": "900"}, "b.csv")
    ) == [(mg_portal, "rebuilt", None, 0.5, 0.0)]

    pay_in_cents_outcome = (mg_portal, "held", "pay shifted", 1.0, 1.0)
    assert run_screened_refresh(
        "Fevereiro/2024", mg_file("0224", dict.fromkeys("AB", "90000"))
    ) == [pay_in_cents_outcome]
    write_input_tables(tmp_path, portals=[samples.portal(other_portal)])
    other_portal_file = mg_file("0224", {"Z": "1"}) | {"portal": other_portal}
    assert run_screened_refresh("Fevereiro/2024", other_portal_file) == [
        pay_in_cents_outcome,
        (other_portal, "rebuilt", None, None, None),
    ]
    assert get_stored_pay() == [1000] * 2

    monkeypatch.delattr("payglass.plans.refresh.read_landed")
    refresh_payroll_store(
        spark, input_dir, store_dir, as_of=parse_utc("2024-03-20"), sources=sources
    )
    current_snapshots = SnapshotStore(spark, store_dir).current
    assert (
        get_stored_pay() == [100_000] * 2
        and current_snapshots[mg_portal].snapshot_id
        != current_snapshots[other_portal].snapshot_id
    )
    assert (
        current_snapshots[mg_portal].published_micros
        == parse_utc("2024-03-20").timestamp() * 1e6
    )
