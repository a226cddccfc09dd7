"""Tests for snapshot store refreshes: new releases, failed loads, interruptions and custom sources."""

import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from payglass.plans.agencies import extend_agencies
from payglass.plans.landing import scan_ods_releases
from payglass.plans.lookups import lookup_pay, lookup_pay_as_of, refresh_and_lookup_pay
from payglass.plans.payrolls import backfill_all_releases, build_payroll, payroll_mg
from payglass.plans.store import (
    coverage_digest,
    publish_snapshots,
    refresh_payroll_store,
    snapshot_freshness,
    stale_portals,
)
from payglass.sources import catalog
from payglass.sources.source import register_source
from payglass.storage.commits import CommitLog
from payglass.storage.store import SnapshotStore
from payglass.storage.table import OutputFolder
from tests import samples
from tests.samples import banner_listing, mg_file, release_file
from tests.support import (
    parse_utc,
    get_file_mtimes,
    write_input_tables,
    collect_sorted_values,
)

MG_PORTAL = "mg.gov.test"


@pytest.fixture
def site(spark, tmp_path):
    """Set up an input directory with one release for one portal, and an empty store."""
    input_dir = write_input_tables(
        tmp_path / "in",
        portals=[samples.portal(MG_PORTAL)],
        agencies=[samples.agency(MG_PORTAL)],
        portal_pages=[banner_listing("Janeiro/2024", "2024-02-01")],
        release_files=[mg_file("0124", {"ANA LIMA": "900"})],
    )
    store_dir = str(tmp_path / "store")

    def refresh(*extra_sources, **options):
        outcomes_df = refresh_payroll_store(
            spark, input_dir, store_dir, sources=[catalog.MG, *extra_sources], **options
        )
        return dict(collect_sorted_values(outcomes_df, "portal", "outcome"))

    def get_stored_rows():
        return collect_sorted_values(
            SnapshotStore(spark, store_dir).rows(), "staff_name", "monthly_pay"
        )

    return SimpleNamespace(
        inputs=input_dir, store=store_dir, refresh=refresh, stored=get_stored_rows
    )


def make_custom_source(select_exprs):
    return register_source(
        "Company",
        "Own.test",
        "https://own.test/",
        pick=lambda tables, portal, as_of: tables.spark.sql("SELECT 7 AS release_id"),
        load=lambda releases: releases.tables.spark.range(1).selectExpr(*select_exprs),
    )


CUSTOM_PAYROLL_COLUMNS = [
    "'RUI SA' STAFF_NAME",
    "5 monthly_pay",
    "'HQ' agency",
    "'' acronym",
    "'own.test' agency_domain",
]


def test_rerun_on_same_release_writes_nothing(spark, site):
    first_result = collect_sorted_values(
        payroll_mg(spark, site.inputs, site.store), "release_id", "monthly_pay"
    )
    mtimes_before = get_file_mtimes(site.store)
    second_result = collect_sorted_values(
        payroll_mg(spark, site.inputs, site.store), "release_id", "monthly_pay"
    )
    assert first_result == second_result == [("0124", 1000)]
    assert get_file_mtimes(site.store) == mtimes_before


def test_new_release_replaces_snapshot_only_when_complete(spark, site):
    assert site.refresh() == {MG_PORTAL: "rebuilt"}
    write_input_tables(
        site.inputs,
        portal_pages=[
            banner_listing("Fevereiro/2024"),
            banner_listing("Março/2024", "2024-03-09", status=503),
        ],
    )
    assert collect_sorted_values(
        stale_portals(spark, site.inputs, site.store, sources=[catalog.MG]),
        "release_ids",
    ) == [["0224"]]
    assert site.refresh() == {MG_PORTAL: "failed"}

    unknown_agency_file = mg_file(
        "0224", {"EVA": "9", "IVO": "9"}, "c.csv", agency_name="NEW UNIT"
    )
    empty_file = release_file(MG_PORTAL, "0224", b"", "b.csv")
    write_input_tables(
        site.inputs,
        release_files=[
            mg_file("0224", {"ANA LIMA": "1800"}),
            empty_file,
            unknown_agency_file,
        ],
    )
    assert site.refresh() == {MG_PORTAL: "failed"}
    assert site.stored() == [("ANA LIMA", 1000)]
    assert collect_sorted_values(
        SnapshotStore(spark, site.store).problems(), "problem", "n_rows"
    ) == [
        ("unknown agency: NEW UNIT", 2),
        (f"unreadable csv file: it is empty (file {empty_file['file_id']})", 1),
    ]

    write_input_tables(
        site.inputs,
        release_files=[
            mg_file("0224", {"RUI SA": "90"}, "b.csv", landed_at="2024-03-02")
        ],
    )
    assert site.refresh() == {MG_PORTAL: "rebuilt"}
    assert site.stored() == [("ANA LIMA", 2000), ("RUI SA", 100)]
    assert site.refresh() == {MG_PORTAL: "unchanged"}
    store = SnapshotStore(spark, site.store)
    assert store.retired_folders() and not any(
        f.endswith(store.current[MG_PORTAL].folder) for f in store.retired_folders()
    )


def test_interrupt_before_commit_leaves_store_unchanged_and_retry_succeeds(
    site, monkeypatch
):
    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(CommitLog, "commit", raise_interrupt)
        site.refresh()
    assert site.stored() == []
    assert site.refresh() == {MG_PORTAL: "rebuilt"}
    assert site.stored() == [("ANA LIMA", 1000)]


def test_digest_is_plain_json_and_freshness_is_computed_on_read(spark, site):
    site.refresh(as_of=parse_utc("2024-02-01"))
    (digest_path,) = Path(site.store).glob("digests/*/*/*.json")
    subdomains = [{"d": f"sesa.{MG_PORTAL}", "c": 1}]
    assert json.loads(digest_path.read_text()) == {
        "uf": "State",
        "portal": f"https://{MG_PORTAL}/",
        "tld": MG_PORTAL,
        "subs": subdomains,
    }
    for as_of, is_fresh in {"2024-03-03T23:00": True, "2024-03-04": False}.items():
        assert collect_sorted_values(
            coverage_digest(spark, site.inputs, site.store, parse_utc(as_of)),
            "refreshed",
        ) == [is_fresh]


def test_custom_source_is_published_and_searchable(spark, site):
    assert site.refresh(
        make_custom_source(CUSTOM_PAYROLL_COLUMNS), portals=["own.test"]
    ) == {"own.test": "rebuilt"}
    addresses_df = spark.sql("SELECT 'rui.sa@own.test' AS email")
    assert collect_sorted_values(
        lookup_pay(spark, site.inputs, site.store, addresses=addresses_df),
        "monthly_pay",
    ) == [5]


def test_failing_source_does_not_block_other_sources(site):
    failing_source = make_custom_source(
        [*CUSTOM_PAYROLL_COLUMNS[1:], "string(raise_error('broken loader')) staff_name"]
    )
    assert site.refresh(failing_source) == {MG_PORTAL: "rebuilt", "own.test": "failed"}


def test_incomplete_sources_are_rejected(spark, site):
    with pytest.raises(ValueError, match="jurisdiction, portal .a root domain., load"):
        register_source(
            " ", "a/b", "https://a/", pick=catalog.pick_greatest_landed, load=None
        )
    with pytest.raises(ValueError, match="acronym, agency_domain"):
        build_payroll(
            spark, site.inputs, make_custom_source(CUSTOM_PAYROLL_COLUMNS[:3])
        )


def test_refresh_and_lookup_resolves_agencies_and_loads_only_requested_portals(
    spark, site
):
    search_page = {
        "search_id": 1,
        "portal": MG_PORTAL,
        "agency": "NEW UNIT",
        "engine_no": 3,
        "fetched_at": parse_utc("2024-01-01"),
    }
    write_input_tables(
        site.inputs,
        release_files=[
            mg_file("0124", {"EVA REIS": "90"}, "b.csv", agency_name="NEW UNIT")
        ],
        search_pages=[
            {
                **search_page,
                "page_body": f'[{{"href": "https://www.unit.{MG_PORTAL}/"}}]',
            }
        ],
        lookup_requests=[
            samples.lookup_request(1, f"eva.reis@unit.{MG_PORTAL}"),
            samples.lookup_request(2, "invalid@own.test"),
        ],
    )
    sources = [catalog.MG, make_custom_source(CUSTOM_PAYROLL_COLUMNS)]
    matches_df = refresh_and_lookup_pay(spark, site.inputs, site.store, sources=sources)
    assert collect_sorted_values(matches_df, "monthly_pay", "tokens") == [
        (100, ["EVA", "REIS", f"unit.{MG_PORTAL}"])
    ]
    assert list(SnapshotStore(spark, site.store).current) == [MG_PORTAL]
    mtimes_before = get_file_mtimes(site.store)
    assert (
        refresh_and_lookup_pay(spark, site.inputs, site.store, sources=sources).count()
        == 1
    )
    assert get_file_mtimes(site.store) == mtimes_before


def test_single_portal_job_uses_stored_agency_dimension_and_as_of_time(spark, site):
    search_page = {
        "search_id": 1,
        "portal": MG_PORTAL,
        "agency": "NEW UNIT",
        "engine_no": 3,
        "fetched_at": parse_utc("2024-01-01"),
    }
    write_input_tables(
        site.inputs,
        release_files=[
            mg_file("0124", {"EVA REIS": "90"}, "b.csv", agency_name="NEW UNIT")
        ],
        search_pages=[
            {**search_page, "page_body": f'[{{"href": "https://unit.{MG_PORTAL}/"}}]'}
        ],
    )
    extend_agencies(spark, site.inputs, site.store)
    assert collect_sorted_values(
        payroll_mg(spark, site.inputs, site.store, parse_utc("2025-01-01")), "acronym"
    ) == ["sesa", "unit"]
    assert collect_sorted_values(
        SnapshotStore(spark, site.store).manifest(), "published_at"
    ) == [parse_utc("2025-01-01")]


def test_lookups_use_previous_snapshot_until_unreadable_file_is_replaced(spark, site):
    def run_lookup():
        return collect_sorted_values(
            refresh_and_lookup_pay(
                spark, site.inputs, site.store, sources=[catalog.MG]
            ),
            "monthly_pay",
        )

    site.refresh()
    write_input_tables(
        site.inputs,
        portal_pages=[banner_listing("Fevereiro/2024")],
        release_files=[release_file(MG_PORTAL, "0224", b"")],
        search_pages=[],
        lookup_requests=[samples.lookup_request(1, f"ana.lima@{MG_PORTAL}")],
    )
    assert run_lookup() == [1000]
    mtimes_before = get_file_mtimes(site.store)
    assert run_lookup() == [1000]
    assert get_file_mtimes(site.store) == mtimes_before
    write_input_tables(
        site.inputs,
        release_files=[mg_file("0224", {"ANA LIMA": "1800"}, landed_at="2024-03-02")],
    )
    assert run_lookup() == [2000]


def test_backfill_rerun_overwrites_release_even_when_empty(spark, site, tmp_path):
    def run_backfill():
        return collect_sorted_values(
            backfill_all_releases(spark, site.inputs, tmp_path / "out", [catalog.MG]),
            "release_id",
        )

    write_input_tables(site.inputs, release_files=[mg_file("1223", {"ANA LIMA": "9"})])
    assert run_backfill() == ["0124", "1223"]
    write_input_tables(
        site.inputs, release_files=[mg_file("1223", {}, landed_at="2024-03-02")]
    )
    assert run_backfill() == ["0124"]


@pytest.fixture
def seeded(spark, site):
    """Seed `site` with one MG snapshot and two ES snapshots, where the older ES snapshot has the higher ID."""
    es_portal = "es.gov.test"
    snapshot_specs = [
        (9, es_portal, "2024-01-01", 1.0),
        (2, es_portal, "2024-02-01", 2.0),
        (3, MG_PORTAL, "2024-02-01", 3.0),
    ]
    write_input_tables(
        site.inputs,
        portals=[samples.portal(es_portal)],
        snapshots=[
            {
                "snapshot_id": snapshot_id,
                "portal": portal,
                "release_ids": ["0124"],
                "n_bytes": 1,
                "published_at": parse_utc(day),
            }
            for snapshot_id, portal, day, _ in snapshot_specs
        ],
        snapshot_rows=[
            {
                "row_id": snapshot_id,
                "snapshot_id": snapshot_id,
                "staff_name": "ANA LIMA",
                "monthly_pay": pay,
                **samples.agency(portal),
            }
            for snapshot_id, portal, _, pay in [
                *snapshot_specs,
                (10, MG_PORTAL, "never published", 4.0),
            ]
        ],
        lookup_requests=[
            samples.lookup_request(1, f"ana.lima@{es_portal}", "2024-01-15"),
            samples.lookup_request(2, f"ana.lima@{MG_PORTAL}", "2024-04-01"),
        ],
    )
    return spark, site.inputs, site.store


def test_failed_release_is_retried_only_when_files_or_agencies_change(spark, site):
    def load_and_assert_idempotent():
        first_result = collect_sorted_values(
            payroll_mg(spark, site.inputs, site.store), "staff_name"
        )
        mtimes_before = get_file_mtimes(site.store)
        assert (
            collect_sorted_values(
                payroll_mg(spark, site.inputs, site.store), "staff_name"
            )
            == first_result
        )
        assert get_file_mtimes(site.store) == mtimes_before
        return first_result

    write_input_tables(
        site.inputs,
        release_files=[
            mg_file(
                "0124", {"EVA": "9"}, landed_at="2024-03-02", agency_name="NEW UNIT"
            )
        ],
    )
    assert load_and_assert_idempotent() == []
    write_input_tables(
        site.inputs, release_files=[release_file(MG_PORTAL, "0124", b"", "b.csv")]
    )
    assert load_and_assert_idempotent() == []
    write_input_tables(site.inputs, agencies=[samples.agency(MG_PORTAL, "NEW UNIT")])
    assert load_and_assert_idempotent() == ["EVA"] and site.stored() == []
    write_input_tables(
        site.inputs,
        release_files=[mg_file("0124", {"RUI": "9"}, "b.csv", landed_at="2024-03-02")],
    )
    assert load_and_assert_idempotent() == ["EVA", "RUI"] and len(site.stored()) == 2


def test_undecodable_files_do_not_block_other_portals(spark, site, tmp_path):
    # The extreme repeat counts are synthetic test values.
    rows = [
        samples.ods_row(f'<text:s text:c="{10**15}"/>'),
        samples.ods_row("NOME", repeats=10**15),
    ]
    malformed_files = [
        release_file("ods.test", "r", samples.ods_bytes(row), f"{index}.ods")
        for index, row in enumerate(rows)
    ]
    portals = [samples.portal("ods.test"), samples.portal("crash.test")]
    write_input_tables(
        site.inputs,
        portals=portals,
        release_files=[*malformed_files, release_file("crash.test", "r", b"A")],
    )
    assert scan_ods_releases(spark, site.inputs, tmp_path / "out").isEmpty()
    assert OutputFolder(spark, tmp_path / "out").read("quarantine").count() == 2

    ods_source = replace(
        catalog.STATE_COURT, portal="ods.test", pick=catalog.pick_greatest_landed
    )
    failing_source = replace(
        catalog.COMPANY,
        portal="crash.test",
        layout=replace(catalog.COMPANY.layout, separator="too long"),
    )
    assert site.refresh(ods_source, failing_source) == {
        MG_PORTAL: "rebuilt",
        "ods.test": "failed",
        "crash.test": "failed",
    }


def test_builtin_sources_support_refresh_and_lookup_with_custom_country_suffix(
    spark, tmp_path
):
    mg_portal, pa_portal = "mg.gov.br", "pa.gov.br"
    search_html = "".join(
        f'<a href="https://{host}/"><h3>x</h3></a>'
        for host in ("abroad.test", f"unit.{mg_portal}")
    )
    api_page = b'{"data": [{"nome": "RUI SA", "orgao": "HEALTH", "salario_bruto": 9}]}'
    input_dir = write_input_tables(
        tmp_path,
        portals=[samples.portal(mg_portal), samples.portal(pa_portal)],
        agencies=[samples.agency(pa_portal)],
        portal_pages=[banner_listing("Janeiro/2024") | {"portal": mg_portal}],
        release_probes=[samples.probe(pa_portal, "2024-01", n_records=1)],
        release_files=[
            mg_file("0124", {"EVA REIS": "90"}) | {"portal": mg_portal},
            release_file(pa_portal, "2024-01", api_page, "a.json"),
        ],
        search_pages=[
            {
                "search_id": 1,
                "portal": mg_portal,
                "agency": "HEALTH",
                "engine_no": 2,
                "page_body": search_html,
            }
        ],
        lookup_requests=[
            samples.lookup_request(1, f"eva.reis@unit.{mg_portal}"),
            samples.lookup_request(2, f"rui.sa@{pa_portal}"),
        ],
    )
    matches_df = refresh_and_lookup_pay(
        spark,
        input_dir,
        sources=catalog.get_sources_with_suffix(".br"),
        country_suffix=".br",
    )
    assert collect_sorted_values(matches_df, "portal", "monthly_pay") == [
        (mg_portal, 100),
        (pa_portal, 10),
    ]
