"""Compare name index lookups with a brute-force match of every address against every row. All data is synthetic."""

import random
import re
import shutil

import pytest
from pyspark.sql import functions as F

from payglass.cluster import create_local_df, session_settings
from payglass.operators import fragment_index, matching
from payglass.plans import lookups, store
from payglass.storage.name_index import NameIndex
from payglass.storage.store import SnapshotStore
from payglass.streaming.lookups import stream_lookup_pay
from payglass.streaming.runner import Pace
from tests import samples
from tests.plain.payrolls import COLUMNS, find_matching_rows
from tests.support import (
    parse_utc,
    get_file_mtimes,
    write_input_tables,
    collect_sorted_values,
)

PORTAL = "es.gov.test"
RNG = random.Random(0)
NAMES = [
    *("".join(RNG.choices("aAb ", k=RNG.randint(0, 20))) for _ in range(150)),
    *[
        "ANA DA SILVA",
        "MARIANA SILVANO",
        "SILVA ANA",
        "JOÃO LIMA",
        "A\\ (B",
        "😀😀😀😀😀 LI\nMA",
        None,
    ],
]
AGENCY_DOMAINS = [
    ("sesa", "sesa.es.gov.test"),
    ("", "ES.gov.test"),
    ("x", "es.gov.test"),
    ("sefaz", "elsewhere.test"),
]
ROWS = [
    {
        "row_id": n,
        "snapshot_id": 1,
        **dict(zip(COLUMNS, (name, pay, "A", *RNG.choice(AGENCY_DOMAINS)))),
    }
    for n, (name, pay) in enumerate(
        [(name, None) for name in NAMES * 3] + [("ANA SILVA", n) for n in range(40)]
    )
]
LOGINS = [
    *(
        ".".join("".join(RNG.choices("aaabbB %_", k=RNG.randint(0, 7))) for _ in "fl")
        for _ in range(80)
    ),
    *[
        "ana.silva",
        "AnaDa.Silva",
        "joao.lima",
        "jo_o.l%a",
        "a\\.(b",
        "ana.dasilva",
        "😀😀😀😀.li\nma",
        "zzzz.silva",
    ],
]
HOSTS = [
    "es.gov.test",
    "SESA.es.gov.test",
    "a.es.gov.test",
    "x.es.gov.test",
    "s%_.es.gov.test",
    ".es.gov.test",
]
EMAILS = [f"{login}@{host}" for login in LOGINS for host in HOSTS]


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    """Return an input directory and a store directory whose index has about eight rows per slot."""
    base_dir = tmp_path_factory.mktemp("it's indexed")
    input_dir = write_input_tables(
        base_dir, **samples.stored_payroll({}) | {"snapshot_rows": ROWS}
    )
    with session_settings(spark, {"spark.payglass.rowsPerTask": "2048"}):
        store.index_payroll_store(spark, input_dir, base_dir / "store")
    return input_dir, base_dir / "store"


def look_up(spark, input_dir, store_dir, emails):
    addresses_df = create_local_df(
        spark, [(email,) for email in emails], "email string"
    )
    return collect_sorted_values(
        lookups.lookup_pay(spark, input_dir, store_dir, addresses=addresses_df),
        "email",
        *COLUMNS[:2],
    )


def brute_force_matches(emails):
    rows = [{name: row[name] for name in COLUMNS} for row in ROWS]
    matches = [
        {"email": email, **row}
        for email in set(emails)
        for row in find_matching_rows(email, rows)
    ]
    return collect_sorted_values(matches, "email", *COLUMNS[:2])


@pytest.fixture
def index_plans(monkeypatch):
    """Capture the physical plans that scan the index, and make any read of snapshot rows fail."""
    plans, original_stage = [], fragment_index.stage

    def stage_spy(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        if "default.payglass_" in plan:
            plans.append(plan)
        return original_stage(df)

    monkeypatch.setattr(fragment_index, "stage", stage_spy)
    monkeypatch.delattr(SnapshotStore, "rows")
    return plans


def test_index_finds_all_matches_without_rescanning_payroll(
    spark, indexed, index_plans, any_scale
):
    mtimes_before = get_file_mtimes(indexed[1])
    assert len(brute_force_matches(EMAILS)) > 2_000
    assert look_up(
        spark, *indexed, [*EMAILS, *EMAILS[:9], None, "invalid"]
    ) == brute_force_matches(EMAILS)
    assert (
        store.index_payroll_store(spark, *indexed).count() == 1
        and get_file_mtimes(indexed[1]) == mtimes_before
    )


def test_hot_key_shared_by_many_addresses_is_refined(spark, indexed):
    hot_key_emails = [
        f"{first}{second}.silva@{PORTAL}"
        for first in "abcdefghijklmnopqrst"
        for second in "abcdefghijklmnopqrst"
    ]
    assert look_up(
        spark, *indexed, hot_key_emails * 2 + EMAILS[-30:]
    ) == brute_force_matches(hot_key_emails + EMAILS[-30:])


@pytest.mark.parametrize(
    "limit, join", [("-1", "SortMergeJoin"), ("100000", "ShuffledHashJoin")]
)
def test_join_does_not_shuffle_index(spark, indexed, index_plans, limit, join):
    with session_settings(
        spark,
        {"spark.payglass.broadcastBytes": limit, "spark.sql.shuffle.partitions": "13"},
    ):
        look_up(spark, *indexed, EMAILS)
    assert len(index_plans) == 2 and join in index_plans[1]
    for plan in index_plans:
        from_join_to_scan = re.search(r"(?s)Join .*?FileScan[^\n]*", plan)[0]
        assert "Exchange" not in from_join_to_scan
        assert "Bucketed: true" in from_join_to_scan or (
            plan is index_plans[0] and "BroadcastHashJoin" in plan
        )


def test_single_address_lookup_prunes_buckets(spark, indexed, index_plans):
    assert (
        look_up(spark, *indexed, [f"joão.lima@{PORTAL}"])
        == brute_force_matches([f"joão.lima@{PORTAL}"])
        != []
    )
    assert "SelectedBucketsCount: 1 out of 8" in index_plans[1]


def test_streaming_lookup_uses_index_for_every_micro_batch(spark, indexed, index_plans):
    emails = [f"joão.lima@{PORTAL}", f"ana.silva@{PORTAL}"]
    for request_id, email in enumerate(emails):
        write_input_tables(
            indexed[0], lookup_requests=[samples.lookup_request(request_id, email)]
        )
    results_df = stream_lookup_pay(spark, *indexed, pace=Pace(files_per_batch=1))
    assert collect_sorted_values(results_df, "request_id", "n_matches") == [
        (n, len(brute_force_matches([e]))) for n, e in enumerate(emails)
    ]


def test_refresh_reindexes_only_replaced_snapshots(spark, tmp_path):
    def refresh(month, release_id, salaries):
        write_input_tables(
            tmp_path,
            portal_pages=[samples.banner_listing(month)],
            release_files=[samples.mg_file(release_id, salaries)],
        )
        store.refresh_payroll_store(
            spark, input_dir, store_dir, portals=["mg.gov.test"]
        )
        return NameIndex(SnapshotStore(spark, store_dir))

    input_dir = write_input_tables(
        tmp_path, **samples.stored_payroll({"ANA LIMA": 5.0})
    )
    store_dir = tmp_path / "store"
    write_input_tables(
        tmp_path,
        portals=[samples.portal("mg.gov.test")],
        agencies=[samples.agency("mg.gov.test")],
    )
    assert refresh("Janeiro/2024", "0124", {"ANA LIMA": "900"}).current() == {}
    store.index_payroll_store(spark, input_dir, store_dir)
    before = NameIndex(SnapshotStore(spark, store_dir)).current()
    index = refresh("Fevereiro/2024", "0224", {"ANA LIMA": "1800"})
    assert [
        portal
        for portal, portal_index in index.current().items()
        if portal_index != before[portal]
    ] == ["mg.gov.test"]
    assert len(index.retired_folders()) == 2
    emails = [f"ana.lima@{PORTAL}", "ana.lima@mg.gov.test"]
    assert [pay for *_, pay in look_up(spark, input_dir, store_dir, emails)] == [
        5,
        2000,
    ]


def test_skewed_name_is_split_across_slots(spark):
    name_expr = "if(id % 3 = 0, 'MARIA SILVA', md5(string(id))) AS staff_name"
    columns = [
        "1L AS snapshot_id",
        "'p' AS portal",
        name_expr,
        "double(id) AS monthly_pay",
    ]
    payroll_df = spark.range(3_000).selectExpr(
        *columns, "'A' AS agency", "'' AS acronym", "'p' AS agency_domain"
    )
    with session_settings(spark, {"spark.payglass.rowsPerTask": str(256 * 50)}):
        entries_df = fragment_index.entries(
            payroll_df, fragment_index.count_keys(payroll_df)
        )
    assert entries_df.groupBy("slot").count().agg(F.max("count")).first()[0] < 100


def test_suggestions_use_index_to_find_unmatched_addresses(
    spark, tmp_path, monkeypatch
):
    requests = [
        samples.lookup_request(n, f"{login}@{PORTAL}")
        for n, login in enumerate(["joao.lima", "joão.lima"])
    ]
    input_dir = write_input_tables(
        tmp_path, **samples.stored_payroll({"JOÃO LIMA": 1.0}), lookup_requests=requests
    )
    store.index_payroll_store(spark, input_dir, tmp_path / "store")
    monkeypatch.delattr(matching, "under_asked_keys")
    suggestions_df = lookups.suggest_unmatched_addresses(
        spark, input_dir, tmp_path / "store"
    )
    assert collect_sorted_values(suggestions_df, "email", "staff_name") == [
        (f"joao.lima@{PORTAL}", "JOÃO LIMA")
    ]


def test_as_of_lookup_uses_each_snapshot_index_when_available(
    spark, tmp_path, monkeypatch
):
    seed = samples.stored_payroll({})
    store_dir = tmp_path / "store"
    months = {7: "2024-01", 3: "2024-02", 5: "2024-03"}
    snapshots = [
        seed["snapshots"][0] | {"snapshot_id": n, "published_at": parse_utc(f"{m}-01")}
        for n, m in months.items()
    ]
    rows = [row | {"snapshot_id": [7, 3, 5][row["row_id"] // 2 % 3]} for row in ROWS]
    hot_key_emails = [
        f"{first}{second}.silva@{PORTAL}"
        for first in "abcdefghijklmnopq"
        for second in "abcdefghijklmnopq"
    ]
    cases = [(email, n) for email in EMAILS[::3] for n in (*months, None)] + [
        (email, 3) for email in hot_key_emails
    ]
    requests = [
        samples.lookup_request(i, email, f"{months.get(n, '2023-12')}-15")
        for i, (email, n) in enumerate(cases)
    ]
    input_dir = write_input_tables(
        tmp_path,
        **seed | {"snapshots": snapshots, "snapshot_rows": rows},
        lookup_requests=requests,
    )

    def run_lookup(job):
        return collect_sorted_values(
            job(spark, input_dir, store_dir), "request_id", "snapshot_id", "n_matches"
        )

    rows_by_snapshot = {
        n: [
            {name: row[name] for name in COLUMNS}
            for row in rows
            if row["snapshot_id"] == n
        ]
        for n in months
    }
    expected = [
        (i, n, len(list(find_matching_rows(email, rows_by_snapshot.get(n, [])))))
        for i, (email, n) in enumerate(cases)
    ]
    assert all(
        sum(n_matches for _, snapshot_id, n_matches in expected if snapshot_id == n)
        > 100
        for n in months
    )
    with monkeypatch.context() as patch:
        patch.delattr("payglass.storage.name_index.match")
        assert run_lookup(lookups.index_and_lookup_pay_as_of) == expected

    (partition_dir,) = store_dir.glob("index/write=*/entries/snapshot_id=7")
    shutil.rmtree(partition_dir)
    assert run_lookup(lookups.lookup_pay_as_of) == expected
    assert run_lookup(lookups.index_and_lookup_pay_as_of) == expected
    assert sorted(
        folder.name[-1] for folder in store_dir.glob("index/write=*/keys/snapshot_id=*")
    ) == list("3577")


@pytest.mark.parametrize(
    ("asked_on", "in_force"), [("2024-02-15", [3]), ("2023-12-15", [])]
)
def test_as_of_lookup_without_index_builds_keys_only_for_requested_snapshots(
    spark, tmp_path, monkeypatch, asked_on, in_force
):
    seed = samples.stored_payroll({"ANA LIMA": 1.0})
    months = {7: "2024-01", 3: "2024-02", 5: "2024-03"}
    snapshots = [
        seed["snapshots"][0] | {"snapshot_id": n, "published_at": parse_utc(f"{m}-01")}
        for n, m in months.items()
    ]
    rows = [
        seed["snapshot_rows"][0]
        | {"snapshot_id": n, "row_id": n, "monthly_pay": float(n)}
        for n in months
    ]
    emails = [f"ana.lima@{PORTAL}", None, f"ana@{PORTAL}", "ana.lima@elsewhere.example"]
    requests = [
        samples.lookup_request(request_id, email, asked_on)
        for request_id, email in enumerate(emails)
    ] * 2
    input_dir = write_input_tables(
        tmp_path,
        **seed | {"snapshots": snapshots, "snapshot_rows": rows},
        lookup_requests=requests,
    )
    keyed_snapshot_ids = []
    original_under_asked_keys = matching.under_asked_keys

    def under_asked_keys_spy(payroll, *args):
        keyed_snapshot_ids.extend(collect_sorted_values(payroll, "snapshot_id"))
        return original_under_asked_keys(payroll, *args)

    monkeypatch.setattr(matching, "under_asked_keys", under_asked_keys_spy)
    results = collect_sorted_values(
        lookups.lookup_pay_as_of(spark, input_dir),
        "request_id",
        "snapshot_id",
        "n_matches",
        "max_pay",
    )
    assert results == [
        (0, 3, 1, 3.0) if in_force else (0, None, 0, None),
        *((n, None, 0, None) for n in (1, 2, 3)),
    ]
    assert keyed_snapshot_ids == in_force
