"""Maintenance jobs for the payroll store: refresh, publishing and health checks."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from payglass.cluster import run_concurrently, create_local_df
from payglass.functions.arrays import look_up
from payglass.functions.dates import REPORTING_DATE
from payglass.operators import snapshots
from payglass.operators.matching import collect_portal_names
from payglass.operators.running import with_row_numbers
from payglass.plans.agencies import read_stored_dimension
from payglass.plans.refresh import FAILED, ScreeningThresholds, refresh
from payglass.sources.catalog import SOURCES
from payglass.sources.source import Source, get_registered_portals
from payglass.sources.tables import Tables
from payglass.storage.name_index import NameIndex
from payglass.storage.store import SnapshotStore, open_store, read_snapshot_history


def refresh_payroll_store(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    portals: Collection[str] | None = None,
    as_of: datetime = REPORTING_DATE,
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """Refresh the given portals (default: all), rebuilding only those whose latest releases changed.

    Returns each portal's outcome with summary statistics of its current snapshot, read back after the refresh.
    """
    tables = Tables(spark, input_dir)
    store = open_store(tables, store_dir)
    registered_portals = _get_registered_portals(tables, sources, portals)
    portal_names = collect_portal_names(registered_portals)
    selected_sources = [source for source in sources if source.portal in portal_names]
    runs = refresh(
        tables,
        store,
        selected_sources,
        as_of,
        read_stored_dimension(spark, store_dir),
        registered_portals,
    )

    snapshot_stats = (
        store.rows(
            [store.current[name] for name in portal_names if name in store.current]
        )
        .groupBy("portal")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT agency_domain) AS n_domains"),
            expr("sum(monthly_pay) AS total_pay"),
        )
    )
    outcomes = dict.fromkeys(portal_names, FAILED) | {
        run.source.portal: run.outcome for run in runs
    }
    fingerprints = {
        portal: snapshot.fingerprint for portal, snapshot in store.current.items()
    }
    portal_status = registered_portals.select("portal").withColumns(
        {
            "outcome": look_up(col("portal"), outcomes),
            "fingerprint": look_up(col("portal"), fingerprints),
        }
    )
    return portal_status.join(snapshot_stats, "portal", "left").fillna(0)


def refresh_screened_releases(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    portals: Collection[str] | None = None,
    min_kept_share: float = 0.5,
    max_pay_shift: float = 0.25,
    as_of: datetime = REPORTING_DATE,
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """Refresh like ``refresh_payroll_store``, but hold releases that drift too far from the current snapshot.

    A release is held, and the portal keeps its snapshot, if it retains less than ``min_kept_share`` of that snapshot's
    staff or shifts the pay distribution by more than ``max_pay_shift``. A portal's first release always passes. To
    accept a held release, rerun with looser thresholds or run any job that refreshes without screening; its files are
    not reread. Returns each portal's outcome, reason, both drift metrics (if compared) and fingerprint.
    """
    tables = Tables(spark, input_dir)
    thresholds = ScreeningThresholds(min_kept_share, max_pay_shift)
    store = open_store(tables, store_dir)
    registered_portals = _get_registered_portals(tables, sources, portals)
    portal_names = collect_portal_names(registered_portals)
    selected_sources = [source for source in sources if source.portal in portal_names]
    runs = refresh(
        tables,
        store,
        selected_sources,
        as_of,
        read_stored_dimension(spark, store_dir),
        registered_portals,
        screen=thresholds,
    )

    results = dict.fromkeys(portal_names, (FAILED, "it has no source", None, None))
    results |= {
        run.source.portal: (run.outcome, run.reason, run.kept_share, run.pay_shift)
        for run in runs
    }
    fingerprints = {
        portal: snapshot.fingerprint for portal, snapshot in store.current.items()
    }
    return create_local_df(
        spark,
        [
            (portal, *result, fingerprints.get(portal))
            for portal, result in results.items()
        ],
        "portal string, outcome string, reason string, kept_share double, pay_shift double, fingerprint string",
    )


def newest_releases(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = REPORTING_DATE,
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """Return the releases that a refresh would load for each registered portal."""
    tables = Tables(spark, input_dir)
    portal_names = collect_portal_names(get_registered_portals(tables, sources))
    release_dfs = run_concurrently(
        spark, [partial(source.newest_releases, tables, as_of) for source in sources]
    )
    return (
        reduce(DataFrame.union, release_dfs)
        .filter(col("portal").isin(portal_names))
        .distinct()
    )


def newest_release_problems(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """Dry-run the load of each portal's latest release and report what is rejected and why. The store is not modified."""
    tables = Tables(spark, input_dir)
    temp_store = SnapshotStore(spark)
    portal_names = collect_portal_names(get_registered_portals(tables, sources))
    selected_sources = [source for source in sources if source.portal in portal_names]
    refresh(
        tables,
        temp_store,
        selected_sources,
        as_of,
        read_stored_dimension(spark, store_dir),
    )
    return temp_store.problems()


def stale_portals(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """Find the portals whose latest releases differ from their stored snapshot, without loading any payroll."""
    manifest = open_store(Tables(spark, input_dir), store_dir).manifest()
    return snapshots.find_stale_portals(
        newest_releases(spark, input_dir, as_of, sources), manifest
    )


def publish_snapshots(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each portal's current rows under its fingerprint, numbered from 1, and return all stored rows.

    This also copies seeded snapshots into the store's own folders. Older snapshots and rows from
    interrupted writes are not carried over and are no longer referenced.
    """
    tables = Tables(spark, input_dir)
    store = open_store(tables, store_dir)
    pending = [
        snapshot for snapshot in store.current.values() if not snapshot.is_numbered
    ]
    written = []
    if pending:
        numbered = with_row_numbers(
            store.rows(pending).drop("row_no", "fingerprint"), ["portal"], "row_no"
        )
        written = store.write(
            numbered, [replace(snapshot, is_numbered=True) for snapshot in pending]
        )
    store.publish(written, tables["portals"], forget_history=True)
    NameIndex(store).keep_up()
    return store.rows().select(
        "row_id",
        "portal",
        "fingerprint",
        "row_no",
        "staff_name",
        "monthly_pay",
        "agency",
        "acronym",
        "agency_domain",
    )


def index_payroll_store(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a persistent name-fragment index for each current snapshot and return its key and entry counts.

    Lookups then join against the index instead of recomputing the payroll's join keys, and every job that publishes a
    snapshot also indexes it. An index has roughly 40 entries per row, so it is only worthwhile for a store that is
    queried far more often than it is refreshed.
    """
    index = NameIndex(open_store(Tables(spark, input_dir), store_dir))
    index.update()
    sizes = [
        (portal, info.snapshot_id, info.n_keys, info.n_entries)
        for portal, info in index.current().items()
    ]
    return create_local_df(
        spark,
        sizes,
        "portal string, snapshot_id bigint, n_keys bigint, n_entries bigint",
    )


def coverage_digest(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Return each portal's digest of row counts per domain and its freshness, writing any missing digests first."""
    tables = Tables(spark, input_dir)
    store = open_store(tables, store_dir)
    store.publish(portals=tables["portals"])
    return store.digests(as_of)


def snapshot_freshness(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Report the fingerprint, size, age and freshness of every snapshot as a health check."""
    manifest, _ = read_snapshot_history(Tables(spark, input_dir), store_dir)
    return snapshots.compute_freshness(manifest, as_of)


def _get_registered_portals(
    tables: Tables, sources: Sequence[Source], portals: Collection[str] | None
) -> DataFrame:
    registered_portals = get_registered_portals(tables, sources)
    return (
        registered_portals
        if portals is None
        else registered_portals.filter(col("portal").isin(list(portals)))
    )
