"""Incrementally refresh a store: select each portal's latest releases, then load and publish those that changed."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from payglass.analytics import screening
from payglass.cluster import collect_bounded, run_concurrently, create_local_df
from payglass.functions.fingerprints import fingerprint_of
from payglass.sources.files import find_unreadable_files
from payglass.sources.landing_folder import (
    LANDING_FOLDER,
    get_landed_files,
    read_landed,
)
from payglass.sources.records import Records
from payglass.sources.source import Releases, Source, get_layouts_by_portal
from payglass.sources.tables import Tables
from payglass.storage.folder import Folder
from payglass.storage.name_index import NameIndex
from payglass.storage.store import FailedLoad, Snapshot, SnapshotStore

REBUILT = "rebuilt"
UNCHANGED = "unchanged"
FAILED = "failed"
HELD = "held"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScreeningThresholds:
    """Allowed drift from the current snapshot, as measured by ``screening.compare_with_previous_release``."""

    min_kept_share: float
    max_pay_shift: float


@dataclass
class PortalRun:
    """State and outcome of one portal's refresh. ``snapshot`` is the written snapshot, even if it failed validation."""

    source: Source
    release_ids: tuple[str, ...] = ()
    outcome: str | None = None
    reason: str | None = None
    error: Exception | None = None
    records: Records | None = None
    snapshot: Snapshot | None = None
    kept_share: float | None = None
    pay_shift: float | None = None

    def fail(self, reason: str, outcome: str = FAILED) -> None:
        """Record why the portal keeps its previous snapshot, unless an outcome is already set."""
        if self.outcome is None:
            self.outcome, self.reason = outcome, reason
            _log.warning("%s keeps its snapshot: %s", self.source.portal, reason)


def refresh(
    tables: Tables,
    store: SnapshotStore,
    sources: Sequence[Source],
    as_of: datetime,
    agencies: DataFrame | None = None,
    portals: DataFrame | None = None,
    reload_seeded: bool = False,
    screen: ScreeningThresholds | None = None,
) -> list[PortalRun]:
    """Rebuild the portals whose releases changed. A failing portal keeps its snapshot and does not affect the others.

    A load that failed validation is retried only when its releases, files, layout or agencies change.
    ``agencies`` overrides the input's agency dimension. If ``portals`` is given, digests are also written. If
    ``reload_seeded`` is set, a seeded snapshot is rebuilt even if it already refers to the latest releases.

    A load that violates the ``screen`` thresholds is held. Later refreshes re-evaluate the held rows without
    reloading them, so a refresh with looser thresholds or no screening publishes them.
    """
    spark = tables.spark
    runs = [PortalRun(source) for source in sources]
    run_concurrently(
        spark,
        [
            _isolate_failures(
                run, partial(_select_releases, run, tables, store, as_of, reload_seeded)
            )
            for run in runs
        ],
    )
    inputs = _InputTables(
        tables, agencies, [run.source for run in runs if run.outcome is None]
    )
    for run in runs:
        last_failure = store.failed_load(run.source.portal)
        if (
            run.outcome is None
            and last_failure
            and last_failure.inputs
            and last_failure.inputs == inputs.fingerprint(run)
        ):
            run.snapshot = last_failure.snapshot
            if last_failure.is_held:
                run.snapshot = replace(
                    last_failure.snapshot,
                    published_micros=round(as_of.timestamp() * 1_000_000),
                )
            else:
                run.fail(last_failure.reason)

    changed_runs = [run for run in runs if run.outcome is None and run.snapshot is None]
    steps = [
        partial(_validate_release_files, group)
        for group in _decode(tables, [run for run in changed_runs if run.source.layout])
    ]
    steps += [
        _isolate_failures(
            run, partial(_load_snapshot, run, tables, agencies, store, as_of)
        )
        for run in changed_runs
        if not run.outcome
    ]
    run_concurrently(spark, steps)

    for run in changed_runs:
        if run.snapshot and run.snapshot.folder is None:
            run.fail("the payroll is empty")
    if screen:
        _hold_anomalous_snapshots(
            [
                run
                for run in runs
                if not run.outcome and run.source.portal in store.current
            ],
            store,
            screen,
        )
    for run in runs:
        run.outcome = run.outcome or REBUILT
    rejected_runs = [
        run for run in changed_runs if run.outcome in (FAILED, HELD) and run.snapshot
    ]
    store.publish(
        [run.snapshot for run in runs if run.outcome == REBUILT],
        portals,
        failed=[
            FailedLoad(
                run.snapshot, run.reason, inputs.fingerprint(run), run.outcome == HELD
            )
            for run in rejected_runs
        ],
    )
    NameIndex(store).keep_up()
    return runs


class _InputTables:
    """The loads' input tables, listed before loading so that data landing mid-run is detected as a change."""

    def __init__(
        self, tables: Tables, agencies: DataFrame | None, sources: Sequence[Source]
    ):
        table_names = {name for source in sources for name in source.input_tables}
        self._tables = {name: tables[name] for name in table_names if tables.has(name)}
        if "release_files" in table_names - set(self._tables) and Folder(
            tables.spark, tables.folder
        ).find(LANDING_FOLDER):
            self._tables["release_files"] = get_landed_files(
                tables, get_layouts_by_portal(sources)
            )
        if agencies is not None:
            self._tables["agencies"] = agencies

    def fingerprint(self, run: PortalRun) -> str | None:
        """Return a hash of all inputs to the portal's load, or None if its source declares no input tables."""
        if not run.source.input_tables:
            return None
        hash_inputs = [run.release_ids, run.source.layout]
        for name in (name for name in run.source.input_tables if name in self._tables):
            rows = self._tables[name].drop("file_bytes", "page_body")
            if "portal" in rows.columns:
                rows = rows.filter(
                    _is_run_file(run)
                    if name == "release_files"
                    else col("portal") == run.source.portal
                )
            hash_inputs.append(
                tuple(rows.selectExpr("sum(CAST(xxhash64(*) AS decimal(28)))").first())
            )
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()


def _isolate_failures(run: PortalRun, step: Callable[[], None]) -> Callable[[], None]:
    """Wrap ``step`` to record any exception on ``run``, since source-specific code may raise anything."""

    def wrapper() -> None:
        try:
            step()
        except Exception as error:
            run.error = error
            run.fail(f"{type(error).__name__}: {error}")

    return wrapper


def _select_releases(
    run: PortalRun,
    tables: Tables,
    store: SnapshotStore,
    as_of: datetime,
    reload_seeded: bool,
) -> None:
    latest_releases = collect_bounded(
        run.source.newest_releases(tables, as_of), "picked releases"
    )
    run.release_ids = tuple(sorted({row.release_id for row in latest_releases}))
    current = store.current.get(run.source.portal)
    if not run.release_ids:
        run.fail("no release was found")
    elif (
        current
        and current.fingerprint == fingerprint_of(run.release_ids)
        and not (reload_seeded and current.is_seeded)
    ):
        run.outcome = UNCHANGED


def _is_run_file(run: PortalRun) -> Column:
    """Return a predicate matching the landed files that belong to the run's releases."""
    release_ids = (
        run.source.layout.needs(run.release_ids)
        if run.source.layout
        else list(run.release_ids)
    )
    return (col("portal") == run.source.portal) & col("release_id").isin(release_ids)


def _decode(tables: Tables, runs: Sequence[PortalRun]) -> list[Sequence[PortalRun]]:
    """Read all runs' files in one pass, falling back to per-portal reads on failure. Return the groups of runs read."""

    def read_group(group: Sequence[PortalRun]) -> None:
        layouts = get_layouts_by_portal(run.source for run in group)
        records = read_landed(
            get_landed_files(tables, layouts).filter(
                reduce(or_, map(_is_run_file, group))
            ),
            layouts,
        )
        for run in group:
            run.records = records

    if len(runs) > 1:
        try:
            read_group(runs)
            return [runs]
        except Exception as error:
            _log.warning(
                "reading all files at once failed (%s), so each portal is read alone",
                type(error).__name__,
            )
    run_concurrently(
        tables.spark,
        [_isolate_failures(run, partial(read_group, [run])) for run in runs],
    )
    return [[run] for run in runs if run.outcome is None]


def _validate_release_files(runs: Sequence[PortalRun]) -> None:
    """Fail runs with missing or unreadable files, since publishing them would understate the payroll."""
    files = runs[0].records.rows.filter("row_no = 0")
    releases = files.groupBy("portal", "release_id").agg(
        expr("count(problem) AS n_unreadable")
    )
    landed_releases = collect_bounded(releases, "picked releases")
    for run in runs:
        unreadable_counts = {
            row.release_id: row.n_unreadable
            for row in landed_releases
            if row.portal == run.source.portal
        }
        if any(unreadable_counts.values()):
            run.fail(f"{sum(unreadable_counts.values())} of its files cannot be read")
        elif missing := sorted(set(run.release_ids) - set(unreadable_counts)):
            run.fail(f"no files have landed for {', '.join(missing)}")


def _hold_anomalous_snapshots(
    runs: Sequence[PortalRun], store: SnapshotStore, screen: ScreeningThresholds
) -> None:
    """Compare all new snapshots with the current ones in a single pass and hold those that fail screening."""
    if not runs:
        return
    runs_by_portal = {run.source.portal: run for run in runs}
    snapshot_pairs = [
        (run.snapshot, store.current[portal]) for portal, run in runs_by_portal.items()
    ]
    release_rows = [
        (new.portal, str(new.snapshot_id), str(old.snapshot_id))
        for new, old in snapshot_pairs
    ]
    releases = create_local_df(
        store.spark,
        release_rows,
        "portal string, release_id string, previous_release_id string",
    )
    rows = store.rows([snapshot for pair in snapshot_pairs for snapshot in pair])
    metrics = screening.compare_with_previous_release(
        releases, rows.withColumn("release_id", col("snapshot_id").cast("string"))
    )
    screened = screening.with_hold_reasons(
        metrics, screen.min_kept_share, screen.max_pay_shift
    )
    for result in collect_bounded(screened, "portals"):
        run = runs_by_portal[result.portal]
        run.kept_share, run.pay_shift = result.kept_share, result.pay_shift
        if result.is_held:
            run.fail(", ".join(result.reasons), HELD)


def _load_snapshot(
    run: PortalRun,
    tables: Tables,
    agencies: DataFrame | None,
    store: SnapshotStore,
    as_of: datetime,
) -> None:
    portal = run.source.portal
    rows, sketch = (
        (run.records.rows, run.records.sketches.get(portal))
        if run.records
        else (None, None)
    )
    payroll = Releases(
        run.source, tables, rows, run.release_ids, agencies, sketch
    ).load()
    if run.source.layout:
        unreadable_files = find_unreadable_files(rows).filter(col("portal") == portal)
        file_problems = unreadable_files.withColumn(
            "problem", expr("problem || ' (file ' || file_id || ')'")
        )
        payroll = payroll.unionByName(file_problems, allowMissingColumns=True)
    (run.snapshot,) = store.write(
        payroll, [store.new_snapshot(portal, run.release_ids, as_of)]
    )
    if run.snapshot.problems_folder:
        _log.warning(
            "%s: what the load left out is in %s/%s",
            portal,
            store.folder.path,
            run.snapshot.problems_folder,
        )
