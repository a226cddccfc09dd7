"""The payroll store: each portal's current snapshot, its digest and the rejected rows from its last load.

    loads/write=<id>/kept=true/portal=<portal>/fingerprint=<hash>/    snapshot rows
    loads/write=<id>/kept=false/portal=<portal>/fingerprint=<hash>/   rejected rows, with reasons
    digests/write=<id>/root=<portal>/                                 one JSON digest
    _commits/<n>.json                                                 the manifest

Readers rely only on the manifest. Publishing writes it last, in one atomic commit that activates the
new snapshots and retires the old ones, so a failure at any earlier point has no visible effect.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import reduce
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, timestamp_micros

from payglass.cluster import collect_bounded, create_local_df, new_scratch_path
from payglass.functions.arrays import look_up
from payglass.functions.fingerprints import fingerprint, fingerprint_of
from payglass.operators import snapshots as manifests
from payglass.operators.payroll import check_mandatory_columns
from payglass.sources.tables import SCHEMAS, Tables
from payglass.storage.commits import CommitLog
from payglass.storage.folder import Folder

_ROW_SCHEMA = (
    "snapshot_id bigint, portal string, fingerprint string, release_id string, row_id bigint, row_no bigint, "
    "staff_name string, monthly_pay double, agency string, acronym string, agency_domain string"
)
_REJECTED_ROW_SCHEMA = f"{_ROW_SCHEMA}, file_id bigint, problem string"
_SEED_TABLES = ("snapshots", "snapshot_rows")
_SEED_FIELDS = (
    "snapshot_id",
    "portal",
    "fingerprint",
    "release_ids",
    "unix_micros(published_at)",
    "n_bytes",
)
_DIGEST_SCHEMA = (
    "tld string, uf string, portal string, subs array<struct<d: string, c: bigint>>"
)


@dataclass(frozen=True)
class Snapshot:
    """A manifest entry. Its rows are stored in ``folder``, or in ``seed_table`` under its snapshot ID.

    ``is_seeded`` stays true after seed rows are copied, because they may differ from data that has landed since.
    """

    snapshot_id: int
    portal: str
    fingerprint: str
    release_ids: list[str]
    published_micros: int
    n_bytes: int = 0
    folder: str | None = None
    problems_folder: str | None = None
    is_numbered: bool = False
    is_seeded: bool = False
    seed_table: str | None = None


@dataclass(frozen=True)
class FailedLoad:
    """A load that was written but failed validation, with a fingerprint of its ``inputs``.

    ``is_held`` marks a complete load that differed too much from the current snapshot. It may still be published.
    """

    snapshot: Snapshot
    reason: str
    inputs: str | None
    is_held: bool = False


class SnapshotStore:
    """A folder-backed snapshot store. A new store starts from the snapshots in ``seed``, which are read in place."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, seed: Tables | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark))
        self._log = CommitLog(
            self.folder,
            {
                "snapshots": [],
                "retired": [],
                "seed": None,
                "digests": {},
                "problems": {},
                "failed": {},
            },
        )
        snapshots, self._seed = [
            Snapshot(**entry) for entry in self._log.state["snapshots"]
        ], self._log.state["seed"]
        if seed is not None and self.is_new:
            snapshots, self._seed = _read_seed(seed)
        self.current = {snapshot.portal: snapshot for snapshot in snapshots}
        last_seed_id = self._seed["last_id"] if self._seed else 0
        held_ids = (
            load["snapshot"]["snapshot_id"]
            for load in self._log.state["failed"].values()
            if load.get("is_held")
        )
        self._new_ids = count(
            max(
                [
                    last_seed_id,
                    *held_ids,
                    *(snapshot.snapshot_id for snapshot in snapshots),
                ]
            )
            + 1
        )

    @property
    def is_new(self) -> bool:
        """Whether the store has no commits yet."""
        return self._log.version == 0

    def history(self) -> tuple[DataFrame, DataFrame]:
        """Return the manifest and rows of all snapshots: current, seeded, and retired but not yet cleaned up."""
        managed_snapshots = self._own_snapshots()
        manifest = self.manifest(managed_snapshots)
        rows = self.rows(managed_snapshots).drop(
            "portal", "fingerprint", "release_id", "row_no"
        )
        if not self._seed:
            return manifest, rows
        seed = Tables(self.spark, self._seed["folder"])
        seed_manifest, seed_rows = (
            seed[name].filter(f"snapshot_id <= {self._seed['last_id']}")
            for name in _SEED_TABLES
        )
        return manifest.unionByName(seed_manifest), rows.unionByName(
            manifests.replace_nan_pay_with_null(seed_rows)
        )

    def all_snapshots(self) -> list[Snapshot]:
        """Return the manifest entries of all snapshots in ``history``. An entry is unchanged by being replaced."""
        if not self._seed:
            return self._own_snapshots()
        seed = Tables(self.spark, self._seed["folder"])
        seed_snapshots = _collect_seed_snapshots(
            seed, seed["snapshots"].filter(f"snapshot_id <= {self._seed['last_id']}")
        )
        return self._own_snapshots() + seed_snapshots

    def manifest(self, snapshots: Collection[Snapshot] | None = None) -> DataFrame:
        """Return the given snapshots (default: the current ones) in the schema of the ``snapshots`` input table."""
        snapshots = self.current.values() if snapshots is None else snapshots
        entries = [
            (s.snapshot_id, s.portal, s.release_ids, s.n_bytes, s.published_micros)
            for s in snapshots
        ]
        entries_df = create_local_df(
            self.spark, entries, SCHEMAS["snapshots"].replace("timestamp", "bigint")
        )
        return entries_df.withColumn("published_at", timestamp_micros("published_at"))

    def rows(self, snapshots: Collection[Snapshot] | None = None) -> DataFrame:
        """Read the rows of the given snapshots (default: the current ones)."""
        snapshots = self.current.values() if snapshots is None else snapshots
        folders = [snapshot.folder for snapshot in snapshots if snapshot.folder]
        seed_snapshots = [snapshot for snapshot in snapshots if snapshot.seed_table]
        dfs = [self._seed_rows(seed_snapshots)] if seed_snapshots else []
        if folders or not seed_snapshots:
            dfs.append(self._read("loads", folders, _ROW_SCHEMA))
        return reduce(DataFrame.unionByName, dfs)

    def left_out(self) -> DataFrame:
        """Read the rows each portal's last load rejected with a ``problem``. An unreadable file counts as one row."""
        return self._read(
            "loads", self._log.state["problems"].values(), _REJECTED_ROW_SCHEMA
        )

    def problems(self) -> DataFrame:
        """Count rejected rows by portal, release and problem, such as an unreadable file or unknown agency."""
        return (
            self.left_out()
            .groupBy("portal", "release_id", "problem")
            .agg(expr("count(*) AS n_rows"))
        )

    def failed_load(self, portal: str) -> FailedLoad | None:
        """Return the portal's last load if it failed validation, otherwise ``None``."""
        entry = self._log.state["failed"].get(portal)
        return entry and FailedLoad(
            **entry | {"snapshot": Snapshot(**entry["snapshot"])}
        )

    def digests(self, as_of: datetime) -> DataFrame:
        """Read the stored digests. The ``refreshed`` flag depends on ``as_of``, so it is computed at read time."""
        stored_digests = self._read(
            "digests", self._log.state["digests"].values(), _DIGEST_SCHEMA, "json"
        )
        published_micros = look_up(
            col("tld"), {s.portal: s.published_micros for s in self.current.values()}
        )
        return stored_digests.withColumn(
            "refreshed",
            manifests.is_fresh(
                timestamp_micros(published_micros.cast("bigint")), as_of
            ),
        )

    def retired_folders(self) -> list[str]:
        """Return superseded and uncommitted folders, which are eligible for cleanup."""
        live_folders = {snapshot.folder for snapshot in self.current.values()}
        live_folders.update(
            entry["snapshot"]["folder"] for entry in self._log.state["failed"].values()
        )
        live_folders.update(
            self._log.state["digests"].values(), self._log.state["problems"].values()
        )
        all_folders = self.folder.find(
            "loads/*/kept=*/portal=*/fingerprint=*"
        ) + self.folder.find("digests/*/root=*")
        return [
            f"{self.folder.path}/{folder}"
            for folder in all_folders
            if folder not in live_folders
        ]

    def new_snapshot(
        self, portal: str, release_ids: Sequence[str], published_at: datetime
    ) -> Snapshot:
        """Allocate an ID and build the manifest entry for a snapshot that is about to be written."""
        published_micros = round(published_at.timestamp() * 1_000_000)
        return Snapshot(
            next(self._new_ids),
            portal,
            fingerprint_of(release_ids),
            list(release_ids),
            published_micros,
        )

    def write(
        self, payroll: DataFrame, snapshots: Sequence[Snapshot]
    ) -> list[Snapshot]:
        """Write new snapshots, quarantining rows with a ``problem``. Nothing is visible to readers until published."""
        check_mandatory_columns(payroll)
        write_dir = f"loads/write=w{uuid.uuid4().hex}"
        metadata_columns = {
            "kept": isnull("problem") if "problem" in payroll.columns else lit(True),
            "fingerprint": look_up(
                col("portal"), {s.portal: s.fingerprint for s in snapshots}
            ),
            "snapshot_id": look_up(
                col("portal"), {s.portal: s.snapshot_id for s in snapshots}
            ).cast("bigint"),
        }
        writer = payroll.withColumns(metadata_columns).write.partitionBy(
            "kept", "portal", "fingerprint"
        )
        writer.parquet(f"{self.folder.path}/{write_dir}")
        valid_folders, rejected_folders = (
            self._by_portal(f"{write_dir}/kept={flag}/portal=*/fingerprint=*", "portal")
            for flag in ("true", "false")
        )
        return [
            replace(
                snapshot,
                folder=valid_folders.get(snapshot.portal),
                problems_folder=rejected_folders.get(snapshot.portal),
                n_bytes=(
                    self.folder.size(valid_folders[snapshot.portal])
                    if snapshot.portal in valid_folders
                    else 0
                ),
                seed_table=None,
            )
            for snapshot in snapshots
        ]

    def publish(
        self,
        snapshots: Sequence[Snapshot] = (),
        portals: DataFrame | None = None,
        failed: Sequence[FailedLoad] = (),
        forget_history: bool = False,
    ) -> None:
        """Verify that written snapshots are readable, commit them as current, and record ``failed`` loads.

        If ``portals`` is given, the same commit adds a digest for each portal without an up-to-date one. Replaced
        and seeded snapshots remain in ``history`` until a call with ``forget_history``.
        """
        new_snapshots = {snapshot.portal: snapshot for snapshot in snapshots}
        current = self.current | new_snapshots
        digests = {
            portal: folder
            for portal, folder in self._log.state["digests"].items()
            if portal not in new_snapshots
        }
        if portals is not None:
            missing_portals = {
                row.portal
                for row in collect_bounded(portals.select("portal"), "portals")
            } - set(digests)
            digests |= self._write_digests(
                portals,
                missing_portals,
                [current[p] for p in missing_portals if p in current],
            )
        unverified = [
            snapshot for snapshot in snapshots if snapshot.portal not in digests
        ]
        if unverified:
            self.rows(unverified).select().write.format("noop").mode("append").save()

        state = self._log.state
        loaded_snapshots = [*snapshots, *(load.snapshot for load in failed)]
        problem_folders = state["problems"] | {
            snapshot.portal: snapshot.problems_folder for snapshot in loaded_snapshots
        }
        failures = state["failed"] | {
            load.snapshot.portal: asdict(load) for load in failed
        }
        superseded = [
            old
            for old in self.current.values()
            if old.snapshot_id != current[old.portal].snapshot_id
        ]
        retired = (
            []
            if forget_history
            else state["retired"]
            + [asdict(old) for old in superseded if not old.seed_table]
        )
        seed = None if forget_history else self._seed
        if loaded_snapshots or (digests, retired, seed) != (
            state["digests"],
            state["retired"],
            self._seed,
        ):
            self._log.commit(
                snapshots=[asdict(snapshot) for snapshot in current.values()],
                retired=retired,
                seed=seed,
                digests=digests,
                problems={
                    portal: folder
                    for portal, folder in problem_folders.items()
                    if folder
                },
                failed={
                    portal: load
                    for portal, load in failures.items()
                    if portal not in new_snapshots
                },
            )
            self.current, self._seed = current, seed

    def _own_snapshots(self) -> list[Snapshot]:
        retired = (Snapshot(**entry) for entry in self._log.state["retired"])
        current = [
            snapshot for snapshot in self.current.values() if not snapshot.seed_table
        ]
        return current + [
            snapshot
            for snapshot in retired
            if snapshot.folder is None or self.folder.find(snapshot.folder)
        ]

    def _write_digests(
        self, portals: DataFrame, portal_names: set[str], snapshots: list[Snapshot]
    ) -> dict[str, str]:
        if not portal_names:
            return {}
        write_dir = f"digests/write=w{uuid.uuid4().hex}"
        digests = manifests.digests(
            self.rows(snapshots), portals.filter(col("portal").isin(portal_names))
        )
        writer = digests.selectExpr("*", "tld AS root").write.partitionBy("root")
        writer.json(f"{self.folder.path}/{write_dir}", ignoreNullFields=False)
        return self._by_portal(f"{write_dir}/root=*", "root")

    def _by_portal(self, pattern: str, partition_column: str) -> dict[str, str]:
        folders = self.folder.find(pattern)
        return {
            unquote(folder.partition(f"/{partition_column}=")[2].split("/")[0]): folder
            for folder in folders
        }

    def _read(
        self,
        base_dir: str,
        folders: Collection[str],
        schema: str,
        file_format: str = "parquet",
    ) -> DataFrame:
        reader = self.spark.read.format(file_format).schema(schema)
        if folders:
            reader = reader.option("basePath", f"{self.folder.path}/{base_dir}")
        return reader.load([f"{self.folder.path}/{folder}" for folder in folders]).drop(
            "write", "kept", "root"
        )

    def _seed_rows(self, snapshots: list[Snapshot]) -> DataFrame:
        seed_df = self.spark.read.schema(SCHEMAS["snapshot_rows"]).parquet(
            snapshots[0].seed_table
        )
        rows = seed_df.filter(
            f"snapshot_id IN ({', '.join(str(snapshot.snapshot_id) for snapshot in snapshots)})"
        )
        metadata_columns = {
            "portal": look_up(
                col("snapshot_id"), {s.snapshot_id: s.portal for s in snapshots}
            ),
            "fingerprint": look_up(
                col("snapshot_id"), {s.snapshot_id: s.fingerprint for s in snapshots}
            ),
            "release_id": expr("string(NULL)"),
            "row_no": expr("bigint(NULL)"),
        }
        return manifests.replace_nan_pay_with_null(rows).withColumns(metadata_columns)


def open_store(tables: Tables, store_dir: str | None = None) -> SnapshotStore:
    """Open the store in ``store_dir``. If it is new or unspecified, seed it from the input snapshot tables."""
    return SnapshotStore(
        tables.spark, store_dir, seed=tables if tables.has("snapshots") else None
    )


def read_snapshot_history(
    tables: Tables, store_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read all snapshots and their rows from the store, or from the input tables if the store has no commits."""
    store = SnapshotStore(tables.spark, store_dir)
    return (
        (
            tables["snapshots"],
            manifests.replace_nan_pay_with_null(tables["snapshot_rows"]),
        )
        if store.is_new
        else store.history()
    )


def _read_seed(seed: Tables) -> tuple[list[Snapshot], dict | None]:
    """Return the seed's current snapshots, plus the folder and last snapshot ID needed to locate older ones."""
    with_last_id = seed["snapshots"].withColumn(
        "last_id", expr("max(snapshot_id) OVER (PARTITION BY portal)")
    )
    current = collect_bounded(
        manifests.get_current_snapshots(with_last_id).selectExpr(
            "last_id", *_SEED_FIELDS
        ),
        "portals",
    )
    resolved_seed = Tables(seed.spark, Folder(seed.spark, seed.folder).path)
    snapshots = [_build_seed_snapshot(resolved_seed, entry) for _, *entry in current]
    return snapshots, (
        {"folder": resolved_seed.folder, "last_id": max(row.last_id for row in current)}
        if current
        else None
    )


def _collect_seed_snapshots(seed: Tables, manifest: DataFrame) -> list[Snapshot]:
    entries_df = manifest.withColumn(
        "fingerprint", fingerprint(col("release_ids"))
    ).selectExpr(*_SEED_FIELDS)
    return [
        _build_seed_snapshot(seed, entry)
        for entry in collect_bounded(entries_df, "snapshots")
    ]


def _build_seed_snapshot(seed: Tables, entry: Sequence) -> Snapshot:
    return Snapshot(*entry, is_seeded=True, seed_table=seed.path("snapshot_rows"))
