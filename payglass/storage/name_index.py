"""Fragment index storage for a payroll store, and index-backed payroll search.

    index/write=<id>/keys/snapshot_id=<id>/       row count per key, bucketed by key
    index/write=<id>/entries/snapshot_id=<id>/    one entry per row, plus posting lists, bucketed by slot
    index/ready/<hash of the snapshot>-<id>.json  metadata with the location of a snapshot's index

Snapshots are immutable, so each index is built once and becomes visible as soon as its JSON metadata file exists.
The store's manifest is not involved. After a snapshot is replaced, its index serves historical queries until it is
cleaned up. Searching a snapshot without an index falls back to a single full scan of its rows.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count

from payglass.cluster import (
    collect_bounded,
    run_concurrently,
    materialize_with_metrics,
    stage,
)
from payglass.functions.arrays import look_up
from payglass.operators import fragment_index
from payglass.operators.matching import (
    address_size_aggregates,
    match,
    match_keyed,
    route_to_portals,
    with_key_hashes,
)
from payglass.storage.buckets import BucketedTable
from payglass.storage.store import Snapshot, SnapshotStore

_MIN_BUCKETS = 8
_ENTRIES_PER_BUCKET = 4_000_000

# Part of the metadata file hash, so indexes written in another format version are ignored and rebuilt.
_FORMAT_VERSION = 2


@dataclass(frozen=True)
class SnapshotIndex:
    """Location (relative to the store) and size of one snapshot's index."""

    snapshot_id: int
    folder: str
    n_buckets: int
    n_keys: int
    n_entries: int

    @property
    def folders(self) -> list[str]:
        """The partition folders of the keys and entries tables. An empty snapshot has neither."""
        table_names = _tables(self.n_buckets) if self.n_entries else ()
        return [
            f"{self.folder}/{name}/snapshot_id={self.snapshot_id}"
            for name in table_names
        ]


class NameIndex:
    """Builds and queries the indexes of a store's snapshots."""

    def __init__(self, store: SnapshotStore):
        self._store, self._folder = store, store.folder

    @property
    def exists(self) -> bool:
        """Whether any snapshot in the store has ever been indexed."""
        return bool(self._folder.find("index/ready"))

    def of(self, snapshots: Iterable[Snapshot]) -> dict[int, SnapshotIndex]:
        """Return the existing indexes of ``snapshots`` by snapshot ID, skipping any with a missing folder."""
        prefixes = {_snapshot_metadata_prefix(snapshot) for snapshot in snapshots}
        metadata_paths = [
            path
            for path in self._folder.find("index/ready/*.json")
            if path.rpartition("-")[0] in prefixes
        ]
        existing_folders = (
            set(self._folder.find("index/write=*/*/snapshot_id=*"))
            if metadata_paths
            else set()
        )
        indexes = (
            SnapshotIndex(**json.loads(self._folder.read(path)))
            for path in sorted(metadata_paths)
        )
        return {
            index.snapshot_id: index
            for index in indexes
            if existing_folders.issuperset(index.folders)
        }

    def current(self) -> dict[str, SnapshotIndex]:
        """Return the existing indexes of the current snapshots, keyed by portal."""
        indexes = self.of(self._store.current.values())
        return {
            portal: indexes[s.snapshot_id]
            for portal, s in self._store.current.items()
            if s.snapshot_id in indexes
        }

    def keep_up(self) -> None:
        """Run ``update`` only if the store has been indexed before."""
        if self.exists:
            self.update()

    def update(self, snapshots: Collection[Snapshot] | None = None) -> None:
        """Build missing indexes for ``snapshots`` (default: the current ones), reading only unindexed snapshots."""
        snapshots = self._store.current.values() if snapshots is None else snapshots
        indexes = self.of(snapshots)
        unindexed = {
            snapshot.snapshot_id: snapshot
            for snapshot in snapshots
            if snapshot.snapshot_id not in indexes
        }
        if not unindexed:
            return
        rows = stage(
            fragment_index.select_searchable_rows(self._store.rows(unindexed.values()))
        )
        row_counts = dict(
            collect_bounded(rows.groupBy("snapshot_id").count(), "snapshots")
        )
        key_counts = stage(
            fragment_index.count_keys(
                fragment_index.repartition_into_chunks(rows, row_counts)
            )
        )
        totals = collect_bounded(
            key_counts.groupBy("snapshot_id").agg(count("*"), F.sum("n_rows")),
            "snapshots",
        )
        sizes = dict.fromkeys(unindexed, (0, 0)) | {
            snapshot_id: size for snapshot_id, *size in totals
        }

        write_dirs = defaultdict(lambda: f"index/write=w{uuid.uuid4().hex}")
        new_indexes = [
            SnapshotIndex(
                snapshot_id,
                write_dirs[_choose_bucket_count(n_entries)],
                _choose_bucket_count(n_entries),
                n_keys,
                n_entries,
            )
            for snapshot_id, (n_keys, n_entries) in sizes.items()
        ]
        write_tasks = []
        for n_buckets, group in _group_by_bucket_count(new_indexes).items():
            group_row_counts = {
                index.snapshot_id: row_counts[index.snapshot_id] for index in group
            }
            group_rows, group_keys = (
                df.filter(col("snapshot_id").isin(list(group_row_counts)))
                for df in (rows, key_counts)
            )
            posting_lists = fragment_index.build_posting_lists(
                fragment_index.repartition_into_chunks(group_rows, group_row_counts),
                group_keys,
            )
            dfs_per_table = [group_keys], [
                posting_lists,
                fragment_index.build_row_entries(group_rows),
            ]
            for (name, table), dfs in zip(_tables(n_buckets).items(), dfs_per_table):
                table_path = f"{self._folder.path}/{write_dirs[n_buckets]}/{name}"
                write_tasks.append(
                    partial(table.write, dfs, table_path, _assign_write_groups(group))
                )
        run_concurrently(self._store.spark, write_tasks)
        for index in new_indexes:
            metadata_path = f"{_snapshot_metadata_prefix(unindexed[index.snapshot_id])}-{uuid.uuid4().hex}.json"
            self._folder.create(metadata_path, json.dumps(asdict(index)).encode())

    def search(
        self, addresses: DataFrame, indexes: Iterable[SnapshotIndex]
    ) -> list[DataFrame]:
        """Run ``fragment_index.search`` on ``indexes``. Indexes with the same bucket count are joined as one table."""
        spark = self._store.spark

        def search_group(n_buckets: int, group: list[SnapshotIndex]) -> DataFrame:
            folders = {
                index.snapshot_id: f"{self._folder.path}/{index.folder}"
                for index in group
            }
            keys_reader, entries_reader = (
                table.reading(
                    spark,
                    {
                        snapshot_id: f"{folder}/{name}"
                        for snapshot_id, folder in folders.items()
                    },
                )
                for name, table in _tables(n_buckets).items()
            )
            group_addresses = addresses.filter(col("snapshot_id").isin(list(folders)))
            with keys_reader as key_counts, entries_reader as entries:
                return fragment_index.search(
                    group_addresses, key_counts, entries, n_buckets
                )

        groups = _group_by_bucket_count(indexes)
        return run_concurrently(
            spark, [partial(search_group, *item) for item in groups.items()]
        )

    def retired_folders(self) -> list[str]:
        """Return the index folders of replaced snapshots and incomplete builds, which are eligible for cleanup."""
        live_folders = {
            folder for index in self.current().values() for folder in index.folders
        }
        all_folders = self._folder.find("index/write=*/*/snapshot_id=*")
        return [
            f"{self._folder.path}/{folder}"
            for folder in all_folders
            if folder not in live_folders
        ]


class PayrollSearch:
    """Searches a store's payroll by email address, routing each address to one of ``portals``."""

    def __init__(self, store: SnapshotStore, portals: Sequence[str]):
        self.store, self.portals = store, portals

    def lookup(self, addresses: DataFrame) -> DataFrame:
        """Return one row per distinct valid ``email`` and distinct matching payroll row in its portal."""
        routed = route_to_portals(addresses.select("email"), self.portals).filter(
            "is_valid"
        )
        keyed_addresses = with_key_hashes(
            routed.select("portal", "email").dropna().distinct(), "portal"
        )
        return self.match_keyed(
            *materialize_with_metrics(keyed_addresses, **address_size_aggregates())
        )

    def match_keyed(self, keyed_addresses: DataFrame, size_metrics: dict) -> DataFrame:
        """Match like ``payglass.operators.matching.match_keyed``, using snapshot indexes where available."""
        name_index = NameIndex(self.store)
        indexes = name_index.current()
        snapshot_ids = {portal: index.snapshot_id for portal, index in indexes.items()}
        addresses = keyed_addresses.withColumn(
            "snapshot_id", look_up(col("portal"), snapshot_ids).cast("long")
        )
        portal_col = look_up(
            col("snapshot_id"),
            {snapshot_id: portal for portal, snapshot_id in snapshot_ids.items()},
        )
        index_matches = name_index.search(addresses, indexes.values())
        matches = [
            df.withColumn("portal", portal_col).drop("snapshot_id")
            for df in index_matches
        ]
        unindexed = [
            snapshot
            for portal, snapshot in self.store.current.items()
            if portal not in indexes
        ]
        if unindexed or not matches:
            matches.append(
                match_keyed(
                    keyed_addresses, size_metrics, self.store.rows(unindexed), "portal"
                )
            )
        return reduce(DataFrame.unionByName, matches)

    def match_in_history(self, addresses: DataFrame, rows: DataFrame) -> DataFrame:
        """Match stored, valid ``addresses`` against the snapshot given by each one's ``portal`` and ``snapshot_id``.

        The historical ``rows`` are read only for requested snapshots that have no index.
        """
        name_index = NameIndex(self.store)
        if not name_index.exists:
            (requested_ids,) = addresses.agg(collect_set("snapshot_id")).first()
            return match(
                addresses,
                rows.filter(col("snapshot_id").isin(requested_ids)),
                "snapshot_id",
            )
        indexes = name_index.of(self.store.all_snapshots())
        distinct_addresses = (
            addresses.select("email", "portal", "snapshot_id").dropna().distinct()
        )
        queries, metrics = materialize_with_metrics(
            distinct_addresses, ids=collect_set("snapshot_id")
        )
        matches = name_index.search(
            queries,
            [
                indexes[snapshot_id]
                for snapshot_id in metrics["ids"]
                if snapshot_id in indexes
            ],
        )
        unindexed_ids = [
            snapshot_id for snapshot_id in metrics["ids"] if snapshot_id not in indexes
        ]
        if unindexed_ids or not matches:
            is_unindexed = col("snapshot_id").isin(unindexed_ids)
            matches.append(
                match(
                    queries.filter(is_unindexed),
                    rows.filter(is_unindexed),
                    "snapshot_id",
                )
            )
        return reduce(DataFrame.unionByName, matches)


def _snapshot_metadata_prefix(snapshot: Snapshot) -> str:
    """Return the path prefix of a snapshot's index metadata files."""
    serialized = json.dumps([_FORMAT_VERSION, asdict(snapshot)], sort_keys=True)
    return f"index/ready/{hashlib.sha256(serialized.encode()).hexdigest()}"


def _choose_bucket_count(n_entries: int) -> int:
    """Choose from a small set of bucket counts so that most snapshots can share a join."""
    n_buckets = _MIN_BUCKETS
    while n_buckets * _ENTRIES_PER_BUCKET < n_entries and n_buckets * 4 < 100_000:
        n_buckets *= 4
    return n_buckets


def _group_by_bucket_count(
    indexes: Iterable[SnapshotIndex],
) -> dict[int, list[SnapshotIndex]]:
    groups = defaultdict(list)
    for index in (index for index in indexes if index.n_entries):
        groups[index.n_buckets].append(index)
    return groups


def _assign_write_groups(indexes: Iterable[SnapshotIndex]) -> dict[int, int]:
    """Map snapshot IDs to write groups, keeping each group within the entries-per-bucket limit of a single index."""
    groups, group_id, n_entries = {}, 0, 0
    for index in indexes:
        if (
            n_entries
            and n_entries + index.n_entries > index.n_buckets * _ENTRIES_PER_BUCKET
        ):
            group_id, n_entries = group_id + 1, 0
        groups[index.snapshot_id], n_entries = group_id, n_entries + index.n_entries
    return groups


def _tables(n_buckets: int) -> dict[str, BucketedTable]:
    return {
        "keys": BucketedTable(
            fragment_index.KEY_SCHEMA, "snapshot_id", "key", n_buckets
        ),
        "entries": BucketedTable(
            fragment_index.ENTRY_SCHEMA, "snapshot_id", "slot", n_buckets
        ),
    }
