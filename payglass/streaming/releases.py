"""Streaming jobs that detect new releases in polled portal listings and load release files incrementally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from payglass.cluster import run_concurrently, stage
from payglass.operators.versions import get_latest_records
from payglass.sources import listings
from payglass.sources.catalog import SOURCES, get_listing_readers
from payglass.sources.files import FILE_KEY, read_files, find_unreadable_files
from payglass.sources.layouts import REGISTER
from payglass.sources.records import Records
from payglass.sources.source import Source, get_layouts_by_portal, load_payrolls
from payglass.sources.tables import Tables
from payglass.storage.sketches import SketchStore
from payglass.storage.table import OutputFolder, Partition
from payglass.streaming.runner import CATCH_UP, Pace, run_stream, read_balanced_stream

_RELEASE_KEY = ["portal", "release_id"]


def stream_release_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """Upsert each release found in the polled listings into ``releases``, and add it once to ``refresh_requests``.

    The streaming state holds one row per release regardless of the number of polls, and each batch writes only
    the releases it contains. A release listed twice on the same page counts as one poll.
    """
    outputs = OutputFolder(spark, output_dir)
    releases = outputs.keyed_table("releases", _RELEASE_KEY)
    requests = outputs.table("refresh_requests")
    pages = read_balanced_stream(Tables(spark, input_dir), "portal_pages", pace)
    readers = get_listing_readers(sources)
    poll_stats = (
        listings.extract_release_ids(
            listings.filter_successful_listings(pages, *readers), readers
        )
        .groupBy(*_RELEASE_KEY)
        .agg(
            expr("min(fetched_at) AS first_seen_at"),
            expr("max(fetched_at) AS last_seen_at"),
            expr("count(*) AS n_polls"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = stage(batch_df)
        releases.put(batch_df, batch_id)
        requests.add_missing(
            batch_df.selectExpr(*_RELEASE_KEY, "first_seen_at AS seen_at"),
            *_RELEASE_KEY,
        )

    run_stream(poll_stats, process_batch, outputs, pace, mode="update")
    return releases.read()


def stream_release_loads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """Load release files into the ``payroll`` table as they arrive, and return summary statistics per release."""
    tables = Tables(spark, input_dir)
    outputs = OutputFolder(spark, output_dir)
    loader = _ReleaseLoader(tables, outputs, sources)
    run_stream(
        read_balanced_stream(tables, "release_files", pace), loader.take, outputs, pace
    )
    return loader.figures()


class _ReleaseLoader:
    """Decodes each file once into ``records`` and rebuilds affected releases from their current files' records."""

    def __init__(
        self, tables: Tables, outputs: OutputFolder, sources: Sequence[Source]
    ):
        self._tables = tables
        self._sources = [source for source in sources if source.layout]
        self._files = outputs.keyed_table("files", FILE_KEY)
        self._records = outputs.table("records", *_RELEASE_KEY)
        self._sketches = SketchStore(outputs)
        self._payroll = outputs.table("payroll", *_RELEASE_KEY)
        self._quarantine = outputs.table("quarantine")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. ``files`` is committed last, so a replay sees the same new files and is idempotent."""
        if self._files.table.has_reached(batch_id):
            return
        new_versions = self._new_versions(batch_df)
        new_files = batch_df.join(
            new_versions.select("file_id"), "file_id", "left_semi"
        )
        decoded = read_files(
            new_files, get_layouts_by_portal(self._sources), other_portals=True
        )
        run_concurrently(
            self._tables.spark,
            [
                lambda: self._records.append(decoded.rows, batch_id),
                lambda: self._sketches.add(decoded.sketches, new_versions, batch_id),
            ],
        )

        affected = self._touched_releases(new_versions)
        portals = {portal for portal, _ in affected}
        partitions_to_read = affected | {(portal, REGISTER) for portal in portals}
        stored_records = self._records.read(partitions_to_read)
        sketches = self._sketches.of(partitions_to_read)
        records = stored_records.join(
            stage(self._current_ids(new_versions, stored_records)),
            "file_id",
            "left_semi",
        )
        sources = [
            source for source in self._sources if source.portal in portals
        ] or self._sources[:1]
        run_concurrently(
            self._tables.spark,
            [
                lambda: self._payroll.replace(
                    load_payrolls(sources, self._tables, Records(records, sketches)),
                    affected,
                ),
                lambda: self._quarantine.add_missing(
                    find_unreadable_files(records), "file_id"
                ),
            ],
        )
        self._files.put(new_versions, batch_id)

    def figures(self) -> DataFrame:
        """Return the current and unreadable file counts, payroll row count and total pay for each release."""
        files = self._files.read().join(
            self._quarantine.read().select("file_id", "problem"), "file_id", "left"
        )
        file_stats = files.groupBy(*_RELEASE_KEY).agg(
            expr("count(*) AS n_files"), expr("count(problem) AS n_unreadable")
        )
        payroll_by_release = self._payroll.read().groupBy(*_RELEASE_KEY)
        payroll_stats = payroll_by_release.agg(
            expr("count(*) AS n_rows"), expr("sum(monthly_pay) AS total_pay")
        )
        return (
            file_stats.filter(f"release_id != '{REGISTER}'")
            .join(payroll_stats, _RELEASE_KEY, "left")
            .fillna(0)
        )

    def _new_versions(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's files that are the latest version for their key and are not already stored."""
        versions = batch_df.selectExpr(
            "file_id", *FILE_KEY, "landed_at", "false AS is_stored"
        )
        if self._files.exists:
            versions = stage(versions)
            versions = versions.unionByName(
                self._files.read(versions).selectExpr("*", "true AS is_stored")
            )
        latest = get_latest_records(
            versions, FILE_KEY, ["landed_at", "file_id", "is_stored"]
        )
        return stage(latest.filter("NOT is_stored").drop("is_stored"))

    def _current_ids(self, new_versions: DataFrame, records: DataFrame) -> DataFrame:
        """Return the IDs of the new files and of any stored files they do not supersede for releases in ``records``."""
        if not self._files.exists:
            return new_versions.select("file_id")
        stored_files = self._files.read().join(
            records.select(*_RELEASE_KEY).distinct(), _RELEASE_KEY, "left_semi"
        )
        return new_versions.unionByName(
            stored_files.join(new_versions, FILE_KEY, "left_anti")
        ).select("file_id")

    def _touched_releases(self, new_versions: DataFrame) -> set[Partition]:
        """Return the releases with a new file, plus all releases of any portal whose register has a new file."""
        changed = self._records.partitions_of(new_versions)
        return changed | {
            release
            for release in self._records.partitions()
            if (release[0], REGISTER) in changed
        }
