"""Read the landed tables, each stored as a Parquet file or folder ``<name>.parquet`` inside an input folder."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from payglass.storage.folder import Folder

T = TypeVar("T")

SCHEMAS = {
    "portals": "portal string, jurisdiction string, portal_url string, fixed_agency string, fixed_acronym string",
    "agencies": "portal string, agency string, acronym string, agency_domain string",
    "portal_pages": (
        "page_id bigint, portal string, page_kind string, page_url string, fetched_at timestamp, "
        "http_status int, page_body string"
    ),
    "release_probes": (
        "probe_id bigint, portal string, pay_system string, pay_month date, probed_at timestamp, "
        "http_status int, redirected boolean, n_bytes bigint, n_records bigint"
    ),
    "release_files": (
        "file_id bigint, portal string, release_id string, file_name string, file_type string, "
        "text_charset string, landed_at timestamp, file_bytes binary"
    ),
    "pay_lines": (
        "line_id bigint, portal string, pay_month string, agency string, staff_no string, staff_name string, "
        "job_title string, pay_label string, credit_flag string, amount string, landed_at timestamp"
    ),
    "legislature_pages": "page_id bigint, page_kind string, page_key string, fetched_at timestamp, page_body string",
    "search_pages": (
        "search_id bigint, portal string, agency string, engine_no int, fetched_at timestamp, page_body string"
    ),
    "snapshots": "snapshot_id bigint, portal string, release_ids array<string>, n_bytes bigint, published_at timestamp",
    "snapshot_rows": (
        "row_id bigint, snapshot_id bigint, staff_name string, monthly_pay double, agency string, "
        "acronym string, agency_domain string"
    ),
    "lookup_requests": (
        "request_id bigint, email string, requested_at timestamp, received_at timestamp, confirmed_name string"
    ),
    "invites": "invite_id bigint, received_at timestamp, transfer_encoding string, payload string",
}
SCHEMAS["new_portal_files"] = SCHEMAS["release_files"]


@dataclass(frozen=True)
class Tables:
    """The tables in one input folder, read with their declared schemas, e.g. ``tables["portals"]``."""

    spark: SparkSession
    folder: str
    _answers: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists in the input folder."""
        return bool(Folder(self.spark, self.folder).find(f"{name}.parquet"))

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def landed_since(
        self, name: str, known_files: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return a table's files that are new or changed since ``known_files``, and their rows. Only those are opened."""
        listing_df = self.spark.read.load(
            self.path(name), "binaryFile", recursiveFileLookup=True
        )
        files_df = listing_df.select("path", "length", "modificationTime")
        # This collects only the file listing to the driver, as Spark itself does for any table it reads.
        new_files = (
            files_df if known_files is None else files_df.subtract(known_files)
        ).toArrow()
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
            for path in new_files["path"].to_pylist()
        ]
        reader = self.spark.read.schema(SCHEMAS[name])
        if any(f"/{name}.parquet/" in path for path in paths):
            reader = reader.option("basePath", self.path(name))
        return self.spark.createDataFrame(new_files, files_df.schema), reader.parquet(
            *paths
        )

    def once(self, compute: Callable[[Tables], T]) -> T:
        """Return ``compute(self)``, memoized so that it runs only once across all of a job's threads."""
        with self._lock:
            if compute not in self._answers:
                self._answers[compute] = compute(self)
            return self._answers[compute]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up files as they land."""
        # By default, Spark would skip a file that is moved in with a timestamp more than a week old.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source accepts a single file only through a glob, which also works for a folder.
        return reader.parquet(self.path(f"{{{name}}}"))
