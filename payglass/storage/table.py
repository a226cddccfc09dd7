"""Partitioned output tables with atomic commits, safe against job failures and retries.

Spark's overwrite deletes old files before the new ones are in place. Here every write goes to a new
folder, ``data/write=<id>/``, and a commit then lists the partition folders that make up the table.
Nothing is deleted; ``retired_folders`` lists the folders that are eligible for cleanup.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, desc, expr, lit, rank
from pyspark.sql.types import StructType

from payglass.cluster import create_local_df, materialize, new_scratch_path, stage
from payglass.storage.commits import CommitLog
from payglass.storage.folder import Folder

# A partition is identified by its partition column values, as strings.
Partition = tuple[str | None, ...]

# A keyed table is compacted, dropping superseded rows, once it has accumulated this many writes.
_MOST_WRITES = 100

# Spark writes empty strings to the null partition and reads them back as null, so use a sentinel value.
_EMPTY_PARTITION_VALUE = "__EMPTY__"
_SPECIAL_PARTITION_VALUES = {
    "__HIVE_DEFAULT_PARTITION__": None,
    _EMPTY_PARTITION_VALUE: "",
}


class Table:
    """A Parquet or JSON table whose partitions are replaced or appended to atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._format = file_format
        metadata = {
            "partition_by": self._partition_by,
            "format": file_format,
            "key": list(key),
        }
        self._log = CommitLog(
            self.folder, {**metadata, "schema": None, "folders": [], "position": None}
        )
        if self._log.state["partition_by"] != self._partition_by:
            raise ValueError(
                f"{path} is partitioned by {self._log.state['partition_by']}"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table, reading its partitioning and file format from the commit log."""
        state = CommitLog(
            Folder(spark, path), {"partition_by": [], "format": "parquet"}
        ).state
        return cls(spark, path, state["partition_by"], state["format"])

    @property
    def exists(self) -> bool:
        """Whether the table has any commits, including empty ones."""
        return self._log.version > 0

    @property
    def key(self) -> list[str]:
        """The key columns, if this table backs a ``KeyedTable``."""
        return self._log.state.get("key", [])

    @property
    def position(self) -> int | None:
        """The last committed input offset, such as a batch number."""
        return self._log.state["position"]

    def has_reached(self, position: int | None) -> bool:
        """Return whether a write at ``position`` would be a replay."""
        return (
            position is not None
            and self.position is not None
            and position <= self.position
        )

    def folders(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """Return the paths of the table's data folders, for use by external readers."""
        selected = [
            f
            for f in self._log.state["folders"]
            if partitions is None or _parse_partition_path(f) in partitions
        ]
        return [f"{self.folder.path}/{folder}" for folder in selected]

    def retired_folders(self) -> list[str]:
        """Return the folders of replaced partitions and uncommitted writes."""
        live_folders = set(self._log.state["folders"])
        return [
            f"{self.folder.path}/{folder}"
            for folder in self._leaves("data/*")
            if folder not in live_folders
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to ``partitions``."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        schema = StructType.fromJson(self._log.state["schema"])
        folders = self.folders(partitions)
        reader = self.spark.read.format(self._format).schema(schema)
        if folders:
            reader = reader.option("basePath", f"{self.folder.path}/data")
        return self._renaming(
            reader.load(folders).select(*schema.names), _EMPTY_PARTITION_VALUE, ""
        )

    def partitions(self) -> set[Partition]:
        """Return the partitions listed in the latest commit."""
        return {_parse_partition_path(folder) for folder in self._log.state["folders"]}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the existing partitions that rows of ``df`` belong to."""
        existing = self.partitions()
        if not (existing and self._partition_by):
            return existing
        existing_df = create_local_df(
            self.spark,
            [(list(partition),) for partition in existing],
            "name array<string>",
        )
        incoming_df = df.select(
            array(*(col(column).cast("string") for column in self._partition_by)).alias(
                "name"
            )
        )
        return {
            tuple(values)
            for (values,) in existing_df.join(
                incoming_df.distinct(), "name", "left_semi"
            ).collect()
        }

    def overwrite(self, df: DataFrame, position: int | None = None) -> Table:
        """Overwrite the entire table with ``df``."""
        return self._write(df, position, keep=lambda partition, written: False)

    def append(
        self, df: DataFrame, position: int | None = None, n_tasks: int | None = None
    ) -> Table:
        """Append rows, unless the table has already reached ``position``.

        Spark sizes write tasks by compressed bytes. For very narrow rows, set ``n_tasks`` to range-partition evenly.
        """
        return self._write(
            df, position, keep=lambda partition, written: True, n_tasks=n_tasks
        )

    def add_missing(self, df: DataFrame, *key: str) -> Table:
        """Append only the rows whose ``key`` is not in the table yet, which makes the write idempotent."""
        return self.append(
            df.join(self.read(), list(key), "left_anti").select(*df.columns)
            if self.exists
            else df
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        position: int | None = None,
    ) -> Table:
        """Overwrite the partitions present in ``df``, plus ``partitions`` even if ``df`` has no rows for them."""
        requested = set(partitions)
        return self._write(
            df,
            position,
            keep=lambda partition, written: partition not in written
            and partition not in requested,
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        position: int | None = None,
    ) -> Table:
        """Rewrite the partitions affected by ``changes``, applying ``merge_fn`` to their existing and new rows."""
        if self.has_reached(position):
            return self
        if not self.exists:
            return self.overwrite(merge_fn(changes), position)
        changes = materialize(changes)
        affected_partitions = self.partitions_of(changes)
        return self.replace(
            merge_fn(self.read(affected_partitions).unionByName(changes)),
            affected_partitions,
            position,
        )

    def _write(
        self,
        df: DataFrame,
        position: int | None,
        keep: Callable[[Partition, set[Partition]], bool],
        n_tasks: int | None = None,
    ) -> Table:
        if self.has_reached(position):
            return self
        write_dir = f"data/write=w{uuid.uuid4().hex}"
        rows = (
            self._renaming(df, "", _EMPTY_PARTITION_VALUE) if self._partition_by else df
        )
        if n_tasks:
            rows = rows.repartitionByRange(
                n_tasks, *dict.fromkeys([*self._partition_by, *rows.columns])
            )
        elif self._partition_by:
            # Rebalancing gives small partitions one file each and splits large ones over many tasks.
            rows = rows.hint("rebalance", *self._partition_by)
        writer = rows.write.format(self._format).option("ignoreNullFields", "false")
        writer.save(
            f"{self.folder.path}/{write_dir}", partitionBy=self._partition_by or None
        )
        new_folders = self._leaves(write_dir)
        written_partitions = {_parse_partition_path(folder) for folder in new_folders}
        retained_folders = [
            folder
            for folder in self._log.state["folders"]
            if keep(_parse_partition_path(folder), written_partitions)
        ]
        new_position = self.position if position is None else position
        self._log.commit(
            folders=retained_folders + new_folders,
            schema=df.schema.jsonValue(),
            position=new_position,
        )
        return self

    def _renaming(self, df: DataFrame, old_value: str, new_value: str) -> DataFrame:
        string_columns = [
            column
            for column, dtype in df.dtypes
            if dtype == "string" and column in self._partition_by
        ]
        return df.withColumns(
            {
                column: expr(f"if({column} = '{old_value}', '{new_value}', {column})")
                for column in string_columns
            }
        )

    def _leaves(self, write_dir: str) -> list[str]:
        return self.folder.find(
            "/".join([write_dir, *(f"{column}=*" for column in self._partition_by)])
        )


class KeyedTable:
    """A merge-on-read table: upserts append rows for changed keys only, and reads return each key's latest version.

    Keys must not be null and cannot be deleted.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self._key = list(key)
        self.table = Table(spark, path, key=key)

    @property
    def exists(self) -> bool:
        """Whether the table has any commits."""
        return self.table.exists

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the latest rows for each key, optionally limited to ``keys``."""
        rows = self.table.read()
        if keys is not None:
            rows = rows.join(keys.select(*self._key), self._key, "left_semi").select(
                *rows.columns
            )
        if len(self.table.folders()) > 1:
            recency_rank = rank().over(
                Window.partitionBy(*self._key).orderBy(desc("_write_no"))
            )
            rows = rows.withColumn("_age", recency_rank).filter("_age = 1")
        return rows.drop("_age", "_write_no")

    def put(self, rows: DataFrame, position: int | None = None) -> None:
        """Upsert ``rows``, replacing all rows with the same keys, unless the table has already reached ``position``."""
        if len(self.table.folders()) >= _MOST_WRITES:
            self.table.overwrite(self.read().withColumn("_write_no", lit(0)))
        self.table.append(
            rows.withColumn("_write_no", lit(len(self.table.folders()))), position
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        position: int | None = None,
    ) -> None:
        """Apply ``merge_fn`` to the existing and new rows of the keys in ``changes``, and upsert the result."""
        if self.exists and not self.table.has_reached(position):
            changes = stage(changes)
            changes = self.read(changes).unionByName(changes)
        self.put(merge_fn(changes), position)


class OutputFolder:
    """The root folder of a job's output tables. Defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark)).rstrip("/")

    def has_tables(self) -> bool:
        """Return whether any table in the folder has been committed."""
        return bool(Folder(self.spark, self.folder).find("*/_commits"))

    def table(
        self, name: str, *partition_by: str, file_format: str = "parquet"
    ) -> Table:
        """Open a table, which need not exist yet."""
        return Table(self.spark, f"{self.folder}/{name}", partition_by, file_format)

    def read(self, name: str) -> DataFrame:
        """Read the committed rows of an existing output table."""
        table = Table.open(self.spark, f"{self.folder}/{name}")
        return (self.keyed_table(name, table.key) if table.key else table).read()

    def keyed_table(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Open a keyed table, which need not exist yet."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", key)


def _parse_partition_path(folder: str) -> Partition:
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[2:])
    return tuple(_SPECIAL_PARTITION_VALUES.get(value, value) for value in values)
