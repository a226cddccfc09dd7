"""Bucketed Parquet folders that are not permanently registered in a catalog.

Spark supports bucketing only through tables, so one is registered for the duration of each write or read. The table is
external, so dropping it keeps the files, and any later session can register it again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from payglass.functions.arrays import look_up


@dataclass(frozen=True)
class BucketedTable:
    """A table partitioned by the integer column ``partition_by``, and bucketed and sorted by ``bucket_by``."""

    schema: str
    partition_by: str
    bucket_by: str
    n_buckets: int

    def write(
        self, dfs: Sequence[DataFrame], folder: str, partition_groups: Mapping[int, int]
    ) -> None:
        """Write ``dfs`` to a new folder, one file per DataFrame, partition and bucket. Missing columns are allowed.

        ``partition_groups`` maps each partition to a zero-based group id. Each task sorts one bucket of one group.
        """
        bucket_id = pmod(F.hash(self.bucket_by), lit(self.n_buckets))
        task_id = (
            look_up(col(self.partition_by), partition_groups).cast("int")
            * self.n_buckets
            + bucket_id
        )
        repartitioned_dfs = (
            df.repartitionById(
                (max(partition_groups.values()) + 1) * self.n_buckets, task_id
            )
            for df in dfs
        )
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            repartitioned_dfs,
        )
        writer = combined_df.write.partitionBy(self.partition_by)
        with _temp_table_name(combined_df.sparkSession) as name:
            bucketed_writer = writer.bucketBy(self.n_buckets, self.bucket_by).sortBy(
                self.bucket_by
            )
            bucketed_writer.saveAsTable(name, format="parquet", path=folder)

    @contextmanager
    def reading(
        self, spark: SparkSession, folders: Mapping[int, str]
    ) -> Iterator[DataFrame]:
        """Expose the given partitions, each read from its own folder, as one table within a ``with`` block."""
        with _temp_table_name(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({self.schema}) USING parquet PARTITIONED BY ({self.partition_by})
                CLUSTERED BY ({self.bucket_by}) SORTED BY ({self.bucket_by}) INTO {self.n_buckets} BUCKETS
                LOCATION {_quote_sql_string(min(folders.values()))}"""
            )
            folders_by_spec = {
                f"{self.partition_by}={int(value)}": folder
                for value, folder in folders.items()
            }
            partition_clauses = (
                f"PARTITION ({spec}) LOCATION {_quote_sql_string(f'{folder}/{spec}')}"
                for spec, folder in folders_by_spec.items()
            )
            spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_clauses)}")
            yield spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"payglass_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
