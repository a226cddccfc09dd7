"""Run streaming queries that write to committed tables.

Spark replays the last micro-batch after a restart. Each table records its last committed batch ID and skips
replays, so every row is processed exactly once. Because state is stored in the tables rather than bounded by
a watermark, late-arriving rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from payglass.cluster import underutilizes_cores
from payglass.sources.tables import Tables
from payglass.storage.table import OutputFolder

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger settings. A job processes all available data and stops, unless ``every`` is set (e.g. ``"1 minute"``)."""

    files_per_batch: int | None = 1_000
    every: str | None = None


CATCH_UP = Pace()


def read_balanced_stream(tables: Tables, table_name: str, pace: Pace) -> DataFrame:
    """Stream rows that are expensive to parse, repartitioning if batches may have too few files to use all cores."""
    stream = tables.stream(table_name, pace.files_per_batch)
    if pace.every or underutilizes_cores(
        tables.spark, tables[table_name].inputFiles()[: pace.files_per_batch]
    ):
        return stream.repartition(
            tables.spark.sparkContext.defaultParallelism, stream.columns[0]
        )
    return stream


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    outputs: OutputFolder,
    pace: Pace,
    mode: str = "append",
) -> None:
    """Call ``handler`` with each micro-batch and its ID, resuming from the checkpoint in the output folder."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode).foreachBatch(handler).trigger(**trigger)
    )
    query = writer.start(checkpointLocation=f"{outputs.folder}/_stream")
    query.awaitTermination()
    if not outputs.has_tables():
        # No input has arrived yet. Process an empty batch ahead of batch 0 to create empty tables for readers.
        handler(outputs.spark.createDataFrame([], stream.schema), -1)
