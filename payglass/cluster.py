"""Spark utilities for session setup, shared scratch storage and checkpointing.

Intermediate results are written to the directory set by ``spark.checkpoint.dir``, so they survive
executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from math import ceil
from threading import Lock, Thread
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.types import StructType

from payglass.storage.folder import Folder

T = TypeVar("T")

# Default limits. Each can be overridden per session with ``spark.payglass.<name>``.
LIMITS = {
    "broadcastBytes": 64 * 1024 * 1024,
    "rowsPerTask": 1_000_000,
    "keyedRowsPerTask": 50_000,
    "groupedRowsPerTask": 250_000,
    "controlRows": 100_000,
    "splitBytes": 32 * 1024 * 1024,
    "batchBytes": 2 * 1024 * 1024,
}

# Typical size of a Parquet row group, the smallest unit a task can read.
_SPLIT_BYTES = 128 * 1024 * 1024

# A task that writes to at most this many partitions can skip sorting its rows by partition.
MAX_OPEN_FILES = 16
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_EVENT_WAIT_SECONDS = 5

_batch_lock = Lock()
_batch_ref_counts: Counter[SparkSession] = Counter()
_batch_settings: dict[SparkSession, ExitStack] = {}


def build_session(
    app_name: str = "payglass", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` unless set in ``settings``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        _OPEN_FILES_SETTING: str(MAX_OPEN_FILES),
        # Jobs run many short queries, so reuse generated code across them and avoid building verbose plan descriptions.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for the named limit, falling back to its default in ``LIMITS``."""
    return int(spark.conf.get(f"spark.payglass.{name}", str(LIMITS[name])))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python workers about ``spark.payglass.batchBytes`` at a time, and not thousands of rows of any size.

    Blocks of several threads may overlap. The session gets its own setting back when the last of them ends.
    """
    with _batch_lock:
        if not _batch_ref_counts[spark]:
            overrides = {
                "spark.sql.execution.arrow.maxBytesPerBatch": str(
                    get_limit(spark, "batchBytes")
                )
            }
            _batch_settings[spark] = ExitStack()
            _batch_settings[spark].enter_context(session_settings(spark, overrides))
        _batch_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _batch_lock:
            _batch_ref_counts[spark] -= 1
            if not _batch_ref_counts[spark]:
                del _batch_ref_counts[spark]
                _batch_settings.pop(spark).close()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Allow ``MAX_OPEN_FILES`` concurrent file writers per task, unless the session already sets a nonzero limit.

    By default Spark buffers all of a task's rows to sort them by partition, which spills to disk for large tasks.
    """
    if int(spark.conf.get(_OPEN_FILES_SETTING)):
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, 0)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions may leave it unconfigured."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="payglass-")
    if checkpoint_dir is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/payglass-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute aggregate metrics in the same pass."""
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    observation, observed_metrics = Observation(), {}
    checkpointed_df = materialize(df.observe(observation, *metric_columns))
    # Metrics arrive in a listener event, which a busy cluster may drop. On timeout, recompute them from the checkpoint.
    metrics_thread = Thread(
        target=lambda: observed_metrics.update(observation.get), daemon=True
    )
    metrics_thread.start()
    metrics_thread.join(_EVENT_WAIT_SECONDS)
    return (
        checkpointed_df,
        observed_metrics or checkpointed_df.agg(*metric_columns).first().asDict(),
    )


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as Parquet, so downstream queries benefit from pruning and accurate size statistics."""
    spark = df.sparkSession
    staging_path = new_scratch_path(spark)
    df.write.parquet(staging_path, partitionBy=partition_by or None)
    return spark.read.schema(df.schema).parquet(staging_path)


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive parsing, round-robin or by a unique key, if the scan would leave cores idle."""
    spark = df.sparkSession
    is_small = underutilizes_cores(spark, df.inputFiles())
    return (
        df.repartition(spark.sparkContext.defaultParallelism, *keys) if is_small else df
    )


def compute_num_partitions(spark: SparkSession, n_rows: int, limit_name: str) -> int:
    """Return a partition count that uses every core and keeps rows per task within the named limit in ``LIMITS``."""
    return max(
        spark.sparkContext.defaultParallelism,
        ceil(n_rows / get_limit(spark, limit_name)),
    )


def underutilizes_cores(spark: SparkSession, files: Sequence[str]) -> bool:
    """Check whether there are fewer files than cores and they are too small for Spark to split across all cores."""
    n_cores = spark.sparkContext.defaultParallelism
    file_sizes = (Folder(spark, unquote(file)).size() for file in files)
    return 0 < len(files) < n_cores and sum(file_sizes) < n_cores * _SPLIT_BYTES


def collect_bounded(df: DataFrame, description: str) -> list[Row]:
    """Collect small control data, such as portal names or release ids, and raise if it exceeds ``controlRows``."""
    max_rows = get_limit(df.sparkSession, "controlRows")
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"more than {max_rows} {description}; raise spark.payglass.controlRows if that is expected"
        )
    return rows


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side control data, using Arrow to avoid a Python stage in the plan."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
