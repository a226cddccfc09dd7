"""DataFrame helpers shared by the corpus operators.

Operators that add columns overwrite any input column with the same name as an output column and preserve all others,
whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    nvl,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from payglass.cluster import collect_bounded, get_limit, session_settings, stage
from payglass.functions.arrays import look_up
from payglass.operators.bloom import BYTES_PER_KEY, BloomFilter

DOCUMENT_KEY = ["doc", "digest"]

_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def document_key() -> dict[str, Column]:
    """Return the key columns that identify and order documents: ``doc_id`` (nulls last), then a hash of ID and text.

    Rows with the same ID and text are treated as one document and all get the same result.
    """
    doc_id = col("doc_id").cast("long")
    return {"doc": nvl(doc_id, lit(2**63 - 1)), "digest": xxhash64(doc_id, "text")}


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return nvl(col("text"), lit("")).cast("binary")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number strictly between 0 and 1 that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that cannot collide with any in ``df`` because it is longer than all of them."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_name = unused_column_name(df)
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            field: col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def left_join_as_struct(
    df: DataFrame, join_keys: dict[str, Column], right_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``right_df`` (one row per key) as a single struct column. Return the result and that column's name."""
    struct_name = unused_column_name(df)
    conditions = [key == col(struct_name)[field] for field, key in join_keys.items()]
    return (
        df.join(right_df.select(struct("*").alias(struct_name)), conditions, "left"),
        struct_name,
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage, clean up its shuffle files, and read it back."""
    with session_settings(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return stage(df)


def build_bounded_bloom_filter(hashes_df: DataFrame) -> BloomFilter:
    """Build a Bloom filter from the ``hash`` column of a materialized DataFrame.

    The filter's size is capped at the broadcast limit, at the cost of a higher false positive rate.
    """
    max_keys = (
        max(get_limit(hashes_df.sparkSession, "broadcastBytes"), 0) // BYTES_PER_KEY
    )
    return BloomFilter(hashes_df, min(hashes_df.count(), max_keys))


def bounded_sample(df: DataFrame, size: int, label_col: str | None = None) -> DataFrame:
    """Sample at most ``size`` distinct rows, overall or per non-null ``label_col`` value, independent of partitioning."""
    stratum = col(label_col) if label_col else lit("")
    draws_df = df.select(
        struct("*").alias("row"),
        stratum.alias("stratum"),
        uniform(*df.columns).alias("draw"),
    )
    stratum_counts = dict(
        collect_bounded(
            draws_df.groupBy("stratum").agg(approx_count_distinct("draw")), "labels"
        )
    )
    # Pre-filter so that only about twice the required number of rows are shuffled and ranked.
    candidates_df = draws_df.filter(
        col("draw") * look_up(col("stratum"), stratum_counts).cast("long")
        <= 2 * size + 30
    ).distinct()
    if not label_col:
        return candidates_df.orderBy("draw").limit(size).select("row.*")
    row_number = F.row_number().over(Window.partitionBy("stratum").orderBy("draw"))
    return (
        candidates_df.withColumn("place", row_number)
        .filter(col("place") <= size)
        .select("row.*")
    )


def iter_text_batches(texts: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    """Split an Arrow array of texts into batches of about ``n_bytes``, keeping each text intact."""
    batch_ids = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // n_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))
