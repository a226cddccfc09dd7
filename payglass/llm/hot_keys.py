"""Salted joins of skewed data to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    nvl,
    pmod,
    sequence,
    xxhash64,
)

from payglass.cluster import get_limit
from payglass.llm.frames import materialize_and_clean_shuffle, unused_column_name

_MOST_SHARES = 1 << 20


def n_rows() -> Column:
    """Return the row count aggregate that ``HotKeys`` uses to detect skew."""
    return count("*").alias("n_rows")


class HotKeys:
    """The values of ``keys`` with too many rows for one task, detected from a table of per-key ``n_rows`` counts.

    Each hot key is split into salt buckets of ``spark.payglass.rowsPerTask`` rows, or about a millionth of all hot-key
    rows if that is larger. At most about a million keys are therefore salted, so the table of key hashes and salt
    counts can be broadcast at any scale.
    """

    def __init__(self, key_counts: DataFrame, keys: Sequence[str]):
        self._keys, self._salts = list(keys), None
        rows_per_salt = get_limit(key_counts.sparkSession, "rowsPerTask")
        by_hash = key_counts.filter(col("n_rows") > rows_per_salt).groupBy(
            xxhash64(*keys).alias("hash")
        )
        hot_counts = materialize_and_clean_shuffle(
            by_hash.agg(F.sum("n_rows").alias("n_rows"))
        )
        if n_hot_rows := hot_counts.agg(F.sum("n_rows")).first()[0]:
            rows_per_salt = max(rows_per_salt, n_hot_rows // _MOST_SHARES)
            self._salts = hot_counts.selectExpr(
                "hash", f"ceil(n_rows / {rows_per_salt}) AS n_salts"
            ).filter("n_salts > 1")

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        salt_by: Sequence[str],
        how: str = "inner",
        hint: str | None = None,
    ) -> DataFrame:
        """Inner or left join ``rows`` to ``lookup``, salting hot keys. ``hint`` is a join strategy hint for ``lookup``.

        The ``salt_by`` columns should distinguish rows within a key. The salt is derived from their hash, so it is
        deterministic across task retries.
        """
        keys = self._keys
        salt_col = max(unused_column_name(rows), unused_column_name(lookup))
        if self._salts is not None:
            keys = [*keys, salt_col]
            n_salts = nvl(col(salt_col), lit(1))
            rows = self._with_n_salts(rows, salt_col).withColumn(
                salt_col, pmod(xxhash64(*salt_by), n_salts)
            )
            lookup = self._with_n_salts(lookup, salt_col).withColumn(
                salt_col, explode(sequence(lit(0), n_salts - 1))
            )
        return rows.join(lookup.hint(hint) if hint else lookup, keys, how).drop(
            salt_col
        )

    def _with_n_salts(self, df: DataFrame, name: str) -> DataFrame:
        """Add the salt count as column ``name``. Both sides look it up by key hash, so collisions lose no rows."""
        hash_col = f"{name}hash"
        salts = broadcast(self._salts.toDF(hash_col, name))
        return df.join(salts, xxhash64(*self._keys) == col(hash_col), "left").drop(
            hash_col
        )
