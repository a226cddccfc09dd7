"""Detect hot join keys from a sketch collected while the two sides of the join were written.

The writer counts the keys in each batch and records two statistics.

- The *peak* of a side is the sum of each batch's highest key count, an upper bound on the rows of any key. If the
  product of the two peaks is within the per-task row limit, the join needs no salting and no job is run to check.
- The *sample* includes each key that occurs at least ``step`` times in a batch with its count, and a rarer key with
  probability ``count / step`` and weight ``step`` (threshold sampling; Duffield, Lund and Thorup, 2005). A key's weights
  sum to an unbiased estimate of its row count, with a variance of at most ``step`` times that count. Unlike a
  fixed-size sketch, this detects a key with a few thousand rows in a table of any size, regardless of file layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from payglass.cluster import get_limit


def sampling_step(spark: SparkSession) -> int:
    """A hot key has over the square root of ``spark.payglass.rowsPerTask`` rows on one side, which is 16 steps."""
    return max(isqrt(get_limit(spark, "rowsPerTask")) // 16, 1)


@dataclass(frozen=True)
class JoinSketch:
    """The peak key counts of both join sides, and a ``sample`` with the key columns, ``is_left`` and ``weight``."""

    left_peak: int
    right_peak: int
    sample: DataFrame
    step: int

    def sizes(self, keys: Sequence[str]) -> DataFrame | None:
        """Return padded ``_left`` and ``_right`` row count estimates per sampled key, or None if no key can be hot."""
        if self.left_peak * self.right_peak <= get_limit(
            self.sample.sparkSession, "rowsPerTask"
        ):
            return None
        # The sample may miss a key with a hundred rows on one side, and those still multiply the other side's rows.
        error_margin = 2 * (self.step - 1)
        return self.sample.groupBy(*keys).agg(
            expr(
                f"least(sum(if(is_left, weight, 0)) + {error_margin}, {self.left_peak}) AS _left"
            ),
            expr(
                f"least(sum(if(is_left, 0, weight)) + {error_margin}, {self.right_peak}) AS _right"
            ),
        )
