"""A Bloom filter over 64-bit hashes, built and probed with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

_BITS_PER_KEY = 16
_WORDS_PER_ROW = 8

# Memory per key in a broadcast hash table, including row overhead.
BYTES_PER_KEY = 4


class BloomFilter:
    """A filter over a ``hash`` column, sized for about ``n_keys`` values. It is broadcast, so callers must cap that."""

    def __init__(self, hashes: DataFrame, n_keys: int):
        self._row = f"pmod(hash, {1 + n_keys * _BITS_PER_KEY // (64 * _WORDS_PER_ROW)})"
        self._word = f"int(shiftrightunsigned(hash, 60) % {_WORDS_PER_ROW})"
        self._bits = " | ".join(
            f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in range(30, 60, 6)
        )
        word_exprs = ", ".join(
            f"bit_or(if(word = {i}, bits, 0))" for i in range(_WORDS_PER_ROW)
        )
        bit_positions = hashes.selectExpr(
            f"{self._row} AS _row", f"{self._word} AS word", f"{self._bits} AS bits"
        )
        self._rows = broadcast(
            bit_positions.groupBy("_row").agg(expr(f"array({word_exprs}) AS _words"))
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows whose ``hash`` is in the filter, with a false positive rate of at most about 0.5%."""
        return self._tested(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``passing``: rows whose ``hash`` is definitely not in the filter."""
        return self._tested(df, "left_anti")

    def _tested(self, df: DataFrame, how: str) -> DataFrame:
        all_bits_set = (
            f"_row = {self._row} AND ~_words[{self._word}] & ({self._bits}) = 0"
        )
        return df.join(self._rows, expr(all_bits_set), how)
