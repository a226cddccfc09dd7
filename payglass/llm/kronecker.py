"""Exact integer inner products using Kronecker substitution to compute several products per multiplication."""

from __future__ import annotations

from math import isqrt

import numpy as np

_INT64_INFO = np.iinfo(np.int64)
_FIELDS_PER_BIG_INTEGER = 16


class PackedRows:
    """A block of row vectors, with the same component of several rows packed into the bit fields of one integer.

    Components are biased so that every field is non-negative. Multiplying a packed integer by a query component
    multiplies all its fields at once, and summing over components leaves one inner product in each field. Fields are
    sized for the largest possible product, which is bounded by the norms. Packing uses 64-bit words if at least two
    fields fit, and Python's arbitrary-precision integers otherwise, so components of any magnitude are exact.
    """

    def __init__(self, rows: np.ndarray, max_query_sq_norm: int):
        """Pack ``rows``. Rows and queries must be integer-valued; ``max_query_sq_norm`` bounds squared query norms."""
        max_row_sq_norm = max_squared_norm(rows)
        self._n_rows = len(rows)
        self._bias = isqrt(max_row_sq_norm)
        self._reach = isqrt(max(max_row_sq_norm, 1) * max(max_query_sq_norm, 1))
        self._width = (2 * self._reach).bit_length()
        self._is_word = 2 * self._width <= 64
        self.n_fields = 64 // self._width if self._is_word else _FIELDS_PER_BIG_INTEGER
        self._shifts = self._wide(np.arange(self.n_fields) * self._width)[:, None]
        self._ones = sum(1 << i * self._width for i in range(self.n_fields))

        n_integers = -(-len(rows) // self.n_fields)
        padded = np.pad(rows, [(0, n_integers * self.n_fields - len(rows)), (0, 0)])
        fields = (self._wide(padded) + self._bias).reshape(
            self.n_fields, n_integers, rows.shape[1]
        )
        self._packed = (fields << self._shifts[:, None]).sum(axis=0)

    def products(self, query: np.ndarray) -> np.ndarray:
        """Return the inner product of ``query`` with every row, clamped to the int64 range."""
        components = self._wide(query)
        # Remove the bias from each field and add an offset to keep it non-negative. Intermediate values may overflow
        # or borrow from adjacent fields, but these effects cancel out once every field is back in range.
        correction = (self._reach - self._bias * sum(components.tolist())) * self._ones
        sums = self._packed @ components + (
            correction % 2**64 if self._is_word else correction
        )
        fields = ((sums >> self._shifts) & (2**self._width - 1)).ravel()[: self._n_rows]
        if self._is_word:
            return fields.view(np.int64) - self._reach
        return np.clip(fields - self._reach, _INT64_INFO.min, _INT64_INFO.max).astype(
            np.int64
        )

    def _wide(self, values: np.ndarray) -> np.ndarray:
        return (
            values.astype(np.int64).view(np.uint64)
            if self._is_word
            else _to_big_integers(values)
        )


def max_squared_norm(vectors: np.ndarray) -> int:
    """Return the exact maximum squared norm of integer-valued vectors, or 0 if there are none."""
    is_exact_as_double = (
        int(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1] < 2**53
    )
    values = vectors if is_exact_as_double else _to_big_integers(vectors)
    return int((values * values).sum(axis=1).max(initial=0))


def _to_big_integers(values: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(values)
