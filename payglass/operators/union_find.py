"""Union-find over NumPy arrays, for the edges within a single partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left[i]`` with ``right[i]``. Both ``roots`` and the result map each node to the smallest in its set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each ``node`` in a partition's edges to its ``centre``, the lowest-rank node in its connected component."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("src", "dst") for batch in batches]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [
            batch[column].to_numpy()
            for column in ("src_rank", "dst_rank")
            for batch in batches
        ]
    )
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    roots = union_pairs(
        np.arange(len(nodes)), *np.split(np.argsort(rank_order)[codes], 2)
    )
    yield pa.record_batch({"node": nodes, "centre": nodes.take(roots)})
