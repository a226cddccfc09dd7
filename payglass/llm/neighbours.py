"""Approximate nearest neighbour search by inner product, using a random projection forest.

The trees are fitted on a bounded sample and every row is assigned to one leaf per tree. A query selects leaves from all
trees through a shared priority queue, and is scored exactly against the rows in those leaves. Each row is hashed to one
block along with its leaf ids, and query blocks are cogrouped with it. A row is therefore not replicated per tree, and a
query-row pair is scored once regardless of how many leaves they share.

Inputs have ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id is null, or if its
vector is null, zero, or has a null or non-finite component or norm. Short vectors are zero-padded. Rows that share an
id are treated as one item with their highest score. An empty index or query set gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, collect_list
from pyspark.sql.pandas.types import from_arrow_schema

from payglass.llm.frames import bounded_sample, materialize_and_clean_shuffle
from payglass.llm.projection_forest import ProjectionForest

_SHORTLIST_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MIN_LEAF_SIZE = 32
_SAMPLES_PER_LEAF = 16
_MIN_BLOCK_SIZE = 4096


@dataclass(frozen=True)
class VectorIndex:
    """A vector index. ``rows`` holds each valid row with its ``leaves``; ``tune`` sets ``n_probes`` and ``recall``."""

    rows: DataFrame
    forest: ProjectionForest
    dimensions: int
    n_probes: int
    recall: float | None = None


def build_index(
    vectors: DataFrame, n_trees: int = 16, sample_rows: int = 32_768, seed: int = 0
) -> VectorIndex:
    """Index all valid rows. Splits are fitted on at most ``sample_rows`` rows, which also bounds the forest size.

    The target leaf size is about the square root of the row count.
    """
    valid_df = materialize_and_clean_shuffle(_filter_valid_vectors(vectors).distinct())
    stats_df = valid_df.selectExpr(
        "count(*)", "nvl(max(size(embedding)), 1)", "nvl(max(norm), 1)"
    )
    n_rows, dimensions, max_norm = stats_df.first()
    sample = bounded_sample(valid_df.drop("norm"), sample_rows).toArrow()["embedding"]
    n_leaves = min(
        n_rows / max(_MIN_LEAF_SIZE, sqrt(n_rows)), len(sample) / _SAMPLES_PER_LEAF
    )
    depth = round(log2(max(n_leaves, 1)))
    forest = ProjectionForest.grow(
        _augment_rows(_to_matrix(sample, dimensions) / max_norm), n_trees, depth, seed
    )

    @arrow_udf("array<int>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return _to_list_array(
            forest.leaves(_augment_rows(_to_matrix(embeddings, dimensions) / max_norm))
        )

    indexed_df = materialize_and_clean_shuffle(
        valid_df.select(
            "vec_id", "embedding", assign_leaves("embedding").alias("leaves")
        )
    )
    return VectorIndex(indexed_df, forest, dimensions, n_probes=n_trees)


def tune(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    n_trials: int = 200,
) -> VectorIndex:
    """Return the index with the smallest ``n_probes`` that reaches ``recall`` on ``n_trials`` sampled queries.

    Recall is measured against brute-force search.
    """
    sample_df = bounded_sample(_filter_valid_vectors(queries), n_trials)
    trial_queries = (
        sample_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).toArrow()
    )
    ground_truth_df = materialize_and_clean_shuffle(
        _brute_force_search(index, trial_queries, k)
    )
    neighbours_df = index.rows.join(broadcast(ground_truth_df), "vec_id")
    neighbour_leaves_df = neighbours_df.groupBy("query_id", "vec_id").agg(
        F.min("leaves").alias("leaves")
    )
    leaves_by_query = dict(
        neighbour_leaves_df.groupBy("query_id").agg(collect_list("leaves")).collect()
    )

    probe_counts = []
    points = _augment_queries(_to_matrix(trial_queries["embedding"], index.dimensions))
    for query_id, point in zip(trial_queries["vec_id"].to_pylist(), points):
        missing = [set(leaves) for leaves in leaves_by_query.get(query_id, [])]
        for n_probed, leaf in enumerate(index.forest.nearest_leaves(point), 1):
            probe_counts += [n_probed for leaves in missing if leaf in leaves]
            if not (missing := [leaves for leaves in missing if leaf not in leaves]):
                break
    if not probe_counts:
        return index
    n_probes = max(
        sorted(probe_counts)[ceil(recall * len(probe_counts)) - 1],
        len(index.forest.offsets),
    )
    return replace(
        index,
        n_probes=n_probes,
        recall=float(np.mean(np.array(probe_counts) <= n_probes)),
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int, block_rows: int = 32_768
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the inner product in double precision. Ties go to the smaller id, and a query's own id is excluded.
    Each task holds about ``block_rows`` rows and as many queries, regardless of leaf skew.
    """
    forest = index.forest
    dimensions = index.dimensions
    n_probes = index.n_probes

    @arrow_udf("array<int>")
    def probe_leaves(embeddings: pa.Array) -> pa.Array:
        points = _augment_queries(_to_matrix(embeddings, dimensions))
        return pa.array(
            [forest.probe(point, n_probes, k + 1) for point in points],
            pa.list_(pa.int32()),
        )

    def rerank(query_block: pa.Table, rows: pa.Table) -> pa.Table:
        return _search_leaves(query_block, rows.sort_by("vec_id"), dimensions, k)

    probes_df = materialize_and_clean_shuffle(
        _filter_valid_vectors(queries)
        .distinct()
        .select("vec_id", "embedding", probe_leaves("embedding").alias("leaves"))
    )
    n_rows = index.rows.count()
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = {
        "query": ceil(max(probes_df.count(), 1) / block_rows),
        "row": ceil(
            max(n_rows / block_rows, min(n_rows / _MIN_BLOCK_SIZE, parallelism), 1)
        ),
    }

    def group_by_block(df: DataFrame, side: str, other_side: str) -> GroupedData:
        block_exprs = [
            f"pmod(xxhash64(vec_id, embedding), {n_blocks[side]}) AS {side}_block",
            f"explode(sequence(0L, {n_blocks[other_side] - 1})) AS {other_side}_block",
        ]
        return df.selectExpr("*", *block_exprs).groupBy("query_block", "row_block")

    cogrouped = group_by_block(probes_df, "query", "row").cogroup(
        group_by_block(index.rows, "row", "query")
    )
    return _merge_shortlists(
        cogrouped.applyInArrow(rerank, from_arrow_schema(_SHORTLIST_SCHEMA)), k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    norm_expr = (
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x)) AS norm"
    )
    with_norm_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", norm_expr
    )
    return with_norm_df.where(
        "vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')"
    )


def _brute_force_search(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact nearest neighbours for a bounded number of queries."""
    dimensions = index.dimensions

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_build_shortlists(queries, batch, dimensions, k) for batch in batches)

    return _merge_shortlists(
        index.rows.drop("leaves").mapInArrow(
            scan_partition, from_arrow_schema(_SHORTLIST_SCHEMA)
        ),
        k,
    )


def _build_shortlists(
    queries: pa.Table, rows: pa.RecordBatch, dimensions: int, k: int
) -> pa.RecordBatch:
    """Return each query's top candidates among all ``rows``."""
    rows = rows.sort_by("vec_id")
    points = _to_matrix(queries["embedding"], dimensions)
    vectors = _to_matrix(rows["embedding"], dimensions)
    ids, scores = _top_k(points, vectors, rows["vec_id"].to_numpy(), k)
    return pa.record_batch(
        {
            "query_id": queries["vec_id"].to_numpy(),
            "ids": _to_list_array(ids),
            "scores": _to_list_array(scores),
        }
    )


def _search_leaves(
    queries: pa.Table, rows: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top candidates among the rows that share a leaf with it. ``rows`` must be sorted by id."""
    points = _to_matrix(queries["embedding"], dimensions)
    vectors = _to_matrix(rows["embedding"], dimensions)
    ids, leaves = rows["vec_id"].to_numpy(), pc.list_flatten(rows["leaves"]).to_numpy()
    leaf_order = np.argsort(leaves)
    leaves, row_indices = (
        leaves[leaf_order],
        pc.list_parent_indices(rows["leaves"].combine_chunks()).to_numpy()[leaf_order],
    )
    shortlists = {"query_id": [], "ids": [], "scores": []}
    for query_id, point, probed_leaves in zip(
        queries["vec_id"].to_pylist(), points, queries["leaves"]
    ):
        starts, ends = (
            np.searchsorted(leaves, probed_leaves.values.to_numpy(), side)
            for side in ("left", "right")
        )
        sizes = ends - starts
        is_candidate = np.zeros(len(ids), bool)
        is_candidate[
            row_indices[
                np.arange(sizes.sum()) + np.repeat(ends - sizes.cumsum(), sizes)
            ]
        ] = True
        if sizes.any():
            (top_ids,), (scores,) = _top_k(
                point[None], vectors[is_candidate], ids[is_candidate], k
            )
            for column, value in zip(shortlists.values(), (query_id, top_ids, scores)):
                column.append(value)
    return pa.table(shortlists, _SHORTLIST_SCHEMA)


def _top_k(
    points: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's top ``k + 1`` ids and scores; the extra allows for a self-match. ``ids`` must be sorted."""
    # Unlike matmul, einsum rounds a pair the same way at any position, so identical vectors tie exactly.
    scores = np.einsum("qd,nd->qn", points, vectors)
    group_starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    if len(group_starts) < len(ids):
        ids = ids[group_starts]
        scores = np.maximum.reduceat(scores, group_starts, axis=1)
    n_top = min(k + 1, len(ids))
    thresholds = np.partition(scores, -n_top, axis=1)[:, [-n_top]]
    is_above = scores > thresholds
    is_tied = scores == thresholds
    is_selected = is_above | (
        is_tied
        & (is_tied.cumsum(axis=1) <= n_top - is_above.sum(axis=1, keepdims=True))
    )
    top_indices = is_selected.nonzero()[1].reshape(-1, n_top)
    return ids[top_indices], np.take_along_axis(scores, top_indices, axis=1)


def _merge_shortlists(shortlists: DataFrame, k: int) -> DataFrame:
    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for batch in batches:
            query_id = batch["query_id"][0].as_py()
            ids = np.append(ids, batch["ids"].flatten())
            scores = np.append(scores, batch["scores"].flatten())
            order = np.lexsort((ids, -scores))
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
            order = order[ids[order] != query_id][:k]
            ids, scores = ids[order], scores[order]
        ranks = np.arange(1, len(ids) + 1, dtype=np.int32)
        yield pa.record_batch(
            {
                "query_id": np.full(len(ids), query_id),
                "rank": ranks,
                "vec_id": ids,
                "score": scores,
            }
        )

    return shortlists.groupBy("query_id").applyInArrow(merge_top_k, _NEIGHBOUR_SCHEMA)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return np.ascontiguousarray(matrix[:, :dimensions])


def _augment_rows(rows: np.ndarray) -> np.ndarray:
    """Append a coordinate to points in the unit ball, so that maximum inner product becomes minimum distance."""
    return np.column_stack([rows, np.sqrt(np.maximum(1 - (rows**2).sum(axis=1), 0))])


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    return np.column_stack(
        [queries / np.where(norms > 0, norms, 1), np.zeros(len(queries))]
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
