"""Detect near-duplicate documents with SimHash (Charikar, 2002), using an exact, tiled fingerprint comparison.

Words are delimited by ASCII whitespace, with A-Z lowercased. Text shorter than one shingle is treated as a single
shingle. Null or blank text has fingerprint zero and is matched like any other. Text is never truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    nvl,
    row_number,
    sort_array,
    struct,
    to_json,
)

from payglass.llm.frames import (
    DOCUMENT_KEY,
    build_bounded_bloom_filter,
    document_key,
    materialize_and_clean_shuffle,
    text_bytes,
)
from payglass.llm.hot_keys import HotKeys, n_rows
from payglass.operators.graph import connected_components
from payglass.operators.union_find import union_pairs

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_COMPARISONS_PER_BATCH = 1 << 16
_CELL_BASE = 256
_FOUR_PART_FINGERPRINT_THRESHOLD = 20_000_000
_MIN_ROWS_TO_SPLIT = 128

# Bit masks that recursively halve the fingerprint, from 32-bit halves down to single bits.
_HALF_MASKS = np.array(
    [
        [(2**width - 1) << offset, (2**width - 1) << offset + width]
        for width in (32, 16, 8, 4, 2, 1)
        for offset in range(0, 64, 2 * width)
    ],
    np.uint64,
)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the minimum
    ``doc_id`` in the connected component, and is null only if all of its ids are null. Duplicate rows and ids are
    preserved and grouped by fingerprint only. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    components = _with_components(fingerprints, col("doc_id"), max_distance)
    groups = materialize_and_clean_shuffle(
        components.groupBy("component").agg(
            F.min("least").alias("component_id"), n_rows()
        )
    )
    component_ids = HotKeys(groups, ["component"]).join(
        components.select("fingerprint", "component"), groups, ["fingerprint"]
    )
    joined = HotKeys(components, ["fingerprint"]).join(
        fingerprints, component_ids.select("fingerprint", "component_id"), ["digest"]
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: lowest ``doc_id``, nulls last, ties broken by content.

    The rows to keep are selected using keys only. A Bloom filter of dropped or duplicated keys then lets most rows
    bypass the shuffle, and only its matches are shuffled for an exact check. The filter size is capped at
    ``spark.payglass.broadcastBytes``; reaching the cap only increases false positives. Empty input produces empty
    output, and all columns pass through regardless of their names.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    key = struct(*DOCUMENT_KEY)
    components = _with_components(fingerprints, key, max_distance)
    canonical_keys = (
        components.groupBy("component")
        .agg(F.min("least").alias("key"))
        .selectExpr("key", "true AS stays")
    )
    key_status = (
        fingerprints.groupBy(key.alias("key"))
        .count()
        .join(canonical_keys, "key", "left")
    )
    duplicate_keys = materialize_and_clean_shuffle(
        key_status.filter("stays IS NULL OR count > 1")
    )
    bloom_filter = build_bounded_bloom_filter(
        duplicate_keys.selectExpr("key.digest AS hash")
    )

    keyed_df = docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in document_key().items()),
    )
    keyed_df = keyed_df.select("row", key.alias("key"), col("digest").alias("hash"))
    tiebreaker = to_json(col("row").dropFields("text"))
    ranked_df = bloom_filter.passing(keyed_df).withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    )
    deduped_df = ranked_df.filter("place = 1").join(
        duplicate_keys.filter("stays IS NULL"), "key", "left_anti"
    )
    return (
        bloom_filter.failing(keyed_df).select("row.*").union(deduped_df.select("row.*"))
    )


def fingerprint(data: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of UTF-8 bytes.

    A bit is 1 if it is set in the XXH64 hash of more than half of the shingles, counting duplicates.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(data)


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_parts: int = 2,
    tile_size: int = 1 << 16,
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connected components as all pairs within ``max_distance``.

    Distinct fingerprints are bucketed into cells by the popcounts of their ``n_parts`` equal parts, and cells are split
    into tiles of about ``tile_size``. Flipping a bit changes one popcount by one, so tile pairs whose popcounts differ
    by more than ``max_distance`` in total are pruned. Each task recursively splits the remaining pairs by the popcounts
    of smaller parts and prunes by the same rule. It compares the remaining candidates exhaustively and returns a
    spanning forest, so the edge count does not grow quadratically with the size of a near-duplicate group.
    """
    if n_parts not in (1, 2, 4):
        raise ValueError("n_parts must be 1, 2 or 4")
    width = 64 // n_parts
    part_exprs = [
        f"shiftleft(shiftrightunsigned(fingerprint, {i * width}), {64 - width})"
        for i in range(n_parts)
    ]
    cell_expr = " + ".join(
        f"bit_count({part}) * {_CELL_BASE**i}L" for i, part in enumerate(part_exprs)
    )
    bucketed = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("cell", expr(cell_expr))
    )
    # Safe to broadcast: there are at most 17 ** 4 cells, regardless of the number of fingerprints.
    cells = broadcast(
        materialize_and_clean_shuffle(
            bucketed.groupBy("cell").agg(
                expr(f"ceil(count(*) / {tile_size}) AS n_tiles")
            )
        )
    )
    by_tile = bucketed.join(cells, "cell").groupBy(
        "cell", expr("pmod(xxhash64(fingerprint), n_tiles) AS tile")
    )
    tiles = by_tile.agg(sort_array(collect_list("fingerprint")).alias("members"))

    offsets_sql = ", ".join(
        f"{offset}L" for offset in _forward_cell_offsets(n_parts, max_distance)
    )
    probe_tiles = (
        tiles.selectExpr(
            "cell",
            "tile",
            "members AS visitors",
            f"explode(array({offsets_sql})) AS step",
        )
        .withColumn("cell", expr("cell + step"))
        .join(cells, "cell")
        .selectExpr(
            "visitors",
            "cell",
            "explode(sequence(if(step = 0, tile, 0), n_tiles - 1)) AS tile",
        )
    )
    tile_pairs = probe_tiles.join(tiles.hint("merge"), ["cell", "tile"]).select(
        "visitors", "members"
    )
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, max_distance=max_distance), "src long, dst long"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    key_cols = [column.alias(name) for name, column in document_key().items()]
    return materialize_and_clean_shuffle(
        docs.select(
            "doc_id",
            *key_cols,
            fingerprint(text_bytes(), shingle_words).alias("fingerprint"),
        )
    )


def _with_components(
    fingerprints: DataFrame, order_col: Column, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with its ``n_rows``, minimum ``order_col`` (``least``) and ``component``."""
    distinct_df = materialize_and_clean_shuffle(
        fingerprints.groupBy("fingerprint").agg(
            F.min(order_col).alias("least"), n_rows()
        )
    )
    # Finer cells prune more comparisons, but only pay off once their tiles are full. Connectivity is unaffected.
    n_parts = 4 if distinct_df.count() >= _FOUR_PART_FINGERPRINT_THRESHOLD else 2
    components = connected_components(
        build_similarity_edges(distinct_df, max_distance, n_parts)
    ).withColumnRenamed("node", "fingerprint")
    joined = distinct_df.join(components, "fingerprint", "left")
    return materialize_and_clean_shuffle(
        joined.withColumn("component", nvl("component", "fingerprint"))
    )


def _forward_cell_offsets(n_parts: int, max_distance: int) -> list[int]:
    max_delta = min(max_distance, 64 // n_parts)
    delta_vectors = (
        deltas
        for deltas in product(range(-max_delta, max_delta + 1), repeat=n_parts)
        if sum(map(abs, deltas)) <= max_distance
    )
    offsets = (
        sum(delta * _CELL_BASE**i for i, delta in enumerate(deltas))
        for deltas in delta_vectors
    )
    return [offset for offset in offsets if offset >= 0]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_tile, right_tile in zip(batch["visitors"], batch["members"]):
            nodes = np.concatenate(
                [left_tile.values.to_numpy(), right_tile.values.to_numpy()]
            )
            roots = nodes[
                _find_component_roots(
                    *np.split(nodes.view(np.uint64), [len(left_tile)]), max_distance
                )
            ]
            is_non_root = nodes != roots
            if is_non_root.any():
                yield pa.record_batch(
                    {"src": nodes[is_non_root], "dst": roots[is_non_root]}
                )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each element's component, indexing into ``left`` concatenated with ``right``."""
    roots = np.arange(len(left) + len(right))
    pending_edges = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for rows, columns in _iter_near_pairs(left, right, max_distance):
        pending_edges.append(np.stack([rows, len(left) + columns]))
        n_pending += len(rows)
        # Each union scans all nodes, so buffer at least that many edges to amortize the cost.
        if n_pending >= len(roots):
            roots = union_pairs(roots, *np.hstack(pending_edges))
            pending_edges = pending_edges[:1]
            n_pending = 0
    return union_pairs(roots, *np.hstack(pending_edges))


def _iter_near_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``left`` and ``right`` indices of all pairs within ``max_distance``, in bounded batches."""
    for rows, columns in iter_candidate_tiles(left, right, max_distance):
        left_values = left[rows, None]
        right_values = right[columns]
        rows_per_batch = max(1, _COMPARISONS_PER_BATCH // len(right_values))
        for start in range(0, len(left_values), rows_per_batch):
            distances = np.bitwise_count(
                left_values[start : start + rows_per_batch] ^ right_values
            )
            if distances.min() <= max_distance:
                row_idx, col_idx = np.divmod(
                    np.flatnonzero(distances <= max_distance), len(right_values)
                )
                yield rows[start + row_idx], columns[col_idx]


def iter_candidate_tiles(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split ``left`` into tiles and yield each with the ``right`` indices that popcount pruning cannot rule out.

    All values in ``left`` must have the same popcount. Rows in a tile share the popcounts of all parts split so far.
    ``lower_bounds`` holds each column's total difference from those popcounts, which is a lower bound on its Hamming
    distance to any row in the tile.
    """

    def split_tile(
        rows: np.ndarray, columns: np.ndarray, lower_bounds: np.ndarray, depth: int
    ) -> Iterator[tuple]:
        is_small = (
            len(rows) < _MIN_ROWS_TO_SPLIT
            or len(rows) * len(columns) <= 2 * _COMPARISONS_PER_BATCH
        )
        if is_small or depth == len(_HALF_MASKS):
            yield rows, columns
            return
        left_low, left_high = _popcount(left[rows] & _HALF_MASKS[depth, :, None])
        right_low, right_high = _popcount(right[columns] & _HALF_MASKS[depth, :, None])
        left_total = left_low[0] + left_high[0]
        other_part_bounds = lower_bounds - abs(right_low + right_high - left_total)
        for count in np.unique(left_low):
            refined_bounds = (
                other_part_bounds
                + abs(right_low - count)
                + abs(right_high - (left_total - count))
            )
            if len(candidates := np.flatnonzero(refined_bounds <= max_distance)):
                yield from split_tile(
                    rows[left_low == count],
                    columns[candidates],
                    refined_bounds[candidates],
                    depth + 1,
                )

    return split_tile(
        np.arange(len(left)),
        np.arange(len(right)),
        abs(_popcount(right) - _popcount(left[0])),
        0,
    )


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).view(np.int8)
