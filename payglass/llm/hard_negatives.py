"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Vectors are quantized to integers, so scores and ties are exact on any machine. Anchors and rows are split into blocks,
with one task per pair of blocks. Each task computes Kronecker-packed inner products and returns only its local top-k
candidates, so the cross join is never materialized. The first pass searches rows with the same label for positives.
The second searches all rows for negatives in the score band below each positive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, desc, expr, lit

from payglass.llm.frames import materialize_and_clean_shuffle
from payglass.llm.kronecker import PackedRows, max_squared_norm
from payglass.operators.versions import top_k_per_group

_RESULT_COLUMNS = ("anchor_id", "band_id", "reference", "vec_id", "score")
_LABEL_POOLS = 4096
_MIN_BLOCK_SIZE = 2048


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of positives per anchor and negatives per positive.

    A component ``x`` is quantized to ``floor(scale * x)``. A negative must score between ``least_percent`` and
    ``most_percent`` of its positive's score; rows that score higher are too likely to be mislabelled.
    """

    n_positives: int = 5
    n_negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100
    scale: int = 256


def mine_hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    config: MiningConfig = MiningConfig(),
    block_values: int = 1 << 22,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triples with both scores and a 1-based ``rank``.

    Both inputs need ``vec_id``, ``embedding`` and ``label``. Rows are ranked by descending integer inner product with
    the anchor, with ties broken by the smaller id. An anchor's positives are the top rows with the same label,
    excluding itself. Each positive's negatives are the top rows with a different label in its score band, or all of
    them if there are too few. By default, a positive with a negative score has an empty band. Each task holds about
    ``block_values`` vector components from each input, regardless of label or vector skew.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Short and empty vectors are
    zero-padded, and long ones are not truncated. Scores are clamped to the int64 range. Rows are deduplicated by id,
    keeping the minimum by label and vector. If either input is empty, so is the result. Other columns are ignored.
    """
    rows = materialize_and_clean_shuffle(_filter_valid_vectors(rows))
    anchors = materialize_and_clean_shuffle(_filter_valid_vectors(anchors))
    search = partial(
        _top_k_in_bands, rows=rows, scale=config.scale, block_values=block_values
    )

    unbounded_band_sql = f"array(struct(0L AS band_id, 0L AS reference, {-(2**63)}L AS low, {2**63 - 1}L AS high))"
    positives = search(
        anchors.withColumn("bands", expr(unbounded_band_sql)),
        k=config.n_positives,
        same_label=True,
    )

    low = _percent_of_score_sql(config.least_percent, "ceil")
    high = _percent_of_score_sql(config.most_percent, "floor")
    band_sql = (
        f"struct(vec_id AS band_id, score AS reference, {low} AS low, {high} AS high)"
    )
    bands = positives.groupBy("anchor_id").agg(
        expr(f"collect_list({band_sql}) AS bands")
    )
    anchors_with_bands = materialize_and_clean_shuffle(
        anchors.join(bands.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    )
    return search(
        anchors_with_bands, k=config.n_negatives, same_label=False
    ).selectExpr(
        "anchor_id",
        "band_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "reference AS positive_score",
        "score AS negative_score",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> nvl(abs(double(x)) < double('inf'), false))"
    valid = (
        vectors.selectExpr("bigint(vec_id) AS vec_id", "label", "embedding")
        .dropna()
        .filter(is_finite)
    )
    deduplicated = valid.groupBy("vec_id").agg(
        expr("min(struct(label, embedding)) AS row")
    )
    return deduplicated.selectExpr(
        "vec_id",
        "string(row.label) AS label",
        "row.embedding",
        "size(row.embedding) AS size",
    )


def _percent_of_score_sql(percent: int, rounding_func: str) -> str:
    rounded_sql = (
        f"{rounding_func}(CAST(score AS decimal(19)) * {int(percent)} * 0.01BD)"
    )
    return f"bigint(greatest(least({rounded_sql}, {2**63 - 1}BD), {-(2**63)}BD))"


def _top_k_in_bands(
    anchors: DataFrame,
    rows: DataFrame,
    k: int,
    same_label: bool,
    scale: int,
    block_values: int,
) -> DataFrame:
    """Return the top ``k`` rows in each of an anchor's ``bands``, with the same or a different label as requested."""
    pool = expr(f"pmod(xxhash64(label), {_LABEL_POOLS if same_label else 1}) AS pool")
    combined = anchors.select(pool, "size", lit(True).alias("is_anchor")).union(
        rows.select(pool, "size", lit(False))
    )
    pool_sizes = combined.groupBy("pool").agg(
        expr("count_if(is_anchor) AS n_anchors"),
        expr("count_if(NOT is_anchor) AS n_rows"),
        expr(f"ceil({block_values} / greatest(max(size), 32)) AS block"),
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    block_counts = pool_sizes.filter("n_anchors > 0 AND n_rows > 0").selectExpr(
        "pool",
        "ceil(n_anchors / block) AS n_anchor_blocks",
        f"ceil(greatest(n_rows / block, least(n_rows / {_MIN_BLOCK_SIZE}, {parallelism}))) AS n_row_blocks",
    )
    # Safe to broadcast: there is one row per pool, regardless of label cardinality.
    block_counts = broadcast(materialize_and_clean_shuffle(block_counts))

    def group_by_block(df: DataFrame, side: str, other_side: str) -> GroupedData:
        replicated = (
            df.select("*", pool)
            .join(block_counts, "pool")
            .selectExpr(
                *df.drop("size").columns,
                "pool",
                f"pmod(xxhash64(vec_id), n_{side}_blocks) AS {side}_block",
                f"explode(sequence(0L, n_{other_side}_blocks - 1)) AS {other_side}_block",
            )
        )
        return replicated.groupBy("pool", "anchor_block", "row_block")

    def search_block_pair(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _search_block(
            anchor_block, row_block.sort_by("vec_id"), k, same_label, scale
        )

    cogrouped = group_by_block(anchors, "anchor", "row").cogroup(
        group_by_block(rows, "row", "anchor")
    )
    candidates = cogrouped.applyInArrow(
        search_block_pair, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    )
    return top_k_per_group(
        candidates, ["anchor_id", "band_id"], [desc("score"), "vec_id"], k, "rank"
    )


def _search_block(
    anchors: pa.Table, rows: pa.Table, k: int, same_label: bool, scale: int
) -> pa.Table:
    """Compute ``_top_k_in_bands`` for one pair of blocks. ``rows`` must be sorted by id."""
    dimensions = max(
        pc.max(pc.list_value_length(side["embedding"])).as_py() or 0
        for side in (anchors, rows)
    )
    queries = _quantize(anchors["embedding"], dimensions, scale)
    packed = PackedRows(
        _quantize(rows["embedding"], dimensions, scale), max_squared_norm(queries)
    )
    distinct_labels = pc.unique(anchors["label"])
    anchor_labels, row_labels = (
        pc.index_in(side["label"], distinct_labels).fill_null(-1).to_numpy()
        for side in (anchors, rows)
    )
    ids = rows["vec_id"].to_numpy()
    results = [np.empty((0, len(_RESULT_COLUMNS)), np.int64)]

    for anchor_id, label, query, bands in zip(
        anchors["vec_id"].to_pylist(), anchor_labels, queries, anchors["bands"]
    ):
        scores, bands = packed.products(query), bands.as_py()
        min_score = min(band["low"] for band in bands)
        upper_bounds = [band["high"] for band in bands]
        indices = np.flatnonzero((scores >= min_score) & (scores <= max(upper_bounds)))
        indices = indices[
            ((row_labels[indices] == label) == same_label) & (ids[indices] != anchor_id)
        ]
        # Prune before sorting: no band needs a score below the k-th highest of those within every upper bound.
        bounded_scores = scores[indices][scores[indices] <= min(upper_bounds)]
        if len(bounded_scores) > k:
            indices = indices[scores[indices] >= np.partition(bounded_scores, -k)[-k]]
        indices = indices[np.argsort(~scores[indices], kind="stable")]
        sorted_scores, matches = scores[indices], []
        for band in bands:
            top_indices = indices[
                (sorted_scores >= band["low"]) & (sorted_scores <= band["high"])
            ][:k]
            matches += [
                (anchor_id, band["band_id"], band["reference"], ids[i], scores[i])
                for i in top_indices
            ]
        results.append(np.array(matches, np.int64).reshape(-1, len(_RESULT_COLUMNS)))
    return pa.table(dict(zip(_RESULT_COLUMNS, np.concatenate(results).T)))


def _quantize(embeddings: pa.ChunkedArray, dimensions: int, scale: int) -> np.ndarray:
    """Scale and floor the embeddings into a zero-padded matrix of integer-valued doubles."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    with np.errstate(over="ignore"):
        return np.floor(np.nan_to_num(matrix * scale))
