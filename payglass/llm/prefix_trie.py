"""Build a trie of conversation prefixes to measure what a trainer or cache saves by processing shared turns once.

A node is a distinct prefix of turns, each a ``role`` and a ``text``, and its members are the conversations that start
with it. Texts are hashed map-side to avoid shuffling them. A node is identified by its depth and the sum of 92-bit
hashes of its turns and their positions, so one parallel prefix sum yields the nodes of a conversation of any length.
Subtree totals are computed by tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)

from payglass.llm.frames import materialize_and_clean_shuffle
from payglass.llm.hot_keys import HotKeys
from payglass.llm.tree_contraction import random_rank, compute_subtree_sums
from payglass.operators.running import with_running_total

# 23 hex digits of a turn's hash give a positive number of at most 28 digits, so a sum of ten billion fits decimal(38).
_HASH_TERM_SQL = f"""CAST(
    CAST(conv(left(hash, 12), 16, 10) AS decimal(15)) * {16**11}BD + bigint(conv(substr(hash, 13, 11), 16, 10)) + 1
AS decimal(28))"""
_DIGESTS_PER_BATCH = 10_000


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per trie node of ``turns`` (conv_id, turn, role, text), including the empty root at ``depth`` 0.

    ``conv_id`` is the node's smallest member id and, with ``depth``, forms its key. ``parent_conv_id`` is the parent's
    ``conv_id``, null for the root. ``n_convs`` counts its members, ``n_children`` its children, and ``n_leaves`` the
    leaves in its subtree. ``saved_tokens`` sums, over that subtree, the ``tokens`` of each node's last turn times
    ``n_convs - 1``; by default a token is a UTF-8 byte of ``text``. ``n_ends`` counts the members that end at the node,
    and ``ends_sha256`` is the hash of their ids, sorted ascending and comma-separated.

    Turns are ordered by ``turn`` with nulls first, with ties broken by role and then text. A null role or text is
    treated as empty. A duplicate row counts as another turn, and rows with a null ``conv_id`` are ignored. Texts and
    conversations are never truncated. Ids in ``conversations`` that have no turns belong only to the root. With no
    conversations the result is empty and has no root. Other columns are ignored.
    """
    edges_df = _build_prefix_edges(
        normalize_turns(turns, octet_length("text") if tokens is None else tokens)
    )
    root_members_df = edges_df.filter("depth = 1").selectExpr(
        "conv_id", "false AS ends"
    )
    if conversations is not None:
        conv_ids_df = conversations.selectExpr("bigint(conv_id)", "true").dropna()
        root_members_df = (
            root_members_df.union(conv_ids_df)
            .groupBy("conv_id")
            .agg(bool_and("ends").alias("ends"))
        )
    members_df = edges_df.unionByName(
        root_members_df.selectExpr("*", "0L AS depth", "'0:0' AS prefix"),
        allowMissingColumns=True,
    )

    nodes_df = _build_linked_nodes(members_df)
    node_values_df = nodes_df.selectExpr(
        "struct(conv_id, depth) AS node",
        "if(depth > 0, struct(parent_conv_id AS conv_id, depth - 1 AS depth), NULL) AS parent",
        "n_children",
        "int(n_children = 0) AS n_leaves",
        "(n_convs - 1) * tokens AS saved_tokens",
    )
    subtree_sums_df = compute_subtree_sums(
        node_values_df, ["n_leaves", "saved_tokens"], _contraction_rank
    ).select("node.*", "n_leaves", "saved_tokens")
    enriched_df = nodes_df.join(subtree_sums_df, ["conv_id", "depth"]).join(
        _compute_end_digests(members_df.filter("ends")), "prefix", "left"
    )
    count_cols = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    return enriched_df.selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        *count_cols,
        "nvl(ends_sha256, sha2('', 256)) AS ends_sha256",
        "n_ends",
    )


def normalize_turns(turns: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Drop rows with a null ``conv_id``, fill null roles and texts with empty strings, and add ``tokens`` if given."""
    filled_df = turns.withColumns(
        {name: expr(f"nvl(string({name}), '')") for name in ("role", "text")}
    )
    token_cols = [] if tokens is None else [tokens.cast("long").alias("tokens")]
    return filled_df.select(
        col("conv_id").cast("long"), "turn", "role", "text", *token_cols
    ).dropna(subset="conv_id")


def with_depth(turns: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Number each conversation's turns from 1 as ``depth``. Range partitioning spreads a long one across tasks."""
    sorted_df = turns.repartitionByRange("conv_id", *order_by).sortWithinPartitions(
        "conv_id", *order_by
    )
    indexed_df = materialize_and_clean_shuffle(
        sorted_df.withColumns(
            {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    partition_stats_df = indexed_df.groupBy("conv_id", "slice").agg(
        count("*").alias("size"), F.min("place").alias("first")
    )
    offsets_df = partition_stats_df.selectExpr(
        "conv_id",
        "slice",
        "sum(size) OVER (PARTITION BY conv_id ORDER BY slice) - size - first + 1 AS shift",
    )
    return indexed_df.join(offsets_df, ["conv_id", "slice"]).select(
        *turns.columns, expr("place + shift AS depth")
    )


def _build_prefix_edges(turns: DataFrame) -> DataFrame:
    """Return one edge per turn, from the parent prefix (``before``) to the ``prefix`` that ends with that turn."""
    # Only turns with a duplicate turn number need their text as a sort tiebreaker.
    turn_key = struct("conv_id", "turn")
    ties_df = materialize_and_clean_shuffle(
        turns.groupBy(turn_key.alias("tied")).count().filter("count > 1").drop("count")
    )
    hashed_df = turns.join(ties_df, turn_key == col("tied"), "left").selectExpr(
        "conv_id",
        "turn",
        "if(tied IS NULL, NULL, struct(role, text)) AS tiebreak",
        "unhex(sha2(concat_ws(':', octet_length(role), role, text), 256)) AS said",
        "tokens",
    )
    numbered_df = with_depth(
        materialize_and_clean_shuffle(hashed_df), ["turn", "tiebreak"]
    )
    terms_df = numbered_df.withColumn(
        "hash", expr("sha2(concat(said, binary(string(depth))), 256)")
    ).selectExpr("conv_id", "depth", "tokens", f"{_HASH_TERM_SQL} AS term")
    edges_df = with_running_total(terms_df, ["conv_id"], ["depth"], "term").selectExpr(
        "conv_id",
        "depth",
        "tokens",
        "concat_ws(':', depth, running_total) AS prefix",
        "concat_ws(':', depth - 1, running_total - term) AS before",
        "running_total = group_total AS ends",
    )
    return materialize_and_clean_shuffle(edges_df)


def _build_linked_nodes(members_df: DataFrame) -> DataFrame:
    """Return one row per ``prefix`` with its own aggregates, child count and parent id, but no subtree totals."""
    nodes_df = materialize_and_clean_shuffle(
        members_df.groupBy("prefix", "before", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            F.max("tokens").alias("tokens"),
            count("*").alias("n_convs"),
            count_if("ends").alias("n_ends"),
        )
    )
    child_counts_df = nodes_df.groupBy(col("before").alias("prefix")).agg(
        count("*").alias("n_children")
    )
    with_counts_df = materialize_and_clean_shuffle(
        nodes_df.join(child_counts_df, "prefix", "left").fillna(0, "n_children")
    )
    parents_df = with_counts_df.filter("n_children > 0").selectExpr(
        "prefix AS before", "conv_id AS parent_conv_id", "n_children AS n_rows"
    )
    return materialize_and_clean_shuffle(
        HotKeys(parents_df, ["before"])
        .join(with_counts_df, parents_df.drop("n_rows"), ["prefix"], "left")
        .drop("before")
    )


def _contraction_rank(node: Column, round_no: int) -> Column:
    """Rank alternate nodes of an intact chain low so that each round halves it. Ties are broken randomly."""
    survives_round = node["depth"] % 2 ** min(round_no + 1, 62) == 0
    return struct(
        survives_round.alias("outlasts_round"),
        random_rank(node, round_no).alias("draw"),
    )


def _compute_end_digests(ends_df: DataFrame) -> DataFrame:
    """Return each ``prefix`` with the ``ends_sha256`` of the conversations that end there.

    The ids are range-partitioned, sorted and serialized in parallel. SHA-256 cannot be parallelized, so it then
    consumes a node's ranges sequentially, holding one at a time.
    """
    sorted_df = ends_df.select("prefix", "conv_id").repartitionByRange(
        "prefix", "conv_id"
    )
    sorted_df = sorted_df.sortWithinPartitions("prefix", "conv_id")
    ranges_df = sorted_df.mapInArrow(
        _serialize_id_ranges, "prefix string, first long, ids string"
    )
    partitioned_df = ranges_df.repartition("prefix").sortWithinPartitions(
        "prefix", "first"
    )
    return partitioned_df.mapInArrow(
        _hash_id_ranges, "prefix string, ends_sha256 string"
    )


def _serialize_id_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        ranges = [
            (prefix, [conv_id for _, conv_id in rows])
            for prefix, rows in _group_by_prefix([batch], "conv_id")
        ]
        yield pa.RecordBatch.from_pylist(
            [
                {"prefix": prefix, "first": ids[0], "ids": ",".join(map(str, ids))}
                for prefix, ids in ranges
            ]
        )


def _hash_id_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        for prefix, ranges in _group_by_prefix(batches, "ids"):
            digest = hashlib.sha256()
            for range_idx, (_, ids) in enumerate(ranges):
                digest.update(f",{ids}".encode() if range_idx else ids.encode())
            yield {"prefix": prefix, "ends_sha256": digest.hexdigest()}

    rows = iter_digests()
    while chunk := list(islice(rows, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _group_by_prefix(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[str, Iterator[tuple]]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["prefix"].to_pylist(), batch[column].to_pylist())
    )
    return groupby(rows, itemgetter(0))
