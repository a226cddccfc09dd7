"""Deduplicate exact substrings using a sharded suffix array (based on Lee et al., 2022).

Only suffixes with a common prefix need to be sorted together, so suffixes are partitioned into shards by their *anchor*
(minimizer): the minimum hash of the short n-grams in their first ``min_length`` bytes. Consecutive suffixes usually
share an anchor and are shuffled together as one *chunk* of text. Each shard sorts its suffixes with the
difference-cover algorithm and compares adjacent prefixes. Hashes are only used for partitioning; duplicates are
identified by comparing bytes.

A chunk whose anchor occurs only once cannot contain duplicates and is not shuffled, and each shard sorts only the
earliest of identical chunks. A hot anchor, with more chunks than fit in one shard, is salted across several. The first
occurrences in those shards are then reprocessed, with each substring keyed by its own hash, until no hot anchors remain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    make_valid_utf8,
    nvl,
    octet_length,
    struct,
    substring,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from payglass.functions.arrays import let
from payglass.llm.difference_cover import mark_repeated_starts
from payglass.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    materialize_and_clean_shuffle,
    text_bytes,
    left_join_as_struct,
)
from payglass.llm.hot_keys import HotKeys

_POSITION_KEY = [*DOCUMENT_KEY, "start"]
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys([*_POSITION_KEY, "end"], pa.int64()) | {"data": pa.binary()}
)
_OUTLINE_SCHEMA = (
    "doc long, digest long, start long, skip long, size long, anchor long, n_seen long"
)
_BYTE_HASH_TABLE = np.random.default_rng(0).integers(-(2**63), 2**63, 256)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_STARTS_PER_BATCH = 1 << 14
_CHUNKS_PER_BATCH = 1 << 15


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Add ``kept_bytes`` and ``removed_spans``, the maximal removed ranges as ``start`` and ``end`` byte offsets.

    A byte is removed if it is part of a substring of ``min_length`` UTF-8 bytes that also starts earlier in the input:
    in a document with a lower ``doc_id``, or earlier in the same document, including overlaps. Matches never cross
    document boundaries. Removal can split a multi-byte character, which appears as U+FFFD in ``kept_text``.

    Null text is treated as empty, and text is never truncated. Null ids sort last, and different texts with the same
    id are ordered by hash. Rows with the same id and text are treated as one document and get the same result. Empty
    input produces empty output, and other columns pass through.
    """
    if not 3 <= min_length <= shard_bytes // 8:
        raise ValueError(
            "min_length must be at least 3, and at most an eighth of shard_bytes"
        )
    key_cols = [column.alias(name) for name, column in document_key().items()]
    texts = docs.select(
        *key_cols, lit(0).cast("long").alias("start"), text_bytes().alias("data")
    )
    spans = reduce(
        DataFrame.unionByName, _find_duplicate_spans(texts, min_length, shard_bytes)
    )
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        expr("sort_array(collect_set(struct(start, end))) AS spans")
    )
    merged_spans = materialize_and_clean_shuffle(
        spans_by_doc.withColumn("spans", _merge_spans(col("spans")))
    )
    joined, match_col = left_join_as_struct(
        docs, document_key(), merged_spans.hint("shuffle_hash")
    )
    removed_spans = coalesce(col(match_col)["spans"], array())
    result = joined.withColumns(
        {
            "kept_bytes": _remove_spans(text_bytes(), removed_spans),
            "removed_spans": removed_spans,
        }
    ).drop(match_col)
    return result.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _find_duplicate_spans(
    texts: DataFrame, min_length: int, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of possibly overlapping byte ranges that together cover exactly the bytes to remove."""
    # Each occurrence of an anchor contributes fewer than 2 * ``min_length`` bytes.
    shard_capacity = shard_bytes // (2 * min_length)
    for gram in chain([(min_length + 3) // 4], repeat(min_length)):
        chunk_refs = materialize_and_clean_shuffle(
            texts.mapInArrow(
                partial(_chunk_text_batches, min_length=min_length, gram=gram),
                _OUTLINE_SCHEMA,
            )
        )
        shared_anchors = materialize_and_clean_shuffle(
            chunk_refs.groupBy("anchor")
            .agg(expr("sum(n_seen) AS n_rows"))
            .where("n_rows > 1")
        )
        total_count, max_count = shared_anchors.selectExpr(
            "zeroifnull(sum(n_rows))", "zeroifnull(max(n_rows))"
        ).first()

        salt_expr = (
            f"pmod(xxhash64(digest, start + skip), ceil(n_rows / {shard_capacity}))"
        )
        shard_expr = f"pmod(xxhash64(anchor, {salt_expr}), {1 + total_count // shard_capacity}) AS shard"
        candidate_refs = HotKeys(shared_anchors, ["anchor"]).join(
            chunk_refs, shared_anchors, ["digest", "start", "skip"], hint="shuffle_hash"
        )
        sharded_refs = candidate_refs.selectExpr(
            "*", shard_expr, f"n_rows > {shard_capacity} AS is_salted"
        )
        shard_results = materialize_and_clean_shuffle(
            _find_duplicates_by_shard(
                _attach_chunk_bytes(sharded_refs, texts), min_length
            )
        )
        yield shard_results.where("data IS NULL").drop("data")
        if max_count <= shard_capacity:
            return
        texts = shard_results.where("data IS NOT NULL").drop("end")


def _attach_chunk_bytes(chunk_refs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the referenced chunks with their bytes. Each text is shuffled once, regardless of its chunk count."""
    passthrough_cols = ["anchor", "n_seen", "shard", "is_salted"]
    refs_by_text = materialize_and_clean_shuffle(
        chunk_refs.groupBy(*_POSITION_KEY).agg(
            collect_set(struct("skip", "size", *passthrough_cols)).alias("wanted")
        )
    )

    def extract_chunk(data: Column, ref: Column) -> Column:
        return struct(
            (col("start") + ref["skip"]).alias("start"),
            substring(data, ref["skip"] + 1, ref["size"]).alias("data"),
            *(ref[name].alias(name) for name in passthrough_cols),
        )

    chunks = let(
        col("data"),
        lambda data: transform("wanted", lambda ref: extract_chunk(data, ref)),
    )
    # A single groupBy both deduplicates rows and joins each text to its chunk references.
    grouped = texts.unionByName(refs_by_text, allowMissingColumns=True).groupBy(
        *_POSITION_KEY
    )
    joined = grouped.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in ("data", "wanted"))
    )
    return joined.select(*DOCUMENT_KEY, inline(chunks))


def _find_duplicates_by_shard(chunks: DataFrame, min_length: int) -> DataFrame:
    """Return duplicate spans (null ``data``) and spans of salted chunks that need another pass (non-null ``data``)."""

    def process_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in _POSITION_KEY])
        shard = shard.append_column(
            "end", pc.add(shard["start"], pc.binary_length(shard["data"]))
        )
        content_ids = (
            shard["data"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        is_duplicate = np.diff(np.maximum.accumulate(content_ids), prepend=-1) == 0
        distinct_chunks = shard.filter(~is_duplicate)
        anchor_ids = np.unique(
            distinct_chunks["anchor"].to_numpy(), return_inverse=True
        )[1]
        has_shared_anchor = (
            np.bincount(anchor_ids, distinct_chunks["n_seen"].to_numpy())[anchor_ids]
            > 1
        )
        span_tables = _find_shard_duplicates(
            distinct_chunks.filter(
                has_shared_anchor | distinct_chunks["is_salted"].to_numpy()
            ),
            min_length,
        )
        duplicate_chunks = shard.select([*_POSITION_KEY, "end"]).filter(is_duplicate)
        return pa.concat_tables(
            [_RESULT_SCHEMA.empty_table(), duplicate_chunks, *span_tables],
            promote_options="default",
        )

    return chunks.groupBy("shard").applyInArrow(
        process_shard, from_arrow_schema(_RESULT_SCHEMA)
    )


def _find_shard_duplicates(chunks: pa.Table, min_length: int) -> Iterator[pa.Table]:
    """Yield a shard's duplicate spans, then the unresolved spans of its salted chunks.

    Chunks must be in corpus order, so that an earlier offset in their concatenation is also earlier in the corpus.
    """
    if not len(chunks):
        return
    data = b"".join(chunks["data"].to_numpy())
    sizes = pc.binary_length(chunks["data"]).to_numpy()
    chunk_ends = np.cumsum(sizes)
    is_start = np.arange(len(data)) + min_length <= np.repeat(chunk_ends, sizes)
    is_repeat = mark_repeated_starts(
        np.frombuffer(data, np.uint8), is_start, min_length
    )

    def mask_to_spans(mask: np.ndarray, with_data: bool) -> pa.Table:
        starts, run_ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        ends = run_ends + min_length - 1
        chunk_idx = np.searchsorted(chunk_ends, starts, "right")
        shift = (chunks["end"].to_numpy() - chunk_ends)[chunk_idx]
        columns = {name: chunks[name].take(chunk_idx) for name in DOCUMENT_KEY}
        if with_data:
            columns["data"] = pa.array(
                [data[start:end] for start, end in zip(starts, ends)], pa.binary()
            )
        return pa.table(columns | {"start": starts + shift, "end": ends + shift})

    yield mask_to_spans(is_repeat, with_data=False)
    yield mask_to_spans(
        is_start & ~is_repeat & np.repeat(chunks["is_salted"].to_numpy(), sizes),
        with_data=True,
    )


def _chunk_text_batches(
    batches: Iterator[pa.RecordBatch], min_length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks so that every substring of ``min_length`` bytes is fully contained in exactly one."""
    segment_keys, chunk_refs, n_pending = [], [], 0

    def build_batch() -> pa.RecordBatch:
        *position_key, offset = np.repeat(
            np.array(segment_keys).T, [len(refs[0]) for refs in chunk_refs], axis=1
        )
        skip, size, anchor, n_seen = map(np.concatenate, zip(*chunk_refs))
        return pa.record_batch(
            [*position_key, offset + skip, size, anchor, n_seen],
            [*_POSITION_KEY, "skip", "size", "anchor", "n_seen"],
        )

    for batch in batches:
        for *position_key, text in zip(
            *(batch[name].to_pylist() for name in _POSITION_KEY), batch["data"]
        ):
            text = text.as_py()
            for offset in range(0, len(text) - min_length + 1, _STARTS_PER_BATCH):
                segment_keys.append((*position_key, offset))
                chunk_refs.append(
                    _compute_chunk_boundaries(
                        text[offset : offset + _STARTS_PER_BATCH + min_length - 1],
                        min_length,
                        gram,
                    )
                )
                n_pending += len(chunk_refs[-1][0])
                if n_pending >= _CHUNKS_PER_BATCH:
                    yield build_batch()
                    segment_keys, chunk_refs, n_pending = [], [], 0
    if segment_keys:
        yield build_batch()


def _compute_chunk_boundaries(
    text: bytes, min_length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return each chunk's offset, size, anchor and anchor count, which exceeds 1 if it may have internal duplicates."""
    byte_hashes = _BYTE_HASH_TABLE.take(np.frombuffer(text, np.uint8))
    gram_hashes = _rolling_reduce(
        byte_hashes,
        gram,
        lambda left, right: (left ^ (left >> 29)) * _HASH_MULTIPLIER + right,
    )
    anchors = _rolling_reduce(gram_hashes, min_length - gram + 1, np.minimum)
    is_boundary = np.ones(len(anchors) + 1, bool)
    if gram < min_length:
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    boundaries = is_boundary.nonzero()[0]
    starts = boundaries[:-1]
    is_new_occurrence = is_boundary[:-1] | (gram_hashes[min_length - gram :] == anchors)
    n_seen = np.add.reduceat(is_new_occurrence, starts, dtype=np.int64)
    return starts, boundaries[1:] - starts + (min_length - 1), anchors[starts], n_seen


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the window size."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch. No substring starts in two spans, so their ends are also sorted."""
    first_spans = F.filter(
        spans, lambda span, i: nvl(span["start"] > get(spans, i - 1)["end"], lit(True))
    )
    last_spans = F.filter(
        spans, lambda span, i: nvl(span["end"] < get(spans, i + 1)["start"], lit(True))
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. Casting to string and back is lossless, even if a character is split."""

    def concat_gaps(data: Column) -> Column:
        starts = concat(lit([0]), spans["end"])
        ends = concat(spans["start"], array(octet_length(data)))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return concat_ws("", gaps).cast("binary")

    return let(data, concat_gaps)
