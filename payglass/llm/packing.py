"""Pack tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Token ids are materialized once and each partition is packed locally, so no text or tokens are shuffled. The packer only
reads lengths. The token ids are buffered in a local sort, which Spark can spill, and then streamed and matched to their
placements.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.pandas.types import from_arrow_schema

from payglass.llm.frames import materialize_and_clean_shuffle
from payglass.llm.tokens import Encoder
from payglass.storage.folder import Folder

_INTEGER_COLUMNS = (
    "doc_id",
    "row_id",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(_INTEGER_COLUMNS, pa.int64()) | {"ids": pa.binary()}
)
_DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.binary()})
_IDS_PER_PARTITION = 1 << 33
_ROWS_PER_BATCH = 1024


class Piece(NamedTuple):
    """A contiguous slice of a document: ``length`` tokens beginning at offset ``start``."""

    row_id: int
    start: int
    length: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into a piece of at most ``length`` tokens and the remainder."""
        length = min(length, self.length)
        return self._replace(length=length), Piece(
            self.row_id, self.start + length, self.length - length
        )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    max_padding: float = 0.01,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``capacity`` tokens.

    A document is its text's token ids followed by ``end_id``. A piece has ``doc_id``, a ``row_id`` that is unique to
    its input row, ``doc_tokens``, ``start`` in the document, ``length``, ``sequence_id``, a gapless ``offset`` in the
    sequence, and its ``ids`` as little-endian 32-bit integers. A document is split only if it exceeds ``capacity``, or
    if that is needed at the end of a partition to bring its padding ratio down to ``max_padding``.

    A null text is treated as empty and yields only ``end_id``. Texts are never truncated. Duplicate rows, and rows with
    a null or duplicate ``doc_id``, are separate documents. Empty input gives no rows, and other columns are ignored.
    Rows are packed in pseudo-random order to spread out duplicates. The order is determined by their ids and texts, so
    a retried task produces the same output.
    """
    directory, _, filename = str(tokenizer_path).rpartition("/")
    encoder = Encoder(
        Folder(docs.sparkSession, directory or ".").read(filename).decode()
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            (
                doc_id,
                np.append(ids, np.uint32(end_id)).astype("<u4", copy=False).tobytes(),
            )
            for batch in batches
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            )
        )
        return _to_record_batches(documents, _DOCUMENT_SCHEMA)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_rows = (
            zip(batch["doc_id"].to_pylist(), batch["length"].to_pylist(), batch["ids"])
            for batch in batches
        )
        first_id = TaskContext.get().partitionId() * _IDS_PER_PARTITION
        return _to_record_batches(
            _pack_partition(
                chain.from_iterable(batch_rows), first_id, capacity, max_padding
            ),
            _PIECE_SCHEMA,
        )

    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(nvl(text, '')) AS text"
    )
    stacked_df = materialize_and_clean_shuffle(
        texts_df.mapInArrow(tokenize_batches, from_arrow_schema(_DOCUMENT_SCHEMA))
    ).selectExpr(
        "doc_id",
        "octet_length(ids) DIV 4 AS length",
        "xxhash64(ids) AS hash",
        "stack(2, NULL, ids) AS ids",
    )
    sorted_df = stacked_df.sortWithinPartitions(
        isnotnull("ids"), "doc_id", "length", "hash"
    )
    return sorted_df.mapInArrow(pack_batches, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and the start ``offsets`` of its pieces."""
    grouped_df = pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, ids))) AS pieces")
    )
    ids_expr = "aggregate(pieces.ids, binary(''), (so_far, more) -> concat(so_far, more)) AS ids"
    return grouped_df.selectExpr("sequence_id", ids_expr, "pieces.offset AS offsets")


def pack_stream(
    documents: Iterable[Piece], capacity: int, max_padding: float
) -> Iterator[list[Piece]]:
    """Pack a stream of documents, yielding each window once it is full or the stream ends. Any number may be open."""
    packer = SumOfSquaresPacker(capacity)
    for remainder in documents:
        while remainder.length:
            piece, remainder = remainder.cut(capacity)
            yield from packer.place(piece)
    yield from packer.close(max_padding)


class SumOfSquaresPacker:
    """Online bin packer that tracks partially filled windows (bins) by fill level.

    ``counts[level]`` is the number of open windows at that level, and stays 0 for the empty and full levels.
    """

    def __init__(self, capacity: int):
        self.capacity, self._n_full = capacity, 0
        self.counts = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the level where adding ``size`` tokens minimizes the sum of squared counts; ties go to the fullest."""
        levels = np.append(
            np.flatnonzero(self.counts[: self.capacity - size + 1])[::-1], 0
        )
        # Moving a window changes the sum by 1 - 2 * count at its old level, and by 1 + 2 * count at its new level.
        new_levels = levels + size
        deltas = (
            (levels > 0)
            - 2 * self.counts[levels]
            + (new_levels < self.capacity)
            + 2 * self.counts[new_levels]
        )
        return int(levels[deltas.argmin()])

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece to a window at the best fill level, and yield the window if it becomes full."""
        level = self.best_level(piece.length)
        window = self._take(level) if level else []
        window.append(piece)
        level += piece.length
        if level == self.capacity:
            self._n_full += 1
            yield window
        else:
            self._windows[level].append(window)
            self.counts[level] += 1

    def close(self, max_padding: float) -> Iterator[list[Piece]]:
        """Flush all open windows, fullest first. Once the padding budget is spent, fill gaps from the emptiest."""
        levels = deque(np.repeat(np.arange(self.capacity + 1), self.counts).tolist())
        padding_budget = max_padding * (self._n_full * self.capacity + sum(levels))
        pending: list[Piece] = []
        while levels:
            free_space = self.capacity - levels[-1]
            window = self._take(levels.pop())
            padding_budget -= free_space
            while padding_budget < 0 and free_space and (pending or levels):
                pending = pending or self._take(levels.popleft())
                piece, remainder = pending.pop().cut(free_space)
                window.append(piece)
                free_space -= piece.length
                if remainder.length:
                    pending.append(remainder)
            yield window
        if pending:
            yield pending

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        return self._windows[level].pop()


def _pack_partition(
    rows: Iterator[tuple], first_id: int, capacity: int, max_padding: float
) -> Iterator[tuple]:
    """Yield a partition's pieces. ``rows`` lists all documents without token ids, then in the same order with them."""
    lengths, rows_with_ids = [], iter(())
    for row in rows:
        _, length, ids = row
        if ids.is_valid:
            rows_with_ids = chain([row], rows)
            break
        lengths.append(length)

    shuffled = (
        Piece(idx, 0, lengths[idx])
        for idx in map(int, np.random.default_rng(0).permutation(len(lengths)))
    )
    placements = np.fromiter(
        _iter_placements(pack_stream(shuffled, capacity, max_padding), first_id),
        (np.int64, 5),
    )
    placements = placements[np.argsort(placements[:, 0])]
    bounds = np.searchsorted(placements[:, 0], np.arange(len(lengths) + 1))
    for idx, (doc_id, n_tokens, ids) in enumerate(rows_with_ids):
        token_bytes = ids.as_py()
        for _, start, length, *position in placements[
            bounds[idx] : bounds[idx + 1]
        ].tolist():
            yield doc_id, first_id + idx, n_tokens, start, length, *position, token_bytes[
                4 * start : 4 * (start + length)
            ]


def _iter_placements(windows: Iterable[list[Piece]], first_id: int) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        for piece in window:
            yield *piece, sequence_id, offset
            offset += piece.length


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
