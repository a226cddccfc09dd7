"""Test that packing round-trips exactly, and check the sum-of-squares heuristic against brute force."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from payglass.llm import jobs, packing
from payglass.llm.tokens import STABLE_RANGES, Encoder
from tests.llm.corpus import make_documents, generate_text
from tests.support import assert_same_rows, collect_rows


def load(filename="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def reference_token_ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


def group_and_assert_contiguous(pieces, key, offset_col):
    """Group pieces by ``key``, asserting that each group's offsets are contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert (
            piece[offset_col]
            == sum(previous["length"] for previous in groups[piece[key]])
            and piece["length"] > 0
        )
        groups[piece[key]].append(piece)
    return groups


def test_job_packs_every_token_once_with_low_padding(spark, input_dir, landed):
    pieces = collect_rows(jobs.packed_pieces(spark, input_dir))
    tokenizer = load()
    by_document = group_and_assert_contiguous(pieces, "doc_id", "start")
    for row in landed["documents"]:
        ids, doc_pieces = (
            reference_token_ids(tokenizer, row["text"]),
            by_document[row["doc_id"]],
        )
        assert (
            sum(piece["length"] for piece in doc_pieces)
            == doc_pieces[0]["doc_tokens"]
            == len(ids) // 4
        )
        assert all(
            zlib.crc32(ids[4 * piece["start"] :][: 4 * piece["length"]])
            == piece["ids_crc32"]
            for piece in doc_pieces
        )
    sequence_lengths = [
        sum(piece["length"] for piece in group)
        for group in group_and_assert_contiguous(
            pieces, "sequence_id", "offset"
        ).values()
    ]
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) >= 0.98 * 2048
    assert (
        np.mean(
            [
                len(group) == 1
                for group in by_document.values()
                if group[0]["doc_tokens"] <= 2048
            ]
        )
        >= 0.9
    )


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id 😀 <|endoftext|>"),
        (4, generate_text(1, 20_000)),
    ]
    packed = packing.pack(
        make_documents(spark, rows), jobs.default_tokenizer_path(), capacity=64
    )
    tokenizer = load()
    pieces = collect_rows(packed)
    restored = [
        {"doc_id": group[0]["doc_id"], "ids": b"".join(piece["ids"] for piece in group)}
        for group in group_and_assert_contiguous(pieces, "row_id", "start").values()
    ]
    assert_same_rows(
        restored,
        [
            {"doc_id": doc_id, "ids": reference_token_ids(tokenizer, text)}
            for doc_id, text in rows
        ],
    )
    expected = [
        {
            "sequence_id": sequence_id,
            "ids": b"".join(piece["ids"] for piece in group),
            "offsets": [piece["offset"] for piece in group],
        }
        for sequence_id, group in group_and_assert_contiguous(
            pieces, "sequence_id", "offset"
        ).items()
    ]
    assert_same_rows(packing.assemble_sequences(packed), expected)


def test_empty_input(spark):
    assert (
        collect_rows(
            packing.pack(make_documents(spark, []), jobs.default_tokenizer_path())
        )
        == []
    )


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    packer = packing.SumOfSquaresPacker(20)

    def sum_of_squares_after(level, size):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for size in rng.choices(range(1, 21), weights=range(1, 21), k=500):
        minimum = min(
            sum_of_squares_after(level, size)
            for level in range(21 - size)
            if level == 0 or packer.counts[level]
        )
        list(packer.place(packing.Piece(0, 0, size)))
        assert (packer.counts**2).sum() == minimum


def test_documents_that_cannot_share_a_window_are_split_at_end_of_stream():
    windows = packing.pack_stream(
        (packing.Piece(n, 0, 11) for n in range(1000)), capacity=20, max_padding=0.01
    )
    window_lengths = [sum(piece.length for piece in window) for window in windows]
    assert sum(window_lengths) == 11 * 1000 and np.mean(window_lengths) > 0.98 * 20


def test_number_of_open_windows_is_unbounded():
    stream = (
        packing.Piece(n, 0, length)
        for n, length in enumerate([11] * 20_000 + [9] * 20_000)
    )
    windows = list(packing.pack_stream(stream, capacity=20, max_padding=0.01))
    assert [[piece.length for piece in window] for window in windows] == [
        [11, 9]
    ] * 20_000


def test_duplicates_rarely_share_a_sequence(spark):
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 9))
        for doc_id in range(600)
        for _ in range(3)
    ]
    pieces = collect_rows(
        packing.pack(
            make_documents(spark, rows).coalesce(1),
            jobs.default_tokenizer_path(),
            capacity=128,
        )
    )
    windows = [
        [piece["doc_id"] for piece in group]
        for group in group_and_assert_contiguous(
            pieces, "sequence_id", "offset"
        ).values()
    ]
    assert np.mean([len(set(doc_ids)) < len(doc_ids) for doc_ids in windows]) < 0.03


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    rng, tokenizer = random.Random(0), load(name)
    chars = [
        chr(code)
        for first, last in STABLE_RANGES
        for code in range(first, last + 1, 1 if last < 0x4000 else 97)
    ]
    texts = [f"a{char}'s {char}1  {char}{char}'t!{char} " for char in chars]
    texts += [
        "".join(rng.choices([*" \n\t'sé1!", "ll", "the", "\u00a0"], k=30))
        for _ in range(500)
    ]
    texts += ["", "<|endoftext|>", "😀 ༀ", " " * 20_000, "a" * 20_000, "é" * 20_000]
    actual = [
        ids.tolist() for ids in Encoder(tokenizer.to_str()).encode(pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        len(ids) for ids in Encoder(tokenizer.to_str()).encode(pa.array(["", ""]))
    ] == [0, 0]
