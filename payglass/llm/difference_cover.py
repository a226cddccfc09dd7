"""DC3 suffix sorting (difference cover {1, 2} modulo 3; Kärkkäinen and Sanders, 2003) for one shard of text."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_BYTES_PER_BATCH = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a sequence of positive integers, in lexicographic suffix order."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    sample = _sort_sample_suffixes(text, n)

    def compute_ranks(sorted_starts: np.ndarray) -> np.ndarray:
        ranks = np.zeros(n + 1, np.int64)
        ranks[sorted_starts] = np.arange(1, len(sorted_starts) + 1)
        return ranks

    # A suffix is one symbol followed by the next suffix, so two compare in O(1) once their successors are ranked.
    sample_ranks = compute_ranks(sample)
    mod0_starts = 3 * _radix_argsort([text[0:n:3], sample_ranks[1 : n + 1 : 3]])

    def find_insertion_points(
        sorted_starts: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        return np.searchsorted(
            *(
                text[starts] * (n + 1) + ranks[starts + 1]
                for starts in (sorted_starts, mod0_starts)
            )
        )

    is_mod1 = sample % 3 == 1
    mod1_starts = sample[is_mod1]
    mod2_starts = sample[~is_mod1]
    positions_in_mod1 = find_insertion_points(mod1_starts, sample_ranks)
    positions_in_mod2 = find_insertion_points(
        mod2_starts,
        compute_ranks(np.insert(mod1_starts, positions_in_mod1, mod0_starts)),
    )
    return np.insert(sample, positions_in_mod1 + positions_in_mod2, mod0_starts)


def mark_repeated_starts(
    data: np.ndarray, is_candidate: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the candidate offsets whose ``length``-byte window also occurs at an earlier candidate."""
    starts = build_suffix_array(data.astype(np.int64) + 1)
    starts = starts[is_candidate[starts]]
    windows = sliding_window_view(data, length)
    batch_size = max(1, _BYTES_PER_BATCH // length)
    is_group_start = np.ones(len(starts), bool)
    for i in range(1, len(starts), batch_size):
        prefixes = windows[starts[i - 1 : i + batch_size]]
        is_group_start[i : i + batch_size] = (prefixes[1:] != prefixes[:-1]).any(axis=1)
    is_duplicate = is_candidate.copy()
    is_duplicate[np.minimum.reduceat(starts, np.flatnonzero(is_group_start))] = False
    return is_duplicate


def _sort_sample_suffixes(text: np.ndarray, n: int) -> np.ndarray:
    """Sort the suffixes at 1 and 2 modulo 3 by ranking their leading triples, recursing on the ranks if any tie."""
    # Where needed, a sentinel triple terminates the first half so that comparisons cannot run into the second.
    mod1_end = n + (n % 3 == 1)
    sample = np.concatenate([np.arange(1, mod1_end, 3), np.arange(2, n, 3)])
    triples = [
        np.concatenate([text[1 + i : mod1_end + i : 3], text[2 + i : n + i : 3]])
        for i in range(3)
    ]
    order = _radix_argsort(triples)
    differs = np.logical_or.reduce(
        [np.diff(symbols[order]) != 0 for symbols in triples]
    )
    if not differs.all():
        triple_ranks = np.ones(len(sample), np.int64)
        triple_ranks[order[1:]] = 1 + np.cumsum(differs)
        order = build_suffix_array(triple_ranks)
    return sample[order[mod1_end - n :]]


def _radix_argsort(keys: list[np.ndarray]) -> np.ndarray:
    """Argsort rows by multiple keys with a radix sort. Each pass packs the row index and as many keys as fit in an int64."""
    row_indices = np.arange(len(keys[0]))
    row_bits = len(row_indices).bit_length()
    key_bits = max(int(key.max()) for key in keys).bit_length()
    order = row_indices
    keys_per_pass = (63 - row_bits) // key_bits
    while keys:
        digit = 0
        for key in keys[-keys_per_pass:]:
            digit = digit << key_bits | key
        order = order[
            np.sort(digit[order] << row_bits | row_indices) & ((1 << row_bits) - 1)
        ]
        keys = keys[:-keys_per_pass]
    return order
