"""Compare SimHash near-duplicate groups with a brute-force all-pairs reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from payglass.cluster import create_local_df
from payglass.llm import jobs, simhash
from tests.llm.corpus import make_documents, generate_text, split_words
from tests.support import assert_same_rows, collect_rows, collect_sorted_values


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(nodes, get_neighbours):
    unvisited, components = set(nodes), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = get_neighbours(node, unvisited)
            unvisited -= neighbours
            component += neighbours
        components.add(frozenset(component))
    return components


def neighbours_within_distance(distance):
    return lambda node, candidates: {
        other
        for other in candidates
        if ((node ^ other) % 2**64).bit_count() <= distance
    }


def reference_result(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    component_by_fp = {
        node: component
        for component in reference_components(
            (fp for _, fp in doc_fingerprints), neighbours_within_distance(4)
        )
        for node in component
    }
    min_doc_ids = {
        component_by_fp[fp]: doc_id
        for doc_id, fp in sorted(
            (row for row in doc_fingerprints if row[0] is not None), reverse=True
        )
    }
    return [
        {
            "doc_id": doc_id,
            "fingerprint": fp,
            "component_id": min_doc_ids.get(component_by_fp[fp]),
        }
        for doc_id, fp in doc_fingerprints
    ]


LONG_TEXT = generate_text(1, 70_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "one"),
    (6, "Éa b\u00a0c"),
    (7, "éa b\u00a0c"),
    (8, "a b c d e"),
    (9, LONG_TEXT),
    (10, LONG_TEXT + " more"),
    (11, "same row twice"),
    (11, "same row twice"),
    (11, "another text, same id"),
    (None, "a text without an id"),
    (None, "a b\x0bc\x0cd\re"),
    (-5, "😀 𝒳 y z"),
]


def test_job_matches_all_pairs_reference(spark, input_dir, landed):
    expected = reference_result(
        (row["doc_id"], row["text"]) for row in landed["documents"]
    )
    assert len({row["component_id"] for row in expected}) < len(
        {row["fingerprint"] for row in expected}
    )
    assert_same_rows(
        jobs.simhash_groups(spark, input_dir),
        [row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in expected],
    )


def test_handles_edge_case_rows(spark):
    actual = collect_rows(
        simhash.find_near_duplicate_groups(make_documents(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        [row | {"fingerprint": row["fingerprint"] % 2**64} for row in actual],
        reference_result(EDGE_CASE_ROWS),
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_values(deduped_df.select("doc_id"), "doc_id") == [
        None,
        -5,
        1,
        4,
        6,
        7,
        8,
        9,
        11,
        11,
    ]


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("n_parts", "distance", "tile_size"), [(1, 4, 7), (2, 3, 3), (4, 4, 2)]
)
def test_tile_pruning_preserves_connected_components(
    spark, n_parts, distance, tile_size
):
    rng, fingerprints = random.Random(n_parts), [0, 2**64 - 1, 2**32 - 1, 2**63]
    fingerprints += [rng.getrandbits(64) for _ in range(20)]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        )
    signed_fingerprints = [fp - (fp >> 63 << 64) for fp in fingerprints]
    fingerprints_df = create_local_df(
        spark, [(fp,) for fp in signed_fingerprints], "fingerprint long"
    )
    edges = set(
        collect_sorted_values(
            simhash.build_similarity_edges(
                fingerprints_df, distance, n_parts, tile_size
            ),
            "src",
            "dst",
        )
    )

    def get_neighbours(node, candidates):
        return {
            other
            for other in candidates
            if (node, other) in edges or (other, node) in edges
        }

    assert reference_components(
        signed_fingerprints, get_neighbours
    ) == reference_components(signed_fingerprints, neighbours_within_distance(distance))


def test_dense_near_duplicate_cluster_produces_few_edges(spark):
    near_duplicates = [
        (1 << high | 1 << low,) for high in range(63) for low in range(high)
    ]
    assert simhash.build_similarity_edges(
        create_local_df(spark, near_duplicates, "fingerprint long"), 4
    ).count() < 5 * len(near_duplicates)


def make_tile_with_near_duplicates(distance):
    rng = np.random.default_rng(distance)
    fingerprints = rng.integers(0, 2**64, 80_000, dtype=np.uint64)
    tile = fingerprints[np.bitwise_count(fingerprints) == 32]
    bit_flips = np.uint64(1) << rng.integers(
        0, 64, (distance, len(tile)), dtype=np.uint64
    )
    return tile, tile ^ np.bitwise_xor.reduce(bit_flips)


@pytest.mark.parametrize("distance", [0, 3, 4, 7])
def test_candidate_tiles_cover_each_near_duplicate_pair_once(distance):
    left, right = make_tile_with_near_duplicates(distance)
    n_matches = np.zeros(len(left), np.int64)
    for rows, columns in simhash.iter_candidate_tiles(left, right, distance):
        n_matches[rows] += (
            np.bitwise_count(left[rows, None] ^ right[columns]) <= distance
        ).sum(axis=1)
    assert n_matches.tolist() == [
        np.count_nonzero(np.bitwise_count(fp ^ right) <= distance) for fp in left
    ]


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_candidate_tiles_prune_most_pairs_up_to_default_distance(distance):
    left, right = make_tile_with_near_duplicates(distance)
    n_compared = sum(
        len(rows) * len(columns)
        for rows, columns in simhash.iter_candidate_tiles(left, right, distance)
    )
    assert n_compared < len(left) * len(right) / 2
