"""Compare the conversation trie with a tuple-based reference implementation. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql.functions import lit, size, split

from payglass.cluster import create_local_df, session_settings
from payglass.llm import jobs, tree_contraction
from payglass.llm.prefix_trie import build_trie
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_values

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_conversations(rows):
    """Return each conversation's ordered turns, keyed by conversation ID."""
    conversations = defaultdict(list)
    normalized_rows = [
        (c, turn is not None, turn or 0, role or "", text or "")
        for c, turn, role, text in rows
        if c is not None
    ]
    for conv_id, _, _, role, text in sorted(normalized_rows):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def reference_trie(conversations):
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in conv_ids_by_prefix if node)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for node, conv_ids in conv_ids_by_prefix.items():
        for ancestor in (node[:depth] for depth in range(len(node) + 1)):
            leaf_counts[ancestor] += not child_counts[node]
            saved_tokens[ancestor] += (
                (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    for node, conv_ids in conv_ids_by_prefix.items():
        terminal_ids = [
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        ]
        yield {
            "conv_id": conv_ids[0],
            "depth": len(node),
            "parent_conv_id": conv_ids_by_prefix[node[:-1]][0] if node else None,
            "n_convs": len(conv_ids),
            "n_children": child_counts[node],
            "n_leaves": leaf_counts[node],
            "saved_tokens": saved_tokens[node],
            "ends_sha256": hashlib.sha256(",".join(terminal_ids).encode()).hexdigest(),
            "n_ends": len(terminal_ids),
        }


def test_job_matches_reference_trie(spark, input_dir, landed):
    rows = [
        (row["conv_id"], row["turn"], row["role"], row["text"])
        for row in landed["conversations"]
    ]
    assert_same_rows(
        jobs.conversation_trie(spark, input_dir),
        reference_trie(reference_conversations(rows)),
    )


def test_handles_edge_case_turns_long_conversations_and_skewed_prefixes(
    spark, any_scale
):
    rng = random.Random(1)
    rows = [
        (c, t, "user", rng.choice(["hi", "héllo"]))
        for c in range(60)
        for t in range(rng.randint(1, 7))
    ]
    rows += [(c, t, "bot", "the same") for c in range(-40, -1) for t in range(2)]
    rows += [
        (c, t, "bot", f"step {t if t < 70 else t * c}")
        for c in (100, 101)
        for t in range(90)
    ]
    rows += [
        (200, None, None, None),
        (201, 5, "", ""),
        (202, 0, "ab", "c"),
        (203, 0, "a", "bc"),
        *[(204, 1, "user", text) for text in ("b", "a", "a")],
        *[(205, turn, "user", text) for turn, text in enumerate("aab")],
        *[(c, 0, "user", "long " * 400_000) for c in (206, 1000)],
        (None, 0, "user", "of no conversation"),
    ]
    rng.shuffle(rows)
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TURN_SCHEMA)
    ).withColumns({"depth": lit(0), "tokens": lit(0)})
    conv_ids_df = create_local_df(
        spark, [(7,), (-99,), (-99,), (None,)], "conv_id long"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            build_trie(turns_df.repartition(3), conv_ids_df),
            reference_trie(reference_conversations(rows) | {-99: []}),
        )


def test_empty_input_yields_at_most_a_root_node(spark):
    empty_df = create_local_df(spark, [], TURN_SCHEMA)
    assert build_trie(empty_df).count() == 0
    assert_same_rows(
        build_trie(empty_df, create_local_df(spark, [(3,)], "conv_id long")),
        reference_trie({3: []}),
    )


def test_accepts_custom_token_count_expression(spark):
    turns_df = create_local_df(
        spark, [(c, 0, "user", "one two three") for c in range(3)], TURN_SCHEMA
    )
    assert collect_sorted_values(
        build_trie(turns_df, tokens=size(split("text", " "))), "saved_tokens"
    ) == [6, 6]


def test_tree_contraction_sums_deep_and_wide_forest_in_few_rounds(spark):
    rng, rounds = random.Random(2), set()
    parents = [
        None,
        None,
        *(n - 1 if n < 300 else rng.choice([0, n - 1, n // 2]) for n in range(2, 900)),
    ]
    subtree_sums = {node: node % 7 for node in range(len(parents))}
    rows = [
        (node, parent, parents.count(node), subtree_sums[node] or None)
        for node, parent in enumerate(parents)
    ]
    for node in reversed(range(2, len(parents))):
        subtree_sums[parents[node]] += subtree_sums[node]

    def rank_spy(node, round_no):
        rounds.add(round_no)
        return tree_contraction.random_rank(node, round_no)

    nodes_df = create_local_df(
        spark, rows, "node long, parent long, n_children long, weight long"
    )
    assert collect_sorted_values(
        tree_contraction.compute_subtree_sums(nodes_df, ["weight"], rank_spy),
        "node",
        "weight",
    ) == sorted(subtree_sums.items())
    assert len(rounds) <= 20
