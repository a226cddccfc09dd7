"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from payglass.cluster import create_local_df, session_settings
from payglass.llm import hot_keys, mixing, simhash
from payglass.llm.hot_keys import HotKeys, n_rows
from payglass.llm.sentence_dedup import remove_repeated_sentences
from payglass.llm.suffix_dedup import remove_repeated_substrings
from payglass.llm.url_filter import classify_urls
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns

N_TASKS = 8


@pytest.fixture(autouse=True)
def small_tasks(spark):
    """Target 20 rows per task, and disable broadcast joins and adaptive query execution."""
    settings = {
        "spark.payglass.rowsPerTask": "20",
        "spark.payglass.broadcastBytes": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(N_TASKS),
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def copies(spark):
    """Build 600 documents with identical text (IDs 0 to 599), followed by five unique documents."""
    return make_documents(
        spark, [(n, generate_text(max(n, 599), 60)) for n in range(605)]
    )


def collect_with_partition_id(df):
    return df.withColumn("task", spark_partition_id()).collect()


def assert_not_skewed(rows):
    partition_ids = [row.task for row in rows]
    assert max(map(partition_ids.count, range(N_TASKS))) < 0.4 * len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_matched_unmatched_and_null_keys(
    spark, how
):
    skewed_df = spark.range(4000).selectExpr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN id END AS key", "id"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")
    joined = collect_with_partition_id(
        HotKeys(skewed_df.groupBy("key").agg(n_rows()), ["key"]).join(
            skewed_df, lookup_df, ["id"], how
        )
    )
    expected = skewed_df.join(lookup_df, "key", how).collect()
    assert sorted((row.id, row.value) for row in joined) == sorted(
        (row.id, row.value) for row in expected
    )
    for key in (7, -1, None) if how == "left" else (7,):
        assert_not_skewed([row for row in joined if row.key == key])


def test_salt_bucket_size_grows_when_too_many_hot_keys_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "_MOST_SHARES", 60)
    skewed_df = spark.range(6000).selectExpr("if(id < 3000, -1, id % 100) AS key", "id")
    counts = skewed_df.groupBy("key").agg(n_rows())
    joined = collect_with_partition_id(
        HotKeys(counts, ["key"]).join(skewed_df, counts, ["id"])
    )
    assert len(joined) == 6000
    assert len({(row.key, row.task) for row in joined if row.key >= 0}) == 100
    assert_not_skewed([row for row in joined if row.key == -1])


def test_large_duplicate_group_is_assigned_component_without_skew(copies):
    rows = collect_with_partition_id(simhash.find_near_duplicate_groups(copies))
    assert sorted((row.doc_id, row.component_id) for row in rows) == [
        (n, n * (n >= 600)) for n in range(605)
    ]
    assert_not_skewed(rows)


def test_hot_source_is_mixed_without_skew(copies):
    docs = copies.withColumn("source", expr("if(doc_id < 600, NULL, 'small')"))
    rows = collect_with_partition_id(
        mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, [1]))
    )
    assert [row.copies for row in rows if row.doc_id >= 600] == [3] * 5
    assert (
        sorted(row.copies for row in rows if row.doc_id < 600) == [0] * 10 + [1] * 590
    )
    assert_not_skewed(rows)


def test_hot_blocklisted_url_is_matched_across_tasks(spark):
    pages = spark.range(900).selectExpr(
        "id AS page_id", "'http://a.example/' || greatest(id, 599) AS url"
    )
    blocklist = create_local_df(spark, [("https://a.example/599/",)], "url string")
    rows = collect_with_partition_id(
        classify_urls(with_conflicting_columns(pages), blocklist, salt_by=["page_id"])
    )
    assert sorted((row.page_id, row.is_listed) for row in rows) == [
        (n, n < 600) for n in range(900)
    ]
    assert len({row.task for row in rows if row.is_listed}) > N_TASKS / 2


def test_sentence_dedup_keeps_only_first_occurrence_of_hot_span(copies):
    deduplicated = (
        remove_repeated_sentences(copies)
        .filter("text != ''")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(deduplicated) == [
        (n, generate_text(max(n, 599), 60)) for n in (0, *range(600, 605))
    ]


def test_substring_dedup_keeps_only_first_occurrence_of_hot_substring(copies):
    deduplicated = (
        remove_repeated_substrings(copies)
        .filter("kept_text != ''")
        .select("doc_id", "kept_text")
        .collect()
    )
    assert sorted(deduplicated) == [
        (n, generate_text(max(n, 599), 60)) for n in (0, *range(600, 605))
    ]
