"""Test that each stage's output propagates to the packed sequences. The email address in these texts is synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

import corpus_pipeline
from payglass.cluster import create_local_df, session_settings, stage
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.test_packing import group_and_assert_contiguous, load
from tests.support import collect_rows, collect_sorted_values

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 400), "aa", "abc"[doc_id % 3], None)
    for doc_id in range(30)
]
ROWS = [
    *CLEAN_ROWS,
    CLEAN_ROWS[0],
    (30, CLEAN_ROWS[1][1].upper(), "aa", "a", 0),
    (31, None, "aa", "a", 0),
    (32, "123 456", None, None, 7),
    (None, "kalo mimi ana@mail.example nupe", None, "a", 31),
]


def test_intermediate_stage_outputs(spark):
    results = [with_conflicting_columns(create_local_df(spark, ROWS, SCHEMA))]
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        results.append(stage(run_stage(spark, results[-1], "")))
        assert results[-1].dtypes == results[0].dtypes
    _, identified, deduplicated, masked, mixed = results
    assert collect_sorted_values(identified, "doc_id") == [None, 0, *range(31)]
    assert collect_sorted_values(deduplicated, "doc_id") == [None, *range(30)]
    assert collect_sorted_values(masked, "doc_id", "text", "n_chars") == [
        (None, "kalo mimi [EMAIL] nupe", 22),
        *((row[0], row[1], len(row[1])) for row in CLEAN_ROWS),
    ]
    words_per_source = Counter(
        source
        for source, text in collect_sorted_values(mixed, "source", "text")
        for _ in text.split()
    )
    assert words_per_source == pytest.approx(
        {"a": 12_004 * 5 / 8, "b": 12_004 * 2 / 8, "c": 12_004 / 8}, rel=0.01
    )
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_sorted_values(mixed, "text", "n_chars")
    )


def test_stages_handle_null_empty_duplicate_and_long_texts_without_n_chars_column(
    spark,
):
    long_text = f"{generate_text(1, 100_000)} ana@mail.example"
    rows = [
        (1, None, None, None),
        (2, "", "aa", None),
        (3, long_text, "aa", None),
        (3, long_text, "aa", None),
    ]
    docs = create_local_df(spark, rows, SCHEMA.removesuffix(", n_chars long"))
    results = (
        collect_rows(run_stage(spark, docs, ""))
        for _, run_stage in corpus_pipeline.STAGES
    )
    identified, deduplicated, masked, mixed, packed = results
    assert collect_sorted_values(identified, "doc_id") == [
        3,
        3,
    ] and collect_sorted_values(deduplicated, "doc_id") == [1, 3]
    assert [text and text[-8:] for text in collect_sorted_values(masked, "text")] == [
        None,
        "",
        " [EMAIL]",
        " [EMAIL]",
    ]
    assert collect_sorted_values(mixed, "doc_id", "text", "lang", "source") == rows
    assert sum(collect_sorted_values(packed, "length")) == 4 + 2 * len(
        load().encode(long_text, add_special_tokens=False)
    )


def test_end_to_end_from_parquet_to_packed_token_ids(spark, tmp_path):
    create_local_df(spark, ROWS, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    tokenizer = load()
    packed = [
        b"".join(piece["ids"] for piece in group)
        for group in group_and_assert_contiguous(pieces, "row_id", "start").values()
    ]
    texts = {
        tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) for ids in packed
    }
    assert {
        text for text in texts if not any(row[1].startswith(text) for row in CLEAN_ROWS)
    } == {"kalo mimi [EMAIL] nupe"}
    assert len(texts - {row[1] for row in CLEAN_ROWS}) <= 1 + len("abc")


@pytest.mark.parametrize("name", ["language_id", "simhash_near_dedup", "packing"])
def test_arrow_batch_size_limit_applies_when_stage_result_is_read_later(
    spark, monkeypatch, name
):
    df_class = type(spark.range(0))
    original_arrow_udf = arrow_udf
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_map_in_arrow = df_class.mapInArrow
    original_limit = spark.conf.get(conf_key)

    def check_batch_size(batch):
        if batch.nbytes > 30_000:
            raise MemoryError(f"{batch.nbytes} bytes came at once")
        return batch

    def patched_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    def patched_arrow_udf(func, return_type):
        def wrapper(texts: pa.Array) -> pa.Array:
            return func(check_batch_size(texts))

        return original_arrow_udf(wrapper, return_type)

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: patched_arrow_udf(func, return_type),
    )
    with session_settings(spark, {"spark.payglass.batchBytes": "10000"}):
        result = dict(corpus_pipeline.STAGES)[name](
            spark, create_local_df(spark, CLEAN_ROWS, SCHEMA).coalesce(1), ""
        )
    assert set(collect_sorted_values(result, "doc_id")) == set(range(30))
    assert spark.conf.get(conf_key) == original_limit


def test_empty_input(spark, tmp_path):
    create_local_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
