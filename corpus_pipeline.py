"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. That output is written as Parquet to the cluster's shared
directory and read back, so losing an executor recomputes at most the current stage. All stages but the last preserve
the input columns, whatever their names. Stages never truncate text, and they return no rows for empty input.

Texts and ids are sent to Python workers in small batches, because an executor retains the off-heap buffers of its
largest batch through all later stages. The batch size limit applies only while a stage runs, so a stage that ends in a
Python operation materializes its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from payglass.cluster import small_batches
from payglass.llm import jobs, language, mixing, packing, pii, simhash
from payglass.llm.frames import materialize_and_clean_shuffle


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or in which no known language covers at least half of the words.

    This removes null and empty texts. Rows with a null ``lang`` are excluded from training but still scored.
    Duplicate rows are either all kept or all dropped.
    """
    model = language.train(docs)
    with small_batches(spark):
        return materialize_and_clean_shuffle(
            language.filter_by_language_score(docs, model, min_score=0.5)
        )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Exact duplicates collapse to one row, as do all null and empty texts. Null ids sort last, and content breaks ties.
    """
    with small_batches(spark):
        return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and null and empty texts are unchanged."""
    return _refresh_char_count(pii.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Copies keep their ``doc_id``.

    A null source is treated as its own source. Null and empty texts have zero weight, and duplicate rows are sampled
    independently.
    """
    return _refresh_char_count(
        mixing.mix(docs, mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their ids, into sequences of 2,048 tokens.

    A null or empty text yields only the end-of-text token. Duplicate rows and rows with null ids are packed as
    separate documents.
    """
    with small_batches(spark):
        return materialize_and_clean_shuffle(
            packing.pack(docs, jobs.default_tokenizer_path()).withColumn(
                "ids_crc32", crc32("ids")
            )
        )


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column exists."""
    return docs.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]

_SELF_MATERIALIZING_STAGES = (keep_identified, pack_sequences)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        docs = (
            result
            if stage in _SELF_MATERIALIZING_STAGES
            else materialize_and_clean_shuffle(result)
        )
    return docs
