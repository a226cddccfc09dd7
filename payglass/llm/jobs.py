"""Jobs that run the corpus operators on a directory of tables, using production settings.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label), ``conversations`` (conv_id, turn, role, text) and ``pages`` (page_id, url),
each as ``<table>.parquet``. Most jobs return an audit table of counts and checksums instead of the full text, so runs
are cheap to compare.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from payglass.llm import (
    hard_negatives,
    language,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
    toxicity,
)
from payglass.llm.frames import materialize_and_clean_shuffle, text_bytes
from payglass.llm.prefix_trie import build_trie
from payglass.llm.sentence_dedup import remove_repeated_sentences
from payglass.llm.suffix_dedup import remove_repeated_substrings
from payglass.llm.url_filter import Rule, classify_urls
from payglass.sources.tables import Tables

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a full Parquet table from ``input_dir``."""
    return spark.read.parquet(Tables(spark, input_dir).path(name))


def default_tokenizer_path() -> str:
    """Return the URI of the byte-level BPE vocabulary in ``TOKENIZER_DIR`` on the submitting machine."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, input_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def personal_data_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the PII types that are always reported."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans_by_type(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*type_names))

    base_types = [pii_type.name for pii_type in pii.PII_TYPES if pii_type.always_kept]
    return pii.find_personal_data(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans_by_type(name)).cast("long").alias(f"n_{name}")
            for name in base_types
        ),
        sha2(format_spans(filter_spans_by_type(*base_types)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    held_out = expr("nvl(crc32(string(doc_id)) % 4 = 2, false)")
    docs = read_table(spark, input_dir, "documents").withColumn("held_out", held_out)
    model = language.train(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_substring_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's bytes removed as duplicate substrings of at least 100 bytes, and hash the remainder."""
    return remove_repeated_substrings(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        octet_length(text_bytes()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        expr("bigint(size(removed_spans)) AS n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, input_dir: str, k: int = 20) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product for every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, input_dir, "embeddings")
    queries = embeddings.filter("vec_id % 20 = 0")
    index = neighbours.tune(neighbours.build_index(embeddings), queries, k)
    log.info(
        "probing %d leaves per query, for a measured recall of %s",
        index.n_probes,
        index.recall,
    )
    return neighbours.search(index, queries, k)


def url_verdicts(
    spark: SparkSession, input_dir: str, block_list: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked, using ``URL_RULES`` and then the ``url`` values in ``block_list``."""
    pages = read_table(spark, input_dir, "pages")
    blocked_urls = pages.filter(lit(False)) if block_list is None else block_list
    classified = classify_urls(pages, blocked_urls, URL_RULES, salt_by=["page_id"])
    return classified.select("page_id", "host", "path", "rule", "verdict", "is_listed")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    docs = read_table(spark, input_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def texts_without_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove sentence sequences that occur earlier in the corpus, returning each cleaned text with removal counts."""
    cleaned = remove_repeated_sentences(read_table(spark, input_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", "n_sentences", "n_removed_sentences", "n_removed_chars"
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it is kept, with the threshold fitted on ``labels``."""
    stats = materialize_and_clean_shuffle(
        quality.with_quality_statistics(
            read_table(spark, input_dir, "documents").select("doc_id", "text")
        ).drop("text")
    )
    scored = quality.apply_quality_model(
        stats, quality.fit(stats, read_table(spark, input_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's position and a checksum of its token ids."""
    chunks = packing.pack(
        read_table(spark, input_dir, "documents"),
        tokenizer_path or default_tokenizer_path(),
    )
    with_checksums = chunks.withColumn("ids_crc32", crc32("ids"))
    return with_checksums.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
    )


def conversation_trie(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, with its count and the bytes saved by prefix sharing in its subtree."""
    return build_trie(read_table(spark, input_dir, "conversations"))


def training_triples(
    spark: SparkSession, input_dir: str, embeddings: DataFrame | None = None
) -> DataFrame:
    """Mine positives and their hard negatives for every embedding whose id is divisible by 100."""
    rows = (
        read_table(spark, input_dir, "embeddings") if embeddings is None else embeddings
    )
    return hard_negatives.mine_hard_negatives(rows, rows.filter("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are held out of training to measure accuracy."""
    held_out = expr("nvl(crc32(string(doc_id)) % 3 = 1, false)")
    docs = read_table(spark, input_dir, "documents")
    model = toxicity.train(
        docs, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
