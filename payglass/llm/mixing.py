"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only built-in Spark functions.

Sizes and targets are measured in words, delimited by ASCII whitespace. No step collects an entire source, or the list
of sources, into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    expr,
    format_string,
    inline,
    lit,
    monotonically_increasing_id,
    nvl,
    regexp_count,
    regexp_substr,
    struct,
    when,
)

from payglass.llm.frames import materialize_and_clean_shuffle, uniform
from payglass.llm.hot_keys import HotKeys, n_rows
from payglass.operators.running import with_running_total

_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Wrap the source in a struct to get a null-safe join and sort key.
_SOURCE_KEY_EXPR = "struct(source IS NULL AS is_null, string(source) AS name) AS source"


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle`` round-robin, in code point order with nulls last."""
    sources = docs.selectExpr(_SOURCE_KEY_EXPR).distinct().select("source.*")
    numbered = with_running_total(sources, [], ["is_null", "name"], "1")
    weight = lit([float(weight) for weight in weight_cycle])[
        (col("running_total") - 1) % len(weight_cycle)
    ]
    return numbered.select(col("name").alias("source"), weight.alias("weight"))


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The mix is ``share`` times the corpus word count, with at most ``max_epochs`` copies per document.

    Within a source, a document's sampling probability is proportional to ``size ** length_bias``. A source may miss
    its target by the fraction ``tolerance`` to avoid truncating a document.
    """

    share: float = 1.0
    max_epochs: int = 3
    length_bias: float = 0.25
    seed: int = 0
    tolerance: float = 0.01


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the sampling plan: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` per row.

    ``taken`` is the number of words the document contributes and ``copies`` is its number of full copies. The word
    budget is split across sources by ``weight``. Each source's ``target`` is capped at ``max_epochs`` times its size,
    and the excess is redistributed by weight. Every document first gets one copy per full epoch in its source's target.
    The remainder is filled by a sample with a fixed word count: documents are selected in order of random odds divided
    by inclusion odds. The document that crosses the target is included or excluded, whichever lands closer. If that
    still misses by more than ``tolerance``, it is truncated to the words needed. The result is deterministic.

    A null text has size 0, gets only the full-epoch copies and contributes no words. A null source is treated as a
    regular source, and sources without a weight are excluded from the mix. Long texts are counted in full. Duplicate
    rows and rows with null or duplicate ids are sampled as separate documents. Rows tie only if both id and text match,
    and as many are selected as the target requires. Empty input gives empty output. Other columns are ignored.
    """
    sample_exprs = ["size * copies + extra_words AS taken", "copies"]
    return _build_plan(docs, "doc_id", weights, config).selectExpr(
        "row.doc_id", "size", "source_size", "target", *sample_exprs
    )


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row, with all its columns, according to ``plan_mix``. A partial copy keeps the leading words."""
    prefix_pattern = format_string(
        rf"\A(?:[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++){{%d}}+", "extra_words"
    )
    partial_copy = col("row").withField(
        "text", regexp_substr("row.text", prefix_pattern)
    )
    full_copies = array_repeat("row", "copies")
    copies = when(
        col("extra_words") > 0, concat(full_copies, array(partial_copy))
    ).otherwise(full_copies)
    return _build_plan(docs, "*", weights, config).select(inline(copies))


def _build_plan(
    docs: DataFrame, passthrough_cols: str, weights: DataFrame, config: MixConfig
) -> DataFrame:
    word_count = regexp_count(
        nvl("text", lit("")), lit(f"[^{_WHITESPACE_CHARS}]+")
    ).cast("long")
    doc_stats = docs.select(
        struct(passthrough_cols).alias("row"),
        expr(_SOURCE_KEY_EXPR),
        word_count.alias("size"),
        uniform(lit(config.seed), "doc_id", "text").alias("draw"),
        monotonically_increasing_id().alias("row_no"),
    )
    weighted_docs = materialize_and_clean_shuffle(doc_stats).withColumn(
        "appeal", F.pow("size", lit(config.length_bias)).cast("decimal(18, 4)")
    )
    sources = _with_targets(
        _compute_source_totals(weighted_docs, weights), config.share, config.max_epochs
    )
    hot_sources = HotKeys(sources, ["source"])

    def join_and_rank(source_stats: DataFrame) -> DataFrame:
        return hot_sources.join(weighted_docs, source_stats, ["row_no"]).withColumn(
            "rank", _pareto_rank()
        )

    candidates = join_and_rank(sources).filter("size > 0 AND rest > 0")
    running_totals = with_running_total(
        candidates.select("source", "rank", "row_no", "size", "rest", "target"),
        ["source"],
        ["rank", "row_no"],
        "size",
    )
    boundary_docs = (
        running_totals.filter("running_total >= rest AND running_total - size < rest")
        .withColumn("needed", expr("rest - (running_total - size)"))
        .withColumn("nearer", expr("if(2 * needed >= size, size, 0)"))
    )
    boundary_words_sql = f"if(abs(nearer - needed) <= {float(config.tolerance)!r}D * target, nearer, bigint(round(needed)))"
    cutoffs = boundary_docs.selectExpr(
        "source",
        "struct(rank, row_no) AS cutoff",
        f"{boundary_words_sql} AS last_words",
    )
    sampled_words_sql = "CASE WHEN struct(rank, row_no) < cutoff THEN size WHEN row_no = cutoff.row_no THEN last_words ELSE 0 END"
    plan = join_and_rank(
        materialize_and_clean_shuffle(sources.join(cutoffs, "source", "left"))
    ).withColumn("sampled", expr(sampled_words_sql))
    return plan.selectExpr(
        "*",
        "whole + int(size > 0 AND sampled = size) AS copies",
        "if(sampled < size, sampled, 0) AS extra_words",
    )


def _compute_source_totals(weighted_docs: DataFrame, weights: DataFrame) -> DataFrame:
    totals = weighted_docs.groupBy("source").agg(
        expr("sum(size) AS source_size"),
        expr("double(sum(appeal * size)) AS mass"),
        n_rows(),
    )
    source_weights = weights.groupBy(expr(_SOURCE_KEY_EXPR)).agg(
        expr("double(max(weight)) AS weight")
    )
    return materialize_and_clean_shuffle(
        totals.join(source_weights, "source", "left").withColumn(
            "weight", expr("greatest(weight, 0D)")
        )
    )


def _with_targets(
    sources: DataFrame, corpus_fraction: float, max_epochs: int
) -> DataFrame:
    """Add targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    level = 0.0
    while True:
        is_capped = f"{max_epochs} * source_size <= {level!r}D * weight"
        remaining_budget = f"{float(corpus_fraction)!r}D * sum(source_size) - {max_epochs} * sum(if({is_capped}, source_size, 0))"
        next_level = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    with_target = sources.withColumn(
        "target",
        expr(f"least({level!r}D * weight, double({max_epochs} * source_size))"),
    )
    with_full_epochs = with_target.withColumn(
        "whole", expr("int(zeroifnull(try_divide(target, source_size)))")
    )
    return with_full_epochs.withColumn("rest", expr("target - whole * source_size"))


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds. Documents with an inclusion probability of 1 rank first."""
    probability = "least(try_divide(rest * double(appeal), mass), 1D)"
    return expr(f"try_divide(draw * (1 - {probability}), (1 - draw) * {probability})")
