"""Allow or block pages by URL, using only built-in Spark functions.

A small set of host and path rules takes precedence. The remaining pages are checked against a block list of any size:
a blocked Bloom filter (Putze, Sanders and Singler, 2007) rules out nearly all unlisted URLs map-side, and only the
candidate matches are shuffled to an exact hash join, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    nvl,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from payglass.cluster import get_limit
from payglass.llm.frames import (
    materialize_and_clean_shuffle,
    unused_column_name,
    with_struct_fields,
)
from payglass.llm.hot_keys import HotKeys, n_rows

_AUTHORITY_PATTERN = r"://([^/?#]*)"
_PATH_PATTERN = r"://[^/?#]*([^?#]*)"
_QUERY_PATTERN = r"://[^?#]*\??([^#]*)"
# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = r"^(utm_\w*|gclid|fbclid|msclkid)(=|\z)"

_WORDS_PER_BLOCK = 8
_BYTES_PER_BLOCK_ROW = 112


@dataclass(frozen=True)
class Rule:
    """An ``allow`` or ``block`` rule for a lower-case host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: float = 16,
    salt_by: Sequence[str] = ("url",),
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule``, ``is_listed`` and the ``verdict`` for each row's ``url``.

    The longest matching rule applies; ties go to the longer host, and then to ``block``. If no rule matches, a page
    is blocked if and only if its canonical URL equals that of a ``url`` in ``block_list``.

    A URL that is null or lacks ``://`` has an empty host and path, is never listed, and is allowed. URLs are never
    truncated. Duplicate pages are preserved, the block list is deduplicated, either table may be empty, and other
    columns pass through. Hot URLs are salted across tasks by the ``salt_by`` columns, ideally the page id.
    """
    blocked_urls = materialize_and_clean_shuffle(
        block_list.select(canonical_url(col("url")).alias("url")).dropna().distinct()
    )
    key_col = unused_column_name(pages)
    keyed = pages.withColumn(key_col, canonical_url(col("url")))
    flagged, flag_col = with_bloom_filter_flag(
        keyed, key_col, blocked_urls, bits_per_url, salt_by
    )
    match_col = unused_column_name(flagged)
    joined = _shuffle_hash_join(
        flagged.filter(flag_col),
        blocked_urls.toDF(key_col).withColumn(match_col, lit(True)),
        key_col,
        salt_by,
    )
    verified = joined.withColumn(flag_col, col(match_col).isNotNull()).drop(
        key_col, match_col
    )
    checked = flagged.filter(~col(flag_col)).drop(key_col).union(verified)

    url = col("url")
    parsed = checked.withColumns(
        {
            "host": extract_host(url),
            "path": _extract_url_part(url, _PATH_PATTERN),
            "is_listed": col(flag_col),
        }
    )
    return with_struct_fields(parsed, _build_verdict_column(rules)).drop(flag_col)


def with_bloom_filter_flag(
    df: DataFrame,
    key_col: str,
    blocked_urls: DataFrame,
    bits_per_url: float,
    salt_by: Sequence[str] = ("url",),
) -> tuple[DataFrame, str]:
    """Flag rows whose ``key_col`` may be a ``url`` in ``blocked_urls``; return the DataFrame and the flag column's name.

    There are no false negatives and few false positives. Each URL sets one bit in each word of one 512-bit block, so a
    membership test looks up a single row. The filter grows with the list. It is broadcast if it fits in
    ``spark.payglass.broadcastBytes``, and shuffle-joined by block otherwise.
    """
    n_blocks = max(
        1, ceil(blocked_urls.count() * bits_per_url / (64 * _WORDS_PER_BLOCK))
    )

    def compute_block_id(url: str) -> Column:
        return pmod(xxhash64(url), lit(n_blocks))

    def compute_bitmasks(url: str) -> list[Column]:
        return [
            expr(f"shiftleft(1L, int(xxhash64({url}, 1) >> {6 * i} & 63))")
            for i in range(_WORDS_PER_BLOCK)
        ]

    words = [
        bit_or(mask).alias(f"word{i}") for i, mask in enumerate(compute_bitmasks("url"))
    ]
    blocks = materialize_and_clean_shuffle(
        blocked_urls.groupBy(compute_block_id("url").alias("block")).agg(*words)
    )
    can_broadcast = n_blocks * _BYTES_PER_BLOCK_ROW <= get_limit(
        df.sparkSession, "broadcastBytes"
    )
    block_col = unused_column_name(df)
    with_block = df.withColumn(block_col, compute_block_id(key_col))
    match_col = unused_column_name(with_block)
    lookup = blocks.select(col("block").alias(block_col), struct("*").alias(match_col))
    joined = (
        with_block.join(broadcast(lookup), block_col, "left")
        if can_broadcast
        else _shuffle_hash_join(with_block, lookup, block_col, salt_by)
    )
    all_bits_set = reduce(
        and_,
        (
            col(match_col)[f"word{i}"].bitwiseAND(mask) != 0
            for i, mask in enumerate(compute_bitmasks(key_col))
        ),
    )
    return (
        joined.drop(block_col).withColumn(
            match_col, col(key_col).isNotNull() & coalesce(all_bits_set, lit(False))
        ),
        match_col,
    )


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-casing only A-Z."""
    return translate(
        _extract_url_part(url, _AUTHORITY_PATTERN),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it lacks ``://``.

    Removes the scheme, user info, ``www.``, default port, fragment, tracking parameters and repeated or trailing
    slashes, and sorts the remaining query parameters.
    """
    host = regexp_replace(
        extract_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", ""
    )
    path = regexp_replace(_extract_url_part(url, _PATH_PATTERN), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, _QUERY_PATTERN), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(url.contains("://"), concat_ws("?", concat(host, path), query))


def _shuffle_hash_join(
    pages: DataFrame, lookup: DataFrame, key_col: str, salt_by: Sequence[str]
) -> DataFrame:
    hot_keys = HotKeys(pages.groupBy(key_col).agg(n_rows()), [key_col])
    return hot_keys.join(pages, lookup, salt_by, "left", hint="shuffle_hash")


def _extract_url_part(url: Column, pattern: str) -> Column:
    return regexp_extract(nvl(url, lit("")), pattern, 1)


def _build_verdict_column(rules: Sequence[Rule]) -> Column:
    def build_result(rule: str | None, verdict: Column) -> Column:
        return struct(lit(rule).cast("string").alias("rule"), verdict.alias("verdict"))

    def matches_rule(rule: Rule) -> Column:
        return concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_results = [
        when(matches_rule(rule), build_result(rule.host + rule.path, lit(rule.verdict)))
        for rule in sorted_rules
    ]
    return coalesce(
        *rule_results, build_result(None, expr("if(is_listed, 'block', 'allow')"))
    )
