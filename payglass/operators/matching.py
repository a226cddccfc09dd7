"""Match institutional e-mail addresses to payroll rows.

Ignoring case, ``first.last@host`` matches a row if ``acronym.agency_domain`` matches ``%host``, and the name
matches ``%first%last%`` or, with spaces removed, ``first%last%``. Matches are candidates, not confirmed identities:
``ana`` also matches ``MARIANA``.

A cross join would be quadratic, and neither portal, host nor whole words make a usable join key. However, in
any match, every literal substring of ``first`` and ``last`` occurs in the name with spaces removed, and the
host's literal suffix is a suffix of the domain. Each address therefore gets a blocking key made of one host
suffix and one literal fragment each of ``first`` and ``last`` (usually the whole string). The longer fragment is
the *lead* and the shorter is the *other*. A payroll row's keys are generated incrementally: the lead's prefix
(its *stem*), the lead, the host suffix, the other's side and length, and finally the other. After each step a
Bloom filter prunes prefixes that no address key starts with, so rows reach the join only with requested keys,
and the full match condition is evaluated only on those candidates.

There are no false negatives, a very common first name, surname or host does not create a hot key, and any number
of addresses takes a single payroll scan. ``payglass.operators.fragment_index`` avoids even that scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    concat,
    contains,
    count,
    element_at,
    endswith,
    explode,
    expr,
    least,
    length,
    lit,
    lower,
    position,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    right,
    rlike,
    sequence,
    startswith,
    substr,
    substring_index,
    when,
    zeroifnull,
)

from payglass.cluster import (
    collect_bounded,
    get_limit,
    materialize_with_metrics,
    stage,
    compute_num_partitions,
)
from payglass.functions import addresses as address
from payglass.functions.arrays import look_up
from payglass.functions.text import split_words
from payglass.operators.bloom import BYTES_PER_KEY, BloomFilter
from payglass.operators.joins import join_summary, salted_join
from payglass.operators.payroll import MANDATORY_COLUMNS

# Fragments are truncated to this length, which bounds the number generated at each position of a very long name.
_MAX_FRAGMENT_LENGTH = 24

# Maps each stem size to the maximum lead length that uses it. A lead uses the first stem size that fits.
_STEM_SIZES = {6: _MAX_FRAGMENT_LENGTH, 3: 5, 2: 2, 1: 1, 0: 0}

# Host suffixes are truncated to a multiple of this length, so that each domain generates only a few suffixes.
_SUFFIX_LENGTH_STEP = 4

# Successively longer key prefixes, excluding the scope. Each size precedes its fragment to prune other sizes early.
_KEY_PREFIXES = (
    "stem_size",
    "stem",
    "lead",
    "lead, host_key",
    "lead, host_key, first_leads, other_size",
    "lead, host_key, first_leads, other",
)

# Minimum size budget for a Bloom filter, regardless of the broadcast limit.
_MIN_FILTER_BYTES = 16 * 1024

FULL_DOMAIN = "lower(acronym || '.' || agency_domain)"
JOINED_NAME = "replace(lower(staff_name), ' ')"


def collect_portal_names(portals: DataFrame) -> list[str]:
    """Collect the registered root domains to the driver."""
    return [row.portal for row in collect_bounded(portals.select("portal"), "portals")]


def route_to_portals(addresses: DataFrame, portals: Sequence[str]) -> DataFrame:
    """Add a validity flag for ``email``, its parsed components and the most specific portal for its host."""
    email = col("email")
    is_valid = col("is_valid")
    parsed = addresses.withColumn("is_valid", address.is_valid(email)).withColumns(
        {
            "login_first": when(is_valid, address.login_first(email)),
            "login_last": when(is_valid, address.login_last(email)),
            "host": address.extract_host(email),
        }
    )
    return parsed.withColumn("portal", address.match_portal(col("host"), portals))


def match(addresses: DataFrame, payroll: DataFrame, scope: str) -> DataFrame:
    """Return the distinct pairs of a valid ``email`` and a matching payroll row within the same ``scope``."""
    keyed = with_key_hashes(addresses.select(scope, "email").dropna().distinct(), scope)
    return match_keyed(
        *materialize_with_metrics(keyed, **address_size_aggregates()), payroll, scope
    )


def with_key_hashes(addresses: DataFrame, scope: str) -> DataFrame:
    """Add ``hashes``, one for each prefix of a valid address's key. The last element hashes the full key."""
    hashes = ", ".join(f"xxhash64({scope}, {prefix})" for prefix in _KEY_PREFIXES)
    return _with_key_parts(addresses).selectExpr(
        *addresses.columns, f"array({hashes}) AS hashes"
    )


def extract_literal_suffix(email: Column) -> Column:
    """Extract the host's suffix after its last wildcard, or the whole host. Every matching domain ends with it."""
    return regexp_extract(email, r"[@%_]([^@%_]*+)\z", 1)


def address_size_aggregates() -> dict[str, Column]:
    """Return the aggregates over keyed addresses that ``match_keyed`` uses to limit its broadcast size."""
    return {
        "n_addresses": count("*"),
        "n_bytes": expr("64 * count(*) + zeroifnull(sum(octet_length(email)))"),
    }


def match_keyed(
    keyed: DataFrame, size_metrics: Mapping[str, int], payroll: DataFrame, scope: str
) -> DataFrame:
    """Like ``match``, for materialized, distinct addresses from ``with_key_hashes``.

    ``size_metrics`` holds the values of their ``address_size_aggregates``.
    """
    matches = find_candidate_pairs(keyed, size_metrics, payroll, scope).filter(
        build_match_condition()
    )
    return matches.distinct() if _can_broadcast(keyed, size_metrics) else matches


def find_candidate_pairs(
    keyed: DataFrame, size_metrics: Mapping[str, int], payroll: DataFrame, scope: str
) -> DataFrame:
    """Return the pairs of an address and a payroll row that share a blocking key.

    Addresses that fit within ``spark.payglass.broadcastBytes`` are broadcast, which avoids shuffling rows by key.
    Larger sets are joined to deduplicated rows; as each address has only one key, those pairs are unique.
    """
    requested_keys = keyed.withColumn("hash", element_at("hashes", -1))
    emails = requested_keys.select("email", scope, "hash")
    rows = under_asked_keys(payroll, requested_keys, size_metrics["n_addresses"], scope)
    if _can_broadcast(keyed, size_metrics):
        pairs = rows.join(broadcast(emails), [scope, "hash"])
    else:
        pairs = salted_join(rows.distinct(), emails, [scope, "hash"])
    return pairs.select("email", scope, *MANDATORY_COLUMNS)


def under_asked_keys(
    payroll: DataFrame, keyed: DataFrame, n_keys: int, scope: str
) -> DataFrame:
    """Explode each payroll row by the ``hash`` of each of its keys found in ``keyed``, with rare false positives.

    ``n_keys`` is an upper bound on the number of distinct keys in ``keyed``.
    """

    def prune(rows: DataFrame, step: int) -> DataFrame:
        return _filter_by_key_prefix(
            rows, expr(f"xxhash64({scope}, {_KEY_PREFIXES[step]})"), keyed, step, n_keys
        )

    columns = [scope, *MANDATORY_COLUMNS]
    # Using a generator makes Spark evaluate the domain and name once per row instead of once per fragment.
    text_expr = (
        f"stack(1, nvl({FULL_DOMAIN}, ''), nvl({JOINED_NAME}, '')) AS (domain, name)"
    )
    # Repartition first: key generation costs far more than a shuffle, and a store's files vary widely in size.
    materialized, metrics = materialize_with_metrics(
        payroll.select(*columns), n_rows=count("*")
    )
    stem_sizes = (
        materialized.repartition(
            compute_num_partitions(
                payroll.sparkSession, metrics["n_rows"], "keyedRowsPerTask"
            )
        )
        .selectExpr("*", text_expr)
        .selectExpr("*", f"explode(array{tuple(_STEM_SIZES)}) AS stem_size")
    )
    stems = _explode_fragments(prune(stem_sizes, 0), "stem", "name")
    leads = _explode_leads(prune(stems, 1))
    host_suffixes = _explode_domain_suffixes(prune(leads, 2))
    other_sizes = _explode_other_sizes(prune(host_suffixes, 3))
    full_keys = _explode_fragments(prune(other_sizes, 4), "other", "rest")
    return prune(full_keys, 5).select(*columns, "hash")


def build_match_condition() -> Column:
    """Build the full match condition. Addresses without wildcards, the vast majority, skip regex matching."""
    email = lower("email")
    name = lower("staff_name")
    first = address.login_first(email)
    last = address.login_last(email)
    host = substring_index(email, "@", -1)
    joined_name = replace(name, lit(" "))
    domain = expr(FULL_DOMAIN)

    def contains_last_after_first(text: Column) -> Column:
        return contains(substr(text, position(first, text) + length(first)), last)

    literal_match = endswith(domain, host) & (
        (contains(name, first) & contains_last_after_first(name))
        | (startswith(joined_name, first) & contains_last_after_first(joined_name))
    )
    wildcard = lit("%")
    login_pattern = concat(first, wildcard, last, wildcard)
    wildcard_match = _safe_like(domain, concat(wildcard, host)) & (
        _safe_like(name, concat(wildcard, login_pattern))
        | _safe_like(joined_name, login_pattern)
    )
    return when(
        expr("contains(email, '%') OR contains(email, '_')"), wildcard_match
    ).otherwise(literal_match)


def format_matches(matches: DataFrame) -> DataFrame:
    """Format matches for display, with a domain that identifies the agency and tokens to highlight."""
    formatted = matches.selectExpr(
        "email",
        "portal",
        "agency",
        "staff_name",
        "monthly_pay",
        "if(contains(agency_domain, acronym), agency_domain, acronym || '.' || agency_domain) AS display_domain",
    )
    return formatted.withColumn(
        "tokens", array_append(split_words(col("staff_name")), col("display_domain"))
    )


def with_matched_pay(
    facts: DataFrame, matches: DataFrame, keys: Sequence[str] = ("email",)
) -> DataFrame:
    """Add ``n_matches`` and the minimum, mean and maximum pay for each row's address. Safe for skewed addresses."""
    pay_stats = matches.groupBy(*keys).agg(
        expr("count(*) AS n_matches"),
        expr("min(monthly_pay) AS min_pay"),
        expr("avg(monthly_pay) AS mean_pay"),
        expr("max(monthly_pay) AS max_pay"),
    )
    return join_summary(facts, pay_stats, keys, "left").withColumn(
        "n_matches", zeroifnull("n_matches")
    )


def _can_broadcast(keyed: DataFrame, size_metrics: Mapping[str, int]) -> bool:
    return size_metrics["n_bytes"] <= get_limit(keyed.sparkSession, "broadcastBytes")


def _filter_by_key_prefix(
    rows: DataFrame, prefix_hash: Column, keyed: DataFrame, step: int, n_keys: int
) -> DataFrame:
    """Prune rows with a Bloom filter of this step's requested prefixes, plus a semi-join if the filter is size-capped.

    The prefix side of that join is a plain scan, which lets Spark split partitions skewed by a very common prefix.
    """
    max_keys = (
        max(get_limit(keyed.sparkSession, "broadcastBytes"), _MIN_FILTER_BYTES)
        // BYTES_PER_KEY
    )
    hashes = keyed.select(col("hashes")[step].alias("hash"))
    if n_keys > max_keys:
        hashes = stage(hashes.distinct())
        n_keys = hashes.count()
    # Later filters remove the false positives of earlier ones, so all but the last need only half the bits.
    capacity = n_keys if step == len(_KEY_PREFIXES) - 1 else n_keys // 2
    candidates = BloomFilter(hashes, min(capacity, max_keys)).passing(
        rows.withColumn("hash", prefix_hash)
    )
    return (
        candidates
        if capacity <= max_keys
        else candidates.join(hashes, "hash", "left_semi")
    )


def _with_key_parts(addresses: DataFrame) -> DataFrame:
    """Add the columns referenced by ``_KEY_PREFIXES``."""
    email = lower("email")
    suffix = extract_literal_suffix(email)
    key_parts = {
        "host_key": right(
            suffix, length(suffix) - length(suffix) % _SUFFIX_LENGTH_STEP
        ),
        "first_key": _extract_literal_fragment(address.login_first(email)),
        "last_key": _extract_literal_fragment(address.login_last(email)),
    }
    stem_size_cases = " ".join(
        f"WHEN length(lead) >= {size} THEN {size}" for size in _STEM_SIZES
    )
    return (
        addresses.withColumns(key_parts)
        .selectExpr("*", "length(first_key) > length(last_key) AS first_leads")
        .selectExpr("*", "if(first_leads, first_key, last_key) AS lead")
        .selectExpr("*", "if(first_leads, last_key, first_key) AS other")
        .selectExpr(
            "*",
            f"CASE {stem_size_cases} END AS stem_size",
            "length(other) AS other_size",
        )
        .selectExpr("*", "left(lead, stem_size) AS stem")
    )


def _extract_literal_fragment(login_part: Column) -> Column:
    """Extract the first literal substring that allows the longest stem, or an empty string if all are wildcards."""
    patterns = (
        f"[^%_ ]{{{size},{_MAX_FRAGMENT_LENGTH}}}" for size in _STEM_SIZES if size
    )
    return coalesce(
        *(regexp_substr(login_part, lit(pattern)) for pattern in patterns), lit("")
    )


def _explode_fragments(rows: DataFrame, part: str, text: str) -> DataFrame:
    """Emit one row per substring of ``text`` of length ``<part>_size``. The empty substring is emitted only once."""
    last_start = (
        f"if({part}_size = 0, 1, greatest(length({text}) - {part}_size + 1, 1))"
    )
    start_positions = rows.selectExpr(
        "*", f"explode(sequence(1, {last_start})) AS {part}_start"
    )
    return start_positions.selectExpr(
        "*", f"substr({text}, {part}_start, {part}_size) AS {part}"
    )


def _explode_leads(stems: DataFrame) -> DataFrame:
    """Emit one row for each ``lead`` in the name that starts with the stem."""
    max_lead_size = least(
        look_up(col("stem_size"), _STEM_SIZES), expr("length(name) - stem_start + 1")
    )
    lead_sizes = stems.withColumn(
        "lead_size", explode(sequence(length("stem"), max_lead_size))
    )
    return lead_sizes.selectExpr("*", "substr(name, stem_start, lead_size) AS lead")


def _explode_domain_suffixes(rows: DataFrame) -> DataFrame:
    """Emit one row for each domain suffix that can be a ``host_key``."""
    suffix_sizes = rows.selectExpr(
        "*", f"explode(sequence(0, length(domain), {_SUFFIX_LENGTH_STEP})) AS host_size"
    )
    return suffix_sizes.selectExpr("*", "right(domain, host_size) AS host_key")


def _explode_other_sizes(leads: DataFrame) -> DataFrame:
    """Emit the ``rest`` of the name before and after the lead, once for each possible ``other_size`` on that side."""
    stack_args = (
        "false, left(name, stem_start - 1), true, substr(name, stem_start + lead_size)"
    )
    sides = leads.selectExpr("*", f"stack(2, {stack_args}) AS (first_leads, rest)")
    return sides.selectExpr(
        "*", "explode(sequence(0, least(lead_size, length(rest)))) AS other_size"
    )


def _safe_like(text: Column, pattern: Column) -> Column:
    """Evaluate ``LIKE`` without an escape character, using atomic groups to prevent catastrophic backtracking."""
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    regex_body = replace(replace(escaped, lit("_"), lit(".")), lit("%"), lit(")(?>.*?"))
    return rlike(text, concat(lit(r"(?s)\A(?>"), regex_body, lit(r"\z)")))
