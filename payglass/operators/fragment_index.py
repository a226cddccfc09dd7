"""Match addresses using an inverted index of name fragments that is built once, independently of the queries.

Each distinct row is indexed under every 4-gram of its name with spaces removed, and under the empty fragment. This is
done twice: for the whole snapshot and for the row's domain suffix. A *key* identifies one such combination. An address
has a key for each literal fragment of its login, and any matching row is indexed under all of them, so it only needs
to be compared with the rows of its rarest key. If any of its keys has no rows, it matches nothing.

Each row is stored only once, and the posting lists of its keys hold an eight-byte *reference* to it. Each name fragment
sets one bit of the reference, so most rows that lack one of an address's other fragments are never fetched. Reference
collisions are harmless, because every fetched row is checked against the full match condition.

Work stays linear and balanced. The rows of a frequent key are sharded into *slots* of bounded size at build time. A hot
key, selected by very many addresses, is not joined to them directly: its rows are passed once to the matcher that
joins on both parts of the login.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    length,
    lit,
    lower,
    nvl,
    octet_length,
    pmod,
    right,
    when,
    xxhash64,
    zeroifnull,
)

from payglass.cluster import get_limit, materialize, materialize_with_metrics, stage
from payglass.functions.arrays import look_up
from payglass.operators.joins import join_summary
from payglass.operators.matching import (
    FULL_DOMAIN,
    JOINED_NAME,
    build_match_condition,
    extract_literal_suffix,
    match,
)
from payglass.operators.payroll import MANDATORY_COLUMNS

KEY_SCHEMA = "key bigint, n_rows bigint, n_slots bigint, snapshot_id bigint"
ENTRY_SCHEMA = (
    "slot bigint, refs array<bigint>, staff_name string, monthly_pay double, agency string, acronym string, "
    "agency_domain string, snapshot_id bigint"
)

_FRAGMENT_LENGTH = 4
_NAME_FRAGMENTS = (
    f"regexp_extract_all({JOINED_NAME}, '(?s)(?=(.{{{_FRAGMENT_LENGTH}}})).', 1)"
)
_LOGIN = "substring_index(lower(email), '@', 1)"
_LOGIN_FRAGMENTS = f"array_distinct(regexp_extract_all({_LOGIN}, '(?s)(?=([^%_ .]{{{_FRAGMENT_LENGTH}}})).', 1))"

# Bits of a reference that distinguish rows with the same name. The rest are a bitmask of the name's fragments.
_ROW_HASH_BITS = 16

# Memory per frequent key in a broadcast hash table.
_BYTES_PER_KEY = 64

# The domain suffix is the portal name plus the four preceding characters, usually the end of an acronym and a dot.
_DOMAIN_SUFFIX_LENGTH = "length(portal) + 4"

_MAX_ADDRESSES_PER_KEY = 256

# Up to this many keys or slots are pushed down to the scan, which can then prune buckets and pages.
_SMALL_COUNT_THRESHOLD = 200


def select_searchable_rows(payroll: DataFrame) -> DataFrame:
    """Return the distinct rows that an address can match, with their ``snapshot_id`` and ``portal``."""
    rows = payroll.select("snapshot_id", "portal", *MANDATORY_COLUMNS)
    return rows.dropna(subset=["staff_name", "acronym", "agency_domain"]).distinct()


def repartition_into_chunks(rows: DataFrame, n_rows: Mapping[int, int]) -> DataFrame:
    """Split each snapshot's ``n_rows`` into one ``chunk`` per task of about ``spark.payglass.keyedRowsPerTask`` rows."""
    rows_per_task = get_limit(rows.sparkSession, "keyedRowsPerTask")
    n_chunks = {
        snapshot_id: ceil(n / rows_per_task) for snapshot_id, n in n_rows.items()
    }
    offsets = dict(zip(n_chunks, accumulate(n_chunks.values(), initial=0)))
    offset, chunk_count = (
        look_up(col("snapshot_id"), mapping).cast("int")
        for mapping in (offsets, n_chunks)
    )
    chunked = rows.withColumn(
        "chunk", offset + pmod(F.hash(*MANDATORY_COLUMNS), chunk_count)
    )
    return chunked.repartitionById(max(sum(n_chunks.values()), 1), "chunk")


def count_keys(rows: DataFrame) -> DataFrame:
    """Count the rows and slots per key (``KEY_SCHEMA``) in the output of ``select_searchable_rows``."""
    rows_per_slot = max(
        get_limit(rows.sparkSession, "rowsPerTask") // _MAX_ADDRESSES_PER_KEY, 1
    )
    key_counts = (
        _explode_row_keys(rows)
        .groupBy("key", "snapshot_id")
        .agg(count("*").alias("n_rows"))
    )
    return key_counts.selectExpr(
        "key", "n_rows", f"ceil(n_rows / {rows_per_slot}) AS n_slots", "snapshot_id"
    )


def entries(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Assign each searchable row, with its reference ``ref``, to one ``slot`` of each of its ``keys``."""
    frequent_keys = stage(keys.filter("n_slots > 1").select("key", "n_slots"))
    if frequent_keys.count() * _BYTES_PER_KEY <= get_limit(
        rows.sparkSession, "broadcastBytes"
    ):
        frequent_keys = broadcast(frequent_keys)
    keyed = _explode_row_keys(rows.withColumn("ref", _build_row_reference())).join(
        frequent_keys, "key", "left"
    )
    return keyed.select(
        _compute_slot(pmod(xxhash64("ref"), nvl("n_slots", lit(1)))),
        "ref",
        *rows.columns,
    )


def build_posting_lists(chunks: DataFrame, keys: DataFrame) -> DataFrame:
    """Collect ``refs`` per slot and chunk from the output of ``repartition_into_chunks``, without shuffling entries."""
    posting_lists = (
        entries(chunks, keys)
        .groupBy("slot", "chunk", "snapshot_id")
        .agg(collect_list("ref").alias("refs"))
    )
    return posting_lists.drop("chunk")


def build_row_entries(rows: DataFrame) -> DataFrame:
    """Use each searchable row's reference as its slot. These rows and the posting lists make up ``ENTRY_SCHEMA``."""
    return rows.select(
        _build_row_reference().alias("slot"), *MANDATORY_COLUMNS, "snapshot_id"
    )


def search(
    addresses: DataFrame, keys: DataFrame, index_entries: DataFrame, n_buckets: int
) -> DataFrame:
    """Compute ``payglass.operators.matching.match`` by ``snapshot_id`` using the index.

    ``addresses`` must be materialized, valid and distinct within a snapshot, and include that snapshot's ``portal``.
    ``keys`` and ``index_entries`` are bucketed into ``n_buckets`` by key and by slot respectively. Keys, posting lists
    and rows are each read at most once and are not shuffled, regardless of the number of addresses. The result's
    lineage references none of them.
    """
    address_keys = _explode_address_keys(addresses)
    key_counts = stage(
        _join_bucketed_table(
            keys.drop("snapshot_id"), address_keys.select("key").distinct(), n_buckets
        )
    )
    by_address = address_keys.join(key_counts, "key").groupBy(
        "email", "snapshot_id", "n_keys"
    )
    rarest_keys = by_address.agg(
        count("*").alias("n_known"), expr("min(struct(n_rows, key, n_slots)) AS rarest")
    )
    selected_keys = stage(
        rarest_keys.filter("n_known >= n_keys").select(
            "email", "snapshot_id", "rarest.key", "rarest.n_slots"
        )
    )

    # Collapse all addresses of a hot key into a single lookup with a null email.
    hot_keys, metrics = materialize_with_metrics(
        selected_keys.groupBy("key")
        .count()
        .filter(f"count > {_MAX_ADDRESSES_PER_KEY}"),
        n_keys=count("*"),
    )
    lookups = selected_keys
    if metrics["n_keys"]:
        flagged = join_summary(selected_keys, hot_keys, ["key"], "left")
        lookups = (
            flagged.withColumn("email", expr("if(count IS NULL, email, NULL)"))
            .drop("count")
            .distinct()
        )
    shards = lookups.withColumn("share", expr("explode(sequence(0L, n_slots - 1))"))
    probes = shards.select(
        _compute_slot(col("share")),
        "email",
        "snapshot_id",
        _bits(_LOGIN_FRAGMENTS).alias("bits"),
    )

    rows = _fetch_candidate_rows(index_entries, probes, n_buckets)
    candidate_pairs = rows.join(
        probes.filter("email IS NOT NULL"), ["slot", "snapshot_id"]
    )
    hits = (
        candidate_pairs.filter(when(_passes_bitmask_filter(), build_match_condition()))
        .select("email", "snapshot_id", *MANDATORY_COLUMNS)
        .distinct()
    )
    if not metrics["n_keys"]:
        return hits
    return hits.unionByName(
        match(
            flagged.filter("count IS NOT NULL"),
            rows.filter("slot IS NULL"),
            "snapshot_id",
        )
    )


def _fetch_candidate_rows(
    index_entries: DataFrame, probes: DataFrame, n_buckets: int
) -> DataFrame:
    """Fetch the rows that may match any probe of each ``slot``. Rows of hot keys appear once, with a null slot."""
    posting_lists = _join_bucketed_table(
        index_entries.filter("staff_name IS NULL").select("slot", "refs"),
        probes,
        n_buckets,
    )
    candidate_refs = posting_lists.withColumn("ref", explode("refs")).filter(
        _passes_bitmask_filter()
    )
    row_lookups = candidate_refs.selectExpr(
        "ref AS slot", "nvl2(email, slot, NULL) AS visited", "snapshot_id AS routed"
    )
    fetched = _join_bucketed_table(
        index_entries.filter("staff_name IS NOT NULL"),
        stage(row_lookups.distinct()),
        n_buckets,
    )
    # Compare with XOR: a plain equality would become a second join key and make Spark shuffle the bucketed table.
    same_snapshot = fetched.filter("snapshot_id ^ routed = 0")
    return materialize(
        same_snapshot.selectExpr(
            "slot AS ref", "visited AS slot", "snapshot_id", *MANDATORY_COLUMNS
        )
    )


def _bits(fragments: str) -> Column:
    bit = (
        f"shiftleft(1L, {_ROW_HASH_BITS} + pmod(hash(fragment), {64 - _ROW_HASH_BITS}))"
    )
    return expr(
        f"nvl(aggregate({fragments}, 0L, (so_far, fragment) -> so_far | {bit}), 0L)"
    )


def _build_row_reference() -> Column:
    row_hash = xxhash64(col("snapshot_id").cast("long"), *MANDATORY_COLUMNS)
    return _bits(_NAME_FRAGMENTS).bitwiseOR(pmod(row_hash, lit(2**_ROW_HASH_BITS)))


def _passes_bitmask_filter() -> Column:
    return expr("ref & bits = bits")


def _key() -> Column:
    return xxhash64(col("snapshot_id").cast("long"), "ending", "fragment").alias("key")


def _compute_slot(shard: Column) -> Column:
    return xxhash64("key", shard.cast("long")).alias("slot")


def _explode_row_keys(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per index key."""
    return (
        rows.selectExpr(
            "*",
            f"explode(array('', right({FULL_DOMAIN}, {_DOMAIN_SUFFIX_LENGTH}))) AS ending",
        )
        .selectExpr(
            "*", f"explode(array_union({_NAME_FRAGMENTS}, array(''))) AS fragment"
        )
        .select(_key(), *rows.columns)
    )


def _explode_address_keys(addresses: DataFrame) -> DataFrame:
    """Explode each address into its ``n_keys`` keys. A login with no full-length fragment uses the empty fragment."""
    suffix = extract_literal_suffix(lower("email"))
    suffix_length = expr(_DOMAIN_SUFFIX_LENGTH)
    parsed = addresses.select(
        "email",
        "snapshot_id",
        when(length(suffix) >= suffix_length, right(suffix, suffix_length))
        .otherwise("")
        .alias("ending"),
        expr(f"{_LOGIN_FRAGMENTS} AS fragments"),
    )
    exploded = parsed.withColumn("fragment", explode_outer("fragments")).fillna(
        "", "fragment"
    )
    return exploded.select(
        _key(), "email", "snapshot_id", expr("greatest(size(fragments), 1) AS n_keys")
    )


def _join_bucketed_table(
    stored: DataFrame, lookups: DataFrame, n_buckets: int
) -> DataFrame:
    """Join ``lookups`` to a table bucketed by their first column, choosing the join strategy by their measured size."""
    join_key = lookups.columns[0]
    broadcast_limit = get_limit(lookups.sparkSession, "broadcastBytes")
    n_bytes = zeroifnull(F.sum(48 + octet_length(concat_ws("", *lookups.columns))))
    lookups, metrics = materialize_with_metrics(
        lookups, n_rows=count("*"), n_bytes=n_bytes
    )
    if metrics["n_rows"] <= _SMALL_COUNT_THRESHOLD:
        stored = stored.filter(
            col(join_key).isin(
                [value for (value,) in lookups.select(join_key).collect()]
            )
        )
    if metrics["n_bytes"] <= broadcast_limit:
        return stored.join(broadcast(lookups), join_key)
    # A hash join avoids sorting the index, but cannot spill. The lookup keys are not skewed, so buckets fill evenly.
    return stored.join(
        lookups.hint(
            "shuffle_hash"
            if metrics["n_bytes"] <= broadcast_limit * n_buckets
            else "merge"
        ),
        join_key,
    )
