"""Query a snapshot manifest for current snapshots, freshness and validity periods."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from payglass.functions.dates import elapsed_days
from payglass.functions.fingerprints import fingerprint
from payglass.operators.versions import get_latest_records, top_k_per_group

MAX_FRESH_AGE_DAYS = 31

_PUBLICATION_ORDER = ["published_at", "snapshot_id"]


def get_current_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each portal's most recently published snapshot, with its ``fingerprint``."""
    current = get_latest_records(snapshots, ["portal"], _PUBLICATION_ORDER)
    return current.withColumn("fingerprint", fingerprint(col("release_ids")))


def get_recent_snapshots(snapshots: DataFrame, count: int) -> DataFrame:
    """Return each portal's latest ``count`` snapshots; ``recency`` is 1 for the current one."""
    return top_k_per_group(
        snapshots,
        ["portal"],
        [desc(column) for column in _PUBLICATION_ORDER],
        count,
        "recency",
    )


def compute_validity_periods(snapshots: DataFrame) -> DataFrame:
    """Compute each snapshot's ``valid_from`` and ``valid_until``. The latter is null for the current snapshot."""
    valid_until = f"lead(published_at) OVER (PARTITION BY portal ORDER BY {', '.join(_PUBLICATION_ORDER)})"
    return snapshots.selectExpr(
        "portal",
        "snapshot_id",
        "published_at AS valid_from",
        f"{valid_until} AS valid_until",
    )


def is_fresh(published_at: Column, as_of: datetime) -> Column:
    """Whether at most ``FRESH_DAYS`` whole days have passed. What was never published is not fresh."""
    return coalesce(elapsed_days(published_at, as_of) <= MAX_FRESH_AGE_DAYS, lit(False))


def compute_freshness(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Report the fingerprint, size, age and freshness of every snapshot."""
    current = get_current_snapshots(snapshots).selectExpr(
        "snapshot_id", "true AS is_current"
    )
    return snapshots.join(current, "snapshot_id", "left").select(
        "snapshot_id",
        "portal",
        fingerprint(col("release_ids")).alias("fingerprint"),
        "n_bytes",
        "published_at",
        elapsed_days(col("published_at"), as_of).alias("age_days"),
        is_fresh(col("published_at"), as_of).alias("is_fresh"),
        expr("nvl(is_current, false) AS is_current"),
    )


def find_stale_portals(selected_releases: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the portals whose selected releases do not match the fingerprint of their current snapshot."""
    current = get_current_snapshots(snapshots)
    release_sets = selected_releases.groupBy("portal").agg(
        expr("sort_array(collect_set(release_id)) AS release_ids")
    )
    joined = release_sets.withColumn(
        "new_fingerprint", fingerprint(col("release_ids"))
    ).join(
        current.selectExpr("portal", "fingerprint AS stored_fingerprint"),
        "portal",
        "left",
    )
    return joined.filter("new_fingerprint IS DISTINCT FROM stored_fingerprint")


def digests(payroll: DataFrame, portals: DataFrame) -> DataFrame:
    """Return each portal's jurisdiction ``uf``, URL ``portal``, root domain ``tld`` and per-domain row counts ``subs``."""
    counts = payroll.groupBy("portal", "agency_domain").agg(expr("count(*) AS c"))
    subdomains = counts.groupBy("portal").agg(
        expr("sort_array(collect_list(struct(agency_domain AS d, c))) AS subs")
    )
    return portals.join(subdomains, "portal", "left").selectExpr(
        "jurisdiction AS uf",
        "portal_url AS portal",
        "portal AS tld",
        "nvl(subs, array()) AS subs",
    )


def replace_nan_pay_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN pay with null. Older writers stored missing values as NaN."""
    return rows.withColumn("monthly_pay", expr("nanvl(monthly_pay, NULL)"))
