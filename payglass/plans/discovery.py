"""Discover each portal's releases and availability from saved pages and probe logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payglass.analytics.polling import find_outages
from payglass.cluster import repartition_for_parallelism
from payglass.sources import catalog, listings, probes
from payglass.sources.source import Source
from payglass.sources.tables import Tables

_LINK_SOURCES = (catalog.ES, catalog.SP, catalog.PE, catalog.STATE_COURT)
_ANNOUNCEMENT_SOURCES = (catalog.MG, catalog.RO, catalog.AUDIT_COURT)


def page_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract all anchors from the saved portal pages."""
    return listings.explode_anchors(_read_portal_pages(spark, input_dir))


def page_announced_month(
    spark: SparkSession,
    input_dir: str,
    sources: Sequence[Source] = _ANNOUNCEMENT_SOURCES,
) -> DataFrame:
    """Extract the month that each saved listing announces in a banner, preselected options or API records."""
    return _read_listed_releases(spark, input_dir, sources).drop("release_rank")


def page_script_releases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the release records embedded in page scripts."""
    return listings.extract_script_releases(_read_portal_pages(spark, input_dir))


def listing_latest_releases(
    spark: SparkSession, input_dir: str, sources: Sequence[Source] = _LINK_SOURCES
) -> DataFrame:
    """Return the latest release links on each saved listing."""
    return _read_listed_releases(spark, input_dir, sources)


def resolve_download_links(
    spark: SparkSession, input_dir: str, portal: str = catalog.PE.portal
) -> DataFrame:
    """Resolve each release in an open-data catalogue to the download link on its resource page."""
    return listings.download_links(_read_portal_pages(spark, input_dir), portal)


def latest_available_month(
    spark: SparkSession, input_dir: str, sources: Sequence[Source] = catalog.SOURCES
) -> DataFrame:
    """Replay the probe log to find each probed portal's latest available month on each day."""
    return probes.find_latest_available_month_by_day(
        Tables(spark, input_dir)["release_probes"], catalog.get_probe_rules(sources)
    )


def latest_complete_release(
    spark: SparkSession, input_dir: str, portal: str = catalog.FEDERAL.portal
) -> DataFrame:
    """Replay the probe log to find each federal pay system's latest complete archive on each day."""
    return probes.find_latest_complete_month_by_day(
        Tables(spark, input_dir)["release_probes"], portal
    )


def portal_outages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the periods during which each portal was unreachable."""
    return find_outages(Tables(spark, input_dir)["portal_pages"])


def _read_listed_releases(
    spark: SparkSession, input_dir: str, sources: Sequence[Source]
) -> DataFrame:
    readers = catalog.get_listing_readers(sources)
    return listings.extract_ranked_releases(
        listings.filter_successful_listings(
            _read_portal_pages(spark, input_dir), *readers
        ),
        readers,
    )


def _read_portal_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        Tables(spark, input_dir)["portal_pages"], "page_id"
    )
