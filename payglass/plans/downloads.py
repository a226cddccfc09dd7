"""Build the list of items for a crawler to download."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, nvl, when

from payglass.cluster import stage
from payglass.functions.arrays import select_by_key
from payglass.functions.dates import REPORTING_DATE
from payglass.operators import snapshots
from payglass.operators.matching import collect_portal_names
from payglass.plans.store import newest_releases
from payglass.sources import catalog, legislature, listings
from payglass.sources.layouts import REGISTER
from payglass.sources.source import Source, get_registered_portals
from payglass.sources.tables import Tables
from payglass.storage.store import open_store

# Release URL templates keyed by built-in source name. One source has a separate template for its staff register.
URL_TEMPLATES = {
    "gov": "https://{portal}/{yyyyMM}_Servidores_{system}.zip",
    "es": "https://{portal}/dump/{id}?bom=True",
    "mg": "https://{portal}/?periodo={id}",
    "sp": "https://{portal}/folha.csv",
    "pr": "https://{portal}/REMUNERACAO-{id}.zip",
    "pr register": "https://{portal}/REMUNERACAO_RH.zip",
    "pa": "https://{portal}/?ano={year}&mes={month}&quantidade=500000",
    "ms": "https://{portal}/?ano={year}&mes={month}&quantidade=500000",
    "ro": "https://{portal}/?Ano={year}&MesInicial={month}",
    "contas": "https://{portal}/folha.csv",
    "foro": "https://{portal}/uploads/{id}",
    "al": "https://{portal}/{kind}/{id}",
}

# SQL expression for each template placeholder. The last four are parsed from IDs like 202401_SIAPE and 2024-01.
_TEMPLATE_FIELDS = {
    "portal": "portal",
    "kind": "kind",
    "id": "item_id",
    "yyyyMM": "substring_index(item_id, '_', 1)",
    "system": "substring_index(item_id, '_', -1)",
    "year": "substring_index(item_id, '-', 1)",
    "month": "trim(LEADING '0' FROM substring_index(item_id, '-', -1))",
}
_ITEM_KEY = ["portal", "kind", "item_id"]


def plan_downloads(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
    sources: Sequence[Source] = catalog.SOURCES,
    templates: Mapping[str, str] = URL_TEMPLATES,
) -> DataFrame:
    """Return the latest releases to crawl, each with its download URL and ``is_landed`` and ``is_stale`` flags.

    The legislature has no release files, so its items are the contract page of each roster entry and the payslip of
    each active contract. URLs are rendered from the source's template or, for the open-data catalog, extracted from its
    resource pages; they are null if neither is available. ``is_stale`` means that the portal's stored snapshot was
    built from different releases. This job downloads nothing and does not write to the store.
    """
    tables = Tables(spark, input_dir)
    registered_portals = collect_portal_names(get_registered_portals(tables, sources))
    latest_releases = stage(newest_releases(spark, input_dir, as_of, sources))
    sources = [source for source in sources if source.portal in registered_portals]
    legislature_portals = [
        source.portal for source in sources if source.name == catalog.LEGISLATURE.name
    ]

    items = _build_release_items(
        tables,
        latest_releases.filter(~col("portal").isin(legislature_portals)),
        sources,
    )
    for portal in legislature_portals:
        items = items.unionByName(
            _build_page_items(tables["legislature_pages"]).withColumn(
                "portal", lit(portal)
            )
        )
    items_with_urls = items.withColumn(
        "download_url", _build_download_url(sources, templates)
    )
    for portal in (
        source.portal for source in sources if source.name == catalog.PE.name
    ):
        links = listings.download_links(tables["portal_pages"], portal).selectExpr(
            "release_id", "download_url AS link"
        )
        joined = items_with_urls.join(
            links, (col("portal") == portal) & expr("item_id = release_id"), "left"
        )
        items_with_urls = joined.withColumn(
            "download_url", nvl("download_url", "link")
        ).drop("release_id", "link")

    stale_portals = snapshots.find_stale_portals(
        latest_releases, open_store(tables, store_dir).manifest()
    ).selectExpr("portal", "true AS is_stale")
    flagged_items = items_with_urls.join(stale_portals, "portal", "left")
    return flagged_items.select(
        *_ITEM_KEY, "download_url", "is_stale", "is_landed"
    ).fillna(False)


def _build_release_items(
    tables: Tables, releases: DataFrame, sources: Sequence[Source]
) -> DataFrame:
    register_portals = [
        source.portal
        for source in sources
        if source.layout and source.layout.standing_register
    ]
    registers = releases.filter(col("portal").isin(register_portals)).withColumn(
        "release_id", lit(REGISTER)
    )
    landed_releases = (
        tables["release_files"]
        .selectExpr("portal", "release_id", "true AS is_landed")
        .distinct()
    )
    items = (
        releases.union(registers)
        .distinct()
        .join(landed_releases, ["portal", "release_id"], "left")
    )
    return items.selectExpr(
        "portal", "'release' AS kind", "release_id AS item_id", "is_landed"
    )


def _build_page_items(pages: DataFrame) -> DataFrame:
    staff_ids = legislature.parse_roster_entries(pages).select("staff_id").distinct()
    staff_contracts = staff_ids.join(
        legislature.find_active_contracts(pages), "staff_id", "left"
    )
    items = staff_contracts.selectExpr(
        "stack(2, 'contracts', staff_id, 'payslip', contract_id) AS (kind, item_id)"
    )
    landed_pages = pages.selectExpr(
        "page_kind AS kind", "page_key AS item_id", "true AS is_landed"
    ).distinct()
    return items.dropna().distinct().join(landed_pages, ["kind", "item_id"], "left")


def _build_download_url(
    sources: Sequence[Source], templates: Mapping[str, str]
) -> Column:
    def build_source_url(source: Source) -> Column:
        release_template, register_template = (
            templates.get(name) for name in (source.name, f"{source.name} {REGISTER}")
        )
        return when(
            col("item_id") == REGISTER,
            _render_template(register_template or release_template),
        ).otherwise(_render_template(release_template))

    return select_by_key(
        col("portal"), {source.portal: build_source_url(source) for source in sources}
    ).cast("string")


def _render_template(template: str | None) -> Column:
    if template is None:
        return lit(None)
    parts = (
        (lit(text), expr(_TEMPLATE_FIELDS[name] if name else "''"))
        for text, name, _, _ in Formatter().parse(template)
    )
    return concat(*(part for pair in parts for part in pair))
