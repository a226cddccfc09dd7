"""Extract the available releases from a portal's saved pages.

A *listing parser* takes a page body and returns the releases listed on the page, newest first, as an array of
``(pay_month, release_id)``. Parsers are row-level expressions, so they need no shuffle and also work on streams.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    col,
    concat,
    date_format,
    explode,
    expr,
    isnotnull,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from payglass.cluster import collect_bounded
from payglass.functions import html
from payglass.functions.arrays import select_by_key, first_where, let
from payglass.functions.dates import (
    MONTH_NAMES,
    parse_month,
    parse_named_month,
    slashed_month,
)
from payglass.functions.json import (
    is_json,
    extract_json_fields,
    parse_json_array,
    parse_json,
)
from payglass.functions.text import (
    extract_first_match,
    fold_case_and_accents,
    last_segment,
    extract_all_matches,
    strip,
)
from payglass.operators.versions import get_latest_records
from payglass.sources.tables import Tables

ListingParser = Callable[[Column], Column]

_SUCCESSFUL_LISTING = "page_kind = 'listing' AND http_status = 200"

# Patterns and labels that identify releases in the portals' links, banners and scripts.
_CSV_TITLE = r"Remuneracoes-([0-9]{2})_([0-9]{4})\.csv"
_ARCHIVE_HREF = rf"remuneracao_({'|'.join(MONTH_NAMES)})_([0-9]{{4}})\.rar"
_CATALOGUE_TITLE = "Remuneração ativos"
_CATALOGUE_MONTH = r"([0-9]{2})/([0-9]{4})\z"
_ANNEX_HREF = r"(?s)ANEXO-VIII_([0-9]{4})([0-9]{2})_.*\.ods"
_PERIOD_BANNER_PATTERN = r"(?U)(?i:<strong>)Período:(?i:</strong>)\s*(\w+)/([0-9]{4})"
_SCRIPT_ENTRY_PATTERN = r"(?s)arquivos\.push\((\{.*?\})\);"
_CANDIDATE_ORIGIN = "Servidores_SIAPE"
_DOWNLOAD_TEXT = "Baixar"


def extract_links(body: Column) -> Column:
    """Extract a page's anchors, in document order, as ``(href, title, link_text, is_csv)``."""

    def decode_anchor(anchor: Column) -> Column:
        raw_fields = array(
            html.get_raw_attribute(anchor, "href"),
            html.get_raw_attribute(anchor, "title"),
            html.extract_raw_text(anchor),
        )
        return html.unescape_all(
            concat(raw_fields, html.extract_raw_attributes(anchor, "data-format"))
        )

    return transform(
        transform(
            html.extract_elements(html.strip_non_content(body), "a"), decode_anchor
        ),
        lambda fields: struct(
            fields[0].alias("href"),
            fields[1].alias("title"),
            strip(fields[2]).alias("link_text"),
            array_contains(F.slice(fields, 4, size(fields)), "csv").alias("is_csv"),
        ),
    )


def titled_csv_links(body: Column) -> Column:
    """Parse the latest release from anchors whose title matches a monthly CSV file name."""
    return _select_latest_releases(
        body,
        is_release=lambda link: link.title.rlike(_CSV_TITLE),
        month=lambda link: _extract_month(link.title, _CSV_TITLE, year=2, month=1),
    )


def named_archive_links(body: Column) -> Column:
    """Parse the latest release from links to archives named by month. The anchor text is the release id."""

    def parse_href_month(href: Column) -> Column:
        return parse_named_month(
            extract_first_match(href, _ARCHIVE_HREF, 2),
            extract_first_match(href, _ARCHIVE_HREF, 1),
        )

    return _select_latest_releases(
        body,
        is_release=lambda link: fold_case_and_accents(link.href).rlike(_ARCHIVE_HREF),
        month=lambda link: let(fold_case_and_accents(link.href), parse_href_month),
        release_id=lambda link: link.link_text,
    )


def catalogue_links(body: Column) -> Column:
    """Parse the latest release from the active-staff CSV resources in an open-data catalogue."""
    return _select_latest_releases(
        body,
        is_release=_is_catalogue_release,
        month=lambda link: _extract_month(
            link.title, _CATALOGUE_MONTH, year=2, month=1
        ),
    )


def annex_links(body: Column) -> Column:
    """Parse the two latest releases from links to monthly ODS annexes."""
    return _select_latest_releases(
        body,
        is_release=lambda link: link.href.rlike(_ANNEX_HREF),
        month=lambda link: _extract_month(link.href, _ANNEX_HREF, year=1, month=2),
        count=2,
    )


def period_banner(body: Column) -> Column:
    """Parse the release from the month in the page's first period banner."""
    banners = extract_all_matches(
        html.strip_non_content(body), r"(?i)<strong>[^<]*+</strong>[^<]*+", 0
    )
    month = let(
        html.unescape(array_join(banners, "")),
        lambda text: parse_named_month(
            extract_first_match(text, _PERIOD_BANNER_PATTERN, 2),
            extract_first_match(text, _PERIOD_BANNER_PATTERN, 1),
        ),
    )
    return _month_to_releases(month, "MMyy")


def preselected_month(body: Column) -> Column:
    """Parse the release from the year and month preselected in the page's search form."""

    def parse_selected_month(selects: Column) -> Column:
        year = html.text_of(_get_selected_option(selects, "Ano"))
        return parse_month(
            year, html.get_attribute(_get_selected_option(selects, "MesFinal"), "value")
        )

    return _month_to_releases(
        let(
            html.extract_elements(html.strip_non_content(body), "select"),
            parse_selected_month,
        ),
        "yyyy-MM",
    )


def api_records(body: Column) -> Column:
    """Parse the latest release from the records of an API response, comparing months as dates rather than strings."""
    records = parse_json_array(
        parse_json(body, "result struct<records: string>").result.records,
        "Competencia string",
    )
    return _month_to_releases(
        array_max(transform(records, lambda record: slashed_month(record.Competencia))),
        "MM/yyyy",
    )


def filter_successful_listings(pages: DataFrame, *portals: str) -> DataFrame:
    """Return the given portals' listing pages with HTTP status 200."""
    return pages.filter(_SUCCESSFUL_LISTING).filter(col("portal").isin(*portals))


def get_latest_listing(tables: Tables, portal: str) -> DataFrame:
    """Return a portal's latest successful listing. One scan, which skips page bodies, finds the ids for all portals."""
    page_id = tables.once(_get_latest_listing_ids).get(portal)
    return tables["portal_pages"].filter(col("page_id") == page_id)


def extract_ranked_releases(
    listings: DataFrame, parsers: Mapping[str, ListingParser]
) -> DataFrame:
    """Parse each listing with its portal's parser and return one row per release, ranked newest first."""
    releases = listings.select("page_id", "portal", posexplode(_read(parsers)))
    return releases.selectExpr("page_id", "pos + 1 AS release_rank", "portal", "col.*")


def extract_release_ids(
    listings: DataFrame, parsers: Mapping[str, ListingParser]
) -> DataFrame:
    """Return one row per listing and distinct release id."""
    release_ids = listings.select(
        "portal", "fetched_at", explode(array_distinct(_read(parsers).release_id))
    )
    return release_ids.withColumnRenamed("col", "release_id").filter(
        "release_id IS NOT NULL"
    )


def explode_anchors(pages: DataFrame) -> DataFrame:
    """Return one row per anchor on each page."""
    anchors = pages.select("page_id", posexplode(extract_links(col("page_body"))))
    return anchors.selectExpr("page_id", "pos + 1 AS link_no", "col.*")


def extract_script_releases(pages: DataFrame) -> DataFrame:
    """Extract the release records that page scripts push onto a list. Malformed ones leave gaps in ``entry_no``."""
    entries = pages.select(
        "page_id",
        posexplode(extract_all_matches(col("page_body"), _SCRIPT_ENTRY_PATTERN)),
    )
    records = entries.filter(is_json(col("col"))).withColumn(
        "record",
        extract_json_fields(col("col"), "ano string, mes string, origem string"),
    )
    return records.withColumn(
        "pay_month", parse_month(col("record.ano"), col("record.mes"))
    ).selectExpr(
        "page_id",
        "pos + 1 AS entry_no",
        "record.origem AS origin",
        "pay_month",
        f"record.origem <=> '{_CANDIDATE_ORIGIN}' AND pay_month IS NOT NULL AS is_candidate",
    )


def download_links(pages: DataFrame, portal: str) -> DataFrame:
    """Left join every release that a catalogue has ever listed to its latest resource page and download link."""
    links = filter_successful_listings(pages, portal).select(
        explode(extract_links(col("page_body"))).alias("link")
    )
    releases = links.filter(_is_catalogue_release(col("link"))).select(
        last_segment(col("link.href")).alias("release_id")
    )
    resources = pages.filter("page_kind = 'resource' AND http_status = 200").filter(
        col("portal") == portal
    )
    latest_resources = get_latest_records(
        resources.withColumn("release_id", last_segment(col("page_url"))),
        ["release_id"],
        ["fetched_at", "page_id"],
    )
    download_link = first_where(
        extract_links(col("page_body")),
        lambda link: link.link_text.contains(_DOWNLOAD_TEXT),
    )
    downloads = latest_resources.select(
        "release_id", "page_id", download_link.href.alias("download_url")
    )
    return releases.dropna().distinct().join(downloads, "release_id", "left")


def _get_latest_listing_ids(tables: Tables) -> dict[str, int]:
    by_portal = tables["portal_pages"].filter(_SUCCESSFUL_LISTING).groupBy("portal")
    return dict(
        collect_bounded(
            by_portal.agg(expr("max(struct(fetched_at, page_id)).page_id")), "portals"
        )
    )


def _read(parsers: Mapping[str, ListingParser]) -> Column:
    return select_by_key(
        col("portal"),
        {portal: parser(col("page_body")) for portal, parser in parsers.items()},
    )


def _select_latest_releases(
    body: Column,
    is_release: Callable[[Column], Column],
    month: Callable[[Column], Column],
    release_id: Callable[[Column], Column] = lambda link: last_segment(link.href),
    count: int = 1,
) -> Column:
    """Return the latest ``count`` releases, or null if there are fewer. Undated ones rank last; ties keep page order."""
    releases = transform(
        F.filter(extract_links(body), is_release),
        lambda link, index: struct(
            month(link).alias("pay_month"), -index, release_id(link).alias("release_id")
        ),
    )
    latest = transform(
        F.slice(sort_array(releases, asc=False), 1, count),
        lambda release: struct(
            release.pay_month.alias("pay_month"), release.release_id.alias("release_id")
        ),
    )
    return let(latest, lambda selected: when(size(selected) == count, selected))


def _is_catalogue_release(link: Column) -> Column:
    return link.is_csv & link.title.startswith(_CATALOGUE_TITLE)


def _extract_month(text: Column, pattern: str, year: int, month: int) -> Column:
    return parse_month(
        extract_first_match(text, pattern, year),
        extract_first_match(text, pattern, month),
    )


def _get_selected_option(selects: Column, select_id: str) -> Column:
    select = first_where(
        selects, lambda element: html.get_attribute(element, "id") == select_id
    )
    options = html.extract_elements(select, "option")
    return first_where(
        options, lambda option: isnotnull(html.get_raw_attribute(option, "selected"))
    )


def _month_to_releases(month: Column, id_format: str) -> Column:
    return transform(
        array(month),
        lambda pay_month: struct(
            pay_month.alias("pay_month"),
            date_format(pay_month, id_format).alias("release_id"),
        ),
    )
