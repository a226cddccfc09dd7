"""Parse saved result pages from web searches for an agency's website."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    posexplode,
    regexp_replace,
    transform,
    when,
)

from payglass.functions import html
from payglass.functions.arrays import select_by_key
from payglass.functions.json import parse_json_array
from payglass.functions.text import extract_first_match

# Search engines in order of trust, named after their result format.
CITE_ENGINE, HEADING_ENGINE, JSON_ENGINE = 1, 2, 3

_URL_PATTERN = r"\Ahttps?://([^/?#]*+)([^?#]*+)"


def extract_result_urls(engine_no: Column, body: Column) -> Column:
    """Extract a page's result URLs in rank order. Ads and navigation links are excluded, as their markup differs."""
    markup = html.strip_non_content(body)
    heading_anchors = F.filter(
        html.extract_elements(markup, "a"),
        lambda anchor: html.contains_element(anchor, "h3"),
    )
    urls_by_engine = {
        CITE_ENGINE: transform(
            html.first_within_class(markup, "tptxt", "cite"), html.text_of
        ),
        HEADING_ENGINE: transform(
            heading_anchors, lambda anchor: html.get_attribute(anchor, "href")
        ),
        JSON_ENGINE: parse_json_array(body, "href string").href,
    }
    return F.filter(
        select_by_key(engine_no, urls_by_engine), lambda url: isnotnull(url)
    )


def extract_search_hits(pages_df: DataFrame) -> DataFrame:
    """Return one row per search result, with any ``www`` prefix stripped from the host."""
    url = col("url")
    hits_df = pages_df.select(
        "*",
        posexplode(extract_result_urls(col("engine_no"), col("page_body"))).alias(
            "pos", "url"
        ),
    )
    authority = extract_first_match(url, _URL_PATTERN, 1)
    host = when(
        col("engine_no") == JSON_ENGINE, regexp_replace(authority, r"\Awww\.", "")
    ).otherwise(regexp_replace(authority, r"\A[wW]{2,3}[0-9]*\.", ""))
    return hits_df.select(
        "search_id",
        expr("pos + 1 AS hit_rank"),
        "portal",
        "agency",
        "engine_no",
        url,
        host.alias("host"),
        extract_first_match(url, _URL_PATTERN, 2).alias("url_path"),
    )
