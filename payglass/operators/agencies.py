"""The agency dimension, which maps a portal's agency names to acronyms and internet domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    lit,
    replace,
    translate,
    upper,
    when,
)

from payglass.functions.text import without_accents
from payglass.operators.versions import get_latest_records
from payglass.sources import searches

AGENCY_KEY = ["portal", "agency"]
COUNTRY_SUFFIX = ".test"


def resolve_agency_domains(
    search_pages: DataFrame, country_suffix: str = COUNTRY_SUFFIX
) -> DataFrame:
    """Resolve each agency's domain from its latest search results.

    Picks the top-ranked host ending in ``country_suffix`` from the highest-priority engine that has one.
    The last engine's top hit is accepted regardless of its suffix.
    """
    search_key = [*AGENCY_KEY, "engine_no"]
    hits = searches.extract_search_hits(
        get_latest_records(search_pages, search_key, ["fetched_at", "search_id"])
    )
    is_usable = when(
        col("engine_no") == searches.JSON_ENGINE,
        expr("hit_rank = 1 AND host IS NOT NULL"),
    )
    usable_hits = hits.filter(is_usable.otherwise(col("host").endswith(country_suffix)))
    return usable_hits.groupBy(*AGENCY_KEY).agg(
        expr("min_by(host, struct(engine_no, hit_rank)) AS agency_domain")
    )


def resolve_new_agencies(
    agencies: DataFrame, search_pages: DataFrame, country_suffix: str = COUNTRY_SUFFIX
) -> DataFrame:
    """Build dimension rows for searched agencies missing from ``agencies``. Failures yield no row, so are retried."""
    new_searches = search_pages.join(agencies, AGENCY_KEY, "left_anti")
    acronym_expr = "substring_index(replace(agency_domain, portal), '.', 1) AS acronym"
    return resolve_agency_domains(new_searches, country_suffix).selectExpr(
        *AGENCY_KEY, acronym_expr, "agency_domain"
    )


def find_unresolved_agencies(rows: DataFrame, agencies: DataFrame) -> DataFrame:
    """Return agencies in ``rows`` missing from the dimension, with affected line and name counts and a search query."""
    grouped = rows.filter("agency IS NOT NULL").groupBy(*AGENCY_KEY)
    counts = grouped.agg(
        expr("count(*) AS n_lines"), expr("count(DISTINCT staff_name) AS n_names")
    )
    unresolved = counts.join(agencies, AGENCY_KEY, "left_anti").withColumns(
        {
            "search_text": search_text(col("agency"), col("portal")),
            "spelling": _normalize_agency_name(),
        }
    )
    known_names = agencies.groupBy(
        "portal", _normalize_agency_name().alias("spelling")
    ).agg(expr("min(agency) AS known_as"))
    return unresolved.join(known_names, ["portal", "spelling"], "left").drop("spelling")


def compute_domain_coverage(rows: DataFrame, agencies: DataFrame) -> DataFrame:
    """Return each release's distinct agencies with their row count and domain, or a search query if unresolved."""
    counts = (
        rows.filter("agency IS NOT NULL")
        .groupBy(*AGENCY_KEY, "release_id")
        .agg(expr("count(*) AS n_rows"))
    )
    search_query = when(
        isnull("agency_domain"), search_text(col("agency"), col("portal"))
    )
    return counts.join(agencies, AGENCY_KEY, "left").select(
        "portal",
        "release_id",
        "agency",
        "n_rows",
        "agency_domain",
        search_query.alias("search_text"),
    )


def search_text(agency: Column, portal: Column) -> Column:
    """Build a web search query: add a space after each dot, remove quotes, append the portal and encode spaces."""
    cleaned_name = translate(replace(agency, lit("."), lit(". ")), '"', " ")
    return replace(concat(cleaned_name, lit(" "), portal), lit(" "), lit("%20"))


def detect_domain_drift(
    agencies: DataFrame,
    search_pages: DataFrame,
    payroll: DataFrame,
    country_suffix: str = COUNTRY_SUFFIX,
) -> DataFrame:
    """Return known agencies that now resolve to a different domain, with the number of payroll rows affected."""
    known_searches = search_pages.join(agencies, AGENCY_KEY, "left_semi")
    resolved = resolve_agency_domains(known_searches, country_suffix).withColumnRenamed(
        "agency_domain", "found_domain"
    )
    stored = agencies.selectExpr(*AGENCY_KEY, "agency_domain AS stored_domain")
    drifted = stored.join(resolved, AGENCY_KEY).filter(
        "lower(stored_domain) != lower(found_domain)"
    )
    row_counts = payroll.groupBy(*AGENCY_KEY).agg(expr("count(*) AS n_rows"))
    return drifted.join(row_counts, AGENCY_KEY, "left").fillna({"n_rows": 0})


def _normalize_agency_name() -> Column:
    return replace(without_accents(upper("agency")), lit(" "))
