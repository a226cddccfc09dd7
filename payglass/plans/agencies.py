"""Maintain the agency dimension: find missing agencies, add them from saved searches and detect domain drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from payglass.cluster import materialize_with_metrics, repartition_for_parallelism
from payglass.operators import agencies
from payglass.operators.agencies import COUNTRY_SUFFIX
from payglass.sources import files, searches
from payglass.sources.catalog import LAYOUTS
from payglass.sources.tables import Tables
from payglass.storage.store import open_store
from payglass.storage.table import OutputFolder

_DIMENSION_TABLE = "agencies"


def search_hits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the ranked result URLs and their hosts from all saved searches."""
    return searches.extract_search_hits(
        repartition_for_parallelism(
            Tables(spark, input_dir)["search_pages"], "search_id"
        )
    )


def unresolved_agencies(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the agencies in the pay lines that are missing from the dimension, with a search query for each."""
    tables = Tables(spark, input_dir)
    return agencies.find_unresolved_agencies(
        tables["pay_lines"], read_current_dimension(tables, store_dir)
    )


def release_agencies(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the agencies in each landed release, with their domain if known and a search query otherwise."""
    tables = Tables(spark, input_dir)
    agency_layouts = {
        portal: layout
        for portal, layout in LAYOUTS.items()
        if any("agency" in part.fields for part in layout.parts.values())
    }
    records = files.read_records(
        files.filter_current_files(tables["release_files"]), agency_layouts
    )
    return agencies.compute_domain_coverage(
        files.extract_agency_names(records, agency_layouts),
        read_current_dimension(tables, store_dir),
    )


def agency_domain_drift(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    country_suffix: str = COUNTRY_SUFFIX,
) -> DataFrame:
    """Find known agencies whose searches now resolve to a different domain, which an insert-only merge would miss."""
    tables = Tables(spark, input_dir)
    payroll = open_store(tables, store_dir).rows()
    return agencies.detect_domain_drift(
        read_current_dimension(tables, store_dir),
        tables["search_pages"],
        payroll,
        country_suffix,
    )


def extend_agencies(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    country_suffix: str = COUNTRY_SUFFIX,
) -> DataFrame:
    """Insert newly resolved agencies into the store's dimension, export it as JSON and return it."""
    outputs = OutputFolder(spark, store_dir)
    merged = merge_resolved_agencies(
        Tables(spark, input_dir), outputs.folder, country_suffix
    )
    export = merged.selectExpr(
        "agency AS nome",
        "agency_domain AS dominio",
        "acronym AS sigla",
        "portal AS tld",
    )
    outputs.table("agencies_json", file_format="json").overwrite(export)
    return merged


def read_stored_dimension(
    spark: SparkSession, store_dir: str | None
) -> DataFrame | None:
    """Read the store's agency dimension, or return ``None`` if it has never been extended."""
    dimension_table = OutputFolder(spark, store_dir).table(_DIMENSION_TABLE)
    return dimension_table.read() if dimension_table.exists else None


def read_current_dimension(tables: Tables, store_dir: str | None) -> DataFrame:
    """Read the store's agency dimension, falling back to the input table."""
    stored_dimension = read_stored_dimension(tables.spark, store_dir)
    return tables["agencies"] if stored_dimension is None else stored_dimension


def merge_resolved_agencies(
    tables: Tables, store_dir: str, country_suffix: str = COUNTRY_SUFFIX
) -> DataFrame:
    """Append agencies resolved from searches to the store's dimension. Return all its rows with an ``is_new`` flag."""
    dimension_table = OutputFolder(tables.spark, store_dir).table(_DIMENSION_TABLE)
    known_agencies = (
        dimension_table.read() if dimension_table.exists else tables["agencies"]
    )
    new_agencies, metrics = materialize_with_metrics(
        agencies.resolve_new_agencies(
            known_agencies, tables["search_pages"], country_suffix
        ),
        n_rows=expr("count(*)"),
    )
    if not dimension_table.exists:
        dimension_table.append(known_agencies.unionByName(new_agencies))
    elif metrics["n_rows"]:
        dimension_table.append(new_agencies)
    return known_agencies.selectExpr("*", "false AS is_new").unionByName(
        new_agencies.selectExpr("*", "true AS is_new")
    )
