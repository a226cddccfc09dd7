"""Jobs that look up pay by email address and report on the results."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from payglass.analytics import lookups
from payglass.cluster import run_concurrently, materialize_with_metrics
from payglass.functions.dates import REPORTING_DATE
from payglass.operators.agencies import COUNTRY_SUFFIX
from payglass.operators.matching import (
    address_size_aggregates,
    collect_portal_names,
    format_matches,
    route_to_portals,
    with_key_hashes,
)
from payglass.plans.agencies import merge_resolved_agencies, read_stored_dimension
from payglass.plans.refresh import refresh
from payglass.sources.catalog import SOURCES
from payglass.sources.source import Source, get_registered_portals
from payglass.sources.tables import Tables
from payglass.storage.name_index import NameIndex, PayrollSearch
from payglass.storage.store import open_store, read_snapshot_history
from payglass.storage.table import OutputFolder

_log = logging.getLogger(__name__)


def lookup_pay(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    addresses: DataFrame | None = None,
) -> DataFrame:
    """Return the current payroll rows matching each distinct ``email`` in ``addresses`` (all requests by default).

    Invalid and unrouted addresses match nothing. Their counts are logged and, if ``output_dir`` is set, they are
    written to its ``rejected_addresses`` table. Snapshots indexed by ``index_payroll_store`` are not scanned.
    """
    tables = Tables(spark, input_dir)
    payroll = build_payroll_search(tables, store_dir)
    requests = tables["lookup_requests"] if addresses is None else addresses
    return _ValidatedAddresses(requests, payroll.portals, output_dir).look_up(payroll)


def index_and_lookup_pay(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    addresses: DataFrame | None = None,
) -> DataFrame:
    """Index any unindexed snapshots, then run ``lookup_pay``. Repeated lookups reuse the indexed join keys."""
    store = open_store(Tables(spark, input_dir), store_dir)
    NameIndex(store).update()
    return lookup_pay(spark, input_dir, store.folder.path, output_dir, addresses)


def refresh_and_lookup_pay(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    addresses: DataFrame | None = None,
    as_of: datetime = REPORTING_DATE,
    sources: Sequence[Source] = SOURCES,
    country_suffix: str = COUNTRY_SUFFIX,
) -> DataFrame:
    """Run the full pipeline: resolve new agencies, refresh the portals the addresses route to, then look up pay.

    If a load fails, lookups fall back to the previous snapshot. Agency searches prefer hosts ending in ``country_suffix``.
    """
    tables = Tables(spark, input_dir)
    store = open_store(tables, store_dir)
    portals = get_registered_portals(tables, sources)
    portal_names = collect_portal_names(portals)
    requests = tables["lookup_requests"] if addresses is None else addresses
    validated_addresses, _ = run_concurrently(
        spark,
        [
            lambda: _ValidatedAddresses(requests, portal_names, output_dir),
            lambda: merge_resolved_agencies(tables, store.folder.path, country_suffix),
        ],
    )
    sources_to_refresh = [
        source
        for source in sources
        if source.portal in validated_addresses.portals_reached
    ]
    agencies = read_stored_dimension(spark, store.folder.path)
    refresh(tables, store, sources_to_refresh, as_of, agencies, portals)
    return validated_addresses.look_up(PayrollSearch(store, portal_names))


def export_matches_json(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the ``matches`` JSON table with the lookup results and return its contents.

    Each run writes a new folder. Callers can get the current one from ``exported_matches_folder``.
    """
    matches = lookup_pay(spark, input_dir, store_dir, output_dir)
    records = matches.selectExpr(
        "agency AS orgao", "staff_name AS nome", "monthly_pay AS valor", "email"
    )
    export_table = (
        OutputFolder(spark, output_dir)
        .table("matches", file_format="json")
        .overwrite(records)
    )
    _log.info("the export is in %s", *export_table.folders())
    return export_table.read()


def exported_matches_folder(spark: SparkSession, output_dir: str) -> str | None:
    """Return the folder containing only the latest export's JSON files, or None if nothing has been exported."""
    return next(
        iter(
            OutputFolder(spark, output_dir)
            .table("matches", file_format="json")
            .folders()
        ),
        None,
    )


def route_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate and parse each requested address and route it to the most specific portal."""
    tables = Tables(spark, input_dir)
    return route_to_portals(
        tables["lookup_requests"].select("email").dropna().distinct(),
        collect_portal_names(tables["portals"]),
    )


def lookup_outcomes_by_host(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the addresses per email host that match zero, one or multiple payroll rows."""
    tables = Tables(spark, input_dir)
    payroll = build_payroll_search(tables, store_dir)
    requests = tables["lookup_requests"]
    return lookups.count_outcomes_by_host(
        requests, payroll.lookup(requests), payroll.portals
    )


def lookup_pay_as_of(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match each request against the snapshot that was current at request time, using its index if available."""
    tables = Tables(spark, input_dir)
    snapshots, snapshot_rows = read_snapshot_history(tables, store_dir)
    payroll = PayrollSearch(
        open_store(tables, store_dir), collect_portal_names(tables["portals"])
    )
    match_fn = partial(payroll.match_in_history, rows=snapshot_rows)
    return lookups.resolve_requests_as_of(
        tables["lookup_requests"], payroll.portals, snapshots, match_fn
    )


def index_and_lookup_pay_as_of(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Index each current and historical snapshot once, then run ``lookup_pay_as_of``. Suits frequent as-of queries."""
    store = open_store(Tables(spark, input_dir), store_dir)
    NameIndex(store).update(store.all_snapshots())
    return lookup_pay_as_of(spark, input_dir, store.folder.path)


def suggest_unmatched_addresses(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Suggest up to three payroll names for each address left unmatched by an accent, a typo or the wrong host."""
    tables = Tables(spark, input_dir)
    payroll = build_payroll_search(tables, store_dir)
    requests = tables["lookup_requests"]
    return lookups.suggest_names(
        requests, payroll.portals, payroll.store.rows(), match=payroll.match_keyed
    )


def frequent_lookup_addresses(
    spark: SparkSession, input_dir: str, one_in: int = 200
) -> DataFrame:
    """Find addresses that account for at least ``1 / one_in`` of all requests, as candidates for caching."""
    return lookups.find_frequent_addresses(
        Tables(spark, input_dir)["lookup_requests"], one_in
    )


def build_payroll_search(tables: Tables, store_dir: str | None) -> PayrollSearch:
    """Build a search over the store that routes to the listed portals and any published programmatically."""
    listed_portals, store = run_concurrently(
        tables.spark,
        [
            lambda: collect_portal_names(tables["portals"]),
            lambda: open_store(tables, store_dir),
        ],
    )
    published_portals = [
        portal for portal, snapshot in store.current.items() if snapshot.folder
    ]
    return PayrollSearch(store, sorted({*listed_portals, *published_portals}))


class _ValidatedAddresses:
    """Deduplicated addresses, routed and ready for matching. Invalid and unrouted addresses are reported."""

    def __init__(
        self, addresses: DataFrame, portals: Sequence[str], output_dir: str | None
    ):
        routed = route_to_portals(
            addresses.select("email").distinct(), portals
        ).selectExpr(
            "email",
            "if(is_valid, portal, NULL) AS portal",
            "CASE WHEN NOT is_valid THEN 'invalid' WHEN portal IS NULL THEN 'unrouted' END AS problem",
        )
        self._keyed, metrics = materialize_with_metrics(
            with_key_hashes(routed, "portal"),
            invalid=expr("count(if(problem = 'invalid', 1, NULL))"),
            unrouted=expr("count(if(problem = 'unrouted', 1, NULL))"),
            portals=collect_set("portal"),
            **address_size_aggregates(),
        )
        self.portals_reached = set(metrics["portals"])
        self._volume = metrics
        if metrics["invalid"] or metrics["unrouted"]:
            _log.warning(
                "%d addresses are invalid and %d have no portal",
                metrics["invalid"],
                metrics["unrouted"],
            )
        if output_dir:
            rejected = self._keyed.filter("problem IS NOT NULL").select(
                "email", "problem"
            )
            OutputFolder(addresses.sparkSession, output_dir).table(
                "rejected_addresses"
            ).overwrite(rejected)

    def look_up(self, payroll: PayrollSearch) -> DataFrame:
        """Return the ``payroll`` rows that match the valid, routed addresses."""
        return format_matches(
            payroll.match_keyed(self._keyed.filter("problem IS NULL"), self._volume)
        )
