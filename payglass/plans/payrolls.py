"""Jobs that build one portal's payroll from its latest release, or backfill all portals from all landed releases."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, right

from payglass.analytics import screening
from payglass.cluster import run_concurrently, stage
from payglass.functions.arrays import look_up
from payglass.functions.dates import REPORTING_DATE
from payglass.operators.payroll import MANDATORY_COLUMNS
from payglass.plans.agencies import read_stored_dimension
from payglass.plans.refresh import UNCHANGED, refresh
from payglass.sources import catalog
from payglass.sources.files import find_unreadable_files
from payglass.sources.landing_folder import (
    LANDING_FOLDER,
    get_landed_files,
    list_downloads,
    read_landed,
)
from payglass.sources.layouts import REGISTER
from payglass.sources.source import (
    Source,
    get_layouts_by_portal,
    load_payrolls,
    register_source,
)
from payglass.sources.tables import Tables
from payglass.storage.store import SnapshotStore, open_store
from payglass.storage.table import OutputFolder

_RESULT_COLUMNS = ["release_id", *MANDATORY_COLUMNS]


def build_payroll(
    spark: SparkSession,
    input_dir: str,
    source: Source,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Load a source's latest release into the store and return its payroll.

    Other portals keep their snapshots, and an already loaded release is not reloaded. A release with unreadable
    files is not published, but its readable rows are still returned and ``SnapshotStore.problems`` reports what is
    missing. Exceptions from source-specific code are re-raised.
    """
    tables = Tables(spark, input_dir)
    store = open_store(tables, store_dir) if store_dir else SnapshotStore(spark)
    (run,) = refresh(
        tables,
        store,
        [source],
        as_of,
        read_stored_dimension(spark, store_dir),
        reload_seeded=True,
    )
    if run.error:
        raise run.error
    snapshot = (
        store.current[source.portal] if run.outcome == UNCHANGED else run.snapshot
    )
    return store.rows([snapshot] if snapshot else []).select(*_RESULT_COLUMNS)


def payroll_federal(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Load each federal pay system's latest complete ZIP release, joining pay to the staff register."""
    return build_payroll(spark, input_dir, catalog.FEDERAL, store_dir, as_of)


def payroll_es(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Load the ES portal's latest CSV of pay lines, summing recurring earnings per person."""
    return build_payroll(spark, input_dir, catalog.ES, store_dir, as_of)


def payroll_mg(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Load the CSV release named in the MG portal's page banner; occasional pay is added without uplift."""
    return build_payroll(spark, input_dir, catalog.MG, store_dir, as_of)


def payroll_sp(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Load the SP portal's latest CSV release, identified by the month names in its archive links."""
    return build_payroll(spark, input_dir, catalog.SP, store_dir, as_of)


def payroll_pe(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Load the latest active-staff CSV resource from the PE portal's open-data catalogue."""
    return build_payroll(spark, input_dir, catalog.PE, store_dir, as_of)


def payroll_pr(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Load the PR portal's latest available pay archive, joined to its undated staff register."""
    return build_payroll(spark, input_dir, catalog.PR, store_dir, as_of)


def payroll_pa(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Load all JSON pages of the latest month for which the PA portal's API has records."""
    return build_payroll(spark, input_dir, catalog.PA, store_dir, as_of)


def payroll_ms(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Load the latest month from the MS portal's API, falling back to earlier months on missing data but not on errors."""
    return build_payroll(spark, input_dir, catalog.MS, store_dir, as_of)


def payroll_ro(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Load active staff from the Excel release preselected on the RO portal's page."""
    return build_payroll(spark, input_dir, catalog.RO, store_dir, as_of)


def payroll_audit_court(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Load the latest month from the audit court's dump of pay lines."""
    return build_payroll(spark, input_dir, catalog.AUDIT_COURT, store_dir, as_of)


def payroll_state_court(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Load the state court's two latest ODS releases, summing credits by person and release."""
    return build_payroll(spark, input_dir, catalog.STATE_COURT, store_dir, as_of)


def payroll_legislature(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Load the payslip for each entry in the legislature's roster, using the same month for all entries."""
    return build_payroll(spark, input_dir, catalog.LEGISLATURE, store_dir, as_of)


def payroll_custom_portal(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
    portal: str = catalog.COMPANY.portal,
) -> DataFrame:
    """Register a listed portal whose CSV files already have the five payroll columns, and load its latest release."""
    portal_row = (
        Tables(spark, input_dir)["portals"].filter(col("portal") == portal).first()
    )
    if portal_row is None:
        return SnapshotStore(spark, store_dir).rows([]).select(*_RESULT_COLUMNS)
    source = register_source(
        jurisdiction=portal_row.jurisdiction,
        portal=portal,
        portal_url=portal_row.portal_url,
        pick=catalog.pick_greatest_landed,
        load=catalog.load_as_published,
        layout=catalog.COMPANY.layout,
    )
    return build_payroll(spark, input_dir, source, store_dir, as_of)


def backfill_all_releases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sources: Sequence[Source] = catalog.SOURCES,
) -> DataFrame:
    """Normalise every landed release into the ``payroll`` table, partitioned by portal and release.

    A rerun overwrites only the partitions of the releases in the input. Unreadable files are listed in
    ``quarantine`` and the rest of their release still loads.
    """
    tables = Tables(spark, input_dir)
    return _overwrite_releases(
        OutputFolder(spark, output_dir),
        get_landed_files(tables, get_layouts_by_portal(sources)),
        tables,
        sources,
    )


def load_landing_folder(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    charset: str = "UTF-8",
    sources: Sequence[Source] = catalog.SOURCES,
) -> DataFrame:
    """Load downloaded files of any size from ``<landing_dir>/<portal>/<release id>/`` into the ``payroll`` table.

    ``landing_dir`` defaults to ``landing`` in the input folder, and its CSV files are decoded with ``charset``.
    Only the ``agencies`` and ``portals`` input tables are read. Large files are split across tasks, so they can far
    exceed the 2 GB limit on a single ``release_files`` value. Output rows, reruns and ``quarantine`` behave as in
    ``backfill_all_releases``, except that the quarantine also includes each file's path.
    """
    downloads = list_downloads(
        spark,
        landing_dir or f"{input_dir}/{LANDING_FOLDER}",
        get_layouts_by_portal(sources),
        charset,
    )
    return _overwrite_releases(
        OutputFolder(spark, output_dir), downloads, Tables(spark, input_dir), sources
    )


def screen_releases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_kept_share: float = 0.5,
    max_pay_shift: float = 0.25,
    sources: Sequence[Source] = catalog.SOURCES,
) -> DataFrame:
    """Compare each landed release's staff and pay with the previous release to detect anomalies before it is used.

    A release is held if it is empty, retains less than ``min_kept_share`` of the staff, or shifts the pay
    distribution by more than ``max_pay_shift``. Held releases are written with their reasons to ``held_releases``,
    and unreadable files to ``quarantine``.
    """
    tables = Tables(spark, input_dir)
    outputs = OutputFolder(spark, output_dir)
    layouts = get_layouts_by_portal(sources)
    landed_files = get_landed_files(tables, layouts).filter(
        col("portal").isin(list(layouts))
    )
    series_suffix_length = look_up(
        col("portal"), {source.portal: source.series_chars for source in sources}
    ).cast("int")
    payroll_files = landed_files.filter(col("release_id") != REGISTER)
    records, releases = run_concurrently(
        spark,
        [
            lambda: read_landed(landed_files, layouts),
            lambda: stage(
                screening.with_previous_release(
                    payroll_files, right("release_id", series_suffix_length)
                )
            ),
        ],
    )
    metrics = screening.compare_with_previous_release(
        releases, stage(load_payrolls(sources, tables, records))
    )
    screened = stage(
        screening.with_hold_reasons(metrics, min_kept_share, max_pay_shift)
    )
    outputs.table("held_releases").overwrite(screened.filter("is_held").drop("is_held"))
    outputs.table("quarantine").overwrite(find_unreadable_files(records.rows))
    return screened.drop("reasons")


def _overwrite_releases(
    outputs: OutputFolder, files: DataFrame, tables: Tables, sources: Sequence[Source]
) -> DataFrame:
    """Overwrite the payroll partitions of the releases in ``files`` and quarantine unreadable files."""
    records = read_landed(files, get_layouts_by_portal(sources))
    payroll_table, unreadable_files = outputs.table(
        "payroll", "portal", "release_id"
    ), find_unreadable_files(records.rows)
    if "path" in files.columns:
        unreadable_files = unreadable_files.join(
            files.select("file_id", "path"), "file_id"
        )
    run_concurrently(
        tables.spark,
        [
            lambda: payroll_table.replace(
                load_payrolls(sources, tables, records),
                payroll_table.partitions_of(files),
            ),
            lambda: outputs.table("quarantine").overwrite(unreadable_files),
        ],
    )
    return payroll_table.read()
