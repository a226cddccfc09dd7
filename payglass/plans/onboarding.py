"""Jobs that infer layouts for and onboard portals without a dedicated loader."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from payglass.cluster import collect_bounded, run_concurrently, stage
from payglass.functions.dates import REPORTING_DATE
from payglass.learning.layouts import infer_layouts
from payglass.operators import onboarding
from payglass.operators.payroll import MANDATORY_COLUMNS
from payglass.sources.catalog import LAYOUTS
from payglass.sources.files import filter_current_files
from payglass.sources.pools import DEFAULT_LAYOUT, NamedRows, read_named_rows
from payglass.sources.tables import Tables
from payglass.storage.name_index import NameIndex
from payglass.storage.store import SnapshotStore, open_store
from payglass.storage.table import OutputFolder


def infer_portal_layout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer from their values which of a portal's columns or JSON keys hold the name, agency, label, flag and pay.

    The current files of all releases are grouped by portal and ``table_kind`` (``pay`` or ``register``). Portals in
    ``new_portal_files`` are flagged ``is_new``. For the rest, ``configured_column`` is returned alongside
    ``inferred_column``; a mismatch indicates possible schema drift.
    """
    return _infer_column_roles(Tables(spark, input_dir))[0]


def onboard_new_portals(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    as_of: datetime = REPORTING_DATE,
) -> DataFrame:
    """Load and publish the latest release of each portal in ``new_portal_files`` using its inferred column mapping.

    Each portal's rows become a snapshot identified by the release, replacing those of any earlier run. The ``layouts``
    table records the columns and decimal separator used, for review. ``problems`` lists unreadable files (the rest of
    the release still loads) and portals with no name or pay column (skipped without affecting other portals).
    """
    tables = Tables(spark, input_dir)
    outputs = OutputFolder(spark, output_dir)
    inferred_roles, new_records = _infer_column_roles(tables)
    latest_releases = (
        _read_new_portal_files(tables)
        .groupBy("portal")
        .agg(F.max("release_id").alias("release_id"))
    )
    mappings = stage(
        latest_releases.join(
            onboarding.pivot_roles_by_portal(inferred_roles.filter("is_new")),
            "portal",
            "left",
        )
    )
    cells = stage(onboarding.extract_role_cells(new_records.rows, mappings))
    layouts = (
        outputs.table("layouts")
        .overwrite(
            mappings.join(onboarding.infer_decimal_marks(cells), "portal", "left")
        )
        .read()
    )

    problem_expr = "CASE WHEN name_column IS NULL THEN 'no name column' WHEN pay_column IS NULL THEN 'no pay column' END"
    invalid_layouts = layouts.selectExpr(
        "portal", "release_id", f"{problem_expr} AS problem"
    ).dropna()
    outputs.table("problems").overwrite(
        new_records.unreadable.unionByName(invalid_layouts, allowMissingColumns=True)
    )

    store = open_store(tables, store_dir) if store_dir else SnapshotStore(spark)
    valid_layouts = collect_bounded(
        layouts.filter("decimal_mark IS NOT NULL"), "new portals"
    )
    payroll = onboarding.build_initial_payroll(
        cells.join(layouts.select("portal", "decimal_mark"), "portal")
    )
    written = store.write(
        payroll,
        [
            store.new_snapshot(row.portal, [row.release_id], as_of)
            for row in valid_layouts
        ],
    )
    store.publish(written)
    NameIndex(store).keep_up()
    return store.rows(written).select("portal", "release_id", *MANDATORY_COLUMNS)


def _read_new_portal_files(tables: Tables) -> DataFrame:
    return (
        tables["new_portal_files"]
        if tables.has("new_portal_files")
        else tables["release_files"].filter("false")
    )


def _infer_column_roles(tables: Tables) -> tuple[DataFrame, NamedRows]:
    """Return the inferred column roles for every portal and table kind, and the rows of the new portals."""
    known_records, new_records = run_concurrently(
        tables.spark,
        [
            lambda: read_named_rows(
                filter_current_files(tables["release_files"]), LAYOUTS
            ),
            lambda: read_named_rows(
                filter_current_files(_read_new_portal_files(tables)), {}, DEFAULT_LAYOUT
            ),
        ],
    )
    rows = known_records.rows.withColumn("is_new", lit(False)).union(
        new_records.rows.withColumn("is_new", lit(True))
    )
    return infer_layouts(rows, LAYOUTS), new_records
