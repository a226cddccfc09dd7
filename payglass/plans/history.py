"""Jobs that clean and audit the pay line archive and maintain history tables derived from it."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
)

from payglass.analytics import audits, careers, trends
from payglass.cluster import run_concurrently, stage, compute_num_partitions
from payglass.functions.dates import utc_day
from payglass.functions.money import uplift
from payglass.operators import pay_lines
from payglass.operators.pay_lines import EMPLOYEE_KEY, PERSON_MONTH_KEY
from payglass.sources.tables import Tables
from payglass.storage.table import OutputFolder


def clean_pay_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse pay lines, writing valid ones to ``sound_lines`` and invalid ones, with raw values, to ``quarantine``.

    Checks that the two tables' row counts add up to the input count, then returns each line's validation result.
    """
    lines = _read_pay_lines(spark, input_dir)
    outputs = OutputFolder(spark, output_dir)
    validated_lines = pay_lines.with_problems(pay_lines.parse_pay_lines(lines)).drop(
        "excluded_by", "credit", "recurring"
    )
    is_valid = expr(
        " AND ".join(
            f"{column} IS NOT NULL" for column in pay_lines.PROBLEM_COLUMNS.values()
        )
    )

    def write_and_count(
        table_name: str, df: DataFrame, *partition_by: str
    ) -> tuple[DataFrame, int]:
        stored = outputs.table(table_name, *partition_by).overwrite(df).read()
        return stored, stored.count()

    valid_lines = validated_lines.filter(is_valid).drop(
        "raw_month", "raw_amount", "credit_flag", "problems"
    )
    (stored_valid, n_valid), (quarantined, n_quarantined), n_lines = run_concurrently(
        spark,
        [
            lambda: write_and_count("sound_lines", valid_lines, "portal", "pay_month"),
            lambda: write_and_count("quarantine", validated_lines.filter(~is_valid)),
            lines.count,
        ],
    )
    if n_valid + n_quarantined != n_lines:
        raise RuntimeError(
            f"{n_valid} sound and {n_quarantined} quarantined lines were written of {n_lines}"
        )
    result_columns = ["line_id", "pay_month", "is_credit", "amount"]
    return quarantined.select(*result_columns, "problems").union(
        stored_valid.select(*result_columns, array())
    )


def monthly_payroll_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Compute the payroll for ``months`` (``MM/YYYY``, all by default) and write it to the ``history`` table.

    Only the recomputed partitions are overwritten. Returns the whole table.
    """
    tables = Tables(spark, input_dir)
    history = OutputFolder(spark, output_dir).table("history", "portal", "pay_month")
    lines = (
        tables["pay_lines"]
        if months is None
        else tables["pay_lines"].filter(col("pay_month").isin(list(months)))
    )
    staff_pay = pay_lines.recurring_pay(lines, PERSON_MONTH_KEY).withColumn(
        "monthly_pay", uplift(col("recurring_pay"))
    )
    payroll = staff_pay.join(tables["agencies"], ["portal", "agency"]).select(
        *staff_pay.columns, "acronym", "agency_domain"
    )
    affected_partitions = history.partitions_of(
        pay_lines.parse_pay_lines(lines, "pay_month")
    )
    return history.replace(payroll, affected_partitions).read()


def merge_pay_intervals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge each employee's recurring pay into the ``pay_intervals`` table as validity intervals.

    Only archive files not listed in ``taken_files`` are read. The IDs of their unprocessed lines, regardless of landing
    time, are first logged in ``taken_lines``, in one numbered batch per landing year. The history table checkpoints the
    last merged batch, and the files are recorded last. Each line is therefore processed exactly once, even if the job
    is interrupted or rerun, or the archive is rewritten.
    """
    tables = Tables(spark, input_dir)
    outputs = OutputFolder(spark, output_dir)
    line_log = outputs.table("taken_lines", "batch_no")
    history = outputs.keyed_table("pay_intervals", EMPLOYEE_KEY)
    processed_files = outputs.table("taken_files")
    new_files, lines = tables.landed_since(
        "pay_lines", processed_files.read() if processed_files.exists else None
    )
    new_lines = lines = lines.drop("agency", "staff_name", "job_title")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Intervals are small when shuffled but large in memory, so size tasks by row count instead of bytes.
        n_rows = batch.count() + (history.table.read().count() if history.exists else 0)
        combine = partial(
            pay_lines.coalesce_intervals,
            n_tasks=compute_num_partitions(spark, n_rows, "groupedRowsPerTask"),
        )
        history.merge(pay_lines.build_month_intervals(batch), combine, batch_id)

    n_batches = line_log.position or 0
    for pending_batch_id in range((history.table.position or 0) + 1, n_batches + 1):
        merge_batch(
            lines.join(
                line_log.read([(str(pending_batch_id),)]), "line_id", "left_semi"
            ),
            pending_batch_id,
        )
    if line_log.exists:
        logged_ids_in_range = line_log.read().filter(
            col("line_id").between(
                *lines.agg(F.min("line_id"), F.max("line_id")).first()
            )
        )
        new_lines = stage(lines.join(logged_ids_in_range, "line_id", "left_anti"))

    landing_year = F.year(utc_day(col("landed_at")))
    years = new_lines.select(sort_array(collect_set(landing_year))).first()[0]
    if years:
        batch_no = (n_batches + array_position(lit(years), landing_year)).alias(
            "batch_no"
        )
        n_tasks = compute_num_partitions(spark, new_lines.count(), "groupedRowsPerTask")
        line_log.append(
            new_lines.select("line_id", batch_no), n_batches + len(years), n_tasks
        )
    for batch_id, year in enumerate(years, n_batches + 1):
        year_bounds = (
            bound.replace(year=year, tzinfo=timezone.utc)
            for bound in (datetime.min, datetime.max)
        )
        merge_batch(new_lines.filter(col("landed_at").between(*year_bounds)), batch_id)
    if years or not lines.isEmpty():
        processed_files.append(new_files)
    return history.read() if history.exists else pay_lines.build_month_intervals(lines)


def approx_distinct_staff(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct staff count for each pay label, per year and overall, from stored monthly sketches."""
    sketches = OutputFolder(spark, output_dir).table("staff_sketches", "pay_month")
    return trends.estimate_distinct_staff(
        sketches.replace(
            trends.build_staff_sketches(_read_pay_lines(spark, input_dir))
        ).read()
    )


def namesake_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find cases where aggregating pay lines by name merges different employees and overstates their pay."""
    return audits.find_name_collisions(_read_pay_lines(spark, input_dir))


def repeated_pay_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate pay lines and the amounts they overcount."""
    return audits.find_duplicate_lines(_read_pay_lines(spark, input_dir))


def excluded_label_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which pay labels the annual pay exclusion rule matches or misses, with the total amount for each."""
    return audits.audit_label_exclusions(_read_pay_lines(spark, input_dir))


def uplift_against_actual_pay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each employee's uplifted monthly estimate with their actual pay over a full year."""
    return audits.compare_uplift_to_actual(_read_pay_lines(spark, input_dir))


def pay_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find months in which recurring pay is far enough above the employee's median to distort an estimate."""
    return audits.find_pay_spikes(_read_pay_lines(spark, input_dir))


def agency_monthly_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each agency's monthly headcount and gross pay, with growth ratios and a trailing 12-month total."""
    return trends.aggregate_agency_months(_read_pay_lines(spark, input_dir))


def staff_turnover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each agency's monthly hires, exits and transfers."""
    return careers.compute_turnover(_read_pay_lines(spark, input_dir))


def staff_identity_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Link each employee's payroll identities across transfers, new staff numbers and name changes."""
    return careers.link_identities(_read_pay_lines(spark, input_dir))


def _read_pay_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return Tables(spark, input_dir)["pay_lines"]
