"""Streaming jobs for lookup requests, which are delivered at least once and can arrive days late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_seconds, unix_seconds

from payglass.analytics import lookups
from payglass.cluster import materialize, materialize_with_metrics
from payglass.functions.dates import SECONDS_PER_HOUR, utc_hour, utc_month
from payglass.operators.matching import collect_portal_names
from payglass.plans.lookups import build_payroll_search
from payglass.sources.tables import Tables
from payglass.storage.table import OutputFolder, Partition, Table
from payglass.streaming.runner import CATCH_UP, Pace, run_stream


class _RequestBatch:
    """A micro-batch's deduplicated requests and their event-time range.

    Duplicates of a request share its ``requested_at``, so only that range needs to be checked for earlier deliveries.
    """

    def __init__(self, batch_df: DataFrame, *extra_columns: str):
        requested_at = col("requested_at")
        deduplicated = batch_df.select(
            "request_id", "email", "requested_at", *extra_columns
        ).distinct()
        hour_start_seconds = unix_seconds(utc_hour(requested_at))
        self.rows, time_range = materialize_with_metrics(
            deduplicated.withColumn("month", utc_month(requested_at)),
            months=collect_set("month"),
            start=F.min(hour_start_seconds),
            end=F.max(hour_start_seconds) + SECONDS_PER_HOUR,
        )
        self.months: set[Partition] = {(str(month),) for month in time_range["months"]}
        self._start, self._end = (
            timestamp_seconds(lit(time_range[bound] or 0)) for bound in ("start", "end")
        )

    def spans(self, column: str) -> Column:
        """Return a predicate that tests whether ``column`` is within the batch's hour-aligned time range."""
        return (col(column) >= self._start) & (col(column) < self._end)

    def around(self, table: Table) -> DataFrame:
        """Read the requests in ``table`` that are within the batch's hour-aligned time range."""
        return table.read(self.months).filter(self.spans("requested_at"))

    def not_in(self, table: Table) -> DataFrame:
        """Return the batch's requests that are not in ``table`` yet."""
        return (
            materialize(self.rows.join(self.around(table), "request_id", "left_anti"))
            if table.exists
            else self.rows
        )


def stream_lookup_pay(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Resolve each request exactly once into the ``answers`` table, using the store's state as of its batch."""
    tables = Tables(spark, input_dir)
    outputs = OutputFolder(spark, output_dir)
    answers_table = outputs.table("answers", "month")

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_requests = _RequestBatch(batch_df).not_in(answers_table)
        payroll_search = build_payroll_search(tables, store_dir)
        answers_table.append(
            lookups.resolve_requests(
                new_requests,
                payroll_search.portals,
                payroll_search.lookup(new_requests),
            ),
            batch_no,
        )

    run_stream(
        tables.stream("lookup_requests", pace.files_per_batch),
        process_batch,
        outputs,
        pace,
    )
    return answers_table.read().drop("requested_at", "month")


def stream_lookup_traffic(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Aggregate requests by portal and hour into the ``traffic`` table.

    Distinct address counts are not additive across batches, so the ``requests`` table stores deduplicated
    requests and the hours in each batch's time range are recomputed from it.
    """
    tables = Tables(spark, input_dir)
    outputs = OutputFolder(spark, output_dir)
    requests_table = outputs.table("requests", "month")
    traffic_table = outputs.table("traffic", "month")
    portals = collect_portal_names(tables["portals"])

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        requests = _RequestBatch(batch_df, "received_at")
        requests_table.append(requests.not_in(requests_table), batch_no)
        hourly_traffic = lookups.aggregate_hourly_traffic(
            requests.around(requests_table), portals
        )
        hourly_traffic = hourly_traffic.withColumn(
            "month", utc_month(col("hour_start"))
        )
        if traffic_table.exists:
            hourly_traffic = hourly_traffic.unionByName(
                traffic_table.read(requests.months).filter(
                    ~requests.spans("hour_start")
                )
            )
        traffic_table.replace(hourly_traffic, position=batch_no)

    run_stream(
        tables.stream("lookup_requests", pace.files_per_batch),
        process_batch,
        outputs,
        pace,
    )
    return traffic_table.read().drop("month")
