"""Incrementally update monthly pay from the pay line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, expr, lit

from payglass.cluster import run_concurrently
from payglass.functions.dates import utc_month
from payglass.functions.money import total, uplift
from payglass.operators.pay_lines import (
    PERSON_MONTH_KEY,
    parse_pay_lines,
    with_problems,
)
from payglass.sources.tables import Tables
from payglass.storage.table import OutputFolder
from payglass.streaming.runner import CATCH_UP, Pace, run_stream


def stream_monthly_pay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert per-person monthly totals into the ``monthly_pay`` table; a late-arriving line updates its month.

    The table stores exact sums, so each batch is merged without rereading earlier lines. Lines missing a
    month, agency or name go to ``quarantine``.
    """
    outputs = OutputFolder(spark, output_dir)
    monthly_pay = outputs.table("monthly_pay", "pay_month")
    quarantine = outputs.table("quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = with_problems(
            parse_pay_lines(batch_df), ["month", "agency", "name"]
        ).filter("size(problems) > 0")
        is_late = utc_month(col("landed_at")) >= add_months("pay_month", 2)
        valid_df = parse_pay_lines(batch_df, *PERSON_MONTH_KEY).withColumns(
            {
                "n_lines": lit(1),
                "n_late": is_late.cast("int"),
                "recurring_pay": col("recurring"),
            }
        )
        run_concurrently(
            spark,
            [
                lambda: quarantine.append(invalid_df, batch_id),
                lambda: monthly_pay.merge(
                    _aggregate_monthly_pay(valid_df), _aggregate_monthly_pay, batch_id
                ),
            ],
        )

    run_stream(
        Tables(spark, input_dir).stream("pay_lines", pace.files_per_batch),
        process_batch,
        outputs,
        pace,
    )
    return monthly_pay.read().drop("recurring_pay")


def _aggregate_monthly_pay(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy(*PERSON_MONTH_KEY).agg(
        expr("sum(n_lines) AS n_lines"),
        expr("sum(n_late) AS n_late"),
        total("recurring_pay").alias("recurring_pay"),
    )
    return totals.withColumn("monthly_pay", uplift(col("recurring_pay")))
