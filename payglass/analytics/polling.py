"""Portal availability derived from the poll log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from payglass.operators.running import with_running_total


def find_outages(pages: DataFrame) -> DataFrame:
    """Return one row for each run of consecutive failed listing polls.

    This is a gaps-and-islands query. The failed polls in a run and the successful poll that ends it all have
    the same number of preceding successes, so that count is used as the grouping key.
    """
    polls = pages.filter("page_kind = 'listing'").selectExpr(
        "portal", "fetched_at", "page_id", "int(http_status <=> 200) AS succeeded"
    )
    polls_with_success_count = with_running_total(
        polls, ["portal"], ["fetched_at", "page_id"], "succeeded"
    )
    runs = polls_with_success_count.groupBy(
        "portal", expr("running_total - succeeded")
    ).agg(
        expr("min(struct(fetched_at, page_id)) AS first_poll"),
        expr("max(fetched_at) FILTER (WHERE succeeded = 0) AS last_failed_at"),
        expr("max(fetched_at) FILTER (WHERE succeeded = 1) AS recovered_at"),
        expr("count_if(succeeded = 0) AS n_polls"),
    )
    return runs.filter("n_polls > 0").selectExpr(
        "first_poll.page_id AS first_page_id",
        "portal",
        "first_poll.fetched_at AS started_at",
        "last_failed_at",
        "recovered_at",
        "n_polls",
    )
