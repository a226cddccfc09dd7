"""Employee turnover and identity resolution based on pay lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from payglass.cluster import materialize, stage
from payglass.operators.agencies import AGENCY_KEY
from payglass.operators.graph import connected_components
from payglass.operators.joins import join_summary
from payglass.operators.pay_lines import EMPLOYEE_KEY, parse_pay_lines

_IDENTITY_COLUMNS = ["portal", "agency", "staff_no", "staff_name"]


def compute_turnover(lines: DataFrame) -> DataFrame:
    """Compute headcount, hires, leavers and transfers in and out for each agency and month.

    Each employee's months are collected into sets, bounded by the number of calendar months, so adjacent
    months can be checked within the row instead of through self-joins.
    """
    employee_months = (
        parse_pay_lines(lines, "pay_month", "agency", "staff_no")
        .select(*EMPLOYEE_KEY, "agency", "pay_month")
        .distinct()
    )
    positions = materialize(
        employee_months.groupBy(*EMPLOYEE_KEY, "agency").agg(
            expr("collect_set(pay_month) AS here")
        )
    )
    active_months = positions.selectExpr(*EMPLOYEE_KEY, "explode(here) AS pay_month")
    employees = active_months.groupBy(*EMPLOYEE_KEY).agg(
        expr("collect_set(pay_month) AS anywhere")
    )
    portal_date_ranges = active_months.groupBy("portal").agg(
        expr("min(pay_month) AS first_month"), expr("max(pay_month) AS last_month")
    )

    position_months = positions.join(employees.hint("merge"), EMPLOYEE_KEY).withColumn(
        "pay_month", explode("here")
    )
    counts = position_months.groupBy(*AGENCY_KEY, "pay_month").agg(
        expr("count(*) AS n_present"),
        _count_absent_at_offset("anywhere", -1).alias("n_hired"),
        _count_absent_at_offset("here", -1).alias("n_arrived"),
        _count_absent_at_offset("anywhere", 1).alias("n_leaving"),
        _count_absent_at_offset("here", 1).alias("n_departing"),
    )
    return counts.join(portal_date_ranges, "portal").selectExpr(
        *AGENCY_KEY,
        "pay_month",
        "n_present",
        "if(pay_month > first_month, n_hired, NULL) AS n_hired",
        "if(pay_month > first_month, n_arrived - n_hired, NULL) AS n_moved_in",
        "if(pay_month < last_month, n_leaving, NULL) AS n_leaving",
        "if(pay_month < last_month, n_departing - n_leaving, NULL) AS n_moving_out",
    )


def link_identities(lines: DataFrame) -> DataFrame:
    """Group identities into connected components (``chain_id``), linked by staff number or by agency and name.

    Each identity is an edge between its staff number and its name, so a number shared by thousands of
    identities adds thousands of edges rather than millions of pairs.
    """
    identities = materialize(
        lines.select(*_IDENTITY_COLUMNS).dropna().distinct()
    ).withColumn("node", expr("to_json(array(portal, staff_no))"))
    edges = identities.selectExpr(
        "node AS src", "to_json(array(portal, agency, staff_name)) AS dst"
    )
    linked_identities = stage(identities.join(connected_components(edges), "node"))
    component_stats = linked_identities.groupBy("component").agg(
        expr("min(staff_no) AS chain_id"), expr("count(*) AS chain_size")
    )
    return join_summary(linked_identities, component_stats, ["component"]).select(
        *_IDENTITY_COLUMNS, "chain_id", "chain_size"
    )


def _count_absent_at_offset(months_column: str, offset: int) -> Column:
    return expr(
        f"count_if(NOT array_contains({months_column}, add_months(pay_month, {offset})))"
    )
