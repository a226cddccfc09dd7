"""Build an initial payroll for a portal that has no loader, given a mapping of roles to its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, nvl, when

from payglass.functions.money import CREDIT_FLAGS, amount, is_amount, uplift
from payglass.learning.layouts import ROLE_FIELDS
from payglass.operators.payroll import conform_schema, is_recurring, sum_pay_per_person
from payglass.sources.files import NUMERIC_CELL_TYPE
from payglass.sources.pools import get_element_by_column_name


def pivot_roles_by_portal(inferred_roles: DataFrame) -> DataFrame:
    """Pivot inferred roles to one row per portal, with ``name_column``, ``agency_column`` and so on."""
    columns = (
        expr(f"max(if(role = '{role}', inferred_column, NULL)) AS {role}_column")
        for role in ROLE_FIELDS
    )
    return inferred_roles.groupBy("portal").agg(*columns)


def extract_role_cells(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Extract each role's cell from the release in each portal's plan. Plans need both a name and a pay column."""
    loadable_plans = plans.filter("name_column IS NOT NULL AND pay_column IS NOT NULL")
    return rows.join(loadable_plans, ["portal", "release_id"]).select(
        "portal",
        "release_id",
        "is_json",
        *(
            get_element_by_column_name("cells", f"{role}_column").alias(role)
            for role in ROLE_FIELDS
        ),
        nvl(get_element_by_column_name("is_number", "pay_column"), lit(False)).alias(
            "is_number"
        ),
        expr("label_column IS NOT NULL AND flag_column IS NOT NULL AS is_pay_line"),
    )


def infer_decimal_marks(cells: DataFrame) -> DataFrame:
    """Infer each portal's ``decimal_mark`` as the one that parses more of its pay cells. Ties default to the comma."""
    is_text = ~col("is_json") & ~col("is_number")
    comma_count, dot_count = (
        count_if(is_text & is_amount(col("pay"), mark)) for mark in ",."
    )
    return cells.groupBy("portal").agg(
        when(dot_count > comma_count, ".").otherwise(",").alias("decimal_mark")
    )


def build_initial_payroll(cells: DataFrame) -> DataFrame:
    """Build a payroll from the output of ``extract_role_cells`` joined with its ``decimal_mark``.

    Rows with a label and a flag are pay lines, and the recurring ones are summed per person. All other rows represent
    positions and are not aggregated. The portal is the fallback for a missing agency, and the domain of every row.
    """
    pay = col("pay")
    text_amount = when(col("decimal_mark") == ".", amount(pay, ".")).otherwise(
        amount(pay, ",")
    )
    typed = cells.withColumns(
        {
            "staff_name": col("name"),
            "agency": nvl("agency", "portal"),
            "amount": when(col("is_number"), pay.try_cast(NUMERIC_CELL_TYPE)).when(
                ~col("is_json"), text_amount
            ),
        }
    )
    person_key = ["portal", "release_id", "agency", "staff_name"]
    person_pay = sum_pay_per_person(
        typed.filter("is_pay_line"),
        person_key,
        is_recurring("flag", "label", CREDIT_FLAGS),
    )
    unrounded_pay = expr("if(is_number, try_cast(pay AS double), double(amount))")
    position_pay = typed.filter("NOT is_pay_line").select(
        *person_key, uplift(unrounded_pay).alias("monthly_pay")
    )
    payroll = person_pay.union(position_pay).withColumns(
        {"acronym": lit(""), "agency_domain": col("portal")}
    )
    return conform_schema(payroll, "portal", "release_id")
