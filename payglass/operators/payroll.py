"""Transformations that loaders share to normalize any release to the standard payroll schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when, zeroifnull

from payglass.functions.money import YEARLY_LABELS, excluded_by, uplift
from payglass.operators.heavy_hitters import JoinSketch
from payglass.operators.joins import salted_join, salted_join_with_sketch

MANDATORY_COLUMNS = ["staff_name", "monthly_pay", "agency", "acronym", "agency_domain"]


def check_mandatory_columns(payroll: DataFrame) -> None:
    """Raise a ``ValueError`` listing any mandatory columns missing from the payroll, ignoring case."""
    present = {column.lower() for column in payroll.columns}
    missing = [column for column in MANDATORY_COLUMNS if column not in present]
    if missing:
        raise ValueError(f"the payroll lacks mandatory columns: {', '.join(missing)}")


def conform_schema(payroll: DataFrame, *optional_columns: str) -> DataFrame:
    """Validate a loader's output and cast it to the standard types. Missing ``optional_columns`` are null strings."""
    check_mandatory_columns(payroll)
    quoted_names = {column.lower(): f"`{column}`" for column in payroll.columns}
    casts = {
        column: f"string({quoted_names.get(column, 'NULL')})"
        for column in [*optional_columns, *MANDATORY_COLUMNS]
    }
    casts["monthly_pay"] = (
        f"nanvl(try_cast({quoted_names['monthly_pay']} AS double), NULL)"
    )
    return payroll.selectExpr(
        *(f"{cast_expr} AS {column}" for column, cast_expr in casts.items())
    )


def gross_pay(add: Sequence[str], subtract: Sequence[str] = ()) -> Column:
    """Return the signed sum of pay components, treating nulls as 0."""
    terms = [f"+ zeroifnull(`{name}`)" for name in add] + [
        f"- zeroifnull(`{name}`)" for name in subtract
    ]
    return expr(" ".join(terms))


def is_recurring(
    flag: str,
    label: str,
    credit_flags: Sequence[str],
    yearly_labels: Sequence[str] = YEARLY_LABELS,
) -> Column:
    """Return whether a pay line is a credit other than 13th salary or holiday pay."""
    return col(flag).isin(*credit_flags) & isnull(
        excluded_by(col(label), yearly_labels)
    )


def sum_pay_per_person(
    lines: DataFrame, keys: Sequence[str], condition: Column | None = None
) -> DataFrame:
    """Sum ``amount`` per person over the lines that satisfy ``condition``, if given, and apply ``uplift``.

    Lines with a null key are dropped. A person with no qualifying lines gets 0.
    """
    included_amount = (
        col("amount") if condition is None else when(condition, col("amount"))
    )
    by_person = lines.dropna(subset=list(keys)).groupBy(*keys)
    return by_person.agg(
        uplift(zeroifnull(F.sum(included_amount))).alias("monthly_pay")
    )


def join_register(
    pay: DataFrame,
    register: DataFrame,
    keys: Sequence[str],
    sketch: JoinSketch | None = None,
) -> DataFrame:
    """Join pay to the register, repeating a person's full pay on each of their register rows.

    Placeholder ids can skew the join. Hot keys come from the ``sketch`` built while reading the files, or from
    counting ids if there is no sketch.
    """
    pay_columns = [column for column in pay.columns if column not in keys]
    if sketch is None:
        return salted_join(pay, register.drop(*pay_columns), keys, are_stored=True)
    pay, register = (
        rows.withColumn("_row", struct("file_id", "row_no")) for rows in (pay, register)
    )
    return salted_join_with_sketch(pay, register.drop(*pay_columns), keys, sketch)


def with_agency_domain(rows: DataFrame, agencies: DataFrame, portal: str) -> DataFrame:
    """Add acronym and domain from the agency dimension. Unmatched rows are flagged in ``problem``."""
    portal_agencies = agencies.filter(col("portal") == portal).select(
        "agency", "acronym", "agency_domain"
    )
    problem = expr(
        "if(agency_domain IS NULL, nvl('unknown agency: ' || agency, 'no agency'), NULL)"
    )
    return rows.join(portal_agencies, "agency", "left").withColumn("problem", problem)


def with_fixed_agency(rows: DataFrame, portals: DataFrame, portal: str) -> DataFrame:
    """Add constant agency columns for a single-agency portal, using the portal as the domain."""
    portal_row = (
        portals.filter(col("portal") == portal)
        .select("fixed_agency", "fixed_acronym")
        .first()
    )
    agency, acronym = portal_row or (None, None)
    constants = {
        "agency": lit(agency),
        "acronym": lit(acronym),
        "agency_domain": lit(portal),
    }
    return rows.filter(lit(portal_row is not None)).withColumns(constants)
