"""Amount parsing, credit flags and the rules for computing average monthly pay from pay lines.

Amounts are parsed and summed as decimals, so totals do not depend on row order or partitioning. They
are cast to double only in ``uplift``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, contains, lit, replace, when, zeroifnull

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Flags that mark a pay line as an earning or as a deduction.
CREDIT_FLAGS = ("V", "v", "C", "c")
DEBIT_FLAGS = ("D", "d")

# Label substrings that identify 13th-salary and holiday lines, which the uplift already accounts for.
YEARLY_LABELS = ("DECIMO TERCEIRO", "13", " FER")


def is_amount(text: Column, decimal_mark: str = ",") -> Column:
    """Check whether the text is a number with an optional minus sign, up to 15 integer digits and up to two decimals."""
    return text.rlike(
        rf"\A *-?[0-9]{{1,15}}(?:{re.escape(decimal_mark)}[0-9]{{1,2}})? *\z"
    )


def amount(text: Column, decimal_mark: str = ",") -> Column:
    """Parse an amount as a decimal. Thousands separators, exponents and the wrong decimal mark yield null."""
    normalized = replace(text, lit(decimal_mark), lit("."))
    return when(is_amount(text, decimal_mark), normalized.cast(AMOUNT_TYPE))


def total(amounts: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are none."""
    return zeroifnull(F.sum(amounts)).cast(TOTAL_TYPE)


def is_credit(flag: Column) -> Column:
    """Return true for an earning, false for a deduction and null for any other flag."""
    return when(flag.isin(*CREDIT_FLAGS), True).when(flag.isin(*DEBIT_FLAGS), False)


def excluded_by(label: Column, fragments: Sequence[str] = YEARLY_LABELS) -> Column:
    """Return the first of ``fragments`` found in the label, or null if none matches (recurring pay)."""
    return coalesce(
        *(when(contains(label, lit(fragment)), fragment) for fragment in fragments)
    )


def uplift(monthly: Column) -> Column:
    """Return monthly pay plus a twelfth of the one-third holiday bonus and a twelfth of the 13th salary."""
    pay = monthly.cast("double")
    return pay + pay / 3 / 12 + pay / 12
