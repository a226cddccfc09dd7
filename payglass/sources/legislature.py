"""Parse the legislature's roster, contract and payslip pages.

The legislature publishes per-person pages instead of a payroll file. This module parses the saved pages into three
tables and links each employee to their pay with two joins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    octet_length,
    posexplode,
    replace,
    size,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from payglass.cluster import create_local_df, repartition_for_parallelism
from payglass.functions.json import is_json, extract_json_fields, parse_json_array
from payglass.functions.text import extract_first_match, extract_all_matches
from payglass.operators.running import with_running_total
from payglass.operators.versions import get_latest_records

# Number of leading roster entries sampled to choose the common payroll month by vote.
MONTH_SAMPLE_SIZE = 5

# Payslip fields and label substrings used to compute average pay.
_BASE_FIELD = "ValorSalarioBase"
_OTHER_FIELD = "ValorOutrasRemuneracoes"
_MEAL_LABEL = ("AUX", "ALIMENTA")
_THIRTEENTH_LABEL = ("13", "SALARIO ANUAL")

_DATA_ARRAY_PATTERN = r'(?s)"data":\s*+(?=(\[\{.*?\}\]))'
_MONTH_KEYS = [
    list(dict.fromkeys([f"Valor{month}", f"Valor{month:02d}"]))
    for month in range(1, 13)
]
_LINE_FIELDS = ", ".join(
    [
        "NomeCampo: string",
        "Nome: string",
        *(f"{k}: double" for keys in _MONTH_KEYS for k in keys),
    ]
)
_ITEM_SCHEMA = f"struct<{_LINE_FIELDS}, SubVerbaList: array<struct<{_LINE_FIELDS}>>>"


def parse_roster_entries(pages: DataFrame) -> DataFrame:
    """Return every entry of the latest roster pages, with its position ``pos`` on the page."""
    return _explode_entries(_get_latest_pages(pages, "roster"))


def build_numbered_roster(pages: DataFrame) -> DataFrame:
    """Return the roster with its entries numbered from 1 across all pages."""
    with_totals = with_running_total(
        _parse_entries_by_page(_get_latest_pages(pages, "roster")),
        [],
        ["page_key"],
        "size(entries)",
    )
    entries = with_totals.selectExpr(
        "page_key", "running_total - size(entries) AS n_before", "posexplode(entries)"
    )
    return entries.selectExpr(
        "n_before + pos + 1 AS roster_pos",
        "page_key",
        "col.Matricula AS staff_id",
        "col.Nome AS staff_name",
    )


def find_active_contracts(pages: DataFrame) -> DataFrame:
    """Return each employee's contract counts and first listed contract without a dismissal date."""
    contract_array = parse_json_array(
        col("page_body"), "CodigoCadfu string, DataDemissao string"
    )
    contracts = _get_latest_pages(pages, "contracts").withColumn(
        "contracts", coalesce(contract_array, array())
    )
    return contracts.withColumn(
        "open", expr("filter(contracts, c -> c.DataDemissao IS NULL)")
    ).selectExpr(
        "page_key AS staff_id",
        "size(contracts) AS n_contracts",
        "size(open) AS n_open",
        "get(open, 0).CodigoCadfu AS contract_id",
    )


def explode_payslip_amounts(pages: DataFrame) -> DataFrame:
    """Return one row per payslip item (or nested child) and month with a non-null amount."""
    items = _parse_payslips(pages).selectExpr(
        "contract_id", "posexplode(items) AS (item_pos, item)"
    )
    lines = items.selectExpr(
        "contract_id",
        "item_pos",
        "posexplode(array(item.own, item.child)) AS (child_no, line)",
    )
    monthly_amounts = lines.selectExpr(
        "*", "posexplode(line.amounts) AS (month_pos, amount)"
    ).filter("amount IS NOT NULL")
    return monthly_amounts.selectExpr(
        "contract_id",
        "item_pos + 1 AS item_no",
        "child_no",
        "month_pos + 1 AS month_no",
        "line.field_name",
        "line.pay_label",
        "amount",
    )


def extract_payslip_components(pages: DataFrame) -> DataFrame:
    """Extract each payslip's inputs to ``average_pay``, plus ``month_no``, its last month with a base salary."""
    items = _parse_payslips(pages).selectExpr(
        "contract_id",
        f"get(filter(items, item -> item.own.field_name = '{_BASE_FIELD}'), 0).own.amounts AS base",
        f"get(filter(items, item -> item.own.field_name = '{_OTHER_FIELD}'), 0) AS other_item",
        f"nvl(exists(items, item -> {_is_paid_sql('item.own', _THIRTEENTH_LABEL)}), false) AS has_thirteenth",
    )
    return items.selectExpr(
        "contract_id",
        "array_max(transform(base, (amount, pos) -> if(amount > 0, pos + 1, NULL))) AS month_no",
        "has_thirteenth",
        "base",
        "other_item.own.amounts AS other",
        f"if({_is_paid_sql('other_item.child', _MEAL_LABEL)}, other_item.child.amounts, NULL) AS meal",
    )


def average_pay(month_no: Column) -> Column:
    """Compute average monthly pay from one month of ``extract_payslip_components``; null without a base salary.

    Holiday pay and the 13th salary are prorated over the year. If the payslip shows a 13th salary, other
    pay is assumed to include it along with a doubled meal allowance, and both are subtracted first.
    """
    base = try_element_at("base", month_no)
    other, meal = (
        zeroifnull(try_element_at(name, month_no)) for name in ("other", "meal")
    )
    pay_with_thirteenth = other - meal / 2 + base / 36 + base / 12 + meal / 24
    return when(col("has_thirteenth"), pay_with_thirteenth).otherwise(
        base + other + base / 36 + base / 12 + meal / 12
    )


def join_roster_to_payslips(pages: DataFrame) -> DataFrame:
    """Left join roster entries to their payslip components. ``problem`` reports which join found no match."""
    contracts = find_active_contracts(pages).select("staff_id", "contract_id")
    with_contracts = parse_roster_entries(pages).join(contracts, "staff_id", "left")
    problem_sql = """CASE
        WHEN contract_id IS NULL THEN concat_ws(': ', 'no open contract', staff_id)
        WHEN has_thirteenth IS NULL THEN 'no payslip: ' || staff_id
    END"""
    with_payslips = with_contracts.join(
        extract_payslip_components(pages), "contract_id", "left"
    )
    return with_payslips.withColumn("problem", expr(problem_sql))


def count_sampled_month_votes(pages: DataFrame) -> DataFrame:
    """Count the first roster entries by last paid month and flag the most frequent; ties go to the later month.

    The sample is small, so it is resolved by successive lookups, each reading only the pages whose keys the previous
    one returned.
    """
    staff_ids = _get_first_staff_ids(pages)
    contract_by_staff_id = dict(
        find_active_contracts(_filter_pages_by_key(pages, staff_ids))
        .select("staff_id", "contract_id")
        .collect()
    )
    payslips = extract_payslip_components(
        _filter_pages_by_key(pages, contract_by_staff_id.values())
    )
    month_by_contract_id = dict(payslips.select("contract_id", "month_no").collect())
    votes = Counter(
        filter(
            None,
            (
                month_by_contract_id.get(contract_by_staff_id.get(staff_id))
                for staff_id in staff_ids
            ),
        )
    )
    chosen_month = max(
        votes, key=lambda month_no: (votes[month_no], month_no), default=None
    )
    rows = [
        (month_no, n_sampled, month_no == chosen_month)
        for month_no, n_sampled in votes.items()
    ]
    return create_local_df(
        pages.sparkSession, rows, "month_no int, n_sampled bigint, is_chosen boolean"
    )


def count_month_votes(pages: DataFrame) -> DataFrame:
    """Count roster entries by last paid month, for both the full roster and the sample."""
    paid_entries = join_roster_to_payslips(pages).filter("month_no IS NOT NULL")
    roster_counts = paid_entries.groupBy("month_no").agg(expr("count(*) AS n_entries"))
    return roster_counts.join(
        count_sampled_month_votes(pages), "month_no", "left"
    ).fillna({"n_sampled": 0, "is_chosen": False})


def _get_latest_pages(pages: DataFrame, page_kind: str) -> DataFrame:
    latest = get_latest_records(
        pages.filter(f"page_kind = '{page_kind}'"),
        ["page_kind", "page_key"],
        ["fetched_at", "page_id"],
    )
    return latest.select("page_id", "page_key", "page_body")


def _get_first_staff_ids(pages: DataFrame) -> list[str | None]:
    """Return the first staff ids, parsing the full roster only in the rare case that its first pages have too few."""
    roster = _get_latest_pages(pages, "roster")
    for candidate_pages in (
        roster.orderBy("page_key").limit(MONTH_SAMPLE_SIZE),
        roster,
    ):
        entries = (
            _explode_entries(candidate_pages)
            .orderBy("page_key", "pos")
            .take(MONTH_SAMPLE_SIZE)
        )
        if len(entries) == MONTH_SAMPLE_SIZE:
            break
    return [entry.staff_id for entry in entries]


def _filter_pages_by_key(pages: DataFrame, keys: Iterable[str | None]) -> DataFrame:
    return pages.filter(col("page_key").isin([key for key in keys if key is not None]))


def _explode_entries(roster: DataFrame) -> DataFrame:
    entries = _parse_entries_by_page(roster).select("page_key", posexplode("entries"))
    return entries.selectExpr(
        "page_key", "pos", "col.Matricula AS staff_id", "col.Nome AS staff_name"
    )


def _parse_entries_by_page(roster: DataFrame) -> DataFrame:
    first_valid = F.slice(
        F.filter(extract_all_matches(col("page_body"), _DATA_ARRAY_PATTERN), is_json),
        1,
        1,
    )
    entries = transform(
        first_valid,
        lambda text: parse_json_array(text, "Matricula string, Nome string"),
    )
    return roster.select("page_key", explode(entries).alias("entries"))


def _parse_payslips(pages: DataFrame) -> DataFrame:
    """Parse payslips into items, each with its ``own`` line and nested ``child`` line. Empty payslips are dropped.

    The embedded JSON is truncated, so it is split into fragments and their missing closing brackets are restored.
    As a result, an item's first child stays nested and later children become top-level items.
    """
    fragments = extract_all_matches(
        extract_first_match(col("page_body"), _DATA_ARRAY_PATTERN), r"\{[^}\n]*+\}", 0
    )
    repaired = transform(
        fragments,
        lambda fragment: concat(
            fragment,
            _missing_closing_bracket(fragment, "[", "]"),
            _missing_closing_bracket(fragment, "{", "}"),
        ),
    )
    parsed = transform(
        F.filter(repaired, is_json),
        lambda fragment: extract_json_fields(fragment, _ITEM_SCHEMA),
    )
    non_empty = explode(F.filter(array(parsed), lambda items: size(items) > 0))
    payslips = repartition_for_parallelism(
        _get_latest_pages(pages, "payslip"), "page_id"
    ).select("page_key", non_empty)
    item_sql = f"struct({_line_struct_sql('item')} AS own, {_line_struct_sql('get(item.SubVerbaList, 0)')} AS child)"
    return payslips.selectExpr(
        "page_key AS contract_id", f"transform(col, item -> {item_sql}) AS items"
    )


def _missing_closing_bracket(fragment: Column, opening: str, closing: str) -> Column:
    len_without_opening, len_without_closing = (
        octet_length(replace(fragment, lit(bracket))) for bracket in (opening, closing)
    )
    return when(len_without_opening < len_without_closing, closing).otherwise("")


def _line_struct_sql(item: str) -> str:
    amounts = ", ".join(
        f"coalesce({', '.join(f'{item}.{key}' for key in keys)})"
        for keys in _MONTH_KEYS
    )
    return f"struct({item}.NomeCampo AS field_name, {item}.Nome AS pay_label, array({amounts}) AS amounts)"


def _is_paid_sql(line: str, substrings: tuple[str, ...]) -> str:
    """Build a SQL predicate: the line's label contains all ``substrings`` and at least one amount is positive."""
    conditions = [
        f"contains({line}.pay_label, '{substring}')" for substring in substrings
    ]
    return " AND ".join([*conditions, f"array_max({line}.amounts) > 0"])
