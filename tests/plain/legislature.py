"""Reference implementation that parses and joins the legislature's pages one staff member at a time."""

import re
from collections import Counter

from tests.plain.basics import as_number, as_text, current, field, from_json


def _get_page_bodies(pages, page_kind):
    latest_pages = current(
        [page for page in pages if page["page_kind"] == page_kind],
        ["page_key"],
        ["fetched_at", "page_id"],
    )
    return sorted((page["page_key"], page["page_body"] or "") for page in latest_pages)


def _iter_data_arrays(body):
    for match in re.finditer(r'"data":\s*(?=\[\{)', body):
        content, terminator, _ = body[match.end() :].partition("}]")
        if terminator:
            yield content + terminator


def parse_roster(pages):
    entries = [
        {
            "page_key": page_key,
            "staff_id": as_text(field(entry, "Matricula")),
            "staff_name": field(entry, "Nome"),
        }
        for page_key, body in _get_page_bodies(pages, "roster")
        for entry in next(filter(None, map(from_json, _iter_data_arrays(body))), [])
    ]
    return [
        {"roster_pos": position, **entry}
        for position, entry in enumerate(entries, start=1)
    ]


def parse_contracts(pages):
    for staff_id, body in _get_page_bodies(pages, "contracts"):
        contracts = from_json(body) if isinstance(from_json(body), list) else []
        open_ids = [
            as_text(field(c, "CodigoCadfu"))
            for c in contracts
            if field(c, "DataDemissao") is None
        ]
        yield {
            "staff_id": staff_id,
            "n_contracts": len(contracts),
            "n_open": len(open_ids),
            "contract_id": [*open_ids, None][0],
        }


def parse_payslips(pages):
    items_by_contract = {}
    for contract_id, body in _get_page_bodies(pages, "payslip"):
        for fragment in re.findall("{.*?}", next(_iter_data_arrays(body), "")):
            missing_brackets = [
                closing
                for opening, closing in ("[]", "{}")
                if fragment.count(opening) > fragment.count(closing)
            ]
            if (item := from_json(fragment + "".join(missing_brackets))) is not None:
                items_by_contract.setdefault(contract_id, []).append(item)
    return items_by_contract


def months(item):
    amounts_by_month = {}
    for month in range(1, 13):
        for key in (f"Valor{month:02d}", f"Valor{month}"):
            if as_number(field(item, key)) is not None:
                amounts_by_month[month] = as_number(item[key])
    return amounts_by_month


def get_first_child(item):
    return (field(item, "SubVerbaList") or [None])[0]


def _find_item(items, name):
    return next((item for item in items if item.get("NomeCampo") == name), None)


def _is_paid(item, *name_substrings):
    return (
        all(s in (field(item, "Nome") or "") for s in name_substrings)
        and max(months(item).values(), default=0) > 0
    )


def last_paid_month(items):
    return max(
        (
            month
            for month, amount in months(_find_item(items, "ValorSalarioBase")).items()
            if amount > 0
        ),
        default=None,
    )


def has_thirteenth(items):
    return any(_is_paid(item, "13", "SALARIO ANUAL") for item in items)


def average_pay(items, month):
    base_salary = months(_find_item(items, "ValorSalarioBase")).get(month)
    if base_salary is None:
        return None
    other_pay_item = _find_item(items, "ValorOutrasRemuneracoes")
    meal_allowance = (
        months(get_first_child(other_pay_item)).get(month, 0)
        if _is_paid(get_first_child(other_pay_item), "AUX", "ALIMENTA")
        else 0
    )
    if has_thirteenth(items):
        return (
            months(other_pay_item).get(month, 0)
            + base_salary / 9
            - meal_allowance * 11 / 24
        )
    return (
        months(other_pay_item).get(month, 0)
        + base_salary * 10 / 9
        + meal_allowance / 12
    )


def join_roster_to_items(pages):
    contract_id_by_staff = {
        contract["staff_id"]: contract["contract_id"]
        for contract in parse_contracts(pages)
    }
    items_by_contract = parse_payslips(pages)
    return [
        (entry, items_by_contract.get(contract_id_by_staff.get(entry["staff_id"]), []))
        for entry in parse_roster(pages)
    ]


def count_month_votes(pages):
    last_paid_months = [
        last_paid_month(items) for _, items in join_roster_to_items(pages)
    ]
    sample_counts = Counter(filter(None, last_paid_months[:5]))
    chosen_month = max(
        sample_counts, key=lambda month: (sample_counts[month], month), default=None
    )
    return [
        {
            "month_no": month,
            "n_entries": n,
            "n_sampled": sample_counts[month],
            "is_chosen": month == chosen_month,
        }
        for month, n in Counter(filter(None, last_paid_months)).items()
    ]
