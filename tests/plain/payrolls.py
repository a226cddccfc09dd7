"""Row-by-row reference implementation of release selection, loading, refresh and lookup for each portal."""

import hashlib
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

from tests.plain import files, legislature, pages
from tests.plain.basics import (
    parse_amount,
    as_number,
    current,
    field,
    group_by,
    select_columns,
)

COLUMNS = ("staff_name", "monthly_pay", "agency", "acronym", "agency_domain")
LAST_TWELVE_MONTHS = [
    date(index // 12, index % 12 + 1, 1)
    for index in range(2024 * 12 + 2, 2023 * 12 + 2, -1)
]


def fingerprint(release_ids):
    characters = [
        character
        for release_id in sorted(filter(None, release_ids))
        for character in release_id
    ]
    return hashlib.sha256("_".join(characters).lower().encode()).hexdigest()


def get_latest_files(tables):
    return current(
        tables["release_files"],
        ["portal", "release_id", "file_name"],
        ["landed_at", "file_id"],
    )


def _get_probes_by_month(tables, portal, pay_system=None):
    probes = [
        p
        for p in tables["release_probes"]
        if p["portal"] == portal and pay_system in (None, p["pay_system"])
    ]
    by_month = {
        probe["pay_month"]: probe
        for probe in current(probes, ["pay_month"], ["probed_at", "probe_id"])
    }
    return defaultdict(lambda: defaultdict(lambda: None), by_month)


def pick(tables, portal):
    listing = current(
        pages.filter_successful_listings(tables["portal_pages"], portal),
        [],
        ["fetched_at", "page_id"],
    )
    if portal in pages.LINK_PORTALS + pages.MONTH_PORTALS:
        return sorted(pages.extract_release_ids(listing[0])) if listing else []
    if portal == "gov.test":
        listed_months = {
            e["pay_month"]
            for page in listing
            for e in pages.extract_script_entries(page["page_body"])
            if e["is_candidate"]
        }
        selected_ids = []
        for system, size_threshold in (("BACEN", 102_400), ("SIAPE", 51_200_000)):
            probes = _get_probes_by_month(tables, portal, system)
            complete_months = [
                m
                for m in listed_months
                if probes[m]["http_status"] == 200
                and (probes[m]["n_bytes"] or 0) > size_threshold
            ]
            selected_ids += [
                f"{month:%Y%m}_{system}" for month in sorted(complete_months)[-1:]
            ]
        return sorted(selected_ids)
    if portal == "al.es.gov.test":
        return [
            f"Valor{v['month_no']}"
            for v in legislature.count_month_votes(tables["legislature_pages"])
            if v["is_chosen"]
        ]
    if portal == "corp.test":
        return sorted(
            file["release_id"]
            for file in tables["release_files"]
            if file["portal"] == portal
        )[-1:]
    probes = _get_probes_by_month(tables, portal)
    for month in LAST_TWELVE_MONTHS:
        probe = probes[month]
        is_available = {
            "pa.gov.test": (probe["n_records"] or 0) > 0,
            "pr.gov.test": probe["http_status"] == 200 and probe["redirected"] is False,
            "ms.gov.test": probe["http_status"] == 200,
        }
        if is_available.get(portal):
            return [f"{month:%Y-%m}"]
        if portal == "ms.gov.test" and probe["http_status"] != 404:
            break
    return []


def _rows(tables, portal, release_id, table_index=0):
    """Yield the rows of a release, with cells accessible by both column position and header name."""
    for file in get_latest_files(tables):
        if (file["portal"], file["release_id"]) == (portal, release_id) and (
            file_tables := files.read(file)
        ):
            _, header, rows = file_tables[table_index]
            for row in rows:
                yield (
                    defaultdict(
                        lambda: None, [*zip(header, row), *enumerate(row)][::-1]
                    )
                    if header
                    else row
                )


def _uplift(pay):
    return None if pay is None else float(pay) + float(pay) / 3 / 12 + float(pay) / 12


def posts(tables, portal, release_id):
    """Return ``(name, pay, agency)`` for each payroll row of a release."""
    rows = list(_rows(tables, portal, release_id))

    def to_amount(cell):
        return (
            Decimal(cell)
            if isinstance(cell, files.NumberCell)
            else parse_amount(cell, files.FORMATS[portal][2])
        )

    def sum_amounts(*cells):
        return sum(to_amount(cell) or 0 for cell in cells)

    def is_recurring(label):
        return not any(
            fragment in (label or "") for fragment in ("DECIMO TERCEIRO", "13", " FER")
        )

    def aggregate_by_person(lines):
        totals = defaultdict(Decimal)
        for name, agency, cell in lines:
            totals[name, agency] += sum_amounts(cell)
        return [
            (name, _uplift(pay), agency)
            for (name, agency), pay in totals.items()
            if name is not None
        ]

    if portal == "gov.test":
        register = group_by(_rows(tables, portal, release_id, 1), 0)
        return [
            (r[4], _uplift(sum_amounts(r[5], r[15])), post[24])
            for r in rows
            if r[2]
            for post in register[(r[2],)]
        ]
    if portal == "pr.gov.test":
        register = group_by(_rows(tables, portal, "register"), 0)
        return [
            (p[1], _uplift(sum_amounts(r[8]) - sum_amounts(r[7])), p[3])
            for r in rows
            if r[0]
            for p in register[(r[0],)]
        ]
    if portal == "es.gov.test":
        return aggregate_by_person(
            (r[4], r[1], r[19] if r[17] in ("V", "v") and is_recurring(r[16]) else None)
            for r in rows
            if r[1]
        )
    if portal == "contas.tc.test":
        release_rows = [r for r in rows if r["COMPETENCIA"] == release_id]
        return aggregate_by_person(
            (
                r[1],
                None,
                (
                    r[11]
                    if r[7] in ("C", "c") and is_recurring(r["DESCRICAOEVENTO"])
                    else None
                ),
            )
            for r in release_rows
        )
    if portal == "foro.jus.test":
        return aggregate_by_person(
            (r["NOME"], None, r["VALOR"])
            for r in rows
            if r["TIPO"] == "C" and is_recurring(r[8])
        )
    if portal in ("pa.gov.test", "ms.gov.test"):
        pay_field = "salario_bruto" if portal == "pa.gov.test" else "remuneracaoFixa"
        return [
            (
                field(r, "nome"),
                _uplift(as_number(field(r, pay_field))),
                field(r, "orgao"),
            )
            for r in rows
        ]
    row_parsers = {
        "mg.gov.test": lambda r: (
            r[1],
            float(sum_amounts(r[16])) + _uplift(sum_amounts(r[9])),
            r[6],
        ),
        "sp.gov.test": lambda r: (r["NOME"], _uplift(sum_amounts(r[3], r[5])), r[2]),
        "pe.gov.test": lambda r: (r[3], _uplift(sum_amounts(r[9], r[12])), r[0]),
        "ro.gov.test": lambda r: (
            (r[0], _uplift(to_amount(r[7])), r[1])
            if (r[3] or "").lower() == "ativo"
            else None
        ),
    }
    return list(filter(None, map(row_parsers[portal], rows)))


def load(tables, portal, release_id, agencies=None):
    if portal == "corp.test":
        payroll = []
        for row in _rows(tables, portal, release_id):
            pay = parse_amount(row["REMUNERACAO_MENSAL_MEDIA"], ".")
            payroll.append(
                (
                    row["NOME"],
                    None if pay is None else float(pay),
                    row["ORGAO"],
                    row["SIGLA"],
                    row["DOMINIO"],
                )
            )
    elif portal in ("al.es.gov.test", "contas.tc.test", "foro.jus.test"):
        if portal == "al.es.gov.test":
            entries = legislature.join_roster_to_items(tables["legislature_pages"])
            month = int(release_id.removeprefix("Valor"))
            staff = [
                (e["staff_name"], legislature.average_pay(items, month), None)
                for e, items in entries
                if items
            ]
        else:
            staff = posts(tables, portal, release_id)
        fixed_agencies = [
            (p["fixed_agency"], p["fixed_acronym"], portal)
            for p in tables["portals"]
            if p["portal"] == portal
        ]
        payroll = [
            (name, pay, *agency) for name, pay, _ in staff for agency in fixed_agencies
        ]
    else:
        agency_lookup = group_by(agencies or tables["agencies"], "portal", "agency")
        staff = posts(tables, portal, release_id)
        payroll = [
            (*post, row["acronym"], row["agency_domain"])
            for post in staff
            for row in agency_lookup[portal, post[2]]
        ]
    return [{"release_id": release_id, **dict(zip(COLUMNS, row))} for row in payroll]


def load_latest_payroll(tables, portal, agencies=None):
    return [
        row
        for release_id in pick(tables, portal)
        for row in load(tables, portal, release_id, agencies)
    ]


def backfill(tables):
    return [
        {"portal": portal, **row}
        for portal, release_id in group_by(
            tables["release_files"], "portal", "release_id"
        )
        if portal in files.FORMATS and release_id != "register"
        for row in load(tables, portal, release_id)
    ]


def stored(tables):
    """Return the fingerprint and rows of each portal's latest snapshot."""
    rows = [
        {
            **row,
            "monthly_pay": (
                row["monthly_pay"] if row["monthly_pay"] == row["monthly_pay"] else None
            ),
        }
        for row in tables["snapshot_rows"]
    ]
    by_snapshot = group_by(rows, "snapshot_id")
    return {
        snapshot["portal"]: (
            fingerprint(snapshot["release_ids"]),
            by_snapshot[(snapshot["snapshot_id"],)],
        )
        for snapshot in current(
            tables["snapshots"], ["portal"], ["published_at", "snapshot_id"]
        )
    }


def refresh(tables, agencies=None):
    """Return each portal's refresh outcome and the updated store."""
    store, outcomes = stored(tables), {}
    by_release = group_by(get_latest_files(tables), "portal", "release_id")
    for portal in (row["portal"] for row in tables["portals"]):
        selected_ids = pick(tables, portal)
        if selected_ids and fingerprint(selected_ids) == store.get(portal, [None])[0]:
            outcomes[portal] = "unchanged"
            continue
        rows = load_latest_payroll(tables, portal, agencies)
        is_complete = True
        if portal in files.FORMATS:
            required_ids = selected_ids + ["register"] * (portal == "pr.gov.test")
            is_complete = all(
                by_release[portal, release_id] for release_id in selected_ids
            ) and all(
                files.read(file)
                for release_id in required_ids
                for file in by_release[portal, release_id]
            )
        outcomes[portal] = "rebuilt" if rows and is_complete else "failed"
        if outcomes[portal] == "rebuilt":
            store[portal] = fingerprint(selected_ids), rows
    return outcomes, store


def route_email(tables, email):
    host = "." + email.rpartition("@")[2].lower() if "@" in email else ""
    return max(
        (p["portal"] for p in tables["portals"] if host.endswith("." + p["portal"])),
        key=len,
        default=None,
    )


def find_matching_rows(email, rows):
    """Return the distinct rows that match a valid email address."""

    def compile_like(pattern):
        return re.compile(
            "".join(
                {"%": ".*", "_": "."}.get(c, re.escape(c)) for c in pattern.lower()
            ),
            re.S,
        ).fullmatch

    first, last, host = re.fullmatch(r"([^.@]*)\.([^.@]*)@([^@]*)", email).groups()
    matches_host = compile_like(f"%{host}")
    matches_name = compile_like(f"%{first}%{last}%")
    matches_joined_name = compile_like(f"{first}%{last}%")
    matched_rows = {
        tuple(row[column] for column in COLUMNS)
        for row in rows
        if None not in (row["staff_name"], row["acronym"], row["agency_domain"])
        and matches_host(f"{row['acronym']}.{row['agency_domain']}".lower())
        and (
            matches_name(row["staff_name"].lower())
            or matches_joined_name(row["staff_name"].lower().replace(" ", ""))
        )
    }
    return [dict(zip(COLUMNS, row)) for row in matched_rows]


def lookup(tables, store, email):
    if email.count("@") != 1 or email.partition("@")[0].count(".") != 1:
        return []
    portal, results = route_email(tables, email), []
    for row in find_matching_rows(email, store.get(portal, (None, []))[1]):
        domain = row["agency_domain"]
        display_domain = (
            domain if row["acronym"] in domain else f"{row['acronym']}.{domain}"
        )
        display_fields = {
            "display_domain": display_domain,
            "tokens": [*row["staff_name"].split(), display_domain],
        }
        results.append(
            {
                "email": email,
                "portal": portal,
                **select_columns(row, "agency", "staff_name", "monthly_pay"),
                **display_fields,
            }
        )
    return results
