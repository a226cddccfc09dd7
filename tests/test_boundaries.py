"""Boundary tests for reports, with hand-computed expected results. All people and amounts are synthetic."""

from datetime import date

import pytest

from payglass.plans import agencies, history, lookups, meetings
from tests import samples
from tests.samples import pay_line, lookup_request
from tests.support import parse_utc, write_input_tables, table, collect_sorted_values

ES, MG = "es.gov.test", "mg.gov.test"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given tables and collects the selected result columns."""
    return lambda job, columns, **tables: collect_sorted_values(
        job(spark, write_input_tables(tmp_path, **tables)), *columns.split()
    )


def make_store_tables(*rows):
    """Build store tables from ``(snapshot_id, agency, name, pay)`` rows. Snapshot 2 supersedes 1 by ID tie-break."""
    snapshot_defaults = {
        "release_ids": [],
        "n_bytes": 1,
        "published_at": parse_utc("2024-01-01"),
    }
    fields = ("row_id", "snapshot_id", "agency", "staff_name", "monthly_pay")
    return {
        "portals": [samples.portal(ES), samples.portal(MG)],
        "snapshots": [
            {"snapshot_id": n, "portal": portal, **snapshot_defaults}
            for n, portal in enumerate([ES, ES, MG], 1)
        ],
        "snapshot_rows": [
            samples.agency(ES) | dict(zip(fields, (n, *row)))
            for n, row in enumerate(rows)
        ],
    }


def test_monthly_trend_fills_gaps_and_limits_trailing_window_to_twelve_months(run):
    lines = [
        pay_line("01/2021", "10"),
        pay_line("01/2022", "30", None),
        pay_line("01/2022", "5", credit_flag="D"),
    ]
    months = run(
        history.agency_monthly_trend,
        "pay_month headcount month_ratio year_ratio trailing_pay",
        pay_lines=lines,
    )
    assert len(months) == 13 and months[0] == (date(2021, 1, 1), 1, None, None, 10)
    assert months[1] == (date(2021, 2, 1), 0, 0, None, 10) and months[12] == (
        date(2022, 1, 1),
        1,
        None,
        3,
        30,
    )


def test_pay_line_fields_are_validated_independently(run):
    lines = [
        pay_line("12/2099", " -1,5 ", credit_flag="d"),
        pay_line("01/2100", "1.234,50", credit_flag="V ", agency=None, staff_name=None),
        pay_line("1/2022", "7", agency=""),
    ]
    assert [
        row[1:]
        for row in run(
            history.clean_pay_lines,
            "line_id is_credit amount problems",
            pay_lines=lines,
        )
    ] == [
        (False, -1.5, []),
        (None, None, ["month", "flag", "amount", "agency", "name"]),
        (True, 7, ["month"]),
    ]


def test_label_audit_reports_exclusions_and_false_negatives(run):
    labels = [
        "13 DECIMO TERCEIRO",
        "LEI 77.913",
        "ADIC FERIAS",
        "FERIAS",
        "Décimo Terceiro",
        None,
        "",
    ]
    lines = [
        *(pay_line("junk", "2", pay_label=label) for label in labels),
        pay_line("01/2022", "9", credit_flag="D"),
    ]
    assert run(
        history.excluded_label_audit,
        "pay_label total_amount excluded_by slips_through",
        pay_lines=lines,
    ) == [
        ("", 4, None, False),
        ("13 DECIMO TERCEIRO", 2, "DECIMO TERCEIRO", False),
        ("ADIC FERIAS", 2, " FER", False),
        ("Décimo Terceiro", 2, None, True),
        ("FERIAS", 2, None, True),
        ("LEI 77.913", 2, "13", False),
    ]


def test_address_with_exactly_half_a_percent_of_requests_is_frequent(run):
    requests = [
        lookup_request(n, email)
        for n, email in enumerate(["A@x", "a@X", None, *map(str, range(398))])
    ]
    actual = run(
        lookups.frequent_lookup_addresses,
        "email n_estimate n_total",
        lookup_requests=requests + requests[-9:],
    )
    assert actual == [("a@x", 2, 400)]


def test_outcomes_count_distinct_addresses_and_requests(run):
    logins = ["ana.lima", "ana.lima", "rui.sa", "Rui.sa", "no.one", "invalid"]
    requests = [
        lookup_request(n, f"{login}@ES.gov.test") for n, login in enumerate(logins)
    ] + [lookup_request(9, "a.b@x.example")] * 2
    store = make_store_tables(
        (2, "A", "ANA LIMA", 1),
        (2, "A", "ANA LIMA", 2),
        *[(2, "A", "RUI SA", 1)] * 2,
        (1, "A", "NO ONE", 1),
    )
    columns = "host portal n_requests n_addresses n_unmatched n_unique n_ambiguous"
    actual = run(
        lookups.lookup_outcomes_by_host, columns, lookup_requests=requests, **store
    )
    assert actual == [(ES, ES, 5, 4, 1, 2, 1), ("x.example", None, 1, 1, 1, 0, 0)]


def test_name_collisions_require_two_distinct_staff_numbers(run):
    cases = [
        ("1", "A", "-4"),
        ("1", "A", "-1"),
        ("2", "A", "junk"),
        (None, "A", "9"),
        ("3", "B", "1"),
        (None, "B", "1"),
    ]
    lines = [
        pay_line("01/2022", amount, staff_no, staff_name=name)
        for staff_no, name, amount in cases
    ]
    actual = run(
        history.namesake_collisions,
        "staff_name n_staff merged_pay largest_pay",
        pay_lines=lines,
    )
    assert actual == [("A", 2, -5, 0)]


def test_pay_spike_requires_six_months_and_exceeds_three_times_median(run):
    pay_by_staff = {
        "above": [1, 1, 2, 4, 9, "9,01"],
        "five months": [1, 1, 1, 1, 9],
        "zero median": [0, 0, 0, 0, 0, 9],
    }
    lines = [
        pay_line(f"0{n}/2022", str(amount), staff_no)
        for staff_no, amounts in pay_by_staff.items()
        for n, amount in enumerate(amounts, 1)
    ]
    assert run(
        history.pay_spikes, "staff_no pay_month median_pay", pay_lines=lines
    ) == [("above", date(2022, 6, 1), 3)]


def test_duplicate_pay_lines_use_null_safe_comparison_of_raw_text(run):
    amounts = ["2,5", "2,5", "2,5", "2,50", None, None]
    lines = [
        pay_line(None, amount, line_id=n, landed_at=f"2023-01-0{9 - n}")
        for n, amount in enumerate(amounts)
    ]
    actual = run(
        history.repeated_pay_lines,
        "first_line_id n_copies first_landed_at excess_amount",
        pay_lines=lines,
    )
    assert actual == [
        (0, 3, parse_utc("2023-01-07"), 5),
        (4, 2, parse_utc("2023-01-04"), None),
    ]


def test_identities_link_transitively_by_staff_number_and_name_within_portal(run):
    identities = [
        (ES, "A", "9", "ANA"),
        (ES, "B", "9", "ANA SA"),
        (ES, "B", "10", "ANA SA"),
        (ES, "C", "5", "ANA"),
        (MG, "A", "9", "ANA"),
    ]
    lines = [
        pay_line(None, None, staff_no, portal=portal, agency=agency, staff_name=name)
        for portal, agency, staff_no, name in identities
    ]
    actual = run(
        history.staff_identity_chains,
        "portal chain_id chain_size",
        pay_lines=[*lines, pay_line(None, None, None)],
    )
    assert actual == [*[(ES, "10", 3)] * 3, (ES, "5", 1), (MG, "9", 1)]


def test_agency_is_unresolved_without_exact_name_match_in_same_portal(run):
    names = ["SAÚDE", "Sau de", "Sau de", 'S.A "X"', None]
    known_agencies = [
        samples.agency(ES, "SAÚDE"),
        samples.agency(ES, "SAUDE"),
        samples.agency(MG, names[3]),
    ]
    lines = [pay_line(None, None, agency=name) for name in names]
    actual = run(
        agencies.unresolved_agencies,
        "n_lines n_names search_text known_as",
        pay_lines=lines,
        agencies=known_agencies,
    )
    assert actual == [
        (1, 1, f"S.%20A%20%20X%20%20{ES}", None),
        (2, 1, f"Sau%20de%20{ES}", "SAUDE"),
    ]


def test_uplift_comparison_requires_twelve_months(run):
    months = [f"{month:02d}/2022" for month in range(1, 13)]
    lines = [pay_line(month, "900") for month in months] + [
        pay_line(month, "1", "short") for month in months[1:]
    ]
    lines += [pay_line(month, "1", "debits", credit_flag="D") for month in months]
    lines.append(pay_line("12/2022", "4200", pay_label="DECIMO TERCEIRO"))
    actual = run(
        history.uplift_against_actual_pay,
        "staff_no actual_pay estimated_pay estimate_ratio",
        pay_lines=lines,
    )
    assert actual == [("1", 1250, 1000, 0.8), ("debits", 0, 0, None)]


def test_meeting_end_is_derived_from_dtend_duration_or_default(spark):
    start_before_dst = "DTSTART;TZID=Europe/Lisbon:20240330T120000"
    cases = [
        (
            ["DTSTART:20240101T090000Z", "DURATION:PT5H", "DTEND:20240101T080000Z"],
            "dtend",
            -3_600,
        ),
        (["DTSTART:20240101T090000Z", "DURATION:PT5H", "DTEND:junk"], "dtend", None),
        ([start_before_dst, "DURATION:P1DT1M"], "duration", 23 * 3_600 + 60),
        ([start_before_dst, "duration;X=y:+pt24h"], "duration", 24 * 3_600),
        (["DTSTART;VALUE=DATE:20240301", "DURATION:-P1W"], "duration", -604_800),
        (["DTSTART:20240101T090000", "DURATION:P1W2D"], "duration", None),
        (
            ["DTSTART:20240101T090000", f"DURATION:P{'9' * 400}DT{'9' * 30}S"],
            "duration",
            None,
        ),
        (["DTSTART:20240230T090000", "DURATION:P1D"], "duration", None),
        (
            ["DTSTART:20240228", "BEGIN:VALARM", "DURATION:PT5M", "END:VALARM"],
            "all_day",
            86_400,
        ),
        (["DTSTART:99991231"], "all_day", None),
        (["DTSTART:20240101T090000"], "instant", 0),
        (["DTSTART:20240230"], "instant", None),
    ]
    invites = [
        samples.invite(samples.calendar_text("ORGANIZER:a", *lines))
        for lines, _, _ in cases
    ]
    ends_df = meetings.complete_meeting_ends(
        spark, "", table(spark, "invites", [*invites, samples.invite(None)])
    )
    assert [
        row[1:]
        for row in collect_sorted_values(
            ends_df, "invite_id", "end_source", "duration_seconds"
        )
    ] == [case[1:] for case in cases]
