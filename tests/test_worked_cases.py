"""Tests for business rules on small inputs with hand-computed results. Truncated pages and invites are synthetic."""

import json
import os
from datetime import date
from decimal import Decimal

import pytest

from payglass.analytics import careers, lookups, meetings, payroll
from payglass.analytics.polling import find_outages
from payglass.cluster import create_local_df
from payglass.operators.meetings import get_active_meetings
from payglass.plans import history
from payglass.plans.legislature import payslip_average_pay
from payglass.plans.lookups import export_matches_json, exported_matches_folder
from payglass.plans.meetings import upsert_meeting_revisions
from payglass.plans.payrolls import backfill_all_releases
from payglass.sources import catalog, invites, listings, probes
from payglass.storage.table import KeyedTable, OutputFolder
from tests import samples
from tests.samples import (
    calendar_text,
    csv_bytes,
    invite,
    listing,
    meeting_invite,
    pay_line,
    probe,
    release_file,
    zip_bytes,
)
from tests.support import (
    parse_utc,
    get_file_mtimes,
    write_input_tables,
    collect_rows,
    table,
    collect_sorted_values,
)


def test_each_layout_produces_expected_monthly_pay(spark, tmp_path):
    def make_api_page(pay_field):
        return json.dumps(
            {
                "data": [
                    {"nome": "A", "orgao": "HEALTH", pay_field: pay}
                    for pay in (1800, "1800")
                ]
            }
        ).encode()

    state_lines = {
        "SUBSIDIO": "V900",
        "AUX": "v90",
        "FERIAS": "V180",
        "ADIC FERIAS": "V3",
        "LEI 213": "V4",
        "IR": "D1",
    }
    state_rows = [
        {1: "HEALTH", 4: "A", 16: label, 17: line[0], 19: line[1:]}
        for label, line in state_lines.items()
    ]
    court_rows = [
        {1: "A", 6: "01/2024", 7: "D", 11: "5"},
        {1: "B", 6: "12/2023", 7: "C", 11: "9"},
    ]
    federal_csvs = {
        "Remuneracao": csv_bytes([{2: "1", 5: "8100,00", 15: "900"}, {2: ""}]),
        "Cadastro": csv_bytes(
            [{0: staff_id, 24: "HEALTH"} for staff_id in ("1", "1", "")]
        ),
    }
    xlsx_rows = [
        ("A", "HEALTH", "", status, "", "", "", pay)
        for status, pay in [("ATIVO", 900), ("ativo", "x"), ("ativo ", 9)]
    ]
    ods_rows = [
        (name, *"1234567", "SUBSIDIO", pay, flag)
        for name, pay, flag in [("A", 900, "C"), ("B", 9, "c")]
    ]
    ods_rows.insert(0, ("NOME", *"12345678", "VALOR", "TIPO"))
    file_specs = [
        ("gov.test", "r", zip_bytes(federal_csvs), "a.zip"),
        ("es.gov.test", "r", csv_bytes(state_rows, ",")),
        (
            "mg.gov.test",
            "r",
            csv_bytes([{6: "HEALTH", 9: "900", 16: "50"}, {6: "health"}]),
        ),
        (
            "sp.gov.test",
            "r",
            csv_bytes([{2: "HEALTH", 3: "900", 5: ""}], header={1: "nome"}),
        ),
        ("pe.gov.test", "r", csv_bytes([{0: "HEALTH", 9: "899.1", 12: "0.90"}])),
        (
            "pr.gov.test",
            "r",
            zip_bytes({"a": csv_bytes([{0: "1", 7: "100", 8: "1000"}])}),
            "a.zip",
        ),
        (
            "pr.gov.test",
            "register",
            zip_bytes({"a": csv_bytes([{0: "1", 3: "HEALTH"}])}),
            "a.zip",
        ),
        ("pa.gov.test", "r", make_api_page("salario_bruto"), "a.json"),
        ("ms.gov.test", "r", make_api_page("remuneracaoFixa"), "a.json"),
        (
            "ro.gov.test",
            "r",
            samples.xlsx_bytes(
                "".join(samples.xlsx_row(*row) for row in ["ABCDEFGH", *xlsx_rows])
            ),
            "a.xlsx",
        ),
        (
            "contas.tc.test",
            "01/2024",
            csv_bytes(court_rows, ",", {6: "Competencia", 9: "DescricaoEvento"}),
        ),
        (
            "foro.jus.test",
            "r",
            samples.ods_bytes("".join(samples.ods_row(*row) for row in ods_rows)),
            "a.ods",
        ),
    ]
    input_dir = write_input_tables(
        tmp_path,
        release_files=[release_file(*spec) for spec in file_specs],
        portals=[samples.portal(name, "COURT", "CT") for name in catalog.LAYOUTS],
        agencies=map(samples.agency, catalog.LAYOUTS),
    )
    pay_by_portal = {}
    for portal, pay in collect_sorted_values(
        backfill_all_releases(spark, input_dir), "portal", "monthly_pay"
    ):
        pay_by_portal.setdefault(portal.split(".")[0], []).append(pay)
    assert pay_by_portal == {
        "gov": [10000, 10000],
        "es": [1300],
        "mg": [1050],
        "sp": [1000],
        "pe": [1000],
        "pr": [1000],
        "pa": [None, 2000],
        "ms": [None, 2000],
        "ro": [None, 1000],
        "contas": [0],
        "foro": [1000],
    }


def test_payslip_average_depends_on_which_subitem_remains_nested(spark, tmp_path):
    meal_allowance = {"Nome": "AUX ALIMENTACAO", "Valor12": 1200}
    thirteenth_salary = {"Nome": "13 SALARIO ANUAL", "Valor06": 1}
    subitems_by_contract = {
        "plain": [meal_allowance],
        "with 13th": [meal_allowance, thirteenth_salary],
        "13th nested": [thirteenth_salary, meal_allowance],
    }
    pages = []
    for contract_id, subitems in subitems_by_contract.items():
        base_salary = {"NomeCampo": "ValorSalarioBase", "Valor9": 1, "Valor12": 3600}
        items = [
            base_salary,
            {
                "NomeCampo": "ValorOutrasRemuneracoes",
                "Valor12": 6000,
                "SubVerbaList": subitems,
            },
        ]
        page = {
            "page_id": len(pages),
            "page_kind": "payslip",
            "page_key": contract_id,
            "fetched_at": parse_utc("2024-01-01"),
        }
        pages.append({**page, "page_body": f"show({json.dumps({'data': items})})"})
    averages_df = payslip_average_pay(
        spark, write_input_tables(tmp_path, legislature_pages=pages)
    )
    assert collect_sorted_values(
        averages_df, "contract_id", "month_no", "has_thirteenth", "monthly_pay"
    ) == [
        ("13th nested", 12, False, 10000),
        ("plain", 12, False, 10100),
        ("with 13th", 12, True, 5850),
    ]


def test_links_rank_by_month_then_position_and_pages_with_too_few_are_skipped(spark):
    def make_annex_listing(*names):
        return listing(
            "foro.jus.test",
            "".join(f'<a href="/ANEXO-VIII_{name}.ods"></a>' for name in names),
        )

    pages = [
        make_annex_listing("202413_a", "202312_b", "202401_z", "202401_c"),
        make_annex_listing("202413_d", "199901_e"),
        make_annex_listing("202401_f"),
    ]
    ranked_df = listings.extract_ranked_releases(
        table(spark, "portal_pages", pages),
        catalog.get_listing_readers(catalog.SOURCES),
    )
    assert [
        release_id[-5]
        for *_, release_id in collect_sorted_values(
            ranked_df, "page_id", "release_rank", "release_id"
        )
    ] == list("zced")


@pytest.mark.parametrize(
    ("statuses", "expected"),
    [
        ({"03": 404, "02": 200}, [date(2024, 2, 1)]),
        ({"03": None, "02": 200}, []),
        ({"03": 404, "01": 200}, []),
    ],
)
def test_latest_month_search_skips_404s_but_stops_at_errors_or_gaps(
    spark, statuses, expected
):
    probes_df = table(
        spark,
        "release_probes",
        [probe("p", f"2024-{month}", status) for month, status in statuses.items()],
    )
    latest_month_df = probes.find_latest_available_month(
        probes_df, "p", probes.FIRST_AFTER_NOT_FOUND, parse_utc("2024-03-15")
    )
    assert collect_sorted_values(latest_month_df, "pay_month") == expected


def test_archive_exactly_at_size_threshold_is_incomplete(spark):
    sizes = [
        ("2024-01", "01", 51_200_001),
        ("2024-02", "03", 51_200_000),
        ("2024-01", "09", None),
    ]
    probe_rows = [
        probe("p", month, probed_at=f"2024-03-{day}", pay_system="SIAPE", n_bytes=n)
        for month, day, n in sizes
    ]
    latest_by_day_df = probes.find_latest_complete_month_by_day(
        table(spark, "release_probes", probe_rows), "p"
    )
    assert [
        month
        for _, month in collect_sorted_values(
            latest_by_day_df, "probe_day", "pay_month"
        )
    ] == [date(2024, 1, 1)] * 2 + [None]


def test_consecutive_failed_polls_are_grouped_into_outages(spark, any_scale):
    statuses = [500, 200, 200, None, 404, 200, 503]
    polls = [
        listing("p", "", f"2024-03-0{day}", status)
        for day, status in enumerate(statuses, start=1)
    ]
    assert collect_sorted_values(
        find_outages(table(spark, "portal_pages", polls)),
        "started_at",
        "n_polls",
        "recovered_at",
    ) == [
        (parse_utc("2024-03-01"), 1, parse_utc("2024-03-02")),
        (parse_utc("2024-03-04"), 2, parse_utc("2024-03-06")),
        (parse_utc("2024-03-07"), 1, None),
    ]


def test_invite_is_parsed_from_last_complete_event(spark):
    event = calendar_text(
        'organizer;CN="Unit: A; 2":MAILTO:Ana@x',
        "ATTENDEE:mailto:ru\r\n\ti@x",
        "ATTENDEE:rui@x",
        "BEGIN:VALARM\r\nATTENDEE:alarm@x\r\nSUMMARY:Alarm\r\nEND:VALARM",
        r"SUMMARY:a\, b\\n\;\nc\x",
        "SUMMARY:second",
        "SEQUENCE:2x",
        "UIDX:other",
        'DTSTART;X=";TZID=Asia/Tokyo";TZID="America/Manaus":20240315T090000',
    )
    payloads = [
        calendar_text("ORGANIZER:early@x") + event + "BEGIN:VEVENT\r\nORGANIZER:cut@x",
        calendar_text("ORGANIZER:mailto:", "UID:1"),
    ]
    valid_row, invalid_row = collect_rows(
        invites.parse(table(spark, "invites", map(invite, payloads))).orderBy(
            "invite_id"
        )
    )
    expected = [
        None,
        0,
        False,
        "Ana@x",
        ["rui@x"] * 2,
        parse_utc("2024-03-15T13:00"),
        None,
        None,
        "a, b\\n;\nc\\x",
        None,
    ]
    assert [valid_row[name] for name in invites.MEETING_FIELDS] == expected
    assert {invalid_row[name] for name in invites.MEETING_FIELDS} == {
        None
    } and invalid_row["problem"] == "no organizer"


def test_late_stale_revision_does_not_restore_cancelled_meeting(spark, tmp_path):
    def upsert(*new_invites):
        active_df = upsert_meeting_revisions(
            spark,
            write_input_tables(tmp_path / "in", invites=new_invites),
            tmp_path / "out",
        )
        return collect_sorted_values(active_df, "uid", "participants")

    assert upsert(
        meeting_invite("a", 2, "x", cancelled=True),
        meeting_invite("b", 0, "x", "y"),
        invite(None),
    ) == [("b", ["x", "y"])]
    assert upsert(
        meeting_invite("a", 1, "x", received_at="2024-02-01"),
        meeting_invite("b", 0, "z"),
    ) == [("b", ["z"])]
    assert OutputFolder(spark, tmp_path / "out").table("quarantine").read().count() == 1


def test_back_to_back_meetings_do_not_overlap(spark, any_scale):
    schedule = [
        ("0900", "1000", "xy"),
        ("1000", "1100", "xy"),
        ("0930", "1200", "y"),
        ("1300", "1300", "x"),
    ]
    invite_rows = [
        meeting_invite(uid, 0, *participants, start=start, end=end)
        for uid, (start, end, participants) in enumerate(schedule)
    ]
    busy_time_df = meetings.compute_busy_time(
        get_active_meetings(invites.parse(table(spark, "invites", invite_rows)))
    )
    assert collect_sorted_values(busy_time_df, *busy_time_df.columns) == [
        ("x", 2, 7200, 7200, 1),
        ("y", 3, 16200, 10800, 2),
    ]


def test_late_pay_lines_split_and_merge_stored_intervals(spark, tmp_path):
    def merge(*lines):
        intervals_df = history.merge_pay_intervals(
            spark,
            write_input_tables(tmp_path / "in", pay_lines=lines),
            tmp_path / "out",
        )
        rows = collect_sorted_values(
            intervals_df, "from_month", "to_month", "recurring_pay", "is_latest"
        )
        return [
            (start.month, end.month, pay, is_latest)
            for start, end, pay, is_latest in rows
        ]

    on_time_lines = [
        pay_line(f"0{month}/2021", "10", landed_at="2021-07-01")
        for month in (1, 2, 3, 5)
    ]
    assert merge(*on_time_lines) == [(1, 3, 10, False), (5, 5, 10, True)]
    late_lines = [
        pay_line("02/2021", "5", landed_at="2021-08-01"),
        pay_line("04/2021", "10", landed_at="2022-01-01"),
    ]
    assert (
        merge(*late_lines)
        == merge()
        == [(1, 1, 10, False), (2, 2, 15, False), (3, 5, 10, True)]
    )


def test_merge_reads_only_new_files_and_deduplicates_pay_lines(spark, tmp_path):
    def merge(*lines):
        intervals_df = history.merge_pay_intervals(
            spark,
            write_input_tables(tmp_path / "in", pay_lines=lines),
            tmp_path / "out",
        )
        return collect_sorted_values(intervals_df, "recurring_pay")

    first_line = pay_line("01/2021", "10")
    assert merge(first_line) == [10]
    (processed_file,) = (tmp_path / "in" / "pay_lines.parquet").iterdir()
    original_stat = processed_file.stat()
    # Deliberately corrupt the file, preserving its size and mtime so that a file listing shows no change.
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert merge(first_line, pay_line("01/2021", "5")) == [15]


def test_pay_lines_are_counted_exactly_once_despite_out_of_order_arrival_and_interruption(
    spark, tmp_path, monkeypatch
):
    def merge(*lines):
        intervals_df = history.merge_pay_intervals(
            spark,
            write_input_tables(tmp_path / "in", pay_lines=lines),
            tmp_path / "out",
        )
        return collect_sorted_values(
            intervals_df, "from_month", "to_month", "recurring_pay"
        )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    merge(pay_line("01/2021", "10", landed_at="2021-07-01"))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(KeyedTable, "merge", raise_interrupt)
        merge(
            pay_line("02/2021", "10", landed_at="2021-07-01"),
            pay_line("03/2021", "10", landed_at="2020-12-31"),
        )
    expected = [(date(2021, 1, 1), date(2021, 4, 1), 10)]
    assert (
        merge(pay_line("04/2021", "10", landed_at="2021-06-01", line_id=-1)) == expected
    )
    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert merge() == expected
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_recompute_overwrites_only_requested_month_and_preserves_decimal_precision(
    spark, tmp_path
):
    lines = [pay_line(month, "999999999999999,99") for month in ("01/2022", "02/2022")]
    input_dir = write_input_tables(
        tmp_path / "in", pay_lines=lines, agencies=[samples.agency("es.gov.test")]
    )
    history.monthly_payroll_history(spark, input_dir, tmp_path / "out")
    recomputed_df = history.monthly_payroll_history(
        spark,
        write_input_tables(input_dir, pay_lines=lines * 999),
        tmp_path / "out",
        ["02/2022"],
    )
    assert collect_sorted_values(recomputed_df, "recurring_pay") == [
        Decimal("999999999999999.99"),
        Decimal("999999999999999990.00"),
    ]


def test_turnover_distinguishes_transfers_from_hires_and_exits(spark, any_scale):
    assignments = [
        ("1", 1, "A"),
        ("1", 2, "B"),
        ("1", 3, "B"),
        ("2", 2, "B"),
        ("2", 2, "B"),
    ]
    lines = [
        pay_line(f"0{month}/2022", "1", staff_no, agency=agency)
        for staff_no, month, agency in assignments
    ]
    turnover_df = careers.compute_turnover(table(spark, "pay_lines", lines))
    assert [
        row[1:] for row in collect_sorted_values(turnover_df, *turnover_df.columns[2:])
    ] == [
        (1, None, None, 0, 1),
        (2, 1, 1, 1, 0),
        (1, 0, 0, None, None),
    ]


def test_agency_statistics(spark, any_scale):
    pay_by_agency = {
        "equal": [0.1] * 7,
        "none": [None, 0.0, -1.0],
        "spread": [10.0, 10.0, 20.0, 60.0],
    }
    rows = [
        ("p", agency, amount)
        for agency, amounts in pay_by_agency.items()
        for amount in amounts
    ]
    statistics_df = payroll.compute_agency_statistics(
        create_local_df(spark, rows, "portal string, agency string, monthly_pay double")
    )
    assert collect_sorted_values(
        statistics_df, "agency", "n_rows", "n_paid", "median_pay", "p90_pay", "gini"
    ) == [
        ("equal", 7, 7, 0.1, 0.1, 0),
        ("none", 3, 0, None, None, None),
        ("spread", 4, 4, 15, 48, 0.4),
    ]


def test_name_suggestions_ignore_accents_and_subdomain_and_allow_one_typo(
    spark, any_scale
):
    names = [
        "JOÃO LIMA",
        "JOAO LIMMA",
        *(f"JOÃO {middle} LINA" for middle in "ABCD"),
        "JOAO LIAM",
        "JOAO",
    ]
    snapshot_df = table(
        spark,
        "snapshot_rows",
        samples.stored_payroll(dict.fromkeys(names))["snapshot_rows"],
    )
    requests_df = table(
        spark,
        "lookup_requests",
        [samples.lookup_request(1, "joao.lima@other.es.gov.test")],
    )
    suggestions_df = lookups.suggest_names(
        requests_df,
        ["es.gov.test"],
        snapshot_df.selectExpr("*", "'es.gov.test' AS portal"),
    )
    expected = [(1, "JOÃO LIMA", 0), (2, "JOAO LIMMA", 1), (3, "JOÃO A LINA", 1)]
    assert (
        collect_sorted_values(suggestions_df, "suggestion_no", "staff_name", "distance")
        == expected
    )


def test_export_preserves_nulls_overwrites_on_rerun_and_lists_rejected_addresses(
    spark, tmp_path
):
    emails = ["ana.sá@es.gov.test", "ana@es.gov.test", "a.b@abroad.example"]
    requests = [
        samples.lookup_request(request_id, email)
        for request_id, email in enumerate(emails)
    ]
    input_dir = write_input_tables(
        tmp_path / "in",
        lookup_requests=requests,
        **samples.stored_payroll({' ANA "\\ SÁ': float("nan")}),
    )
    output_folder = OutputFolder(spark, tmp_path / "out")
    for _ in range(2):
        export_matches_json(spark, input_dir, output_dir=output_folder.folder)
    (line,) = collect_sorted_values(
        spark.read.text(exported_matches_folder(spark, output_folder.folder)), "value"
    )
    assert json.loads(line) == {
        "orgao": "HEALTH",
        "nome": ' ANA "\\ SÁ',
        "valor": None,
        "email": emails[0],
    }
    rejected_rows = collect_sorted_values(
        output_folder.table("rejected_addresses").read(), "problem", "email"
    )
    assert rejected_rows == [("invalid", emails[1]), ("unrouted", emails[2])]
