"""Compare the portal, search and legislature page jobs with reference results from standard parsers on the sample tables."""

from payglass.plans import agencies, discovery
from payglass.plans import legislature as legislature_jobs
from payglass.storage.table import OutputFolder
from payglass.streaming.releases import stream_release_changes
from tests.plain import legislature, pages, payrolls
from tests.plain.basics import current, field, group_by, select_columns
from tests.support import assert_same_rows, collect_sorted_values


def test_page_links(spark, input_dir, landed):
    expected = [
        {"page_id": page["page_id"], "link_no": link_no, **link}
        for page in landed["portal_pages"]
        for link_no, link in enumerate(pages.extract_links(page["page_body"]), start=1)
    ]
    assert_same_rows(discovery.page_links(spark, input_dir), expected)


def test_page_announced_month(spark, input_dir, landed):
    expected = [
        select_columns(page, "page_id", "portal")
        | dict(zip(["pay_month", "release_id"], pages.extract_announced_release(page)))
        for page in pages.filter_successful_listings(
            landed["portal_pages"], *pages.MONTH_PORTALS
        )
    ]
    assert_same_rows(discovery.page_announced_month(spark, input_dir), expected)


def test_page_script_releases(spark, input_dir, landed):
    expected = [
        {"page_id": page["page_id"], **entry}
        for page in landed["portal_pages"]
        for entry in pages.extract_script_entries(page["page_body"])
    ]
    assert_same_rows(discovery.page_script_releases(spark, input_dir), expected)


def test_listing_latest_releases(spark, input_dir, landed):
    expected = [
        {
            **select_columns(page, "page_id", "portal"),
            "release_rank": rank,
            "pay_month": month,
            "release_id": release_id,
        }
        for page in pages.filter_successful_listings(
            landed["portal_pages"], *pages.LINK_PORTALS
        )
        for rank, (month, release_id) in enumerate(
            pages.select_latest_releases(page), start=1
        )
    ]
    assert_same_rows(discovery.listing_latest_releases(spark, input_dir), expected)


def test_resolve_download_links(spark, input_dir, landed):
    listings = pages.filter_successful_listings(landed["portal_pages"], "pe.gov.test")
    resources = group_by(landed["portal_pages"], "portal", "page_kind", "http_status")[
        "pe.gov.test", "resource", 200
    ]
    expected = []
    for release_id in {
        release_id
        for page in listings
        for _, release_id in pages.extract_release_links(page)
    } - {None}:
        release_pages = [
            page for page in resources if page["page_url"].split("/")[-1] == release_id
        ]
        (page,) = current(release_pages, [], ["fetched_at", "page_id"]) or [{}]
        urls = [
            link["href"]
            for link in pages.extract_links(page.get("page_body"))
            if "Baixar" in link["link_text"]
        ]
        expected.append(
            {
                "release_id": release_id,
                "page_id": page.get("page_id"),
                "download_url": [*urls, None][0],
            }
        )
    assert_same_rows(discovery.resolve_download_links(spark, input_dir), expected)


def test_stream_release_changes(spark, input_dir, landed):
    listings = pages.filter_successful_listings(
        landed["portal_pages"], *pages.LINK_PORTALS, *pages.MONTH_PORTALS
    )
    observations = [
        {**page, "release_id": release_id}
        for page in listings
        for release_id in pages.extract_release_ids(page)
    ]
    expected = [
        {
            "portal": portal,
            "release_id": release_id,
            "first_seen_at": min(page["fetched_at"] for page in polls),
            "last_seen_at": max(page["fetched_at"] for page in polls),
            "n_polls": len(polls),
        }
        for (portal, release_id), polls in group_by(
            observations, "portal", "release_id"
        ).items()
    ]
    assert_same_rows(stream_release_changes(spark, input_dir), expected)


def test_search_hits(spark, input_dir, landed):
    expected = [
        hit
        for page in landed["search_pages"]
        for hit in pages.extract_search_hits(page)
    ]
    assert_same_rows(agencies.search_hits(spark, input_dir), expected)


def test_extend_agencies_is_idempotent_and_exports_json(
    spark, input_dir, landed, tmp_path
):
    expected = pages.extend_agencies(landed)
    assert_same_rows(agencies.extend_agencies(spark, input_dir, tmp_path), expected)
    assert_same_rows(
        agencies.extend_agencies(spark, input_dir, tmp_path),
        [{**r, "is_new": False} for r in expected],
    )
    export_df = OutputFolder(spark, tmp_path).read("agencies_json")
    exported_rows = collect_sorted_values(export_df, "nome", "dominio", "sigla", "tld")
    assert exported_rows == collect_sorted_values(
        expected, "agency", "agency_domain", "acronym", "portal"
    )


def test_agency_domain_drift(spark, input_dir, landed):
    resolved_domains = pages.searched_domains(landed["search_pages"])
    stored_payrolls = payrolls.stored(landed)
    expected = []
    for row in landed["agencies"]:
        domain = resolved_domains.get(
            (row["portal"], row["agency"]), row["agency_domain"]
        )
        if domain.lower() != row["agency_domain"].lower():
            n_rows = sum(
                record["agency"] == row["agency"]
                for record in stored_payrolls.get(row["portal"], (None, []))[1]
            )
            drift = {
                "stored_domain": row["agency_domain"],
                "found_domain": domain,
                "n_rows": n_rows,
            }
            expected.append(select_columns(row, "portal", "agency") | drift)
    assert_same_rows(agencies.agency_domain_drift(spark, input_dir), expected)


def test_legislature_roster(spark, input_dir, landed):
    assert_same_rows(
        legislature_jobs.legislature_roster(spark, input_dir),
        legislature.parse_roster(landed["legislature_pages"]),
    )


def test_open_contracts(spark, input_dir, landed):
    assert_same_rows(
        legislature_jobs.open_contracts(spark, input_dir),
        legislature.parse_contracts(landed["legislature_pages"]),
    )


def test_payslip_items(spark, input_dir, landed):
    expected = [
        {
            "contract_id": contract_id,
            "item_no": item_no,
            "child_no": child_no,
            "month_no": month_no,
            "field_name": field(line, "NomeCampo"),
            "pay_label": field(line, "Nome"),
            "amount": amount,
        }
        for contract_id, items in legislature.parse_payslips(
            landed["legislature_pages"]
        ).items()
        for item_no, item in enumerate(items, start=1)
        for child_no, line in enumerate([item, legislature.get_first_child(item)])
        for month_no, amount in legislature.months(line).items()
    ]
    assert_same_rows(legislature_jobs.payslip_items(spark, input_dir), expected)


def test_payslip_average_pay(spark, input_dir, landed):
    expected = [
        {
            "contract_id": contract_id,
            "month_no": month_no,
            "has_thirteenth": legislature.has_thirteenth(items),
            "monthly_pay": legislature.average_pay(items, month_no),
        }
        for contract_id, items in legislature.parse_payslips(
            landed["legislature_pages"]
        ).items()
        if (month_no := legislature.last_paid_month(items))
    ]
    assert_same_rows(legislature_jobs.payslip_average_pay(spark, input_dir), expected)


def test_legislature_modal_month(spark, input_dir, landed):
    expected = legislature.count_month_votes(landed["legislature_pages"])
    assert_same_rows(
        legislature_jobs.legislature_modal_month(spark, input_dir), expected
    )
