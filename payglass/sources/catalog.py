"""Built-in source definitions: release discovery, file layout and pay calculation for each portal."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from payglass.functions.money import uplift
from payglass.operators.payroll import gross_pay, is_recurring, sum_pay_per_person
from payglass.sources import legislature, listings, probes
from payglass.sources.landing_folder import get_landed_files
from payglass.sources.layouts import Layout, TableSpec
from payglass.sources.source import Releases, Source, get_layouts_by_portal
from payglass.sources.tables import Tables

# The legislature's release id is the payslip key of the most common month: this prefix plus the month number.
_MONTH_KEY = "Valor"


@dataclass(frozen=True)
class ListingReleasePicker:
    """Selects releases by parsing a portal's latest listing with ``reader``."""

    reader: listings.ListingParser

    def __call__(self, tables: Tables, portal: str, as_of: datetime) -> DataFrame:
        return listings.extract_ranked_releases(
            listings.get_latest_listing(tables, portal), {portal: self.reader}
        )


@dataclass(frozen=True)
class ProbeReleasePicker:
    """Selects the latest available month by applying ``rule`` to a portal's probe results."""

    rule: probes.AvailabilityRule

    def __call__(self, tables: Tables, portal: str, as_of: datetime) -> DataFrame:
        latest_month = probes.find_latest_available_month(
            tables["release_probes"], portal, self.rule, as_of
        )
        return latest_month.selectExpr(
            "date_format(pay_month, 'yyyy-MM') AS release_id"
        )


def pick_complete_archives(tables: Tables, portal: str, as_of: datetime) -> DataFrame:
    """Select the latest listed month with a complete archive for each pay system."""
    candidates = listings.extract_script_releases(
        listings.get_latest_listing(tables, portal)
    ).filter("is_candidate")
    months = probes.find_complete_months(tables["release_probes"], portal).join(
        candidates, "pay_month", "left_semi"
    )
    latest_release_id = expr(
        "date_format(max(pay_month), 'yyyyMM') || '_' || pay_system AS release_id"
    )
    return months.groupBy("pay_system").agg(latest_release_id)


def pick_common_month(tables: Tables, portal: str, as_of: datetime) -> DataFrame:
    """Select the most common last-paid month in a sample of the first roster entries."""
    selected_month = legislature.count_sampled_month_votes(
        tables["legislature_pages"]
    ).filter("is_chosen")
    return selected_month.selectExpr(f"concat('{_MONTH_KEY}', month_no) AS release_id")


def pick_greatest_landed(tables: Tables, portal: str, as_of: datetime) -> DataFrame:
    """Select the maximum landed release id, for sources whose ids sort chronologically."""
    return (
        get_landed_files(tables, [portal])
        .filter(col("portal") == portal)
        .selectExpr("max(release_id) AS release_id")
    )


def load_federal(releases: Releases) -> DataFrame:
    """Load pay rows, looking up agencies in the register of the same release."""
    base_pay = gross_pay(["salary", "other_pay"])
    return releases.with_agency_domain(
        releases.posts().withColumn("monthly_pay", uplift(base_pay))
    )


def load_with_standing_register(releases: Releases) -> DataFrame:
    """Load pay rows, looking up names and agencies in the single undated register. Non-monthly pay is subtracted."""
    base_pay = gross_pay(["gross"], subtract=["not_monthly"])
    return releases.with_agency_domain(
        releases.posts().withColumn("monthly_pay", uplift(base_pay))
    )


def load_salary_and_other_pay(releases: Releases) -> DataFrame:
    """Load one row per post, treating both salary and other pay as recurring."""
    base_pay = gross_pay(["salary", "other_pay"])
    return releases.with_agency_domain(
        releases.pay().withColumn("monthly_pay", uplift(base_pay))
    )


def load_salary_and_occasional_pay(releases: Releases) -> DataFrame:
    """Load one row per post. Occasional pay is not uplifted, as it accrues no holiday bonus or 13th salary."""
    monthly_pay = gross_pay(["occasional_pay"]).cast("double") + uplift(
        gross_pay(["salary"])
    )
    return releases.with_agency_domain(
        releases.pay().withColumn("monthly_pay", monthly_pay)
    )


def load_gross(releases: Releases) -> DataFrame:
    """Load one row per post from a single gross amount. Null pay stays null."""
    return releases.with_agency_domain(
        releases.pay().withColumn("monthly_pay", uplift(col("gross")))
    )


def load_active_staff(releases: Releases) -> DataFrame:
    """Load rows as in ``load_gross``, excluding retired staff and pensioners."""
    return load_gross(releases).filter("lower(status) = 'ativo'")


def load_state_lines(releases: Releases) -> DataFrame:
    """Sum recurring pay lines by release, agency and staff name."""
    is_recurring_pay = is_recurring("flag", "label", ["V", "v"])
    return releases.with_agency_domain(
        sum_pay_per_person(
            releases.pay(), ["release_id", "agency", "staff_name"], is_recurring_pay
        )
    )


def load_audit_court(releases: Releases) -> DataFrame:
    """Sum recurring pay lines by release and staff name. Files span several months; only the release month is used."""
    pay_lines = releases.pay().filter("month = release_id")
    is_recurring_pay = is_recurring("flag", "label", ["C", "c"])
    return releases.with_fixed_agency(
        sum_pay_per_person(pay_lines, ["release_id", "staff_name"], is_recurring_pay)
    )


def load_state_court(releases: Releases) -> DataFrame:
    """Sum recurring pay lines by release and staff name. Staff with no recurring credit are excluded."""
    pay_lines = releases.pay().filter(is_recurring("flag", "label", ["C"]))
    return releases.with_fixed_agency(
        sum_pay_per_person(pay_lines, ["release_id", "staff_name"])
    )


def load_legislature(releases: Releases) -> DataFrame:
    """Join roster entries to their payslips and compute pay for the month in the release id."""
    (release_id,) = releases.release_ids
    monthly_pay = legislature.average_pay(lit(int(release_id.removeprefix(_MONTH_KEY))))
    entries = legislature.join_roster_to_payslips(releases.tables["legislature_pages"])
    return releases.with_fixed_agency(
        entries.withColumns({"release_id": lit(release_id), "monthly_pay": monthly_pay})
    )


def load_as_published(releases: Releases) -> DataFrame:
    """Load files that already have the five payroll columns, without transforming them."""
    return releases.pay()


FEDERAL = Source(
    "gov.test",
    pick_complete_archives,
    load_federal,
    Layout(
        "zip",
        pay=TableSpec(
            {"staff_id": 2, "staff_name": 4},
            {"salary": 5, "other_pay": 15},
            member="Remuneracao",
        ),
        register=TableSpec(
            {"staff_id": 0, "agency": 24}, member="^(?!.*Remuneracao).*Cadastro"
        ),
    ),
    series_chars=5,
)
ES = Source(
    "es.gov.test",
    ListingReleasePicker(listings.titled_csv_links),
    load_state_lines,
    Layout(
        "csv",
        TableSpec(
            {"agency": 1, "staff_name": 4, "label": 16, "flag": 17}, {"amount": 19}
        ),
        separator=",",
    ),
)
MG = Source(
    "mg.gov.test",
    ListingReleasePicker(listings.period_banner),
    load_salary_and_occasional_pay,
    Layout(
        "csv",
        TableSpec({"staff_name": 1, "agency": 6}, {"salary": 9, "occasional_pay": 16}),
    ),
)
SP = Source(
    "sp.gov.test",
    ListingReleasePicker(listings.named_archive_links),
    load_salary_and_other_pay,
    Layout(
        "csv",
        TableSpec({"staff_name": "NOME", "agency": 2}, {"salary": 3, "other_pay": 5}),
    ),
)
PE = Source(
    "pe.gov.test",
    ListingReleasePicker(listings.catalogue_links),
    load_salary_and_other_pay,
    Layout(
        "csv",
        TableSpec({"agency": 0, "staff_name": 3}, {"salary": 9, "other_pay": 12}),
        decimal_mark=".",
    ),
)
PR = Source(
    "pr.gov.test",
    ProbeReleasePicker(probes.NOT_REDIRECTED),
    load_with_standing_register,
    Layout(
        "zip",
        pay=TableSpec({"staff_id": 0}, {"not_monthly": 7, "gross": 8}),
        register=TableSpec({"staff_id": 0, "staff_name": 1, "agency": 3}),
        standing_register=True,
        decimal_mark=".",
    ),
)
PA = Source(
    "pa.gov.test",
    ProbeReleasePicker(probes.HAS_RECORDS),
    load_gross,
    Layout(
        "json",
        TableSpec(
            {"staff_id": "id_funcionario", "staff_name": "nome", "agency": "orgao"},
            {"gross": "salario_bruto"},
        ),
    ),
)
MS = Source(
    "ms.gov.test",
    ProbeReleasePicker(probes.FIRST_AFTER_NOT_FOUND),
    load_gross,
    Layout(
        "json",
        TableSpec(
            {"staff_id": "matricula", "staff_name": "nome", "agency": "orgao"},
            {"gross": "remuneracaoFixa"},
        ),
    ),
)
RO = Source(
    "ro.gov.test",
    ListingReleasePicker(listings.preselected_month),
    load_active_staff,
    Layout(
        "xlsx",
        TableSpec({"staff_name": 0, "agency": 1, "status": 3}, {"gross": 7}),
        sheet=0,
    ),
)
AUDIT_COURT = Source(
    "contas.tc.test",
    ListingReleasePicker(listings.api_records),
    load_audit_court,
    Layout(
        "csv",
        TableSpec(
            {
                "staff_name": 1,
                "month": "Competencia",
                "flag": 7,
                "label": "DescricaoEvento",
            },
            {"amount": 11},
        ),
        separator=",",
    ),
)
STATE_COURT = Source(
    "foro.jus.test",
    ListingReleasePicker(listings.annex_links),
    load_state_court,
    Layout(
        "ods",
        TableSpec(
            {"staff_name": "NOME", "label": 8, "flag": "TIPO"}, {"amount": "VALOR"}
        ),
        sheet=2,
    ),
)
LEGISLATURE = Source(
    "al.es.gov.test", pick_common_month, load_legislature, reads=("legislature_pages",)
)
COMPANY = Source(
    "corp.test",
    pick_greatest_landed,
    load_as_published,
    Layout(
        "csv",
        TableSpec(
            {
                "staff_name": "NOME",
                "agency": "ORGAO",
                "acronym": "SIGLA",
                "agency_domain": "DOMINIO",
            },
            {"monthly_pay": "REMUNERACAO_MENSAL_MEDIA"},
        ),
        separator=",",
        decimal_mark=".",
    ),
)

SOURCES = (
    FEDERAL,
    ES,
    MG,
    SP,
    PE,
    PR,
    PA,
    MS,
    RO,
    AUDIT_COURT,
    STATE_COURT,
    LEGISLATURE,
    COMPANY,
)
LAYOUTS = get_layouts_by_portal(SOURCES)


def get_sources_with_suffix(country_suffix: str) -> tuple[Source, ...]:
    """Return the built-in sources with each portal's top-level domain replaced by a suffix such as ``.br``."""
    return tuple(
        replace(source, portal=source.portal.rpartition(".")[0] + country_suffix)
        for source in SOURCES
    )


def get_listing_readers(sources: Iterable[Source]) -> dict[str, listings.ListingParser]:
    """Return the parser of each listing-based source, keyed by portal."""
    return {
        source.portal: source.pick.reader
        for source in sources
        if isinstance(source.pick, ListingReleasePicker)
    }


def get_probe_rules(sources: Iterable[Source]) -> dict[str, probes.AvailabilityRule]:
    """Return the availability rule of each probe-based source, keyed by portal."""
    return {
        source.portal: source.pick.rule
        for source in sources
        if isinstance(source.pick, ProbeReleasePicker)
    }
