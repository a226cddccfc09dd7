"""Extension point for data sources: each source pairs a release selector with a payroll loader."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from payglass.cluster import create_local_df
from payglass.operators.heavy_hitters import JoinSketch
from payglass.operators.payroll import (
    conform_schema,
    join_register,
    with_agency_domain,
    with_fixed_agency,
)
from payglass.sources.files import parse_typed_rows
from payglass.sources.layouts import PAY, REGISTER, STAFF_ID, Layout
from payglass.sources.records import Records
from payglass.sources.tables import Tables

ReleaseSelector = Callable[[Tables, str, datetime], DataFrame]
PayrollLoader = Callable[["Releases"], DataFrame]


@dataclass(frozen=True)
class Source:
    """The source definition for one portal.

    ``pick(tables, portal, as_of)`` returns the latest releases in a ``release_id`` column.
    ``load(releases)`` returns their payroll: the five required columns and, optionally, ``release_id``
    and ``problem``. Rows with a problem are reported instead of published. ``reads`` lists any additional landed
    tables that the loader uses.

    ``name`` defaults to the first label of the portal's domain and is preserved when the source is moved to another
    root domain with ``dataclasses.replace``. If the portal publishes several release series in parallel, the last
    ``series_chars`` characters of a release id identify its series.
    """

    portal: str
    pick: ReleaseSelector
    load: PayrollLoader
    layout: Layout | None = None
    jurisdiction: str | None = None
    portal_url: str | None = None
    reads: tuple[str, ...] = ()
    name: str = ""
    series_chars: int = 0

    def __post_init__(self):
        object.__setattr__(self, "name", self.name or self.portal.partition(".")[0])

    @property
    def input_tables(self) -> tuple[str, ...]:
        """The landed tables that a load depends on; empty if the source has neither a layout nor ``reads``."""
        source_tables = ("release_files", *self.reads) if self.layout else self.reads
        return source_tables and (*source_tables, "portals", "agencies")

    def newest_releases(self, tables: Tables, as_of: datetime) -> DataFrame:
        """Run the release selector and return ``portal`` with each non-null ``release_id``."""
        selected_df = self.pick(tables, self.portal, as_of)
        return selected_df.select(
            lit(self.portal).alias("portal"), expr("string(release_id) AS release_id")
        ).dropna()


@dataclass(frozen=True)
class Releases:
    """The input to a loader: the records of the releases to load, plus the supporting tables."""

    source: Source
    tables: Tables
    records: DataFrame | None
    release_ids: tuple[str, ...] = ()
    agencies: DataFrame | None = None
    sketch: JoinSketch | None = None

    def pay(self) -> DataFrame:
        """Return the pay rows, with the fields defined by the layout."""
        return self._rows(PAY).filter(f"release_id != '{REGISTER}'")

    def register(self) -> DataFrame:
        """Return the staff register rows, with the fields defined by the layout."""
        return self._rows(REGISTER)

    def posts(self) -> DataFrame:
        """Join pay rows on ``staff_id`` to the standing register if there is one, or else to their release's register."""
        join_keys = (
            [STAFF_ID]
            if self.source.layout.standing_register
            else ["release_id", STAFF_ID]
        )
        return join_register(self.pay(), self.register(), join_keys, self.sketch)

    def with_agency_domain(self, rows: DataFrame) -> DataFrame:
        """Look up each row's agency in the agencies dimension table."""
        agencies_df = (
            self.tables["agencies"] if self.agencies is None else self.agencies
        )
        return with_agency_domain(rows, agencies_df, self.source.portal)

    def with_fixed_agency(self, rows: DataFrame) -> DataFrame:
        """Assign the portal's fixed agency to every row."""
        return with_fixed_agency(rows, self.tables["portals"], self.source.portal)

    def load(self) -> DataFrame:
        """Run the source's loader, validate its output schema and add the ``portal`` column."""
        payroll_df = conform_schema(self.source.load(self), "problem", "release_id")
        return payroll_df.select(lit(self.source.portal).alias("portal"), "*")

    def _rows(self, part: str) -> DataFrame:
        return parse_typed_rows(
            self.records.filter(col("portal") == self.source.portal),
            self.source.layout,
            part,
        )


def register_source(
    jurisdiction: str,
    portal: str,
    portal_url: str,
    pick: ReleaseSelector,
    load: PayrollLoader,
    layout: Layout | None = None,
) -> Source:
    """Define a custom source that can be passed to any job that accepts ``sources``.

    Raises a ``ValueError`` listing every missing or malformed argument.
    """
    checks = {
        "jurisdiction": isinstance(jurisdiction, str) and jurisdiction.strip(),
        "portal (a root domain)": isinstance(portal, str)
        and re.fullmatch(r"[\w-]+(\.[\w-]+)*", portal),
        "portal_url": isinstance(portal_url, str) and portal_url.strip(),
        "pick": callable(pick),
        "load": callable(load),
    }
    invalid_args = [name for name, passed in checks.items() if not passed]
    if invalid_args:
        raise ValueError(f"the registration lacks {', '.join(invalid_args)}")
    return Source(portal.lower(), pick, load, layout, jurisdiction, portal_url)


def load_payrolls(
    sources: Iterable[Source], tables: Tables, records: Records
) -> DataFrame:
    """Union the payrolls of all releases in ``records``, without merging or averaging rows."""
    payroll_dfs = [
        Releases(
            source, tables, records.rows, sketch=records.sketches.get(source.portal)
        ).load()
        for source in sources
        if source.layout
    ]
    return (
        reduce(DataFrame.unionByName, payroll_dfs)
        .filter("problem IS NULL")
        .drop("problem")
    )


def get_layouts_by_portal(sources: Iterable[Source]) -> dict[str, Layout]:
    """Return the layouts of the file-based sources, keyed by portal."""
    return {source.portal: source.layout for source in sources if source.layout}


def get_registered_portals(tables: Tables, sources: Iterable[Source]) -> DataFrame:
    """Combine the ``portals`` table with the sources registered in code, which take precedence."""
    portals_df = tables["portals"].select("portal", "jurisdiction", "portal_url")
    custom_portals = [
        (source.portal, source.jurisdiction, source.portal_url)
        for source in sources
        if source.jurisdiction
    ]
    if not custom_portals:
        return portals_df
    other_portals_df = portals_df.filter(
        ~col("portal").isin([portal for portal, _, _ in custom_portals])
    )
    return other_portals_df.union(
        create_local_df(tables.spark, custom_portals, portals_df.schema.toDDL())
    )
