"""File formats and field mappings for a portal's release files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

PAY = "pay"
REGISTER = "register"

# Join key between the pay table and the staff register.
STAFF_ID = "staff_id"

# Zero-based index of the payroll sheet, unless a layout overrides it.
DEFAULT_SHEETS = {"xlsx": 0, "ods": 2}

SEPARATORS = ";,\t|"


@dataclass(frozen=True)
class TableSpec:
    """Field mapping for one table in a release. Fields are located by zero-based position, header name or JSON key.

    ``member`` is a pattern for the table's name inside a ZIP archive; the last match is read.
    """

    texts: Mapping[str, int | str] = field(default_factory=dict)
    amounts: Mapping[str, int | str] = field(default_factory=dict)
    member: str = ""

    @property
    def fields(self) -> dict[str, int | str]:
        """All fields, in the order in which the decoders return their cells."""
        return {**self.texts, **self.amounts}


@dataclass(frozen=True)
class Layout:
    """A portal's file format, with its pay table and an optional staff register.

    The register is included in each archive or, with ``standing_register``, published as a separate release.
    That release has the reserved id ``register``, which no payroll release may use. If ``separator`` is None,
    each file's delimiter is inferred as the most frequent of ``SEPARATORS`` in its header line.
    """

    file_type: str
    pay: TableSpec = field(default_factory=TableSpec)
    register: TableSpec | None = None
    standing_register: bool = False
    separator: str | None = ";"
    decimal_mark: str = ","
    sheet: int | None = None

    @property
    def parts(self) -> dict[str, TableSpec]:
        """The tables that the portal publishes, by name."""
        return (
            {PAY: self.pay, REGISTER: self.register}
            if self.register
            else {PAY: self.pay}
        )

    @property
    def sheet_no(self) -> int:
        """The index of the sheet to read from a workbook."""
        return DEFAULT_SHEETS[self.file_type] if self.sheet is None else self.sheet

    @property
    def joins_on_staff_id(self) -> bool:
        """Whether the layout has a register and both tables have a staff id."""
        return bool(self.register) and all(
            STAFF_ID in part.texts for part in self.parts.values()
        )

    def needs(self, release_ids: Iterable[str]) -> list[str]:
        """Return the given release ids, plus the register release if it is published separately."""
        return [*release_ids, REGISTER] if self.standing_register else list(release_ids)

    def parts_in(self, release_id: str) -> dict[str, TableSpec]:
        """Return the tables that each file of a release must contain."""
        if not self.standing_register:
            return self.parts
        return {REGISTER: self.register} if release_id == REGISTER else {PAY: self.pay}
