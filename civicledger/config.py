"""Run parameters and business rules, kept as data rather than code."""

from __future__ import annotations

from dataclasses import dataclass

# Fund ID of the General Fund; every other fund, and a missing one, is "Other Funds".
GENERAL_FUND_ID = 1001
# Fund name that marks the General Fund in the position rosters.
GENERAL_FUND_NAME = "General"
GENERAL_FUND = "General Fund"
OTHER_FUNDS = "Other Funds"
FUND_CLASSES = (GENERAL_FUND, OTHER_FUNDS)

# Ledger names for the three stages of a budget cycle.
LEDGER_ACTUAL = "Actual"
LEDGER_ADOPTED = "Adopted"
LEDGER_CLS = "CLS"
LEDGERS = (LEDGER_ACTUAL, LEDGER_ADOPTED, LEDGER_CLS)

# Performance-measure types that are reported.
REPORTABLE_TYPES = ("Outcome", "Effectiveness", "Efficiency", "Output")
# Every measure type the performance site knows.
KNOWN_TYPES = REPORTABLE_TYPES + ("Input", "Story Behind the Curve")

# Position status that is never counted (permanent part-time).
PERMANENT_PART_TIME = "PPT (Perm PT)"
FUNDED = "Funded"
UNFUNDED = "Unfunded"
KNOWN_STATUSES = ("Full Time", PERMANENT_PART_TIME, "Contractual", "Part Time")

# Marks of copied or MOSS entries, matched as case-sensitive substrings (so "Copyright" matches).
EXCLUDED_MARKS_PATTERN = "(Copy)|(MOSS)"
# Literal mark of a retired measure.
RETIRED_MARK = "[No Longer Reported]"

# Sub-service rules: (program ID, case-sensitive substring of the activity name, reported
# service ID). The first matching rule wins; otherwise the program ID is the service ID.
SUBSERVICE_RULES = (
    (385, "Pre and Postnatal", "385a"),
    (385, "Legal Aid", "385b"),
    (493, "Baltimore Museum", "493a"),
    (493, "Walters Art", "493b"),
    (493, "Baltimore Symphony", "493c"),
    (493, "Maryland Zoo", "493d"),
    (590, "Baltimore Public Markets", "590a"),
    (590, "Lexington Market", "590b"),
    (590, "Baltimore Heritage Area", "590c"),
)

# Catalog titles that name a reportable service: "Service 385a:" anywhere in the title.
SERVICE_TITLE_PATTERN = "Service [0-9]{3}[a-z]?:"

# Years that get actual and target columns in the measure matrix.
MEASURE_YEARS = tuple(range(2019, 2026))


@dataclass(frozen=True)
class FiscalCalendar:
    """The three fiscal years of a budget cycle, derived from the planning year.

    For planning year Y: prior is Y-2 (actuals), projection is Y-1 (adopted
    budget) and planning is Y (current level of service).
    """

    planning_year: int = 2024

    @property
    def prior_year(self) -> int:
        return self.planning_year - 2

    @property
    def projection_year(self) -> int:
        return self.planning_year - 1

    @property
    def years(self) -> tuple[int, int, int]:
        return (self.prior_year, self.projection_year, self.planning_year)
