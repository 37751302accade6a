"""Cleaning profiles that map columns to cleaning rules.

`WAREHOUSE_PROFILE` recovers as many values as possible for the star schema. `AUDITED_PROFILE` is stricter about dates
and negative values, and its repairs are recorded in the change log. Derive custom profiles with `dataclasses.replace`.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from policymill.clock import to_utc

DAYS_PER_YEAR = 365.25

# Target type for each numeric column of a policy row.
NUMBER_TYPES = {
    "Premium": "double",
    "Cost_claims_year": "double",
    "Value_vehicle": "double",
    "Power": "double",
    "Weight": "double",
    "Length": "double",
    "Cylinder_capacity": "int",
    "Year_matriculation": "int",
    "Seniority": "int",
    "Policies_in_force": "bigint",
    "Max_policies": "bigint",
    "Max_products": "bigint",
    "N_claims_year": "bigint",
    "N_claims_history": "bigint",
}


@dataclass(frozen=True)
class CleaningProfile:
    """Configuration for cleaning a table. Rules for columns missing from the table are skipped.

    Attributes:
        date_markers: Column name substrings that identify date columns.
        dates_by_type: Whether to also detect date columns by their date or timestamp type, regardless of name.
        spellings: Accepted date formats in priority order; see `functions.dates`.
        number_types: Target type per numeric column: "int", "bigint" or "double".
        truncate_fractions: Whether a numeric 12.7 cast to an integer column is truncated to 12 instead of set to null.
        nan_is_missing: Whether NaN in a numeric column becomes null.
        made_positive: Numeric columns converted to their absolute value. Negatives in other columns become null.
        zero_is_missing: Numeric columns in which 0 represents a missing value.
        any_white_space_is_blank: Whether strings of tabs or no-break spaces count as blank, or only strings of spaces.
        year_columns: Numeric columns that must be between `first_year` and the run year.
        birth_columns: Date columns that must give an age between `min_age` and `max_age` on the run date.
    """

    date_markers: tuple[str, ...]
    dates_by_type: bool
    spellings: tuple[str, ...]
    number_types: Mapping[str, str]
    truncate_fractions: bool = False
    nan_is_missing: bool = False
    made_positive: tuple[str, ...] = ()
    zero_is_missing: tuple[str, ...] = ()
    any_white_space_is_blank: bool = False
    year_columns: tuple[str, ...] = ("Year_matriculation",)
    birth_columns: tuple[str, ...] = ("Date_birth",)
    first_year: int = 1900
    min_age: int = 16
    max_age: int = 110

    @property
    def never_negative(self) -> tuple[str, ...]:
        """The numeric columns in which negative values become null."""
        exempt_columns = self.made_positive + self.year_columns
        return tuple(name for name in self.number_types if name not in exempt_columns)

    def year_bounds(self, run_time: datetime) -> tuple[int, int]:
        """Return the earliest and latest valid year."""
        return self.first_year, to_utc(run_time).year

    def birth_bounds(self, run_time: datetime) -> tuple[date, date]:
        """Return the earliest and latest valid birth date."""
        run_date = to_utc(run_time).date()
        return (
            run_date - timedelta(days=math.floor(self.max_age * DAYS_PER_YEAR)),
            run_date - timedelta(days=math.ceil(self.min_age * DAYS_PER_YEAR)),
        )


WAREHOUSE_PROFILE = CleaningProfile(
    date_markers=("Date", "DATE", "date"),
    dates_by_type=True,
    # Accepted date formats. Day-first takes priority over month-first, so 03/04/2015 is parsed as 3 April.
    spellings=(
        "Y-M-D h:m:s.f",
        "Y-M-D h:m:s",
        "Y-M-D",
        "D/M/Y",
        "M/D/Y",
        "Y/M/D",
        "D-M-Y",
        "M-D-Y",
        "D.M.Y",
        "Y.M.D",
        "Mon D Y",
        "D Mon Y",
        "Month D Y",
        "D Month Y",
    ),
    number_types=NUMBER_TYPES,
    made_positive=("Premium", "Cost_claims_year", "Value_vehicle"),
    zero_is_missing=("Weight", "Length", "Seniority"),
)

AUDITED_PROFILE = CleaningProfile(
    date_markers=("Date",),
    dates_by_type=False,
    # Accepted date formats, in priority order.
    spellings=("Y-M-D", "D/M/Y", "M/D/Y", "D-M-Y", "Y/M/D", "D.M.Y"),
    number_types=NUMBER_TYPES,
    truncate_fractions=True,
    nan_is_missing=True,
    any_white_space_is_blank=True,
)
