"""Configuration for a release of census and survey tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from shorecount.domain import (
    BASE_YEAR,
    CENSUS_VARIABLES,
    CENSUS_YEARS,
    COUNTED_VINTAGES,
    GEOGRAPHY,
    SURVEY_VARIABLES,
)
from shorecount.errors import SetupError

# Geography levels that county totals can be allocated to.
SUBCOUNTY_GEOGRAPHIES = tuple(GEOGRAPHY)[2:]

FIRST_CENSUS_YEAR_BY_VARIABLE = {
    code: CENSUS_YEARS[COUNTED_VINTAGES.index(label)]
    for code, label in SURVEY_VARIABLES.items()
    if label in COUNTED_VINTAGES
}


@dataclass(frozen=True)
class Release:
    """The geography, years and variables of a backcast. Defaults to the 2010 release."""

    geography: str = "block group"
    # Maps each housing vintage survey variable to the first year its units count toward the stock.
    vintages: Mapping[str, int] = field(
        default_factory=FIRST_CENSUS_YEAR_BY_VARIABLE.copy
    )
    census_years: Sequence[int] = CENSUS_YEARS
    # The census year with observed small-area counts. All other years are estimated.
    base_year: int = BASE_YEAR
    # Base-year census variables for housing units, population and group quarters population.
    census_variables: Sequence[str] = tuple(CENSUS_VARIABLES)

    def __post_init__(self) -> None:
        if self.geography not in SUBCOUNTY_GEOGRAPHIES:
            raise SetupError(
                f"the geography must be one of: {', '.join(SUBCOUNTY_GEOGRAPHIES)}"
            )
        if len(self.census_years) < 2 or list(self.census_years) != sorted(
            {*self.census_years}
        ):
            raise SetupError("give two or more census years, in rising order")
        if self.base_year not in self.census_years:
            raise SetupError(f"the base year {self.base_year} is not a census year")
        if not self.vintages or min(self.vintages.values()) > self.census_years[0]:
            raise SetupError(f"no vintage counts in {self.census_years[0]}")
        if len({*self.census_variables}) != len(CENSUS_VARIABLES):
            raise SetupError(
                "name the census variables of homes, people and group quarters"
            )

    def first_counted(self) -> dict[int, list[str]]:
        """Map each census year to the vintages first counted in that year."""
        previous_years = [float("-inf"), *self.census_years]
        return {
            year: [
                code
                for code, first_year in self.vintages.items()
                if previous_year < first_year <= year
            ]
            for previous_year, year in zip(previous_years, self.census_years)
        }

    def counted_vintages(self) -> list[str]:
        """Return the vintages counted in any census year, oldest first."""
        return [code for codes in self.first_counted().values() for code in codes]
