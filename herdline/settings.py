"""Analysis parameters. Operators accept them as arguments and use these values as defaults."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import add_months, col, lit, month, year


@dataclass(frozen=True)
class AnalysisWindow:
    """An inclusive date range whose calendar months are indexed from 0."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the window ends on {self.end}, before its start on {self.start}"
            )

    @property
    def months(self) -> int:
        """The number of calendar months that overlap the window."""
        return (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )

    def contains(self, date_col: str) -> Column:
        """Return whether the date falls within the window, or null for a null date."""
        return col(date_col).between(self.start, self.end)

    def month_no(self, date_col: Column | str) -> Column:
        """Return a date's zero-based month index, relative to the start of the window."""
        return (
            year(date_col) * 12
            + month(date_col)
            - (self.start.year * 12 + self.start.month)
        )

    def month_start(self, month_index: Column | str) -> Column:
        """Return the first day of the month at the given index."""
        return add_months(lit(self.start.replace(day=1)), month_index)


class Location(NamedTuple):
    """A latitude and longitude in degrees; west and south are negative."""

    lat: float
    lon: float


# Five trade years, each from October to September.
WINDOW = AnalysisWindow(date(2019, 10, 1), date(2024, 9, 30))

# The home province's code, the source CRS of its boundaries and the CRS used to measure them.
PROVINCE = "48"
NATIONAL_CRS = "EPSG:3347"
PROVINCIAL_CRS = "EPSG:3400"

# The border crossing through which the province trades.
PORT_OF_ENTRY = Location(lat=49.001291, lon=-111.960102)

# FIPS codes of the states and territories outside the contiguous United States.
NON_CONTIGUOUS_STATE_FIPS = ("02", "15", "60", "66", "69", "72", "78")

# Census filters for cattle inventory records, and for the county-level totals among them.
CATTLE_INVENTORY = {
    "source_desc": "CENSUS",
    "year": "2022",
    "commodity_desc": "CATTLE",
    "short_desc": "CATTLE, INCL CALVES - INVENTORY",
}
COUNTY_CATTLE_TOTAL = {
    **CATTLE_INVENTORY,
    "agg_level_desc": "COUNTY",
    "domain_desc": "TOTAL",
}
