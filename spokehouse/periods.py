"""Date ranges and the default reporting period."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, lit, sequence


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` through ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot end on {self.last}, before its start {self.first}"
            )

    @property
    def n_days(self) -> int:
        return (self.last - self.first).days + 1

    def starting_earlier(self, days: int) -> "Period":
        return Period(self.first - timedelta(days=days), self.last)

    def preceding(self) -> "Period":
        """Return the period of the same length that ends the day before this one starts."""
        return Period(
            self.first - timedelta(days=self.n_days), self.first - timedelta(days=1)
        )

    def holds(self, column: str) -> Column:
        return col(column).between(self.first, self.last)

    def each_day(self) -> Column:
        """Return a column expression that explodes each row into one row per day of the period."""
        return explode(sequence(lit(self.first), lit(self.last)))


REPORTING_YEARS = Period(date(2017, 1, 1), date(2018, 12, 31))
AS_OF = REPORTING_YEARS.last
