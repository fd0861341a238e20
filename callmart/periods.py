"""Date parameters for jobs. Dates never come from the system clock, so reruns are reproducible."""

from dataclasses import dataclass
from datetime import date


def next_month(month: date) -> date:
    """Return the first day of the month after ``month``."""
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)


@dataclass(frozen=True)
class ObservationWindow:
    """An inclusive range of calendar months in which churn is observed, each represented by its first day."""

    first_month: date
    last_month: date

    def __post_init__(self) -> None:
        if self.first_month.day != 1 or self.last_month.day != 1:
            raise ValueError("A month is named by its first day.")
        if self.first_month > self.last_month:
            raise ValueError("The observation window ends before it starts.")

    @classmethod
    def parse(cls, text: str) -> "ObservationWindow":
        """Parse a window from a string such as ``2021-01..2021-04``."""
        first, last = (date.fromisoformat(f"{month}-01") for month in text.split(".."))
        return cls(first, last)

    @property
    def months(self) -> list[date]:
        """All months in the window, in chronological order."""
        months = [self.first_month]
        while months[-1] < self.last_month:
            months.append(next_month(months[-1]))
        return months


# Default reference date for measuring ages and open contracts. Jobs can override it.
DEFAULT_AS_OF = date(2023, 10, 31)
DEFAULT_WINDOW = ObservationWindow(date(2021, 1, 1), date(2021, 4, 1))
