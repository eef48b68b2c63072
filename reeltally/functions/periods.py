"""Date ranges and reporting periods."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array, date_format, explode, lit, to_date, trunc

ALL_TIME = "all"
GRAINS = ("day", "week", "month", "year")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. A ``start`` or ``end`` of ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"The range starts on {self.start}, after its end on {self.end}"
            )

    def contains(self, date_col: Column) -> Column:
        """Build a range filter on ``date_col`` that supports predicate pushdown."""
        condition = lit(True)
        if self.start:
            condition &= date_col >= self.start
        if self.end:
            condition &= date_col <= self.end
        return condition


def period_start(date_col: str, grain: str) -> Column:
    """Truncate a date to the start of its day, week, month or year. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"The grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    return to_date(date_col) if grain == "day" else trunc(date_col, grain)


def month_label(date_col: Column | str) -> Column:
    """Format a date as a month label, e.g. ``2023-04``."""
    return date_format(date_col, "yyyy-MM")


def explode_periods(date_col: str) -> Column:
    """Explode a date into three rows: ``all``, its year (``2023``) and its month (``2023-04``)."""
    return explode(
        array(lit(ALL_TIME), date_format(date_col, "yyyy"), month_label(date_col))
    )
