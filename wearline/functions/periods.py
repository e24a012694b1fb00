"""Calendar periods and period-based timestamp offsets.

Every period type assigns consecutive indices to its periods. Bucketing, gap filling and shifting
to the next anchor date then reduce to integer arithmetic.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    lit,
    month,
    pmod,
    timestamp_add,
    year,
)

from wearline.functions.missing import ColumnOrName, as_column
from wearline.functions.times import (
    epoch_micros,
    from_epoch_micros,
    micros,
    micros_between,
    midnight,
    time_literal,
)


class Period(ABC):
    """Base class for bucketing timestamps into consecutively indexed periods."""

    @abstractmethod
    def number(self, time: ColumnOrName) -> Column:
        """Return the index of the period containing ``time``."""

    @abstractmethod
    def start(self, index: Column) -> Column:
        """Return the first microsecond of the period at ``index``."""

    def end(self, index: Column) -> Column:
        """Return the last microsecond of the period at ``index``."""
        return self.start(index + 1) - expr("INTERVAL 1 MICROSECOND")

    def start_of(self, time: ColumnOrName) -> Column:
        """Return the first microsecond of the period containing ``time``."""
        return self.start(self.number(time))

    def end_of(self, time: ColumnOrName) -> Column:
        """Return the last microsecond of the period containing ``time``."""
        return self.end(self.number(time))


@dataclass(frozen=True)
class FixedPeriod(Period):
    """Fixed-length periods aligned to 1970-01-01 plus ``offset``."""

    length: timedelta
    offset: timedelta = timedelta(0)

    def number(self, time: ColumnOrName) -> Column:
        elapsed = epoch_micros(time) - micros(self.offset)
        length = lit(micros(self.length))
        return call_function("div", elapsed - pmod(elapsed, length), length)

    def start(self, index: Column) -> Column:
        return from_epoch_micros(index * micros(self.length) + micros(self.offset))


@dataclass(frozen=True)
class AnchoredPeriod(Period):
    """Fixed-length periods aligned to each row's timestamp in the column named by ``origin``."""

    length: timedelta
    origin: str

    def number(self, time: ColumnOrName) -> Column:
        return FixedPeriod(self.length).number(
            from_epoch_micros(micros_between(self.origin, time))
        )

    def start(self, index: Column) -> Column:
        return from_epoch_micros(
            index * micros(self.length) + epoch_micros(self.origin)
        )


@dataclass(frozen=True)
class MonthPeriod(Period):
    """Periods of ``count`` calendar months aligned to ``first_month`` of 1970."""

    count: int
    first_month: int = 1

    def number(self, time: ColumnOrName) -> Column:
        months = (year(time) - 1970) * 12 + month(time) - self.first_month
        return floor(months / self.count)

    def start(self, index: Column) -> Column:
        origin = time_literal(f"1970-{self.first_month:02}-01")
        return timestamp_add("MONTH", index * self.count, origin)


DAY = FixedPeriod(timedelta(days=1))
WEEK = FixedPeriod(timedelta(days=7), offset=timedelta(days=4))  # Monday to Sunday
MONTH = MonthPeriod(1)
QUARTER = MonthPeriod(3)
YEAR = MonthPeriod(12)


def week_starting_on(weekday: int) -> Period:
    """Return a weekly period starting on ``weekday`` (Monday = 0)."""
    return FixedPeriod(WEEK.length, WEEK.offset + timedelta(days=weekday))


def shift_calendar(
    time: ColumnOrName, years: int = 0, months: int = 0, days: int = 0
) -> Column:
    """Shift by calendar units, preserving the time of day. Month shifts clamp to the month end."""
    shifted = timestamp_add("MONTH", lit(12 * years + months), as_column(time))
    return timestamp_add("DAY", lit(days), shifted)


def shift_to_start(time: ColumnOrName, period: Period, steps: int = 1) -> Column:
    """Shift to the ``steps``-th period start after the date, or before it if negative.

    Preserves the time of day. A date on a period start shifts a full period unless ``steps`` is 0.
    """
    if steps > 0:
        return _replace_date(period.start(period.number(time) + steps), time)
    previous_day = shift_calendar(time, days=-1)
    return _replace_date(period.start(period.number(previous_day) + steps + 1), time)


def shift_to_end(time: ColumnOrName, period: Period, steps: int = 1) -> Column:
    """Shift to the last day of a period, following the same rules as ``shift_to_start``."""
    return shift_calendar(
        shift_to_start(shift_calendar(time, days=1), period, steps), days=-1
    )


def _replace_date(new_date: Column, time: ColumnOrName) -> Column:
    return midnight(new_date) + (as_column(time) - midnight(time))
