"""Working-day arithmetic as column expressions, avoiding a join to a calendar table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    flatten,
    floor,
    format_string,
    get,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from wearline.functions.missing import ColumnOrName, as_column


@dataclass(frozen=True)
class WorkCalendar:
    """A business calendar defined by working weekdays and holidays.

    Attributes:
        weekdays: working weekdays (Monday = 0).
        yearly_holidays: annually recurring holidays as ``(month, day)`` pairs.
        holidays: one-off holiday dates.
    """

    weekdays: tuple[int, ...] = (0, 1, 2, 3, 4)
    yearly_holidays: tuple[tuple[int, int], ...] = ()
    holidays: tuple[date, ...] = ()

    def __post_init__(self) -> None:
        if not set(self.weekdays) <= set(range(7)):
            raise ValueError("Weekdays run from 0 for Monday to 6")
        if 52 * len(set(self.weekdays)) <= len(self.yearly_holidays):
            raise ValueError("The calendar may leave a year without working days")

    def is_working_day(self, day: ColumnOrName) -> Column:
        """Check whether a date is a working day."""
        day = as_column(day).cast("date")
        is_workday = F.weekday(day).isin(*self.weekdays)
        if self.yearly_holidays:
            holiday_keys = [
                100 * month + day_no for month, day_no in self.yearly_holidays
            ]
            is_workday &= ~(100 * F.month(day) + dayofmonth(day)).isin(*holiday_keys)
        if self.holidays:
            is_workday &= ~day.isin(*self.holidays)
        return is_workday

    def working_days(self, start: ColumnOrName, end: ColumnOrName) -> Column:
        """Return an array of the working days from ``start`` to ``end`` inclusive."""
        start, end = as_column(start).cast("date"), as_column(end).cast("date")
        return F.filter(
            sequence(start, end), lambda day: (start <= end) & self.is_working_day(day)
        )

    def shift(self, day: ColumnOrName, steps: int) -> Column:
        """Return the ``steps``-th working day after a date, or before it if negative.

        If ``steps`` is 0, working days are unchanged and other days roll forward to the next one.
        """
        day = as_column(day).cast("date")
        if steps == 0:
            return self.shift(date_sub(day, 1), 1)
        sign = 1 if steps > 0 else -1
        offsets = sequence(lit(sign), lit(sign * self._days_to_hold(abs(steps))))
        workday_offsets = F.filter(
            offsets, lambda n: self.is_working_day(date_add(day, n))
        )
        return date_add(day, get(workday_offsets, abs(steps) - 1))

    def count(self, start: ColumnOrName, end: ColumnOrName) -> Column:
        """Count working days from ``start`` to ``end`` inclusive; 0 if ``end`` is earlier."""
        start, end = as_column(start).cast("date"), as_column(end).cast("date")
        span_days = datediff(end, start)
        start_weekday = F.weekday(start)
        weekday_count = sum(
            floor((span_days - pmod(weekday - start_weekday, 7)) / 7) + 1
            for weekday in set(self.weekdays)
        )
        holidays = F.filter(
            self._holidays_of(sequence(F.year(start), F.year(end))),
            lambda day: day.between(start, end) & F.weekday(day).isin(*self.weekdays),
        )
        return (
            when(span_days < 0, 0)
            .otherwise(weekday_count - array_size(holidays))
            .cast("int")
        )

    def _holidays_of(self, years: Column) -> Column:
        def build_yearly_holidays(year: Column) -> Column:
            # Unlike make_date, parsing returns null for 29 February in a non-leap year.
            days = [
                format_string(f"%04d-{m}-{d}", year) for m, d in self.yearly_holidays
            ]
            return array(*days).try_cast("array<date>")

        one_off_dates = array(*map(lit, self.holidays)).cast("array<date>")
        return array_union(
            flatten(transform(years, build_yearly_holidays)), one_off_dates
        )

    def _days_to_hold(self, working_days: int) -> int:
        """Return a span in days containing at least ``working_days``, for any start date."""
        weeks = 1
        while True:
            max_holidays = len(self.holidays) + len(self.yearly_holidays) * (
                1 + (weeks - 1) // 52
            )
            if weeks * len(set(self.weekdays)) - max_holidays >= working_days:
                return 7 * weeks
            weeks += 1
