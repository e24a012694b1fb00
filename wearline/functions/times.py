"""Durations, calendar fields and rounding for ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert their input through the session time
zone, which shifts nonexistent local times (e.g. in a DST gap). These functions avoid that.
"""

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    dayofmonth,
    dayofyear,
    expr,
    get,
    hour,
    last_day,
    lit,
    lpad,
    minute,
    pmod,
    quarter,
    regexp_extract,
    rint,
    rpad,
    second,
    substring,
    weekday,
    weekofyear,
    when,
    year,
)

from wearline.functions.missing import ColumnOrName, as_column

TICK = timedelta(microseconds=1)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
_MONTH_NAMES = "January February March April May June July August September October November December"


def micros(duration: timedelta) -> int:
    """Convert a ``timedelta`` to microseconds."""
    return duration // TICK


def time_literal(value: object) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO string or a naive ``datetime``."""
    return lit(str(value)).cast("timestamp_ntz")


def duration_literal(duration: timedelta) -> Column:
    """Create an interval literal from a ``timedelta``."""
    return expr(f"INTERVAL {micros(duration)} MICROSECONDS")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return call_function(
        "div", as_column(end) - as_column(start), duration_literal(TICK)
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / HOUR


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01."""
    return micros_between(time_literal("1970-01-01"), time)


def from_epoch_micros(epoch_us: ColumnOrName) -> Column:
    """Convert microseconds since 1970-01-01 to a timestamp."""
    return time_literal("1970-01-01") + duration_literal(TICK) * as_column(epoch_us)


def midnight(time: ColumnOrName) -> Column:
    """Return the start of the day for a timestamp or date."""
    return as_column(time).cast("date").cast("timestamp_ntz")


def time_of_day(time: ColumnOrName) -> Column:
    """Return the number of microseconds since midnight."""
    return pmod(epoch_micros(time), DAY)


def microsecond(time: ColumnOrName) -> Column:
    """Extract the microsecond component of a timestamp."""
    return pmod(epoch_micros(time), SECOND).cast("int")


def duration_parts(duration_micros: ColumnOrName) -> dict[str, Column]:
    """Split a duration into days (floored) and a non-negative remainder in smaller units."""
    duration = as_column(duration_micros)
    remainder = pmod(duration, DAY)
    parts = {
        "days": rint((duration - remainder) / DAY),
        "hours": remainder / HOUR,
        "minutes": remainder % HOUR / MINUTE,
        "seconds": remainder % MINUTE / SECOND,
        "micros": remainder % SECOND,
    }
    return {name: part.cast("int") for name, part in parts.items()}


def floor_time(time: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step``."""
    epoch_us = epoch_micros(time)
    return from_epoch_micros(epoch_us - pmod(epoch_us, micros(step)))


def ceil_time(time: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``step``."""
    epoch_us = epoch_micros(time)
    return from_epoch_micros(epoch_us + pmod(-epoch_us, micros(step)))


def nearest_time(time: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp to the nearest multiple of ``step``, using half-even rounding."""
    epoch_us = epoch_micros(time)
    step_us = micros(step)
    remainder = pmod(epoch_us, step_us)
    floor_is_odd = (pmod(epoch_us, 2 * step_us) >= step_us).cast("int")
    round_up = (2 * remainder + floor_is_odd > step_us).cast("bigint")
    return from_epoch_micros(epoch_us - remainder + round_up * step_us)


def day_name(time: ColumnOrName) -> Column:
    """Return the English weekday name."""
    return get(lit(_DAY_NAMES.split()), weekday(time))


def month_name(time: ColumnOrName) -> Column:
    """Return the English month name."""
    return get(lit(_MONTH_NAMES.split()), F.month(time) - 1)


def calendar_fields(time: ColumnOrName) -> dict[str, Column]:
    """Return a timestamp's Gregorian calendar fields by name. Weekdays start at Monday = 0."""
    time = as_column(time)
    date = time.cast("date")
    month = F.month(date)
    day = dayofmonth(date)
    month_end = last_day(date)
    is_month_start = day == 1
    is_month_end = date == month_end
    return {
        "year_no": year(date),
        "quarter_no": quarter(date),
        "month_no": month,
        "day_no": day,
        "day_of_year": dayofyear(date),
        "hour_no": hour(time),
        "minute_no": minute(time),
        "second_no": second(time),
        "micro_no": microsecond(time),
        "iso_week": weekofyear(date),
        "weekday_no": weekday(date),
        "days_in_month": dayofmonth(month_end),
        "is_month_start": is_month_start,
        "is_month_end": is_month_end,
        "is_quarter_start": is_month_start & (month % 3 == 1),
        "is_quarter_end": is_month_end & (month % 3 == 0),
        "is_year_start": is_month_start & (month == 1),
        "is_year_end": is_month_end & (month == 12),
        "day_name": day_name(date),
        "month_name": month_name(date),
    }


def strftime(time: ColumnOrName, fmt: str) -> Column:
    """Format a timestamp with the directives ``%Y %y %m %d %j %a %A %b %B %H %M %S %f %%``."""
    time = as_column(time)
    name_directives = {"%A": day_name, "%B": month_name}
    numeric_directives = {
        "%Y": (year, 4),
        "%y": (lambda ts: year(ts) % 100, 2),
        "%m": (F.month, 2),
        "%d": (dayofmonth, 2),
        "%j": (dayofyear, 3),
        "%H": (hour, 2),
        "%M": (minute, 2),
        "%S": (second, 2),
        "%f": (microsecond, 6),
    }

    def format_token(token: str) -> Column:
        if token in numeric_directives:
            extract_field, width = numeric_directives[token]
            return lpad(extract_field(time).cast("string"), width, "0")
        if token in name_directives:
            return name_directives[token](time)
        if token.upper() in name_directives:
            return substring(name_directives[token.upper()](time), 1, 3)
        if token.startswith("%") and token != "%%":
            raise ValueError(f"Unsupported directive {token!r}")
        return lit(token.replace("%%", "%"))

    return concat(*[format_token(token) for token in re.split("(%.)", fmt) if token])


def quote_time(time: ColumnOrName) -> Column:
    """Serialize a timestamp for prognosis records: double-quoted, with 0 or 6 fractional digits."""
    text = as_column(time).cast("string")
    padded = when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
    return concat(lit('"'), padded, lit('"'))


def unquote_time(text: ColumnOrName) -> Column:
    """Parse ``quote_time`` output, ignoring surrounding whitespace and quotes; null if invalid."""
    pattern = (
        r'\A[\p{IsWhite_Space}"]*(?!0000)(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?)'
    )
    pattern += r'[\p{IsWhite_Space}"]*\z'
    return regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")
