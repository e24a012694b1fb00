"""Conversions between UTC and local wall-clock time, with a per-row time zone."""

from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    convert_timezone,
    expr,
    format_string,
    lit,
    raise_error,
    split,
    when,
)

from wearline.functions.missing import ColumnOrName, as_column
from wearline.functions.times import duration_literal, floor_time

_SECOND = timedelta(seconds=1)

# No offset transition has skipped more than a day, which is less than 2^17 seconds.
_GAP_SEARCH_BITS = 17

# IANA zone IDs missing from Java's list, mapped to supported equivalents.
_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def known_zone(spark: SparkSession, name: ColumnOrName) -> Column:
    """Return the zone ID if ``name`` exactly matches an IANA time zone, otherwise null.

    Spark fails the whole job on one unknown zone, so names are validated against the JVM's list.
    """
    jvm_ids = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    iana_ids = sorted(zone for zone in jvm_ids if not zone.startswith("SystemV/"))
    name = as_column(name)
    zone = when(array_contains(split(lit(",".join(iana_ids)), ","), name), name)
    for alias, equivalent in _ALIASES.items():
        zone = zone.when(name == alias, equivalent)
    return zone


def to_local(utc: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return convert_timezone(lit("UTC"), as_column(zone), utc)


def wall_clock_status(local: ColumnOrName, zone: ColumnOrName) -> Column:
    """Classify a local time: ``ok``, ``nonexistent`` (gap), ``ambiguous`` (fold) or ``no_zone``."""
    local, zone = as_column(local), as_column(zone)
    utc = _first_utc_candidate(local, zone)
    offset_change = _upcoming_offset_change(local, zone)
    return (
        when(zone.isNull(), "no_zone")
        .when(local.isNull() | (offset_change == expr("INTERVAL 0 HOURS")), "ok")
        .when(to_local(utc, zone) != local, "nonexistent")
        .when(to_local(utc - offset_change, zone) == local, "ambiguous")
        .otherwise("ok")
    )


def to_utc(
    local: ColumnOrName,
    zone: ColumnOrName,
    strict: bool = False,
    status: ColumnOrName | None = None,
) -> Column:
    """Convert a local timestamp in ``zone`` to UTC.

    Nonexistent or ambiguous times return null, or fail the job if ``strict``. Pass a precomputed
    ``wall_clock_status`` as ``status`` if available.
    """
    local, zone = as_column(local), as_column(zone)
    status = wall_clock_status(local, zone) if status is None else as_column(status)
    utc = when(status == "ok", _first_utc_candidate(local, zone))
    if strict:
        error_message = format_string(
            "%s is %s in %s", local.cast("string"), status, zone
        )
        utc = utc.when(zone.isNotNull(), raise_error(error_message))
    return utc


def utc_candidates(local: ColumnOrName, zone: ColumnOrName) -> tuple[Column, Column]:
    """Convert a local time to UTC using both the pre-transition and post-transition offsets."""
    local, zone = as_column(local), as_column(zone)
    first_candidate = _first_utc_candidate(local, zone)
    return first_candidate, first_candidate - _upcoming_offset_change(local, zone)


def end_of_gap(local: ColumnOrName, zone: ColumnOrName) -> Column:
    """Find the UTC time of the transition that skips ``local`` by binary search over seconds."""
    step_sizes = lit([1 << bit for bit in reversed(range(_GAP_SEARCH_BITS))])

    def advance(acc: Column, seconds: Column) -> Column:
        candidate = acc + duration_literal(_SECOND) * seconds
        return when(to_local(candidate, zone) < as_column(local), candidate).otherwise(
            acc
        )

    lower_bound = floor_time(utc_candidates(local, zone)[1], _SECOND)
    return aggregate(step_sizes, lower_bound, advance) + duration_literal(_SECOND)


def _upcoming_offset_change(local: Column, zone: Column) -> Column:
    # Spark resolves local times with the pre-transition offset. A day later the new one applies.
    day = expr("INTERVAL 24 HOURS")
    return to_local(_first_utc_candidate(local, zone) + day, zone) - (local + day)


def _first_utc_candidate(local: Column, zone: Column) -> Column:
    return convert_timezone(zone, lit("UTC"), local)
