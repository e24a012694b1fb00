"""Queries that derive time, calendar, numeric and string columns."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    atan2,
    col,
    element_at,
    exp,
    length,
    lit,
    lower,
    replace,
    sin,
    tanh,
    upper,
)

from wearline.functions import coercion, numeric, periods, text, times, zones
from wearline.functions.missing import finite
from wearline.functions.workdays import WorkCalendar
from wearline.operators.local_times import InferFromOrder, localize
from wearline.operators.skew import lookup_join
from wearline.plans.trips import ARRIVAL_ORDER, VEHICLE_KEY
from wearline.queries.shared_sql import CLEAN_TRIPS_SUBQUERY
from wearline.sources.files import read_table


def _select_derived_columns(
    df: DataFrame, key: str, columns: Mapping[str, Column]
) -> DataFrame:
    return df.select(key, *[expr.alias(name) for name, expr in columns.items()])


def elapsed_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trip durations in hours and split upload delays into days and smaller units."""
    delay_parts = times.duration_parts(times.micros_between("ended_at", "received_at"))
    columns = {"duration_hours": times.hours_between("started_at", "ended_at")}
    columns |= {f"delay_{unit}": part for unit, part in delay_parts.items()}
    return _select_derived_columns(
        read_table(spark, folder, "trips"), "trip_id", columns
    )


ELAPSED_TIME_SQL = """
SELECT trip_id, (epoch_us(ended_at) - epoch_us(started_at)) / 3600e6 AS duration_hours,
       (late::DATE - DATE '1970-01-01')::INT AS delay_days, hour(late)::INT AS delay_hours,
       minute(late)::INT AS delay_minutes, second(late)::INT AS delay_seconds,
       (microsecond(late) % 1000000)::INT AS delay_micros
FROM (SELECT *, make_timestamp(epoch_us(received_at) - epoch_us(ended_at)) AS late FROM trips)
"""


def coerce_columns(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Parse manually entered visit fields. Invalid values become null, or raise if ``strict``."""
    fields = {
        "odometer_km": ("odometer_text", coercion.to_integer("odometer_text")),
        "cost": ("cost_text", coercion.to_number("cost_text")),
        "labor_seconds": ("labor_text", coercion.to_seconds("labor_text")),
        "next_due": ("next_due_text", coercion.to_date("next_due_text", "dd.MM.yyyy")),
    }
    parsed_df = read_table(spark, folder, "service_visits").withColumns(
        {
            name: coercion.require_parsed(raw, parsed) if strict else parsed
            for name, (raw, parsed) in fields.items()
        }
    )
    unparseable_count = sum(
        coercion.is_unparseable(raw, name).cast("int")
        for name, (raw, _) in fields.items()
    )
    return parsed_df.select(
        "visit_id", *fields, unparseable_count.alias("unreadable_count")
    )


COERCE_COLUMNS_SQL = r"""
SELECT visit_id,
       if(regexp_full_match(o, '[+-]?\d+'), TRY_CAST(o AS BIGINT), NULL) AS odometer_km,
       if(regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(TRY_CAST(c AS DOUBLE)), TRY_CAST(c AS DOUBLE), NULL) AS cost,
       if(regexp_full_match(l, '-?\d+:[0-5]\d:[0-5]\d'), TRY_CAST(if(l LIKE '-%', -1, 1) * (
           abs(TRY_CAST(split_part(l, ':', 1) AS HUGEINT)) * 3600
           + TRY_CAST(split_part(l, ':', 2) AS INT) * 60
           + TRY_CAST(split_part(l, ':', 3) AS INT)) AS BIGINT), NULL) AS labor_seconds,
       if(regexp_full_match(d, '\d\d\.\d\d\.\d{4}'), try_strptime(d, '%d.%m.%Y')::DATE, NULL)
           AS next_due,
       if(o <> '' AND odometer_km IS NULL, 1, 0) + if(c <> '' AND cost IS NULL, 1, 0)
       + if(l <> '' AND labor_seconds IS NULL, 1, 0) + if(d <> '' AND next_due IS NULL, 1, 0)
           AS unreadable_count
FROM (SELECT visit_id, trim(odometer_text, ' ') AS o, trim(cost_text, ' ') AS c,
             trim(labor_text, ' ') AS l, trim(next_due_text, ' ') AS d
      FROM service_visits)
"""


def calendar_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Derive calendar attributes from each trip's start time for reporting."""
    columns = times.calendar_fields("started_at")
    columns["start_text"] = times.strftime("started_at", "%d.%m.%Y %H:%M")
    calendar_df = _select_derived_columns(
        read_table(spark, folder, "trips"), "trip_id", columns
    )
    return calendar_df.drop(
        "minute_no", "second_no", "is_quarter_start", "is_year_start"
    )


CALENDAR_FIELDS_SQL = """
SELECT trip_id, year(t)::INT AS year_no, quarter(t)::INT AS quarter_no, month(t)::INT AS month_no,
       day(t)::INT AS day_no, dayofyear(t)::INT AS day_of_year, hour(t)::INT AS hour_no,
       (microsecond(t) % 1000000)::INT AS micro_no, week(t)::INT AS iso_week,
       (isodow(t) - 1)::INT AS weekday_no, day(last_day(t))::INT AS days_in_month,
       day(t) = 1 AS is_month_start, day(tomorrow) = 1 AS is_month_end,
       quarter(tomorrow) <> quarter(t) AS is_quarter_end, year(tomorrow) > year(t) AS is_year_end,
       dayname(t) AS day_name, monthname(t) AS month_name,
       strftime(t, '%d.%m.%Y %H:%M') AS start_text
FROM (SELECT trip_id, started_at AS t, started_at + INTERVAL 1 DAY AS tomorrow FROM trips)
"""


def round_time(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip start times to hour, day, week and quarter boundaries."""
    hour = timedelta(hours=1)
    columns = {
        "hour_floor": times.floor_time("started_at", hour),
        "hour_ceil": times.ceil_time("started_at", hour),
        "hour_round": times.nearest_time("started_at", hour),
        "day_start": times.midnight("started_at"),
        "week_start": periods.WEEK.start_of("started_at"),
        "quarter_start": periods.QUARTER.start_of("started_at"),
        "quarter_end": periods.QUARTER.end_of("started_at"),
    }
    return _select_derived_columns(
        read_table(spark, folder, "trips"), "trip_id", columns
    )


ROUND_TIME_SQL = """
SELECT trip_id, date_trunc('hour', t) AS hour_floor,
       if(hour_floor = t, t, hour_floor + INTERVAL 1 HOUR) AS hour_ceil,
       if(t - hour_floor < hour_ceil - t OR t - hour_floor = hour_ceil - t AND hour(t) % 2 = 0,
          hour_floor, hour_ceil) AS hour_round,
       t::DATE::TIMESTAMP AS day_start, date_trunc('week', t)::TIMESTAMP AS week_start,
       date_trunc('quarter', t)::TIMESTAMP AS quarter_start,
       quarter_start + INTERVAL 3 MONTH - INTERVAL 1 MICROSECOND AS quarter_end
FROM (SELECT trip_id, started_at AS t FROM trips)
"""


def _read_trips_with_time_zone(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    vehicles = read_table(spark, folder, "vehicles").select(
        "vehicle_id", zones.known_zone(spark, "time_zone").alias("zone")
    )
    trips = read_table(spark, folder, "trips").select("trip_id", "vehicle_id", *columns)
    return lookup_join(trips, vehicles, VEHICLE_KEY)


def convert_timezone(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Convert start times between UTC and each vehicle's time zone, flagging DST transitions."""
    trips = _read_trips_with_time_zone(spark, folder, "started_at").withColumn(
        "status", zones.wall_clock_status("started_at", "zone")
    )
    columns = {
        "local_start": zones.to_local("started_at", "zone"),
        "utc_if_local": zones.to_utc("started_at", "zone", strict, status="status"),
        "zone_status": col("status"),
    }
    return _select_derived_columns(trips, "trip_id", columns)


def resolve_clock_changes(
    spark: SparkSession,
    folder: str,
    skipped: str | float = "forward",
    strict: bool = False,
) -> DataFrame:
    """Convert local trip start times to UTC, resolving DST overlaps and gaps.

    Ambiguous times are resolved using each vehicle's upload order. Nonexistent times are shifted
    ``forward``, ``backward`` or by a number of minutes, according to ``skipped``.
    """
    localized_df = localize(
        _read_trips_with_time_zone(spark, folder, "started_at", "received_at"),
        "started_at",
        "zone",
        InferFromOrder(VEHICLE_KEY, ARRIVAL_ORDER),
        skipped if isinstance(skipped, str) else timedelta(minutes=skipped),
        strict,
    )
    utc_start = col("utc").alias("utc_start")
    return localized_df.select(
        "trip_id", "resolution", utc_start, "utc_earlier", "utc_later"
    )


def calendar_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute follow-up dates for service visits using calendar offsets and period boundaries."""
    columns = {
        "plus_6_months": periods.shift_calendar("opened_at", months=6),
        "minus_1_year": periods.shift_calendar("opened_at", years=-1),
        "next_monday": periods.shift_to_start("opened_at", periods.WEEK),
        "next_month_end": periods.shift_to_end("opened_at", periods.MONTH),
        "next_quarter_end": periods.shift_to_end("opened_at", periods.QUARTER),
        "next_year_start": periods.shift_to_start("opened_at", periods.YEAR),
        "previous_month_start": periods.shift_to_start(
            "opened_at", periods.MONTH, steps=-1
        ),
    }
    return _select_derived_columns(
        read_table(spark, folder, "service_visits"), "visit_id", columns
    )


CALENDAR_OFFSETS_SQL = """
SELECT visit_id, opened_at + INTERVAL 6 MONTH AS plus_6_months,
       opened_at - INTERVAL 1 YEAR AS minus_1_year, d + (8 - isodow(d))::INT + clock AS next_monday,
       last_day(d + 1) + clock AS next_month_end,
       last_day(date_trunc('quarter', d + 1) + INTERVAL 2 MONTH) + clock AS next_quarter_end,
       make_date(year(d) + 1, 1, 1) + clock AS next_year_start,
       date_trunc('month', d - 1)::DATE + clock AS previous_month_start
FROM (SELECT *, opened_at::DATE AS d, opened_at::TIME AS clock FROM service_visits)
"""

_WORKSHOP_CALENDAR = WorkCalendar(
    weekdays=(0, 1, 2, 3, 4, 5), yearly_holidays=((1, 1), (5, 1), (12, 25), (12, 26))
)


def business_calendar(
    spark: SparkSession,
    folder: str,
    workshop_calendar: WorkCalendar = _WORKSHOP_CALENDAR,
) -> DataFrame:
    """Compute each visit's promised date and turnaround time in business days."""
    columns = {
        "promised_plain": WorkCalendar().shift("opened_at", 3),
        "promised_workshop": workshop_calendar.shift("opened_at", 3),
        "workshop_days": workshop_calendar.count("opened_at", "closed_at"),
    }
    return _select_derived_columns(
        read_table(spark, folder, "service_visits"), "visit_id", columns
    )


BUSINESS_CALENDAR_SQL = """
WITH days AS (
    SELECT *, opened_at::DATE + n::INT AS d, isodow(d) <= 5 AS plain,
           isodow(d) <= 6 AND strftime(d, '%m%d') NOT IN ('0101', '0501', '1225', '1226') AS worked
    FROM (SELECT *, unnest(range(greatest(closed_at::DATE - opened_at::DATE + 1, 14))) AS n
          FROM service_visits))
SELECT visit_id, (list(d ORDER BY d) FILTER (plain AND n > 0))[3] AS promised_plain,
       (list(d ORDER BY d) FILTER (worked AND n > 0))[3] AS promised_workshop,
       sum(worked::INT * (d <= closed_at::DATE)::INT)::INT AS workshop_days
FROM days GROUP BY visit_id
"""


def arithmetic_and_logic(spark: SparkSession, folder: str) -> DataFrame:
    """Derive ratios, floor divisions and nullable flags without failing on zeros or nulls."""
    km = finite("distance_km")
    excess_kg = col("load_kg").cast("bigint") - 500
    step_kg = lit(200)
    is_heavy = numeric.holds(excess_kg > 0)
    columns = {
        "brakes_per_km": numeric.divide("harsh_brakes", km),
        "load_steps": numeric.floor_divide(excess_kg, step_kg),
        "load_rest": numeric.floor_mod(excess_kg, step_kg),
        "heavy": is_heavy,
        "km_before": numeric.with_fill(
            lambda mileage, distance: mileage - distance, finite("mileage"), km, 0.0
        ),
        "heavy_and_towing": is_heavy & col("towing"),
        "heavy_or_towing": is_heavy | col("towing"),
    }
    return _select_derived_columns(
        read_table(spark, folder, "trips"), "trip_id", columns
    )


ARITHMETIC_AND_LOGIC_SQL = f"""
SELECT trip_id,
       if(km = 0, nullif(harsh_brakes, 0) * 'inf'::DOUBLE, harsh_brakes / km) AS brakes_per_km,
       floor((load_kg - 500) / 200)::BIGINT AS load_steps,
       load_kg - 500 - 200 * load_steps AS load_rest, coalesce(load_kg > 500, false) AS heavy,
       if(isfinite(mileage), mileage - coalesce(km, 0), 0 - km) AS km_before,
       heavy AND towing AS heavy_and_towing, heavy OR towing AS heavy_or_towing
FROM {CLEAN_TRIPS_SUBQUERY}
"""


def math_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute logarithmic, exponential and trigonometric stress metrics for each trip."""
    km = finite("distance_km")
    temp_c = finite("temp_c")
    angle = atan2("harsh_brakes", km)
    columns = {
        "log_km": numeric.log(km),
        "root_km": numeric.sqrt(km),
        "km_floor": numeric.floor(km),
        "km_ceil": numeric.ceil(km),
        "temp_abs": F.abs(temp_c),
        "heat_factor": exp(temp_c / 20),
        "temp_tanh": tanh(temp_c / 20),
        "brake_angle": angle,
        "brake_sine": sin(angle),
    }
    return _select_derived_columns(
        read_table(spark, folder, "trips"), "trip_id", columns
    )


MATH_FUNCTIONS_SQL = f"""
SELECT trip_id, CASE WHEN km = 0 THEN '-inf'::DOUBLE WHEN km > 0 THEN ln(km) END AS log_km,
       CASE WHEN km >= 0 THEN sqrt(km) END AS root_km, floor(km) AS km_floor, ceil(km) AS km_ceil,
       abs(c) AS temp_abs, exp(c / 20) AS heat_factor, tanh(c / 20) AS temp_tanh,
       atan2(harsh_brakes, km + 0) AS brake_angle, sin(brake_angle) AS brake_sine
FROM (SELECT *, if(isfinite(temp_c), temp_c, NULL) AS c FROM {CLEAN_TRIPS_SUBQUERY})
"""


def string_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise and parse manually entered number plates."""
    vehicles = read_table(spark, folder, "vehicles").withColumn(
        "plate", text.strip("plate")
    )
    plate = col("plate")
    plate_parts = text.split(plate, "-")
    columns = {
        "stripped": plate,
        "upper_text": upper(plate),
        "lower_text": lower(plate),
        "char_count": length(plate),
        "dash_at": text.find(plate, "-"),
        "without_dashes": replace(plate, lit("-")),
        "piece_count": array_size(plate_parts),
        "last_piece": element_at(plate_parts, -1),
        "starts_with_t": plate.startswith("T"),
        "ends_with_0": plate.endswith("0"),
        "padded": text.zero_fill(plate, 12),
    }
    return _select_derived_columns(vehicles, "vehicle_id", columns)
