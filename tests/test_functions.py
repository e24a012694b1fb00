"""Tests for column functions, checked against Python, NumPy and pandas."""

import calendar
from datetime import UTC, date, datetime, time, timedelta
from itertools import product
from zoneinfo import ZoneInfo, available_timezones

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, date_add, to_date

from tests.support import assert_same_rows, load_rows, table, write_tables
from wearline.functions import arrays, coercion, json_values, numeric, periods, times
from wearline.functions.workdays import WorkCalendar
from wearline.operators.filters import between_times
from wearline.queries.columns import coerce_columns, convert_timezone, string_functions

TIMES = [datetime(2023, 12, 20, 2, 30) + timedelta(n) for n in range(110)]
TIMES.append(datetime(1969, 12, 31))


@pytest.fixture(scope="module")
def moments(spark):
    return table(spark, "t timestamp_ntz", zip(TIMES))


def test_floor_divide_and_mod_match_divmod_for_all_signs(spark):
    pairs = list(product([-7, -6, 0, 7, 2**62 + 1], [-2, 3, 0]))
    result_df = table(spark, "a long, b long", pairs).select(
        "*", numeric.floor_divide("a", "b"), numeric.floor_mod("a", "b")
    )
    assert_same_rows(
        result_df, [(a, b, *(divmod(a, b) if b else (None, None))) for a, b in pairs]
    )


def test_floor_and_ceil_handle_values_beyond_long_range(spark):
    values = [-2.5, -0.5, 1.5, 3.0, 1e300]
    result_df = table(spark, "v double", zip(values)).select(
        "v", numeric.floor("v"), numeric.ceil("v")
    )
    assert_same_rows(result_df, zip(values, np.floor(values), np.ceil(values)))


def test_map_lookup_accepts_float_ids(spark):
    df = table(
        spark, "m map<string, int>, id double", [({"1": 5}, 1.0), ({"1": 5}, 2.0)]
    )
    assert_same_rows(df.select(arrays.lookup("m", "id")), [(5,), (None,)])


@pytest.mark.parametrize("steps", [-2, 0, 1, 3])
def test_anchored_offsets_match_pandas(moments, steps):
    shifts = {
        pd.offsets.MonthBegin(steps): periods.shift_to_start("t", periods.MONTH, steps),
        pd.offsets.QuarterEnd(steps): periods.shift_to_end("t", periods.QUARTER, steps),
        pd.offsets.YearEnd(steps, month=2): periods.shift_to_end(
            "t", periods.MonthPeriod(12, 3), steps
        ),
        pd.offsets.Week(steps, weekday=4): periods.shift_to_start(
            "t", periods.week_starting_on(4), steps
        ),
    }
    expected = [
        (t, *[(t + offset).to_pydatetime() for offset in shifts]) for t in TIMES
    ]
    assert_same_rows(moments.select("t", *shifts.values()), expected)


def test_business_days_with_recurring_and_one_off_holidays_match_numpy(moments):
    one_off_holidays = (date(2024, 1, 1), date(2024, 1, 4), date(2024, 1, 6))
    work_calendar = WorkCalendar(
        (0, 3, 5), yearly_holidays=((1, 1), (2, 29)), holidays=one_off_holidays
    )
    all_holidays = [*one_off_holidays] + [
        date(year, 1, 1) for year in range(1969, 2030)
    ]
    all_holidays += [
        date(year, 2, 29) for year in range(1969, 2030) if calendar.isleap(year)
    ]
    options = {"weekmask": "1001010", "holidays": all_holidays}

    def compute_expected(day: date) -> tuple:
        shifts = ((9, "backward"), (0, "forward"), (-4, "forward"))
        counts = [
            int(np.busday_count(day, day + timedelta(n + 1), **options))
            for n in (800, 10)
        ]
        return (
            day,
            *[np.busday_offset(day, *shift, **options).item() for shift in shifts],
            *counts,
        )

    result_df = moments.select(
        to_date("t"),
        *[work_calendar.shift("t", steps) for steps in (9, 0, -4)],
        work_calendar.count("t", date_add("t", 800)),
        array_size(work_calendar.working_days("t", date_add("t", 10))),
    )
    assert_same_rows(result_df, [compute_expected(t.date()) for t in TIMES])


def test_formatting_and_parsing_ignore_session_time_zone(moments):
    time_format = "%a %d %b %y, day %j, %H:%M:%S.%f %%"
    parsed = coercion.to_time(
        times.strftime("t", "%Y-%m-%dT%H:%M"), "yyyy-MM-dd'T'HH:mm"
    )
    result_df = moments.select(parsed, times.strftime("t", time_format))
    assert_same_rows(result_df, [(t, t.strftime(time_format)) for t in TIMES])


def test_quoted_timestamps_round_trip(spark):
    values = [datetime(2024, 3, 31, 2, 30, 0, micros) for micros in (0, 1, 500_000)]
    quoted = times.quote_time("t")
    result_df = table(spark, "t timestamp_ntz", zip(values)).select(
        quoted, times.unquote_time(quoted)
    )
    assert_same_rows(result_df, [(f'"{t}"', t) for t in values])


def test_count_to_time_converts_epoch_offsets_to_timestamps(spark):
    offsets_df = table(spark, "n double", zip([1.5, -1.0, float("nan"), 1e300]))
    result_df = offsets_df.select(
        coercion.count_to_time("n", timedelta(days=1), "2000-01-01")
    )
    assert_same_rows(
        result_df, zip([datetime(2000, 1, 2, 12), datetime(1999, 12, 31), None, None])
    )


def test_between_times_with_exclusive_bounds(spark):
    hours_df = table(
        spark, "t timestamp_ntz", [(datetime(1960, 1, 1, hour),) for hour in range(24)]
    )
    filtered_df = hours_df.where(between_times("t", time(8), time(11), False, False))
    assert_same_rows(filtered_df.select(F.hour("t")), [(9,), (10,)])


def test_extended_json_accepts_only_values_of_expected_type(spark):
    # Synthetic values, most of them intentionally invalid.
    cases = {
        "7.0": (7, 7.0),
        "7.5": (None, 7.5),
        '"7"': (None, None),
        "true": (None, None),
        "[7]": (None, None),
        "7 7": (None, None),
        '{"$numberLong": "9007199254740993"}': (9007199254740993, 9007199254740992.0),
        '{"$numberDouble": "-Infinity"}': (None, float("-inf")),
        '{"$numberInt": "1d"}': (None, None),
    }
    value = col("value")
    parsed_df = table(spark, "text string", zip(cases)).withColumn(
        "value", json_values.parse_json_strict("text")
    )
    numeric_cols = [
        json_values.extended_integer(value),
        json_values.extended_number(value),
    ]
    assert_same_rows(
        parsed_df.select("text", *numeric_cols),
        [(t, *numbers) for t, numbers in cases.items()],
    )


def test_strict_coercion_raises_only_on_unparseable_text(spark, tmp_path):
    blank_dir = write_tables(
        tmp_path / "blank", service_visits=[{"visit_id": 1, "cost_text": " "}]
    )
    assert coerce_columns(spark, blank_dir, strict=True).first().cost is None
    comma_dir = write_tables(
        tmp_path / "comma", service_visits=[{"visit_id": 1, "cost_text": "1,5"}]
    )
    with pytest.raises(PySparkException, match="Unreadable text: 1,5"):
        coerce_columns(spark, comma_dir, strict=True).collect()


@pytest.mark.parametrize("tables", ["typical", "odd"])
def test_string_functions_on_plates_match_python(spark, request, tables):
    def compute_expected(plate: str | None) -> tuple:
        if plate is None:
            return (None,) * 11
        text = plate.strip()
        parts = text.split("-")
        text_fields = text, text.upper(), text.lower(), len(text)
        split_fields = text.find("-"), "".join(parts), len(parts), parts[-1]
        return (
            *text_fields,
            *split_fields,
            text.startswith("T"),
            text.endswith("0"),
            text.zfill(12),
        )

    input_dir = request.getfixturevalue(tables)
    expected = [
        (v["vehicle_id"], *compute_expected(v["plate"]))
        for v in load_rows(input_dir, "vehicles")
    ]
    assert_same_rows(string_functions(spark, input_dir), expected)


def test_convert_timezone_matches_zoneinfo_across_offset_transitions(spark, tmp_path):
    zone_names = [
        "Europe/Berlin",
        "America/Chicago",
        "Australia/Lord_Howe",
        "Pacific/Apia",
        "EST",
        "UTC",
    ]
    zone_names += ["europe/berlin", "+01:00", "PST", "", None]
    transitions = [
        (2023, 10, 29),
        (2023, 11, 5),
        (2024, 3, 31),
        (2024, 4, 7),
        (2011, 12, 30),
    ]
    start_times = [
        datetime(*day) + timedelta(minutes=30 * n)
        for day in transitions
        for n in range(-50, 52)
    ]
    trips = [
        {"trip_id": n, "vehicle_id": vehicle_id, "started_at": started_at}
        for n, (vehicle_id, started_at) in enumerate(
            product(range(len(zone_names) + 1), start_times)
        )
    ]
    zones = {
        n: ZoneInfo(name)
        for n, name in enumerate(zone_names)
        if name in available_timezones()
    }

    def compute_expected(trip_id: int, vehicle_id: int, started_at: datetime) -> tuple:
        if (zone := zones.get(vehicle_id)) is None:
            return trip_id, None, None, "no_zone"
        local_time = (
            started_at.replace(tzinfo=UTC).astimezone(zone).replace(tzinfo=None, fold=0)
        )
        old_offset, new_offset = (
            zone.utcoffset(started_at.replace(fold=fold)) for fold in (0, 1)
        )
        if old_offset == new_offset:
            return trip_id, local_time, started_at - old_offset, "ok"
        return (
            trip_id,
            local_time,
            None,
            "nonexistent" if old_offset < new_offset else "ambiguous",
        )

    vehicles = [
        {"vehicle_id": n, "time_zone": name} for n, name in enumerate(zone_names)
    ]
    input_dir = write_tables(tmp_path, vehicles=vehicles, trips=trips)
    assert_same_rows(
        convert_timezone(spark, input_dir), [compute_expected(**trip) for trip in trips]
    )
    with pytest.raises(PySparkException, match="is (ambiguous|nonexistent) in"):
        convert_timezone(spark, input_dir, strict=True).collect()
