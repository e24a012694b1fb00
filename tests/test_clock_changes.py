"""Tests for localizing timestamps around DST transitions, checked against pandas and zoneinfo."""

from datetime import UTC, datetime, timedelta
from itertools import groupby, pairwise
from zoneinfo import ZoneInfo, available_timezones

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import assert_same_rows, load_rows, table, write_tables
from wearline.operators.local_times import InferFromOrder, localize
from wearline.queries.columns import resolve_clock_changes

BERLIN = "Europe/Berlin"
IN_ORDER = InferFromOrder(["zone"], ["n"])

# UTC instants of each zone's fall-back and spring-forward transitions.
DST_TRANSITIONS = {
    BERLIN: ("2023-10-29 01:00", "2024-03-31 01:00"),
    "America/New_York": ("2023-11-05 06:00", "2024-03-10 07:00"),
}


def logged(zone: str) -> pd.DatetimeIndex:
    """Return wall-clock times at 7-minute intervals across the autumn overlap and spring gap."""
    autumn_start, spring_start = (
        pd.Timestamp(ts, tz=UTC) - pd.Timedelta(hours=2) for ts in DST_TRANSITIONS[zone]
    )
    autumn = (
        pd.date_range(autumn_start, periods=40, freq="7min")
        .tz_convert(zone)
        .tz_localize(None)
    )
    spring = pd.date_range(
        spring_start.tz_convert(zone).tz_localize(None), periods=40, freq="7min"
    )
    return autumn.append(spring).as_unit("us")


def readings(spark):
    rows = [
        (zone, n, ts, n % 3 == 0)
        for zone in DST_TRANSITIONS
        for n, ts in enumerate(logged(zone))
    ]
    return table(
        spark, "zone string, n int, at timestamp_ntz, flag boolean", rows
    ).repartition(3)


def localize_with_pandas(**options):
    for zone in DST_TRANSITIONS:
        utc_times = (
            logged(zone).tz_localize(zone, **options).tz_convert(None).to_pydatetime()
        )
        yield from [
            (zone, n, None if pd.isna(ts) else ts) for n, ts in enumerate(utc_times)
        ]


def test_inferring_ambiguous_times_from_order_matches_pandas(spark, either_way):
    localized_df = localize(
        readings(spark), "at", "zone", IN_ORDER, "forward", strict=True
    )
    expected = localize_with_pandas(ambiguous="infer", nonexistent="shift_forward")
    assert_same_rows(localized_df.select("zone", "n", "utc"), expected)


@pytest.mark.parametrize(
    "skipped, nonexistent",
    [("backward", "shift_backward"), (timedelta(minutes=90),) * 2, (None, "NaT")],
)
def test_dst_flags_and_nonexistent_time_shifts_match_pandas(
    spark, skipped, nonexistent
):
    localized_df = localize(readings(spark), "at", "zone", col("flag"), skipped)
    dst_flags = [n % 3 == 0 for n in range(80)]
    expected = localize_with_pandas(ambiguous=dst_flags, nonexistent=nonexistent)
    assert_same_rows(localized_df.select("zone", "n", "utc"), expected)


def test_shifts_nonexistent_times_in_half_hour_and_full_day_gaps(spark):
    gaps = [
        (
            "Australia/Lord_Howe",
            datetime(2023, 10, 1, 2, 29, 59, 999_999),
            (2023, 9, 30, 15, 30),
        ),
        ("Pacific/Apia", datetime(2011, 12, 30), (2011, 12, 30, 10)),
        ("Pacific/Apia", datetime(2011, 12, 30, 23, 0, 0, 5), (2011, 12, 30, 10)),
    ]
    df = table(spark, "zone string, at timestamp_ntz", gaps)
    forward_df = localize(df, "at", "zone", skipped="forward").select(
        "at", "utc", "resolution"
    )
    assert_same_rows(
        forward_df,
        [(ts, datetime(*transition), "shifted") for _, ts, transition in gaps],
    )

    backward_df = localize(df, "at", "zone", skipped=timedelta(hours=-1)).select(
        "utc", "resolution"
    )
    shifted_times = [
        datetime(2023, 9, 30, 14, 59, 59, 999_999),
        datetime(2011, 12, 30, 9),
    ]
    assert_same_rows(
        backward_df, [(ts, "shifted") for ts in shifted_times] + [(None, "unresolved")]
    )


def reference_resolved_trips(input_dir: str):
    zones = {
        row["vehicle_id"]: row["time_zone"] for row in load_rows(input_dir, "vehicles")
    }
    trips = load_rows(input_dir, "trips")
    valid_zones = available_timezones()
    trips.sort(
        key=lambda trip: (trip["vehicle_id"], trip["received_at"], trip["trip_id"])
    )

    def classify_start(trip: dict) -> tuple:
        if (zone_name := zones.get(trip["vehicle_id"])) not in valid_zones:
            return "no_zone", None, None, None
        ts, zone = trip["started_at"], ZoneInfo(zone_name)
        first, second = (
            ts - ts.replace(tzinfo=zone, fold=fold).utcoffset() for fold in (0, 1)
        )
        if first == second:
            return "plain", first, first, first
        if first < second:
            return "twice", None, first, second
        transition = second.replace(second=0, microsecond=0)
        while transition.replace(tzinfo=UTC).astimezone(zone).replace(tzinfo=None) < ts:
            transition += timedelta(minutes=1)
        return "shifted", transition, transition - timedelta(microseconds=1), transition

    for (_, status), run in groupby(
        trips, lambda trip: (trip["vehicle_id"], classify_start(trip)[0])
    ):
        run = list(run)
        start_pairs = pairwise(trip["started_at"] for trip in run)
        fall_back_indices = [
            n for n, (prev, curr) in enumerate(start_pairs, 1) if curr <= prev
        ]
        for index, trip in enumerate(run):
            _, utc, earlier, later = classify_start(trip)
            if status == "twice" and len(fall_back_indices) == 1:
                utc = earlier if index < fall_back_indices[0] else later
                yield trip["trip_id"], "inferred", utc, earlier, later
            else:
                yield trip["trip_id"], status.replace(
                    "twice", "unresolved"
                ), utc, earlier, later


@pytest.fixture(scope="module")
def runs(tmp_path_factory) -> str:
    """Write runs of ambiguous trip start times for one vehicle.

    Start times are given in minutes after 02:00. A value of 70 is unambiguous and ends a run.
    """
    minutes = [10, 40, 5, 50, 70, 20, 20, 70, 30, 70, 1, 2, 70, 9, 8, 7, 70, 59, 0]
    trips = [
        {"trip_id": n, "vehicle_id": 1, "received_at": datetime(2024, 1, 1 + n // 2)}
        | {"started_at": datetime(2023, 10, 29, 2) + timedelta(minutes=offset)}
        for n, offset in enumerate(minutes)
    ]
    vehicles = [{"vehicle_id": 1, "time_zone": BERLIN}]
    return write_tables(
        tmp_path_factory.mktemp("runs"), trips=trips[::-1], vehicles=vehicles
    )


@pytest.mark.parametrize("tables", ["runs", "odd", "typical"])
def test_resolve_clock_changes_matches_reference_implementation(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert_same_rows(
        resolve_clock_changes(spark, input_dir), reference_resolved_trips(input_dir)
    )


def test_strict_mode_raises_on_unresolved_ambiguous_times(spark, runs):
    with pytest.raises(PySparkException, match="ambiguous in Europe/Berlin"):
        resolve_clock_changes(spark, runs, strict=True).select("trip_id").collect()
