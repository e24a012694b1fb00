"""Fleet analyses implemented as Python user-defined functions (UDFs)."""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from wearline.functions.missing import is_finite
from wearline.operators import user_code
from wearline.operators.rolling import Rows, rolling
from wearline.plans.trips import DRIVING_ORDER, VEHICLE_KEY
from wearline.queries.shared_sql import TRIP_WINDOW_SPEC, CLEAN_TRIPS_SUBQUERY
from wearline.schemas import SERIES_KEY
from wearline.session import materialize
from wearline.sources.files import read_table


def _find_longest_increasing_run(document: dict) -> tuple[int, int | None]:
    longest_run = (0, None)
    run_length = 0
    prev_km = math.inf
    for index, km in enumerate(document["mileages"] or []):
        if km is None or not math.isfinite(km):
            prev_km = math.inf
            continue
        run_length = run_length + 1 if km > prev_km else 1
        prev_km = km
        if run_length > longest_run[0]:
            longest_run = (run_length, index - run_length + 1)
    return longest_run


def apply_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find the longest strictly increasing run in each document's mileages."""
    documents = read_table(spark, folder, "component_damages")
    runs = user_code.apply_rows(
        documents, _find_longest_increasing_run, "longest_run int, run_start int"
    )
    return runs.selectExpr("_id AS damage_id", "longest_run", "run_start")


APPLY_ROWS_SQL = """
WITH entries AS (
    SELECT _id, i, (i > 1 AND isfinite(mileages[i - 1]) AND mileages[i - 1] < mileages[i])
        AS goes_on
    FROM (SELECT _id, mileages, generate_subscripts(mileages, 1) AS i FROM component_damages)
    WHERE isfinite(mileages[i])),
runs AS (
    SELECT _id, since, count(*) AS n
    FROM (SELECT *, max(if(goes_on, NULL, i)) OVER (PARTITION BY _id ORDER BY i) AS since
          FROM entries)
    GROUP BY _id, since QUALIFY row_number() OVER (PARTITION BY _id ORDER BY n DESC, since) = 1)
SELECT _id AS damage_id, coalesce(n, 0)::INT AS longest_run, (since - 1)::INT AS run_start
FROM component_damages LEFT JOIN runs USING (_id)
"""


def _equivalent_load_and_distance(trips: pd.DataFrame) -> tuple[float | None, float]:
    load = trips["load_kg"].to_numpy(float)
    km = trips["distance_km"].to_numpy(float)
    is_valid = (load >= 0) & (km > 0) & np.isfinite(km)
    if not is_valid.any():
        return None, 0.0
    return (
        np.cbrt(np.average(load[is_valid] ** 3, weights=km[is_valid])),
        km[is_valid].sum(),
    )


def _equivalent_load(trips: pd.DataFrame) -> float | None:
    return _equivalent_load_and_distance(trips)[0]


def _reduce_to_equivalent_trip(trips: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        [_equivalent_load_and_distance(trips)], columns=["load_kg", "distance_km"]
    )


def aggregate_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the constant load per vehicle that causes the same damage over the same distance."""
    trips = read_table(spark, folder, "trips").selectExpr(
        "trip_id", "vehicle_id", "double(load_kg) AS load_kg", "distance_km"
    )
    return user_code.reduce_groups(
        trips,
        VEHICLE_KEY,
        ["load_kg", "distance_km"],
        _equivalent_load,
        "equivalent_kg double",
        condense=_reduce_to_equivalent_trip,
    )


AGGREGATE_CUSTOM_SQL = f"""
SELECT vehicle_id, cbrt(sum(load_kg ** 3 * weight) / sum(weight)) AS equivalent_kg
FROM (SELECT *, if(load_kg >= 0 AND km > 0, km, NULL) AS weight FROM {CLEAN_TRIPS_SUBQUERY}) GROUP BY ALL
"""

_SEGMENT_SCHEMA = """
    reading_count bigint, from_at timestamp_ntz, to_at timestamp_ntz, from_km double, to_km double
"""


def _split_at_resets(readings: pd.DataFrame) -> dict[str, np.ndarray]:
    km = readings["mileage"].to_numpy()
    read_at = readings["read_at"].to_numpy()
    start_indices = np.flatnonzero(np.diff(km, prepend=np.inf) < 0)
    end_indices = np.append(start_indices[1:], len(km)) - 1
    return {
        "reading_count": end_indices - start_indices + 1,
        "from_at": read_at[start_indices],
        "to_at": read_at[end_indices],
        "from_km": km[start_indices],
        "to_km": km[end_indices],
    }


def _merge_segments(earlier: dict, later: dict) -> dict | None:
    if later["from_km"] < earlier["to_km"]:
        return None
    count = earlier["reading_count"] + later["reading_count"]
    return {
        **earlier,
        "reading_count": count,
        "to_at": later["to_at"],
        "to_km": later["to_km"],
    }


def apply_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Split each series of readings into segments at odometer resets."""
    readings = read_table(spark, folder, "damage_readings").drop(
        "damage", "received_at"
    )
    segments = user_code.apply_groups(
        materialize(readings.where(is_finite("mileage")).distinct()),
        SERIES_KEY,
        ["read_at", "reading_id"],
        _split_at_resets,
        _SEGMENT_SCHEMA,
        stitch=_merge_segments,
    )
    return segments.withColumn(
        "row_no", segments["row_no"].cast("int")
    ).withColumnRenamed("row_no", "stretch_no")


APPLY_GROUPS_SQL = """
WITH marked AS (
    SELECT *, if(mileage >= lag(mileage) OVER w, 0, 1) AS starts
    FROM (SELECT DISTINCT * FROM damage_readings WHERE isfinite(mileage))
    WINDOW w AS (PARTITION BY damage_id, damage_type_id ORDER BY read_at, reading_id)),
numbered AS (
    SELECT *, (sum(starts) OVER w)::INT AS stretch_no FROM marked
    WINDOW w AS (PARTITION BY damage_id, damage_type_id ORDER BY read_at, reading_id))
SELECT damage_id, damage_type_id, stretch_no, count(*) AS reading_count, min(read_at) AS from_at,
       max(read_at) AS to_at, min(mileage) AS from_km, max(mileage) AS to_km
FROM numbered GROUP BY ALL
"""


def _count_reversals(loads: list[int]) -> int:
    is_increasing = [curr > prev for prev, curr in pairwise(loads) if curr != prev]
    return sum(prev != curr for prev, curr in pairwise(is_increasing))


def apply_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Count load reversals (changes of direction) over a rolling window of seven trips."""
    reversals = {"reversals": Rows(7).apply(_count_reversals, "load_kg", "int")}
    result = rolling(
        read_table(spark, folder, "trips"), VEHICLE_KEY, DRIVING_ORDER, reversals
    )
    return result.select("trip_id", "vehicle_id", "reversals")


APPLY_ROLLING_SQL = f"""
WITH listed AS (SELECT *, list(load_kg) OVER ({TRIP_WINDOW_SPEC} ROWS 6 PRECEDING) AS v FROM trips),
signed AS (SELECT *, [sign(v[i + 1] - v[i]) FOR i IN range(1, 7) IF v[i + 1] <> v[i]] AS s
      FROM listed)
SELECT trip_id, vehicle_id,
       if(list_count(v) = 7, len(list_filter(range(1, len(s)), lambda i: s[i] <> s[i + 1])),
          NULL)::INT AS reversals
FROM signed
"""
