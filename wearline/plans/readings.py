"""Append new readings to the damage documents and align them with vehicle usage."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    ifnull,
    isnull,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from wearline.functions import times
from wearline.functions.arrays import to_map_key
from wearline.functions.missing import is_finite
from wearline.functions.numeric import holds
from wearline.functions.periods import AnchoredPeriod
from wearline.operators import aggregates, resample
from wearline.operators.sets import drop_duplicates
from wearline.operators.skew import lookup_join
from wearline.plans.fleet import Fleet
from wearline.plans.series import get_damage_curve, distinct_damage_types
from wearline.plans.trips import driven_km
from wearline.schemas import READINGS, SERIES_KEY
from wearline.session import materialize
from wearline.sources.stored import StoredTable

REJECTED_READINGS_SCHEMA = f"{READINGS}, reason string"


def append_readings(
    collection: StoredTable, readings: DataFrame, quarantine: StoredTable
) -> DataFrame:
    """Append readings beyond each document's highest mileage and return the new entries.

    Each valid mileage is appended once, in ascending order. Every listed curve with the same length
    as ``mileages`` stays aligned: it is extended with the latest damage reading at that mileage, or
    null. ``quarantine`` is overwritten with this run's rejected readings and their reasons.
    Appending is idempotent, because readings already applied no longer exceed the stored mileages.
    """
    documents = collection.read().withColumn("growing", _types_with_complete_curves())
    validated = materialize(_with_rejection_reason(readings, documents))
    quarantine.replace(validated.filter("reason IS NOT NULL").distinct())

    point_key = [*SERIES_KEY, "mileage"]
    accepted = validated.filter("reason IS NULL")
    latest_readings = drop_duplicates(
        accepted, point_key, ["read_at", "reading_id"], "last"
    )
    by_type = collect_list(
        struct(to_map_key("damage_type_id"), struct("damage", "reading_id"))
    )
    additions = (
        latest_readings.groupBy(col("damage_id").alias("_id"), "mileage")
        .agg(by_type.alias("by_type"))
        .groupBy("_id")
        .agg(sort_array(collect_list(struct("mileage", "by_type"))).alias("points"))
    )
    metadata = documents.select(
        "_id", "growing", array_size("mileages").alias("length")
    )
    additions = materialize(additions.join(metadata, "_id"))

    def extend_curve(key: Column, curves: Column) -> Column:
        new_damage = transform(
            "points", lambda point: _reading_for_type(point, key)["damage"]
        )
        extended = curves.withField("damage", concat(curves["damage"], new_damage))
        should_extend = exists("growing", lambda type_id: to_map_key(type_id) == key)
        return when(should_extend, extended).otherwise(curves)

    updated_cols = {
        "mileages": ifnull(concat("mileages", "points.mileage"), "mileages"),
        "damages": transform_values("damages", extend_curve),
    }
    collection.replace(
        collection.read().join(additions, "_id", "left").withColumns(updated_cols)
    )

    entries = additions.select(
        "*", posexplode("points").alias("place", "point")
    ).withColumn("damage_type_id", explode("growing"))
    latest_reading = _reading_for_type(col("point"), to_map_key("damage_type_id"))
    return entries.select(
        col("_id").alias("damage_id"),
        "damage_type_id",
        (col("length") + col("place")).alias("point_no"),
        "point.mileage",
        *[latest_reading[name].alias(name) for name in ("damage", "reading_id")],
    )


def build_usage_panel(
    fleet: Fleet,
    readings: DataFrame,
    trips: DataFrame,
    step: timedelta,
    fill_limit: int | None,
) -> DataFrame:
    """Resample each series' damage to a regular grid and join its vehicle's trip totals per step.

    A series' grid starts at the midnight before its first reading. Each reading is forward-filled
    and backfilled to at most ``fill_limit`` grid points in each direction.
    """
    valid = readings.filter(is_finite("damage")).drop("mileage", "received_at")
    valid = materialize(
        drop_duplicates(valid, [*SERIES_KEY, "read_at"], ["reading_id"], "last")
    )
    vehicle_lookup = fleet.documents.join(fleet.components, "component_type_vehicle_id")
    series = materialize(
        resample.compute_midnight_origins(valid, SERIES_KEY, "read_at").join(
            vehicle_lookup.selectExpr("_id AS damage_id", "vehicle_id"),
            "damage_id",
            "left",
        )
    )
    keys = series.columns
    period = AnchoredPeriod(step, "origin")
    valid = materialize(lookup_join(valid, series, SERIES_KEY))

    methods = ("exact", "pad", "backfill")
    grid = resample.upsample(
        valid,
        keys,
        "read_at",
        ["reading_id"],
        "damage",
        period,
        "damage_",
        methods,
        fill_limit,
    )
    counts = resample.downsample(
        valid, keys, "read_at", period, {"reading_count": count("*")}
    )
    counts = counts.select(
        *SERIES_KEY, col("period_start").alias("grid_at"), "reading_count"
    )
    return (
        grid.join(counts, [*SERIES_KEY, "grid_at"], "left")
        .join(
            _aggregate_trips_per_step(trips, series, step),
            ["vehicle_id", "grid_at"],
            "left",
        )
        .fillna(0, ["reading_count", "trip_count", "km_sum"])
        .select(
            *SERIES_KEY,
            col("grid_at").alias("step_start"),
            "reading_count",
            *[f"damage_{method}" for method in methods],
            "vehicle_id",
            "trip_count",
            "km_sum",
        )
    )


def _types_with_complete_curves() -> Column:
    return F.filter(
        distinct_damage_types(),
        lambda type_id: array_size(get_damage_curve(type_id)) == array_size("mileages"),
    )


def _reading_for_type(point: Column, key: Column) -> Column:
    return try_element_at(map_from_entries(point["by_type"]), key)


def _with_rejection_reason(readings: DataFrame, documents: DataFrame) -> DataFrame:
    series = documents.select(
        col("_id").alias("damage_id"),
        explode("growing").alias("damage_type_id"),
        ifnull(array_max(F.filter("mileages", is_finite)), lit(-math.inf)).alias(
            "known_km"
        ),
    )
    reason = (
        when(isnull("known_km"), "the series is unknown or its lists are not parallel")
        .when(
            ~holds(is_finite("mileage") & is_finite("damage")), "a value is not finite"
        )
        .when(col("mileage") <= col("known_km"), "not beyond the stored mileages")
    )
    return (
        lookup_join(readings, series, SERIES_KEY)
        .withColumn("reason", reason)
        .drop("known_km")
    )


def _aggregate_trips_per_step(
    trips: DataFrame, series: DataFrame, step: timedelta
) -> DataFrame:
    """Aggregate trips per vehicle and step, for each grid offset that the vehicle's series use.

    Trips are pre-aggregated into time buckets that never cross a step boundary. Series whose
    origins are whole steps apart share their totals, so trips are not counted once per series.
    """
    bucket_size = timedelta(microseconds=math.gcd(times.micros(step), times.DAY))
    buckets = trips.groupBy(
        "vehicle_id", times.floor_time("started_at", bucket_size).alias("cell")
    ).agg(count("*").alias("trip_count"), aggregates.total(driven_km()).alias("km_sum"))
    offset = times.from_epoch_micros(
        pmod(times.epoch_micros("origin"), times.micros(step))
    )
    return (
        buckets.join(
            series.select("vehicle_id", offset.alias("phase")).distinct(), "vehicle_id"
        )
        .groupBy(
            "vehicle_id",
            AnchoredPeriod(step, "phase").start_of("cell").alias("grid_at"),
        )
        .agg(*[F.sum(name).alias(name) for name in ("trip_count", "km_sum")])
    )
