"""Shared constants and cleaning helpers for the trip feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, trim, when

from wearline.functions.missing import finite
from wearline.operators.sets import drop_duplicates

ROAD_TYPES = ("urban", "rural", "highway", "gravel", "offroad")

VEHICLE_KEY = ("vehicle_id",)
DRIVING_ORDER = ("started_at", "trip_id")
ARRIVAL_ORDER = ("received_at", "trip_id")

# Uploads that match on these columns are duplicates of the same trip.
TRIP_DEDUP_KEY = ("vehicle_id", "started_at", "ended_at")

# Sentinel value written by a data logger when its temperature sensor fails.
TEMPERATURE_ERROR_CODE = -999.0


def driven_km() -> Column:
    """Return the trip distance if it is finite and positive, otherwise null."""
    return when(col("distance_km") > 0, finite("distance_km"))


def normalize_road_type() -> Column:
    """Trim and lowercase the road label, returning null if it is not a known road type."""
    label = lower(trim("road"))
    return when(label.isin(*ROAD_TYPES), label)


def deduplicate_trips(trips: DataFrame, keep: str = "first") -> DataFrame:
    """Whole trips, of those sent more than once the ``first`` or ``last`` upload or ``none``."""
    return drop_duplicates(trips, TRIP_DEDUP_KEY, ARRIVAL_ORDER, keep)
