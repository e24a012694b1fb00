"""Component lifetimes: mileage at wear-out, or mileage to date if not yet worn out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    greatest,
    ifnull,
    isnotnull,
    least,
    transform,
    when,
)

from wearline.functions.missing import is_finite
from wearline.plans.series import extract_damage_curves
from wearline.schemas import SERIES_KEY


def compute_component_lifetimes(
    components: DataFrame,
    documents: DataFrame,
    readings: DataFrame,
    damage_types: DataFrame,
) -> DataFrame:
    """Return ``end_km`` and ``is_worn_out`` for each component with a type and at least one point.

    Points come from a series' curve and its readings, and must have a positive mileage. A component
    wears out at the lowest mileage at which any of its series reaches its damage type's limit;
    types without a finite limit are excluded. Curves are reduced within each row and readings are
    aggregated before the shuffle, so only two values per series are joined.
    """
    limits = damage_types.filter(is_finite("damage_limit")).select(
        "damage_type_id", "damage_limit"
    )

    def km_if_worn(km: Column, damage: Column) -> Column:
        return when((km > 0) & (damage >= col("damage_limit")), km)

    worn_mileages = transform(
        "points", lambda point: km_if_worn(point.km, point.damage)
    )
    curve_stats = (
        extract_damage_curves(documents)
        .join(limits, "damage_type_id")
        .select(
            *SERIES_KEY,
            "component_type_vehicle_id",
            array_min(worn_mileages).alias("worn_km"),
            array_max("points.km").alias("seen_km"),
        )
    )
    reading_stats = (
        readings.filter(is_finite("mileage") & is_finite("damage"))
        .join(limits, "damage_type_id")
        .groupBy(*SERIES_KEY)
        .agg(
            F.min(km_if_worn(col("mileage"), col("damage"))).alias("read_worn_km"),
            F.max("mileage").alias("read_km"),
        )
    )
    worn_km = F.min(least("worn_km", "read_worn_km"))
    max_km = F.max(greatest("seen_km", "read_km"))
    return (
        curve_stats.join(reading_stats, SERIES_KEY, "left")
        .groupBy("component_type_vehicle_id")
        .agg(
            ifnull(worn_km, max_km).alias("end_km"),
            isnotnull(worn_km).alias("is_worn_out"),
        )
        .filter("end_km > 0")
        .join(
            components.dropna(subset="component_type_id"), "component_type_vehicle_id"
        )
    )
