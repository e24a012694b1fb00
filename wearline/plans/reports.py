"""Reports on fleet wear and prognosis accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, struct, trunc

from wearline.functions.curves import interpolate_curve, last_point, rising_segments
from wearline.functions.missing import finite, is_finite
from wearline.functions.moments import error_measures
from wearline.functions.times import unquote_time
from wearline.operators import aggregates
from wearline.operators.asof import join_asof
from wearline.operators.quantiles import Quantile, quantiles
from wearline.operators.skew import lookup_join
from wearline.plans.fleet import Fleet
from wearline.plans.prognosis import with_linear_fit
from wearline.plans.series import extract_damage_curves
from wearline.plans.trips import driven_km, deduplicate_trips
from wearline.schemas import SERIES_KEY
from wearline.session import materialize

# Slopes and differences below these tolerances are floating-point noise.
_MIN_SLOPE = 1e-12
_MIN_EXCESS = 1e-15


def remaining_life(fleet: Fleet, damage_types: DataFrame) -> DataFrame:
    """Find each vehicle's first series projected to reach its damage limit, and the km left."""
    trends = with_linear_fit(extract_damage_curves(fleet.documents)).select(
        *SERIES_KEY,
        "component_type_vehicle_id",
        "line.slope",
        last_point("points")["damage"].alias("damage"),
    )
    limits = damage_types.filter(is_finite("damage_limit")).select(
        "damage_type_id", "damage_limit"
    )
    km_left = expr("greatest((damage_limit - damage) / slope, 0)").alias("km_left")
    return (
        trends.filter(finite("slope") > _MIN_SLOPE)
        .join(limits, "damage_type_id")
        .join(fleet.fitted_components(), "component_type_vehicle_id")
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("series_count"),
            F.min(struct(km_left, *SERIES_KEY, "component_type_vehicle_id")).alias(
                "soonest"
            ),
        )
        .select("vehicle_id", "series_count", "soonest.*")
    )


def prognosis_accuracy(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Compute errors per damage type and month, using the latest prognosis as of each reading."""
    valid_readings = readings.filter(is_finite("mileage") & is_finite("damage")).drop(
        "received_at"
    )
    prognoses = history.dropna(subset=SERIES_KEY).select(
        *SERIES_KEY, unquote_time("update_date_at").alias("made_at"), "_id", "results"
    )
    joined = join_asof(
        materialize(valid_readings.distinct()),
        prognoses,
        "read_at",
        "made_at",
        by=SERIES_KEY,
        tie_break=["_id"],
    )
    predicted = interpolate_curve(
        rising_segments("results.mileage", "results.damage"), "mileage"
    )
    return (
        joined.withColumn("error", predicted - col("damage"))
        .groupBy("damage_type_id", trunc("read_at", "month").alias("month_start"))
        .agg(
            count("*").alias("reading_count"),
            count("error").alias("scored_count"),
            *error_measures(col("error")),
        )
    )


def find_peer_outliers(
    documents: DataFrame, components: DataFrame, iqr_factor: float = 1.5
) -> DataFrame:
    """Compare each series' wear rate with its peers of the same component type and damage type.

    A series is an outlier if it exceeds Tukey's upper fence: ``iqr_factor`` interquartile ranges
    above the third quartile.
    """
    peer_keys = ["component_type_id", "damage_type_id"]
    rates = materialize(
        extract_damage_curves(documents)
        .withColumn("last", explode(array(last_point("points"))))
        .filter("last.km > 0")
        .join(
            components.dropna(subset="component_type_id"), "component_type_vehicle_id"
        )
        .selectExpr("damage_id", *peer_keys, "last.damage / last.km AS wear_rate")
    )
    quartiles = quantiles(
        rates, peer_keys, "wear_rate", {f"q{n}": Quantile(n / 4) for n in (1, 2, 3)}
    )
    peer_stats = quartiles.select(
        *peer_keys,
        col("value_count").alias("peer_count"),
        col("q2").alias("peer_median"),
        (col("q3") + iqr_factor * (col("q3") - col("q1"))).alias("upper_fence"),
    )
    return lookup_join(rates, peer_stats, peer_keys, "inner").withColumn(
        "is_outlier", col("wear_rate") - col("upper_fence") > _MIN_EXCESS
    )


def wear_between_visits(trips: DataFrame, visits: DataFrame) -> DataFrame:
    """Aggregate each vehicle's trips and wear from one workshop visit to the next.

    Trips are deduplicated, keeping the latest upload. Trips before the first visit have a null
    ``visit_id``.
    """
    deduplicated = deduplicate_trips(trips, keep="last").select(
        "trip_id",
        "vehicle_id",
        "started_at",
        driven_km().alias("km"),
        finite("wear").alias("wear"),
    )
    trips_with_visit = join_asof(
        materialize(deduplicated),
        visits.select("vehicle_id", "closed_at", "visit_id"),
        "started_at",
        "closed_at",
        by=["vehicle_id"],
        tie_break=["visit_id"],
    )
    not_null_filter = "FILTER (WHERE km IS NOT NULL AND wear IS NOT NULL)"
    return trips_with_visit.groupBy("vehicle_id", "visit_id").agg(
        count("*").alias("trip_count"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        aggregates.total("km").alias("km_sum"),
        expr(f"sum(wear) {not_null_filter} / sum(km) {not_null_filter}").alias(
            "wear_per_km"
        ),
    )
