"""Refresh planning and audits: due forecasts, prognosis revisions and referential integrity."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    greatest,
    lag,
    lit,
    struct,
    to_date,
    try_divide,
)

from wearline.functions.arrays import first_number
from wearline.functions.curves import interpolate_curve, rising_segments
from wearline.functions.missing import finite, fill_null
from wearline.functions.times import hours_between, unquote_time
from wearline.operators.blocks import Blocks
from wearline.operators.reshape import concat
from wearline.operators.skew import lookup_join
from wearline.plans.fleet import Fleet
from wearline.plans.selection import THRESHOLD_KM, compute_series_status
from wearline.plans.trips import VEHICLE_KEY, driven_km, deduplicate_trips
from wearline.schemas import SERIES_KEY
from wearline.session import materialize


class ForeignKey(NamedTuple):
    """A child table column that references a key column in a parent table."""

    child: DataFrame
    column: str
    parent: DataFrame
    key: str


def check_referential_integrity(foreign_keys: Mapping[str, ForeignKey]) -> DataFrame:
    """Count the rows that an inner join would silently drop, per foreign key.

    Returns ``row_count``, ``null_rows``, ``orphan_rows`` (rows referencing a missing key) and
    ``orphan_keys``. Rows are aggregated by key before the join, so hot keys cause no skew.
    """

    def audit(fk: ForeignKey) -> DataFrame:
        key_counts = fk.child.groupBy(col(fk.column).alias("named")).count()
        parent_keys = fk.parent.select(col(fk.key).alias("found")).distinct()
        return key_counts.join(
            parent_keys, col("named") == col("found"), "left"
        ).selectExpr(
            "ifnull(sum(count), 0) AS row_count",
            "ifnull(sum(count) FILTER (WHERE named IS NULL), 0) AS null_rows",
            "ifnull(sum(count) FILTER (WHERE NOT named <=> found), 0) AS orphan_rows",
            "count_if(NOT named <=> found) AS orphan_keys",
        )

    return concat({name: audit(fk) for name, fk in foreign_keys.items()}, "link")


def prognosis_revisions(history: DataFrame) -> DataFrame:
    """Compare each dated prognosis with the previous one to measure the effect of the refresh.

    ``correction`` is the new prognosis's initial damage minus the previous prediction at that
    mileage, or null outside the previous prognosis's range. Undated prognoses are excluded.
    """
    dated = history.select(
        *SERIES_KEY,
        col("_id").alias("prognosis_id"),
        unquote_time("update_date_at").alias("made_at"),
        "results",
    ).dropna(subset=[*SERIES_KEY, "made_at"])

    def lag_prognosis(window: WindowSpec) -> dict:
        return {
            "before": lag(struct("prognosis_id", "made_at", "results")).over(window)
        }

    lagged = Blocks.of(dated, SERIES_KEY, ["made_at", "prognosis_id"]).frame(
        lag_prognosis, before=1
    )
    km, damage = (
        finite(first_number(f"results.{name}")) for name in ("mileage", "damage")
    )
    expected = interpolate_curve(
        rising_segments("before.results.mileage", "before.results.damage"), km
    )
    return lagged.rows.filter("before IS NOT NULL").select(
        *SERIES_KEY,
        "prognosis_id",
        col("before.prognosis_id").alias("previous_id"),
        hours_between("before.made_at", "made_at").alias("hours_since"),
        (km - finite(first_number("before.results.mileage"))).alias("km_since"),
        (damage - expected).alias("correction"),
    )


def refresh_outlook(
    fleet: Fleet,
    trips: DataFrame,
    lookback_days: int = 28,
    threshold_km: float = THRESHOLD_KM,
) -> DataFrame:
    """Estimate the remaining distance and days for each series that is not yet due.

    Uses the vehicle's mean daily distance over the last ``lookback_days`` days of trip data.
    ``days_to_go`` is null for vehicles that did not move in that window.
    """
    last_day = trips.agg(F.max(to_date("started_at"))).first()[0]
    recent_trips = trips.filter(
        to_date("started_at") > date_sub(lit(last_day), lookback_days)
    )
    daily_distance = (
        deduplicate_trips(recent_trips, keep="last")
        .groupBy(*VEHICLE_KEY)
        .agg((F.sum(driven_km()) / lookback_days).alias("daily_km"))
    )
    remaining_km = greatest(threshold_km - col("driven_km"), lit(0.0))
    not_due = materialize(
        compute_series_status(fleet, threshold_km)
        .withColumn("driven_km", finite(col("last_km") - col("prior_km")))
        .filter("NOT is_due AND driven_km IS NOT NULL")
        .select(*SERIES_KEY, "vehicle_id", "user_id", remaining_km.alias("km_to_go"))
    )
    return lookup_join(not_due, daily_distance, VEHICLE_KEY).withColumns(
        {
            "daily_km": fill_null("daily_km", 0.0),
            "days_to_go": try_divide("km_to_go", "daily_km"),
        }
    )
