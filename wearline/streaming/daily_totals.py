"""Daily driving totals per vehicle from the trip feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wearline.functions.missing import finite
from wearline.functions.times import micros, micros_between, midnight, time_literal
from wearline.operators import aggregates
from wearline.session import materialize
from wearline.sources.stored import KeyedTable, StoredTable
from wearline.streaming.feeds import Feed, foreach_batch_idempotent, run_available_now

TOTALS_SCHEMA = """
    vehicle_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, trip_count bigint,
    km_sum double, max_load_kg int
"""

_DAILY_KEY = ["vehicle_id", "window_start"]


class DailyTotals:
    """Maintains totals per vehicle and day, dropping trips that arrive later than ``max_delay``.

    Lateness is evaluated per trip, and the stored totals are the only state: each batch is merged
    into the days it affects. A watermark would silently drop on-time trips in a file that itself
    arrives late; this approach is independent of batch boundaries and file order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(hours=48),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.max_delay = micros(max_delay)
        self.totals = KeyedTable(
            StoredTable(spark, f"{folder}/totals", TOTALS_SCHEMA),
            keys=_DAILY_KEY,
            version=["trip_count"],
        )

    def run(self, trips: Feed) -> None:
        """Process all available trips and store the totals for every day, including the latest."""
        is_on_time = micros_between("started_at", "received_at").between(
            0, self.max_delay
        )
        on_time_trips = trips.stream(self.spark).filter(is_on_time)
        trip_metrics = on_time_trips.select(
            "vehicle_id",
            midnight("started_at").alias("window_start"),
            lit(1).alias("trip_count"),
            finite("distance_km").alias("km_sum"),
            col("load_kg").alias("max_load_kg"),
        )
        run_available_now(
            foreach_batch_idempotent(trip_metrics, self._add, self.totals.table),
            self.folder,
        )

    def _add(self, batch: DataFrame, label: str) -> None:
        updates = _aggregate_totals(batch)
        if self.totals.table.write_count():
            updates = materialize(updates)
            first_day = updates.agg(F.min("window_start")).first()[0]
            if first_day is not None:
                recent = self.totals.read().filter(
                    col("window_start") >= time_literal(first_day)
                )
                updates = _aggregate_totals(
                    updates.unionByName(recent.join(updates, _DAILY_KEY, "left_semi"))
                )
        self.totals.upsert(updates, label)


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_DAILY_KEY).agg(
        expr("window_start + INTERVAL 1 DAY").alias("window_end"),
        F.sum("trip_count").alias("trip_count"),
        aggregates.total("km_sum").alias("km_sum"),
        F.max("max_load_kg").alias("max_load_kg"),
    )
