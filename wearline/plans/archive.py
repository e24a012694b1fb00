"""A trip archive partitioned by month, with upserts for late-arriving and corrected uploads."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from wearline import schemas
from wearline.operators import aggregates
from wearline.operators.skew import join_null_safe
from wearline.plans.trips import (
    ARRIVAL_ORDER,
    TRIP_DEDUP_KEY,
    driven_km,
    deduplicate_trips,
)
from wearline.session import materialize
from wearline.sources.inputs import Source
from wearline.sources.partitioned import MonthlyTable

MONTH = "start_month"

_CHANGE_COUNTS_SCHEMA = pa.schema(
    {MONTH: "string", "inserted_count": "int64", "replaced_count": "int64"}
)


class TripArchive:
    """Stores the latest upload of each trip, partitioned by start month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.trips = MonthlyTable(spark, folder, schemas.TRIPS, "started_at", MONTH)

    def load(self, uploads: Source) -> DataFrame:
        """Upsert uploads and return ``inserted_count`` and ``replaced_count`` per changed month.

        The uploads are read once, and only keys and versions are read from the matching
        partitions. Changed partitions are then rewritten and committed atomically; no other files
        are touched. Late data is always accepted, and both completed and interrupted loads are
        safe to rerun. If a source folder has only gained files since it last changed the archive,
        only the new files are read.
        """
        backlog = self.trips.backlog("load", uploads, schemas.TRIPS)
        incoming = deduplicate_trips(backlog.news, keep="last")
        if self.trips.write_count():
            return self._patch(materialize(incoming), backlog.label)

        if not backlog.news.isEmpty():
            self.trips.replace_partitions(incoming, backlog.label)
        return self._by_month(self.trips.read()).agg(
            F.count("*").alias("inserted_count"),
            lit(0).cast("bigint").alias("replaced_count"),
        )

    def report(self, changes: DataFrame) -> DataFrame:
        """Return monthly totals with a load's change counts and a ``rewritten`` flag."""
        totals = self._by_month(self.trips.read()).agg(
            F.count("*").alias("trip_count"),
            aggregates.total(driven_km()).alias("km_sum"),
            F.max("received_at").alias("last_received"),
        )
        summary = totals.join(changes.withColumn("rewritten", lit(True)), MONTH, "left")
        return summary.fillna(
            {"inserted_count": 0, "replaced_count": 0, "rewritten": False}
        )

    def _patch(self, incoming: DataFrame, label: str) -> DataFrame:
        """Upsert deduplicated trips into an existing archive."""
        inserted = Counter(dict(self._by_month(incoming).count().collect()))
        replaced = Counter()
        version = struct(*ARRIVAL_ORDER)
        existing = self.trips.read_partitions(inserted).select(
            *TRIP_DEDUP_KEY, version.alias("_stored")
        )
        joined = join_null_safe(incoming, existing, TRIP_DEDUP_KEY, "inner")
        matched = materialize(
            joined.select(
                *TRIP_DEDUP_KEY, (version > col("_stored")).alias("_is_newer")
            )
        )
        for month, is_newer, count in (
            self._by_month(matched, "_is_newer").count().collect()
        ):
            inserted[month] -= count
            replaced[month] += count if is_newer else 0

        if changed_months := list(inserted + replaced):
            retained = self.trips.read_partitions(changed_months)
            retained = join_null_safe(
                retained, matched.filter("_is_newer"), TRIP_DEDUP_KEY, "left_anti"
            )
            upserts = join_null_safe(
                incoming, matched.filter("NOT _is_newer"), TRIP_DEDUP_KEY, "left_anti"
            )
            self.trips.replace_partitions(
                retained.union(upserts.select(retained.columns)), label
            )
        counts = [
            [inserted[m] for m in changed_months],
            [replaced[m] for m in changed_months],
        ]
        return self.trips.spark.createDataFrame(
            pa.table([changed_months, *counts], schema=_CHANGE_COUNTS_SCHEMA)
        )

    def _by_month(self, trips: DataFrame, *columns: str) -> GroupedData:
        return trips.groupBy(self.trips.partition().alias(MONTH), *columns)
