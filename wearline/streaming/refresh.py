"""Incremental processing of incoming damage documents, avoiding a full rescan."""

from pyspark.sql import DataFrame, SparkSession

from wearline import schemas
from wearline.plans.fleet import FleetSources
from wearline.plans.selection import THRESHOLD_KM, due_series
from wearline.plans.submissions import with_request_columns
from wearline.sources.stored import StoredTable
from wearline.streaming.feeds import Feed, foreach_batch_idempotent, run_available_now

REQUEST_LOG_SCHEMA = f"""{schemas.REQUESTS},
    damage_id string, damage_type_id bigint, vehicle_id bigint, last_km double, prior_km double"""


class RefreshStream:
    """Logs a request for each due series of each newly arrived document."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold_km: float = THRESHOLD_KM
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.threshold_km = threshold_km
        self.requests = StoredTable(spark, f"{folder}/requests", REQUEST_LOG_SCHEMA)

    def run(self, document_feed: Feed, sources: FleetSources) -> None:
        """Process all available documents, reloading the other tables for each micro-batch."""

        def process_batch(batch_df: DataFrame, batch_label: str) -> None:
            fleet = sources.load(batch_df.sparkSession)
            damage_ids_df = batch_df.selectExpr("_id AS damage_id")
            history_df = fleet.history.join(damage_ids_df, "damage_id", "left_semi")
            fleet = fleet.reading(documents=batch_df, history=history_df)
            requests_df = with_request_columns(due_series(fleet, self.threshold_km))
            # Deduplicate on job_id: a document redelivered unchanged produces the same job.
            self.requests.append_new(
                requests_df.dropDuplicates(["job_id"]), "job_id", batch_label
            )

        run_available_now(
            foreach_batch_idempotent(
                document_feed.stream(self.spark), process_batch, self.requests
            ),
            self.folder,
        )
