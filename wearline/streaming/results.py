"""Streaming ingestion of result callbacks."""

from pyspark.sql import DataFrame, SparkSession

from wearline.plans import results
from wearline.schemas import SERIES_KEY
from wearline.sources.stored import KeyedTable, StoredTable
from wearline.streaming.feeds import Feed, foreach_batch_idempotent, run_available_now


class ResultStream:
    """Maintains a table of the latest prognosis for each series.

    Late callbacks are accepted but never overwrite a newer prognosis, so events may arrive out of
    order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", results.INVALID_CALLBACKS_SCHEMA
        )
        self.prognoses = KeyedTable(
            StoredTable(
                spark, f"{folder}/prognoses", results.DELIVERED_PROGNOSES_SCHEMA
            ),
            keys=SERIES_KEY,
            version=results.PRECEDENCE_ORDER,
        )

    def run(self, event_feed: Feed) -> None:
        """Upsert the prognoses from all available events."""
        writer = foreach_batch_idempotent(
            event_feed.stream(self.spark), self._merge, self.prognoses.table
        )
        run_available_now(writer, self.folder)

    def _merge(self, batch_df: DataFrame, batch_label: str) -> None:
        callbacks = results.parse_callbacks(batch_df)
        self.quarantine.append_new(callbacks.rejected, "event_id", batch_label)
        self.prognoses.upsert(
            results.get_latest_prognoses(callbacks.accepted), batch_label
        )
