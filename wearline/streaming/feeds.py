"""File-based streaming sources.

A job always streams directly from the feed's path, and its checkpoint tracks the files it has
read. Every job handles ordering within a batch itself and accepts batches of any size, so an
unordered archive is simply processed as the first batch.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wearline import schemas
from wearline.sources.files import table_path
from wearline.sources.stored import StoredTable


@dataclass(frozen=True)
class Feed:
    """A streaming source of immutable Parquet files that arrive under a path.

    A batch contains all new files, or only the oldest ``max_files`` of them. Set ``max_files`` only
    if files are written in the order in which their rows arrived.
    """

    path: str
    schema: str
    max_files: int | None = None

    @classmethod
    def of_table(cls, folder: str, name: str, max_files: int | None = None) -> "Feed":
        """Create a feed for one of the fleet tables."""
        return cls(table_path(folder, name), schemas.TABLES[name], max_files)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with the declared schema."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(self.path)


def run_available_now(writer: DataStreamWriter, folder: str) -> None:
    """Process all data that has arrived since the checkpoint in the job's folder, then stop."""
    configured = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True
    )
    configured.start().awaitTermination()


def foreach_batch_idempotent(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    commit_table: StoredTable,
) -> DataStreamWriter:
    """Pass each micro-batch to ``handler`` with a label that makes its writes idempotent.

    ``commit_table`` is the table that ``handler`` writes last; a batch recorded there is complete.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if commit_table.has(label):
            # Stateful operators save their state only if the batch is actually computed.
            batch.write.format("noop").mode("append").save()
        else:
            handler(batch, label)

    return stream.writeStream.foreachBatch(process_batch)
