"""An outbox for scoring service messages, with exactly-once logging."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wearline.session import materialize
from wearline.sources.folders import Folder
from wearline.sources.inputs import Location
from wearline.sources.stored import CountedRows, StoredTable


class AppendableTable(Location, Protocol):
    """A table that supports appends, such as a ``StoredTable``, ``FileSource`` or ``JdbcTable``."""

    def append(self, df: DataFrame) -> object:
        """Append rows, matching columns by name."""


class Outbox(StoredTable):
    """Stores messages with a unique ``job_id``, plus a marker file for each logged write.

    The log can be any table and cannot be written atomically with the outbox. The outbox is written
    first, and the next run recovers any write without a marker. The log is read only for recovery.
    """

    def send(
        self, messages: DataFrame, log: AppendableTable, log_schema: str
    ) -> CountedRows:
        """Append messages, log their ``log_schema`` columns, and return the stored rows."""
        sent = self.append_counted(messages)
        log.append(sent.rows.select(StructType.fromDDL(log_schema).names))
        self._notes().create_empty(self._writes()[-1].number)
        return sent

    def complete_log(self, log: AppendableTable, log_schema: str) -> int:
        """Log messages that an interrupted run sent but did not log, and return their count."""
        markers = set(self._notes().names())
        logged_count = 0
        for write in self._writes():
            if write.number not in markers:
                logged_ids = (
                    log.load(self.spark, log_schema).select("job_id").distinct()
                )
                missing = materialize(
                    self._rows([write]).join(logged_ids, "job_id", "left_anti")
                )
                log.append(missing.select(StructType.fromDDL(log_schema).names))
                self._notes().create_empty(write.number)
                logged_count += missing.count()
        return logged_count

    def _notes(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_logged")
