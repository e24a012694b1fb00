"""Crash-safe Parquet tables that persist between job runs.

Each write goes to a new subfolder and is committed by creating its marker file. Readers see the
last full replacement and the changes after it. Writes are never overwritten or deleted, so a table
can be replaced by a result computed from itself. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    right,
    struct,
    substring_index,
)

from wearline.errors import TableExistsError, check_choice
from wearline.functions.missing import named
from wearline.operators.sets import drop_duplicates
from wearline.operators.sort_keys import SortOrder
from wearline.session import OPEN_FILES_PER_TASK, switched_on
from wearline.sources.files import (
    FileSource,
    Schema,
    to_nullable_schema,
    create_empty_df,
    write_parquet,
)
from wearline.sources.folders import Folder
from wearline.sources.inputs import Source, read_incremental

Transform = Callable[[DataFrame], DataFrame]

_DIGITS = 10

# Kind prefix for a write that replaces rows by key. Followed by the key column names.
_BY = "by="

# Kind prefix for a write that overwrites one partition, whose name follows, and appends to others.
OUT_OF = "out-of-"

# A partition with this many active writes is compacted regardless of their size.
_MOST_WRITES = 64

# Prefix of the staging folder used by ``move_out``. Followed by the write number.
_SPLIT = "_split-"


class Write(NamedTuple):
    """A committed write, or a fragment of one: its files within a single partition."""

    number: str
    kind: str
    folder: str
    label: str

    @property
    def partition(self) -> str:
        """The partition folder; empty for an unpartitioned table."""
        return self.folder.rpartition("/")[0]


class CountedRows(NamedTuple):
    """Stored rows with their total count and a count for each named condition."""

    rows: DataFrame
    total: int
    counts: dict[str, int]


class Backlog(NamedTuple):
    """Changes that an incremental job maintaining a table has not processed yet.

    Attributes:
        news: source rows that may be new.
        written: rows written to the table by other jobs; ``None`` on the job's first run.
        label: the label for the job's next write, which marks this backlog as processed.
    """

    news: DataFrame
    written: DataFrame | None
    label: str


class StoredTable:
    """A Parquet table stored in a folder.

    A write may carry a ``label`` as an idempotency key. Writing with the same label again is a
    no-op, so it is safe to restart a job or replay a micro-batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self.spark = spark
        self.path = path
        self.schema = to_nullable_schema(schema)
        self._markers = Folder(spark, f"{path}/_written")

    def write_count(self) -> int:
        """Return the number of committed writes."""
        return len(self._writes())

    def row_count(self) -> int:
        """Return the number of rows in the table."""
        return self.read().count() if self.write_count() else 0

    def labels(self) -> list[str]:
        """Return the labels of the committed writes, oldest first."""
        return [write.label for write in self._writes() if write.label]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self.labels()

    def read(self) -> DataFrame:
        """Return a snapshot that is unaffected by later writes; empty if nothing was written."""
        return self._combined(self._current())

    def load(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Return the current rows, for use as a job's input or log."""
        return self.read()

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys`` on its columns, using null-safe equality."""
        lookup_keys = keys.distinct().select(struct(*keys.columns).alias("_wanted"))
        join_condition = struct(*keys.columns) == col("_wanted")
        partitions, scan_filter = self._where_to_look(keys)
        return self._combined(
            self._current(partitions),
            lambda rows: rows.join(lookup_keys, join_condition, "left_semi"),
            scan_filter,
        )

    def written_as(self, label: str) -> DataFrame:
        """Return the rows written with this label, even if they have since been superseded."""
        return self._rows(self._pieces([w for w in self._writes() if w.label == label]))

    def lacking(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self.write_count():
            return df
        return df.join(self.read().select(key).distinct(), key, "left_anti")

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append rows, matching columns by name, and return them as stored."""
        return self._rows(self._write(df, "append", label))

    def append_counted(
        self, df: DataFrame, label: str = "", **conditions: Column
    ) -> CountedRows:
        """Append rows and count them during the write, avoiding an extra Spark job."""
        counts = [count("*").alias("_total")]
        counts += [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        if self.has(label):
            rows = self.written_as(label)
            metrics = rows.agg(*counts).first().asDict()
        else:
            observation = Observation()
            rows = self._rows(
                self._write(
                    df, "append", label, lambda d: d.observe(observation, *counts)
                )
            )
            metrics = observation.get
        return CountedRows(rows, metrics.pop("_total"), metrics)

    def append_new(self, df: DataFrame, key: str, label: str = "") -> DataFrame:
        """Append the rows whose key is not in the table yet, and return them as stored."""
        return self.append(self.lacking(df, key), label)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace all rows, matching columns by name, and return the new ones as stored."""
        return self._rows(self._write(df, "replace", label))

    def replace_groups(
        self, df: DataFrame, keys: Sequence[str], label: str = ""
    ) -> DataFrame:
        """Upsert rows, replacing all existing rows with the same keys, and return them as stored.

        Uses merge-on-read: only the new rows are written, and readers filter out those they
        replace. The table is compacted only once the deltas are as large as the base data, so the
        amortised cost is proportional to the size of the change.
        """
        fragments = self._write(df, _BY + ",".join(keys), label)
        self._compact(fragments, least_writes=3)
        return self._rows(fragments)

    def move_out(
        self, rows: DataFrame, flag: str, target: "StoredTable", label: str = ""
    ) -> bool:
        """Append the flagged rows to ``target``, and only then replace this table with the rest.

        ``rows`` holds this table's rows plus a non-null ``flag`` column. It is computed once, and
        each task writes its flagged and unflagged rows in the same pass. If no row is flagged,
        neither table changes and the result is ``False``.
        """
        folder = Folder(self.spark, self.path)
        number = f"{self.write_count():0{_DIGITS}}"
        flagged = rows.select(*map(named, self.schema.names), flag)
        with folder.scratch(f"{_SPLIT}{number}-") as staging:
            # Spark sorts the rows by flag unless a task may have more than these two files open.
            with switched_on(self.spark, OPEN_FILES_PER_TASK, "3"):
                write_parquet(flagged, f"{self.path}/{staging}/rows", [flag])
            moved_dir, retained_dir = (
                f"{staging}/rows/{flag}={value}" for value in ("true", "false")
            )
            if not folder.find(moved_dir):
                return False

            target.append(
                FileSource(f"{self.path}/{moved_dir}").load(self.spark, self.schema),
                label,
            )
            if folder.find(retained_dir):
                write = Write(number, "replace", f"{number}-{uuid.uuid4().hex}", "")
                folder.rename(retained_dir, write.folder)
                self._markers.create_empty("+".join(write))
            else:
                self.replace(self._rows([]))
        return True

    def append_and_reduce(
        self, df: DataFrame, reduce: Transform, least_writes: int, label: str = ""
    ) -> None:
        """Append rows; compact with ``reduce`` at ``least_writes`` if deltas reach base size."""
        self._compact(self._write(df, "append", label), least_writes, reduce)

    def take_in(self, source: Source, key: str | None = None) -> Self:
        """Incrementally ingest the source rows that earlier calls have not ingested.

        If the source has only gained files, just those are read. Otherwise new rows are identified
        by ``key``, or else by all columns, preserving duplicates. Each row is ingested only once;
        after that the table is the source of truth, and the row may be updated or deleted there.
        """
        ingested = [write for write in self._writes() if write.kind == "source"]
        increment = read_incremental(
            self.spark, source, self.schema, [write.label for write in ingested[-1:]]
        )
        rows = increment.rows
        if ingested and not increment.are_all_new:
            rows = self._typed(rows)
            existing = self._rows(self._pieces(ingested))
            rows = (
                rows.join(existing, key, "left_anti")
                if key
                else rows.exceptAll(existing)
            )
        self._write(rows, "source", increment.mark)
        return self

    def backlog(self, job: str, source: Source, schema: Schema) -> Backlog:
        """Return the source and table changes since ``job`` last wrote to this table."""
        writes = self._writes()
        job_writes = [write for write in writes if write.label.startswith(f"{job}-")]
        increment = read_incremental(
            self.spark, source, schema, [write.label for write in job_writes]
        )
        written = None
        if job_writes:
            later = [
                w
                for w in writes
                if w.number > job_writes[-1].number and w.kind != "compact"
            ]
            written = self._rows(self._pieces(later))
        return Backlog(increment.rows, written, f"{job}-{len(writes)}-{increment.mark}")

    def clear(self) -> int:
        """Truncate the table and return the number of rows removed."""
        removed_count = self.row_count()
        self.replace(self._rows([]))
        return removed_count

    def save(self, df: DataFrame, if_exists: str = "fail") -> DataFrame:
        """Create the table. If it exists, ``fail`` without changes, ``replace`` or ``append``."""
        check_choice("if_exists", if_exists, ("fail", "replace", "append"))
        if if_exists == "fail" and self.write_count():
            raise TableExistsError(f"The table {self.path} exists")
        return self.append(df) if if_exists == "append" else self.replace(df)

    def superseded(self) -> list[str]:
        """List the subfolders that only older snapshots need, for a retention policy to expire.

        Includes staging folders orphaned by a killed ``move_out``, once a later write is committed.
        """
        obsolete = set(self._pieces(self._writes())).difference(*self._current())
        folders = [write.folder for write in obsolete if write.kind != "source"]
        in_progress = f"{_SPLIT}{self.write_count():0{_DIGITS}}"
        staging_dirs = Folder(self.spark, self.path).find(f"{_SPLIT}*")
        folders += [name for [name] in staging_dirs if name < in_progress]
        return sorted(f"{self.path}/{name}" for name in folders)

    def _partitions_of(self, rows: DataFrame) -> Collection[str] | None:
        """Return the partitions these rows belong to, or ``None`` for all partitions."""
        return None

    def _where_to_look(self, keys: DataFrame) -> tuple[Collection[str] | None, Column]:
        """Return the partitions to scan and a filter that retains all rows with these keys."""
        return self._partitions_of(keys), lit(True)

    def _pieces(
        self, writes: list[Write], partitions: Collection[str] | None = None
    ) -> list[Write]:
        """Return the fragments of these writes in the given partitions, oldest first."""
        return writes

    def _save(self, rows: DataFrame, name: str, observe: Transform) -> str:
        """Write rows under a new name, and return the folder that ``_pieces`` uses to find them."""
        observe(rows).write.parquet(f"{self.path}/{name}")
        return name

    def _writes(self) -> list[Write]:
        return [Write(*name.split("+", 3)) for name in self._markers.names()]

    def _current(self, partitions: Collection[str] | None = None) -> list[list[Write]]:
        """Return the fragments of the current snapshot, grouped by partition."""
        writes, current = self._writes(), {}
        replace_indices = [
            i for i, write in enumerate(writes) if write.kind == "replace"
        ]
        latest_by_kind = {write.kind: write.number for write in writes}
        for fragment in self._pieces(
            writes[max(replace_indices, default=0) :], partitions
        ):
            if fragment.kind in ("partitions", "compact"):
                current[fragment.partition] = []
            if fragment.number >= latest_by_kind.get(OUT_OF + fragment.partition, ""):
                current.setdefault(fragment.partition, []).append(fragment)
        return list(current.values())

    def _combined(
        self,
        partitions: list[list[Write]],
        filter_rows: Transform = lambda d: d,
        scan_filter: Column | str = "true",
    ) -> DataFrame:
        """Read and filter the fragments, dropping rows that a later write has replaced."""
        rows = self._rows([f for fragments in partitions for f in fragments]).filter(
            scan_filter
        )
        deltas = [f for fragments in partitions for f in fragments[1:]]
        if kinds := sorted(
            {delta.kind for delta in deltas if delta.kind.startswith(_BY)}
        ):
            folder = substring_index("_metadata.file_path", "/", -2)
            write_number = right(substring_index(folder, "-", 1), lit(_DIGITS)).cast(
                "bigint"
            )
            rows = rows.withColumn("_write", write_number)
        rows = filter_rows(rows)
        for kind in kinds:
            keys = kind.removeprefix(_BY).split(",")
            changes = self._rows([delta for delta in deltas if delta.kind == kind])
            groups = changes.filter(scan_filter).groupBy(*keys)
            # Joining on a struct shuffles both sides, so adaptive execution can split skewed keys.
            latest = groups.agg(F.max(write_number).alias("_latest"))
            latest = latest.select(struct(*keys).alias("_group"), "_latest")
            is_replaced = (struct(*keys) == col("_group")) & expr("_write < _latest")
            rows = rows.join(latest, is_replaced, "left_anti")
        return rows.select(*map(named, self.schema.names))

    def _compact(
        self,
        new_fragments: list[Write],
        least_writes: int,
        reduce: Transform = lambda d: d,
    ) -> None:
        current = self._current({fragment.partition for fragment in new_fragments})
        if not (
            candidates := [
                fragments for fragments in current if len(fragments) >= least_writes
            ]
        ):
            return
        base_df = self._rows([fragments[0] for fragments in candidates])
        delta_df = self._rows([f for fragments in candidates for f in fragments[1:]])
        if delta_df.count() < base_df.count():
            candidates = [
                fragments for fragments in candidates if len(fragments) >= _MOST_WRITES
            ]
        if candidates:
            self._write(reduce(self._combined(candidates)), "compact", "")

    def _rows(self, fragments: Sequence[Write]) -> DataFrame:
        if not fragments:
            return create_empty_df(self.spark, self.schema)
        folders = [f"{self.path}/{fragment.folder}" for fragment in fragments]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[named(f.name).cast(f.dataType).alias(f.name) for f in self.schema]
        )

    def _write(
        self, df: DataFrame, kind: str, label: str, observe: Transform = lambda d: d
    ) -> list[Write]:
        committed = self._writes()
        if same_label := [
            write for write in committed if label and write.label == label
        ]:
            return self._pieces(same_label)

        number = f"{len(committed):0{_DIGITS}}"
        folder = self._save(self._typed(df), f"{number}-{uuid.uuid4().hex}", observe)
        write = Write(number, kind, folder, label)
        self._markers.create_empty("+".join(write))
        return self._pieces([write])


class KeyedTable:
    """A stored table that exposes the latest row for each key, ordered by ``version``.

    Upserts are append-only, so their cost depends on the size of the change, not of the table.
    Reads deduplicate by key. The table is compacted once it has ``compact_after`` active writes and
    the deltas are at least as large as the base data.
    """

    def __init__(
        self,
        table: StoredTable,
        keys: Sequence[str],
        version: SortOrder,
        compact_after: int = 32,
    ) -> None:
        self.table = table
        self.keys = keys
        self.version = version
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._winners(self.table.read())

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the latest row for each of the given keys that exists in the table."""
        return self._winners(self.table.look_up(keys))

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert rows; each replaces the stored row for its key only if its version is later."""
        self.table.append_and_reduce(df, self._winners, self.compact_after, label)

    def _winners(self, rows: DataFrame) -> DataFrame:
        return drop_duplicates(rows, self.keys, self.version, keep="last")
