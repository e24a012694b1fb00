"""Stored tables with one folder per partition, so that a job touches only the partitions it needs.

A write adds a subfolder to each partition for which it has rows, and its marker file commits them
all atomically. Spark's dynamic partition overwrite deletes a partition before moving the new files
in, so a crash between the two steps would lose the partition, and concurrent readers would fail.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, substring_index, to_date
from pyspark.sql.types import IntegralType, StringType

from wearline.sources.files import Schema
from wearline.sources.folders import Folder
from wearline.sources.stored import StoredTable, Transform, Write

MAX_BUCKETS = 4096

# Lookups of up to this many keys push a filter down to the scan. Larger ones scan whole buckets.
MAX_FILTER_KEYS = 500

# Spark pushes IN lists up to this size down to Parquet as individual values. For longer lists,
# pages are pruned only by the list's min/max range.
_MAX_IN_LIST_SIZE = 10

# Replaces invalid UTF-8 bytes in strings collected to the driver.
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


class PartitionedTable(StoredTable, ABC):
    """A table partitioned into ``<column>=<value>`` folders.

    The keys used to look up or replace rows must determine their partition.
    """

    column: str

    @abstractmethod
    def partition(self) -> Column:
        """Return the partition expression, which must be non-null and of low cardinality."""

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the current rows of the given partitions without listing any others."""
        return self._combined(
            self._current([f"{self.column}={value}" for value in values])
        )

    def replace_partitions(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions' files untouched."""
        self._write(df, "partitions", label)

    def move_out(
        self, rows: DataFrame, flag: str, target: StoredTable, label: str = ""
    ) -> bool:
        """Move flagged rows to ``target``, writing the rest separately to repartition them."""
        if (moved_df := rows.filter(col(flag))).isEmpty():
            return False
        target.append(moved_df, label)
        self.replace(rows.filter(~col(flag)))
        return True

    def _partitions_of(self, rows: DataFrame) -> Collection[str]:
        values = (
            rows.select(self.partition()).distinct().collect()
            if self.write_count()
            else []
        )
        return [f"{self.column}={value}" for [value] in values]

    def _pieces(
        self, writes: list[Write], partitions: Collection[str] | None = None
    ) -> list[Write]:
        patterns = [f"{self.column}=*"] if partitions is None else partitions
        if not (writes and patterns):
            return []
        by_folder = {write.folder: write for write in writes}
        subfolder = writes[0].folder if len(writes) == 1 else "*"
        matches = Folder(self.spark, self.path).find(
            f"{{{','.join(patterns)}}}", subfolder
        )
        return sorted(
            by_folder[folder]._replace(folder=f"{partition}/{folder}")
            for partition, folder in matches
            if folder in by_folder
        )

    def _save(self, rows: DataFrame, name: str, observe: Transform) -> str:
        distributed = self._dealt(rows.withColumn(self.column, self.partition()))
        writer = (
            self._ordered(observe(distributed)).withColumn("write", lit(name)).write
        )
        writer.parquet(self.path, mode="append", partitionBy=[self.column, "write"])
        return f"write={name}"

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and skewed ones span many tasks."""
        return rows.hint("rebalance", col(self.column))

    def _ordered(self, rows: DataFrame) -> DataFrame:
        """Return the distributed rows in the order to write them. Subclasses may add a sort."""
        return rows


class MonthlyTable(PartitionedTable):
    """A table partitioned by the month (``yyyy-MM``) of ``time_col``, which must be non-null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        time_col: str,
        column: str = "month",
    ) -> None:
        super().__init__(spark, path, schema)
        self.time = time_col
        self.column = column

    def partition(self) -> Column:
        """Return each row's month as ``yyyy-MM``."""
        return substring_index(to_date(self.time).cast("string"), "-", 2)


class BucketedTable(PartitionedTable):
    """A table hash-partitioned by ``keys``, for point lookups and small updates.

    The first write fixes the number of ``buckets``, which defaults to the shuffle partition count.
    Files are sorted by the first key. If that is a string or an integer, a small lookup reads only
    the Parquet pages that could contain one of its keys, regardless of bucket size.
    """

    column = "bucket"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._wanted_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def bucket_count(self) -> int:
        """Return the number of buckets, which is stored as the suffix of each write's name."""
        if writes := self._writes():
            return int(writes[0].folder.rpartition("-")[2])
        return min(self._wanted_buckets, MAX_BUCKETS)

    def partition(self) -> Column:
        """Return each row's bucket number."""
        key_hash = F.hash(
            *[col(key).cast(self.schema[key].dataType) for key in self.keys]
        )
        return pmod(key_hash, lit(self.bucket_count()))

    def lacking(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table, scanning only their buckets."""
        if [key] != self.keys or not self.write_count():
            return super().lacking(df, key)
        return df.join(
            self.look_up(df.select(key)).select(key).distinct(), key, "left_anti"
        )

    def _where_to_look(self, keys: DataFrame) -> tuple[Collection[str] | None, Column]:
        key = self.schema[self.keys[0]]
        if not (
            self.write_count() and isinstance(key.dataType, (IntegralType, StringType))
        ):
            return super()._where_to_look(keys)

        bucketed_keys = keys.select(self.partition(), col(key.name).cast(key.dataType))
        sample = bucketed_keys.distinct().take(MAX_FILTER_KEYS + 1)
        buckets = {f"{self.column}={bucket}" for bucket, _ in sample}
        values = {value for _, value in sample}
        if len(sample) <= MAX_FILTER_KEYS and not any(
            _REPLACEMENT_CHAR in str(v) for v in values
        ):
            return buckets, _build_key_filter(col(key.name), values)
        if len(buckets) == self.bucket_count():
            return buckets, lit(True)
        return super()._where_to_look(keys)

    def _ordered(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(self.column, self.keys[0])

    def _save(self, rows: DataFrame, name: str, observe: Transform) -> str:
        return super()._save(rows, f"{name}-{self.bucket_count()}", observe)


def _build_key_filter(key: Column, values: set) -> Column:
    """Build a null-safe ``key IN values`` predicate that lets Parquet skip pages."""
    non_null_values = sorted(values - {None})

    def chunked_isin(chunk: list) -> Column:
        if len(chunk) <= _MAX_IN_LIST_SIZE:
            return key.isin(chunk)
        return chunked_isin(chunk[: len(chunk) // 2]) | chunked_isin(
            chunk[len(chunk) // 2 :]
        )

    # Check the full list first: its hash set lookup short-circuits the rest for most rows.
    is_match = key.isin(non_null_values) & chunked_isin(non_null_values)
    return is_match | key.isNull() if None in values else is_match
