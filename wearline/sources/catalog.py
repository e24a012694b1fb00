"""Spark catalog tables, bucketed by join key to avoid shuffles."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wearline.errors import TableExistsError, check_choice
from wearline.operators.skew import find_split_points
from wearline.sources.files import Schema, to_nullable_schema


@dataclass(frozen=True)
class CatalogTable:
    """A table that any job or SQL statement using the same catalog can read by name."""

    name: str

    def load(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the table, projected to the columns and nested fields in ``schema``."""
        return spark.table(self.name).to(to_nullable_schema(schema))

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and preserving the table's bucketing."""
        df.to(df.sparkSession.table(self.name).schema).write.insertInto(self.name)

    def save(
        self,
        df: DataFrame,
        folder: str,
        bucket_by: Sequence[str] = (),
        num_buckets: int | None = None,
        if_exists: str = "fail",
    ) -> None:
        """Save ``df`` as a Parquet table in a new subdirectory, one sorted file per bucket.

        Joined tables should use the same ``num_buckets``, which defaults to the number of shuffle
        partitions. Each bucket is written and joined by a single task, so a table with a hot key
        is left unbucketed; adaptive query execution can then split that key in a join.

        ``if_exists`` is ``fail``, ``append`` or ``replace``. A replacement is swapped in once fully
        written, and the old files are retained. A managed table is never replaced, because
        dropping it would delete its files.
        """
        check_choice("if_exists", if_exists, ("fail", "replace", "append"))
        spark, version = df.sparkSession, uuid.uuid4().hex
        if exists := spark.catalog.tableExists(self.name):
            if if_exists == "append":
                return self.append(df)
            if (
                if_exists == "fail"
                or spark.catalog.getTable(self.name).tableType != "EXTERNAL"
            ):
                raise TableExistsError(f"The table {self.name} exists")

        writer = df.write
        if bucket_by and not find_split_points(df, bucket_by, bucket_by):
            num_buckets = num_buckets or int(
                spark.conf.get("spark.sql.shuffle.partitions")
            )
            writer = df.repartition(num_buckets, *bucket_by).write.bucketBy(
                num_buckets, *bucket_by
            )
            writer = writer.sortBy(*bucket_by)
        table_name = f"{self.name}_{version}" if exists else self.name
        writer.saveAsTable(table_name, "parquet", path=f"{folder}/{version}")
        if exists:
            sql_args = {"old": self.name, "new": table_name}
            spark.sql("DROP TABLE IDENTIFIER(:old)", sql_args)
            spark.sql(
                "ALTER TABLE IDENTIFIER(:new) RENAME TO IDENTIFIER(:old)", sql_args
            )
