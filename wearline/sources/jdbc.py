"""JDBC tables and queries. The database driver JAR must be on Spark's classpath."""

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from wearline.errors import check_choice
from wearline.session import materialize
from wearline.sources.files import Schema

_SAVE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}
_ROW_NUMBER = "staged_row"


@dataclass(frozen=True)
class JdbcTable:
    """A table, or a subquery written as ``(SELECT ...) alias``.

    Attributes:
        options: additional Spark JDBC options, such as credentials.
        split_by: an integer column used to range-partition the read into ``connections``
            tasks. If unset, the table is read in a single task.
    """

    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_by: str | None = None
    connections: int = 16

    def load(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        """Read the table using the database's schema. Filters are pushed down to the database."""
        reader = self._reader(spark, self.table)
        if self.split_by:
            bounds_sql = (
                f"SELECT MIN({self.split_by}) AS low, MAX({self.split_by}) AS high"
            )
            low, high = (
                self._reader(spark, f"({bounds_sql} FROM {self.table}) span")
                .load()
                .first()
            )
            if low is not None:
                reader = reader.options(
                    partitionColumn=self.split_by, lowerBound=low, upperBound=high
                )
        return reader.load()

    def save(self, df: DataFrame, if_exists: str = "fail") -> None:
        """Create and populate the table. ``if_exists`` is ``fail``, ``replace`` or ``append``."""
        check_choice("if_exists", if_exists, _SAVE_MODES)
        self._write(df.limit(0), self.table, _SAVE_MODES[if_exists])
        self._commit(df)

    def append(self, df: DataFrame) -> None:
        """Append rows atomically and exactly once, matching columns by name.

        Tasks commit independently, so a retry can write duplicates. Rows are therefore written
        to a staging table with unique IDs, then deduplicated and inserted in one transaction.
        Requires the ``CREATE TABLE`` privilege and a database that supports ``WITH NO DATA``.
        """
        self.save(df, "append")

    def replace_rows(self, df: DataFrame) -> None:
        """Replace all rows of the existing table in one transaction, staged as in ``append``."""
        self._commit(df, f"DELETE FROM {self.table}")

    def _commit(self, df: DataFrame, *pre_statements: str) -> None:
        spark = df.sparkSession
        staged_df = materialize(
            df.withColumn(_ROW_NUMBER, monotonically_increasing_id())
        )
        db_columns = {
            name.lower(): name
            for name in self._reader(spark, self.table).load().columns
        }
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        columns = ", ".join(
            dialect.quoteIdentifier(db_columns[name.lower()]) for name in df.columns
        )
        schema, dot, _ = self.table.rpartition(".")
        staging_table = f"{schema}{dot}staging_{uuid.uuid4().hex[:20]}"

        self._execute(
            spark,
            f"CREATE TABLE {staging_table} AS SELECT {columns} FROM {self.table} WITH NO DATA",
            f"ALTER TABLE {staging_table} ADD COLUMN {_ROW_NUMBER} BIGINT",
        )
        try:
            self._write(staged_df, staging_table, "append")
            self._execute(
                spark,
                *pre_statements,
                f"INSERT INTO {self.table} ({columns}) SELECT {columns}"
                f" FROM (SELECT DISTINCT {_ROW_NUMBER}, {columns} FROM {staging_table}) staged",
            )
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.format("jdbc").options(**self._options(table)).mode(mode).save()

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        """Run statements in one transaction."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        return spark.read.format("jdbc").options(**self._options(table))

    def _options(self, table: str) -> dict[str, object]:
        defaults = {
            "preferTimestampNTZ": True,
            "fetchsize": 10_000,
            "batchsize": 10_000,
        }
        overrides = {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
        }
        return {**defaults, **self.options, **overrides}
