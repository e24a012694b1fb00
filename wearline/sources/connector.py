"""Collections accessed through any Spark data source, such as a document store connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wearline.sources.files import Schema


@dataclass(frozen=True)
class ConnectorCollection:
    """A collection identified by connector ``options``. The JAR must be on the classpath."""

    format: str
    options: Mapping[str, str] = field(repr=False)

    def load(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the documents with an explicit schema to avoid sampling for schema inference."""
        return (
            spark.read.format(self.format).options(**self.options).schema(schema).load()
        )

    def append(self, df: DataFrame) -> None:
        """Append documents, preserving nested fields."""
        df.write.format(self.format).options(**self.options).mode("append").save()
