"""Load a document export into a typed table using schema inference."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    struct,
    when,
)

from wearline import schemas
from wearline.functions.json_leaves import leaf_cells
from wearline.functions.missing import named
from wearline.operators import inference, nested
from wearline.session import materialize
from wearline.sources.files import FileSource, write_parquet

COLUMN_METADATA_SCHEMA = """
    field_path string, column_type string, type_counts map<string, bigint>, part int,
    column_name string
"""
_TYPE_CONFLICT_FIELDS = ("value_type", "line_count")


class InferredSchemaImport:
    """Import one export into the following tables. Each load requires a new output folder.

    * ``documents``: one row per valid line, with ``line_id`` and one typed column per dotted path.
      Paths beyond ``part_columns`` overflow into ``documents-2`` and so on, which contain only the
      lines that have at least one of their paths.
    * ``columns``: each path's type, part number and column name. The column name is the path
      itself, unless another path differs from it only in case.
    * ``conflicts``: line counts per value type for each path with mixed types.
    * ``quarantine``: the raw lines that are not a single complete JSON object.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._columns = FileSource(f"{folder}/columns")

    def load(
        self, lines: DataFrame, part_columns: int = nested.MAX_COLUMNS_PER_PART
    ) -> None:
        """Infer the schema from all lines and write the tables. Each line is parsed once."""
        parsed = lines.select("line_id", "body", leaf_cells("body").alias("cells"))
        parsed = materialize(
            parsed.withColumn("body", when(isnull("cells"), col("body")))
        )
        write_parquet(
            parsed.filter("cells IS NULL").drop("cells"), f"{self.folder}/quarantine"
        )

        documents = parsed.filter("cells IS NOT NULL").drop("body")
        inferred_types = materialize(inference.infer_column_types(documents, "cells"))
        parts = nested.split_by_keys(documents, "line_id", "cells", part_columns)
        for part_no, part in enumerate(parts, 1):
            self._write_part(part_no, part, inferred_types)

        mixed = inferred_types.filter(col("column_type").contains(inference.MIXED_TYPE))
        conflicts = mixed.select(
            "field_path", explode("type_counts").alias(*_TYPE_CONFLICT_FIELDS)
        )
        write_parquet(conflicts, f"{self.folder}/conflicts")

    def columns(self) -> DataFrame:
        """Return the inferred column metadata (see ``COLUMN_METADATA_SCHEMA``)."""
        return self._columns.load(self.spark, COLUMN_METADATA_SCHEMA)

    def conflicts(self) -> DataFrame:
        """Return the ``line_count`` per ``value_type`` for each mixed-type ``field_path``."""
        return self.spark.read.parquet(f"{self.folder}/conflicts")

    def quarantine(self) -> DataFrame:
        """Return the lines that could not be parsed as a JSON object."""
        return FileSource(f"{self.folder}/quarantine").load(
            self.spark, schemas.EXPORT_LINES
        )

    def documents(self, part: int = 1) -> DataFrame:
        """Read one part of the typed table."""
        return self.spark.read.parquet(self._part(part))

    def values(self) -> DataFrame:
        """Unpivot all non-null values, with path, column type and ``summarize_value`` fields."""
        return reduce(DataFrame.union, self._values_by_part())

    def _write_part(
        self, part_no: int, part: DataFrame, inferred_types: DataFrame
    ) -> None:
        part_fields = part.select(
            explode(map_keys("cells")).alias("field_path")
        ).distinct()
        columns = (
            inferred_types.join(part_fields, "field_path")
            .toArrow()
            .sort_by("field_path")
        )
        paths, dtypes = (
            columns[name].to_pylist() for name in ("field_path", "column_type")
        )
        values = [
            inference.cast_cell(col("cells")[p], dtype)
            for p, dtype in zip(paths, dtypes)
        ]
        names = nested.deduplicate_column_names(["line_id", *paths])
        write_parquet(part.select("line_id", *values).toDF(*names), self._part(part_no))

        metadata = columns.append_column(
            "column_name", pa.array(names[1:], pa.string())
        )
        self._columns.append(
            self.spark.createDataFrame(metadata).withColumn("part", lit(part_no))
        )

    def _values_by_part(self) -> Iterator[DataFrame]:
        metadata = self.columns()
        for part in range(1, (metadata.agg(F.max("part")).first()[0] or 1) + 1):
            columns = metadata.filter(col("part") == part).collect()
            typed_columns = [
                (c.field_path, c.column_type, named(c.column_name)) for c in columns
            ]
            cells = [
                when(
                    isnotnull(value),
                    struct(
                        lit(path).alias("field_path"),
                        lit(dtype).alias("column_type"),
                        *inference.summarize_value(value, dtype),
                    ),
                )
                for path, dtype, value in typed_columns or [("", "void", lit(None))]
            ]
            yield self.documents(part).select(
                "line_id", inline(array_compact(array(*cells)))
            )

    def _part(self, part_no: int) -> str:
        return nested.part_path(f"{self.folder}/documents", part_no)
