"""File readers and writers with explicit schemas. Writers never modify existing files."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json
from pyspark.sql.types import StructType

from wearline import schemas
from wearline.errors import check_choice
from wearline.functions.missing import non_finite_to_null, named, column_without_nan
from wearline.session import new_work_path
from wearline.sources.folders import Folder

Schema = StructType | str

# Spark's text formats default to millisecond precision.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# RFC 4180 quoting, with no trimming and no rewriting of line breaks inside fields.
_CSV_OPTIONS = {
    **TIMESTAMP_FORMAT_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class FileSource:
    """A file or directory in any format that Spark can read."""

    path: str
    format: str = "parquet"

    def load(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the files, pruning columns and nested fields that are not in ``schema``."""
        return spark.read.format(self.format).schema(schema).load(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows to the directory as new files."""
        df.write.format(self.format).mode("append").save(self.path)


def to_nullable_schema(schema: Schema) -> StructType:
    """Convert a DDL string or ``StructType`` to a schema with every field nullable."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of the named fleet table under ``folder``."""
    return f"{folder}/{name}.parquet"


def get_table_source(folder: str, name: str) -> FileSource:
    """Return a ``FileSource`` for the named fleet table under ``folder``."""
    return FileSource(table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a fleet table with its declared schema."""
    return get_table_source(folder, name).load(spark, schemas.TABLES[name])


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    return spark.createDataFrame([], schema).filter(lit(False))


def next_export_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the next versioned export path in ``output_dir``: ``name``, ``name.2``, ``name.3``...

    ``output_dir`` defaults to a new path in the shared directory.
    """
    output_dir = output_dir or new_work_path(spark, "export")
    versions = _list_export_versions(spark, output_dir, name)
    return (
        f"{output_dir}/{name}.{max(versions) + 1}"
        if versions
        else f"{output_dir}/{name}"
    )


def latest_export_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the path of the latest export version that has a ``_SUCCESS`` marker."""
    for _, version in sorted(
        _list_export_versions(spark, output_dir, name).items(), reverse=True
    ):
        if Folder(spark, f"{output_dir}/{version}").find("_SUCCESS"):
            return f"{output_dir}/{version}"
    raise FileNotFoundError(f"{output_dir} holds no complete export {name}")


def _list_export_versions(
    spark: SparkSession, output_dir: str, name: str
) -> dict[int, str]:
    pattern = re.compile(rf"{re.escape(name)}(?:\.(\d+))?")
    matches = filter(
        None, map(pattern.fullmatch, Folder(spark, str(output_dir)).names())
    )
    return {int(match[1] or 1): match[0] for match in matches}


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> None:
    """Write Parquet files, partitioned by the ``partition_by`` columns."""
    df.write.parquet(path, partitionBy=list(partition_by), compression=compression)


def write_partitioned_and_reload(
    df: DataFrame, path: str, partition_col: str
) -> DataFrame:
    """Write Parquet partitioned by ``partition_col`` in a single pass, then read it back."""
    write_parquet(df, path, [partition_col])
    return FileSource(path).load(df.sparkSession, df.schema)


def write_orc(df: DataFrame, path: str) -> None:
    """Write ORC files."""
    df.write.orc(path)


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write delimited UTF-8 text with a header in each file. Null and NaN become empty fields."""
    records = df.select(
        *[column_without_nan(df, name).alias(name) for name in df.columns]
    )
    records.write.options(**_CSV_OPTIONS, sep=separator).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: Schema, separator: str = ","
) -> DataFrame:
    """Read files written by ``write_csv``, failing on a header mismatch or malformed record."""
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options, sep=separator)
        .csv(path)
    )


def write_json(
    df: DataFrame, path: str, layout: str = "lines", compression: str | None = None
) -> None:
    """Write JSON records, one per line or as one ``array`` per file.

    JSON has no NaN or infinity, so these are written as null. JSON arrays are not splittable,
    so each array file is limited to one Arrow batch of records.
    """
    check_choice("layout", layout, ("lines", "array"))
    records = df.select(
        *[
            non_finite_to_null(named(field.name), field.dataType).alias(field.name)
            for field in df.schema
        ]
    )
    if layout == "lines":
        records.write.options(**TIMESTAMP_FORMAT_OPTIONS).json(
            path, compression=compression
        )
        return

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"text": ["[" + ",".join(batch[0].to_pylist()) + "]"]}
            )

    json_records = records.select(
        to_json(struct("*"), TIMESTAMP_FORMAT_OPTIONS).alias("text")
    )
    json_arrays = json_records.mapInArrow(to_json_arrays, "text string")
    json_arrays.write.option("maxRecordsPerFile", 1).text(path, compression=compression)


def read_json(
    spark: SparkSession, path: str, schema: Schema, layout: str = "lines"
) -> DataFrame:
    """Read files written by ``write_json``, failing on a malformed record."""
    check_choice("layout", layout, ("lines", "array"))
    reader = spark.read.schema(schema).options(**TIMESTAMP_FORMAT_OPTIONS)
    return reader.json(path, multiLine=layout == "array", mode="FAILFAST")
