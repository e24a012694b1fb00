"""Ingestion of CSV and JSON files that contain corrupt records.

Files hold one record per line. Each line is parsed independently, so an unclosed quote or a
truncated object cannot corrupt adjacent records, and large files remain splittable.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    format_string,
    from_csv,
    from_json,
    is_valid_utf8,
    isnotnull,
    isnull,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import StructType

from wearline.errors import check_choice
from wearline.functions import json_values
from wearline.functions.missing import named
from wearline.functions.text import matches
from wearline.operators.filters import drop_members
from wearline.session import REPEATED_JSON_KEYS, switched_on
from wearline.sources.files import (
    TIMESTAMP_FORMAT_OPTIONS,
    FileSource,
    Schema,
    to_nullable_schema,
)
from wearline.sources.inputs import read_incremental
from wearline.sources.partitioned import PartitionedTable
from wearline.sources.stored import OUT_OF

_CORRUPT = "_corrupt_record"
_FILE_NAME = "_file_name"
_RAW_TEXT = "_raw_text"


class RepairResult(NamedTuple):
    """Counts of the lines a repair released from quarantine and of those still quarantined."""

    released: int
    still_broken: int


def parse_lines(
    lines: DataFrame, schema: Schema, format: str, separator: str = ","
) -> DataFrame:
    """Parse the ``value`` column into a typed ``record`` column, which is null for corrupt lines.

    A line is corrupt if it is blank, malformed or invalid UTF-8, or if a value does not fit its
    column's type. CSV has no header, exactly one field per column and RFC 4180 quoting; an empty
    field is null. JSON is exactly one object; missing fields are null and unknown ones are ignored.
    For duplicate keys, see ``json_values.parse_json_strict``.
    """
    check_choice("format", format, ("csv", "json"))
    fields = StructType([*to_nullable_schema(schema)]).add(_CORRUPT, "string")
    options = {
        **TIMESTAMP_FORMAT_OPTIONS,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT,
    }
    line = col("value")
    if format == "csv":
        parsed = from_csv(
            line, fields.toDDL(), {**options, "sep": separator, "escape": '"'}
        )
        sep_re = re.escape(separator)
        field_re = f'(?:"(?:[^"]++|"")*+"|(?:(?!{sep_re})[^"])*+)'
        is_well_formed = ~line.contains('"') | matches(
            line, f"{field_re}(?:{sep_re}{field_re})*+"
        )
    else:
        parsed = from_json(line, fields, options)
        is_well_formed = line.rlike(r"^\s*\{") & isnotnull(
            json_values.parse_json_strict(line)
        )

    is_valid_text = is_valid_utf8(line) & (trim(line) != "")
    # A generator keeps the optimiser from re-parsing the line for each reference to the record.
    validated = explode(array(when(is_valid_text & is_well_formed, parsed)))
    record = col("record")
    return lines.withColumn("record", validated).withColumn(
        "record", when(isnull(record[_CORRUPT]), record.dropFields(_CORRUPT))
    )


class ParsedLineStore(PartitionedTable):
    """The lines of all loaded files: typed in ``verdict=sound``, or as text in ``verdict=broken``.

    Both are written in one pass without a shuffle and count together, so every line of a loaded
    file is in exactly one of them.
    """

    column = "verdict"

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self.fields = to_nullable_schema(schema)
        table_schema = (
            StructType([*self.fields])
            .add(_FILE_NAME, "string")
            .add(_RAW_TEXT, "string")
        )
        super().__init__(spark, path, table_schema)

    def partition(self) -> Column:
        """Return each line's parse status: ``sound`` or ``broken``."""
        return when(isnull(_RAW_TEXT), "sound").otherwise("broken")

    def load_files(
        self, source: FileSource, separator: str = ",", strict: bool = False
    ) -> None:
        """Load the files whose names have not been seen yet, parsing them with ``parse_lines``.

        With ``strict``, a corrupt line fails the job and nothing from this load is committed.
        """
        increment = read_incremental(
            self.spark, FileSource(source.path, "text"), "value string", self.labels()
        )
        lines = increment.rows.select(
            "value", col("_metadata.file_path").alias(_FILE_NAME)
        )
        if not increment.are_all_new and self.write_count():
            lines = drop_members(lines, self.read(), [_FILE_NAME])

        on_corrupt = col("value")
        if strict:
            on_corrupt = raise_error(
                format_string("Broken line in %s: %s", _FILE_NAME, "value")
            )
        raw_text = when(isnull("record"), on_corrupt).alias(_RAW_TEXT)
        with switched_on(self.spark, REPEATED_JSON_KEYS):
            parsed = parse_lines(lines, self.fields, source.format, separator)
            self.append(parsed.select("record.*", _FILE_NAME, raw_text), increment.mark)

    def mend(
        self, repair: Callable[[Column], Column], format: str, separator: str = ","
    ) -> RepairResult:
        """Apply ``repair`` to the quarantined lines, re-parse them and release the valid ones.

        Neither the source files nor the existing records are read. A line that is still corrupt,
        or whose repair is null, keeps its original text. Lines move from the quarantine to the
        records in one atomic write, so a crash or a retry cannot create duplicates.
        """
        quarantined = self._of_verdict("broken")
        lines = quarantined.select(
            repair(col(_RAW_TEXT)).alias("value"), _FILE_NAME, _RAW_TEXT
        )
        raw_text = when(isnull("record"), col(_RAW_TEXT)).alias(_RAW_TEXT)
        released = count_if(isnull(_RAW_TEXT)).alias("released")
        observation = Observation()
        counts = [released, count(_RAW_TEXT).alias("still_broken")]
        with switched_on(self.spark, REPEATED_JSON_KEYS):
            parsed = parse_lines(lines, self.fields, format, separator)
            rows = parsed.select("record.*", _FILE_NAME, raw_text)
            kind = f"{OUT_OF}{self.column}=broken"
            self._write(rows, kind, "", lambda df: df.observe(observation, *counts))
        return RepairResult(**observation.get)

    def records(self) -> DataFrame:
        """Return the successfully parsed records."""
        return self._of_verdict("sound").select(*map(named, self.fields.names))

    def quarantine(self) -> DataFrame:
        """Return the corrupt lines as ``file_name`` and ``raw_text`` (without the line ending)."""
        quarantined = self._of_verdict("broken").select(_FILE_NAME, _RAW_TEXT)
        return quarantined.toDF("file_name", "raw_text")

    def _of_verdict(self, status: str) -> DataFrame:
        return self._combined(self._current([f"{self.column}={status}"]))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows
