"""Incrementally ingest an export into a typed table with schema evolution."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, isnull, lit, sha2, when

from wearline import schemas
from wearline.functions.json_leaves import CELL_SCHEMA, leaf_cells
from wearline.operators import inference, nested
from wearline.operators.ranking import number_rows
from wearline.session import materialize
from wearline.sources.inputs import Source, read_incremental
from wearline.sources.stored import StoredTable

# Valid lines store their parsed ``cells``; invalid lines store their raw text in ``body``.
_LINES_SCHEMA = f"load_no int, line_id bigint, fingerprint string, cells map<string, {CELL_SCHEMA}>, body string"
_TYPE_COUNTS_SCHEMA = (
    "load_no int, field_path string, is_list boolean, type string, count bigint"
)
_LINEAGE_COLUMNS = ["load_no", "line_id"]


class EvolvingImport:
    """Stores all loads of an export and infers their schema as if they were a single batch.

    Each line is parsed once and stored with its original value types, and each load appends its
    counts per path and type. The schema is merged from those counts and applied on read. A load
    therefore processes only its own lines, even if it widens a column shared by all earlier loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        part_columns: int = nested.MAX_COLUMNS_PER_PART,
    ) -> None:
        self.part_columns = part_columns
        self.lines = StoredTable(spark, f"{folder}/lines", _LINES_SCHEMA)
        self.type_counts = StoredTable(
            spark, f"{folder}/type_counts", _TYPE_COUNTS_SCHEMA
        )

    def take_in(self, export: Source) -> None:
        """Ingest new lines as the next load. Safe to retry after an interruption.

        If the source folder has only gained files, only the new files are read. Otherwise, lines
        are deduplicated against earlier loads by ``line_id`` and text.
        """
        load_no = self.lines.write_count() + 1
        batch = read_incremental(
            self.lines.spark, export, schemas.EXPORT_LINES, self.lines.labels()
        )
        fingerprint = format_string("%s:%s", "line_id", sha2("body", 256))
        new_lines = batch.rows.select(
            "line_id", "body", fingerprint.alias("fingerprint")
        )
        if not batch.are_all_new:
            new_lines = self.lines.lacking(new_lines, "fingerprint")
        parsed = new_lines.withColumns(
            {"load_no": lit(load_no), "cells": leaf_cells("body")}
        )
        invalid_body = when(isnull("cells"), col("body"))
        self.lines.append(
            parsed.withColumn("body", invalid_body), batch.mark or f"load-{load_no}"
        )

        for label in sorted(set(self.lines.labels()) - set(self.type_counts.labels())):
            counts = inference.count_types(
                self.lines.written_as(label), "cells", "load_no"
            )
            self.type_counts.append(counts, label)

    def columns(self) -> DataFrame:
        """Return ``column_type``, ``type_counts``, ``place`` and ``part`` for each ``field_path``.

        Paths are ordered by ``first_load``, so column positions are stable across loads.
        """
        counts = self.type_counts.read()
        first_loads = counts.groupBy("field_path").agg(
            F.min("load_no").alias("first_load")
        )
        fields = materialize(
            inference.merge_type_counts(counts).join(first_loads, "field_path")
        )
        numbered = number_rows(
            fields, [], ["first_load", "field_path"], "place", start=0
        )
        return numbered.withColumn("part", expr(f"place DIV {self.part_columns} + 1"))

    def changes(self) -> DataFrame:
        """Return added or retyped columns per ``load_no``; see ``inference.detect_type_changes``."""
        return inference.detect_type_changes(self.type_counts.read(), "load_no")

    def part_count(self) -> int:
        """Return the number of table parts, each holding up to ``part_columns`` paths."""
        path_count = self.type_counts.read().select("field_path").distinct().count()
        return max(1, math.ceil(path_count / self.part_columns))

    def documents(self, part: int = 1) -> DataFrame:
        """Return valid lines with ``load_no``, ``line_id`` and one column per path in ``part``.

        Each column is named after its path, unless an earlier name differs from it only by case.
        """
        columns = self.columns().filter(col("part") == part).collect()
        columns.sort(key=lambda column: column.place)
        cells = col("cells")
        values = [
            inference.cast_cell(cells[c.field_path], c.column_type) for c in columns
        ]
        names = nested.deduplicate_column_names(
            [*_LINEAGE_COLUMNS, *[column.field_path for column in columns]]
        )
        return (
            self.lines.read()
            .filter(cells.isNotNull())
            .select(*_LINEAGE_COLUMNS, *values)
            .toDF(*names)
        )

    def quarantine(self) -> DataFrame:
        """Return the raw lines that are not a single complete JSON object."""
        return (
            self.lines.read().filter("cells IS NULL").select(*_LINEAGE_COLUMNS, "body")
        )
