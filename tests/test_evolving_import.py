"""Tests for schema inference and schema evolution across incremental loads."""

import json
import random

import pytest

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    get_parquet_mtimes,
    load_rows,
    stop_at,
    table,
    unreadable,
    write_rows,
)
from wearline import schemas
from wearline.plans.evolving import EvolvingImport
from wearline.plans.undeclared import InferredSchemaImport
from wearline.queries.storage import follow_export_schema
from wearline.sources.files import FileSource, read_table

# The truncated JSON line is synthetic test data.
LOADS = [
    ['{"km": 1, "code": 7, "tags": [], "note": null}', '{"km": 2', None],
    ['{"km": 2.5, "code": 8, "tags": [1], "KM": true}', '{"km": 3, "tags": [1.5]}'],
    ['{"km": 4, "code": "x", "note": "worn", "load_no": 9}'],
]


def lines(spark, bodies):
    return table(spark, schemas.EXPORT_LINES, enumerate(bodies))


def test_schema_widens_without_rereading_earlier_loads(spark, tmp_path):
    source = FileSource(f"{tmp_path}/in")
    importer = EvolvingImport(spark, f"{tmp_path}/out", 4)
    source.append(lines(spark, LOADS[0]))
    importer.take_in(source)
    for bodies in LOADS[1:]:
        with unreadable(get_parquet_mtimes(tmp_path)):
            importer.take_in(source)
            source.append(lines(spark, bodies))
            importer.take_in(source)

    assert_same_rows(
        importer.changes(),
        [
            (1, "code", "added", None, "bigint"),
            (1, "km", "added", None, "bigint"),
            (1, "note", "added", None, "void"),
            (1, "tags", "added", None, "array<void>"),
            (2, "KM", "added", None, "boolean"),
            (2, "km", "widened", "bigint", "double"),
            (2, "tags", "widened", "array<void>", "array<double>"),
            (3, "code", "conflict", "bigint", "mixed"),
            (3, "load_no", "added", None, "bigint"),
            (3, "note", "widened", "void", "string"),
        ],
    )
    first_part_df, second_part_df = map(
        importer.documents, range(1, importer.part_count() + 1)
    )
    assert_same_rows(
        first_part_df.select("load_no", "km", "tags", "code.texts"),
        [
            (1, 1.0, [], ["7"]),
            (2, 2.5, [1.0], ["8"]),
            (2, 3.0, [1.5], None),
            (3, 4.0, None, ["x"]),
        ],
    )
    assert dict(first_part_df.dtypes)["km"] == "double"
    assert second_part_df.columns == ["load_no", "line_id", "KM", "load_no~2"]
    assert_same_rows(importer.quarantine(), [(1, 1, '{"km": 2'), (1, 2, None)])


@pytest.mark.parametrize("stopped_at", ["lines", "type_counts"])
def test_retry_after_crash_counts_each_line_exactly_once(spark, tmp_path, stopped_at):
    importer = EvolvingImport(spark, str(tmp_path))
    with stop_at(getattr(importer, stopped_at)), pytest.raises(SimulatedCrash):
        importer.take_in(lines(spark, LOADS[0]))
    importer.take_in(lines(spark, LOADS[0] + LOADS[1]))
    type_counts = importer.columns().filter("field_path = 'km'").first().type_counts
    assert (type_counts, importer.lines.row_count()) == ({"bigint": 2, "double": 1}, 5)


def test_out_of_order_incremental_loads_match_full_load(spark, typical, tmp_path):
    rows = load_rows(typical, "damage_exports")
    landing_dir = tmp_path / "in"
    random.Random(0).shuffle(rows)
    for index, batch in enumerate([rows[:2], rows[2:]]):
        write_rows(
            landing_dir / f"damage_exports.parquet/{index}.parquet",
            "damage_exports",
            batch,
        )
        changes_df = follow_export_schema(spark, str(landing_dir), str(tmp_path))
    full_importer = InferredSchemaImport(spark, f"{tmp_path}/whole")
    full_importer.load(read_table(spark, typical, "damage_exports"))

    latest_types = {
        row.field_path: row.column_type
        for row in changes_df.orderBy("load_no").collect()
    }
    assert latest_types == dict(
        full_importer.columns().select("field_path", "column_type").collect()
    )
    expected_df = full_importer.documents()
    actual_df = (
        EvolvingImport(spark, f"{tmp_path}/evolving_export")
        .documents()
        .to(expected_df.schema)
    )
    assert_same_rows(
        *[df.selectExpr("to_json(struct(*))") for df in (actual_df, expected_df)]
    )
