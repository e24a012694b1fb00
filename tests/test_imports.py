"""Tests for ingesting schemaless or unvalidated data. All malformed inputs are synthetic."""

import json
from datetime import datetime
from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import nullif, translate

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    get_parquet_mtimes,
    load_rows,
    stop_at,
    table,
    unreadable,
)
from wearline import schemas
from wearline.plans.exports import decode_export
from wearline.plans.undeclared import InferredSchemaImport
from wearline.queries.storage import load_undeclared_documents
from wearline.sources.files import FileSource, read_table
from wearline.sources.salvage import ParsedLineStore
from wearline.sources.stored import StoredTable

DST_GAP_TIME = datetime(2024, 3, 31, 2, 30)
JSON_OBJECTS = [
    '{"n": 1, "wide": 1, "flag": true, "id": {"$oid": "ABCDEFABCDEFABCDEFABCDEF"}, "none": null,'
    ' "at": {"$date": "2024-03-31T04:30:00+02:00"}, "list": [1, null], "deep": [[1], 2], "e": {}}',
    '{"n": {"$numberLong": "-5"}, "wide": {"$numberDouble": "NaN"}, "at": {"$date": "soon"},'
    ' "list": [{"$numberDouble": "Infinity"}, 2.5], "empty": [], "a": {"b": 1}, "a.b": "last"}',
    '{"wide": 9223372036854775808, "at": {"$date": {"$numberLong": "1711852200000"}}, "N": "x",'
    ' "flag": [true], "line_id": 7, "": 1, "id": {"$oid": "abc"}, "w": {"$date": {"x": 1e999}}}',
    "{}",
]
INVALID_JSON_OBJECTS = ['{"n": 1', '{"n": 1} {}', "[1]", '{"n": NaN}', "", None]

EXPECTED_VALUES = [
    (0, "n", "bigint", 1.0, None, None, None),
    (0, "wide", "double", 1.0, None, None, None),
    (0, "flag", "mixed", None, None, None, None),
    (0, "id", "string", None, None, "abcdef" * 4, None),
    (0, "at", "mixed", None, DST_GAP_TIME, None, None),
    (0, "list", "array<double>", 1.0, None, None, 2),
    (0, "deep", "array<mixed>", 2.0, None, None, 2),
    (1, "n", "bigint", -5.0, None, None, None),
    (1, "wide", "double", None, None, None, None),
    (1, "at", "mixed", None, None, "soon", None),
    (1, "list", "array<double>", 2.5, None, None, 2),
    (1, "empty", "array<void>", None, None, None, 0),
    (1, "a.b", "string", None, None, "last", None),
    (2, "wide", "double", 2.0**63, None, None, None),
    (2, "at", "mixed", None, DST_GAP_TIME, None, None),
    (2, "N", "string", None, None, "x", None),
    (2, "flag", "mixed", None, None, None, 1),
    (2, "line_id", "bigint", 7.0, None, None, None),
    (2, "", "bigint", 1.0, None, None, None),
    (2, "id", "string", None, None, "abc", None),
    (2, "w.x", "double", None, None, None, None),
]


def run_import(spark, tmp_path, bodies, **options) -> InferredSchemaImport:
    importer = InferredSchemaImport(spark, str(tmp_path))
    importer.load(
        table(spark, schemas.EXPORT_LINES, enumerate(bodies)).repartition(3), **options
    )
    return importer


def test_merges_types_reports_conflicts_and_quarantines_invalid_lines(spark, tmp_path):
    importer = run_import(spark, tmp_path, JSON_OBJECTS + INVALID_JSON_OBJECTS)
    assert_same_rows(importer.values(), EXPECTED_VALUES)
    assert_same_rows(
        importer.quarantine(), enumerate(INVALID_JSON_OBJECTS, len(JSON_OBJECTS))
    )
    assert_same_rows(
        importer.conflicts(),
        [("at", "timestamp", 2), ("at", "string", 1), ("flag", "boolean", 1)]
        + [("flag", "array<boolean>", 1), ("deep", "array<nested>", 1)]
        + [("deep", "array<bigint>", 1)],
    )

    wide_df = importer.documents()
    types = dict(wide_df.dtypes)
    assert [types[name] for name in ("N", "n~2", "list")] == [
        "string",
        "bigint",
        "array<double>",
    ]
    assert (
        importer.columns().filter("field_path = 'none'").first().column_type == "void"
    )
    assert_same_rows(
        wide_df.select("line_id", "wide", "list", "deep.texts"),
        [(0, 1.0, [1.0, None], ["[1]", "2"]), (1, nan, [inf, 2.5], None)]
        + [(2, 2.0**63, None, None), (3, None, None, None)],
    )


def test_wide_schema_is_split_into_parts(spark, tmp_path):
    importer = run_import(spark, tmp_path, JSON_OBJECTS, part_columns=6)
    assert_same_rows(importer.values(), EXPECTED_VALUES)
    assert [len(importer.documents(part).columns) for part in (1, 2, 3)] == [7, 7, 3]
    assert importer.documents().count() == len(JSON_OBJECTS)


def test_single_record_adds_field_and_widens_inferred_type(spark, tmp_path):
    bodies = ['{"n": 1}'] * 20_000 + ['{"n": 1.5, "rare": {"seen": false}}']
    wide_df = run_import(spark, tmp_path, bodies).documents()
    assert wide_df.dtypes == [
        ("line_id", "bigint"),
        ("n", "double"),
        ("rare.seen", "boolean"),
    ]


@pytest.mark.parametrize("tables", ["typical", "odd"])
def test_inferred_and_declared_schemas_yield_same_values(
    spark, request, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    values = {
        row[:2]: row for row in load_undeclared_documents(spark, folder).collect()
    }
    quarantine = StoredTable(spark, str(tmp_path), schemas.EXPORT_LINES)
    decoded_df = decode_export(
        read_table(spark, folder, "damage_exports"), quarantine
    ).accepted
    bodies = {
        line["line_id"]: line["body"] for line in load_rows(folder, "damage_exports")
    }

    def get_value(line_id: int, path: str, column: str):
        return values[line_id, path][column] if (line_id, path) in values else None

    for document in decoded_df.collect():
        line_id, mileages = document.line_id, document.mileages
        assert get_value(line_id, "_id", "text_value") == document._id
        assert get_value(line_id, "updated_at", "time_value") == document.updated_at
        entry_count = None if mileages is None else len(mileages)
        assert get_value(line_id, "mileages", "entries") == entry_count
        finite_mileages = [
            km for km in mileages or [] if km is not None and abs(km) < inf
        ]
        assert get_value(line_id, "mileages", "number_value") == max(
            finite_mileages, default=None
        )
        for type_id, curves in (json.loads(bodies[line_id])["damages"] or {}).items():
            assert get_value(line_id, f"damages.{type_id}.damage", "entries") == len(
                curves["damage"]
            )


RECORD_SCHEMA = "id bigint, note string, at timestamp_ntz"
TIME = "2024-03-31T02:30:00.000000"

# Per file format, maps each input line to its expected record, or to None if it is malformed.
DELIVERIES = {
    "csv": {
        f"1,plain,{TIME}": (1, "plain", DST_GAP_TIME),
        f'2,"open,{TIME}': None,
        '3,"a, ""b""",': (3, 'a, "b"', None),
        ",,": (None, None, None),
        "#4,x,": None,
        "5,short": None,
        "6,long,,": None,
        f"7,x,{TIME.replace('-03-', '-13-')}": None,
        f'8,x,"{TIME}': None,
        '9,mid"dle,': None,
        "9223372036854775808,x,": None,
        "10," + "é" * 100_000 + ",": (10, "é" * 100_000, None),
        "": None,
    },
    "json": {
        f'{{"id":1,"note":"plain","at":"{TIME}"}}': (1, "plain", DST_GAP_TIME),
        '{"id":2,"note":"open': None,
        ' {"extra":[1],"id":3,"_corrupt_record":"own"} ': (3, None, None),
        "{}": (None, None, None),
        '{"id":"heavy"}': None,
        '{"id":4.5}': None,
        '{"id":5}{"id":6}': None,
        '[{"id":7}]': None,
        "{'id':8}": None,
        '{"id":9,"at":"2024-13-01T00:00:00"}': None,
        "null": None,
        " ": None,
    },
}


@pytest.mark.parametrize("file_format", DELIVERIES)
def test_each_line_is_parsed_or_quarantined_exactly_once(spark, tmp_path, file_format):
    lines = DELIVERIES[file_format]
    landing = tmp_path / "in"
    landing.mkdir()
    store = ParsedLineStore(spark, str(tmp_path / "out"), RECORD_SCHEMA)
    for name, line_end in (("first", "\n"), ("second", "\r\n"), ("first", "\n")):
        (landing / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
        for _ in range(2):
            store.load_files(FileSource(str(landing), file_format))

    assert_same_rows(store.records(), [*filter(None, lines.values())] * 2)
    assert_same_rows(
        store.quarantine().selectExpr(
            "substring_index(file_name, '/', -1)", "raw_text"
        ),
        [
            (name, line)
            for name in ("first", "second")
            for line in lines
            if not lines[line]
        ],
    )


def test_strict_mode_writes_nothing_from_malformed_file(spark, tmp_path):
    (tmp_path / "sound").write_text("1;a,b;\n")
    (tmp_path / "broken").write_bytes(b"2;x;\n3;\xff;\n")
    store = ParsedLineStore(spark, str(tmp_path / "out"), RECORD_SCHEMA)
    store.load_files(FileSource(str(tmp_path / "sound"), "csv"), ";", strict=True)
    with pytest.raises(PySparkException, match="Broken line in .*broken: 3;"):
        store.load_files(FileSource(str(tmp_path / "broken"), "csv"), ";", strict=True)
    assert_same_rows(store.records(), [(1, "a,b", None)])
    assert store.quarantine().isEmpty()


def test_quarantine_repair_is_idempotent_and_preserves_unrepaired_text(spark, tmp_path):
    def replace_semicolons(line):
        return translate(line, ";", ",")

    # The malformed lines are synthetic test data.
    landing = tmp_path / "in"
    store = ParsedLineStore(spark, str(tmp_path / "out"), RECORD_SCHEMA)
    landing.mkdir()
    (landing / "first").write_text("1,a,\n2;b;\n2;b;\nx;c;\n")
    assert store.mend(replace_semicolons, "csv") == (0, 0)
    store.load_files(FileSource(str(landing), "csv"))

    with unreadable(
        [landing / "first", *get_parquet_mtimes(tmp_path / "out" / "verdict=sound")]
    ):
        with stop_at(store), pytest.raises(SimulatedCrash):
            store.mend(replace_semicolons, "csv")
        assert store.mend(replace_semicolons, "csv") == (2, 1)
        assert store.mend(replace_semicolons, "csv") == (0, 1)
        assert store.mend(lambda line: nullif(line, line), "csv") == (0, 1)
    assert_same_rows(store.quarantine().select("raw_text"), [("x;c;",)])

    assert store.mend(lambda line: translate(line, "x;", "3,"), "csv") == (1, 0)
    assert store.quarantine().isEmpty() and len(store.superseded()) == 4

    (landing / "first").touch()
    (landing / "second").write_text("4,d,\n5;e;\n")
    store.load_files(FileSource(str(landing), "csv"))
    assert_same_rows(store.records(), [(n, "_abcd"[n], None) for n in (1, 2, 2, 3, 4)])
    assert_same_rows(store.quarantine().select("raw_text"), [("5;e;",)])
