"""Query tests on small datasets with hand-computed results, covering boundary values and ties."""

import json
from datetime import date, datetime, timedelta
from math import inf, nan

import pytest

from tests.support import SimulatedCrash, assert_same_rows, stop_at, table, write_tables
from wearline import schemas
from wearline.operators.rules import (
    Choice,
    Length,
    Pattern,
    Range,
    Required,
    split_by_rules,
)
from wearline.plans.fleet import FleetSources
from wearline.plans.retries import RetryStore
from wearline.plans.validation import validate_series
from wearline.queries import catalog
from wearline.sources.files import read_table
from wearline.sources.stored import StoredTable

QUERIES = catalog()


def at(hours: float) -> datetime:
    return datetime(2024, 2, 1) + timedelta(hours=hours)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def document(
    doc_id: str, component_id: int | None, mileages: list | None, *curves: list
) -> dict:
    """Build a damage document, numbering the curves' damage types from 1."""
    return {
        "_id": doc_id,
        "component_type_vehicle_id": component_id,
        "damages_types": list(range(1, len(curves) + 1)),
        "mileages": mileages,
        "damages": {
            str(type_id): {"damage": curve} for type_id, curve in enumerate(curves, 1)
        },
    }


def prognosis(
    doc_id: str, damage_id: str, hours: float, mileage: list, damage: list | None = None
):
    return {
        "_id": doc_id,
        "damage_id": damage_id,
        "damage_type_id": 1,
        "update_date_at": f'"{at(hours)}"',
        "results": {"mileage": mileage, "damage": damage},
    }


# Components 10 and 11 belong to vehicle 1, component 20 to vehicle 2, and 90 is an orphan.
FLEET = {
    "vehicles": rows(
        "vehicle_id user_id updated_at", (1, 5, at(0)), (2, None, None), (3, 5, at(0))
    ),
    "component_type_vehicle": rows(
        "component_type_vehicle_id vehicle_id component_type_id",
        *[(10, 1, 1), (11, 1, None), (20, 2, 1), (90, 9, 1)],
    ),
    "damage_types": rows("damage_type_id damage_limit", (1, 1.0), (2, None)),
}
READING_COLUMNS = "reading_id damage_id damage_type_id mileage damage read_at"


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_tables(tmp_path, **(FLEET | tables))
    )


def test_run_counters(run):
    documents = [
        document("at the threshold", 10, [1000], [0.1]),
        document("beyond", 10, [1000.5], [0.1], []),
        document("predicted at the same time", 11, [9000], [0.1]),
        document("never updated", 20, [9000], [0.1]),
    ]
    history = [prognosis("p", "predicted at the same time", 0, [0])]
    result = run("run_counters", component_damages=documents, prognosis_history=history)
    assert_same_rows(result, [(5, 2, 4, 3, 2, 1, False), (0, 1, 1, 1, 0, 0, True)])


def test_remaining_life(run):
    documents = [
        document("b", 10, [0, 100], [0, 0.25], [0, 0.9]),
        document("a", 11, [0, nan, 100], [0, 7, 0.25]),
        document("flat", 10, [0, 100], [0.5, 0.5]),
        document("worn out", 20, [0, 100], [0, 1.5]),
    ]
    result = run("remaining_life", component_damages=documents)
    assert_same_rows(
        result, [(1, 2, 11, "a", 1, 300.0), (2, 1, 20, "worn out", 1, 0.0)]
    )


def test_prognosis_accuracy(run):
    history = [
        prognosis("a", "d", 0, [0, 900], [9, 9]),
        prognosis("b", "d", 0, [0, 100], [0, 1]),
        prognosis("c", "d", 5, [0, 100], [7, 7]),
    ]
    readings = rows(
        READING_COLUMNS,
        *[(1, "d", 1, 50, 0.2, at(0))] * 2,
        (2, "d", 1, 100, 1.4, at(1)),
        (3, "d", 1, 101, 1.0, at(1)),
        (4, "d", 1, 50, 0.5, at(-1)),
    )
    assert_same_rows(
        run("prognosis_accuracy", prognosis_history=history, damage_readings=readings),
        [
            (1, date(2024, 1, 1), 1, 0, None, None, None),
            (1, date(2024, 2, 1), 3, 2, 0.35, 0.125**0.5, -0.05),
        ],
    )


def test_peer_wear_outliers(run):
    rates = [(1, 1), (2, 2), (3, 3), (4, 4), (7, 7.5)]
    documents = [document(f"d{a}", 10, [2], [2 * a], [2 * b]) for a, b in rates]
    documents += [document("untyped", 11, [2], [99]), document("unused", 10, [0], [99])]
    expected = [(f"d{a}", 1, 1, float(a), 5, 3.0, 7.0, False) for a, _ in rates]
    expected += [(f"d{a}", 2, 1, float(b), 5, 3.0, 7.0, b == 7.5) for a, b in rates]
    assert_same_rows(run("peer_wear_outliers", component_damages=documents), expected)


def test_wear_between_visits(run):
    visits = rows(
        "visit_id vehicle_id closed_at", (1, 1, at(5)), (2, 1, at(5)), (3, 1, None)
    )
    trips = rows(
        "trip_id vehicle_id started_at received_at distance_km wear",
        (1, 1, at(4), at(9), -1, 5),
        (2, 1, at(5), at(9), 999, 999),
        (3, 1, at(5), at(9), 10, 30),
        (4, 1, at(6), at(9), 20, inf),
    )
    assert_same_rows(
        run("wear_between_visits", service_visits=visits, trips=trips),
        [(1, None, 1, at(4), at(4), 0.0, None), (1, 2, 2, at(5), at(6), 30.0, 3.0)],
    )


def test_request_latency(run):
    requests = rows(
        "job_id created_at", ("a", at(1)), ("a", at(30)), ("b", at(23)), ("c", at(24))
    )
    events = rows(
        "event_id job_id status success event_time",
        (1, "a", "Finished", True, at(0)),
        (2, "a", "Finished", False, at(1)),
        (3, "a", "Finished", True, at(1)),
        (4, "b", "Finished", True, at(24)),
        (5, "c", "finished", True, at(25)),
    )
    assert_same_rows(
        run("request_latency", requests=requests, task_events=events),
        [
            (date(2024, 2, 1), 2, 2, 1, 1800.0, 3420.0, 3600.0),
            (date(2024, 2, 2), 1, 0, 0, None, None, None),
        ],
    )


def test_backtest_refresh_rule(run):
    documents = [document("d", None, [500, 1000, 2000, 4000], [1, 1, 3, 5])]
    assert_same_rows(
        run("backtest_refresh_rule", component_damages=documents).drop(
            *schemas.SERIES_KEY
        ),
        [(500, 3, 4000.0, 1.0), (1000, 2, 4000.0, 1.0), (2000, 1, 4000.0, None)],
    )


def test_evaluate_prognoses(run):
    documents = [
        document(
            "d", None, [0, 1, 2, 3, 4, 5], [0, 1, 2, 3, 7, 1], [0, 2, 4, 6, nan, 11]
        ),
        document("stuck", None, [1, 1, 2], [0, 1, 2]),
    ]
    assert_same_rows(
        run("evaluate_prognoses", component_damages=documents),
        [("d", 1, 4, 2, 3.5, 12.5**0.5, 0.5), ("d", 2, 4, 1, 1.0, 1.0, -1.0)],
    )


def test_validate_inputs(spark, run, tmp_path):
    documents = [
        document("a" * 24, 10, [0, 5, 5], [0, 0, 0], [0, 1], [-1, 0, 0]),
        document("A" * 24, 90, [5, 5]),
        document("b" * 24, 10, [5, 4], [0, 0]),
        document("c" * 24, 10, [5, None, 4], [0, 0, 0]),
    ]
    assert_same_rows(
        run("validate_inputs", component_damages=documents).drop("damage_id"),
        [
            (1, True, ""),
            (2, False, "length_mismatch"),
            (3, False, "unknown_type,bad_value"),
            (0, False, "bad_id,no_vehicle,unknown_type,no_curve,too_short"),
            (1, False, "mileage_drop"),
            (1, False, "bad_value"),
        ],
    )
    fleet = FleetSources.in_folder(str(tmp_path)).load(spark)
    types_df = read_table(spark, str(tmp_path), "damage_types")
    result = validate_series(fleet, types_df, {"mileages": [Length(3)]}).filter(
        "damage_id LIKE 'b%'"
    )
    assert result.first().reasons == ["mileage_drop", "mileages_length"]


def test_series_regularity(run):
    starts = {1: [0, 4, 2], 2: [1, 1, 1], 3: [0, 1], 4: [0, 1, 3]}
    trips = [
        (10 * v + n, v, at(h), at(9)) for v in starts for n, h in enumerate(starts[v])
    ]
    assert_same_rows(
        run(
            "series_regularity",
            trips=rows("trip_id vehicle_id started_at received_at", *trips),
        ),
        [
            (1, 3, True, False, 7_200_000_000),
            (2, 3, False, True, None),
            (3, 2, True, True, None),
            (4, 3, True, True, None),
        ],
    )


def test_top_k(run):
    distances = [inf] * 99 + [5] * 3 + [-1] * 98 + [nan, None]
    result = run("top_k", trips=rows("trip_id distance_km", *enumerate(distances)))
    expected_ids = {
        ("largest", "first"): range(100),
        ("largest", "last"): [*range(99), 101],
        ("largest", "all"): range(102),
        ("smallest", "first"): [99, 100, *range(102, 200)],
        ("smallest", "last"): range(100, 200),
        ("smallest", "all"): range(99, 200),
    }
    expected = [
        (*rule, trip_id)
        for rule, trip_ids in expected_ids.items()
        for trip_id in trip_ids
    ]
    assert_same_rows(result.select("direction", "keep_rule", "trip_id"), expected)


def test_set_operations(run):
    shared = ("a", None)
    left = ("a", 1)
    right = ("A", 1)
    history, readings = (
        rows("damage_id damage_type_id", shared, key, key) for key in (left, right)
    )
    expected = {
        "union": [shared, left, right],
        "intersection": [shared],
        "difference": [left],
        "symmetric": [left, right],
    }
    assert_same_rows(
        run("set_operations", prognosis_history=history, damage_readings=readings),
        [
            (operation, *series)
            for operation in expected
            for series in expected[operation]
        ],
    )


def test_resample_up(run):
    readings = [(1, 9.0, 12), (2, 1.0, 12), (3, 3.0, 36), (4, 6.0, 72), (5, nan, 99)]
    readings = rows(
        READING_COLUMNS, *[(n, "d", 1, 0, damage, at(h)) for n, damage, h in readings]
    )
    assert_same_rows(
        run("resample_up", damage_readings=readings).drop(*schemas.SERIES_KEY),
        [
            (at(0), None, 1.0, 1.0, None),
            (at(24), 1.0, 3.0, 3.0, 2.0),
            (at(48), 3.0, 6.0, 3.0, 4.0),
            (at(72), 6.0, 6.0, 6.0, 6.0),
        ],
    )


def test_orphan_records(run):
    result = run("orphan_records", trips=rows("vehicle_id", *zip([1, 7, 7, 8, None])))
    expected = [
        ("component_type_vehicle.vehicle_id", 4, 0, 1, 1),
        ("trips.vehicle_id", 5, 1, 3, 2),
    ]
    assert_same_rows(result.filter("row_count > 0"), expected)


def test_prognosis_revisions(run):
    history = [
        prognosis("a", "d", 0, [0, 100], [0, 1]),
        prognosis("b", "d", 0, [50, 200], [0.75, 1]),
        prognosis("c", "d", 1.5, [201], [1]),
    ]
    assert_same_rows(
        run("prognosis_revisions", prognosis_history=history),
        [("d", 1, "b", "a", 0.0, 50.0, 0.25), ("d", 1, "c", "b", 1.5, 151.0, None)],
    )


def test_refresh_outlook(run):
    mileages = {"fresh": (10, 400), "due": (10, 1001), "parked": (20, 3000)}
    documents = [
        document(name, component, [km], [0])
        for name, (component, km) in mileages.items()
    ]
    trips = [
        (1, at(0), 28),
        (2, at(0), 28),
        (3, at(-27 * 24), 28),
        (4, at(-27 * 24 - 1), 999),
    ]
    trips = rows(
        "vehicle_id trip_id started_at distance_km", *[(1, *trip) for trip in trips]
    )
    assert_same_rows(
        run("refresh_outlook", component_damages=documents, trips=trips),
        [("fresh", 1, 1, 5, 600.0, 2.0, 300.0), ("parked", 1, 2, 0, 0.0, 0.0, None)],
    )


def test_retries_are_enqueued_exactly_once_after_crash(spark, tmp_path):
    attempts = {
        "again": [("lost", -9), ("done", -8), ("crashed", -7), ("crashed", -7)],
        "hopeless": [(None, -9), ("lost", -8), ("crashed", 0)],
        "empty": [("lost", -1.01)],
        "waiting": [("lost", -1)],
        "refused": [("crashed", -9), ("faulty", -8)],
    }
    submissions = [
        (10 * series_index + attempt_index, job_id, name, 1, at(hours))
        for series_index, name in enumerate(attempts)
        for attempt_index, (job_id, hours) in enumerate(attempts[name])
    ]
    events = [
        (1, "done", "Finished", 200),
        (2, "done", None, 500),
        (3, "crashed", None, 400),
    ]
    events += [(4, "crashed", None, 599), (5, "faulty", None, 499)]
    data_dir = write_tables(
        tmp_path,
        **FLEET,
        component_damages=[
            document(name, 10, [7], [0.5] * (name != "empty")) for name in attempts
        ],
        submissions=rows(
            "submission_id job_id damage_id damage_type_id submitted_at", *submissions
        ),
        task_events=rows("event_id job_id status status_code", *events),
    )
    store = RetryStore.at(spark, f"{data_dir}/out")

    def run_retries(out=f"{data_dir}/out"):
        return QUERIES["retry_failed_jobs"](spark, data_dir, out, now=str(at(0)))

    dead_letters = [
        ("hopeless", 1, 12, "crashed", "server_error", 3, "give_up"),
        ("empty", 1, 20, "lost", "timed_out", 1, "no_data"),
    ]
    retried = ("again", 1, 3, "crashed", "server_error", 2, "retry")
    assert_same_rows(run_retries(None), [*dead_letters, retried])
    with stop_at(store.submissions), pytest.raises(SimulatedCrash):
        run_retries()
    assert_same_rows(run_retries(), dead_letters)
    [message] = store.outbox.read().collect()
    assert json.loads(message.payload) == {"data": {"damage": [0.5], "distance": [7]}}
    assert (store.submissions.row_count(), store.set_aside.row_count()) == (
        len(submissions) + 1,
        2,
    )


def test_append_readings_extends_parallel_arrays_idempotently(spark, tmp_path):
    documents = [
        document("d", 10, [9, 5], [1, 2], [3, 4], [5]),
        document("other", 10, None),
    ]
    readings = [(1, 1, 9, 7), (2, 1, 20, 7), (3, 1, 20, 8), (4, 2, 10, 6)]
    readings += [(5, 3, 30, 1), (6, 1, 40, nan)]
    data_dir = write_tables(
        tmp_path,
        component_damages=documents,
        damage_readings=rows(
            READING_COLUMNS, *[(n, "d", *values, at(0)) for n, *values in readings]
        ),
    )
    damages_table = StoredTable(
        spark, f"{data_dir}/out/component_damages", schemas.DOCUMENTS
    )

    def run_append():
        return QUERIES["append_readings"](spark, data_dir, f"{data_dir}/out").drop(
            "damage_id"
        )

    with stop_at(damages_table), pytest.raises(SimulatedCrash):
        run_append()
    assert_same_rows(
        damages_table.read(), read_table(spark, data_dir, "component_damages")
    )
    appended = [(1, 2, 10.0, None, None), (1, 3, 20.0, 8.0, 3)]
    assert_same_rows(
        run_append(), [*appended, (2, 2, 10.0, 6.0, 4), (2, 3, 20.0, None, None)]
    )
    quarantine_table = StoredTable(
        spark, f"{data_dir}/out/unusable_readings", "reading_id long"
    )
    assert_same_rows(quarantine_table.read(), zip([1, 5, 6]))

    assert run_append().isEmpty()
    documents[0] = document(
        "d", 10, [9, 5, 10, 20], [1, 2, None, 8], [3, 4, 6, None], [5]
    )
    expected_dir = write_tables(tmp_path / "grown", component_damages=documents)
    assert_same_rows(
        damages_table.read(), read_table(spark, expected_dir, "component_damages")
    )


def test_damage_usage_panel(run):
    readings = rows(
        READING_COLUMNS, (1, "d", 1, 0, 1.0, at(5)), (2, "d", 1, 0, 2.0, at(144))
    )
    trip_values = [(1, at(35), 2), (1, at(36), 3), (1, at(37), -1)]
    trips = rows("vehicle_id started_at distance_km", *trip_values)
    result = run(
        "damage_usage_panel",
        component_damages=[document("d", 10, None)],
        damage_readings=readings,
        trips=trips,
    )
    assert_same_rows(
        result.drop(*schemas.SERIES_KEY, "vehicle_id"),
        [
            (at(0), 1, None, None, 1.0, 1, 2.0),
            (at(36), 0, None, 1.0, None, 2, 3.0),
            (at(72), 0, None, 1.0, 2.0, 0, 0.0),
            (at(108), 0, None, None, 2.0, 0, 0.0),
            (at(144), 1, 2.0, 2.0, 2.0, 0, 0.0),
        ],
    )


def test_export_field_census(run):
    bodies = [
        '{"a": {"b": 1}, "a.b": 2.5, "id": {"$oid": "x"}, "e": {}, "n": null}',
        '{"a": 1, "\\u0061": {"b": "1"}, "id": {"$x": true, "y": [{"z": 1}]}, "n": 1e999}',
        '{"$top": {"": {"deep": {"$date": {"$numberLong": "1"}}}}, "text": "{}"}',
        *["{}", "[]", '{"a": 1', '"{}"', None],
    ]
    assert_same_rows(
        run(
            "export_field_census",
            damage_exports=rows("line_id body", *enumerate(bodies)),
        ),
        [
            ("a.b", "number", 1, 0.25, 0, True),
            ("a.b", "string", 1, 0.25, 1, True),
            ("id", "$oid", 1, 0.25, 0, False),
            ("id.$x", "boolean", 1, 0.25, 1, False),
            ("id.y", "list", 1, 0.25, 1, False),
            ("n", "null", 1, 0.25, 0, False),
            ("n", "number", 1, 0.25, 1, False),
            ("$top..deep", "$date", 1, 0.25, 2, False),
            ("text", "string", 1, 0.25, 2, False),
        ],
    )


def test_split_by_rules_quarantines_invalid_rows_with_all_violations(spark, tmp_path):
    valid = [(1, 9.5, "ab😀"), (2, None, "ab")]
    df = table(
        spark,
        "n int, x double, s string",
        [*valid, (3, 10.0, " abc"), (None, -inf, None)],
    )
    rules = {
        "n": [Required(message="who?"), Choice([1, 2])],
        "x": [Range(high=10, include_high=False)],
        "s": [Length(2, 3), Pattern("zz|ab")],
    }
    valid_df, rejected_df = split_by_rules(df, rules, str(tmp_path / "checked"))
    assert_same_rows(valid_df, valid)
    assert_same_rows(
        rejected_df.select("n", "violations.rule"),
        [(3, ["choice", "range", "length", "pattern"]), (None, ["required", "range"])],
    )
    messages = rejected_df.filter("n IS NULL").select("violations.message").first()[0]
    assert messages == ["who?", "x must be below 10"]
