"""Tests for due-series selection on a hand-checked fleet and for refresh job crash recovery."""

import json
import math
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql.functions import btrim, expr, lit

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    load_rows,
    run_sql,
    stop_at,
    write_tables,
)
from wearline.operators import skew
from wearline.plans import refresh, selection
from wearline.plans.fleet import FleetSources
from wearline.plans.refresh import RefreshStore
from wearline.queries.refresh import build_payloads, dispatch_requests, refresh_cycle
from wearline.queries.shared_sql import FLEET_CTES
from wearline.schemas import REQUESTS, SERIES_KEY
from wearline.sources.files import FileSource

VEHICLES = [
    (1, 5, datetime(2020, 2, 10, 12)),
    (2, 5, datetime(2020, 2, 11, 8)),
    (3, 6, datetime(2020, 2, 12)),
]
# Document ID, component ID (vehicle ID = component ID // 10), damage types and mileages.
DOCUMENTS = [
    ("boundary", 11, [1, 2], [0, 1500, 3000]),
    ("short", 12, [1], [100, 900]),
    ("history", 21, [1, 2], [0, 5000]),
    ("untyped", 22, [], [0, 2000]),
    ("reset", 23, [1], [0, 4000, 800]),
    ("foreign", 31, [1], [0, 9000]),
    ("orphan", 99, [1], [0, 9000]),
    ("new", 11, [3, None], [1200]),
]
# Series key (damage ID and damage type ID), starting mileage and timestamp.
PROGNOSES = [
    ("boundary", 1, 1999, "2020-02-01 00:00:00"),
    ("boundary", 2, 2000, "2020-02-01 00:00:00"),
    ("history", 1, 1000, "2020-02-11 08:00:00"),
    ("history", 2, 1000, "2020-01-01 00:00:00"),
    ("history", 2, 2000, "2020-01-15 00:00:00"),
    ("history", 2, 4900, "2020-02-10 00:00:00"),
]


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> FleetSources:
    folder = write_tables(
        tmp_path_factory.mktemp("fleet"),
        vehicles=[
            dict(zip(("vehicle_id", "user_id", "updated_at"), row)) for row in VEHICLES
        ],
        component_type_vehicle=[
            {"component_type_vehicle_id": n, "vehicle_id": n // 10}
            for n in {document[1] for document in DOCUMENTS}
        ],
        component_damages=[
            {
                "_id": damage_id,
                "component_type_vehicle_id": component_id,
                "damages_types": type_ids,
                "mileages": mileages,
                "damages": {
                    str(type_id): {"damage": [km / 1e5 for km in mileages]}
                    for type_id in type_ids
                },
            }
            for damage_id, component_id, type_ids, mileages in DOCUMENTS
        ],
        prognosis_history=[
            {
                "_id": f"p{n}",
                "damage_id": damage_id,
                "damage_type_id": type_id,
                "update_date_at": f'"{timestamp}"',
                "results": {"mileage": [km, 9000]},
            }
            for n, (damage_id, type_id, km, timestamp) in enumerate(PROGNOSES)
        ],
        requests=[{"job_id": None}, {"job_id": "earlier"}],
    )
    return FleetSources.in_folder(folder)


@pytest.fixture
def store(spark, tmp_path) -> RefreshStore:
    return RefreshStore.at(spark, str(tmp_path))


def test_each_stale_prognosis_produces_a_due_pair(spark, sources):
    ranked_df = selection.rank_by_recency(
        selection.due_pairs(sources.load(spark, user_id=5))
    )
    expected = [("history", 2, 1)] * 2 + [
        ("untyped", 0, 1),
        ("boundary", 1, 4),
        ("new", 3, 4),
    ]
    assert_same_rows(ranked_df.select(*SERIES_KEY, "recency_rank"), expected)


def test_due_series_compares_against_latest_prognosis(spark, sources):
    due_df = selection.due_series(sources.load(spark), threshold_km=999)
    expected = [("boundary", 1), ("boundary", 2), ("new", 3), ("foreign", 1)]
    assert_same_rows(due_df.select(*SERIES_KEY), expected)


def test_all_series_are_due_when_history_is_empty(spark, sources):
    fleet = sources.load(spark, user_id=5)
    assert (
        selection.due_pairs(fleet.reading(history=fleet.history.limit(0))).count() == 8
    )


def test_rerun_recovers_from_crash_before_request_logging(spark, sources, store):
    with stop_at(store.requests), pytest.raises(SimulatedCrash):
        refresh.submit_due_series(spark, sources, store, user_id=5)
    assert (
        str(refresh.submit_due_series(spark, sources, store, 5))
        == "Submitted 0, logged 4, set aside 0"
    )
    assert str(refresh.submit_due_series(spark, sources, store, 5)) == "Nothing was due"

    outbox_df = store.outbox.read()
    job_ids = [row.job_id for row in outbox_df.collect()]
    assert_same_rows(
        store.requests.read().select("job_id"), zip([None, "earlier", *set(job_ids)])
    )
    assert_same_rows(store.set_aside.read().select(*SERIES_KEY), [("untyped", 0)])
    submitted_row = outbox_df.filter("damage_id = 'new'").first()
    assert json.loads(submitted_row.payload) == {
        "data": {"damage": [0.012], "distance": [1200]}
    }


def test_report_metrics_are_collected_during_write(spark, sources, tmp_path):
    stores = [
        RefreshStore.at(spark, str(tmp_path / name)) for name in ("sent", "scored")
    ]
    df_class = type(sources.load(spark).vehicles)
    # Queue numbering samples for hot keys. Stub that out, as it is unrelated to the report.
    with patch.object(skew, "_sample", return_value=None), patch.object(
        df_class, "count", None
    ):
        submit_report = refresh.submit_due_series(spark, sources, stores[0], user_id=5)
        score_report = refresh.score_due_series(spark, sources, stores[1])
    assert str(submit_report) == "Submitted 4, logged 4, set aside 1"
    assert str(score_report) == "Submitted 2, logged 2, set aside 1"


def test_each_run_processes_most_recent_series_within_budget(spark, sources, store):
    batch_sizes = [
        refresh.process_due_queue(sources.load(spark), store, budget).count()
        for budget in (0, 2, 2)
    ]
    assert batch_sizes == [0, 2, 1]
    expected = [("foreign", 1, 2), ("boundary", 2, 2), ("new", 3, 3)]
    assert_same_rows(
        store.queue_log.read().select("damage_id", "queue_no", "run_no"), expected
    )


@pytest.mark.parametrize("has_appended", [False, True])
def test_external_log_gets_each_request_exactly_once(
    spark, sources, store, tmp_path, has_appended
):
    class FailingTable(FileSource):
        def append(self, df):
            if has_appended:
                super().append(df)
            raise SimulatedCrash("on purpose")

    def run(log, budget=None) -> str:
        return str(
            refresh.submit_due_series(
                spark, sources, store, budget=budget, request_log=log
            )
        )

    table = FileSource(str(tmp_path / "own"))
    table.append(sources.load(spark).requests)
    with pytest.raises(SimulatedCrash):
        run(FailingTable(table.path), budget=3)
    assert (
        run(table, budget=1)
        == f"Submitted 1, logged {1 if has_appended else 4}, set aside 0"
    )
    assert [run(table), run(table)] == [
        "Submitted 1, logged 1, set aside 0",
        "Nothing was due",
    ]

    outbox_df = store.outbox.read()
    expected = [("foreign", 1, 1), ("history", 2, 1), ("history", 3, 1)]
    expected += [("boundary", 4, 2), ("new", 5, 3)]
    assert_same_rows(outbox_df.select("damage_id", "send_no", "run_no"), expected)
    job_ids = [None, "earlier", *{row.job_id for row in outbox_df.collect()}]
    assert_same_rows(table.load(spark, REQUESTS).select("job_id"), zip(job_ids))
    assert store.requests.write_count() == 0


@pytest.mark.parametrize("tables", ["typical", "odd"])
def test_dispatch_preserves_existing_requests_and_numbers_new_ones(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    expected_sql = f"""
        WITH {FLEET_CTES}
        SELECT 'Pending', false, false, coalesce(user_id, 0), 'prognosis',
               damage_id, damage_type_id,
               row_number() OVER (ORDER BY updated_at DESC, damage_id, damage_type_id) AS n,
               if(n <= 2, 1, 2)
        FROM status WHERE due AND len(mileages) > 0 AND len(damage) > 0"""
    requests_df = dispatch_requests(spark, folder, budgets=[2, None, None])
    new_df = requests_df.filter("run_no > 0")
    old_df = requests_df.filter("run_no IS NULL")
    assert_same_rows(new_df.drop("job_id", "created_at"), run_sql(expected_sql, folder))
    assert_same_rows(
        old_df, [(*row.values(), *[None] * 4) for row in load_rows(folder, "requests")]
    )


def test_refresh_uses_incrementally_written_prognoses(spark, sources, store):
    refresh.score_due_series(spark, sources, store)
    assert spark.read.parquet(store.history.path).count() == len(PROGNOSES) + 2
    submitted_df = refresh.submit_due_series(spark, sources, store).rows.select(
        *SERIES_KEY
    )
    assert_same_rows(submitted_df, [("history", 2), ("history", 2), ("new", 3)])


def test_scoring_upserts_prognoses_exactly_once_after_crash(spark, sources, store):
    with stop_at(store.history), pytest.raises(SimulatedCrash):
        refresh.score_due_series(spark, sources, store)
    assert_same_rows(store.history.read(), sources.load(spark).history)
    assert (
        str(refresh.score_due_series(spark, sources, store))
        == "Submitted 2, logged 0, set aside 0"
    )
    assert str(refresh.score_due_series(spark, sources, store)) == "Nothing was due"

    history_df = store.history.read().select(
        *SERIES_KEY, expr("int(results.mileage[0])"), btrim("update_date_at", lit('"'))
    )
    new_prognoses = [
        ("boundary", 1, 3000, "2020-02-10 12:00:00"),
        ("foreign", 1, 9000, "2020-02-12 00:00:00"),
    ]
    assert_same_rows(history_df, PROGNOSES[1:] + new_prognoses)
    assert store.requests.read().count() == 4
    assert store.set_aside.read().first().reason == "fewer than two distinct mileages"


@pytest.mark.parametrize("tables", ["typical", "odd"])
def test_refresh_cycle_requests_every_due_pair_with_data(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected_sql = f"""
        WITH {FLEET_CTES}
        SELECT damage_id, damage_type_id, prognosis_id, 'Pending', false, false, 5, 'prognosis'
        FROM pairs
        WHERE user_id = 5 AND last_km - prior_km > 1000 AND NOT isnan(last_km - prior_km)
          AND updated_at > prior_at
          AND len(mileages) > 0 AND len(damages[damage_type_id::VARCHAR].damage) > 0"""
    requests_df = refresh_cycle(spark, folder)
    assert_same_rows(
        requests_df.drop("job_id", "created_at"), run_sql(expected_sql, folder)
    )
    assert (
        0
        < requests_df.count()
        == requests_df.select("job_id").dropna().distinct().count()
    )


@pytest.mark.parametrize("tables", ["typical", "odd"])
def test_payloads_decode_to_stored_arrays(spark, request, tables):
    def normalize(numbers: list) -> list:
        return [
            n if n is not None and math.isfinite(float(n)) else n is None
            for n in numbers
        ]

    folder = request.getfixturevalue(tables)
    expected_sql = (
        f"WITH {FLEET_CTES} FROM series WHERE len(mileages) > 0 AND len(damage) > 0"
    )
    series_by_key = {
        (s["damage_id"], s["damage_type_id"]): s
        for s in run_sql(expected_sql, folder).to_pylist()
    }
    for row in build_payloads(spark, folder).collect():
        expected = series_by_key.pop((row.damage_id, row.damage_type_id))
        data = json.loads(row.payload, parse_constant=pytest.fail)["data"]
        assert normalize(data["damage"]) == normalize(expected["damage"])
        assert normalize(data["distance"]) == normalize(expected["mileages"])
        assert (row.damage_points, row.distance_points) == tuple(
            map(len, data.values())
        )
        assert row.update_date_at == (
            expected["updated_at"] and f'"{expected["updated_at"]}"'
        )
        assert json.loads(row.callback_param) == {
            column: row[column] for column in (*SERIES_KEY, "update_date_at")
        }
    assert not series_by_key
