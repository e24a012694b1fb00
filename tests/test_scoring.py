"""Tests for model scoring, the scoring service client and merging its responses."""

import json

import pytest

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    load_rows,
    settings,
    stop_at,
    table,
    write_tables,
)
from wearline import schemas
from wearline.errors import ClientError, ServerError
from wearline.plans import remote, tasks
from wearline.plans.fleet import FleetSources
from wearline.plans.models import ModelRegistry
from wearline.plans.refresh import RefreshStore
from wearline.plans.selection import due_series
from wearline.queries.refresh import build_payloads
from wearline.queries.scoring import validate_inputs
from wearline.queries.storage import upsert_documents
from wearline.queries.streams import stream_merge_results
from wearline.queries.tasks import merge_results, task_status
from wearline.schemas import SERIES_KEY
from wearline.sources.files import read_table
from wearline.sources.stored import StoredTable

SERIES_SCHEMA = "damage_id string, damage_type_id long"


def test_model_errors_are_isolated_per_series(spark):
    schema = f"{SERIES_SCHEMA}, points array<struct<km: double, damage: double>>"
    curves_df = table(
        spark,
        schema,
        [("a", 1, [(0.0, 1.0), (10.0, 2.0)]), ("b", 1, []), ("c", 1, None)],
    )
    registry = ModelRegistry()
    registry.register("first_damage", lambda km, damage: damage[0])
    scored_df = registry.score(curves_df, ["first_damage", "line_slope"], ahead_km=5)
    assert_same_rows(scored_df.filter("success").select("prediction"), [(7.0,), (2.5,)])
    assert scored_df.filter("error LIKE 'IndexError%'").count() == 2
    with pytest.raises(ValueError, match="guess"):
        registry.score(curves_df, ["guess"])


def test_validation_writes_each_series_to_exactly_one_partition(
    spark, typical, tmp_path
):
    validated_df = validate_inputs(spark, typical, str(tmp_path))
    for verdict, condition in (("valid", "is_valid"), ("quarantined", "NOT is_valid")):
        partition_df = spark.read.parquet(
            str(tmp_path / "series" / f"verdict={verdict}")
        )
        assert_same_rows(
            partition_df.select(*SERIES_KEY),
            validated_df.filter(condition).select(*SERIES_KEY),
        )


def test_remote_jobs_finish_fail_or_time_out_independently(spark):
    # The job ID determines how the fake service responds.
    class FakeScoringService:
        polls = 0

        def submit(self, job_id, payload, callback_param):
            if job_id == "refused":
                raise ClientError("bad payload")
            return job_id

        def poll(self, task_id):
            if task_id == "broken":
                raise ServerError("crashed")
            self.polls += task_id == "slow"
            response = (
                json.dumps({"mileage": [1], "damage": [2]}) if self.polls > 2 else None
            )
            return {"slow": response, "garbled": "{"}.get(task_id)

    errors = {
        "slow": None,
        "refused": "ClientError: bad payload",
        "broken": "ServerError: crashed",
        "garbled": "unreadable predictions",
        "lost": "timed out",
    }
    schema = f"job_id string, {SERIES_SCHEMA}, payload string, callback_param string"
    requests_df = table(spark, schema, [(job, "d", 1, "{}", "{}") for job in errors])
    limits = remote.ScoringLimits(
        2, jobs_in_flight=2, poll_seconds=0.01, timeout_seconds=1
    )
    responses_df = remote.score_remotely(
        requests_df, FakeScoringService, limits
    ).select("job_id", "success", "error")
    assert_same_rows(
        responses_df, [(job, error is None, error) for job, error in errors.items()]
    )


def test_all_due_series_with_data_are_submitted_for_scoring(spark, odd):
    # Fake service that returns the number of mileage values in the payload.
    class FakeCountingService:
        def submit(self, job_id, payload, callback_param):
            return str(len(json.loads(payload)["data"]["distance"]))

        def poll(self, task_id):
            return json.dumps({"mileage": [int(task_id)]})

    fleet = FleetSources.in_folder(odd).load(spark)
    responses_df = remote.score_due_remotely(
        fleet, FakeCountingService, remote.ScoringLimits(connections=2)
    )
    due_df = build_payloads(spark, odd).join(due_series(fleet), SERIES_KEY, "left_semi")
    assert not due_df.isEmpty()
    assert_same_rows(
        responses_df.selectExpr(*SERIES_KEY, "int(results.mileage[0])"),
        due_df.select(*SERIES_KEY, "distance_points"),
    )


def test_json_parsing_allows_duplicate_keys_and_rejects_trailing_content(
    spark, tmp_path
):
    # The malformed payloads are crafted to escape the array that the parser wraps them in.
    curves = ['{"mileage":[1],"x":1,"x":2}', '{"mileage":[1],"mileage":[7,8]}']
    curves += ['{"mileage":[1]},0] cut', '{"mileage":[1]},"x"] cut', '{"mileage":[1]}]']
    events = [
        {"event_id": n, "status": "Finished", "success": True, "predictions": curve}
        | {"callback_param": json.dumps({"damage_id": "d", "damage_type_id": n})}
        for n, curve in enumerate(curves)
    ]
    lines = [
        {"line_id": n, "body": f'{{"_id":{{"$oid":"{n:024}"}},{fields}'}
        for n, fields in enumerate(
            curve[1:].replace("mileage", "mileages") for curve in curves
        )
    ]
    input_dir = write_tables(tmp_path, task_events=events, damage_exports=lines)
    for query, key in (
        (stream_merge_results, "event_id"),
        (merge_results, "event_id"),
        (upsert_documents, "line_id"),
    ):
        with settings(spark, {"spark.sql.variant.allowDuplicateKeys": False}):
            assert_same_rows(
                query(spark, input_dir).select(key, "km_points"), [(0, 1), (1, 2)]
            )


def test_request_log_ingests_new_source_rows_incrementally(spark, odd, tmp_path):
    requests = load_rows(odd, "requests")
    events = load_rows(odd, "task_events")
    initial_dir = write_tables(
        tmp_path / "early", requests=requests[:100], task_events=events
    )
    output_dir = str(tmp_path / "out")
    assert (
        task_status(spark, initial_dir, output_dir).count()
        < task_status(spark, odd).count()
    )
    assert_same_rows(task_status(spark, odd, output_dir), task_status(spark, odd))
    assert RefreshStore.at(spark, output_dir).requests.row_count() == len(requests)


@pytest.mark.parametrize("code, error", [(499, ClientError), (500, ServerError)])
def test_strict_mode_distinguishes_client_and_server_errors(
    spark, odd, tmp_path, code, error
):
    events_df = read_table(spark, odd, "task_events").filter(
        f"status_code IN (200, {code})"
    )
    failures_table = StoredTable(spark, str(tmp_path), tasks.FAILURES_SCHEMA)
    with pytest.raises(error, match=str(code)):
        tasks.record_failures(
            events_df, read_table(spark, odd, "requests"), failures_table, strict=True
        )


def test_request_log_status_updates_are_idempotent_and_preserve_rows(
    spark, odd, tmp_path
):
    states = {
        row.job_id: row for row in task_status(spark, odd, str(tmp_path)).collect()
    }
    task_status(spark, odd, str(tmp_path))
    expected = load_rows(odd, "requests")
    for request in expected:
        if state := states.get(request["job_id"]):
            request.update(status=state.status, success=state.success)
    stored_df = RefreshStore.at(spark, str(tmp_path)).requests.read()
    assert_same_rows(stored_df, [request.values() for request in expected])


def test_merge_stores_latest_results_and_skips_unchanged_rows(spark, odd, tmp_path):
    history = RefreshStore.at(spark, str(tmp_path)).history
    row_counts = []
    for _ in range(2):
        latest_df = merge_results(spark, odd, str(tmp_path))
        row_counts.append(spark.read.parquet(history.path).count())
    assert row_counts[0] == row_counts[1]
    stored_df = history.read().selectExpr(
        *SERIES_KEY, "ifnull(array_size(results.mileage), 0)"
    )
    assert_same_rows(
        stored_df.dropna(subset=SERIES_KEY), latest_df.select(*SERIES_KEY, "km_points")
    )


@pytest.mark.parametrize(
    "job, name, quarantine",
    [
        (merge_results, "prognosis_history", "unusable_callbacks"),
        (upsert_documents, "component_damages", "broken_lines"),
    ],
)
def test_merge_recovers_from_crash_and_is_idempotent(
    spark, odd, tmp_path, job, name, quarantine
):
    original_df = read_table(spark, odd, name)
    target_table = StoredTable(spark, f"{tmp_path}/{name}", schemas.TABLES[name])
    if job is merge_results:
        target_table = RefreshStore.at(spark, str(tmp_path)).history
    quarantine_table = StoredTable(
        spark, f"{tmp_path}/{quarantine}", "line_id long, event_id long"
    )
    with stop_at(target_table), pytest.raises(SimulatedCrash):
        job(spark, odd, str(tmp_path))
    assert_same_rows(target_table.read().select("_id"), original_df.select("_id"))

    snapshots = []
    for _ in range(2):
        job(spark, odd, str(tmp_path))
        snapshots.append(target_table.read().selectExpr("to_json(struct(*))").toArrow())
    assert_same_rows(*snapshots)
    assert target_table.read().count() != original_df.count()
    assert (
        0
        < quarantine_table.read().count()
        == quarantine_table.read().distinct().count()
    )
