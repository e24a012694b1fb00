"""Tests that streaming results match batch results across input splits, crashes and restarts."""

import os
import random
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    load_rows,
    run_sql,
    settings,
    stop_at,
    write_rows,
    write_tables,
)
from wearline import schemas
from wearline.operators.blocks import BLOCK_COLUMN
from wearline.plans.fleet import FleetSources
from wearline.queries import get_equivalent_sql, streams
from wearline.sources.files import read_table
from wearline.sources.stored import StoredTable
from wearline.streaming import jumps
from wearline.streaming.completion import TaskCompletion
from wearline.streaming.daily_totals import DailyTotals
from wearline.streaming.feeds import Feed, foreach_batch_idempotent, run_available_now
from wearline.streaming.refresh import RefreshStream
from wearline.streaming.results import ResultStream
from wearline.streaming.triggers import DistanceTrigger


class IncrementalFileSource:
    """Simulate a streaming source by writing a table to a landing directory in several files."""

    def __init__(
        self, tables: str, name: str, landing_dir: Path, arrival_col: str
    ) -> None:
        self.name = name
        self.folder = landing_dir / f"{name}.parquet"
        rows = load_rows(tables, name)
        self.rows = sorted(
            rows, key=lambda row: (row[arrival_col], row.get("reading_id", 0))
        )
        self.feed = Feed(str(self.folder), schemas.TABLES[name])

    def first_half(self) -> Feed:
        write_rows(
            self.folder / "1.parquet", self.name, self.rows[: len(self.rows) // 2]
        )
        return self.feed

    def second_half(self, again: int = 0) -> Feed:
        write_rows(
            self.folder / "2.parquet",
            self.name,
            self.rows[len(self.rows) // 2 - again :],
        )
        return self.feed

    def in_parts(self, num_parts: int) -> None:
        for part in range(num_parts):
            start, stop = (
                len(self.rows) * boundary // num_parts for boundary in (part, part + 1)
            )
            write_rows(
                path := self.folder / f"{part}.parquet",
                self.name,
                self.rows[start:stop],
            )
            os.utime(path, (part + 1, part + 1))


def assert_stored_matches_sql(stored_df, sql: str, tables: str) -> None:
    expected = run_sql(sql, tables)
    common_cols = [name for name in expected.column_names if name in stored_df.columns]
    assert_same_rows(stored_df.select(*common_cols), expected.select(common_cols))


# Source tables for each query, mapped to their arrival timestamp column.
FEEDS = {
    streams.stream_resample: {"trips": "received_at"},
    streams.stream_task_completion: {
        "requests": "created_at",
        "task_events": "received_at",
    },
    streams.stream_distance_trigger: {"damage_readings": "received_at"},
}


@pytest.mark.parametrize("tables", ["typical", "odd"])
@pytest.mark.parametrize("query", FEEDS)
def test_incremental_run_matches_full_recompute(
    spark, request, tmp_path, query, tables
):
    input_dir = request.getfixturevalue(tables)
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    sources = [
        IncrementalFileSource(input_dir, name, landing_dir, arrival_col)
        for name, arrival_col in FEEDS[query].items()
    ]
    for source in sources:
        source.first_half()
    initial_count = query(spark, str(landing_dir), output_dir).count()
    for source in sources:
        source.second_half()
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        result = query(spark, str(landing_dir), output_dir)
    assert_matches_sql(result, get_equivalent_sql(query), input_dir)
    assert (
        0
        < initial_count
        < result.count()
        == query(spark, str(landing_dir), output_dir).count()
    )


@pytest.mark.parametrize("query", FEEDS)
def test_results_are_independent_of_micro_batch_boundaries(spark, odd, tmp_path, query):
    for name, arrival_col in FEEDS[query].items():
        IncrementalFileSource(odd, name, tmp_path, arrival_col).in_parts(3)
    real_start = DataStreamWriter.start
    with patch.object(
        DataStreamWriter, "start", autospec=True, side_effect=real_start
    ) as spy:
        result = query(spark, str(tmp_path), str(tmp_path / "out"), max_files=1)
    assert_matches_sql(result, get_equivalent_sql(query), odd)
    assert (spy.call_count, len(list(tmp_path.glob("out/checkpoint/commits/?")))) == (
        1,
        3,
    )


def test_distance_trigger_recovers_per_series_state_after_crash(spark, odd, tmp_path):
    readings = IncrementalFileSource(odd, "damage_readings", tmp_path, "received_at")
    job = DistanceTrigger(spark, str(tmp_path / "job"))
    with stop_at(job.last_firings.table), pytest.raises(StreamingQueryException):
        job.run(readings.first_half())
    job.run(readings.second_half())
    triggers_df = job.triggers.read()
    assert_matches_sql(triggers_df, streams.STREAM_DISTANCE_TRIGGER_SQL, odd)
    assert (
        job.last_firings.read().count() == triggers_df.filter("trigger_no = 1").count()
    )


def test_hot_key_readings_are_pruned_before_single_task_processing(
    spark, odd, tmp_path
):
    def get_max_series_size(df) -> int:
        return max(
            row["count"] for row in df.groupBy(*schemas.SERIES_KEY).count().collect()
        )

    readings_df = read_table(spark, odd, "damage_readings")
    candidates_df = DistanceTrigger(spark, str(tmp_path)).candidates(readings_df)
    assert get_max_series_size(candidates_df) < get_max_series_size(readings_df) / 4


def test_distance_trigger_handles_hot_key_with_increasing_mileage(spark, tmp_path):
    times = [datetime(2024, 1, 1) + timedelta(minutes=n) for n in range(20_000)]
    readings = [
        {"reading_id": n, "damage_id": "hot", "damage_type_id": 1, "mileage": 10.0 * n}
        | dict.fromkeys(["read_at", "received_at"], time)
        for n, time in enumerate(times)
    ]
    input_dir = write_tables(tmp_path, damage_readings=readings[::-1])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 64}):
        triggers_df = streams.stream_distance_trigger(spark, input_dir)
    expected = [(101 * k, 1010.0 * (k - 1), k) for k in range(1, 199)]
    assert_same_rows(
        triggers_df.select("reading_id", "prior_km", "trigger_no"), expected
    )


def test_next_trigger_indices_match_brute_force_search():
    rng = np.random.default_rng(0)
    for count in [*range(1, 20), 64, 333]:
        km = rng.integers(0, 12, count) / 10
        times = rng.integers(0, 12, count).astype("datetime64[us]")
        can_trigger = (km - km[:, None] > 0.3) & (times > times[:, None])
        expected = np.where(can_trigger.any(axis=1), can_trigger.argmax(axis=1), count)
        assert (jumps.find_next_trigger_indices(km, times, 0.3) == expected).all()


@pytest.mark.parametrize("step_km, jitter", [(10, 0), (0.2, 0), (40, 100), (0, 3000)])
def test_blockwise_hot_key_triggers_match_sequential_scan(
    spark, tmp_path, step_km, jitter
):
    """Cover fast and slow mileage growth, with and without timestamp and mileage jitter."""
    rng = random.Random(0)
    start = datetime(2024, 1, 1)
    readings = [
        {
            "reading_id": n,
            "damage_id": "hot" if n % 9 else f"cold {n % 7}",
            "damage_type_id": 1,
        }
        | {"mileage": step_km * n + 10.0 * rng.randint(-jitter, jitter)}
        | {"read_at": start + timedelta(minutes=n + rng.randint(-jitter, jitter))}
        | {"received_at": start + timedelta(minutes=n // 2)}
        for n in range(20_000)
    ]
    expected, states = [], {}
    for reading in readings:
        prior_km, prior_ts, trigger_count = states.get(
            reading["damage_id"], (0.0, datetime.min, 0)
        )
        if reading["mileage"] - prior_km > 1000 and reading["read_at"] > prior_ts:
            states[reading["damage_id"]] = (
                reading["mileage"],
                reading["read_at"],
                trigger_count + 1,
            )
            expected.append((reading["reading_id"], prior_km, trigger_count + 1))

    input_dir = write_tables(tmp_path, damage_readings=readings)
    triggers_df = streams.stream_distance_trigger(spark, input_dir)
    assert_same_rows(
        triggers_df.select("reading_id", "prior_km", "trigger_no"), expected
    )


def test_hot_key_with_increasing_mileage_is_split_across_tasks(spark, tmp_path):
    ts_expr = "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 MINUTE"
    readings_df = spark.range(100_000).selectExpr(
        *[
            "id AS reading_id",
            "'hot' AS damage_id",
            "1L AS damage_type_id",
            "id * 10D AS mileage",
        ],
        *[f"{ts_expr} AS read_at", f"{ts_expr} AS received_at"],
    )
    with patch.object(jumps, "jump_tables", side_effect=jumps.jump_tables) as spy:
        candidates_df = DistanceTrigger(spark, str(tmp_path)).candidates(readings_df)
    assert (
        max(
            row["count"]
            for row in candidates_df.groupBy(BLOCK_COLUMN).count().collect()
        )
        < 100_000 / 10
    )
    jump_tables_df = jumps.jump_tables(*spy.call_args.args)
    assert jump_tables_df.selectExpr("sum(size(jumps))").first()[0] < 100_000 / 20


def test_daily_totals_include_trips_from_late_arriving_files(spark, odd, tmp_path):
    trips = IncrementalFileSource(odd, "trips", tmp_path, "received_at")
    job = DailyTotals(spark, str(tmp_path / "job"))
    job.run(trips.second_half())
    job.run(trips.first_half())
    assert_matches_sql(job.totals.read(), streams.STREAM_RESAMPLE_SQL, odd)


def test_daily_totals_recover_from_crash_between_write_and_checkpoint(
    spark, odd, tmp_path
):
    trips = IncrementalFileSource(odd, "trips", tmp_path, "received_at")
    job = DailyTotals(spark, str(tmp_path / "job"))
    with stop_at(job.totals.table, after=True), pytest.raises(StreamingQueryException):
        job.run(trips.first_half())
    job.run(trips.second_half())
    assert_matches_sql(job.totals.read(), streams.STREAM_RESAMPLE_SQL, odd)


def test_task_outcomes_are_written_incrementally_and_exactly_once(
    spark, typical, tmp_path
):
    requests = IncrementalFileSource(typical, "requests", tmp_path, "created_at")
    events = IncrementalFileSource(typical, "task_events", tmp_path, "received_at")
    job = TaskCompletion(spark, str(tmp_path / "job"))
    with stop_at(job.waiting), pytest.raises(StreamingQueryException):
        job.run(requests.first_half(), events.first_half())
    job.run(requests.second_half(), events.second_half())
    assert job.waiting.read().count() < job.outcomes.read().count() / 10
    with stop_at(job.closing), pytest.raises(SimulatedCrash):
        job.close()
    assert_matches_sql(job.close(), streams.STREAM_TASK_COMPLETION_SQL, typical)


def test_redelivered_documents_do_not_create_duplicate_requests(spark, odd, tmp_path):
    documents = IncrementalFileSource(odd, "component_damages", tmp_path, "_id")
    job = RefreshStream(spark, str(tmp_path / "job"))
    sources = FleetSources.in_folder(odd)
    with stop_at(job.requests, after=True), pytest.raises(StreamingQueryException):
        job.run(documents.first_half(), sources)
    job.run(documents.second_half(again=20), sources)
    assert_stored_matches_sql(job.requests.read(), streams.STREAM_REFRESH_SQL, odd)


def test_backlog_is_processed_in_bounded_micro_batches(spark, odd, tmp_path):
    readings = IncrementalFileSource(odd, "damage_readings", tmp_path, "received_at")
    readings.first_half()
    backlog = replace(readings.second_half(), max_files=1)
    sink = StoredTable(spark, str(tmp_path / "stored"), schemas.READINGS)
    run_available_now(
        foreach_batch_idempotent(backlog.stream(spark), sink.append, sink),
        str(tmp_path),
    )
    assert (sink.write_count(), sink.read().count()) == (2, len(readings.rows))


def test_late_results_do_not_overwrite_newer_results(spark, odd, tmp_path):
    events = IncrementalFileSource(odd, "task_events", tmp_path, "received_at")
    job = ResultStream(spark, str(tmp_path / "job"))
    with stop_at(job.prognoses.table), pytest.raises(StreamingQueryException):
        job.run(events.second_half())
    job.run(events.first_half())
    assert_stored_matches_sql(
        job.prognoses.read().drop("update_date_at"),
        streams.STREAM_MERGE_RESULTS_SQL,
        odd,
    )
    quarantined_df = job.quarantine.read().select("event_id")
    assert 0 < quarantined_df.count() == quarantined_df.distinct().count()
