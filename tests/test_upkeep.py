"""Tests that incremental jobs touch only changed data and recover from a crash at any step."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    get_parquet_mtimes,
    load_rows,
    count_scanned_rows,
    settings,
    stop_at,
    table,
    unreadable,
    write_rows,
    write_tables,
)
from wearline import schemas
from wearline.plans.accounts import USER_TABLES, close_account
from wearline.plans.archive import TripArchive
from wearline.plans.due_list import DueList
from wearline.plans.fleet import FleetSources
from wearline.plans.refresh import RefreshStore
from wearline.plans.trips import deduplicate_trips
from wearline.queries import get_equivalent_sql, streams, tasks, upkeep
from wearline.sources import stored as stored_tables
from wearline.sources.files import FileSource, create_empty_df, read_table
from wearline.sources.folders import Folder
from wearline.sources.partitioned import MAX_FILTER_KEYS, BucketedTable
from wearline.sources.stored import StoredTable
from wearline.streaming.triggers import DistanceTrigger

KEY_VALUE_SCHEMA = "k bigint, v int"
LATER = datetime(2030, 1, 1)


def outside(bucketed: BucketedTable, **key: object) -> dict[Path, int]:
    """Return the mtimes of the Parquet files in every bucket except the one containing ``key``."""
    key_df = bucketed.spark.range(1).withColumns(
        {name: lit(value) for name, value in key.items()}
    )
    bucket_dir = f"bucket={key_df.select(bucketed.partition()).first()[0]}"
    return {
        path: mtime
        for path, mtime in get_parquet_mtimes(bucketed.path).items()
        if bucket_dir not in path.parts
    }


def test_bucket_is_read_updated_and_compacted_independently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "_MOST_WRITES", 4)
    path = str(tmp_path)
    rows = [(k, 0) for k in range(100)]
    BucketedTable(spark, path, KEY_VALUE_SCHEMA, ["k"], buckets=5).append(
        table(spark, KEY_VALUE_SCHEMA, rows)
    )
    bucketed = BucketedTable(spark, path, KEY_VALUE_SCHEMA, ["k"], buckets=99)

    with unreadable(other_mtimes := outside(bucketed, k=7)):
        for v in range(1, 4):
            bucketed.replace_groups(
                table(spark, KEY_VALUE_SCHEMA, [(7, v), (7, -v)]), ["k"]
            )
        assert_same_rows(
            bucketed.look_up(table(spark, "k int", [(7,)])), [(7, 3), (7, -3)]
        )
    assert outside(bucketed, k=7) == other_mtimes and len(bucketed.superseded()) == 4
    assert_same_rows(bucketed.read(), [*rows[:7], (7, 3), (7, -3), *rows[8:]])
    assert (bucketed.bucket_count(), bucketed.clear(), bucketed.row_count()) == (
        5,
        101,
        0,
    )


def test_small_lookup_scans_only_matching_parquet_pages(spark, tmp_path):
    bucketed = BucketedTable(
        spark, str(tmp_path), "k string, v bigint", ["k"], buckets=2
    )
    df = spark.range(200_000).selectExpr("md5(string(id)) AS k", "id AS v")
    with settings(spark, {"parquet.page.row.count.limit": 200}):
        bucketed.append(df)

    small_df = df.filter("v < 25")
    large_df = df.filter(f"v <= {MAX_FILTER_KEYS}")
    assert (
        25 <= count_scanned_rows(bucketed.look_up(small_df.select("k"))) <= 25 * 2 * 300
    )
    for expected in (small_df, large_df, df.filter("v < 0")):
        assert_same_rows(bucketed.look_up(expected.select("k")), expected)


@pytest.mark.parametrize("kind", ["string", "bigint", "double"])
def test_lookup_returns_latest_rows_for_null_and_composite_keys(spark, tmp_path, kind):
    def make_df(rows):
        return table(spark, "k int, part int, v int", rows).withColumn(
            "k", col("k").cast(kind)
        )

    bucketed = BucketedTable(
        spark, str(tmp_path), make_df([]).schema, ["k", "part"], buckets=3
    )
    bucketed.append(
        make_df([(k, part, 0) for k in (None, *range(30)) for part in (None, 1)])
    )
    bucketed.replace_groups(
        make_df([(None, 1, 5), (7, None, 6), (8, 1, 7)]), ["k", "part"]
    )
    for expected in ([(None, 1, 5)], [(None, None, 0), (7, None, 6), (9, 1, 0)]):
        keys_df = make_df([*expected, *expected, (99, 1, 0)]).drop("v")
        assert_same_rows(bucketed.look_up(keys_df), make_df(expected))


def test_file_arriving_during_source_listing_is_not_lost(spark, tmp_path, monkeypatch):
    source = FileSource(str(tmp_path / "source"))
    list_files = Folder.files
    target = StoredTable(spark, str(tmp_path / "copy"), KEY_VALUE_SCHEMA)
    source.append(table(spark, KEY_VALUE_SCHEMA, [(1, 1)]))

    def list_between_appends(folder: Folder) -> list:
        source.append(table(spark, KEY_VALUE_SCHEMA, [(2, 2)]))
        files = list_files(folder)
        source.append(table(spark, KEY_VALUE_SCHEMA, [(3, 3)]))
        return files

    with monkeypatch.context() as patched:
        patched.setattr(Folder, "files", list_between_appends)
        target.take_in(source)
    assert_same_rows(target.take_in(source).read(), [(1, 1), (2, 2), (3, 3)])


def test_ingestion_reads_only_new_source_files(spark, tmp_path):
    source = FileSource(str(tmp_path / "source"))
    target = StoredTable(spark, str(tmp_path / "copy"), KEY_VALUE_SCHEMA)
    source.append(table(spark, KEY_VALUE_SCHEMA, [(1, 1), (2, 2)]))
    target.take_in(source)
    with unreadable(get_parquet_mtimes(tmp_path)):
        assert target.take_in(source).write_count() == 1
        source.append(table(spark, KEY_VALUE_SCHEMA, [(1, 1), (3, 3)]))
        target.take_in(source)
    assert_same_rows(target.read(), [(1, 1), (2, 2), (1, 1), (3, 3)])

    rewritten_rows = [(1, 1), (1, 1), (2, 2), (3, 3), (4, 4)]
    table(spark, KEY_VALUE_SCHEMA, rewritten_rows).write.parquet(
        source.path, mode="overwrite"
    )
    assert_same_rows(target.take_in(source).read(), rewritten_rows)


def one_more_event(folder: str) -> dict:
    job_id = next(
        row["job_id"] for row in load_rows(folder, "requests") if row["job_id"]
    )
    prognosis = load_rows(folder, "prognosis_history")[0]
    series_key = {name: prognosis[name] for name in schemas.SERIES_KEY}
    return series_key | {
        "event_id": 10**12,
        "job_id": job_id,
        "status": "Finished",
        "success": True,
        "predictions": '{"mileage": [5, 6]}',
        "callback_param": json.dumps(series_key | {"update_date_at": f'"{LATER}"'}),
        "event_time": LATER,
    }


def one_more_reading(folder: str) -> dict:
    overrides = {
        "reading_id": 10**12,
        "mileage": 1e9,
        "read_at": LATER,
        "received_at": LATER,
    }
    return load_rows(folder, "damage_readings")[0] | overrides


@pytest.mark.parametrize(
    "query, feed, one_more",
    [
        (tasks.task_status, "task_events", one_more_event),
        (tasks.merge_results, "task_events", one_more_event),
        (streams.stream_distance_trigger, "damage_readings", one_more_reading),
    ],
)
def test_single_key_update_skips_other_buckets(
    spark, typical, tmp_path, query, feed, one_more
):
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    new_row = one_more(typical)
    tables = {
        name: load_rows(typical, name)
        for name in (feed, "requests", "prognosis_history")
    }
    for name, rows in tables.items():
        write_rows(landing_dir / f"{name}.parquet" / "part-1.parquet", name, rows)
    rows_before = query(spark, str(landing_dir), output_dir).collect()

    store = RefreshStore.at(spark, output_dir)
    targets = [store.requests, store.job_states, store.history]
    targets = [
        t
        for t in [*targets, DistanceTrigger(spark, output_dir).last_firings.table]
        if t.write_count()
    ]

    def get_other_bucket_mtimes() -> list[dict]:
        return [outside(t, **{key: new_row[key] for key in t.keys}) for t in targets]

    other_mtimes = get_other_bucket_mtimes()
    with unreadable(
        [
            *get_parquet_mtimes(landing_dir),
            *[path for files in other_mtimes for path in files],
        ]
    ):
        write_rows(landing_dir / f"{feed}.parquet" / "part-2.parquet", feed, [new_row])
        result = query(spark, str(landing_dir), output_dir)
    assert all(other_mtimes) and get_other_bucket_mtimes() == other_mtimes

    tables[feed].append(new_row)
    assert_matches_sql(
        result, get_equivalent_sql(query), write_tables(tmp_path / "all", **tables)
    )
    assert len(set(result.collect()) - set(rows_before)) == 1


@pytest.fixture(scope="module")
def fleet_folder(tmp_path_factory) -> str:
    """Write a fleet of 40 series, each at 500 km, on one vehicle with no owner."""
    documents = [
        {
            "_id": f"d{n}",
            "component_type_vehicle_id": 1,
            "damages_types": [1],
            "mileages": [500],
        }
        for n in range(40)
    ]
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        vehicles=[{"vehicle_id": 1, "updated_at": datetime(2024, 6, 1)}],
        component_type_vehicle=[{"component_type_vehicle_id": 1, "vehicle_id": 1}],
        component_damages=documents,
    )


def readings(spark, day: int, **mileages: float):
    timestamp = datetime(2024, 1, day)
    rows = [
        (day, damage_id, 1, km, 0.1, timestamp, timestamp)
        for damage_id, km in mileages.items()
    ]
    return table(spark, schemas.READINGS, rows * 2)


def test_series_enters_leaves_and_reenters_due_list_incrementally(
    spark, fleet_folder, tmp_path
):
    due_list = DueList(spark, str(tmp_path), buckets=8)
    empty_history = create_empty_df(spark, schemas.HISTORY)
    fleet = FleetSources.in_folder(fleet_folder).load(spark)
    first_batch = readings(spark, 2, d1=1501, d2=1501, d3=1000, unknown=9000)
    assert due_list.run(1, first_batch, empty_history, fleet) == (1, 2, 0, 2)

    log_files = [
        *get_parquet_mtimes(due_list.requests.path),
        *get_parquet_mtimes(due_list.transitions.path),
    ]
    other_mtimes = outside(due_list.state, damage_id="d1", damage_type_id=1)
    with unreadable([*other_mtimes, *log_files]):
        assert due_list.run(2, readings(spark, 1, d1=0), empty_history) == (2, 0, 0, 0)
        assert due_list.run(3, readings(spark, 3, d1=0), empty_history) == (3, 0, 1, 0)
        assert due_list.run(4, readings(spark, 4, d1=1501), empty_history) == (
            4,
            1,
            0,
            1,
        )
    assert outside(due_list.state, damage_id="d1", damage_type_id=1) == other_mtimes

    assert_same_rows(
        due_list.due(), [(damage_id, 1, 0, 1501.0, 0.0) for damage_id in ("d1", "d2")]
    )
    requests = due_list.requests.read()
    assert len({row.job_id for row in requests.collect()}) == 3
    pending_row = ("Pending", False, False, 0, "prognosis")
    assert_same_rows(requests.drop("job_id", "created_at"), [pending_row] * 3)


@pytest.mark.parametrize(
    "name, is_repeated", [("state", True), ("requests", True), ("transitions", False)]
)
def test_crashed_run_is_logged_exactly_once(
    spark, fleet_folder, tmp_path, name, is_repeated
):
    due_list = DueList(spark, str(tmp_path), buckets=2)
    empty_history = create_empty_df(spark, schemas.HISTORY)
    run_args = (
        1,
        readings(spark, 1, d1=2000),
        empty_history,
        FleetSources.in_folder(fleet_folder).load(spark),
    )
    with stop_at(getattr(due_list, name)), pytest.raises(SimulatedCrash):
        due_list.run(*run_args)
    if is_repeated:
        assert due_list.run(*run_args) == (1, 1, 0, 1)
    assert due_list.run(2, readings(spark, 2, d2=3000), empty_history) == (2, 1, 0, 1)
    expected = [
        (1, "d1", 1, "entered", 2000.0, 0.0),
        (2, "d2", 1, "entered", 3000.0, 0.0),
    ]
    assert_same_rows(due_list.transitions.read(), expected)
    assert due_list.requests.row_count() == 2


def test_catch_up_reads_only_new_files_and_applies_fleet_changes(
    spark, fleet_folder, tmp_path
):
    due_list = DueList(spark, str(tmp_path / "list"), buckets=2)
    feed = FileSource(f"{tmp_path}/in")
    sources = FleetSources.in_folder(fleet_folder)
    feed.append(readings(spark, 1, d1=2000))
    assert due_list.catch_up(sources, feed) == (1, 1, 0, 1)
    with unreadable([*get_parquet_mtimes(feed.path), *Path(fleet_folder).iterdir()]):
        feed.append(readings(spark, 2, d2=3000, new=4000))
        assert due_list.catch_up(sources, feed) == (2, 1, 0, 1)

    documents = sources.load(spark).documents.replace("d1", "new")
    assert due_list.catch_up(replace(sources, documents=documents), feed) == (
        3,
        1,
        1,
        1,
    )
    assert_same_rows(due_list.due().select("damage_id"), [("d2",), ("new",)])


def last_written_ids(due_list: DueList):
    return due_list.state.written_as(due_list.state.labels()[-1]).select("damage_id")


def test_fleet_change_rewrites_only_changed_series(spark, fleet_folder, tmp_path):
    due_list = DueList(spark, str(tmp_path), buckets=8)
    feed = readings(spark, 1, d1=2000)
    sources = FleetSources.in_folder(fleet_folder)
    due_list.catch_up(sources, feed)
    other_mtimes = outside(due_list.state, damage_id="d7", damage_type_id=1)

    updates = {"mileages": expr("IF(_id = 'd7', array(1700D), mileages)")}
    updated_sources = replace(
        sources, documents=sources.load(spark).documents.withColumns(updates)
    )
    assert due_list.catch_up(updated_sources, feed) == (2, 1, 0, 1)
    assert_same_rows(last_written_ids(due_list), [("d7",)])
    assert outside(due_list.state, damage_id="d7", damage_type_id=1) == other_mtimes

    mtimes_before = get_parquet_mtimes(due_list.state.path)
    assert due_list.catch_up(updated_sources, feed) == (3, 0, 0, 0)
    assert due_list.run(4, feed, create_empty_df(spark, schemas.HISTORY)) == (
        4,
        0,
        0,
        0,
    )
    assert get_parquet_mtimes(due_list.state.path) == mtimes_before


def test_threshold_change_reevaluates_all_series(spark, fleet_folder, tmp_path):
    sources = FleetSources.in_folder(fleet_folder)
    feed = FileSource(f"{tmp_path}/in")
    feed.append(readings(spark, 1, d1=1500, d2=3000))
    assert DueList(spark, f"{tmp_path}/list", buckets=2).catch_up(sources, feed) == (
        1,
        2,
        0,
        2,
    )
    stricter_due_list = DueList(spark, f"{tmp_path}/list", threshold_km=2000)
    assert stricter_due_list.catch_up(sources, feed) == (2, 0, 1, 0)
    assert_same_rows(last_written_ids(stricter_due_list), [("d1",)])


def test_due_list_matches_full_recompute_after_fleet_changes(spark, odd, tmp_path):
    fleet_tables = ["vehicles", "component_type_vehicle", "component_damages"]
    tables = {
        n: load_rows(odd, n)
        for n in [*fleet_tables, "prognosis_history", "damage_readings"]
    }
    reduced_tables = tables | {
        "vehicles": [row | {"updated_at": LATER} for row in tables["vehicles"][1:]],
        "component_damages": tables["component_damages"][::2],
    }
    for run_no, snapshot in enumerate([tables, reduced_tables, tables]):
        folder = write_tables(tmp_path / f"in-{run_no}", **snapshot)
        due_df = upkeep.update_due_list(spark, folder, str(tmp_path / "out"))
        assert_matches_sql(due_df, upkeep.UPDATE_DUE_LIST_SQL, folder)


def test_late_upload_rewrites_only_its_partition_and_is_idempotent(
    spark, odd, tmp_path
):
    archive = TripArchive(spark, str(tmp_path))
    trips = read_table(spark, odd, "trips")
    archive.load(trips)
    mtimes_before = get_parquet_mtimes(tmp_path)
    january_trips = trips.filter("trip_id < 2")
    late_trips = january_trips.withColumns(
        {
            "ended_at": when(col("trip_id") == 0, col("ended_at")).otherwise(
                expr("started_at + INTERVAL 7 MINUTES")
            ),
            "trip_id": col("trip_id") + 10**6,
        }
    )

    other_month_files = [
        path for path in mtimes_before if "start_month=2024-01" not in path.parts
    ]
    with unreadable(other_month_files):
        with stop_at(archive.trips), pytest.raises(SimulatedCrash):
            archive.load(late_trips)
        assert_same_rows(
            archive.load(late_trips.union(january_trips)), [("2024-01", 1, 1)]
        )
    mtimes_after = get_parquet_mtimes(tmp_path)
    assert {
        path.parts[-3] for path, _ in mtimes_after.items() ^ mtimes_before.items()
    } == {"start_month=2024-01"}

    assert (
        archive.load(trips.union(late_trips)).isEmpty()
        and get_parquet_mtimes(tmp_path) == mtimes_after
    )
    assert_same_rows(
        archive.trips.read(), deduplicate_trips(trips.union(late_trips), keep="last")
    )


def to_json_rows(df):
    return df.selectExpr("to_json(struct(*))")


def test_close_account_recovers_from_crash_and_moves_full_rows_exactly_once(
    spark, odd, tmp_path
):
    output_dir = str(tmp_path)
    export_dir = f"{tmp_path}/hand_over/user-5"
    tables = {
        n: StoredTable(spark, f"{output_dir}/tables/{n}", schemas.TABLES[n])
        for n in USER_TABLES
    }
    for name in USER_TABLES:
        tables[name].append(read_table(spark, odd, name), label="copy")
    with stop_at(tables["component_damages"]), pytest.raises(SimulatedCrash):
        close_account(5, tables, export_dir)
    upkeep.remove_user_data(spark, odd, output_dir)

    mtimes_before = get_parquet_mtimes(output_dir)
    assert_matches_sql(
        upkeep.remove_user_data(spark, odd, output_dir),
        upkeep.REMOVE_USER_DATA_SQL,
        odd,
    )
    assert get_parquet_mtimes(output_dir) == mtimes_before
    for name in ("component_damages", "task_events"):
        exported_df = StoredTable(
            spark, f"{export_dir}/{name}", schemas.TABLES[name]
        ).read()
        assert not exported_df.isEmpty() and len(tables[name].superseded()) == 1
        combined_df = exported_df.union(tables[name].read())
        assert_same_rows(
            to_json_rows(combined_df), to_json_rows(read_table(spark, odd, name))
        )
    with pytest.raises(ValueError, match="another user"):
        close_account(6, tables, export_dir)


def test_remove_user_data_matches_only_exact_top_level_keys_in_valid_json(
    spark, tmp_path
):
    # The truncated and near-match JSON strings are synthetic test data.
    matching = [
        "7",
        '{"$numberInt": "7"}',
        '{"$numberLong": "7"}',
        '8, "component_type_vehicle_id": 7',
    ]
    non_matching = ['"7"', "7.5", "[7]", '{"$numberDouble": "7"}', "7}"]
    non_matching.append('{"component_type_vehicle_id": 7}')
    bodies = [
        f'{{"component_type_vehicle_id": {value}}}' for value in matching + non_matching
    ] + [None]
    callbacks = ['{"damage_id": "d"}', '{"damage_id": "D"}', '{"damage_id": "d"']
    callbacks.append('[{"damage_id": "d"}]')
    folder = write_tables(
        tmp_path,
        vehicles=[{"vehicle_id": 1, "user_id": 5}, {"vehicle_id": 2}],
        component_type_vehicle=[{"component_type_vehicle_id": 7, "vehicle_id": 1}],
        component_damages=[{"_id": "d", "component_type_vehicle_id": 7}],
        damage_exports=[{"line_id": n, "body": body} for n, body in enumerate(bodies)],
        requests=[
            {"user_id": 5},
            {"user_id": 5, "job_id": "a"},
            {"user_id": 6, "job_id": "c"},
        ],
        submissions=[
            {"damage_id": "d", "job_id": "b"},
            {"damage_id": "d ", "job_id": "c"},
        ],
        task_events=[{"job_id": job_id} for job_id in "aabc"]
        + [{"callback_param": c} for c in callbacks],
    )
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": False}):
        counts = {
            row[0]: row[1:] for row in upkeep.remove_user_data(spark, folder).collect()
        }
    assert (counts["damage_exports"], counts["task_events"]) == ((4, 7), (4, 4))
    assert (counts["vehicles"], counts["trips"], len(counts)) == ((1, 1), (0, 0), 11)
