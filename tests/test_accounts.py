"""Tests that closing an account splits each table in a single scan, with no lost or missed rows."""

from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    passes_over,
    table,
    write_tables,
)
from wearline import schemas
from wearline.plans.accounts import USER_TABLES, close_account
from wearline.queries.upkeep import REMOVE_USER_DATA_SQL
from wearline.sources.files import read_table
from wearline.sources.partitioned import BucketedTable
from wearline.sources.stored import StoredTable

KEY_VALUE_SCHEMA = "k bigint, v int"
ROWS = [(1, 1), (1, 1), (2, 2), (None, 3), (None, 3)]


def test_close_account_scans_once_and_preserves_null_keys_and_duplicates(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in",
        vehicles=[{"vehicle_id": 1, "user_id": 5}, {"vehicle_id": 2}],
        component_type_vehicle=[{"component_type_vehicle_id": 7, "vehicle_id": 1}] * 2,
        component_damages=[{"_id": "d", "component_type_vehicle_id": 7}, {"_id": "e"}],
        damage_exports=[{"line_id": 1}],
        requests=[{"user_id": 5}, {"user_id": 5, "job_id": "a"}, {"job_id": "b"}],
        task_events=[{"job_id": job_id} for job_id in ("a", "a", "b", None)],
        service_visits=[{"visit_id": 1}, {"visit_id": 2, "vehicle_id": 2}],
    )
    tables = {
        n: StoredTable(spark, f"{tmp_path}/{n}", schemas.TABLES[n]) for n in USER_TABLES
    }
    for name in USER_TABLES:
        tables[name].append(read_table(spark, input_dir, name))
    data_dirs = {name: next(Path(tables[name].path).glob("0*")) for name in USER_TABLES}

    with passes_over(spark) as count_scans:
        counts = close_account(5, tables, f"{tmp_path}/hand_over")
    assert {
        name: count_scans(path) for name, path in data_dirs.items()
    } == dict.fromkeys(USER_TABLES, 1)
    assert_matches_sql(counts, REMOVE_USER_DATA_SQL, input_dir)
    assert tables["service_visits"].write_count() == 1

    tables["vehicles"].append(
        read_table(spark, input_dir, "vehicles").fillna({"user_id": 5})
    )
    rerun_df = close_account(5, tables, f"{tmp_path}/hand_over")
    counts = {row[0]: row[1:] for row in rerun_df.collect()}
    assert (counts["vehicles"], counts["service_visits"]) == ((3, 1), (1, 1))


@pytest.mark.parametrize(
    "is_bucketed, condition, moved",
    [
        (False, "k <=> 1", 2),
        (False, "true", 5),
        (False, "false", 0),
        (True, "k <=> 1", 2),
    ],
)
def test_move_out_moves_only_flagged_rows(
    spark, tmp_path, is_bucketed, condition, moved
):
    table_args = spark, f"{tmp_path}/from", KEY_VALUE_SCHEMA
    source = (
        BucketedTable(*table_args, ["k"], 2)
        if is_bucketed
        else StoredTable(*table_args)
    )
    target = StoredTable(spark, f"{tmp_path}/to", KEY_VALUE_SCHEMA)
    source.append(table(spark, KEY_VALUE_SCHEMA, ROWS))

    flagged_df = source.read().selectExpr("*", f"{condition} AS _leaves")
    assert source.move_out(flagged_df, "_leaves", target) == bool(moved)
    assert not list(Path(source.path).glob("_split*"))
    assert target.write_count() == source.write_count() - 1 == bool(moved)
    source.append(table(spark, KEY_VALUE_SCHEMA, [(9, 9)]))
    assert_same_rows(target.read(), ROWS[:moved])
    assert_same_rows(source.read(), [*ROWS[moved:], (9, 9)])


def test_orphaned_staging_dir_is_superseded_by_next_write(spark, tmp_path):
    source = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    source.append(table(spark, KEY_VALUE_SCHEMA, ROWS))
    (orphaned_dir := tmp_path / "_split-0000000001-killed").mkdir()
    assert source.superseded() == []
    source.append(table(spark, KEY_VALUE_SCHEMA, ROWS))
    assert source.superseded() == [str(orphaned_dir)]
