"""Tests for file I/O, stored tables, database sources and the CLI."""

import json
import re
from itertools import pairwise, product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    get_parquet_mtimes,
    jobs_started,
    load_rows,
    explain_plan,
    settings,
    table,
)
from wearline import cli, session
from wearline.errors import TableExistsError
from wearline.plans.fleet import FleetSources
from wearline.plans.selection import due_series
from wearline.queries import cleaning, reshaping, storage
from wearline.session import materialize, get_shared_folder
from wearline.sources import files
from wearline.sources.catalog import CatalogTable
from wearline.sources.connector import ConnectorCollection
from wearline.sources.jdbc import JdbcTable
from wearline.sources.sql import run_query
from wearline.sources.stored import KeyedTable, StoredTable

KEY_VALUE_SCHEMA = "k int, v int"


@pytest.fixture
def stored(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)


def test_table_can_be_overwritten_by_query_that_reads_it(spark, stored):
    assert stored.read().isEmpty()
    stored.append(table(spark, "v int, k int", [(2, 1)]))
    snapshot_df = stored.read()
    stored.replace(snapshot_df.withColumn("v", col("v") * 10))
    assert_same_rows(snapshot_df, [(1, 2)])
    assert_same_rows(stored.read(), [(1, 20)])
    assert len(stored.superseded()) == 1
    assert (stored.clear(), stored.read().count(), stored.read().columns) == (
        1,
        0,
        ["k", "v"],
    )


def test_failed_rejected_and_duplicate_writes_leave_table_unchanged(spark, stored):
    df = table(spark, KEY_VALUE_SCHEMA, [(1, 2)])
    stored.append(df, label="first")
    stored.append(df, label="first")
    assert stored.append_new(df, "k").isEmpty()
    with pytest.raises(TableExistsError):
        stored.save(df)
    with pytest.raises(PySparkException):
        stored.replace(spark.range(9).selectExpr("id AS k", "1 / (id - 8) AS v"))
    assert_same_rows(stored.read(), [(1, 2)])


def test_ingestion_is_idempotent_and_updates_write_only_deltas(spark, stored):
    source = [(k, 0) for k in (1, 1, 2, 3, 4, None)]
    stored.take_in(table(spark, KEY_VALUE_SCHEMA, source))
    stored.replace_groups(
        table(spark, KEY_VALUE_SCHEMA, [(1, 1), (2, 1), (2, 2)]), ["k"]
    )
    stored.replace_groups(table(spark, KEY_VALUE_SCHEMA, [(2, 3)]), ["k"])
    stored.take_in(table(spark, KEY_VALUE_SCHEMA, [*source, (1, 0)]))
    expected = [(1, 1), (1, 0), (2, 3), (3, 0), (4, 0)]
    assert_same_rows(stored.read(), [*expected, (None, 0)])
    assert (spark.read.parquet(f"{stored.path}/0*").count(), stored.superseded()) == (
        11,
        [],
    )

    stored.replace_groups(table(spark, KEY_VALUE_SCHEMA, [(None, 4)]), ["k"])
    assert len(stored.superseded()) == 3
    assert_same_rows(
        stored.take_in(table(spark, KEY_VALUE_SCHEMA, source)).read(),
        [*expected, (None, 4)],
    )


def test_keyed_table_compaction_preserves_latest_versions(spark, stored):
    keyed_table = KeyedTable(stored, ["k"], ["v"], compact_after=2)
    row_counts = []
    for rows in ([(1, 5), (2, 5)], [(1, 6)], [(2, 4), (3, 1)], [(3, 0)]):
        keyed_table.upsert(table(spark, KEY_VALUE_SCHEMA, rows))
        row_counts.append(stored.row_count())
    assert_same_rows(keyed_table.read(), [(1, 6), (2, 5), (3, 1)])
    assert row_counts == [2, 3, 3, 4]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "\0", "\ufeff", "é😀", "NULL"]
    texts = [
        "".join(combination)
        for n in (1, 2, 3)
        for combination in product(tokens, repeat=n)
    ]
    rows = [(text, n, text) for n, text in enumerate([*texts, "x\n" * 600_000])]
    schema = "a string, n int, b string"
    files.write_csv(table(spark, schema, rows), str(tmp_path / "csv"))
    assert_same_rows(files.read_csv(spark, str(tmp_path / "csv"), schema), rows)


def test_json_export_writes_valid_json(spark, odd, tmp_path):
    storage.json_io(spark, odd, str(tmp_path))
    arrays = [
        json.loads(path.read_text(), parse_constant=pytest.fail)
        for path in (tmp_path / "array").glob("part-*")
    ]
    assert sum(map(len, arrays)) == len(load_rows(odd, "component_damages"))
    assert list((tmp_path / "lines").glob("part-*.json.gz"))


def test_parquet_export_is_partitioned_by_month(spark, odd, tmp_path):
    months = {
        row.start_month
        for row in storage.parquet_io(spark, odd, str(tmp_path)).collect()
    }
    partitions = {
        path.parent.name for path in tmp_path.glob("trips/*/*.snappy.parquet")
    }
    assert partitions == {f"start_month={month}" for month in months}


def test_side_outputs_are_consistent_with_returned_rows(spark, odd, tmp_path):
    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name))

    trips_df = files.read_table(spark, odd, "trips")
    incomplete_df = cleaning.filter_missing(spark, odd, str(tmp_path))
    assert_same_rows(
        read_output("complete_trips"),
        trips_df.join(incomplete_df, "trip_id", "left_anti"),
    )
    deduped_df = cleaning.deduplicate(spark, odd, str(tmp_path)).filter("keep_first")
    assert_same_rows(
        read_output("unique_trips"), trips_df.join(deduped_df, "trip_id", "left_semi")
    )
    paths = {
        row.column_path
        for row in reshaping.flatten_documents(spark, odd, tmp_path).collect()
    }
    assert set(read_output("flat_documents").columns) == {"_id", *paths}


def test_repeated_exports_write_to_versioned_paths(spark, odd, typical, tmp_path):
    first_df = storage.parquet_io(spark, odd, str(tmp_path))
    storage.parquet_io(spark, typical, str(tmp_path))
    (tmp_path / "trips.3").mkdir()
    latest_path = files.latest_export_path(spark, str(tmp_path), "trips")
    assert spark.read.parquet(latest_path).count() == len(load_rows(typical, "trips"))
    assert sum(row.trip_count for row in first_df.collect()) == len(
        load_rows(odd, "trips")
    )
    assert (
        files.next_export_path(spark, str(tmp_path), "trips") == f"{tmp_path}/trips.4"
    )


def test_run_query_resolves_tables_without_leaking_temp_views(spark):
    query = "WITH big AS (SELECT * FROM pairs WHERE v > :least) SELECT k, '{x}' FROM big -- done"
    result = run_query(
        spark,
        query,
        {"pairs": table(spark, KEY_VALUE_SCHEMA, [(1, 2), (3, 4)])},
        {"least": 2},
    )
    assert_same_rows(result, [(3, "{x}")])
    assert not spark.catalog.tableExists("pairs")


def test_jdbc_reads_in_parallel_and_pushes_filters_down(spark, tmp_path):
    # Derby ships with Spark and runs embedded and in memory, so no server is needed.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    jdbc_table = JdbcTable(
        "jdbc:derby:memory:fleet;create=true", "pairs", split_by="K", connections=3
    )
    jdbc_table.save(table(spark, "K int, V int", [(n, n % 2) for n in range(9)]))
    jdbc_table.save(table(spark, "V int, K int", [(1, 9)]), "append")
    with pytest.raises(PySparkException):
        jdbc_table.save(table(spark, KEY_VALUE_SCHEMA, []))
    filtered_df = jdbc_table.load(spark).filter("V = 1")
    assert_same_rows(filtered_df, [(n, 1) for n in (1, 3, 5, 7, 9)])
    assert "numPartitions=3" in explain_plan(
        filtered_df
    ) and "*EqualTo(V,1)" in explain_plan(filtered_df)


def test_jdbc_writes_rows_exactly_once_despite_task_retries(
    spark, tmp_path, monkeypatch
):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:requests;create=true"
    schema = "job_id string, user_id bigint"
    request_log = JdbcTable(
        url, "requests", {"createTableColumnTypes": "job_id VARCHAR(32)"}
    )
    request_log.save(table(spark, schema, [("earlier", None)]))
    rows = [(f"job {n}", n) for n in range(20)] + [("twice", 1)] * 2
    requests_df = table(spark, schema, rows).repartition(3)
    original_write = JdbcTable._write

    def write_then_crash(self, df, *args):
        original_write(self, df, *args)
        if not df.isEmpty():
            raise SimulatedCrash("on purpose")

    def write_with_simulated_retry(self, df, *args):
        original_write(self, df.filter("user_id < 9"), *args)
        original_write(self, df, *args)

    monkeypatch.setattr(JdbcTable, "_write", write_then_crash)
    with pytest.raises(SimulatedCrash):
        request_log.replace_rows(requests_df)
    assert_same_rows(request_log.load(spark), [("earlier", None)])

    monkeypatch.setattr(JdbcTable, "_write", write_with_simulated_retry)
    request_log.append(requests_df.select("user_id", "job_id"))
    assert_same_rows(request_log.load(spark), [("earlier", None), *rows])
    request_log.replace_rows(requests_df)
    assert_same_rows(request_log.load(spark), rows)
    user_tables = JdbcTable(
        url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    )
    assert_same_rows(user_tables.load(spark), [("REQUESTS",)])


def test_bucketed_catalog_tables_join_without_shuffle(spark, typical, tmp_path):
    unbucketed = FleetSources.in_folder(typical)
    unbucketed.publish(spark, "bucketed", str(tmp_path))

    def count_shuffled_scans(sources: FleetSources) -> int:
        """Count the file scans that feed an exchange before any join."""
        plan = explain_plan(due_series(sources.load(spark)), "simple")
        operators = re.findall(r"Exchange|Join|FileScan", plan)
        return sum(pair == ("Exchange", "FileScan") for pair in pairwise(operators))

    bucketed = FleetSources.in_catalog("bucketed")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (count_shuffled_scans(unbucketed), count_shuffled_scans(bucketed)) == (
            4,
            0,
        )
        assert_same_rows(
            due_series(bucketed.load(spark)), due_series(unbucketed.load(spark))
        )


def test_catalog_table_save_modes_preserve_existing_files(spark, tmp_path):
    catalog_table = CatalogTable("named_pairs")
    output_dir = str(tmp_path)
    catalog_table.save(table(spark, KEY_VALUE_SCHEMA, [(1, 2)]), output_dir, ["k"])
    with pytest.raises(TableExistsError):
        catalog_table.save(table(spark, KEY_VALUE_SCHEMA, []), output_dir)
    catalog_table.save(
        table(spark, "v int, k int", [(4, 3)]), output_dir, if_exists="append"
    )
    original_mtimes = get_parquet_mtimes(output_dir)
    catalog_table.save(
        catalog_table.load(spark, KEY_VALUE_SCHEMA).withColumn("v", -col("v")),
        output_dir,
        ["k"],
        2,
        "replace",
    )
    assert_same_rows(spark.sql("FROM named_pairs SELECT *"), [(1, -2), (3, -4)])
    assert original_mtimes.items() < get_parquet_mtimes(output_dir).items()


def test_skewed_table_is_not_bucketed(spark, tmp_path):
    skewed_df = spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS k")
    CatalogTable("skewed").save(skewed_df, str(tmp_path), ["k"])
    assert "Exchange" in explain_plan(spark.table("skewed").groupBy("k").count())


def test_append_counted_starts_no_extra_spark_jobs(spark, stored):
    df = table(spark, KEY_VALUE_SCHEMA, [(1, 2), (3, None), (5, 6)])
    with jobs_started(spark) as baseline_jobs:
        stored.append(df)
    with jobs_started(spark) as counted_append_jobs:
        result = stored.append_counted(df, "once", large=col("v") > 2)
    assert len(counted_append_jobs) == len(baseline_jobs) and result[1:] == (
        3,
        {"large": 1},
    )
    assert (
        stored.append_counted(df.limit(0), "once", large=col("v") > 2)[1:] == result[1:]
    )
    assert stored.append_counted(df.limit(0)).total == 0


def test_documents_load_from_generic_connector(spark, typical, tmp_path):
    collection = ConnectorCollection("json", {"path": str(tmp_path / "documents")})
    collection.append(files.read_table(spark, typical, "component_damages"))
    fleet = FleetSources.in_folder(typical).load(spark)
    assert_same_rows(due_series(fleet.reading(documents=collection)), due_series(fleet))


def test_materialize_writes_to_checkpoint_dir(spark):
    [path] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cleanup_removes_only_intermediate_results(spark, monkeypatch):
    monkeypatch.setattr(session, "_intermediates", [])
    retained_table = StoredTable(spark, session.new_work_path(spark, "own"), "id long")
    intermediate_df = materialize(spark.range(3, numPartitions=1))
    retained_table.append(intermediate_df)
    session.remove_intermediates(spark)
    assert not Path(urlparse(intermediate_df.inputFiles()[0]).path).parent.exists()
    assert retained_table.row_count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_lists_and_runs_jobs(spark, odd, tmp_path: Path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    cli.main(["list"])
    assert "remaining_life" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "component_series",
            odd,
            "user_id=6",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert {
        row.user_id for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {6}
    with pytest.raises(SystemExit):
        cli.main(["run", "component_series", odd, "colour=red"])
