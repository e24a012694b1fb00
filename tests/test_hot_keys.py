"""Tests that hot keys are spread across tasks and query plans scale to large inputs."""

from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    sort_array,
    spark_partition_id,
    struct,
)

from tests.support import assert_same_rows, explain_plan, settings
from wearline.operators import skew
from wearline.operators.blocks import BLOCK_COLUMN, Blocks
from wearline.operators.sort_keys import SortKey, to_sortable_struct
from wearline.plans import selection
from wearline.plans.fleet import FleetSources
from wearline.queries import joins, ordering, scoring, windows

ROWS = 90_000
NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows have a null key."""
    return spark.range(ROWS).withColumn("key", expr("IF(id % 3 = 0, NULL, id % 1000)"))


@pytest.mark.parametrize("keys", [["key"], []])
def test_block_size_stays_below_per_task_share(skewed, keys):
    block_sizes = (
        Blocks.of(skewed, keys, ["id"]).rows.groupBy(*keys, BLOCK_COLUMN).count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] < ROWS / 8


def test_only_hot_keys_are_split_and_blocks_follow_sort_order(skewed):
    pdf = Blocks.of(skewed, ["key"], [SortKey("id", descending=True)]).rows.toPandas()
    assert (pdf[pdf.key.notna()][BLOCK_COLUMN] == 0).all()
    assert pdf[pdf.key.isna()].sort_values("id")[BLOCK_COLUMN].is_monotonic_decreasing


def test_unskewed_data_is_not_split(skewed):
    assert not Blocks.of(skewed.dropna(), ["key"], ["id"]).has_cuts


def test_split_point_count_is_bounded(spark, monkeypatch):
    split_points = skew.find_split_points(spark.range(8_000_000), [], ["id"])
    assert len(split_points.places) < 1.2 * 8 * skew.BLOCKS_PER_PARTITION
    monkeypatch.setattr(skew, "MAX_BLOCKS", 32)
    assert (
        len(skew.find_split_points(spark.range(20_000_000), [], ["id"]).places)
        < 1.2 * 32
    )


def test_udf_input_size_stays_bounded_when_table_grows_tenfold(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BLOCK_ROWS", 2_000)

    def get_max_udf_input_rows(num_rows: int) -> int:
        df = spark.range(num_rows).withColumn(
            "key", expr("IF(id % 3 = 0, -1, id % 1000)")
        )
        sizes_df = Blocks.of(df, ["key"], ["id"]).map_sorted(
            lambda table, _: pa.table({"id": [table.num_rows]}), spark.range(0).schema
        )
        return sizes_df.agg(F.max("id")).first()[0]

    assert (
        get_max_udf_input_rows(1_500_000)
        < 1.25 * get_max_udf_input_rows(150_000)
        < 20_000
    )


def test_hot_vehicle_filter_is_pushed_down(spark, odd):
    assert "EqualTo(vehicle_id,1)" in explain_plan(windows.interpolate(spark, odd))


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = skew.lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        stats_df = joined_df.groupBy(spark_partition_id()).agg(
            count("count"), F.max("count")
        )
        _, partition_sizes, max_key_counts = zip(*stats_df.collect())
    assert (sum(partition_sizes), max(max_key_counts)) == (ROWS, ROWS / 3)
    assert max(partition_sizes) < ROWS / 4


@pytest.mark.parametrize(
    "data_type, values",
    [
        ("string", ["", "a", "a\0", "ab", "b", "é", "😀"]),
        ("long", [-(2**63), -1, 0, 2**63 - 1]),
        ("double", [-inf, -1.5, 0.0, inf, nan]),
        ("decimal(5,2)", [Decimal(-1), Decimal("0.01")]),
        ("boolean", [False, True]),
        ("date", [date(1900, 1, 1), date(2024, 1, 1)]),
        ("timestamp_ntz", [datetime(1900, 1, 1), datetime(2024, 1, 1, 0, 0, 0, 1)]),
        ("timestamp", [datetime(2000, 1, 1), datetime(2024, 1, 1)]),
    ],
)
def test_sortable_struct_sorts_each_type_descending(spark, data_type, values):
    df = spark.createDataFrame(
        list(enumerate([None, *values])), f"n int, v {data_type}"
    )
    sort_struct = to_sortable_struct([SortKey("v", descending=True)], df.schema)
    sorted_ids = df.agg(
        sort_array(collect_list(struct(sort_struct, "n")))["n"]
    ).first()[0]
    assert sorted_ids == list(range(len(values), -1, -1))


def test_selection_pushes_down_user_filter_and_prunes_columns(spark, typical):
    plan = explain_plan(
        selection.due_series(FleetSources.in_folder(typical).load(spark, user_id=5))
    )
    assert "EqualTo(user_id,5)" in plan
    assert "lower_damage" not in plan and "plate" not in plan


@pytest.mark.parametrize("query", [scoring.predict_damage, scoring.evaluate_prognoses])
def test_scoring_uses_no_shuffle_or_python_udf(spark, typical, query):
    plan = explain_plan(query(spark, typical))
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "query",
    [joins.join_asof, windows.interpolate, windows.rolling_rows, ordering.rank_methods],
)
def test_windows_shuffle_once(spark, typical, query):
    with settings(spark, {skew.BLOCK_ROWS_SETTING: 10_000}):
        assert explain_plan(query(spark, typical), "simple").count("Exchange") == 1


@pytest.mark.parametrize(
    "query", [joins.join_interval_overlap, joins.join_point_in_interval]
)
def test_interval_joins_use_equi_joins_on_cells(spark, typical, query):
    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        plan = explain_plan(query(spark, typical), "simple")
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert any("Join" in line and "_cell" in line for line in plan.splitlines())


def test_group_limit_is_applied_before_shuffle(spark, typical):
    assert "row_number(), 5, Partial" in explain_plan(
        ordering.group_head_tail(spark, typical)
    )


def test_results_do_not_depend_on_partitioning(spark, odd):
    expected = windows.rolling_rows(spark, odd).toArrow()
    with settings(
        spark, {**NO_BROADCAST_OR_AQE_CONF, "spark.sql.shuffle.partitions": 3}
    ):
        assert_same_rows(windows.rolling_rows(spark, odd), expected)


def test_due_pairs_scans_documents_once_and_prunes_damage_curves(spark, odd):
    due_df = selection.due_pairs(FleetSources.in_folder(odd).load(spark)).drop(
        "has_data"
    )
    schemas = [
        line
        for line in explain_plan(due_df).splitlines()
        if line.startswith("ReadSchema")
    ]
    assert sum("mileages" in line for line in schemas) == 1
    assert not any("damage:" in line for line in schemas)


def test_aqe_skew_join_splits_hot_vehicle(spark, typical):
    components_df = spark.range(ROWS, numPartitions=8).selectExpr(
        "id", "id % 12 AS kind", "IF(id % 4 > 0, 1, id % 160) AS vehicle"
    )
    fleet = (
        FleetSources.in_folder(typical).load(spark).reading(components=components_df)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        due_df = selection.due_series(fleet)
        assert due_df.collect()
        assert "SortMergeJoin(skew=true) [vehicle_id" in explain_plan(due_df, "simple")


def test_rolling_quantiles_share_one_collect_list(spark, typical):
    with settings(spark, {skew.BLOCK_ROWS_SETTING: 10_000}):
        assert (
            explain_plan(windows.rolling_quantile(spark, typical)).count(
                "collect_list("
            )
            == 1
        )
