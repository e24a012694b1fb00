"""Tests that the number of rows per task stays bounded as the table grows."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lag, spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    settings,
    table,
)
from wearline.operators import skew
from wearline.operators.blocks import Blocks, count
from wearline.operators.intervals import Interval, join_overlapping
from wearline.operators.quantiles import Quantile
from wearline.operators.time_windows import add_time_window_statistics
from wearline.queries import joins, monitoring


def max_rows_per_task(df: DataFrame) -> int:
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts().max()


def recent(df: DataFrame) -> DataFrame:
    statistics = {"median": Quantile(0.5), "var": "var"}
    return add_time_window_statistics(
        df, ["key"], "at", ["id"], "id", timedelta(30), statistics
    )


def scanned(df: DataFrame) -> DataFrame:
    return Blocks.of(df, ["key"], ["id"]).scan({"place": count()}).rows


def framed(df: DataFrame) -> DataFrame:
    return (
        Blocks.of(df, ["key"], ["id"])
        .frame(lambda w: {"last": lag("id").over(w)}, 1)
        .rows
    )


def make_timestamped_rows(spark, num_rows: int) -> DataFrame:
    timestamp_expr = (
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01 00:00:00') AS at"
    )
    return spark.range(num_rows).selectExpr("id", "id DIV 10 AS key", timestamp_expr)


@pytest.mark.parametrize("step", [recent, scanned, framed])
def test_window_operators_bound_rows_per_task(spark, monkeypatch, step):
    monkeypatch.setattr(skew, "TASK_ROWS", 2_000)
    assert max_rows_per_task(step(make_timestamped_rows(spark, 40_000))) < 3_000


def test_time_window_shuffles_once_and_sorts_once_per_direction(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 2_000)
    plan = explain_plan(recent(make_timestamped_rows(spark, 40_000)), "simple")
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 2)


@pytest.mark.parametrize("block_rows", [50, 2_000, 1_000_000])
def test_wear_baseline_matches_sql_with_small_tasks(
    spark, typical, monkeypatch, block_rows
):
    monkeypatch.setattr(skew, "TASK_ROWS", 3_000)
    with settings(spark, {skew.BLOCK_ROWS_SETTING: block_rows}):
        result = monitoring.wear_baseline(spark, typical)
        assert_matches_sql(result, monitoring.WEAR_BASELINE_SQL, typical)


def test_interval_join_does_not_broadcast_binned_intervals(spark, typical):
    assert "Broadcast" not in explain_plan(
        joins.join_interval_overlap(spark, typical), "simple"
    )


@pytest.mark.parametrize("busy_first", [True, False])
def test_interval_join_splits_skewed_bin_across_tasks(spark, monkeypatch, busy_first):
    monkeypatch.setattr(skew, "TASK_ROWS", 1_000)
    short_df = table(
        spark, "key int, a0 long, a1 long", [(1, n, n + 1) for n in range(20_000)]
    )
    long_df = table(
        spark, "key long, b0 long, b1 long", [(1, 0, 30_000), (None, 0, 30_000)]
    )
    sides = [(short_df, Interval("a0", "a1")), (long_df, Interval("b0", "b1"))]
    tables, intervals = zip(*(sides if busy_first else sides[::-1]))
    joined_df = join_overlapping(*tables, *intervals, by=["key"])
    assert joined_df.dtypes == tables[0].dtypes + tables[1].dtypes[1:]
    assert_same_rows(joined_df.select("a0", "b0"), [(n, 0) for n in range(20_000)])
    assert max_rows_per_task(joined_df) < 5_000
