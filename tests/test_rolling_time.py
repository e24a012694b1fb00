"""Rolling time windows: one shuffle per row per tile, consistent on ties, nulls and hot keys."""

from datetime import datetime, timedelta

import pytest

from tests.support import assert_same_rows, table
from wearline.operators import skew
from wearline.operators.rolling import rolling_time

SUMS = {closed: ("sum", closed) for closed in ("right", "both", "left", "neither")}
DAY = timedelta(days=1)


def count_shuffled_rows(df) -> list[int]:
    """Run the query and return the number of records written by each shuffle exchange."""

    def collect_shuffle_counts(node) -> list[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return collect_shuffle_counts(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return collect_shuffle_counts(node.plan())
        children = (node.children().apply(n) for n in range(node.children().size()))
        child_counts = [
            count for child in children for count in collect_shuffle_counts(child)
        ]
        if node_type == "ShuffleExchangeExec":
            return [
                node.metrics().apply("shuffleRecordsWritten").value(),
                *child_counts,
            ]
        return child_counts

    df.collect()
    return collect_shuffle_counts(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("task_rows", [2_000, skew.TASK_ROWS])
def test_all_boundary_modes_together_shuffle_each_row_twice(
    spark, monkeypatch, task_rows
):
    monkeypatch.setattr(skew, "TASK_ROWS", task_rows)
    ts_expr = "timestampadd(HOUR, id, TIMESTAMP_NTZ '2024-01-01 00:00:00') AS at"
    df = spark.range(10_000).selectExpr(
        "id", "IF(id % 5 = 0, 0, id % 50) AS key", ts_expr, "1 AS x"
    )
    assert count_shuffled_rows(
        rolling_time(df, ["key"], "at", ["id"], "x", DAY, SUMS)
    ) == [20_000]


def test_boundary_modes_handle_ties_nulls_and_duplicates(spark, either_way):
    times = [datetime(1969, 12, 30) + n * DAY / 2 for n in range(6)]
    times += [times[2] + timedelta(microseconds=offset) for offset in (-1, 1)] + [None]
    rows = [
        (n, (1, None)[n % 7 == 0], times[n % 9], n if n % 4 else None)
        for n in range(90)
    ]
    rows += [*rows[:9], (90, 2, times[0], None)]

    def compute_expected_sums(index: int) -> list[int | None]:
        row_id, key, ts, _ = rows[index]
        age_value_pairs = [
            (ts - other_ts, x)
            for other_index, (other_id, other_key, other_ts, x) in enumerate(rows)
            if other_key == key
            and None not in (ts, other_ts, x)
            and (other_ts, other_id, other_index) <= (ts, row_id, index)
            and ts - other_ts <= DAY
        ]
        open_bounds = [[DAY], [], [timedelta(0)], [DAY, timedelta(0)]]
        windows = [
            [x for age, x in age_value_pairs if age not in bounds]
            for bounds in open_bounds
        ]
        return [sum(values) if values else None for values in windows]

    df = table(spark, "id long, key int, at timestamp_ntz, x int", rows)
    expected = [(*row, *compute_expected_sums(index)) for index, row in enumerate(rows)]
    assert_same_rows(rolling_time(df, ["key"], "at", ["id"], "x", DAY, SUMS), expected)


def test_empty_input_returns_no_rows(spark):
    df = table(spark, "id long, at timestamp_ntz, x int", [])
    assert rolling_time(df, [], "at", ["id"], "x", DAY, SUMS).collect() == []
