"""Tests that compare join operators with pandas or brute-force results."""

from itertools import product
from math import inf, nan
from random import Random

import pandas as pd
import pytest

from tests.support import assert_same_rows, settings, table
from wearline.errors import CardinalityError
from wearline.operators import filters, sets
from wearline.operators.asof import join_asof
from wearline.operators.intervals import Interval, join_containing, join_overlapping
from wearline.operators.joins import merge, merge_ordered
from wearline.operators.skew import BLOCK_ROWS_SETTING

LEFT = [("a", "1"), ("a", "2"), (None, "3"), ("b", None)]
RIGHT = [("a", "4"), (None, "5"), (None, "6"), ("c", "7")]


@pytest.mark.parametrize("skewed", [None, "left", "right"])
@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_merge_matches_null_and_hot_keys_and_adds_indicator(spark, how, skewed):
    left = LEFT + [("a", "same")] * 12 + [("hot left", str(n)) for n in range(12)]
    right = RIGHT + [(None, "same")] * 12 + [("hot right", str(n)) for n in range(12)]
    spark_dfs = table(spark, "k string, v string", left), table(
        spark, "j string, v string", right
    )
    with settings(spark, {BLOCK_ROWS_SETTING: 2}):
        result = merge(
            *spark_dfs, ["k"], how, right_on=["j"], indicator="side", skewed=skewed
        )
    pandas_dfs = [pd.DataFrame(rows, columns=["k", "v"]) for rows in (left, right)]
    assert result.columns == ["k", "v_x", "v_y", "side"]
    assert_same_rows(result, pd.merge(*pandas_dfs, how, on="k", indicator=True))


def test_merge_raises_on_unexpected_cardinality(spark):
    left = table(spark, "k string, v string", LEFT)
    right = table(spark, "k string", [["a"], [None]])
    assert merge(left, right, ["k"], validate="m:1").count() == 3
    with pytest.raises(CardinalityError, match="is m:1, not 1:m"):
        merge(left, right, ["k"], validate="1:m")


def test_ordered_merge_without_groups(spark):
    left = table(spark, "k int, l int", [(10, 1), (30, None), (50, 3)])
    right = table(spark, "k int, r int", [(20, 1), (30, 2), (40, 3)])
    expected = [(10, 1, None), (20, 1, 1), (30, None, 2), (40, None, 3), (50, 3, 3)]
    assert_same_rows(merge_ordered(left, right, "k"), expected)


@pytest.mark.parametrize(
    "direction, allow_exact",
    [("backward", False), ("forward", False), ("nearest", True)],
)
def test_asof_join_on_numeric_keys(spark, either_way, direction, allow_exact):
    rng = Random(3)
    left = pd.DataFrame({"at": sorted(float(rng.randrange(80)) for _ in range(50))})
    right = pd.DataFrame({"since": sorted(map(float, rng.sample(range(80), 15)))})
    options = {"direction": direction, "tolerance": 3.0}
    spark_dfs = [spark.createDataFrame(pdf) for pdf in (left, right)]
    expected = pd.merge_asof(
        left,
        right,
        left_on="at",
        right_on="since",
        allow_exact_matches=allow_exact,
        **options
    )
    assert_same_rows(
        join_asof(*spark_dfs, "at", "since", allow_exact=allow_exact, **options),
        expected,
    )


def test_asof_join_does_not_match_null_or_nan_keys(spark):
    left = table(spark, "n int, at double", [(1, None), (2, nan), (3, 5.0)])
    right = table(spark, "at double", [[None], [nan], [1.0]])
    result = join_asof(left, right, "at", "at", direction="nearest").select("n", "at_y")
    assert_same_rows(result, [(1, None), (2, None), (3, 1.0)])


def _random_intervals(seed: int) -> list[tuple]:
    rng = Random(seed)
    starts = [float(rng.randint(-70, 70)) for _ in range(60)]
    intervals = [
        (start, start + rng.choice([-1, 0, 1, 1, 8, 9, 64, 300])) for start in starts
    ]
    edge_cases = [
        (-inf, 0.0),
        (5.0, inf),
        (-1e308, 1e308),
        (None, 1.0),
        (1.0, nan),
        (nan, nan),
    ]
    return [(n, *bounds) for n, bounds in enumerate(intervals + edge_cases)]


def _covered_points(start: float | None, end: float | None, closed: str) -> set[float]:
    """Return the multiples of 0.5 in the interval, limited to the range of the test data."""
    if start is None:
        return set()
    closed_endpoints = {
        "left": [start],
        "right": [end],
        "both": [start, end],
        "neither": [],
    }[closed]
    candidates = {n / 2 for n in range(-800, 800) if start <= n / 2 <= end}
    if start == end and closed != "both":
        return set()
    return {
        point
        for point in candidates
        if start < point < end or point in closed_endpoints
    }


@pytest.mark.parametrize(
    "closed", [("right", "left"), ("both", "both"), ("neither", "both")]
)
def test_overlapping_intervals_of_very_different_lengths(spark, closed):
    left = _random_intervals(1)
    right = _random_intervals(2)
    result = join_overlapping(
        table(spark, "a int, a0 double, a1 double", left),
        table(spark, "b int, b0 double, b1 double", right),
        Interval("a0", "a1", closed[0]),
        Interval("b0", "b1", closed[1]),
    )
    coverage = [
        {n: _covered_points(*s, c) for n, *s in rows}
        for rows, c in zip((left, right), closed)
    ]
    expected = [
        (a, b) for a, b in product(*coverage) if coverage[0][a] & coverage[1][b]
    ]
    assert_same_rows(result.select("a", "b"), expected)


def test_points_in_left_closed_intervals(spark):
    intervals = _random_intervals(4)
    points = [n / 2 for n in range(-150, 150)] + [None, nan]
    result = join_containing(
        table(spark, "p double", zip(points)),
        table(spark, "n int, low double, high double", intervals),
        "p",
        Interval("low", "high", "left"),
    )
    expected = [
        (p, n)
        for n, *bounds in intervals
        for p in _covered_points(*bounds, "left") & set(points)
    ]
    assert_same_rows(result.select("p", "n"), expected)


def test_semi_and_anti_joins_are_null_safe(spark):
    left, right = (table(spark, "k string, v string", rows) for rows in (LEFT, RIGHT))
    assert_same_rows(filters.keep_members(left, right, ["k"]), LEFT[:3])
    assert_same_rows(filters.drop_members(left, right, ["k"]), LEFT[3:])


@pytest.mark.parametrize(
    "keep, kept", [("first", [0, 20]), ("last", [19, 20]), ("none", [20])]
)
def test_drop_duplicates_respects_keep_option(spark, either_way, keep, kept):
    df = table(spark, "k int, n int", [(None, n) for n in range(20)] + [(1, 20)])
    assert_same_rows(
        sets.drop_duplicates(df, ["k"], ["n"], keep).select("n"), zip(kept)
    )
