"""Compare window operators with pandas or brute force, on whole groups and on small blocks."""

from datetime import datetime, timedelta
from math import nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, stddev_samp, udf

from tests.support import assert_same_rows, settings, table
from wearline.functions.periods import AnchoredPeriod, FixedPeriod
from wearline.operators import ranking, resample, running
from wearline.operators.expanding import expanding
from wearline.operators.exponential import Fading, add_ewm_statistics
from wearline.operators.quantiles import INTERPOLATIONS, Quantile
from wearline.operators.rolling import Rows, rolling, rolling_time, triangular_weights
from wearline.operators.running import FillStrategy
from wearline.operators.sort_keys import SortKey, descending
from wearline.operators.time_windows import add_time_window_statistics


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Build groups of 70, 25, 3 and 1 rows sorted by ``n``, with ties, NaNs and one long gap."""
    rng = np.random.default_rng(1)
    key = np.repeat([1, 2, 3, 4], [70, 25, 3, 1])
    x, y = (
        np.where(rng.random(99) < 0.2, nan, rng.integers(-20, 20, 99) / 4) for _ in "xy"
    )
    x[:3] = x[30:42] = x[92:95] = nan
    return pd.DataFrame(
        {"key": key, "n": np.cumsum(rng.integers(1, 9, 99)), "x": x, "y": y}
    )


@pytest.fixture(scope="module")
def rows(spark, frame):
    return spark.createDataFrame(frame.sample(frac=1, random_state=0))


def assign_per_group(frame: pd.DataFrame, **columns) -> pd.DataFrame:
    return pd.concat([group.assign(**columns) for _, group in frame.groupby("key")])


def test_rolling_with_partial_and_centred_windows(rows, frame, either_way):
    partial = Rows(6, min_values=4)
    centred = Rows(4, min_values=1, centred=True)
    statistics = {
        "sum": centred.aggregate(F.sum, "x"),
        "std": partial.aggregate(stddev_samp, "x"),
        "skew": partial.skewness("x"),
        "kurt": partial.kurtosis("x"),
        "high": partial.quantile("x", Quantile(0.3, "higher")),
        "cov": partial.covariance("x", "y"),
        "corr": partial.correlation("x", "y"),
        "rise": Rows(3).apply(lambda values: values[-1] - values[0], "x", "double"),
        "smooth": Rows(4).weighted("x", [1, 2, 3, 4], "mean"),
    }
    expected = assign_per_group(
        frame,
        sum=lambda g: g.x.rolling(4, 1, center=True).sum(),
        std=lambda g: g.x.rolling(6, 4).std(),
        skew=lambda g: g.x.rolling(6, 4).skew(),
        kurt=lambda g: g.x.rolling(6, 4).kurt(),
        high=lambda g: g.x.rolling(6, 4).quantile(0.3, "higher"),
        cov=lambda g: g.x.rolling(6, 4).cov(g.y),
        corr=lambda g: g.x.rolling(6, 4).corr(g.y),
        rise=lambda g: g.x.rolling(3).apply(
            lambda values: values[-1] - values[0], raw=True
        ),
        smooth=lambda g: g.x.rolling(4).apply(
            lambda v: np.average(v, weights=[1, 2, 3, 4])
        ),
    )
    assert_same_rows(rolling(rows, ["key"], ["n"], statistics), expected)


def test_rolling_apply_preserves_null_positions(spark):
    df = table(spark, "n int, x int", [(1, 1), (2, None), (3, 3), (4, None)])
    result = rolling(
        df, [], ["n"], {"seen": Rows(3, min_values=2).apply(repr, "x", "string")}
    )
    assert_same_rows(result.select("n", "seen").dropna(), [(3, "[1, None, 3]")])


@pytest.mark.parametrize("closed", ["right", "left"])
def test_time_window_moments_and_quantiles(rows, frame, either_way, closed):
    statistics = {name: name for name in ("sum", "min", "var", "skew", "kurt", "cov")}
    statistics |= {"median": Quantile(0.5), "high": Quantile(0.8, "nearest")}
    timestamp = expr("TIMESTAMP_NTZ '1969-12-31 23:58' + make_dt_interval(0, 0, 0, n)")
    df = rows.withColumn("at", timestamp)
    duration = timedelta(seconds=90)
    result = add_time_window_statistics(
        df, ["key"], "at", ["n"], "x", duration, statistics, "y", closed
    )

    def compute_expected(row) -> tuple:
        window_rows = frame[
            (frame.key == row.key) & frame.n.between(row.n - 90, row.n, closed)
        ]
        x = window_rows.x.dropna()
        pairs = window_rows.dropna()
        covariance = pairs.x.cov(pairs.y) if len(pairs) > 1 else nan
        aggregates = (
            x.sum(min_count=1),
            x.min(),
            x.var(),
            x.skew(),
            x.kurt(),
            covariance,
        )
        return row.n, *aggregates, x.median(), x.quantile(0.8, "nearest")

    expected = pd.DataFrame(
        map(compute_expected, frame.itertuples()), columns=["n", *statistics]
    )
    assert_same_rows(result.select("n", *statistics), expected)


def test_resampling_with_per_group_midnight_origin_and_fill_limit(
    rows, frame, either_way
):
    timestamp = expr("TIMESTAMP_NTZ '2024-03-20' + make_dt_interval(0, int(n))")
    df = rows.withColumn("at", timestamp).dropna(subset="x")
    anchored_df = df.join(resample.compute_midnight_origins(df, ["key"], "at"), "key")
    keys = ["key", "origin"]
    period = AnchoredPeriod(timedelta(hours=7), "origin")
    methods = ["exact", "pad", "backfill"]
    filled_df = resample.upsample(
        anchored_df, keys, "at", ["n"], "x", period, "", methods, limit=2
    )
    counts_df = resample.downsample(
        anchored_df, keys, "at", period, {"n": count("*")}, {"n": 0}
    )
    result = filled_df.join(
        counts_df.withColumnRenamed("period_start", "grid_at"), [*keys, "grid_at"]
    )

    def resample_with_pandas(key: int, group: pd.DataFrame) -> pd.DataFrame:
        timestamps = pd.Timestamp("2024-03-20") + pd.to_timedelta(group.n, "h")
        resampler = group.x.set_axis(timestamps).resample("7h")
        columns = [
            resampler.asfreq(),
            resampler.ffill(2),
            resampler.bfill(2),
            resampler.count(),
        ]
        return pd.concat(columns, axis=1, keys=[*methods, "n"]).assign(key=key)

    expected = pd.concat(
        [
            resample_with_pandas(*group)
            for group in frame.dropna(subset="x").groupby("key")
        ]
    )
    assert_same_rows(
        result.select(col("grid_at").cast("string"), *methods, "n", "key"),
        expected.rename(str).reset_index(names="at"),
    )


def test_triangular_weights():
    assert triangular_weights(5) == pytest.approx([1 / 3, 2 / 3, 1, 2 / 3, 1 / 3])
    assert triangular_weights(4) == pytest.approx([0.25, 0.75, 0.75, 0.25])


def test_rolling_time_with_all_closed_options(rows, frame, either_way):
    statistics = {"a": ("mean", "right"), "b": ("min", "both"), "c": ("max", "left")}
    statistics["d"] = ("sum", "neither")
    df = rows.withColumn(
        "at", expr("timestampadd(SECOND, n, TIMESTAMP_NTZ '1969-12-31 23:58')")
    )

    def make_pandas_agg(statistic: str, closed: str):
        def aggregate(group: pd.DataFrame) -> np.ndarray:
            series = group.x.set_axis(pd.to_datetime(group.n, unit="s"))
            return series.rolling("60s", closed=closed).agg(statistic).to_numpy()

        return aggregate

    result = rolling_time(
        df, ["key"], "at", ["n"], "x", timedelta(seconds=60), statistics
    )
    expected = assign_per_group(
        frame, **{name: make_pandas_agg(*spec) for name, spec in statistics.items()}
    )
    assert_same_rows(result.drop("at"), expected)


def test_expanding_moments_and_quantiles(spark, rows, frame, either_way):
    basic_stats = ("sum", "min", "var", "skew", "kurt")
    statistics = {name: name for name in (*basic_stats, "cov")}
    statistics |= {
        "low": Quantile(0.1),
        "high": Quantile(0.75, "midpoint"),
        "top": Quantile(1),
    }
    expected = assign_per_group(
        frame,
        **{
            name: lambda g, name=name: g.x.expanding(2).agg(name)
            for name in basic_stats
        },
        cov=lambda g: g.x.expanding(2).cov(g.y),
        low=lambda g: g.x.expanding(2).quantile(0.1),
        high=lambda g: g.x.expanding(2).quantile(0.75, "midpoint"),
        top=lambda g: g.x.expanding(2).max(),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(
            expanding(rows, ["key"], ["n"], "x", statistics, "y", 2), expected
        )


@pytest.mark.parametrize("drift", [0, 0.05])
def test_expanding_median_on_large_group_of_distinct_values(spark, drift):
    values = np.random.default_rng(2).normal(size=3000) + drift * np.arange(3000)
    pdf = pd.DataFrame({"n": range(3000), "x": values})
    result = expanding(
        spark.createDataFrame(pdf), [], ["n"], "x", {"median": Quantile(0.5)}
    )
    assert_same_rows(result, pdf.assign(median=pdf.x.expanding().median()))


def test_expanding_variance_is_numerically_stable(spark):
    df = spark.createDataFrame([(n, 1e12 + n) for n in range(3)], "n long, x double")
    result = expanding(df, [], ["n"], "x", {"var": "var"}).select("n", "var")
    assert_same_rows(result, [(0, None), (1, 0.5), (2, 1.0)])


def test_ewm_variants_match_pandas(rows, frame, either_way):
    statistics = {
        "a": ("var", Fading.half_life(3, adjust=False)),
        "b": ("mean", Fading.centre_of_mass(2, skip_gaps=True)),
        "c": ("std", Fading(0.3, adjust=False, skip_gaps=True)),
        "d": ("cov", Fading.span(9)),
        "e": ("corr", Fading.span(9)),
    }
    expected = assign_per_group(
        frame,
        a=lambda g: (g.x + 0 * g.y).ewm(halflife=3, adjust=False).var(),
        b=lambda g: (g.x + 0 * g.y).ewm(com=2, ignore_na=True).mean(),
        c=lambda g: (g.x + 0 * g.y).ewm(alpha=0.3, adjust=False, ignore_na=True).std(),
        d=lambda g: g.x.ewm(span=9).cov(g.y),
        e=lambda g: g.x.ewm(span=9).corr(g.y),
    )
    assert_same_rows(
        add_ewm_statistics(rows, ["key"], ["n"], "x", statistics, "y"), expected
    )


def test_ewm_handles_weight_underflow_across_long_gap(spark):
    df = spark.range(6000).withColumn(
        "x", expr("CASE id WHEN 0 THEN 1d WHEN 5999 THEN 3 END")
    )
    statistics = {name: (name, Fading.span(10)) for name in ("mean", "var")}
    result = add_ewm_statistics(df, [], ["id"], "x", statistics).where("id >= 5998")
    assert_same_rows(result, [(5998, None, 1.0, None), (5999, 3.0, 3.0, 2.0)])


def test_fill_gaps_with_limit_direction_and_area(rows, frame, either_way):
    strategies = {
        "a": FillStrategy("linear", limit=2, direction="both"),
        "b": FillStrategy("position", direction="backward"),
        "c": FillStrategy("linear", direction="both", area="outside"),
        "d": FillStrategy("previous", limit=5, area="inside"),
        "e": FillStrategy("next"),
    }
    expected = assign_per_group(
        frame.set_index(frame.n.to_numpy()),
        a=lambda g: g.x.interpolate(limit=2, limit_direction="both"),
        b=lambda g: g.x.interpolate("values", limit_direction="backward"),
        c=lambda g: g.x.interpolate(limit_direction="both", limit_area="outside"),
        d=lambda g: g.x.ffill(limit=5, limit_area="inside"),
        e=lambda g: g.x.bfill(),
    )
    assert_same_rows(
        running.fill_gaps(rows, ["key"], ["n"], "x", strategies, position="n"), expected
    )


def test_descending_shift_with_offset_larger_than_block(rows, frame, either_way):
    expected = assign_per_group(
        frame[::-1],
        previous=lambda g: g.x.shift(5, fill_value=-1),
        next=lambda g: g.x.shift(-5),
        change=lambda g: g.x.diff(5),
        relative_change=lambda g: g.x.ffill() / g.x.ffill().shift(5) - 1,
    )
    result = running.shift_and_change(
        rows, ["key"], [descending("n")], "x", 5, before_first=-1.0
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("missing", ["keep", "top"])
def test_descending_ranks(rows, frame, either_way, missing):
    methods = {
        name: name for name in ("first", "max", "average", "dense_pct", "min_pct")
    }
    sort_key = SortKey("x", descending=True, nulls_first=True)

    def make_pandas_rank(name: str):
        method, _, pct = name.partition("_")
        return lambda g: g.x.rank(
            method=method, pct=bool(pct), ascending=False, na_option=missing
        )

    result = ranking.rank(
        rows, ["key"], sort_key, ["n"], methods, rank_missing=missing == "top"
    )
    result = result.withColumns({name: col(name).cast("double") for name in methods})
    assert_same_rows(
        result,
        assign_per_group(frame, **{name: make_pandas_rank(name) for name in methods}),
    )


def test_head_and_negative_nth_above_window_group_limit(spark, rows, frame, either_way):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 1}):
        head_df = ranking.head(rows, ["key"], ["n"], 30, "place").drop("place")
        assert_same_rows(head_df, frame.groupby("key").head(30))
        assert_same_rows(
            ranking.nth(rows, ["key"], ["n"], -2), frame.groupby("key").nth(-2)
        )


def test_quantile_of_sorted_array(spark):
    values = [float(n * n) for n in range(101)]
    cases = [
        (q, method) for q in (0, 0.005, 0.015, 0.333, 1) for method in INTERPOLATIONS
    ]
    df = spark.createDataFrame([(values,)], "v array<double>")
    result = df.select(*[Quantile(*case).of_sorted(col("v")) for case in cases]).first()
    assert list(result) == pytest.approx(
        [np.quantile(values, q, method=method) for q, method in cases]
    )
    assert df.select(Quantile(0.29, "lower").of_sorted(col("v"))).first()[0] == 29**2


def test_downsampling_with_offset_and_right_closed_periods(spark):
    timestamps = [(datetime(2024, 1, 1, 0, minute),) for minute in (5, 6, 15, 44)]
    period = FixedPeriod(timedelta(minutes=10), offset=timedelta(minutes=5))
    counts_df = resample.downsample(
        spark.createDataFrame(timestamps, "at timestamp_ntz"),
        [],
        "at",
        period,
        {"n": count("*")},
        when_empty={"n": 0},
        closed="right",
    )
    expected = [(55, 1), (5, 2), (15, 0), (25, 0), (35, 1)]
    assert_same_rows(counts_df.select(F.minute("period_start"), "n"), expected)


def test_rolling_distinguishes_expressions_with_same_string_representation(spark):
    id_col = col("id")
    double = udf(lambda v: 2 * v, "long")(id_col)
    triple = udf(lambda v: 3 * v, "long")(id_col)
    assert str(double) == str(triple)
    sums = {
        "double": Rows(2).aggregate(F.sum, double),
        "triple": Rows(2).aggregate(F.sum, triple),
    }
    assert_same_rows(
        rolling(spark.range(2), [], ["id"], sums), [(0, None, None), (1, 2, 3)]
    )
