"""Tests for grouped statistics, sketches and ML models."""

from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, load_rows, table, write_tables
from wearline.operators import aggregates, clipping, grouped, sketches
from wearline.operators.clipping import sigma_clip
from wearline.operators.correlation import correlate
from wearline.operators.fitting import evaluate_polynomial, fit_polynomials
from wearline.operators.survival import estimate_survival_curves
from wearline.queries.aggregates import approx_active_vehicles, approx_wear_quantiles
from wearline.queries.reports import learn_damage_curves, learn_trip_wear


def test_ungrouped_correlations_match_reference_implementations(spark, either_way):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"x": rng.integers(0, 40, 150) / 2})
    pdf["y"] = pdf.x // 3 + rng.integers(0, 25, 150)
    signs = np.sign([(a - b) for a, b in combinations(pdf.to_numpy(), 2)])
    kendall = signs.prod(axis=1).sum() / np.sqrt(np.abs(signs).sum(axis=0).prod())
    pearson, spearman = (pdf.corr(method).x.y for method in ("pearson", "spearman"))
    expected = (150, pdf.cov().x.y, pearson, spearman, kendall)
    assert_same_rows(correlate(spark.createDataFrame(pdf), [], "x", "y"), [expected])


def test_weighted_polynomial_fits_match_numpy_up_to_degree_three(spark, either_way):
    rng = np.random.default_rng(6)
    x = 5e5 + 90 * rng.random(40)
    y = rng.normal(size=40)
    w = 1 + rng.random(40)
    df = spark.createDataFrame(pd.DataFrame({"key": 1, "x": x, "y": y, "w": w}))
    fits = fit_polynomials(df, ["key"], "x", "y", max_degree=3, unit=10, weight="w")
    fits = fits.withColumn(
        "at_two", evaluate_polynomial("coefficients", lit(2))
    ).collect()
    assert sorted(fit.degree for fit in fits) == [1, 2, 3]
    for fit in fits:
        expected = np.polyfit((x - fit.centre) / 10, y, fit.degree, w=np.sqrt(w))
        assert fit.coefficients == pytest.approx(expected[::-1], abs=1e-9)
        assert fit.at_two == pytest.approx(np.polyval(expected, 2))


def test_aggregates_return_null_with_too_few_values(spark):
    df = table(
        spark, "k int, v double", [(1, None), (2, 3.0), (None, 2.0), (None, 4.0)]
    )
    result = grouped.group_by(df, ["k"], drop_missing=False).agg(
        aggregates.total("v", min_count=1),
        aggregates.product("v", min_count=2),
        aggregates.variance("v", ddof=0),
    )
    assert_same_rows(
        result, [(1, None, None, None), (2, 3.0, None, 0.0), (None, 6.0, 8.0, 1.0)]
    )


def test_sigma_clip_removes_outliers_iteratively(spark):
    rows = [("a", 0.1)] * 30 + [("a", 10.0**n) for n in (2, 4, 6)] + [("b", 7.0)]
    result = sigma_clip(table(spark, "k string, v double", rows), "k", "v")
    assert_same_rows(result, [("a", 33, 30, 3, 0.1, 0.0), ("b", 1, 1, 0, 7.0, None)])


def test_sigma_clip_handles_group_count_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(clipping, "MAX_BROADCAST_GROUPS", 100)
    df = spark.range(12 * 10_001).selectExpr(
        "id DIV 12 AS k", "IF(id % 12 = 0, 50d, 1d) AS v"
    )
    result = sigma_clip(df, "k", "v").drop("k")
    assert_same_rows(
        result.groupBy(result.columns).count(), [(12, 11, 1, 1.0, 0.0, 10_001)]
    )


@pytest.fixture(params=["typical", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_stay_within_rank_error_bound(spark, folder):
    trips = pd.DataFrame(load_rows(folder, "trips"))
    valid_trips = trips[np.isfinite(trips.wear)]
    wear_by_month = dict(
        list(valid_trips.wear.groupby(valid_trips.started_at.dt.strftime("%Y-%m-01")))
    )
    estimates = approx_wear_quantiles(spark, folder).collect()
    assert len(estimates) == 3 * len(wear_by_month)
    for month, pct, count, estimate in estimates:
        wear = wear_by_month[str(month)]
        rank_tolerance = 0.002 * count + 1
        assert count == len(wear) and estimate in set(wear)
        assert (wear < estimate).sum() + 1 - rank_tolerance <= count * pct / 100
        assert count * pct / 100 <= (wear <= estimate).sum() + rank_tolerance


def test_approx_active_vehicles_is_exact_for_small_fleet(spark, folder):
    trips = pd.DataFrame(load_rows(folder, "trips"))
    days = trips.started_at.dt.date
    expected = [
        (
            day,
            len(ids),
            ids.nunique(),
            trips.vehicle_id[days.between(start, day)].nunique(),
        )
        for day, ids in trips.vehicle_id.groupby(days)
        for start in [day - timedelta(29)]
    ]
    assert_same_rows(approx_active_vehicles(spark, folder), expected)


def test_distinct_estimates_above_sketch_size_ignore_duplicates(spark):
    df = spark.range(300_000).selectExpr("DATE '2024-01-01' + int(id % 3) AS day", "id")
    baseline = sorted(
        sketches.trailing_distinct(df, "day", "id", days=2).drop("row_count").collect()
    )
    assert [row.trailing_distinct for row in baseline] == pytest.approx(
        [1e5, 2e5, 2e5], rel=0.03
    )
    result = sketches.trailing_distinct(
        df.union(df.repartition(5)), "day", "id", days=2
    )
    assert_same_rows(result.drop("row_count"), baseline)


def test_trip_wear_model_outperforms_baseline_on_holdout_trips(spark, typical):
    trips = pd.DataFrame(load_rows(typical, "trips")).set_index("trip_id")
    trips = trips[np.isfinite(trips.distance_km) & (trips.distance_km > 0)]
    train = trips[(trips.started_at < "2024-03-01") & np.isfinite(trips.wear)]
    result = learn_trip_wear(spark, typical).toPandas().set_index("trip_id")
    baseline = trips.distance_km * train.wear.sum() / train.distance_km.sum()
    assert set(result.index) == set(trips.index[trips.started_at >= "2024-03-01"])
    mean_abs_errors = [
        (y_pred - result.actual_wear).abs().mean()
        for y_pred in (result.predicted_wear, baseline)
    ]
    assert mean_abs_errors[0] < 0.5 * mean_abs_errors[1]


def test_trip_wear_model_handles_edge_cases_without_label_leakage(spark, odd, tmp_path):
    trips = load_rows(odd, "trips")
    masked = [
        {**t, "wear": None} if t["started_at"] >= datetime(2024, 3, 1) else t
        for t in trips
    ]
    predicted = learn_trip_wear(spark, odd).drop("actual_wear").toPandas()
    assert (
        len(predicted)
        and predicted.predicted_wear.between(0, np.inf, inclusive="left").all()
    )
    masked_result = learn_trip_wear(spark, write_tables(tmp_path, trips=masked))
    assert_same_rows(masked_result.drop("actual_wear"), predicted)


def test_damage_model_outperforms_linear_baseline_on_holdout_readings(spark, typical):
    result = learn_damage_curves(spark, typical).toPandas()
    abs_errors = (
        result[["predicted_damage", "line_damage"]]
        .sub(result.actual_damage, axis=0)
        .abs()
    )
    assert len(result) > 1000
    assert abs_errors.predicted_damage.median() < 0.6 * abs_errors.line_damage.median()


def test_damage_model_scores_exactly_the_readings_beyond_series_max_mileage(spark, odd):
    linear_fits = {}
    for document in load_rows(odd, "component_damages"):
        for type_id in set(document["damages_types"] or []) - {None}:
            curve = (dict(document["damages"] or []).get(str(type_id)) or {}).get(
                "damage"
            ) or []
            points = np.array(
                list(zip(document["mileages"] or [], curve)), float
            ).reshape(-1, 2)
            km, damage = points[np.isfinite(points).all(axis=1)].T
            if len(set(km)) > 1:
                linear_fits[document["_id"], type_id] = km.max(), np.poly1d(
                    np.polyfit(km, damage, 1)
                )
    expected = {}
    for reading in load_rows(odd, "damage_readings"):
        max_km, linear_fit = linear_fits.get(
            (reading["damage_id"], reading["damage_type_id"]), (np.inf, None)
        )
        if reading["mileage"] is not None and max_km < reading["mileage"] < np.inf:
            expected[reading["reading_id"]] = float(linear_fit(reading["mileage"]))

    result = learn_damage_curves(spark, odd).toPandas()
    assert_same_rows(result[["reading_id", "line_damage"]], expected.items())
    assert (
        expected and result.predicted_damage.between(0, np.inf, inclusive="left").all()
    )


def test_survival_curves_account_for_right_censoring(spark, either_way):
    observations = [
        (1, True),
        (2, False),
        (3, True),
        (3, True),
        (3, False),
        (4, None),
        (5, True),
    ]
    rows = [("few", km, failed) for km, failed in [*observations, (None, True)]]
    rows += [("many", km, True) for km in range(1, 51)]
    units_df = table(spark, "kind string, km double, failed boolean", rows)
    expected = [(1.0, 7, 1, 0, 6 / 7), (2.0, 6, 0, 1, 6 / 7), (3.0, 5, 2, 1, 18 / 35)]
    expected += [(4.0, 2, 0, 1, 18 / 35), (5.0, 1, 1, 0, 0.0)]
    assert_same_rows(
        estimate_survival_curves(units_df, ["kind"], "km", "failed"),
        [("few", *row) for row in expected]
        + [("many", float(km), 51 - km, 1, 0, 1 - km / 50) for km in range(1, 51)],
    )
