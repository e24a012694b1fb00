"""Cumulative and rolling window statistics over each vehicle's trips, and resampling."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, stddev_samp, to_date, try_divide

from wearline.functions import periods
from wearline.functions.missing import finite
from wearline.functions.times import epoch_micros
from wearline.operators import aggregates, blocks, resample, rolling, running
from wearline.operators import expanding as expanding_windows
from wearline.operators.exponential import Fading, add_ewm_statistics
from wearline.operators.quantiles import Quantile
from wearline.operators.reshape import concat
from wearline.operators.rolling import RollingStatistic, Rows
from wearline.operators.running import FillStrategy
from wearline.plans.trips import ARRIVAL_ORDER, DRIVING_ORDER, VEHICLE_KEY
from wearline.queries.shared_sql import TRIP_WINDOW_SPEC, CLEAN_TRIPS_SUBQUERY
from wearline.schemas import SERIES_KEY
from wearline.sources.files import read_table


def _read_trips(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "trips").select(
        "trip_id", "vehicle_id", "started_at", *columns
    )


def _compute_window_statistics(
    trips: DataFrame, statistics: Mapping[str, RollingStatistic]
) -> DataFrame:
    rolling_df = rolling.rolling(trips, VEHICLE_KEY, DRIVING_ORDER, statistics)
    return rolling_df.select("trip_id", "vehicle_id", *statistics)


def cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative wear, remaining life and running min/max load per vehicle."""
    wear = finite("wear")
    aggregations = {
        "wear_sum": blocks.total(wear),
        "life_left": blocks.product(1 - wear / 1e6),
        "min_load_kg": blocks.least("load_kg"),
        "max_load_kg": blocks.greatest("load_kg"),
    }
    trips = _read_trips(spark, folder, "wear", "load_kg")
    cumulative_df = running.cumulative(trips, VEHICLE_KEY, DRIVING_ORDER, aggregations)
    return cumulative_df.select("trip_id", "vehicle_id", *aggregations)


CUMULATIVE_SQL = f"""
SELECT trip_id, vehicle_id, if(gauged IS NULL, NULL, sum(gauged) OVER w) AS wear_sum,
       if(gauged IS NULL, NULL, product(1 - gauged / 1e6) OVER w) AS life_left,
       if(load_kg IS NULL, NULL, min(load_kg) OVER w) AS min_load_kg,
       if(load_kg IS NULL, NULL, max(load_kg) OVER w) AS max_load_kg
FROM {CLEAN_TRIPS_SUBQUERY} WINDOW w AS ({TRIP_WINDOW_SPEC})
"""


def shift_and_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lag, lead, difference and relative change of each trip's load."""
    trips = _read_trips(spark, folder, "load_kg")
    shifted = running.shift_and_change(
        trips, VEHICLE_KEY, DRIVING_ORDER, "load_kg", after_last=0
    )
    return shifted.selectExpr(
        "trip_id",
        "vehicle_id",
        *[f"`{name}` AS {name}_kg" for name in ("previous", "next", "change")],
        "relative_change",
    )


SHIFT_AND_CHANGE_SQL = f"""
SELECT trip_id, vehicle_id, previous_kg, next_kg, load_kg::BIGINT - previous_kg AS change_kg,
       CASE WHEN earlier <> 0 THEN filled / earlier - 1
            WHEN earlier = 0 AND filled <> 0 THEN filled * 'inf'::DOUBLE END AS relative_change
FROM (SELECT *, lag(load_kg) OVER w AS previous_kg, lead(load_kg, 1, 0) OVER w AS next_kg,
             last_value(load_kg IGNORE NULLS) OVER w AS filled,
             lag(load_kg IGNORE NULLS) OVER w AS earlier
      FROM trips WINDOW w AS ({TRIP_WINDOW_SPEC}))
"""


def fill_directional(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing mileage per vehicle: forward without a limit, and up to 3 rows either way."""
    strategies = {
        "km_forward": FillStrategy("previous"),
        "km_forward_3": FillStrategy("previous", limit=3),
        "km_backward_3": FillStrategy("next", limit=3),
    }
    trips = _read_trips(spark, folder, "mileage")
    filled = running.fill_gaps(trips, VEHICLE_KEY, DRIVING_ORDER, "mileage", strategies)
    return filled.select("trip_id", "vehicle_id", *strategies)


FILL_DIRECTIONAL_SQL = f"""
SELECT trip_id, vehicle_id, last_value(km IGNORE NULLS) OVER w AS km_forward,
       last_value(km IGNORE NULLS) OVER (w ROWS 3 PRECEDING) AS km_forward_3,
       first_value(km IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
           AS km_backward_3
FROM (SELECT *, if(isnan(mileage), NULL, mileage) AS km FROM trips) WINDOW w AS ({TRIP_WINDOW_SPEC})
"""


def interpolate(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing mileage using linear, time-based and nearest-neighbour interpolation."""
    strategies = {
        "km_linear": FillStrategy("linear"),
        "km_time": FillStrategy("position"),
        "km_nearest": FillStrategy("nearest"),
    }
    trips = _read_trips(spark, folder, "mileage").withColumn(
        "mileage", finite("mileage")
    )
    filled = running.fill_gaps(
        trips,
        VEHICLE_KEY,
        DRIVING_ORDER,
        "mileage",
        strategies,
        position=epoch_micros("started_at"),
    )
    return filled.select("trip_id", "vehicle_id", *strategies)


INTERPOLATE_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER ({TRIP_WINDOW_SPEC}) AS n, epoch_us(started_at) AS t FROM trips),
known AS (SELECT vehicle_id, n, t, mileage AS km FROM placed WHERE isfinite(mileage))
SELECT trip_id, p.vehicle_id,
       if(b.n > a.n, a.km + (b.km - a.km) * (p.n - a.n) / (b.n - a.n), a.km) AS km_linear,
       if(b.t > a.t, a.km + (b.km - a.km) * (p.t - a.t) / (b.t - a.t), a.km) AS km_time,
       CASE WHEN p.t - a.t <= b.t - p.t THEN a.km WHEN a.t < b.t THEN b.km END AS km_nearest
FROM placed p
ASOF LEFT JOIN known a ON p.vehicle_id = a.vehicle_id AND p.n >= a.n
ASOF LEFT JOIN known b ON p.vehicle_id = b.vehicle_id AND p.n <= b.n
"""


def series_regularity(spark: SparkSession, folder: str) -> DataFrame:
    """Check if each vehicle's trip times are unique, monotonic by arrival and evenly spaced."""
    trips = _read_trips(spark, folder, "received_at")
    regularity = running.describe_regularity(
        trips, VEHICLE_KEY, "started_at", ARRIVAL_ORDER
    )
    return regularity.withColumnRenamed("row_count", "trip_count")


SERIES_REGULARITY_SQL = f"""
SELECT vehicle_id, count(*) AS trip_count, count(DISTINCT started_at) = count(*) AS is_unique,
       list(started_at ORDER BY received_at, trip_id) = list_sort(list(started_at)) AS is_monotonic,
       if(count(*) > 2 AND count(DISTINCT gap) = 1 AND min(gap) > 0, min(gap), NULL) AS step_micros
FROM (SELECT *, epoch_us(started_at) - lag(epoch_us(started_at)) OVER ({TRIP_WINDOW_SPEC}) AS gap
      FROM trips)
GROUP BY vehicle_id
"""


def rolling_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling load statistics over each vehicle's last five trips, and a centred mean."""
    window = Rows(5)
    statistics = {
        "load_count": window.count("load_kg"),
        "load_sum": window.aggregate(F.sum, "load_kg"),
        "load_mean": window.aggregate(avg, "load_kg"),
        "load_min": window.aggregate(F.min, "load_kg"),
        "load_max": window.aggregate(F.max, "load_kg"),
        "load_std": window.aggregate(stddev_samp, "load_kg"),
        "load_skew": window.skewness("load_kg"),
        "load_kurt": window.kurtosis("load_kg"),
        "centred_mean": Rows(5, centred=True).aggregate(avg, "load_kg"),
    }
    return _compute_window_statistics(_read_trips(spark, folder, "load_kg"), statistics)


ROLLING_ROWS_SQL = f"""
WITH listed AS (
    SELECT *, list(load_kg) OVER (w ROWS 4 PRECEDING) AS recent,
           list(load_kg) OVER (w ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS near,
           if(list_count(recent) = 5, recent, NULL) AS v, list_avg(v) AS mean
    FROM trips WINDOW w AS ({TRIP_WINDOW_SPEC})),
centred AS (
    SELECT *, if(list_unique(v) > 1, list_transform(v, lambda x: x - mean), NULL) AS d FROM listed)
SELECT trip_id, vehicle_id, list_count(recent)::INT AS load_count, list_sum(v)::BIGINT AS load_sum,
       mean AS load_mean, list_min(v) AS load_min, list_max(v) AS load_max,
       list_stddev_samp(v) AS load_std, list_skewness(d) AS load_skew, list_kurtosis(d)
           AS load_kurt,
       if(list_count(near) = 5, list_avg(near), NULL) AS centred_mean
FROM centred
"""


def rolling_time(spark: SparkSession, folder: str) -> DataFrame:
    """Sum harsh brakes over a trailing 24-hour window for all four open/closed boundary modes."""
    sums = {
        f"brakes_{closed}": ("sum", closed)
        for closed in ("right", "both", "left", "neither")
    }
    trips = _read_trips(spark, folder, "harsh_brakes")
    rolling_df = rolling.rolling_time(
        trips,
        VEHICLE_KEY,
        "started_at",
        ["trip_id"],
        "harsh_brakes",
        timedelta(hours=24),
        sums,
    )
    return rolling_df.select("trip_id", "vehicle_id", *sums)


ROLLING_TIME_SQL = """
SELECT trip_id, vehicle_id, (sum(brakes) FILTER (age < 86400e6))::BIGINT AS brakes_right,
       sum(brakes)::BIGINT AS brakes_both, (sum(brakes) FILTER (age > 0))::BIGINT AS brakes_left,
       (sum(brakes) FILTER (age > 0 AND age < 86400e6))::BIGINT AS brakes_neither
FROM (SELECT t.trip_id, vehicle_id, e.harsh_brakes AS brakes,
             epoch_us(t.started_at) - epoch_us(e.started_at) AS age
      FROM trips t JOIN trips e USING (vehicle_id)
      WHERE age BETWEEN 0 AND 86400e6 AND (age > 0 OR e.trip_id <= t.trip_id))
GROUP BY ALL
"""


def rolling_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling median and 90th percentile of wear over each vehicle's last ten trips."""
    window = Rows(10, min_values=5)
    wear = finite("wear")
    statistics = {
        "wear_median": window.quantile(wear, Quantile(0.5)),
        "wear_p90": window.quantile(wear, Quantile(0.9)),
    }
    return _compute_window_statistics(_read_trips(spark, folder, "wear"), statistics)


ROLLING_QUANTILE_SQL = f"""
SELECT trip_id, vehicle_id,
       if(count(gauged) OVER w >= 5, quantile_cont(gauged, 0.5) OVER w, NULL) AS wear_median,
       if(count(gauged) OVER w >= 5, quantile_cont(gauged, 0.9) OVER w, NULL) AS wear_p90
FROM {CLEAN_TRIPS_SUBQUERY} WINDOW w AS ({TRIP_WINDOW_SPEC} ROWS 9 PRECEDING)
"""


def rolling_cov_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ten-trip rolling covariance and correlation of load and harsh brakes per vehicle."""
    window = Rows(10, min_values=5)
    columns = ("load_kg", "harsh_brakes")
    statistics = {
        "pair_count": window.pair_count(*columns),
        "covariance": window.covariance(*columns),
        "pearson": window.correlation(*columns),
    }
    return _compute_window_statistics(_read_trips(spark, folder, *columns), statistics)


ROLLING_COV_CORR_SQL = f"""
SELECT trip_id, vehicle_id, n::INT AS pair_count,
       CASE WHEN n >= 5 THEN if(varies, cov, 0) END AS covariance,
       if(n >= 5 AND varies, r, NULL) AS pearson
FROM (SELECT *, count(x) OVER w AS n, covar_samp(x, y) OVER w AS cov, corr(x, y) OVER w AS r,
             min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w AS varies
      FROM (SELECT *, load_kg + 0 * harsh_brakes AS x, harsh_brakes + 0 * load_kg AS y FROM trips)
      WINDOW w AS ({TRIP_WINDOW_SPEC} ROWS 9 PRECEDING))
"""


def rolling_weighted(
    spark: SparkSession, folder: str, weights: list[float] | None = None
) -> DataFrame:
    """Compute weighted rolling load statistics, by default over a five-trip triangular window."""
    weights = weights or rolling.triangular_weights(5)
    statistics = {
        f"weighted_{statistic}": Rows(len(weights)).weighted(
            "load_kg", weights, statistic
        )
        for statistic in ("sum", "mean", "var")
    }
    return _compute_window_statistics(_read_trips(spark, folder, "load_kg"), statistics)


ROLLING_WEIGHTED_SQL = f"""
SELECT trip_id, vehicle_id, list_sum(v) / 3 AS weighted_sum, list_avg(v) AS weighted_mean,
       list_var_pop(v) * 5 / 4 AS weighted_var
FROM (SELECT *, list(load_kg) OVER ({TRIP_WINDOW_SPEC} ROWS 4 PRECEDING) AS recent,
             if(list_count(recent) = 5, list_select(recent, [1, 2, 2, 3, 3, 3, 4, 4, 5]), NULL) AS v
      FROM trips)
"""


def expanding(spark: SparkSession, folder: str) -> DataFrame:
    """Compute expanding-window load statistics over each vehicle's trips."""
    statistics = {
        "load_count": "count",
        "load_mean": "mean",
        "load_median": Quantile(0.5),
        "load_std": "std",
        "pearson": "corr",
    }
    trips = _read_trips(spark, folder, "load_kg", "harsh_brakes")
    expanding_df = expanding_windows.expanding(
        trips, VEHICLE_KEY, DRIVING_ORDER, "load_kg", statistics, other="harsh_brakes"
    )
    return expanding_df.select("trip_id", "vehicle_id", *statistics)


EXPANDING_SQL = f"""
SELECT trip_id, vehicle_id, count(load_kg) OVER w AS load_count, avg(load_kg) OVER w AS load_mean,
       median(load_kg) OVER w AS load_median, stddev_samp(load_kg) OVER w AS load_std,
       if(min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w, corr(x, y) OVER w, NULL)
           AS pearson
FROM (SELECT *, load_kg + 0 * harsh_brakes AS x, harsh_brakes + 0 * load_kg AS y FROM trips)
WINDOW w AS ({TRIP_WINDOW_SPEC})
"""


def exponential_weighting(
    spark: SparkSession, folder: str, span: float = 10
) -> DataFrame:
    """Compute the exponentially weighted moving mean and variance of wear per vehicle."""
    statistics = {
        "wear_mean": ("mean", Fading.span(span)),
        "wear_var": ("var", Fading.span(span)),
        "wear_recursive": ("mean", Fading.span(span, adjust=False, skip_gaps=True)),
    }
    trips = _read_trips(spark, folder, "wear")
    ewm_df = add_ewm_statistics(trips, VEHICLE_KEY, DRIVING_ORDER, "wear", statistics)
    return ewm_df.select("trip_id", "vehicle_id", *statistics)


# Values more than 250 non-null observations back have weights under 1e-21, below double precision.
EXPONENTIAL_WEIGHTING_SQL = f"""
WITH placed AS (
    SELECT trip_id, vehicle_id, gauged, row_number() OVER w AS n, count(gauged) OVER w AS k
    FROM {CLEAN_TRIPS_SUBQUERY} WINDOW w AS ({TRIP_WINDOW_SPEC})),
weighted AS (
    SELECT vehicle_id, t.k, e.gauged AS x, (9 / 11) ** (t.n - e.n) AS w,
           (9 / 11) ** (t.k - e.k) * if(e.k = 1, 1, 2 / 11) AS share,
           sum(w * x) OVER own / sum(w) OVER own AS mean
    FROM placed t JOIN placed e USING (vehicle_id)
    WHERE t.gauged IS NOT NULL AND e.gauged IS NOT NULL AND e.k BETWEEN t.k - 250 AND t.k
    WINDOW own AS (PARTITION BY t.trip_id)),
results AS (
    SELECT vehicle_id, k, min(mean) AS wear_mean,
           if(k > 1, sum(w * (x - mean) ** 2) * sum(w) / (sum(w) ** 2 - sum(w * w)), NULL)
               AS wear_var,
           sum(share * x) AS wear_recursive
    FROM weighted GROUP BY vehicle_id, k)
SELECT trip_id, vehicle_id, wear_mean, wear_var, wear_recursive
FROM placed LEFT JOIN results USING (vehicle_id, k)
"""


def resample_down(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each vehicle's trips to days, weeks and months, including empty periods."""
    km = finite("distance_km")
    # Pre-aggregate by day so that all three frequencies share a single scan of the trips.
    daily_totals = (
        read_table(spark, folder, "trips")
        .groupBy("vehicle_id", to_date("started_at").cast("timestamp_ntz").alias("day"))
        .agg(
            count("*").alias("trips"),
            F.sum(km).alias("km"),
            count(km).alias("measured"),
        )
    )
    statistics = {
        "trip_count": F.sum("trips"),
        "km_sum": aggregates.total("km"),
        "km_mean": try_divide(F.sum("km"), F.sum("measured")),
    }
    defaults = {"trip_count": 0, "km_sum": 0.0}
    frequencies = {"day": periods.DAY, "week": periods.WEEK, "month": periods.MONTH}
    downsampled = {
        name: resample.downsample(
            daily_totals, VEHICLE_KEY, "day", period, statistics, when_empty=defaults
        )
        for name, period in frequencies.items()
    }
    return concat(downsampled, "freq").select(
        "vehicle_id", "freq", to_date("period_end").alias("bucket_date"), *statistics
    )


RESAMPLE_DOWN_SQL = f"""
WITH calendar AS (
    SELECT vehicle_id,
           unnest(generate_series(
               min(started_at::DATE), max(started_at::DATE), INTERVAL 1 DAY))::DATE AS d
    FROM trips GROUP BY vehicle_id),
labelled AS (
    SELECT *, unnest(['day', 'week', 'month']) AS freq,
           unnest([d, d + (7 - isodow(d))::INT, last_day(d)]) AS bucket_date
    FROM calendar)
SELECT c.vehicle_id, freq, bucket_date, count(trip_id) AS trip_count,
       coalesce(sum(km), 0) AS km_sum, avg(km) AS km_mean
FROM labelled c LEFT JOIN {CLEAN_TRIPS_SUBQUERY} t ON c.vehicle_id = t.vehicle_id AND d = started_at::DATE
GROUP BY ALL
"""


def resample_up(spark: SparkSession, folder: str) -> DataFrame:
    """Upsample each damage series to daily frequency by pad, backfill, nearest and linear fill."""
    readings = read_table(spark, folder, "damage_readings").filter(
        finite("damage").isNotNull()
    )
    return resample.upsample(
        readings,
        SERIES_KEY,
        "read_at",
        ["reading_id"],
        "damage",
        periods.DAY,
        prefix="damage_",
    )


RESAMPLE_UP_SQL = """
WITH known AS (
    SELECT damage_id, damage_type_id, read_at, epoch_us(read_at) AS t,
           arg_max(damage, reading_id) AS v
    FROM damage_readings WHERE isfinite(damage) GROUP BY ALL),
grid AS (
    SELECT *, epoch_us(grid_at) AS t FROM (
        SELECT damage_id, damage_type_id,
               unnest(generate_series(min(read_at::DATE), max(read_at::DATE), INTERVAL 1 DAY))
                   AS grid_at
        FROM known GROUP BY damage_id, damage_type_id))
SELECT g.damage_id, g.damage_type_id, grid_at, a.v AS damage_pad, b.v AS damage_backfill,
       if(g.t - a.t < b.t - g.t, a.v, b.v) AS damage_nearest,
       if(b.t > a.t, a.v + (b.v - a.v) * (g.t - a.t) / (b.t - a.t), a.v) AS damage_linear
FROM grid g
ASOF LEFT JOIN known a
  ON g.damage_id = a.damage_id AND g.damage_type_id = a.damage_type_id AND g.t >= a.t
ASOF LEFT JOIN known b
  ON g.damage_id = b.damage_id AND g.damage_type_id = b.damage_type_id AND g.t <= b.t
"""
