"""Grouped aggregations and statistics for trips and readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    struct,
    to_date,
    trunc,
)

from wearline.functions.missing import finite, is_finite, nan_to_null
from wearline.operators import (
    aggregates,
    binning,
    grouped,
    quantiles,
    ranking,
    sketches,
    tabulate,
)
from wearline.operators.correlation import correlate
from wearline.operators.fitting import fit_polynomials
from wearline.operators.quantiles import INTERPOLATIONS, Quantile
from wearline.operators.skew import lookup_join
from wearline.plans.trips import DRIVING_ORDER, ROAD_TYPES, VEHICLE_KEY, driven_km
from wearline.queries.shared_sql import TRIP_WINDOW_SPEC, CLEAN_TRIPS_SUBQUERY
from wearline.schemas import SERIES_KEY
from wearline.session import materialize
from wearline.sources.files import read_table


def group_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips by vehicle and road type into counts, sums, min/max values and flags."""
    km = finite("distance_km")
    return grouped.group_by(
        read_table(spark, folder, "trips"), ["vehicle_id", "road"]
    ).agg(
        count("*").alias("trip_count"),
        count(km).alias("km_count"),
        aggregates.total(km).alias("km_sum"),
        F.min(km).alias("km_min"),
        F.max(km).alias("km_max"),
        avg(km).alias("km_mean"),
        aggregates.product(1 - finite("wear") / 1e6).alias("life_left"),
        aggregates.any_true("towing").alias("any_towing"),
        aggregates.all_true("towing").alias("all_towing"),
    )


GROUP_AGGREGATE_SQL = f"""
SELECT vehicle_id, road, count(*) AS trip_count, count(km) AS km_count,
       coalesce(sum(km), 0) AS km_sum, min(km) AS km_min, max(km) AS km_max, avg(km) AS km_mean,
       coalesce(product(1 - gauged / 1e6), 1) AS life_left,
       coalesce(bool_or(towing), false) AS any_towing, coalesce(bool_and(towing), true)
           AS all_towing
FROM {CLEAN_TRIPS_SUBQUERY} WHERE road IS NOT NULL GROUP BY ALL
"""


def group_dispersion_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dispersion, skewness and kurtosis of each vehicle's loads."""
    return grouped.compute_dispersion(
        read_table(spark, folder, "trips"), VEHICLE_KEY, "load_kg", prefix="load_"
    )


GROUP_DISPERSION_SHAPE_SQL = """
WITH moments AS (
    SELECT vehicle_id, count(d) AS n, avg(abs(d)) AS m1, avg(d ** 2) AS m2, avg(d ** 3) AS m3,
           avg(d ** 4) AS m4
    FROM (SELECT *, load_kg - avg(load_kg) OVER (PARTITION BY vehicle_id) AS d FROM trips)
    GROUP BY ALL)
SELECT vehicle_id, n AS load_count, if(n > 1, m2 * n / (n - 1), NULL) AS load_var,
       sqrt(load_var) AS load_std, load_std / sqrt(nullif(n, 0)) AS load_sem, m1 AS load_mad,
       CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0
            ELSE m3 / m2 ** 1.5 * sqrt(n * (n - 1)) / (n - 2) END AS load_skew,
       CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0
            ELSE ((n * n - 1) * m4 / m2 ** 2 - 3 * (n - 1) ** 2) / (n - 2) / (n - 3) END
                AS load_kurt
FROM moments
"""


def group_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact trip distance quartiles per vehicle using all five interpolation methods."""
    percentiles = (25, 50, 75)
    specs = {
        f"{m}_{pct}": Quantile(pct / 100, m)
        for pct in percentiles
        for m in INTERPOLATIONS
    }
    trips = read_table(spark, folder, "trips").withColumn("km", finite("distance_km"))
    quartile_structs = [
        struct(
            lit(pct).alias("pct"),
            *[
                col(f"{method}_{pct}").alias(f"km_{method}")
                for method in INTERPOLATIONS
            ],
        )
        for pct in percentiles
    ]
    quartiles = quantiles.quantiles(trips, VEHICLE_KEY, "km", specs)
    return quartiles.select("vehicle_id", inline(array(*quartile_structs)))


GROUP_QUANTILES_SQL = f"""
WITH sorted AS (
    SELECT vehicle_id, list_sort(list(km), 'ASC', 'NULLS LAST') AS v, greatest(count(km), 1) AS n,
           unnest([25, 50, 75]) AS pct
    FROM {CLEAN_TRIPS_SUBQUERY} GROUP BY vehicle_id),
placed AS (
    SELECT *, (n - 1) * pct / 100 AS h, v[floor(h)::INT + 1] AS low, v[ceil(h)::INT + 1] AS high
    FROM sorted)
SELECT vehicle_id, pct, low + (high - low) * (h - floor(h)) AS km_linear, low AS km_lower,
       high AS km_higher, (low + high) / 2 AS km_midpoint,
       v[round_even(h, 0)::INT + 1] AS km_nearest
FROM placed
"""


def group_first_last_nth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's first and last non-missing mileage, and its third and last trips."""
    trips = read_table(spark, folder, "trips").withColumn("km", nan_to_null("mileage"))
    summary = trips.groupBy("vehicle_id").agg(
        aggregates.first("km", DRIVING_ORDER).alias("first_km"),
        aggregates.last("km", DRIVING_ORDER).alias("last_km"),
        aggregates.last(struct("trip_id", "km"), DRIVING_ORDER).alias("final"),
    )
    third_trips = ranking.nth(trips, VEHICLE_KEY, DRIVING_ORDER, 2)
    return summary.join(third_trips, "vehicle_id", "left").selectExpr(
        "vehicle_id",
        "first_km",
        "last_km",
        "trip_id AS third_trip_id",
        "km AS third_km",
        "final.trip_id AS final_trip_id",
        "final.km AS final_km",
    )


GROUP_FIRST_LAST_NTH_SQL = f"""
SELECT vehicle_id, arg_min(km, n) AS first_km, arg_max(km, n) AS last_km,
       max(trip_id) FILTER (n = 3) AS third_trip_id, max(km) FILTER (n = 3) AS third_km,
       arg_max(trip_id, n) AS final_trip_id, arg_max_null(km, n) AS final_km
FROM (SELECT *, if(isnan(mileage), NULL, mileage) AS km, row_number() OVER ({TRIP_WINDOW_SPEC}) AS n
      FROM trips)
GROUP BY ALL
"""


def group_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the open, high, low and close (OHLC) load per vehicle and month."""
    return (
        read_table(spark, folder, "trips")
        .groupBy("vehicle_id", trunc("started_at", "month").alias("month_start"))
        .agg(*aggregates.ohlc("load_kg", DRIVING_ORDER, suffix="_kg"))
    )


GROUP_OHLC_SQL = """
SELECT vehicle_id, date_trunc('month', started_at)::DATE AS month_start,
       arg_min(load_kg, (started_at, trip_id)) AS open_kg, max(load_kg) AS high_kg,
       min(load_kg) AS low_kg, arg_max(load_kg, (started_at, trip_id)) AS close_kg
FROM trips GROUP BY ALL
"""


def group_arg_extreme(spark: SparkSession, folder: str) -> DataFrame:
    """Find the trips with the maximum and minimum wear for each vehicle."""
    wear = finite("wear")
    return (
        read_table(spark, folder, "trips")
        .groupBy("vehicle_id")
        .agg(
            aggregates.arg_max("trip_id", wear, DRIVING_ORDER).alias("max_trip_id"),
            F.max(wear).alias("max_wear"),
            aggregates.arg_min("trip_id", wear, DRIVING_ORDER).alias("min_trip_id"),
            F.min(wear).alias("min_wear"),
        )
    )


GROUP_ARG_EXTREME_SQL = f"""
SELECT vehicle_id,
       first(trip_id ORDER BY wear DESC, started_at, trip_id) FILTER (isfinite(wear))
           AS max_trip_id,
       max(gauged) AS max_wear,
       first(trip_id ORDER BY wear, started_at, trip_id) FILTER (isfinite(wear)) AS min_trip_id,
       min(gauged) AS min_wear
FROM {CLEAN_TRIPS_SUBQUERY} GROUP BY ALL
"""


def group_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact distinct counts of vehicles, driving days and road labels per user."""
    owners = (
        read_table(spark, folder, "vehicles").select("vehicle_id", "user_id").dropna()
    )
    trips = read_table(spark, folder, "trips").select(
        "vehicle_id", "started_at", "road"
    )
    return (
        lookup_join(trips, owners, VEHICLE_KEY, "inner")
        .groupBy("user_id")
        .agg(
            aggregates.distinct_count("vehicle_id").alias("vehicle_count"),
            aggregates.distinct_count(to_date("started_at")).alias("day_count"),
            aggregates.distinct_count("road").alias("road_count"),
            aggregates.distinct_count("road", count_null=True).alias(
                "road_count_with_null"
            ),
        )
    )


GROUP_DISTINCT_SQL = """
SELECT user_id, count(DISTINCT vehicle_id) AS vehicle_count,
       count(DISTINCT started_at::DATE) AS day_count, count(DISTINCT road) AS road_count,
       count(DISTINCT [road]) AS road_count_with_null
FROM trips JOIN vehicles USING (vehicle_id) WHERE user_id IS NOT NULL GROUP BY ALL
"""


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and proportion of each ``harsh_brakes`` value per road type."""
    counts = grouped.value_counts(
        read_table(spark, folder, "trips"), ["road"], "harsh_brakes"
    )
    return counts.selectExpr(
        "road",
        "harsh_brakes",
        "row_count AS trip_count",
        "share AS trip_share",
        "int(frequency_rank) AS frequency_rank",
    )


VALUE_COUNTS_SQL = """
SELECT road, harsh_brakes, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY road) AS trip_share,
       (rank() OVER (PARTITION BY road ORDER BY count(*) DESC))::INT AS frequency_rank
FROM trips WHERE road IS NOT NULL AND harsh_brakes IS NOT NULL GROUP BY road, harsh_brakes
"""


def modes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vehicle's most frequent loads, keeping all ties."""
    load_modes = grouped.compute_modes(
        read_table(spark, folder, "trips"), VEHICLE_KEY, "load_kg"
    )
    return load_modes.withColumnRenamed("row_count", "trip_count")


MODES_SQL = """
SELECT vehicle_id, load_kg, count(*) AS trip_count
FROM trips WHERE load_kg IS NOT NULL GROUP BY vehicle_id, load_kg
QUALIFY rank() OVER (PARTITION BY vehicle_id ORDER BY count(*) DESC) = 1
"""


def group_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, stddev, min, quartiles and max of damage per damage type."""
    readings = read_table(spark, folder, "damage_readings").select(
        "reading_id", "damage_type_id", finite("damage").alias("damage")
    )
    deduplicated = materialize(readings.distinct().drop("reading_id"))
    return quantiles.describe(
        deduplicated, ["damage_type_id"], "damage", prefix="damage_"
    )


GROUP_DESCRIBE_SQL = """
SELECT damage_type_id, count(v) AS damage_count, avg(v) AS damage_mean,
       stddev_samp(v) AS damage_std, min(v) AS damage_min, quantile_cont(v, 0.25) AS damage_p25,
       quantile_cont(v, 0.5) AS damage_p50, quantile_cont(v, 0.75) AS damage_p75,
       max(v) AS damage_max
FROM (SELECT DISTINCT *, if(isfinite(damage), damage, NULL) AS v FROM damage_readings) GROUP BY ALL
"""


def pivot_table_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot mean trip wear by vehicle model and road type, with row and column margins."""
    # Pre-aggregate so that even the vehicle with the most trips adds only a few rows to the join.
    per_vehicle = (
        read_table(spark, folder, "trips")
        .filter(is_finite("wear"))
        .groupBy("vehicle_id", "road")
        .agg(F.sum("wear").alias("wear"), count("*").alias("trips"))
    )
    pivoted = tabulate.pivot_table(
        per_vehicle.join(read_table(spark, folder, "vehicles"), "vehicle_id"),
        index="model",
        column="road",
        values=["wear", "trips"],
        aggregate=lambda wear, trips: F.sum(wear) / F.sum(trips),
        levels=ROAD_TYPES,
        margin="all_roads",
    )
    return pivoted.select("is_total", "model", *ROAD_TYPES, "all_roads")


PIVOT_TABLE_MARGINS_SQL = """
SELECT grouping(model) = 1 AS is_total, coalesce(model, 'All') AS model, {}, avg(wear) AS all_roads
FROM trips JOIN vehicles v USING (vehicle_id)
WHERE isfinite(wear) AND road IN {} AND v.model IS NOT NULL
GROUP BY ROLLUP (v.model) HAVING count(*) > 0
""".format(
    ", ".join(f"avg(wear) FILTER (road = '{road}') AS {road}" for road in ROAD_TYPES),
    ROAD_TYPES,
)


def crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate trips by powertrain and road, with margins and row/column/total shares."""
    per_vehicle = (
        read_table(spark, folder, "trips").groupBy("vehicle_id", "road").count()
    )
    enriched = per_vehicle.join(read_table(spark, folder, "vehicles"), "vehicle_id")
    table = tabulate.crosstab(enriched, "powertrain", "road", weight="count")
    return table.withColumnRenamed("row_count", "trip_count")


CROSSTAB_SQL = """
WITH counted AS (
    SELECT powertrain AS p, road AS r, count(*) AS n
    FROM trips JOIN vehicles USING (vehicle_id) WHERE powertrain IS NOT NULL AND road IS NOT NULL
    GROUP BY CUBE (powertrain, road) HAVING count(*) > 0)
SELECT CASE WHEN a.p IS NULL AND b.r IS NULL THEN 'total' WHEN a.p IS NULL THEN 'column_total'
            WHEN b.r IS NULL THEN 'row_total' ELSE 'cell' END AS cell_kind,
       coalesce(a.p, 'All') AS powertrain, coalesce(b.r, 'All') AS road,
       coalesce(c.n, 0) AS trip_count, trip_count / a.n AS row_share,
       trip_count / b.n AS column_share, trip_count / (SELECT max(n) FROM counted) AS total_share
FROM (SELECT p, n, unnest((SELECT list({r: r, n: n}) FROM counted WHERE p IS NULL)) AS b
      FROM counted WHERE r IS NULL) a
LEFT JOIN counted c ON c.p IS NOT DISTINCT FROM a.p AND c.r IS NOT DISTINCT FROM b.r
"""


def correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between load and harsh braking per road type."""
    trips = read_table(spark, folder, "trips").dropna(subset="road")
    return correlate(trips, ["road"], "load_kg", "harsh_brakes")


CORRELATION_SQL = """
WITH ranked AS (
    SELECT road, load_kg AS x, harsh_brakes AS y,
           rank() OVER (PARTITION BY road ORDER BY x) + count(*) OVER (PARTITION BY road, x) / 2
               AS rx,
           rank() OVER (PARTITION BY road ORDER BY y) + count(*) OVER (PARTITION BY road, y) / 2
               AS ry
    FROM trips WHERE x IS NOT NULL AND y IS NOT NULL),
linear AS (
    SELECT road, count(*) AS n, covar_samp(x, y) AS covariance,
           min(x) < max(x) AND min(y) < max(y) AS varies,
           if(varies, corr(x, y), NULL) AS pearson, if(varies, corr(rx, ry), NULL) AS spearman
    FROM ranked GROUP BY road),
cells AS (SELECT road, x, y, count(*)::DOUBLE AS n FROM ranked GROUP BY ALL),
ordinal AS (
    SELECT road, sum(a.n * b.n * sign(a.x - b.x) * sign(a.y - b.y))
           / sqrt(sum(a.n * b.n) FILTER (a.x <> b.x) * sum(a.n * b.n) FILTER (a.y <> b.y))
               AS kendall
    FROM cells a JOIN cells b USING (road) GROUP BY road)
SELECT road, coalesce(n, 0) AS pair_count, covariance, pearson, spearman, kendall
FROM (SELECT DISTINCT road FROM trips WHERE road IS NOT NULL)
LEFT JOIN linear USING (road) LEFT JOIN ordinal USING (road)
"""


def group_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Keep all trips of vehicles with at least 20 trips and a mean ``harsh_brakes`` above 2."""
    trips = read_table(spark, folder, "trips").select(
        "trip_id", "vehicle_id", "started_at", "harsh_brakes"
    )
    return grouped.filter_groups(
        trips, VEHICLE_KEY, (count("*") >= 20) & (avg("harsh_brakes") > 2)
    )


GROUP_FILTER_SQL = """
SELECT trip_id, vehicle_id, started_at, harsh_brakes
FROM trips WINDOW w AS (PARTITION BY vehicle_id)
QUALIFY count(*) OVER w >= 20 AND avg(harsh_brakes) OVER w > 2
"""


def group_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Add per-vehicle statistics to each trip to standardise and impute loads."""
    trips = read_table(spark, folder, "trips").select(
        "trip_id", "vehicle_id", "load_kg"
    )
    statistics = {
        "vehicle_trips": count("*"),
        "mean_kg": avg("load_kg"),
        "std_kg": aggregates.std("load_kg"),
    }
    return grouped.with_group_statistics(trips, VEHICLE_KEY, statistics).selectExpr(
        "trip_id",
        "vehicle_id",
        "vehicle_trips",
        "mean_kg",
        "ifnull(load_kg, mean_kg) AS filled_kg",
        "try_divide(load_kg - mean_kg, std_kg) AS load_z",
    )


GROUP_TRANSFORM_SQL = """
SELECT trip_id, vehicle_id, count(*) OVER w AS vehicle_trips, avg(load_kg) OVER w AS mean_kg,
       coalesce(load_kg, mean_kg) AS filled_kg,
       if(min(load_kg) OVER w < max(load_kg) OVER w,
          (load_kg - mean_kg) / stddev_samp(load_kg) OVER w, NULL) AS load_z
FROM trips WINDOW w AS (PARTITION BY vehicle_id)
"""


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fleet's load histogram with trip count, distance driven and density per bin."""
    bins = binning.histogram(
        read_table(spark, folder, "trips"), "load_kg", weight=driven_km()
    )
    return bins.withColumnsRenamed({"row_count": "trip_count", "weight_sum": "km_sum"})


HISTOGRAM_SQL = f"""
WITH span AS (
    SELECT count(*) AS n, if(min(load_kg) = max(load_kg), 0.5, 0)::DOUBLE AS pad,
           min(load_kg) - pad AS low, max(load_kg) + pad - low AS width, unnest(range(10)) AS b
    FROM trips WHERE load_kg IS NOT NULL HAVING count(*) > 0)
SELECT b::INT AS bin_no, low + b * width / 10 AS lower_edge,
       low + (b + 1) * width / 10 AS upper_edge, count(trip_id) AS trip_count,
       coalesce(sum(km) FILTER (km > 0), 0) AS km_sum, count(trip_id) / n / (width / 10) AS density
FROM span LEFT JOIN {CLEAN_TRIPS_SUBQUERY}
  ON (load_kg - low) * 10 >= b * width AND ((load_kg - low) * 10 < (b + 1) * width OR b = 9)
GROUP BY b, low, width, n
"""


def group_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit linear and quadratic polynomials to each series' readings to detect accelerating wear."""
    readings = read_table(spark, folder, "damage_readings").drop(
        "read_at", "received_at"
    )
    fits = fit_polynomials(
        materialize(readings.distinct()),
        SERIES_KEY,
        "mileage",
        "damage",
        max_degree=2,
        unit=1000,
    )
    return fits.selectExpr(
        *SERIES_KEY,
        "degree AS fit_degree",
        "point_count",
        "centre AS mean_km",
        *[f"get(coefficients, {power}) AS c{power}" for power in range(3)],
    )


GROUP_CURVE_FIT_SQL = """
WITH centred AS (
    SELECT *, avg(mileage) OVER (PARTITION BY damage_id, damage_type_id) AS mean_km,
           (mileage - mean_km) / 1000 AS x
    FROM (SELECT DISTINCT * FROM damage_readings WHERE isfinite(mileage) AND isfinite(damage))),
bent AS (
    SELECT *, regr_slope(x * x, x) OVER w AS a, avg(x * x) OVER w AS b, x * x - a * x - b AS bend,
           damage - regr_slope(damage, x) OVER w * x AS rest
    FROM centred WINDOW w AS (PARTITION BY damage_id, damage_type_id)
    QUALIFY min(mileage) OVER w < max(mileage) OVER w),
fits AS (
    SELECT damage_id, damage_type_id, count(*) AS n, min(mean_km) AS mean_km, min(a) AS a,
           min(b) AS b, avg(damage) AS level, regr_slope(damage, x) AS slope,
           regr_slope(rest, bend) AS curve, unnest(range(1, least(count(DISTINCT mileage), 3))) AS d
    FROM bent GROUP BY damage_id, damage_type_id)
SELECT damage_id, damage_type_id, d::INT AS fit_degree, n AS point_count, mean_km,
       if(d = 1, level, level - curve * b) AS c0, if(d = 1, slope, slope - curve * a) AS c1,
       if(d = 1, NULL, curve) AS c2
FROM fits
"""


def approx_wear_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fleet's monthly wear percentiles within a rank error of 0.1%."""
    trips = read_table(spark, folder, "trips").select(
        trunc("started_at", "month").alias("month_start"), finite("wear").alias("wear")
    )
    estimates = sketches.approximate_quantiles(
        trips, ["month_start"], "wear", [0.5, 0.9, 0.99]
    )
    return estimates.selectExpr(
        "month_start",
        "int(rint(fraction * 100)) AS pct",
        "value_count AS trip_count",
        "estimate AS wear_estimate",
    )


def approx_active_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of active vehicles per day and over a trailing 30-day window."""
    trips = read_table(spark, folder, "trips").withColumn(
        "on_date", to_date("started_at")
    )
    active_counts = sketches.trailing_distinct(trips, "on_date", "vehicle_id", days=30)
    return active_counts.toDF("on_date", "trip_count", "day_vehicles", "month_vehicles")
