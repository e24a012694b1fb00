"""Sorting, ranking and numbering trips."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from wearline.functions.missing import nan_to_null
from wearline.operators import ranking
from wearline.operators.reshape import concat
from wearline.operators.sort_keys import descending
from wearline.plans.trips import DRIVING_ORDER, VEHICLE_KEY
from wearline.queries.shared_sql import TRIP_WINDOW_SPEC
from wearline.session import materialize
from wearline.sources.files import read_table


def sort_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each trip a global row number, ordered by road and then by descending distance."""
    trips = read_table(spark, folder, "trips").select(
        "trip_id", "road", nan_to_null("distance_km").alias("distance_km")
    )
    return ranking.number_rows(
        trips, [], ["road", descending("distance_km"), "trip_id"], "sort_no"
    )


SORT_MULTI_KEY_SQL = """
SELECT *, row_number() OVER (ORDER BY road NULLS LAST, distance_km DESC NULLS LAST, trip_id)
              AS sort_no
FROM (SELECT trip_id, road, if(isnan(distance_km), NULL, distance_km) AS distance_km FROM trips)
"""


def top_k(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Return the fleet's ``k`` longest and shortest trips under each tie-breaking rule."""
    trips = read_table(spark, folder, "trips").select(
        "trip_id", "vehicle_id", "distance_km"
    )
    result_dfs = []
    for direction, sort_key in {
        "largest": descending("distance_km"),
        "smallest": "distance_km",
    }.items():
        # The "first" and "last" results are subsets of "all", so reuse it as their input.
        candidates_df = materialize(
            ranking.top_k(trips, sort_key, k, ["trip_id"], keep="all")
        )
        top_k_by_rule = {
            rule: ranking.top_k(candidates_df, sort_key, k, ["trip_id"], rule)
            for rule in ("first", "last")
        }
        for rule, df in {**top_k_by_rule, "all": candidates_df}.items():
            label_columns = lit(direction).alias("direction"), lit(rule).alias(
                "keep_rule"
            )
            result_dfs.append(df.select(*label_columns, "*"))
    return reduce(DataFrame.union, result_dfs)


TOP_K_SQL = """
WITH signed AS (
    SELECT *, unnest(['largest', 'smallest']) AS direction, unnest([-distance_km, distance_km]) AS v
    FROM trips WHERE NOT isnan(distance_km)),
ruled AS (
    SELECT *, unnest(['first', 'last', 'all']) AS keep_rule, unnest([trip_id, -trip_id, 0]) AS tie
    FROM signed)
SELECT direction, keep_rule, trip_id, vehicle_id, distance_km
FROM ruled QUALIFY rank() OVER (PARTITION BY direction, keep_rule ORDER BY v, tie) <= 100
"""


def group_head_tail(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` trips for each vehicle."""
    trips = read_table(spark, folder, "trips").select(
        "trip_id", "vehicle_id", "started_at"
    )
    trips_by_side = {
        "head": ranking.head(trips, VEHICLE_KEY, DRIVING_ORDER, n, "place_no"),
        "tail": ranking.tail(trips, VEHICLE_KEY, DRIVING_ORDER, n, "place_no"),
    }
    return concat(trips_by_side, "side")


GROUP_HEAD_TAIL_SQL = f"""
SELECT 'head' AS side, trip_id, vehicle_id, started_at,
       (row_number() OVER ({TRIP_WINDOW_SPEC}))::INT AS place_no
FROM trips QUALIFY place_no <= 5
UNION ALL
SELECT 'tail', trip_id, vehicle_id, started_at,
       (row_number() OVER (PARTITION BY vehicle_id ORDER BY started_at DESC, trip_id DESC))::INT
           AS n
FROM trips QUALIFY n <= 5
"""


def rank_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each vehicle's trips by load using all five ranking methods and a percentile rank."""
    methods = {
        f"rank_{method}": method
        for method in ("average", "min", "max", "first", "dense")
    }
    methods["rank_pct"] = "average_pct"
    trips = read_table(spark, folder, "trips")
    ranked_df = ranking.rank(trips, VEHICLE_KEY, "load_kg", DRIVING_ORDER, methods)
    return ranked_df.select("trip_id", "vehicle_id", *methods)


RANK_METHODS_SQL = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY load_kg, started_at, trip_id) AS n
    FROM trips WHERE load_kg IS NOT NULL),
ranked AS (
    SELECT trip_id, avg(n) OVER tied AS rank_average, min(n) OVER tied AS rank_min,
           max(n) OVER tied AS rank_max, n AS rank_first,
           dense_rank() OVER (PARTITION BY vehicle_id ORDER BY load_kg) AS rank_dense,
           rank_average / count(*) OVER (PARTITION BY vehicle_id) AS rank_pct
    FROM placed WINDOW tied AS (PARTITION BY vehicle_id, load_kg))
SELECT trip_id, vehicle_id, ranked.* EXCLUDE (trip_id) FROM trips LEFT JOIN ranked USING (trip_id)
"""


def number_rows_and_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number the (vehicle, date) groups globally and the trips within each group."""
    trips = read_table(spark, folder, "trips").withColumn(
        "on_date", to_date("started_at")
    )
    return ranking.number_groups(
        trips, ["vehicle_id", "on_date"], DRIVING_ORDER
    ).selectExpr(
        "trip_id",
        "group_no",
        "group_no_desc",
        "row_no AS trip_no",
        "row_no_desc AS trip_no_desc",
    )


NUMBER_ROWS_AND_GROUPS_SQL = """
SELECT trip_id, dense_rank() OVER (ORDER BY vehicle_id, started_at::DATE) - 1 AS group_no,
       dense_rank() OVER (ORDER BY vehicle_id DESC, started_at::DATE DESC) - 1 AS group_no_desc,
       row_number() OVER (same_day ORDER BY started_at, trip_id) - 1 AS trip_no,
       row_number() OVER (same_day ORDER BY started_at DESC, trip_id DESC) - 1 AS trip_no_desc
FROM trips WINDOW same_day AS (PARTITION BY vehicle_id, started_at::DATE)
"""
