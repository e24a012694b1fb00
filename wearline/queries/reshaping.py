"""Flattening, pivoting, encoding and binning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit
from pyspark.sql.types import ArrayType, DataType

from wearline.functions.arrays import first_number
from wearline.operators import binning, categories, nested, projections, reshape
from wearline.plans.fleet import FleetSources
from wearline.plans.trips import ROAD_TYPES
from wearline.session import materialize
from wearline.sources.files import next_export_path, read_table, write_parquet


def flatten_documents(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    max_keys: int = nested.MAX_COLUMNS_PER_PART,
) -> DataFrame:
    """Write flattened damage documents with dotted column names and list their non-null cells.

    Damage types beyond ``max_keys`` overflow to ``flat_documents-2`` and so on, keyed by ``_id``.
    """
    documents_df = FleetSources.in_folder(folder).load(spark).documents
    path = next_export_path(spark, output_dir, "flat_documents")
    for part_no, part_df in enumerate(
        nested.split_by_keys(documents_df, "_id", "damages", max_keys), 1
    ):
        flat_df = nested.flatten(part_df, max_keys=max_keys)
        without_bounds_df = projections.drop_by_suffix(
            flat_df, ["lower_damage", "upper_damage"]
        )
        write_parquet(without_bounds_df, nested.part_path(path, part_no))

    def array_size_or_null(value: Column, data_type: DataType) -> Column:
        return (
            array_size(value)
            if isinstance(data_type, ArrayType)
            else lit(None).cast("int")
        )

    cells_df = nested.unpivot_leaves(documents_df, "_id", array_size_or_null)
    return cells_df.toDF("damage_id", "column_path", "entries")


FLATTEN_DOCUMENTS_SQL = """
SELECT _id AS damage_id, 'component_type_vehicle_id' AS column_path, NULL::INT AS entries
FROM component_damages WHERE component_type_vehicle_id IS NOT NULL
UNION ALL SELECT _id, 'damages_types', len(damages_types)::INT
FROM component_damages WHERE damages_types IS NOT NULL
UNION ALL SELECT _id, 'mileages', len(mileages)::INT
FROM component_damages WHERE mileages IS NOT NULL
UNION ALL SELECT _id, 'damages.' || entry.key || '.damage', len(entry.value.damage)::INT
FROM (SELECT _id, unnest(map_entries(damages)) AS entry FROM component_damages)
WHERE entry.value.damage IS NOT NULL
"""


def unnest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Explode service visits into one row per material, including repair and visit fields."""
    materials_df = nested.unnest(
        read_table(spark, folder, "service_visits"),
        record_path={"repairs": "repair_no", "materials": "material_no"},
        meta=["visit_id", "vehicle_id", "workshop", "repairs.activity"],
    )
    return materials_df.select("visit_id", *materials_df.drop("visit_id").columns)


UNNEST_RECORDS_SQL = """
WITH done AS (
    SELECT *, unnest(repairs) AS repair, generate_subscripts(repairs, 1) AS r FROM service_visits),
used AS (
    SELECT *, unnest(repair.materials) AS material, generate_subscripts(repair.materials, 1) AS m
    FROM done)
SELECT visit_id, (r - 1)::INT AS repair_no, (m - 1)::INT AS material_no, vehicle_id, workshop,
       repair.activity AS activity, material.sku AS sku, material.quantity AS quantity
FROM used WHERE material IS NOT NULL
"""


def stack_columns(
    spark: SparkSession, folder: str, keep_missing: bool = False
) -> DataFrame:
    """Unpivot the trip measurement columns into one row per trip and metric."""
    return reshape.stack(
        read_table(spark, folder, "trips"),
        ids=["trip_id", "vehicle_id"],
        columns=["distance_km", "load_kg", "temp_c", "wear"],
        name="metric",
        value="metric_value",
        keep_missing=keep_missing,
    ).select("trip_id", "metric", "vehicle_id", "metric_value")


STACK_COLUMNS_SQL = """
SELECT * FROM (
    SELECT trip_id, unnest(['distance_km', 'load_kg', 'temp_c', 'wear']) AS metric, vehicle_id,
           unnest([distance_km, load_kg, temp_c, wear]) AS metric_value
    FROM trips)
WHERE NOT isnan(metric_value)
"""

_DAMAGE_TYPE_COLUMNS = {
    damage_type: f"km_{damage_type}" for damage_type in range(1, 10)
}


def pivot_unique(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot prognosis start mileages by damage type and write duplicates to ``ambiguous_cells``."""
    history_df = read_table(spark, folder, "prognosis_history").dropna(
        subset="damage_id"
    )
    start_mileages_df = history_df.withColumn(
        "start_km", first_number("results.mileage")
    )
    pivoted_df, ambiguous_df = reshape.pivot_unique(
        start_mileages_df,
        ["damage_id"],
        "damage_type_id",
        "start_km",
        _DAMAGE_TYPE_COLUMNS,
    )
    write_parquet(ambiguous_df, next_export_path(spark, output_dir, "ambiguous_cells"))
    return pivoted_df


PIVOT_UNIQUE_SQL = """
SELECT damage_id, {}
FROM (SELECT *, if(isnan(results.mileage[1]), NULL, results.mileage[1]) AS km
      FROM prognosis_history)
WHERE damage_id IS NOT NULL AND damage_type_id BETWEEN 1 AND 9
GROUP BY damage_id HAVING count(*) = count(DISTINCT damage_type_id)
""".format(
    ", ".join(f"min(km) FILTER (damage_type_id = {t}) AS km_{t}" for t in range(1, 10))
)


def wide_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the tread and pad depths of each visit into one row per axle."""
    return reshape.wide_to_long(
        read_table(spark, folder, "service_visits"),
        ids=["visit_id", "vehicle_id", "opened_at"],
        families=["tread", "pad"],
        name="axle",
    ).select("visit_id", "axle", "vehicle_id", "opened_at", "tread", "pad")


WIDE_TO_LONG_SQL = """
SELECT visit_id, unnest(['front', 'rear']) AS axle, vehicle_id, opened_at,
       unnest([if(isnan(tread_front), NULL, tread_front),
               if(isnan(tread_rear), NULL, tread_rear)]) AS tread,
       unnest([if(isnan(pad_front), NULL, pad_front),
               if(isnan(pad_rear), NULL, pad_rear)]) AS pad
FROM service_visits
"""


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each trip's road type, with an indicator for missing or unknown values."""
    trips_df = read_table(spark, folder, "trips").select("trip_id", "road")
    return categories.one_hot_encode(
        trips_df, "road", ROAD_TYPES, missing_indicator=True
    )


ONE_HOT_SQL = "SELECT trip_id, {}, if(road IN {}, 0, 1) AS road_nan FROM trips".format(
    ", ".join(f"if(road = '{road}', 1, 0) AS road_{road}" for road in ROAD_TYPES),
    ROAD_TYPES,
)


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Encode job IDs as dense integer codes, in order of first appearance and in sorted order."""
    events_df = read_table(spark, folder, "task_events").select("event_id", "job_id")
    return categories.factorize(
        materialize(events_df.distinct()), "job_id", seen_by="event_id"
    )


ENCODE_CATEGORIES_SQL = """
WITH codes AS (
    SELECT job_id, rank() OVER (ORDER BY min(event_id)) - 1 AS seen,
           rank() OVER (ORDER BY job_id) - 1 AS sorted
    FROM task_events WHERE job_id IS NOT NULL GROUP BY job_id)
SELECT DISTINCT event_id, job_id, coalesce(seen, -1) AS seen_code,
       coalesce(sorted, -1) AS sorted_code
FROM task_events LEFT JOIN codes USING (job_id)
"""

_POWERTRAINS = {
    "electric": "battery",
    "hydrogen": "fuel_cell",
    "hybrid": "mixed",
    "petrol": "gasoline",
    "diesel": "gas_oil",
}


def recode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Relabel known powertrains and assign ordinal codes, with and without unused categories."""
    vehicles_df = read_table(spark, folder, "vehicles")
    used_categories = categories.find_used_categories(
        vehicles_df, "powertrain", list(_POWERTRAINS)
    )
    return vehicles_df.select(
        "vehicle_id",
        categories.recode("powertrain", _POWERTRAINS).alias("category"),
        categories.category_code("powertrain", list(_POWERTRAINS)).alias(
            "category_code"
        ),
        categories.category_code("powertrain", used_categories).alias("used_code"),
    )


RECODE_CATEGORIES_SQL = """
WITH known AS (
    SELECT *, rank() OVER (ORDER BY code) - 1 AS used
    FROM (VALUES (0, 'electric', 'battery'), (1, 'hydrogen', 'fuel_cell'), (2, 'hybrid', 'mixed'),
                 (3, 'petrol', 'gasoline'), (4, 'diesel', 'gas_oil')) c(code, powertrain, category)
    WHERE powertrain IN (SELECT powertrain FROM vehicles))
SELECT vehicle_id, category, coalesce(code, -1) AS category_code,
       coalesce(used, -1)::INT AS used_code
FROM vehicles LEFT JOIN known USING (powertrain)
"""


def bin_by_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Assign trips to distance bins with fixed edges and to five equal-width load bins."""
    trips_df = read_table(spark, folder, "trips")
    distance_bin = binning.bin_number("distance_km", [0, 10, 50, 200, 500])
    load_range = binning.value_range(trips_df, "load_kg")
    return trips_df.select(
        "trip_id",
        distance_bin.alias("distance_bin"),
        binning.bin_label(distance_bin, ["local", "short", "medium", "long"]).alias(
            "distance_label"
        ),
        binning.equal_width_bin("load_kg", load_range, bins=5).alias("load_bin"),
    )


BIN_BY_EDGES_SQL = """
SELECT trip_id,
       CASE WHEN distance_km <= 0 THEN NULL WHEN distance_km <= 10 THEN 0
            WHEN distance_km <= 50 THEN 1 WHEN distance_km <= 200 THEN 2
            WHEN distance_km <= 500 THEN 3 END AS distance_bin,
       ['local', 'short', 'medium', 'long'][distance_bin + 1] AS distance_label,
       CASE WHEN load_kg IS NULL THEN NULL WHEN low = high THEN 2 WHEN load_kg = low THEN 0
            ELSE ((load_kg - low) * 5 - 1) // (high - low) END::INT AS load_bin
FROM (SELECT *, min(load_kg::BIGINT) OVER () AS low, max(load_kg) OVER () AS high FROM trips)
"""


def bin_by_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Assign trips to fleet-wide distance quartiles, keeping ties in the same bin."""
    binned_df = binning.bin_by_quantile(
        read_table(spark, folder, "trips"), "distance_km", bins=4
    )
    return binned_df.select("trip_id", "bin_no", "lower_edge", "upper_edge")


BIN_BY_QUANTILE_SQL = """
WITH edges AS (
    SELECT DISTINCT unnest(quantile_cont(distance_km, [0, 0.25, 0.5, 0.75, 1])) AS edge
    FROM trips WHERE isfinite(distance_km)),
bins AS (
    SELECT (rank() OVER (ORDER BY edge) - 1)::INT AS bin_no, edge AS lower_edge,
           lead(edge) OVER (ORDER BY edge) AS upper_edge
    FROM edges)
SELECT trip_id, bin_no, lower_edge, upper_edge
FROM trips LEFT JOIN bins ON distance_km <= upper_edge
 AND (distance_km > lower_edge OR distance_km = lower_edge AND bin_no = 0)
"""
