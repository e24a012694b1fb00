"""Queries that import, export and persist tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    date_format,
    flatten,
    lit,
    map_values,
    transform,
)

from wearline import schemas
from wearline.errors import TableExistsError
from wearline.functions.arrays import array_length, last_number
from wearline.functions.missing import finite, is_finite, fill_null
from wearline.operators import aggregates
from wearline.operators.nested import MAX_COLUMNS_PER_PART
from wearline.operators.reshape import concat
from wearline.plans import exports
from wearline.plans.evolving import EvolvingImport
from wearline.plans.undeclared import InferredSchemaImport
from wearline.session import new_work_path
from wearline.sources import files
from wearline.sources.files import read_table
from wearline.sources.folders import Folder
from wearline.sources.sql import run_query
from wearline.sources.stored import StoredTable

log = logging.getLogger(__name__)


def _damage_values() -> Column:
    """Return the finite values from all of a document's damage arrays."""
    damage_arrays = transform(map_values("damages"), lambda curves: curves["damage"])
    return F.filter(flatten(array_compact(damage_arrays)), is_finite)


def decode_document_export(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Parse an extended JSON export into typed damage documents and quarantine malformed lines.

    The n-th run with the same ``out`` writes its documents to ``imports/<n>/verdict=decoded``.
    """
    out = out or new_work_path(spark, "import")
    quarantine = StoredTable(spark, f"{out}/broken_lines", schemas.EXPORT_LINES)
    lines = read_table(spark, folder, "damage_exports")
    run_no = len(Folder(spark, f"{out}/imports").names()) + 1
    documents, malformed = exports.decode_export(
        lines, quarantine, f"{out}/imports/{run_no}"
    )

    damage_sum = aggregate(_damage_values(), lit(0.0), lambda acc, x: acc + x)
    decoded = documents.select(
        "line_id",
        lit(True).alias("decoded"),
        col("_id").alias("damage_id"),
        "component_type_vehicle_id",
        "created_at",
        "updated_at",
        array_join(col("damages_types").cast("array<string>"), ",").alias("type_list"),
        array_size("mileages").alias("km_points"),
        last_number("mileages").alias("last_km"),
        fill_null(damage_sum, 0.0).alias("damage_sum"),
    )
    failed = malformed.select("line_id", lit(False).alias("decoded"))
    return decoded.unionByName(failed, allowMissingColumns=True)


_EXPORT_TIME_TEMPLATE = """CASE WHEN json_type(doc, '$.{0}."$date"') = 'VARCHAR'
    THEN make_timestamp(epoch_us(TRY_CAST(
        regexp_replace(doc ->> '$.{0}."$date"', '(T[0-9:.]+)$', '\\1Z') AS TIMESTAMPTZ)))
    ELSE epoch_ms(TRY_CAST(doc ->> '$.{0}."$date"' AS BIGINT)) END"""

_EXPORT_CTES = rf"""
unwrapped AS (
    SELECT line_id, TRY_CAST(regexp_replace(body,
        '\{{\s*"\$number(Int|Long|Double)"\s*:\s*"([^"]*)"\s*\}}', '\2', 'g') AS JSON) AS doc
    FROM damage_exports),
exported AS (
    SELECT line_id, doc, lower(doc ->> '$._id."$oid"') AS damage_id,
           TRY_CAST(doc ->> '$.component_type_vehicle_id' AS BIGINT) AS component_type_vehicle_id,
           {_EXPORT_TIME_TEMPLATE.format("created_at")} AS created_at,
           {_EXPORT_TIME_TEMPLATE.format("updated_at")} AS updated_at,
           TRY_CAST(doc -> '$.mileages' AS DOUBLE[]) AS mileages
    FROM unwrapped WHERE regexp_full_match(doc ->> '$._id."$oid"', '[0-9a-fA-F]{{24}}'))
"""

DECODE_DOCUMENT_EXPORT_SQL = f"""
WITH {_EXPORT_CTES}
SELECT line_id, doc IS NOT NULL AS decoded, damage_id, component_type_vehicle_id, created_at,
       updated_at, array_to_string(TRY_CAST(doc -> '$.damages_types' AS BIGINT[]), ',')
           AS type_list,
       len(mileages)::INT AS km_points, if(isnan(mileages[-1]), NULL, mileages[-1]) AS last_km,
       if(decoded, coalesce(list_sum(list_filter(
           TRY_CAST(doc ->> '$.damages.*.damage[*]' AS DOUBLE[]), lambda x: isfinite(x))), 0), NULL)
           AS damage_sum
FROM damage_exports LEFT JOIN exported USING (line_id)
"""


def load_undeclared_documents(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    part_columns: int = MAX_COLUMNS_PER_PART,
) -> DataFrame:
    """Load a document export into a table, inferring the schema from the data."""
    importer = InferredSchemaImport(
        spark, files.next_export_path(spark, out, "undeclared")
    )
    importer.load(read_table(spark, folder, "damage_exports"), part_columns)
    log.info("The types of the mixed paths are listed in %s/conflicts", importer.folder)
    return importer.values()


def follow_export_schema(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Ingest new export files without a declared schema and log added columns and type changes."""
    importer = EvolvingImport(
        spark, f"{out or new_work_path(spark, 'evolving')}/evolving_export"
    )
    importer.take_in(files.get_table_source(folder, "damage_exports"))
    return importer.changes()


def upsert_documents(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Upsert an export into the stored damage documents, ignoring stale versions."""
    out = out or new_work_path(spark, "upsert")
    collection = StoredTable(spark, f"{out}/component_damages", schemas.DOCUMENTS)
    merged = exports.upsert_export(
        collection.take_in(files.get_table_source(folder, "component_damages"), "_id"),
        read_table(spark, folder, "damage_exports"),
        StoredTable(spark, f"{out}/broken_lines", schemas.EXPORT_LINES),
    )
    return merged.select(
        col("_id").alias("damage_id"),
        "outcome",
        "line_id",
        "updated_at",
        "component_type_vehicle_id",
        array_size("mileages").alias("km_points"),
    )


UPSERT_DOCUMENTS_SQL = f"""
WITH {_EXPORT_CTES},
versions AS (
    FROM exported UNION ALL BY NAME
    SELECT _id AS damage_id, updated_at, component_type_vehicle_id, mileages FROM component_damages)
SELECT damage_id,
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN damage_id IN (SELECT _id FROM component_damages) THEN 'updated'
            ELSE 'inserted' END AS outcome,
       line_id, updated_at, component_type_vehicle_id, len(mileages)::INT AS km_points
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY damage_id ORDER BY updated_at DESC NULLS LAST, line_id DESC NULLS LAST) = 1
"""


def reload_collection(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load a prognosis collection in two batches, clear it, reload it, and audit each step."""
    history = read_table(spark, folder, "prognosis_history")
    path = f"{out or new_work_path(spark, 'reload')}/collection"
    collection = StoredTable(spark, path, schemas.HISTORY)

    def audit(step_no: int, operation: str, affected_rows: int) -> DataFrame:
        return collection.read().agg(
            lit(step_no).alias("step_no"),
            lit(operation).alias("operation"),
            lit(affected_rows).cast("bigint").alias("affected"),
            count("*").alias("stored_documents"),
            aggregates.total(array_size("results.mileage")).alias("stored_points"),
        )

    is_first_type = col("damage_type_id").eqNullSafe(1)
    return (
        audit(1, "append", collection.append(history.filter(is_first_type)).count())
        .union(
            audit(
                2, "append", collection.append(history.filter(~is_first_type)).count()
            )
        )
        .union(audit(3, "clear", collection.clear()))
        .union(audit(4, "append", collection.append(history).count()))
    )


RELOAD_COLLECTION_SQL = """
WITH sized AS (SELECT damage_type_id, coalesce(len(results.mileage), 0) AS n FROM prognosis_history)
SELECT 1 AS step_no, 'append' AS operation, count(*) AS affected, count(*) AS stored_documents,
       coalesce(sum(n), 0)::BIGINT AS stored_points
FROM sized WHERE damage_type_id = 1
UNION ALL SELECT 2, 'append', count(*) FILTER (damage_type_id IS DISTINCT FROM 1), count(*),
                 coalesce(sum(n), 0)::BIGINT FROM sized
UNION ALL SELECT 3, 'clear', count(*), 0, 0 FROM sized
UNION ALL SELECT 4, 'append', count(*), count(*), coalesce(sum(n), 0)::BIGINT FROM sized
"""

_COMPONENTS_PER_USER = """
SELECT user_id, component_type_id, count(*) AS component_count,
       count(DISTINCT vehicle_id) AS vehicle_count, max(updated_at) AS last_update
FROM vehicles JOIN component_type_vehicle USING (vehicle_id)
GROUP BY user_id, component_type_id
"""


def sql_query_io(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    query: str = _COMPONENTS_PER_USER,
) -> DataFrame:
    """Run a SQL query on the relational tables and write the result with each save mode."""
    table_names = ("vehicles", "component_type_vehicle")
    result = run_query(
        spark, query, {name: read_table(spark, folder, name) for name in table_names}
    )

    def add_write_no(write_no: int) -> DataFrame:
        return result.select(lit(write_no).alias("write_no"), "*")

    table = StoredTable(
        spark, f"{out or new_work_path(spark, 'sql')}/result", add_write_no(0).schema
    )
    for write_no, if_exists in enumerate(
        ("fail", "fail", "replace", "append"), start=1
    ):
        try:
            result = table.save(add_write_no(write_no), if_exists).drop("write_no")
        except TableExistsError as exc:
            log.info("Write %d was refused: %s", write_no, exc)
    return table.read()


SQL_QUERY_IO_SQL = f"SELECT unnest([3, 4]) AS write_no, * FROM ({_COMPONENTS_PER_USER})"


def json_io(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the damage documents as gzipped JSON lines and as JSON arrays, and read both back."""
    documents = read_table(spark, folder, "component_damages")
    dfs_by_layout = {}
    for layout, compression in (("lines", "gzip"), ("array", None)):
        path = files.next_export_path(spark, out, layout)
        files.write_json(documents, path, layout, compression)
        dfs_by_layout[layout] = files.read_json(spark, path, schemas.DOCUMENTS, layout)
    return concat(dfs_by_layout, "layout").select(
        "layout",
        col("_id").alias("damage_id"),
        "component_type_vehicle_id",
        "updated_at",
        array_size("mileages").alias("km_points"),
        last_number("mileages").alias("last_km"),
        array_length(_damage_values()).cast("bigint").alias("damage_values"),
    )


JSON_IO_SQL = """
SELECT unnest(['lines', 'array']) AS layout, _id AS damage_id, component_type_vehicle_id,
       updated_at, len(mileages)::INT AS km_points,
       if(isfinite(mileages[-1]), mileages[-1], NULL) AS last_km,
       coalesce(len(list_filter(flatten(list_transform(map_values(damages), lambda c: c.damage)),
           lambda x: isfinite(x))), 0) AS damage_values
FROM component_damages
"""


def parquet_io(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write all trips to Parquet partitioned by month, then read back and aggregate per month."""
    path = files.next_export_path(spark, out, "trips")
    month = date_format(col("started_at").cast("date"), "yyyy-MM")
    trips = read_table(spark, folder, "trips").withColumn("start_month", month)
    files.write_parquet(trips, path, ["start_month"])
    return (
        files.FileSource(path)
        .load(spark, trips.schema)
        .groupBy("start_month")
        .agg(
            count("*").alias("trip_count"),
            count_distinct("vehicle_id").alias("vehicle_count"),
            aggregates.total("load_kg").alias("total_load_kg"),
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
        )
    )


PARQUET_IO_SQL = """
SELECT strftime(started_at, '%Y-%m') AS start_month, count(*) AS trip_count,
       count(DISTINCT vehicle_id) AS vehicle_count,
       coalesce(sum(load_kg), 0)::BIGINT AS total_load_kg,
       min(started_at) AS first_start, max(started_at) AS last_start
FROM trips GROUP BY ALL
"""


def orc_scan(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the damage readings to ORC, then aggregate each series from a subset of columns."""
    path = files.next_export_path(spark, out, "readings")
    files.write_orc(read_table(spark, folder, "damage_readings"), path)
    return (
        files.FileSource(path, "orc")
        .load(spark, schemas.READINGS)
        .groupBy(*schemas.SERIES_KEY)
        .agg(
            count("*").alias("row_count"),
            F.max(finite("mileage")).alias("max_km"),
            F.max("read_at").alias("last_read_at"),
        )
    )


ORC_SCAN_SQL = """
SELECT damage_id, damage_type_id, count(*) AS row_count,
       max(mileage) FILTER (isfinite(mileage)) AS max_km, max(read_at) AS last_read_at
FROM damage_readings GROUP BY ALL
"""


def csv_io(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export service visits as CSV and read them back, preserving their free-text notes."""
    path = files.next_export_path(spark, out, "visits")
    visits = read_table(spark, folder, "service_visits").select(
        "visit_id",
        "vehicle_id",
        "opened_at",
        "workshop",
        "cost_text",
        "tread_front",
        "notes",
    )
    files.write_csv(visits, path)
    return files.read_csv(spark, path, visits.schema)


CSV_IO_SQL = """
SELECT visit_id, vehicle_id, opened_at, nullif(workshop, '') AS workshop,
       nullif(cost_text, '') AS cost_text, if(isnan(tread_front), NULL, tread_front) AS tread_front,
       nullif(notes, '') AS notes
FROM service_visits
"""
