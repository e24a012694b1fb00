"""Import damage documents from a document store's extended JSON export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import is_variant_null, isnull, lit, struct, when

from wearline.functions import json_values
from wearline.functions.arrays import bind
from wearline.operators.filters import SplitResult
from wearline.operators.sets import drop_duplicates
from wearline.operators.sort_keys import SortKey
from wearline.session import (
    REPEATED_JSON_KEYS,
    new_intermediate_path,
    materialize,
    switched_on,
)
from wearline.sources.files import write_partitioned_and_reload
from wearline.sources.stored import StoredTable

_CURVE_FIELDS = ("damage", "lower_damage", "upper_damage")


def decode_export(
    lines: DataFrame, quarantine: StoredTable, path: str | None = None
) -> SplitResult:
    """Split an export into typed documents, each with its ``line_id``, and malformed lines.

    Lines that are not a complete JSON object with a valid id are quarantined unchanged. In other
    lines, fields that cannot be decoded become null and unknown fields are ignored. Documents are
    written once, to the ``verdict=decoded`` partition of the new folder ``path`` if one is given.
    """
    spark = lines.sparkSession
    document = bind(json_values.parse_json_strict("body"), _decode_document)
    with switched_on(spark, REPEATED_JSON_KEYS):
        parsed = lines.withColumn("document", document).selectExpr(
            "document.*",
            "line_id",
            "IF(document._id IS NULL, body, NULL) AS body",
            "IF(document._id IS NULL, 'broken', 'decoded') AS verdict",
        )
        staged = write_partitioned_and_reload(
            parsed, path or new_intermediate_path(spark), "verdict"
        )
    malformed = staged.filter("verdict = 'broken'").select("line_id", "body")
    # Line numbers restart in each export, so deduplicate on both ``line_id`` and ``body``.
    quarantine.append(malformed.subtract(quarantine.read()))
    return SplitResult(
        staged.filter("verdict = 'decoded'").drop("body", "verdict"), malformed
    )


def upsert_export(
    collection: StoredTable, lines: DataFrame, quarantine: StoredTable
) -> DataFrame:
    """Upsert an export into a stored collection, keeping the latest version of each document.

    Returns each document in the updated collection with its ``outcome`` (``inserted``, ``updated``
    or ``kept``) and source ``line_id``. Ties on ``updated_at`` go to the incoming version.
    Only inserted and updated documents are written.
    """
    existing = collection.read()
    oldest_first = [SortKey("updated_at", nulls_first=True), "line_id"]
    decoded = decode_export(lines, quarantine).accepted
    incoming = drop_duplicates(decoded, ["_id"], oldest_first, keep="last")

    # Comparing versions needs only ids and timestamps, so keep the stored curves out of the join.
    versions = existing.select("_id", struct("updated_at").alias("old"))
    upserts = materialize(
        incoming.join(versions, "_id", "left")
        .filter("old.updated_at IS NULL OR updated_at >= old.updated_at")
        .withColumn("outcome", when(isnull("old"), "inserted").otherwise("updated"))
        .drop("old")
    )
    unchanged = existing.join(upserts.select("_id"), "_id", "left_anti")
    retained = unchanged.withColumn("outcome", lit("kept"))
    collection.replace_groups(upserts, ["_id"])
    return retained.unionByName(upserts, allowMissingColumns=True)


def _decode_document(parsed: Column) -> Column:
    decode_numbers = json_values.extended_number_list

    def decode_curves(entry: Column) -> Column:
        arrays = [
            decode_numbers(json_values.field(entry, name)).alias(name)
            for name in _CURVE_FIELDS
        ]
        return when(~is_variant_null(entry), struct(*arrays))

    decoders = {
        "_id": json_values.extended_object_id,
        "component_type_vehicle_id": json_values.extended_integer,
        "damages_types": lambda value: json_values.as_list(
            value, json_values.extended_integer
        ),
        "mileages": decode_numbers,
        "damages": lambda value: json_values.as_map(value, decode_curves),
        "created_at": json_values.extended_time,
        "updated_at": json_values.extended_time,
    }
    return struct(
        *[
            decode(json_values.field(parsed, n)).alias(n)
            for n, decode in decoders.items()
        ]
    )
