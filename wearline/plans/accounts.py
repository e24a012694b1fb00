"""Account closure: export a user's fleet data and delete it from the source tables."""

import logging
from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    ifnull,
    lit,
    schema_of_variant,
    try_variant_get,
    when,
)

from wearline.functions import json_values
from wearline.functions.arrays import bind
from wearline.functions.text import matches
from wearline.operators.skew import lookup_join
from wearline.session import REPEATED_JSON_KEYS, materialize, switched_on
from wearline.sources.stored import StoredTable

log = logging.getLogger(__name__)

# The (table, column) pairs that hold the keys of the entities a user owns.
_VEHICLE_KEYS = (("vehicles", "vehicle_id"),)
_COMPONENT_KEYS = (("component_type_vehicle", "component_type_vehicle_id"),)
_DOCUMENT_KEYS = (("component_damages", "_id"),)
_JOB_KEYS = (("requests", "job_id"), ("submissions", "job_id"))

# Foreign key columns per table. Tables without foreign keys have their own ``user_id`` column.
# Listed in dependency order: every table comes after the tables it references.
_FOREIGN_KEYS = {
    "vehicles": {},
    "requests": {},
    "component_type_vehicle": {"vehicle_id": _VEHICLE_KEYS},
    "trips": {"vehicle_id": _VEHICLE_KEYS},
    "service_visits": {"vehicle_id": _VEHICLE_KEYS},
    "component_damages": {"component_type_vehicle_id": _COMPONENT_KEYS},
    "damage_exports": {"body": _COMPONENT_KEYS},
    "prognosis_history": {"damage_id": _DOCUMENT_KEYS},
    "damage_readings": {"damage_id": _DOCUMENT_KEYS},
    "submissions": {"damage_id": _DOCUMENT_KEYS},
    "task_events": {"job_id": _JOB_KEYS, "callback_param": _DOCUMENT_KEYS},
}

USER_TABLES = tuple(_FOREIGN_KEYS)


def close_account(
    user_id: int, tables: Mapping[str, StoredTable], export_dir: str
) -> DataFrame:
    """Move a user's rows from the ``USER_TABLES`` to tables under ``export_dir``.

    Returns each table's name as ``origin``, with its current ``removed_rows`` and ``kept_rows``.
    Keys must match exactly, null keys never match, and orphan rows are retained.

    Rows are exported before they are deleted, and child tables look up their parent keys in the
    export. An interrupted run is therefore safe to retry, and a rerun deletes only rows added
    since. Each user needs a separate export directory. Files from earlier table versions remain
    until the caller expires the folders listed by ``superseded``.
    """
    spark = tables["vehicles"].spark
    exports = {
        n: StoredTable(spark, f"{export_dir}/{n}", tables[n].schema)
        for n in _FOREIGN_KEYS
    }
    owner = f"user-{user_id}"
    if any(
        not label.startswith(f"{owner}-")
        for t in exports.values()
        for label in t.labels()
    ):
        raise ValueError(f"{export_dir} holds the rows of another user")
    is_rerun = any(table.write_count() for table in exports.values())

    @cache
    def get_owned_keys(references: tuple[tuple[str, str], ...]) -> DataFrame:
        keys = [
            exports[name].read().select(col(key).alias("_key"))
            for name, key in references
        ]
        distinct_keys = reduce(DataFrame.union, keys).dropna().distinct()
        return materialize(distinct_keys).withColumn("_found", lit(True))

    def move_user_rows(name: str) -> None:
        foreign_keys = _FOREIGN_KEYS[name]
        parents = [
            exports[parent] for refs in foreign_keys.values() for parent, _ in refs
        ]
        if parents and not any(parent.write_count() for parent in parents):
            return

        is_owned = lit(False) if foreign_keys else col("user_id").eqNullSafe(user_id)
        df = tables[name].read().withColumn("_is_own", is_owned)
        for column, refs in foreign_keys.items():
            joined = lookup_join(
                df.withColumn("_key", _extract_key(column)),
                get_owned_keys(refs),
                ["_key"],
            )
            is_owned = ifnull("_found", "_is_own")
            df = joined.withColumn("_is_own", is_owned).drop("_key", "_found")
        # Reruns rarely find matching rows, and this check only needs to scan the key columns.
        if is_rerun and df.filter("_is_own").isEmpty():
            return
        label = f"{owner}-from-{tables[name].write_count()}"
        if tables[name].move_out(df, "_is_own", exports[name], label):
            log.info("Earlier versions of %s: %s", name, tables[name].superseded())

    def count_rows(name: str) -> DataFrame:
        removed, kept = (table.read() for table in (exports[name], tables[name]))
        flags = removed.select(lit(True).alias("is_removed")).union(
            kept.select(lit(False))
        )
        return flags.select(
            lit(name).alias("origin"),
            count_if("is_removed").alias("removed_rows"),
            count_if(~col("is_removed")).alias("kept_rows"),
        )

    with switched_on(spark, REPEATED_JSON_KEYS):
        for name in _FOREIGN_KEYS:
            move_user_rows(name)
    return reduce(DataFrame.union, map(count_rows, _FOREIGN_KEYS))


def _extract_key(column: str) -> Column:
    """Extract a column's join key. For JSON, read it from a top-level field of a valid object."""
    if column == "body":
        field = json_values.field(
            json_values.parse_json_strict(column), "component_type_vehicle_id"
        )
        return bind(field, _parse_exported_id)
    if column == "callback_param":
        field = json_values.field(json_values.parse_json_strict(column), "damage_id")
        return bind(field, json_values.as_text)
    return col(column)


def _parse_exported_id(value: Column) -> Column:
    wrappers = [json_values.field(value, key) for key in ("$numberInt", "$numberLong")]
    text = coalesce(*map(json_values.as_text, wrappers))
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    ).when(matches(text, r"[+-]?\d+"), text.try_cast("bigint"))
