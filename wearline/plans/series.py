"""Explode damage documents into series, one per document and damage type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    get,
    greatest,
    lit,
    sequence,
    when,
)

from wearline.functions.arrays import array_length, lookup
from wearline.functions.curves import finite_points
from wearline.functions.missing import ColumnOrName, nan_to_null
from wearline.operators.nested import explode_entries
from wearline.plans.fleet import Fleet
from wearline.schemas import SERIES_KEY


def get_damage_curve(damage_type: ColumnOrName = "damage_type_id") -> Column:
    """Return a document's damage array for the given type, or null if it is missing."""
    return lookup("damages", damage_type)["damage"]


def distinct_damage_types() -> Column:
    """Return the distinct non-null damage types listed in a document."""
    return array_distinct(array_compact("damages_types"))


def component_series(fleet: Fleet) -> DataFrame:
    """Return one row per listed damage type with its vehicle, component and full arrays.

    Duplicate types are kept, and a document with no types produces one row with a null type.
    Documents are joined before they are exploded so that no array is shuffled more than once.
    """
    documents = fleet.documents.withColumnRenamed("_id", "damage_id")
    joined = fleet.fitted_components().join(documents, "component_type_vehicle_id")
    return (
        explode_entries(joined, "damages_types", "damage_type_id", "entry_no")
        .withColumn("damage", get_damage_curve())
        .drop("damages_types", "damages")
    )


def extract_damage_curves(documents: DataFrame) -> DataFrame:
    """Return the finite curve ``points`` for each document and distinct listed damage type."""
    return documents.withColumn(
        "damage_type_id", explode(distinct_damage_types())
    ).select(
        col("_id").alias("damage_id"),
        "damage_type_id",
        "component_type_vehicle_id",
        finite_points("mileages", get_damage_curve()).alias("points"),
    )


def explode_points(documents: DataFrame) -> DataFrame:
    """Return one row per series and array index, with the mileage, damage and damage bounds."""
    series = documents.withColumn(
        "damage_type_id", explode(distinct_damage_types())
    ).select(
        col("_id").alias("damage_id"),
        "damage_type_id",
        col("mileages").alias("mileage"),
        lookup("damages", "damage_type_id").alias("curves"),
    )
    arrays = series.select(*SERIES_KEY, "mileage", "curves.*")
    length = greatest(array_length("mileage"), array_length("damage"))
    point_columns = [
        nan_to_null(get(name, "point_no")).alias(name)
        for name in arrays.drop(*SERIES_KEY).columns
    ]
    return arrays.withColumn(
        "point_no", explode(when(length > 0, sequence(lit(0), length - 1)))
    ).select(*SERIES_KEY, "point_no", *point_columns)
