"""Validate each series against the input rules of the prognosis model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    concat,
    concat_ws,
    exists,
    explode_outer,
    isnull,
    lit,
    transform,
    when,
)

from wearline.functions.curves import adjacent_pairs
from wearline.functions.missing import is_finite, fill_null
from wearline.functions.numeric import holds
from wearline.functions.text import matches
from wearline.operators.filters import matching_condition_names
from wearline.operators.rules import Rules, violations
from wearline.plans.fleet import Fleet
from wearline.plans.series import get_damage_curve, distinct_damage_types
from wearline.schemas import SERIES_KEY
from wearline.sources.files import write_partitioned_and_reload


def validate_series(
    fleet: Fleet, damage_types: DataFrame, rules: Rules | None = None
) -> DataFrame:
    """Return each series with its arrays and rejection ``reasons`` (empty if it is valid).

    A document with no damage types is validated once, as type 0. Additional ``rules`` can be
    defined on the returned columns; each violation adds a reason such as ``mileages_length``.
    """
    components = fleet.fitted_components().select(
        "component_type_vehicle_id", "vehicle_id"
    )
    known_types = damage_types.select("damage_type_id", lit(True).alias("is_known"))
    series = (
        fleet.documents.join(components, "component_type_vehicle_id", "left")
        .withColumn("listed", explode_outer(distinct_damage_types()))
        .withColumns(
            {"damage_id": col("_id"), "damage_type_id": fill_null("listed", 0)}
        )
        .withColumn("damage", get_damage_curve())
        .join(known_types, "damage_type_id", "left")
    )
    rule_violations = transform(
        violations(series, rules or {}), lambda v: concat_ws("_", v.field_name, v.rule)
    )
    reasons = concat(
        matching_condition_names(_build_rejection_conditions()), rule_violations
    )
    return series.select(*SERIES_KEY, "mileages", "damage", reasons.alias("reasons"))


def write_validation_results(results: DataFrame, path: str) -> DataFrame:
    """Write the ``verdict=valid`` and ``verdict=quarantined`` partitions and read both back.

    A single partitioned write ensures that each series ends up in exactly one partition.
    """
    verdict = when(array_size("reasons") == 0, "valid").otherwise("quarantined")
    return write_partitioned_and_reload(
        results.withColumn("verdict", verdict), path, "verdict"
    )


def _build_rejection_conditions() -> dict[str, Column]:
    def has_invalid_value(column: str) -> Column:
        return exists(column, lambda value: ~holds(is_finite(value) & (value >= 0)))

    def is_decreasing(pair: Column) -> Column:
        return (
            is_finite(pair["start"])
            & is_finite(pair["end"])
            & (pair["end"] < pair["start"])
        )

    finite_mileages = F.filter("mileages", is_finite)
    return {
        "bad_id": ~matches("damage_id", "[0-9a-f]{24}"),
        "no_vehicle": isnull("vehicle_id"),
        "unknown_type": isnull("is_known"),
        "no_curve": isnull("damage"),
        "too_short": ~holds(array_min(finite_mileages) < array_max(finite_mileages)),
        "length_mismatch": array_size("mileages") != array_size("damage"),
        "bad_value": has_invalid_value("mileages") | has_invalid_value("damage"),
        "mileage_drop": exists(adjacent_pairs("mileages"), is_decreasing),
    }
