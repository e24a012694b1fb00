"""Build scoring service payloads and request log records for damage series."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sha2, struct, substring

from wearline.functions.arrays import array_length
from wearline.functions.json_values import encode_json
from wearline.functions.times import quote_time, time_literal
from wearline.plans.fleet import Fleet
from wearline.plans.series import get_damage_curve, distinct_damage_types
from wearline.schemas import SERIES_KEY

ALGORITHM = "prognosis"
PENDING = "Pending"
FINISHED = "Finished"

# A request is identified by its series, the prognosis it was compared with and its data version.
_JOB_KEY_COLUMNS = (
    *SERIES_KEY,
    "entry_no",
    "prognosis_id",
    "updated_at",
    "last_km",
    "run_no",
)


def with_request_columns(due: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the request log columns to rows that are due for scoring.

    ``job_id`` is a deterministic hash of the job key columns. A rerun produces the same IDs and
    can detect requests it has already submitted, while new data produces a new request.
    """
    job_key = {
        name: col(name).cast("string")
        for name in _JOB_KEY_COLUMNS
        if name in due.columns
    }
    return due.withColumns(
        {
            "job_id": substring(sha2(encode_json(**job_key), 256), 1, 32),
            "status": lit(PENDING),
            "success": lit(False),
            "notify": lit(False),
            "created_at": time_literal(now or datetime.now(UTC).replace(tzinfo=None)),
            "algorithm": lit(ALGORITHM),
        }
    )


def with_curve_arrays(series: DataFrame, documents: DataFrame) -> DataFrame:
    """Join the full ``mileages`` and ``damage`` arrays onto the given series."""
    arrays = documents.select(col("_id").alias("damage_id"), "mileages", "damages")
    return (
        series.join(arrays, "damage_id")
        .withColumn("damage", get_damage_curve())
        .drop("damages")
    )


def has_curve_data() -> Column:
    """Check that both ``mileages`` and ``damage`` are non-empty, so there is data to submit."""
    return (array_length("mileages") > 0) & (array_length("damage") > 0)


def with_payloads(series: DataFrame) -> DataFrame:
    """Add the JSON ``payload`` and the ``callback_param`` that links a result to its request."""
    data = struct("damage", col("mileages").alias("distance"))
    callback = {
        name: col(name) for name in ("damage_id", "damage_type_id", "update_date_at")
    }
    return series.withColumn("update_date_at", quote_time("updated_at")).withColumns(
        {"payload": encode_json(data=data), "callback_param": encode_json(**callback)}
    )


def build_all_payloads(fleet: Fleet) -> DataFrame:
    """Build a payload for every series that has data, whether or not it is due for scoring."""
    components = fleet.fitted_components().select(
        "component_type_vehicle_id", "updated_at"
    )
    series = (
        fleet.documents.join(components, "component_type_vehicle_id")
        .withColumn("damage_type_id", explode(distinct_damage_types()))
        .withColumns({"damage_id": col("_id"), "damage": get_damage_curve()})
    )
    return with_payloads(series.filter(has_curve_data()))
