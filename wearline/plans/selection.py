"""Select the series that are due for a new prognosis.

A series is due when its component has run more than a threshold distance since the start of a prior
prognosis, and its vehicle has reported data since then. ``due_pairs`` compares a series with each
of its prior prognoses, while ``due_series`` compares it with only the latest.

Documents and prognoses are reduced to summary columns before any join to avoid shuffling curves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    explode,
    ifnull,
    isnan,
    isnull,
    struct,
    when,
)

from wearline.functions.arrays import array_length, first_number, last_number
from wearline.functions.missing import ColumnOrName, fill_null
from wearline.functions.numeric import holds
from wearline.functions.times import time_literal, unquote_time
from wearline.operators.joins import merge
from wearline.operators.nested import explode_entries
from wearline.operators.projections import fill_defaults
from wearline.operators.ranking import rank
from wearline.operators.sort_keys import descending
from wearline.plans.fleet import Fleet
from wearline.plans.series import get_damage_curve, distinct_damage_types
from wearline.schemas import SERIES_KEY
from wearline.session import materialize

THRESHOLD_KM = 1000.0

# Sentinel date for a missing prognosis or an unparseable timestamp.
DEFAULT_PROGNOSIS_DATE = "1900-01-01"

NEWEST_FIRST = descending("updated_at")


def parse_prognosis_time(text: ColumnOrName) -> Column:
    """Parse the timestamp of a stored prognosis. The string is never evaluated as code."""
    return ifnull(unquote_time(text), time_literal(DEFAULT_PROGNOSIS_DATE))


def exceeds_distance_threshold(threshold_km: float) -> Column:
    """Check whether ``last_km`` exceeds ``prior_km`` by more than the threshold."""
    distance = col("last_km") - col("prior_km")
    return (distance > threshold_km) & ~isnan(distance)


def has_new_data() -> Column:
    """Check whether the vehicle's ``updated_at`` is non-null and later than ``prior_at``."""
    return holds(col("updated_at") > col("prior_at"))


def get_prior_prognoses(history: DataFrame) -> DataFrame:
    """Select each prognosis's series, ``prior_at``, ``prognosis_id`` and starting ``prior_km``."""
    return history.dropna(subset="damage_id").select(
        *SERIES_KEY,
        parse_prognosis_time("update_date_at").alias("prior_at"),
        col("_id").alias("prognosis_id"),
        first_number("results.mileage").alias("prior_km"),
    )


def join_series_to_prognoses(fleet: Fleet) -> DataFrame:
    """Left join each listed damage type, including duplicates, to its prognoses."""
    series = explode_entries(
        _get_document_summaries(fleet), "damages_types", "damage_type_id", "entry_no"
    )
    priors = get_prior_prognoses(fleet.history)
    return _with_defaults(
        merge(_with_has_data(series), priors, SERIES_KEY, "left", skewed="right")
    )


def due_pairs(fleet: Fleet, threshold_km: float = THRESHOLD_KM) -> DataFrame:
    """Return the due (series, prognosis) pairs. If the history is empty, every series is due."""
    pairs = join_series_to_prognoses(fleet)
    if fleet.history.isEmpty():
        return pairs
    return pairs.filter(exceeds_distance_threshold(threshold_km) & has_new_data())


def get_listed_series(fleet: Fleet) -> DataFrame:
    """Return distinct series that have a component and vehicle, with ``last_km`` and ``has_data``."""
    series = _get_document_summaries(fleet).withColumn(
        "damage_type_id", explode(distinct_damage_types())
    )
    return _with_has_data(series)


def compute_series_status(
    fleet: Fleet, threshold_km: float = THRESHOLD_KM
) -> DataFrame:
    """Return each distinct series with its latest prognosis, ``prognosis_count`` and ``is_due``."""
    latest = (
        get_prior_prognoses(fleet.history)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(struct("prior_at", "prognosis_id", "prior_km")).alias("newest"),
            count("*").alias("prognosis_count"),
        )
        .select(*SERIES_KEY, "newest.*", "prognosis_count")
    )
    status = (
        get_listed_series(fleet)
        .join(latest, SERIES_KEY, "left")
        .fillna({"prognosis_count": 0})
    )
    return _with_defaults(status).withColumn(
        "is_due", exceeds_distance_threshold(threshold_km) & has_new_data()
    )


def due_series(fleet: Fleet, threshold_km: float = THRESHOLD_KM) -> DataFrame:
    """Return the distinct series that are due based on their latest prognosis."""
    return compute_series_status(fleet, threshold_km).filter("is_due").drop("is_due")


def rank_by_recency(due: DataFrame) -> DataFrame:
    """Add ``recency_rank``: 1 plus the number of rows whose vehicle reported later."""
    tie_break = [*SERIES_KEY, "prognosis_id"]
    rank_methods = {"recency_rank": "min"}
    return rank(
        materialize(due), [], NEWEST_FIRST, tie_break, rank_methods, rank_missing=True
    )


def summarize_workload_by_user(
    fleet: Fleet, threshold_km: float = THRESHOLD_KM
) -> DataFrame:
    """Count each user's vehicles and series, including how many series are due and sendable."""
    owners = fleet.vehicles.select(fill_null("user_id", 0).alias("user_id"))
    combined = compute_series_status(fleet, threshold_km).unionByName(
        owners, allowMissingColumns=True
    )
    return combined.groupBy("user_id").agg(
        count_if(isnull("damage_id")).alias("vehicle_count"),
        count("damage_id").alias("series_count"),
        count_if(col("prognosis_count") == 0).alias("never_predicted"),
        count_if("is_due").alias("due_count"),
        count_if(col("is_due") & col("has_data")).alias("sendable"),
        (count_if("is_due") == 0).alias("nothing_due"),
    )


def _get_document_summaries(fleet: Fleet) -> DataFrame:
    """Select the document fields needed for the due check and join the component and vehicle."""
    types_with_data = F.filter(
        "damages_types", lambda type_id: array_length(get_damage_curve(type_id)) > 0
    )
    documents = fleet.documents.select(
        col("_id").alias("damage_id"),
        "component_type_vehicle_id",
        "damages_types",
        last_number("mileages").alias("last_km"),
        when(array_length("mileages") > 0, types_with_data).alias("types_with_data"),
    )
    return (
        fleet.fitted_components()
        .drop("slug")
        .join(documents, "component_type_vehicle_id")
    )


def _with_has_data(series: DataFrame) -> DataFrame:
    has_data = holds(array_contains("types_with_data", col("damage_type_id")))
    return series.withColumn("has_data", has_data).drop(
        "damages_types", "types_with_data"
    )


def _with_defaults(df: DataFrame) -> DataFrame:
    zero_fill_cols = (
        "user_id",
        "component_type_id",
        "damage_type_id",
        "last_km",
        "prior_km",
    )
    return fill_defaults(
        df, {**dict.fromkeys(zero_fill_cols, 0), "prior_at": DEFAULT_PROGNOSIS_DATE}
    )
