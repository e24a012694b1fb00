"""Local time to UTC conversion, including ambiguous and nonexistent times at DST transitions."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)

from wearline.errors import check_choice
from wearline.functions import zones
from wearline.functions.times import TICK, duration_literal
from wearline.operators.blocks import Blocks, ScanFrame, nearest_non_null, total
from wearline.operators.filters import keep_members
from wearline.operators.sort_keys import SortOrder
from wearline.session import materialize


class InferFromOrder(NamedTuple):
    """Resolve ambiguous local times from the row order within each group.

    A run is a maximal sequence of consecutive rows with ambiguous times. If exactly one step in a
    run is non-increasing, that is where the clock was set back. Any other run stays unresolved.
    """

    keys: Sequence[str]
    order: SortOrder


def localize(
    df: DataFrame,
    local_col: str,
    zone_col: str,
    ambiguous: InferFromOrder | Column | bool | None = None,
    skipped: str | timedelta | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add ``resolution``, ``utc``, and the two candidates ``utc_earlier`` and ``utc_later``.

    For an ambiguous time, the candidates are its two possible instants. For a nonexistent time,
    they are the last microsecond before the transition and the transition itself. ``resolution`` is
    ``plain``, ``inferred``, ``flagged`` or ``shifted``, or, when ``utc`` is null, ``unresolved`` or
    ``no_zone``.

    Args:
        zone_col: a column of time zones already processed by ``zones.known_zone``.
        ambiguous: how to resolve ambiguous times: ``InferFromOrder``, or a flag that is true for
            the earlier instant and null if unknown.
        skipped: how to shift nonexistent times: ``forward`` or ``backward`` to the nearest valid
            time, or a duration to add to the wall-clock time.
        strict: fail the job on an unresolved time.
    """
    if not isinstance(skipped, timedelta):
        check_choice("skipped", skipped, ("forward", "backward", None))
    status_df = df.withColumn("_status", zones.wall_clock_status(local_col, zone_col))
    if isinstance(ambiguous, InferFromOrder):
        status_df = _with_inferred_flag(materialize(status_df), local_col, ambiguous)
    else:
        status_df = status_df.withColumn("_is_earlier", lit(ambiguous).cast("boolean"))

    def match_status(**cases: object) -> Column:
        return coalesce(
            *[when(col("_status") == name, case) for name, case in cases.items()]
        )

    first, second = zones.utc_candidates(local_col, zone_col)
    earlier = col("utc_earlier")
    later = col("utc_later")
    if isinstance(skipped, timedelta):
        shifted = zones.to_utc(col(local_col) + duration_literal(skipped), zone_col)
    else:
        shifted = {"forward": later, "backward": earlier, None: None}[skipped]
    disambiguated = when(col("_is_earlier"), earlier).when(~col("_is_earlier"), later)
    gap_end = zones.end_of_gap(local_col, zone_col)
    utc_df = (
        status_df.withColumn(
            "utc_later", match_status(ok=first, ambiguous=second, nonexistent=gap_end)
        )
        .withColumn(
            "utc_earlier",
            match_status(
                ok=later, ambiguous=first, nonexistent=later - duration_literal(TICK)
            ),
        )
        .withColumn(
            "utc", match_status(ok=later, ambiguous=disambiguated, nonexistent=shifted)
        )
    )

    is_unresolved = isnull("utc") & isnotnull(later)
    if strict:
        error_message = format_string(
            "%s is %s in %s", col(local_col).cast("string"), "_status", zone_col
        )
        utc_df = utc_df.filter(isnull(assert_true(~is_unresolved, error_message)))
    resolution_method = match_status(
        ok="plain",
        ambiguous="inferred" if isinstance(ambiguous, InferFromOrder) else "flagged",
        nonexistent="shifted",
        no_zone="no_zone",
    )
    resolution = when(is_unresolved, "unresolved").otherwise(resolution_method)
    return utc_df.withColumn("resolution", resolution).drop("_status", "_is_earlier")


def _with_inferred_flag(
    df: DataFrame, local_col: str, spec: InferFromOrder
) -> DataFrame:
    """Add ``_is_earlier``. Only groups that contain an ambiguous time are sorted."""
    is_ambiguous = col("_status") == "ambiguous"
    affected = df
    if spec.keys:
        affected = materialize(keep_members(df, df.filter(is_ambiguous), spec.keys))
    with_run_ids = Blocks.of(affected, *spec).scan(
        {"_run": total((~is_ambiguous).cast("int"))}
    )
    runs = materialize(with_run_ids.result(df, {"_run": "_run"}).filter(is_ambiguous))

    rollback_flag = when(col(local_col) <= col("_previous"), 1).otherwise(0)
    flagged = (
        Blocks.of(runs, [*spec.keys, "_run"], spec.order)
        .scan({"_previous": nearest_non_null(local_col, ScanFrame.BEFORE)})
        .scan(
            {
                "_steps_so_far": total(rollback_flag),
                "_steps": total(rollback_flag, ScanFrame.ALL),
            }
        )
        .result(df, {"_is_earlier": expr("IF(_steps = 1, _steps_so_far = 0, NULL)")})
    )
    return df.filter(~is_ambiguous).unionByName(flagged, allowMissingColumns=True)
