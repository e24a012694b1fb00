"""Functions for damage curves, represented as per-row arrays of ``(km, damage)`` points.

Each document contains its full curve, so fitting and evaluating it requires no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    get,
    greatest,
    lit,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from wearline.functions.missing import ColumnOrName, as_column, is_finite
from wearline.functions.numeric import interpolate_between_points


def zip_points(mileages: ColumnOrName, damage: ColumnOrName) -> Column:
    """Zip two parallel arrays into points, padding the shorter one with nulls."""
    return zip_with(
        mileages,
        damage,
        lambda km, value: struct(km.alias("km"), value.alias("damage")),
    )


def is_usable(point: Column) -> Column:
    """Return whether both coordinates of a point are finite."""
    return is_finite(point["km"]) & is_finite(point["damage"])


def finite_points(mileages: ColumnOrName, damage: ColumnOrName) -> Column:
    """Return the points with finite mileage and damage, preserving array order."""
    return F.filter(zip_points(mileages, damage), is_usable)


def last_point(points: ColumnOrName) -> Column:
    """Return the last point of a curve, or null if it is empty."""
    return try_element_at(points, lit(-1))


def adjacent_pairs(array: ColumnOrName) -> Column:
    """Pair each array element (``start``) with the next one (``end``)."""
    num_pairs = greatest(array_size(array) - 1, lit(0))
    return zip_with(
        F.slice(array, 1, num_pairs),
        F.slice(array, 2, num_pairs),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def fit_line(points: ColumnOrName) -> Column:
    """Fit a least-squares line and return its ``slope`` and centroid (``km``, ``damage``).

    Returns null for fewer than two distinct mileages. Uses Welford's online algorithm (1962),
    which is numerically stable when mileages are large and close together.
    """
    field_names = ("n", "km", "damage", "squares", "products")

    def build_moments(*values: Column) -> Column:
        return struct(*[value.alias(name) for name, value in zip(field_names, values)])

    def update(acc: Column, point: Column) -> Column:
        n = acc["n"] + 1
        km_delta = point["km"] - acc["km"]
        damage_delta = point["damage"] - acc["damage"]
        weighted_delta = km_delta * acc["n"] / n
        return build_moments(
            n,
            acc["km"] + km_delta / n,
            acc["damage"] + damage_delta / n,
            acc["squares"] + weighted_delta * km_delta,
            acc["products"] + weighted_delta * damage_delta,
        )

    def finish(acc: Column) -> Column:
        slope = (acc["products"] / acc["squares"]).alias("slope")
        line = struct(slope, acc["km"].alias("km"), acc["damage"].alias("damage"))
        return when(acc["squares"] > 0, line)

    return aggregate(
        points, build_moments(*[lit(0.0)] * len(field_names)), update, finish
    )


def evaluate_line(line: ColumnOrName, km: ColumnOrName) -> Column:
    """Return the damage a fitted line predicts at the given mileage."""
    line = as_column(line)
    return line["damage"] + line["slope"] * (as_column(km) - line["km"])


def rising_segments(mileages: ColumnOrName, damage: ColumnOrName) -> Column:
    """Return the pairs of adjacent points that are finite and strictly increasing in mileage."""

    def is_increasing(segment: Column) -> Column:
        start, end = segment["start"], segment["end"]
        return is_usable(start) & is_usable(end) & (start["km"] < end["km"])

    return F.filter(adjacent_pairs(zip_points(mileages, damage)), is_increasing)


def interpolate_curve(segments: ColumnOrName, km: ColumnOrName) -> Column:
    """Interpolate damage in the first segment containing ``km``, or return null if none does."""
    km = as_column(km)

    def interpolate_segment(segment: Column) -> Column:
        start, end = segment["start"], segment["end"]
        return interpolate_between_points(
            km, start["km"], start["damage"], end["km"], end["damage"]
        )

    enclosing = F.filter(
        segments, lambda seg: km.between(seg["start"]["km"], seg["end"]["km"])
    )
    return get(transform(enclosing, interpolate_segment), 0)
