"""Integer-valued vectors and their exact, arbitrary-precision inner products.

The floor of a double is itself a double, so these vectors are stored as doubles. Products are
summed in floating point while that is exact, and otherwise as Python arbitrary-precision integers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, isnull, raise_error, transform, when

from wearline.functions.missing import is_finite

# An arbitrary-precision score that Spark sorts correctly: the value clamped to int64, plus its
# decimal digits if it overflows. Scores below the int64 minimum are not ordered among themselves.
WIDE_SCORE_TYPE = "struct<nearest: long, digits: string>"

_INT64_INFO = np.iinfo(np.int64)
_DIGITS = 640
_EXACT_DOUBLE_LIMIT = 2.0**52
_MAX_DOUBLE = float(np.finfo(float).max)


def quantize_vector(vector: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x). The job fails if that overflows a double."""

    def quantize(component: Column) -> Column:
        scaled = component * scale
        return (
            when(F.abs(scaled) < _EXACT_DOUBLE_LIMIT, floor(scaled).cast("double"))
            .when(is_finite(scaled), scaled)
            .otherwise(
                raise_error(f"A component times {scale} is beyond double precision")
            )
        )

    return transform(vector, quantize)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, as doubles if all are exact, else as an object array."""
    with np.errstate(over="ignore", invalid="ignore"):
        terms = left * right
        products = terms.sum(axis=1)
        needs_bigint = np.abs(terms, out=terms).sum(axis=1) >= _EXACT_DOUBLE_LIMIT
    if needs_bigint.any():
        to_int = np.frompyfunc(int, 1, 1)
        products = products.astype(object)
        products[needs_bigint] = (
            to_int(left[needs_bigint]) * to_int(right[needs_bigint])
        ).sum(axis=1)
    return products


def scores_to_doubles(scores: np.ndarray) -> np.ndarray:
    """Convert exact scores to doubles, rounding out-of-range values down to the next double."""
    doubles = np.clip(scores, -_MAX_DOUBLE, _MAX_DOUBLE).astype(float)
    return np.where(doubles == -_MAX_DOUBLE, -np.inf, doubles)


def to_directions_and_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's unit vector and norm. A zero vector stays zero and gets a norm of 1."""
    max_abs = np.abs(vectors).max(axis=1, initial=1)
    scaled = vectors / max_abs[:, None]
    norms = np.maximum(np.linalg.norm(scaled, axis=1), 1)
    with np.errstate(over="ignore"):
        return scaled / norms[:, None], np.minimum(norms * max_abs, _MAX_DOUBLE)


def to_wide(scores: np.ndarray) -> pa.Array:
    """Encode exact scores as ``WIDE_SCORE_TYPE``."""
    clamped = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
    digits = np.full(len(scores), None)
    for i in np.flatnonzero(clamped != scores):
        digits[i] = str(scores[i]).zfill(_DIGITS)
    fields = [pa.array(clamped.astype(np.int64)), pa.array(digits, pa.string())]
    return pa.StructArray.from_arrays(fields, ["nearest", "digits"])


def from_wide(scores: pa.Array) -> np.ndarray:
    """Decode ``WIDE_SCORE_TYPE`` scores to exact numbers, mapping null to negative infinity."""
    exact = [
        int(s["digits"] or s["nearest"]) if s else -np.inf for s in scores.to_pylist()
    ]
    return compact(np.array(exact, object))


def compact(scores: np.ndarray) -> np.ndarray:
    """Downcast exact scores to doubles, which are much faster, if that is lossless."""
    doubles = scores_to_doubles(scores)
    return doubles if (doubles == scores).all() else scores


def score_to_long(score: Column) -> Column:
    """Convert a ``WIDE_SCORE_TYPE`` score to a long. The job fails on overflow."""
    overflow_error = raise_error("An inner product of the result does not fit 64 bits")
    return when(isnull(score["digits"]), score["nearest"]).otherwise(overflow_error)
