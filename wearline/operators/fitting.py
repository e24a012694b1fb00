"""Least-squares polynomial fitting per group.

The fit builds polynomials that are orthogonal on each group's data points (Forsythe, 1957). Unlike
the normal equations, this needs no matrix and is numerically stable for closely spaced points. Each
degree adds one pass of group sums, and all passes share a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, expr, lit, posexplode, reverse

from wearline.functions.missing import ColumnOrName, as_column, is_finite
from wearline.operators.blocks import Blocks, ScanFrame, count, greatest, total
from wearline.operators.skew import row_hash


def fit_polynomials(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    max_degree: int,
    unit: float = 1.0,
    weight: str | None = None,
) -> DataFrame:
    """Fit each degree from 1 to ``max_degree`` for which a group has enough distinct ``x`` values.

    Returns ``degree``, ``point_count``, ``centre`` (the mean ``x``) and ``coefficients``, ordered by
    ascending power of ``(x - centre) / unit``. Only rows with finite ``x`` and ``y`` are used. The
    ``weight`` column scales each row's squared error; rows without a positive weight are excluded.
    """
    points = df.filter(is_finite(x) & is_finite(y)).select(
        *keys,
        col(x).cast("double").alias("_x"),
        col(y).cast("double").alias("_rest"),
        (col(weight) if weight else lit(1)).cast("double").alias("_w"),
        row_hash(df).alias("_spread"),
    )
    blocks = _start(Blocks.of(points.filter("_w > 0"), keys, ["_x", "_spread"]), unit)
    for degree in range(1, max_degree + 1):
        blocks = _add_degree(blocks, degree)

    fits = array(*[f"_fit_{degree}" for degree in range(1, max_degree + 1)])
    return (
        blocks.rows.filter("_x_before IS NULL")
        .select("*", posexplode(fits).alias("_below", "coefficients"))
        .filter("_distinct > _below + 1")
        .selectExpr(
            *keys,
            "_below + 1 AS degree",
            "_points AS point_count",
            "_centre AS centre",
            "coefficients",
        )
    )


def evaluate_polynomial(coefficients: ColumnOrName, x: ColumnOrName) -> Column:
    """Evaluate a polynomial at ``x``, given its coefficients in ascending order of power."""
    x = as_column(x)
    return aggregate(
        reverse(coefficients), lit(0.0), lambda acc, coeff: acc * x + coeff
    )


def _group_sum_scans(**terms: str) -> dict:
    return {name: total(expr(term), ScanFrame.ALL) for name, term in terms.items()}


def _with_expressions(blocks: Blocks, **expressions: str) -> Blocks:
    return blocks.with_columns({name: expr(sql) for name, sql in expressions.items()})


def _start(blocks: Blocks, unit: float) -> Blocks:
    """Fit the constant term and centre the points.

    ``_p`` is the current orthogonal polynomial evaluated at each point, ``_basis`` holds its
    coefficients, and ``_rest`` is the residual of the current fit.
    """
    summed = blocks.scan(
        {
            **_group_sum_scans(_last_norm="_w", _x_sum="_w * _x", _y_sum="_w * _rest"),
            "_points": count(reach=ScanFrame.ALL),
            "_x_before": greatest("_x", ScanFrame.BEFORE),
        }
    )
    centred = _with_expressions(
        summed, _centre="_x_sum / _last_norm", _fit_0="array(_y_sum / _last_norm)"
    )
    scaled_x = f"(_x - _centre) / {float(unit)}D"
    return _with_expressions(
        centred,
        _u=scaled_x,
        _rest="_rest - _fit_0[0]",
        _p=scaled_x,
        _basis="array(0D, 1D)",
        _last_p="1D",
        _last_basis="array(1D)",
    )


def _add_degree(blocks: Blocks, degree: int) -> Blocks:
    """Project the residual onto the current polynomial, then advance the three-term recurrence."""
    scans = _group_sum_scans(
        _norm="_w * _p * _p", _moment="_w * _u * _p * _p", _shared="_w * _p * _rest"
    )
    if degree == 1:
        scans |= _group_sum_scans(_distinct="int(NOT _x <=> _x_before)")
    projected = _with_expressions(
        blocks.scan(scans),
        _gain="try_divide(_shared, _norm)",
        _shift="try_divide(_moment, _norm)",
        _ratio="try_divide(_norm, _last_norm)",
    )

    def coeff_at(coefficients: str, power: str = "i") -> str:
        return f"ifnull(get({coefficients}, {power}), 0)"

    fit_sql = f"{coeff_at(f'_fit_{degree - 1}')} + _gain * _basis[i]"
    basis_sql = f"{coeff_at('_basis', 'i - 1')} - _shift * {coeff_at('_basis')}"
    basis_sql += f" - _ratio * {coeff_at('_last_basis')}"
    return _with_expressions(
        projected,
        **{f"_fit_{degree}": f"transform(sequence(0, {degree}), i -> {fit_sql})"},
        _rest="_rest - _gain * _p",
        _p="(_u - _shift) * _p - _ratio * _last_p",
        _basis=f"transform(sequence(0, {degree + 1}), i -> {basis_sql})",
        _last_p="_p",
        _last_basis="_basis",
        _last_norm="_norm",
    )
