"""Rolling statistics over row-based and time-based windows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    covar_pop,
    explode,
    get,
    isnotnull,
    lag,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wearline.errors import check_choice
from wearline.functions.missing import (
    ColumnOrName,
    nan_to_null,
    fill_null,
    column_without_nan,
)
from wearline.functions.moments import (
    pearson,
    sample_kurtosis,
    sample_skewness,
    variance,
)
from wearline.functions.periods import FixedPeriod
from wearline.functions.times import epoch_micros, micros
from wearline.operators import blocks
from wearline.operators.blocks import BLOCK_COLUMN, Blocks, ScanFrame
from wearline.operators.quantiles import Quantile
from wearline.operators.sort_keys import SortOrder


@dataclass(frozen=True)
class RollingStatistic:
    """A rolling statistic, computed by applying ``finish`` to the window expressions in ``parts``."""

    rows: "Rows"
    parts: Callable[[WindowSpec], list[Column]]
    finish: Callable[..., Column]


@dataclass(frozen=True)
class Rows:
    """A window of ``size`` rows that ends at the current row, or is centred on it if ``centred``.

    Missing values count toward the window size but are excluded from statistics. A statistic is
    null with fewer than ``min_values`` non-missing values, which defaults to ``size``.
    """

    size: int
    min_values: int | None = None
    centred: bool = False

    @property
    def before(self) -> int:
        """The number of preceding rows in the window."""
        return self.size // 2 if self.centred else self.size - 1

    @property
    def after(self) -> int:
        """The number of following rows in the window."""
        return self.size - 1 - self.before

    def count(self, value: ColumnOrName) -> RollingStatistic:
        """Count the non-missing values, regardless of ``min_values``."""
        return self._count(nan_to_null(value))

    def aggregate(
        self, function: Callable[[Column], Column], value: ColumnOrName
    ) -> RollingStatistic:
        """Apply any Spark aggregate, such as ``F.sum``, ``F.avg``, ``F.max`` or ``F.stddev_samp``."""
        value = nan_to_null(value)
        return self._statistic(value, [function(value)], lambda _, result: result)

    def skewness(self, value: ColumnOrName) -> RollingStatistic:
        """Compute bias-corrected skewness; null if all values are equal."""
        value = nan_to_null(value)
        return self._statistic(
            value, [F.skewness(value)], lambda n, g: sample_skewness(g, n)
        )

    def kurtosis(self, value: ColumnOrName) -> RollingStatistic:
        """Compute bias-corrected excess kurtosis; null if all values are equal."""
        value = nan_to_null(value)
        return self._statistic(
            value, [F.kurtosis(value)], lambda n, g: sample_kurtosis(g, n)
        )

    def quantile(self, value: ColumnOrName, quantile: Quantile) -> RollingStatistic:
        """Compute an exact quantile."""
        value = nan_to_null(value).cast("double")
        return self._statistic(
            value,
            [],
            lambda _, sorted_values: quantile.of_sorted(sorted_values),
            lambda window: [sort_array(collect_list(value).over(self._frame(window)))],
        )

    def pair_count(self, x: ColumnOrName, y: ColumnOrName) -> RollingStatistic:
        """Count the rows where both values are present."""
        return self._count(_mask_incomplete_pair(x, y)[0])

    def covariance(
        self, x: ColumnOrName, y: ColumnOrName, ddof: int = 1
    ) -> RollingStatistic:
        """Compute the covariance over complete pairs."""
        x, y = _mask_incomplete_pair(x, y)
        return self._statistic(
            x, [covar_pop(x, y)], lambda n, xy: variance(xy * n, n, ddof)
        )

    def correlation(self, x: ColumnOrName, y: ColumnOrName) -> RollingStatistic:
        """Compute the Pearson correlation over complete pairs; null if either column is constant."""
        x, y = _mask_incomplete_pair(x, y)
        moments = [covar_pop(x, y), var_pop(x), var_pop(y)]
        return self._statistic(x, moments, lambda _, xy, xx, yy: pearson(xy, xx, yy))

    def apply(
        self, function: Callable[[list], object], value: ColumnOrName, return_type: str
    ) -> RollingStatistic:
        """Apply a Python function to each window's values, oldest first.

        Missing values stay in the list as ``None``. ``return_type`` is a DDL type string.
        """
        value = nan_to_null(value)
        min_values = self._needed()
        spark_type = DataType.fromDDL(return_type)
        arrow_type = to_arrow_type(spark_type)

        @arrow_udf(spark_type)
        def apply_to_windows(windows: pa.Array) -> pa.Array:
            values = iter(windows.flatten().to_pylist())
            window_lists = (
                list(islice(values, n)) for n in windows.value_lengths().to_numpy()
            )
            results = [
                function(w) if len(w) - w.count(None) >= min_values else None
                for w in window_lists
            ]
            return pa.array(results, arrow_type)

        rows = collect_list(struct(value.alias("value")))
        return self._statistic(
            value, [rows], lambda _, collected: apply_to_windows(collected["value"])
        )

    def weighted(
        self, value: ColumnOrName, weights: Sequence[float], statistic: str
    ) -> RollingStatistic:
        """Compute a weighted ``sum``, ``mean``, ``var`` or ``std``; one weight per row, oldest first."""
        check_choice("statistic", statistic, ("sum", "mean", "var", "std"))
        if len(weights) != self.size:
            raise ValueError(f"A window of {self.size} rows needs as many weights")
        value = nan_to_null(value).cast("double")

        def finish(n: Column, minimum: Column, *values: Column) -> Column:
            def weighted_sum(term: Callable[[Column], Column]) -> Column:
                return _balanced_sum(
                    [
                        fill_null(term(v) * float(w), 0.0)
                        for v, w in zip(values, weights)
                    ]
                )

            if statistic == "sum":
                return weighted_sum(lambda v: v)
            total_weight = weighted_sum(lambda v: v.isNotNull().cast("int"))
            if statistic == "mean":
                return try_divide(weighted_sum(lambda v: v), total_weight)
            # Shift by the minimum to keep both terms small and limit cancellation error.
            mean = try_divide(weighted_sum(lambda v: v - minimum), total_weight)
            mean_square = try_divide(
                weighted_sum(lambda v: (v - minimum) ** 2), total_weight
            )
            weighted_var = variance(F.abs(mean_square - mean**2) * n, n)
            return weighted_var if statistic == "var" else sqrt(weighted_var)

        lags = range(self.before, -self.after - 1, -1)
        return self._statistic(
            value,
            [F.min(value)],
            finish,
            lambda window: [lag(value, n).over(window) for n in lags],
        )

    def _count(self, value: Column) -> RollingStatistic:
        return replace(self, min_values=0)._statistic(
            value, [], lambda n: n.cast("int")
        )

    def _needed(self) -> int:
        return self.size if self.min_values is None else self.min_values

    def _frame(self, window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(-self.before, self.after)

    def _statistic(
        self,
        value: Column,
        aggregates: list[Column],
        finish: Callable[..., Column],
        extra_parts: Callable[[WindowSpec], list[Column]] = lambda _: [],
    ) -> RollingStatistic:
        """Build a statistic that applies ``finish`` to the count, ``aggregates`` and ``extra_parts``.

        The result is null if the window has too few non-missing values.
        """

        def build_parts(window: WindowSpec) -> list[Column]:
            window_aggs = [
                agg.over(self._frame(window)) for agg in (F.count(value), *aggregates)
            ]
            return window_aggs + extra_parts(window)

        return RollingStatistic(
            self,
            build_parts,
            lambda n, *rest: when(n >= self._needed(), finish(n, *rest)),
        )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum terms as a balanced tree to avoid deeply nested expressions for large windows."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def triangular_weights(size: int) -> list[float]:
    """Return non-zero weights that increase linearly toward the centre of the window."""
    base = size + size % 2
    return [1 - abs(2 * i - size + 1) / base for i in range(size)]


def _mask_incomplete_pair(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    x, y = nan_to_null(x), nan_to_null(y)
    return when(y.isNotNull(), x), when(x.isNotNull(), y)


def rolling(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    statistics: Mapping[str, RollingStatistic],
) -> DataFrame:
    """Add rolling statistics built with ``Rows``.

    All statistics share one shuffle and one sort, and common window expressions are computed once.
    """
    grouped = Blocks.of(df, keys, order)
    window = grouped.window()
    parts = {}
    names_by_expr = {}

    def register_part(part: Column) -> Column:
        name = names_by_expr.get(str(part))
        if name is None or not _is_same_expression(grouped.rows, part, parts[name]):
            name = names_by_expr[str(part)] = f"_part_{len(parts)}"
            parts[name] = part
        return col(name)

    results = {
        name: s.finish(*map(register_part, s.parts(window)))
        for name, s in statistics.items()
    }
    windowed = grouped.frame(
        lambda _: parts,
        before=max(statistic.rows.before for statistic in statistics.values()),
        after=max(statistic.rows.after for statistic in statistics.values()),
    )
    return windowed.result(df, results)


def _is_same_expression(df: DataFrame, left: Column, right: Column) -> bool:
    return df.select(left).sameSemantics(df.select(right))


# A row enters time windows at its timestamp and exits one window length later. Each boundary rule
# needs one copy of the row, described by (tile offset, sort order among rows at the same timestamp).
_ENTRY_ORDER = {True: (0, 1), False: (0, 2)}
_EXIT_ORDER = {True: (1, 2), False: (1, 0)}
_TIME_SCANS = {
    "count": blocks.count,
    "sum": blocks.total,
    "min": blocks.least,
    "max": blocks.greatest,
}


def rolling_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: SortOrder,
    column: str,
    length: timedelta,
    statistics: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add statistics over a trailing time window of the given ``length``, regardless of row count.

    ``statistics`` maps each output column to a function (``count``, ``sum``, ``mean``, ``min`` or
    ``max``) and the window's closed bounds (``right``, ``left``, ``both`` or ``neither``). Rows
    later in ``tie_break`` order are always excluded, even if they have the same timestamp.

    Time is bucketed into tiles of the window's length, so every window is a suffix of one tile plus
    a prefix of the next (van Herk, 1992). Two running aggregates then give the result in constant
    time per row, whereas a range frame would re-aggregate the whole window for each row. For
    variance, distribution shape, covariance and quantiles, see
    ``time_windows.add_time_window_statistics``.
    """
    copies = [_ENTRY_ORDER[True]]
    scans = {}
    outputs = {}

    def build_window_aggregate(function: str, closed: str) -> Column:
        check_choice("statistic", function, _TIME_SCANS)
        check_choice("closed", closed, ("right", "left", "both", "neither"))
        partial_aggs = []
        for copy in (
            _ENTRY_ORDER[closed in ("right", "both")],
            _EXIT_ORDER[closed in ("left", "both")],
        ):
            if copy not in copies:
                copies.append(copy)
            value = when(
                col("_copy") == copies.index(copy), column_without_nan(df, column)
            )
            name = f"_{function}_{copies.index(copy)}"
            scans[name] = _TIME_SCANS[function](
                value, ScanFrame.ONWARD if copy[0] else ScanFrame.SO_FAR
            )
            partial_aggs.append(col(name))
        return scans[name].merge(*partial_aggs)

    for output, (function, closed) in statistics.items():
        if function == "mean":
            outputs[output] = try_divide(
                build_window_aggregate("sum", closed),
                build_window_aggregate("count", closed),
            )
        else:
            outputs[output] = build_window_aggregate(function, closed)

    tile_offset, phase = (get(lit(list(values)), "_copy") for values in zip(*copies))
    events_df = df.withColumn(
        "_copy", explode(lit(list(range(len(copies)))))
    ).withColumns(
        {
            "_tile": FixedPeriod(length).number(time_col) + tile_offset,
            "_within": pmod(epoch_micros(time_col), micros(length)),
            "_phase": phase,
        }
    )
    tiles = Blocks.of(events_df, [*keys, "_tile"], ["_within", "_phase", *tie_break])
    replicated = _replicate_after_shuffle(tiles, [offset for offset, _ in copies])
    scanned = replicated.with_columns({"_phase": phase}).scan(scans, summarising=tiles)
    masked_outputs = {
        name: when(isnotnull("_within"), value) for name, value in outputs.items()
    }
    return scanned.with_rows(scanned.rows.where("_copy = 0")).result(df, masked_outputs)


def _replicate_after_shuffle(tiles: Blocks, tile_offsets: list[int]) -> Blocks:
    """Shuffle each row once per tile, then create its other copies for that tile after the shuffle.

    ``tile_offsets`` holds the tile offset of each ``_copy``. If a tile is split into blocks, two
    copies may belong to different blocks, so each copy is shuffled separately.
    """
    same_tile_ids = [
        [i for i, other in enumerate(tile_offsets) if other == offset]
        for offset in tile_offsets
    ]
    copy_id = col("_copy")
    is_split = col(BLOCK_COLUMN) > 0
    is_first = copy_id.isin({ids[0] for ids in same_tile_ids})
    shuffled = tiles.with_rows(tiles.rows.where(is_split | is_first)).dealt()
    copy_ids = when(is_split, array(copy_id)).otherwise(
        get(lit(same_tile_ids), copy_id)
    )
    return shuffled.with_columns({"_copy": explode(copy_ids)})
