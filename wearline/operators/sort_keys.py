"""Sort orders that, unlike Spark's sort expressions, can be inspected and reversed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    desc_nulls_first,
    desc_nulls_last,
    expr,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


@dataclass(frozen=True)
class SortKey:
    """One column of a sort order. Nulls sort last by default in both directions."""

    name: str
    descending: bool = False
    nulls_first: bool = False

    def reversed(self) -> "SortKey":
        """Return a key with the opposite direction and null ordering."""
        return SortKey(self.name, not self.descending, not self.nulls_first)

    def column(self) -> Column:
        """Return the sort expression for ``orderBy``."""
        if self.descending:
            return (desc_nulls_first if self.nulls_first else desc_nulls_last)(
                self.name
            )
        return (asc_nulls_first if self.nulls_first else asc_nulls_last)(self.name)


SortOrder = Sequence[str | SortKey]


def descending(name: str) -> SortKey:
    """Return a descending sort key with nulls last."""
    return SortKey(name, descending=True)


def to_sort_keys(order: SortOrder) -> list[SortKey]:
    """Normalize a sort order by converting column names to ascending sort keys."""
    return [SortKey(key) if isinstance(key, str) else key for key in order]


def reverse_order(order: SortOrder) -> list[SortKey]:
    """Reverse the direction and null ordering of every key."""
    return [key.reversed() for key in to_sort_keys(order)]


def to_sort_columns(order: SortOrder) -> list[Column]:
    """Convert a sort order to expressions for ``orderBy``."""
    return [key.column() for key in to_sort_keys(order)]


def to_sortable_struct(order: SortOrder, schema: StructType | None = None) -> Column:
    """Build a struct that compares according to ``order``, for ``<``, ``min_by`` and ``max_by``.

    The table's ``schema`` is only required for descending keys.
    """
    fields = []
    for key in to_sort_keys(order):
        fields.append(
            f"isnotnull(`{key.name}`)" if key.nulls_first else f"isnull(`{key.name}`)"
        )
        if not key.descending:
            fields.append(f"`{key.name}`")
        elif schema is None:
            raise ValueError(
                f"An ascending order is needed here, but {key.name} descends"
            )
        else:
            fields.append(
                _descending_key_sql(f"`{key.name}`", schema[key.name].dataType)
            )
    return expr(
        f"struct({', '.join(f'{field} AS k{i}' for i, field in enumerate(fields))})"
    )


def _descending_key_sql(column: str, data_type: DataType) -> str:
    """Return a SQL expression whose ascending order matches the column's descending order."""
    if isinstance(data_type, BooleanType):
        return f"NOT {column}"
    if isinstance(data_type, IntegralType):
        return f"~{column}"
    if isinstance(data_type, NumericType):
        return f"struct(NOT isnan({column}), -{column})"
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return f"TIMESTAMP_NTZ '1970-01-01' - {column}"
    if isinstance(data_type, TimestampType):
        return f"~unix_micros({column})"
    if isinstance(data_type, (StringType, BinaryType)):
        # The 'G' terminator makes a prefix sort after all longer strings that start with it.
        return (
            f"translate(hex({column}), '0123456789ABCDEF', 'FEDCBA9876543210') || 'G'"
        )
    raise TypeError(f"Cannot order {data_type.simpleString()} downward")
