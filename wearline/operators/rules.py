"""Table validation against user-defined, per-field rules.

Null violates only ``Required``. Strings are compared as is, without trimming.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    cardinality,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from wearline.functions.missing import is_finite, is_floating, named
from wearline.operators.filters import SplitResult
from wearline.sources.files import write_partitioned_and_reload

_VIOLATIONS_TYPE = "array<struct<field_name: string, rule: string, message: string>>"


@dataclass(frozen=True)
class Rule(ABC):
    """A validation rule for one field, named after its class, with an optional custom message."""

    message: str | None = field(default=None, kw_only=True)

    @abstractmethod
    def is_broken(self, value: Column, data_type: DataType) -> Column:
        """Return whether a value violates the rule; a null result means no violation."""

    @abstractmethod
    def demand(self) -> str:
        """Describe the requirement for use in the default violation message."""


@dataclass(frozen=True)
class Required(Rule):
    """The value must not be null."""

    def is_broken(self, value: Column, data_type: DataType) -> Column:
        return value.isNull()

    def demand(self) -> str:
        return "must be given"


@dataclass(frozen=True)
class Range(Rule):
    """The value must be finite and within bounds. Each bound is optional and may be exclusive."""

    low: object = None
    high: object = None
    include_low: bool = True
    include_high: bool = True

    def is_broken(self, value: Column, data_type: DataType) -> Column:
        is_below = value < self.low if self.include_low else value <= self.low
        is_above = value > self.high if self.include_high else value >= self.high
        return (
            is_below
            | is_above
            | (~is_finite(value) if is_floating(data_type) else lit(False))
        )

    def demand(self) -> str:
        bounds = {
            "at least" if self.include_low else "above": self.low,
            "at most" if self.include_high else "below": self.high,
        }
        constraints = [
            f"{label} {bound}" for label, bound in bounds.items() if bound is not None
        ]
        return f"must be {' and '.join(constraints) or 'finite'}"


@dataclass(frozen=True)
class Length(Range):
    """The length of a string (in code points), array or map must be within bounds."""

    def is_broken(self, value: Column, data_type: DataType) -> Column:
        length_fn = (
            cardinality if isinstance(data_type, (ArrayType, MapType)) else length
        )
        return value.isNotNull() & super().is_broken(length_fn(value), data_type)

    def demand(self) -> str:
        return f"{super().demand()} long"


@dataclass(frozen=True)
class Pattern(Rule):
    """The string must match a Java regular expression, anchored at the start only."""

    pattern: str

    def is_broken(self, value: Column, data_type: DataType) -> Column:
        return ~value.rlike(rf"\A(?:{self.pattern})")

    def demand(self) -> str:
        return f"must match {self.pattern}"


@dataclass(frozen=True)
class Choice(Rule):
    """The value must be one of ``choices``."""

    choices: Collection

    def is_broken(self, value: Column, data_type: DataType) -> Column:
        return value.isNotNull() & ~value.isin(
            [c for c in self.choices if c is not None]
        )

    def demand(self) -> str:
        return f"must be one of {', '.join(map(str, self.choices))}"


Rules = Mapping[str, Sequence[Rule]]


def violations(df: DataFrame, rules: Rules) -> Column:
    """Return an array with the ``field_name``, ``rule`` and ``message`` of each violation in a row."""

    def build_violation(name: str, rule: Rule) -> Column:
        details = (
            name,
            type(rule).__name__.lower(),
            rule.message or f"{name} {rule.demand()}",
        )
        is_violated = rule.is_broken(named(name), df.schema[name].dataType)
        return when(is_violated, struct(*map(lit, details)))

    checks = [
        build_violation(name, rule)
        for name, field_rules in rules.items()
        for rule in field_rules
    ]
    return array_compact(array(*checks).cast(_VIOLATIONS_TYPE))


def split_by_rules(df: DataFrame, rules: Rules, path: str) -> SplitResult:
    """Write valid rows to ``verdict=clean`` and invalid rows to ``verdict=quarantined``.

    Quarantined rows include their ``violations``. A single write produces both partitions, so each
    row ends up in exactly one of them.
    """
    verdict = when(array_size("violations") == 0, "clean").otherwise("quarantined")
    validated_df = df.select("*", violations(df, rules).alias("violations"))
    reloaded_df = write_partitioned_and_reload(
        validated_df.select("*", verdict.alias("verdict")), path, "verdict"
    )
    return SplitResult(
        reloaded_df.filter("verdict = 'clean'").drop("verdict", "violations"),
        reloaded_df.filter("verdict = 'quarantined'").drop("verdict"),
    )
