"""Named row-level validation rules with explicit null handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import all_of, column

REASON_SEPARATOR = "; "


class MissingColumnError(ValueError):
    """Raised when a required rule references a column that is missing from the table."""


@dataclass(frozen=True, eq=False)
class Rule:
    """A condition that marks a row as invalid.

    A row fails if ``violation`` is true, or if it is null and ``null_fails`` is set. An
    ``optional`` rule is skipped on tables that are missing any of its ``columns``.
    """

    name: str
    violation: Column
    columns: Sequence[str]
    null_fails: bool
    optional: bool = False

    def __post_init__(self):
        if not self.name or REASON_SEPARATOR in self.name:
            raise ValueError(
                f"a rule needs a name without {REASON_SEPARATOR!r}: {self.name!r}"
            )

    @cached_property
    def fails(self) -> Column:
        """The failure predicate. Never null, so no row is dropped from both sides of a split."""
        # Unlike coalesce(), this form simplifies to predicates that push down to the Parquet scan.
        if self.null_fails:
            return self.violation | self.violation.isNull()
        return self.violation & self.violation.isNotNull()

    def as_optional(self) -> Rule:
        return replace(self, optional=True)


def not_null(name: str, column_name: str) -> Rule:
    """Build a rule that rejects nulls. Empty strings pass."""
    return Rule(name, column(column_name).isNull(), [column_name], null_fails=True)


def positive(name: str, column_name: str) -> Rule:
    """Build a rule that rejects null, NaN, zero and negative numbers."""
    value = column(column_name)
    # Spark resolves the type check at planning time, so other types are never cast for isnan().
    is_nan = F.typeof(value).isin("float", "double") & F.isnan(value)
    return Rule(name, (value <= 0) | is_nan, [column_name], null_fails=True)


def not_future(name: str, column_name: str, today: date | Column) -> Rule:
    """Build a rule that rejects dates or timestamps on a day after ``today``. Nulls pass."""
    return Rule(
        name, column(column_name).cast("date") > today, [column_name], null_fails=False
    )


def forbidden_combination(name: str, values: Mapping[str, object]) -> Rule:
    """Build a rule that rejects rows matching all of ``values``, using null-safe equality."""
    matches = all_of(
        column(column_name).eqNullSafe(value) for column_name, value in values.items()
    )
    return Rule(name, matches, list(values), null_fails=False)


def sql_rule(
    name: str,
    fails_when: str,
    columns: Sequence[str],
    null_fails: bool,
    optional: bool = False,
) -> Rule:
    """Build a rule from a Spark SQL condition, such as one read from a configuration file."""
    return Rule(name, F.expr(fails_when), columns, null_fails, optional)


def get_applicable_rules(rules: Iterable[Rule], df: DataFrame) -> list[Rule]:
    """Return the rules whose columns all exist in ``df``, preserving their order."""
    available_columns = {name.lower() for name in df.columns}
    applicable_rules: dict[str, Rule] = {}
    for rule in rules:
        missing_columns = [
            name for name in rule.columns if name.lower() not in available_columns
        ]
        if missing_columns and not rule.optional:
            raise MissingColumnError(
                f"rule {rule.name} needs column {', '.join(missing_columns)}"
            )
        if rule.name in applicable_rules:
            raise ValueError(f"two rules are named {rule.name}")
        if not missing_columns:
            applicable_rules[rule.name] = rule
    return list(applicable_rules.values())
