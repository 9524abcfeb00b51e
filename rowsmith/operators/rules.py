"""Data quality rules defined as column expressions, so they can all run in a single pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.logic import any_of, is_true
from rowsmith.functions.names import column
from rowsmith.operators.reshape import aggregate_per_item


@dataclass(frozen=True, eq=False)
class Rule:
    """A named row-level data quality check.

    A row violates the rule when ``broken`` is true; a null result passes. If ``scope`` is set, only
    matching rows are checked. ``unmeetable`` marks a rule that the schema itself violates, which
    reports at least one violation even for an empty DataFrame.
    """

    name: str
    broken: Column
    scope: Column | None = None
    unmeetable: bool = False

    @property
    def violated(self) -> Column:
        """True for in-scope rows that violate the rule."""
        return self.broken if self.scope is None else self.scope & self.broken

    def violations(self) -> Column:
        """Return an aggregate expression that counts violations."""
        count = F.count_if(self.violated)
        return F.greatest(count, F.lit(1)) if self.unmeetable else count


def between(name: str, low: float, high: float) -> Rule:
    """Require a column to be within an inclusive range. Nulls pass."""
    return Rule(name, ~column(name).between(low, high))


def not_negative(name: str) -> Rule:
    """Require a column to be non-negative. Nulls pass."""
    return Rule(name, column(name) < 0)


def one_of(name: str, allowed: Sequence) -> Rule:
    """Require a column to hold one of the allowed values. Nulls fail."""
    return Rule(name, ~is_true(column(name).isin(*allowed)))


def count_violations(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``checked`` rows and ``violations`` per ``rule_name`` in a single pass."""
    row_count = F.count("*")
    aggs = {
        "checked": [
            row_count if rule.scope is None else F.count_if(rule.scope)
            for rule in rules
        ],
        "violations": [rule.violations() for rule in rules],
    }
    return aggregate_per_item(
        df, {"rule_name": [rule.name for rule in rules]}, aggs, by
    )


def with_pass_flag(counts_df: DataFrame) -> DataFrame:
    """Add ``passed``, which is true where there are no ``violations``."""
    return counts_df.withColumn("passed", F.col("violations") == 0)


def split_valid_invalid(
    df: DataFrame, reasons: Mapping[str, Sequence[Rule]]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows, adding a ``reasons`` array to the invalid rows.

    A reason is included when the row violates at least one of its rules.
    """
    failures = {
        name: any_of(rule.violated for rule in rules) for name, rules in reasons.items()
    }
    is_invalid = any_of(failures.values())
    reason_list = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in failures.items()))
    )
    return df.where(~is_invalid), df.where(is_invalid).withColumn(
        "reasons", reason_list
    )
