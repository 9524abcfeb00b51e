"""Feature table schema, column roles and one-hot indicator layout."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from rowsmith.functions.names import category_from_suffix, snake_case
from rowsmith.operators.encode import MAX_CATEGORIES, Indicator, indicators_by_prefix
from rowsmith.operators.groups import GROUP_SIZE
from rowsmith.plans.passengers import (
    SPENDING_COLUMNS,
    BOOKING_FLAGS,
    GROUP_ID,
    ID,
    LABEL,
)
from rowsmith.runtime.actions import collect_at_most, run_concurrently
from rowsmith.runtime.scratch import materialize, temporary_tables
from rowsmith.sources.csv_cells import NULL_VALUES, read_cells
from rowsmith.sources.csv_types import count_cast_failures, cast_columns
from rowsmith.sources.tables import read_input

# The columns that precede the indicators, in order. Test tables have no label.
BASE_COLUMN_TYPES = {
    ID: "string",
    "cryo_sleep": "int",
    "age": "double",
    "vip": "int",
    **dict.fromkeys(SPENDING_COLUMNS, "double"),
    LABEL: "boolean",
    "cabin_num": "bigint",
    GROUP_ID: "string",
    GROUP_SIZE: "bigint",
    "is_alone": "int",
    "total_spending": "double",
    "has_spent": "int",
    "is_child": "int",
}
FLAG_COLUMNS = (*BOOKING_FLAGS, "is_alone", "has_spent", "is_child")
ENCODED_FEATURES = (
    "home_planet",
    "destination",
    "cabin_deck",
    "cabin_side",
    "age_group",
)
EXPECTED_INDICATORS = 22


@dataclass(frozen=True)
class ParseErrorCounts:
    """Counts of cast failures per column and of malformed records skipped in the input files."""

    unreadable_cells: dict[str, int]
    skipped_records: int


def read_features(
    spark: SparkSession, path: str, missing: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Read a feature table from Parquet or CSV with a header, preserving its column layout."""
    return read_input(spark, path, BASE_COLUMN_TYPES, "int", missing)


def read_untrusted_features(
    spark: SparkSession,
    path: str,
    missing: Sequence[str] = NULL_VALUES,
    rename: Callable[[str], str] = snake_case,
) -> tuple[DataFrame, ParseErrorCounts]:
    """Read CSV feature files for validation, tolerating parse errors.

    Numeric columns are read as doubles, so that a flag of 0.5 is reported as out of range. Values
    that fail to cast become null and malformed records are skipped; both are counted.
    """
    with temporary_tables(spark) as materializer:
        read_result = read_cells(spark, path, missing, rename, materializer)
        cells = materializer(read_result.cells, "cells")
        numeric_columns = get_input_columns(cells.columns)
        types = {
            name: "double" if name in numeric_columns else BASE_COLUMN_TYPES[name]
            for name in cells.columns
        }
        features, *error_counts = run_concurrently(
            spark,
            lambda: materialize(
                cast_columns(cells, types, lenient=True), "delivered-features"
            ),
            lambda: count_cast_failures(cells, types),
            read_result.rejected.count,
        )
    return features, ParseErrorCounts(*error_counts)


def get_input_columns(names: Sequence[str]) -> list[str]:
    """Return the model input columns: all except the passenger id, group id and label."""
    return [name for name in names if name not in (ID, GROUP_ID, LABEL)]


def role_of(name: str) -> str:
    """Classify a model input column as ``flag``, ``indicator`` or ``numeric``."""
    if name in FLAG_COLUMNS:
        return "flag"
    return (
        "indicator"
        if name.startswith(tuple(f"{f}_" for f in ENCODED_FEATURES))
        else "numeric"
    )


def group_inputs_by_role(names: Sequence[str]) -> dict[str, list[str]]:
    """Group a table's model input columns by role."""
    inputs = get_input_columns(names)
    return {
        role: [n for n in inputs if role_of(n) == role] for role in map(role_of, inputs)
    }


def expected_categories(known_categories: DataFrame) -> set[tuple[str, str]]:
    """Collect the (feature, category) pairs that validation expects."""
    pairs = known_categories.select("feature", "category")
    return set(map(tuple, collect_at_most(pairs, MAX_CATEGORIES, "known categories")))


@dataclass(frozen=True)
class IndicatorLayout:
    """A feature table's one-hot indicators; ``unexpected`` names those that should not exist."""

    indicators: Sequence[Indicator]
    unexpected: Collection[str] = ()

    @classmethod
    def from_names(cls, names: Sequence[str]) -> "IndicatorLayout":
        """Infer the layout from column names, which preserve one-word categories such as decks."""
        return cls(
            [
                Indicator(feature, category_from_suffix(suffix), name)
                for feature in ENCODED_FEATURES
                for name, suffix in indicators_by_prefix(names, feature).items()
            ]
        )

    def expecting(self, pairs: Iterable[tuple[str, str]]) -> "IndicatorLayout":
        """Mark as unexpected each indicator whose (feature, category) is not in ``pairs``."""
        expected = set(pairs)
        unexpected = {
            i.column_name
            for i in self.indicators
            if (i.feature, i.category) not in expected
        }
        return replace(self, unexpected=unexpected)

    def categories(self, feature: str) -> dict[str, str]:
        """Map each of a feature's indicator columns to its category."""
        return {
            i.column_name: i.category for i in self.indicators if i.feature == feature
        }

    def expected_columns(self, feature: str) -> list[str]:
        """Return a feature's expected indicator columns; exactly one must be set in each row."""
        return [
            name for name in self.categories(feature) if name not in self.unexpected
        ]
