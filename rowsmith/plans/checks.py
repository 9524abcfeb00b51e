"""The eight data quality checks that validate feature tables against the raw passenger data."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.indicators import decode_indicators
from rowsmith.functions.logic import any_of, is_true
from rowsmith.functions.names import column, columns_by_name
from rowsmith.functions.numeric import is_close, row_sum
from rowsmith.functions.text import parse_integer
from rowsmith.operators.profile import table_size
from rowsmith.operators.relational import count_key_occurrences
from rowsmith.operators.reshape import (
    aggregate_per_item,
    expand_rows,
    union_with_source,
)
from rowsmith.operators.rules import (
    Rule,
    between,
    count_violations,
    not_negative,
    one_of,
    with_pass_flag,
)
from rowsmith.operators.skew import lookup_join
from rowsmith.plans.exports import columns_match
from rowsmith.plans.feature_tables import (
    ENCODED_FEATURES,
    EXPECTED_INDICATORS,
    BASE_COLUMN_TYPES,
    IndicatorLayout,
)
from rowsmith.plans.passengers import (
    SPENDING_COLUMNS,
    BOOKING_FLAGS,
    DATASET,
    GROUP_ID,
    ID,
    LABEL,
    OLDEST,
    TEST,
    TRAIN,
    YOUNGEST,
    parse_cabin,
    extract_group_id,
)


@dataclass(frozen=True)
class ValidationTable:
    """A feature table paired with its raw passenger data, which must have unique ids.

    ``aligned`` indicates whether its columns match those of the other dataset.
    """

    raw: DataFrame
    features: DataFrame
    layout: IndicatorLayout
    aligned: bool
    expected_indicators: int

    @property
    def labelled(self) -> bool:
        """Whether the feature table should have a label."""
        return LABEL in self.raw.columns

    def raw_row_count(self) -> Column:
        """Return the raw row count as a scalar subquery."""
        return self.raw.agg(F.count("*")).scalar()

    def rows(self) -> DataFrame:
        """Return the feature rows, adding missing columns as nulls so that every check can run."""
        types = BASE_COLUMN_TYPES | {
            indicator.column_name: "int" for indicator in self.layout.indicators
        }
        missing = sorted(set(types) - set(self.features.columns))
        return self.features.withColumns(
            {name: F.lit(None).cast(types[name]) for name in missing}
        )

    def matched_rows(self) -> DataFrame:
        """Inner join the feature rows to the raw rows, adding ``cabin`` and ``raw_label``."""
        raw_label = F.col(LABEL) if self.labelled else F.lit(None).cast("boolean")
        raw = self.raw.select(ID, "cabin", raw_label.alias("raw_label"))
        return lookup_join(self.rows().drop("cabin"), raw, [ID])


ValidationTables = Mapping[str, ValidationTable]
Count = Column | int


def build_validation_tables(
    raw_train: DataFrame,
    raw_test: DataFrame,
    train: DataFrame,
    test: DataFrame,
    layout: IndicatorLayout | None = None,
    expected_indicators: int = EXPECTED_INDICATORS,
) -> ValidationTables:
    """Pair each feature table with its raw data; infer an omitted layout from column names."""
    aligned = columns_match(train, test)

    def build_table(raw: DataFrame, features: DataFrame) -> ValidationTable:
        resolved_layout = layout or IndicatorLayout.from_names(features.columns)
        return ValidationTable(
            raw, features, resolved_layout, aligned, expected_indicators
        )

    return {
        TRAIN: build_table(raw_train, train),
        TEST: build_table(raw_test.drop(LABEL), test),
    }


def run_check(
    tables: ValidationTables, check: Callable[[ValidationTable], DataFrame]
) -> DataFrame:
    """Run a check on each dataset, union the results and add a ``passed`` flag."""
    return with_pass_flag(
        union_with_source(
            {name: check(table) for name, table in tables.items()}, DATASET
        )
    )


def null_rules(names: Sequence[str]) -> list[Rule]:
    """Require the named columns to be non-null."""
    return [Rule(name, column(name).isNull()) for name in names]


def label_rules() -> list[Rule]:
    """Require each matched row's label to be non-null and equal to the raw label."""
    return [Rule(LABEL, ~is_true(F.col(LABEL) == F.col("raw_label")))]


def cabin_rules(layout: IndicatorLayout) -> list[Rule]:
    """Require the encoded deck, number and side to match the raw cabin, where it is non-null."""
    cabin_parts = parse_cabin()
    has_cabin = F.isnotnull("cabin")

    def is_mismatch(feature: str) -> Column:
        return ~is_true(
            decode_indicators(layout.categories(feature)) == cabin_parts[feature]
        )

    return [
        Rule("deck", is_mismatch("cabin_deck"), has_cabin),
        Rule(
            "number", ~is_close(cabin_parts["cabin_num"], F.col("cabin_num")), has_cabin
        ),
        Rule("side", is_mismatch("cabin_side"), has_cabin),
    ]


def group_rules() -> list[Rule]:
    """Require the group to equal the id prefix, as integers since CSV tools drop leading zeros."""
    actual_group = parse_integer(F.col(GROUP_ID).cast("string"))
    return [Rule(GROUP_ID, ~is_true(actual_group == parse_integer(extract_group_id())))]


def sleeper_spending_rules() -> list[Rule]:
    """Require all spending columns to be non-null and 0 for passengers in cryosleep."""
    nonzero_or_null = any_of(~F.col(name).eqNullSafe(0) for name in SPENDING_COLUMNS)
    return [Rule("amounts", nonzero_or_null, scope=F.col("cryo_sleep") == 1)]


def indicator_sums(layout: IndicatorLayout) -> dict[str, Column]:
    """Return the row-wise sum of the expected indicators for each encoded feature."""
    return {
        feature: row_sum(
            c.cast("double") for c in columns_by_name(layout.expected_columns(feature))
        )
        for feature in ENCODED_FEATURES
    }


def one_hot_rules(layout: IndicatorLayout) -> list[Rule]:
    """Require each encoded feature's indicators to sum to 1; a feature with none always fails."""
    return [
        Rule(feature, total != 1, unmeetable=not layout.categories(feature))
        for feature, total in indicator_sums(layout).items()
    ]


def range_rules(layout: IndicatorLayout) -> list[Rule]:
    """Require plausible ages, non-negative numbers, and binary booking flags and indicators."""
    binary_columns = [
        *BOOKING_FLAGS,
        *(indicator.column_name for indicator in layout.indicators),
    ]
    return [
        between("age", YOUNGEST, OLDEST),
        *map(not_negative, ("cabin_num", *SPENDING_COLUMNS)),
        *(one_of(name, (0, 1)) for name in binary_columns),
    ]


def shape_comparisons(
    table: ValidationTable, raw_rows: Count, feature_rows: Count, null_cells: Count
) -> dict[str, tuple[Count, Count]]:
    """Return (expected, actual) pairs for row count, column count, null count and column order."""
    expected_column_count = (
        len(BASE_COLUMN_TYPES) + table.expected_indicators - (not table.labelled)
    )
    return {
        "row_count": (raw_rows, feature_rows),
        "column_count": (expected_column_count, len(table.features.columns)),
        "null_cells": (0, null_cells),
        "column_order": (0, int(not table.aligned)),
    }


def shape(table: ValidationTable) -> DataFrame:
    """Report deviations from the expected dimensions, null count and column order."""
    comparisons = shape_comparisons(
        table, *columns_by_name(["raw_rows", "n_rows", "null_cells"])
    )
    rows = (
        {"rule_name": F.lit(name), "expected": F.lit(expected), "actual": F.lit(actual)}
        for name, (expected, actual) in comparisons.items()
    )
    return (
        table_size(table.features)
        .withColumn("raw_rows", table.raw_row_count())
        .select(expand_rows(*rows))
        .withColumn("violations", F.abs(F.col("actual") - F.col("expected")))
    )


def row_identity(table: ValidationTable) -> DataFrame:
    """Count missing and extra ids. Duplicate ids are reported but are not violations."""
    counts = count_key_occurrences(table.raw, table.rows(), ID).selectExpr(
        "count_if(source_rows > 0) AS raw_ids",
        "count_if(derived_rows = 0) AS missing_ids",
        "count_if(source_rows = 0) AS extra_ids",
        "count_if(derived_rows > 1) AS repeated_ids",
    )
    return counts.withColumn("violations", F.col("missing_ids") + F.col("extra_ids"))


def label_preserved(table: ValidationTable) -> DataFrame:
    """Count the matched rows whose label changed, and include the raw row count."""
    counts = count_violations(table.matched_rows(), label_rules())
    return counts.select(
        table.raw_row_count().alias("raw_rows"), "checked", "violations"
    )


def cabin_parsing(table: ValidationTable) -> DataFrame:
    """Count the deck, number and side values that do not match the raw cabin."""
    return count_violations(table.matched_rows(), cabin_rules(table.layout))


def group_id(table: ValidationTable) -> DataFrame:
    """Count the matched rows with an incorrect travel group id."""
    return count_violations(table.matched_rows(), group_rules()).drop("rule_name")


def sleeper_spending(table: ValidationTable) -> DataFrame:
    """Count the passengers in cryosleep with non-zero or null spending."""
    return count_violations(table.rows(), sleeper_spending_rules()).drop("rule_name")


def one_hot(table: ValidationTable) -> DataFrame:
    """Count the rows whose indicators do not sum to 1, with the min and max sum, per feature."""
    sums = [total.cast("bigint") for total in indicator_sums(table.layout).values()]
    aggregations = {
        "min_sum": [F.min(total) for total in sums],
        "max_sum": [F.max(total) for total in sums],
        "checked": [F.count("*")] * len(sums),
        "violations": [rule.violations() for rule in one_hot_rules(table.layout)],
    }
    return aggregate_per_item(table.rows(), {"feature": ENCODED_FEATURES}, aggregations)


def ranges(table: ValidationTable) -> DataFrame:
    """Count the out-of-range values in each checked column."""
    counts = count_violations(table.rows(), range_rules(table.layout))
    return counts.withColumnRenamed("rule_name", "column_name")
