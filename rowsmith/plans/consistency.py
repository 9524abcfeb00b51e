"""Two consistency checks for incorrect values that the eight standard checks do not detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.indicators import indicator
from rowsmith.functions.logic import any_of, as_bit
from rowsmith.functions.names import category_suffix
from rowsmith.functions.numeric import is_close
from rowsmith.operators.groups import GROUP_SIZE
from rowsmith.operators.relational import join_on_key
from rowsmith.operators.rules import Rule, count_violations
from rowsmith.plans.checks import ValidationTable
from rowsmith.plans.passengers import (
    AGE_GROUPS,
    BOOKING_FLAGS,
    ID,
    NUMERIC_COLUMNS,
    age_group,
    is_child,
    total_spending,
)


def known_values(table: ValidationTable) -> DataFrame:
    """Count the matched rows whose non-null raw value has changed, per column."""
    rules = [
        Rule(
            name,
            broken=~F.col(f"{name}_proc").eqNullSafe(
                F.col(f"{name}_raw").cast("double")
            ),
            scope=F.isnotnull(f"{name}_raw"),
        )
        for name in (*NUMERIC_COLUMNS, *BOOKING_FLAGS)
    ]
    raw = table.raw.select(ID, *NUMERIC_COLUMNS, *BOOKING_FLAGS)
    counts = count_violations(join_on_key(raw, table.rows(), ID), rules)
    return counts.withColumnRenamed("rule_name", "column_name")


def derived_features(table: ValidationTable) -> DataFrame:
    """Count the rows in which each derived feature is inconsistent with its source columns."""
    expected_age_group = age_group()
    actual_total = F.col("total_spending")
    flags = {
        "has_spent": actual_total > 0,
        "is_child": is_child(),
        "is_alone": F.col(GROUP_SIZE) == 1,
    }
    age_group_columns = {
        f"age_group_{category_suffix(name)}": name for name in AGE_GROUPS
    }
    age_group_mismatches = (
        ~F.col(column).eqNullSafe(indicator(expected_age_group, name))
        for column, name in age_group_columns.items()
        if column in table.features.columns
    )
    rules = [
        Rule(
            "total_spending", ~is_close(actual_total, total_spending(), relative=1e-9)
        ),
        *(
            Rule(name, ~F.col(name).eqNullSafe(as_bit(flag)))
            for name, flag in flags.items()
        ),
        Rule("age_group", any_of(age_group_mismatches)),
    ]
    return count_violations(table.rows(), rules).withColumnRenamed(
        "rule_name", "feature"
    )
