"""Quarantine feature rows that fail validation so the valid rows can still be used."""

from pyspark.sql import DataFrame

from rowsmith.operators.rules import split_valid_invalid
from rowsmith.plans import checks
from rowsmith.plans.feature_tables import IndicatorLayout
from rowsmith.plans.passengers import union_datasets
from rowsmith.runtime.session import WIDE_PLAN_SETTINGS, session_defaults
from rowsmith.sources.tables import save_each, save_table


def quarantine_rows(train: DataFrame, test: DataFrame, output: str) -> DataFrame:
    """Write valid rows to ``clean_<dataset>`` and invalid rows, with reasons, to ``quarantine``.

    Returns the quarantine table. No rows are shuffled, modified or dropped.
    """
    (valid_train, invalid_train), (valid_test, invalid_test) = map(
        _split_valid_invalid, (train, test)
    )
    tables = {
        "clean_train": valid_train,
        "clean_test": valid_test,
        "quarantine": union_datasets(invalid_train, invalid_test),
    }
    with session_defaults(train.sparkSession, WIDE_PLAN_SETTINGS):
        return save_each(save_table, tables, output)["quarantine"]


def _split_valid_invalid(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    layout = IndicatorLayout.from_names(features.columns)
    rules_by_reason = {
        "null_cell": checks.null_rules(features.columns),
        "sleeper_spending": checks.sleeper_spending_rules(),
        "one_hot": checks.one_hot_rules(layout),
        "out_of_range": checks.range_rules(layout),
    }
    return split_valid_invalid(features, rules_by_reason)
