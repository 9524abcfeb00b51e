"""Missing value imputation for passenger records, in three stages from most to least reliable.

1. Passengers in cryosleep cannot spend, so their missing amounts are set to 0.
2. A travel group shares a route, so missing locations are filled with the group's mode.
3. Remaining nulls are filled with the training set's median or mode.

The third stage's statistics are fitted after the first two stages, which change the distributions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.numeric import truncate
from rowsmith.operators.groups import GROUP_SIZE, with_group_context
from rowsmith.operators.impute import ImputerModel, MedianModeImputer
from rowsmith.operators.missing import fill_constants
from rowsmith.operators.reshape import aggregate_per_item
from rowsmith.plans.passengers import (
    SPENDING_COLUMNS,
    BOOKING_FLAGS,
    DATASET,
    FREE_TEXT_COLUMNS,
    GROUP_ID,
    NUMERIC_COLUMNS,
    LOCATION_COLUMNS,
    TRAIN,
    union_datasets,
    with_parsed_fields,
)
from rowsmith.runtime.actions import run_concurrently
from rowsmith.runtime.scratch import Materializer, materialize, temporary_tables

MEDIAN_IMPUTED_COLUMNS = (*NUMERIC_COLUMNS, "cabin_num")
MODE_IMPUTED_COLUMNS = (*LOCATION_COLUMNS, "cabin_deck", "cabin_side", *BOOKING_FLAGS)


def impute_sleeper_amounts(passengers: DataFrame) -> DataFrame:
    """Fill null spending amounts with 0 for passengers known to be in cryosleep."""
    return fill_constants(
        passengers, dict.fromkeys(SPENDING_COLUMNS, 0.0), where=F.col("cryo_sleep")
    )


def impute_from_context(passengers: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Parse raw passengers, add ``group_size``, and apply the two stages that need no fitting.

    Travel groups are keyed by the ``within`` columns as well as the group id.
    """
    parsed = with_parsed_fields(passengers).drop(*FREE_TEXT_COLUMNS)
    return with_group_context(
        impute_sleeper_amounts(parsed), [*within, GROUP_ID], LOCATION_COLUMNS
    )


def fit_statistics(train: DataFrame) -> ImputerModel:
    """Fit the medians and modes for the last imputation stage on raw training data.

    Only the locations and the group size depend on other rows, so only those columns are shuffled,
    and they are aggregated immediately afterwards.
    """
    row_mode_columns = [
        name for name in MODE_IMPUTED_COLUMNS if name not in LOCATION_COLUMNS
    ]

    def fit_row_stats() -> ImputerModel:
        imputed = impute_sleeper_amounts(with_parsed_fields(train))
        return MedianModeImputer(MEDIAN_IMPUTED_COLUMNS, row_mode_columns).fit(imputed)

    def fit_group_stats() -> ImputerModel:
        counts = (
            impute_from_context(train).groupBy(GROUP_SIZE, *LOCATION_COLUMNS).count()
        )
        imputer = MedianModeImputer([GROUP_SIZE], LOCATION_COLUMNS, copiesCol="count")
        with temporary_tables(train.sparkSession) as materializer:
            return imputer.fit(materializer(counts, "group-tallies"))

    row_model, group_model = run_concurrently(
        train.sparkSession, fit_row_stats, fit_group_stats
    )
    return row_model.combined_with(group_model)


def clean(passengers: DataFrame, imputer_model: ImputerModel) -> DataFrame:
    """Apply all three imputation stages to raw passengers, using a fitted imputer."""
    return _impute_from_training_stats(impute_from_context(passengers), imputer_model)


def clean_datasets(
    train: DataFrame, test: DataFrame, materializer: Materializer = materialize
) -> tuple[DataFrame, ImputerModel]:
    """Return the cleaned union of both datasets and the imputer fitted on train.

    The result of the only full-row shuffle is materialized, as several column-pruned scans follow.
    """
    combined = impute_from_context(union_datasets(train, test), within=[DATASET])
    imputed = materializer(combined, "filled-passengers")
    imputer = MedianModeImputer(
        [*MEDIAN_IMPUTED_COLUMNS, GROUP_SIZE], MODE_IMPUTED_COLUMNS
    )
    imputer_model = imputer.fit(imputed.where(F.col(DATASET) == TRAIN))
    return _impute_from_training_stats(imputed, imputer_model), imputer_model


def audit_imputation(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count the missing values per dataset and column, and how many each stage would impute.

    The counts are derived from aggregates without running imputation, avoiding a full-row shuffle.
    """
    missing_counts = union_datasets(
        _count_missing_values(train), _count_missing_values(test)
    )
    # Each window partition has only one row per dataset.
    has_training_values = F.max(
        (F.col(DATASET) == TRAIN) & F.expr("known + by_rule > 0")
    ).over(Window.partitionBy("column_name"))
    remaining = F.expr("missing - by_rule - by_group")
    return missing_counts.select(
        DATASET,
        "column_name",
        "missing",
        "by_rule",
        "by_group",
        F.when(has_training_values, remaining).otherwise(0).alias("by_training"),
        F.when(has_training_values, 0).otherwise(remaining).alias("unfilled"),
    )


def _impute_from_training_stats(
    passengers: DataFrame, imputer_model: ImputerModel
) -> DataFrame:
    return imputer_model.transform(passengers).withColumns(
        {
            "cabin_num": truncate(F.col("cabin_num")),
            GROUP_SIZE: F.col(GROUP_SIZE).cast("bigint"),
        }
    )


def _count_missing_values(passengers: DataFrame) -> DataFrame:
    parsed = with_parsed_fields(passengers)
    names = [*MEDIAN_IMPUTED_COLUMNS, *MODE_IMPUTED_COLUMNS]
    aggregations = {
        "known": [F.count(name) for name in names],
        "missing": [F.count_if(F.isnull(name)) for name in names],
        "by_rule": [
            (
                F.count_if(F.isnull(name) & F.col("cryo_sleep"))
                if name in SPENDING_COLUMNS
                else F.lit(0)
            )
            for name in names
        ],
    }
    groups = parsed.groupBy(GROUP_ID).agg(
        *(
            F.when(F.count(name) > 0, F.count_if(F.isnull(name))).alias(name)
            for name in LOCATION_COLUMNS
        )
    )
    group_fill_counts = aggregate_per_item(
        groups,
        {"column_name": LOCATION_COLUMNS},
        {"by_group": [F.sum(name) for name in LOCATION_COLUMNS]},
    )
    return (
        aggregate_per_item(parsed, {"column_name": names}, aggregations)
        .join(F.broadcast(group_fill_counts), "column_name", "left")
        .fillna({"by_group": 0})
    )
