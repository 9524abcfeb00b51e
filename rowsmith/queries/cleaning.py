"""Queries that parse raw passenger records and impute missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.groups import GROUP_SIZE, with_group_context
from rowsmith.operators.medians import exact_medians
from rowsmith.operators.missing import count_row_nulls
from rowsmith.plans import cleaning
from rowsmith.plans.forests import build_baseline_imputer
from rowsmith.plans.passengers import (
    SPENDING_COLUMNS,
    DATASET,
    FREE_TEXT_COLUMNS,
    GROUP_ID,
    ID,
    LABEL,
    LOCATION_COLUMNS,
    extract_cabin_suffix,
    union_datasets,
    extract_group_id,
    with_parsed_fields,
)
from rowsmith.queries._tables import table, read_train_and_test, read_train
from rowsmith.runtime.actions import create_small_dataframe
from rowsmith.runtime.scratch import new_scratch_path
from rowsmith.sources.fitted import save_model


def parse_cabin_and_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each training passenger's cabin and ID into typed columns."""
    cabin_cols = [
        "cabin_deck",
        "cabin_num",
        "cabin_side",
        extract_cabin_suffix().alias("last_piece"),
    ]
    return with_parsed_fields(read_train(spark, data_dir)).select(
        ID, GROUP_ID, *cabin_cols
    )


def travel_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's travel group size, computed per dataset."""
    passengers = _read_passengers_with_group_id(spark, data_dir).select(
        DATASET, ID, GROUP_ID
    )
    group_sizes = with_group_context(passengers, [DATASET, GROUP_ID])
    return group_sizes.withColumn("is_alone", F.col(GROUP_SIZE) == 1)


def impute_sleeper_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null spending with 0 for cryosleep passengers and count the imputed values per row."""
    null_count = count_row_nulls(SPENDING_COLUMNS)
    train = read_train(spark, data_dir).withColumn("gaps_before", null_count)
    return cleaning.impute_sleeper_amounts(train).select(
        ID,
        "cryo_sleep",
        *SPENDING_COLUMNS,
        (F.col("gaps_before") - null_count).alias("filled_cells")
    )


def impute_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing home planets and destinations with the travel group's mode."""
    passengers = _read_passengers_with_group_id(spark, data_dir).select(
        DATASET, ID, GROUP_ID, *LOCATION_COLUMNS
    )
    return with_group_context(passengers, [DATASET, GROUP_ID], LOCATION_COLUMNS).drop(
        GROUP_SIZE
    )


def fit_imputation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the training medians and modes used to impute passenger tables."""
    model = cleaning.fit_statistics(read_train(spark, data_dir))
    save_model(spark, model, new_scratch_path(spark, "statistics"))
    return model.statistics(spark)


def impute_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the test set with the medians and modes of the raw training set."""
    train, test = read_train_and_test(spark, data_dir)
    return build_baseline_imputer().fit(train).transform(test.drop(*FREE_TEXT_COLUMNS))


def clean_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger records after all three imputation stages and before encoding."""
    cleaned, _ = cleaning.clean_datasets(*read_train_and_test(spark, data_dir))
    return cleaned.drop(LABEL, GROUP_ID, GROUP_SIZE)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column and how many each imputation stage fills."""
    return cleaning.audit_imputation(*read_train_and_test(spark, data_dir))


def exact_medians_many_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians of ``lineitem`` columns, including a high-cardinality price column."""
    columns = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    medians = exact_medians(table(spark, data_dir, "lineitem"), columns)
    rows = [(name, median.known_rows, median.value) for name, median in medians.items()]
    return create_small_dataframe(
        spark, rows, "column_name string, known_rows bigint, median_value double"
    )


def _read_passengers_with_group_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_datasets(*read_train_and_test(spark, data_dir)).withColumn(
        GROUP_ID, extract_group_id()
    )
