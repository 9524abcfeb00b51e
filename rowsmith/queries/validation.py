"""Queries that validate feature tables, using the archived tables unless stated otherwise."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.errors import DataError
from rowsmith.operators.profile import unpivot_categories
from rowsmith.operators.relational import join_on_key, find_unmatched_keys
from rowsmith.operators.reshape import split_labelled_unlabelled, union_with_source
from rowsmith.plans import checks, consistency
from rowsmith.plans.feature_tables import read_untrusted_features
from rowsmith.plans.passengers import (
    DATASET,
    ID,
    LABEL,
    TEST,
    TRAIN,
    extract_categorical_features,
    union_datasets,
)
from rowsmith.plans.quarantine import quarantine_rows
from rowsmith.plans.validation import prepare_and_validate, validate
from rowsmith.queries._tables import (
    ARCHIVED_FEATURES,
    table,
    read_tables,
    read_train_and_test,
)
from rowsmith.runtime.actions import run_concurrently
from rowsmith.runtime.scratch import new_scratch_path
from rowsmith.sources.packed_files import unpack_files


def validate_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eight checks, write the report, and return each check's violations per dataset."""
    return validate(
        _load_validation_tables(spark, data_dir), new_scratch_path(spark, "validation")
    ).results(spark)


def validate_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eight checks on manually edited CSV exports and count values that fail to cast."""
    raw, files = read_tables(spark, data_dir, "archive_passengers", "csv_files")
    required_folders = [f"{dataset}_features" for dataset in (TRAIN, TEST)]
    exports = files.where(F.col("folder").isin(required_folders))
    folders = unpack_files(exports, new_scratch_path(spark, "files"))
    if missing_folders := [name for name in required_folders if name not in folders]:
        raise DataError(f"there are no files in {' and '.join(missing_folders)}")
    read_actions = (
        partial(read_untrusted_features, spark, folders[n], rename=str)
        for n in required_folders
    )
    features, cast_failures = zip(*run_concurrently(spark, *read_actions), strict=True)
    tables = checks.build_validation_tables(
        *split_labelled_unlabelled(raw, LABEL), *features
    )
    output_dir = new_scratch_path(spark, "validation")
    return validate(
        tables, output_dir, dict(zip(tables, cast_failures, strict=True))
    ).results(spark)


def prepare_then_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature tables from train and test, and run all checks on the written files."""
    train, test = read_train_and_test(spark, data_dir)
    categories = table(spark, data_dir, "known_categories")
    output_dir = new_scratch_path(spark, "features")
    return prepare_and_validate(train, test, categories, output_dir).results(spark)


def check_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the feature tables have the expected size, no nulls and matching columns."""
    return checks.run_check(_load_validation_tables(spark, data_dir), checks.shape)


def check_row_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the feature tables contain exactly the same passenger IDs as the raw tables."""
    return checks.run_check(
        _load_validation_tables(spark, data_dir), checks.row_identity
    )


def check_label_preserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every training label is unchanged."""
    return checks.run_check(
        {TRAIN: _load_validation_tables(spark, data_dir)[TRAIN]}, checks.label_preserved
    )


def check_cabin_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the encoded deck, number and side reconstruct each non-null raw cabin."""
    return checks.run_check(
        _load_validation_tables(spark, data_dir), checks.cabin_parsing
    )


def check_group_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each group ID matches the passenger ID prefix, ignoring leading zeros."""
    return checks.run_check(_load_validation_tables(spark, data_dir), checks.group_id)


def check_sleeper_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that cryosleep passengers have no spending."""
    return checks.run_check(
        _load_validation_tables(spark, data_dir), checks.sleeper_spending
    )


def check_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each feature's one-hot columns sum to exactly one in every row."""
    return checks.run_check(_load_validation_tables(spark, data_dir), checks.one_hot)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ages, cabin numbers, spending, flags and indicators are within their valid ranges."""
    return checks.run_check(_load_validation_tables(spark, data_dir), checks.ranges)


def check_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that imputation preserved every non-null age, spending amount and booking flag."""
    return checks.run_check(
        _load_validation_tables(spark, data_dir), consistency.known_values
    )


def check_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each row's totals, flags and age group are consistent with their source columns."""
    return checks.run_check(
        _load_validation_tables(spark, data_dir), consistency.derived_features
    )


def align_raw_and_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw and processed training rows on passenger ID to compare their values."""
    train = _load_validation_tables(spark, data_dir)[TRAIN]
    common_cols = [
        name
        for name in train.raw.columns
        if name in train.features.columns and name != ID
    ]
    comparison_cols = (
        f"{name}_{suffix}" for name in common_cols for suffix in ("raw", "proc")
    )
    return join_on_key(train.raw, train.features, ID).select(ID, *comparison_cols)


def key_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the passenger IDs that appear in either the raw or the feature table, but not both."""
    datasets = _load_validation_tables(spark, data_dir).items()
    return union_with_source(
        {name: find_unmatched_keys(t.raw, t.features, ID) for name, t in datasets},
        DATASET,
    )


def quarantine_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feature rows that violate a rule and count them per passenger and reason."""
    train, test = read_tables(spark, data_dir, *ARCHIVED_FEATURES)
    return (
        quarantine_rows(train, test, new_scratch_path(spark, "quarantine"))
        .select(DATASET, ID, F.explode("reasons").alias("reason"))
        .groupBy(DATASET, ID, "reason")
        .agg(F.count("*").alias("n_rows"))
    )


def unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown raw categories in train and test that would create unexpected one-hot columns."""
    features = {
        name: expr
        for name, expr in extract_categorical_features().items()
        if name != "age_group"
    }
    return (
        unpivot_categories(
            union_datasets(*read_train_and_test(spark, data_dir)),
            features,
            keep=[DATASET],
        )
        .groupBy(DATASET, "feature", "category")
        .agg(F.count("*").alias("n_rows"))
        .join(
            table(spark, data_dir, "known_categories"),
            ["feature", "category"],
            "left_anti",
        )
        .select(DATASET, "feature", "category", "n_rows")
    )


def _load_validation_tables(
    spark: SparkSession, data_dir: str
) -> checks.ValidationTables:
    raw, *features = read_tables(
        spark, data_dir, "archive_passengers", *ARCHIVED_FEATURES
    )
    return checks.build_validation_tables(
        *split_labelled_unlabelled(raw, LABEL), *features
    )
