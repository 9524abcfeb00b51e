"""Queries that derive, encode and scale model features."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.indicators import decode_indicators
from rowsmith.functions.logic import as_bit
from rowsmith.functions.names import column
from rowsmith.operators.encode import CategoryEncoder, indicators_by_prefix
from rowsmith.operators.profile import unpivot_categories
from rowsmith.operators.running import running_totals
from rowsmith.operators.scale import Standardizer
from rowsmith.plans.feature_tables import ENCODED_FEATURES, BASE_COLUMN_TYPES
from rowsmith.plans.forests import get_baseline_display_names, fit_baseline_inputs
from rowsmith.plans.logistic import (
    COMPACT_INPUTS,
    INTERACTION_INPUTS,
    build_compact_stages,
    fit_input_pipeline,
)
from rowsmith.plans.passengers import (
    DATASET,
    ID,
    LABEL,
    NUMERIC_COLUMNS,
    LOCATION_COLUMNS,
    TEST,
    TRAIN,
    extract_cabin_suffix,
    extract_categorical_features,
    union_datasets,
    with_spending_and_age,
)
from rowsmith.plans.preparation import prepare_features
from rowsmith.queries._tables import table, read_train_and_test, read_train
from rowsmith.runtime.scratch import new_scratch_path


def prepare_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the train and test feature tables and return their union.

    The number of indicator columns depends on the data, so the result concatenates them into the
    string column ``indicator_bits`` to keep its schema fixed.
    """
    prepared = prepare_features(
        *read_train_and_test(spark, data_dir), new_scratch_path(spark, "features")
    )
    bits = F.concat_ws(
        "", *(column(indicator.column_name) for indicator in prepared.layout.indicators)
    )
    combined = union_datasets(prepared.train, prepared.test)
    return combined.select(DATASET, *BASE_COLUMN_TYPES, bits.alias("indicator_bits"))


def spending_and_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive spending totals, threshold flags and age groups from raw values, without imputation."""
    features = with_spending_and_age(read_train(spark, data_dir))
    return features.select(ID, "total_spending", "has_spent", "is_child", "age_group")


def compact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six non-null logistic regression features for the training set."""
    train = read_train(spark, data_dir)
    features = Pipeline(stages=build_compact_stages()).fit(train).transform(train)
    return features.select(ID, *COMPACT_INPUTS, as_bit(F.col(LABEL)).alias(LABEL))


def pairwise_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the six logistic regression features and add their 15 pairwise interactions."""
    train = read_train(spark, data_dir)
    return fit_input_pipeline(train).transform(train).select(ID, *INTERACTION_INPUTS)


def joint_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the combined one-hot vocabulary of train and test, with row counts per category.

    Nothing is collected to the driver, so this can also profile vocabularies too large to encode.
    """
    features = extract_categorical_features()
    counts = (
        unpivot_categories(
            union_datasets(*read_train_and_test(spark, data_dir)),
            features,
            keep=[DATASET],
        )
        .groupBy("feature", "category")
        .agg(
            *(
                F.count_if(F.col(DATASET) == name).alias(f"{name}_rows")
                for name in (TRAIN, TEST)
            )
        )
    )
    order_by = [
        F.array_position(F.lit(list(features)), F.col("feature")),
        F.col("category"),
    ]
    return running_totals(counts, [], order_by, {"ordinal": F.lit(1)}).select(
        "feature",
        "category",
        F.col("ordinal").cast("int"),
        F.concat_ws("_", "feature", "category").alias("indicator_name"),
        "train_rows",
        "test_rows",
    )


def one_hot_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode test locations with the training vocabulary; unseen categories are all zeros."""
    train, test = read_train_and_test(spark, data_dir)
    encoder = CategoryEncoder(LOCATION_COLUMNS).fit(train)
    return test.select(
        ID, *(encoder.digits(name).alias(f"{name}_bits") for name in LOCATION_COLUMNS)
    )


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode cabin side for linear models, dropping the first category as the reference."""
    sides = read_train(spark, data_dir).select(ID, extract_cabin_suffix().alias("side"))
    encoder = CategoryEncoder(["side"], dropFirst=True).fit(sides)
    return sides.withColumn("side_bits", encoder.digits("side"))


def one_hot_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the one-hot columns of the archived training features back into categories."""
    features = table(spark, data_dir, "archive_train_features")
    indicators = {
        name: indicators_by_prefix(features.columns, name) for name in ENCODED_FEATURES
    }
    return features.select(
        ID, *(decode_indicators(cols).alias(name) for name, cols in indicators.items())
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise age and spending in both datasets with the training mean and standard deviation."""
    train, test = read_train_and_test(spark, data_dir)
    scaler = Standardizer(inputCols=NUMERIC_COLUMNS).fit(train)
    return scaler.transform(
        union_datasets(train, test).select(DATASET, ID, *NUMERIC_COLUMNS)
    )


def baseline_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nonzero entries of the baseline random forest's feature matrix for the test set."""
    train, test = read_train_and_test(spark, data_dir)
    preprocessor = fit_baseline_inputs(train)
    display_names = get_baseline_display_names(preprocessor)
    feature_name = F.lit(list(display_names.values()))[F.col("feature_index")]
    return (
        preprocessor.transform(test)
        .select(
            ID,
            F.posexplode(F.array(*display_names)).alias(
                "feature_index", "feature_value"
            ),
        )
        .where("feature_value != 0")
        .select(
            ID, "feature_index", feature_name.alias("feature_name"), "feature_value"
        )
    )
