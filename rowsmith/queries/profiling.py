"""Queries that profile tables and explore how features relate to the label."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.correlation import correlation_matrix
from rowsmith.operators.impute import MedianModeImputer
from rowsmith.operators.profile import (
    crosstab_by_label,
    label_distribution,
    profile_columns,
    table_size,
)
from rowsmith.operators.relational import top_k
from rowsmith.operators.reshape import union_with_source
from rowsmith.plans.cleaning import impute_sleeper_amounts
from rowsmith.plans.exploration import (
    explore,
    label_correlations,
    label_rates_by_side,
    preview,
    spending_correlations,
)
from rowsmith.plans.feature_tables import get_input_columns, role_of
from rowsmith.plans.forests import TOP_FEATURES
from rowsmith.plans.passengers import (
    SPENDING_COLUMNS,
    BOOKING_FLAGS,
    ID,
    LABEL,
    extract_categorical_features,
    union_datasets,
    with_parsed_fields,
)
from rowsmith.queries._tables import table, read_train_and_test, read_train
from rowsmith.runtime.scratch import new_scratch_path


def explore_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four exploratory summaries of the training set and return their union."""
    summaries = explore(
        read_train(spark, data_dir), new_scratch_path(spark, "exploration")
    )

    def select_summary(
        name: str,
        item_col: str,
        versus_col: str,
        result_col: str,
        x: Column | None = None,
    ):
        return summaries[name].select(
            F.col(item_col).cast("string").alias("item"),
            F.col(versus_col).cast("string").alias("versus"),
            F.lit(x).cast("double").alias("x"),
            F.col(result_col).cast("double").alias("result"),
        )

    statistics = {
        "sleep_share": select_summary(
            "sleep_shares", "cryo_sleep", LABEL, "label_share"
        ),
        "side_count": select_summary("side_counts", "cabin_side", LABEL, "n_rows"),
        "correlation": select_summary(
            "correlations", "feature_b", "feature_a", "correlation"
        ),
        "age_density": select_summary(
            "age_densities", "point_no", LABEL, "density", x=F.col("x")
        ),
    }
    return union_with_source(statistics, "statistic")


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, distinct IDs and nulls in each passenger table."""
    names = [
        "train_passengers",
        "test_passengers",
        "archive_passengers",
        "archive_train_features",
        "archive_test_features",
    ]
    return union_with_source(
        {n: table_size(table(spark, data_dir, n), key=ID) for n in names}, "table_name"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count and numeric range of each raw column in train and test."""
    datasets = read_train_and_test(spark, data_dir)
    return union_datasets(*(profile_columns(df, df.columns) for df in datasets))


def preview_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five training passengers, ordered by ID."""
    return preview(read_train(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of training passengers per label, majority class first."""
    return label_distribution(read_train(spark, data_dir), LABEL)


def label_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical feature with the label, as counts and per-category shares."""
    features = extract_categorical_features() | {
        name: F.col(name) for name in BOOKING_FLAGS
    }
    crosstab = crosstab_by_label(read_train(spark, data_dir), features, LABEL)
    return crosstab.withColumnRenamed("feature", "factor")


def side_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label percentages per cabin side, imputing missing sides with the mode."""
    parsed = with_parsed_fields(read_train(spark, data_dir))
    imputer = MedianModeImputer(modeCols=["cabin_side"]).fit(parsed)
    return label_rates_by_side(imputer.transform(parsed))


def spending_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the imputed spending columns and their total with the label."""
    train = impute_sleeper_amounts(read_train(spark, data_dir))
    return spending_correlations(
        MedianModeImputer(medianCols=SPENDING_COLUMNS).fit(train).transform(train)
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the archived training features to identify redundant ones."""
    features = table(spark, data_dir, "archive_train_features")
    return correlation_matrix(features, get_input_columns(features.columns))


def top_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 15 archived features by absolute correlation with the label.

    Ties at nine decimal places, such as between complementary indicators, are broken by name.
    """
    features = table(spark, data_dir, "archive_train_features")
    correlations = (
        label_correlations(features, get_input_columns(features.columns))
        .withColumnRenamed("column_name", "feature_name")
        .where(F.isnotnull("correlation"))
    )
    abs_correlation = F.round(F.abs("correlation"), 9)
    return top_k(
        correlations, [abs_correlation.desc(), F.col("feature_name")], TOP_FEATURES
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived model features with their ordinal position, role, null count and range."""
    features = table(spark, data_dir, "archive_train_features")
    input_cols = get_input_columns(features.columns)
    return profile_columns(
        features,
        input_cols,
        ordinal=[features.columns.index(name) + 1 for name in input_cols],
        feature_role=[role_of(name) for name in input_cols],
    )
