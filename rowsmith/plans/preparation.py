"""Build null-free numeric feature tables with a shared layout from raw train and test data."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.logic import as_bit
from rowsmith.operators.encode import MAX_CATEGORIES, CategoryEncoder
from rowsmith.operators.groups import GROUP_SIZE
from rowsmith.plans.cleaning import clean_datasets
from rowsmith.plans.exploration import label_rates_by_side, spending_correlations
from rowsmith.plans.exports import publish_features
from rowsmith.plans.feature_tables import (
    ENCODED_FEATURES,
    FLAG_COLUMNS,
    BASE_COLUMN_TYPES,
    IndicatorLayout,
)
from rowsmith.plans.passengers import DATASET, LABEL, TEST, TRAIN, with_spending_and_age
from rowsmith.runtime.scratch import temporary_tables
from rowsmith.sources.fitted import load_model, save_model


@dataclass(frozen=True)
class PreparedFeatures:
    """The saved feature tables, their indicator layout, and two reports on the training data."""

    train: DataFrame
    test: DataFrame
    layout: IndicatorLayout
    reports: dict[str, DataFrame]


def derive_features(cleaned_df: DataFrame) -> DataFrame:
    """Add engineered features to cleaned passengers and convert all flags to 0 or 1."""
    features = with_spending_and_age(cleaned_df).withColumn(
        "is_alone", F.col(GROUP_SIZE) == 1
    )
    return features.withColumns({name: as_bit(F.col(name)) for name in FLAG_COLUMNS})


def prepare_features(
    train: DataFrame, test: DataFrame, output: str, max_categories: int = MAX_CATEGORIES
) -> PreparedFeatures:
    """Clean both datasets, derive and encode features, and write them to ``output`` as CSV.

    The imputer is fit on train only. The encoder is fit on both datasets so they get the same
    columns. Both models are saved as ``preparation``. Fails without writing anything if nulls
    remain, which happens when a column is entirely null in train, or if there would be more
    than ``max_categories`` indicator columns.
    """
    spark = train.sparkSession
    is_train = F.col(DATASET) == TRAIN
    with temporary_tables(spark) as save_temp:
        cleaned_df, imputer = clean_datasets(train, test, save_temp)
        features = derive_features(cleaned_df).select(
            DATASET, *BASE_COLUMN_TYPES, *ENCODED_FEATURES
        )
        encoder = CategoryEncoder(ENCODED_FEATURES, maxCategories=max_categories).fit(
            features
        )
        encoded_df = encoder.transform(features)
        preprocessor = PipelineModel([imputer, encoder])
        reports = {
            "spending_correlation": spending_correlations(features.where(is_train)),
            "side_rates": label_rates_by_side(features.where(is_train)),
        }
        export = publish_features(
            encoded_df.where(is_train).drop(DATASET),
            encoded_df.where(~is_train).drop(DATASET, LABEL),
            output,
            lambda: save_model(spark, preprocessor, f"{output}/preparation"),
            **reports,
        )
    export.raise_on_refusal()
    return PreparedFeatures(
        train=export.features(TRAIN),
        test=export.features(TEST),
        layout=IndicatorLayout(encoder.indicators()),
        reports={name: export.published[name] for name in reports},
    )


def load_indicator_layout(spark: SparkSession, output: str) -> IndicatorLayout:
    """Load the indicator layout, with exact categories, from the encoder saved in ``output``."""
    _, encoder = load_model(spark, PipelineModel, f"{output}/preparation").stages
    return IndicatorLayout(encoder.indicators())
