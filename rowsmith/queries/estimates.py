"""Approximate statistics that trade a documented error bound for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators.curves import estimate_roc_area
from rowsmith.operators.density import kernel_density
from rowsmith.operators.sketches import (
    estimate_distinct,
    estimate_frequent,
    estimate_medians,
)
from rowsmith.plans.cleaning import MEDIAN_IMPUTED_COLUMNS
from rowsmith.plans.evaluation import MODEL_AND_SPLIT
from rowsmith.plans.passengers import (
    DATASET,
    FREE_TEXT_COLUMNS,
    GROUP_ID,
    ID,
    LABEL,
    LOCATION_COLUMNS,
    TEST,
    TRAIN,
    total_spending,
    with_parsed_fields,
)
from rowsmith.queries._tables import (
    read_archived_scores,
    read_train_and_test,
    read_train,
)


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the raw training medians with a rank error of at most 0.05%."""
    return estimate_medians(
        with_parsed_fields(read_train(spark, data_dir)), MEDIAN_IMPUTED_COLUMNS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key and category cardinalities for train, test and their union, with about 1% error."""
    train, test = map(with_parsed_fields, read_train_and_test(spark, data_dir))
    columns = [ID, GROUP_ID, *FREE_TEXT_COLUMNS, *LOCATION_COLUMNS]
    return estimate_distinct(
        {TRAIN: train, TEST: test}, columns, DATASET, overall="both"
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the travel groups, cabins and locations that occur in at least 1% of training rows."""
    parsed = with_parsed_fields(read_train(spark, data_dir))
    return estimate_frequent(
        parsed, [GROUP_ID, "cabin", *LOCATION_COLUMNS], min_share=0.01
    )


def approx_spending_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of total spending per label, to within 1% of each curve's peak."""
    totals = read_train(spark, data_dir).withColumn("total", total_spending())
    return kernel_density(totals, "total", by=LABEL, approximate=True)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logged model's ROC AUC to within 0.002."""
    return estimate_roc_area(
        read_archived_scores(spark, data_dir), MODEL_AND_SPLIT, LABEL
    )
