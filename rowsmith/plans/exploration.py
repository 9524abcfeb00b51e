"""Exploratory summaries of how features relate to the label, as plot-ready tables."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.numeric import percentage
from rowsmith.operators.correlation import correlate_pairs
from rowsmith.operators.density import kernel_density
from rowsmith.operators.profile import count_by_label, crosstab_by_label
from rowsmith.plans.passengers import (
    SPENDING_COLUMNS,
    ID,
    LABEL,
    NUMERIC_COLUMNS,
    total_spending,
    with_parsed_fields,
)
from rowsmith.runtime.actions import run_concurrently
from rowsmith.sources.csv_files import save_csv


def preview(passengers: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` passengers by id, regardless of storage order.

    The ids are collected first so that the scan can skip the other columns in most row groups.
    """
    first_ids = [row[ID] for row in passengers.select(ID).orderBy(ID).take(n_rows)]
    return passengers.where(F.col(ID).isin(first_ids)).orderBy(ID).limit(n_rows)


def sleep_shares(train: DataFrame) -> DataFrame:
    """Return the label distribution for each ``cryo_sleep`` value."""
    return crosstab_by_label(train, {"cryo_sleep": F.col("cryo_sleep")}, LABEL).select(
        F.col("category").cast("boolean").alias("cryo_sleep"), LABEL, "label_share"
    )


def side_counts(train: DataFrame) -> DataFrame:
    """Count passengers by non-null cabin side and label."""
    return count_by_label(with_parsed_fields(train), "cabin_side", LABEL).drop(
        "category_rows"
    )


def measure_correlations(train: DataFrame) -> DataFrame:
    """Compute pairwise correlations among age and the spending columns."""
    return correlate_pairs(train, list(combinations(NUMERIC_COLUMNS, 2)))


def age_densities(train: DataFrame) -> DataFrame:
    """Return a kernel density estimate of age for each label."""
    return kernel_density(train, "age", by=LABEL)


def explore(train: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write the four summaries of the raw training data as CSV, and return them by name."""
    summaries = {
        "sleep_shares": sleep_shares,
        "side_counts": side_counts,
        "correlations": measure_correlations,
        "age_densities": age_densities,
    }

    def write(name: str, summarize: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return save_csv(summarize(train), f"{output}/{name}")

    results = run_concurrently(
        train.sparkSession, *(partial(write, *s) for s in summaries.items())
    )
    return dict(zip(summaries, results, strict=True))


def label_correlations(labelled: DataFrame, names: Sequence[str]) -> DataFrame:
    """Correlate each named column with the label, encoded as 0 or 1."""
    pairs = correlate_pairs(labelled, [(name, LABEL) for name in names])
    return pairs.select(F.col("feature_a").alias("column_name"), "correlation")


def spending_correlations(imputed: DataFrame) -> DataFrame:
    """Correlate each spending column, and total spending, with the label."""
    with_total = imputed.withColumn("total_spending", total_spending())
    return label_correlations(with_total, [*SPENDING_COLUMNS, "total_spending"])


def label_rates_by_side(labelled: DataFrame) -> DataFrame:
    """Return the count and percentage of each label per ``cabin_side``."""
    rate = percentage(F.col("n_rows"), F.col("category_rows"), decimals=2)
    counts = count_by_label(labelled, "cabin_side", LABEL)
    return counts.select("cabin_side", LABEL, "n_rows", rate.alias("rate_pct"))
