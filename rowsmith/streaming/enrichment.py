"""Impute and score streaming records using models fitted before the stream starts.

Each job saves its model in the output folder on the first run and reloads it on restart, so all
output rows come from the same model even if the training table has since changed.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowsmith.operators.impute import ImputerModel, MedianModeImputer
from rowsmith.operators.metrics import PREDICTED, SCORE
from rowsmith.plans.cleaning import impute_sleeper_amounts
from rowsmith.plans.logistic import fit_logistic
from rowsmith.plans.passengers import (
    BOOKING_FLAGS,
    ID,
    NUMERIC_COLUMNS,
    LOCATION_COLUMNS,
    with_spending_and_age,
)
from rowsmith.plans.updates import UPDATE_ID
from rowsmith.sources.fitted import load_or_fit_model
from rowsmith.streaming.feeds import append_to_table, deduplicate_stream

FILLED_TABLE = "filled_updates"
SCORED_TABLE = "predictions"


def fill_updates(
    updates: DataFrame, train: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Impute missing values, derive features and append each update to ``filled_updates``.

    Values are not imputed from the travel group, as that would depend on arrival order.
    """

    def fit_imputer() -> ImputerModel:
        imputer = MedianModeImputer(
            NUMERIC_COLUMNS, [*LOCATION_COLUMNS, *BOOKING_FLAGS]
        )
        return imputer.fit(impute_sleeper_amounts(train))

    model = load_or_fit_model(
        train.sparkSession, ImputerModel, f"{output}/statistics", fit_imputer
    )
    deduplicated = deduplicate_stream(updates, UPDATE_ID)
    imputed = model.transform(impute_sleeper_amounts(deduplicated))
    return append_to_table(with_spending_and_age(imputed), output, FILLED_TABLE, every)


def score_updates(
    updates: DataFrame, train: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Score each update with the baseline logistic regression and append to ``predictions``."""
    spark = train.sparkSession
    model = load_or_fit_model(
        spark, PipelineModel, f"{output}/model", lambda: fit_logistic(train)
    )
    scored = model.transform(updates).select(UPDATE_ID, ID, SCORE, PREDICTED)
    return append_to_table(
        deduplicate_stream(scored, UPDATE_ID), output, SCORED_TABLE, every
    )
