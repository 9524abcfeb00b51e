"""Exports of validated feature tables, datasets and prediction files."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rowsmith.errors import ExportRefusedError
from rowsmith.operators.metrics import PREDICTED
from rowsmith.operators.profile import table_size
from rowsmith.operators.reshape import split_labelled_unlabelled
from rowsmith.plans.passengers import (
    DATASET,
    FREE_TEXT_COLUMNS,
    ID,
    LABEL,
    TEST,
    TRAIN,
    union_datasets,
)
from rowsmith.runtime.actions import run_concurrently
from rowsmith.sources.csv_files import read_csv, save_csv, write_csv
from rowsmith.sources.tables import save_each, save_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """The result of an attempt to publish the train and test feature tables.

    ``sizes`` holds each dataset's ``n_rows`` and ``null_cells``. If validation fails, ``reasons``
    lists the failures. Otherwise ``published`` maps each directory name to its table, as read back.
    """

    sizes: Mapping[str, Row]
    aligned: bool
    reasons: list[str]
    published: Mapping[str, DataFrame]

    def raise_on_refusal(self) -> None:
        """Raise ``ExportRefusedError`` with the reasons if validation failed."""
        if self.reasons:
            raise ExportRefusedError("; ".join(self.reasons))

    def features(self, dataset: str) -> DataFrame:
        """Return the published feature table for ``dataset``."""
        self.raise_on_refusal()
        return self.published[f"{dataset}_features"]


def columns_match(train: DataFrame, test: DataFrame) -> bool:
    """Return whether test has train's columns in the same order, excluding the label."""
    return [name for name in train.columns if name != LABEL] == test.columns


def publish_features(
    train: DataFrame,
    test: DataFrame,
    output: str,
    concurrent_task: Callable[[], None] = lambda: None,
    **reports: DataFrame,
) -> ExportResult:
    """Write ``train_features``, ``test_features`` and any reports as CSV, if both tables are valid.

    The tables must have no nulls and matching columns. Validation runs before any write, so a
    failure leaves existing output unchanged. ``concurrent_task`` runs in parallel with the writes.
    """
    sizes_df = union_datasets(table_size(train), table_size(test))
    sizes = {row[DATASET]: row for row in sizes_df.collect()}
    aligned = columns_match(train, test)
    reasons = [
        f"{name} has {s.null_cells} null cells"
        for name, s in sizes.items()
        if s.null_cells
    ]
    if not aligned:
        reasons.append("the columns of train and test differ beyond the label")
    if reasons:
        _log.warning("nothing published to %s: %s", output, "; ".join(reasons))
        return ExportResult(sizes, aligned, reasons, published={})
    tables = {f"{TRAIN}_features": train, f"{TEST}_features": test, **reports}
    write_tables = partial(save_each, save_csv, tables, output)
    published, _ = run_concurrently(train.sparkSession, write_tables, concurrent_task)
    return ExportResult(sizes, aligned, reasons, published)


def save_datasets(
    passengers: DataFrame, output: str, drop: Sequence[str] = FREE_TEXT_COLUMNS
) -> dict[str, DataFrame]:
    """Write and return the labelled rows as ``train`` and the unlabelled rows as ``test``.

    Columns listed in ``drop`` are removed if present.
    """
    train, test = split_labelled_unlabelled(passengers.drop(*drop), LABEL)
    return save_each(save_table, {TRAIN: train, TEST: test}, output)


def write_predictions(scored: DataFrame, path: str) -> None:
    """Write each passenger's id and predicted label as CSV."""
    write_csv(scored.select(ID, F.col(PREDICTED).alias(LABEL)), path)


def save_predictions_per_model(scored: DataFrame, path: str) -> DataFrame:
    """Write predictions partitioned by ``model_name`` in a single job, and read them back.

    Partition values are URL-encoded so that any model name is valid on any file system.
    """
    partition_col = F.url_encode("model_name").alias("model")
    write_csv(
        scored.select(ID, F.col(PREDICTED).alias(LABEL), partition_col),
        path,
        folder_per=["model"],
    )
    schema = f"{ID} string, {LABEL} boolean, model string"
    predictions = read_csv(scored.sparkSession, path, schema, keep_empty_text=True)
    model_name = F.url_decode(F.coalesce("model", F.lit("")))
    return predictions.select(model_name.alias("model_name"), ID, LABEL)
