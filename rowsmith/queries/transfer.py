"""Queries that ingest, export and merge passenger data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.logic import as_bit
from rowsmith.operators.groups import GROUP_SIZE
from rowsmith.operators.reshape import union_all
from rowsmith.plans.evaluation import get_unlabelled_predictions
from rowsmith.plans.exports import (
    publish_features,
    save_datasets,
    save_predictions_per_model,
)
from rowsmith.plans.loading import load_folders
from rowsmith.plans.manifests import ingest
from rowsmith.plans.passengers import (
    BOOKING_FLAGS,
    FREE_TEXT_COLUMNS,
    GROUP_ID,
    ID,
    LABEL,
    LABELLED_TYPES,
    PASSENGER_TYPES,
    LOCATION_COLUMNS,
    to_ddl_schema,
    union_datasets,
)
from rowsmith.plans.updates import UPDATE_ID, merge_updates, refresh_cleaned
from rowsmith.queries._tables import (
    ARCHIVED_FEATURES,
    table,
    read_tables,
    read_train_and_test,
    read_train,
)
from rowsmith.runtime.actions import run_concurrently, create_small_dataframe
from rowsmith.runtime.scratch import new_scratch_path
from rowsmith.sources.csv_files import read_csv, write_csv
from rowsmith.sources.csv_lines import OK, STATUS
from rowsmith.sources.packed_files import unpack_files


def load_csv_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV folders with schema inference, write them as typed tables and profile each column."""
    folders = unpack_files(
        table(spark, data_dir, "csv_files"), new_scratch_path(spark, "files")
    )
    return load_folders(spark, folders, new_scratch_path(spark, "loaded"))


def ingest_manifest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw manifest lines, quarantine invalid ones and return each line's parse result."""
    lines = table(spark, data_dir, "manifest_lines")
    passengers, quarantine = ingest(
        lines, new_scratch_path(spark, "manifests")
    ).values()
    results = union_all([passengers.withColumn(STATUS, F.lit(OK)), quarantine])
    return results.select("line_id", "file_name", STATUS, *LABELLED_TYPES)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training passengers to CSV with a header and read them back."""
    folder = new_scratch_path(spark, "passengers-csv")
    write_csv(read_train(spark, data_dir).select(*LABELLED_TYPES), folder)
    return read_csv(spark, folder, to_ddl_schema(LABELLED_TYPES))


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's latest predictions for the unlabelled archived passengers."""
    predictions = get_unlabelled_predictions(
        *read_tables(spark, data_dir, "score_log", "archive_passengers")
    )
    return save_predictions_per_model(
        predictions, new_scratch_path(spark, "predictions")
    )


def export_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish the archived feature tables, both as is and after dropping rows with nulls."""

    def try_publish(attempt: str, datasets: list[DataFrame]) -> list[tuple]:
        export = publish_features(*datasets, new_scratch_path(spark, attempt))
        published_counts = {
            n: 0 if export.reasons else export.features(n).count() for n in export.sizes
        }
        status_flags = (export.aligned, not export.reasons)
        return [
            (
                attempt,
                name,
                size.n_rows,
                size.null_cells,
                *status_flags,
                published_counts[name],
            )
            for name, size in export.sizes.items()
        ]

    feature_tables = read_tables(spark, data_dir, *ARCHIVED_FEATURES)
    attempts = {
        "as_delivered": feature_tables,
        "complete_rows": [df.dropna() for df in feature_tables],
    }
    results = run_concurrently(
        spark, *(partial(try_publish, *attempt) for attempt in attempts.items())
    )
    schema = (
        "attempt string, dataset string, n_rows bigint, null_cells bigint, aligned boolean, "
        "published boolean, published_rows bigint"
    )
    return create_small_dataframe(
        spark, (row for rows in results for row in rows), schema
    )


def split_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived passengers to labelled and unlabelled tables, without free-text columns."""
    passengers = table(spark, data_dir, "archive_passengers")
    return union_datasets(
        **save_datasets(passengers, new_scratch_path(spark, "datasets"))
    )


def stack_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union train and test into one table of model inputs, encoding flags and the label as 0 or 1."""
    combined = union_datasets(*read_train_and_test(spark, data_dir)).drop(
        *FREE_TEXT_COLUMNS
    )
    return combined.withColumns(
        {name: as_bit(F.col(name)) for name in (*BOOKING_FLAGS, LABEL)}
    )


def merge_manifest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test passengers, upsert corrections and new bookings, and return the result."""
    passengers, updates = read_tables(
        spark, data_dir, "test_passengers", "manifest_updates"
    )
    merged = merge_updates(passengers, updates, new_scratch_path(spark, "merge"))
    return merged.select(*PASSENGER_TYPES, UPDATE_ID, "merge_action")


def refresh_cleaned_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned test passengers, then recompute and return the groups affected by updates."""
    train, test = read_train_and_test(spark, data_dir)
    updates = table(spark, data_dir, "manifest_updates")
    refreshed = refresh_cleaned(
        train, test, updates, new_scratch_path(spark, "refresh")
    )
    return refreshed.select(
        ID, GROUP_ID, GROUP_SIZE, *LOCATION_COLUMNS, "age", "total_spending"
    )
