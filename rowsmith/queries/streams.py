"""Queries that run a streaming job over all available input and return the persisted result."""

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators.metrics import with_accuracy
from rowsmith.plans.passengers import (
    BOOKING_FLAGS,
    ID,
    PASSENGER_TYPES,
    LOCATION_COLUMNS,
)
from rowsmith.plans.updates import UPDATE_ID, UPDATE_SCHEMA
from rowsmith.queries._tables import table, table_path, read_train
from rowsmith.runtime.scratch import new_scratch_path
from rowsmith.streaming import enrichment, manifests, monitors, records
from rowsmith.streaming.feeds import read_parquet_stream


def stream_ingest_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming manifest lines, quarantine invalid ones and return status counts per file."""
    output_dir = new_scratch_path(spark, "manifest-stream")
    lines = read_parquet_stream(
        spark, table_path(data_dir, "manifest_lines"), manifests.LINE_SCHEMA
    )
    manifests.ingest_manifests(lines, output_dir).awaitTermination()
    return manifests.file_status_counts_table(spark, output_dir).read()


def stream_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each passenger's latest record from the update stream into an initially empty table."""
    output_dir = new_scratch_path(spark, "record-stream")
    records.upsert_latest_records(
        _read_update_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return (
        records.current_records_table(spark, output_dir)
        .read()
        .select(*PASSENGER_TYPES, UPDATE_ID)
    )


def stream_group_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each travel group's size and most frequent locations from the update stream."""
    output_dir = new_scratch_path(spark, "group-stream")
    records.upsert_group_profiles(
        _read_update_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return records.group_profiles_table(spark, output_dir).read()


def stream_impute_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute incoming records with fixed training statistics and derive their features."""
    output_dir = new_scratch_path(spark, "filling-stream")
    train = read_train(spark, data_dir)
    enrichment.fill_updates(
        _read_update_stream(spark, data_dir), train, output_dir
    ).awaitTermination()
    return spark.read.parquet(f"{output_dir}/{enrichment.FILLED_TABLE}").select(
        UPDATE_ID,
        ID,
        *LOCATION_COLUMNS,
        *BOOKING_FLAGS,
        "age",
        "total_spending",
        "has_spent",
        "is_child",
    )


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming record with a pretrained logistic regression model."""
    output_dir = new_scratch_path(spark, "scoring-stream")
    train = read_train(spark, data_dir)
    enrichment.score_updates(
        _read_update_stream(spark, data_dir), train, output_dir
    ).awaitTermination()
    return spark.read.parquet(f"{output_dir}/{enrichment.SCORED_TABLE}")


def stream_rule_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming records that violate each data quality rule, per day."""
    output_dir = new_scratch_path(spark, "rule-stream")
    categories = table(spark, data_dir, "known_categories")
    monitors.monitor_rules(
        _read_update_stream(spark, data_dir), categories, output_dir
    ).awaitTermination()
    return monitors.daily_violations_table(spark, output_dir).read()


def stream_daily_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's daily confusion counts and accuracy from the score log stream."""
    output_dir = new_scratch_path(spark, "confusion-stream")
    scores = read_parquet_stream(
        spark, table_path(data_dir, "score_log"), monitors.SCORE_SCHEMA
    )
    passengers = table(spark, data_dir, "archive_passengers")
    monitors.monitor_confusion(scores, passengers, output_dir).awaitTermination()
    counts = monitors.daily_confusion_table(spark, output_dir).read()
    return with_accuracy(counts).drop("n_rows", "correct")


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "manifest_updates"), UPDATE_SCHEMA
    )
