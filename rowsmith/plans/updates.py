"""Incrementally upsert corrections and new bookings into the passenger tables.

Each update is a full record. The latest version per passenger is kept regardless of arrival order,
so these jobs are idempotent and safe to rerun after an interruption or with additional updates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.groups import GROUP_SIZE
from rowsmith.operators.impute import ImputerModel
from rowsmith.operators.relational import latest_per_key
from rowsmith.operators.skew import lookup_join
from rowsmith.plans.cleaning import clean, fit_statistics
from rowsmith.plans.passengers import (
    FREE_TEXT_COLUMNS,
    GROUP_ID,
    ID,
    PASSENGER_TYPES,
    to_ddl_schema,
    total_spending,
    extract_group_id,
)
from rowsmith.runtime.actions import run_concurrently
from rowsmith.runtime.scratch import materialize
from rowsmith.sources.fitted import load_or_fit_model
from rowsmith.sources.keyed import KeyedTable

UPDATE_ID = "update_id"
# Updates to the same passenger are ordered by these columns.
VERSION_TYPES = {"changed_at": "timestamp", UPDATE_ID: "bigint"}
VERSION_COLUMNS = list(VERSION_TYPES)
UPDATE_SCHEMA = to_ddl_schema(
    PASSENGER_TYPES | VERSION_TYPES | {"received_at": "timestamp"}
)

_CLEANED_TYPES = {
    name: dtype
    for name, dtype in PASSENGER_TYPES.items()
    if name not in FREE_TEXT_COLUMNS
} | {
    "cabin_deck": "string",
    "cabin_num": "bigint",
    "cabin_side": "string",
    GROUP_ID: "string",
    GROUP_SIZE: "bigint",
    "total_spending": "double",
}


def merged_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the merged passenger table, including version columns and ``merge_action``."""
    types = PASSENGER_TYPES | VERSION_TYPES | {"merge_action": "string"}
    return KeyedTable(spark, f"{output}/passengers", to_ddl_schema(types), [ID])


def cleaned_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the cleaned passenger table, in which all missing values are imputed."""
    return KeyedTable(
        spark, f"{output}/cleaned_passengers", to_ddl_schema(_CLEANED_TYPES), [ID]
    )


def rejected_updates_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the quarantine table for updates with a null passenger ID."""
    return KeyedTable(spark, f"{output}/rejected_updates", UPDATE_SCHEMA, [UPDATE_ID])


def merge_updates(passengers: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Upsert updates into the passenger table and return the merged result.

    ``passengers`` is written on the initial load only. ``merge_action`` describes each record
    relative to that initial snapshot: ``kept``, ``updated`` or ``inserted``.
    """
    spark = passengers.sparkSession
    has_id = F.isnotnull(ID)
    table = merged_table(spark, output)

    def merge() -> None:
        if not table.exists():
            initial_metadata = dict.fromkeys(VERSION_COLUMNS, F.lit(None)) | {
                "merge_action": F.lit("kept")
            }
            table.upsert(passengers.withColumns(initial_metadata))
        table.upsert(_filter_newer_updates(updates.where(has_id), table.read()))

    quarantine = rejected_updates_table(spark, output)
    run_concurrently(
        spark, merge, lambda: quarantine.upsert(updates.where(~has_id).distinct())
    )
    return table.read()


def refresh_cleaned(
    train: DataFrame, passengers: DataFrame, updates: DataFrame, output: str
) -> DataFrame:
    """Merge updates, reprocess the affected travel groups, and return their cleaned records.

    A cleaned record depends only on its own group and on the training statistics, which are
    computed once. The incremental result therefore matches a full rebuild without rewriting
    unaffected groups.
    """
    spark = passengers.sparkSession
    table = cleaned_table(spark, output)

    def clean_passengers(raw_df: DataFrame, imputer: ImputerModel) -> DataFrame:
        return clean(raw_df, imputer).withColumn("total_spending", total_spending())

    def initialize() -> ImputerModel:
        path = f"{output}/statistics"
        imputer = load_or_fit_model(
            spark, ImputerModel, path, lambda: fit_statistics(train)
        )
        if not table.exists():
            table.upsert(clean_passengers(passengers, imputer))
        return imputer

    def merge_and_get_affected() -> DataFrame:
        merged_df = merge_updates(passengers, updates, output).select(*PASSENGER_TYPES)
        updated_groups = updates.select(extract_group_id().alias(GROUP_ID)).distinct()
        keyed_df = merged_df.withColumn(GROUP_ID, extract_group_id())
        return materialize(
            lookup_join(keyed_df, updated_groups, [GROUP_ID], "left_semi"), "affected"
        )

    imputer, affected_df = run_concurrently(spark, initialize, merge_and_get_affected)
    return table.upsert(clean_passengers(affected_df, imputer))


def _filter_newer_updates(updates: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each passenger's latest update, unless the target has the same or a newer version."""
    version = F.struct(*VERSION_COLUMNS)
    previous_action = F.col("action")
    target_versions = target_df.select(
        ID, version.alias("stored"), F.col("merge_action").alias("action")
    )
    action = F.when(previous_action.isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return (
        latest_per_key(updates, [ID], VERSION_COLUMNS)
        .join(target_versions, ID, "left")
        .where(F.isnull(f"stored.{UPDATE_ID}") | (version > F.col("stored")))
        .withColumn("merge_action", action)
    )
