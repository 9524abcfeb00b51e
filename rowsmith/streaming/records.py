"""Streaming upserts of passenger records and travel group profiles from the update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.operators.groups import GROUP_SIZE, group_profiles
from rowsmith.operators.relational import latest_per_key
from rowsmith.operators.reshape import union_with_source
from rowsmith.plans.passengers import (
    GROUP_ID,
    ID,
    PASSENGER_TYPES,
    LOCATION_COLUMNS,
    to_ddl_schema,
    extract_group_id,
)
from rowsmith.plans.updates import (
    UPDATE_ID,
    VERSION_COLUMNS,
    VERSION_TYPES,
    rejected_updates_table,
)
from rowsmith.runtime.actions import run_concurrently
from rowsmith.sources.keyed import KeyedTable
from rowsmith.streaming.feeds import for_each_batch

_LOCATION_TYPES = dict.fromkeys(LOCATION_COLUMNS, "string")


def current_records_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that stores the latest record for each passenger."""
    schema = to_ddl_schema(PASSENGER_TYPES | VERSION_TYPES)
    return KeyedTable(spark, f"{output}/passengers", schema, [ID])


def group_profiles_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that stores each travel group's size and most frequent locations."""
    schema = to_ddl_schema({GROUP_ID: "string", GROUP_SIZE: "bigint"} | _LOCATION_TYPES)
    return KeyedTable(spark, f"{output}/group_profiles", schema, [GROUP_ID])


def upsert_latest_records(
    updates: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each passenger's latest update and quarantine updates with a null passenger ID.

    The latest version is kept in streaming state, so stale, late-arriving updates are discarded
    without reading the target table, and the cost of a micro-batch depends only on its size.
    """
    spark = updates.sparkSession
    has_id = F.isnotnull(ID)
    current = current_records_table(spark, output)
    rejected = rejected_updates_table(spark, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: current.upsert(batch_df.where(has_id), batch_id),
            lambda: rejected.upsert(batch_df.where(~has_id), batch_id),
        )

    # Updates with a null passenger ID are deduplicated by update ID instead.
    keyed_df = updates.withColumn("nameless_update", F.when(~has_id, F.col(UPDATE_ID)))
    latest_df = latest_per_key(keyed_df, [ID, "nameless_update"], VERSION_COLUMNS)
    return for_each_batch(latest_df, upsert_batch, output, every)


def upsert_group_profiles(
    updates: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the profile of every travel group in the feed.

    Member counts are stored per group and route. An update decrements the count for the passenger's
    previous route and increments the new one, so a micro-batch reads only its own passengers and
    their groups' counts, regardless of group size.
    """
    spark = updates.sparkSession
    route_type = f"struct<{to_ddl_schema(_LOCATION_TYPES)}>"
    member_schema = to_ddl_schema({ID: "string", "route": route_type})
    count_schema = to_ddl_schema(
        {GROUP_ID: "string", "route": route_type, "members": "bigint"}
    )
    members = KeyedTable(
        spark, f"{output}/members", member_schema, [ID], clustered_by=ID
    )
    route_counts = KeyedTable(
        spark,
        f"{output}/route_tallies",
        count_schema,
        [GROUP_ID, "route"],
        clustered_by=GROUP_ID,
    )
    profiles = group_profiles_table(spark, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = members.around(batch_df).join(batch_df, ID, "left_semi")
        deltas_df = (
            union_with_source(
                {"new": batch_df.select(ID, "route"), "old": previous_df}, "age"
            )
            .groupBy(extract_group_id().alias(GROUP_ID), "route")
            .agg(F.sum(F.when(F.col("age") == "new", 1).otherwise(-1)).alias("members"))
        )
        # Write the counts first: a replay cannot recover previous routes once members is upserted.
        route_counts.add(deltas_df, batch_id)
        members.upsert(batch_df, batch_id)
        group_ids_df = batch_df.select(extract_group_id().alias(GROUP_ID))
        counts_df = (
            route_counts.around(group_ids_df)
            .join(group_ids_df.distinct(), GROUP_ID)
            .where("members > 0")
        )
        profiles.upsert(
            group_profiles(
                counts_df.select("*", "route.*"),
                [GROUP_ID],
                LOCATION_COLUMNS,
                "members",
            ),
            batch_id,
        )

    routes_df = updates.where(F.isnotnull(ID)).select(
        ID, *VERSION_COLUMNS, F.struct(*LOCATION_COLUMNS).alias("route")
    )
    return for_each_batch(
        latest_per_key(routes_df, [ID], VERSION_COLUMNS), upsert_batch, output, every
    )
