"""Streaming monitors for daily data quality and model performance metrics."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.functions.logic import any_of
from rowsmith.functions.numeric import utc_date
from rowsmith.operators.metrics import (
    CONFUSION_CELLS,
    SCORE,
    confusion_counts,
    with_prediction,
)
from rowsmith.operators.rules import Rule, between, count_violations
from rowsmith.operators.skew import lookup_join
from rowsmith.plans.evaluation import MODEL_NAME, get_known_labels
from rowsmith.plans.feature_tables import expected_categories
from rowsmith.plans.passengers import (
    SPENDING_COLUMNS,
    ID,
    LABEL,
    OLDEST,
    LOCATION_COLUMNS,
    YOUNGEST,
    to_ddl_schema,
)
from rowsmith.plans.updates import UPDATE_ID
from rowsmith.runtime.scratch import new_scratch_path
from rowsmith.sources.keyed import KeyedTable
from rowsmith.streaming.feeds import for_each_batch, deduplicate_stream

SCORE_SCHEMA = "score_id bigint, model_name string, passenger_id string, score double, scored_at timestamp"


def daily_violations_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table counting checked updates and violations per UTC change date and rule."""
    schema = "change_date date, rule_name string, checked bigint, violations bigint"
    return KeyedTable(
        spark, f"{output}/daily_violations", schema, ["change_date", "rule_name"]
    )


def daily_confusion_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of confusion matrix counts per model and UTC scoring date."""
    keys = {MODEL_NAME: "string", "score_date": "date"}
    schema = to_ddl_schema(keys | dict.fromkeys(CONFUSION_CELLS, "bigint"))
    return KeyedTable(spark, f"{output}/daily_confusion", schema, keys)


def record_rules(expected: Collection[tuple[str, str]]) -> list[Rule]:
    """Build validation rules for raw records from the expected (feature, category) pairs.

    Nulls are allowed in every column except the passenger id.
    """
    amounts = [F.col(name) for name in SPENDING_COLUMNS]
    unknown_location_checks = (
        F.isnotnull(name)
        & ~F.col(name).isin(sorted(c for f, c in expected if f == name))
        for name in LOCATION_COLUMNS
    )
    return [
        Rule("missing_id", F.isnull(ID)),
        Rule("age_range", between("age", YOUNGEST, OLDEST).broken),
        Rule("negative_amount", any_of(amount < 0 for amount in amounts)),
        Rule(
            "sleeper_spending",
            F.col("cryo_sleep") & any_of(amount != 0 for amount in amounts),
        ),
        Rule("unknown_category", any_of(unknown_location_checks)),
    ]


def monitor_rules(
    updates: DataFrame,
    known_categories: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily rule violation counts, counting each update once."""
    counts_table = daily_violations_table(updates.sparkSession, output)
    rules = record_rules(expected_categories(known_categories))
    violation_flags = updates.select(
        UPDATE_ID,
        utc_date(F.col("changed_at")).alias("change_date"),
        *(rule.violated.alias(rule.name) for rule in rules),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        precomputed_rules = [Rule(rule.name, F.col(rule.name)) for rule in rules]
        counts = count_violations(batch, precomputed_rules, by=["change_date"])
        counts_table.add(counts, batch_id)

    return for_each_batch(
        deduplicate_stream(violation_flags, UPDATE_ID), write_batch, output, every
    )


def monitor_confusion(
    scores: DataFrame, passengers: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each model's daily confusion matrix, counting each logged score once.

    On each start, labels are clustered by passenger id so a batch reads only the buckets it needs.
    """
    spark = scores.sparkSession
    counts_table = daily_confusion_table(spark, output)
    schema = to_ddl_schema({ID: "string", LABEL: "boolean"})
    labels = KeyedTable(
        spark, new_scratch_path(spark, "labels"), schema, [ID], clustered_by=ID
    )
    labels.upsert(get_known_labels(passengers))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        labelled = with_prediction(lookup_join(batch, labels.around(batch), [ID]))
        counts_table.add(
            confusion_counts(labelled, [MODEL_NAME, "score_date"], LABEL), batch_id
        )

    valid_scores = scores.where(F.isnotnull(SCORE)).withColumn(
        "score_date", utc_date(F.col("scored_at"))
    )
    return for_each_batch(
        deduplicate_stream(valid_scores, "score_id"), write_batch, output, every
    )
