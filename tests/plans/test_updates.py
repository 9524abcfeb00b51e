"""Tests that merges and refreshes are idempotent and independent of how updates are batched."""

import pytest
from pyspark.sql import functions as F

from rowsmith.plans.cleaning import clean, fit_statistics
from rowsmith.plans.passengers import ID, PASSENGER_TYPES, total_spending
from rowsmith.plans.updates import (
    cleaned_table,
    merge_updates,
    refresh_cleaned,
    rejected_updates_table,
)
from rowsmith.sources import keyed
from rowsmith.sources.tables import read_table
from tests.support import failing_once, rows


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    names = ("train_passengers", "test_passengers", "manifest_updates")
    return [read_table(spark, f"{awkward_dir}/{name}.parquet") for name in names]


def _split_into_overlapping_batches(updates):
    """Split the updates into two overlapping, out-of-order batches."""
    bucket = F.col("update_id") % 7
    return updates.where(bucket >= 3), updates.where(bucket <= 3)


def test_batched_and_replayed_merges_match_single_merge(spark, inputs, output):
    _, passengers, updates = inputs
    expected = rows(merge_updates(passengers, updates, f"{output}/once"))
    first_batch, second_batch = _split_into_overlapping_batches(updates)
    merge_updates(passengers, first_batch, output)
    assert rows(merge_updates(passengers, second_batch, output)) == expected
    assert rows(merge_updates(passengers, updates, output)) == expected
    null_id_df = updates.where(F.isnull(ID)).distinct()
    assert rows(rejected_updates_table(spark, output).read(), *updates.columns) == rows(
        null_id_df
    )


def test_incremental_refresh_after_failure_matches_full_rebuild(
    spark, inputs, output, monkeypatch
):
    train, passengers, updates = inputs
    first_batch, second_batch = _split_into_overlapping_batches(updates)
    with failing_once(
        monkeypatch, keyed, "mark_complete", "cleaned_passengers/0000000001"
    ):
        refresh_cleaned(train, passengers, first_batch, output)
    refresh_cleaned(train, passengers, first_batch, output)
    refreshed = refresh_cleaned(train.limit(3), passengers, second_batch, output)

    merged = merge_updates(passengers, updates, f"{output}/once").select(
        *PASSENGER_TYPES
    )
    rebuilt = clean(merged, fit_statistics(train)).withColumn(
        "total_spending", total_spending()
    )
    stored = cleaned_table(spark, output).read()
    assert rows(stored) == rows(rebuilt, *stored.columns)
    assert 0 < refreshed.count() < stored.count()
