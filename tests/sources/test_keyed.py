"""Tests for KeyedTable: dict-like upserts, batch replays, failed writes and compaction."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowsmith.sources.keyed import KeyedTable
from tests.support import rows, count_scanned_rows

SCHEMA = "v bigint, k string"


@pytest.fixture
def stored(spark, output):
    return KeyedTable(spark, output, SCHEMA, ["k"], merge_width=3)


def test_new_table_is_empty(stored):
    assert not stored.exists()
    assert (stored.read().columns, rows(stored.read()), stored.superseded()) == (
        ["v", "k"],
        [],
        [],
    )


def test_upserts_match_dict_updates(table, stored):
    rng, expected = random.Random(6), {}
    for _ in range(8):
        updates = {key: rng.choice([None, 1, 2, 3]) for key in rng.sample("abcdefg", 3)}
        expected |= updates
        upserted_df = stored.upsert(table("k string, v bigint", updates.items()))
        assert dict(rows(upserted_df, "k", "v")) == updates
        assert rows(stored.read(), "k", "v") == sorted(expected.items())
    active_files = stored.read().inputFiles()
    assert not any(
        stale_dir in file for stale_dir in stored.superseded() for file in active_files
    )


def test_add_is_idempotent_on_batch_replay(table, stored):
    for version, counts in enumerate([[(1, "a"), (5, "b")], [(2, "a"), (7, "c")]]):
        for _ in range(2):
            stored.add(table(SCHEMA, counts), version)
    assert rows(stored.read(), "k", "v") == [("a", 3), ("b", 5), ("c", 7)]


def test_failed_upsert_leaves_table_unchanged(table, stored):
    stored.upsert(table(SCHEMA, [(1, "a")]))
    with pytest.raises(Exception, match="stopped"):
        stored.upsert(
            stored.read().withColumn("v", F.raise_error("stopped").cast("bigint"))
        )
    assert rows(stored.read()) == [(1, "a")]


def test_uncommitted_version_is_ignored_and_overwritten(table, stored, output):
    stored.upsert(table(SCHEMA, [(1, "a")]))
    table(SCHEMA, [(99, "a"), (99, "z")]).write.parquet(
        f"{output}/0000000001-0000000001"
    )
    assert rows(stored.read()) == [(1, "a")]
    stored.upsert(table(SCHEMA, [(2, "b")]))
    assert rows(stored.read()) == [(1, "a"), (2, "b")]


def test_small_upserts_are_compacted_without_full_rewrite_or_scan(spark, table, output):
    large_table = KeyedTable(spark, output, SCHEMA, ["k"], clustered_by="k")
    large_table.upsert(spark.range(300_000).selectExpr("id AS v", "string(id) AS k"))
    original_files = set(large_table.read().inputFiles())
    for key in range(42):
        large_table.upsert(table(SCHEMA, [(-1, str(key))]))
        assert len(list(Path(output).iterdir())) <= 16
    assert original_files < set(large_table.read().inputFiles())

    pruned_df = large_table.around(table("k string", [("7",), ("5000",), ("absent",)]))
    assert {(-1, "7"), (5000, "5000")} <= set(rows(pruned_df)) - {(7, "7")}
    assert 0 < count_scanned_rows(pruned_df) < 10_000
    assert large_table.read().agg(F.count("*"), F.count_if(F.col("v") < 0)).first() == (
        300_000,
        42,
    )


def test_superseded_versions_from_previous_run_are_listed_not_deleted(
    spark, table, stored, output
):
    KeyedTable(spark, output, SCHEMA, ["k"]).upsert(table(SCHEMA, [(0, "a")]))
    for value in range(1, 7):
        stored.upsert(table(SCHEMA, [(value, "a")]))
    assert f"{output}/0000000000-0000000000" in stored.superseded()
    assert not Path(output, "0000000001-0000000001").exists()
