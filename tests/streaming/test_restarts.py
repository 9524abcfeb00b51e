"""Test that streaming output is unaffected by batching, arrival order, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowsmith.plans.manifests import ingest
from rowsmith.plans.passengers import ID
from rowsmith.plans.updates import UPDATE_SCHEMA, rejected_updates_table
from rowsmith.queries import sql, streams
from rowsmith.sources import keyed
from rowsmith.sources.tables import read_table
from rowsmith.streaming import enrichment, manifests, monitors, records
from rowsmith.streaming.feeds import read_parquet_stream
from tests.support import assert_same_rows, failing_once, rows, run_sql


@pytest.fixture
def read(spark, awkward_dir):
    return lambda name: read_table(spark, f"{awkward_dir}/{name}.parquet")


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path, output):
    """Stream a table to a job out of order, as three files over two runs, replaying one batch."""

    def run(table_name, schema, start_job):
        data = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        source_dir = tmp_path / "feed"
        source_dir.mkdir()

        def stream_parts(*parts):
            for part in parts:
                pq.write_table(data[part::3], source_dir / f"{part}.parquet")
            start_job(
                read_parquet_stream(spark, str(source_dir), schema, files_per_batch=1)
            ).awaitTermination()

        stream_parts(0, 1)
        # Simulate a crash after the second batch is written but before its checkpoint commit.
        for commit_file in ("1", ".1.crc"):
            Path(output, "checkpoint", "commits", commit_file).unlink()
        stream_parts(2)

    return run


@pytest.fixture
def assert_as_in_one_batch(awkward_dir):
    def compare(actual_df, query_name):
        expected = run_sql(sql.load_statement(query_name), awkward_dir)
        columns = [name for name in expected.column_names if name != "accuracy"]
        assert_same_rows(actual_df.select(columns).toArrow(), expected.select(columns))

    return compare


def test_manifest_ingestion(spark, read, run_roughly, assert_as_in_one_batch, output):
    run_roughly(
        "manifest_lines",
        manifests.LINE_SCHEMA,
        lambda df: manifests.ingest_manifests(df, output),
    )
    status_counts_df = manifests.file_status_counts_table(spark, output).read()
    assert_as_in_one_batch(status_counts_df, "stream_ingest_manifests")
    for name, expected_df in ingest(
        read("manifest_lines"), f"{output}-at-once"
    ).items():
        assert rows(spark.read.parquet(f"{output}/{name}").drop("batch")) == rows(
            expected_df
        )


def test_current_records(spark, read, run_roughly, assert_as_in_one_batch, output):
    run_roughly(
        "manifest_updates",
        UPDATE_SCHEMA,
        lambda df: records.upsert_latest_records(df, output),
    )
    actual_df = records.current_records_table(spark, output).read()
    assert_as_in_one_batch(actual_df, "stream_merge_updates")
    null_id_df = read("manifest_updates").where(F.isnull(ID)).distinct()
    assert rows(
        rejected_updates_table(spark, output).read(), *null_id_df.columns
    ) == rows(null_id_df)


def test_group_profiles(spark, run_roughly, assert_as_in_one_batch, output):
    run_roughly(
        "manifest_updates",
        UPDATE_SCHEMA,
        lambda df: records.upsert_group_profiles(df, output),
    )
    actual_df = records.group_profiles_table(spark, output).read()
    assert_as_in_one_batch(actual_df, "stream_group_profiles")


def test_recovers_from_failure_between_table_commits(
    spark, awkward_dir, assert_as_in_one_batch, output, monkeypatch
):
    stream_df = read_parquet_stream(
        spark, f"{awkward_dir}/manifest_updates.parquet", UPDATE_SCHEMA
    )
    with failing_once(monkeypatch, keyed, "mark_complete", "/group_profiles/"):
        records.upsert_group_profiles(stream_df, output).awaitTermination()
    records.upsert_group_profiles(stream_df, output).awaitTermination()
    actual_df = records.group_profiles_table(spark, output).read()
    assert_as_in_one_batch(actual_df, "stream_group_profiles")


def _make_starter_with_changing_train(job, train_df, output):
    """Return a job starter that uses the full training data first and a subset on restart."""
    train_dfs = iter([train_df, train_df.where("age > 50")])
    return lambda df: job(df, next(train_dfs), output)


def test_imputation_reuses_statistics(
    spark, read, run_roughly, assert_as_in_one_batch, output
):
    start_job = _make_starter_with_changing_train(
        enrichment.fill_updates, read("train_passengers"), output
    )
    run_roughly("manifest_updates", UPDATE_SCHEMA, start_job)
    actual_df = spark.read.parquet(f"{output}/{enrichment.FILLED_TABLE}")
    assert_as_in_one_batch(actual_df, "stream_impute_updates")


def test_scoring_reuses_model(spark, awkward_dir, read, run_roughly, output):
    start_job = _make_starter_with_changing_train(
        enrichment.score_updates, read("train_passengers"), output
    )
    run_roughly("manifest_updates", UPDATE_SCHEMA, start_job)
    actual_df = spark.read.parquet(f"{output}/{enrichment.SCORED_TABLE}")
    assert_same_rows(
        actual_df.toArrow(), streams.stream_score_updates(spark, awkward_dir).toArrow()
    )


def test_rule_monitor(spark, read, run_roughly, assert_as_in_one_batch, output):
    categories_df = read("known_categories")
    run_roughly(
        "manifest_updates",
        UPDATE_SCHEMA,
        lambda df: monitors.monitor_rules(df, categories_df, output),
    )
    actual_df = monitors.daily_violations_table(spark, output).read()
    assert_as_in_one_batch(actual_df, "stream_rule_monitor")


def test_confusion_monitor(spark, read, run_roughly, assert_as_in_one_batch, output):
    labelled_df = read("archive_passengers")
    run_roughly(
        "score_log",
        monitors.SCORE_SCHEMA,
        lambda df: monitors.monitor_confusion(df, labelled_df, output),
    )
    actual_df = monitors.daily_confusion_table(spark, output).read()
    assert_as_in_one_batch(actual_df, "stream_daily_confusion")


def test_polling_job_stays_active_and_preserves_session_config(
    spark, awkward_dir, output
):
    stream_df = read_parquet_stream(
        spark, f"{awkward_dir}/manifest_updates.parquet", UPDATE_SCHEMA
    )
    original_conf = spark.conf.getAll
    query = records.upsert_latest_records(stream_df, output, every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        state_operator = query.recentProgress[0].stateOperators[0]
        assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
