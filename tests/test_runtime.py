"""Tests for scratch storage, action helpers, session defaults and worker utilities."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.compute as pc
import pytest
from pyspark import StorageLevel

from rowsmith.errors import TooManyValuesError
from rowsmith.runtime.actions import (
    broadcast_if_small,
    cached,
    collect_at_most,
    run_concurrently,
)
from rowsmith.runtime.scratch import materialize, get_shared_folder, temporary_tables
from rowsmith.runtime.session import session_defaults
from rowsmith.runtime.workers import WorkerCachedValue, make_arrow_udf, map_to_rows
from tests.support import rows


def _make_fake_cluster_session(conf):
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_get_shared_folder_uses_cluster_checkpoint_dir():
    assert (
        get_shared_folder(
            _make_fake_cluster_session({"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(_make_fake_cluster_session({}))


def test_materialized_table_is_read_from_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "caller")
    try:
        results = run_concurrently(
            spark, spark.range(3).count, lambda: sc.getLocalProperty("owner")
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [3, "caller"]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_nested_cached_unpersists_only_on_outer_exit(spark):
    df = spark.range(17)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(TooManyValuesError, match="more than 3 numbers"):
        collect_at_most(spark.range(4), 3, "numbers")


def test_temporary_tables_are_cleaned_up_on_exception(spark):
    with pytest.raises(ZeroDivisionError), temporary_tables(spark) as store:
        file = Path(
            store(spark.range(3), "numbers").inputFiles()[0].removeprefix("file://")
        )
        assert file.exists()
        raise ZeroDivisionError
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_session_defaults_stay_set_until_last_context_exits(spark):
    first, second = (session_defaults(spark, {"rowsmith.test": "on"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("rowsmith.test") == "on"
    assert spark.conf.get("rowsmith.test", None) is None


def test_broadcast_if_small_respects_row_limit(spark):
    df = spark.range(4)
    assert broadcast_if_small(df, 3) is df is not broadcast_if_small(df, 4)
    assert rows(broadcast_if_small(df, 4)) == rows(df)


def test_functions_and_cached_values_are_available_on_workers(spark):
    factor = WorkerCachedValue(spark, lambda: 3)
    triple_udf = make_arrow_udf(
        lambda values: pc.multiply(values, factor.get()), "long"
    )
    repeated_df = map_to_rows(
        spark.range(3).select(triple_udf("id").alias("n")),
        lambda batch: (
            (n, str(n)) for n in batch["n"].to_pylist() for _ in range(n // 3)
        ),
        "n long, spelled string",
    )
    assert rows(repeated_df) == [(3, "3"), (6, "6"), (6, "6")]
