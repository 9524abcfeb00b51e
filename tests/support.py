"""Test helpers for locating sample tables, running reference SQL and comparing results."""

import io
import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the shared session's configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def failing_once(monkeypatch, module, function: str, path_part: str) -> Iterator[None]:
    """Patch ``function`` to fail on paths containing ``path_part`` and assert the block raises."""
    original = getattr(module, function)

    def fail_on_matching_path(spark: SparkSession, path: str):
        if path_part in path:
            raise OSError("simulated stop")
        return original(spark, path)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(module, function, fail_on_matching_path)
        yield


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when their executor is lost."""
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        env.blockManager().master().removeRdd(rdd_id, True)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the total number of rows output by Parquet scans when ``df`` was last collected."""

    def sum_scan_rows(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


@contextmanager
def recorded_plans(monkeypatch, spark: SparkSession) -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame written or collected inside the block."""
    plans, df_class = [], type(spark.range(0))

    def record_plan(action):
        def wrapper(df: DataFrame):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        return wrapper

    with monkeypatch.context() as patch:
        patch.setattr(df_class, "write", property(record_plan(df_class.write.fget)))
        for name in ("collect", "toArrow"):
            patch.setattr(df_class, name, record_plan(getattr(df_class, name)))
        yield plans


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_order)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point noise."""
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding errors do not reorder them."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _order(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
