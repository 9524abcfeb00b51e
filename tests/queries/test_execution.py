"""Query execution tests: shuffle avoidance, column pruning and empty input tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from rowsmith.queries import sql
from rowsmith.queries.catalog import all_queries, find_query
from tests.support import physical_plan, rows, sample_dir


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return str(folder)


def _get_query_plan(spark, name):
    return physical_plan(find_query(name)(spark, sample_dir("sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "parse_cabin_and_group",
        "impute_from_training",
        "one_hot_fitted",
        "standard_scale",
        "baseline_feature_matrix",
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(spark, name):
    assert not re.search("Exchange|Python|Arrow", _get_query_plan(spark, name))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("class_distribution", {"transported"}),
        ("travel_group_sizes", {"passenger_id"}),
        ("side_label_rates", {"cabin", "transported"}),
        ("check_group_id", {"passenger_id", "group_id", "transported"}),
    ],
)
def test_scans_prune_unused_columns(spark, name, columns):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", _get_query_plan(spark, name))
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == columns


@pytest.mark.parametrize(
    ("name", "count", "n_rows"),
    [
        ("table_summary", "n_rows", 5),
        ("fit_imputation_statistics", "known_rows", 14),
        ("imputation_audit", "missing", 26),
        ("feature_correlation_matrix", "n_rows", 630),
        ("validate_feature_tables", "violations", 15),
        ("export_gate", "published_rows", 4),
        ("approx_distinct_counts", "distinct_estimate", 18),
        ("prepare_feature_tables", "group_size", 0),
        ("refresh_cleaned_passengers", "group_size", 0),
        ("model_leaderboard", "n_rows", 0),
        ("stream_rule_monitor", "checked", 0),
    ],
)
def test_empty_tables_return_zero_counts_or_no_rows(
    spark, empty_dir, name, count, n_rows
):
    assert rows(find_query(name)(spark, empty_dir), count) == [(0,)] * n_rows


def test_every_query_is_documented_and_every_sql_statement_has_a_query():
    docs = (
        Path(__file__)
        .parents[2]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    assert set(re.findall(r"^\| `(\w+)`", docs, re.MULTILINE)) == set(all_queries())
    assert set(sql.names()) <= set(all_queries())
