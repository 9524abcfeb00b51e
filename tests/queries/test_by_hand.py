"""Query tests on a small synthetic dataset with hand-computed expected results."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowsmith.plans.evaluation import get_latest_scores
from rowsmith.plans.passengers import SPENDING_COLUMNS, ID, LABEL
from rowsmith.queries.catalog import find_query
from rowsmith.sources.tables import read_table
from tests.support import rows

TRAIN = {
    ID: ["9_1", "10_1", "2_2", "2_1", "3_1", "1_1"],
    "home_planet": ["Ora", "Ora", "Bel", None, "ora", "Ora"],
    "cryo_sleep": [True, False, False, None, False, True],
    "cabin": ["A/1/P", "A/2/S", None, "B/3", "A/4/P", "A/5/P"],
    "destination": ["X"] * 6,
    "age": [4.0, 30.0, 40.0, None, 121.0, 5.0],
    "vip": [False] * 6,
    **dict.fromkeys(SPENDING_COLUMNS, [0.0] * 6),
    "full_name": list("ABCDEF"),
    LABEL: [True, False, True, False, True, False],
}
TEST = {name: values[:2] for name, values in TRAIN.items() if name != LABEL} | {
    ID: ["7_1", "8_1"],
    "home_planet": ["Zed", None],
    "age": [None, 0.0],
    "spa": [2.5, None],
}
# The first three TRAIN passengers plus an unmatched ID. The second and third have mismatched ages.
FEATURES = {
    ID: ["9_1", "10_1", "2_2", "99_1"],
    "cryo_sleep": [1, 0, None, 0],
    "age": [4.0, 31.0, 4.0, 31.0],
    "vip": [0] * 4,
    **dict.fromkeys(SPENDING_COLUMNS, [0.0] * 4),
    "spa": [0.0, 0.0, 0.0, 8.0],
    LABEL: [True, False, True, False],
    "group_size": [1, 1, 2, 2],
    "is_alone": [1, 1, 0, 0],
    "total_spending": [0.0, math.nan, 0.0, 9.0],
    "has_spent": [0] * 4,
    "is_child": [1, 0, 0, 0],
    "age_group_0_5": [1, 0, 1, 1],
}
# (model, passenger ID, day, score). Passenger 9_1 is labelled true and 10_1 false.
SCORES = [
    ("linear_v1", "9_1", 1, 0.4),
    ("linear_v1", "10_1", 1, 0.5),
    ("new", "9_1", 2, 0.9),
    ("new", "9_1", 3, math.nan),
    ("new", "9_1", 1, 0.1),
    ("new", "10_1", 1, 0.7),
    ("new", "10_1", 1, 0.2),
    ("new", "2_2", 1, 0.3),
    ("new", "2_1", 1, 0.3),
    ("new", "3_1", 1, None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    models, passenger_ids, days, scores = zip(*SCORES, strict=True)
    tables = {
        "train_passengers": TRAIN,
        "archive_passengers": TRAIN,
        "test_passengers": TEST,
        "archive_train_features": FEATURES,
        "archive_test_features": {
            name: v[3:] for name, v in FEATURES.items() if name != LABEL
        },
        "known_categories": {
            "feature": [
                "home_planet",
                "destination",
                "cabin_deck",
                "cabin_side",
                "cabin_side",
            ],
            "category": ["Ora", "X", "A", "P", "B"],
        },
        "score_log": {
            "score_id": range(len(SCORES)),
            "model_name": models,
            ID: passenger_ids,
            "split_name": ["fit"] * len(SCORES),
            "score": scores,
            "scored_at": [datetime(2026, 3, day) for day in days],
        },
    }
    path = tmp_path_factory.mktemp("by-hand")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


@pytest.fixture
def run(spark, folder):
    return lambda name: find_query(name)(spark, folder)


def test_latest_scores_skip_null_and_nan_and_break_ties_by_score_id(spark, folder):
    latest_df = get_latest_scores(read_table(spark, f"{folder}/score_log.parquet"))
    assert rows(latest_df.where("model_name = 'new'"), ID, "score", "predicted") == [
        ("10_1", 0.2, False),
        ("2_1", 0.3, False),
        ("2_2", 0.3, False),
        ("9_1", 0.9, True),
    ]


def test_accuracy_delta(run):
    assert rows(run("accuracy_delta")) == [
        ("linear_v1", "fit", 0.5, pytest.approx(-0.2395), 2, 0.0),
        ("new", "fit", 0.75, pytest.approx(0.0105), 2, 0.5),
    ]


def test_model_leaderboard(run):
    assert rows(run("model_leaderboard")) == [
        ("linear_v1", "fit", 2, 0.5, 0.0, 0.0, 0.0, 0.0, 2),
        ("new", "fit", 4, 0.75, 1.0, 0.5, pytest.approx(2 / 3), 0.875, 1),
    ]


def test_check_known_values(run):
    failed_df = run("check_known_values").where("NOT passed").drop("passed")
    assert rows(failed_df) == [("train", "age", 3, 2), ("train", "cryo_sleep", 3, 1)]


def test_check_derived_features(run):
    train_checks_df = run("check_derived_features").where("dataset = 'train'")
    assert rows(train_checks_df, "feature", "violations") == [
        ("age_group", 1),
        ("has_spent", 2),
        ("is_alone", 0),
        ("is_child", 1),
        ("total_spending", 2),
    ]


def test_joint_vocabulary(run):
    assert rows(run("joint_vocabulary").drop("feature", "category")) == [
        (1, "home_planet_Bel", 1, 0),
        (2, "home_planet_Ora", 3, 0),
        (3, "home_planet_Zed", 0, 1),
        (4, "home_planet_ora", 1, 0),
        (5, "destination_X", 6, 2),
        (6, "cabin_deck_A", 4, 2),
        (7, "cabin_deck_B", 1, 0),
        (8, "cabin_side_P", 3, 1),
        (9, "cabin_side_S", 1, 1),
        (10, "age_group_0-5", 2, 1),
        (11, "age_group_19-35", 1, 0),
        (12, "age_group_36-55", 1, 0),
    ]


def test_unknown_categories(run):
    assert rows(run("unknown_categories")) == [
        ("test", "cabin_side", "S", 1),
        ("test", "home_planet", "Zed", 1),
        ("train", "cabin_deck", "B", 1),
        ("train", "cabin_side", "S", 1),
        ("train", "home_planet", "Bel", 1),
        ("train", "home_planet", "ora", 1),
    ]


def test_feature_catalog(run):
    columns = (
        "ordinal",
        "column_name",
        "feature_role",
        "null_count",
        "min_value",
        "max_value",
    )
    catalog_rows = rows(run("feature_catalog"), *columns)
    assert [row[0] for row in catalog_rows] == [*range(2, 10), *range(11, 17)]
    assert [catalog_rows[index] for index in (0, 10, 13)] == [
        (2, "cryo_sleep", "flag", 1, 0, 1),
        (13, "total_spending", "numeric", 1, 0, 9),
        (16, "age_group_0_5", "indicator", 0, 0, 1),
    ]


def test_top_correlated_features(run):
    ranks, names, correlations = zip(
        *rows(run("top_correlated_features"), "place", "feature_name", "correlation"),
        strict=True,
    )
    assert ranks == tuple(range(1, 9))
    assert names == (
        *("age", "cryo_sleep", "total_spending"),
        *("age_group_0_5", "is_child", "spa"),
        *("group_size", "is_alone"),
    )
    assert correlations == pytest.approx(
        (-1, 1, -1, 3**-0.5, 3**-0.5, -(3**-0.5), 0, 0)
    )


def test_baseline_feature_matrix(run):
    assert rows(run("baseline_feature_matrix")) == [
        ("7_1", 0, "age", 30),
        ("7_1", 4, "spa", 2.5),
        ("7_1", 10, "cryo_sleep_true", 1),
        ("7_1", 11, "destination_X", 1),
        ("7_1", 12, "vip_false", 1),
        ("8_1", 7, "home_planet_Ora", 1),
        ("8_1", 9, "cryo_sleep_false", 1),
        ("8_1", 11, "destination_X", 1),
        ("8_1", 12, "vip_false", 1),
    ]


def test_preview_passengers(run):
    assert rows(run("preview_passengers"), ID, "age") == [
        ("10_1", 30),
        ("1_1", 5),
        ("2_1", None),
        ("2_2", 40),
        ("3_1", 121),
    ]
