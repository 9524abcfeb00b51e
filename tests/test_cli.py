"""End-to-end CLI tests: commands write their output files and exit non-zero on invalid data."""

import re
from pathlib import Path

import pandas as pd
import pytest

from rowsmith import cli
from rowsmith.cli.commands import COMMANDS
from tests.support import sample_dir

TABLES = {
    "train": "train_passengers",
    "test": "test_passengers",
    "passengers": "archive_passengers",
    "features": "archive_train_features",
    "train-features": "archive_train_features",
    "test-features": "archive_test_features",
    "known-categories": "known_categories",
    "lines": "manifest_lines",
    "updates": "manifest_updates",
    "score-log": "score_log",
}

# Maps each command to its inputs and one expected output directory.
SIMPLE_RUNS = {
    "explore": (["train"], "age_densities"),
    "quarantine": (["train-features", "test-features"], "clean_test"),
    "prepare-and-train": (["train", "test"], "predictions"),
    "baseline": (["train", "test"], "feature_importance"),
    "compare-logistic": (["train"], "comparison"),
    "evaluate": (["score-log", "passengers"], "roc_curve"),
    "split": (["passengers"], "test"),
    "export-predictions": (["score-log", "passengers"], "predictions/model=linear_v1"),
    "ingest": (["lines"], "quarantine"),
    "merge": (["passengers", "updates"], "passengers"),
    "refresh": (["train", "passengers", "updates"], "cleaned_passengers"),
    "stream-manifests": (["lines"], "file_tallies"),
    "stream-records": (["updates"], "passengers"),
    "stream-groups": (["updates"], "group_profiles"),
    "stream-fills": (["updates", "train"], "filled_updates"),
    "stream-scores": (["updates", "train"], "predictions"),
    "stream-violations": (["updates", "known-categories"], "daily_violations"),
    "stream-confusion": (["score-log", "passengers"], "daily_confusion"),
}


@pytest.fixture
def run(spark, output, monkeypatch):
    """Run a command in the shared session; positional arguments name sample tables to pass."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def invoke(command, *inputs, **options):
        paths = {
            name: f"{sample_dir('sf0.001')}/{TABLES[name]}.parquet" for name in inputs
        }
        args = paths | {
            name.replace("_", "-"): value for name, value in options.items()
        }
        return cli.main(
            [command, f"--output={output}", *(f"--{k}={v}" for k, v in args.items())]
        )

    return invoke


@pytest.fixture
def tidy_csv(tmp_path):
    """Write the valid sample passengers to one CSV file per split, keeping rows with nulls."""
    paths = {}
    for name in ("train", "test"):
        df = pd.read_parquet(f"{sample_dir('sf0.001')}/{TABLES[name]}.parquet")
        amounts = df.loc[:, "room_service":"vr_deck"]
        invalid = (amounts < 0).any(axis=1) | (
            df.cryo_sleep.eq(True) & (amounts > 0).any(axis=1)
        )
        invalid |= (
            (df.age < 0)
            | (df.age > 120)
            | ~df.cabin.str.fullmatch(r"\w/\d+/\w", na=True)
        )
        paths[name] = tmp_path / f"{name}.csv"
        df[~invalid].to_csv(paths[name], index=False)
    return paths


def _read_predictions(output):
    return pd.concat(map(pd.read_csv, Path(output, "predictions").glob("*.csv")))


@pytest.mark.parametrize("command", SIMPLE_RUNS)
def test_command_writes_output(run, output, command):
    inputs, expected_dir = SIMPLE_RUNS[command]
    assert run(command, *inputs) == 0
    assert list(Path(output, expected_dir).rglob("part-*"))


def test_prepared_csv_files_pass_validation(run, tidy_csv, output, capsys):
    assert run("prepare", **tidy_csv) == 0
    feature_paths = {
        name: f"{output}/{name}" for name in ("train_features", "test_features")
    }
    header = pd.read_csv(
        next(Path(feature_paths["train_features"]).glob("*.csv"))
    ).columns
    schema_options = {"prepared_in": output, "indicators": len(header) - 17}
    assert run("validate", **tidy_csv, **feature_paths, **schema_options) == 0
    assert "8 of 8 checks passed" in capsys.readouterr().out


def test_failed_validation_exits_nonzero_and_writes_report(run, output):
    archive_path = f"{sample_dir('sf0.001')}/archive_passengers.parquet"
    assert run("validate", "train-features", "test-features", train=archive_path) == 1
    assert "FAIL  row_identity" in Path(output, "validation_report.txt").read_text()
    assert run("prepare-and-validate", "train", "test", "known-categories") == 1
    assert "pass  row_identity" in Path(output, "validation_report.txt").read_text()


def test_type_mismatches_are_reported_by_validate_and_rejected_by_publish(
    run, output, tmp_path, capsys
):
    archive_path = f"{sample_dir('sf0.001')}/archive_passengers.parquet"
    features_df = pd.read_parquet(
        f"{sample_dir('sf0.001')}/archive_test_features.parquet"
    )
    # The two invalid values are synthetic test data.
    features_df = features_df.assign(vip="0", spa="0.0")
    features_df.loc[0, "vip"], features_df.loc[1, "spa"] = "0.5", "12d"
    features_df.to_csv(invalid_csv := tmp_path / "edited.csv", index=False)

    assert (
        run("validate", "train-features", train=archive_path, test_features=invalid_csv)
        == 1
    )
    report = Path(output, "validation_report.txt").read_text()
    assert len(re.findall("^  (?:pass|FAIL)  ", report, re.MULTILINE)) == 8
    assert "test vip: 1 (of" in report.partition("FAIL  ranges")[2]
    assert report.endswith("test: 1 cells, 0 whole records\n  test spa: 1\n")
    assert run("publish", "train-features", test_features=invalid_csv) == 1
    assert "error: column vip should be int but holds: 0.5" in capsys.readouterr().err


def test_load_csv_writes_typed_tables(run, tidy_csv, output):
    assert run("load-csv", folders=tidy_csv["train"]) == 0
    loaded_df = pd.read_parquet(f"{output}/table-train.csv/rows")
    assert (len(loaded_df), loaded_df.age.dtype) == (
        len(pd.read_csv(tidy_csv["train"])),
        float,
    )


def test_rejected_publish_reports_reason_and_writes_nothing(run, output, capsys):
    assert run("publish", "train-features", "test-features") == 1
    assert "null cells" in capsys.readouterr().err
    assert not Path(output).exists()


def test_rejects_input_missing_passenger_columns(run, capsys):
    assert run("explore", train=f"{sample_dir('sf0.001')}/score_log.parquet") == 1
    assert "lacks the passenger columns home_planet" in capsys.readouterr().err


def test_clean_imputes_new_data_from_saved_statistics(run, output):
    assert run("fit-statistics", "train") == 0
    assert run("clean", "passengers", statistics=f"{output}/statistics") == 0
    cleaned_df = pd.read_parquet(f"{output}/cleaned").drop(columns="transported")
    assert len(cleaned_df) == len(cleaned_df.dropna()) == 300


def test_tuned_logistic_model_predicts_on_raw_passengers(run, output):
    assert run("tune-logistic", "train") == 0
    assert run("predict", "passengers", model=f"{output}/model") == 0
    assert _read_predictions(output).shape == (300, 2)


def test_tuned_forest_predicts_on_feature_table(run, output):
    grid = '{"n_trees": [3, 6], "max_depth": [null], "min_split": [10]}'
    assert run("tune-forest", "features", grid=grid) == 0
    assert run("predict-features", "test-features", model=f"{output}/model") == 0
    assert set(_read_predictions(output).transported) == {True, False}


def test_tune_and_predict_supports_multiple_param_grids(run, output):
    grids = '[{"n_trees": [3], "max_depth": [2]}, {"n_trees": [4], "max_depth": [2]}]'
    assert (
        run(
            "tune-and-predict",
            "train-features",
            "test-features",
            grid=grids,
            thresholds=9,
        )
        == 0
    )
    assert len(pd.read_csv(next(Path(output, "candidates").glob("*.csv")))) == 2
    assert list(_read_predictions(output).columns) == ["passenger_id", "transported"]


def test_runs_query_by_name(run, output):
    assert run("query", name="class_distribution", data_dir=sample_dir("sf0.001")) == 0
    assert pd.read_parquet(f"{output}/class_distribution").n_rows.sum() == 1500


@pytest.mark.parametrize(
    "command", [cmd.__name__.replace("_", "-") for cmd in COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert "--output" in capsys.readouterr().out
