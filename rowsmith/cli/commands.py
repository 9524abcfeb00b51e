"""CLI commands. Each reads its inputs from paths, runs one job, and prints any summary output."""

import json
from collections.abc import Callable, Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from rowsmith.cli.inputs import Inputs
from rowsmith.models.forest import ForestSettings
from rowsmith.models.forest_search import FULL_GRID, candidates_table, forest_grid
from rowsmith.operators.encode import MAX_CATEGORIES
from rowsmith.operators.impute import ImputerModel
from rowsmith.operators.profile import table_size
from rowsmith.operators.reshape import split_labelled_unlabelled
from rowsmith.plans import (
    checks,
    cleaning,
    evaluation,
    exploration,
    exports,
    forests,
    loading,
    logistic,
    manifests,
    preparation,
    tuning,
    validation,
)
from rowsmith.plans.feature_tables import EXPECTED_INDICATORS
from rowsmith.plans.passengers import ID, LABEL, TEST, TRAIN
from rowsmith.plans.quarantine import quarantine_rows
from rowsmith.plans.updates import UPDATE_SCHEMA, merge_updates, refresh_cleaned
from rowsmith.queries.catalog import find_query
from rowsmith.sources.csv_files import save_csv
from rowsmith.sources.fitted import load_model, save_model
from rowsmith.sources.tables import save_table
from rowsmith.streaming import enrichment, monitors, records
from rowsmith.streaming.manifests import LINE_SCHEMA, ingest_manifests

OPTION_HELP = {
    "train": "labelled raw passengers, as Parquet or headed CSV",
    "test": "unlabelled raw passengers, as Parquet or headed CSV",
    "passengers": "raw passengers, as Parquet or headed CSV",
    "features": "labelled feature table, as Parquet or headed CSV",
    "train_features": "labelled feature table, as Parquet or headed CSV",
    "test_features": "unlabelled feature table, as Parquet or headed CSV",
    "known_categories": "expected values, in columns feature and category, as Parquet or CSV",
    "indicators": "how many indicator columns to expect (default: %(default)s)",
    "prepared_in": "output folder of the prepare run that wrote the feature tables",
    "lines": "Parquet table or feed of raw manifest lines",
    "updates": "Parquet table or feed of whole passenger records",
    "score_log": "Parquet table or feed of logged scores",
    "statistics": "folder of stored medians and modes",
    "model": "folder of a saved model",
    "grid": 'quick, nested, fine, full, JSON such as {"min_leaf": [1, 4]}, or a JSON list of such',
    "thresholds": "how many thresholds of each feature a split tries (default: %(default)s)",
    "max_categories": "fail beyond this many indicator columns (default: %(default)s)",
    "folders": "comma-separated folders of headed CSV files; each becomes a table of its name",
    "every": 'keep polling at this interval, such as "1 minute", instead of stopping when done',
    "name": "name of a ready-made query",
    "data_dir": "folder that holds the tables as <table>.parquet",
    "output": "folder to write to",
}

COMMANDS: list[Callable[..., None]] = []

_MAX_DISPLAY_ROWS = 40
_GRIDS = {
    "quick": tuning.QUICK_GRID,
    "nested": tuning.NESTED_GRID,
    "fine": tuning.FINE_GRID,
    "full": FULL_GRID,
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI command."""
    COMMANDS.append(function)
    return function


@command
def load_csv(read: Inputs, folders: str, output: str) -> None:
    """Load folders of CSV files into tables with inferred schemas, and describe their columns."""
    paths = folders.split(",")
    table_paths = {path.rstrip("/").rpartition("/")[2]: path for path in paths}
    if len(table_paths) < len(paths):
        raise ValueError("the folders must differ in their names")
    column_summary_df = loading.load_folders(
        read.spark, table_paths, output, read.missing
    )
    _show_tables({"columns": save_csv(column_summary_df, f"{output}/columns")})


@command
def explore(read: Inputs, train: str, output: str) -> None:
    """Write four summaries of the training passengers, ready to plot."""
    train_df = read.passengers(train)
    overview = {
        "size": table_size(train_df, ID),
        "first rows": exploration.preview(train_df),
    }
    _show_tables(overview | exploration.explore(train_df, output))


@command
def split(read: Inputs, passengers: str, output: str) -> None:
    """Split passengers into labelled and unlabelled tables, dropping free-text columns."""
    exports.save_datasets(read.passengers(passengers), output)


@command
def prepare(
    read: Inputs,
    train: str,
    test: str,
    output: str,
    max_categories: int = MAX_CATEGORIES,
) -> None:
    """Convert raw passengers into imputed, encoded feature tables with the same feature columns."""
    prepared = preparation.prepare_features(
        *read.both(train, test), output, max_categories
    )
    _show_tables(prepared.reports)


@command
def validate(
    read: Inputs,
    train: str,
    train_features: str,
    test_features: str,
    output: str,
    test: str | None = None,
    prepared_in: str | None = None,
    indicators: int = EXPECTED_INDICATORS,
) -> None:
    """Validate feature tables against the raw passenger data; fail if any check fails.

    Without --test, the unlabelled rows of --train are used as the test set. Without --prepared-in,
    the indicator layout is inferred from the column names. A CSV value of the wrong type is treated
    as null and listed in the report.
    """
    if test:
        raw_dfs = read.both(train, test)
    else:
        raw_dfs = split_labelled_unlabelled(read.passengers(train), LABEL)
    features, parse_errors = read.untrusted_features(
        {TRAIN: train_features, TEST: test_features}
    )
    layout = (
        preparation.load_indicator_layout(read.spark, prepared_in)
        if prepared_in
        else None
    )
    tables = checks.build_validation_tables(
        *raw_dfs, features[TRAIN], features[TEST], layout, indicators
    )
    _finalize_validation(validation.validate(tables, output, parse_errors))


@command
def prepare_and_validate(
    read: Inputs,
    train: str,
    test: str,
    known_categories: str,
    output: str,
    indicators: int = EXPECTED_INDICATORS,
) -> None:
    """Write the feature tables, then validate the written files; fail if any check fails."""
    raw_dfs = read.both(train, test)
    categories_df = read.categories(known_categories)
    _finalize_validation(
        validation.prepare_and_validate(*raw_dfs, categories_df, output, indicators)
    )


@command
def quarantine(
    read: Inputs, train_features: str, test_features: str, output: str
) -> None:
    """Quarantine feature rows that violate a rule, keeping the valid rows for training."""
    features = read.features(train_features), read.features(test_features)
    print(f"{quarantine_rows(*features, output).count():,} rows quarantined")


@command
def publish(read: Inputs, train_features: str, test_features: str, output: str) -> None:
    """Write feature tables as CSV, unless they contain nulls or their columns differ."""
    features = read.features(train_features), read.features(test_features)
    exports.publish_features(*features, output).raise_on_refusal()


@command
def fit_statistics(read: Inputs, train: str, output: str) -> None:
    """Compute and save the training medians and modes for later imputation."""
    imputer = cleaning.fit_statistics(read.passengers(train))
    save_model(read.spark, imputer, f"{output}/statistics")
    _show_tables({"statistics": imputer.statistics(read.spark)})


@command
def clean(read: Inputs, passengers: str, statistics: str, output: str) -> None:
    """Impute all missing values in raw passenger data using saved training statistics."""
    imputer = load_model(read.spark, ImputerModel, statistics)
    save_table(
        cleaning.clean(read.passengers(passengers), imputer), f"{output}/cleaned"
    )


@command
def baseline(read: Inputs, train: str, test: str, output: str) -> None:
    """Train and evaluate the baseline random forest, and score the test set."""
    _show_tables(forests.train_baseline(*read.both(train, test), output).reports)


@command
def prepare_and_train(read: Inputs, train: str, test: str, output: str) -> None:
    """Write the feature tables, train a random forest on them, and score the test set."""
    _show_tables(forests.prepare_and_train(*read.both(train, test), output).reports)


@command
def predict(read: Inputs, model: str, passengers: str, output: str) -> None:
    """Predict raw passengers with a model that baseline or tune-logistic saved."""
    scored_df = load_model(read.spark, PipelineModel, model).transform(
        read.passengers(passengers)
    )
    exports.write_predictions(scored_df, f"{output}/predictions")


@command
def predict_features(read: Inputs, model: str, test_features: str, output: str) -> None:
    """Score a feature table with a saved random forest.

    Models from tune-and-predict impute missing values; models from prepare-and-train and
    tune-forest reject them.
    """
    scored_df = load_model(read.spark, PipelineModel, model).transform(
        read.features(test_features)
    )
    exports.write_predictions(scored_df, f"{output}/predictions")


@command
def tune_forest(read: Inputs, features: str, output: str, grid: str = "quick") -> None:
    """Grid-search a random forest by five-fold CV accuracy, and save the refitted best model."""
    result = tuning.tune_forest(
        read.features(features), _expand_param_grid(grid), measure_fit=True
    )
    save_model(read.spark, result.model, f"{output}/model")
    candidates_df = save_csv(
        candidates_table(read.spark, result), f"{output}/candidates"
    )
    _show_tables(
        {"candidates": candidates_df.orderBy("mean_accuracy", ascending=False)}
    )


@command
def tune_and_predict(
    read: Inputs,
    train_features: str,
    test_features: str,
    output: str,
    grid: str = "fine",
    thresholds: int = 255,
) -> None:
    """Tune a random forest, evaluate the best model on a holdout set, and score the test set."""
    features = read.features(train_features), read.features(test_features)
    candidates = tuning.with_thresholds(_expand_param_grid(grid), thresholds)
    reports = tuning.tune_and_predict(*features, output, candidates).reports
    _show_tables(
        {name: df for name, df in reports.items() if not name.endswith("curve")}
    )


@command
def compare_logistic(read: Inputs, train: str, output: str) -> None:
    """Compare the plain, interaction and tuned logistic models on the same holdout set."""
    comparison_df = logistic.compare_models(read.passengers(train))
    _show_tables({"comparison": save_csv(comparison_df, f"{output}/comparison")})


@command
def tune_logistic(read: Inputs, train: str, output: str) -> None:
    """Tune the interaction model's regularisation, and save the refitted best model."""
    result = logistic.tune_c(read.passengers(train))
    save_model(read.spark, result.model, f"{output}/model")
    candidates_df = logistic.candidates_table(read.spark, result)
    _show_tables({"candidates": save_csv(candidates_df, f"{output}/candidates")})


@command
def evaluate(read: Inputs, score_log: str, passengers: str, output: str) -> None:
    """Write evaluation metrics and curves for every model in a score log, and rank the models."""
    reports = evaluation.evaluate(
        read.table(score_log), read.passengers(passengers), output
    )
    _show_tables({"leaderboard": reports["leaderboard"].orderBy("split_name", "place")})


@command
def export_predictions(
    read: Inputs, score_log: str, passengers: str, output: str
) -> None:
    """Write each logged model's latest predictions for the unlabelled passengers."""
    score_log_df = read.table(score_log)
    passengers_df = read.passengers(passengers)
    scored_df = evaluation.get_unlabelled_predictions(score_log_df, passengers_df)
    exports.save_predictions_per_model(scored_df, f"{output}/predictions")


@command
def ingest(read: Inputs, lines: str, output: str) -> None:
    """Parse raw manifest lines into typed passenger records, quarantining invalid lines."""
    accepted_df, rejected_df = manifests.ingest(read.table(lines), output).values()
    print(
        f"{accepted_df.count():,} lines accepted, {rejected_df.count():,} quarantined"
    )


@command
def merge(read: Inputs, passengers: str, updates: str, output: str) -> None:
    """Upsert corrections and new bookings into the stored passengers."""
    merged_df = merge_updates(read.passengers(passengers), read.table(updates), output)
    _show_tables({"passengers": merged_df.groupBy("merge_action").count()})


@command
def refresh(
    read: Inputs, train: str, passengers: str, updates: str, output: str
) -> None:
    """Merge updates and rerun cleaning for the affected travel groups only."""
    raw_dfs = read.both(train, passengers)
    refreshed_df = refresh_cleaned(*raw_dfs, read.table(updates), output)
    print(f"{refreshed_df.count():,} records refreshed")


@command
def stream_manifests(
    read: Inputs, lines: str, output: str, every: str | None = None
) -> None:
    """Parse a stream of manifest lines and track counts per file."""
    stream_df = read.feed(lines, LINE_SCHEMA)
    ingest_manifests(stream_df, output, every).awaitTermination()


@command
def stream_records(
    read: Inputs, updates: str, output: str, every: str | None = None
) -> None:
    """Upsert each passenger's latest record from the update stream."""
    stream_df = read.feed(updates, UPDATE_SCHEMA)
    records.upsert_latest_records(stream_df, output, every).awaitTermination()


@command
def stream_groups(
    read: Inputs, updates: str, output: str, every: str | None = None
) -> None:
    """Upsert each travel group's size and most frequent locations from the update stream."""
    stream_df = read.feed(updates, UPDATE_SCHEMA)
    records.upsert_group_profiles(stream_df, output, every).awaitTermination()


@command
def stream_fills(
    read: Inputs, updates: str, train: str, output: str, every: str | None = None
) -> None:
    """Impute missing values in streaming records using fixed training statistics."""
    stream_df = read.feed(updates, UPDATE_SCHEMA)
    train_df = read.passengers(train)
    enrichment.fill_updates(stream_df, train_df, output, every).awaitTermination()


@command
def stream_scores(
    read: Inputs, updates: str, train: str, output: str, every: str | None = None
) -> None:
    """Score streaming records with a logistic model trained before the stream starts."""
    stream_df = read.feed(updates, UPDATE_SCHEMA)
    train_df = read.passengers(train)
    enrichment.score_updates(stream_df, train_df, output, every).awaitTermination()


@command
def stream_violations(
    read: Inputs,
    updates: str,
    known_categories: str,
    output: str,
    every: str | None = None,
) -> None:
    """Count daily data-quality violations in streaming records."""
    stream_df = read.feed(updates, UPDATE_SCHEMA)
    categories_df = read.categories(known_categories)
    monitors.monitor_rules(stream_df, categories_df, output, every).awaitTermination()


@command
def stream_confusion(
    read: Inputs, score_log: str, passengers: str, output: str, every: str | None = None
) -> None:
    """Track each model's daily confusion matrix as its scores are logged."""
    stream_df = read.feed(score_log, monitors.SCORE_SCHEMA)
    labelled_df = read.passengers(passengers)
    monitors.monitor_confusion(stream_df, labelled_df, output, every).awaitTermination()


@command
def query(read: Inputs, name: str, data_dir: str, output: str | None = None) -> None:
    """Run a predefined query; with --output, also write the full result as Parquet."""
    result_df = find_query(name)(read.spark, data_dir)
    _show_tables(
        {name: save_table(result_df, f"{output}/{name}") if output else result_df}
    )


def _expand_param_grid(grid: str) -> list[ForestSettings]:
    if grid in _GRIDS:
        return _GRIDS[grid]
    parsed = json.loads(grid)
    param_grids = parsed if isinstance(parsed, list) else [parsed]
    return [
        candidate
        for param_grid in param_grids
        for candidate in forest_grid(**param_grid)
    ]


def _show_tables(tables: Mapping[str, DataFrame]) -> None:
    for title, df in tables.items():
        print(title)
        df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _finalize_validation(report: validation.ValidationReport) -> None:
    print(report.text())
    report.raise_on_failure()
