"""Tests for feature preparation against hand-computed results."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowsmith.errors import ExportRefusedError
from rowsmith.operators.impute import ImputerModel
from rowsmith.plans.cleaning import (
    audit_imputation,
    clean,
    clean_datasets,
    fit_statistics,
)
from rowsmith.plans.exports import (
    publish_features,
    save_datasets,
    save_predictions_per_model,
)
from rowsmith.plans.feature_tables import BASE_COLUMN_TYPES, read_features
from rowsmith.plans.passengers import ID, LABEL, LOCATION_COLUMNS
from rowsmith.plans.preparation import (
    derive_features,
    prepare_features,
    load_indicator_layout,
)
from rowsmith.sources.fitted import load_model, save_model
from tests.support import rows


def test_missing_values_are_imputed_by_expected_stage(raw):
    cleaned, _ = clean_datasets(*raw)
    cabin = F.concat_ws("/", "cabin_deck", "cabin_num", "cabin_side")
    columns = (
        ID,
        *LOCATION_COLUMNS,
        cabin,
        "group_size",
        "total_spending",
        "age_group",
    )
    assert rows(derive_features(cleaned).select(*columns)) == [
        ("0001_01", "Tarvenn", "NUMBRA-4f", "B/1/P", 3, 0, "0-5"),
        ("0001_02", "Quorath", "NUMBRA-4f", "B/2/S", 3, 0, "0-5"),
        ("0001_03", "Quorath", "NUMBRA-4f", "B/3/S", 3, 70, "6-12"),
        ("0002_01", "Ilmorae", "NUMBRA-4f", "F/5/S", 1, 17, "6-12"),
        ("0003_01", "Ilmorae", "31 Oshtari c", "F/8/S", 2, 135, "36-55"),
        ("0003_02", "Ilmorae", "31 Oshtari c", "B/3/S", 2, 60, "55+"),
        ("0004_01", "Ilmorae", "KRX J204.7-18", "T/9/P", 1, 0, "13-18"),
        ("0005_01", "Tarvenn", "NUMBRA-4f", "B/3/S", 1, 10, "6-12"),
    ]


def test_saved_imputer_cleans_without_training_data(spark, raw, output):
    train, test = raw
    save_model(spark, fit_statistics(train), output)
    loaded_model = load_model(spark, ImputerModel, output)
    cleaned_test = clean(test, loaded_model)
    cleaned_all, fitted_model = clean_datasets(train, test)
    assert rows(loaded_model.statistics(spark)) == rows(fitted_model.statistics(spark))
    assert rows(cleaned_test) == rows(
        cleaned_all.where("dataset = 'test'"), *cleaned_test.columns
    )


def test_train_and_test_share_columns_including_test_only_categories(prepared):
    assert prepared.train.columns[:17] == list(BASE_COLUMN_TYPES)
    assert len(prepared.train.columns) == 17 + 16
    assert prepared.test.columns == prepared.train.drop(LABEL).columns
    (krx_column,) = (
        name for name in prepared.test.columns if "destination_krx_j204_7_18" in name
    )
    assert rows(prepared.test, krx_column, "cabin_deck_t") == [(0, 0), (1, 1)]


def test_saved_features_and_indicator_layout_round_trip(spark, prepared, prepared_dir):
    reloaded = read_features(spark, f"{prepared_dir}/train_features")
    assert (reloaded.dtypes, rows(reloaded)) == (
        prepared.train.dtypes,
        rows(prepared.train),
    )
    assert load_indicator_layout(spark, prepared_dir) == prepared.layout


def test_reports_use_imputed_training_rows(prepared):
    expected_rates = [
        ("P", True, 1, 100.0),
        ("S", False, 3, 60.0),
        ("S", True, 2, 40.0),
    ]
    assert rows(prepared.reports["side_rates"]) == expected_rates
    correlations = dict(rows(prepared.reports["spending_correlation"]))
    assert correlations["total_spending"] == pytest.approx(-81 / (13760 * 1.5) ** 0.5)


def test_rerun_overwrites_previous_output_and_orphaned_part_files(raw, output):
    train, test = raw
    prepare_features(train, test, output)
    Path(output, "train_features", "part-left-by-a-stop.csv").write_text("x\n1\n")
    rerun = prepare_features(train.where("age < 20"), test.limit(0), output)
    assert (rerun.train.count(), rerun.test.count()) == (3, 0)


def test_all_null_training_column_blocks_export(raw, output):
    train, test = raw
    null_age_train = train.withColumn("age", F.lit(None).cast("double"))
    with pytest.raises(
        ExportRefusedError, match="train has 6 null cells; test has 1 null"
    ):
        prepare_features(null_age_train, test, output)
    assert not Path(output).exists()
    unfilled = audit_imputation(null_age_train, test).where("unfilled > 0")
    assert rows(unfilled, "column_name", "unfilled") == [("age", 1), ("age", 6)]


def test_rejected_export_preserves_previous_export(prepared, output):
    first = publish_features(prepared.train, prepared.test, output)
    reordered = prepared.test.select(*reversed(prepared.test.columns))
    second = publish_features(prepared.train.limit(1), reordered, output)
    assert (second.aligned, second.published) == (False, {})
    assert "columns of train and test differ" in second.reasons[0]
    assert rows(first.features("train")) == rows(prepared.train)


def test_save_datasets_ignores_missing_drop_columns(table, output):
    schema = f"{ID} string, cabin string, {LABEL} boolean"
    df = table(schema, [("1", "x", True), ("2", "", None)])
    saved = save_datasets(df, output, drop=["cabin", "no_such_column"])
    assert (rows(saved["train"]), rows(saved["test"])) == ([("1", True)], [("2",)])


def test_saving_predictions_removes_stale_model_partitions(table, output):
    schema = f"model_name string, {ID} string, predicted boolean"
    save_predictions_per_model(table(schema, [("old", "01", True)]), output)
    written = save_predictions_per_model(table(schema, [("new", "02", False)]), output)
    assert rows(written) == [("new", "02", False)]
    (csv_path,) = Path(output).glob("*/*.csv")
    assert csv_path.read_text() == "passenger_id,transported\n02,false\n"
    assert rows(save_predictions_per_model(table(schema, []), output)) == []
