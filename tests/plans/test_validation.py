"""Tests that valid feature tables pass and each check detects the corruption it targets."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowsmith.errors import ValidationFailedError
from rowsmith.plans import checks
from rowsmith.plans.passengers import ID
from rowsmith.plans.quarantine import quarantine_rows
from rowsmith.plans.validation import validate
from rowsmith.sources.csv_types import scan_csv
from tests.support import rows


def _set(target_id, **values):
    def transform(df):
        is_target = F.col(ID) == target_id
        return df.withColumns(
            {c: F.when(is_target, v).otherwise(F.col(c)) for c, v in values.items()}
        )

    return transform


def _validate(raw, train, test, output):
    return validate(
        checks.build_validation_tables(*raw, train, test, expected_indicators=16),
        output,
    )


# Each case pairs a synthetic corruption with the checks it is expected to fail.
CORRUPTION_CASES = {
    "null age": (_set("0001_01", age=None), ["shape"]),
    "swapped columns": (lambda df: df.select(*reversed(df.columns)), ["shape"]),
    "repeated row": (lambda df: df.union(df.where("age = 0")), ["shape"]),
    "changed id": (_set("0002_01", passenger_id="0009_01"), ["row_identity"]),
    "flipped label": (_set("0001_01", transported=False), ["label_preserved"]),
    "lost label": (lambda df: df.drop("transported"), ["shape", "label_preserved"]),
    "wrong cabin": (_set("0001_01", cabin_num=2), ["cabin_parsing"]),
    "other filled cabin": (_set("0001_03", cabin_num=2), []),
    "wrong group": (_set("0003_01", group_id="0004"), ["group_id"]),
    "unpadded group": (_set("0003_01", group_id="3"), []),
    "sleeper's bill": (_set("0001_02", spa=1.0), ["sleeper_spending"]),
    "two sides": (_set("0001_03", cabin_side_p=1), ["one_hot"]),
    "no indicators": (
        lambda df: df.drop("cabin_side_p", "cabin_side_s"),
        ["shape", "cabin_parsing", "one_hot"],
    ),
    "too old": (_set("0003_02", age=121.0), ["ranges"]),
    "refund": (_set("0003_02", food_court=-1.0), ["ranges"]),
    "flag of 2": (_set("0003_02", vip=2), ["ranges"]),
}


def test_valid_tables_pass_and_report_includes_summary(raw, prepared, output):
    report = _validate(raw, prepared.train, prepared.test, output)
    report.raise_on_failure()
    text = Path(output, "validation_report.txt").read_text()
    assert report.created_at.isoformat(timespec="seconds") in text
    for phrase in (
        "8 of 8 checks passed",
        "pass  one_hot",
        "train: raw 6 x 14, features 6 x 33, 0 null cells",
        "flag (5): cryo_sleep, vip",
        "true: 3 (50.0%)",
    ):
        assert phrase in text


@pytest.mark.parametrize("damage", CORRUPTION_CASES)
def test_corruption_fails_only_expected_checks(raw, prepared, output, damage):
    corrupt, expected = CORRUPTION_CASES[damage]
    assert (
        _validate(raw, corrupt(prepared.train), prepared.test, output).failed_checks
        == expected
    )


def test_failed_validation_raises_and_reports_violated_rule(
    spark, raw, prepared, output
):
    report = _validate(
        raw, prepared.train, _set("0005_01", age=-1.0)(prepared.test), output
    )
    assert "FAIL  ranges\n          test age: 1 (of 2 rows)" in report.text()
    violations = scan_csv(spark, f"{output}/validation_findings").where(
        "violations > 0"
    )
    assert rows(violations) == [("test", "ranges", "age", 1, "of 2 rows")]
    with pytest.raises(ValidationFailedError, match="ranges"):
        report.raise_on_failure()


def test_missing_indicators_fail_one_hot_check_on_empty_table(raw, prepared):
    empty_df = prepared.test.limit(0).drop("cabin_side_p", "cabin_side_s")
    actual = checks.run_check(
        checks.build_validation_tables(*raw, prepared.train, empty_df), checks.one_hot
    )
    assert rows(actual.where("NOT passed"), "dataset", "feature") == [
        ("test", "cabin_side")
    ]


def test_every_row_is_routed_to_quarantine_or_clean_table(spark, prepared, output):
    train = _set("0001_02", spa=None, vip=2)(prepared.train)
    quarantine = quarantine_rows(train.union(train), prepared.test, output)
    reasons = ["null_cell", "sleeper_spending", "out_of_range"]
    assert (
        rows(quarantine, "dataset", ID, "reasons")
        == [("train", "0001_02", reasons)] * 2
    )
    clean_train = spark.read.parquet(f"{output}/clean_train")
    assert rows(clean_train.union(quarantine.select(train.columns))) == rows(
        train.union(train)
    )
    assert rows(spark.read.parquet(f"{output}/clean_test")) == rows(prepared.test)
