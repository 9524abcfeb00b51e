"""Run all data quality checks on the feature tables and report the results."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from rowsmith.errors import ValidationFailedError
from rowsmith.functions.names import as_text
from rowsmith.operators.profile import label_distribution
from rowsmith.operators.rules import Rule, count_violations, with_pass_flag
from rowsmith.plans import checks
from rowsmith.plans.checks import ValidationTable, ValidationTables
from rowsmith.plans.feature_tables import (
    EXPECTED_INDICATORS,
    ParseErrorCounts,
    expected_categories,
    group_inputs_by_role,
)
from rowsmith.plans.passengers import DATASET, LABEL, TRAIN
from rowsmith.plans.preparation import prepare_features
from rowsmith.runtime.actions import run_concurrently, create_small_dataframe
from rowsmith.runtime.files import write_text
from rowsmith.runtime.session import WIDE_PLAN_SETTINGS, session_defaults
from rowsmith.sources.csv_files import write_csv

CHECK_NAMES = (
    "shape",
    "row_identity",
    "label_preserved",
    "cabin_parsing",
    "group_id",
    "sleeper_spending",
    "one_hot",
    "ranges",
)


class Finding(NamedTuple):
    """The result of evaluating one rule of a check on one dataset."""

    dataset: str
    check_name: str
    rule_name: str
    violations: int
    context: str


_FINDING_SCHEMA = "dataset string, check_name string, rule_name string, violations bigint, context string"


@dataclass(frozen=True)
class ValidationReport:
    """Validation findings, plus a data summary in ``overview`` keyed by section title."""

    created_at: datetime
    overview: Mapping[str, Sequence[str]]
    findings: Sequence[Finding]

    @property
    def failed_checks(self) -> list[str]:
        """The names of checks with a violation in any dataset."""
        failed = {finding.check_name for finding in self.findings if finding.violations}
        return [name for name in CHECK_NAMES if name in failed]

    def raise_on_failure(self) -> None:
        """Raise ``ValidationFailedError`` if any check failed."""
        if self.failed_checks:
            raise ValidationFailedError(
                f"failed checks: {', '.join(self.failed_checks)}"
            )

    def results(self, spark: SparkSession) -> DataFrame:
        """Return total ``violations`` and a ``passed`` flag per dataset and check."""
        totals = Counter()
        for finding in self.findings:
            totals[finding.dataset, finding.check_name] += finding.violations
        rows = [(*key, violations) for key, violations in totals.items()]
        schema = f"{DATASET} string, check_name string, violations bigint"
        return with_pass_flag(create_small_dataframe(spark, rows, schema))

    def text(self) -> str:
        """Format the report as plain text, listing the violated rules under each failed check."""
        check_lines = []
        for name in CHECK_NAMES:
            check_lines.append(
                f"{'FAIL' if name in self.failed_checks else 'pass'}  {name}"
            )
            check_lines += [
                f"        {f.dataset} {f.rule_name}: {f.violations:,} ({f.context})"
                for f in self.findings
                if f.check_name == name and f.violations
            ]
        n_passed = len(CHECK_NAMES) - len(self.failed_checks)
        lines = [
            f"Feature table validation, {self.created_at.isoformat(timespec='seconds')}",
            f"{n_passed} of {len(CHECK_NAMES)} checks passed",
        ]
        for title, section in {"Checks": check_lines, **self.overview}.items():
            lines += ["", title, *(f"  {line}" for line in section)]
        return "\n".join(lines) + "\n"


def validate(
    tables: ValidationTables,
    output: str,
    losses: Mapping[str, ParseErrorCounts] | None = None,
) -> ValidationReport:
    """Run all checks, even if some fail, and write a text report and a findings table.

    Row-level checks share one pass per dataset, and checks against the raw data share one join.
    For datasets read from CSV, the report also lists the parse error counts in ``losses``.
    """
    train = tables[TRAIN]
    spark = train.raw.sparkSession
    with session_defaults(spark, WIDE_PLAN_SETTINGS):
        label_counts, *dataset_results = run_concurrently(
            spark,
            lambda: label_distribution(train.raw, LABEL).collect(),
            *(
                partial(_validate_dataset, name, table)
                for name, table in tables.items()
            ),
        )
    size_summaries, findings = zip(*dataset_results, strict=True)
    roles = group_inputs_by_role(train.features.columns)
    overview = {
        "Tables": size_summaries,
        "Features": [
            f"{role} ({len(names)}): {', '.join(names)}"
            for role, names in roles.items()
        ],
        "Training labels": [
            f"{as_text(r[LABEL])}: {r.n_rows:,} ({r.pct}%)" for r in label_counts
        ],
    }
    if losses:
        overview["Unreadable"] = list(
            chain(*map(_describe_parse_errors, losses, losses.values()))
        )
    report = ValidationReport(datetime.now(UTC), overview, list(chain(*findings)))
    write_csv(
        create_small_dataframe(spark, report.findings, _FINDING_SCHEMA),
        f"{output}/validation_findings",
    )
    write_text(spark, f"{output}/validation_report.txt", report.text())
    return report


def prepare_and_validate(
    train: DataFrame,
    test: DataFrame,
    known_categories: DataFrame,
    output: str,
    expected_indicators: int = EXPECTED_INDICATORS,
) -> ValidationReport:
    """Write the feature tables, then validate the written files against the raw passengers."""
    prepared = prepare_features(train, test, output)
    layout = prepared.layout.expecting(expected_categories(known_categories))
    feature_dfs = (prepared.train, prepared.test)
    return validate(
        checks.build_validation_tables(
            train, test, *feature_dfs, layout, expected_indicators
        ),
        output,
    )


def _describe_parse_errors(dataset: str, losses: ParseErrorCounts) -> list[str]:
    cell_errors = losses.unreadable_cells
    return [
        f"{dataset}: {sum(cell_errors.values()):,} cells, {losses.skipped_records:,} whole records",
        *(
            f"{dataset} {name}: {count:,}"
            for name, count in cell_errors.items()
            if count
        ),
    ]


def _validate_dataset(
    dataset: str, table: ValidationTable
) -> tuple[str, list[Finding]]:
    """Validate one dataset and return its size summary and findings."""
    row_level_rules = {
        "nulls": checks.null_rules(table.features.columns),
        "sleeper_spending": checks.sleeper_spending_rules(),
        "one_hot": checks.one_hot_rules(table.layout),
        "ranges": checks.range_rules(table.layout),
    }
    reconciliation_rules = {
        "label_preserved": checks.label_rules() if table.labelled else [],
        "cabin_parsing": checks.cabin_rules(table.layout),
        "group_id": checks.group_rules(),
    }
    row_level_results, reconciliation_results, id_counts = run_concurrently(
        table.raw.sparkSession,
        lambda: _count_violations_per_check(table.rows(), row_level_rules),
        lambda: _count_violations_per_check(table.matched_rows(), reconciliation_rules),
        lambda: checks.row_identity(table).first(),
    )
    null_results = row_level_results.pop("nulls")
    n_rows = null_results[0].checked
    null_count = sum(result.violations for result in null_results)

    shape = checks.shape_comparisons(table, id_counts.raw_ids, n_rows, null_count)
    findings = [
        Finding(
            dataset,
            "shape",
            rule,
            abs(actual - expected),
            f"found {actual:,}, expected {expected:,}",
        )
        for rule, (expected, actual) in shape.items()
    ]
    findings += [
        Finding(
            dataset,
            "row_identity",
            rule,
            id_counts[rule],
            f"beside {id_counts.raw_ids:,} raw ids",
        )
        for rule in ("missing_ids", "extra_ids")
    ]
    findings += [
        Finding(
            dataset,
            check,
            result.rule_name,
            result.violations,
            f"of {result.checked:,} rows",
        )
        for check, results in (reconciliation_results | row_level_results).items()
        for result in results
    ]
    size_summary = (
        f"{dataset}: raw {id_counts.raw_ids:,} x {len(table.raw.columns)}, "
        f"features {n_rows:,} x {len(table.features.columns)}, "
        f"{null_count:,} null cells, {id_counts.repeated_ids:,} repeated ids"
    )
    return size_summary, findings


def _count_violations_per_check(
    df: DataFrame, rules: Mapping[str, list[Rule]]
) -> dict[str, list[Row]]:
    """Count rule violations for several checks in one pass, preserving rule order."""
    counts = iter(count_violations(df, list(chain(*rules.values()))).collect())
    return {
        check: list(islice(counts, len(check_rules)))
        for check, check_rules in rules.items()
    }
