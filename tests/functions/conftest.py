"""Fixture for evaluating a column expression against test inputs."""

import pytest

from rowsmith.functions.names import columns_by_name


@pytest.fixture
def evaluate(table):
    """Apply a column function to each test case and return a dict of results keyed by input."""

    def evaluate_cases(column_fn, schema, cases):
        df = table(
            schema, [case if isinstance(case, tuple) else (case,) for case in cases]
        )
        results = df.select(column_fn(*columns_by_name(df.columns))).collect()
        return {case: row[0] for case, row in zip(cases, results, strict=True)}

    return evaluate_cases
