"""Test the CSV file queries against a reference implementation using Python's csv module."""

import csv
import io
import re
import shutil
from collections import defaultdict

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from rowsmith.queries import sql, transfer, validation
from tests.support import assert_same_rows, run_sql

NULL_MARKERS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
}
# Regex pattern and converter for each data type, ordered from narrowest to widest.
TYPE_PARSERS = {
    "bigint": (r" *[+-]?0*\d{1,18} *", int),
    "double": (r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", float),
    "boolean": (" *(true|false) *", lambda text: "t" in text.lower()),
    "string": (".*", str),
}


def _read_csv_folders(data_dir):
    """Return the raw string values of the CSV files, grouped by folder and column."""
    headers = defaultdict(dict)
    records = defaultdict(list)
    files = pd.read_parquet(f"{data_dir}/csv_files.parquet").sort_values("file_id")
    for file in files.itertuples():
        header, *data_rows = filter(
            None, csv.reader(io.StringIO(file.content, newline=""))
        )
        headers[file.folder] |= dict.fromkeys(header)
        records[file.folder] += [
            dict(zip(header, r)) for r in data_rows if len(r) <= len(header)
        ]
    return {
        folder: {
            name: [record.get(name, "") for record in records[folder]] for name in names
        }
        for folder, names in headers.items()
    }


def _parse_value(text, dtype):
    pattern, convert = TYPE_PARSERS[dtype]
    parsable = text not in NULL_MARKERS and re.fullmatch(
        pattern, text, re.IGNORECASE | re.DOTALL
    )
    return convert(text) if parsable else None


def _profile_column(raw_values):
    non_null = [text for text in raw_values if text not in NULL_MARKERS]
    dtypes = list(TYPE_PARSERS)[len(non_null) < len(raw_values) :]
    dtype = next(
        t for t in dtypes if all(_parse_value(text, t) is not None for text in non_null)
    )
    values = [_parse_value(text, dtype) for text in non_null]
    total = sum(map(len, values) if dtype == "string" else values)
    return (
        dtype,
        len(raw_values),
        len(raw_values) - len(non_null),
        len(set(values)),
        float(total),
    )


def test_load_csv_folders(spark, data_dir):
    actual = transfer.load_csv_folders(spark, data_dir).toArrow()
    expected = [
        dict(
            zip(
                actual.column_names,
                (folder, name, *_profile_column(raw_values)),
                strict=True,
            )
        )
        for folder, columns in _read_csv_folders(data_dir).items()
        for name, raw_values in columns.items()
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected))


def test_validate_feature_files(spark, data_dir, tmp_path):
    dtypes = {"passenger_id": "string", "group_id": "string", "transported": "boolean"}
    for folder in ("train_features", "test_features"):
        typed_columns = {
            name: [
                _parse_value(text, dtypes.get(name, "double")) for text in raw_values
            ]
            for name, raw_values in _read_csv_folders(data_dir)[folder].items()
        }
        pq.write_table(pa.table(typed_columns), tmp_path / f"archive_{folder}.parquet")
    for name in ("archive", "train", "test"):
        shutil.copy(f"{data_dir}/{name}_passengers.parquet", tmp_path)
    expected = run_sql(sql.load_statement("validate_feature_tables"), str(tmp_path))
    assert_same_rows(
        validation.validate_feature_files(spark, data_dir).toArrow(), expected
    )
