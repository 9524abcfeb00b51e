"""Read arbitrary CSV files with headers as string columns, splitting large files across tasks.

A newline ends a record unless it is inside quotes, which depends on the preceding lines. Files are
therefore read line by line, with a running count across splits of lines with unbalanced quotes.
Only the lines of multiline records are regrouped. Spark's CSV parser then parses each record.
"""

import csv
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.names import deduplicate_names, snake_case
from rowsmith.functions.text import null_if_in
from rowsmith.operators.running import running_totals_across_blocks
from rowsmith.runtime.actions import create_small_dataframe
from rowsmith.runtime.scratch import Materializer, materialize
from rowsmith.sources.csv_files import DIALECT, NULL_SENTINEL

# Null markers commonly written by other tools.
NULL_VALUES = (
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
)
TOO_MANY_FIELDS = "too_many_fields"
BROKEN_QUOTING = "broken_quoting"

# A quote between two ordinary characters, as in O"Neil, neither opens nor closes a field.
_STRUCTURAL_QUOTE_PATTERN = r'"(?:(?<![^,"]")|(?![^,"\r]))'
_QUOTED_FIELD_PATTERN = r'"(?<![^,]")(?:[^"]++|"")*+"(?![^,])'


@dataclass(frozen=True)
class CsvCells:
    """Parsed CSV records as string columns, with a mapping from column name to source header.

    ``rejected`` holds the malformed records, with their ``file``, ``line_no`` and ``reason``.
    """

    cells: DataFrame
    headers: dict[str, str]
    rejected: DataFrame


def read_cells(
    spark: SparkSession,
    path: str,
    null_values: Sequence[str] = NULL_VALUES,
    rename: Callable[[str], str] = snake_case,
    store: Materializer = materialize,
) -> CsvCells:
    """Read a CSV file, or all files under a folder, as one table.

    Columns are matched by header after applying ``rename``, and ordered by first appearance with
    files sorted by path. Empty lines are skipped. A field is null if it is absent, empty and
    unquoted, or listed in ``null_values``.
    """
    records = _read_records(spark, path, store)
    # Safe to collect: one small row per file, comparable to the file listing itself.
    headers = sorted(records.where("is_header").select("file", "record").collect())
    columns_by_file = {file: _parse_header(header, rename) for file, header in headers}
    names = list(
        dict.fromkeys(name for cols in columns_by_file.values() for name in cols)
    )
    layout_rows = [
        (
            file,
            len(cols),
            [cols.index(name) if name in cols else None for name in names],
        )
        for file, cols in columns_by_file.items()
    ]
    layouts = create_small_dataframe(
        spark, layout_rows, "file string, width int, places array<int>"
    )
    validated = records.where("NOT is_header").join(F.broadcast(layouts), "file")
    validated = validated.withColumn(
        "reason", _detect_record_error(F.col("record"), F.col("width"))
    )

    max_fields = max(map(len, columns_by_file.values()), default=1)
    options = DIALECT | {"lineSep": "\n", "nullValue": NULL_SENTINEL}
    parsed = F.from_csv(
        "record", ", ".join(f"_{i} string" for i in range(max_fields)), options
    )
    header_by_column = dict(zip(deduplicate_names(names), names, strict=True))
    aligned_fields = (F.get("fields", F.col("places")[i]) for i in range(len(names)))
    cells = (
        validated.where(F.isnull("reason"))
        .select("places", parsed.alias("fields"))
        .select("places", F.array("fields.*").alias("fields"))
        .select(*(null_if_in(field, null_values) for field in aligned_fields))
        .toDF(*header_by_column)
    )
    rejected = validated.where(F.isnotnull("reason")).select(
        "file", "line_no", "reason", "record"
    )
    return CsvCells(cells, header_by_column, rejected)


def _read_records(spark: SparkSession, path: str, store: Materializer) -> DataFrame:
    """Return each ``record`` with its ``file``, starting ``line_no`` and ``is_header`` flag."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("record"),
        _has_unbalanced_quotes(F.col("value")).cast("int").alias("odd"),
    )
    is_non_empty = ~F.col("record").isin("", "\r")
    increments = {
        "line_no": F.lit(1),
        "filled_lines": is_non_empty,
        "odd_lines": F.col("odd"),
    }
    numbered = running_totals_across_blocks(lines, ["file"], "split", increments, store)

    is_single_line = (F.col("odd") == 0) & (F.col("odd_lines") % 2 == 0)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "record")))["record"]
    multiline = (
        numbered.where(~is_single_line)
        .groupBy("file", F.shiftright(F.col("odd_lines") - F.col("odd"), 1))
        .agg(
            F.min("line_no").alias("line_no"),
            F.min("filled_lines").alias("filled_lines"),
            F.array_join(sorted_lines, "\n").alias("record"),
        )
    )
    cols = (
        "file",
        "line_no",
        (F.col("filled_lines") == 1).alias("is_header"),
        F.rtrim("record", F.lit("\r")).alias("record"),
    )
    return (
        numbered.where(is_single_line & is_non_empty)
        .select(*cols)
        .union(multiline.select(*cols))
    )


def _count_occurrences(text: Column, char: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def _has_unbalanced_quotes(line: Column) -> Column:
    """Return whether a line's total and structural quote counts are both odd."""
    structural_quotes = F.regexp_count(line, F.lit(_STRUCTURAL_QUOTE_PATTERN))
    return (_count_occurrences(line, '"') % 2 == 1) & (structural_quotes % 2 == 1)


def _parse_header(header: str, rename: Callable[[str], str]) -> list[str]:
    """Parse a header into column names, adding a numeric suffix to duplicates."""
    names = [rename(name) for name in next(csv.reader([header]))]
    return [
        f"{name}__{prior_count + 1}" if (prior_count := names[:i].count(name)) else name
        for i, name in enumerate(names)
    ]


def _detect_record_error(record: Column, num_fields: Column) -> Column:
    """Return a record's rejection reason, or null. Spark's parser would ignore these errors."""
    unquoted = F.regexp_replace(record, _QUOTED_FIELD_PATTERN, "")
    comma_count = _count_occurrences(unquoted, ",")
    has_broken_quoting = (
        unquoted.contains("\n") | unquoted.contains(',"') | unquoted.startswith('"')
    )
    return F.when(has_broken_quoting, BROKEN_QUOTING).when(
        comma_count >= num_fields, TOO_MANY_FIELDS
    )
