"""Parse a column of raw CSV lines, flagging invalid lines instead of failing the job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.logic import any_of
from rowsmith.functions.names import column
from rowsmith.functions.text import PARSERS, null_if_in
from rowsmith.sources.csv_files import DIALECT

STATUS = "status"
OK = "ok"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
MISSING_ID = "missing_id"

# Null markers used by upstream producers.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Only a leading quote opens a field. Possessive quantifiers keep matching linear on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def parse_lines(
    lines: DataFrame, text_col: str, types: Mapping[str, str], key: str
) -> DataFrame:
    """Add a ``status`` column and one typed column per field. Supports streaming DataFrames.

    The status is the first match among ``malformed`` (broken quoting or wrong field count),
    ``bad_value`` (a field cannot be parsed as its type), ``missing_id`` (null ``key``) and
    ``ok``. The typed columns are null unless the status is ``ok``.
    """
    line = column(text_col)
    # Spark's parser pads short lines and tolerates unclosed quotes, so validate the format first.
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(types) - 1}}}\z"
    )
    raw_schema = ", ".join(f"_{i} string" for i in range(len(types)))
    parsed = lines.withColumn(
        "_fields", F.when(is_well_formed, F.from_csv(line, raw_schema, DIALECT))
    )

    fields = F.col("_fields")
    raw_cols = {
        f"_{i}": null_if_in(fields[f"_{i}"], NULL_VALUES) for i in range(len(types))
    }
    typed_cols, cast_failures = {}, []
    for raw_col, (name, dtype) in zip(map(F.col, raw_cols), types.items(), strict=True):
        typed_cols[name] = PARSERS[dtype](raw_col)
        cast_failures.append(raw_col.isNotNull() & column(name).isNull())

    status = (
        F.when(fields.isNull(), MALFORMED)
        .when(any_of(cast_failures), BAD_VALUE)
        .when(column(key).isNull(), MISSING_ID)
        .otherwise(OK)
    )
    is_ok = F.col(STATUS) == OK
    return (
        parsed.withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn(STATUS, status)
        .withColumns({name: F.when(is_ok, column(name)) for name in types})
        .drop("_fields", *raw_cols)
    )
