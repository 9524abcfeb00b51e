"""Cast CSV string columns to declared types, or to types inferred from all their values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.errors import DataError
from rowsmith.functions.names import column, columns_by_name
from rowsmith.functions.text import PARSERS, parse_boolean, parse_decimal, parse_integer
from rowsmith.runtime.scratch import Materializer, materialize
from rowsmith.sources.csv_cells import NULL_VALUES, read_cells


def scan_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    default_type: str | None = None,
    null_values: Sequence[str] = NULL_VALUES,
    store: Materializer = materialize,
) -> DataFrame:
    """Read arbitrary CSV files with headers, failing on a malformed record or a type mismatch.

    Headers become snake case, so ``RoomService`` and ``room_service`` name the same column. Column
    types come from ``types``, falling back to ``default_type`` and then :func:`infer_types`. With
    empty ``null_values``, files written by this library round-trip exactly.
    """
    raw = read_cells(spark, path, null_values, store=store)
    if bad_record := raw.rejected.first():
        raise DataError(
            f"{bad_record.reason} in line {bad_record.line_no} of {bad_record.file}"
        )
    dtypes = {name: (types or {}).get(name, default_type) for name in raw.headers}
    dtypes |= infer_types(
        raw.cells, [name for name, dtype in dtypes.items() if dtype is None]
    )
    return cast_columns(raw.cells, dtypes)


def infer_types(
    df: DataFrame, names: Sequence[str], arithmetic: bool = False
) -> dict[str, str]:
    """Infer column types in one pass, preferring bigint, then double, boolean and string.

    Numbers with leading zeros are treated as identifiers and stay strings, as do all-null columns.
    With ``arithmetic``, both are numeric instead, and integer columns with nulls become doubles,
    matching tools that have no nullable integer type.
    """
    if not names:
        return {}
    candidates = ("bigint", "double", "boolean")

    def build_mismatch_mask(text: Column) -> Column:
        """Return a bitmask with one bit set for each candidate type the value rules out."""
        has_leading_zero = F.lit(False) if arithmetic else text.rlike(r"\A0[0-9]")
        # Integers are valid decimals and numbers are never booleans, so the first match suffices.
        return (
            F.when(text.isNull(), 0b001 if arithmetic else None)
            .when(has_leading_zero, 0b111)
            .when(parse_integer(text).isNotNull(), 0b100)
            .when(parse_decimal(text).isNotNull(), 0b101)
            .when(parse_boolean(text).isNotNull(), 0b011)
            .otherwise(0b111)
        )

    def resolve_type(mask: int | None) -> str:
        if mask is None:
            return "bigint" if arithmetic else "string"
        return next(
            (dtype for bit, dtype in enumerate(candidates) if not mask & 2**bit),
            "string",
        )

    masks = df.agg(
        *(F.bit_or(build_mismatch_mask(text)) for text in columns_by_name(names))
    ).first()
    return dict(zip(names, map(resolve_type, masks), strict=True))


def cast_columns(
    df: DataFrame, types: Mapping[str, str], lenient: bool = False
) -> DataFrame:
    """Cast string columns. An invalid value fails the job, or becomes null if ``lenient``."""

    def cast_column(name: str, dtype: str) -> Column:
        text = column(name)
        message = F.concat(F.lit(f"column {name} should be {dtype} but holds: "), text)
        on_error = (
            F.lit(None) if lenient else F.when(text.isNotNull(), F.raise_error(message))
        )
        return F.coalesce(_parse_column(text, dtype), on_error).alias(name)

    return df.select(*(cast_column(name, dtype) for name, dtype in types.items()))


def count_cast_failures(df: DataFrame, types: Mapping[str, str]) -> dict[str, int]:
    """Count the non-null values in each column that cannot be cast to its type."""
    counts = (
        F.count(column(name)) - F.count(_parse_column(column(name), types[name]))
        for name in types
    )
    return dict(zip(types, df.agg(*counts).first(), strict=True)) if types else {}


def _parse_column(text: Column, dtype: str) -> Column:
    return PARSERS[dtype](text) if dtype in PARSERS else text.try_cast(dtype)
