"""Parse raw CSV manifest lines from boarding gates into typed passenger records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.plans.passengers import ID, LABELLED_TYPES
from rowsmith.runtime.actions import cached
from rowsmith.sources.csv_lines import OK, STATUS, parse_lines
from rowsmith.sources.tables import save_each, save_table

SKIPPED = "skipped"
LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")


def parse_manifest_lines(lines: DataFrame) -> DataFrame:
    """Add a parse status and, for valid lines, typed values. Headers and blanks are ``skipped``."""
    is_header_or_blank = F.expr("line_no = 1 OR line_text IS NULL OR line_text = ''")
    parsed_df = parse_lines(
        lines.select(*LINE_COLUMNS), "line_text", LABELLED_TYPES, key=ID
    )
    return parsed_df.withColumn(
        STATUS, F.when(is_header_or_blank, SKIPPED).otherwise(F.col(STATUS))
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid passenger records with their source line ID and file name."""
    return parsed_df.where(F.col(STATUS) == OK).select(
        "line_id", "file_name", *LABELLED_TYPES
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with the rejection reason."""
    return parsed_df.where(~F.col(STATUS).isin(OK, SKIPPED)).select(
        *LINE_COLUMNS, STATUS
    )


def ingest(lines: DataFrame, output: str) -> dict[str, DataFrame]:
    """Deduplicate and parse lines, then write and return ``passengers`` and ``quarantine``."""
    with cached(
        parse_manifest_lines(lines.select(*LINE_COLUMNS).distinct())
    ) as parsed_df:
        tables = {
            "passengers": get_accepted_lines(parsed_df),
            "quarantine": get_rejected_lines(parsed_df),
        }
        return save_each(save_table, tables, output)
