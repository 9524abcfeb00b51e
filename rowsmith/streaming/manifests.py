"""Streaming ingestion of manifest lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.plans.manifests import (
    SKIPPED,
    get_accepted_lines,
    parse_manifest_lines,
    get_rejected_lines,
)
from rowsmith.runtime.actions import run_concurrently
from rowsmith.sources.csv_lines import BAD_VALUE, MALFORMED, MISSING_ID, OK, STATUS
from rowsmith.sources.keyed import KeyedTable
from rowsmith.sources.tables import save_table
from rowsmith.streaming.feeds import for_each_batch, deduplicate_stream

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"

_STATUS_COUNT_COLUMNS = {
    status: status for status in (SKIPPED, MALFORMED, BAD_VALUE, MISSING_ID)
} | {OK: "accepted"}


def file_status_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each file's cumulative line counts by parse status."""
    counts_ddl = ", ".join(f"{name} bigint" for name in _STATUS_COUNT_COLUMNS.values())
    return KeyedTable(
        spark,
        f"{output}/file_tallies",
        f"file_name string, {counts_ddl}",
        ["file_name"],
    )


def ingest_manifests(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to ``passengers`` and rejects to ``quarantine``; update per-file counts.

    Both tables are partitioned by batch id, so a replayed batch overwrites its own partition.
    """
    spark = lines.sparkSession
    counts_table = file_status_counts_table(spark, output)

    def write_batch(parsed: DataFrame, batch_id: int) -> None:
        status_counts = parsed.groupBy("file_name").agg(
            *(
                F.count_if(F.col(STATUS) == s).alias(name)
                for s, name in _STATUS_COUNT_COLUMNS.items()
            )
        )
        run_concurrently(
            spark,
            lambda: save_table(
                get_accepted_lines(parsed), f"{output}/passengers/batch={batch_id}"
            ),
            lambda: save_table(
                get_rejected_lines(parsed), f"{output}/quarantine/batch={batch_id}"
            ),
            lambda: counts_table.add(status_counts, batch_id),
        )

    parsed = parse_manifest_lines(deduplicate_stream(lines, "line_id"))
    return for_each_batch(parsed, write_batch, output, every)
