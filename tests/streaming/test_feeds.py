"""Test that stream deduplication state persists across micro-batches and restarts."""

from rowsmith.streaming.feeds import (
    for_each_batch,
    read_parquet_stream,
    deduplicate_stream,
)


def test_deduplicates_across_batches_and_restarts(spark, table, tmp_path, output):
    source_dir, seen = str(tmp_path / "feed"), []
    for ids in ([1, 1], [2], [3], [4, 1]):
        table("id bigint", zip(ids)).write.parquet(source_dir, mode="append")
        deduped_df = deduplicate_stream(
            read_parquet_stream(spark, source_dir, "id bigint"), "id"
        )
        query = for_each_batch(
            deduped_df, lambda df, _: seen.extend(df.collect()), output, None
        )
        query.awaitTermination()
    assert sorted(seen) == [(1,), (2,), (3,), (4,)]
