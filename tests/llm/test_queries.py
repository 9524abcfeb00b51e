"""Tests for the built-in queries and the corpus pipeline, using the sample tables."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rowsmith.llm import queries, sql
from rowsmith.runtime.scratch import materialize
from tests.llm import brute_force
from tests.llm.texts import DOCUMENT_SCHEMA, collect_by_id, with_clashing_columns
from tests.support import assert_same_rows, rows, run_sql, sample_dir


def _read_column_by_key(name, key_col, value_col, scale="sf0.001"):
    return (
        pd.read_parquet(f"{sample_dir(scale)}/{name}.parquet")
        .set_index(key_col)[value_col]
        .to_dict()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.near_copies,
        queries.texts_without_repeated_lines,
        queries.url_verdicts,
    ],
)
def test_query_matches_reference_sql(spark, query):
    expected = run_sql(sql.get_statement(query.__name__), sample_dir("sf0.001"))
    assert_same_rows(query(spark, sample_dir("sf0.001")).toArrow(), expected)


def test_predicts_held_out_labels(spark):
    actual = collect_by_id(queries.quality_scores(spark, sample_dir("sf0.01")))
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, row in actual.items()
    )
    labels = _read_column_by_key("labels", "doc_id", "quality", "sf0.01")
    for label in (0, 1):
        predictions = [
            actual[n].predicted
            for n in labels
            if labels[n] == label and actual[n].held_out
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_personal_data_lists_identifier_spans_first(spark):
    actual = collect_by_id(queries.personal_data(spark, sample_dir("sf0.001")))
    for doc_id, text in _read_column_by_key("documents", "doc_id", "text").items():
        spans = brute_force.identifiers(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            actual[doc_id].base_sha256
            == hashlib.sha256(serialized.encode()).hexdigest()
        )
        assert actual[doc_id].spans.startswith(serialized)
        assert sum(actual[doc_id][1:5]) == len(spans)


def test_reports_benchmark_contamination_for_every_document(spark):
    actual = collect_by_id(queries.benchmark_leaks(spark, sample_dir("sf0.001")))
    items = _read_column_by_key("benchmark", "item_id", "text")
    assert {n: row["items"] for n, row in actual.items()} == {
        n: ",".join(str(item_id) for item_id in items if items[item_id] in text)
        for n, text in _read_column_by_key("documents", "doc_id", "text").items()
    }


def test_passage_dedup_removes_all_words_from_duplicate_documents(spark):
    actual = collect_by_id(
        queries.texts_without_repeated_passages(spark, sample_dir("sf0.001"))
    )
    texts = pd.Series(_read_column_by_key("documents", "doc_id", "text")).sort_index()
    duplicates = texts[texts.duplicated() & (texts.str.split().str.len() >= 50)]
    assert len(duplicates) > 5
    assert all(
        actual[n].has_repeats and not actual[n].text.strip() for n in duplicates.index
    )


def test_each_pipeline_stage_produces_expected_output(spark, table, tokenizer_dir):
    data_dir = sample_dir("sf0.001")
    texts = _read_column_by_key("documents", "doc_id", "text")
    dirty_rows = [
        (0, texts[0]),
        (None, texts[1]),
        (900, None),
        (901, ""),
        (902, texts[4] + " again"),
    ]
    docs, outputs = (
        with_clashing_columns(table(DOCUMENT_SCHEMA, [*texts.items(), *dirty_rows])),
        [],
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.columns == columns
        outputs.append(
            {n: text or "" for n, text in rows(docs, "doc_id", "text") if n is not None}
        )

    high_quality, exact_deduped, near_deduped, decontaminated = outputs
    labels = _read_column_by_key("labels", "doc_id", "quality")
    assert np.mean([(n in high_quality) == label for n, label in labels.items()]) > 0.95
    assert exact_deduped == {
        n: text for text, n in {text: n for n, text in high_quality.items()}.items()
    }
    assert set(near_deduped) == set(
        brute_force.near_duplicate_groups(exact_deduped, 5).values()
    )
    items = _read_column_by_key("benchmark", "item_id", "text").values()
    assert set(decontaminated) == {
        n for n, text in near_deduped.items() if not any(i in text for i in items)
    }
    assert (
        len(texts)
        > len(high_quality)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    ids = {
        n: [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
        for n, t in decontaminated.items()
    }
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    for chunk in chunks:
        expected_ids = np.array(
            ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.offset) == (zlib.crc32(expected_ids), 0)


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = queries.table(spark, sample_dir("sf0.001"), name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
