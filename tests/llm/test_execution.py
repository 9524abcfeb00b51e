"""Tests for corpus operators' JVM-only execution guarantees and recovery from executor loss."""

import re

import pytest

from rowsmith.llm.chat import link_tool_calls, build_transcripts
from rowsmith.llm.exact_dedup import find_exact_copies
from rowsmith.llm.near_dedup import find_near_duplicates
from rowsmith.llm.sanitizing import sanitize
from rowsmith.runtime import scratch
from tests.llm.texts import DOCUMENT_SCHEMA, TextGenerator
from tests.support import simulate_executor_loss, recorded_plans, rows


def _as_transcripts(docs):
    messages = docs.selectExpr(
        "doc_id AS conv_id", "0 AS turn", "'user' AS role", "text"
    )
    return build_transcripts(link_tool_calls(messages, {}))


@pytest.fixture(scope="module")
def docs(table):
    return table(
        DOCUMENT_SCHEMA, [(n, TextGenerator(n % 5).text(40 + n % 2)) for n in range(30)]
    ).repartition(3)


@pytest.mark.parametrize("operator", [find_exact_copies, sanitize, _as_transcripts])
def test_plans_have_no_python_udfs_or_cross_joins(spark, docs, operator, monkeypatch):
    with recorded_plans(monkeypatch, spark) as plans:
        operator(docs).collect()
    assert len(plans) > 2
    assert not re.findall("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_near_dedup_recovers_from_shuffle_loss_before_every_step(
    spark, docs, monkeypatch
):
    original_write = scratch._write_down
    monkeypatch.setattr(
        scratch,
        "_write_down",
        lambda *args: simulate_executor_loss(spark) or original_write(*args),
    )
    result_df = find_near_duplicates(docs)
    simulate_executor_loss(spark)
    assert rows(result_df, "doc_id", "component_id") == [(n, n % 5) for n in range(30)]
