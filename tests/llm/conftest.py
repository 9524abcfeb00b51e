"""Corpus fixtures, with automatic broadcast joins disabled to mimic plans for a large corpus."""

import os
from pathlib import Path

import pytest

from tests.llm.texts import DOCUMENT_SCHEMA, with_clashing_columns, make_dirty_rows
from tests.support import session_settings


@pytest.fixture(scope="package", autouse=True)
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def odd_corpus(table):
    """Build a DataFrame from texts keyed by ID, adding dirty rows and conflicting column names."""
    return lambda texts: with_clashing_columns(
        table(DOCUMENT_SCHEMA, make_dirty_rows(texts))
    ).coalesce(3)


@pytest.fixture(scope="session")
def no_documents(table):
    return table(DOCUMENT_SCHEMA, [])


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
