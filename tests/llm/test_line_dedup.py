"""Repeated lines, against comparing every line with every earlier one."""

import re

import pytest
from pyspark.sql import functions as F

from rowsmith.llm import line_prefixes
from rowsmith.llm.line_dedup import find_repeated_lines, remove_repeated_lines
from rowsmith.runtime import scratch
from tests.llm.brute_force import similar
from tests.llm.texts import DOCUMENT_SCHEMA, TextGenerator
from tests.support import rows


def _generate_near_threshold_lines():
    """Lines near every threshold: of few common words, of many rare ones, and edits of both."""
    lines = []
    for vocabulary in (8, 60, 100_000):
        prose = TextGenerator(vocabulary, vocabulary)
        own = [
            prose.text(prose.random.choice([1, 2, 3, 5, 9, 14, 30, 70]))
            for _ in range(120)
        ]
        for _ in range(380):
            line = prose.random.choice(own)
            own.append(
                prose.edited(line, prose.random.randint(0, len(line.split()) // 4))
            )
        lines += own
    TextGenerator(0).random.shuffle(lines)
    return lines


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_exactly_the_lines_with_an_earlier_match_are_found(table, threshold):
    lines = _generate_near_threshold_lines()
    sets = [set(re.findall(r"\S+", line)) for line in lines]
    docs = table(
        DOCUMENT_SCHEMA,
        [(n // 10, "\n".join(lines[n : n + 10])) for n in range(0, 1500, 10)],
    )
    found = [
        (10 * a + b, 10 * c + d)
        for a, b, c, d in rows(find_repeated_lines(docs, threshold))
    ]
    assert [later for later, _ in found] == [
        n
        for n, own in enumerate(sets)
        if any(similar(own, other, threshold) for other in sets[:n])
    ]
    assert all(m < n and similar(sets[n], sets[m], threshold) for n, m in found)


def test_lines_that_only_share_keys_leave_nothing_to_store(table, monkeypatch):
    # Each line stands once more with twice its words, so both have the same rarest ones.
    filler = " ".join(f"common{n}" for n in range(30))
    lines = [" ".join(f"rare{line}x{n}" for n in range(30)) for line in range(20)]
    docs = table(
        DOCUMENT_SCHEMA,
        [(n, f"{line}\n{line} {filler}") for n, line in enumerate(lines)],
    )
    sizes, write = [], scratch._write_down

    def counted(*step):
        written = write(*step)
        sizes.append(written.count())
        return written

    monkeypatch.setattr(scratch, "_write_down", counted)
    assert rows(find_repeated_lines(docs)) == []
    assert max(sizes) == 40


def test_lines_that_differ_only_behind_their_prefixes_are_no_candidates(
    table, monkeypatch
):
    # Two lines each have the same six rare words, and then other common ones.
    fillers = [" ".join(f"common{side}x{n}" for n in range(8)) for side in range(2)]
    lines = [" ".join(f"rare{line}x{n}" for n in range(6)) for line in range(20)]
    texts = ["\n".join(f"{line} {filler}" for filler in fillers) for line in lines]
    candidates, write = [], scratch._write_down

    def counted(*step):
        written = write(*step)
        if "earlier" in written.columns:
            candidates.append(written.where("earlier IS NOT NULL").count())
        return written

    monkeypatch.setattr(scratch, "_write_down", counted)
    assert (
        rows(find_repeated_lines(table(DOCUMENT_SCHEMA, list(enumerate(texts))))) == []
    )
    assert set(candidates) == {0}


@pytest.mark.parametrize(
    "ids", [(-(2**61) + 1, -1, 2**61 - 1), (-(2**63), 0, 2**63 - 1)]
)
def test_lines_keep_their_order_under_extreme_ids(table, ids):
    first, second, third = ids
    texts = [(third, "e d c b a\nx"), (second, "y\nz\nx"), (first, "p\nq\nr\na b c d")]
    assert rows(find_repeated_lines(table(DOCUMENT_SCHEMA, texts))) == [
        (third, 0, first, 3),
        (third, 1, second, 2),
    ]


def test_tokens_that_share_a_code_stay_apart(spark, table):
    words = spark.range(300_000).select(F.concat(F.lit("w"), "id").alias("word"))
    by_code = words.groupBy(line_prefixes.token_codes(F.col("word")).alias("codes"))
    twins = by_code.agg(F.min("word").alias("one"), F.max("word").alias("other"))
    _, one, other = twins.where("one != other").first()
    texts = [one, other, f"{one} {other} a b", f"{one} {other} a b c"]
    assert rows(
        find_repeated_lines(table(DOCUMENT_SCHEMA, list(enumerate(texts))))
    ) == [(3, 0, 2, 0)]


def test_scattering_frequent_keys_loses_no_match(table, monkeypatch):
    monkeypatch.setattr(line_prefixes, "_FREQUENT", 12 << line_prefixes._HASH_BITS)
    test_exactly_the_lines_with_an_earlier_match_are_found(table, 0.8)


def test_odd_texts_keep_their_first_and_their_blank_lines(odd_corpus):
    prose = TextGenerator(1)
    long = prose.text(50_000)
    texts = {
        1: "a b c d e\n\nA\tB  c d\r\nÉ\n",
        2: "\n \né\nkept\na b c",
        3: None,
        4: "",
        5: "kept",
        6: long,
        7: f"{prose.edited(long, 300)}\n{long[:250_000]}",
    }
    assert rows(remove_repeated_lines(odd_corpus(texts))) == [
        (1, "a b c d e\n\nÉ\n", 5, [2]),
        (2, "\n \nkept\na b c", 5, [2]),
        (3, "", 1, []),
        (4, "", 1, []),
        (5, "", 1, [0]),
        (6, long, 1, []),
        (7, long[:250_000], 2, [0]),
    ]


def test_no_documents_have_no_lines(no_documents):
    assert rows(remove_repeated_lines(no_documents)) == []
    with pytest.raises(ValueError, match="one half"):
        find_repeated_lines(no_documents, 0.5)
