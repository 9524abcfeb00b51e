"""Tests for PII redaction against Python regexes and hand-computed disclosure scores.

All addresses, numbers and names are synthetic.
"""

import random

import pytest

from rowsmith.llm.identifiers import BASE_KINDS, build_name_identifier
from rowsmith.llm.sanitizing import DisclosureSettings, sanitize
from tests.llm.brute_force import identifiers
from tests.llm.texts import collect_by_id
from tests.support import rows

TEXT_FRAGMENTS = (
    *("a@b.cd", "x.y+z@m-1.example.org", "@"),
    *("10.0.0.255", "1.2.3.256", "0001.2.3.4", "+49 30 1234567"),
    *(
        "4111111111111111",
        "4111 1111-1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "+12",
    ),
    *"..-- \n+19é🚀_a",
)
RANDOM_TEXTS = {
    n: "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=14)) for n in range(1, 400)
}
LONG_TEXTS = {
    1000: "🚀 1.2.3.4 " * 3000,
    1001: "7" * 200_000 + " and " + "1-" * 50_000 + " but +49 30 1234567",
    1002: "a@" + "b." * 50_000 + "c",
}
PII_TEXTS = {
    1: "Write to ann@example.org, the Zeppelinist of Quaxton.",
    2: "The zeppelinist ANN@example.org lives in Quaxton, by the Ob.",
    3: "the Ob ann@example.org",
    4: "A zephyr blew through the town of 10.0.0.1, said a Lonelyword.",
    5: "Call +4111111111111111 or +4222222222222 in the morning.",
    6: None,
    7: "",
    8: "Dr. Mo Li, not Mo Lindt.",
    **{
        doc_id: "Write to the town by the sea, which lives in peace."
        for doc_id in range(10, 40)
    },
}


@pytest.fixture(scope="module")
def story(odd_corpus):
    settings = DisclosureSettings(
        (*BASE_KINDS, build_name_identifier(["mo li", "Dr. Mo Li"]))
    )
    return collect_by_id(sanitize(odd_corpus(PII_TEXTS), settings))


def test_detects_identifiers_at_code_point_offsets(odd_corpus):
    actual = collect_by_id(sanitize(odd_corpus(RANDOM_TEXTS | LONG_TEXTS)))
    spans = {
        n: [span[:3] for span in row.spans if span.kind != "term"]
        for n, row in actual.items()
    }
    assert spans == {n: identifiers(text) for n, text in RANDOM_TEXTS.items()} | {
        1000: [("ip", start, start + 7) for start in range(2, 30_000, 10)],
        1001: [("phone", 300_010, 300_024)],
        1002: [("email", 0, 100_003)],
    }
    assert actual[1000].text.split("🚀 [IP] ") == [""] * 3001


def test_quasi_identifier_is_generalized_if_stem_is_common_else_redacted(story):
    assert story[1].text == "Write to [EMAIL], the zep* of [REDACTED]."
    assert story[2].text == "The zep* [EMAIL] lives in [REDACTED], by the [REDACTED]."
    assert [span[:3] for span in story[3].spans] == [("email", 7, 22), ("term", 4, 6)]


def test_single_co_occurrence_does_not_trigger_redaction(story):
    assert story[4].text == "A zephyr blew through the town of [IP], said a Lonelyword."


def test_overlapping_identifiers_are_all_listed_and_replaced_once(story):
    assert [span.kind for span in story[5].spans] == ["card", "card", "phone"]
    assert story[5].text == "Call +[CARD] or [PHONE] in the morning."


def test_listed_names_match_whole_words_only(story):
    assert story[8].text == "[NAME], not Mo Lindt."


def test_documents_without_pii_are_unchanged(story):
    assert set(story) == set(PII_TEXTS)
    assert all(story[n][1:] == (PII_TEXTS[n] or "", []) for n in (6, 7, *range(10, 40)))


@pytest.mark.parametrize(("max_disclosure", "hidden"), [(0.87, True), (0.89, False)])
def test_disclosure_threshold_applies_to_documents_without_entity(
    odd_corpus, max_disclosure, hidden
):
    # The address carries log2(64 / 2) = 5 bits; the term discloses 5 + log2(2 / 3) bits, or 88%.
    texts = {1: "a@b.cd quaxton", 2: "quaxton a@b.cd", 3: "Quaxton"}
    texts |= dict.fromkeys(range(4, 65), "a b cd")
    actual = collect_by_id(
        sanitize(odd_corpus(texts), DisclosureSettings(max_disclosure=max_disclosure))
    )
    assert actual[3].text == ("[REDACTED]" if hidden else "Quaxton")


def test_empty_input_returns_no_rows(no_documents):
    assert rows(sanitize(no_documents)) == []
