"""Tests for URL filtering on hand-labelled synthetic URLs, and for the term-matching automaton."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowsmith.llm.queries import URL_RULES
from rowsmith.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    TermFinder,
    TermBlocklist,
    classify_urls,
)
from tests.support import rows

PAGE_SCHEMA = "page_id long, url string"


def _run_url_filter(table, urls, *columns, **options):
    pages = table(PAGE_SCHEMA, enumerate(urls)).withColumns(
        {"host": F.lit(1), "verdict": F.lit(2)}
    )
    results = rows(classify_urls(pages, **options), "page_id", *columns)
    return {url: row[1:] for url, row in zip(urls, results, strict=True)}


def test_longest_matching_rule_takes_precedence(table):
    cases = {
        "https://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net?to=/en/": ("example.net", "", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "x://É.com/de/\n://b.net/": ("É.com", "/de/\n://b.net/", None, ALLOW),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert (
        _run_url_filter(
            table, cases, "host", "path", "rule", "verdict", rules=URL_RULES
        )
        == cases
    )


def test_blocks_on_strict_term_or_soft_weight_threshold(table):
    cases = {
        "http://CASINO777.example/": (BLOCK, ["casino"], [], 0),
        "http://example/?q=%63asino": (BLOCK, ["casino"], [], 0),
        "http://sussex.example/alphabet/casinoé": (ALLOW, [], [], 0),
        "http://cheap-pills.example/": (BLOCK, [], ["cheap", "pills"], 2),
        "http://pills.example/pills/pills": (ALLOW, [], ["pills"], 1.5),
        "http://example/free-range-farm": (ALLOW, [], ["farm", "free"], 1),
        "http://example/" + "a/" * 500_000 + "warez": (BLOCK, ["warez"], [], 0),
    }
    assert (
        _run_url_filter(
            table, cases, "verdict", "strict_terms", "soft_terms", "soft_weight"
        )
        == cases
    )


def test_block_rule_wins_ties_and_every_row_is_classified(table):
    rules = [UrlRule(ALLOW, "a.b"), UrlRule(BLOCK, "a.b")]
    row = (1, "http://a.b/")
    actual = classify_urls(
        table(PAGE_SCHEMA, [row, row, (None, None)]), rules, TermBlocklist([], {})
    )
    assert rows(actual, "page_id", "verdict") == [(None, ALLOW), (1, BLOCK), (1, BLOCK)]
    assert rows(classify_urls(table(PAGE_SCHEMA, []))) == []


@settings(max_examples=500)
@given(st.text("ab-1", max_size=12))
def test_term_finder_matches_regex_search(url):
    terms = ["a", "a-b", "ab", "aba", "b-a-b", "bab"]
    expected = [term for term in terms if re.search(f"(?<![ab]){term}(?![ab])", url)]
    assert TermFinder(terms).find(url) == expected
