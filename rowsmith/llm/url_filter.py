"""URL filtering with explicit allow/block rules, falling back to a weighted term blocklist.

An Aho-Corasick automaton matches any number of terms in a single pass over each URL. One strict
term is enough to block a page; soft terms have legitimate uses and only count in combination.
Rows are classified independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.names import column
from rowsmith.runtime.workers import map_batches

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )


@dataclass(frozen=True)
class TermBlocklist:
    """Terms and thresholds used to block URLs.

    A URL is blocked by any ``strict`` term, or by at least ``min_soft_terms`` distinct ``soft``
    terms with a total weight of at least ``min_soft_weight``. A term matches only if it has no
    adjacent letters, so ``sex`` does not match ``sussex`` but ``casino`` matches ``casino777``.
    Matching ignores case and percent-encoding.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


# Common pornography, gambling, drug and link spam terms. Soft terms with fewer legitimate uses
# have higher weights.
DEFAULT_BLOCKLIST = TermBlocklist(
    strict=(
        "casino",
        "casinos",
        "cialis",
        "hentai",
        "porn",
        "porno",
        "viagra",
        "warez",
        "xxx",
    ),
    soft={
        **dict.fromkeys(
            ("bets", "betting", "escorts", "jackpot", "keygen", "pills", "spam"), 1.5
        ),
        **dict.fromkeys(
            ("adult", "bet", "nude", "payday", "poker", "replica", "sex", "slots"), 1
        ),
        **dict.fromkeys(
            ("bonus", "buy", "cash", "cheap", "farm", "free", "loans", "win"), 0.5
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: TermBlocklist = DEFAULT_BLOCKLIST,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify each URL by the longest matching rule, falling back to the term blocklist.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path, or null), ``verdict``,
    ``strict_terms``, ``soft_terms`` and ``soft_weight``. Term matches are reported even when a rule
    overrides them. Block rules take precedence over allow rules of the same length.

    The host is parsed after the first ``://``. If there is none, host and path are empty and no
    rule matches, but terms are still checked. Null URLs are allowed, and URLs are never truncated.
    Duplicate rows and rows with a null id are classified normally. Other columns are ignored.
    """
    urls = pages.select(
        column(id_col).alias("page_id"),
        F.coalesce(column(url_col), F.lit("")).alias("url"),
    )
    host, path = (F.regexp_extract("url", _HOST_AND_PATH, group) for group in (1, 2))
    scored_urls = _with_terms(urls, vocabulary).withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    is_blocked = (F.size("strict_terms") > 0) | (
        (F.size("soft_terms") >= vocabulary.min_soft_terms)
        & (F.col("soft_weight") >= vocabulary.min_soft_weight)
    )
    return scored_urls.withColumn("rule", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


class TermFinder:
    """Finds whole-word term matches in a URL."""

    def __init__(self, terms: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term in terms:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def find(self, url: str) -> list[str]:
        """Return the distinct matching terms in alphabetical order."""
        if len(self._automaton) == 0:
            return []
        text = f" {unquote(url).lower()} "
        matches = {
            term
            for end_index, term in self._automaton.iter(text)
            if not text[end_index - len(term)].isalpha()
            and not text[end_index + 1].isalpha()
        }
        return sorted(matches)


def _with_terms(urls: DataFrame, vocabulary: TermBlocklist) -> DataFrame:
    strict = {term.lower() for term in vocabulary.strict}
    weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}
    list_type = pa.list_(pa.string())

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder([*strict, *weights])
        for batch in batches:
            matches = [finder.find(url) for url in batch["url"].to_pylist()]
            soft = [[term for term in terms if term not in strict] for terms in matches]
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "strict_terms": pa.array(
                        [sorted(strict & {*terms}) for terms in matches], list_type
                    ),
                    "soft_terms": pa.array(soft, list_type),
                    "soft_weight": pa.array(
                        [sum(map(weights.get, t)) for t in soft], pa.float64()
                    ),
                }
            )

    term_schema = (
        "strict_terms array<string>, soft_terms array<string>, soft_weight double"
    )
    return map_batches(
        urls, match_terms, f"page_id {urls.dtypes[0][1]}, url string, {term_schema}"
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r.host)
    )
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name string, verdict string>")
    )
