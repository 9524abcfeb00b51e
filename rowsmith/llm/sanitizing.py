"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016).

Redacting an email address is not enough if nearby terms occur only alongside that address and can
re-identify it. Direct identifiers found by pattern matching are therefore treated as protected
entities, and each term's disclosure risk is estimated from corpus statistics:

    information content        IC(e)     = log(documents / documents with e)
    disclosure risk            PMI(e; t) = IC(e) + log(documents with t near e / documents with t)

A term whose disclosure risk approaches an entity's information content is replaced everywhere, even
where the entity is not mentioned. It is generalised to its stem if the stem is not disclosive, and
redacted otherwise. Counts cover all documents, and everything runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.common.arrays import let, running
from rowsmith.llm.common.corpus import Corpus
from rowsmith.llm.common.sieve import prefiltered_join
from rowsmith.llm.identifiers import BASE_KINDS, IdentifierKind, find_matches
from rowsmith.operators.skew import lookup_join
from rowsmith.runtime.scratch import Materializer, materialize, temporary_tables

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"
_TERM_CHARS = r"\p{L}\p{M}\p{N}"
_TERM_PATTERN = f"[{_TERM_CHARS}]++"
_STEM_SUFFIX = "*"
_SPANS_TYPE = "array<struct<kind string, start int, end int, replacement string>>"


@dataclass(frozen=True)
class DisclosureSettings:
    """Identifier kinds to protect and thresholds for detecting disclosive terms.

    An entity's context window extends ``context_chars`` on either side, stopping at the next match
    of its pattern. A term is disclosive if it occurs in that window in at least ``min_documents``
    documents and its PMI is at least ``max_disclosure`` times the entity's information content.
    A stem is the first ``stem_chars`` characters of a term.
    """

    kinds: Sequence[IdentifierKind] = BASE_KINDS
    max_disclosure: float = 0.95
    min_documents: int = 2
    context_chars: int = 200
    stem_chars: int = 3


def sanitize(
    docs: DataFrame,
    settings: DisclosureSettings = DisclosureSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace identifiers with placeholders such as ``[EMAIL]``, and mask disclosive terms.

    Returns one row per document: ``doc_id``, the sanitised ``text`` and its ``spans``. A span has
    ``kind``, ``start``, ``end`` (code points of the original, end exclusive) and ``replacement``.
    Spans follow the order of ``settings.kinds``, with terms last, and are then sorted by start.
    Identifiers of different kinds may overlap: all are listed, and the first one's replacement
    covers the merged range. Terms are case-insensitive runs of letters and digits.

    Null text becomes an empty string, texts are searched in full regardless of length, and empty
    input produces an empty result. An entity mentioned in every document has zero information
    content, so no term discloses it. See :class:`Corpus` for how null ids, duplicate ids and
    other columns are handled.
    """
    texts = Corpus(docs, id_col, text_col).texts
    with temporary_tables(docs.sparkSession) as store:
        mentions = store(_find_mentions(texts, settings), "mentions")
        disclosive_terms = store(
            _find_disclosive_terms(texts, mentions, settings, store), "telling-terms"
        )
        findings = materialize(
            _collect_findings(texts, mentions, disclosive_terms), "personal-data"
        )
    spans = F.coalesce(
        _build_redaction_spans(F.col("text")), F.array().cast(_SPANS_TYPE)
    )
    return (
        prefiltered_join(texts, findings, "doc_id", "left")
        .select("doc_id", "text", spans.alias("spans"))
        .withColumn("text", replace_spans(F.col("text"), F.col("spans")))
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Apply each span's replacement to the text, merging overlapping spans into the first."""

    def rewrite(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            segment = F.concat(slice_text(prev_end, span["start"]), span["replacement"])
            return F.when(span["start"] >= prev_end, segment)

        tail = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), tail
        )

    def apply_sorted_spans(sorted_spans: Column) -> Column:
        return let(
            running(sorted_spans["end"], F.greatest),
            lambda max_ends: let(
                F.split(text, ""), lambda chars: rewrite(chars, sorted_spans, max_ends)
            ),
        )

    spans_by_start = F.sort_array(
        F.transform(spans, lambda span: span.dropFields("kind"))
    )
    return F.when(F.size(spans) > 0, let(spans_by_start, apply_sorted_spans)).otherwise(
        text
    )


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _stem(term: Column, settings: DisclosureSettings) -> Column:
    return F.concat(F.substring(term, 1, settings.stem_chars), F.lit(_STEM_SUFFIX))


def _extract_terms_and_stems(text: Column, settings: DisclosureSettings) -> Column:
    return let(
        _extract_terms(text),
        lambda terms: F.concat(
            terms,
            F.array_distinct(F.transform(terms, lambda term: _stem(term, settings))),
        ),
    )


def _extract_context(match: Column, width: int) -> Column:
    """Concatenate up to ``width`` characters from each side of a match, dropping partial words."""

    def truncate_to_words(text: Column) -> Column:
        head = F.substring(text, 1, width + 1)
        whole_words = F.regexp_extract(head, rf"(?s)\A.*[^{_TERM_CHARS}]", 0)
        return F.when(F.length(text) <= width, text).otherwise(whole_words)

    before = F.reverse(
        truncate_to_words(F.reverse(F.right(match["before"], F.lit(width + 1))))
    )
    return F.concat_ws(" ", before, truncate_to_words(match["after"]))


def _find_mentions(texts: DataFrame, settings: DisclosureSettings) -> DataFrame:
    """Return one row per identifier match: its span, entity hash, and context terms and stems."""

    def extract_mentions(rank: int, kind: IdentifierKind) -> Column:
        candidate_text = F.when(
            F.col("text").contains(kind.clue), F.col("text")
        ).otherwise("")
        matches = find_matches(candidate_text, kind.pattern)
        return F.transform(
            F.filter(matches, lambda match: kind.accepts(match["match"])),
            lambda match: F.struct(
                F.lit(rank).alias("rank"),
                _build_span(kind.name, match, F.lit(f"[{kind.name.upper()}]")).alias(
                    "span"
                ),
                F.xxhash64(F.lit(kind.name), kind.canonical(match["match"])).alias(
                    "entity"
                ),
                _extract_terms_and_stems(
                    _extract_context(match, settings.context_chars), settings
                ).alias("near"),
            ),
        )

    mentions = F.concat(
        *(extract_mentions(*ranked_kind) for ranked_kind in enumerate(settings.kinds))
    )
    return texts.select("doc_id", F.inline(mentions))


def _build_span(kind: str, match: Column, replacement: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        replacement.alias("replacement"),
    )


def _find_disclosive_terms(
    texts: DataFrame,
    mentions: DataFrame,
    settings: DisclosureSettings,
    store: Materializer,
) -> DataFrame:
    """Return each ``term`` that reaches the disclosure threshold, with its ``replacement``."""
    context_terms = F.sort_array(F.array_distinct(F.flatten(F.collect_list("near"))))
    contexts = store(
        mentions.groupBy("entity", "doc_id")
        .agg(context_terms.alias("near"))
        .groupBy("entity", "near")
        .agg(F.count("*").alias("copies")),
        "contexts",
    )
    entities = contexts.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    entities = store(
        entities.where(F.col("with_entity") >= settings.min_documents), "entities"
    )
    pair_counts = store(
        lookup_join(contexts, entities, ["entity"])
        .withColumn("term", F.explode("near"))
        .groupBy("entity", "with_entity", "term")
        .agg(F.sum("copies").alias("together"))
        .where(F.col("together") >= settings.min_documents),
        "co-occurrences",
    )
    terms = texts.select(
        F.explode(_extract_terms_and_stems(F.col("text"), settings)).alias("term")
    )
    doc_frequencies = store(
        prefiltered_join(
            terms.groupBy("term").count(),
            pair_counts.select("term"),
            "term",
            "left_semi",
        ),
        "term-frequencies",
    )
    info_content = F.log2(F.lit(texts.count()) / F.col("with_entity"))
    pmi = info_content + F.log2(F.col("together") / F.col("count"))
    disclosive_terms = store(
        lookup_join(pair_counts, doc_frequencies, ["term"])
        .where((info_content > 0) & (pmi >= settings.max_disclosure * info_content))
        .select("term")
        .distinct(),
        "telling",
    )
    is_stem = F.col("term").endswith(_STEM_SUFFIX)
    stem = _stem(F.col("term"), settings)
    is_stem_safe = F.col("telling_stem").isNull() & (
        F.length("term") > settings.stem_chars
    )
    return (
        disclosive_terms.where(~is_stem)
        .join(
            disclosive_terms.where(is_stem).toDF("telling_stem"),
            stem == F.col("telling_stem"),
            "left",
        )
        .select(
            "term",
            F.when(is_stem_safe, stem)
            .otherwise(REDACTION_PLACEHOLDER)
            .alias("replacement"),
        )
    )


def _collect_findings(
    texts: DataFrame, mentions: DataFrame, disclosive_terms: DataFrame
) -> DataFrame:
    """Aggregate ``identifiers`` and ``replacements`` per document, omitting those with neither."""
    terms = texts.select(
        "doc_id", F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    matched_terms = prefiltered_join(terms, disclosive_terms, "term")
    return (
        mentions.select("doc_id", F.struct("rank", "span").alias("identifier"))
        .unionByName(
            matched_terms.select(
                "doc_id", F.struct("term", "replacement").alias("telling")
            ),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("identifier"))["span"].alias("identifiers"),
            F.map_from_entries(F.collect_list("telling")).alias("replacements"),
        )
    )


def _build_redaction_spans(text: Column) -> Column:
    """Return the identifier spans, followed by disclosive term spans that do not overlap them."""
    identifiers = F.col("identifiers")
    replacements = F.col("replacements")

    def should_replace(term: Column) -> Column:
        return term["replacement"].isNotNull() & ~F.exists(
            identifiers,
            lambda span: (span["start"] < term["end"]) & (term["start"] < span["end"]),
        )

    term_spans = F.transform(
        find_matches(
            F.when(F.size(replacements) > 0, text).otherwise(""), _TERM_PATTERN
        ),
        lambda match: _build_span(
            TERM_KIND, match, F.try_element_at(replacements, F.lower(match["match"]))
        ),
    )
    return F.concat(identifiers, F.filter(term_spans, should_replace))
