"""Detect direct identifiers (PII) and their code point offsets using built-in Spark functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.llm.common.arrays import let, running, total


@dataclass(frozen=True)
class IdentifierKind:
    """An identifier type: a regex, a match validator and a normalizer.

    Matches with the same ``canonical`` form refer to the same entity. ``clue`` is a substring of
    every match, used as a prefilter so that most documents skip the regex search.
    """

    name: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda match: F.lit(True)
    canonical: Callable[[Column], Column] = F.lower
    clue: str = ""


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike(r"\A0*+(1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])\z"),
    )


def _is_card(match: Column) -> Column:
    def compute_luhn_term(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (index_from_right % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    def is_valid_card_number(digits: Column) -> Column:
        checksum = total(F.transform(F.split(F.reverse(digits), ""), compute_luhn_term))
        return F.length(digits).between(13, 19) & (checksum % 10 == 0)

    return let(_extract_digits(match), is_valid_card_number)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


# The possessive quantifiers and lookbehinds do not change what matches. They keep the search linear
# and prevent stack overflows on long runs of letters or digits.
BASE_KINDS = (
    IdentifierKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    IdentifierKind(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    IdentifierKind("card", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    IdentifierKind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits, clue="+"
    ),
)


def build_name_identifier(names: Sequence[str]) -> IdentifierKind:
    """Build a case-insensitive, whole-word matcher for ``names`` that prefers the longest match."""
    sorted_names = sorted(set(names) - {""}, key=lambda name: (-len(name), name))
    if not sorted_names:
        raise ValueError("there is no name to protect")
    escaped_names = (
        "".join(rf"\x{{{ord(char):x}}}" for char in name) for name in sorted_names
    )
    return IdentifierKind(
        "name", rf"(?iu)(?<![\pL\pN])(?:{'|'.join(escaped_names)})(?![\pL\pN])"
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches. ``pattern`` must not match the empty string.

    Each result is a struct of ``match``, ``start``, ``end`` (exclusive), and the text ``before``
    and ``after`` it up to the adjacent matches. Offsets are cumulative sums of match and gap
    lengths, so the cost stays linear regardless of the number of matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            running(segment_lengths, lambda acc, length: acc + length),
            lambda ends: F.transform(
                matches,
                lambda match, i: F.struct(
                    match.alias("match"),
                    (ends[i] - F.length(match)).alias("start"),
                    ends[i].alias("end"),
                    gaps[i].alias("before"),
                    gaps[i + 1].alias("after"),
                ),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
