"""Helpers for quoting column names and deriving normalised names from headers and values."""

import hashlib
import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Categories whose slug needs no hash suffix: a capitalised word, a number or a range.
_PLAIN_CATEGORY = r"[A-Z][a-z]*|[0-9]+(-[0-9]+|\+)?"
_DIGEST_SUFFIX = "__[0-9a-f]{8}"


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def columns_by_name(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with exactly these names."""
    return [column(name) for name in names]


def as_text(value: object) -> str | None:
    """Format a collected value as Spark does: booleans in lower case, and None for null."""
    if value is None:
        return None
    return str(value).lower() if isinstance(value, bool) else str(value)


def slugify(text: str) -> str:
    """Convert text to lower-case letters, digits and underscores: ``55+`` becomes ``55_plus``."""
    ascii_text = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode()
    return (
        "_".join(re.findall("[a-z0-9]+", ascii_text.lower().replace("+", " plus ")))
        or "other"
    )


def snake_case(header: str) -> str:
    """Convert a header to snake case, unless already normalised: ``VRDeck`` becomes ``vr_deck``."""
    if re.fullmatch(rf"[a-z0-9_]+|\w+{_DIGEST_SUFFIX}", header):
        return header
    return slugify(re.sub("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", " ", header))


def category_suffix(category: object, always_digest: bool = False) -> str:
    """Build a unique column name suffix that depends only on the category's exact value.

    ``Tarvenn`` becomes ``tarvenn`` and ``55+`` becomes ``55_plus``. Text in other formats keeps its
    letters and digits and gets a hash, so ``TARVENN`` becomes ``tarvenn__`` plus eight hex digits.
    """
    text = as_text(category)
    if not always_digest and (
        isinstance(category, bool) or re.fullmatch(_PLAIN_CATEGORY, text)
    ):
        return slugify(text)
    slug = "_".join(re.findall(r"[^\W_]+", text.lower()))
    return f"{slug}__{hashlib.sha256(text.encode()).hexdigest()[:8]}"


def category_from_suffix(suffix: str) -> str:
    """Invert :func:`category_suffix` for a one-word category; return other suffixes unchanged."""
    word = re.sub(f"{_DIGEST_SUFFIX}$", "", suffix)
    variants = (word.capitalize(), word, word.upper())
    return next(
        (variant for variant in variants if category_suffix(variant) == suffix), suffix
    )


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Rename duplicates to ``name__2``, ``name__3`` and so on. Case-insensitive, like Spark."""
    used_names = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, counter = name, 1
        while candidate.lower() in used_names:
            counter += 1
            candidate = f"{name}__{counter}"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def make_unique_name(candidate: str, taken: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it matches no name in ``taken``, ignoring case."""
    used_names = {name.lower() for name in taken}
    while candidate.lower() in used_names:
        candidate += "_"
    return candidate
