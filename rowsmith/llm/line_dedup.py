"""Near-duplicate line removal using an exact set similarity join (Xiao et al., 2008).

* **Prefix filter.** Tokens are sorted by ascending corpus frequency, and only the prefix of each
  line is indexed; see :mod:`rowsmith.llm.line_prefixes`.
* **Length and positional filter.** Lines that share a key are candidates only if their sizes, and
  the token counts before and after the key, allow enough overlap.
* **Bitmap filter.** A 64-bit bitmap per line prunes nearly all chance collisions during candidate
  generation.
* **Verification** compares the full token sets.

Exact duplicates are excluded from the join. One earlier match is enough to remove a line, so under
a hot key each line is first compared only with the earliest line. Lines that are still unmatched
are then compared with the remaining lines that pass a token bitmap filter. There are no false
negatives, and everything runs in the JVM.

Each line is tokenized once for both counting and ranking. The keys are larger than the texts, so
they are shuffled in splits, one split at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.llm.common.arrays import let
from rowsmith.llm.common.corpus import Corpus
from rowsmith.llm.common.jaccard import JaccardThreshold
from rowsmith.llm.common.sieve import (
    BitmapFilter,
    hash_to_bitmask,
    prefilter_by_key,
    prefiltered_join,
)
from rowsmith.llm.line_prefixes import (
    commonness,
    could_match,
    is_frequent,
    shares_previous_key,
    posting,
    postings,
    prefixes,
    token_codes,
    token_hashes,
)
from rowsmith.runtime.scratch import Materializer, materialize, temporary_tables

# A key with more lines than this is treated as a hot key.
_MAX_LINES_PER_KEY = 8
# Number of 64-bit words in a line's parity bitmap, where each token flips one bit.
_PARITY_WORDS = 8
# Number of splits of the key space. Only one split is on disk at a time.
_KEY_SPLITS = 4


def find_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find lines whose Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by document id, then by position; the earlier line may
    itself be a duplicate. Tokens are a line's distinct lowercased words, split on spaces, tabs and
    carriage returns. A line with no tokens never matches. The threshold must be greater than 0.5.

    Returns ``doc_id``, ``line_no`` (zero-based), and one earlier match as ``match_doc_id`` and
    ``match_line_no``. Lines are never truncated. Null texts, empty texts and an empty input produce
    no rows. See :class:`Corpus` for how null ids, duplicate ids and extra columns are handled.
    """
    return _find_duplicate_lines(Corpus(docs, id_col, text_col).texts, threshold)


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the lines reported by :func:`find_repeated_lines`.

    Returns one row per document: ``doc_id``, the remaining ``text`` (empty if the input was null),
    the original line count ``n_lines``, and the sorted line numbers in ``removed_lines``.
    """
    texts = Corpus(docs, id_col, text_col).texts
    removals = materialize(
        _find_duplicate_lines(texts, threshold)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("line_no")).alias("removed_lines")),
        "removed-lines",
    )
    all_lines = F.split("text", "\n")
    removed = F.coalesce("removed_lines", F.array())

    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(
            F.transform(remaining, lambda line_no: lines[line_no]), "\n"
        )

    return prefiltered_join(texts, removals, "doc_id", "left").select(
        "doc_id",
        F.when(F.size(removed) > 0, let(all_lines, join_remaining_lines))
        .otherwise(F.col("text"))
        .alias("text"),
        F.size(all_lines).alias("n_lines"),
        removed.alias("removed_lines"),
    )


class _LineIdCodec:
    """Encodes a line id as a single value that sorts by ``doc_id``, then by ``line_no``.

    The id is a packed long, which Spark groups and joins much faster, or a struct if the values do
    not fit in 64 bits.
    """

    def __init__(self, lines: DataFrame):
        bounds = lines.agg(F.min("doc_id"), F.max("doc_id"), F.max("line_no")).first()
        min_doc_id, max_doc_id, max_line_no = (value or 0 for value in bounds)
        self._bits = max_line_no.bit_length()
        self._fits = max(-min_doc_id, max_doc_id).bit_length() + self._bits < 64

    def line(self) -> Column:
        """Encode a row's ``doc_id`` and ``line_no`` as a line id."""
        packed_id = F.shiftleft("doc_id", self._bits) + F.col("line_no")
        return (packed_id if self._fits else F.struct("doc_id", "line_no")).alias(
            "line"
        )

    def parts(self, col_name: str) -> tuple[Column, Column]:
        """Decode a line id column into its document id and line number."""
        line_id = F.col(col_name)
        if not self._fits:
            return line_id["doc_id"], line_id["line_no"]
        return F.shiftright(line_id, self._bits), line_id.bitwiseAND(
            2**self._bits - 1
        ).cast("int")


def _find_duplicate_lines(texts: DataFrame, threshold: float) -> DataFrame:
    if threshold <= 0.5:
        raise ValueError(
            "below a similarity of one half, lines need not share a pair of tokens"
        )
    jaccard = JaccardThreshold(threshold)
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    lines = lines.where(F.ltrim("text", F.lit(" \t\r")) != "")
    digest = F.unhex(F.md5("text")).alias("digest")
    with temporary_tables(texts.sparkSession) as store:
        with temporary_tables(texts.sparkSession) as temp_store:
            digests = temp_store(
                lines.select("doc_id", "line_no", digest), "line-digests"
            )
            codec = _LineIdCodec(digests)
            exact_duplicates = store(
                _copies(digests.select(codec.line(), "digest"), temp_store), "copies"
            )
        lines = lines.select(codec.line(), "text")
        with _persist_on_disk(
            _generate_candidates(lines, exact_duplicates, jaccard, store)
        ) as candidates:
            duplicates = exact_duplicates.union(
                _find_matches(candidates, lines, jaccard, store)
            )
        duplicates = duplicates.select(*codec.parts("line"), *codec.parts("earlier"))
        duplicates = duplicates.toDF(
            "doc_id", "line_no", "match_doc_id", "match_line_no"
        )
        return materialize(duplicates, "repeated-lines")


@contextmanager
def _persist_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Persist to executor disk, which is cheaper than Parquet; lost partitions are recomputed."""
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist(blocking=True)


def _copies(digests: DataFrame, store: Materializer) -> DataFrame:
    """Pair each exact duplicate ``line`` with its first occurrence, ``earlier``."""
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("line").alias("earlier"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    pairs = prefiltered_join(
        digests, store(duplicate_digests, "copied-lines"), "digest"
    )
    return pairs.where("line != earlier").select("line", "earlier")


def _generate_candidates(
    lines: DataFrame,
    exact_duplicates: DataFrame,
    jaccard: JaccardThreshold,
    store: Materializer,
) -> DataFrame:
    """Index line prefixes, skipping exact duplicates, and run :func:`_find_candidates_by_key`."""
    bitmap_filter = BitmapFilter(exact_duplicates, "line")
    codes = token_codes(F.col("text")).alias("codes")
    with temporary_tables(lines.sparkSession) as temp_store:
        # Materialize these rows: caching would keep the shuffled text of every duplicate on disk.
        false_positives = bitmap_filter.passed(lines).join(
            exact_duplicates, "line", "left_anti"
        )
        false_positives = temp_store(false_positives.select("line", codes), "codes")
        with _persist_on_disk(
            bitmap_filter.stopped(lines).select("line", codes)
        ) as negatives:
            token_sets = negatives.union(false_positives)
            prefix_df = temp_store(
                prefixes(token_sets, commonness(token_sets, temp_store), jaccard),
                "prefixes",
            )
        splits = (
            postings(prefix_df, split_index, _KEY_SPLITS)
            for split_index in range(_KEY_SPLITS)
        )
        candidate_dfs = [
            store(_find_candidates_by_key(split_df, jaccard), "meetings")
            for split_df in splits
        ]
    return reduce(DataFrame.union, candidate_dfs)


def _find_matches(
    candidates: DataFrame,
    lines: DataFrame,
    jaccard: JaccardThreshold,
    store: Materializer,
) -> DataFrame:
    """Pair each ``line`` with one similar ``earlier`` line that shares a key, if there is one."""
    is_hot_key = F.col("earlier").isNull()
    cold_key_pairs = candidates.where(~is_hot_key).select("line", "earlier")
    hot_postings = candidates.where(is_hot_key).drop("earlier")

    earliest_aggs = (
        F.min_by(name, "line").alias(name)
        for name in hot_postings.columns
        if name != "key"
    )
    earliest = store(hot_postings.groupBy("key").agg(*earliest_aggs), "earliest")
    pairs = _store_distinct_pairs(
        cold_key_pairs.union(
            _join_postings(hot_postings, earliest, jaccard).select(
                cold_key_pairs.columns
            )
        ),
        store,
    )

    required_ids = (
        pairs.select("line")
        .union(pairs.select("earlier"))
        .union(hot_postings.select("line"))
    )
    required_lines = prefilter_by_key(
        lines, store(required_ids.distinct(), "wanted"), "line"
    )
    with _persist_on_disk(
        required_lines.select("line", token_hashes(F.col("text")).alias("tokens"))
    ) as tokens:
        matches = _verify_pairs(pairs, tokens, jaccard, store)
        pairs = _find_hot_key_pairs(hot_postings, matches, tokens, jaccard, store)
        return matches.union(_verify_pairs(pairs, tokens, jaccard, store))


def _find_candidates_by_key(
    postings_df: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return each posting once per ``earlier`` candidate, or once with null for a hot key.

    Most lines that share a key do so by chance, increasingly so as the corpus grows. These pairs
    are pruned in the task that counts the key, so no posting is shuffled twice. A key that may be
    too frequent for one task is salted across all partitions and treated as hot.
    """
    key_window = Window.partitionBy("key")
    is_frequent_key = is_frequent(F.col("key"))
    # XORing with the salt a second time restores the original key.
    salt = F.when(is_frequent_key, F.shiftleft(F.xxhash64("line"), 1)).otherwise(0)
    salted_key = F.col("key").bitwiseXOR(salt)
    is_hot_key = is_frequent_key | (F.col("lines") > _MAX_LINES_PER_KEY)
    left = F.col("posting")
    right = F.col("other")
    is_later = F.col("earlier") < F.col("line")
    member = F.struct(F.col("line").alias("earlier"), left.alias("other"))
    return (
        postings_df.withColumn("key", salted_key)
        .withColumn("lines", F.count("*").over(key_window))
        .where(is_frequent_key | (F.col("lines") > 1))
        .withColumn("posting", posting())
        .withColumn("member", F.when(~is_hot_key, member))
        .withColumn("few", F.collect_list("member").over(key_window))
        .select("*", F.inline_outer("few"))
        .where(
            is_hot_key
            | (
                is_later
                & ~shares_previous_key(left, right)
                & could_match(left, right, jaccard)
            )
        )
        .withColumn("key", salted_key)
        .select(*postings_df.columns, "earlier")
    )


def _join_postings(
    postings_df: DataFrame, other_df: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Join postings to those of ``earlier`` lines by key, keeping pairs that pass the filters."""
    other_df = other_df.withColumn("other", posting()).withColumnRenamed(
        "line", "earlier"
    )
    return (
        postings_df.withColumn("posting", posting())
        .join(other_df, "key")
        .where(F.col("earlier") < F.col("line"))
        .where(could_match(F.col("posting"), F.col("other"), jaccard))
    )


def _store_distinct_pairs(candidates: DataFrame, store: Materializer) -> DataFrame:
    return store(candidates.select("line", "earlier").distinct(), "pairs")


def _find_hot_key_pairs(
    hot_postings: DataFrame,
    matches: DataFrame,
    tokens: DataFrame,
    jaccard: JaccardThreshold,
    store: Materializer,
) -> DataFrame:
    """Generate candidate pairs for unmatched lines under hot keys, pruned by parity bitmaps."""
    parity_cols = {f"parity{i}": f"other_parity{i}" for i in range(_PARITY_WORDS)}
    word_index = F.pmod(F.shiftright("token", 6), F.lit(_PARITY_WORDS))
    bitmask = hash_to_bitmask(F.col("token"))
    parity_aggs = (
        F.bit_xor(F.when(word_index == i, bitmask).otherwise(0))
        for i in range(len(parity_cols))
    )
    bitmaps = (
        prefilter_by_key(tokens, hot_postings, "line")
        .select("line", F.explode("tokens").alias("token"))
        .groupBy("line")
        .agg(*parity_aggs)
        .toDF("line", *parity_cols)
        .join(matches.toDF("line", "match"), "line", "left")
    )
    enriched = store(hot_postings.join(bitmaps, "line"), "crowded")

    left, right = F.col("posting"), F.col("other")
    hamming_distance = sum(
        F.bit_count(F.col(a).bitwiseXOR(F.col(b))) for a, b in parity_cols.items()
    )
    max_overlap = F.shiftright(left["size"] + right["size"] - hamming_distance, 1)
    unmatched = enriched.where(F.col("match").isNull())
    candidates = _join_postings(
        unmatched, enriched.withColumnsRenamed(parity_cols), jaccard
    )
    passes_filters = ~shares_previous_key(left, right) & jaccard.reached(
        max_overlap, left["size"], right["size"]
    )
    return _store_distinct_pairs(candidates.where(passes_filters), store)


def _verify_pairs(
    pairs: DataFrame, tokens: DataFrame, jaccard: JaccardThreshold, store: Materializer
) -> DataFrame:
    """Compare each pair's full token sets and return the first ``earlier`` match per ``line``."""
    earlier_tokens = tokens.toDF("earlier", "earlier_tokens")
    verified_pairs = (
        pairs.join(BitmapFilter(pairs, "line").passed(tokens), "line")
        .join(BitmapFilter(pairs, "earlier").passed(earlier_tokens), "earlier")
        .where(jaccard.similar(F.col("tokens"), F.col("earlier_tokens")))
    )
    return store(
        verified_pairs.groupBy("line").agg(F.min("earlier").alias("earlier")), "matches"
    )
