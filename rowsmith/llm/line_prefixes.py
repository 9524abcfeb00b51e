"""Line tokenization, token ranking by frequency, and the prefix and positional filters.

In a large corpus even rare words appear in thousands of lines, so a line is keyed by pairs of
adjacent tokens among its rarest ones rather than by single tokens.

Suppose a line has ``a`` tokens that a similar line lacks, and that line has ``b`` tokens that the
first lacks. Before their first shared pair, every shared token is followed by a differing one. At
most ``a + b`` shared tokens and ``a`` other tokens therefore precede that pair, which bounds the
prefix length. Tokens that occur only once in the corpus count towards ``a``, but they sort first
and never split a pair, so they are skipped and shorten the prefix.

The filters represent each distinct token as a 32-bit code. Tokens with colliding codes are still
counted separately, so collisions can only add candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.common.jaccard import JaccardThreshold
from rowsmith.runtime.scratch import Materializer

# Tokens are counted in a fixed-size table indexed by the low bits of their code. Any token order
# gives the same result, so slot collisions only affect performance.
_SLOTS = 2**22
_PAGE_SIZE = 32
# A token's rank is its frequency level shifted left by this many bits, plus its signed code.
_HASH_BITS = 33
# Sentinel rank that no token has. It separates tokens that occur once in the corpus from the rest.
_UNIQUE_RANK_BOUNDARY = 1 << (_HASH_BITS - 1)
# A token ranked below this occurs fewer than 2**19 times, as does any key that starts with it.
_FREQUENT = (3 * 18 + 1) << _HASH_BITS
_LOW_32_MASK = 2**32 - 1


def token_hashes(text: Column) -> Column:
    """Return the 64-bit hashes of a line's distinct tokens."""
    hashes = F.transform(_words(text), lambda word: F.xxhash64(word))
    return F.array_distinct(F.array_remove(hashes, F.xxhash64(F.lit(""))))


def token_codes(text: Column) -> Column:
    """Return a 32-bit code for each of a line's distinct tokens."""
    return F.transform(
        token_hashes(text), lambda token_hash: F.shiftright(token_hash, 32).cast("int")
    )


def commonness(token_sets: DataFrame, store: Materializer) -> Column:
    """Count ``codes`` into an array of log-scale frequencies, one byte per slot (0 = seen once)."""
    slot = F.col("slot")
    word_cols = [f"word{i}" for i in range(_PAGE_SIZE // 8)]
    level = F.least(F.ceil(3 * F.log2(F.count("*"))), F.lit(127))
    shifted_level = F.call_function("shiftleft", F.col("level"), slot % 8 * 8)
    word_index = F.shiftright(slot % _PAGE_SIZE, 3)
    pages = (
        token_sets.select(F.explode("codes").alias("code"))
        .groupBy(_slot(F.col("code")).alias("slot"))
        .agg(level.alias("level"))
        .groupBy(F.floor(slot / _PAGE_SIZE).alias("id"))
        .agg(
            *(
                F.bit_or(F.when(word_index == i, shifted_level)).alias(name)
                for i, name in enumerate(word_cols)
            )
        )
    )
    levels = (
        F.shiftright(name, 8 * byte_index).bitwiseAND(127)
        for name in word_cols
        for byte_index in range(8)
    )
    page = F.array(*(slot_level.cast("byte") for slot_level in levels)).alias("page")
    frequency_table = (
        token_sets.sparkSession.range(_SLOTS // _PAGE_SIZE)
        .join(pages, "id", "left")
        .fillna(0)
        .agg(
            F.flatten(F.sort_array(F.collect_list(F.struct("id", page)))["page"]).alias(
                "levels"
            )
        )
    )
    return store(frequency_table, "commonness").scalar()


def prefixes(
    token_sets: DataFrame, frequency_levels: Column, jaccard: JaccardThreshold
) -> DataFrame:
    """Compute the ``size``, ``parity``, ``unique`` token count and ``prefix`` of each ``line``.

    The prefix holds a hash of every token in the line's ``n_keys`` keys. The first ``n_rare``
    tokens are rare and the rest are frequent.
    """
    ranks = F.col("ranks")
    size = F.col("size")
    unique = F.col("unique")
    min_overlap = jaccard.least_overlap(size)
    max_left_only = size - min_overlap - unique
    max_right_only = jaccard.largest_union(min_overlap) - size
    n_unique = (F.array_position(ranks, _UNIQUE_RANK_BOUNDARY) - 1).cast("int")
    n_rare = F.when(F.array_max("prefix") < _FREQUENT, F.size("prefix")).otherwise(
        F.size(F.filter("prefix", lambda rank: rank < _FREQUENT))
    )
    return (
        _rank_tokens(token_sets, frequency_levels)
        .withColumns({"size": F.size(ranks) - 1, "unique": n_unique})
        .withColumn(
            "n_keys",
            F.when(
                max_left_only >= 0, 2 * max_left_only + max_right_only + 1
            ).otherwise(0),
        )
        .withColumn("prefix", F.slice(ranks, unique + 2, F.col("n_keys") + 1))
        .withColumns(
            {
                "n_rare": n_rare,
                "prefix": F.transform("prefix", lambda rank: F.hash(rank)),
            }
        )
        .drop("ranks")
    )


def postings(prefix_df: DataFrame, share: int, n_splits: int) -> DataFrame:
    """Return one row per ``line`` and ``key`` in split ``share`` of ``n_splits`` equal key splits.

    To keep rows small, ``sizes`` and ``place`` each pack two integers; :func:`posting` unpacks them.
    """
    prefix = F.col("prefix")
    position = F.col("before")
    first_token = F.col("first")
    # The last token has no successor, so it is hashed on its own.
    pair_hash = F.xxhash64(first_token, F.get(prefix, position + 1))
    frequent_flag = (position >= F.col("n_rare")).cast("long")
    return (
        prefix_df.select("*", F.posexplode(prefix).alias("before", "first"))
        .where(
            (F.pmod(first_token, F.lit(n_splits)) == share)
            & (position < F.col("n_keys"))
        )
        .select(
            F.shiftleft(pair_hash, 1).bitwiseOR(frequent_flag).alias("key"),
            "line",
            "parity",
            _pack_long(F.col("size"), F.col("unique")).alias("sizes"),
            _pack_long(
                position, F.coalesce(F.get(prefix, position - 1), F.lit(0))
            ).alias("place"),
        )
    )


def posting() -> Column:
    """Unpack a :func:`postings` row for :func:`could_match` and :func:`shares_previous_key`.

    The struct holds the line's ``size``, the token counts ``before`` the key and from it
    ``onward``, a hash of the ``previous`` token, and ``parity``, a 64-bit bitmap where each token
    flips one bit.
    """
    size, position = (F.shiftright(name, 32).cast("int") for name in ("sizes", "place"))
    n_unique, previous_hash = (
        F.col(name).bitwiseAND(_LOW_32_MASK) for name in ("sizes", "place")
    )
    return F.struct(
        size.alias("size"),
        position.alias("before"),
        (size - n_unique - position).alias("onward"),
        F.when(position > 0, previous_hash).alias("previous"),
        "parity",
    )


def is_frequent(key: Column) -> Column:
    """Check the key's lowest bit, which flags keys that may occur in very many lines."""
    return key.bitwiseAND(1) == 1


def could_match(left: Column, right: Column, jaccard: JaccardThreshold) -> Column:
    """Check whether two postings' lines could match, assuming this is their first shared key."""
    positions, sizes = ([left[name], right[name]] for name in ("before", "size"))
    # Before that key, each shared token appears in both lines and is followed by a differing one.
    max_overlap_before = F.least(*positions, F.floor(sum(positions) / 3))
    max_overlap = max_overlap_before + F.least(left["onward"], right["onward"])
    hamming_distance = F.bit_count(left["parity"].bitwiseXOR(right["parity"]))
    return (
        jaccard.reached(F.shiftright(sum(sizes) - hamming_distance, 1), *sizes)
        & jaccard.reached(F.least(*sizes), *sizes)
        & jaccard.reached(max_overlap, *sizes)
    )


def shares_previous_key(left: Column, right: Column) -> Column:
    """Check whether two postings' lines also share the immediately preceding key."""
    return F.coalesce(left["previous"] == right["previous"], F.lit(False))


def _words(text: Column) -> Column:
    normalized = F.replace(
        F.replace(text, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    # Checking for a character is much cheaper than a no-op replace.
    has_tab_or_cr = text.contains("\t") | text.contains("\r")
    return F.split(F.lower(F.when(has_tab_or_cr, normalized).otherwise(text)), " ")


def _pack_long(high: Column, low: Column) -> Column:
    return F.shiftleft(high.cast("long"), 32).bitwiseOR(
        low.cast("long").bitwiseAND(_LOW_32_MASK)
    )


def _slot(code: Column) -> Column:
    return code.bitwiseAND(_SLOTS - 1)


def _rank_tokens(token_sets: DataFrame, frequency_levels: Column) -> DataFrame:
    """Return each line's sorted token ``ranks``, with a sentinel after the corpus-unique tokens."""

    def compute_rank(code: Column) -> Column:
        level = F.shiftleft(F.col("levels")[_slot(code)].cast("long"), _HASH_BITS)
        # Spark sorts an array several times faster when its elements are non-nullable.
        return F.coalesce(level + code, F.lit(_UNIQUE_RANK_BOUNDARY))

    def flip_bit(bitmap: Column, code: Column) -> Column:
        # Only the low six bits of the shift distance are used.
        return bitmap.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), code)
        )

    ranks = F.sort_array(
        F.concat(
            F.transform("codes", compute_rank), F.array(F.lit(_UNIQUE_RANK_BOUNDARY))
        )
    )
    parity = F.aggregate("codes", F.lit(0).cast("long"), flip_bit).alias("parity")
    # A lambda cannot reference a subquery, so expose it as a column. The optimizer inlines the
    # column, so it is not stored per row.
    return token_sets.withColumn("levels", frequency_levels).select(
        "line", parity, ranks.alias("ranks")
    )
