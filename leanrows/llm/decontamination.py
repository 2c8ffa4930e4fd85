"""Benchmark contamination detection using only Spark built-in functions.

1. Compute a SimHash for sliding windows starting at every word of a document. Benchmark items of similar length share
   a window size, so there are only a few windows per word regardless of the number of items.
2. Split each fingerprint into four blocks. Fingerprints within Hamming distance ``r`` differ by at most ``r // 4``
   bits in at least one block. Items are indexed under all such variants of each block, so four lookups find every
   fingerprint within that distance.
3. Use each match to align the item with the document, then compare the whole item with the passage of the same
   length at that position, using the weighted Jaccard similarity of their shingles.

Document windows exist only inside a single whole-stage codegen loop. Only the matches are shuffled.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    lower,
    max_by,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from leanrows.limits import BROADCAST_BYTES
from leanrows.llm.tables import anti_join_ids
from leanrows.sources.workspace import stage

# Window sizes in words, all odd to avoid ties in the SimHash majority vote. Each item uses the largest size that fits
# within its length, and as many windows of that size as are needed to cover all its words.
_WINDOW_SIZES = (1, 3, 5, 7, 9, 13, 19, 27, 41, 61)
# Kana and Chinese characters, which are written without spaces.
_CJK_CHAR_RANGES = r"\u3041-\u3096\u30a1-\u30fa\u30fc\u3400-\u4dbf\u4e00-\u9fff"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_CHAR_RANGES}]]+|[{_CJK_CHAR_RANGES}]"
_NUM_BLOCKS = 4
_BLOCK_BITS = 16
_INDEX_ENTRY_BYTES = 80
# The JVM does not JIT-compile methods over 8,000 bytes, which makes the adders 20x slower. Spark codegen starts a new
# method at every explode, so a single-element explode is inserted after each group of this many words.
_WORDS_PER_METHOD = 16


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_distance: int = 7,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``first_word`` and ``similarity`` for each item's best match in each document.

    Text is tokenized into lowercase runs of letters and digits, so matching ignores case and punctuation. Each Chinese
    or Japanese character counts as a word. An item whose words appear consecutively in a document is always found. An
    edited item is found if one of its windows is within Hamming distance ``max_distance`` and the similarity is at
    least ``threshold``. ``first_word`` is zero-based, and ties go to the earliest passage.

    A shingle shared by ``n`` distinct items has weight ``1 / sqrt(n)`` in those items, which downweights question
    templates. All other shingles have weight 1. An item shorter than ``shingle_words`` words forms a single shingle.
    Texts that are null or have no words never match, rows with a null ``doc_id`` are skipped, duplicate rows count
    once, and either input may be empty.

    :param benchmark: DataFrame with ``item_id`` and ``text`` columns.
    """
    if (
        not 0 < threshold <= 1
        or shingle_words < 1
        or not 0 <= max_distance < 4 * _NUM_BLOCKS
    ):
        raise ValueError(
            "threshold must be in (0, 1], shingle_words positive and max_distance from 0 to 15"
        )
    tokenized = (
        benchmark.select("item_id", _tokenize_words("text").alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
    )
    tokenized = stage(tokenized.withColumn("item", xxhash64("words")))
    items = stage(tokenized.select("item", "words").distinct())

    doc_tokens = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", _tokenize_words("text").alias("words")
    )
    candidates = stage(_find_candidate_passages(doc_tokens, items, max_distance))
    shingled = candidates.withColumn(
        "shingles", _build_shingles(col("passage"), shingle_words)
    ).drop("passage")
    joined = shingled.join(
        stage(_compute_shingle_weights(items, shingle_words)), "item"
    )
    scored = joined.select(
        "doc_id", "item", "first_word", _weighted_jaccard().alias("similarity")
    )
    # Stage the matches so that later steps do not rely on all rows of a frequently copied item being in one partition.
    matches = stage(scored.filter(col("similarity") >= threshold))
    best_matches = matches.groupBy("doc_id", "item").agg(
        max_by("first_word", struct("similarity", -col("first_word"))).alias(
            "first_word"
        ),
        F.max("similarity").alias("similarity"),
    )
    return best_matches.join(tokenized, "item").select(
        "doc_id", "item_id", "first_word", "similarity"
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``matched_items`` and the highest ``similarity`` for each row of ``docs``.

    Clean documents have similarity 0. See :func:`find_benchmark_matches` for ``match_options`` and edge cases.
    """
    matches = find_benchmark_matches(docs, benchmark, **match_options)
    stats = matches.groupBy("doc_id").agg(
        count("*").alias("matched_items"), F.max("similarity").alias("similarity")
    )
    report = (
        docs.select("doc_id")
        .join(stage(stats), "doc_id", "left")
        .fillna(0, ["matched_items", "similarity"])
    )
    return report.select(
        "doc_id",
        (col("matched_items") > 0).alias("contaminated"),
        "matched_items",
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_benchmark_matches` finds a benchmark item."""
    return anti_join_ids(docs, find_benchmark_matches(docs, benchmark, **match_options))


def _tokenize_words(text_col: str) -> Column:
    return regexp_extract_all(lower(coalesce(text_col, lit(""))), lit(_WORD_PATTERN), 0)


def _find_candidate_passages(
    doc_tokens: DataFrame, items: DataFrame, max_distance: int
) -> DataFrame:
    """Return candidate passages for each ``doc_id`` and ``item``, aligned on windows within ``max_distance`` bits.

    The index size is estimated up front. An index over the broadcast limit is split into shards that fit, and the
    corpus is scanned once per shard. This is much cheaper than shuffling several rows per word.
    """
    window_size = array_max(
        F.filter(lit(list(_WINDOW_SIZES)), lambda size: size <= F.size("words"))
    )
    sized_items = items.withColumn("own_size", window_size)
    counts = dict(
        sized_items.groupBy("own_size")
        .agg(F.sum(ceil(F.size("words") / col("own_size"))))
        .collect()
    )
    sizes = sorted(counts) or _WINDOW_SIZES[:1]
    flip_masks = _generate_bit_flip_masks(max_distance // _NUM_BLOCKS)
    index_bytes = (
        sum(counts.values()) * _NUM_BLOCKS * len(flip_masks) * _INDEX_ENTRY_BYTES
    )
    num_shards = max(
        1, math.ceil(index_bytes / BROADCAST_BYTES.of(doc_tokens.sparkSession))
    )

    key_variants = explode(array(*[col("key").bitwiseXOR(mask) for mask in flip_masks]))
    index = _explode_block_keys(stage(_build_item_windows(sized_items, sizes))).select(
        key_variants.alias("key"),
        col("fingerprint").alias("item_fingerprint"),
        "item",
        "offset",
        "length",
    )
    probes = _explode_block_keys(compute_window_fingerprints(doc_tokens, sizes))
    is_within_distance = (
        bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint")))
        <= max_distance
    )
    aligned_start = col("start") - col("offset")
    first_word = greatest(aligned_start, lit(0))
    passage = F.slice(
        "words", first_word + 1, aligned_start + col("length") - first_word
    )

    def probe_shard(shard_id: int) -> DataFrame:
        shard = index.filter(
            pmod(xxhash64("item", "offset"), lit(num_shards)) == shard_id
        )
        matches = probes.join(broadcast(shard), "key").filter(is_within_distance)
        return matches.select(
            "doc_id", "item", first_word.alias("first_word"), passage.alias("passage")
        )

    return reduce(DataFrame.union, map(probe_shard, range(num_shards))).distinct()


def _build_item_windows(items: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Cover each item with non-overlapping windows of ``own_size`` words, plus one ending at its last word."""
    length = F.size("words")
    windows = compute_window_fingerprints(items, sizes)
    is_aligned = (col("start") % col("size") == 0) | (
        col("start") + col("size") == length
    )
    selected = windows.filter((col("size") == col("own_size")) & is_aligned)
    return selected.select(
        "item",
        "size",
        "fingerprint",
        col("start").alias("offset"),
        length.alias("length"),
    )


def compute_window_fingerprints(
    tokenized: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Return one row per sliding window of ``words``, adding its ``start``, ``size`` and SimHash ``fingerprint``.

    All ``sizes`` must be odd. Bit-sliced counters tally all 64 bit positions at once: column ``digit_k`` holds bit
    ``k`` of the 64 counters. Each projection extends the window by two words, and the majority vote is taken whenever
    the window reaches a requested size.
    """
    hashed = tokenized.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )
    df = hashed.withColumn(
        "start", explode(sequence(lit(0), greatest(F.size("hashes") - 1, lit(0))))
    )
    word_hash_sql = "coalesce(get(hashes, start + {}), 0) AS {}".format

    retained_cols, bit_cols = df.columns, ["digit_0"]
    df = df.selectExpr("*", word_hash_sql(0, "digit_0"))
    for size in range(1, max(sizes) + 1, 2):
        if size > 1:
            sum_exprs = _bit_sliced_add_sql(bit_cols, "left_word", "right_word")[
                : size.bit_length()
            ]
            bit_cols = [f"digit_{bit}" for bit in range(len(sum_exprs))]
            df = df.selectExpr(
                "*",
                word_hash_sql(size - 2, "left_word"),
                word_hash_sql(size - 1, "right_word"),
            )
            df = df.selectExpr(
                *retained_cols,
                *[f"{expr} AS {bit_col}" for expr, bit_col in zip(sum_exprs, bit_cols)],
            )
        if size in sizes:
            retained_cols.append(f"fingerprint_{size}")
            df = df.selectExpr(
                "*",
                f"{_bit_sliced_at_least_sql(bit_cols, size // 2 + 1)} AS {retained_cols[-1]}",
            )
        if (size + 1) % _WORDS_PER_METHOD == 0:
            df = df.selectExpr("*", "explode(array(0)) AS method_break")

    windows = df.withColumn("size", explode(lit(list(sizes))))
    fingerprint = coalesce(
        *[when(col("size") == size, col(f"fingerprint_{size}")) for size in sizes],
        lit(0),
    )
    complete_windows = windows.filter(col("start") + col("size") <= F.size("words"))
    return complete_windows.select(
        *tokenized.columns, "start", "size", fingerprint.alias("fingerprint")
    )


def _bit_sliced_add_sql(
    bit_cols: list[str], left_col: str, right_col: str
) -> list[str]:
    """Build SQL expressions that add the bits of two word hashes to 64 bit-sliced counters."""
    xor_expr = f"({left_col} ^ {right_col})"
    sum_exprs = [f"{bit_cols[0]} ^ {xor_expr}"]
    carry = f"(({left_col} & {right_col}) | ({bit_cols[0]} & {xor_expr}))"
    for bit_col in bit_cols[1:]:
        sum_exprs.append(f"{bit_col} ^ {carry}")
        carry = f"({bit_col} & {carry})"
    return [*sum_exprs, carry]


def _bit_sliced_at_least_sql(bit_cols: list[str], min_count: int) -> str:
    """Build a SQL expression for a bitmask marking which of the 64 counters are at least ``min_count``."""
    mask_expr = "-1L"
    for bit, bit_col in enumerate(bit_cols):
        mask_expr = f"({bit_col} {'&' if min_count >> bit & 1 else '|'} {mask_expr})"
    return mask_expr


def _explode_block_keys(windows: DataFrame) -> DataFrame:
    """Emit one row per ``fingerprint`` block, with a join ``key`` packing the window size, block offset and bits."""
    blocks = windows.withColumn(
        "shift", explode(lit([block * _BLOCK_BITS for block in range(_NUM_BLOCKS)]))
    )
    bits = F.expr("shiftrightunsigned(fingerprint, shift)").bitwiseAND(
        (1 << _BLOCK_BITS) - 1
    )
    key_prefix = shiftleft("size", 6).bitwiseOR(col("shift"))
    return blocks.withColumn("key", bits.bitwiseOR(shiftleft(key_prefix, _BLOCK_BITS)))


def _generate_bit_flip_masks(max_flips: int) -> list[int]:
    bit_masks = [1 << bit for bit in range(_BLOCK_BITS)]
    return [
        sum(masks)
        for num_flips in range(max_flips + 1)
        for masks in combinations(bit_masks, num_flips)
    ]


def _build_shingles(words: Column, length: int) -> Column:
    starts = sequence(lit(1), greatest(F.size(words) - length + 1, lit(1)))
    return array_distinct(
        transform(starts, lambda start: array_join(F.slice(words, start, length), " "))
    )


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``item`` with a ``weighted`` array of its shingles and their weights."""
    shingles = items.select(
        "item", explode(_build_shingles(col("words"), shingle_words)).alias("shingle")
    )
    weights = stage(
        shingles.groupBy("shingle").agg((1 / sqrt(count("*"))).alias("weight"))
    )
    weighted_shingles = sort_array(collect_list(struct("shingle", "weight")))
    return (
        shingles.join(weights, "shingle")
        .groupBy("item")
        .agg(weighted_shingles.alias("weighted"))
    )


def _weighted_jaccard() -> Column:
    def sum_weights(entries: Column) -> Column:
        return aggregate(entries, lit(0.0), lambda acc, entry: acc + entry["weight"])

    intersection = F.filter(
        "weighted", lambda entry: array_contains("shingles", entry["shingle"])
    )
    passage_only_count = F.size(array_except("shingles", "weighted.shingle"))
    return sum_weights(intersection) / (
        sum_weights(col("weighted")) + passage_only_count
    )
