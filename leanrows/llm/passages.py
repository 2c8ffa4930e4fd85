"""Deduplicate passages across documents using paragraph-level MinHash LSH.

Each line is treated as a paragraph. Exact duplicates are collapsed, distinct paragraphs are hashed into LSH buckets,
candidate pairs are verified by exact Jaccard similarity, and matches are grouped into connected components. Each
component is kept in the first document that contains it and removed from all later ones.

Comparing whole paragraphs would miss passages that are embedded in a paragraph or span several short lines. To catch
these, a fixed-length word n-gram also starts at each shingle that has the minimum hash in a sliding window (winnowing:
Schleimer, Wilkerson and Aiken, 2003). These anchors depend only on nearby words, so two copies of a passage produce
identical n-grams, which are deduplicated like identical paragraphs.

Only hashes and offsets are shuffled. Shingles are recomputed from the text for candidate paragraphs only.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from leanrows.llm.arrays import iter_values, encode_utf8
from leanrows.llm.components import connected_components
from leanrows.llm.minhash import Banding, hash_shingles, find_verified_edges
from leanrows.llm.tables import ROW_COL, semi_join_ids, pack_row, unpack_row
from leanrows.operators.lookup import Lookup
from leanrows.sources.workspace import stage

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_BLOCK_SCHEMA = (
    "doc_id bigint, version int, start int, end int, key bigint, buckets array<bigint>"
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Configuration for detecting duplicate passages.

    :param threshold: the minimum Jaccard similarity between the shingles of two paragraphs for them to match.
    :param recall: the minimum LSH collision probability for paragraphs at the threshold. It increases with similarity.
    :param min_words: the minimum length of a removed span, in words.
    :param passage_words: duplicate passages of this many words are detected at any position. At most
        ``passage_words - min_words`` words remain at each end after removal.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    max_hashes: int = 64
    min_words: int = 32
    passage_words: int = 50

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or not 1 <= self.shingle_words <= self.min_words <= self.passage_words
        ):
            raise ValueError(
                "expected 0 < threshold <= 1 <= shingle_words <= min_words <= passage_words"
            )

    @cached_property
    def banding(self) -> Banding:
        """The LSH banding that achieves the target recall; 12 bands of 5 rows by default."""
        return Banding.tuned(self.threshold, self.recall, self.max_hashes)


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages from ``text`` that occur in a lower-id document, and add ``removed_bytes`` and ``removed_spans``.

    All rows are kept, even if their text becomes empty. Each span has ``start`` and ``end`` UTF-8 byte offsets into
    the original text. Duplicates within a document, or across rows that share an id, are not removed. Null, empty and
    short texts and rows with a null id pass through unchanged, with no spans. Empty input returns no rows.
    """
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    spans_per_text = (
        find_repeated_spans(docs, config).groupBy("doc_id", "version").agg(spans)
    )
    span_lookup = Lookup.compute(
        spans_per_text.select(struct("doc_id", "version").alias("identity"), "spans")
    )
    rows = span_lookup.attach_to(
        pack_row(docs, identity=struct(*_identity())), "identity"
    )

    original_text = col(ROW_COL).getField("text")
    spans = coalesce("spans", array())
    removed_bytes = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    deduplicated_text = when(col("spans").isNull(), original_text).otherwise(
        _remove_spans(original_text, spans)
    )
    return unpack_row(
        rows,
        {
            "text": deduplicated_text,
            "removed_bytes": removed_bytes,
            "removed_spans": spans,
        },
    )


def find_repeated_spans(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return the disjoint spans to remove: ``doc_id``, ``version`` (a hash of the text), ``start`` and ``end``."""
    texts = docs.filter("doc_id IS NOT NULL").select(
        *_identity(), encode_utf8("text").alias("text")
    )

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_extract_blocks(batch, config) for batch in batches)

    blocks = stage(texts.mapInArrow(split_into_blocks, _BLOCK_SCHEMA))
    doc_id_ranges = blocks.groupBy("key").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")
    )
    canonical_candidates = (
        doc_id_ranges.filter("keeper < last")
        .drop("last")
        .union(_find_canonical_docs(texts, blocks, config))
    )
    canonical_docs = stage(
        canonical_candidates.groupBy("key").agg(F.min("keeper").alias("keeper"))
    )
    return _merge_spans(
        blocks.join(canonical_docs, "key")
        .filter("doc_id > keeper")
        .select("doc_id", "version", "start", "end")
    )


def _identity() -> list[Column]:
    """Return the id and text hash. Offsets are specific to a text, so different texts with one id need distinct keys."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        F.hash("text").alias("version"),
    ]


def _find_canonical_docs(
    texts: DataFrame, blocks: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Map each candidate paragraph's ``key`` to the lowest document id in its connected component."""
    paragraphs = blocks.filter(size("buckets") > 0)
    banded = paragraphs.select(explode("buckets").alias("bucket"), "key")
    candidate_buckets = (
        banded.groupBy("bucket")
        .agg((F.min("key") < F.max("key")).alias("collides"))
        .filter("collides")
    )
    bucket_members = stage(
        semi_join_ids(banded, candidate_buckets, "bucket")
        .groupBy("bucket", "key")
        .agg(count("*").alias("copies"))
    )

    first_occurrence = F.min(struct("doc_id", "version", "start", "end")).alias("place")
    occurrences = stage(
        semi_join_ids(paragraphs, bucket_members, "key")
        .groupBy("key")
        .agg(first_occurrence)
        .select("key", "place.*")
    )
    shingle_sets = stage(_build_shingle_sets(texts, occurrences, config.shingle_words))

    components = connected_components(
        find_verified_edges(bucket_members, shingle_sets, config.threshold)
    ).toDF("key", "component")
    with_components = occurrences.join(components, "key", "left")
    clusters = stage(
        with_components.select(
            "key", "doc_id", coalesce("component", "key").alias("component")
        )
    )
    canonical_docs = stage(
        clusters.groupBy("component").agg(F.min("doc_id").alias("keeper"))
    )
    return clusters.join(canonical_docs, "component").select("key", "keeper")


def _build_shingle_sets(
    texts: DataFrame, occurrences: DataFrame, shingle_words: int
) -> DataFrame:
    @arrow_udf("array<bigint>")
    def distinct_shingles(paragraphs: pa.Array) -> pa.Array:
        shingle_sets = [
            np.unique(hash_shingles(text, shingle_words)).view(np.int64)
            for text in iter_values(paragraphs)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    paragraph = substring("text", col("start") + 1, col("end") - col("start"))
    matched_texts = (
        semi_join_ids(texts, occurrences)
        .dropDuplicates(["doc_id", "version"])
        .join(occurrences, ["doc_id", "version"])
    )
    return matched_texts.select("key", distinct_shingles(paragraph).alias("shingles"))


def _extract_blocks(
    texts: pa.RecordBatch, config: PassageDedupConfig
) -> pa.RecordBatch:
    starts, ends, keys, bucket_counts, buckets = zip(
        *[_blocks(text, config) for text in iter_values(texts["text"])]
    )
    doc_indices = np.repeat(np.arange(len(texts)), [len(doc_keys) for doc_keys in keys])
    offsets = np.concatenate([[0], *bucket_counts]).cumsum().astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"].take(doc_indices),
            "version": texts["version"].take(doc_indices),
            "start": np.concatenate(starts).astype(np.int32),
            "end": np.concatenate(ends).astype(np.int32),
            "key": np.concatenate(keys),
            "buckets": pa.ListArray.from_arrays(offsets, np.concatenate(buckets)),
        }
    )


def _blocks(text: bytes, config: PassageDedupConfig) -> tuple[np.ndarray, ...]:
    """Return the starts, ends, keys, bucket counts and flattened buckets of a text's paragraphs and anchored n-grams.

    Each block includes its trailing whitespace. Its key is the sum of its shingle hashes.
    """
    in_word = np.concatenate([[False], _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]])
    offsets = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
    word_count = len(offsets) - 1
    shingle_overlap = config.shingle_words - 1
    if word_count < config.min_words:
        return (np.zeros(0, np.int64),) * 5
    shingles = hash_shingles(text, config.shingle_words)

    line_breaks = np.searchsorted(
        offsets, np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n"))
    )
    boundaries = np.concatenate([[0], line_breaks, [word_count]])
    has_min_words = np.diff(boundaries) >= config.min_words
    starts = boundaries[:-1][has_min_words]
    ends = boundaries[1:][has_min_words]
    buckets = config.banding.buckets(shingles, starts, ends - shingle_overlap)

    windows = sliding_window_view(
        shingles, min(config.passage_words - config.min_words + 1, len(shingles))
    )
    min_positions = windows.argmin(axis=1) + np.arange(len(windows))
    anchors = min_positions[
        (np.diff(min_positions, prepend=-1) > 0)
        & (min_positions + config.min_words <= word_count)
    ]
    bucket_counts = np.repeat([config.banding.bands, 0], [len(starts), len(anchors)])
    starts = np.append(starts, anchors)
    ends = np.append(ends, anchors + config.min_words)

    prefix_sums = np.append(0, shingles.view(np.int64).cumsum())
    return (
        offsets[starts],
        offsets[ends],
        prefix_sums[ends - shingle_overlap] - prefix_sums[starts],
        bucket_counts,
        buckets.ravel(),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_group_start = col("start") > coalesce(prev_max_end, lit(-1))
    with_group_starts = spans.distinct().withColumn(
        "opening", when(is_group_start, col("start"))
    )
    grouped = with_group_starts.withColumn(
        "start", F.max("opening").over(window)
    ).groupBy("doc_id", "version", "start")
    return grouped.agg(F.max("end").alias("end"))


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining_text(encoded: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(encoded))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(encoded, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(parts, "")

    # Wrap the text in a single-element array so it is encoded once rather than once per remaining segment.
    return transform(array(text.cast("binary")), concat_remaining_text)[0]
