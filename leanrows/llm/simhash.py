"""Near-duplicate document detection with SimHash (Charikar, 2002) and bit-sliced Hamming distance comparison.

Only distinct fingerprints are searched, so exact duplicates add no search cost. By the pigeonhole principle,
fingerprints within ``r`` bits match on at least one of any ``r + 1`` disjoint bands, which serve as bucket keys.
Oversized buckets are split again the same way, so no task holds a large bucket and no edge is lost.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
)

from leanrows.llm.arrays import iter_values, map_group_batches, ranges, encode_utf8
from leanrows.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_edges,
)
from leanrows.llm.tables import (
    ROW_COL,
    semi_join_ids,
    pack_row,
    unpack_row,
    anti_join_ids,
)
from leanrows.sources.workspace import stage

_FINGERPRINT_BITS = 64
_SEED = 42
_NUM_LANES = 64
_ALL_LANES_MASK = ~np.uint64(0)
_SHINGLE_BATCH_SIZE = 50_000
_MAX_BUCKET_ROWS = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = _MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row, including duplicates.

    ``component_id`` is the smallest id reachable through edges of Hamming distance at most ``max_distance``. Edges
    depend only on fingerprints, so different texts with the same id may be in different groups. Null and blank texts
    have fingerprint 0 and are matched like any other. Rows with a null id create no edges and get a null component.
    Empty input returns no rows.

    :param bucket_rows: bucket size above which a bucket is split. Affects performance only, not the result.
    """
    _validate_params(shingle_words, max_distance)
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = fingerprints.join(
        _find_canonical_ids(fingerprints, max_distance, bucket_rows),
        "fingerprint",
        "left",
    )
    component = when(col("doc_id").isNotNull(), col("leader.doc_id"))
    return grouped.select("doc_id", "fingerprint", component.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the smallest id. Rows with a null id are all kept.

    An id with texts in several groups can be kept once per group. Ties within a group are broken by the smallest
    fingerprint and then the smallest text, regardless of partitioning or row order.
    """
    _validate_params(shingle_words, max_distance)
    fingerprints = _compute_fingerprints(docs, shingle_words)
    canonical = stage(
        _find_canonical_ids(fingerprints, max_distance)
        .filter("fingerprint = leader.fingerprint")
        .select("leader.*")
    )
    id_counts = (
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(count("*").alias("copies"))
    )
    flagged_ids = id_counts.join(
        canonical.select("doc_id", lit(True).alias("leads")).distinct(),
        "doc_id",
        "left",
    )
    affected_ids = stage(flagged_ids.filter("leads IS NULL OR copies > 1"))
    unaffected_docs = anti_join_ids(docs, affected_ids)
    repeated_canonical_ids = affected_ids.filter("leads")
    if repeated_canonical_ids.isEmpty():
        return unaffected_docs
    candidates = _deduplicate_by_id_and_fingerprint(
        semi_join_ids(docs, repeated_canonical_ids), shingle_words
    )
    return unaffected_docs.union(
        unpack_row(candidates.join(canonical, ["doc_id", "fingerprint"], "semi"), {})
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return stage(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )


def _find_canonical_ids(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = _MAX_BUCKET_ROWS
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the smallest ``(doc_id, fingerprint)`` struct in its group."""
    min_doc_id = F.min("doc_id").cast("bigint").alias("doc_id")
    distinct = stage(
        fingerprints.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(min_doc_id)
    )
    nodes = distinct.select("fingerprint", col("fingerprint").alias("node"))
    node_roots = connected_components(
        find_near_duplicate_edges(nodes, max_distance, bucket_rows)
    ).toDF("fingerprint", "root")

    doc_key = struct("doc_id", "fingerprint")
    members = stage(
        node_roots.union(node_roots.select("root", "root").distinct()).join(
            distinct, "fingerprint"
        )
    )
    connected = members.join(
        stage(members.groupBy("root").agg(F.min(doc_key).alias("leader"))), "root"
    )
    all_nodes = distinct.join(
        connected.select("fingerprint", "leader"), "fingerprint", "left"
    )
    # Materialize so Spark can split the skewed join partition of a heavily duplicated fingerprint.
    return stage(
        all_nodes.select("fingerprint", coalesce("leader", doc_key).alias("leader"))
    )


def _deduplicate_by_id_and_fingerprint(
    docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Keep the ``ROW_COL`` with the smallest text per ``doc_id`` and ``fingerprint``, breaking ties by row hash."""
    rows = pack_row(
        docs,
        doc_id=col("doc_id"),
        fingerprint=fingerprint("text", shingle_words),
        text=encode_utf8("text"),
    )
    min_row = min_by(ROW_COL, struct("text", xxhash64(to_json(ROW_COL))))
    return rows.groupBy("doc_id", "fingerprint").agg(min_row.alias(ROW_COL))


def _validate_params(shingle_words: int, max_distance: int) -> None:
    if shingle_words < 1 or not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"cannot link {shingle_words}-word shingles at a distance of {max_distance} bits"
        )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column as a signed bigint.

    A bit is set if it is set in over half of the shingles' XXH64 hashes, counting repeated shingles. Words are split
    on ASCII whitespace and only A-Z is lowercased. A text with too few words is treated as a single shingle.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in iter_values(texts)], pa.int64()
        )

    return simhash(encode_utf8(text))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += _unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, bucket_rows: int = _MAX_BUCKET_ROWS
) -> DataFrame:
    """Return spanning edges that connect all ``node`` pairs whose fingerprints are within ``max_distance`` bits."""
    num_bands = max_distance + 1
    bit_masks = np.int64(1) << np.arange(_FINGERPRINT_BITS)
    band_masks = [
        lit(int(bit_masks[band::num_bands].sum())).cast("bigint")
        for band in range(num_bands)
    ]
    rows = _split(nodes.withColumns({"bucket": lit(0), "parts": array(*band_masks)}))
    finalized_buckets = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = rows.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = bucket_stats.filter(
            (col("size") > bucket_rows) & (bit_count("varying") > max_distance)
        )
        buckets_to_split = stage(
            oversized.select(
                "bucket",
                _split_mask_round_robin(col("varying"), num_bands).alias("parts"),
            )
        )
        if buckets_to_split.isEmpty():
            break
        finalized_buckets.append(rows.join(buckets_to_split, "bucket", "anti"))
        rows = stage(_split(rows.join(buckets_to_split, "bucket")))
    buckets = reduce(DataFrame.unionByName, finalized_buckets, rows)
    return map_group_batches(
        buckets,
        "bucket",
        partial(_find_edges_in_buckets, max_distance=max_distance),
        EDGE_SCHEMA,
    )


def _split_mask_round_robin(mask: Column, num_bands: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across an array of ``num_bands`` masks."""
    bit_masks = array(
        *[shiftleft(lit(1).cast("bigint"), bit) for bit in range(_FINGERPRINT_BITS)]
    )
    set_bits = F.filter(bit_masks, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_band_mask(band: int) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % num_bands == band)
        return aggregate(
            band_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_band_mask, range(num_bands)))


def _split(rows: DataFrame) -> DataFrame:
    """Explode each row by the masks in ``parts`` and assign sub-buckets keyed on the masked fingerprint."""
    exploded = rows.select(
        "bucket", "fingerprint", "node", explode("parts").alias("part")
    )
    bucket = xxhash64("bucket", "part", col("fingerprint").bitwiseAND(col("part")))
    return exploded.select(bucket.alias("bucket"), "fingerprint", "node")


def _find_edges_in_buckets(rows: pa.Table, max_distance: int) -> pa.RecordBatch:
    buckets = rows["bucket"].to_numpy()
    nodes = rows["node"].to_numpy()
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    left, right = find_near_duplicate_pairs(
        rows["fingerprint"].to_numpy().view(np.uint64), bucket_ends, max_distance
    )
    return build_spanning_edges(nodes[left], nodes[right])


def find_near_duplicate_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``max_distance`` bits.

    Each word of a bit plane holds one bit from 64 fingerprints, one per lane. Each fingerprint is compared with a
    whole block of lanes at once: a carry-save adder accumulates two planes of differences at a time into bit-sliced
    counters. The counters are initialized to overflow as soon as the distance exceeds ``max_distance``, and a block
    is pruned once all its lanes have overflowed.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _NUM_LANES))
    planes = np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")

    probe = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first_block = (probe + 1) // _NUM_LANES
    block_counts = (ends[probe] - 1) // _NUM_LANES - first_block + 1
    probe, block = np.repeat(probe, block_counts), ranges(first_block, block_counts)
    lane_mask = _lane_mask_from(probe + 1 - block * _NUM_LANES) & ~_lane_mask_from(
        ends[probe] - block * _NUM_LANES
    )

    digits = range(max(1, max_distance.bit_length()))
    counter = np.stack(
        [
            np.zeros_like(lane_mask) if max_distance >> digit & 1 else lane_mask
            for digit in digits
        ]
    )
    for bit in range(0, _FINGERPRINT_BITS, 2):
        probe_values = fingerprints[probe]
        low_diff, high_diff = (
            planes[plane, block] ^ ((probe_values >> plane & 1) * _ALL_LANES_MASK)
            for plane in (bit, bit + 1)
        )
        partial_sum = low_diff ^ high_diff
        counter[0], carry = counter[0] ^ partial_sum, (low_diff & high_diff) | (
            counter[0] & partial_sum
        )
        for digit in digits[1:]:
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lane_mask &= ~carry
        active = np.flatnonzero(lane_mask)
        probe, block, lane_mask, counter = (
            probe[active],
            block[active],
            lane_mask[active],
            counter[:, active],
        )
    match_index, lane = np.nonzero(_unpack_bits(lane_mask))
    return probe[match_index], block[match_index] * _NUM_LANES + lane


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < _NUM_LANES,
        _ALL_LANES_MASK << start.clip(0, _NUM_LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(
        -1, _FINGERPRINT_BITS
    )
