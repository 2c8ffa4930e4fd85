"""MinHash LSH banding (Broder, 1997) for finding verified edges between similar shingle sets."""

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from leanrows.llm.arrays import map_group_batches
from leanrows.llm.components import EDGE_SCHEMA, build_spanning_edges
from leanrows.sources.workspace import stage

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Each side of a tile holds about _TILE_SETS sets, or fewer if their total shingle count exceeds _SHINGLES_PER_TILE.
_TILE_SETS = 512
_SHINGLES_PER_TILE = 250_000
_SHINGLE_BATCH_SIZE = 4096


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return a 64-bit hash per word shingle, in order, after lowercasing A-Z and splitting on ASCII whitespace."""
    word_hashes = hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    for offset in range(1, shingle_words):
        hashes = _mix_hashes(hashes[:-1]) + word_hashes[offset:]
    return _mix_hashes(hashes)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * _GOLDEN_RATIO


@dataclass(frozen=True)
class Banding:
    """LSH banding for signatures of ``bands * rows`` MinHash values. Two sets collide if any band matches in full."""

    bands: int
    rows: int
    seed: int = 42

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that meets ``recall`` at similarity ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return LSH bucket IDs, with one row per set ``shingles[start:end]`` and one column per band."""
        values = np.append(shingles >> 32, np.uint64(0)).astype(np.uint32)
        bounds = np.ravel([starts, ends], "F")
        permutations, band_multipliers = self._constants
        min_hashes = [
            np.minimum.reduceat(band[:, None] * values, bounds, axis=1)[:, ::2]
            for band in permutations
        ]
        return np.einsum("brs,br->sb", np.array(min_hashes, np.int64), band_multipliers)

    @cached_property
    def _constants(self) -> tuple[np.ndarray, np.ndarray]:
        odd_multipliers = (
            np.random.default_rng(self.seed).integers(
                2**63, size=(2, self.bands, self.rows)
            )
            | 1
        )
        return odd_multipliers[0].astype(np.uint32), odd_multipliers[1]


def find_verified_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return enough edges to connect all key pairs that share a bucket and have Jaccard similarity >= ``threshold``.

    Each member is first compared with its bucket's pivot, the member with the most copies. This resolves a cluster of
    near-duplicates with one exact comparison per member. Outliers, which do not match the pivot, are then compared
    with all other members in tiles of bounded size, so no connection is missed regardless of bucket size.

    :param members: materialized DataFrame with ``bucket``, ``key`` and ``copies`` columns.
    :param shingle_sets: materialized DataFrame with each ``key`` and its distinct ``shingles``.
    """
    pivot = max_by("key", struct("copies", "key")).alias("pivot")
    with_pivot = stage(
        members.join(
            stage(members.groupBy("bucket").agg(pivot, count("*").alias("size"))),
            "bucket",
        )
    )
    pairs = with_pivot.filter("key != pivot").select("key", "pivot").distinct()
    pair_shingles = pairs.join(shingle_sets, "key").join(
        shingle_sets.toDF("pivot", "pivot_shingles"), "pivot"
    )
    intersection_size = F.size(array_intersect("shingles", "pivot_shingles"))
    is_similar = (
        intersection_size
        / (F.size("shingles") + F.size("pivot_shingles") - intersection_size)
        >= threshold
    )
    pivot_edges = stage(pair_shingles.filter(is_similar).select("key", "pivot"))

    joined = with_pivot.filter("size > 2").join(
        pivot_edges.withColumn("is_close", lit(True)), ["key", "pivot"], "left"
    )
    flagged = joined.selectExpr(
        "bucket", "key", "key != pivot AND is_close IS NULL AS is_outsider"
    )
    tiles = _assign_tiles(
        stage(
            flagged.join(
                shingle_sets.select("key", F.size("shingles").alias("length")), "key"
            )
        )
    )
    find_tile_edges = partial(_find_edges_in_tiles, threshold=threshold)
    return pivot_edges.union(
        map_group_batches(
            tiles.join(shingle_sets, "key"), "tile", find_tile_edges, EDGE_SCHEMA
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Return ``tile`` and ``key`` assignments such that each outlier shares a tile with every member of its bucket.

    A bucket's tiles form a grid. Every member is replicated across one column, and each outlier also across one row.
    """
    load = greatest(col("length") / _SHINGLES_PER_TILE, lit(1 / _TILE_SETS))
    grids = members.groupBy("bucket").agg(
        ceil(F.sum(when(col("is_outsider"), load))).alias("rows"),
        ceil(F.sum(load)).alias("columns"),
    )

    def hash_to_index(axis: str) -> Column:
        return pmod(xxhash64("key", lit(axis)), axis)

    def list_indices(axis: str) -> Column:
        return sequence(lit(0).cast("bigint"), col(axis) - 1)

    column_tiles = transform(
        list_indices("rows"),
        lambda row: xxhash64("bucket", row, hash_to_index("columns")),
    )
    row_tiles = transform(
        list_indices("columns"),
        lambda column: xxhash64("bucket", hash_to_index("rows"), column),
    )
    tiles = when(col("is_outsider"), array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    return members.join(stage(grids.filter("rows > 0")), "bucket").select(
        explode(tiles).alias("tile"), "key"
    )


def _find_edges_in_tiles(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    keys = rows["key"].to_numpy()
    shingle_sets = rows["shingles"].combine_chunks()
    _, starts, sizes = np.unique(
        rows["tile"].to_numpy(), return_index=True, return_counts=True
    )
    edge_batches = []
    for start, size in zip(starts, sizes):
        left, right = np.nonzero(
            np.triu(_pairwise_jaccard(shingle_sets.slice(start, size)) >= threshold, 1)
        )
        edge_batches.append(
            build_spanning_edges(keys[start + left], keys[start + right])
        )
    return pa.concat_batches(edge_batches)


def _pairwise_jaccard(shingle_sets: pa.Array) -> np.ndarray:
    """Compute pairwise Jaccard similarities using a matrix product over the shingles that occur in multiple sets."""
    lengths = shingle_sets.value_lengths().to_numpy()
    _, shingle_ids, counts = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    set_indices = np.repeat(np.arange(len(shingle_sets)), lengths)[is_shared]
    batch_ids, column_indices = np.divmod(
        (counts > 1).cumsum()[shingle_ids[is_shared]] - 1, _SHINGLE_BATCH_SIZE
    )
    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)))
    for batch_id in range(math.ceil((counts > 1).sum() / _SHINGLE_BATCH_SIZE)):
        incidence = np.zeros((len(shingle_sets), column_indices.max() + 1), np.float32)
        incidence[
            set_indices[batch_ids == batch_id], column_indices[batch_ids == batch_id]
        ] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes / (lengths[:, None] + lengths - intersection_sizes)
