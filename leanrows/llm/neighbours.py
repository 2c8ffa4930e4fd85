"""Approximate cosine nearest neighbour search with multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as binary codes using a learned rotation. Each code is split into substrings, which are indexed
separately. Two codes within a Hamming radius are within a proportional radius in at least one substring, so probing
around each query substring retrieves every code within the radius. Candidates are reranked by exact cosine similarity.

Rows and queries are both partitioned into blocks of bounded size, and each task indexes one row block for one query
block. Only the rotation is sent to every task.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from leanrows.llm.arrays import ranges
from leanrows.llm.tables import semi_join_ids, anti_join_ids
from leanrows.sources.workspace import stage

_ITQ_ITERATIONS = 30
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, distance int"

# Takes the codes of a row block and a query block, and yields the candidate row indices for each query.
_CandidateRetriever = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class HashIndex:
    """Parameters for encoding vectors as binary codes, and the Hamming search radius."""

    mean: np.ndarray
    projection: np.ndarray
    substring_bits: int
    radius: int

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        k: int = 5,
        recall: float = 0.98,
        substrings: int = 12,
        substring_bits: int = 14,
        sample_rows: int = 10_000,
        tuning_queries: int = 200,
        seed: int = 42,
    ) -> "HashIndex":
        """Learn the rotation on at most ``sample_rows`` rows of ``vec_id`` and ``embedding``, then tune the radius.

        Tuning compares ``tuning_queries`` sampled rows against all rows by brute force and picks the smallest radius
        that achieves ``recall`` on their true ``k`` nearest neighbours. The radius is small when neighbours are close,
        but on unstructured vectors it is too large to give much speedup. The index dimension is the most common
        vector length in the sample.
        """
        if not 1 <= substring_bits <= 16 or substrings < 1 or not 0 < recall <= 1:
            raise ValueError(
                "a substring has 1 to 16 bits, and recall is above 0 and at most 1"
            )
        rows = _clean_vectors(vectors)
        random_order = [xxhash64(lit(seed), "id"), "id"]
        sample = stage(rows.orderBy(*random_order).limit(sample_rows))
        sample_vectors = (
            sample.orderBy(*random_order).toArrow()["vector"].combine_chunks()
        )
        if not len(sample_vectors):
            return cls(
                np.zeros(0),
                np.zeros((0, substrings * substring_bits)),
                substring_bits,
                0,
            )
        lengths = sample_vectors.value_lengths().to_numpy()
        unit_vectors = _normalize_rows(
            _to_scaled_matrix(
                sample_vectors.filter(lengths == np.bincount(lengths).argmax())
            )
        )
        mean = unit_vectors.mean(axis=0)
        projection = _fit_itq_projection(
            unit_vectors - mean,
            substrings * substring_bits,
            np.random.default_rng(seed),
        )

        untuned_index = cls(mean, projection, substring_bits, 0)
        query_sample = (
            untuned_index._fitting(sample).orderBy(*random_order).limit(tuning_queries)
        )
        ground_truth = untuned_index._search(
            untuned_index._fitting(rows), query_sample, k, _retrieve_all_rows
        )
        distances = ground_truth.toArrow()["distance"].to_numpy()
        return replace(
            untuned_index,
            radius=(
                int(np.quantile(distances, recall, method="higher"))
                if len(distances)
                else 0
            ),
        )

    def nearest(self, vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (exact cosine).

        Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id, and ties go to the smaller id.
        Queries with fewer than ``k`` candidates in the radius fall back to brute force, so they return fewer than ``k``
        results only if the table has too few rows. Null ids are ignored, as are vectors that are null, zero, of the
        wrong dimension or contain a null or non-finite value. Rows are deduplicated by id, keeping the minimum vector.
        """
        rows = self._fitting(_clean_vectors(vectors))
        valid_queries = self._fitting(_clean_vectors(queries))
        probe = partial(
            codes_within, radius=self.radius, substring_bits=self.substring_bits
        )
        matches = stage(self._search(rows, valid_queries, k, probe))
        complete_query_ids = matches.filter(col("rank") == k).select(
            col("query_id").alias("id")
        )
        fallback_queries = stage(valid_queries.join(complete_query_ids, "id", "anti"))
        if not fallback_queries.isEmpty():
            complete_matches = matches.join(
                complete_query_ids.toDF("query_id"), "query_id", "semi"
            )
            matches = complete_matches.union(
                self._search(rows, fallback_queries, k, _retrieve_all_rows)
            )
        return matches.drop("distance")

    def exact_nearest(
        self, vectors: DataFrame, queries: DataFrame, k: int = 5
    ) -> DataFrame:
        """Use brute force to compute the exact result that :meth:`nearest` approximates."""
        rows = self._fitting(_clean_vectors(vectors))
        valid_queries = self._fitting(_clean_vectors(queries))
        return self._search(rows, valid_queries, k, _retrieve_all_rows).drop("distance")

    def measure_recall(
        self, vectors: DataFrame, queries: DataFrame, k: int = 5
    ) -> float | None:
        """Return the recall@k of :meth:`nearest`, or ``None`` if there are no true neighbours."""
        approx_matches = self.nearest(vectors, queries, k).select(
            "query_id", "vec_id", lit(1).alias("hit")
        )
        joined = self.exact_nearest(vectors, queries, k).join(
            approx_matches, ["query_id", "vec_id"], "left"
        )
        return joined.agg(avg(coalesce("hit", lit(0)))).first()[0]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors as binary codes, with one row of substrings per vector."""
        bits = (_normalize_rows(vectors) - self.mean) @ self.projection > 0
        return (
            bits.reshape(len(vectors), -1, self.substring_bits)
            @ 2 ** np.arange(self.substring_bits)
        ).astype("u2")

    def _fitting(self, rows: DataFrame) -> DataFrame:
        return rows.filter(size("vector") == len(self.mean))

    def _search(
        self, rows: DataFrame, queries: DataFrame, k: int, retrieve: _CandidateRetriever
    ) -> DataFrame:
        """Run a top-k search in blocks of about ``2**substring_bits`` rows, or about one row per hash table slot."""
        num_row_blocks, num_query_blocks = (
            math.ceil(df.count() / 2**self.substring_bits) for df in (rows, queries)
        )
        tiled_rows = rows.withColumns(
            {
                "row_block": _own(num_row_blocks),
                "query_block": _explode_block_ids(num_query_blocks),
            }
        )
        tiled_queries = queries.withColumns(
            {
                "row_block": _explode_block_ids(num_row_blocks),
                "query_block": _own(num_query_blocks),
            }
        )

        def search_tile(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
            return _find_top_k_in_tile(self, row_block, query_block, k, retrieve)

        tile_keys = ["row_block", "query_block"]
        # Queries and rows may come from the same table. Re-alias the columns to avoid ambiguous references.
        tiled_queries = tiled_queries.select(
            *[col(name).alias(name) for name in tiled_queries.columns]
        )
        matches = (
            tiled_rows.groupBy(tile_keys)
            .cogroup(tiled_queries.groupBy(tile_keys))
            .applyInArrow(search_tile, _MATCH_SCHEMA)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "distance"
        ).filter(col("rank") <= k)


def codes_within(
    codes: np.ndarray, queries: np.ndarray, radius: int, substring_bits: int
) -> Iterator[np.ndarray]:
    """For each query, yield the sorted indices of all ``codes`` within Hamming distance ``radius``.

    By the pigeonhole principle, a code within ``radius`` has some substring ``t`` of ``m`` that differs in at most
    ``(radius - t) // m`` bits. The hash tables for all substrings are stored in one flat array of slots.
    """
    substrings = codes.shape[1]
    values = np.arange(2**substring_bits)
    slots = (codes + np.arange(substrings) * len(values)).ravel()
    rows_by_slot = (np.argsort(slots, kind="stable") // substrings).astype(np.int32)
    slot_sizes = np.bincount(slots, minlength=substrings * len(values))
    slot_starts = slot_sizes.cumsum() - slot_sizes

    flip_masks = [
        values[np.bitwise_count(values).astype(int) <= (radius - t) // substrings]
        for t in range(substrings)
    ]
    table_ids = np.repeat(np.arange(substrings), [len(masks) for masks in flip_masks])
    probe_masks = np.concatenate(flip_masks) + table_ids * len(values)
    for query in queries:
        probed_slots = probe_masks ^ query[table_ids]
        is_candidate = np.zeros(len(codes), bool)
        is_candidate[
            rows_by_slot[ranges(slot_starts[probed_slots], slot_sizes[probed_slots])]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        yield candidates[_hamming_distance(codes[candidates], query) <= radius]


def _retrieve_all_rows(codes: np.ndarray, queries: np.ndarray) -> Iterator[np.ndarray]:
    return (np.arange(len(codes)) for _ in queries)


def _hamming_distance(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ query).sum(axis=1, dtype=np.int32)


def _find_top_k_in_tile(
    index: HashIndex,
    rows: pa.Table,
    queries: pa.Table,
    k: int,
    retrieve: _CandidateRetriever,
) -> pa.Table:
    matches = [
        (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0),
            np.zeros(0, np.int32),
        )
    ]
    if len(rows) and len(queries):
        (ids, vectors), (query_ids, query_vectors) = _sort_vectors_by_id(
            rows
        ), _sort_vectors_by_id(queries)
        codes = index.encode(vectors)
        query_codes = index.encode(query_vectors)
        norms = np.linalg.norm(vectors, axis=1)
        for query_id, query, code, candidates in zip(
            query_ids, query_vectors, query_codes, retrieve(codes, query_codes)
        ):
            candidates = candidates[ids[candidates] != query_id]
            # Unlike a matrix product, einsum gives identical vectors identical scores regardless of row position.
            scores = np.einsum("rd,d->r", vectors[candidates], query) / (
                norms[candidates] * np.linalg.norm(query)
            )
            top_k_with_ties = np.flatnonzero(
                scores
                >= (np.partition(scores, -k)[-k] if len(candidates) > k else -math.inf)
            )
            top_k = top_k_with_ties[
                np.argsort(-scores[top_k_with_ties], kind="stable")[:k]
            ]
            top_k_rows = candidates[top_k]
            matches.append(
                (
                    np.full(len(top_k), query_id),
                    ids[top_k_rows],
                    scores[top_k],
                    _hamming_distance(codes[top_k_rows], code),
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*matches))),
        ["query_id", "vec_id", "score", "distance"],
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the minimum finite, nonzero ``vector`` per ``id`` and dimension. Only vectors with duplicate ids are shuffled."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    row_id = col("vec_id").cast("bigint").alias("id")
    rows = valid_vectors.select(row_id, col("embedding").alias("vector"))
    duplicate_ids = stage(
        vectors.groupBy(row_id).count().filter("count > 1 AND id IS NOT NULL")
    )
    if duplicate_ids.isEmpty():
        return rows
    deduplicated = (
        semi_join_ids(rows, duplicate_ids, "id")
        .groupBy("id", size("vector"))
        .agg(F.min("vector").alias("vector"))
    )
    return anti_join_ids(rows, duplicate_ids, "id").union(
        stage(deduplicated.select(rows.columns))
    )


def _own(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(max(num_blocks, 1))).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(F.slice(sequence(lit(0), lit(num_blocks)), 1, num_blocks))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _sort_vectors_by_id(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and their corresponding vectors."""
    sorted_rows = rows.sort_by("id")
    return sorted_rows["id"].to_numpy(), _to_scaled_matrix(
        sorted_rows["vector"].combine_chunks()
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_itq_projection(
    centred: np.ndarray, num_bits: int, rng: np.random.Generator
) -> np.ndarray:
    """Rotate the principal axes to minimize quantization error (iterative quantization; Gong and Lazebnik, 2011).

    Codes with more bits than input dimensions use several rotations, each with a different random initialization.
    """
    num_components = min(num_bits, centred.shape[1])
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -num_components:]
    projected = centred @ principal_axes
    rotations = []
    for _ in range(math.ceil(num_bits / num_components)):
        rotation = np.linalg.qr(rng.standard_normal((num_components, num_components)))[
            0
        ]
        for _ in range(_ITQ_ITERATIONS):
            u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vt
        rotations.append(rotation)
    return principal_axes @ np.hstack(rotations)[:, :num_bits]
